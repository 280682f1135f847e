"""Jobs and reports.  Each module exposes DataFrame-level functions and
loaders of the form ``name_from(spark, tables_dir)``."""
