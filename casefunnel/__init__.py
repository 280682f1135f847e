"""casefunnel: intake, contract and payment analytics on Spark.

The package follows a client from web form through screening, consultation
decision and contract to CRM matter and payments.  Every job is a function
from DataFrames to DataFrames, so Catalyst plans the whole pipeline.

Subpackages:

* ``sources``   - reading tables and CRM exports, typed landing, snapshots.
* ``functions`` - column expressions (names, money, dates, ids, contacts).
* ``operators`` - reusable table operators: picks, merges, joins, graphs.
* ``plans``     - the jobs and reports, each with a DataFrame-level function
  and a loader taking ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of the landing and sync jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
