"""Reading the relational tables and CRM exports.

Tables are Parquet files (or directories) named ``<name>.parquet`` under a
tables folder.  Reads are lazy: Catalyst prunes columns and pushes filters
into the Parquet scan, so callers select and filter after reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from casefunnel.schemas import RAW_SCHEMAS
from casefunnel.session import configure

UNREADABLE_LINE = "unreadable_line"
OTHER_FIELDS = "other_fields"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: StructType | None = None,
) -> DataFrame:
    """Read one table; CRM exports get their declared schema."""
    configure(spark)
    schema = schema or RAW_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_crm_export(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "json"
) -> DataFrame:
    """Read a landed CRM export (JSON lines by default) with its schema.

    JSON lines give two more columns.  ``unreadable_line`` is the text of a line that is
    broken or doesn't fit the schema, for the landing quarantine.  ``other_fields`` holds
    fields that the schema doesn't know, as one VARIANT object, so that a field added in the
    CRM can be found in what has landed since.
    """
    configure(spark)
    if fmt != "json":
        return spark.read.schema(schema).format(fmt).load(path)
    lines = spark.read.text(path).where(F.trim("value") != "")
    with_text = StructType([*schema.fields, StructField(UNREADABLE_LINE, StringType())])
    record = F.from_json("value", with_text, {"columnNameOfCorruptRecord": UNREADABLE_LINE})
    other = F.map_filter(F.from_json("value", "map<string,variant>"), lambda name, _: ~name.isin(schema.fieldNames()))
    return lines.select(record.alias("record"), other.alias("other")).select(
        "record.*", F.when(F.size("other") > 0, F.to_variant_object("other")).alias(OTHER_FIELDS)
    )
