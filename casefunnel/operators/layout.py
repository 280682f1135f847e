"""Assembling wide report rows: whole records side by side, then a fixed column layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def attach(
    df: DataFrame, name: str, records: DataFrame | None, key: Column, id_col: str = "id", absent: str = "",
    row_id: Column | None = None,
) -> DataFrame:
    """Left-join the record whose ``id_col`` equals ``key`` as one struct column ``name``.

    A row without a match holds NULL there.  ``records`` may be missing altogether;
    ``absent`` then declares the fields that callers read.  Fields that nobody reads
    are pruned from the scan.

    A shuffle brings all rows with a NULL key to one task.  Where there may be many,
    give a ``row_id`` that tells them apart: they are then dealt out by it.
    """
    if records is None:
        return df.withColumn(name, F.lit(None).cast(f"struct<{absent}>"))
    right = records.select(F.col(id_col).alias("_key"), F.struct(*records.columns).alias(name))
    found = key == F.col("_key")
    if row_id is not None:
        dealt = F.coalesce(key, F.hash(row_id).cast(records.schema[id_col].dataType))
        found = key.isNotNull() & (dealt == F.col("_key"))
    return df.join(right, found, "left").drop("_key")


def conform(df: DataFrame, values: dict[str, Column], layout: list[tuple[str, str | DataType]]) -> DataFrame:
    """Select a layout of (name, type); columns without a value become typed NULLs."""
    return df.select(*[values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in layout])
