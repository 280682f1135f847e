"""Picking one whole row per key.

``first_per_key`` ranks with ``row_number`` and keeps rank 1.  Spark plans
this with a partial ``WindowGroupLimit`` before the shuffle, so each map
task forwards at most one row per key: a key holding a third of the table
costs no more shuffle than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK = "_rank"


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under an explicit, total order.

    NULL keys form one group, as in SQL grouping.  ``order`` must spell out
    where NULLs sort.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(RANK, F.row_number().over(w)).where(F.col(RANK) == 1).drop(RANK)


def latest_per_key(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """The row with the highest id per key (not the latest time)."""
    return first_per_key(df, [key], [F.col(id_col).desc_nulls_last()])


def latest_extract(df: DataFrame, key: str = "id", at: str = "extracted_at") -> DataFrame:
    """Each CRM record in its latest extract.

    Rows tied on the extract time are landed copies, so any one is exact.
    """
    return first_per_key(df, [key], [F.col(at).desc_nulls_last()])
