"""Exact duplicate documents by content hash, checked byte by byte."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casefunnel.session import materialize
from casefunnel.sources.tables import read_table

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY coalesce(text, '')) AS keep_id,
       count(*) OVER (PARTITION BY coalesce(text, '')) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY coalesce(text, '')) AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
"""


def _content_hash(text: Column) -> Column:
    """128 bits."""
    return F.unhex(F.md5(text))


def exact_duplicates(
    docs: DataFrame,
    keep_largest: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    content_hash: Callable[[Column], Column] = _content_hash,
) -> DataFrame:
    """Group documents of equal text; the row with the smallest id stays, or the largest.

    Returns one row per document: the id, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256``.  A null text equals an empty one.  Rows that repeat an
    id share its decision; a group without any id keeps all its rows.  Other
    columns are ignored.

    Hashes are grouped together with the least and greatest text behind them.
    The aggregation combines copies before the shuffle, so even a text that makes
    up a third of the rows moves once per task.  Where the two texts differ, the
    hash has collided, and that group is split by text instead.
    """
    pick = F.max if keep_largest else F.min
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    docs = docs.withColumn("hash", content_hash(F.col("text")))
    summary = [pick("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    groups = materialize(
        docs.groupBy("hash")
        .agg(*summary, F.min("text").alias("least"), F.max("text").alias("greatest"))
        .select(
            "hash",
            "keep_id",
            "group_size",
            F.sha2("least", 256).alias("text_sha256"),
            (F.col("least") != F.col("greatest")).alias("collided"),
        )
    )
    found = docs.select("id", "hash").join(groups.where("not collided"), "hash")
    collided = groups.where("collided").select("hash")
    if not collided.isEmpty():
        texts = docs.join(collided, "hash", "left_semi").select("id", F.col("text").alias("hash"))
        groups = texts.groupBy("hash").agg(*summary).withColumn("text_sha256", F.sha2("hash", 256))
        found = found.drop("hash", "collided").unionByName(texts.join(groups, "hash").drop("hash"))
    return found.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal text, of which the one with the largest id stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"), keep_largest=True)
