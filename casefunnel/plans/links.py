"""Checks of the links between tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casefunnel.plans import loaders
from casefunnel.session import materialize, scratch_root
from casefunnel.sources.snapshots import write_snapshot

#: Every checked link as table.column, and the table whose ``id`` it names.
LINKS = {
    "screenings.submission_id": "submissions",
    "decisions.submission_id": "submissions",
    "reviews.submission_id": "submissions",
    "case_numbers.contract_id": "decisions",
    "billing.case_id": "cases",
    "tasks.case_id": "cases",
    "tasks.assigned_to": "staff",
    "decisions.consulted_by_id": "staff",
    "crm_matters.intake_id": "crm_intakes",
    "crm_qualifications.intake_id": "crm_intakes",
    "crm_intakes.matter_id": "crm_matters",
    "crm_payments.matter_id": "crm_matters",
}


def link_values(tables: dict[str, DataFrame], links: dict[str, str] = LINKS) -> DataFrame:
    """(link, value, rows, found): every value of each link and whether its record exists.

    Rows are counted per value first, so a value on many rows is one row in the join, and
    one join checks all links.
    """
    def values(link: str, target: str) -> DataFrame:
        table, column = link.split(".")
        return tables[table].groupBy(F.col(column).cast("string").alias("value")).agg(
            F.count(F.lit(1)).alias("rows")).select(
            F.lit(link).alias("link"), F.lit(target).alias("target"), "value", "rows")

    used = reduce(DataFrame.unionByName, [values(*link) for link in links.items()])
    ids = reduce(DataFrame.unionByName, [
        tables[target].select(F.lit(target).alias("target"), F.col("id").cast("string").alias("value"))
        for target in sorted(set(links.values()))
    ]).distinct().withColumn("found", F.lit(True))
    return used.join(ids, ["target", "value"], "left").select(
        "link", "value", "rows", F.coalesce("found", F.lit(False)).alias("found"))


def dangling_values(values: DataFrame) -> DataFrame:
    """(link, value, rows) of the values that name no record."""
    return values.where(F.col("value").isNotNull() & ~F.col("found")).select("link", "value", "rows")


def link_audit(values: DataFrame, links: dict[str, str] = LINKS) -> DataFrame:
    """Rows, rows without a value and rows naming no record, per link; every link has a row."""
    rows = F.col("rows")
    missing = F.col("value").isNull()
    counts = {"total": rows, "missing": F.when(missing, rows), "dangling": F.when(~missing & ~F.col("found"), rows)}
    found = values.groupBy("link").agg(*[F.sum(value).alias(name) for name, value in counts.items()])
    every = values.sparkSession.createDataFrame([(link,) for link in links], "link string")
    return every.join(found, "link", "left").select("link", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


def run_link_audit(tables: dict[str, DataFrame], dangling_root: str) -> DataFrame:
    """Write the dangling values as a new version below ``dangling_root``; returns the audit."""
    values = materialize(link_values(tables))
    write_snapshot(dangling_values(values), dangling_root)
    return link_audit(values)


def load_linked_tables(spark: SparkSession, d: str) -> dict[str, DataFrame]:
    names = {link.split(".")[0] for link in LINKS} | set(LINKS.values())
    return {name: loaders.table(spark, d, name) for name in sorted(names)}


def link_audit_from(spark: SparkSession, d: str) -> DataFrame:
    return run_link_audit(load_linked_tables(spark, d), scratch_root(spark, "dangling-links"))


def _link_sql(link: str, target: str) -> str:
    table, column = link.split(".")
    return f"""
SELECT '{link}' AS link, count(*)::BIGINT AS total, count_if({column} IS NULL)::BIGINT AS missing,
       count_if({column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {target}))::BIGINT AS dangling
FROM {table}"""


LINK_AUDIT_SQL = "\nUNION ALL".join(_link_sql(*link) for link in LINKS.items())
