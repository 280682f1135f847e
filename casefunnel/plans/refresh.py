"""The nightly CRM refresh: syncs, id backfill, address repair and trust deposits as one job.

Each run writes its tables under a new version number, and its report last.  Readers take
the newest version that has a report, so all tables of a run appear together, and a run that
fails changes nothing for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casefunnel.operators.merge import patch_columns
from casefunnel.plans import loaders
from casefunnel.plans.patches import (
    ADDRESS_COLUMNS,
    BACKFILL_CRM_IDS_SQL,
    REPAIR_ADDRESSES_SQL,
    backfill_crm_ids,
    counted_trust_deposits,
    repair_addresses,
)
from casefunnel.plans.reference_sql import SYNCED_INTAKES, SYNCED_MATTERS, TYPED_PAYMENTS, with_
from casefunnel.plans.sync import MATTER_SYNC_SUMMARY_SQL, matter_batch, merge_matters, sync_intakes
from casefunnel.session import materialize, scratch_root
from casefunnel.sources.snapshots import (
    VERSION_PREFIX,
    committed_numbers,
    latest_version,
    read_snapshot,
    write_snapshot,
)

INTAKES, MATTERS, SUBMISSIONS, REJECTED, REPORT = "intakes", "matters", "submissions", "rejected_matters", "report"
CRM_ID_COLUMNS = ["crm_intake_id", "crm_account_id"]


def read_refreshed(spark: SparkSession, root: str, name: str, version: int | None = None) -> DataFrame | None:
    """A table as a refresh left it (default: the newest finished one), or None before the first."""
    if version is None:
        version = latest_version(spark, f"{root}/{REPORT}")
    return None if version is None else read_snapshot(spark, f"{root}/{name}", version)


def _unused_version(spark: SparkSession, root: str) -> int:
    """A number above every earlier run's, failed ones included, so nothing is overwritten."""
    names = (INTAKES, MATTERS, SUBMISSIONS, REJECTED, REPORT)
    taken = [committed_numbers(spark, f"{root}/{name}", VERSION_PREFIX, marker=None) for name in names]
    return 1 + max((number for numbers in taken for number in numbers), default=-1)


def _patch(forms: DataFrame, patch: DataFrame, columns: list[str]) -> tuple[DataFrame, tuple[int, int]]:
    """The forms with a patch's matched rows, and how many rows did and didn't match."""
    patch = materialize(patch)
    counts = patch.agg(F.count_if("matched"), F.count_if(~F.col("matched"))).first()
    return patch_columns(forms, patch.where("matched").dropDuplicates(["id"]), ["id"], columns), tuple(counts)


def run_nightly_refresh(
    spark: SparkSession, root: str, submissions: DataFrame, intakes: DataFrame, matters: DataFrame,
    payments: DataFrame, qualifications: DataFrame,
) -> int:
    """Refresh the tables under ``root`` from the landed CRM records; returns the new version.

    ``submissions`` are all web forms.  Forms that an earlier refresh knows keep what it
    wrote; the others are added.  Each step works on the tables as the earlier ones left
    them.  The report has a row per step: ``done`` counts the rows of a synced table, the
    patched forms, and the matters with a payment; ``not_done`` counts the rejected matter
    records, the forms without a CRM match, and the matters without a payment.
    """
    version = _unused_version(spark, root)

    def write(df: DataFrame, name: str) -> int:
        write_snapshot(df, f"{root}/{name}", version)
        return read_snapshot(spark, f"{root}/{name}", version).count()

    report = {"sync_intakes": (write(sync_intakes(intakes, read_refreshed(spark, root, INTAKES)), INTAKES), 0)}

    batch, rejected = matter_batch(matters)
    synced = merge_matters(read_refreshed(spark, root, MATTERS), batch)
    deposits = materialize(counted_trust_deposits(synced, payments))
    patched = patch_columns(synced, deposits, ["id"], ["iolta_deposits_total"])
    report["sync_matters"] = write(patched, MATTERS), write(rejected, REJECTED)

    forms, known = submissions, read_refreshed(spark, root, SUBMISSIONS)
    if known is not None:
        added = submissions.where(F.col("id").isNotNull()).join(known.select("id"), "id", "left_anti")
        forms = known.unionByName(added)
    forms, report["backfill_crm_ids"] = _patch(forms, backfill_crm_ids(forms, qualifications), CRM_ID_COLUMNS)
    forms, report["repair_addresses"] = _patch(forms, repair_addresses(forms, intakes), ADDRESS_COLUMNS)
    write(forms, SUBMISSIONS)

    report["trust_deposits"] = tuple(
        deposits.agg(F.count_if(F.col("payments") > 0), F.count_if(F.col("payments") == 0)).first())
    rows = [(step, *counts) for step, counts in report.items()]
    write(spark.createDataFrame(rows, "step string, done bigint, not_done bigint"), REPORT)
    return version


def nightly_refresh_from(spark: SparkSession, d: str) -> DataFrame:
    """The report of a first refresh of the tables."""
    root = scratch_root(spark, "nightly-refresh")
    run_nightly_refresh(
        spark, root, loaders.table(spark, d, "submissions"), loaders.intakes(spark, d), loaders.matters(spark, d),
        loaders.payments(spark, d), loaders.qualifications(spark, d))
    return read_refreshed(spark, root, REPORT)


# ---------------------------------------------------------------- reference SQL

NIGHTLY_REFRESH_SQL = with_(SYNCED_INTAKES, SYNCED_MATTERS, TYPED_PAYMENTS) + f"""
, backfilled AS ({BACKFILL_CRM_IDS_SQL}),
identified AS (
  SELECT s.* REPLACE (CASE WHEN b.matched THEN b.crm_intake_id ELSE s.crm_intake_id END AS crm_intake_id)
  FROM submissions s LEFT JOIN (SELECT DISTINCT * FROM backfilled WHERE matched) b USING (id)
),
repaired AS ({REPAIR_ADDRESSES_SQL.replace("FROM submissions", "FROM identified")}),
paid AS (
  SELECT m.id, EXISTS (
    FROM latest_payments p
    WHERE p.matter_id = m.id AND p.payment_date <= last_day(m.open_date)
      AND lower(p.status) IN ('completed', 'success') AND lower(p.invoice_type) = 'matter fee') AS paid
  FROM synced_matters m WHERE m.open_date >= DATE '2024-11-01'
)
SELECT 'sync_intakes' AS step, (SELECT count(*) FROM synced_intakes) AS done, 0 AS not_done
UNION ALL SELECT 'sync_matters', (SELECT count(*) FROM synced_matters), (SELECT rejected FROM ({MATTER_SYNC_SUMMARY_SQL}))
UNION ALL SELECT 'backfill_crm_ids', count_if(matched), count_if(NOT matched) FROM backfilled
UNION ALL SELECT 'repair_addresses', count_if(matched), count_if(NOT matched) FROM repaired
UNION ALL SELECT 'trust_deposits', count_if(paid), count_if(NOT paid) FROM paid
"""
