"""Jobs that patch a few columns of a stored table from CRM records.

Each job selects its candidate rows, left-joins them to the landed CRM
records, and writes the patched columns onto the next snapshot of the
table.  A candidate with no CRM match keeps its stored values and is
counted as unmatched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casefunnel import params
from casefunnel.functions.columns import MONEY_TYPE, id15, in_lower, month_end, ntz_lit
from casefunnel.operators.dedup import first_per_key, latest_extract
from casefunnel.operators.merge import patch_columns
from casefunnel.plans import loaders
from casefunnel.plans.reference_sql import (
    LATEST_INTAKES,
    SYNCED_MATTERS,
    TYPED_PAYMENTS,
    instant,
    with_,
)
from casefunnel.plans.sync import sync_matters
from casefunnel.sources.snapshots import read_snapshot, write_snapshot

# ---------------------------------------------------------------- trust deposits


def paid_payments(payments: DataFrame, invoice_type: str | None = None) -> DataFrame:
    """Each payment id in its latest extract, kept when paid.

    Statuses and invoice types are compared ignoring letter case.
    """
    latest = latest_extract(payments)
    keep = in_lower(F.col("status"), params.PAID_STATUSES)
    if invoice_type is not None:
        keep = keep & (F.lower(F.col("invoice_type")) == invoice_type.lower())
    return latest.where(keep)


def trust_deposits(
    matters: DataFrame,
    payments: DataFrame,
    min_open_date=params.TRUST_MIN_OPEN_DATE,
) -> DataFrame:
    """Opening-month trust deposits of each matter opened from a date.

    Completed or successful matter-fee payments dated up to the last day of
    the opening month, with no lower bound.  No payment gives 0; payments
    that all have NULL amounts give NULL.

    Payments are first summed per (matter, payment date), so a matter
    holding a large share of all payments reaches the join as one row per
    day; the range condition then runs on the small side.
    """
    return counted_trust_deposits(matters, payments, min_open_date).drop("payments")


def counted_trust_deposits(
    matters: DataFrame, payments: DataFrame, min_open_date=params.TRUST_MIN_OPEN_DATE
) -> DataFrame:
    """The same with ``payments``, how many payments are in each total."""
    opened = matters.where(F.col("open_date") >= F.lit(min_open_date)).select("id", "open_date")
    daily = (
        paid_payments(payments, params.MATTER_FEE)
        .where(F.col("payment_date").isNotNull())
        .groupBy(F.col("matter_id").alias("id"), "payment_date")
        .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n"))
    )
    joined = opened.join(
        daily,
        (opened["id"] == daily["id"]) & (daily["payment_date"] <= month_end(opened["open_date"])),
        "left",
    )
    totals = joined.groupBy(opened["id"], opened["open_date"]).agg(
        F.sum(daily["amount"]).alias("amount"), F.sum(daily["n"]).alias("n")
    )
    return totals.select(
        "id",
        "open_date",
        F.when(F.coalesce(F.col("n"), F.lit(0)) == 0, F.lit(0).cast(MONEY_TYPE))
        .otherwise(F.col("amount"))
        .cast(MONEY_TYPE)
        .alias("iolta_deposits_total"),
        F.coalesce("n", F.lit(0)).alias("payments"),
    )


def trust_deposits_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    matters = sync_matters(loaders.matters(spark, tables_dir))
    return trust_deposits(matters, loaders.payments(spark, tables_dir))


def run_trust_deposits(spark: SparkSession, payments: DataFrame, matters_root: str) -> dict:
    """Write the totals onto the next matters snapshot and count outcomes."""
    stored = read_snapshot(spark, matters_root)
    totals = counted_trust_deposits(stored, payments).persist()
    patched = patch_columns(stored, totals, ["id"], ["iolta_deposits_total"])
    version = write_snapshot(patched, matters_root)
    counts = totals.agg(
        F.count(F.lit(1)).alias("updated"),
        F.count_if(F.col("payments") == 0).alias("no_payment"),
    ).first()
    totals.unpersist()
    return {"version": version, "updated": counts["updated"], "no_payment": counts["no_payment"]}


# ---------------------------------------------------------------- address repair


def repair_addresses(
    submissions: DataFrame,
    intakes: DataFrame,
    min_form_time=params.REPAIR_MIN_FORM_TIME,
) -> DataFrame:
    """Forms whose street was overwritten by the city, with CRM addresses.

    The form's CRM id may be stored in short (15) or long (18) form, so the
    match is on the first 15 characters, case-sensitively, against each
    intake in its latest extract.
    """
    candidates = submissions.where(
        (F.col("form_filled_date") >= ntz_lit(min_form_time))
        & F.col("crm_intake_id").isNotNull()
        & F.col("street_address").isNotNull()
        & (F.col("street_address") == F.col("city"))
    ).select("id", "crm_intake_id", "street_address", "street_address_2", "city", "state",
             "zip_code")
    crm = first_per_key(
        latest_extract(intakes).withColumn("short_id", id15("id")),
        ["short_id"],
        [F.col("extracted_at").desc(), F.col("id")],
    ).select(
        "short_id",
        F.col("billing_street").alias("c_street"),
        F.col("billing_city").alias("c_city"),
        F.col("billing_state").alias("c_state"),
        F.col("billing_postal_code").alias("c_zip"),
        F.lit(True).alias("hit"),
    )
    j = candidates.join(crm, id15(candidates["crm_intake_id"]) == crm["short_id"], "left")
    matched = F.coalesce(F.col("hit"), F.lit(False))

    def pick(new, old):
        return F.when(matched, F.col(new)).otherwise(F.col(old)).alias(old)

    return j.select(
        "id",
        matched.alias("matched"),
        pick("c_street", "street_address"),
        F.when(matched, F.lit("")).otherwise(F.col("street_address_2")).alias("street_address_2"),
        pick("c_city", "city"),
        pick("c_state", "state"),
        pick("c_zip", "zip_code"),
    )


def repair_addresses_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair_addresses(
        loaders.table(spark, tables_dir, "submissions"), loaders.intakes(spark, tables_dir)
    )


ADDRESS_COLUMNS = ["street_address", "street_address_2", "city", "state", "zip_code"]


def run_repair_addresses(
    spark: SparkSession, intakes: DataFrame, submissions_root: str
) -> dict:
    """Patch repaired addresses onto the next submissions snapshot."""
    stored = read_snapshot(spark, submissions_root)
    fixes = repair_addresses(stored, intakes).persist()
    patched = patch_columns(stored, fixes.where("matched"), ["id"], ADDRESS_COLUMNS)
    version = write_snapshot(patched, submissions_root)
    c = fixes.agg(F.count_if("matched").alias("repaired"),
                  F.count_if(~F.col("matched")).alias("unmatched")).first()
    fixes.unpersist()
    return {"version": version, "repaired": c["repaired"], "unmatched": c["unmatched"]}


# ---------------------------------------------------------------- id backfill


def backfill_crm_ids(
    submissions: DataFrame,
    qualifications: DataFrame,
    start=params.BACKFILL_FORM_START,
    end=params.BACKFILL_FORM_END,
    min_created=params.BACKFILL_MIN_QUALIFICATION_TIME,
) -> DataFrame:
    """CRM intake and account ids for forms of a window.

    A qualification belongs to the form whose id, written in plain decimal,
    equals its submission id text exactly.  The first qualification by
    creation time, then id, sets both ids; a NULL account id is copied.
    """
    targets = submissions.where(
        F.col("form_filled_date").between(ntz_lit(start), ntz_lit(end))
    ).select("id", "crm_intake_id", "crm_account_id")
    quals = qualifications.where(
        F.col("intake_id").isNotNull()
        & F.col("submission_id").isNotNull()
        & (F.col("created_date") >= ntz_lit(min_created))
    )
    first = first_per_key(
        quals, ["submission_id"], [F.col("created_date").asc(), F.col("id").asc()]
    ).select(
        "submission_id",
        F.col("intake_id").alias("q_intake_id"),
        F.col("intake.client_id").alias("q_account_id"),
        F.lit(True).alias("hit"),
    )
    j = targets.join(first, targets["id"].cast("string") == first["submission_id"], "left")
    matched = F.coalesce(F.col("hit"), F.lit(False))
    return j.select(
        "id",
        matched.alias("matched"),
        F.when(matched, F.col("q_intake_id")).otherwise(F.col("crm_intake_id")).alias("crm_intake_id"),
        F.when(matched, F.col("q_account_id")).otherwise(F.col("crm_account_id")).alias("crm_account_id"),
    )


def backfill_crm_ids_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backfill_crm_ids(
        loaders.table(spark, tables_dir, "submissions"), loaders.qualifications(spark, tables_dir)
    )


def run_backfill_crm_ids(
    spark: SparkSession, qualifications: DataFrame, submissions_root: str
) -> dict:
    """Patch backfilled ids onto the next submissions snapshot."""
    stored = read_snapshot(spark, submissions_root)
    ids = backfill_crm_ids(stored, qualifications).persist()
    patched = patch_columns(stored, ids.where("matched"), ["id"],
                            ["crm_intake_id", "crm_account_id"])
    version = write_snapshot(patched, submissions_root)
    c = ids.agg(F.count_if("matched").alias("updated"),
                F.count_if(~F.col("matched")).alias("unmatched")).first()
    ids.unpersist()
    return {"version": version, "updated": c["updated"], "unmatched": c["unmatched"]}


# ---------------------------------------------------------------- reference SQL

TRUST_DEPOSITS_SQL = with_(SYNCED_MATTERS, TYPED_PAYMENTS) + """
, kept AS (
  SELECT * FROM latest_payments
  WHERE lower(status) IN ('completed', 'success') AND lower(invoice_type) = 'matter fee'
    AND payment_date IS NOT NULL
)
SELECT m.id, m.open_date,
  CASE WHEN count(k.id) = 0 THEN 0 ELSE sum(k.amount) END::DECIMAL(18,2) AS iolta_deposits_total
FROM synced_matters m
LEFT JOIN kept k ON k.matter_id = m.id AND k.payment_date <= last_day(m.open_date)
WHERE m.open_date >= DATE '2024-11-01'
GROUP BY m.id, m.open_date
"""

REPAIR_ADDRESSES_SQL = with_(LATEST_INTAKES) + """
SELECT s.id, i.id IS NOT NULL AS matched,
  CASE WHEN i.id IS NOT NULL THEN i.billing_street ELSE s.street_address END AS street_address,
  CASE WHEN i.id IS NOT NULL THEN '' ELSE s.street_address_2 END AS street_address_2,
  CASE WHEN i.id IS NOT NULL THEN i.billing_city ELSE s.city END AS city,
  CASE WHEN i.id IS NOT NULL THEN i.billing_state ELSE s.state END AS state,
  CASE WHEN i.id IS NOT NULL THEN i.billing_postal_code ELSE s.zip_code END AS zip_code
FROM submissions s
LEFT JOIN latest_intakes i ON left(i.id, 15) = left(s.crm_intake_id, 15)
WHERE s.form_filled_date >= TIMESTAMP '2024-10-01 05:56:58.541'
  AND s.crm_intake_id IS NOT NULL AND s.street_address IS NOT NULL
  AND s.street_address = s.city
"""

BACKFILL_CRM_IDS_SQL = f"""
WITH q AS (
  SELECT submission_id, intake_id, intake.client_id AS client_id
  FROM crm_qualifications
  WHERE intake_id IS NOT NULL AND submission_id IS NOT NULL
    AND {instant('created_date')} >= TIMESTAMP '2024-07-28 15:41:26.952'
  QUALIFY row_number() OVER (PARTITION BY submission_id
                             ORDER BY {instant('created_date')}, id) = 1
)
SELECT s.id, q.submission_id IS NOT NULL AS matched,
  CASE WHEN q.submission_id IS NOT NULL THEN q.intake_id ELSE s.crm_intake_id END AS crm_intake_id,
  CASE WHEN q.submission_id IS NOT NULL THEN q.client_id ELSE s.crm_account_id END AS crm_account_id
FROM submissions s LEFT JOIN q ON q.submission_id = CAST(s.id AS VARCHAR)
WHERE s.form_filled_date BETWEEN TIMESTAMP '2025-01-01 05:56:58.541'
                             AND TIMESTAMP '2025-01-31 05:56:58.541'
"""
