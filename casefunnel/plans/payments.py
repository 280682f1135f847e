"""Measures over the CRM payment ledger and the landing jobs of the exports.

Each payment id counts once, in its latest extract.  Aggregations run with
map-side partial aggregation, so the firm-wide trust matter, which carries
a large share of all payments, is summed per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casefunnel import params
from casefunnel.operators.dedup import latest_extract
from casefunnel.plans import loaders
from casefunnel.plans.patches import paid_payments
from casefunnel.sources import crm
from casefunnel.sources.snapshots import write_snapshot
from casefunnel.plans.reference_sql import TYPED_PAYMENTS, instant, day, with_


def monthly_payment_totals(payments: DataFrame) -> DataFrame:
    """Count and amount per payment month, status and invoice type."""
    return (
        latest_extract(payments)
        .where(F.col("payment_date").isNotNull())
        .groupBy(F.trunc("payment_date", "month").alias("month"), "status", "invoice_type")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(18,2)").alias("amount"))
    )


def monthly_payment_totals_from(spark: SparkSession, d: str) -> DataFrame:
    return monthly_payment_totals(loaders.payments(spark, d))


def late_landed_payments(payments: DataFrame, days: int = params.LATE_LANDING_DAYS) -> DataFrame:
    """Payments first landed more than ``days`` days after their date.

    One aggregation per id yields both the first landing time and the
    latest record's fields.
    """
    per_id = payments.groupBy("id").agg(
        F.min("extracted_at").alias("first_landed"),
        F.max(F.struct("extracted_at", "payment_date", "matter_id")).alias("latest"),
    )
    pd_ = F.col("latest.payment_date")
    limit = F.date_add(pd_, days).cast("timestamp")
    return per_id.where(pd_.isNotNull() & (F.col("first_landed") > limit)).select(
        "id",
        F.col("latest.matter_id").alias("matter_id"),
        pd_.alias("payment_date"),
        "first_landed",
        F.datediff(F.to_date("first_landed"), pd_).cast("int").alias("lag_days"),
    )


def late_landed_payments_from(spark: SparkSession, d: str) -> DataFrame:
    return late_landed_payments(loaders.payments(spark, d))


def top_matters_by_payments(payments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` matters with the most completed payments.

    ``orderBy().limit()`` runs as a distributed top-k: each task keeps its
    best ``k`` rows and only those reach the final ranking.
    """
    per_matter = (
        paid_payments(payments)
        .where(F.col("matter_id").isNotNull())
        .groupBy("matter_id")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(18,2)").alias("amount"))
    )
    top = per_matter.orderBy(F.col("payments").desc(), F.col("matter_id").asc()).limit(k)
    w = Window.orderBy(F.col("payments").desc(), F.col("matter_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "matter_id", "payments",
                      "amount")


def top_matters_by_payments_from(spark: SparkSession, d: str) -> DataFrame:
    return top_matters_by_payments(loaders.payments(spark, d))


def payment_amount_quantiles(payments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of completed amounts per invoice type."""
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        paid_payments(payments)
        .where(F.col("amount").isNotNull())
        .groupBy("invoice_type")
        .agg(q.alias("q"))
        .select("invoice_type", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def payment_amount_quantiles_from(spark: SparkSession, d: str) -> DataFrame:
    return payment_amount_quantiles(loaders.payments(spark, d))


# ---------------------------------------------------------------- landing jobs


def land_crm_payments_from(spark: SparkSession, d: str) -> DataFrame:
    return crm.land_payments(loaders.table(spark, d, "crm_payments"))[0]


def land_crm_intakes_from(spark: SparkSession, d: str) -> DataFrame:
    return crm.land_intakes(loaders.table(spark, d, "crm_intakes"))[0]


def land_crm_matters_from(spark: SparkSession, d: str) -> DataFrame:
    return crm.land_matters(loaders.table(spark, d, "crm_matters"))[0]


LANDERS = {
    "crm_payments": crm.land_payments,
    "crm_intakes": crm.land_intakes,
    "crm_matters": crm.land_matters,
}


def run_landing(raw: DataFrame, kind: str, table_root: str, quarantine_root: str) -> dict:
    """Write the typed table and its quarantine as matching versions."""
    typed, rejected = LANDERS[kind](raw)
    version = write_snapshot(typed, table_root)
    write_snapshot(rejected, quarantine_root, version)
    return {"version": version}


# ---------------------------------------------------------------- reference SQL


MONTHLY_PAYMENT_TOTALS_SQL = with_(TYPED_PAYMENTS) + """
SELECT date_trunc('month', payment_date)::DATE AS month, status, invoice_type,
       count(*)::BIGINT AS payments, sum(amount)::DECIMAL(18,2) AS amount
FROM latest_payments WHERE payment_date IS NOT NULL GROUP BY ALL
"""

LATE_LANDED_PAYMENTS_SQL = with_(TYPED_PAYMENTS) + """
, f AS (SELECT id, min(extracted_at) AS first_landed FROM crm_payments GROUP BY id)
SELECT l.id, l.matter_id, l.payment_date, f.first_landed,
  (CAST(timezone('UTC', f.first_landed) AS DATE) - l.payment_date)::INTEGER AS lag_days
FROM latest_payments l JOIN f USING (id)
WHERE l.payment_date IS NOT NULL
  AND timezone('UTC', f.first_landed) > CAST(l.payment_date + INTERVAL 7 DAY AS TIMESTAMP)
"""

TOP_MATTERS_BY_PAYMENTS_SQL = with_(TYPED_PAYMENTS) + """
, t AS (
  SELECT matter_id, count(*)::BIGINT AS payments, sum(amount)::DECIMAL(18,2) AS amount
  FROM latest_payments
  WHERE lower(status) IN ('completed', 'success') AND matter_id IS NOT NULL
  GROUP BY matter_id
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY payments DESC, matter_id)::INTEGER AS rank, matter_id,
         payments, amount FROM t
) WHERE rank <= 10
"""

_LAND_PAYMENTS = f"""
SELECT DISTINCT ON (id, extracted_at) id, matter_id, amount::DECIMAL(18,2) AS amount,
  {day('payment_date')} AS payment_date, status, invoice_type, extracted_at
FROM crm_payments
WHERE payment_date IS NULL OR {day('payment_date')} IS NOT NULL
"""
LAND_CRM_PAYMENTS_SQL = _LAND_PAYMENTS

LAND_CRM_INTAKES_SQL = f"""
SELECT DISTINCT ON (id, extracted_at)
  id, name, {instant('created_date')} AS created_date, created_by, qa_status, qa_id, qa,
  client_name, phone, client, client_age, {instant('scheduled_date')} AS scheduled_date, status,
  strategist_id, strategist, strategist_status, analyst_status, matter_id,
  CASE WHEN matter IS NOT NULL THEN struct_pack(contract_total :=
       matter.contract_total::DECIMAL(18,2)) END AS matter,
  down_payment_total::DECIMAL(18,2) AS down_payment_total,
  down_payment_paid::DECIMAL(18,2) AS down_payment_paid, dnq, dnq_reason, modified_by,
  {instant('modified_date')} AS modified_date, {instant('signed_date')} AS signed_date,
  case_type, refund_requested, contract_status, not_converted_reason,
  {instant('converted_date')} AS converted_date, source, referrer, billing_street,
  billing_city, billing_state, billing_postal_code, extracted_at
FROM crm_intakes
WHERE created_date IS NOT NULL AND {instant('created_date')} IS NOT NULL
  AND (scheduled_date IS NULL OR {instant('scheduled_date')} IS NOT NULL)
  AND (modified_date IS NULL OR {instant('modified_date')} IS NOT NULL)
  AND (signed_date IS NULL OR {instant('signed_date')} IS NOT NULL)
  AND (converted_date IS NULL OR {instant('converted_date')} IS NOT NULL)
"""

LAND_CRM_MATTERS_SQL = f"""
SELECT DISTINCT ON (id, extracted_at)
  id, name, intake_id,
  CASE WHEN intake IS NOT NULL THEN struct_pack(
    name := intake.name, signed_date := {instant('intake.signed_date')},
    down_payment_total := intake.down_payment_total::DECIMAL(18,2),
    down_payment_paid := intake.down_payment_paid::DECIMAL(18,2),
    strategist_id := intake.strategist_id, coordinator_id := intake.coordinator_id,
    scheduled_date := {instant('intake.scheduled_date')}, source := intake.source) END AS intake,
  {day('open_date')} AS open_date, client_name,
  CASE WHEN client IS NOT NULL THEN struct_pack(
    legacy_id := client.legacy_id, client_number := client.client_number,
    dob := {day('client.dob')}, phone := client.phone, email := client.email,
    address := client.address, birth_country := client.birth_country,
    country := client.country) END AS client,
  display_name, department, case_type, case_sub_type, sub_sub_type, status,
  contract_total::DECIMAL(18,2) AS contract_total, fee_paid::DECIMAL(18,2) AS fee_paid,
  filing_fee_total::DECIMAL(18,2) AS filing_fee_total,
  filing_fee_paid::DECIMAL(18,2) AS filing_fee_paid, created_by_id,
  {instant('created_date')} AS created_date, extracted_at
FROM crm_matters
WHERE (open_date IS NULL OR {day('open_date')} IS NOT NULL)
  AND (client.dob IS NULL OR {day('client.dob')} IS NOT NULL)
  AND (intake.signed_date IS NULL OR {instant('intake.signed_date')} IS NOT NULL)
  AND (intake.scheduled_date IS NULL OR {instant('intake.scheduled_date')} IS NOT NULL)
  AND (created_date IS NULL OR {instant('created_date')} IS NOT NULL)
"""
