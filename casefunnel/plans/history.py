"""Past states of CRM records, and reports that depend on what was known when.

A matter's history holds each state with the time it held, so a report can be
repeated as known on an earlier day.  Receipts are credited to whoever held the matter
then, and months already reported are compared with what is known of them now.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casefunnel import params
from casefunnel.functions.columns import MONEY_TYPE, in_lower
from casefunnel.operators.dedup import first_per_key
from casefunnel.plans import loaders
from casefunnel.plans.patches import paid_payments
from casefunnel.plans.reference_sql import MATTER_FIELDS, SYNCED_MATTERS, TYPED_PAYMENTS, with_
from casefunnel.plans.sync import accepted_states, sync_matters
from casefunnel.schemas import MATTER_SYNC_COLUMNS

# ---------------------------------------------------------------- states


def state_history(records: DataFrame, at: str = "extracted_at") -> DataFrame:
    """Each state of an ``id`` with ``valid_from`` and ``valid_to`` (NULL: still valid).

    A state is an unbroken run of records, in order of ``at``, that agree in every other
    column; copies and the order of landing make no difference.  Records without a time
    tell of no state.
    """
    fields = [c for c in records.columns if c not in ("id", at)]
    in_time = Window.partitionBy("id").orderBy(at)
    seen = records.where(F.col(at).isNotNull()).groupBy("id", at).agg(F.max(F.struct(*fields)).alias("state"))
    begins = ~F.col("state").eqNullSafe(F.col("before"))
    starts = seen.withColumn("before", F.lag("state").over(in_time)).where(begins)
    return starts.select(
        "id", "state.*", F.col(at).alias("valid_from"), F.lead(at).over(in_time).alias("valid_to"))


def as_known(history: DataFrame, instant: dt.datetime | Column) -> DataFrame:
    """The table as it was at an instant, without the validity columns."""
    at = F.lit(instant)
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(valid).drop("valid_from", "valid_to")


def matter_history(landed: DataFrame) -> DataFrame:
    """All states of the matters that a sync accepts."""
    return state_history(accepted_states(landed))


def matter_history_from(spark: SparkSession, d: str) -> DataFrame:
    return matter_history(loaders.matters(spark, d))


# ---------------------------------------------------------------- receipts by strategist


def strategist_receipts(history: DataFrame, payments: DataFrame) -> DataFrame:
    """Money received per month and strategist who held the matter at the end of the payment's day.

    A payment before the matter's first state counts for that state.  Payments are summed
    per matter and day first, so a matter with very many of them joins as one row a day.
    """
    daily = paid_payments(payments).where(F.col("payment_date").isNotNull()).groupBy("matter_id", "payment_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    first = F.lag("valid_from").over(Window.partitionBy("id").orderBy("valid_from")).isNull()
    held = history.select("id", F.col("strategy_specialist").alias("strategist_id"), "valid_to",
                          F.when(~first, F.col("valid_from")).alias("held_from"))
    day_end = F.date_add("payment_date", 1).cast("timestamp")
    then = (F.col("held_from").isNull() | (F.col("held_from") < day_end)) & (
        F.col("valid_to").isNull() | (F.col("valid_to") >= day_end))
    return daily.join(held, (F.col("matter_id") == F.col("id")) & then).groupBy(
        "strategist_id", F.trunc("payment_date", "month").alias("month")
    ).agg(F.sum("n").alias("payments"), F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_TYPE).alias("received"))


def strategist_receipts_from(spark: SparkSession, d: str) -> DataFrame:
    return strategist_receipts(matter_history_from(spark, d), loaders.payments(spark, d))


# ---------------------------------------------------------------- restated months


def monthly_receipts_restatements(payments: DataFrame) -> DataFrame:
    """Months of receipts that looked different at a later month's end, with both totals.

    Each payment is followed from month end to month end.  Where it changes, the difference
    counts for the month it was paid in; totals are running sums of differences, so no
    month's ledger is added up twice.
    """
    paid = in_lower(F.col("status"), params.PAID_STATUSES) & F.col("payment_date").isNotNull()
    known = first_per_key(
        payments.where(F.col("extracted_at").isNotNull()).withColumn("report_month", F.trunc("extracted_at", "month")),
        ["id", "report_month"], [F.col("extracted_at").desc()],
    ).select("id", "report_month", F.struct(
        F.when(paid, F.trunc("payment_date", "month")).alias("month"),
        F.when(paid, F.coalesce("amount", F.lit(0))).otherwise(0).cast(MONEY_TYPE).alias("amount"),
    ).alias("new"))
    old = F.lag("new").over(Window.partitionBy("id").orderBy("report_month"))
    same = F.col("new.month").eqNullSafe(F.col("old.month"))
    before = F.coalesce("old.amount", F.lit(0).cast(MONEY_TYPE))
    changes = F.when(same, F.array(F.struct("new.month", (F.col("new.amount") - before).alias("amount")))).otherwise(
        F.array(F.struct("new.month", F.col("new.amount").alias("amount")),
                F.struct(F.col("old.month").alias("month"), (-before).alias("amount"))))
    differences = (
        known.withColumn("old", old).select("report_month", F.explode(changes).alias("change"))
        .where("change.amount != 0 and change.month is not null")
        .groupBy(F.col("change.month").alias("payment_month"), "report_month")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("change.amount").alias("difference"))
    )
    so_far = F.sum("difference").over(Window.partitionBy("payment_month").orderBy("report_month"))
    return differences.withColumn("new_total", so_far).where("report_month > payment_month").select(
        "payment_month", "report_month", "payments",
        (F.col("new_total") - F.col("difference")).cast(MONEY_TYPE).alias("previous_total"),
        F.col("new_total").cast(MONEY_TYPE).alias("new_total"))


def monthly_receipts_restatements_from(spark: SparkSession, d: str) -> DataFrame:
    return monthly_receipts_restatements(loaders.payments(spark, d))


# ---------------------------------------------------------------- account statements


def matter_account_statement(matters: DataFrame, payments: DataFrame) -> DataFrame:
    """Each payment of a matter in order, with the total paid so far and the balance left.

    Entries are numbered and summed within a day; what came before a day is one row per
    matter and day.  So a matter with a large share of all payments is spread over its days.
    """
    contracts = matters.select(F.col("id").alias("matter_id"), "contract_total")
    paid = paid_payments(payments).where(F.col("amount").isNotNull()).join(contracts, "matter_id").select(
        "matter_id", F.col("id").alias("payment_id"), "payment_date", "amount", "contract_total")
    earlier = Window.partitionBy("of").orderBy(F.col("day").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    days = paid.groupBy(F.col("matter_id").alias("of"), F.col("payment_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
    days = days.select("of", "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("n", "total")])
    in_day = Window.partitionBy("matter_id", "payment_date").orderBy("payment_id")
    to_date = (F.col("total") + F.sum("amount").over(in_day)).cast(MONEY_TYPE)
    same_day = (F.col("matter_id") == F.col("of")) & F.col("payment_date").eqNullSafe(F.col("day"))
    return paid.join(days, same_day).select(
        "matter_id", (F.col("n") + F.row_number().over(in_day)).alias("entry"), "payment_id", "payment_date", "amount",
        to_date.alias("paid_to_date"), (F.col("contract_total") - to_date).cast(MONEY_TYPE).alias("balance"))


def matter_account_statement_from(spark: SparkSession, d: str) -> DataFrame:
    return matter_account_statement(sync_matters(loaders.matters(spark, d)), loaders.payments(spark, d))


# ---------------------------------------------------------------- reference SQL

_STATE = f"row({', '.join(MATTER_SYNC_COLUMNS)})"
_HISTORY = f"""
matter_states AS (SELECT {MATTER_FIELDS}, extracted_at FROM accepted_matters),
state_starts AS (
  SELECT * FROM matter_states
  QUALIFY {_STATE} IS DISTINCT FROM lag({_STATE}) OVER (PARTITION BY id ORDER BY extracted_at)
),
matter_history AS (
  SELECT * EXCLUDE (extracted_at), extracted_at AS valid_from,
         lead(extracted_at) OVER (PARTITION BY id ORDER BY extracted_at) AS valid_to
  FROM state_starts
)"""

MATTER_HISTORY_SQL = with_(SYNCED_MATTERS, _HISTORY) + "SELECT * FROM matter_history"

STRATEGIST_RECEIPTS_SQL = with_(SYNCED_MATTERS, _HISTORY, TYPED_PAYMENTS) + """
, credited AS (
  SELECT p.id, p.payment_date, p.amount, h.strategy_specialist
  FROM latest_payments p JOIN matter_history h ON h.id = p.matter_id
  WHERE lower(p.status) IN ('completed', 'success') AND p.payment_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY
    timezone('UTC', h.valid_from) < p.payment_date + INTERVAL 1 DAY DESC,
    CASE WHEN timezone('UTC', h.valid_from) < p.payment_date + INTERVAL 1 DAY THEN h.valid_from END DESC,
    h.valid_from) = 1
)
SELECT strategy_specialist AS strategist_id, date_trunc('month', payment_date)::DATE AS month,
       count(*) AS payments, sum(coalesce(amount, 0))::DECIMAL(18,2) AS received
FROM credited GROUP BY ALL
"""

MONTHLY_RECEIPTS_RESTATEMENTS_SQL = with_(TYPED_PAYMENTS) + """
, bounds AS (
  SELECT date_trunc('month', min(timezone('UTC', extracted_at))) AS lo,
         date_trunc('month', max(timezone('UTC', extracted_at))) AS hi FROM typed_payments
),
months AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS m FROM bounds),
known AS (
  SELECT p.*, m FROM typed_payments p JOIN months ON timezone('UTC', extracted_at) < m + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY id, m ORDER BY extracted_at DESC) = 1
),
parts AS (
  SELECT id, m, date_trunc('month', payment_date) AS pm, amount FROM known
  WHERE lower(status) IN ('completed', 'success') AND payment_date IS NOT NULL AND coalesce(amount, 0) <> 0
),
moved AS (SELECT id, m + INTERVAL 1 MONTH AS m, pm, amount FROM parts),
compared AS (
  SELECT pm, m, coalesce(a.amount, 0) AS now, coalesce(b.amount, 0) AS before
  FROM parts a FULL JOIN moved b USING (id, m, pm)
)
SELECT pm::DATE AS payment_month, m::DATE AS report_month, count(*) FILTER (now <> before) AS payments,
       sum(before)::DECIMAL(18,2) AS previous_total, sum(now)::DECIMAL(18,2) AS new_total
FROM compared WHERE m > pm AND m <= (SELECT hi FROM bounds)
GROUP BY ALL HAVING count(*) FILTER (now <> before) > 0
"""

MATTER_ACCOUNT_STATEMENT_SQL = with_(SYNCED_MATTERS, TYPED_PAYMENTS) + """
, entries AS (
  SELECT m.id AS matter_id, row_number() OVER w AS entry, p.id AS payment_id, p.payment_date, p.amount,
         sum(p.amount) OVER (w ROWS UNBOUNDED PRECEDING)::DECIMAL(18,2) AS paid_to_date, m.contract_total
  FROM latest_payments p JOIN synced_matters m ON m.id = p.matter_id
  WHERE lower(p.status) IN ('completed', 'success') AND p.amount IS NOT NULL
  WINDOW w AS (PARTITION BY m.id ORDER BY p.payment_date NULLS LAST, p.id)
)
SELECT * EXCLUDE (contract_total), (contract_total - paid_to_date)::DECIMAL(18,2) AS balance FROM entries
"""
