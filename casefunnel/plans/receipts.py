"""Monthly money: contracts signed, receipts per office, and fees still owed.

Ledgers are summed per matter or case and month before they meet other tables, so the
firm-wide trust matter and busy cases reach each join as one row a month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casefunnel import params
from casefunnel.functions.columns import MONEY_TYPE, in_lower, month_start, parse_money, trim_chars
from casefunnel.plans import loaders
from casefunnel.plans.forms import ASSIGN_OFFICE_SQL, office_rule, zip_offices
from casefunnel.plans.legacy import (
    ALLOCATE_BUNDLE_BY_SUFFIX_SQL,
    case_clients,
    completed_billing,
    contract_decisions,
    suffix_share,
    zero,
)
from casefunnel.plans.matters import CUTOVER_SIGNING_DATE_SQL, cutover_rule, synced_matters
from casefunnel.plans.patches import paid_payments
from casefunnel.plans.reference_sql import SYNCED_INTAKES, SYNCED_MATTERS, TYPED_PAYMENTS, with_
from casefunnel.plans.sync import sync_intakes


def money_sum(c) -> Column:
    """Exact sum that counts missing amounts as 0."""
    return F.coalesce(F.sum(c), zero()).cast(MONEY_TYPE)


# ---------------------------------------------------------------- fees owed at month end


def _monthly_states(records: DataFrame, *values: str) -> DataFrame:
    """The newest record of each id in every month that landed one."""
    landed = month_start(F.col("extracted_at").cast("date")).alias("month")
    newest = F.max_by(F.struct(*values), "extracted_at").alias("state")
    return records.groupBy("id", landed).agg(newest).select("id", "month", "state.*")


def _receipt_changes(payments: DataFrame) -> DataFrame:
    """(id, month, received): by how much each matter's known receipts change in a month.

    A later record of a payment takes back what the earlier one said, on whichever
    matter, and adds what it says itself.
    """
    counted = F.when(in_lower("status", params.PAID_STATUSES), F.col("amount"))
    states = _monthly_states(payments.withColumn("counted", counted), "matter_id", "counted")
    said = F.struct(F.col("matter_id").alias("id"), F.coalesce("counted", zero()).alias("received"))
    before = F.lag("said").over(Window.partitionBy("id").orderBy("month"))
    states = states.withColumn("said", said).withColumn("before", before)
    undone = F.struct(F.col("before.id").alias("id"), (-F.col("before.received")).cast(MONEY_TYPE).alias("received"))
    changes = states.select("month", F.explode(F.array("said", undone)).alias("change")).select("month", "change.*")
    return changes.where(F.col("id").isNotNull() & (F.col("received") != 0)).groupBy("id", "month").agg(
        F.sum("received").alias("received"))


def month_end_receivables(matters: DataFrame, payments: DataFrame) -> DataFrame:
    """Matters, contract totals, receipts and fees owed as known at the end of each month.

    ``matters`` and ``payments`` are all landed records, with every extract.  Only what
    had landed by a month's end counts for it, so a past month never changes.

    Each matter becomes a row per month in which something about it changed; the
    differences between those rows are summed per month and accumulated over the months.
    No matter is repeated for the months in which nothing happened.
    """
    totals = _monthly_states(matters, "contract_total").select(
        "id", "month", F.coalesce("contract_total", zero()).alias("total"))
    events = totals.join(_receipt_changes(payments), ["id", "month"], "full_outer")
    so_far = Window.partitionBy("id").orderBy("month")
    total = F.last("total", ignorenulls=True).over(so_far)
    received = F.coalesce(F.sum("received").over(so_far), zero())
    known = events.select("id", "month", total.alias("total"), received.alias("received")).where("total is not null")
    state = {
        "matters": F.lit(1), "contract_total": F.col("total"), "received": F.col("received"),
        "outstanding": F.greatest(F.col("total") - F.col("received"), zero()),
    }
    known = known.select("id", "month", *[value.alias(name) for name, value in state.items()])
    changes = known.select("month", *[
        (F.col(name) - F.coalesce(F.lag(name).over(so_far), F.lit(0))).alias(name) for name in state
    ]).groupBy("month").agg(*[F.sum(name).alias(name) for name in state])

    landed = matters.select(month_start(F.col("extracted_at").cast("date")).alias("month"))
    span = F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))
    months = landed.agg(span.alias("months")).select(F.explode("months").alias("month"))
    # One row a calendar month is left, so a single running window over all of them is small.
    running = Window.orderBy("month")
    return months.join(changes, "month", "left").select(
        "month", F.sum("matters").over(running).cast("bigint").alias("matters"),
        *[F.sum(name).over(running).cast(MONEY_TYPE).alias(name) for name in state if name != "matters"],
    )


def month_end_receivables_from(spark: SparkSession, d: str) -> DataFrame:
    return month_end_receivables(loaders.matters(spark, d), loaders.payments(spark, d))


# ---------------------------------------------------------------- contracts signed per month


def monthly_contract_value(
    decisions: DataFrame, case_numbers: DataFrame, cases: DataFrame, archive: DataFrame, matters: DataFrame
) -> DataFrame:
    """Number and value of contracts per record system and signing month.

    A case number that a consultation decision signed isn't counted again from the
    ``archive`` of older contracts.  A contract without a signing date takes the day its
    case was first created.
    """
    number = F.col("case_number")
    numbers = case_numbers.select(F.col("contract_id").alias("id"), "case_number").distinct()
    decided = contract_decisions(decisions).join(numbers, "id", "left").select(
        F.lit("decision").alias("system"), "case_number", "signing_date",
        suffix_share("contract_price", number).alias("price"))
    listed = archive.withColumnRenamed("case_identifier", "case_number").join(
        decided.select("case_number"), "case_number", "left_anti"
    ).select(F.lit("list").alias("system"), "case_number", "signing_date",
             parse_money("contract_total").alias("price"))
    created = cases.groupBy(trim_chars("case_number_identifier", "-").alias("case_number")).agg(
        F.min("created_at").cast("date").alias("created"))
    legacy = decided.unionByName(listed).join(created, "case_number", "left").select(
        "system", F.coalesce("signing_date", "created").alias("signed"), "price")
    signed = cutover_rule(F.col("intake_signed_date"), F.col("open_date"), F.col("open_date"))
    crm = matters.select(F.lit("matter").alias("system"), signed.alias("signed"), F.col("contract_total").alias("price"))
    return legacy.unionByName(crm).groupBy("system", month_start("signed").alias("month")).agg(
        F.count(F.lit(1)).alias("contracts"), money_sum("price").alias("contract_value"))


def monthly_contract_value_from(spark: SparkSession, d: str) -> DataFrame:
    tables = [loaders.table(spark, d, name) for name in ("decisions", "case_numbers", "cases", "legacy_contracts")]
    return monthly_contract_value(*tables, synced_matters(spark, d))


# ---------------------------------------------------------------- receipts per office


def _one_office(df: DataFrame, office_zips: DataFrame, zip_col: str, when: str) -> DataFrame:
    """(id, office_code): the first office in the alphabet that served the zip, else the virtual one."""
    served = F.array_min(F.transform("offices", lambda code: F.nullif(
        office_rule(code, F.col(when)), F.lit(params.VIRTUAL_OFFICE))))
    return zip_offices(df, office_zips, zip_col).select(
        "id", F.coalesce(served, F.lit(params.VIRTUAL_OFFICE)).alias("office_code"))


def monthly_office_receipts(
    cases: DataFrame, people: DataFrame, billing: DataFrame, matters: DataFrame, intakes: DataFrame,
    payments: DataFrame, office_zips: DataFrame,
) -> DataFrame:
    """Money received per office and month in the legacy billing and in the CRM.

    The office serves the client's own zip code: that of the client's record for a case,
    and of the intake for a matter.
    """
    homes = people.select(F.col("id").alias("client_id"), "zip_mailing")
    files = case_clients(cases).withColumnRenamed("case_id", "id").join(homes, "client_id", "left")
    bills = completed_billing(billing).groupBy(
        F.col("case_id").alias("id"), month_start("paid_on").alias("month")).agg(F.sum("amount").alias("legacy"))
    legacy = bills.join(_one_office(files, office_zips, "zip_mailing", "created_at"), "id")

    leads = intakes.select(F.col("id").alias("intake_id"), "client_billing_postal_code")
    opened = matters.select("id", "intake_id", "open_date").join(leads, "intake_id", "left")
    paid = paid_payments(payments).groupBy(
        F.col("matter_id").alias("id"), month_start("payment_date").alias("month")).agg(F.sum("amount").alias("crm"))
    crm = paid.join(_one_office(opened, office_zips, "client_billing_postal_code", "open_date"), "id")
    return legacy.drop("id").unionByName(crm.drop("id"), allowMissingColumns=True).groupBy("office_code", "month").agg(
        money_sum("legacy").alias("legacy_received"), money_sum("crm").alias("crm_received"))


def monthly_office_receipts_from(spark: SparkSession, d: str) -> DataFrame:
    return monthly_office_receipts(
        *[loaders.table(spark, d, name) for name in ("cases", "people", "billing")],
        synced_matters(spark, d), sync_intakes(loaders.intakes(spark, d)), loaders.payments(spark, d),
        loaders.table(spark, d, "office_zips"))


# ---------------------------------------------------------------- reference SQL

MONTH_END_RECEIVABLES_SQL = with_(TYPED_PAYMENTS) + """
, months AS (
  SELECT unnest(generate_series(date_trunc('month', min(extracted_at)),
                                date_trunc('month', max(extracted_at)), INTERVAL 1 MONTH)) AS m
  FROM crm_matters
),
known_matters AS (
  SELECT m, id, coalesce(contract_total, 0)::DECIMAL(18,2) AS total
  FROM months JOIN crm_matters ON extracted_at < m + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m, id ORDER BY extracted_at DESC) = 1
),
known_payments AS (
  SELECT m, matter_id, amount, status
  FROM months JOIN typed_payments ON extracted_at < m + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m, id ORDER BY extracted_at DESC) = 1
),
paid AS (SELECT m, matter_id AS id, sum(amount) AS paid FROM known_payments
         WHERE lower(status) IN ('completed', 'success') GROUP BY ALL)
SELECT m::DATE AS month, count(*)::BIGINT AS matters, sum(total)::DECIMAL(18,2) AS contract_total,
       coalesce(sum(paid), 0)::DECIMAL(18,2) AS received,
       sum(greatest(total - coalesce(paid, 0), 0))::DECIMAL(18,2) AS outstanding
FROM known_matters LEFT JOIN paid USING (m, id) GROUP BY m
"""

MONTHLY_CONTRACT_VALUE_SQL = f"""
WITH shares AS (SELECT DISTINCT * FROM ({ALLOCATE_BUNDLE_BY_SUFFIX_SQL})),
signed AS ({CUTOVER_SIGNING_DATE_SQL}),
contracts AS (
  SELECT 'decision' AS system, s.case_number, d.signing_date, s.price
  FROM shares s JOIN decisions d ON d.id = s.decision_id
  UNION ALL
  SELECT 'list', case_identifier, signing_date,
         TRY_CAST(replace(replace(contract_total, '$', ''), ',', '') AS DECIMAL(18,2))
  FROM legacy_contracts l
  WHERE NOT EXISTS (SELECT 1 FROM shares s WHERE s.case_number = l.case_identifier)
),
dated AS (
  SELECT system, price, coalesce(signing_date, (
    SELECT min(created_at) FROM cases
    WHERE trim(case_number_identifier, '-') = contracts.case_number)::DATE) AS signed_on
  FROM contracts
  UNION ALL
  SELECT 'matter', b.contract_total, signing_date
  FROM signed JOIN ({with_(SYNCED_MATTERS)} SELECT id AS matter_id, contract_total FROM synced_matters) b
  USING (matter_id)
)
SELECT system, date_trunc('month', signed_on)::DATE AS month, count(*)::BIGINT AS contracts,
       coalesce(sum(price), 0)::DECIMAL(18,2) AS contract_value
FROM dated GROUP BY ALL
"""

# The office rule's own SQL runs over files that stand in for the web forms it names.
MONTHLY_OFFICE_RECEIPTS_SQL = with_(SYNCED_MATTERS, SYNCED_INTAKES, TYPED_PAYMENTS) + f"""
, files AS (
  SELECT 'case' || c.id AS id, p.zip_mailing AS zip_code, c.created_at AS form_filled_date
  FROM cases c LEFT JOIN people p ON p.id = TRY_CAST(json_extract_string(c.client, '$.id') AS BIGINT)
  UNION ALL
  SELECT 'matter' || m.id, i.client_billing_postal_code, m.open_date
  FROM synced_matters m LEFT JOIN synced_intakes i ON i.id = m.intake_id
),
offices AS (
  SELECT submission_id AS id, coalesce(min(nullif(office_code, 'VIRTUAL')), 'VIRTUAL') AS office_code
  FROM ({ASSIGN_OFFICE_SQL.replace("submissions", "files")}) GROUP BY 1
),
received AS (
  SELECT 'case' || case_id AS id, paid_on AS day, amount::DECIMAL(18,2) AS legacy, 0 AS crm
  FROM billing WHERE payment_status = 'COMPLETED'
  UNION ALL
  SELECT 'matter' || matter_id, payment_date, 0, amount
  FROM latest_payments WHERE lower(status) IN ('completed', 'success')
)
SELECT office_code, date_trunc('month', day)::DATE AS month,
       coalesce(sum(legacy), 0)::DECIMAL(18,2) AS legacy_received,
       coalesce(sum(crm), 0)::DECIMAL(18,2) AS crm_received
FROM received JOIN offices USING (id) GROUP BY ALL
"""
