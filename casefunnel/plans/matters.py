"""Fields and measures derived from the synced matters table.

Every function takes the matters snapshot (the output of the matter sync)
so that it runs on whatever version a job has written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casefunnel import params
from casefunnel.functions.columns import (
    MONEY_TYPE,
    age_years,
    cap_amount,
    case_number_from_name,
    full_name,
    local_date,
    local_time,
    ntz_lit,
    strip_version_suffix,
)
from casefunnel.plans import loaders
from casefunnel.plans.patches import paid_payments
from casefunnel.plans.sync import sync_matters
from casefunnel.plans.reference_sql import SYNCED_MATTERS, TYPED_PAYMENTS, with_


def zero():
    return F.lit(0).cast(MONEY_TYPE)


def synced_matters(spark: SparkSession, d: str) -> DataFrame:
    return sync_matters(loaders.matters(spark, d))


def department_rule(blank_is_missing: bool):
    """Stated department, else VAWA is Family, T and U visas are Removal.

    With ``blank_is_missing`` an empty department is inferred over too.
    """
    dept = F.col("department")
    stated = (dept.isNotNull() & (dept != "")) if blank_is_missing else dept.isNotNull()
    inferred = (
        F.when(F.col("case_type") == "VAWA", F.lit(params.FAMILY))
        .when((F.col("case_sub_type") == "T-visa") | F.col("case_sub_type").startswith("U-visa"),
              F.lit(params.REMOVAL))
    )
    return F.when(stated, dept).otherwise(inferred)


def infer_department(matters: DataFrame) -> DataFrame:
    return matters.select(
        F.col("id").alias("matter_id"),
        department_rule(False).alias("department_kept"),
        department_rule(True).alias("department_inferred"),
    )


def infer_department_from(spark: SparkSession, d: str) -> DataFrame:
    return infer_department(synced_matters(spark, d))


def attorney_rule(department, family=params.FAMILY_ATTORNEY, removal=params.REMOVAL_ATTORNEY):
    return F.when(department == params.FAMILY, F.lit(family)).when(
        department == params.REMOVAL, F.lit(removal)
    )


def assign_attorney(matters: DataFrame, family: str = params.FAMILY_ATTORNEY,
                    removal: str = params.REMOVAL_ATTORNEY) -> DataFrame:
    return matters.select(
        F.col("id").alias("matter_id"),
        attorney_rule(department_rule(True), family, removal).alias("assigned_attorney"),
    )


def assign_attorney_from(spark: SparkSession, d: str) -> DataFrame:
    return assign_attorney(synced_matters(spark, d))


def cutover_rule(signed_ts, open_date, after, cutover=params.CUTOVER_DATE):
    """The local signing date before the cut-over, ``after`` otherwise."""
    before = (local_time(signed_ts) < ntz_lit(cutover)) & (
        open_date < F.lit(cutover)
    )
    return F.when(F.coalesce(before, F.lit(False)), local_date(signed_ts)).otherwise(after)


def cutover_signing_date(matters: DataFrame) -> DataFrame:
    return matters.select(
        F.col("id").alias("matter_id"),
        cutover_rule(F.col("intake_signed_date"), F.col("open_date"), F.col("open_date"))
        .alias("signing_date"),
    )


def cutover_signing_date_from(spark: SparkSession, d: str) -> DataFrame:
    return cutover_signing_date(synced_matters(spark, d))


def case_number_from_display_name(matters: DataFrame) -> DataFrame:
    return matters.select(F.col("id").alias("matter_id"),
                          case_number_from_name("display_name").alias("case_number"))


def case_number_from_display_name_from(spark: SparkSession, d: str) -> DataFrame:
    return case_number_from_display_name(synced_matters(spark, d))


def strip_version_suffix_query(matters: DataFrame) -> DataFrame:
    return matters.select(F.col("id").alias("matter_id"),
                          strip_version_suffix("case_sub_type").alias("case_type"))


def strip_version_suffix_from(spark: SparkSession, d: str) -> DataFrame:
    return strip_version_suffix_query(synced_matters(spark, d))


def client_age_years(matters: DataFrame, as_of: dt.date = params.AGE_AS_OF) -> DataFrame:
    return matters.select(F.col("id").alias("matter_id"), age_years("client_dob", as_of).alias("age"))


def client_age_years_from(spark: SparkSession, d: str) -> DataFrame:
    return client_age_years(synced_matters(spark, d))


def matter_status_flags(matters: DataFrame) -> DataFrame:
    return matters.select(
        F.col("id").alias("matter_id"),
        F.col("client_legacy_id").isNotNull().alias("legacy_case"),
        F.upper("status").alias("case_status"),
    )


def matter_status_flags_from(spark: SparkSession, d: str) -> DataFrame:
    return matter_status_flags(synced_matters(spark, d))


def progress_columns():
    """(collected, remaining): the paid deposit capped at the amount due,
    and what is left of it; NULL amounts count as 0."""
    due = F.coalesce(F.col("initial_deposit_total"), zero())
    collected = cap_amount("initial_deposit_paid", "initial_deposit_total")
    return (collected.cast(MONEY_TYPE).alias("collected"),
            (due - collected).cast(MONEY_TYPE).alias("remaining"))


def deposit_progress(matters: DataFrame) -> DataFrame:
    return matters.select(F.col("id").alias("matter_id"), "open_date", *progress_columns())


def deposit_progress_matters(matters: DataFrame) -> DataFrame:
    return matters.select(F.col("id").alias("matter_id"), *progress_columns())


def deposit_progress_matters_from(spark: SparkSession, d: str) -> DataFrame:
    return deposit_progress_matters(synced_matters(spark, d))


def overdue_deposit_balances(
    matters: DataFrame, as_of: dt.date = params.OVERDUE_AS_OF,
    min_days: int = params.OVERDUE_MIN_DAYS,
) -> DataFrame:
    """Matters open at least ``min_days`` whose deposit is not fully collected."""
    p = deposit_progress(matters)
    days = F.datediff(F.lit(as_of), F.col("open_date"))
    return p.where((F.col("remaining") > 0) & F.col("open_date").isNotNull() & (days >= min_days)).select(
        "matter_id", "open_date", "remaining", days.cast("int").alias("days_open")
    )


def overdue_deposit_balances_from(spark: SparkSession, d: str) -> DataFrame:
    return overdue_deposit_balances(synced_matters(spark, d))


# ---------------------------------------------------------------- links to web forms


def forms_per_phone(submissions: DataFrame, carry: dict[str, Column] | None = None) -> DataFrame:
    """(phone, highest form id, form count) per exact phone text, plus the
    ``carry`` columns of that highest-id form.

    A placeholder number shared by thousands of forms becomes one row here,
    before any join, so it can neither skew a join nor multiply matters.
    The highest-id form is a ``max`` over (id, carried columns), which Spark
    combines map-side like the count.
    """
    carry = carry or {}
    pick = F.max(F.struct(F.col("id").alias("submission_id"),
                          *[c.alias(n) for n, c in carry.items()])).alias("_pick")
    return (
        submissions.where(F.col("phone_number").isNotNull())
        .groupBy(F.col("phone_number").alias("phone"))
        .agg(pick, F.count(F.lit(1)).alias("linked_forms"))
        .select("phone", "_pick.*", "linked_forms")
    )


def link_matters_by_phone(matters: DataFrame, submissions: DataFrame) -> DataFrame:
    """Each matter's form by equal phone text: the highest id, with a count."""
    per_phone = forms_per_phone(submissions)
    m = matters.select(F.col("id").alias("matter_id"), F.col("client_phone_number").alias("phone"))
    return m.join(per_phone, "phone", "left").select(
        "matter_id", "submission_id",
        F.coalesce("linked_forms", F.lit(0)).cast("long").alias("linked_forms"),
    )


def link_matters_by_phone_from(spark: SparkSession, d: str) -> DataFrame:
    return link_matters_by_phone(synced_matters(spark, d), loaders.table(spark, d, "submissions"))


def prefer_contact_fields(matters: DataFrame, submissions: DataFrame) -> DataFrame:
    """CRM client contacts, completed from the phone-linked form where NULL.

    The linked form is the phone's highest-id form, as in
    ``link_matters_by_phone``; its contacts ride along in the per-phone
    reduction, so forms and matters are each read once.
    """
    per_phone = forms_per_phone(submissions, {
        "f_email": F.col("email"), "f_country": F.col("residence_country"),
        "f_name": full_name("first_name", "last_name"),
    })
    j = matters.select(
        F.col("id").alias("matter_id"), F.col("client_phone_number").alias("phone"),
        "client_email", "client_residence_country", "client_full_name",
    ).join(per_phone, "phone", "left")
    return j.select(
        "matter_id",
        F.coalesce("client_email", "f_email").alias("email"),
        F.coalesce("client_residence_country", "f_country").alias("residence_country"),
        F.coalesce("client_full_name", "f_name").alias("full_name"),
    )


def prefer_contact_fields_from(spark: SparkSession, d: str) -> DataFrame:
    return prefer_contact_fields(synced_matters(spark, d), loaders.table(spark, d, "submissions"))


def contract_sources_union(decisions: DataFrame, submissions: DataFrame,
                           matters: DataFrame) -> DataFrame:
    """Decision contracts and CRM matters in one phone, date and total
    layout; identical rows appear once."""
    d = decisions.where(F.col("status_id").isin(*params.CONTRACT_STATUS_IDS))
    phones = submissions.select(F.col("id").alias("submission_id"), "phone_number")
    legacy = d.join(phones, "submission_id", "left").select(
        "phone_number", "signing_date", F.col("contract_price").cast(MONEY_TYPE).alias("contract_total")
    )
    crm = matters.select(
        F.col("client_phone_number").alias("phone_number"),
        F.col("open_date").alias("signing_date"),
        F.col("contract_total").cast(MONEY_TYPE).alias("contract_total"),
    )
    return legacy.unionByName(crm).distinct()


def contract_sources_union_from(spark: SparkSession, d: str) -> DataFrame:
    return contract_sources_union(
        loaders.table(spark, d, "decisions"), loaders.table(spark, d, "submissions"),
        synced_matters(spark, d),
    )


# ---------------------------------------------------------------- ledger


def ledger_totals(payments: DataFrame, invoice_type: str | None = None) -> DataFrame:
    """(matter_id, paid) over paid payments in their latest extract."""
    return (
        paid_payments(payments, invoice_type)
        .where(F.col("matter_id").isNotNull())
        .groupBy("matter_id")
        .agg(F.sum("amount").alias("paid"), F.count("amount").alias("n_amounts"))
    )


def matter_outstanding_balance(matters: DataFrame, payments: DataFrame) -> DataFrame:
    """Contract total still unpaid after all completed payments."""
    t = ledger_totals(payments)
    j = matters.select(F.col("id").alias("matter_id"), "contract_total").join(t, "matter_id", "left")
    paid = F.coalesce("paid", zero())
    return j.select(
        "matter_id", "contract_total", paid.cast(MONEY_TYPE).alias("paid"),
        (F.col("contract_total") - paid).cast(MONEY_TYPE).alias("outstanding"),
    )


def matter_outstanding_balance_from(spark: SparkSession, d: str) -> DataFrame:
    return matter_outstanding_balance(synced_matters(spark, d), loaders.payments(spark, d))


def fee_collection_reconciliation(matters: DataFrame, payments: DataFrame) -> DataFrame:
    """Recorded fee paid against completed matter-fee payments in the ledger."""
    t = ledger_totals(payments, params.MATTER_FEE)
    j = matters.select(F.col("id").alias("matter_id"),
                       F.col("matter_fee_paid").alias("fee_paid")).join(t, "matter_id", "left")
    ledger = F.coalesce("paid", zero())
    return j.select(
        "matter_id", "fee_paid", ledger.cast(MONEY_TYPE).alias("ledger_total"),
        (F.col("fee_paid") - ledger).cast(MONEY_TYPE).alias("difference"),
    )


def fee_collection_reconciliation_from(spark: SparkSession, d: str) -> DataFrame:
    return fee_collection_reconciliation(synced_matters(spark, d), loaders.payments(spark, d))


# ---------------------------------------------------------------- reference SQL


_M = with_(SYNCED_MATTERS)

INFER_DEPARTMENT_SQL = _M + """
SELECT id AS matter_id,
  CASE WHEN department IS NOT NULL THEN department
       WHEN case_type = 'VAWA' THEN 'Family'
       WHEN case_sub_type = 'T-visa' OR case_sub_type LIKE 'U-visa%' THEN 'Removal' END
    AS department_kept,
  CASE WHEN department IS NOT NULL AND department <> '' THEN department
       WHEN case_type = 'VAWA' THEN 'Family'
       WHEN case_sub_type = 'T-visa' OR case_sub_type LIKE 'U-visa%' THEN 'Removal' END
    AS department_inferred
FROM synced_matters
"""

ASSIGN_ATTORNEY_SQL = _M + """
SELECT id AS matter_id,
  CASE (CASE WHEN department IS NOT NULL AND department <> '' THEN department
             WHEN case_type = 'VAWA' THEN 'Family'
             WHEN case_sub_type = 'T-visa' OR case_sub_type LIKE 'U-visa%' THEN 'Removal' END)
    WHEN 'Family' THEN 'Attorney F' WHEN 'Removal' THEN 'Attorney R' END AS assigned_attorney
FROM synced_matters
"""

CUTOVER_SIGNING_DATE_SQL = _M + """
SELECT id AS matter_id,
  CASE WHEN intake_signed_date - INTERVAL 6 HOUR < TIMESTAMP '2024-09-01'
        AND open_date < DATE '2024-09-01'
       THEN CAST(intake_signed_date - INTERVAL 6 HOUR AS DATE) ELSE open_date END AS signing_date
FROM synced_matters
"""

CASE_NUMBER_FROM_DISPLAY_NAME_SQL = _M + """
SELECT id AS matter_id,
  trim(split_part(display_name, ' - ', 1)) || ' - ' || trim(split_part(display_name, ' - ', 2))
    AS case_number
FROM synced_matters
"""

STRIP_VERSION_SUFFIX_SQL = _M + r"""
SELECT id AS matter_id, regexp_replace(case_sub_type, '\s[0-9]{2}$', '') AS case_type
FROM synced_matters
"""

CLIENT_AGE_YEARS_SQL = _M + """
SELECT id AS matter_id,
  CAST(date_part('year', age(DATE '2025-07-01', client_dob)) AS INTEGER) AS age
FROM synced_matters
"""

MATTER_STATUS_FLAGS_SQL = _M + """
SELECT id AS matter_id, client_legacy_id IS NOT NULL AS legacy_case, upper(status) AS case_status
FROM synced_matters
"""

DEPOSIT_PROGRESS_MATTERS_SQL = _M + """
SELECT id AS matter_id,
  least(coalesce(initial_deposit_paid, 0), coalesce(initial_deposit_total, 0))::DECIMAL(18,2)
    AS collected,
  (coalesce(initial_deposit_total, 0)
   - least(coalesce(initial_deposit_paid, 0), coalesce(initial_deposit_total, 0)))::DECIMAL(18,2)
    AS remaining
FROM synced_matters
"""

OVERDUE_DEPOSIT_BALANCES_SQL = _M + """
, p AS (
  SELECT id AS matter_id, open_date,
    (coalesce(initial_deposit_total, 0)
     - least(coalesce(initial_deposit_paid, 0), coalesce(initial_deposit_total, 0)))::DECIMAL(18,2)
      AS remaining
  FROM synced_matters
)
SELECT matter_id, open_date, remaining, (DATE '2025-06-30' - open_date)::INTEGER AS days_open
FROM p WHERE remaining > 0 AND open_date IS NOT NULL AND DATE '2025-06-30' - open_date >= 30
"""

LINK_MATTERS_BY_PHONE_SQL = _M + """
SELECT m.id AS matter_id, max(s.id) AS submission_id, count(s.id)::BIGINT AS linked_forms
FROM synced_matters m LEFT JOIN submissions s ON s.phone_number = m.client_phone_number
GROUP BY m.id
"""

PREFER_CONTACT_FIELDS_SQL = _M + """
, link AS (
  SELECT m.id AS matter_id, max(s.id) AS submission_id
  FROM synced_matters m LEFT JOIN submissions s ON s.phone_number = m.client_phone_number
  GROUP BY m.id
)
SELECT m.id AS matter_id, coalesce(m.client_email, s.email) AS email,
  coalesce(m.client_residence_country, s.residence_country) AS residence_country,
  coalesce(m.client_full_name, s.first_name || ' ' || s.last_name) AS full_name
FROM synced_matters m JOIN link l ON l.matter_id = m.id
LEFT JOIN submissions s ON s.id = l.submission_id
"""

CONTRACT_SOURCES_UNION_SQL = _M + """
SELECT s.phone_number, d.signing_date, d.contract_price::DECIMAL(18,2) AS contract_total
FROM decisions d LEFT JOIN submissions s ON s.id = d.submission_id
WHERE d.status_id IN (1, 5, 6)
UNION
SELECT client_phone_number, open_date, contract_total FROM synced_matters
"""

MATTER_OUTSTANDING_BALANCE_SQL = with_(SYNCED_MATTERS, TYPED_PAYMENTS) + """
, t AS (
  SELECT matter_id, sum(amount) AS paid FROM latest_payments
  WHERE lower(status) IN ('completed', 'success') GROUP BY matter_id
)
SELECT m.id AS matter_id, m.contract_total, coalesce(t.paid, 0)::DECIMAL(18,2) AS paid,
  (m.contract_total - coalesce(t.paid, 0))::DECIMAL(18,2) AS outstanding
FROM synced_matters m LEFT JOIN t ON t.matter_id = m.id
"""

FEE_COLLECTION_RECONCILIATION_SQL = with_(SYNCED_MATTERS, TYPED_PAYMENTS) + """
, t AS (
  SELECT matter_id, sum(amount) AS paid FROM latest_payments
  WHERE lower(status) IN ('completed', 'success') AND lower(invoice_type) = 'matter fee'
  GROUP BY matter_id
)
SELECT m.id AS matter_id, m.matter_fee_paid AS fee_paid,
  coalesce(t.paid, 0)::DECIMAL(18,2) AS ledger_total,
  (m.matter_fee_paid - coalesce(t.paid, 0))::DECIMAL(18,2) AS difference
FROM synced_matters m LEFT JOIN t ON t.matter_id = m.id
"""
