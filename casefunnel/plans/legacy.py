"""Legacy practice records: scraped cases, their billing, contract case
numbers, consultation decisions and screening calls.

Ledger work is pre-aggregated per case (and per day where a date range
applies) before it meets the cases, so a case holding a large share of the
billing reaches each join as a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from casefunnel import params
from casefunnel.functions.columns import (
    MONEY_TYPE,
    cap_amount,
    full_name,
    json_long,
    parse_money,
    to_money,
    trim_chars,
)
from casefunnel.operators.dedup import first_per_key, latest_per_key
from casefunnel.plans import loaders

COMPLETED = "COMPLETED"
def zero():
    return F.lit(0).cast(MONEY_TYPE)


def _t(spark, d, name):
    return loaders.table(spark, d, name)


# ---------------------------------------------------------------- billing per case


def completed_billing(billing: DataFrame) -> DataFrame:
    """Billing rows paid in full (status exactly ``COMPLETED``), money typed."""
    return billing.where(F.col("payment_status") == COMPLETED).withColumn(
        "amount", to_money("amount")
    )


def completed_totals(billing: DataFrame) -> DataFrame:
    """(case_id, paid): exact sum of completed amounts per case."""
    return completed_billing(billing).groupBy("case_id").agg(F.sum("amount").alias("paid"))


def case_ledger(billing: DataFrame) -> DataFrame:
    """(case_id, paid, first_paid_on): completed amounts, and the first payment of any status."""
    completed = F.when(F.col("payment_status") == COMPLETED, to_money("amount"))
    return billing.groupBy("case_id").agg(
        F.sum(completed).alias("paid"), F.min("paid_on").alias("first_paid_on"))


def case_completed_billing(cases: DataFrame, billing: DataFrame) -> DataFrame:
    """Completed billing per scraped case; 0 when there is none."""
    totals = completed_totals(billing)
    return (
        cases.select(F.col("id").alias("case_id"))
        .join(totals, "case_id", "left")
        .select("case_id", F.coalesce("paid", zero()).cast(MONEY_TYPE).alias("completed_total"))
    )


def case_completed_billing_from(spark: SparkSession, d: str) -> DataFrame:
    return case_completed_billing(_t(spark, d, "cases"), _t(spark, d, "billing"))


def first_payment_date(cases: DataFrame, billing: DataFrame) -> DataFrame:
    """Earliest payment date per case, whatever the payment status."""
    first = billing.groupBy("case_id").agg(F.min("paid_on").alias("first_paid_on"))
    return cases.select(F.col("id").alias("case_id")).join(first, "case_id", "left")


def first_payment_date_from(spark: SparkSession, d: str) -> DataFrame:
    return first_payment_date(_t(spark, d, "cases"), _t(spark, d, "billing"))


def opening_month_receipts(cases: DataFrame, billing: DataFrame) -> DataFrame:
    """Completed billing paid from the month of the first completed bill to
    00:00 on the last day of the case's creation month, per case.

    Bills are summed per case and paid day first (keeping each day's
    earliest bill time), so the per-case window that finds the first bill
    sees at most one row per day even for a case with millions of bills.
    Cases are then joined once and the window rows summed per case.
    """
    daily = completed_billing(billing).groupBy("case_id", "paid_on").agg(
        F.sum("amount").alias("amount"), F.min("created_at").alias("day_first"))
    daily = daily.withColumn("first_created", F.min("day_first").over(Window.partitionBy("case_id")))
    c = cases.select(F.col("id").alias("case_id"), F.col("created_at").alias("case_created"))
    lo = F.trunc("first_created", "month").cast("timestamp_ntz")
    hi = F.last_day("case_created").cast("timestamp_ntz")
    inside = F.when(F.col("paid_on").between(lo, hi), F.col("amount"))
    return c.join(daily, "case_id", "left").groupBy("case_id").agg(
        F.coalesce(F.sum(inside), zero()).cast(MONEY_TYPE).alias("receipts"))


def opening_month_receipts_from(spark: SparkSession, d: str) -> DataFrame:
    return opening_month_receipts(_t(spark, d, "cases"), _t(spark, d, "billing"))


def latest_case_status(cases: DataFrame, timeline: DataFrame) -> DataFrame:
    """Activity of each case's newest timeline event, else its stored status.

    Newest: greatest instant, a NULL instant counting as newest; ties go to
    the greater activity, NULL first.
    """
    newest = first_per_key(
        timeline,
        ["case_id"],
        [F.col("instant").desc_nulls_first(), F.col("activity").desc_nulls_first()],
    ).select("case_id", "activity")
    return (
        cases.select(F.col("id").alias("case_id"), "case_status")
        .join(newest, "case_id", "left")
        .select("case_id", F.coalesce("activity", "case_status").alias("status"))
    )


def parse_scraped_money(cases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(case_id, contract_amount) and the cases whose total is unreadable."""
    parsed = cases.select(
        F.col("id").alias("case_id"), "contract_total",
        parse_money("contract_total").alias("contract_amount"),
    )
    unreadable = parsed.where(
        F.col("contract_total").isNotNull() & F.col("contract_amount").isNull()
    ).select("case_id", "contract_total")
    return parsed.select("case_id", "contract_amount"), unreadable


def parse_scraped_money_from(spark: SparkSession, d: str) -> DataFrame:
    return parse_scraped_money(_t(spark, d, "cases"))[0]


# ---------------------------------------------------------------- case identity


def earliest_case_per_identifier(cases: DataFrame) -> DataFrame:
    """One case per identifier as stored: earliest created, then lowest id."""
    return first_per_key(
        cases,
        ["case_number_identifier"],
        [F.col("created_at").asc_nulls_last(), F.col("id").asc()],
    ).select("case_number_identifier", F.col("id").alias("case_id"), "created_at", "case_status")


def earliest_case_per_identifier_from(spark: SparkSession, d: str) -> DataFrame:
    return earliest_case_per_identifier(_t(spark, d, "cases"))


def best_case_per_number(cases: DataFrame) -> DataFrame:
    """Per dash-trimmed identifier, the latest created case, then highest id."""
    keyed = cases.withColumn("trimmed", trim_chars("case_number_identifier", "-"))
    return first_per_key(
        keyed.where(F.col("trimmed").isNotNull()),
        ["trimmed"],
        [F.col("created_at").desc_nulls_last(), F.col("id").desc()],
    ).select(F.col("trimmed").alias("case_number"), F.col("id").alias("case_id"),
             F.col("created_at").alias("case_created_at"))


def collapse_case_fanout(case_numbers: DataFrame, cases: DataFrame) -> DataFrame:
    """One whole row per case number after joining cases on the trimmed
    identifier: highest contract id, then latest case, then highest case id.

    The order is lexicographic over the two sides, so each side is reduced
    to its best row before the join and no fan-out is ever built.
    """
    numbers = case_numbers.groupBy("case_number").agg(F.max("contract_id").alias("contract_id"))
    return numbers.join(best_case_per_number(cases), "case_number", "left").select(
        "case_number", "contract_id", "case_id", "case_created_at"
    )


def collapse_case_fanout_from(spark: SparkSession, d: str) -> DataFrame:
    return collapse_case_fanout(_t(spark, d, "case_numbers"), _t(spark, d, "cases"))


def case_clients(cases: DataFrame) -> DataFrame:
    """(case_id, client_id, created_at) with the id read from the JSON field."""
    return cases.select(
        F.col("id").alias("case_id"), json_long("client").alias("client_id"), "created_at"
    )


def case_client_forms(cases: DataFrame, submissions: DataFrame) -> DataFrame:
    """Every (case, web form) pair of the same legacy client."""
    forms = submissions.where(F.col("legacy_id_int").isNotNull()).select(
        F.col("legacy_id_int").alias("client_id"), F.col("id").alias("submission_id")
    )
    return case_clients(cases).join(forms, "client_id", "left").select(
        "case_id", "client_id", "submission_id"
    )


def case_client_forms_from(spark: SparkSession, d: str) -> DataFrame:
    return case_client_forms(_t(spark, d, "cases"), _t(spark, d, "submissions"))


def first_forms(submissions: DataFrame) -> DataFrame:
    """Each legacy client's first form by lowest id, with its fill date."""
    return first_per_key(
        submissions.where(F.col("legacy_id_int").isNotNull()),
        ["legacy_id_int"],
        [F.col("id").asc()],
    ).select(F.col("legacy_id_int").alias("client_id"), F.col("id").alias("first_id"),
             F.col("form_filled_date").alias("first_filled"))


def first_touch_submission(cases: DataFrame, submissions: DataFrame) -> DataFrame:
    """The client's first form if it was filled no later than the case."""
    j = case_clients(cases).join(first_forms(submissions), "client_id", "left")
    ok = F.col("first_filled").isNotNull() & (F.col("first_filled") <= F.col("created_at"))
    return j.select("case_id", "client_id",
                    F.when(ok, F.col("first_id")).alias("submission_id"))


def first_touch_submission_from(spark: SparkSession, d: str) -> DataFrame:
    return first_touch_submission(_t(spark, d, "cases"), _t(spark, d, "submissions"))


def client_first_form_extremes(submissions: DataFrame) -> DataFrame:
    """Lowest form id and earliest form date per legacy client, independently."""
    return (
        submissions.where(F.col("legacy_id_int").isNotNull())
        .groupBy(F.col("legacy_id_int").alias("client_id"))
        .agg(F.min("id").alias("min_submission_id"),
             F.min("form_filled_date").alias("min_form_filled_date"))
    )


def client_first_form_extremes_from(spark: SparkSession, d: str) -> DataFrame:
    return client_first_form_extremes(_t(spark, d, "submissions"))


# ---------------------------------------------------------------- contracts


def contract_decisions(decisions: DataFrame) -> DataFrame:
    return decisions.where(F.col("status_id").isin(*params.CONTRACT_STATUS_IDS))


def suffix_share(amount, case_number) -> Column:
    """What one case number of a contract carries of an amount.

    The number ending in ``-1`` carries it all.  Other numbers of an unbundled
    contract carry the price; bundled, unknown or missing ones carry 0.
    """
    unbundled = case_number.isNotNull() & (F.col("bundle_case_contract") == F.lit(False))
    return (
        F.when(case_number.endswith("-1"), F.col(amount))
        .when(unbundled, F.col("contract_price"))
        .otherwise(zero())
        .cast(MONEY_TYPE)
    )


def ordinal_share(amount, client_count) -> Column:
    """An amount for a contract's first client (ordinal 1 or NULL), 0 for the others."""
    secondary = client_count.isNotNull() & (client_count != 1)
    return F.when(secondary, zero()).otherwise(F.col(amount)).cast(MONEY_TYPE)


def allocate_bundle_by_suffix(decisions: DataFrame, case_numbers: DataFrame) -> DataFrame:
    """Each case number of a contract with its share of the contract's money."""
    numbers = case_numbers.select(F.col("contract_id").alias("id"), "case_number")
    number = F.col("case_number")
    return contract_decisions(decisions).join(numbers, "id", "left").select(
        F.col("id").alias("decision_id"),
        "case_number",
        suffix_share("contract_price", number).alias("price"),
        suffix_share("down_payment_amount", number).alias("opening_deposit"),
        suffix_share("down_payment_received", number).alias("initial_payment"),
    )


def allocate_bundle_by_suffix_from(spark: SparkSession, d: str) -> DataFrame:
    return allocate_bundle_by_suffix(_t(spark, d, "decisions"), _t(spark, d, "case_numbers"))


def allocate_bundle_by_ordinal(decisions: DataFrame, case_numbers: DataFrame) -> DataFrame:
    """Zero price and down payment unless the client ordinal is 1 or NULL."""
    count = F.col("case_number_client_count")
    return decisions.join(case_numbers, decisions["id"] == case_numbers["contract_id"]).select(
        F.col("id").alias("decision_id"),
        "case_number",
        *[ordinal_share(c, count).alias(c) for c in ("contract_price", "down_payment_amount")],
    )


def allocate_bundle_by_ordinal_from(spark: SparkSession, d: str) -> DataFrame:
    return allocate_bundle_by_ordinal(_t(spark, d, "decisions"), _t(spark, d, "case_numbers"))


def case_deposit_progress(
    decisions: DataFrame, case_numbers: DataFrame, cases: DataFrame, billing: DataFrame
) -> DataFrame:
    """Deposit collected from completed billing against the allocated
    opening deposit, and the remainder, per contract case number."""
    alloc = allocate_bundle_by_suffix(decisions, case_numbers).where(
        F.col("case_number").isNotNull()
    )
    case_of = best_case_per_number(cases).select("case_number", "case_id")
    paid = completed_totals(billing)
    j = alloc.join(case_of, "case_number", "left").join(paid, "case_id", "left")
    due = F.coalesce(F.col("opening_deposit"), zero())
    collected = cap_amount(F.col("paid"), due)
    return j.select(
        "decision_id",
        "case_number",
        collected.cast(MONEY_TYPE).alias("collected"),
        (due - collected).cast(MONEY_TYPE).alias("remaining"),
    )


def case_deposit_progress_from(spark: SparkSession, d: str) -> DataFrame:
    return case_deposit_progress(
        _t(spark, d, "decisions"), _t(spark, d, "case_numbers"),
        _t(spark, d, "cases"), _t(spark, d, "billing"),
    )


# ---------------------------------------------------------------- decisions, screenings


def passed_screenings(screenings: DataFrame) -> DataFrame:
    return screenings.where(F.col("intake_result_id") == 1)


def decisions_with_passed_screening(decisions: DataFrame, screenings: DataFrame) -> DataFrame:
    """Each decision with every passed screening of its form, or one NULL row."""
    s = passed_screenings(screenings).select(
        "submission_id", F.col("id").alias("screening_id"), F.col("time_stamp").alias("screening_time")
    )
    return decisions.select(F.col("id").alias("decision_id"), "submission_id").join(
        s, "submission_id", "left"
    ).select("decision_id", "screening_id", "screening_time")


def decisions_with_passed_screening_from(spark: SparkSession, d: str) -> DataFrame:
    return decisions_with_passed_screening(_t(spark, d, "decisions"), _t(spark, d, "screenings"))


def latest_decision_per_submission(decisions: DataFrame) -> DataFrame:
    """The decision with the highest id per form; time plays no part."""
    return latest_per_key(decisions, "submission_id", "id").select(
        "submission_id", F.col("id").alias("decision_id"), "status_id",
        F.col("timestamp").alias("decision_time"),
    )


def latest_decision_per_submission_from(spark: SparkSession, d: str) -> DataFrame:
    return latest_decision_per_submission(_t(spark, d, "decisions"))


def latest_screening_per_submission(screenings: DataFrame) -> DataFrame:
    """The whole row of the highest-id screening call per form."""
    return latest_per_key(screenings, "submission_id", "id").select(
        "submission_id", F.col("id").alias("screening_id"), "intake_result_id", "time_stamp",
        "screener_owner",
    )


def latest_screening_per_submission_from(spark: SparkSession, d: str) -> DataFrame:
    return latest_screening_per_submission(_t(spark, d, "screenings"))


def staff_names(staff: DataFrame) -> DataFrame:
    """(id, name): first name, a space and last name; NULL if a part is."""
    return staff.select("id", full_name("f_name", "l_name").alias("name"))


def name_staff(df: DataFrame, staff: DataFrame, roles: dict[str, str], key: str = "id") -> DataFrame:
    """Add a column of full names per role, found by the staff ``key`` that another column holds.

    Where staff share a key the lowest id counts.  The staff table is small and fixed in
    size; Spark broadcasts it by its measured size and falls back to a shuffle join if it
    ever grows.
    """
    name = full_name("f_name", "l_name")
    names = staff.groupBy(F.col(key).alias("_staff")).agg(F.min_by(F.struct(name.alias("name")), "id").alias("_found"))
    for role, holder in roles.items():
        df = df.join(names, F.col(holder) == F.col("_staff"), "left").withColumn(role, F.col("_found.name"))
        df = df.drop("_staff", "_found")
    return df


def resolve_decision_roles(decisions: DataFrame, staff: DataFrame) -> DataFrame:
    """Consultant, contract author and contract caller names per decision."""
    roles = {
        "consultant": "consulted_by_id", "author": "contract_coordinator_author",
        "caller": "contract_coordinator_calls_assigned",
    }
    return name_staff(decisions, staff, roles).select(F.col("id").alias("decision_id"), *roles)


def resolve_decision_roles_from(spark: SparkSession, d: str) -> DataFrame:
    return resolve_decision_roles(_t(spark, d, "decisions"), _t(spark, d, "staff"))


def strategist_monthly_outcomes(decisions: DataFrame, staff: DataFrame) -> DataFrame:
    """Forms per strategist, month and status, by each form's latest decision."""
    latest = latest_per_key(decisions, "submission_id", "id").where(
        F.col("consulta_date").isNotNull() & F.col("consulted_by_id").isNotNull()
    )
    counts = latest.groupBy(
        F.col("consulted_by_id").alias("strategist_id"),
        F.trunc("consulta_date", "month").alias("month"),
        "status_id",
    ).agg(F.count(F.lit(1)).alias("forms"))
    names = staff_names(staff).select(F.col("id").alias("strategist_id"),
                                      F.col("name").alias("strategist_name"))
    return counts.join(names, "strategist_id", "left").select(
        "strategist_id", "strategist_name", "month", "status_id", "forms"
    )


def strategist_monthly_outcomes_from(spark: SparkSession, d: str) -> DataFrame:
    return strategist_monthly_outcomes(_t(spark, d, "decisions"), _t(spark, d, "staff"))


# ---------------------------------------------------------------- file review assignee


def first_file_review_assignee(
    tasks: DataFrame, staff: DataFrame, task_name: str = params.FILE_REVIEW_TASK,
    excluded_ids=(), lawyer_type: str = params.LAWYER_USER_TYPE,
) -> DataFrame:
    """Per case, the staff member given the earliest completed file review.

    Lawyers, ``excluded_ids`` and people who aren't on the staff list are skipped;
    unfinished tasks rank last; ties go to the lower staff id.
    """
    given = tasks.where((F.col("name") == task_name) & F.col("assigned_to").isNotNull())
    if excluded_ids:
        given = given.where(~F.col("assigned_to").isin(*excluded_ids))
    reviewers = staff_names(staff.where(F.col("user_type") != lawyer_type)).select(
        F.col("id").alias("assigned_to"), F.col("name").alias("paralegal_assigned"))
    order = [F.col("completed_at").asc_nulls_last(), F.col("assigned_to").asc()]
    return first_per_key(given.drop("name").join(reviewers, "assigned_to"), ["case_id"], order).select(
        "case_id", "paralegal_assigned")


def first_file_review_assignee_from(spark: SparkSession, d: str) -> DataFrame:
    return first_file_review_assignee(_t(spark, d, "tasks"), _t(spark, d, "staff"))


# ---------------------------------------------------------------- reference SQL

FIRST_FILE_REVIEW_ASSIGNEE_SQL = """
SELECT t.case_id, s.f_name || ' ' || s.l_name AS paralegal_assigned
FROM tasks t JOIN staff s ON s.id = t.assigned_to
WHERE t.name = 'New File Review' AND s.user_type <> 'Attorney'
QUALIFY row_number() OVER (PARTITION BY t.case_id ORDER BY t.completed_at ASC NULLS LAST, t.assigned_to) = 1
"""

CASE_COMPLETED_BILLING_SQL = """
SELECT c.id AS case_id,
  coalesce((SELECT sum(b.amount::DECIMAL(18,2)) FROM billing b
            WHERE b.case_id = c.id AND b.payment_status = 'COMPLETED'), 0)::DECIMAL(18,2)
    AS completed_total
FROM cases c
"""

FIRST_PAYMENT_DATE_SQL = """
SELECT c.id AS case_id, (SELECT min(b.paid_on) FROM billing b WHERE b.case_id = c.id)
  AS first_paid_on
FROM cases c
"""

OPENING_MONTH_RECEIPTS_SQL = """
WITH done AS (SELECT * FROM billing WHERE payment_status = 'COMPLETED'),
lo AS (SELECT case_id, date_trunc('month', min(created_at)) AS lo FROM done GROUP BY case_id)
SELECT c.id AS case_id,
  coalesce((SELECT sum(d.amount::DECIMAL(18,2)) FROM done d JOIN lo USING (case_id)
            WHERE d.case_id = c.id AND d.paid_on >= lo.lo
              AND d.paid_on <= CAST(last_day(c.created_at) AS TIMESTAMP)), 0)::DECIMAL(18,2)
    AS receipts
FROM cases c
"""

PARSE_SCRAPED_MONEY_SQL = """
SELECT id AS case_id,
  CASE WHEN trim(replace(replace(contract_total, '$', ''), ',', '')) = '' THEN NULL
       ELSE TRY_CAST(replace(replace(contract_total, '$', ''), ',', '') AS DECIMAL(18,2)) END
    AS contract_amount
FROM cases
"""

EARLIEST_CASE_PER_IDENTIFIER_SQL = """
SELECT case_number_identifier, id AS case_id, created_at, case_status
FROM cases
QUALIFY row_number() OVER (PARTITION BY case_number_identifier
                           ORDER BY created_at ASC NULLS LAST, id) = 1
"""

COLLAPSE_CASE_FANOUT_SQL = """
SELECT cn.case_number, cn.contract_id, c.id AS case_id, c.created_at AS case_created_at
FROM case_numbers cn
LEFT JOIN cases c ON trim(c.case_number_identifier, '-') = cn.case_number
QUALIFY row_number() OVER (PARTITION BY cn.case_number
  ORDER BY cn.contract_id DESC, c.created_at DESC NULLS LAST, c.id DESC NULLS LAST) = 1
"""

CASE_CLIENT_FORMS_SQL = """
WITH c AS (SELECT id AS case_id, TRY_CAST(json_extract_string(client, '$.id') AS BIGINT)
             AS client_id FROM cases)
SELECT c.case_id, c.client_id, s.id AS submission_id
FROM c LEFT JOIN submissions s ON s.legacy_id_int = c.client_id
"""

FIRST_TOUCH_SUBMISSION_SQL = """
WITH c AS (SELECT id AS case_id, created_at,
             TRY_CAST(json_extract_string(client, '$.id') AS BIGINT) AS client_id FROM cases),
f AS (SELECT legacy_id_int, min(id) AS first_id FROM submissions
      WHERE legacy_id_int IS NOT NULL GROUP BY legacy_id_int)
SELECT c.case_id, c.client_id,
  CASE WHEN s.form_filled_date <= c.created_at THEN s.id END AS submission_id
FROM c LEFT JOIN f ON f.legacy_id_int = c.client_id
LEFT JOIN submissions s ON s.id = f.first_id
"""

CLIENT_FIRST_FORM_EXTREMES_SQL = """
SELECT legacy_id_int AS client_id, min(id) AS min_submission_id,
       min(form_filled_date) AS min_form_filled_date
FROM submissions WHERE legacy_id_int IS NOT NULL GROUP BY legacy_id_int
"""

ALLOCATE_BUNDLE_BY_SUFFIX_SQL = """
SELECT d.id AS decision_id, cn.case_number,
  (CASE WHEN cn.case_number LIKE '%-1' THEN d.contract_price
        WHEN cn.case_number NOT LIKE '%-1' AND d.bundle_case_contract = false THEN d.contract_price
        ELSE 0 END)::DECIMAL(18,2) AS price,
  (CASE WHEN cn.case_number LIKE '%-1' THEN d.down_payment_amount
        WHEN cn.case_number NOT LIKE '%-1' AND d.bundle_case_contract = false THEN d.contract_price
        ELSE 0 END)::DECIMAL(18,2) AS opening_deposit,
  (CASE WHEN cn.case_number LIKE '%-1' THEN d.down_payment_received
        WHEN cn.case_number NOT LIKE '%-1' AND d.bundle_case_contract = false THEN d.contract_price
        ELSE 0 END)::DECIMAL(18,2) AS initial_payment
FROM decisions d LEFT JOIN case_numbers cn ON cn.contract_id = d.id
WHERE d.status_id IN (1, 5, 6)
"""

ALLOCATE_BUNDLE_BY_ORDINAL_SQL = """
SELECT d.id AS decision_id, cn.case_number,
  (CASE WHEN cn.case_number_client_count <> 1 THEN 0 ELSE d.contract_price END)::DECIMAL(18,2)
    AS contract_price,
  (CASE WHEN cn.case_number_client_count <> 1 THEN 0 ELSE d.down_payment_amount END)::DECIMAL(18,2)
    AS down_payment_amount
FROM decisions d JOIN case_numbers cn ON cn.contract_id = d.id
"""

CASE_DEPOSIT_PROGRESS_SQL = f"""
WITH alloc AS ({ALLOCATE_BUNDLE_BY_SUFFIX_SQL}),
case_of AS (
  SELECT trim(case_number_identifier, '-') AS case_number, id AS case_id FROM cases
  WHERE case_number_identifier IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trim(case_number_identifier, '-')
                             ORDER BY created_at DESC NULLS LAST, id DESC) = 1
),
paid AS (SELECT case_id, sum(amount::DECIMAL(18,2)) AS paid FROM billing
         WHERE payment_status = 'COMPLETED' GROUP BY case_id),
j AS (SELECT a.decision_id, a.case_number, coalesce(a.opening_deposit, 0) AS due,
             coalesce(p.paid, 0) AS paid
      FROM alloc a LEFT JOIN case_of c USING (case_number) LEFT JOIN paid p USING (case_id)
      WHERE a.case_number IS NOT NULL)
SELECT decision_id, case_number, least(paid, due)::DECIMAL(18,2) AS collected,
       (due - least(paid, due))::DECIMAL(18,2) AS remaining
FROM j
"""

DECISIONS_WITH_PASSED_SCREENING_SQL = """
SELECT d.id AS decision_id, s.id AS screening_id, s.time_stamp AS screening_time
FROM decisions d
LEFT JOIN screenings s ON s.submission_id = d.submission_id AND s.intake_result_id = 1
"""

LATEST_DECISION_PER_SUBMISSION_SQL = """
SELECT submission_id, id AS decision_id, status_id, "timestamp" AS decision_time
FROM decisions
QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY id DESC) = 1
"""

LATEST_SCREENING_PER_SUBMISSION_SQL = """
SELECT submission_id, id AS screening_id, intake_result_id, time_stamp, screener_owner
FROM screenings
QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY id DESC) = 1
"""

RESOLVE_DECISION_ROLES_SQL = """
SELECT d.id AS decision_id,
  a.f_name || ' ' || a.l_name AS consultant,
  b.f_name || ' ' || b.l_name AS author,
  c.f_name || ' ' || c.l_name AS caller
FROM decisions d
LEFT JOIN staff a ON a.id = d.consulted_by_id
LEFT JOIN staff b ON b.id = d.contract_coordinator_author
LEFT JOIN staff c ON c.id = d.contract_coordinator_calls_assigned
"""

STRATEGIST_MONTHLY_OUTCOMES_SQL = """
WITH latest AS (
  SELECT * FROM decisions
  QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY id DESC) = 1
)
SELECT l.consulted_by_id AS strategist_id, st.f_name || ' ' || st.l_name AS strategist_name,
       date_trunc('month', l.consulta_date)::DATE AS month, l.status_id,
       count(*)::BIGINT AS forms
FROM latest l LEFT JOIN staff st ON st.id = l.consulted_by_id
WHERE l.consulta_date IS NOT NULL AND l.consulted_by_id IS NOT NULL
GROUP BY ALL
"""
