"""Consultation metrics: who advised which client, when, and what came of it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casefunnel import params
from casefunnel.functions.columns import (
    MONEY_TYPE,
    cap_amount,
    case_number_from_name,
    digits_to_id,
    full_name,
    local_date,
    ntz_lit,
    strip_version_suffix,
    trim_chars,
)
from casefunnel.functions.contacts import normalize_email
from casefunnel.operators.dedup import first_per_key, latest_per_key
from casefunnel.operators.layout import attach, conform
from casefunnel.plans import loaders
from casefunnel.plans.contracts import CASE_TYPE_FIELDS
from casefunnel.plans.intakes import consultation_date_rule, match_intake_short_or_long_id, status_rule
from casefunnel.plans.legacy import completed_totals, ordinal_share
from casefunnel.plans.matters import cutover_rule
from casefunnel.plans.revenue import load_matters_with_trust
from casefunnel.plans.sync import sync_intakes

METRIC_COLUMNS = [
    ("id", "string"), ("intake_id", "bigint"), ("consulta_scheduled_date", "date"),
    ("signing_date", "date"), ("client_name", "string"), ("phone_number", "string"),
    ("consultation_strategist_name", "string"), ("strategist_id", "bigint"),
    ("consultation_strategist_email", "string"), ("consultation_strategist_team", "string"),
    ("consultation_strategist_office_location", "string"), ("consulta_status_id", "int"),
    ("consulta_status", "string"), ("contract_price", MONEY_TYPE),
    ("down_payment_amount", MONEY_TYPE), ("down_payment_received", MONEY_TYPE),
    ("department", "string"), ("sub_directory", "string"), ("case_type", "string"),
    ("case_sub_type", "string"), ("marketing_source", "string"), ("case_number", "string"),
    ("down_payment_total", MONEY_TYPE), ("submission_id", "bigint"), ("case_created_at", "date"),
    ("earliest_down_payment", MONEY_TYPE), ("refund_request", "boolean"),
    ("contract_status", "string"), ("not_converted_reason", "string"),
    ("reason_for_dnq", "string"), ("initial_submission_date", "timestamp_ntz"),
    ("cd_timestamp", "timestamp_ntz"), ("er_timestamp", "timestamp_ntz"),
    ("sd_timestamp", "timestamp"),
]

CONTRACT_SIGNED = 6


def stage_times(screenings: DataFrame, decisions: DataFrame, reviews: DataFrame | None = None) -> DataFrame:
    """When each web form was screened, reviewed and decided, by the highest id of each stage.

    All stages are one stream of events, so a single aggregation gives a row per form.
    """
    stages = {"cd_timestamp": (screenings, "time_stamp"), "sd_timestamp": (decisions, "timestamp")}
    if reviews is not None:
        stages["er_timestamp"] = (reviews, "timestamp")
    events = reduce(DataFrame.unionByName, [
        df.select("submission_id", F.lit(stage).alias("stage"), F.col("id").cast("bigint").alias("id"),
                  F.struct(F.col(at).cast("timestamp_ntz").alias("at")).alias("event"))
        for stage, (df, at) in stages.items()
    ])
    last = [
        F.max_by("event", F.when(F.col("stage") == stage, F.col("id")))["at"].alias(stage)
        for stage in ("cd_timestamp", "er_timestamp", "sd_timestamp")
    ]
    return events.where(F.col("submission_id").isNotNull()).groupBy("submission_id").agg(*last)


def _strategist_values() -> dict:
    return {
        "strategist_id": F.col("strategist.id"),
        "consultation_strategist_team": F.col("strategist.team_name"),
        "consultation_strategist_office_location": F.col("strategist.office_location_name"),
    }


def _stage_values() -> dict:
    return {stage: F.col(f"stages.{stage}") for stage in ("cd_timestamp", "er_timestamp", "sd_timestamp")}


def legacy_consultations(
    decisions, submissions, screenings, staff, case_numbers, cases, billing,
    start=params.METRICS_PERIOD_START, end=params.METRICS_PERIOD_END,
    statuses=None, case_types=None, not_converted_reasons=None, dnq_reasons=None, reviews=None,
) -> DataFrame:
    """Each form's latest decision (by id) in the period, per case number.

    The latest decision is chosen before the period filter, so a form whose
    latest decision falls outside the period is left out.
    """
    decided_at = F.col("timestamp").cast("timestamp_ntz")
    df = latest_per_key(decisions, "submission_id", "id").where(decided_at.between(ntz_lit(start), ntz_lit(end)))
    files = first_per_key(
        cases.withColumn("number", trim_chars("case_number_identifier", "-")),
        ["number"], [F.col("created_at").asc_nulls_last(), F.col("id").asc()])
    df = attach(df, "form", submissions, F.col("submission_id"))
    df = attach(df, "stages", stage_times(screenings, decisions, reviews), F.col("submission_id"), "submission_id")
    df = attach(df, "strategist", staff, F.col("consulted_by_id"))
    df = attach(df, "numbered", case_numbers, F.col("id"), "contract_id")
    df = attach(df, "file", files, F.col("numbered.case_number"), "number", row_id=F.col("id"))
    df = attach(df, "bills", completed_totals(billing), F.col("file.id"), "case_id", row_id=F.col("id"))
    df = attach(df, "kind", case_types, F.col("numbered.case_type_id"), absent=CASE_TYPE_FIELDS)
    for code, table, key in (("status", statuses, "status_id"), ("lost", not_converted_reasons, "not_converted_reason"),
                             ("unfit", dnq_reasons, "reason_for_dnq_id")):
        df = attach(df, code, table, F.col(key), absent="name:string")

    clients = F.col("numbered.case_number_client_count")
    deposit = ordinal_share("down_payment_amount", clients)
    received = cap_amount("bills.paid", "down_payment_amount")
    converted = (F.col("status_id") == CONTRACT_SIGNED) & F.col("file").isNotNull()
    return conform(df, _strategist_values() | _stage_values() | {
        "id": F.col("id"), "intake_id": F.col("submission_id"), "submission_id": F.col("form.id"),
        "client_name": full_name("form.first_name", "form.last_name"),
        "phone_number": F.col("form.phone_number"), "marketing_source": F.col("form.marketing_source"),
        "initial_submission_date": F.coalesce("form.initial_submission_date", "form.form_filled_date"),
        "consultation_strategist_name": full_name("strategist.f_name", "strategist.l_name"),
        "consultation_strategist_email": F.col("strategist.work_email"),
        "consulta_scheduled_date": F.col("consulta_date"), "signing_date": F.col("signing_date"),
        "consulta_status_id": F.col("status_id"),
        "consulta_status": F.when(converted, params.CONVERTED_LABEL).otherwise(F.col("status.name")),
        "not_converted_reason": F.col("lost.name"), "reason_for_dnq": F.col("unfit.name"),
        "contract_price": ordinal_share("contract_price", clients),
        "down_payment_amount": deposit, "earliest_down_payment": deposit,
        "down_payment_received": received, "down_payment_total": received, "refund_request": F.lit(False),
        "department": F.col("kind.department"), "sub_directory": F.col("kind.sub_directory"),
        "case_type": F.coalesce(F.when(F.col("case_type_id").isNotNull(), F.col("kind.case_type")), "case_type"),
        "case_sub_type": F.col("kind.case_sub_type"), "case_number": F.col("numbered.case_number"),
        "case_created_at": F.col("file.created_at"),
    }, METRIC_COLUMNS)


def crm_consultations(intakes, matters, submissions, screenings, decisions, staff, reviews=None) -> DataFrame:
    """Every synced CRM intake with its strategist, outcome and stage times.

    The web form is found by the intake's short id, else its long one; only a form found by
    the short id also gives the source and stage times.  The strategist is found by email,
    whatever its case and outer spaces.
    """
    forms = match_intake_short_or_long_id(intakes, submissions)
    people = first_per_key(
        staff.withColumn("email", normalize_email("work_email")).where(F.col("email").isNotNull()),
        ["email"], [F.col("id").asc()])
    df = attach(intakes, "link", forms, F.col("id"), "intake_id")
    by_short_id = F.when(F.col("link.matched_by") == "short", F.col("link.submission_id"))
    row = F.col("id")
    df = attach(df, "form", submissions, by_short_id, row_id=row)
    stages = stage_times(screenings, decisions, reviews)
    df = attach(df, "stages", stages, F.col("form.id"), "submission_id", row_id=row)
    df = attach(df, "strategist", people, normalize_email("strategy_specialist_email"), "email")
    df = attach(df, "matter", matters, F.col("matter_id"), row_id=row)

    outcome_id, outcome = status_rule(F.col("matter").isNotNull(), F.col("dnq"), F.col("strategy_analyst_status"))
    intake = {
        "id": "id", "client_name": "client_name", "phone_number": "client_phone",
        "consultation_strategist_name": "strategy_specialist_name",
        "consultation_strategist_email": "strategy_specialist_email",
        "contract_price": "matter_total_contract_amount", "down_payment_amount": "down_payment_total",
        "down_payment_received": "down_payment_paid", "refund_request": "refund_request",
        "contract_status": "contract_status", "not_converted_reason": "not_converted_reason",
        "reason_for_dnq": "reason_for_dnq", "initial_submission_date": "last_modified_date",
        "submission_id": "link.submission_id", "marketing_source": "form.marketing_source",
        "department": "matter.department", "sub_directory": "matter.sub_directory",
        "case_sub_type": "matter.case_sub_type", "down_payment_total": "matter.iolta_deposits_total",
    }
    values = {column: F.col(source) for column, source in intake.items()}
    return conform(df, _strategist_values() | _stage_values() | values | {
        "intake_id": digits_to_id("name"),
        "consulta_scheduled_date": consultation_date_rule(),
        "signing_date": local_date("contract_signing_date"),
        "consulta_status_id": outcome_id, "consulta_status": outcome,
        "case_type": strip_version_suffix("matter.case_sub_type"),
        "case_number": case_number_from_name("matter.display_name"),
        "case_created_at": cutover_rule(
            F.col("contract_signing_date"), F.col("matter.open_date"), local_date("converted_date")),
        "earliest_down_payment": F.coalesce("down_payment_paid", F.lit(0)),
    }, METRIC_COLUMNS)


def consultation_metrics(
    decisions, submissions, screenings, staff, case_numbers, cases, billing, intakes, matters,
    start=params.METRICS_PERIOD_START, end=params.METRICS_PERIOD_END, reviews=None, **codes,
) -> DataFrame:
    """Legacy consultations of a period plus every CRM intake, 34 columns;
    identical rows appear once."""
    old = legacy_consultations(decisions, submissions, screenings, staff, case_numbers, cases,
                               billing, start, end, reviews=reviews, **codes)
    new = crm_consultations(intakes, matters, submissions, screenings, decisions, staff, reviews)
    return old.unionByName(new).distinct()


def consultation_metrics_from(spark: SparkSession, d: str) -> DataFrame:
    names = ("decisions", "submissions", "screenings", "staff", "case_numbers", "cases", "billing", "reviews")
    tables = {name: loaders.table(spark, d, name) for name in names}
    return consultation_metrics(
        **tables, intakes=sync_intakes(loaders.intakes(spark, d)), matters=load_matters_with_trust(spark, d))


# ---------------------------------------------------------------- waiting times


def consultation_turnaround(
    submissions: DataFrame, screenings: DataFrame, reviews: DataFrame, decisions: DataFrame, staff: DataFrame
) -> DataFrame:
    """Mean hours from a web form to its screening, review and decision, per month and screener.

    Each stage is a form's row with the highest id.  Back-dated stages count as negative
    waits; a form counts even if it never reached a stage.
    """
    df = submissions.select("id", F.coalesce("initial_submission_date", "form_filled_date").alias("asked"))
    stages = {"screening": (screenings, "time_stamp"), "review": (reviews, "timestamp"),
              "decision": (decisions, "timestamp")}
    for stage, (rows, _) in stages.items():
        last = latest_per_key(rows.where(F.col("submission_id").isNotNull()), "submission_id", "id")
        df = attach(df, stage, last, F.col("id"), "submission_id")
    names = staff.groupBy(normalize_email("work_email").alias("email")).agg(
        F.min_by(F.struct(full_name("f_name", "l_name").alias("name")), "id").alias("person"))
    owner = F.col("screening.screener_owner")
    df = attach(df, "known", names, normalize_email(owner), "email")

    def micros(c) -> Column:
        return F.unix_micros(F.col(c).cast("timestamp"))

    waits = {f"hours_to_{stage}": micros(f"{stage}.{at}") - micros("asked") for stage, (_, at) in stages.items()}
    return df.groupBy(
        F.trunc("asked", "month").alias("month"), F.coalesce("known.person.name", owner).alias("screener"),
    ).agg(F.count(F.lit(1)).alias("forms"), *[(F.avg(wait) / 3_600_000_000).alias(name) for name, wait in waits.items()])


def consultation_turnaround_from(spark: SparkSession, d: str) -> DataFrame:
    names = ("submissions", "screenings", "reviews", "decisions", "staff")
    return consultation_turnaround(*[loaders.table(spark, d, name) for name in names])


def _last_stage(table: str, at: str) -> str:
    return f"""(SELECT *, {at} AS at FROM {table}
    QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY id DESC) = 1)"""


def _mean_hours(stage: str) -> str:
    return f"avg(epoch_us({stage}.at) - epoch_us(f.asked)) / 3600000000 AS hours_to_{stage}"


CONSULTATION_TURNAROUND_SQL = f"""
WITH f AS (SELECT id, coalesce(initial_submission_date, form_filled_date) AS asked FROM submissions),
people AS (
  SELECT lower(trim(work_email)) AS email, f_name || ' ' || l_name AS name FROM staff
  QUALIFY row_number() OVER (PARTITION BY lower(trim(work_email)) ORDER BY id) = 1
)
SELECT date_trunc('month', f.asked)::DATE AS month, coalesce(people.name, screening.screener_owner) AS screener,
       count(*)::BIGINT AS forms, {_mean_hours("screening")}, {_mean_hours("review")}, {_mean_hours("decision")}
FROM f
LEFT JOIN {_last_stage("screenings", "time_stamp")} screening ON screening.submission_id = f.id
LEFT JOIN {_last_stage("reviews", '"timestamp"')} review ON review.submission_id = f.id
LEFT JOIN {_last_stage("decisions", '"timestamp"')} decision ON decision.submission_id = f.id
LEFT JOIN people ON people.email = lower(trim(screening.screener_owner))
GROUP BY ALL
"""
