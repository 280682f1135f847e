"""Case revenue: what each contract was to bring in, what came, and who handled it.

Each kind of contract brings its own measures (bills of the case, or the matter's
trust account), taken from the records it was gathered from, before the two meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casefunnel import params
from casefunnel.functions.columns import MONEY_TYPE, cap_amount, full_name, record_url
from casefunnel.functions.contacts import normalize_email
from casefunnel.operators.dedup import first_per_key
from casefunnel.operators.layout import attach, conform
from casefunnel.plans import loaders
from casefunnel.plans.contracts import (
    CONTRACT_COLUMNS,
    contract_record,
    crm_values,
    legacy_values,
    load_crm_contracts,
    load_legacy_contracts,
)
from casefunnel.plans.forms import office_rule, with_zip_offices
from casefunnel.plans.legacy import first_file_review_assignee_from, opening_month_receipts
from casefunnel.plans.matters import attorney_rule
from casefunnel.plans.patches import trust_deposits
from casefunnel.plans.sync import sync_matters

REVENUE_COLUMNS = [
    "cl_case_id", "assigned_attorney", "case_created_at", "signing_date", "department",
    "sub_directory", "case_type", "case_number", "case_sub_type", "case_name", "case_status",
    "client_name", "client_address", "referral_source", "sd_contract_total_price",
    "sd_opening_deposit", "deposit_running_total", "remaining_balance", "legacy_link",
    "sd_strategy_specialist", "cc_contract_author", "cc_contract_calls", "is_signed",
    "transactions_running_total", "bundle", "contract_number", "client_id_cl",
    "paralegal_assigned", "submission_id", "screener_author", "office_code", "crm_matter_url",
    "matter_number", "strategy_specialist_email", "iolta_transactions_total",
    "contract_signed_date", "crm_intake_url", "client_phone_number", "call_type",
    "crm_account_id", "sd_initial_payment", "crm_id", "client_account_number",
    "intake_filled_date", "consulta_scheduled_date", "intake_disposition_date",
]

#: What revenue adds to a listed contract.
MEASURES = [
    ("case_name", "string"), ("collected", MONEY_TYPE), ("transactions_running_total", MONEY_TYPE),
    ("bundle", "boolean"), ("client_zip", "string"), ("screener", "string"), ("call_type", "string"),
    ("lm_strategy_specialist", "string"), ("sd_consulted_by_id", "bigint"), ("matter_number", "string"),
    ("iolta_transactions_total", MONEY_TYPE), ("contract_signed_date", "timestamp_ntz"),
    ("crm_intake_url", "string"), ("client_account_number", "string"), ("record", "string"),
]

#: Columns that revenue names differently from the contract list.
RENAMED = {
    "case_created_at": "cl_opening_case_date", "case_type": "sd_case_type", "case_sub_type": "case_type",
    "client_name": "full_name", "client_address": "cl_address", "client_phone_number": "phone_number",
    "consulta_scheduled_date": "sd_consulta_date", "crm_id": "crm_account_id",
}


def strategist_by_either_id(rows: DataFrame, staff: DataFrame) -> DataFrame:
    """Staff rows matching a row's CRM strategist id or its legacy
    consultant id, each matching staff row once per row.

    Equi-join rewrite of ``crm = a OR id = b`` that reads ``rows`` once:
    staff are looked up by CRM id (all staff sharing it, as one list) and by
    id (the one staff row, kept only if the CRM lookup did not already find
    it); ``explode_outer`` then gives one row per match, or one row with a
    NULL email when nothing matches.  Both lookups are staff-sized.
    """
    match = "struct<ss_id:bigint,ss_email:string>"
    st = staff.select(F.col("id").cast("bigint").alias("ss_id"), F.col("crm_user_id").alias("ss_crm"),
                      F.col("work_email").alias("ss_email"))
    by_crm = st.where(F.col("ss_crm").isNotNull()).groupBy(F.col("ss_crm").alias("_k1")).agg(
        F.collect_list(F.struct("ss_id", "ss_email")).alias("_by_crm"))
    by_id = st.select(F.col("ss_id").alias("_k2"), F.col("ss_crm").alias("_k2_crm"),
                      F.struct("ss_id", "ss_email").alias("_by_id"))
    j = rows.join(by_crm, F.col("lm_strategy_specialist") == F.col("_k1"), "left").join(
        by_id, F.col("sd_consulted_by_id") == F.col("_k2"), "left")
    none = F.array().cast(f"array<{match}>")
    id_only = F.col("_by_id").isNotNull() & ~F.coalesce(
        F.col("lm_strategy_specialist") == F.col("_k2_crm"), F.lit(False))
    matches = F.concat(F.coalesce(F.col("_by_crm"), none),
                       F.when(id_only, F.array("_by_id")).otherwise(none))
    return j.withColumn("_m", F.explode_outer(matches)).withColumn(
        "strategy_specialist_email", F.col("_m.ss_email")
    ).drop("_k1", "_by_crm", "_k2", "_k2_crm", "_by_id", "_m")


def _legacy_measures() -> dict[str, Column]:
    return {
        "case_name": F.col("file.name"), "collected": cap_amount("file.paid", "terms.deposit"),
        "transactions_running_total": F.coalesce("month.receipts", F.lit(0)),
        "bundle": F.col("terms.bundle"), "client_zip": F.coalesce("person.zip_mailing", "form.zip_code"),
        "screener": F.col("screening.screener_owner"), "call_type": F.col("screening.call_type"),
        "sd_consulted_by_id": F.col("terms.consultant_id"),
        "record": F.to_json(contract_record()),
    }


def _crm_measures() -> dict[str, Column]:
    return {
        "collected": cap_amount("initial_deposit_paid", "initial_deposit_total"),
        "transactions_running_total": F.col("iolta_deposits_total"),
        "iolta_transactions_total": F.col("iolta_deposits_total"),
        "bundle": F.col("decision.bundle_case_contract"),
        "client_zip": F.coalesce("lead.client_billing_postal_code", "form.zip_code"),
        "screener": F.col("screening.screener_owner"), "call_type": F.col("screening.call_type"),
        "lm_strategy_specialist": F.col("strategy_specialist"),
        "sd_consulted_by_id": F.col("decision.consulted_by_id"),
        "matter_number": F.col("matter_number"), "contract_signed_date": F.col("intake_signed_date"),
        "crm_intake_url": record_url(params.CRM_INTAKE_URL, "intake_id", params.CRM_URL_SUFFIX),
        "client_account_number": F.col("client_account_number"), "record": F.col("id"),
    }


def case_revenue(
    legacy: DataFrame, crm: DataFrame, cases: DataFrame, billing: DataFrame, staff: DataFrame,
    office_zips: DataFrame, contract_numbers: DataFrame | None = None, paralegals: DataFrame | None = None,
) -> DataFrame:
    """One row per case number, and per contract without one, with collections,
    opening-month receipts, office and staff.

    ``legacy`` and ``crm`` are gathered contracts; the matters among them carry
    ``iolta_deposits_total`` (see trust deposits).  The office comes from the zip code in
    the client's own record, else from the web form.  ``paralegals`` is (case_id,
    paralegal_assigned), as from the first file review assignee; ``contract_numbers`` is
    (case_holder_id, contract_number).  Of several rows of a case number CRM rows come
    first, then the latest opening date, then the other columns in order.
    """
    layout = CONTRACT_COLUMNS + MEASURES
    receipts = opening_month_receipts(cases, billing)
    legacy = attach(legacy, "month", receipts, F.col("file.id"), "case_id", row_id=contract_record())
    df = conform(legacy, legacy_values(params.AGE_AS_OF) | _legacy_measures(), layout).unionByName(
        conform(crm, crm_values(params.AGE_AS_OF, False, False) | _crm_measures(), layout))

    screeners = staff.groupBy(normalize_email("work_email").alias("email")).agg(
        F.min(full_name("f_name", "l_name")).alias("name"))
    df = attach(df, "known", screeners, normalize_email("screener"), "email")
    row = F.col("record")
    df = attach(df, "holder", contract_numbers, F.col("client_id_cl"), "case_holder_id", "contract_number:string", row)
    df = attach(df, "review", paralegals, F.col("cl_case_id"), "case_id", "paralegal_assigned:string", row)
    df = with_zip_offices(strategist_by_either_id(df, staff), office_zips, "client_zip")

    due = F.coalesce("sd_opening_deposit", F.lit(0).cast(MONEY_TYPE))
    values = {column: F.col(source) for column, source in RENAMED.items()} | {
        "assigned_attorney": attorney_rule(F.col("department")),
        "deposit_running_total": F.col("collected"),
        "remaining_balance": (due - F.col("collected")).cast(MONEY_TYPE),
        "contract_number": F.col("holder.contract_number"),
        "paralegal_assigned": F.col("review.paralegal_assigned"),
        "screener_author": F.coalesce("known.name", "screener"),
        "office_code": office_rule(F.col("office_code"), F.col("cl_opening_case_date")),
        "crm_matter_url": record_url(params.CRM_MATTER_URL, "crm_account_id", params.CRM_URL_SUFFIX),
    }
    unnumbered = F.when(F.col("case_number").isNull(), F.col("record")).alias("unnumbered")
    df = df.select(*[values.get(c, F.col(c)).alias(c) for c in REVENUE_COLUMNS], unnumbered)
    order = [F.col("crm_id").isNull(), F.col("case_created_at").desc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in REVENUE_COLUMNS if c != "case_number"]
    return first_per_key(df, ["case_number", "unnumbered"], order).drop("unnumbered")


def with_trust_totals(matters: DataFrame, payments: DataFrame) -> DataFrame:
    """The matters table with its opening-month trust deposits filled in."""
    df = attach(matters, "trust", trust_deposits(matters, payments), F.col("id"))
    total = F.coalesce("trust.iolta_deposits_total", "iolta_deposits_total")
    return df.withColumn("iolta_deposits_total", total).drop("trust")


def load_matters_with_trust(spark: SparkSession, d: str) -> DataFrame:
    return with_trust_totals(sync_matters(loaders.matters(spark, d)), loaders.payments(spark, d))


def case_revenue_from(spark: SparkSession, d: str) -> DataFrame:
    tables = {name: loaders.table(spark, d, name) for name in ("cases", "billing", "staff", "office_zips")}
    crm = load_crm_contracts(spark, d, load_matters_with_trust(spark, d))
    return case_revenue(load_legacy_contracts(spark, d), crm, **tables,
                        paralegals=first_file_review_assignee_from(spark, d))
