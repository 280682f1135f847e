"""The contract list and the business review.

Two kinds of contract are listed.  A *legacy* contract is known by its case number:
its terms come from the consultation that closed it, else from the archive of older
contracts, else only a scraped case tells of it.  A *CRM* contract is a matter.
Both are first gathered as whole records (terms, case, client, web form, screening)
and then read into the shared layout, so each source table is joined once and a case
number can appear only once among the legacy contracts.  A contract without a case
number is known by its own record and never meets another.

Case types, the case timeline, client records and the archive are optional inputs;
what nobody recorded is NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casefunnel import params
from casefunnel.functions.columns import (
    MONEY_TYPE,
    age_years,
    case_number_from_name,
    full_name,
    join_strict,
    json_long,
    parse_money,
    record_url,
    short_id,
    strip_version_suffix,
    trim_chars,
)
from casefunnel.functions.contacts import valid_phone
from casefunnel.operators.dedup import first_per_key, latest_per_key
from casefunnel.operators.layout import attach, conform
from casefunnel.plans import loaders
from casefunnel.plans.forms import earliest_submission_per_crm_id
from casefunnel.plans.history import as_known, matter_history_from
from casefunnel.plans.legacy import (
    case_ledger,
    contract_decisions,
    first_forms,
    latest_case_status,
    name_staff,
    passed_screenings,
    suffix_share,
)
from casefunnel.plans.matters import cutover_rule, department_rule, forms_per_phone
from casefunnel.plans.sync import first_table, sync_intakes, sync_matters
from casefunnel.schemas import MATTERS

CONTRACT_COLUMNS = [
    ("full_name", "string"), ("email_or_alt_email", "string"), ("phone_number", "string"),
    ("client_id_cl", "bigint"), ("birth_date", "date"), ("cl_age", "int"),
    ("country_origin", "string"), ("residence_country", "string"), ("cl_address", "string"),
    ("legacy_link", "string"), ("sd_consulta_date", "date"), ("signing_date", "date"),
    ("sd_case_type", "string"), ("sd_contract_total_price", MONEY_TYPE),
    ("sd_opening_deposit", MONEY_TYPE), ("sd_initial_payment", MONEY_TYPE),
    ("sd_initial_payment_received_date", "timestamp_ntz"), ("sd_strategy_specialist", "string"),
    ("cc_contract_author", "string"), ("cc_contract_calls", "string"), ("case_number", "string"),
    ("department", "string"), ("case_type", "string"), ("legacy_case", "boolean"),
    ("is_signed", "boolean"), ("cl_opening_case_date", "timestamp_ntz"),
    ("primary_legacy_url", "string"), ("cl_case_id", "bigint"), ("disposition_id", "bigint"),
    ("case_type_id", "int"), ("submission_id", "bigint"), ("case_status", "string"),
    ("is_converted", "boolean"), ("sub_directory", "string"), ("referral_source", "string"),
    ("crm_account_id", "string"), ("intake_filled_date", "timestamp_ntz"),
    ("intake_disposition_date", "timestamp_ntz"),
]

#: What a legacy contract says, whoever recorded it.
TERMS = [
    ("decision_id", "bigint"), ("archive_id", "bigint"), ("form_id", "bigint"), ("consultant_id", "bigint"), ("bundle", "boolean"),
    ("price", MONEY_TYPE), ("deposit", MONEY_TYPE), ("first_payment", MONEY_TYPE),
    ("deposit_received", "timestamp_ntz"), ("consulted_on", "date"), ("signed_on", "date"),
    ("consultant", "string"), ("author", "string"), ("caller", "string"), ("numbered_before", "boolean"),
    ("type_id", "int"), ("type", "string"), ("sub_type", "string"), ("department", "string"),
    ("sub_directory", "string"), ("referral", "string"), ("url", "string"),
]

CASE_TYPE_FIELDS = "case_type:string,case_sub_type:string,department:string,sub_directory:string"
PERSON_FIELDS = (
    "id:bigint,full_name:string,email_or_alt_email:string,phone:string,date_of_birth:date,"
    "country_birth:string,country_mailing:string,address_line_mailing:string,city_mailing:string,"
    "state_mailing:string,zip_mailing:string"
)


def passed_screening_per_form(screenings: DataFrame) -> DataFrame:
    """A form's passed screening with the highest id, so that contracts stay single."""
    return latest_per_key(passed_screenings(screenings), "submission_id", "id")


# ---------------------------------------------------------------- legacy contracts


def given(number: str | Column) -> Column:
    """A case number, or NULL where it is blank, so that blank ones don't join."""
    return F.when(F.trim(number) != "", F.col(number) if isinstance(number, str) else number)


def unnumbered(number: str, record: Column) -> Column:
    """The record of a contract without a case number, else 0.

    Joined on beside the case number, it keeps such contracts from all meeting in one task.
    """
    return F.when(F.col(number).isNull(), record).otherwise(0).alias("unnumbered")


def contract_record() -> Column:
    """What tells legacy contracts apart, with or without a case number."""
    return F.struct("terms.decision_id", "terms.archive_id", "file.id")


def _terms(df: DataFrame, number: Column, values: dict[str, Column], name: str) -> DataFrame:
    keyed = conform(df, {"case_number": number, **values}, [("case_number", "string"), *TERMS])
    return keyed.select("case_number", unnumbered("case_number", F.coalesce("decision_id", "archive_id")),
                        F.struct(*[field for field, _ in TERMS]).alias(name))


def decided_terms(decisions, case_numbers, staff, case_types=None) -> DataFrame:
    """(case_number, unnumbered, decided): terms of consultations that ended in a contract.

    A contract over several cases has a row for each, with its money counted once.
    """
    df = attach(contract_decisions(decisions), "numbered", case_numbers, F.col("id"), "contract_id")
    df = attach(df, "kind", case_types, F.col("numbered.case_type_id"), absent=CASE_TYPE_FIELDS)
    df = name_staff(df, staff, {
        "consultant": "consulted_by_id", "author": "contract_coordinator_author",
        "caller": "contract_coordinator_calls_assigned",
    })
    number = given("numbered.case_number")
    same_name = {c: F.col(c) for c in ("consultant", "author", "caller")}
    return _terms(df, number, same_name | {
        "decision_id": F.col("id"), "form_id": F.col("submission_id"),
        "consultant_id": F.col("consulted_by_id"), "bundle": F.col("bundle_case_contract"),
        "price": suffix_share("contract_price", number),
        "deposit": suffix_share("down_payment_amount", number),
        "first_payment": suffix_share("down_payment_received", number),
        "deposit_received": F.col("deposit_received_date"),
        "consulted_on": F.col("consulta_date"), "signed_on": F.col("signing_date"),
        "numbered_before": F.col("numbered.legacy_id").isNotNull(),
        "type_id": F.col("numbered.case_type_id"),
        "type": F.coalesce(F.when(F.col("case_type_id").isNotNull(), F.col("kind.case_type")), "case_type"),
        "sub_type": F.col("kind.case_sub_type"), "department": F.col("kind.department"),
        "sub_directory": F.col("kind.sub_directory"), "url": F.col("primary_legacy_url"),
    }, "decided")


def archived_terms(archive: DataFrame) -> DataFrame:
    """(case_number, unnumbered, archived): terms kept in the archive of older contracts."""
    family = F.col("attorney_code") == params.FAMILY_ATTORNEY_CODE
    return _terms(archive, given("case_identifier"), {
        "archive_id": F.col("id"),
        "price": parse_money("contract_total"),
        "deposit": parse_money(F.coalesce("deposit_amount", "initial_deposit")),
        "first_payment": parse_money("initial_deposit"), "signed_on": F.col("signing_date"),
        "consultant": F.col("consultant_name"), "author": F.col("contract_coordinator"),
        "caller": F.col("contract_coordinator_calls"), "type": F.col("case_type"),
        "sub_type": F.col("case_name"), "sub_directory": F.col("sub_directory"),
        "department": F.when(family, params.FAMILY).when(~family, params.REMOVAL),
        "referral": F.col("referral_source"),
    }, "archived")


def numbered_cases(cases, submissions, billing, timeline=None) -> DataFrame:
    """(case_number, unnumbered, file): the first scraped case of each number, and every case
    without one, with its newest status, its bills and the client's first form, if that came no
    later than the case."""
    named = cases.withColumn("number", given(trim_chars("case_number_identifier", "-")))
    df = first_per_key(
        named.withColumn("unnumbered", unnumbered("number", F.col("id"))),
        ["number", "unnumbered"], [F.col("created_at").asc_nulls_last(), F.col("id").asc()],
    ).withColumn("client_id", json_long("client"))
    newest = None if timeline is None else latest_case_status(cases, timeline)
    df = attach(df, "newest", newest, F.col("id"), "case_id", absent="status:string")
    df = attach(df, "first", first_forms(submissions), F.col("client_id"), "client_id", row_id=F.col("id"))
    df = attach(df, "bills", case_ledger(billing), F.col("id"), "case_id")
    in_time = F.col("first.first_filled") <= F.col("created_at")
    return df.select(F.col("number").alias("case_number"), "unnumbered", F.struct(
        "id", "client_id", "created_at", F.col("case_number").alias("name"),
        F.col("case_status").alias("stored_status"),
        F.coalesce("newest.status", "case_status").alias("status"),
        parse_money("contract_total").alias("price"),
        F.when(in_time, F.col("first.first_id")).alias("form_id"),
        F.col("bills.paid").alias("paid"), F.col("bills.first_paid_on").alias("first_paid_on"),
    ).alias("file"))


def legacy_contracts(
    decisions, submissions, screenings, staff, case_numbers, cases, billing,
    people=None, archive=None, case_types=None, timeline=None,
) -> DataFrame:
    """Every legacy contract as records: case_number, terms, file, person, form and screening."""
    contract = ["case_number", "unnumbered"]
    df = numbered_cases(cases, submissions, billing, timeline)
    df = df.join(decided_terms(decisions, case_numbers, staff, case_types), contract, "full_outer")
    terms = F.col("decided")
    if archive is not None:
        df = df.join(archived_terms(archive), contract, "full_outer")
        terms = F.coalesce("decided", "archived")
    df = df.select("case_number", "file", terms.alias("terms"))
    form = F.when(F.col("terms.decision_id").isNull(), F.col("file.form_id")).otherwise(F.col("terms.form_id"))
    row = contract_record()
    df = attach(df, "form", submissions, form, row_id=row)
    df = attach(df, "screening", passed_screening_per_form(screenings), F.col("form.id"), "submission_id", row_id=row)
    return attach(df, "person", people, F.col("file.client_id"), absent=PERSON_FIELDS, row_id=row)


def form_values() -> dict[str, Column]:
    """What both kinds of contract take from the client's web form and screening."""
    return {
        "submission_id": F.col("form.id"),
        "intake_filled_date": F.coalesce("form.initial_submission_date", "form.form_filled_date"),
        "intake_disposition_date": F.col("screening.time_stamp"),
    }


def legacy_values(as_of: dt.date) -> dict[str, Column]:
    """Layout of :func:`legacy_contracts`: the client's record counts before the web form."""
    decided = F.col("terms.decision_id").isNotNull()
    born = F.col("person.date_of_birth").cast("date")
    client = F.coalesce("person.id", "file.client_id")
    opened = F.col("file.created_at")
    terms = {
        "sd_case_type": "type", "sd_opening_deposit": "deposit", "sd_initial_payment": "first_payment",
        "sd_strategy_specialist": "consultant", "cc_contract_author": "author", "cc_contract_calls": "caller",
        "department": "department", "case_type": "sub_type", "sub_directory": "sub_directory",
    }
    return form_values() | {column: F.col(f"terms.{field}") for column, field in terms.items()} | {
        "full_name": F.coalesce("person.full_name", full_name("form.first_name", "form.last_name")),
        "email_or_alt_email": F.coalesce("person.email_or_alt_email", "form.email"),
        "phone_number": F.coalesce("person.phone", "form.phone_number"),
        "residence_country": F.coalesce("person.country_mailing", "form.residence_country"),
        "country_origin": F.col("person.country_birth"),
        "cl_address": join_strict(
            ", ", *[f"person.{part}_mailing" for part in ("address_line", "city", "state", "zip")]),
        "birth_date": born, "cl_age": age_years(born, as_of),
        "client_id_cl": F.coalesce(client, "form.legacy_id_int"),
        "legacy_link": F.coalesce(record_url(params.LEGACY_PERSON_URL, client), "form.legacy_link"),
        "case_number": F.col("case_number"), "cl_case_id": F.col("file.id"),
        "cl_opening_case_date": opened, "case_status": F.col("file.status"),
        "signing_date": F.coalesce(F.col("terms.signed_on"), opened.cast("date")),
        "sd_contract_total_price": F.coalesce("terms.price", F.when(~decided, F.col("file.price"))),
        "sd_consulta_date": F.when(decided, F.col("terms.consulted_on")).otherwise(
            F.col("screening.appointment_date").cast("date")),
        "sd_initial_payment_received_date": F.when(decided, F.col("terms.deposit_received")).otherwise(
            F.col("file.first_paid_on").cast("timestamp_ntz")),
        "referral_source": F.when(decided, F.col("form.marketing_source")).otherwise(F.col("terms.referral")),
        # A decided contract is signed once its case exists, an archived one once it has a date.
        "is_signed": F.when(decided, F.col("file").isNotNull()).when(
            F.col("terms").isNotNull(), F.col("terms.signed_on").isNotNull()),
        "is_converted": F.coalesce(F.col("file.stored_status") == "OPEN", F.lit(False)),
        "legacy_case": F.coalesce("terms.numbered_before", F.lit(False)),
        "primary_legacy_url": F.when(decided, F.col("terms.url")).otherwise(""),
        "disposition_id": F.coalesce("terms.decision_id", F.lit(0)),
        "case_type_id": F.when(decided, F.col("terms.type_id")).otherwise(0),
    }


# ---------------------------------------------------------------- CRM contracts


def crm_contracts(matters, submissions, screenings, decisions, staff, intakes) -> DataFrame:
    """Every matter with its lead, form, screening, decision and staff names, one of each.

    The form is the one that names the matter's intake, by its short or long id, else
    the latest with the same usable phone number; placeholder numbers link nothing.
    """
    named = earliest_submission_per_crm_id(submissions)
    phones = forms_per_phone(submissions.where(valid_phone("phone_number")))
    row = F.col("id")
    phone = F.when(valid_phone("client_phone_number"), F.col("client_phone_number"))
    df = attach(matters, "short", named, short_id("intake_id"), "crm_intake_id", row_id=row)
    df = attach(df, "long", named, F.col("intake_id"), "crm_intake_id", row_id=row)
    df = attach(df, "caller", phones, phone, "phone", row_id=row)
    form = F.coalesce("short.submission_id", "long.submission_id", "caller.submission_id")
    df = attach(df, "form", submissions, form, row_id=row).drop("short", "long", "caller")
    df = attach(df, "screening", passed_screening_per_form(screenings), F.col("form.id"), "submission_id", row_id=row)
    by_form = latest_per_key(decisions.where(F.col("submission_id").isNotNull()), "submission_id", "id")
    df = attach(df, "decision", by_form, F.col("form.id"), "submission_id", row_id=row)
    leads = latest_per_key(intakes.where(F.col("matter_id").isNotNull()), "matter_id", "id")
    df = attach(df, "lead", leads, F.col("id"), "matter_id")
    df = name_staff(df, staff, {
        "strategist": "strategy_specialist", "coordinator": "contract_coordinator", "creator": "created_by_id",
    }, "crm_user_id")
    return name_staff(df, staff, {"consultant": "decision.consulted_by_id"})


def crm_values(as_of: dt.date, infer_blank_department: bool, consultant_for_unknown: bool) -> dict[str, Column]:
    """Layout of :func:`crm_contracts`.

    The decision's consultant stands in for a matter without a strategist; with
    ``consultant_for_unknown`` also for one whose strategist isn't on the staff list.
    """
    stand_in = F.lit(True) if consultant_for_unknown else F.col("strategy_specialist").isNull()
    matter = {
        "full_name": "client_full_name", "email_or_alt_email": "client_email",
        "phone_number": "client_phone_number", "birth_date": "client_dob",
        "country_origin": "client_birth_country", "residence_country": "client_residence_country",
        "cl_address": "client_address", "sd_case_type": "case_type", "sd_contract_total_price": "contract_total",
        "sd_opening_deposit": "initial_deposit_total", "sd_initial_payment": "initial_deposit_paid",
        "sub_directory": "sub_directory", "cl_opening_case_date": "open_date", "crm_account_id": "id",
        "cc_contract_author": "creator", "cc_contract_calls": "coordinator",
        "sd_initial_payment_received_date": "decision.deposit_received_date", "disposition_id": "decision.id",
        "case_type_id": "decision.case_type_id", "primary_legacy_url": "form.legacy_link",
        "referral_source": "lead.marketing_source",
    }
    return form_values() | {column: F.col(source) for column, source in matter.items()} | {
        "client_id_cl": F.col("client_legacy_id").try_cast("bigint"),
        "legacy_case": F.col("client_legacy_id").isNotNull(),
        "cl_age": age_years("client_dob", as_of),
        "sd_consulta_date": F.coalesce(
            F.col("decision.consulta_date"), F.col("consulta_scheduled_date").cast("date")),
        "signing_date": cutover_rule(F.col("intake_signed_date"), F.col("open_date"), F.col("open_date")),
        "sd_strategy_specialist": F.coalesce("strategist", F.when(stand_in, F.col("consultant"))),
        "case_number": case_number_from_name("display_name"),
        "case_type": strip_version_suffix("case_sub_type"),
        "department": department_rule(infer_blank_department),
        "case_status": F.upper("status"),
        "is_signed": F.lit(True), "is_converted": F.lit(True),
    }


# ---------------------------------------------------------------- reports


def contract_list(legacy: DataFrame, crm: DataFrame, as_of: dt.date = params.AGE_AS_OF) -> DataFrame:
    """Legacy and CRM contracts in one 38-column layout; identical rows appear once."""
    old = conform(legacy, legacy_values(as_of), CONTRACT_COLUMNS)
    return old.unionByName(conform(crm, crm_values(as_of, False, False), CONTRACT_COLUMNS)).distinct()


def business_review(crm: DataFrame, archive: DataFrame | None = None, as_of: dt.date = params.AGE_AS_OF) -> DataFrame:
    """CRM contracts, and those of an ``archive`` in the contract layout.

    Blank departments are inferred, and the decision's consultant fills any missing
    strategist.
    """
    df = conform(crm, crm_values(as_of, True, True), CONTRACT_COLUMNS)
    if archive is not None:
        df = df.unionByName(conform(archive, {c: F.col(c) for c, _ in CONTRACT_COLUMNS}, CONTRACT_COLUMNS))
    return df.distinct()


def load_legacy_contracts(spark: SparkSession, d: str) -> DataFrame:
    names = ("decisions", "submissions", "screenings", "staff", "case_numbers", "cases", "billing", "people")
    tables = {name: loaders.table(spark, d, name) for name in names}
    return legacy_contracts(**tables, archive=loaders.table(spark, d, "legacy_contracts"))


def load_crm_contracts(spark: SparkSession, d: str, matters: DataFrame | None = None) -> DataFrame:
    tables = {name: loaders.table(spark, d, name) for name in ("submissions", "screenings", "decisions", "staff")}
    matters = sync_matters(loaders.matters(spark, d)) if matters is None else matters
    return crm_contracts(matters, intakes=sync_intakes(loaders.intakes(spark, d)), **tables)


def contract_list_from(spark: SparkSession, d: str) -> DataFrame:
    return contract_list(load_legacy_contracts(spark, d), load_crm_contracts(spark, d))


def contract_list_as_known(spark: SparkSession, d: str, instant: dt.datetime) -> DataFrame:
    """The contract list with each matter in the state known at an instant."""
    matters = first_table(as_known(matter_history_from(spark, d), instant), MATTERS)
    return contract_list(load_legacy_contracts(spark, d), load_crm_contracts(spark, d, matters))


def business_review_from(spark: SparkSession, d: str) -> DataFrame:
    return business_review(load_crm_contracts(spark, d))
