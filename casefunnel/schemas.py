"""Declared schemas of the CRM exports as landed and of the synced tables.

CRM exports arrive as JSON lines (or Parquet with the same layout): times
and dates are text, money is a JSON number, parent objects are nullable
structs.  Landing types them (see ``sources.crm``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
S = StringType()
D = DoubleType()


def _struct(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CRM_PAYMENTS_RAW = _struct(
    ("id", S),
    ("matter_id", S),
    ("amount", D),
    ("payment_date", S),
    ("status", S),
    ("invoice_type", S),
    ("extracted_at", TimestampType()),
)

CRM_INTAKES_RAW = _struct(
    ("id", S),
    ("name", S),
    ("created_date", S),
    ("created_by", _struct(("email", S))),
    ("qa_status", S),
    ("qa_id", S),
    ("qa", _struct(("email", S), ("name", S))),
    ("client_name", S),
    ("phone", S),
    ("client", _struct(("email", S), ("postal_code", S))),
    ("client_age", IntegerType()),
    ("scheduled_date", S),
    ("status", S),
    ("strategist_id", S),
    ("strategist", _struct(("email", S), ("name", S))),
    ("strategist_status", S),
    ("analyst_status", S),
    ("matter_id", S),
    ("matter", _struct(("contract_total", D))),
    ("down_payment_total", D),
    ("down_payment_paid", D),
    ("dnq", BooleanType()),
    ("dnq_reason", S),
    ("modified_by", _struct(("name", S))),
    ("modified_date", S),
    ("signed_date", S),
    ("case_type", S),
    ("refund_requested", BooleanType()),
    ("contract_status", S),
    ("not_converted_reason", S),
    ("converted_date", S),
    ("source", S),
    ("referrer", _struct(("name", S), ("client_number", S))),
    ("billing_street", S),
    ("billing_city", S),
    ("billing_state", S),
    ("billing_postal_code", S),
    ("extracted_at", TimestampType()),
)

CRM_MATTERS_RAW = _struct(
    ("id", S),
    ("name", S),
    ("intake_id", S),
    (
        "intake",
        _struct(
            ("name", S),
            ("signed_date", S),
            ("down_payment_total", D),
            ("down_payment_paid", D),
            ("strategist_id", S),
            ("coordinator_id", S),
            ("scheduled_date", S),
            ("source", S),
        ),
    ),
    ("open_date", S),
    ("client_name", S),
    (
        "client",
        _struct(
            ("legacy_id", S),
            ("client_number", S),
            ("dob", S),
            ("phone", S),
            ("email", S),
            ("address", S),
            ("birth_country", S),
            ("country", S),
        ),
    ),
    ("display_name", S),
    ("department", S),
    ("case_type", S),
    ("case_sub_type", S),
    ("sub_sub_type", S),
    ("status", S),
    ("contract_total", D),
    ("fee_paid", D),
    ("filing_fee_total", D),
    ("filing_fee_paid", D),
    ("created_by_id", S),
    ("created_date", S),
    ("extracted_at", TimestampType()),
)

CRM_QUALIFICATIONS_RAW = _struct(
    ("id", S),
    ("submission_id", S),
    ("intake_id", S),
    ("intake", _struct(("client_id", S))),
    ("created_date", S),
)

RAW_SCHEMAS = {
    "crm_payments": CRM_PAYMENTS_RAW,
    "crm_intakes": CRM_INTAKES_RAW,
    "crm_matters": CRM_MATTERS_RAW,
    "crm_qualifications": CRM_QUALIFICATIONS_RAW,
}

NTZ = TimestampNTZType()

# The synced matters table: the export's columns plus three that other jobs
# own (trust deposits, sub-directory and client zip).
MATTERS = _struct(
    ("id", S),
    ("matter_number", S),
    ("intake_id", S),
    ("intake_name", S),
    ("open_date", DateType()),
    ("client_full_name", S),
    ("client_legacy_id", S),
    ("client_account_number", S),
    ("client_dob", DateType()),
    ("client_phone_number", S),
    ("client_email", S),
    ("client_address", S),
    ("client_birth_country", S),
    ("client_residence_country", S),
    ("intake_signed_date", NTZ),
    ("display_name", S),
    ("department", S),
    ("case_type", S),
    ("case_sub_type", S),
    ("sub_sub_type", S),
    ("status", S),
    ("contract_total", MONEY),
    ("matter_fee_paid", MONEY),
    ("initial_deposit_total", MONEY),
    ("initial_deposit_paid", MONEY),
    ("filing_fee_total", MONEY),
    ("filing_fee_paid", MONEY),
    ("strategy_specialist", S),
    ("contract_coordinator", S),
    ("created_by_id", S),
    ("consulta_scheduled_date", NTZ),
    ("created_timestamp", NTZ),
    ("marketing_source", S),
    ("iolta_deposits_total", MONEY),
    ("sub_directory", S),
    ("client_zip_code", S),
)
MATTER_OWNED_ELSEWHERE = ("iolta_deposits_total", "sub_directory", "client_zip_code")
MATTER_SYNC_COLUMNS = tuple(
    f.name for f in MATTERS.fields if f.name not in MATTER_OWNED_ELSEWHERE
)

INTAKES = _struct(
    ("id", S),
    ("name", S),
    ("created_date", NTZ),
    ("created_by_email", S),
    ("consulta_qa_status", S),
    ("consulta_qa_email", S),
    ("consulta_qa_name", S),
    ("client_name", S),
    ("client_phone", S),
    ("client_email", S),
    ("client_age", IntegerType()),
    ("client_billing_postal_code", S),
    ("consulta_scheduled_date", NTZ),
    ("client_status", S),
    ("strategy_specialist_email", S),
    ("strategy_specialist_name", S),
    ("strategy_specialist_status", S),
    ("strategy_analyst_status", S),
    ("matter_total_contract_amount", MONEY),
    ("down_payment_total", MONEY),
    ("down_payment_paid", MONEY),
    ("matter_id", S),
    ("dnq", BooleanType()),
    ("reason_for_dnq", S),
    ("last_modified_by_name", S),
    ("last_modified_date", NTZ),
    ("contract_signing_date", NTZ),
    ("intake_case_type", S),
    ("refund_request", BooleanType()),
    ("contract_status", S),
    ("not_converted_reason", S),
    ("converted_date", NTZ),
    ("marketing_source", S),
    ("referred_by_name", S),
    ("referred_by_client_number", S),
)
INTAKE_COLUMNS = tuple(f.name for f in INTAKES.fields)
# Contact columns that keep the value of the first loaded record.
INTAKE_FIRST_LOADED = (
    "name",
    "created_date",
    "created_by_email",
    "client_name",
    "client_phone",
    "client_email",
    "client_age",
    "client_billing_postal_code",
    "consulta_scheduled_date",
)
INTAKE_LATEST = tuple(
    c for c in INTAKE_COLUMNS if c != "id" and c not in INTAKE_FIRST_LOADED
)

LONG = LongType()
