"""Reference SQL, written independently for DuckDB, that states what each
query returns.  Tests run it over the same tables and compare.

The shared pieces below type the CRM exports: instants become naive UTC
timestamps, dates become dates and money ``DECIMAL(18,2)``; landed copies
are dropped.
"""

INSTANT = "timezone('UTC', try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%g%z'))"


def instant(c: str) -> str:
    return INSTANT.format(c=c)


def day(c: str) -> str:
    return f"try_strptime({c}, '%Y-%m-%d')::DATE"


TYPED_PAYMENTS = f"""
typed_payments AS (
  SELECT DISTINCT ON (id, extracted_at)
         id, matter_id, amount::DECIMAL(18,2) AS amount, {day('payment_date')} AS payment_date,
         status, invoice_type, extracted_at
  FROM crm_payments
),
latest_payments AS (
  SELECT * FROM typed_payments
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) = 1
)"""

#: The columns of the matters table, from the CRM export.
MATTER_FIELDS = f"""id, name AS matter_number,
         CASE WHEN intake IS NOT NULL THEN intake_id END AS intake_id,
         intake.name AS intake_name, {day('open_date')} AS open_date,
         client_name AS client_full_name, client.legacy_id AS client_legacy_id,
         client.client_number AS client_account_number, {day('client.dob')} AS client_dob,
         client.phone AS client_phone_number, client.email AS client_email,
         client.address AS client_address, client.birth_country AS client_birth_country,
         client.country AS client_residence_country,
         {instant('intake.signed_date')} AS intake_signed_date,
         display_name, department, case_type, case_sub_type, sub_sub_type, status,
         contract_total::DECIMAL(18,2) AS contract_total,
         fee_paid::DECIMAL(18,2) AS matter_fee_paid,
         intake.down_payment_total::DECIMAL(18,2) AS initial_deposit_total,
         intake.down_payment_paid::DECIMAL(18,2) AS initial_deposit_paid,
         filing_fee_total::DECIMAL(18,2) AS filing_fee_total,
         filing_fee_paid::DECIMAL(18,2) AS filing_fee_paid,
         intake.strategist_id AS strategy_specialist,
         intake.coordinator_id AS contract_coordinator, created_by_id,
         {instant('intake.scheduled_date')} AS consulta_scheduled_date,
         {instant('created_date')} AS created_timestamp,
         intake.source AS marketing_source"""

SYNCED_MATTERS = f"""
typed_matters AS (
  SELECT DISTINCT ON (id, extracted_at) * FROM crm_matters
),
accepted_matters AS (
  SELECT * FROM typed_matters
  WHERE {day('open_date')} >= DATE '2024-07-27'
    AND NOT coalesce(lower(client_name) LIKE '%test%' OR lower(client_name) LIKE '%train%', false)
    AND (created_by_id IS NULL OR created_by_id <> '0U5000000000000XYZ')
    AND client IS NOT NULL
),
synced_matters AS (
  SELECT {MATTER_FIELDS}
  FROM accepted_matters
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) = 1
)"""

_FIRST = ["name", "created_date", "created_by_email", "client_name", "client_phone",
          "client_email", "client_age", "client_billing_postal_code", "consulta_scheduled_date"]

SYNCED_INTAKES = f"""
typed_intakes AS (
  SELECT DISTINCT ON (id, extracted_at)
    id, name, {instant('created_date')} AS created_date, created_by.email AS created_by_email,
    qa_status AS consulta_qa_status, qa.email AS consulta_qa_email, qa.name AS consulta_qa_name,
    client_name, phone AS client_phone, client.email AS client_email, client_age,
    client.postal_code AS client_billing_postal_code,
    {instant('scheduled_date')} AS consulta_scheduled_date, status AS client_status,
    strategist.email AS strategy_specialist_email, strategist.name AS strategy_specialist_name,
    strategist_status AS strategy_specialist_status, analyst_status AS strategy_analyst_status,
    matter.contract_total::DECIMAL(18,2) AS matter_total_contract_amount,
    down_payment_total::DECIMAL(18,2) AS down_payment_total,
    down_payment_paid::DECIMAL(18,2) AS down_payment_paid, matter_id, dnq,
    dnq_reason AS reason_for_dnq, modified_by.name AS last_modified_by_name,
    {instant('modified_date')} AS last_modified_date,
    {instant('signed_date')} AS contract_signing_date, case_type AS intake_case_type,
    refund_requested AS refund_request, contract_status, not_converted_reason,
    {instant('converted_date')} AS converted_date, source AS marketing_source,
    referrer.name AS referred_by_name, referrer.client_number AS referred_by_client_number,
    extracted_at, strategist_id, qa_status, status
  FROM crm_intakes
),
kept_intakes AS (
  SELECT * FROM typed_intakes
  WHERE (strategist_id IS NOT NULL OR matter_id IS NOT NULL)
    AND coalesce(lower(qa_status) = 'approved'
        OR lower(status) IN ('remedy review', 'consulted', 'contract sent',
                             'contract scheduled', 'converted'), false)
    AND NOT coalesce(lower(client_name) LIKE '%test%' OR lower(client_name) LIKE '%train%', false)
    AND coalesce(created_date > TIMESTAMP '2024-07-27 12:06:40'
        OR converted_date > TIMESTAMP '2024-07-27 12:06:40', false)
),
first_intakes AS (
  SELECT * FROM kept_intakes
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at) = 1
),
last_intakes AS (
  SELECT * FROM kept_intakes
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) = 1
),
synced_intakes AS (
  SELECT l.id, {", ".join("f." + c for c in _FIRST)},
    l.consulta_qa_status, l.consulta_qa_email, l.consulta_qa_name,
    l.client_status, l.strategy_specialist_email, l.strategy_specialist_name,
    l.strategy_specialist_status, l.strategy_analyst_status, l.matter_total_contract_amount,
    l.down_payment_total, l.down_payment_paid, l.matter_id, l.dnq, l.reason_for_dnq,
    l.last_modified_by_name, l.last_modified_date, l.contract_signing_date,
    l.intake_case_type, l.refund_request, l.contract_status, l.not_converted_reason,
    l.converted_date, l.marketing_source, l.referred_by_name, l.referred_by_client_number
  FROM last_intakes l JOIN first_intakes f USING (id)
)"""

LATEST_INTAKES = f"""
latest_intakes AS (
  SELECT * FROM (SELECT DISTINCT ON (id, extracted_at) * FROM crm_intakes)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) = 1
)"""


def with_(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"
