import pytest

from casefunnel.plans import forms, matters
from tests.oracle import assert_same

CASES = [
    (forms.full_name_strict_from, forms.FULL_NAME_STRICT_SQL),
    (forms.earliest_submission_per_crm_id_from, forms.EARLIEST_SUBMISSION_PER_CRM_ID_SQL),
    (forms.assign_office_from, forms.ASSIGN_OFFICE_SQL),
    (forms.duplicate_submissions_by_contact_from, forms.DUPLICATE_SUBMISSIONS_BY_CONTACT_SQL),
    (forms.validate_submissions_from, forms.VALIDATE_SUBMISSIONS_SQL),
    (matters.infer_department_from, matters.INFER_DEPARTMENT_SQL),
    (matters.assign_attorney_from, matters.ASSIGN_ATTORNEY_SQL),
    (matters.cutover_signing_date_from, matters.CUTOVER_SIGNING_DATE_SQL),
    (matters.case_number_from_display_name_from, matters.CASE_NUMBER_FROM_DISPLAY_NAME_SQL),
    (matters.strip_version_suffix_from, matters.STRIP_VERSION_SUFFIX_SQL),
    (matters.client_age_years_from, matters.CLIENT_AGE_YEARS_SQL),
    (matters.matter_status_flags_from, matters.MATTER_STATUS_FLAGS_SQL),
    (matters.deposit_progress_matters_from, matters.DEPOSIT_PROGRESS_MATTERS_SQL),
    (matters.overdue_deposit_balances_from, matters.OVERDUE_DEPOSIT_BALANCES_SQL),
    (matters.link_matters_by_phone_from, matters.LINK_MATTERS_BY_PHONE_SQL),
    (matters.prefer_contact_fields_from, matters.PREFER_CONTACT_FIELDS_SQL),
    (matters.contract_sources_union_from, matters.CONTRACT_SOURCES_UNION_SQL),
    (matters.matter_outstanding_balance_from, matters.MATTER_OUTSTANDING_BALANCE_SQL),
    (matters.fee_collection_reconciliation_from, matters.FEE_COLLECTION_RECONCILIATION_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_approx_distinct_clients_within_five_percent(spark, sf001):
    from pyspark.sql import functions as F

    sub = spark.read.parquet(f"{sf001}/submissions.parquet")
    got = {r["marketing_source"]: r["clients"]
           for r in forms.approx_distinct_clients_per_source(sub).collect()}
    exact = {
        r["marketing_source"]: r["n"]
        for r in sub.where("email is not null")
        .groupBy("marketing_source")
        .agg(F.count_distinct(F.lower(F.trim("email"))).alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)
