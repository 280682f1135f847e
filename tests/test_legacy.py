import pytest

from casefunnel.plans import legacy
from tests.oracle import assert_same

CASES = [
    (legacy.case_completed_billing_from, legacy.CASE_COMPLETED_BILLING_SQL),
    (legacy.first_payment_date_from, legacy.FIRST_PAYMENT_DATE_SQL),
    (legacy.opening_month_receipts_from, legacy.OPENING_MONTH_RECEIPTS_SQL),
    (legacy.parse_scraped_money_from, legacy.PARSE_SCRAPED_MONEY_SQL),
    (legacy.earliest_case_per_identifier_from, legacy.EARLIEST_CASE_PER_IDENTIFIER_SQL),
    (legacy.collapse_case_fanout_from, legacy.COLLAPSE_CASE_FANOUT_SQL),
    (legacy.case_client_forms_from, legacy.CASE_CLIENT_FORMS_SQL),
    (legacy.first_touch_submission_from, legacy.FIRST_TOUCH_SUBMISSION_SQL),
    (legacy.client_first_form_extremes_from, legacy.CLIENT_FIRST_FORM_EXTREMES_SQL),
    (legacy.allocate_bundle_by_suffix_from, legacy.ALLOCATE_BUNDLE_BY_SUFFIX_SQL),
    (legacy.allocate_bundle_by_ordinal_from, legacy.ALLOCATE_BUNDLE_BY_ORDINAL_SQL),
    (legacy.case_deposit_progress_from, legacy.CASE_DEPOSIT_PROGRESS_SQL),
    (legacy.decisions_with_passed_screening_from, legacy.DECISIONS_WITH_PASSED_SCREENING_SQL),
    (legacy.latest_decision_per_submission_from, legacy.LATEST_DECISION_PER_SUBMISSION_SQL),
    (legacy.latest_screening_per_submission_from, legacy.LATEST_SCREENING_PER_SUBMISSION_SQL),
    (legacy.resolve_decision_roles_from, legacy.RESOLVE_DECISION_ROLES_SQL),
    (legacy.strategist_monthly_outcomes_from, legacy.STRATEGIST_MONTHLY_OUTCOMES_SQL),
    (legacy.first_file_review_assignee_from, legacy.FIRST_FILE_REVIEW_ASSIGNEE_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)
