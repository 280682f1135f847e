import pytest

from casefunnel.plans import patches, sync
from tests.oracle import assert_same

CASES = [
    (sync.sync_matters_from, sync.SYNC_MATTERS_SQL),
    (sync.sync_intakes_from, sync.SYNC_INTAKES_SQL),
    (sync.matter_sync_summary_from, sync.MATTER_SYNC_SUMMARY_SQL),
    (sync.intake_sync_summary_from, sync.INTAKE_SYNC_SUMMARY_SQL),
    (patches.trust_deposits_from, patches.TRUST_DEPOSITS_SQL),
    (patches.repair_addresses_from, patches.REPAIR_ADDRESSES_SQL),
    (patches.backfill_crm_ids_from, patches.BACKFILL_CRM_IDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)
