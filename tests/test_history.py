"""Past states of matters and the reports built on them; the short tables are made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casefunnel.plans import contracts, history, loaders, sync
from casefunnel.schemas import MATTER_SYNC_COLUMNS
from tests.oracle import assert_same, spark_rows

CASES = [
    (history.matter_history_from, history.MATTER_HISTORY_SQL),
    (history.strategist_receipts_from, history.STRATEGIST_RECEIPTS_SQL),
    (history.monthly_receipts_restatements_from, history.MONTHLY_RECEIPTS_RESTATEMENTS_SQL),
    (history.matter_account_statement_from, history.MATTER_ACCOUNT_STATEMENT_SQL),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, request, tables, job, sql):
    d = request.getfixturevalue(tables)
    assert_same(job(spark, d), sql, d)


def test_the_table_at_any_instant_equals_a_sync_up_to_it(spark, sf0001):
    landed = loaders.matters(spark, sf0001)
    states = history.matter_history(landed.unionByName(landed.limit(50))).cache()
    times = sorted(r[0] for r in landed.select("extracted_at").distinct().collect())
    for at in (times[0], times[len(times) // 2], times[-1]):
        want = sync.sync_matters(landed.where(F.col("extracted_at") <= F.lit(at))).select(*MATTER_SYNC_COLUMNS)
        assert spark_rows(history.as_known(states, at)) == spark_rows(want)


def test_a_state_that_comes_back_gets_a_row_of_its_own(spark):
    at = lambda day: dt.datetime(2025, 1, day)
    rows = [("m", at(1), "OPEN"), ("m", at(2), "OPEN"), ("m", at(3), None), ("m", at(4), None), ("m", at(5), "OPEN"), ("m", None, "X")]
    found = history.state_history(spark.createDataFrame(rows, "id string, extracted_at timestamp, status string"))
    assert [tuple(r)[1:] for r in found.orderBy("valid_from").collect()] == [
        ("OPEN", at(1), at(3)), (None, at(3), at(5)), ("OPEN", at(5), None)]


def test_contract_list_as_known_on_a_past_day(spark, sf0001):
    day = dt.datetime(2025, 3, 1)
    landed = loaders.matters(spark, sf0001)
    lists = [
        contracts.contract_list_as_known(spark, sf0001, day),
        contracts.contract_list(
            contracts.load_legacy_contracts(spark, sf0001),
            contracts.load_crm_contracts(spark, sf0001, sync.sync_matters(landed.where(F.col("extracted_at") <= F.lit(day))))),
    ]
    known, synced = [df.where("crm_account_id is not null").cache() for df in lists]
    assert 0 < known.count() < sync.sync_matters(landed).count()
    assert spark_rows(known) == spark_rows(synced)
