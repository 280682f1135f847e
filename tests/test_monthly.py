"""Monthly reports, client totals and link checks."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from casefunnel.plans import clients, consultations, links, loaders, matters, receipts
from tests.oracle import assert_same

CASES = [
    (consultations.consultation_turnaround_from, consultations.CONSULTATION_TURNAROUND_SQL),
    (links.link_audit_from, links.LINK_AUDIT_SQL),
    (receipts.month_end_receivables_from, receipts.MONTH_END_RECEIVABLES_SQL),
    (receipts.monthly_contract_value_from, receipts.MONTHLY_CONTRACT_VALUE_SQL),
    (receipts.monthly_office_receipts_from, receipts.MONTHLY_OFFICE_RECEIPTS_SQL),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_same(job(spark, folder), sql, folder)


def test_past_month_ends_stay_as_they_were_known(spark):
    # Made-up records: a matter known from March, repriced in May; its payment landed in
    # February, moved to another matter in April and failed in June.
    at = lambda month: dt.datetime(2025, month, 15, tzinfo=dt.timezone.utc)
    landed = spark.createDataFrame(
        [("m", at(3), Decimal(100)), ("m", at(5), Decimal(50)), ("n", at(6), None)],
        "id string, extracted_at timestamp, contract_total decimal(18,2)")
    paid = spark.createDataFrame(
        [("p", at(2), "m", Decimal(70), "completed"), ("p", at(4), "n", Decimal(70), "Success"),
         ("q", at(5), "m", Decimal(80), "Completed"), ("p", at(7), "n", Decimal(70), "Failed")],
        "id string, extracted_at timestamp, matter_id string, amount decimal(18,2), status string")
    want = [(3, 1, 100, 70, 30), (4, 1, 100, 0, 100), (5, 1, 50, 80, 0), (6, 2, 50, 150, 0)]
    for copies in (1, 2):
        records = [df if copies == 1 else df.unionByName(df) for df in (landed, paid)]
        got = receipts.month_end_receivables(*records).orderBy("month").collect()
        assert [(r["month"].month, *map(int, r[1:])) for r in got] == want


def test_client_money_counts_once(spark, sf001):
    got = clients.client_lifetime_value_from(spark, sf001)
    forms = loaders.table(spark, sf001, "submissions").count()
    paid = matters.matter_outstanding_balance_from(spark, sf001).agg(F.sum("paid"), F.count("*")).first()
    totals = got.agg(F.sum("forms"), F.sum("crm_received"), F.sum("matters"), F.count("*"),
                     F.count_distinct("cluster_id"), F.sum("legacy_received")).first()
    assert totals[:3] == (forms, paid[0], paid[1]) and totals[3] == totals[4] and totals[5] > 0


def test_client_joins_form_lead_matter_and_case(spark):
    # Made-up client: two forms, a lead and a matter share an email; the legacy case names the client.
    day = dt.datetime(2024, 1, 1)
    forms = spark.createDataFrame(
        [(1, "A@x.org ", None, None, 7, None), (2, "a@x.org", None, None, 7, day), (3, "b@x.org", None, None, None, None)],
        "id long, email string, phone_number string, crm_intake_id string, legacy_id_int long, "
        "form_filled_date timestamp_ntz")
    leads = spark.createDataFrame([("i", "a@x.org", None, dt.datetime(2023, 5, 1))],
                                  "id string, client_email string, client_phone string, created_date timestamp_ntz")
    opened = spark.createDataFrame(
        [("m", None, None, "i", Decimal(500))],
        "id string, client_email string, client_phone_number string, intake_id string, contract_total decimal(18,2)")
    paid = spark.createDataFrame(
        [("p", dt.datetime(2025, 1, 1), "m", Decimal(20), "Completed")],
        "id string, extracted_at timestamp, matter_id string, amount decimal(18,2), status string")
    files = spark.createDataFrame([(11, '{"id": "7"}', day), (12, '{"id": 8}', day), (13, None, day)],
                                  "id long, client string, created_at timestamp_ntz")
    bills = spark.createDataFrame([(11, 5.5, "COMPLETED"), (11, 5.5, "COMPLETED"), (12, 9.0, "COMPLETED")],
                                  "case_id long, amount double, payment_status string")
    rows = clients.client_lifetime_value(forms, leads, opened, paid, files, bills).orderBy("cluster_id").collect()
    assert [tuple(r) for r in rows] == [
        ("form:1", 2, 1, 1, dt.datetime(2023, 5, 1), Decimal(500), Decimal(20), Decimal(11)),
        ("form:3", 1, 0, 0, None, Decimal(0), Decimal(0), Decimal(0)),
    ]


def test_dangling_values_are_listed(spark):
    # Made-up links: two rows name a missing parent, one row names none.
    tables = {"child": spark.createDataFrame([(9,), (9,), (1,), (None,)], "parent_id long"),
              "parent": spark.createDataFrame([(1,), (1,)], "id long"),
              "empty": spark.createDataFrame([], "parent_id long")}
    checked = {"child.parent_id": "parent", "empty.parent_id": "parent"}
    values = links.link_values(tables, checked)
    assert [tuple(r) for r in links.dangling_values(values).collect()] == [("child.parent_id", "9", 2)]
    assert {tuple(r) for r in links.link_audit(values, checked).collect()} == {
        ("child.parent_id", 4, 1, 2), ("empty.parent_id", 0, 0, 0)}
