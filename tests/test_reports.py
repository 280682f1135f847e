import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from casefunnel import params, schemas
from casefunnel.plans import consultations, contracts, loaders, revenue
from casefunnel.plans.sync import sync_intakes, sync_matters


def _types(df):
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def test_contract_list_layout_and_branches(spark, sf001):
    cl = contracts.contract_list_from(spark, sf001)
    assert _types(cl) == contracts.CONTRACT_COLUMNS
    assert cl.count() == cl.distinct().count()
    matters = sync_matters(loaders.matters(spark, sf001))
    crm = cl.where(F.col("crm_account_id").isNotNull())
    assert crm.count() == crm.select("crm_account_id").distinct().count() == matters.count()
    decisions = loaders.table(spark, sf001, "decisions").where("status_id in (1, 5, 6)")
    got = {r[0] for r in cl.where("disposition_id > 0 and crm_account_id is null")
           .select("disposition_id").distinct().collect()}
    assert got == {r[0] for r in decisions.select("id").collect()}
    legacy = cl.where("crm_account_id is null and case_number is not null")
    assert legacy.count() == legacy.select("case_number").distinct().count()


def test_business_review_infers_blank_departments(spark, sf001):
    br = contracts.business_review_from(spark, sf001)
    assert _types(br) == [(n, t) for n, t in contracts.CONTRACT_COLUMNS]
    assert br.where(F.col("department") == "").count() == 0
    cl = contracts.contract_list_from(spark, sf001).where(F.col("crm_account_id").isNotNull())
    assert br.count() == cl.count()


def test_case_revenue_one_row_per_case_number(spark, sf001):
    cr = revenue.case_revenue_from(spark, sf001).cache()
    assert cr.columns == revenue.REVENUE_COLUMNS and len(cr.columns) == 46
    numbered = cr.where("case_number is not null")
    assert numbered.count() == numbered.select("case_number").distinct().count()
    unnumbered = contracts.contract_list_from(spark, sf001).where("case_number is null").cache()
    got, listed = cr.where("case_number is null"), [unnumbered.count(), unnumbered.agg(F.sum("sd_contract_total_price")).first()[0]]
    assert [got.count(), got.agg(F.sum("sd_contract_total_price")).first()[0]] == listed and listed[0] > 1
    bad = cr.where(F.col("deposit_running_total") + F.col("remaining_balance")
                   != F.coalesce("sd_opening_deposit", F.lit(0)))
    assert bad.count() == 0
    assert cr.where(F.col("office_code").isNull()).count() == 0
    assert cr.where("crm_account_id is null and deposit_running_total > 0").count() > 500
    assert cr.where("screener_author is not null").count() > 0


def test_consultation_metrics_layout(spark, sf001):
    cm = consultations.consultation_metrics_from(spark, sf001)
    assert [n for n, _ in consultations.METRIC_COLUMNS] == cm.columns and len(cm.columns) == 34
    n_intakes = sync_intakes(loaders.intakes(spark, sf001)).count()
    crm_ids = cm.where(F.col("id").startswith("a1N")).select("id").distinct().count()
    assert crm_ids == n_intakes


def test_latest_decision_outside_period_drops_the_form(spark):
    # Made-up decisions: form 1's latest decision falls after the period.
    ts = lambda *a: dt.datetime(*a, tzinfo=dt.timezone.utc)
    dec = spark.createDataFrame(
        [(1, 10, 2, ts(2024, 5, 1)), (2, 10, 4, ts(2024, 8, 1)), (3, 11, 6, ts(2024, 6, 1))],
        "id long, submission_id long, status_id int, timestamp timestamp")
    for c, t in (("consulta_date", "date"), ("signing_date", "date"), ("case_type_id", "int"),
                 ("case_type", "string"), ("contract_price", "decimal(18,2)"),
                 ("down_payment_amount", "decimal(18,2)"), ("consulted_by_id", "bigint"),
                 ("not_converted_reason", "int"), ("reason_for_dnq_id", "int")):
        dec = dec.withColumn(c, F.lit(None).cast(t))
    subs = spark.createDataFrame([(10, "A", "B"), (11, "C", "D")], "id long, first_name string, last_name string")
    for c in ("phone_number", "marketing_source"):
        subs = subs.withColumn(c, F.lit(None).cast("string"))
    for c in ("initial_submission_date", "form_filled_date"):
        subs = subs.withColumn(c, F.lit(None).cast("timestamp_ntz"))
    scr = spark.createDataFrame([], "id long, submission_id long, time_stamp timestamp_ntz, intake_result_id int")
    staff = spark.createDataFrame([], "id long, f_name string, l_name string, team_name string, "
                                      "office_location_name string, work_email string")
    cn = spark.createDataFrame([(3, "77-1", None, 1)], "contract_id long, case_number string, "
                                                       "case_type_id int, case_number_client_count int")
    cases = spark.createDataFrame([(5, "77-1-", dt.datetime(2024, 6, 2))],
                                  "id long, case_number_identifier string, created_at timestamp_ntz")
    billing = spark.createDataFrame([(5, 30.0, "COMPLETED")], "case_id long, amount double, payment_status string")
    rows = consultations.legacy_consultations(dec, subs, scr, staff, cn, cases, billing).collect()
    assert [r["id"] for r in rows] == ["3"]
    assert rows[0]["consulta_status"] == "Converted to contract"
    assert rows[0]["down_payment_received"] is None or rows[0]["down_payment_received"] == Decimal("0")


def test_strategist_by_either_id_matches_the_or_join(spark):
    staff = spark.createDataFrame(
        [(1, "crmA", "a@x"), (2, "crmA", "b@x"), (3, "crmC", "c@x"), (4, None, "d@x")],
        "id bigint, crm_user_id string, work_email string",
    )
    rows = spark.createDataFrame(
        [
            ("r1", "crmA", 3),     # two staff by CRM id plus one more by id
            ("r2", "crmA", 1),     # the id match is one of the CRM matches
            ("r3", "crmZ", 4),     # by id only
            ("r4", None, None),    # nothing to match
            ("r5", "crmZ", 99),    # keys that match no staff
            ("r6", None, 2),
            ("r6", None, 2),       # repeated row
        ],
        "rid string, lm_strategy_specialist string, sd_consulted_by_id bigint",
    )
    got = revenue.strategist_by_either_id(rows, staff)
    st = staff.select(F.col("id").alias("sid"), F.col("crm_user_id").alias("scrm"),
                      F.col("work_email").alias("strategy_specialist_email"))
    expected = rows.join(
        st,
        (F.col("lm_strategy_specialist") == F.col("scrm")) | (F.col("sd_consulted_by_id") == F.col("sid")),
        "left",
    ).select(*rows.columns, "strategy_specialist_email")
    assert got.columns == expected.columns
    assert sorted(got.collect(), key=str) == sorted(expected.collect(), key=str)
    assert got.count() == 10


def _rows(spark, schema, *rows):
    """Made-up records; columns that a record doesn't name are NULL."""
    return spark.createDataFrame([{f.name: row.get(f.name) for f in schema} for row in rows], schema)


@pytest.fixture(scope="module")
def office(spark, sf001):
    """A made-up practice: two clients of the legacy system and three of the CRM."""
    def made(name, *rows):
        return _rows(spark, loaders.table(spark, sf001, name).schema, *rows)

    day = dt.datetime(2024, 3, 5, 10)
    money = Decimal("1000.00")
    return {
        "staff": made(
            "staff", {"id": 1, "crm_user_id": "U1", "f_name": "Ada", "l_name": "Long", "work_email": "Ada@firm.example"},
            {"id": 2, "f_name": "Bo", "l_name": "Short", "work_email": "bo@firm.example"}),
        "submissions": made(
            "submissions", {"id": 10, "first_name": "C", "last_name": "D", "phone_number": "3125550101", "zip_code": "60601"},
            {"id": 11, "crm_intake_id": "a1N000000000001", "phone_number": "0000000000", "zip_code": "99999"},
            {"id": 12, "phone_number": "0000000000"}),
        "screenings": made(
            "screenings", {"id": 1, "submission_id": 10, "intake_result_id": 1, "screener_owner": "X Y", "time_stamp": day},
            {"id": 2, "submission_id": 10, "intake_result_id": 1, "screener_owner": " BO@firm.example", "time_stamp": day}),
        "decisions": made(
            "decisions", {"id": 5, "submission_id": 10, "status_id": 6, "contract_price": money, "consulted_by_id": 1,
                          "down_payment_amount": Decimal(300), "down_payment_received": Decimal(200),
                          "bundle_case_contract": True}),
        "case_numbers": made("case_numbers", {"contract_id": 5, "case_number": "77-1"}, {"contract_id": 5, "case_number": "77-2"}),
        "cases": made(
            "cases", {"id": 70, "case_number_identifier": "77-1-", "created_at": day, "contract_total": "$9", "case_status": "OPEN"},
            {"id": 71, "case_number_identifier": "88-1", "created_at": day, "contract_total": "$1,500.00"}),
        "billing": made(
            "billing", {"case_id": 70, "amount": 120.0, "payment_status": "COMPLETED", "paid_on": day, "created_at": day},
            {"case_id": 70, "amount": 50.0, "payment_status": "FAILED", "paid_on": day, "created_at": day}),
        "office_zips": made("office_zips", {"zip_code": "60601", "office_code": "SAT"}),
        "matters": _rows(
            spark, schemas.MATTERS,
            {"id": "M1", "intake_id": "a1N000000000001AAA", "display_name": "M - 1", "client_phone_number": "3125550101"},
            {"id": "M2", "display_name": "M - 2", "client_phone_number": "0000000000"},
            {"id": "M3", "display_name": "M - 3", "client_phone_number": "3125550101", "strategy_specialist": "U1"}),
        "intakes": _rows(
            spark, schemas.INTAKES,
            {"id": "a1N000000000001AAA", "matter_id": "M1", "client_billing_postal_code": "60601-1234",
             "strategy_specialist_email": " ADA@firm.example "}),
    }


def _gathered(office):
    legacy = contracts.legacy_contracts(*[office[t] for t in (
        "decisions", "submissions", "screenings", "staff", "case_numbers", "cases", "billing")])
    crm = contracts.crm_contracts(*[office[t] for t in (
        "matters", "submissions", "screenings", "decisions", "staff", "intakes")])
    return legacy, crm


def test_a_contract_is_listed_once_with_its_decisions_money(office):
    rows = contracts.contract_list(*_gathered(office)).where("crm_account_id is null").collect()
    prices = {r["case_number"]: (r["sd_contract_total_price"], r["sd_opening_deposit"], r["is_signed"]) for r in rows}
    assert len(rows) == 3 and prices == {
        "77-1": (Decimal(1000), Decimal(300), True),
        "77-2": (Decimal(0), Decimal(0), False),     # a bundle's money counts once
        "88-1": (Decimal(1500), None, None),         # only a scraped case tells of it
    }


def test_matters_link_by_intake_then_by_a_usable_phone(office):
    rows = contracts.contract_list(*_gathered(office)).where("crm_account_id is not null").collect()
    assert {r["crm_account_id"]: r["submission_id"] for r in rows} == {"M1": 11, "M2": None, "M3": 10}
    assert {r["crm_account_id"]: r["sd_strategy_specialist"] for r in rows} == {"M1": None, "M2": None, "M3": "Ada Long"}


def test_revenue_of_a_case_and_the_people_around_it(office):
    legacy, crm = _gathered(office)
    found = revenue.case_revenue(legacy, crm, *[office[t] for t in ("cases", "billing", "staff", "office_zips")])
    rows = {r["case_number"]: r for r in found.collect()}
    case = rows["77-1"]
    assert (case["deposit_running_total"], case["remaining_balance"]) == (Decimal(120), Decimal(180))
    assert case["screener_author"] == "Bo Short" and case["strategy_specialist_email"] == "Ada@firm.example"
    assert rows["M - 1"]["office_code"] == "SAT"  # the client's own zip, not the form's
    assert rows["M - 2"]["office_code"] == params.VIRTUAL_OFFICE
    assert len(rows) == 6


def test_contracts_without_a_case_number_all_stay(spark, sf001, office):
    """Two made-up matters, archived contracts, scraped cases and decisions that nobody numbered.

    The money of a consultation is counted with its case numbers, so without one it is 0.
    """
    archive = _rows(
        spark, loaders.table(spark, sf001, "legacy_contracts").schema,
        {"id": 1, "contract_total": "$100.00"}, {"id": 2, "case_identifier": " ", "contract_total": "200"})
    day = dt.datetime(2024, 3, 5, 10)
    case = {"created_at": day, "contract_total": "$10.00"}
    cases = _rows(
        spark, office["cases"].schema, case | {"id": 1}, case | {"id": 2, "case_number_identifier": "-"},
        {"id": 3, "client": '{"id": 5}', "case_number_identifier": "9-1", "created_at": day})
    price = {"status_id": 1, "contract_price": Decimal(1000)}
    decisions = _rows(spark, office["decisions"].schema, price | {"id": 1}, price | {"id": 2})
    people = _rows(spark, loaders.table(spark, sf001, "people").schema, {"id": 5, "zip_mailing": "60601-0001"})
    matters = _rows(
        spark, schemas.MATTERS, {"id": "M1", "contract_total": Decimal(10000)}, {"id": "M2", "contract_total": Decimal(10000)})
    tables = {name: office[name] for name in ("submissions", "screenings", "staff")}
    empty = office["case_numbers"].limit(0)
    legacy = contracts.legacy_contracts(
        decisions, **tables, case_numbers=empty, cases=cases, billing=office["billing"], people=people, archive=archive)
    crm = contracts.crm_contracts(matters, decisions=decisions, intakes=office["intakes"], **tables)
    found = revenue.case_revenue(legacy, crm, cases, office["billing"], office["staff"], office["office_zips"])
    found = found.cache()
    for report in (contracts.contract_list(legacy, crm), found):
        unnumbered = report.where("case_number is null").cache()
        assert unnumbered.count() == 8 and unnumbered.agg(F.sum("sd_contract_total_price")).first()[0] == 20320
    assert found.where("case_number = '9-1'").first()["office_code"] == "SAT"  # the client never filled in a form


@pytest.fixture()
def shuffled(spark):
    """Joins as on large tables: by shuffles, whose partitions stay as they are."""
    large = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in large}
    for name, value in large.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def _largest_share(df):
    """The part of the rows that the fullest partition holds."""
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_cases_without_a_client_are_spread_over_tasks(spark, sf001, office, shuffled):
    """400 made-up cases, half of them without a number, that name no client."""
    cases = _rows(spark, office["cases"].schema, *[
        {"id": i, "case_number_identifier": f"{i}-1" if i % 2 else None} for i in range(100, 500)])
    people = _rows(spark, loaders.table(spark, sf001, "people").schema, {"id": 5})
    legacy = contracts.legacy_contracts(cases=cases, people=people, **{name: office[name] for name in (
        "decisions", "submissions", "screenings", "staff", "case_numbers", "billing")})
    assert legacy.count() == 402 and _largest_share(legacy) < 0.3


def test_contracts_without_a_case_are_spread_over_tasks(spark, office, shuffled, monkeypatch):
    """400 made-up matters, which no scraped case belongs to, when the file reviews are looked up."""
    matters = _rows(spark, schemas.MATTERS, *[{"id": f"M{i}"} for i in range(400)])
    crm = contracts.crm_contracts(matters, *[office[t] for t in (
        "submissions", "screenings", "decisions", "staff", "intakes")])
    reviews = spark.createDataFrame([(70, "Ada Long")], "case_id bigint, paralegal_assigned string")
    reviewed, named = [], revenue.strategist_by_either_id
    monkeypatch.setattr(revenue, "strategist_by_either_id", lambda df, staff: reviewed.append(df) or named(df, staff))
    revenue.case_revenue(_gathered(office)[0], crm, *[office[t] for t in ("cases", "billing", "staff", "office_zips")],
                         paralegals=reviews)
    assert _largest_share(reviewed[0]) < 0.3


def test_the_strategist_is_found_by_email_in_any_case(office):
    found = consultations.crm_consultations(*[office[t] for t in (
        "intakes", "matters", "submissions", "screenings", "decisions", "staff")]).collect()
    assert [(r["strategist_id"], r["submission_id"]) for r in found] == [(1, 11)]


def test_stage_times_follow_the_highest_id(spark):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    calls = spark.createDataFrame([(1, 7, late), (2, 7, early), (3, 8, None)], "id long, submission_id long, time_stamp timestamp_ntz")
    made = spark.createDataFrame([(9, 7, late)], "id long, submission_id long, timestamp timestamp_ntz")
    found = consultations.stage_times(calls, made).orderBy("submission_id").collect()
    assert [tuple(r) for r in found] == [(7, early, None, late), (8, None, None, None)]
