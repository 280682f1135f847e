"""Edge cases on small rows built here; every name and value is made up."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from casefunnel.functions import columns as C
from casefunnel.operators.dedup import latest_per_key
from casefunnel.operators.layout import attach
from casefunnel.operators.merge import patch_columns, upsert
from casefunnel.plans import forms, intakes, legacy, matters, patches, sync
from casefunnel.schemas import CRM_MATTERS_RAW, CRM_PAYMENTS_RAW
from casefunnel.sources.crm import type_matters, type_payments

D = Decimal


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_scalar_functions(spark):
    assert spark.createDataFrame([("Ana", None), ("", "Ruiz")], "a string, b string").select(
        C.full_name("a", "b")).collect() == [(None,), (" Ruiz",)]
    assert one_col(spark, ["A - B - C", "A", None, "10002  -Name"], "string",
                   C.case_number_from_name) == ["A - B", "A - ", None, "10002  -Name - "]
    assert one_col(spark, ["U-visa 01", "U-visa 001", "I-130 Spouse", "T 12\n", None], "string",
                   C.strip_version_suffix) == ["U-visa", "U-visa 001", "I-130 Spouse", "T 12\n", None]
    assert one_col(spark, ["INT-00042", "INT-", None], "string", C.digits_to_id) == [42, None, None]
    assert one_col(spark, ["$1,234.50", "n/a", "", "1500", None], "string", C.parse_money) == [
        D("1234.50"), None, None, D("1500.00"), None]
    dob = dt.date(2000, 2, 29)
    for as_of, age in ((dt.date(2023, 2, 28), 22), (dt.date(2023, 3, 1), 23), (dt.date(2024, 2, 29), 24)):
        assert one_col(spark, [dob], "date", lambda c: C.age_years(c, as_of)) == [age]
    assert one_col(spark, [dt.datetime(2024, 7, 1, 5, 30)], "timestamp_ntz", C.local_date) == [
        dt.date(2024, 6, 30)]
    assert one_col(spark, ["2024-07-27T12:06:40.000+0000", "2024-07-27T12:06:40.000+0200", "junk"],
                   "string", C.parse_instant) == [
        dt.datetime(2024, 7, 27, 12, 6, 40), dt.datetime(2024, 7, 27, 10, 6, 40), None]
    assert one_col(spark, ["2024-02-29", "2023-02-29", "2024-2-3", None], "string", C.parse_date) == [
        dt.date(2024, 2, 29), None, None, None]


def test_test_record_names(spark):
    keep = one_col(spark, ["TEST Lead", "Pat Trainor", "Ana Ruiz", None], "string", sync.not_test_record)
    assert keep == [False, False, True, True]


def test_latest_is_highest_id_not_latest_time(spark):
    df = spark.createDataFrame(
        [(1, 7, dt.datetime(2024, 1, 1, 12)), (2, 7, dt.datetime(2024, 1, 1, 9)), (3, None, None),
         (4, None, None)], "id long, k long, t timestamp_ntz")
    got = {r["k"]: r["id"] for r in latest_per_key(df, "k", "id").collect()}
    assert got == {7: 2, None: 4}


def test_first_touch_tries_no_other_form(spark):
    cases = spark.createDataFrame([(9, '{"id": "55"}', dt.datetime(2024, 3, 1))],
                                  "id long, client string, created_at timestamp_ntz")
    subs = spark.createDataFrame(
        [(1, 55, dt.datetime(2024, 4, 1)), (2, 55, dt.datetime(2024, 1, 1))],
        "id long, legacy_id_int long, form_filled_date timestamp_ntz")
    assert legacy.first_touch_submission(cases, subs).collect()[0].asDict() == {
        "case_id": 9, "client_id": 55, "submission_id": None}


def test_case_status_and_first_payment(spark):
    cases = spark.createDataFrame([(1, "Open"), (2, "Closed"), (3, "OPEN")], "id long, case_status string")
    timeline = spark.createDataFrame(
        [(1, None, dt.datetime(2024, 5, 1)), (1, "Filed", dt.datetime(2024, 4, 1)),
         (2, "Paused", None), (2, "Filed", dt.datetime(2024, 6, 1))],
        "case_id long, activity string, instant timestamp_ntz")
    got = {r["case_id"]: r["status"] for r in legacy.latest_case_status(cases, timeline).collect()}
    assert got == {1: "Open", 2: "Paused", 3: "OPEN"}
    billing = spark.createDataFrame(
        [(1, 10.0, "FAILED", dt.datetime(2024, 1, 1), None),
         (1, 20.0, "COMPLETED", dt.datetime(2024, 1, 5), None)],
        "case_id long, amount double, payment_status string, paid_on timestamp_ntz, created_at timestamp_ntz")
    got = {r[0]: r[1] for r in legacy.first_payment_date(cases, billing).collect()}
    assert got == {1: dt.datetime(2024, 1, 1), 2: None, 3: None}


def test_opening_month_upper_bound_is_midnight_of_last_day(spark):
    cases = spark.createDataFrame([(1, dt.datetime(2024, 2, 10, 8)), (2, None)],
                                  "id long, created_at timestamp_ntz")
    created = dt.datetime(2024, 2, 10, 9)
    billing = spark.createDataFrame(
        [(1, 100.0, "COMPLETED", dt.datetime(2024, 2, 29), created),
         (1, 100.0, "COMPLETED", dt.datetime(2024, 2, 29), created),
         (1, 7.0, "COMPLETED", dt.datetime(2024, 2, 29, 10), created),
         (1, 5.0, "completed", dt.datetime(2024, 2, 12), created),
         (2, 9.0, "COMPLETED", dt.datetime(2024, 2, 12), created)],
        "case_id long, amount double, payment_status string, paid_on timestamp_ntz, created_at timestamp_ntz")
    got = {r[0]: r[1] for r in legacy.opening_month_receipts(cases, billing).collect()}
    assert got == {1: D("200.00"), 2: D("0.00")}


def test_bundle_allocation_rules(spark):
    dec = spark.createDataFrame(
        [(1, 1, D(1000), D(200), D(50), True), (2, 5, D(1000), D(200), D(50), False),
         (3, 6, D(1000), D(200), D(50), None), (4, 2, D(1), D(1), D(1), False)],
        "id long, status_id int, contract_price decimal(18,2), down_payment_amount decimal(18,2), "
        "down_payment_received decimal(18,2), bundle_case_contract boolean")
    cn = spark.createDataFrame(
        [(1, "X-1", 1), (1, "X-11", 2), (2, "X-2", None), (3, "X-2", 2), (4, "Y-1", 1)],
        "contract_id long, case_number string, case_number_client_count int")
    got = sorted((r[0], r[1], r[2], r[3], r[4])
                 for r in legacy.allocate_bundle_by_suffix(dec, cn).collect())
    assert got == [(1, "X-1", D(1000), D(200), D(50)), (1, "X-11", D(0), D(0), D(0)),
                   (2, "X-2", D(1000), D(1000), D(1000)), (3, "X-2", D(0), D(0), D(0))]
    got = sorted((r[0], r[1], r[2]) for r in legacy.allocate_bundle_by_ordinal(dec, cn).collect())
    assert got == [(1, "X-1", D(1000)), (1, "X-11", D(0)), (2, "X-2", D(1000)), (3, "X-2", D(0)),
                   (4, "Y-1", D(1))]


def test_deposit_progress(spark):
    m = spark.createDataFrame(
        [("a", D(500), D(700)), ("b", D(500), D(200)), ("c", None, D(10)), ("d", D(300), None)],
        "id string, initial_deposit_total decimal(18,2), initial_deposit_paid decimal(18,2)")
    got = {r[0]: (r[1], r[2]) for r in matters.deposit_progress_matters(m).collect()}
    assert got == {"a": (D(500), D(0)), "b": (D(200), D(300)), "c": (D(0), D(0)), "d": (D(0), D(300))}


def test_office_rules_and_zip_keys(spark):
    subs = spark.createDataFrame(
        [(1, "75001", dt.datetime(2023, 7, 7)), (2, "75001", dt.datetime(2023, 7, 8)),
         (3, "75001-1234", dt.datetime(2024, 1, 1)), (4, "99999", dt.datetime(2024, 1, 1)),
         (5, "78201", None), (6, None, None)],
        "id long, zip_code string, form_filled_date timestamp_ntz")
    oz = spark.createDataFrame([("75001", "DAL"), ("75001-1234", "HOU"), ("78201", "SAT"),
                                ("78201", "SAT")], "zip_code string, office_code string")
    got = sorted((r[0], r[1]) for r in forms.assign_office(subs, oz).collect())
    assert got == [(1, "VIRTUAL"), (2, "DAL"), (3, "DAL"), (3, "HOU"), (4, "VIRTUAL"),
                   (5, "SAT"), (5, "SAT"), (6, "VIRTUAL")]


def test_department_cutover_and_status(spark):
    m = spark.createDataFrame(
        [("a", "", "VAWA", None, dt.date(2024, 8, 20), dt.datetime(2024, 8, 15, 3)),
         ("b", None, "X", "U-visa 01", dt.date(2024, 8, 20), None),
         ("c", "Family", "VAWA", "T-visa", dt.date(2024, 9, 2), dt.datetime(2024, 8, 1))],
        "id string, department string, case_type string, case_sub_type string, open_date date, "
        "intake_signed_date timestamp_ntz")
    got = {r[0]: (r[1], r[2]) for r in matters.infer_department(m).collect()}
    assert got == {"a": ("", "Family"), "b": ("Removal", "Removal"), "c": ("Family", "Family")}
    got = {r[0]: r[1] for r in matters.cutover_signing_date(m).collect()}
    assert got == {"a": dt.date(2024, 8, 14), "b": dt.date(2024, 8, 20), "c": dt.date(2024, 9, 2)}
    it = spark.createDataFrame(
        [("i1", "m1", True, None), ("i2", None, True, "Not converted"),
         ("i3", None, None, "Not Converted"), ("i4", "gone", False, "Missed Consultation")],
        "id string, matter_id string, dnq boolean, strategy_analyst_status string")
    mt = spark.createDataFrame([("m1",)], "id string")
    got = {r[0]: (r[1], r[2]) for r in intakes.consultation_status(it, mt).collect()}
    assert got == {"i1": (1, "Converted to contract"), "i2": (3, "Does not qualify"),
                   "i3": (None, "Not Converted"), "i4": (4, "Missed Consultation")}


def test_upsert_overwrites_with_null_and_keeps_absent_columns(spark):
    target = spark.createDataFrame([("k1", "old", "keep", "first")],
                                   "id string, a string, b string, f string")
    source = spark.createDataFrame([("k1", None, "new"), ("k2", "x", "y")], "id string, a string, f string")
    got = {r["id"]: r.asDict() for r in upsert(target, source, ["id"]).collect()}
    assert got["k1"] == {"id": "k1", "a": None, "b": "keep", "f": "new"}
    assert got["k2"] == {"id": "k2", "a": "x", "b": None, "f": "y"}
    got = {r["id"]: r.asDict() for r in upsert(target, source, ["id"], frozen=["f"]).collect()}
    assert got["k1"]["f"] == "first" and got["k2"]["f"] == "y"
    patched = {r["id"]: r.asDict() for r in patch_columns(
        target, spark.createDataFrame([("k1", "p")], "id string, b string"), ["id"], ["b"]).collect()}
    assert patched == {"k1": {"id": "k1", "a": "old", "b": "p", "f": "first"}}


def _raw_matter(spark, rows):
    return spark.createDataFrame(rows, CRM_MATTERS_RAW)


def _matter(mid, at, client=True, intake=True, name="Ana Ruiz", open_date="2024-11-15"):
    return {
        "id": mid, "name": "MAT-1", "intake_id": "I" + mid,
        "intake": {"name": "INT-1", "signed_date": None, "down_payment_total": 100.0,
                   "down_payment_paid": 50.0, "strategist_id": "S", "coordinator_id": None,
                   "scheduled_date": None, "source": "TV"} if intake else None,
        "open_date": open_date, "client_name": name,
        "client": {"legacy_id": None, "client_number": "C", "dob": "1990-01-01", "phone": "1",
                   "email": None, "address": None, "birth_country": None, "country": None}
        if client else None,
        "display_name": "1 - A", "department": None, "case_type": None, "case_sub_type": None,
        "sub_sub_type": None, "status": "Open", "contract_total": 10.0, "fee_paid": None,
        "filing_fee_total": None, "filing_fee_paid": None, "created_by_id": "U",
        "created_date": "2024-11-15T10:00:00.000+0000", "extracted_at": at,
    }


def test_matter_sync_rules(spark):
    t1, t2 = dt.datetime(2024, 12, 1), dt.datetime(2024, 12, 2)
    raw = _raw_matter(spark, [
        _matter("m1", t1, intake=False), _matter("m1", t1, intake=False),
        _matter("m2", t1), _matter("m2", t2, client=False),
        _matter("m3", t1, client=False), _matter("m4", t1, name="TEST x"),
        _matter("m5", t1, open_date="2024-07-26"),
    ])
    landed = type_matters(raw)
    out = {r["id"]: r for r in sync.sync_matters(landed).collect()}
    assert set(out) == {"m1", "m2"}
    assert out["m1"]["intake_id"] is None and out["m1"]["initial_deposit_total"] is None
    assert out["m2"]["intake_id"] == "Im2"
    summary = sync.matter_sync_summary(raw).collect()[0].asDict()
    assert summary == {"records_read": 7, "excluded": 2, "rejected": 2, "loaded": 2}


def test_trust_deposit_window_and_nulls(spark):
    m = spark.createDataFrame(
        [("a", dt.date(2024, 11, 15)), ("b", dt.date(2024, 11, 20)), ("c", dt.date(2024, 12, 1)),
         ("z", dt.date(2024, 10, 1))], "id string, open_date date")
    at = dt.datetime(2025, 1, 1)
    pays = type_payments(spark.createDataFrame([
        ("p1", "a", 10.0, "2024-10-01", "Completed", "Matter Fee", at),
        ("p2", "a", 20.0, "2024-11-30", "success", "matter fee", at),
        ("p3", "a", 40.0, "2024-12-01", "Completed", "Matter Fee", at),
        ("p4", "a", 99.0, "2024-11-02", "Pending", "Matter Fee", at),
        ("p5", "c", None, "2024-12-05", "Completed", "Matter Fee", at),
        ("p6", "a", 5.0, "2024-11-03", "Completed", "Filing Fee", at),
        ("p7", "a", 7.0, "2024-11-04", "Completed", "Matter Fee", dt.datetime(2024, 11, 5)),
        ("p7", "a", 7.0, "2024-11-04", "Failed", "Matter Fee", dt.datetime(2024, 11, 6)),
    ], CRM_PAYMENTS_RAW))
    got = {r[0]: r[2] for r in patches.trust_deposits(m, pays).collect()}
    assert got == {"a": D("30.00"), "b": D("0.00"), "c": None}


def test_a_row_without_a_key_finds_no_record(spark):
    """Made-up records, one of them under the very number by which a row without a key is dealt out."""
    rows = spark.createDataFrame([(1, 7), (2, None), (3, 8)], "id bigint, key bigint")
    dealt = rows.where("id = 2").select(F.hash("id")).first()[0]
    records = spark.createDataFrame([(7, "seven"), (dealt, "nobody's")], "id bigint, word string")
    found = attach(rows, "record", records, F.col("key"), row_id=F.col("id"))
    assert {r["id"]: r["record"] and r["record"]["word"] for r in found.collect()} == {1: "seven", 2: None, 3: None}
