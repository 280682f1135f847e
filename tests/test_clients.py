"""The client directory and marketing sources, against plain Python over the same clusters."""

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from casefunnel.plans import clients, identity, loaders
from casefunnel.plans.intakes import synced_intakes
from casefunnel.plans.matters import synced_matters

LAST = dt.datetime(1, 1, 1)


def _time(value):
    if value is None or isinstance(value, dt.datetime):
        return value
    return dt.datetime(value.year, value.month, value.day)


def _text(value):
    return (value or "").strip(" ") or None


def _phone(value):
    digits = re.sub("[^0-9]", "", value or "")
    digits = digits[1:] if len(digits) == 11 and digits[0] == "1" else digits
    return digits if len(digits) == 10 and digits != "0" * 10 else None


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def case(spark, request):
    folder = request.getfixturevalue(request.param)
    forms = loaders.table(spark, folder, "submissions")
    leads, matters = synced_intakes(spark, folder), synced_matters(spark, folder)
    clusters = {(r.record_type, r.record_id): r.cluster_id
                for r in identity.client_identity_resolution(forms, leads, matters).collect()}
    return folder, clusters, forms.collect(), leads.collect(), matters.collect()


def test_directory_takes_the_best_known_contacts(spark, case):
    folder, clusters, forms, leads, matters = case
    found = defaultdict(list)
    for r in matters:
        found["matter", r.id].append((4, _time(r.open_date) or LAST, r.id, r.client_full_name, r.client_email, r.client_phone_number, None))
    for r in leads:
        found["intake", r.id].append((3, r.created_date or LAST, r.id, r.client_name, r.client_email, r.client_phone, r.client_billing_postal_code))
    people = defaultdict(list)
    for r in loaders.table(spark, folder, "people").collect():
        people[r.id].append((2, LAST, r.id, r.full_name, r.email_or_alt_email, r.phone, r.zip_mailing))
    for r in forms:
        name = None if None in (r.first_name, r.last_name) else f"{r.first_name} {r.last_name}"
        found["form", str(r.id)].append((1, r.form_filled_date or LAST, r.id, name, r.email, r.phone_number, r.zip_code))
        found["form", str(r.id)] += people[r.legacy_id_int] if r.legacy_id_int is not None else []
    by_client = defaultdict(list)
    for record, cluster in clusters.items():
        by_client[cluster] += [
            (*c[:3], _text(c[3]), (_text(c[4]) or "").lower() or None, _phone(c[5]), _text(c[6])) for c in found[record]]
    want = {
        cluster: tuple(max(((*c[:3], c[k]) for c in records if c[k]), default=(None,))[-1] for k in (3, 4, 5, 6))
        for cluster, records in by_client.items()}
    got = {r.cluster_id: tuple(r)[1:] for r in clients.client_directory_from(spark, folder).collect()}
    assert got == want


def test_each_client_counts_for_the_source_that_brought_them(spark, case):
    folder, clusters, *records = case
    named = defaultdict(list)
    for order, (kind, at, rows) in enumerate(zip(
            ("form", "intake", "matter"), ("form_filled_date", "created_date", "open_date"), records)):
        for r in rows:
            if r.marketing_source is not None and r.id is not None:
                time = _time(r[at])
                named[clusters[kind, str(r.id)]].append((time is None, time or LAST, order, r.id, r.marketing_source))
    want = defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for r in clients.client_lifetime_value_from(spark, folder).collect():
        row = want[min(named.get(r.cluster_id, [(None,)]))[-1]]
        row[0] += 1
        row[1] += r.contract_value
        row[2] += r.crm_received + r.legacy_received
    got = {r.marketing_source: list(r)[1:] for r in clients.marketing_source_revenue_from(spark, folder).collect()}
    assert got == dict(want)
