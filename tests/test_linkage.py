"""Linking leads to legacy clients; the people of the second test are made up for it."""

import numpy as np

from casefunnel import schemas
from casefunnel.plans import linkage, loaders


def test_known_links_are_found_again(spark, sf001):
    found = linkage.match_legacy_clients_from(spark, sf001).cache()
    assert found.count() == found.select("intake_id").distinct().count()
    assert found.count() == loaders.intakes(spark, sf001).select("id").distinct().count()
    assert found.where("(person_id is null) != (probability is null) or probability <= 0.5 or probability > 1").isEmpty()
    quality = linkage.linkage_quality(found, loaders.matters(spark, sf001))
    assert quality["known"] >= 100 and quality["precision"] >= 0.95 and quality["recall"] >= 0.9


def test_placeholders_and_relatives_prove_nothing(spark):
    people = [(i, f"Person {i}", f"p{i}@x.example", f"555123{i:04}", "60601") for i in range(200)]
    people += [(900 + i, f"Other {i}", "none@x.example", "0000000000", None) for i in range(30)]
    table = spark.createDataFrame(people, "id long, full_name string, email_or_alt_email string, phone string, zip_mailing string")
    leads = [
        ("same", " person 7 ", "P7@x.example", "(555) 123-0007", "60601-1234"),
        ("relative", "Child 8", "c8@x.example", "5551230008", None),
        ("placeholder", "New", "none@x.example", "0000000000", None),
        ("nothing", None, None, None, None),
    ]
    leads += [(f"known{i}", *row[1:]) for i, row in enumerate(people[50:150])]
    rows = [{"id": i, "client_name": n, "phone": p, "client": {"email": e, "postal_code": z}} for i, n, e, p, z in leads]
    intakes = spark.createDataFrame([{f.name: r.get(f.name) for f in schemas.CRM_INTAKES_RAW} for r in rows], schemas.CRM_INTAKES_RAW)
    found = {r.intake_id: r.person_id for r in linkage.match_legacy_clients(intakes, table).collect()}
    assert [found[i] for i in ("same", "relative", "placeholder", "nothing")] == [7, None, None, None]
    assert all(found[f"known{i}"] == 50 + i for i in range(100))
    assert linkage.match_legacy_clients(intakes, table.limit(0)).where("person_id is not null").isEmpty()


def test_agreement_is_learned_from_patterns():
    """Patterns drawn from known rates give back those rates."""
    draw, chance, same = np.random.default_rng(2), np.array([0.001, 0.01, 0.02]), np.array([0.95, 0.8, 0.7])
    matches = draw.random((5000, 3)) < same
    others = draw.random((2_000_000, 3)) < chance
    rows = np.vstack([matches, others]).astype(int)
    patterns, times = np.unique(rows[rows.any(axis=1)], axis=0, return_counts=True)
    found, share = linkage.learn_agreement(patterns, times.astype(float), chance, float(len(rows)))
    assert np.allclose(found, same, atol=0.05) and abs(share * len(rows) - 5000) < 500
