import re

from pyspark.sql import Row

from casefunnel.operators.graph import connected_components
from casefunnel.plans import identity, loaders, sync


def brute_force_clusters(forms, intakes, matters):
    """Union-find over every pair rule, written independently."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    def phone(p):
        if p is None:
            return None
        d = re.sub(r"[^0-9]", "", p)
        if len(d) == 11 and d.startswith("1"):
            d = d[1:]
        return d if len(d) == 10 and set(d) != {"0"} else None

    def email(e):
        return None if e is None else e.strip(" ").lower()

    recs = []
    for r in forms:
        recs.append((f"form:{r['id']}", email(r["email"]), phone(r["phone_number"])))
    for r in intakes:
        recs.append((f"intake:{r['id']}", email(r["client_email"]), phone(r["client_phone"])))
    for r in matters:
        recs.append((f"matter:{r['id']}", email(r["client_email"]), phone(r["client_phone_number"])))
    by_key = {}
    for label, e, p in recs:
        find(label)
        for k in (("e", e), ("p", p)):
            if k[1] is not None:
                by_key.setdefault(k, []).append(label)
    for labels in by_key.values():
        for x in labels[1:]:
            union(labels[0], x)
    intake_ids = {r["id"] for r in intakes}
    short = {i[:15]: i for i in intake_ids}
    for r in forms:
        c = r["crm_intake_id"]
        if c in intake_ids:
            union(f"form:{r['id']}", f"intake:{c}")
        if c in short and short[c][:15] == c:
            union(f"form:{r['id']}", f"intake:{short[c]}")
    for r in matters:
        if r["intake_id"] in intake_ids:
            union(f"matter:{r['id']}", f"intake:{r['intake_id']}")
    groups = {}
    for label, _, _ in recs:
        groups.setdefault(find(label), []).append(label)
    out = {}
    for members in groups.values():
        c = min(members)
        for m in members:
            out[m] = c
    return out


def test_clusters_match_brute_force(spark, sf001):
    subs = loaders.table(spark, sf001, "submissions")
    ints = sync.sync_intakes(loaders.intakes(spark, sf001))
    mats = sync.sync_matters(loaders.matters(spark, sf001))
    got = {f"{r['record_type']}:{r['record_id']}": r["cluster_id"]
           for r in identity.client_identity_resolution(subs, ints, mats).collect()}
    want = brute_force_clusters(subs.collect(), ints.collect(), mats.collect())
    assert got == want


def test_long_chain_converges(spark):
    # A path of 200 nodes needs many propagation steps; stars converge fast.
    edges = spark.createDataFrame([Row(a=i, b=i + 1) for i in range(200)])
    comp = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert set(comp) == set(range(201))
    assert set(comp.values()) == {0}


def test_separate_components_and_hot_node(spark):
    rows = [Row(a=1000, b=i) for i in range(1, 300)] + [Row(a=5000, b=5001), Row(a=5001, b=5002)]
    comp = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(rows)).collect()}
    assert {comp[i] for i in range(1, 300)} == {1} and comp[1000] == 1
    assert comp[5000] == comp[5001] == comp[5002] == 5000
