"""Duplicate detection on small rows made up for these tests."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from casefunnel.llm.exact_duplicates import EXACT_DUPLICATES_SQL, exact_duplicate_documents, exact_duplicates
from casefunnel.llm.near_duplicates import near_duplicates
from casefunnel.llm.near_vectors import near_vectors
from casefunnel.llm.units import by_unit, compared_pairs, connected_in_groups, whole_units

SCHEMA = "doc_id long, text string, id string, component string, hash int"


def rows(spark, texts, **ids):
    return spark.createDataFrame([(i, text, "x", "y", 1) for i, text in texts], SCHEMA)


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def words(n, seed=0):
    return [f"w{seed}x{i}" for i in range(n)]


def test_exact_duplicates_defined_cases(spark):
    texts = [(3, "a b"), (1, "a b"), (2, "A b"), (4, None), (5, ""), (None, "lonely"), (7, "é" * 200_000)]
    found = by_id(exact_duplicates(rows(spark, texts)))
    assert (found[3].keep_id, found[3].group_size, found[3].kept) == (1, 2, False)
    assert found[1].kept and found[2].kept and found[7].kept and found[None].kept
    assert found[5].keep_id == 4 and found[4].text_sha256.startswith("e3b0c442")
    assert by_id(exact_duplicates(rows(spark, texts), keep_largest=True))[1].keep_id == 3
    assert exact_duplicates(rows(spark, [])).count() == 0


def test_colliding_hashes_are_told_apart_by_bytes(spark):
    texts = [(1, "a"), (2, "b"), (3, "a"), (4, "b"), (5, "c")]
    found = by_id(exact_duplicates(rows(spark, texts), content_hash=lambda text: F.lit(0)))
    assert {i: row.keep_id for i, row in found.items()} == {1: 1, 2: 2, 3: 1, 4: 2, 5: 5}


def test_exact_duplicates_match_sql(spark, odd):
    import duckdb

    duckdb.sql(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM '{os.path.join(odd, 'documents.parquet')}'")
    assert sorted(map(tuple, exact_duplicate_documents(spark, odd).collect())) == sorted(
        duckdb.sql(EXACT_DUPLICATES_SQL).fetchall()
    )


def test_near_duplicates_follow_links_through_a_hub(spark):
    """Copies that each change other words link with the original, not with each other."""
    base = words(104)
    texts = [(50, " ".join(base)), (51, " ".join(base).upper())]
    for k in range(40):
        changed = list(base)
        changed[5 + 2 * k] = f"new{k}"
        changed[(60 + 2 * k) % 100] = f"other{k}"
        texts.append((100 + k, " ".join(changed)))
    texts += [(1, " ".join(words(100, 1))), (2, None), (3, ""), (4, "two words"), (5, "two  words"), (None, "two words")]
    found = by_id(near_duplicates(rows(spark, texts), percent=80))
    assert {found[i].component_id for i, _ in texts if i and i >= 50} == {50}
    assert [found[i].component_id for i in (1, 2, 3, 4, 5, None)] == [1, 2, 3, 4, 4, 4]
    assert found[2].n_shingles == 0 and found[4].n_shingles == 1 and found[50].n_shingles == 100
    assert near_duplicates(rows(spark, [])).count() == 0


def test_near_vectors_match_brute_force(spark):
    draw = np.random.default_rng(5)
    centre = draw.standard_normal(16)
    vectors = [*(centre + draw.standard_normal((60, 16)) * 0.2), *draw.standard_normal((100, 16))]
    vectors += [vectors[0], vectors[0] * 3]
    matrix = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    linked = matrix @ matrix.T >= 0.95
    odd_rows = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0]]
    data = [(i, None if v is None else [None if x is None else float(x) for x in v], 1) for i, v in enumerate([*vectors, *odd_rows])]
    found = by_id(near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>, links int")), "vec_id")
    assert [found[i].n_links for i in range(len(vectors))] == (linked.sum(axis=1) - 1).tolist()
    reached = linked.copy()
    while (further := (reached.astype(int) @ linked > 0)).sum() > reached.sum():
        reached = further
    assert [found[i].component_id for i in range(len(vectors))] == reached.argmax(axis=1).tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(len(vectors), len(data)))
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize("n", [1, 3])
def test_rows_repeated_whole_share_a_decision(spark, n):
    found = near_duplicates(rows(spark, [(1, "a b c d e f")] * n)).collect()
    assert len(found) == n and all(row.kept for row in found)


def test_vectors_that_share_an_id_are_judged_each(spark):
    near, other = [1.0, 0.0, 0.01], [0.0, 1.0, 0.0]
    rows = [(5, [1.0, 0.0, 0.0]), (5, other), (9, near), (None, near), (7, [0.0, 0.0, -1.0])]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, found), key=str) == [(5, 0, 5, True), (5, 2, 5, True), (7, 0, 7, True), (9, 2, 5, False), (None, 2, 5, False)]


def test_near_duplicates_match_plain_sets(spark):
    draw, texts = np.random.default_rng(3), []
    for family in range(30):
        base = words(60, family)
        for _ in range(6):
            own = list(base)
            for place in draw.integers(0, 60, draw.integers(0, 4)):
                own[place] = f"x{draw.integers(1000)}"
            texts.append(" ".join(own))
    sets = [{tuple(t.split()[k : k + 5]) for k in range(56)} for t in texts]
    component = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    found = by_id(near_duplicates(rows(spark, enumerate(texts)), percent=80))
    assert [found[i].component_id for i in range(len(texts))] == component
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_texts_that_share_an_id_are_judged_each(spark):
    near, other = words(104), words(104, 1)
    changed = ["changed", *near[1:]]
    found = near_duplicates(rows(spark, [(5, " ".join(near)), (5, " ".join(other)), (9, " ".join(changed))]))
    more = near_duplicates(rows(spark, [(5, " ".join(near)), (5, " ".join(other)), (3, " ".join(["changed", *other[1:]]))]))
    assert sorted(row.component_id for row in found.collect()) == [5, 5, 5]
    assert sorted((row.doc_id, row.component_id) for row in more.collect()) == [(3, 3), (5, 3), (5, 5)]


def test_large_groups_meet_in_a_few_rows_and_lose_no_link(spark):
    """Numbers link when they differ by one, then when they differ by a multiple of seven."""
    counted = spark.sparkContext.accumulator(0)

    def linking(linked):
        def compare(batches):
            for table, number in whole_units(batches):
                counted.add(len(number))
                node = table["node"].to_numpy()
                for a, b in compared_pairs(number, table):
                    near = linked(node[a] - node[b])
                    yield pa.RecordBatch.from_arrays([pa.array(node[a][near]), pa.array(node[b][near])], ["a", "b"])

        return lambda units: by_unit(units).mapInArrow(compare, "a long, b long")

    data = spark.range(600).selectExpr("id as node", "7L as family")
    for linked, groups in ((lambda d: abs(d) == 1, 1), (lambda d: d % 7 == 0, 7)):
        found = connected_in_groups(data, "family", "node", F.lit(1), 50, linking(linked)).collect()
        assert len(found) == 600 and len({row.component for row in found}) == groups
    before = counted.value
    everything = connected_in_groups(data, "family", "node", F.lit(1), 50, linking(lambda d: d == d))
    assert everything.select("component").distinct().count() == 1
    assert counted.value - before < 600 + 12 * 20
