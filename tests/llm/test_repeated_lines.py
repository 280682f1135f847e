"""Dropping lines that documents share, on texts made up for these tests."""

import os

import duckdb
import pytest

from casefunnel.llm.repeated_lines import REPEATED_LINES_SQL, documents_without_repeated_lines, drop_repeated_lines

SCHEMA = "doc_id long, text string, line string, id int, dropped int"


def kept(spark, rows, **options):
    table = spark.createDataFrame([(i, text, "x", 1, 1) for i, text in rows], SCHEMA)
    return sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(table, **options).collect()), key=str)


@pytest.mark.parametrize("folder", ["odd", "sf0001", "sf001"])
def test_matches_sql(spark, request, folder):
    path = os.path.join(request.getfixturevalue(folder), "documents.parquet")
    duckdb.sql(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM '{path}'")
    found = documents_without_repeated_lines(spark, os.path.dirname(path))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(duckdb.sql(REPEATED_LINES_SQL).fetchall(), key=str)


def test_lines_stay_in_the_first_document(spark):
    rows = [(7, "Read our terms\nseven"), (3, "three\n\t READ our terms \r\nread our terms"), (9, "read our terms"), (4, "one two"), (5, "one two")]
    assert kept(spark, rows) == [
        (3, rows[1][1], 3, 0),
        (4, "one two", 1, 0),
        (5, "one two", 1, 0),
        (7, "seven", 2, 1),
        (9, "", 1, 1),
    ]
    assert all(dropped == 0 for *_, dropped in kept(spark, rows, least_documents=4))


def test_odd_rows(spark):
    shared = "é" * 9 + "É"
    rows = [(1, None), (2, ""), (None, shared), (None, shared), (3, "É" * 9), (4, "É" * 9), (5, "only without id"), (6, "x" * 300_000)]
    assert all(row[3] == 0 for row in kept(spark, rows))
    assert kept(spark, [*rows, (8, shared), (8, shared)])[-2:] == [(None, "", 1, 1)] * 2
    assert kept(spark, []) == []
