"""Lines that many documents share, such as menus and notices, kept in one document only.

Lines are compared by a 128-bit hash of their normalised form.  Hashes are
counted over all documents; what comes back to a document is the short list of
hashes it loses, and its text is put together again from the lines left.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casefunnel.sources.tables import read_table

WHITE_SPACE = b" \t\n\v\f\r"

REPEATED_LINES_SQL = r"""
WITH documents_ AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines, row_number() OVER () AS row FROM documents
),
lines AS (
    SELECT row, doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM documents_
),
keyed AS (
    SELECT *, translate(trim(line, e' \t\n\x0b\x0c\r'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
shared AS (
    SELECT key, min(doc_id) AS first_id FROM keyed
    WHERE length(key) >= 10 GROUP BY key HAVING count(DISTINCT row) >= 2
)
SELECT any_value(doc_id) AS doc_id,
       count(*) AS n_lines,
       count(*) FILTER (first_id IS NOT NULL AND doc_id IS DISTINCT FROM first_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place)
                       FILTER (first_id IS NULL OR doc_id IS NOT DISTINCT FROM first_id), '')) AS kept_sha256
FROM keyed LEFT JOIN shared USING (key)
GROUP BY row
"""


def line_key(line: bytes, least_chars: int) -> bytes | None:
    """The hash of a line without outer white space and with A-Z lower-cased; None for a short line."""
    line = line.strip(WHITE_SPACE).lower()
    if len(line) < least_chars or len(line.decode(errors="replace")) < least_chars:
        return None
    return blake2b(line, digest_size=16).digest()


def _lines(text: pa.Scalar) -> list[bytes]:
    return (text.as_py() or b"").split(b"\n")


def _list_keys(least_chars: int):
    """One row per document and distinct line."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [{line_key(line, least_chars) for line in _lines(text)} - {None} for text in batch.column(0)]
            row = np.repeat(np.arange(len(found)), [len(keys) for keys in found])
            yield pa.RecordBatch.from_arrays(
                [*(column.take(pa.array(row)) for column in batch.columns[1:]), pa.array([k for keys in found for k in keys], pa.binary())],
                [*batch.schema.names[1:], "line"],
            )

    return explode


def _put_together(least_chars: int):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, dropped in zip(batch.column(0), batch.column(1)):
                lines = kept = _lines(text)
                if dropped.is_valid:
                    dropped = set(dropped.as_py())
                    kept = [line for line in lines if line_key(line, least_chars) not in dropped]
                texts.append(b"\n".join(kept))
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(2), pa.array(texts, pa.binary()), pa.array(n_lines), pa.array(n_dropped)],
                ["id", "kept", "n_lines", "n_dropped"],
            )

    return join


def drop_repeated_lines(
    docs: DataFrame,
    least_documents: int = 2,
    least_chars: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop lines found in ``least_documents`` or more, except in the document of smallest id.

    Lines count as equal up to outer white space and the case of A-Z; those of
    fewer than ``least_chars`` characters always stay.  Returns one row per
    document: the id, the text left, ``n_lines`` before dropping and ``n_dropped``.

    Null and empty texts are one empty line.  Each row counts as a document; rows
    that share an id keep or lose a line alike.  Rows without an id lose what any
    row with an id holds too, and keep what only they have.  Other columns are
    ignored.
    """
    docs = docs.select(
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text_hash"),
    )
    id_type = docs.schema["id"].dataType.simpleString()
    lines = docs.mapInArrow(_list_keys(least_chars), f"id {id_type}, text_hash long, line binary")
    shared = (
        lines.groupBy("line")
        .agg(F.count(F.lit(1)).alias("documents"), F.min("id").alias("first_id"))
        .where((F.col("documents") >= least_documents) & F.col("first_id").isNotNull())
    )
    # A decision depends on id and line alone, so rows that agree in both columns can share a list.
    dropped = (
        lines.join(shared, "line")
        .where(~F.col("id").eqNullSafe(F.col("first_id")))
        .groupBy(F.col("id").alias("of_id"), F.col("text_hash").alias("of_text"))
        .agg(F.collect_set("line").alias("dropped"))
    )
    same_row = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_text"))
    return (
        docs.join(dropped, same_row, "left")
        .select("text", "dropped", "id")
        .mapInArrow(_put_together(least_chars), f"id {id_type}, kept binary, n_lines long, n_dropped long")
        .select(F.col("id").alias(id_col), F.col("kept").cast("string").alias(text_col), "n_lines", "n_dropped")
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents' line counts, and a hash of the text that is left of each."""
    kept = drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
