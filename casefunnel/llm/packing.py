"""Packing tokenized documents into training sequences of fixed capacity.

Which lengths share a sequence depends only on how many pieces have each length.
That table has one row per length, whatever the number of documents, so the plan
is made from it alone; pieces then find their places by their rank among the
pieces of the same length.

The plan fills sequences exactly where it can: for the gap that a piece leaves it
looks for one, two or three lengths that add up to it, and uses the combination as
often as pieces allow.  What remains is placed by best fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from casefunnel.llm.vocabularies import Remembered, read_file, vocabulary_path
from casefunnel.session import materialize
from casefunnel.sources.tables import read_table

CAPACITY = 2048
END_ID = 0
#: Pieces of one length are ranked in parts of about this many rows.
PART_ROWS = 1_000_000
#: str.split() also splits at these, which tokenizers don't take for white space.
SEPARATORS = regex.compile("[\x1c-\x1f]")

#: Marks that never share a token with the letter before them.
CLOSING = ".,;:!?*$%&#|"


@lru_cache(maxsize=2)
def _word_ids(content: bytes) -> Remembered:
    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.encode_special_tokens = True

    def find(word: str) -> bytes:
        stem = word.rstrip(CLOSING)
        if stem != word and stem[-1:].lower()[-1:].isalpha():  # lower-casing can leave a mark last
            return known[stem] + known[word[len(stem) :]]
        if word.isascii() and word != (lower := word.lower()):
            return known[lower]
        return np.array(tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    known = Remembered(find)
    return known


def _cut(vocabulary, capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _word_ids(vocabulary.value)
        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            row, piece, ids = [], [], []
            for i, text in enumerate(batch.column(0)):
                text = text.as_py() or ""
                words = [text] if SEPARATORS.search(text) else text.split()
                tokens = b"".join(map(known.__getitem__, words)) + end
                for k, first in enumerate(range(0, len(tokens), 4 * capacity)):
                    row.append(i)
                    piece.append(k)
                    ids.append(tokens[first : first + 4 * capacity])
            piece = np.array(piece, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(1).take(pa.array(row, pa.int64())),
                    pa.array(piece),
                    pa.array(piece.astype(np.int64) * capacity),
                    pa.array(ids, pa.binary()),
                ],
                ["id", "piece", "start", "ids"],
            )

    return cut


def tokenized_pieces(
    docs: DataFrame, vocabulary: bytes, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The token ids of every whole text with an end token, cut only where longer than ``capacity``.

    Returns the id, ``piece`` (from 0), ``start`` (tokens before it) and ``ids``
    (little-endian unsigned 32-bit).  Null and empty texts are just the end token.
    ``vocabulary`` is the content of a tokenizer file whose tokens never cross white
    space.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    id_type = docs.schema[id_col].dataType.simpleString()
    pieces = docs.select(text_col, id_col).mapInArrow(
        _cut(shared, capacity), f"id {id_type}, piece int, start long, ids binary"
    )
    return pieces.withColumnRenamed("id", id_col)


def _fillings(gap: int, counts: np.ndarray, most: int) -> Iterator[tuple[int, ...]]:
    """Combinations of up to ``most`` (one to three) available lengths that add up to the gap, longest first."""
    here = counts > 0
    if here[gap]:
        yield (gap,)
    firsts = [0, *np.flatnonzero(here[:gap])[::-1].tolist()] if most == 3 else [0] * (most - 1)
    for first in firsts:
        rest = gap - first
        larger = np.flatnonzero(here[1:rest] & here[rest - 1 : 0 : -1]) + 1
        if len(larger):
            pair = int(larger[-1]), rest - int(larger[-1])
            yield pair if not first else (first, *pair)


def _fill_exactly(counts: np.ndarray, most: int) -> list[tuple[list[int], int]]:
    counts, capacity = counts.copy(), len(counts) - 1
    plan, left = [], np.zeros_like(counts)
    for length in range(capacity, 0, -1):
        while counts[length]:
            for extra in _fillings(capacity - length, counts, most) if length < capacity else [()]:
                lengths, needed = np.unique([length, *extra], return_counts=True)
                times = int((counts[lengths] // needed).min())
                if times:
                    counts[lengths] -= needed * times
                    plan.append(([length, *extra], times))
                    break
            else:
                left[length], counts[length] = counts[length], 0
    return plan + best_fit(left)


def plan_sequences(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """(lengths, how many such sequences) for ``counts[length]`` pieces; the last index is the capacity.

    Filling gaps with several short pieces helps where short ones abound and hurts
    where long ones need them, so the plan allows as many as needs fewest sequences.
    """
    plans = [_fill_exactly(counts, most) for most in (3, 2, 1)]
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def best_fit(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Longest pieces first, each into the fullest sequence that has room; alike ones together."""
    capacity = len(counts) - 1
    by_room: list[list[tuple[list[int], int]]] = [[] for _ in range(capacity + 1)]
    for length in np.flatnonzero(counts)[::-1].tolist():
        wanted = int(counts[length])
        for room in range(length, capacity):
            while wanted and by_room[room]:
                lengths, times = by_room[room].pop()
                each = min(room // length, -(-wanted // times))
                used = min(times, wanted // each)
                if used < times:
                    by_room[room].append((lengths, times - used))
                by_room[room - each * length].append((lengths + [length] * each, used))
                wanted -= used * each
        each = capacity // length
        if wanted >= each:
            by_room[capacity - each * length].append(([length] * each, wanted // each))
        if wanted % each:
            by_room[capacity - wanted % each * length].append(([length] * (wanted % each), 1))
    return [group for groups in by_room for group in groups]


@dataclass
class Places:
    """Runs of places for pieces of one length, ordered by length and rank."""

    first: np.ndarray  # length and rank of a run's first piece, as one number
    sequence: np.ndarray
    offset: np.ndarray


RANKS = 1 << 48


def places(plan: list[tuple[list[int], int]]) -> Places:
    runs, ranked, sequence = [], {}, 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rank = ranked.get(length, 0)
            runs.append((length * RANKS + rank, sequence, offset))
            ranked[length] = rank + times
            offset += length
        sequence += times
    return Places(*np.array(sorted(runs), dtype=np.int64).reshape(-1, 3).T)


def _place(shared):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = shared.value
        for batch in batches:
            key = batch.column("length").to_numpy() * RANKS + batch.column("_rank").to_numpy()
            run = np.searchsorted(found.first, key, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found.sequence[run] + key - found.first[run]), pa.array(found.offset[run])],
                [*batch.schema.names, "sequence_id", "offset"],
            )

    return place


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a place: ``sequence_id``, and ``offset`` without gaps from 0.

    ``pieces`` has a column ``length`` from 1 to ``capacity``; all its columns are
    kept.  Equal rows get places of their own.
    """
    pieces = materialize(pieces)
    columns = [f"`{c}`" for c in pieces.columns]
    histogram = pieces.groupBy("length").count().collect()  # one row per length
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in histogram:
        counts[length] = n
    shared = pieces.sparkSession.sparkContext.broadcast(places(plan_sequences(counts)))

    parts = int(counts.max()) // PART_ROWS + 1
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64(*columns), F.lit(parts)))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = dealt.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("n")).select(
        "length", "_part", F.coalesce(before, F.lit(0)).alias("_before")
    )
    in_part = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*columns))
    ranked = dealt.withColumn("_in_part", in_part).join(starts, ["length", "_part"])
    ranked = ranked.select(*columns, (F.col("_before") + F.col("_in_part") - 1).alias("_rank"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema)
    return ranked.mapInArrow(_place(shared), f"{schema}, sequence_id long, offset long").drop("_rank")


def pack_texts(docs: DataFrame, vocabulary: bytes, capacity: int = CAPACITY) -> DataFrame:
    """Pack the tokens of documents with columns doc_id and text into sequences.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32 (a checksum of
    its ids), sequence_id and offset.
    """
    pieces = tokenized_pieces(docs, vocabulary, capacity).select(
        "doc_id",
        "piece",
        "start",
        (F.length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
    )
    return pack(pieces, capacity)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The documents in sequences of 2048 tokens."""
    vocabulary = read_file(vocabulary_path("word_bpe_49k.json", tokenizer_dir))
    return pack_texts(read_table(spark, tables_dir, "documents"), vocabulary)
