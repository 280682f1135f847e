"""Near-duplicate documents by b-bit MinHash over word shingles.

A document is the set of its distinct five-word shingles.  128 minima per set
give 24 bands of four for finding candidates; only the low two bits of every
minimum are kept beside them, packed into four 64-bit words, so that comparing
two candidates takes a few bit counts.  Pairs whose similarity, corrected for
chance agreement of two-bit values, comes near the threshold join preliminary
clusters; inside those, full shingle sets decide.

Documents with equal sets are one class from the start, so a text copied a
million times costs one comparison.  Groups are compared in blocks
(:mod:`casefunnel.llm.units`), which bounds memory.  Blocks of a large family meet in
a few of its documents, so that only what stays apart is compared across blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casefunnel.llm.shingles import ORDER_VALUES, mix, shingle_sets
from casefunnel.llm.units import UNIT, Forest, by_unit, compared_pairs, connected_in_groups, whole_units
from casefunnel.session import materialize
from casefunnel.sources.tables import read_table

HASHES = 128
BANDS, BAND_ROWS = 24, 4
LOW_BITS = 2
PACKED = ["packed0", "packed1", "packed2", "packed3"]
SET_HASHES = ["set_hash", "set_check"]
#: How far an estimate may fall below the threshold: five standard deviations.
MARGIN = 0.2
BUCKET_BLOCK = 4096
#: Shingles in a block of full sets; each set counts this many more, to bound their number.
SET_BLOCK, SET_BASE = 1 << 19, 256

_draw = np.random.default_rng(23)
MULTIPLIERS = _draw.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
ADDENDS = _draw.integers(0, 1 << 32, HASHES, dtype=np.uint32)


def set_hashes(shingles: np.ndarray) -> tuple[np.uint64, np.uint64]:
    """Two sums that tell sets apart, whatever the order of their members."""
    return shingles.sum(dtype=np.uint64), mix(shingles ^ ORDER_VALUES[0]).sum(dtype=np.uint64)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each of the 128 permutations over a non-empty set."""
    low = np.full(HASHES, np.uint32(0xFFFFFFFF))
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(values), 2048):
        hashed = MULTIPLIERS[:, None] * values[None, k : k + 2048]
        hashed += ADDENDS[:, None]
        np.minimum(low, hashed.min(axis=1), out=low)
    return low


def band_keys(low: np.ndarray) -> np.ndarray:
    """One 64-bit key per document and band from the full minima."""
    rows = low[:, : BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
    return mix((rows * ORDER_VALUES[:BAND_ROWS]).sum(axis=2, dtype=np.uint64) + ORDER_VALUES[BAND_ROWS : BAND_ROWS + BANDS])


def pack_low_bits(low: np.ndarray) -> np.ndarray:
    """The low two bits of each minimum, 32 to a 64-bit word."""
    bits = (low & np.uint32(3)).astype(np.uint64).reshape(len(low), -1, 32)
    return (bits << np.arange(0, 64, LOW_BITS, dtype=np.uint64)).sum(axis=2, dtype=np.uint64)


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from packed signatures, less what agrees by chance."""
    differ = a ^ b
    differ = (differ | (differ >> np.uint64(1))) & np.uint64(0x5555555555555555)
    same = 1 - np.bitwise_count(differ).sum(axis=1, dtype=np.int64) / HASHES
    chance = 0.5**LOW_BITS
    return (same - chance) / (1 - chance)


def _signatures(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            count = np.zeros(n, dtype=np.int64)
            hashes = np.zeros((n, 2), dtype=np.uint64)
            low = np.zeros((n, HASHES), dtype=np.uint32)
            for i, shingles in enumerate(shingle_sets(batch.column(1), size)):
                if len(shingles):
                    count[i] = len(shingles)
                    hashes[i] = set_hashes(shingles)
                    low[i] = minima(shingles)
            keys = pa.array(band_keys(low).view(np.int64).ravel())
            packed = pack_low_bits(low).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(count),
                    *(pa.array(hashes[:, k].view(np.int64)) for k in range(2)),
                    pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), keys),
                    *(pa.array(packed[:, k]) for k in range(len(PACKED))),
                ],
                ["id", "n_shingles", "set_hash", "set_check", "bands", *PACKED],
            )

    return sign


def _likely_pairs(least: float):
    """Edges that connect what a bucket's estimates connect, few per bucket."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, number in whole_units(batches):
            packed = np.stack([table[c].to_numpy() for c in PACKED], axis=1).view(np.uint64)
            forest = Forest(len(number))
            for a, b in compared_pairs(number, table):
                new = forest.apart(a, b)
                a, b = a[new], b[new]
                near = estimated_similarity(packed[a], packed[b]) >= least
                forest.link(a[near], b[near])
            yield _edges(table, forest)

    return compare


def _edges(table: pa.Table, forest: Forest) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in forest.stars(table["node"].to_numpy())], ["a", "b"])


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every two sets."""
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = times > 1
    row, column = row[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 2048
    for first in range(0, int(common.sum()), width):
        a, b = np.searchsorted(column, [first, first + width])
        held = np.zeros((len(sets), width), dtype=np.float32)
        held[row[a:b], column[a:b] - first] = 1
        shared += held @ held.T
    return shared.astype(np.int64)


def _confirmed_pairs(percent: int):
    """Edges that connect what full sets link, few per unit."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, number in whole_units(batches):
            sets = [np.frombuffer(x, dtype=np.uint64) for x in table["shingles"].to_pylist()]
            starts = np.flatnonzero(np.diff(number, prepend=-1)).tolist()
            forest = Forest(len(number))
            for first, last in zip(starts, [*starts[1:], len(sets)]):
                size = np.array([len(s) for s in sets[first:last]])
                shared = shared_counts(sets[first:last])
                for i in range(1, last - first):
                    both = shared[i, :i]
                    b = first + np.flatnonzero(100 * both >= percent * (size[i] + size[:i] - both))
                    forest.link(np.full(len(b), first + i), b)
            yield _edges(table, forest)

    return compare


def _full_sets(size: int):
    """Replace texts by their sets; texts that only share an id with the class are left out."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.stack([batch[c].to_numpy() for c in SET_HASHES], axis=1).view(np.uint64)
            sets = [
                s.tobytes() if set_hashes(s) == tuple(h) else None
                for s, h in zip(shingle_sets(batch["text"], size), hashes)
            ]
            columns = ["node", "block", *UNIT]
            found = pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(sets, pa.binary())], [*columns, "shingles"]
            )
            yield found.filter(found["shingles"].is_valid())

    return hash_texts


def near_duplicates(
    docs: DataFrame, percent: int = 80, size: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more.

    Returns one row per document: the id, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, its own included) and ``kept`` (whether it
    is that one).  A text of fewer than ``size`` words is one shingle; null and
    empty texts have none and link with nothing.  Rows that share an id are judged
    each by its own text.  Rows without an id can be copies of others, and are kept
    if they aren't.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    signed = materialize(
        docs.mapInArrow(
            _signatures(size),
            f"id {id_type}, n_shingles long, set_hash long, set_check long, bands array<long>, "
            + ", ".join(f"{c} long" for c in PACKED),
        )
    )
    same_set = [*SET_HASHES, "n_shingles"]
    classes = materialize(
        signed.where("n_shingles > 0")
        .groupBy(*same_set)
        .agg(F.min("id").alias("class_id"), *(F.first(c).alias(c) for c in ["bands", *PACKED]))
        .withColumn("node", F.monotonically_increasing_id())
    )
    named = classes.where("class_id is not null")

    def link_likely(units: DataFrame) -> DataFrame:
        return by_unit(units).mapInArrow(_likely_pairs(percent / 100 - MARGIN), "a long, b long")

    def link_confirmed(units: DataFrame) -> DataFrame:
        sets = docs.join(units, F.col("id") == F.col("class_id")).select("text", *SET_HASHES, "node", "block", *UNIT)
        kind = f"node long, block int, {UNIT[0]} long, {UNIT[1]} int, {UNIT[2]} int, shingles binary"
        return by_unit(sets.mapInArrow(_full_sets(size), kind)).mapInArrow(_confirmed_pairs(percent), "a long, b long")

    buckets = named.select("node", *PACKED, F.explode("bands").alias("bucket"))
    likely = connected_in_groups(buckets, "bucket", "node", F.lit(1), BUCKET_BLOCK, link_likely)
    clusters = materialize(
        likely.withColumnRenamed("component", "cluster").join(named.select("node", "class_id", *same_set), "node")
    )
    joined = connected_in_groups(
        clusters, "cluster", "node", F.col("n_shingles") + SET_BASE, SET_BLOCK, link_confirmed
    ).join(classes.select("node", "class_id", *same_set), "node")

    smallest = joined.groupBy("component").agg(F.min("class_id").alias("component_id"))
    groups = classes.select(*same_set, "class_id").join(
        joined.join(smallest, "component").select(*same_set, "component_id"), same_set, "left"
    )
    return signed.join(
        groups.select(*same_set, F.coalesce("component_id", "class_id").alias("component_id")), same_set, "left"
    ).select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("component_id", "id").eqNullSafe(F.col("id")).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents sharing 85 % or more of their five-word shingles, by group."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), percent=85)
