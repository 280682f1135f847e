"""Near-duplicate embeddings by random-hyperplane hashing and exact cosine.

Each table hashes a vector to the signs of its products with some random
directions.  The number of directions follows the number of vectors, so buckets
stay small, and the number of tables follows from it: a pair at the threshold
is missed by all tables with a chance of one in a million.

Buckets first compare only the signs, a few dozen bytes per vector, which tell far
vectors apart.  The vectors themselves travel only to buckets where something may be
near them, and are compared there by cosine in double precision.

A pair is counted in the first table where it meets, so link counts need no
list of pairs; only the few edges that connect a bucket leave its task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casefunnel.llm.units import Forest, block_pairs, by_unit, compared_pairs, whole_units
from casefunnel.operators.graph import connected_components
from casefunnel.session import materialize
from casefunnel.sources.tables import read_table

MISSED = 1e-6
BUCKET_ROWS = 32
BUCKET_BLOCK = 4096
#: How many standard deviations more signs than expected may differ in a pair that is looked at.
SPREAD = 7


def tables_for(rows: int, least: float) -> tuple[int, int]:
    """(tables, directions per table) for so many vectors and this least cosine."""
    bits = min(30, max(4, round(math.log2(max(rows, 1) / BUCKET_ROWS))) if rows else 4)
    together = (1 - math.acos(least) / math.pi) ** bits
    return math.ceil(math.log(MISSED) / math.log(1 - together)), bits


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def most_differing(signs: int, least: float) -> float:
    """Signs in which vectors of this least cosine can differ, but for a chance below one in a billion."""
    each = math.acos(least) / math.pi
    return signs * each + SPREAD * math.sqrt(signs * each * (1 - each))


def _hash_signs(tables: int, bits: int):
    """Rows (node, signs, codes): all signs packed, and their value in each table."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column("embedding"))
            planes = np.random.default_rng(31).standard_normal((vectors.shape[1], tables * bits))
            signs = vectors @ planes > 0
            codes = (signs.reshape(len(vectors), tables, bits) << np.arange(bits)).sum(axis=2).astype(np.int32)
            offsets = np.arange(0, codes.size + 1, tables, dtype=np.int32)
            packed = pa.array([row.tobytes() for row in np.packbits(signs, axis=1)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), packed, pa.ListArray.from_arrays(offsets, pa.array(codes.ravel()))],
                ["node", "signs", "codes"],
            )

    return sign


def _unpacked(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["signs"].to_pylist()), dtype=np.uint8).reshape(len(table), -1)


def _first_shared(a: np.ndarray, b: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """The first table in which packed signs agree."""
    differ = np.unpackbits(a ^ b, axis=1, count=tables * bits).reshape(len(a), tables, bits)
    return (~differ.any(axis=2)).argmax(axis=1)


def _likely(tables: int, bits: int, least: float):
    """The rows of each bucket that meet a likely neighbour there for the first time."""
    limit = most_differing(tables * bits, least)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, number in whole_units(batches):
            signs, at = _unpacked(table), table["at"].to_numpy()
            wanted = np.zeros(len(number), dtype=bool)
            for a, b in compared_pairs(number, table):
                near = np.bitwise_count(signs[a] ^ signs[b]).sum(axis=1, dtype=np.int64) <= limit
                a, b = a[near], b[near]
                first = _first_shared(signs[a], signs[b], tables, bits) == at[a]
                wanted[a[first]] = wanted[b[first]] = True
            yield from table.select(["node", "signs", "at", "bucket"]).filter(pa.array(wanted)).to_batches()

    return compare


def _linked(tables: int, bits: int, least: float):
    """Rows (node, linked vectors, null) and edges (node, 0, other node)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, number in whole_units(batches):
            vectors = _matrix(table["embedding"])
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)
            vectors /= np.sqrt((vectors**2).sum(axis=1, keepdims=True))
            signs = _unpacked(table)
            at, copies = table["at"].to_numpy(), table["copies"].to_numpy()
            links = np.zeros(len(number), dtype=np.int64)
            forest, edges = Forest(len(number)), [np.empty((2, 0), dtype=np.int64)]
            for a, b in compared_pairs(number, table):
                near = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= least
                a, b = a[near], b[near]
                first = _first_shared(signs[a], signs[b], tables, bits) == at[a]
                a, b = a[first], b[first]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                used = forest.link(a, b)
                edges.append(np.stack([a[used], b[used]]))
            a, b = np.concatenate(edges, axis=1)
            ids, some = table["node"].combine_chunks(), np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array(np.concatenate([some, a]))),
                    pa.array(np.concatenate([links[some], np.zeros(len(a), dtype=np.int64)])),
                    pa.concat_arrays([pa.nulls(len(some), ids.type), ids.take(pa.array(b))]),
                ],
                ["a", "links", "b"],
            )

    return compare


def near_vectors(
    rows: DataFrame, least: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Link vectors whose cosine is ``least`` or more, and group what is linked.

    Returns one row per vector: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable, its own included)
    and ``kept`` (whether it is that one).  Vectors that are null, empty, zero or
    hold null or non-finite components link with nothing, and neither do vectors
    of different lengths.  Equal vectors are compared as one.  Rows that share an id
    are judged each by its own vector.  Other columns are ignored.
    """
    rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = finite & F.exists("embedding", lambda x: x != 0)
    distinct = materialize(
        rows.where(usable)
        .groupBy("embedding")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    found = distinct.select(F.col("node").alias("a"), F.col("copies").alias("links"), F.col("node").alias("b")).limit(0)
    for size in [r[0] for r in distinct.select(F.size("embedding")).distinct().collect()]:
        same = distinct.where(F.size("embedding") == size)
        tables, bits = tables_for(same.count(), least)
        hashed = same.select("embedding", "node").mapInArrow(
            _hash_signs(tables, bits), "node long, signs binary, codes array<int>"
        )
        buckets = hashed.select("node", "signs", F.posexplode("codes").alias("at", "code")).withColumn(
            "bucket", F.shiftleft(F.col("at").cast("long"), 32) + F.col("code")
        )
        likely = by_unit(block_pairs(buckets.drop("code"), "bucket", "node", F.lit(1), BUCKET_BLOCK)).mapInArrow(
            _likely(tables, bits, least), "node long, signs binary, at int, bucket long"
        )
        near = materialize(likely.dropDuplicates(["node", "bucket"])).join(same.select("node", "embedding", "copies"), "node")
        linked = by_unit(block_pairs(near, "bucket", "node", F.lit(1), BUCKET_BLOCK)).mapInArrow(
            _linked(tables, bits, least), "a long, links long, b long"
        )
        found = found.unionByName(linked)
    found = materialize(found)
    components = connected_components(found.where("b is not null").select("a", "b"))
    members = components.join(distinct.select("node", "id"), "node").groupBy("component").agg(F.min("id").alias("component_id"))
    groups = (
        distinct.join(found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
        .join(components.join(members, "component").select("node", "component_id"), "node", "left")
        .select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    return rows.join(groups, "embedding", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("component_id", "id").eqNullSafe(F.col("id")).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of cosine 0.95 or more with each other, by group."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
