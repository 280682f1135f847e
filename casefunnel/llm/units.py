"""Comparing the rows of a group with each other without one task holding the group.

A group is dealt into blocks of bounded size, and every pair of its blocks
forms a unit of work.  Sorted by unit, partitions stream through numpy code
that always sees whole units, many small ones at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casefunnel.operators.graph import connected_components
from casefunnel.session import materialize

UNIT = ["unit", "unit_left", "unit_right"]
CHUNK_ROWS = 20_000
#: Rows of a large group, on average, that every one of its blocks is compared with.
DRAWN = 8
#: Up to so many blocks, comparing all of them in pairs costs less than further rounds.
PAIRED = 8


def block_pairs(rows: DataFrame, group: str, row_id: str, weight: Column, limit: int) -> DataFrame:
    """Repeat each row for every pair of blocks that its block takes part in.

    Groups of two rows or more are kept; their blocks hold about ``limit`` of
    ``weight``.  The row's own block is ``block``.  A group within the limit is
    one unit, so rows are repeated only in larger groups.
    """
    sizes = (
        rows.groupBy(group)
        .agg(F.count(F.lit(1)).alias("n"), F.ceil(F.sum(weight) / limit).cast("int").alias("blocks"))
        .where("n > 1")
        .select(group, F.greatest("blocks", F.lit(1)).alias("blocks"))
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = rows.join(sizes, group).withColumn("block", F.pmod(F.xxhash64(row_id), "blocks").cast("int"))
    return dealt.select("*", other).select(
        *rows.columns,
        "block",
        F.col(group).alias(UNIT[0]),
        F.least("block", "other").alias(UNIT[1]),
        F.greatest("block", "other").alias(UNIT[2]),
    )


def connected_in_groups(
    rows: DataFrame, group: str, row_id: str, weight: Column, limit: int, link: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """(node, component) over what ``link`` connects among the rows of each group.

    ``link`` turns the rows of units into edges ``a``, ``b``.  A group of few blocks has
    all of them compared in pairs.  In a larger one, each block is first compared with itself and with a few rows drawn from the
    whole group.  Only rows that this leaves outside the group's largest component are
    then compared with all others.  So no link is lost, and a family of near copies
    costs work in proportion to its size.
    """
    sizes = materialize(
        rows.groupBy(group)
        .agg(F.count(F.lit(1)).alias("n"), F.ceil(F.sum(weight) / limit).cast("int").alias("blocks"))
        .where("n > 1")
    )
    drawn = (F.pmod(F.xxhash64(row_id, F.lit(1)), "n") < DRAWN) & (weight * DRAWN <= limit)
    own = F.pmod(F.xxhash64(row_id), "blocks").cast("int")
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    dealt = rows.join(sizes, group).withColumn("block", own)
    paired = F.col("blocks") <= PAIRED
    units = dealt.select("*", F.explode(F.when(paired | drawn, everywhere).otherwise(F.array("block"))).alias("at")).select(
        *rows.columns,
        "block",
        F.col(group).alias(UNIT[0]),
        F.when(paired, F.least("block", "at")).otherwise(F.col("at")).alias(UNIT[1]),
        F.when(paired, F.greatest("block", "at")).otherwise(F.col("at")).alias(UNIT[2]),
    )
    found = connected_components(link(units))
    large = sizes.where(F.col("blocks") > PAIRED).select(group)
    if large.isEmpty():
        return found

    parts = found.select(F.col("node").alias(row_id), F.col("component").alias("part"))
    members = materialize(
        rows.join(large, group).join(parts, row_id, "left").withColumn("part", F.coalesce("part", row_id))
    )
    weights = members.groupBy(group, "part").agg(F.sum(weight).alias("held"))
    split = (
        weights.groupBy(group)
        .agg(F.max_by("part", "held").alias("main"), F.max("held").alias("most"), F.sum("held").alias("all"))
        .where("all > most")
        .select(
            group,
            "main",
            F.ceil((F.col("all") - F.col("most")) / limit).cast("int").alias("apart"),
            F.ceil(F.col("most") / limit).cast("int").alias("joined"),
        )
    )
    outside = F.col("part") != F.col("main")
    block = F.when(outside, F.pmod(F.xxhash64(row_id), "apart")).otherwise(
        F.col("apart") + F.pmod(F.xxhash64(row_id), "joined")
    )
    last = F.when(outside, F.col("apart") + F.col("joined")).otherwise(F.col("apart")) - 1
    rest = (
        members.join(split, group)
        .withColumn("block", block.cast("int"))
        .select("*", F.explode(F.sequence(F.lit(0), last)).alias("other"))
        .select(
            *rows.columns,
            "block",
            F.col(group).alias(UNIT[0]),
            F.least("block", "other").alias(UNIT[1]),
            F.greatest("block", "other").alias(UNIT[2]),
        )
    )
    if split.isEmpty():
        return found
    return connected_components(
        found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(link(rest))
    )


def by_unit(rows: DataFrame) -> DataFrame:
    """Bring the rows of a unit together, in order, whatever the number of units."""
    return rows.repartition(*UNIT).sortWithinPartitions(*UNIT)


def whole_units(batches: Iterator[pa.RecordBatch], chunk_rows: int = CHUNK_ROWS) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete units from sorted batches, with the unit number of each row."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) >= chunk_rows:
            table = pa.Table.from_batches(held).combine_chunks()
            number = _unit_numbers(table)
            cut = int(np.searchsorted(number, number[-1]))
            if cut:
                yield table.slice(0, cut), number[:cut]
            held = table.slice(cut).to_batches()
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, _unit_numbers(table)


def _unit_numbers(table: pa.Table) -> np.ndarray:
    new = np.zeros(table.num_rows, dtype=bool)
    for name in UNIT:
        values = table[name].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.cumsum(new)


def compared_pairs(number: np.ndarray, table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs to compare, each once over all units: all pairs of rows in a unit
    of one block, and pairs from different blocks in the others."""
    block = table["block"].to_numpy()
    one_block = table[UNIT[1]].to_numpy() == table[UNIT[2]].to_numpy()
    left = np.arange(len(number))
    for shift in range(1, len(number)):
        left = left[left + shift < len(number)]
        left = left[number[left] == number[left + shift]]
        if not len(left):
            return
        wanted = one_block[left] | (block[left] != block[left + shift])
        yield left[wanted], left[wanted] + shift


class Forest:
    """Components of row numbers, kept as the smallest row reached so far."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self.root[a] != self.root[b]

    def link(self, a: np.ndarray, b: np.ndarray) -> list[int]:
        """Join pairs; returns the positions of those that joined two components."""
        root, used = self.root, []
        for k, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            if x != y:
                root[max(x, y)] = min(x, y)
                used.append(k)
        if used:
            while (further := root[root] != root).any():
                root[further] = root[root[further]]
        return used

    def stars(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Edges from each row's node to the smallest node of its component."""
        least = nodes.copy()
        np.minimum.at(least, self.root, nodes)
        center = least[self.root]
        moved = center != nodes
        return nodes[moved], center[moved]
