"""Conversations brought into the order system, user, assistant, user, assistant, ...

Rows may be missing, empty, repeated, cut off or given the wrong role.  The
cheapest edits that give a legal conversation follow from a shortest path
through four states: nothing written yet, or a system, user or assistant turn
written last.  All that matters of a row is its role's initial and its fault, so
a run of alike rows is one min-plus matrix raised to a power, put together from
cached binary powers.

Matrices multiply in any grouping, so a conversation need not fit one task: rows
are sorted into partitions, each partition sums up the conversation it begins
with and the one it ends with, and those few summaries tell it where to take up
the thread.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casefunnel.session import materialize

START, SYSTEM, USER, ASSISTANT = range(4)
#: State after keeping a row with this initial; other rows can't be kept there.
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The turn that can be written in each state, whatever the row was.
WRITTEN = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}

COSTS = {"delete": 3, "insert": 2, "keep": 0, "rerole": 2}
TRUNCATED_COST = 1
NAMES = {name[0].upper(): name for name in COSTS}
#: Symbol of a row that has to go; other symbols are an initial, with a mark if truncated.
GONE, MARK = "gone", "!"
#: Cost of the inserts that complete a conversation from each state.
FINISH = (0.0, 4.0, 2.0, 0.0)
REMEMBERED = 1 << 14

Costs = tuple[float, ...]


def _choices(symbol: str, state: int) -> Iterator[tuple[str, int, int, bool]]:
    """Edits at a row, by letter: (letter, next state, cost, whether it uses the row up)."""
    yield "D", state, COSTS["delete"], True
    yield "I", WRITTEN[state], COSTS["insert"], False
    if symbol != GONE:
        more = TRUNCATED_COST * symbol.endswith(MARK)
        kept = KEPT.get((state, symbol[:1]))
        if kept is not None:
            yield "K", kept, COSTS["keep"] + more, True
        yield "R", WRITTEN[state], COSTS["rerole"] + more, True


@lru_cache(REMEMBERED)
def power(symbol: str, k: int) -> np.ndarray:
    """Least costs from state to state over 2**k alike rows, with inserts before each."""
    if k:
        half = power(symbol, k - 1)
        return (half[:, :, None] + half).min(axis=1)
    cost = np.full((4, 4), np.inf)
    for first in range(4):
        state, spent = first, 0
        for _ in range(4):  # further inserts lead back to the same states
            for _, after, more, used in _choices(symbol, state):
                if used:
                    cost[first, after] = min(cost[first, after], spent + more)
            state, spent = WRITTEN[state], spent + COSTS["insert"]
    return cost


@lru_cache(REMEMBERED)
def costs_before(symbol: str, times: int, after: Costs) -> Costs:
    """Costs to go before a run from the costs behind it, less the smallest."""
    costs = np.array(after)
    for k in range(times.bit_length()):
        if times >> k & 1:
            costs = (power(symbol, k) + costs).min(axis=1)
    return tuple((costs - costs.min()).tolist())


@lru_cache(REMEMBERED)
def _unroll(symbol: str, k: int, state: int, after: Costs) -> tuple[str, int]:
    """Letters of the cheapest edits of 2**k alike rows, first in ASCII order, and the state behind them."""
    if k:
        first, state = _unroll(symbol, k - 1, state, costs_before(symbol, 1 << (k - 1), after))
        second, state = _unroll(symbol, k - 1, state, after)
        return first + second, state
    here = (power(symbol, 0) + np.array(after)).min(axis=1)
    letters, used = "", False
    while not used:
        letter, state, used = next(
            (letter, new, used)
            for letter, new, cost, used in _choices(symbol, state)
            if cost + (after if used else here)[new] == here[state]
        )
        letters += letter
    return letters, state


Runs = list[tuple[str, int]]


def edits_of(runs: Runs, state: int = START, after: Costs = FINISH) -> tuple[list[str], int]:
    """The letters for each run of (symbol, times), and the last state.

    Rows that have to go are deleted before anything is inserted, so their letters are left out.
    """
    behind = [after]
    for symbol, times in reversed(runs):
        behind.append(costs_before(symbol, times, behind[-1]))
    letters = []
    for (symbol, times), after in zip(runs, behind[-2::-1]):
        found = []
        for k in reversed(range(times.bit_length() if symbol != GONE else 0)):
            if times >> k & 1:
                times -= 1 << k
                own, state = _unroll(symbol, k, state, costs_before(symbol, times, after))
                found.append(own)
        letters.append("".join(found))
    return letters, state


def _row_symbols(role: str, fault: str | None, copies: int) -> Runs:
    """The first of equal rows with its own symbol; the others have to go."""
    if fault in ("blank", "duplicate"):
        return [(GONE, copies)]
    own = role[:1] + MARK * (fault == "truncated"), 1
    return [own, (GONE, copies - 1)] if copies > 1 else [own]


def _collapse(symbols: Runs) -> Runs:
    runs: Runs = []
    for symbol, times in symbols:
        if runs and runs[-1][0] == symbol:
            times += runs.pop()[1]
        runs.append((symbol, times))
    return runs


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[int]]]:
    """Tables of whole conversations from sorted batches, with the row where each starts and the end."""
    held: list[pa.RecordBatch] = []
    for batch in [*batches, None]:
        if batch is not None:
            held.append(batch)
        table = pa.Table.from_batches(held).combine_chunks() if held else None
        if not table:
            continue
        number = table["conv"].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
        starts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(number)]
        if batch is not None:  # the last conversation may go on
            starts.pop()
            held = table.slice(starts[-1]).to_batches()
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), starts


def _symbols(table: pa.Table) -> list[Runs]:
    return list(map(_row_symbols, *(table[c].to_pylist() for c in ("role", "fault", "copies"))))


def _summarize(runs: Runs) -> tuple[np.ndarray, np.ndarray]:
    """Costs from state to state over part of a conversation, and the ASCII order of the edits behind them."""
    costs = np.where(np.eye(4, dtype=bool), 0, np.inf)
    for symbol, times in runs:
        for k in range(times.bit_length()):
            if times >> k & 1:
                costs = (costs[:, :, None] + power(symbol, k)).min(axis=1)
    order = np.zeros((4, 4), dtype=np.int32)
    ends = np.where(np.eye(4, dtype=bool), 0, np.inf)
    for first in range(4):
        reached = np.flatnonzero(np.isfinite(costs[first])).tolist()
        ranked = sorted(reached, key=lambda last: _spelled(runs, first, tuple(ends[last].tolist())))
        order[first, ranked] = range(len(ranked))
    return costs, order


def _spelled(runs: Runs, state: int, after: Costs) -> str:
    letters, _ = edits_of(runs, state, after)
    return "".join("D" * times if symbol == GONE else own for (symbol, times), own in zip(runs, letters))


def _ends_of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summaries of the first and the last conversation of a partition."""
    ends: list[pa.Table] = []
    for table, starts in _whole_conversations(batches):
        for first, last in [starts[:2], starts[-2:]][len(ends) > 0 :]:
            ends[1:] = [table.slice(first, last - first)]
    alone = ends and ends[0]["conv"][0] == ends[-1]["conv"][0]
    for table in ends[:1] if alone else ends:
        costs, order = _summarize(_collapse([s for symbols in _symbols(table) for s in symbols]))
        yield pa.RecordBatch.from_arrays(
            [
                *(table[c].combine_chunks()[:1] for c in ("part", "conv")),
                pa.array([costs.ravel().tolist()]),
                pa.array([order.ravel().tolist()]),
                pa.array([table["role"][-1].as_py()[:1]]),
            ],
            ["part", "conv", "costs", "edit_order", "initial"],
        )


def _take_up(ends: list) -> dict:
    """For each part of a conversation that spans several: state and initial before it, costs behind it, and whether it is the last."""
    parts: dict = {}
    for part, conv, costs, order, initial in sorted(ends, key=lambda row: row[0]):
        parts.setdefault(conv, []).append((part, np.reshape(costs, (4, 4)), np.reshape(order, (4, 4)), initial))
    found = {}
    for conv, own in parts.items():
        behind = [np.array(FINISH)]
        for _, costs, _, _ in own[:0:-1]:
            behind.append((costs + behind[-1]).min(axis=1))
        state, before = START, None
        for (part, costs, order, initial), after in zip(own, reversed(behind)):
            found[part, conv] = state, before, tuple(after.tolist()), part == own[-1][0]
            total = costs[state] + after
            state = min(np.flatnonzero(total == total.min()).tolist(), key=lambda last: order[state, last])
            before = initial
    return found


class _Log:
    """Edits of many conversations, as columns."""

    def __init__(self):
        self.source, self.edit, self.copies, self.role, self.fault, self.illegal = [], [], [], [], [], []

    def add(self, source: int | None, edit: str, copies: int, role: str, fault: str | None, illegal: int) -> None:
        self.source.append(source)
        self.edit.append(NAMES[edit])
        self.copies.append(copies)
        self.role.append(role)
        self.fault.append(fault)
        self.illegal.append(illegal)


def _edit(shared):
    def log_conversation(log: _Log, row: int, roles: list[str], faults: list, symbols: list[Runs], place: tuple) -> None:
        state, before, after, last = place
        runs = _collapse([s for own in symbols for s in own])
        letters, _ = edits_of(runs, state, after)
        coming = iter("".join(letters))
        for role, fault, own in zip(roles, faults, symbols):
            illegal = int(before is not None and before + role[:1] not in LEGAL)
            for symbol, times in own:
                letter = "D"
                while symbol != GONE and (letter := next(coming)) == "I":
                    state = WRITTEN[state]
                    log.add(None, letter, 1, ROLES[state], None, 0)
                if letter == "K":
                    state = KEPT[state, role[:1]]
                elif letter == "R":
                    state = WRITTEN[state]
                log.add(row, letter, times, ROLES[state] if letter == "R" else role, fault, illegal + times - 1)
                fault, illegal = "duplicate", 1  # further copies stand next to their like
            row, before = row + 1, role[:1]
        while last and FINISH[state]:
            state = WRITTEN[state]
            log.add(None, "I", 1, ROLES[state], None, 0)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _whole_conversations(batches):
            roles, faults, symbols, log = table["role"].to_pylist(), table["fault"].to_pylist(), _symbols(table), _Log()
            convs = table["conv"].take(pa.array(starts[:-1])).to_pylist()
            part, taken_from = table["part"][0].as_py(), []
            for conv, first, last in zip(convs, starts, starts[1:]):
                place = shared.value.get((part, conv), (START, None, FINISH, True))
                log_conversation(log, first, roles[first:last], faults[first:last], symbols[first:last], place)
                taken_from += [first] * (len(log.source) - len(taken_from))
            source = pa.array(log.source, pa.int64())
            table = table.combine_chunks()
            text = table["text"].take(source).combine_chunks().fill_null("")
            yield pa.RecordBatch.from_arrays(
                [
                    table["conv"].take(pa.array(taken_from, pa.int64())).combine_chunks(),
                    table["turn"].take(source).combine_chunks(),
                    pa.array(log.edit),
                    pa.array(log.copies, pa.int64()),
                    pa.array(log.role, pa.string()),
                    text,
                    pa.array(log.fault, pa.string()),
                    pa.array(log.illegal, pa.int64()),
                ],
                ["conv", "turn", "edit", "copies", "role", "text", "fault", "illegal"],
            )

    return edit


def repair_conversations(
    rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The cheapest edits that give each conversation an optional system turn and then
    user and assistant turns in pairs, or nothing.

    A row's fault is the first of: ``blank`` (only white space), ``duplicate`` (role
    and text stood before) or ``truncated`` (doesn't end in ``.``, ``!`` or ``?``).
    Keeping a row is free, a new role costs 2, an empty inserted turn 2 and a deletion
    3; blank and duplicate rows have to go, and a truncated row that stays costs 1.
    Of equally cheap edits the first in alphabetical order are taken.

    Returns one row per edit: the conversation, ``place`` (their order), ``edit``
    (delete, insert, keep or rerole), ``copies``, ``turn``, the new ``role``,
    ``text``, ``fault``, and ``illegal`` (how many role changes to this row weren't
    legal before).  Equal rows to delete share one row with their number in ``copies``.

    Rows are taken by turn, rows without a turn first, then by role and text.  A null
    role is no legal role; a null text is blank; rows without a conversation form one
    together.  Other columns are ignored.
    """
    rows = rows.select(
        F.col(conv_col).alias("conv"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    types = dict(rows.dtypes)
    rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies")).withColumn("hash", F.md5("text"))
    # Only texts said in several turns need a look at when they were said first.
    said = (
        rows.groupBy(F.col("conv").alias("of"), F.col("role").alias("by"), F.col("hash").alias("said"))
        .agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("turns"))
        .where("turns > 1")
    )
    again = F.col("conv").eqNullSafe(F.col("of")) & (F.col("role") == F.col("by")) & (F.col("hash") == F.col("said"))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("said").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first.turn")), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    order = ["conv", "turn", "role"]
    ordered = materialize(
        rows.join(said, again, "left")
        .select("conv", "turn", "role", "text", "copies", fault.alias("fault"))
        .repartitionByRange(*order, F.substring("text", 1, 32))
        .sortWithinPartitions(*order, "text")
        .withColumn("part", F.spark_partition_id())
    )
    ends = ordered.select("part", "conv", "role", "fault", "copies").mapInArrow(
        _ends_of_partition,
        f"part int, conv {types['conv']}, costs array<double>, edit_order array<long>, initial string",
    )
    shared = rows.sparkSession.sparkContext.broadcast(_take_up(ends.collect()))  # two rows per partition at most
    edits = ordered.mapInArrow(
        _edit(shared),
        f"conv {types['conv']}, turn {types['turn']}, edit string, copies long, role string, text string, "
        "fault string, illegal long",
    )
    return edits.select(
        F.col("conv").alias(conv_col),
        F.monotonically_increasing_id().alias("place"),
        "edit",
        "copies",
        F.col("turn").alias(turn_col),
        F.col("role").alias(role_col),
        F.col("text").alias(text_col),
        "fault",
        "illegal",
    )


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its edits in order; texts pass through one at a time."""
    found: list[tuple] = []
    own, audit, digest, written = None, [], sha256(), False

    def close() -> None:
        if own is not None:
            found.append((own[0], "".join(audit), digest.hexdigest()))

    for batch in batches:
        for conv, edit, copies, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if own != (conv,):
                close()
                own, audit, digest, written = (conv,), [], sha256(), False
            audit.append(edit[0].upper() * copies)
            if edit != "delete":
                digest.update(f"{chr(10) * written}{role}:{text}".encode())
                written = True
        yield _report_rows(found, batch.schema.field(0).type)
        found = []
    close()
    if found:
        yield _report_rows(found, batch.schema.field(0).type)


def _report_rows(found: list[tuple], conv_type: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*found)) or [[]] * 3
    types = [conv_type, pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns, types)), ["conv", "audit", "repaired_sha256"])


def report_repairs(edits: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation from the edits of :func:`repair_conversations`.

    ``gaps`` (turn numbers missing between the first and the last), rows ``blank``,
    ``duplicate`` and ``truncated``, ``illegal`` role changes, the ``cost`` and
    ``audit`` (initials) of the edits, and ``repaired_sha256`` of what is left as
    lines ``role:text``.  That hash has to be computed in order, so one task reads a
    conversation, a batch of rows at a time.
    """
    edits = materialize(edits)
    turn, copies = F.col(turn_col), F.col("copies")
    per_turn = edits.groupBy(F.col(conv_col).alias("conv"), turn.alias("turn")).agg(
        *(F.sum(F.when(F.col("fault") == fault, copies).otherwise(0)).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        F.sum("illegal").alias("illegal"),
        F.sum(
            F.create_map(*(F.lit(x) for pair in COSTS.items() for x in pair))[F.col("edit")] * copies
            + F.when((F.col("fault") == "truncated") & (F.col("edit") != "delete"), TRUNCATED_COST * copies).otherwise(0)
        ).alias("cost"),
    )
    gaps = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    counts = per_turn.groupBy("conv").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")),
    )
    conv_type = edits.schema[conv_col].dataType.simpleString()
    texts = (
        edits.repartition(conv_col)
        .sortWithinPartitions(conv_col, "place")
        .select(conv_col, "edit", "copies", role_col, text_col)
        .mapInArrow(_report, f"conv {conv_type}, audit string, repaired_sha256 string")
        .withColumnRenamed("conv", "of")
    )
    joined = counts.join(texts, F.col("conv").eqNullSafe(F.col("of")))
    return joined.drop("of").withColumnRenamed("conv", conv_col)
