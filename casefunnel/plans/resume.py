"""Resumable syncs that apply CRM extracts in extract order.

An extract is the set of records sharing one ``extracted_at``.  Its
position is that time in epoch microseconds.  Each applied extract is
recorded as a version of the table in log form: the rows it changed, tagged
with its position (files are sorted by position, so Parquet statistics
prune a read up to a position).  The table at a position is the base
snapshot merged with the newest logged row per id up to that position, so
every extract's version can be read back and the latest one is the table.

Work is committed in chunks of consecutive extracts; each chunk is one
Spark job writing ``<root>/log/chunk=<last position>``, made visible by its
``_SUCCESS`` marker.  The recorded position is the last position of the
newest committed chunk.  A restarted run applies only later extracts; an
extract applied twice writes the same rows again, so it changes nothing.
A stop loses the chunk at work at most; with ``chunk_extracts=1`` every extract is
its own commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casefunnel.operators.dedup import first_per_key
from casefunnel.operators.merge import upsert
from casefunnel.plans import loaders
from casefunnel.plans.sync import (
    empty_intakes,
    empty_matters,
    flatten_intake,
    flatten_matter,
    intake_filter,
    matter_filter,
)
from casefunnel.schemas import INTAKE_COLUMNS, INTAKE_FIRST_LOADED, MATTER_SYNC_COLUMNS
from casefunnel.session import scratch_root
from casefunnel.sources.crm import dedupe
from casefunnel.sources.snapshots import committed_numbers

POSITION = "position"
CHUNK_PREFIX = "chunk="
CHUNK_EXTRACTS = 2000


def with_position(df: DataFrame) -> DataFrame:
    return df.withColumn(POSITION, F.unix_micros(F.col("extracted_at")))


def committed_chunks(spark: SparkSession, root: str) -> list[int]:
    """Last positions of the committed chunks, ascending."""
    return committed_numbers(spark, f"{root.rstrip('/')}/log", CHUNK_PREFIX)


def recorded_position(spark: SparkSession, root: str) -> int | None:
    chunks = committed_chunks(spark, root)
    return chunks[-1] if chunks else None


def read_log(spark: SparkSession, root: str, schema) -> DataFrame | None:
    chunks = committed_chunks(spark, root)
    if not chunks:
        return None
    log_root = f"{root.rstrip('/')}/log"
    paths = [f"{log_root}/{CHUNK_PREFIX}{c}" for c in chunks]
    return spark.read.schema(schema).parquet(*paths)


class ResumableSync:
    """One kind of resumable sync: matters or intakes."""

    def __init__(self, kind: str):
        self.kind = kind

    # -- per kind ---------------------------------------------------------

    def empty(self, spark):
        return empty_matters(spark) if self.kind == "matters" else empty_intakes(spark)

    def frozen(self):
        return INTAKE_FIRST_LOADED if self.kind == "intakes" else ()

    def columns(self):
        return MATTER_SYNC_COLUMNS if self.kind == "matters" else INTAKE_COLUMNS

    def states(self, chunk: DataFrame, current: DataFrame) -> DataFrame:
        """State of each changed id after each extract of the chunk."""
        if self.kind == "matters":
            accepted = chunk.where(matter_filter() & F.col("client").isNotNull())
            return with_position(flatten_matter(accepted)).drop("extracted_at")
        flat = with_position(flatten_intake(chunk.where(intake_filter())))
        first_in_chunk = flat.groupBy("id").agg(
            F.min(F.struct(POSITION, *INTAKE_FIRST_LOADED)).alias("f")
        ).select("id", *[F.col(f"f.{c}").alias(c) for c in INTAKE_FIRST_LOADED])
        stored = current.select("id", *INTAKE_FIRST_LOADED)
        firsts = first_in_chunk.join(stored.select("id"), "id", "left_anti").unionByName(
            stored.join(first_in_chunk.select("id"), "id", "left_semi")
        )
        rest = flat.drop("extracted_at", *INTAKE_FIRST_LOADED)
        return rest.join(firsts, "id", "inner").select(*INTAKE_COLUMNS, POSITION)

    # -- shared -----------------------------------------------------------

    def table(self, spark: SparkSession, root: str, base: DataFrame | None = None,
              upto: int | None = None) -> DataFrame:
        """The table at a position (default: the recorded one)."""
        base = base if base is not None else self.empty(spark)
        log_schema = base.select(*self.columns()).schema.add(POSITION, "long")
        log = read_log(spark, root, log_schema)
        if log is None:
            return base
        if upto is not None:
            log = log.where(F.col(POSITION) <= upto)
        newest = first_per_key(log, ["id"], [F.col(POSITION).desc()]).drop(POSITION)
        return upsert(base, newest, ["id"], frozen=self.frozen())

    def run(
        self,
        spark: SparkSession,
        landed: DataFrame,
        root: str,
        base: DataFrame | None = None,
        max_extracts: int | None = None,
        chunk_extracts: int = CHUNK_EXTRACTS,
    ) -> int | None:
        """Apply pending extracts; returns the recorded position.

        ``max_extracts`` stops after that many extracts (a planned stop);
        ``chunk_extracts`` sets how many extracts each commit holds.
        """
        done = 0
        position = recorded_position(spark, root)
        while max_extracts is None or done < max_extracts:
            pending = with_position(landed)
            if position is not None:
                pending = pending.where(F.col(POSITION) > position)
            take = chunk_extracts if max_extracts is None else min(chunk_extracts, max_extracts - done)
            positions = pending.select(POSITION).distinct().orderBy(POSITION).limit(take)
            bounds = positions.agg(F.max(POSITION).alias("hi"), F.count(F.lit(1)).alias("n")).first()
            if not bounds["n"]:
                break
            chunk = pending.where(F.col(POSITION) <= bounds["hi"]).drop(POSITION)
            current = self.table(spark, root, base)
            states = self.states(chunk, current)
            (states.repartition("id").sortWithinPartitions(POSITION).write.mode("overwrite")
             .parquet(f"{root.rstrip('/')}/log/{CHUNK_PREFIX}{bounds['hi']}"))
            position = bounds["hi"]
            done += bounds["n"]
        return position


MATTERS = ResumableSync("matters")
INTAKES = ResumableSync("intakes")


def resume_matter_sync_from(spark: SparkSession, d: str) -> DataFrame:
    root = scratch_root(spark, "resume-matters")
    MATTERS.run(spark, dedupe(loaders.matters(spark, d)), root)
    return MATTERS.table(spark, root).select(*MATTER_SYNC_COLUMNS)


def resume_intake_sync_from(spark: SparkSession, d: str) -> DataFrame:
    root = scratch_root(spark, "resume-intakes")
    INTAKES.run(spark, dedupe(loaders.intakes(spark, d)), root)
    return INTAKES.table(spark, root).select(*INTAKE_COLUMNS)
