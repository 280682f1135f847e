"""Matter and intake syncs fed by a stream of extracts.

Records may arrive in any order.  An aggregation per id keeps the state by extract
time, never by arrival: a matter has the state of its accepted record with the
greatest ``extracted_at``; an intake has its first-loaded columns from the smallest
and the rest from the greatest.  Each batch merges the states it changed into the
next snapshot of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casefunnel.operators.merge import upsert
from casefunnel.plans.sync import accepted_states, first_table, intake_batch, matter_batch
from casefunnel.schemas import CRM_INTAKES_RAW, CRM_MATTERS_RAW, INTAKE_COLUMNS, INTAKES, MATTER_SYNC_COLUMNS, MATTERS
from casefunnel.session import configure, scratch_root
from casefunnel.sources.crm import KEY, type_intakes, type_matters
from casefunnel.sources.snapshots import read_snapshot, write_snapshot
from casefunnel.streaming.runs import append_new, apply_batches, finish, snapshot_before, stream_source


def newest_matters(typed: DataFrame) -> DataFrame:
    """The newest accepted state of each matter, as an aggregation that streams can update."""
    flat = accepted_states(typed)
    fields = [c for c in flat.columns if c not in KEY]
    return flat.groupBy("id").agg(F.max(F.struct("extracted_at", *fields)).alias("newest")).select("id", "newest.*")


class StreamSync:
    """A table kept current from a stream, as snapshots under ``<root>/table``."""

    raw_schema = schema = columns = None

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.table_root = f"{self.root}/table"

    def states(self, raw: DataFrame) -> DataFrame:
        raise NotImplementedError

    def run(self, spark: SparkSession, source: str, max_files: int | None = None) -> None:
        configure(spark)
        finish(*self.start(stream_source(spark, source, self.raw_schema, max_files)))

    def start(self, raw: DataFrame) -> list[StreamingQuery]:
        return [apply_batches(self.states(raw), "update", self.sink, self.root)]

    def sink(self, changed: DataFrame, batch_id: int) -> None:
        spark, changed = changed.sparkSession, changed.select(*self.columns)
        stored = snapshot_before(spark, self.table_root, batch_id)
        merged = first_table(changed, self.schema) if stored is None else upsert(stored, changed, ["id"])
        write_snapshot(merged, self.table_root, batch_id)

    def table(self, spark: SparkSession) -> DataFrame:
        return read_snapshot(spark, self.table_root).select(*self.columns)


class MatterStreamSync(StreamSync):
    """Also lists matters without a client, as they arrive."""

    raw_schema, schema, columns = CRM_MATTERS_RAW, MATTERS, MATTER_SYNC_COLUMNS

    def states(self, raw: DataFrame) -> DataFrame:
        return newest_matters(type_matters(raw))

    def start(self, raw: DataFrame) -> list[StreamingQuery]:
        _, rejected = matter_batch(type_matters(raw))
        return [*super().start(raw), append_new(rejected, KEY, self.root, "quarantine")]

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.root}/quarantine")


class IntakeStreamSync(StreamSync):
    raw_schema, schema, columns = CRM_INTAKES_RAW, INTAKES, INTAKE_COLUMNS

    def states(self, raw: DataFrame) -> DataFrame:
        return intake_batch(type_intakes(raw))


def stream_matter_sync_from(spark: SparkSession, d: str) -> DataFrame:
    """Stream the matter export through the streaming sync; return the table."""
    job = MatterStreamSync(scratch_root(spark, "stream-matters"))
    job.run(spark, f"{d.rstrip('/')}/crm_matters.parquet")
    return job.table(spark)


def stream_intake_sync_from(spark: SparkSession, d: str) -> DataFrame:
    """Stream the intake export through the streaming sync; return the table."""
    job = IntakeStreamSync(scratch_root(spark, "stream-intakes"))
    job.run(spark, f"{d.rstrip('/')}/crm_intakes.parquet")
    return job.table(spark)
