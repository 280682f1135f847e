"""Starting a streaming job over a folder of landed files, from where it last stopped."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from casefunnel.sources.snapshots import committed_versions, hadoop_fs, read_snapshot


def stream_source(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A file stream over a folder of Parquet files, or over one file."""
    fs, p, _ = hadoop_fs(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(str(p.getParent()))
    return reader.parquet(path)


def append_new(stream: DataFrame, key: list[str], root: str, name: str) -> StreamingQuery:
    """Start appending the rows available now to ``<root>/<name>``, each key once however often it arrives."""
    return (
        stream.dropDuplicates(key).writeStream.trigger(availableNow=True).format("parquet")
        .option("checkpointLocation", f"{root}/_checkpoint/{name}").start(f"{root}/{name}")
    )


def apply_batches(states: DataFrame, mode: str, sink: Callable[[DataFrame, int], None], root: str) -> StreamingQuery:
    """Start passing what is available now to ``sink``: the changed states (``update``) or all (``complete``)."""
    return (
        states.writeStream.trigger(availableNow=True).outputMode(mode)
        .option("checkpointLocation", f"{root}/_checkpoint/table").foreachBatch(sink).start()
    )


def finish(*queries: StreamingQuery) -> None:
    """Wait until the queries, which run side by side, have caught up."""
    for query in queries:
        query.awaitTermination()


def snapshot_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The table as earlier batches left it."""
    earlier = [version for version in committed_versions(spark, root) if version < batch_id]
    return read_snapshot(spark, root, earlier[-1]) if earlier else None
