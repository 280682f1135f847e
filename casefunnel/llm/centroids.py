"""Clusters of embeddings around centroids, in exact integer arithmetic.

Components become integers first, so every machine and every partitioning gives
the same clusters.  Few distinct integers occur in a dimension.  A round
tabulates their squared differences from each centroid once; the distance of a
vector is then a sum of looked-up numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casefunnel.session import materialize
from casefunnel.sources.tables import read_table

#: Integers are held within this bound, so that a squared distance fits 64 bits.
LARGEST = 1 << 27
LONG_MAX = (1 << 63) - 1


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and the squared distance."""
    distance = np.zeros((len(vectors), len(centroids)), dtype=np.int64)
    for component, wanted in zip(vectors.T, centroids.T):
        values, place = np.unique(component, return_inverse=True)
        distance += ((values[:, None] - wanted) ** 2)[place]
    nearest = distance.argmin(axis=1)
    return nearest, distance[np.arange(len(vectors)), nearest]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def _sum_by_cluster(centroids: np.ndarray):
    """Rows (cluster, place, total), once per task; the last place counts the vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=np.int64)
        for batch in filter(len, batches):
            vectors = _matrix(batch.column(0))
            nearest, _ = nearest_centroids(vectors, centroids)
            for cluster in range(len(centroids)):
                own = vectors[nearest == cluster]
                total[cluster] += [*own.sum(axis=0), len(own)]
        cluster, place = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster.ravel()), pa.array(place.ravel()), pa.array(total.ravel())], ["cluster", "place", "total"]
        )

    return add


def _assign(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            nearest, distance = nearest_centroids(_matrix(batch.column(0)), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(nearest.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"]
            )

    return assign


def move_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's exact mean, rounded down; a centroid without vectors stays."""
    sums = vectors.select("vector").mapInArrow(_sum_by_cluster(centroids), "cluster long, place long, total long")
    sums = sums.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    total = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=object)
    for cluster, place, number in sums.collect():  # one row per centroid and dimension
        total[cluster, place] = int(number)
    moved = centroids.copy()
    filled = total[:, -1] > 0
    moved[filled] = total[filled, :-1] // total[filled, -1:]
    return moved


def cluster_vectors(
    rows: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    dimensions: int = 64,
    scale: int = 1024,
    seed: int = 3,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Group vectors around ``clusters`` centroids by squared Euclidean distance.

    A component x counts as the integer floor(scale * x), within 2**27 either way.
    The first centroids are the vectors whose ids hash lowest with ``seed``; each
    of ``rounds`` rounds moves them to the mean of the vectors nearest to them.

    Returns one row per vector: the id, ``cluster``, ``distance`` (squared),
    ``centroid`` (its components) and the distances summed over the cluster
    (``cluster_inertia``) and over all (``inertia``), at most the largest long.
    Vectors that are null, of another length, or with a null or non-finite
    component are left out.  Repeated rows count each; rows without an id become
    first centroids last.  Fewer vectors than ``clusters`` give fewer clusters.
    Other columns are ignored.
    """
    spark = rows.sparkSession
    id_type = rows.schema[id_col].dataType.simpleString()
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))

    def whole(x):
        scaled = F.floor(F.least(F.greatest(x.cast("double") * scale, F.lit(-float(LARGEST))), F.lit(float(LARGEST))))
        return scaled.cast("int")

    vectors = materialize(
        rows.where((F.size(vector_col) == dimensions) & finite).select(
            F.transform(vector_col, whole).alias("vector"), F.col(id_col).alias("id")
        )
    )
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([row.vector for row in first], dtype=np.int64).reshape(-1, dimensions)
    for _ in range(rounds):
        moved = move_centroids(vectors, centroids)
        if (moved == centroids).all():  # every further round would end here too
            break
        centroids = moved

    assigned = materialize(vectors.mapInArrow(_assign(centroids), f"id {id_type}, cluster int, distance long"))
    inertia = dict(assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    everything = min(int(sum(inertia.values())), LONG_MAX)
    totals = spark.createDataFrame(
        [(k, centroids[k].tolist(), min(int(n), LONG_MAX), everything) for k, n in inertia.items()],
        "cluster int, centroid array<long>, cluster_inertia long, inertia long",
    )
    return assigned.join(F.broadcast(totals), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "centroid", "cluster_inertia", "inertia"
    )


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings in eight clusters, with a hash of each one's centroid."""
    found = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
