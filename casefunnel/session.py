"""Session settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC.

    Database times are naive UTC and CRM times carry offsets; converting an
    instant to a naive timestamp uses the session zone, so it must be UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session without the setting checkpoints below its warehouse, the other
    folder that all executors share.
    """
    context = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not value:
        value = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/.checkpoints"
        context.setCheckpointDir(value)
    return value


def scratch_root(spark: SparkSession, name: str) -> str:
    """A new folder name for one run's tables, below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and read it back.

    For tables that several later steps read: plans stay short, and after a
    lost executor Spark reads the written copy instead of recomputing it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
