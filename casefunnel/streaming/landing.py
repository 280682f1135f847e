"""Continuous landing of CRM payment records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casefunnel.schemas import CRM_PAYMENTS_RAW
from casefunnel.session import configure, scratch_root
from casefunnel.sources.crm import KEY, land_payments
from casefunnel.streaming.runs import append_new, finish, stream_source


class PaymentLanding:
    """Land payments as they arrive: typed, deduplicated, quarantined."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def run(self, spark: SparkSession, source: str, max_files: int | None = None) -> None:
        configure(spark)
        typed, rejected = land_payments(stream_source(spark, source, CRM_PAYMENTS_RAW, max_files))
        finish(append_new(typed, KEY, self.root, "landed"), append_new(rejected, KEY, self.root, "quarantine"))

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.root}/landed")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.root}/quarantine")


def stream_payment_landing_from(spark: SparkSession, d: str) -> DataFrame:
    """Stream the payment export through continuous landing; return the table."""
    job = PaymentLanding(scratch_root(spark, "stream-payments"))
    job.run(spark, f"{d.rstrip('/')}/crm_payments.parquet")
    return job.table(spark)
