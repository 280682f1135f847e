"""Opening-month trust deposits maintained as matters and payments stream in.

Both exports are read as one stream, which keeps the newest extract of every matter
and payment.  Each batch sums the payments of all matters anew: a payment that comes
late, again, corrected or moved to another matter counts where and as it stands now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casefunnel import params
from casefunnel.operators.merge import patch_columns
from casefunnel.plans.patches import trust_deposits
from casefunnel.plans.sync import accepted_states, first_table
from casefunnel.schemas import CRM_MATTERS_RAW, CRM_PAYMENTS_RAW, MATTERS
from casefunnel.session import configure, materialize, scratch_root
from casefunnel.sources.crm import KEY, type_matters, type_payments
from casefunnel.sources.snapshots import read_snapshot, write_snapshot
from casefunnel.streaming.runs import apply_batches, finish, stream_source

TOTAL = "iolta_deposits_total"


def newest_records(matters: DataFrame, payments: DataFrame) -> DataFrame:
    """(is_matter, id, newest): each record's latest extract as a struct with its ``matter`` or ``payment`` fields."""
    def records(df: DataFrame, name: str) -> DataFrame:
        fields = F.struct(*[c for c in df.columns if c not in KEY]).alias(name)
        return df.select(F.lit(name == "matter").alias("is_matter"), *KEY, fields)

    both = records(matters, "matter").unionByName(records(payments, "payment"), allowMissingColumns=True)
    return both.groupBy("is_matter", "id").agg(F.max(F.struct("extracted_at", "matter", "payment")).alias("newest"))


class TrustDepositStream:
    """Keeps the matters table with its trust totals, as snapshots under ``<root>/table``."""

    def __init__(self, root: str, min_open_date=params.TRUST_MIN_OPEN_DATE):
        self.root = root.rstrip("/")
        self.table_root = f"{self.root}/table"
        self.min_open_date = min_open_date

    def run(self, spark: SparkSession, matters_source: str, payments_source: str,
            max_files: int | None = None) -> None:
        configure(spark)
        matters = type_matters(stream_source(spark, matters_source, CRM_MATTERS_RAW, max_files))
        payments = type_payments(stream_source(spark, payments_source, CRM_PAYMENTS_RAW, max_files))
        finish(apply_batches(newest_records(accepted_states(matters), payments), "complete", self.sink, self.root))

    def sink(self, newest: DataFrame, batch_id: int) -> None:
        newest = materialize(newest)  # a batch may be read once only
        matters = first_table(newest.where("is_matter").select("id", "newest.matter.*"), MATTERS)
        payments = newest.where("not is_matter").select("id", "newest.extracted_at", "newest.payment.*")
        totals = trust_deposits(matters, payments, self.min_open_date)
        write_snapshot(patch_columns(matters, totals, ["id"], [TOTAL]), self.table_root, batch_id)

    def matters_table(self, spark: SparkSession) -> DataFrame:
        """The streamed matters table with its trust totals."""
        return read_snapshot(spark, self.table_root)

    def table(self, spark: SparkSession) -> DataFrame:
        """(id, open_date, iolta_deposits_total) of the matters opened since the first date that counts."""
        opened = self.matters_table(spark).where(F.col("open_date") >= F.lit(self.min_open_date))
        return opened.select("id", "open_date", TOTAL)


def stream_trust_deposits_from(spark: SparkSession, d: str) -> DataFrame:
    job = TrustDepositStream(scratch_root(spark, "stream-deposits"))
    base = d.rstrip("/")
    job.run(spark, f"{base}/crm_matters.parquet", f"{base}/crm_payments.parquet")
    return job.table(spark)
