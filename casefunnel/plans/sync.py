"""Bulk sync of CRM extracts into the intakes and matters tables.

The CRM is landed as exports (see ``sources.crm``).  A sync filters the
typed records, sets rejects aside, keeps one state per id and merges it into
the stored table, producing the next snapshot.  Applying extracts one at a
time in extract order gives the same table as applying all at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casefunnel import params
from casefunnel.functions.columns import icontains_any, in_lower, ntz_lit
from casefunnel.operators.dedup import latest_extract
from casefunnel.operators.layout import conform
from casefunnel.operators.merge import quarantine, upsert
from casefunnel.plans import loaders
from casefunnel.plans.reference_sql import SYNCED_INTAKES, SYNCED_MATTERS, instant, with_
from casefunnel.schemas import (
    INTAKE_COLUMNS,
    INTAKE_FIRST_LOADED,
    INTAKE_LATEST,
    INTAKES,
    MATTER_SYNC_COLUMNS,
    MATTERS,
)
from casefunnel.sources.crm import type_intakes, type_matters
from casefunnel.sources.snapshots import read_snapshot, write_snapshot


def not_test_record(name: Column, terms=params.TEST_RECORD_TERMS) -> Column:
    """Names containing a test or training term are dropped; NULL passes."""
    return ~F.coalesce(icontains_any(name, terms), F.lit(False))


# ---------------------------------------------------------------- matters


def matter_filter(
    min_open_date=params.MATTER_MIN_OPEN_DATE,
    excluded_creator: str = params.INTEGRATION_USER_ID,
) -> Column:
    """Records the matter sync reads; NULL-safe, so it is never NULL."""
    by_creator = F.col("created_by_id").isNull() | (F.col("created_by_id") != excluded_creator)
    keep = (
        (F.col("open_date") >= F.lit(min_open_date))
        & not_test_record(F.col("client_name"))
        & by_creator
    )
    return F.coalesce(keep, F.lit(False))


def flatten_matter(df: DataFrame) -> DataFrame:
    """Lift the intake and client parents to the matters layout.

    A NULL parent gives NULL fields; a matter without an intake also loses
    its intake id.
    """
    has_intake = F.col("intake").isNotNull()
    return df.select(
        "id",
        F.col("name").alias("matter_number"),
        F.when(has_intake, F.col("intake_id")).alias("intake_id"),
        F.col("intake.name").alias("intake_name"),
        "open_date",
        F.col("client_name").alias("client_full_name"),
        F.col("client.legacy_id").alias("client_legacy_id"),
        F.col("client.client_number").alias("client_account_number"),
        F.col("client.dob").alias("client_dob"),
        F.col("client.phone").alias("client_phone_number"),
        F.col("client.email").alias("client_email"),
        F.col("client.address").alias("client_address"),
        F.col("client.birth_country").alias("client_birth_country"),
        F.col("client.country").alias("client_residence_country"),
        F.col("intake.signed_date").alias("intake_signed_date"),
        "display_name",
        "department",
        "case_type",
        "case_sub_type",
        "sub_sub_type",
        "status",
        "contract_total",
        F.col("fee_paid").alias("matter_fee_paid"),
        F.col("intake.down_payment_total").alias("initial_deposit_total"),
        F.col("intake.down_payment_paid").alias("initial_deposit_paid"),
        "filing_fee_total",
        "filing_fee_paid",
        F.col("intake.strategist_id").alias("strategy_specialist"),
        F.col("intake.coordinator_id").alias("contract_coordinator"),
        "created_by_id",
        F.col("intake.scheduled_date").alias("consulta_scheduled_date"),
        F.col("created_date").alias("created_timestamp"),
        F.col("intake.source").alias("marketing_source"),
        "extracted_at",
    )


def accepted_states(landed: DataFrame) -> DataFrame:
    """The records that a matter sync accepts, in the matters layout with ``extracted_at``."""
    return flatten_matter(landed.where(matter_filter() & F.col("client").isNotNull()))


def classify_matter_records(landed: DataFrame) -> DataFrame:
    """Tag each landed record ``excluded``, ``rejected`` or ``accepted``."""
    return landed.withColumn(
        "outcome",
        F.when(~matter_filter(), F.lit("excluded"))
        .when(F.col("client").isNull(), F.lit("rejected"))
        .otherwise(F.lit("accepted")),
    )


def matter_batch(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one flattened state per matter id, rejected records).

    The state comes from the accepted record with the greatest extract time
    and keeps ``extracted_at`` so later merges can order states.
    """
    kept = landed.where(matter_filter())
    accepted, rejected = quarantine(kept, [("missing client", F.col("client").isNull())])
    latest = latest_extract(accepted)
    return flatten_matter(latest), rejected.select(
        "id", "extracted_at", F.col("reject_reason").alias("reason")
    )


def empty_matters(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], MATTERS)


def first_table(batch: DataFrame, schema: StructType) -> DataFrame:
    """A batch as a table of its own; columns that other jobs fill are NULL."""
    return conform(batch, {c: F.col(c) for c in batch.columns}, [(f.name, f.dataType) for f in schema])


def merge_matters(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Next matters snapshot: batch columns overwrite, others are kept."""
    if stored is None:
        return first_table(batch, MATTERS)
    return upsert(stored, batch.drop("extracted_at"), ["id"])


def sync_matters(landed: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The matters table after syncing ``landed`` into ``stored``."""
    return merge_matters(stored, matter_batch(landed)[0])


def sync_matters_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matter sync over the whole landed export into an empty table."""
    return sync_matters(loaders.matters(spark, tables_dir)).select(*MATTER_SYNC_COLUMNS)


def run_matter_sync(
    spark: SparkSession, landed: DataFrame, table_root: str, quarantine_root: str
) -> dict:
    """Sync and write the next matters snapshot and the quarantine."""
    stored = read_snapshot(spark, table_root)
    batch, rejected = matter_batch(landed)
    batch = batch.persist()
    merged = merge_matters(stored, batch)
    version = write_snapshot(merged, table_root)
    write_snapshot(rejected, quarantine_root, version)
    counts = {"version": version, "loaded": batch.count(), "rejected": rejected.count()}
    batch.unpersist()
    return counts


def matter_sync_summary(raw: DataFrame) -> DataFrame:
    """Counts of one matter sync over the raw export, copies included.

    records_read = excluded + rejected + accepted rows; loaded counts the
    distinct matter ids that have an accepted record.
    """
    outcome = F.col("outcome")
    return classify_matter_records(type_matters(raw)).agg(
        F.count(F.lit(1)).cast("long").alias("records_read"),
        F.count_if(outcome == "excluded").cast("long").alias("excluded"),
        F.count_if(outcome == "rejected").cast("long").alias("rejected"),
        F.count_distinct(F.when(outcome == "accepted", F.col("id"))).cast("long").alias("loaded"),
    )


def matter_sync_summary_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matter_sync_summary(loaders.table(spark, tables_dir, "crm_matters"))


# ---------------------------------------------------------------- intakes


def intake_filter(min_time=params.INTAKE_MIN_TIME) -> Column:
    """Leads the intake sync reads; NULL-safe, so it is never NULL."""
    assigned = F.col("strategist_id").isNotNull() | F.col("matter_id").isNotNull()
    stage = (F.lower(F.col("qa_status")) == "approved") | in_lower(
        F.col("status"), params.INTAKE_QUALIFYING_STATUSES
    )
    recent = (F.col("created_date") > ntz_lit(min_time)) | (F.col("converted_date") > ntz_lit(min_time))
    keep = (
        assigned
        & F.coalesce(stage, F.lit(False))
        & not_test_record(F.col("client_name"))
        & F.coalesce(recent, F.lit(False))
    )
    return F.coalesce(keep, F.lit(False))


def flatten_intake(df: DataFrame) -> DataFrame:
    """Rename and lift parent fields to the intakes layout."""
    return df.select(
        "id",
        "name",
        "created_date",
        F.col("created_by.email").alias("created_by_email"),
        F.col("qa_status").alias("consulta_qa_status"),
        F.col("qa.email").alias("consulta_qa_email"),
        F.col("qa.name").alias("consulta_qa_name"),
        "client_name",
        F.col("phone").alias("client_phone"),
        F.col("client.email").alias("client_email"),
        "client_age",
        F.col("client.postal_code").alias("client_billing_postal_code"),
        F.col("scheduled_date").alias("consulta_scheduled_date"),
        F.col("status").alias("client_status"),
        F.col("strategist.email").alias("strategy_specialist_email"),
        F.col("strategist.name").alias("strategy_specialist_name"),
        F.col("strategist_status").alias("strategy_specialist_status"),
        F.col("analyst_status").alias("strategy_analyst_status"),
        F.col("matter.contract_total").alias("matter_total_contract_amount"),
        "down_payment_total",
        "down_payment_paid",
        "matter_id",
        "dnq",
        F.col("dnq_reason").alias("reason_for_dnq"),
        F.col("modified_by.name").alias("last_modified_by_name"),
        F.col("modified_date").alias("last_modified_date"),
        F.col("signed_date").alias("contract_signing_date"),
        F.col("case_type").alias("intake_case_type"),
        F.col("refund_requested").alias("refund_request"),
        "contract_status",
        "not_converted_reason",
        "converted_date",
        F.col("source").alias("marketing_source"),
        F.col("referrer.name").alias("referred_by_name"),
        F.col("referrer.client_number").alias("referred_by_client_number"),
        "extracted_at",
    )


def intake_batch(landed: DataFrame) -> DataFrame:
    """One state per lead from the qualifying records of a batch.

    The nine first-loaded columns come from the record with the smallest
    extract time, the rest from the greatest.  Both picks are one
    aggregation with map-side partial aggregation, so a hot id is reduced
    before the shuffle.  The state keeps ``first_extracted_at`` and
    ``last_extracted_at`` so later merges can order states.
    """
    flat = flatten_intake(landed.where(intake_filter()))
    first = F.min(F.struct(F.col("extracted_at"), *[F.col(c) for c in INTAKE_FIRST_LOADED]))
    last = F.max(F.struct(F.col("extracted_at"), *[F.col(c) for c in INTAKE_LATEST]))
    picked = flat.groupBy("id").agg(first.alias("f"), last.alias("l"))
    return picked.select(
        "id",
        *[F.col(f"f.{c}").alias(c) if c in INTAKE_FIRST_LOADED else F.col(f"l.{c}").alias(c)
          for c in INTAKE_COLUMNS if c != "id"],
        F.col("f.extracted_at").alias("first_extracted_at"),
        F.col("l.extracted_at").alias("last_extracted_at"),
    )


def empty_intakes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], INTAKES)


def merge_intakes(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Next intakes snapshot; first-loaded columns are frozen."""
    if stored is None:
        return first_table(batch, INTAKES)
    return upsert(
        stored, batch.drop("first_extracted_at", "last_extracted_at"), ["id"],
        frozen=INTAKE_FIRST_LOADED,
    )


def sync_intakes(landed: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The intakes table after syncing ``landed`` into ``stored``."""
    return merge_intakes(stored, intake_batch(landed))


def sync_intakes_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intake sync over the whole landed export into an empty table."""
    return sync_intakes(loaders.intakes(spark, tables_dir)).select(*INTAKE_COLUMNS)


def run_intake_sync(spark: SparkSession, landed: DataFrame, table_root: str) -> dict:
    """Sync and write the next intakes snapshot; an empty batch is a no-op."""
    batch = intake_batch(landed).persist()
    loaded = batch.count()
    if loaded == 0:
        batch.unpersist()
        return {"version": None, "loaded": 0}
    stored = read_snapshot(spark, table_root)
    merged = merge_intakes(stored, batch)
    version = write_snapshot(merged, table_root)
    batch.unpersist()
    return {"version": version, "loaded": loaded}


def intake_sync_summary(raw: DataFrame) -> DataFrame:
    """Counts of one intake sync over the raw export, copies included."""
    keep = intake_filter()
    return (
        type_intakes(raw)
        .agg(
            F.count(F.lit(1)).cast("long").alias("records_read"),
            F.count_if(keep).cast("long").alias("kept"),
            F.count_distinct(F.when(keep, F.col("id"))).cast("long").alias("loaded"),
        )
        .select(
            "records_read",
            (F.col("records_read") - F.col("kept")).alias("excluded"),
            "kept",
            "loaded",
        )
    )


def intake_sync_summary_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake_sync_summary(loaders.table(spark, tables_dir, "crm_intakes"))


# ---------------------------------------------------------------- reference SQL

SYNC_MATTERS_SQL = with_(SYNCED_MATTERS) + "SELECT * FROM synced_matters"

SYNC_INTAKES_SQL = with_(SYNCED_INTAKES) + "SELECT * FROM synced_intakes"

MATTER_SYNC_SUMMARY_SQL = f"""
WITH m AS (
  SELECT id,
    CASE WHEN NOT coalesce(try_strptime(open_date, '%Y-%m-%d')::DATE >= DATE '2024-07-27'
           AND NOT coalesce(lower(client_name) LIKE '%test%' OR lower(client_name) LIKE '%train%', false)
           AND (created_by_id IS NULL OR created_by_id <> '0U5000000000000XYZ'), false)
         THEN 'excluded'
         WHEN client IS NULL THEN 'rejected' ELSE 'accepted' END AS outcome
  FROM crm_matters
)
SELECT count(*)::BIGINT AS records_read,
       count(*) FILTER (WHERE outcome = 'excluded')::BIGINT AS excluded,
       count(*) FILTER (WHERE outcome = 'rejected')::BIGINT AS rejected,
       count(DISTINCT id) FILTER (WHERE outcome = 'accepted')::BIGINT AS loaded
FROM m
"""

INTAKE_SYNC_SUMMARY_SQL = f"""
WITH i AS (
  SELECT id,
    coalesce((strategist_id IS NOT NULL OR matter_id IS NOT NULL)
      AND coalesce(lower(qa_status) = 'approved'
          OR lower(status) IN ('remedy review', 'consulted', 'contract sent',
                               'contract scheduled', 'converted'), false)
      AND NOT coalesce(lower(client_name) LIKE '%test%' OR lower(client_name) LIKE '%train%', false)
      AND coalesce({instant('created_date')} > TIMESTAMP '2024-07-27 12:06:40'
          OR {instant('converted_date')} > TIMESTAMP '2024-07-27 12:06:40', false), false) AS kept
  FROM crm_intakes
)
SELECT count(*)::BIGINT AS records_read,
       count(*) FILTER (WHERE NOT kept)::BIGINT AS excluded,
       count(*) FILTER (WHERE kept)::BIGINT AS kept,
       count(DISTINCT id) FILTER (WHERE kept)::BIGINT AS loaded
FROM i
"""
