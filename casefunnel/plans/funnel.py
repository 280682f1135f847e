"""Monthly lead funnel across the legacy forms and the CRM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casefunnel import params
from casefunnel.plans import loaders
from casefunnel.plans.reference_sql import SYNCED_INTAKES, SYNCED_MATTERS, with_
from casefunnel.plans.sync import sync_intakes, sync_matters

MEASURES = ["forms", "screened_forms", "contracted_forms", "intakes", "matters"]


def _month(c):
    return F.trunc(F.col(c), "month")


def monthly_funnel_counts(
    submissions: DataFrame,
    screenings: DataFrame,
    decisions: DataFrame,
    intakes: DataFrame,
    matters: DataFrame,
) -> DataFrame:
    """Forms, screened forms, contracted forms, leads and matters per month.

    Forms are read once and flagged by left joins against the distinct ids
    of screened and contracted forms, so a form counts once however many
    screenings or decisions it has (and a form id holding most screenings
    is reduced map-side first).  Forms, leads and matters then become rows
    of 0/1 measures aggregated per month in one pass.
    """
    screened = screenings.where(F.col("intake_result_id") == 1).select(
        F.col("submission_id").alias("id")).distinct().withColumn("_screened", F.lit(1))
    contracted = decisions.where(F.col("status_id").isin(*params.CONTRACT_STATUS_IDS)).select(
        F.col("submission_id").alias("id")).distinct().withColumn("_contracted", F.lit(1))
    forms = (
        submissions.where(F.col("form_filled_date").isNotNull())
        .select("id", _month("form_filled_date").alias("month"))
        .join(screened, "id", "left")
        .join(contracted, "id", "left")
        .select(
            "month", F.lit(1).alias("forms"),
            F.coalesce("_screened", F.lit(0)).alias("screened_forms"),
            F.coalesce("_contracted", F.lit(0)).alias("contracted_forms"),
            F.lit(0).alias("intakes"), F.lit(0).alias("matters"),
        )
    )

    def ones(df: DataFrame, date_col: str, measure: str) -> DataFrame:
        return df.where(F.col(date_col).isNotNull()).select(
            _month(date_col).alias("month"),
            *[F.lit(1 if m == measure else 0).alias(m) for m in MEASURES])

    rows = forms.unionByName(ones(intakes, "created_date", "intakes")).unionByName(
        ones(matters, "open_date", "matters"))
    return rows.groupBy("month").agg(*[F.sum(m).cast("long").alias(m) for m in MEASURES])


def monthly_funnel_counts_from(spark: SparkSession, d: str) -> DataFrame:
    t = loaders.table
    return monthly_funnel_counts(
        t(spark, d, "submissions"), t(spark, d, "screenings"), t(spark, d, "decisions"),
        sync_intakes(loaders.intakes(spark, d)), sync_matters(loaders.matters(spark, d)),
    )



MONTHLY_FUNNEL_COUNTS_SQL = with_(SYNCED_INTAKES, SYNCED_MATTERS) + """
, f AS (
  SELECT s.id, date_trunc('month', s.form_filled_date)::DATE AS month,
    EXISTS (SELECT 1 FROM screenings c WHERE c.submission_id = s.id AND c.intake_result_id = 1)
      AS screened,
    EXISTS (SELECT 1 FROM decisions d WHERE d.submission_id = s.id AND d.status_id IN (1, 5, 6))
      AS contracted
  FROM submissions s WHERE s.form_filled_date IS NOT NULL
),
u AS (
  SELECT month, 1 AS forms, screened::INT AS screened_forms, contracted::INT AS contracted_forms,
         0 AS intakes, 0 AS matters FROM f
  UNION ALL
  SELECT date_trunc('month', created_date)::DATE, 0, 0, 0, 1, 0 FROM synced_intakes
  WHERE created_date IS NOT NULL
  UNION ALL
  SELECT date_trunc('month', open_date)::DATE, 0, 0, 0, 0, 1 FROM synced_matters
  WHERE open_date IS NOT NULL
)
SELECT month, sum(forms)::BIGINT AS forms, sum(screened_forms)::BIGINT AS screened_forms,
       sum(contracted_forms)::BIGINT AS contracted_forms, sum(intakes)::BIGINT AS intakes,
       sum(matters)::BIGINT AS matters
FROM u GROUP BY month
"""
