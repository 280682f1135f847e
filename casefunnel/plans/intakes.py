"""Measures over CRM leads (the synced intakes table and its history)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casefunnel import params
from casefunnel.functions.columns import digits_to_id, local_date, short_id
from casefunnel.functions.contacts import normalize_email
from casefunnel.operators.dedup import latest_extract
from casefunnel.plans import loaders
from casefunnel.plans.forms import earliest_submission_per_crm_id
from casefunnel.plans.sync import sync_intakes, sync_matters
from casefunnel.sources.crm import dedupe
from casefunnel.plans.reference_sql import SYNCED_INTAKES, SYNCED_MATTERS, with_


def synced_intakes(spark: SparkSession, d: str) -> DataFrame:
    return sync_intakes(loaders.intakes(spark, d))


def status_rule(has_matter, dnq, analyst):
    """(status id, label) of a consultation outcome; first rule wins."""
    sid = F.when(has_matter, F.lit(1)).when(F.coalesce(dnq, F.lit(False)), F.lit(3))
    for label, code in params.ANALYST_STATUS_IDS.items():
        sid = sid.when(analyst == label, F.lit(code))
    label = (
        F.when(has_matter, F.lit(params.CONVERTED_LABEL))
        .when(F.coalesce(dnq, F.lit(False)), F.lit(params.DNQ_LABEL))
        .otherwise(analyst)
    )
    return sid.cast("int"), label


def consultation_status(intakes: DataFrame, matters: DataFrame) -> DataFrame:
    """Outcome id and label per synced intake."""
    ids = matters.select(F.col("id").alias("matter_id"), F.lit(True).alias("_has_matter"))
    j = intakes.join(ids, "matter_id", "left")
    sid, label = status_rule(F.coalesce("_has_matter", F.lit(False)), F.col("dnq"),
                             F.col("strategy_analyst_status"))
    return j.select(F.col("id").alias("intake_id"), sid.alias("status_id"), label.alias("status"))


def consultation_status_from(spark: SparkSession, d: str) -> DataFrame:
    return consultation_status(synced_intakes(spark, d), sync_matters(loaders.matters(spark, d)))


def consultation_date_rule():
    return local_date(
        F.when(F.col("matter_id").isNotNull(), F.col("converted_date"))
        .when(F.col("consulta_scheduled_date").isNull(), F.col("created_date"))
        .otherwise(F.col("consulta_scheduled_date"))
    )


def consultation_date(intakes: DataFrame) -> DataFrame:
    """Conversion, else scheduled, else creation date, in local time."""
    return intakes.select(F.col("id").alias("intake_id"),
                          consultation_date_rule().alias("consultation_date"))


def consultation_date_from(spark: SparkSession, d: str) -> DataFrame:
    return consultation_date(synced_intakes(spark, d))


def intake_number_to_id(intakes_typed: DataFrame) -> DataFrame:
    """The digits of each lead's auto-number as a whole number."""
    return latest_extract(intakes_typed).select(
        F.col("id").alias("intake_id"), digits_to_id("name").alias("intake_number")
    )


def intake_number_to_id_from(spark: SparkSession, d: str) -> DataFrame:
    return intake_number_to_id(loaders.intakes(spark, d))


def match_intake_short_or_long_id(intakes_typed: DataFrame, submissions: DataFrame) -> DataFrame:
    """The web form of each lead: the short-id match wins over the long."""
    forms = earliest_submission_per_crm_id(submissions).select("crm_intake_id", "submission_id")
    ids = intakes_typed.select("id").distinct()
    short = forms.select(F.col("crm_intake_id").alias("_short"),
                         F.col("submission_id").alias("short_sub"))
    long_ = forms.select(F.col("crm_intake_id").alias("_long"),
                         F.col("submission_id").alias("long_sub"))
    j = ids.join(short, short_id(ids["id"]) == short["_short"], "left").join(
        long_, F.col("id") == long_["_long"], "left"
    )
    return j.select(
        F.col("id").alias("intake_id"),
        F.coalesce("short_sub", "long_sub").alias("submission_id"),
        F.when(F.col("short_sub").isNotNull(), F.lit("short"))
        .when(F.col("long_sub").isNotNull(), F.lit("long")).alias("matched_by"),
    )


def match_intake_short_or_long_id_from(spark: SparkSession, d: str) -> DataFrame:
    return match_intake_short_or_long_id(loaders.intakes(spark, d),
                                         loaders.table(spark, d, "submissions"))


def intake_status_transitions(intakes_typed: DataFrame) -> DataFrame:
    """Each extract where a lead's status differs from its previous one.

    Each lead's few extracts are ordered inside one window partition; the
    window buffer spills to disk, so a long history cannot exhaust memory.
    """
    w = Window.partitionBy("id").orderBy("extracted_at")
    h = dedupe(intakes_typed).select(
        "id", "extracted_at", "status", F.lag("status").over(w).alias("previous_status"),
        F.row_number().over(w).alias("n"),
    )
    return h.where((F.col("n") == 1) | ~F.col("status").eqNullSafe(F.col("previous_status"))).select(
        F.col("id").alias("intake_id"), "extracted_at", "previous_status", "status"
    )


def intake_status_transitions_from(spark: SparkSession, d: str) -> DataFrame:
    return intake_status_transitions(loaders.intakes(spark, d))


def marketing_source_conversion(intakes: DataFrame) -> DataFrame:
    """Leads, converted leads and conversion rate per marketing source."""
    return intakes.groupBy("marketing_source").agg(
        F.count(F.lit(1)).alias("intakes"), F.count("matter_id").alias("converted")
    ).withColumn("conversion_rate", F.col("converted") / F.col("intakes"))


def marketing_source_conversion_from(spark: SparkSession, d: str) -> DataFrame:
    return marketing_source_conversion(synced_intakes(spark, d))


def strategist_conversion_rates(intakes: DataFrame, staff: DataFrame) -> DataFrame:
    """Consultations and conversions per strategist email, with staff id."""
    counts = (
        intakes.where(F.col("strategy_specialist_email").isNotNull())
        .groupBy(normalize_email("strategy_specialist_email").alias("strategist_email"))
        .agg(F.count(F.lit(1)).alias("consultations"), F.count("matter_id").alias("converted"))
    )
    ids = staff.groupBy(normalize_email("work_email").alias("strategist_email")).agg(
        F.min("id").alias("strategist_id")
    )
    return counts.join(ids, "strategist_email", "left").select(
        "strategist_email", "strategist_id", "consultations", "converted",
        (F.col("converted") / F.col("consultations")).alias("conversion_rate"),
    )


def strategist_conversion_rates_from(spark: SparkSession, d: str) -> DataFrame:
    return strategist_conversion_rates(synced_intakes(spark, d), loaders.table(spark, d, "staff"))


def days_to_contract_quantiles(intakes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days from lead to contract.

    ``percentile_approx`` keeps a mergeable summary per task, so a source
    holding most leads is never gathered in one place; its rank error is at
    most count / accuracy.
    """
    done = intakes.where(F.col("created_date").isNotNull() & F.col("converted_date").isNotNull())
    days = (F.unix_micros(F.col("converted_date").cast("timestamp"))
            - F.unix_micros(F.col("created_date").cast("timestamp"))) / F.lit(86_400_000_000.0)
    q = F.percentile_approx(days, [0.5, 0.9], accuracy)
    return done.groupBy("marketing_source").agg(
        F.count(F.lit(1)).alias("converted"), q.alias("q")
    ).select("marketing_source", "converted", F.col("q")[0].alias("p50_days"),
             F.col("q")[1].alias("p90_days"))


def days_to_contract_quantiles_from(spark: SparkSession, d: str) -> DataFrame:
    return days_to_contract_quantiles(synced_intakes(spark, d))


# ---------------------------------------------------------------- reference SQL


CONSULTATION_STATUS_SQL = with_(SYNCED_INTAKES, SYNCED_MATTERS) + """
SELECT i.id AS intake_id,
  CASE WHEN m.id IS NOT NULL THEN 1 WHEN i.dnq THEN 3
       WHEN i.strategy_analyst_status = 'Informative Consultation' THEN 2
       WHEN i.strategy_analyst_status = 'Missed Consultation' THEN 4
       WHEN i.strategy_analyst_status = 'Not converted' THEN 7 END::INTEGER AS status_id,
  CASE WHEN m.id IS NOT NULL THEN 'Converted to contract' WHEN i.dnq THEN 'Does not qualify'
       ELSE i.strategy_analyst_status END AS status
FROM synced_intakes i LEFT JOIN synced_matters m ON m.id = i.matter_id
"""

CONSULTATION_DATE_SQL = with_(SYNCED_INTAKES) + """
SELECT id AS intake_id,
  CAST((CASE WHEN matter_id IS NOT NULL THEN converted_date
             WHEN consulta_scheduled_date IS NULL THEN created_date
             ELSE consulta_scheduled_date END) - INTERVAL 6 HOUR AS DATE) AS consultation_date
FROM synced_intakes
"""

INTAKE_NUMBER_TO_ID_SQL = """
SELECT id AS intake_id,
  TRY_CAST(nullif(regexp_replace(name, '[^0-9]', '', 'g'), '') AS BIGINT) AS intake_number
FROM crm_intakes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) = 1
"""

MATCH_INTAKE_SHORT_OR_LONG_ID_SQL = """
WITH f AS (
  SELECT crm_intake_id, id FROM submissions WHERE crm_intake_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY crm_intake_id
                             ORDER BY form_filled_date ASC NULLS LAST, id) = 1
),
i AS (SELECT DISTINCT id FROM crm_intakes)
SELECT i.id AS intake_id, coalesce(s.id, l.id) AS submission_id,
  CASE WHEN s.id IS NOT NULL THEN 'short' WHEN l.id IS NOT NULL THEN 'long' END AS matched_by
FROM i
LEFT JOIN f s ON s.crm_intake_id = substr(i.id, 1, length(i.id) - 3)
LEFT JOIN f l ON l.crm_intake_id = i.id
"""

INTAKE_STATUS_TRANSITIONS_SQL = """
WITH h AS (
  SELECT id, extracted_at, status,
    lag(status) OVER (PARTITION BY id ORDER BY extracted_at) AS previous_status,
    row_number() OVER (PARTITION BY id ORDER BY extracted_at) AS n
  FROM (SELECT DISTINCT ON (id, extracted_at) id, extracted_at, status FROM crm_intakes)
)
SELECT id AS intake_id, extracted_at, previous_status, status FROM h
WHERE n = 1 OR status IS DISTINCT FROM previous_status
"""

MARKETING_SOURCE_CONVERSION_SQL = with_(SYNCED_INTAKES) + """
SELECT marketing_source, count(*)::BIGINT AS intakes, count(matter_id)::BIGINT AS converted,
       count(matter_id) / count(*) AS conversion_rate
FROM synced_intakes GROUP BY marketing_source
"""

STRATEGIST_CONVERSION_RATES_SQL = with_(SYNCED_INTAKES) + """
, c AS (
  SELECT lower(trim(strategy_specialist_email)) AS strategist_email,
         count(*)::BIGINT AS consultations, count(matter_id)::BIGINT AS converted
  FROM synced_intakes WHERE strategy_specialist_email IS NOT NULL GROUP BY 1
)
SELECT c.strategist_email,
  (SELECT min(s.id) FROM staff s WHERE lower(trim(s.work_email)) = c.strategist_email)
    AS strategist_id,
  c.consultations, c.converted, c.converted / c.consultations AS conversion_rate
FROM c
"""
