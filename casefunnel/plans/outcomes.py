"""How consultations ended, in the legacy system and the CRM side by side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casefunnel import params
from casefunnel.functions.columns import month_start, trim_chars
from casefunnel.operators.dedup import latest_per_key
from casefunnel.plans import loaders
from casefunnel.plans.consultations import CONTRACT_SIGNED
from casefunnel.plans.intakes import (
    CONSULTATION_DATE_SQL,
    CONSULTATION_STATUS_SQL,
    consultation_date_rule,
    consultation_status,
    synced_intakes,
)
from casefunnel.plans.matters import synced_matters
from casefunnel.plans.reference_sql import SYNCED_INTAKES, with_


def name_of(code: str, names: dict[int, str]) -> Column:
    """The name of a code, NULL where it has none."""
    if not names:
        return F.lit(None).cast("string")
    return F.create_map(*[F.lit(part) for pair in names.items() for part in pair])[F.col(code)]


def legacy_outcomes(
    decisions: DataFrame, case_numbers: DataFrame, cases: DataFrame,
    status_names: dict[int, str] = params.CONSULTATION_STATUS_NAMES, case_types: dict[int, str] | None = None,
) -> DataFrame:
    """(month, case_type, status) of each web form's latest decision.

    A signed contract counts as converted once one of its case numbers has been opened as a
    case.  Case numbers are reduced to one row per contract first, so bundles and cases
    scraped more than once repeat no consultation.
    """
    opened = cases.select(trim_chars("case_number_identifier", "-").alias("case_number"))
    filed = case_numbers.join(opened, "case_number", "left_semi").select(
        F.col("contract_id").alias("id"), F.lit(True).alias("filed")).distinct()
    latest = latest_per_key(decisions, "submission_id", "id").join(filed, "id", "left")
    return latest.select(
        month_start("consulta_date").alias("month"),
        F.coalesce(name_of("case_type_id", case_types or {}), "case_type").alias("case_type"),
        F.when((F.col("status_id") == CONTRACT_SIGNED) & F.col("filed"), F.lit(params.CONVERTED_LABEL))
        .otherwise(F.coalesce(name_of("status_id", status_names), F.col("status_id").cast("string"))).alias("status"),
    )


def crm_outcomes(intakes: DataFrame, matters: DataFrame) -> DataFrame:
    """(month, case_type, status) of each synced lead."""
    dated = intakes.select(
        F.col("id").alias("intake_id"), month_start(consultation_date_rule()).alias("month"),
        F.col("intake_case_type").alias("case_type"))
    return dated.join(consultation_status(intakes, matters), "intake_id").select("month", "case_type", "status")


def consultation_outcomes(
    decisions: DataFrame, case_numbers: DataFrame, cases: DataFrame, intakes: DataFrame, matters: DataFrame,
    status_names: dict[int, str] = params.CONSULTATION_STATUS_NAMES, case_types: dict[int, str] | None = None,
) -> DataFrame:
    """Consultations per month, case type and outcome, counted for each system.

    ``status_names`` and ``case_types`` name the legacy codes; a status without a name shows
    its code.  A lead held in both systems counts in both.
    """
    legacy = legacy_outcomes(decisions, case_numbers, cases, status_names, case_types)
    both = legacy.withColumn("crm_lead", F.lit(False)).unionByName(
        crm_outcomes(intakes, matters).withColumn("crm_lead", F.lit(True)))
    return both.groupBy("month", "case_type", "status").agg(
        F.count_if(~F.col("crm_lead")).alias("legacy"), F.count_if("crm_lead").alias("crm"))


def consultation_outcomes_from(spark: SparkSession, d: str) -> DataFrame:
    return consultation_outcomes(
        *[loaders.table(spark, d, name) for name in ("decisions", "case_numbers", "cases")],
        synced_intakes(spark, d), synced_matters(spark, d))


# ---------------------------------------------------------------- reference SQL

CONSULTATION_OUTCOMES_SQL = with_(SYNCED_INTAKES) + f"""
, latest AS (
  SELECT * FROM decisions QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY id DESC) = 1
),
consultations AS (
  SELECT date_trunc('month', d.consulta_date)::DATE AS month, d.case_type, 'legacy' AS system,
    CASE WHEN d.status_id = 1 OR d.status_id = 6 AND EXISTS (
           FROM case_numbers n JOIN cases c ON n.case_number = trim(c.case_number_identifier, '-')
           WHERE n.contract_id = d.id) THEN 'Converted to contract'
         WHEN d.status_id = 2 THEN 'Informative Consultation'
         WHEN d.status_id = 3 THEN 'Does not qualify'
         WHEN d.status_id = 4 THEN 'Missed Consultation'
         WHEN d.status_id = 7 THEN 'Not converted'
         ELSE d.status_id::VARCHAR END AS status
  FROM latest d
  UNION ALL
  SELECT date_trunc('month', t.consultation_date)::DATE, i.intake_case_type, 'crm', s.status
  FROM synced_intakes i
  JOIN ({CONSULTATION_DATE_SQL}) t ON t.intake_id = i.id
  JOIN ({CONSULTATION_STATUS_SQL}) s ON s.intake_id = i.id
)
SELECT month, case_type, status, count(*) FILTER (WHERE system = 'legacy') AS legacy,
       count(*) FILTER (WHERE system = 'crm') AS crm
FROM consultations GROUP BY ALL
"""
