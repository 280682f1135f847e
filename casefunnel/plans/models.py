"""Conversion and payment-failure models on Spark ML.

Both models are Spark ML pipelines (string indexing, one-hot encoding,
median imputation, logistic regression), trained on decided records and
applied to open ones; feature building and scoring stay in the JVM.
Training data is split at random with a fixed seed so the held-out area
under the ROC curve is reproducible.  Features are materialized once before
fitting: every estimator, the evaluation and the scoring read the written
copy instead of re-running the feature joins, and the two sides of the
random split come from the same fixed rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casefunnel import params
from casefunnel.functions.columns import short_id
from casefunnel.operators.dedup import latest_extract
from casefunnel.plans import loaders
from casefunnel.plans.forms import earliest_submission_per_crm_id
from casefunnel.plans.sync import sync_matters
from casefunnel.session import materialize

# Lead statuses that close a lead without a matter.
LOST_LEAD_STATUSES = ("not converted", "turned down")
# Payment statuses that mark a failed attempt, and the open status.
FAILED_STATUSES = ("failed", "declined")
OPEN_PAYMENT_STATUS = "pending"


@dataclass
class FittedModel:
    model: PipelineModel
    holdout_auc: float
    train_rows: int
    holdout_rows: int


def _category(c, missing: str) -> F.Column:
    """A categorical feature: NULL and blank text become named levels."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull(), F.lit(missing)).when(F.trim(c) == "", F.lit("blank")).otherwise(c)


def _days(later, earlier):
    return (F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier.cast("timestamp"))) / F.lit(
        86_400_000_000.0)


def _pipeline(categorical: list[str], numeric: list[str], reg: float = 0.01) -> Pipeline:
    idx = [f"{c}_idx" for c in categorical]
    vec = [f"{c}_vec" for c in categorical]
    imputed = [f"{c}_imp" for c in numeric]
    stages = [
        StringIndexer(inputCols=categorical, outputCols=idx, handleInvalid="keep"),
        OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
        Imputer(inputCols=numeric, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=vec + imputed, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=reg,
                           elasticNetParam=0.0),
    ]
    return Pipeline(stages=stages)


def fit(labelled: DataFrame, categorical, numeric, seed: int = 42) -> FittedModel:
    train, holdout = labelled.randomSplit([0.8, 0.2], seed=seed)
    model = _pipeline(categorical, numeric).fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(
        model.transform(holdout))
    return FittedModel(model, auc, train.count(), holdout.count())


def probability(scored: DataFrame) -> F.Column:
    return vector_to_array("probability")[1]


# ---------------------------------------------------------------- lead conversion

LEAD_CATEGORICAL = ["marketing_source", "case_type", "form_source", "qa_state"]
LEAD_NUMERIC = ["client_age", "down_payment_total", "has_strategist", "dnq_flag",
                "days_to_schedule", "has_form", "screenings", "passed_screenings"]


def lead_features(intakes_typed: DataFrame, submissions: DataFrame, screenings: DataFrame) -> DataFrame:
    """One row per lead (latest extract) with features and its outcome.

    The form is matched by short id, else long id; its screening calls give
    counts.  Status and matter are outcomes and are not features.
    """
    leads = latest_extract(intakes_typed)
    forms = earliest_submission_per_crm_id(submissions).select(
        "crm_intake_id", "submission_id", F.col("marketing_source").alias("form_source"))
    short = forms.select(F.col("crm_intake_id").alias("_s"), F.col("submission_id").alias("_s_sub"),
                         F.col("form_source").alias("_s_src"))
    long_ = forms.select(F.col("crm_intake_id").alias("_l"), F.col("submission_id").alias("_l_sub"),
                         F.col("form_source").alias("_l_src"))
    j = leads.join(short, short_id(leads["id"]) == F.col("_s"), "left").join(
        long_, F.col("id") == F.col("_l"), "left")
    sub = F.coalesce("_s_sub", "_l_sub")
    calls = screenings.groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("screenings"),
        F.count_if(F.col("intake_result_id") == 1).alias("passed_screenings"))
    j = j.withColumn("form_id", sub).join(calls, F.col("form_id") == calls["submission_id"], "left")
    decided = F.col("matter_id").isNotNull() | F.lower("status").isin(*LOST_LEAD_STATUSES)
    return j.select(
        F.col("id").alias("intake_id"), "status",
        _category("source", "unknown").alias("marketing_source"),
        _category("case_type", "unknown").alias("case_type"),
        _category(F.coalesce("_s_src", "_l_src"), "none").alias("form_source"),
        _category(F.lower("qa_status"), "none").alias("qa_state"),
        F.col("client_age").cast("double").alias("client_age"),
        F.col("down_payment_total").cast("double").alias("down_payment_total"),
        F.col("strategist_id").isNotNull().cast("double").alias("has_strategist"),
        F.coalesce(F.col("dnq"), F.lit(False)).cast("double").alias("dnq_flag"),
        _days(F.col("scheduled_date"), F.col("created_date")).alias("days_to_schedule"),
        F.col("form_id").isNotNull().cast("double").alias("has_form"),
        F.coalesce("screenings", F.lit(0)).cast("double").alias("screenings"),
        F.coalesce("passed_screenings", F.lit(0)).cast("double").alias("passed_screenings"),
        decided.alias("decided"),
        F.col("matter_id").isNotNull().cast("double").alias("label"),
    )


def intake_conversion_model(intakes_typed, submissions, screenings, seed: int = 42):
    """(fitted model, open leads with their conversion probability)."""
    feats = materialize(lead_features(intakes_typed, submissions, screenings))
    fitted = fit(feats.where("decided"), LEAD_CATEGORICAL, LEAD_NUMERIC, seed)
    scored = fitted.model.transform(feats.where(~F.col("decided")))
    return fitted, scored.select("intake_id", "status", "marketing_source", "case_type",
                                 probability(scored).alias("conversion_probability"))


def intake_conversion_model_from(spark: SparkSession, d: str) -> DataFrame:
    return intake_conversion_model(
        loaders.intakes(spark, d), loaders.table(spark, d, "submissions"),
        loaders.table(spark, d, "screenings"))[1]


# ---------------------------------------------------------------- payment failure

PAYMENT_CATEGORICAL = ["invoice_kind", "case_type", "department"]
PAYMENT_NUMERIC = ["amount", "log_amount", "is_refund", "day_of_month", "day_of_week",
                   "contract_total", "fee_paid_share", "days_since_open"]


def payment_features(payments: DataFrame, matters: DataFrame) -> DataFrame:
    """One row per payment (latest extract) with matter context and outcome."""
    p = latest_extract(payments)
    m = matters.select(F.col("id").alias("matter_id"), "case_type", "department", "contract_total",
                       "matter_fee_paid", "open_date")
    j = p.join(m, "matter_id", "left")
    status = F.lower("status")
    amount = F.col("amount").cast("double")
    return j.select(
        "id", "matter_id", "amount", "payment_date", "status",
        _category(F.lower("invoice_type"), "none").alias("invoice_kind"),
        _category("case_type", "unknown").alias("case_type"),
        _category("department", "unknown").alias("department"),
        amount.alias("amount_value"),
        F.log1p(F.abs(amount)).alias("log_amount"),
        (amount < 0).cast("double").alias("is_refund"),
        F.dayofmonth("payment_date").cast("double").alias("day_of_month"),
        F.dayofweek("payment_date").cast("double").alias("day_of_week"),
        F.col("contract_total").cast("double").alias("contract_total"),
        F.try_divide("matter_fee_paid", "contract_total").cast("double").alias("fee_paid_share"),
        F.datediff("payment_date", "open_date").cast("double").alias("days_since_open"),
        status.isin(*FAILED_STATUSES).cast("double").alias("label"),
        (status.isin(*FAILED_STATUSES) | status.isin(*params.PAID_STATUSES)).alias("decided"),
        (status == OPEN_PAYMENT_STATUS).alias("open"),
    ).withColumnRenamed("amount", "amount_money").withColumnRenamed("amount_value", "amount")


def payment_failure_model(payments, matters, seed: int = 42):
    """(fitted model, pending payments with their failure probability)."""
    feats = materialize(payment_features(payments, matters))
    fitted = fit(feats.where("decided"), PAYMENT_CATEGORICAL, PAYMENT_NUMERIC, seed)
    scored = fitted.model.transform(feats.where("open"))
    return fitted, scored.select(
        "id", "matter_id", F.col("amount_money").alias("amount"), "payment_date",
        probability(scored).alias("failure_probability"))


def payment_failure_model_from(spark: SparkSession, d: str) -> DataFrame:
    return payment_failure_model(loaders.payments(spark, d), sync_matters(loaders.matters(spark, d)))[1]
