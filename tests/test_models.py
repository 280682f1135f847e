import random

from pyspark.sql import functions as F

from casefunnel.plans import loaders, models
from casefunnel.plans.sync import sync_matters


def test_fit_learns_a_planted_signal(spark):
    # Made-up leads for the test: conversion depends on source and screenings.
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        source = rnd.choice(["TV", "Walk-in", "Referral", "blank"])
        passed = rnd.randint(0, 3)
        p = 0.15 + (0.5 if source == "Referral" else 0.0) + 0.1 * passed
        rows.append((source, rnd.choice(["DACA", "U-visa"]), "none", "approved",
                     float(rnd.randint(18, 70)), None if i % 13 == 0 else 500.0, 1.0, 0.0,
                     float(rnd.randint(0, 20)), 1.0, float(passed + 1), float(passed),
                     float(rnd.random() < p)))
    cols = models.LEAD_CATEGORICAL + models.LEAD_NUMERIC + ["label"]
    df = spark.createDataFrame(rows, cols)
    fitted = models.fit(df, models.LEAD_CATEGORICAL, models.LEAD_NUMERIC)
    assert fitted.holdout_auc > 0.7
    assert fitted.train_rows + fitted.holdout_rows == 3000


def test_every_open_lead_is_scored_once(spark, sf001):
    intakes = loaders.intakes(spark, sf001)
    fitted, scored = models.intake_conversion_model(
        intakes, loaders.table(spark, sf001, "submissions"), loaders.table(spark, sf001, "screenings"))
    feats = models.lead_features(intakes, loaders.table(spark, sf001, "submissions"),
                                 loaders.table(spark, sf001, "screenings"))
    open_ids = {r[0] for r in feats.where(~F.col("decided")).select("intake_id").collect()}
    got = scored.collect()
    assert len(got) == len(open_ids) == len({r["intake_id"] for r in got})
    assert {r["intake_id"] for r in got} == open_ids
    assert all(0.0 <= r["conversion_probability"] <= 1.0 for r in got)
    assert 0.0 <= fitted.holdout_auc <= 1.0


def test_every_pending_payment_is_scored_once(spark, sf001):
    pays = loaders.payments(spark, sf001)
    fitted, scored = models.payment_failure_model(pays, sync_matters(loaders.matters(spark, sf001)))
    pending = (models.payment_features(pays, sync_matters(loaders.matters(spark, sf001)))
               .where("open").count())
    got = scored.collect()
    assert len(got) == pending == len({r["id"] for r in got})
    assert all(0.0 <= r["failure_probability"] <= 1.0 for r in got)
