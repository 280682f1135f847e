"""The nightly refresh publishes all its tables together, or none."""

import os

import pytest
from pyspark.sql import functions as F

from casefunnel.operators.merge import patch_columns
from casefunnel.plans import loaders, outcomes, patches, refresh, sync
from tests.oracle import assert_same, spark_rows


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (refresh.nightly_refresh_from, refresh.NIGHTLY_REFRESH_SQL),
    (outcomes.consultation_outcomes_from, outcomes.CONSULTATION_OUTCOMES_SQL),
], ids=["nightly_refresh", "consultation_outcomes"])
def test_matches_reference(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_same(job(spark, folder), sql, folder)


def test_refresh_is_whole_or_not_at_all(spark, sf0001, scratch_dir):
    root = os.path.join(scratch_dir, "refreshed")
    forms = loaders.table(spark, sf0001, "submissions")
    landed = {"intakes": loaders.intakes(spark, sf0001), "matters": loaders.matters(spark, sf0001),
              "payments": loaders.payments(spark, sf0001), "qualifications": loaders.qualifications(spark, sf0001)}
    tables = (refresh.INTAKES, refresh.MATTERS, refresh.SUBMISSIONS)

    def state():
        return [spark_rows(refresh.read_refreshed(spark, root, name)) for name in tables]

    assert refresh.read_refreshed(spark, root, refresh.MATTERS) is None
    # All but ten forms first, so that the second run has new ones to add.
    late = [r.id for r in forms.orderBy(F.desc("id")).limit(10).collect()]
    assert refresh.run_nightly_refresh(spark, root, forms.where(~F.col("id").isin(late)), **landed) == 0
    assert refresh.run_nightly_refresh(spark, root, forms, **landed) == 1
    first = state()
    matters = sync.sync_matters(landed["matters"])
    totals = patches.trust_deposits(matters, landed["payments"])
    assert first[1] == spark_rows(patch_columns(matters, totals, ["id"], ["iolta_deposits_total"]))
    assert len(first[2][1]) == forms.count()

    # A payment that can't be read stops the third run after its first table is written.
    broken = landed["payments"].withColumn("status", F.raise_error(F.lit("unreadable")).cast("string"))
    with pytest.raises(Exception, match="unreadable"):
        refresh.run_nightly_refresh(spark, root, forms, **landed | {"payments": broken})
    assert state() == first
    assert refresh.run_nightly_refresh(spark, root, forms, **landed) == 3
    assert state() == first
    rejected = refresh.read_refreshed(spark, root, refresh.REJECTED)
    assert {r.reason for r in rejected.collect()} <= {"missing client"} and "id" in rejected.columns
