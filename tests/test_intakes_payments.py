import math

import pytest
from pyspark.sql import functions as F

from casefunnel.plans import funnel, intakes, payments
from tests.oracle import assert_same

CASES = [
    (intakes.consultation_status_from, intakes.CONSULTATION_STATUS_SQL),
    (intakes.consultation_date_from, intakes.CONSULTATION_DATE_SQL),
    (intakes.intake_number_to_id_from, intakes.INTAKE_NUMBER_TO_ID_SQL),
    (intakes.match_intake_short_or_long_id_from, intakes.MATCH_INTAKE_SHORT_OR_LONG_ID_SQL),
    (intakes.intake_status_transitions_from, intakes.INTAKE_STATUS_TRANSITIONS_SQL),
    (intakes.marketing_source_conversion_from, intakes.MARKETING_SOURCE_CONVERSION_SQL),
    (intakes.strategist_conversion_rates_from, intakes.STRATEGIST_CONVERSION_RATES_SQL),
    (payments.monthly_payment_totals_from, payments.MONTHLY_PAYMENT_TOTALS_SQL),
    (payments.late_landed_payments_from, payments.LATE_LANDED_PAYMENTS_SQL),
    (payments.top_matters_by_payments_from, payments.TOP_MATTERS_BY_PAYMENTS_SQL),
    (payments.land_crm_payments_from, payments.LAND_CRM_PAYMENTS_SQL),
    (payments.land_crm_intakes_from, payments.LAND_CRM_INTAKES_SQL),
    (payments.land_crm_matters_from, payments.LAND_CRM_MATTERS_SQL),
    (funnel.monthly_funnel_counts_from, funnel.MONTHLY_FUNNEL_COUNTS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def _rank_ok(values, q, got):
    """``got`` is a group value whose rank lies within 1% of q * n."""
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, got, rel_tol=1e-9, abs_tol=1e-9)]
    return any(abs(r - q * n) <= max(0.01 * n, 1) for r in ranks)


def test_payment_amount_quantiles_ranks(spark, sf001):
    from casefunnel.plans import loaders
    from casefunnel.plans.patches import paid_payments

    p = loaders.payments(spark, sf001)
    got = payments.payment_amount_quantiles(p).collect()
    groups = {}
    for r in paid_payments(p).where("amount is not null").select("invoice_type", "amount").collect():
        groups.setdefault(r["invoice_type"], []).append(float(r["amount"]))
    assert {r["invoice_type"] for r in got} == set(groups)
    for r in got:
        vals = groups[r["invoice_type"]]
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, q, r[name]), (r["invoice_type"], name)


def test_days_to_contract_quantiles_ranks(spark, sf001):
    s = intakes.synced_intakes(spark, sf001)
    got = intakes.days_to_contract_quantiles(s).collect()
    rows = (
        s.where("created_date is not null and converted_date is not null")
        .select("marketing_source",
                ((F.unix_micros(F.col("converted_date").cast("timestamp"))
                  - F.unix_micros(F.col("created_date").cast("timestamp"))) / 86_400_000_000.0)
                .alias("days"))
        .collect()
    )
    groups = {}
    for r in rows:
        groups.setdefault(r["marketing_source"], []).append(r["days"])
    assert {r["marketing_source"] for r in got} == set(groups)
    for r in got:
        vals = groups[r["marketing_source"]]
        assert r["converted"] == len(vals)
        assert _rank_ok(vals, 0.5, r["p50_days"])
        assert _rank_ok(vals, 0.9, r["p90_days"])
