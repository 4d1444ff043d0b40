"""Penalty tiers against a plain comparison, the rolling sheet against exact SQL."""

import random

import pytest

from shelfwise.operators.lookups import attach_tier
from shelfwise.plans import compose_sql, governance, jobs
from tests.frames import duck_connection


@pytest.mark.parametrize("bounds", [[1, 4, 8], [5], [-3, 0, 1, 1000], []])
def test_tiers_match_a_plain_comparison(spark, bounds):
    rng = random.Random(len(bounds))
    values = [None, *bounds, *[b - 1 for b in bounds], *[rng.randrange(-10, 1200) for _ in range(300)]]
    tiers = spark.createDataFrame(list(enumerate(bounds)), "tier int, low int")
    joined = attach_tier(spark.createDataFrame([(v,) for v in values], "v int"), "v", tiers, "low")
    want = [(v, max((i for i, b in enumerate(bounds) if v is not None and b <= v), default=None)) for v in values]
    assert sorted(map(tuple, joined.collect()), key=str) == sorted(want, key=str)
    assert "NestedLoop" not in joined._jdf.queryExecution().toString() or not bounds


def test_rolling_sheet_matches_exact_sql(spark, sf01):
    got = {(r.Store_ID, r.YearMonth): tuple(r)[2:] for r in jobs.rolling_store_governance(spark, sf01).collect()}
    rows = duck_connection(sf01).execute(compose_sql(governance.ROLLING_SHEET_SQL)).fetchall()
    assert len(got) == len(rows) > 0
    close = 0
    for store, month, *shares, products in rows:
        *mine, estimate = got[store, month]
        assert mine == pytest.approx(shares)
        close += abs(estimate - products) <= 0.05 * products
    assert close >= 0.95 * len(rows)
