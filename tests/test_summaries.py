"""Summaries as a reader gets them: in their order, and complete without data."""

import pytest

from shelfwise.functions.expressions import BAND_ORDER
from shelfwise.plans import diagnostics, jobs


@pytest.mark.parametrize("name, size, keys", [
    ("demand_supply_by_category", "Rows", 1), ("demand_supply_by_store_type", "Rows", 1), ("demand_supply_abcxyz", "Rows", 2),
    ("supplier_by_region", "Suppliers", 1), ("supplier_by_category", "Suppliers", 1)])
def test_largest_groups_come_first_after_writing(spark, sf01, name, size, keys):
    rows = getattr(jobs, name)(spark, sf01).collect()
    order = [(-r[size], *[(r[k] is not None, r[k] or "") for k in range(keys)]) for r in rows]
    assert len(rows) > 2 and order == sorted(order)


def test_bands_come_in_their_order_after_writing(spark, sf01):
    bands = [r.Reliability_Band for r in jobs.supplier_by_reliability_band(spark, sf01).collect()]
    assert bands == [band for band in BAND_ORDER if band in bands]


def test_overall_summary_of_an_empty_scorecard_names_every_metric(spark, sf01):
    empty = jobs.build_scorecard(jobs.star(spark, sf01)).limit(0)
    rows = diagnostics.supplier_overall_summary(empty).collect()
    assert {r.Metric for r in rows} == set(diagnostics.SUMMARY_METRICS)
    assert all(tuple(r)[1:] == (0, *[None] * 7) for r in rows)
