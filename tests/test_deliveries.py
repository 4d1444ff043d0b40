"""Marts brought up to date by deliveries equal those built from all rows at once."""

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import jobs
from shelfwise.plans.deliveries import apply_delivery
from shelfwise.plans.marts import BRIDGE_FACTS
from tests.frames import assert_same_rows, spark_rows

FACTS = [fact for fact, *_ in BRIDGE_FACTS] + ["fact_supplier_invoices", "fact_logistics_events"]


def test_deliveries_add_up_to_a_full_build(spark, sf01, tmp_path):
    s = jobs.star(spark, sf01)
    # Rows are dealt at random, so orders, invoices and months spread over all deliveries.
    part = lambda n: s.with_tables(**{f: s[f].where(F.pmod(F.xxhash64(*s[f].columns), F.lit(3)) == n) for f in FACTS})
    for name, n in (("first", 0), ("second", 1), ("first", 0), ("third", 2), ("second", 1)):  # two come twice
        given = apply_delivery(part(n), name, str(tmp_path))
    whole = {"bridge_mart": jobs.build_bridge(s), "supplier_scorecard": jobs.build_scorecard(s),
             "dc_flows_mart": jobs.build_lanes(s), "inventory_mart": jobs.build_inventory(s)}
    for name, mart in whole.items():
        assert given[name].dtypes == mart.dtypes
        assert_same_rows(spark_rows(given[name]), spark_rows(mart), mart.columns)


def test_a_delivery_needs_a_plain_name(spark, sf01, tmp_path):
    with pytest.raises(ValueError, match="a/b"):
        apply_delivery(jobs.star(spark, sf01), "a/b", str(tmp_path))
