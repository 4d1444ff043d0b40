"""The distributed running share against a single-window version, and the
approximate queries against brute force (rows made up for the test)."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators import ranking
from shelfwise.operators.ranking import exact_quantiles, running_share, running_totals
from shelfwise.plans import diagnostics, jobs


def test_running_share_matches_a_plain_window(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([2023, 2024, None]), sid, float(rnd.choice([0, 0, 1, 2, 5, 5, 9])))
            for sid in range(400)]
    df = spark.createDataFrame(rows, "Year int, Supplier_ID long, U double")
    got = {(r.Year, r.Supplier_ID): (r.Rank, r.Share, r.Cumulative_Share)
           for r in running_share(df, "Year", "U", "Supplier_ID", num_ranges=7).collect()}
    w = Window.partitionBy("Year").orderBy(F.desc("U"), "Supplier_ID")
    total = F.sum("U").over(Window.partitionBy("Year"))
    ref = df.select("Year", "Supplier_ID", F.row_number().over(w).alias("Rank"),
                    (F.col("U") / total).alias("Share"),
                    (F.sum("U").over(w.rowsBetween(Window.unboundedPreceding, 0)) / total).alias("Cum"))
    for r in ref.collect():
        rank, share, cum = got[(r.Year, r.Supplier_ID)]
        assert rank == r.Rank
        assert math.isclose(share, r.Share) and math.isclose(cum, r.Cum)


def test_shares_null_when_total_is_zero(spark):
    df = spark.createDataFrame([(2024, 1, 0.0), (2024, 2, 0.0)], "Year int, Supplier_ID long, U double")
    rows = running_share(df, "Year", "U", "Supplier_ID").orderBy("Rank").collect()
    assert [r.Rank for r in rows] == [1, 2] and all(r.Share is None and r.Cumulative_Share is None for r in rows)


def test_lead_time_quantiles_within_rank_error(spark, sf01):
    s = jobs.star(spark, sf01)
    got = {(r.Supplier_ID, r.Year): r for r in diagnostics.approx_lead_time_quantiles(
        s["fact_purchase_orders"], s.calendar).collect()}
    lines = (s["fact_purchase_orders"].join(s.calendar.select(F.col("Date_ID").alias("d"), "Year"),
                                            F.col("Date_ID_PO") == F.col("d"), "left")
             .where(F.col("Lead_Time_Days_Actual").isNotNull() & ~F.isnan("Lead_Time_Days_Actual"))
             .groupBy("Supplier_ID", "Year").agg(F.sort_array(F.collect_list("Lead_Time_Days_Actual")).alias("v")))
    for r in lines.collect():
        values, n = r.v, len(r.v)
        g = got[(r.Supplier_ID, r.Year)]
        assert g.Lines == n
        for q, est in ((0.5, g.P50), (0.9, g.P90), (0.99, g.P99)):
            target = max(1, math.ceil(q * n))
            if n <= 100:
                assert est == values[target - 1]
            else:
                ranks = [i + 1 for i, x in enumerate(values) if x == est]
                assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_assortment_sketch_option_is_close(spark, sf01):
    s = jobs.star(spark, sf01)
    exact = {(r.Store_ID, r.YearMonth): r.Products_Sold
             for r in diagnostics.assortment_breadth(s["fact_sales"], s.calendar).collect()}
    approx = {(r.Store_ID, r.YearMonth): r.Products_Sold
              for r in diagnostics.assortment_breadth(s["fact_sales"], s.calendar, rsd=0.01).collect()}
    assert exact.keys() == approx.keys()
    close = sum(1 for k in exact if abs(approx[k] - exact[k]) <= 0.05 * max(exact[k], 1))
    assert close >= 0.95 * len(exact)


def _linear_quantile(values, q):
    values = sorted(values)
    pos = q * (len(values) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return values[lo] + (pos - lo) * (values[hi] - values[lo])


@pytest.mark.parametrize("accuracy, groups_at_once", [(10_000, 10_000), (50, 0)])
def test_exact_quantiles_match_brute_force(spark, monkeypatch, accuracy, groups_at_once):
    monkeypatch.setattr(ranking, "GROUP_LIMIT", groups_at_once)
    rnd = random.Random(11)
    rows = [(rnd.choice(["a", "b", None]), rnd.choice([1.5, 2.0, 2.0, rnd.random() * 100])) for _ in range(3000)]
    rows += [("single", 4.0), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = (0.0, 0.25, 0.5, 0.75, 0.99, 1.0)
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", qs, accuracy=accuracy).collect()}
    assert set(got["empty"][1:]) == {None}
    for g in ("a", "b", None, "single"):
        values = [v for k, v in rows if k == g and v is not None]
        for i, q in enumerate(qs):
            assert math.isclose(got[g][f"q{i}"], _linear_quantile(values, q), rel_tol=1e-12)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_and_quartiles_hold_for_many_distinct_values(spark, reuse):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        values = spark.range(1_000_000).select((F.col("id") % 3).alias("g"), "id",
                                               F.pmod(F.xxhash64("id"), F.lit(10 ** 12)).cast("double").alias("v"))
        got = exact_quantiles(values, ["g"], "v", [0.25, 0.5, 0.75]).orderBy("g").collect()
        exact = values.groupBy("g").agg(F.expr("percentile(v, array(0.25, 0.5, 0.75))").alias("q")).orderBy("g").collect()
        for a, b in zip(got, exact, strict=True):
            assert all(math.isclose(x, y, rel_tol=1e-12) for x, y in zip(a[1:], b.q, strict=True))
        order = [F.col("v").asc(), F.col("id").asc()]
        ranked = running_totals(values, "g", order, "v")
        plain = F.row_number().over(Window.partitionBy("g").orderBy(*order))
        assert ranked.count() == 1_000_000
        assert ranked.select("__rank", plain.alias("plain")).where("__rank <> plain").count() == 0
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
