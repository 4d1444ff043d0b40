"""Forecast, rebalancing and intake against plain recomputation (rows made up for the test where given)."""

from collections import defaultdict
from decimal import Decimal
from math import ceil, floor
from statistics import mean

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import jobs
from shelfwise.sources.contracts import MissingColumnsError
from shelfwise.sources.delimited import write_delimited
from shelfwise.sources.tables import FACTS
from tests.frames import assert_same_rows, spark_rows
from tests.star_builder import write_star


def test_forecasts_are_means_of_earlier_months_and_beat_repetition(spark, sf01):
    months = defaultdict(dict)
    for r in jobs.inventory_positions(spark, sf01).where("Sold is not null").collect():
        months[r.Product_ID, r.Store_ID][r.YearMonth] = r.Sold
    latest, error, naive = max(max(m) for m in months.values()), 0.0, 0.0
    rows = jobs.demand_forecast(spark, sf01).collect()
    for r in rows:
        past = {m: v for m, v in months[r.Product_ID, r.Store_ID].items() if m < r.YearMonth}
        assert r.Forecast_Units == pytest.approx(mean(past.values()))
        if r.Actual_Units is None:
            assert max(past) == latest < r.YearMonth
        else:
            error += abs(r.Forecast_Units - r.Actual_Units)
            naive += abs(past[max(past)] - r.Actual_Units)
    assert error < naive
    assert sum(r.Actual_Units is None for r in rows) == sum(latest in m for m in months.values())


def test_rebalancing_follows_both_queues(spark, sf01):
    sides, days = defaultdict(lambda: ([], [])), {r.YearMonth: r.Days for r in jobs.calendar_months(spark, sf01).collect()}
    for r in jobs.inventory_positions(spark, sf01).collect():
        sold, stock = r.Sold or 0.0, r.Stock or 0.0
        givers, takers = sides[r.YearMonth, r.Product_ID]
        if r.Overstock:
            givers.append([-floor(stock - 180 * sold / days[r.YearMonth]), r.Store_ID])
        elif sold > 0 and (stock <= 0 or r.Low_Coverage):
            takers.append([-ceil(30 * sold / days[r.YearMonth] - max(stock, 0.0)), r.Store_ID])
    want = []
    for key, (givers, takers) in sides.items():
        givers, takers = (sorted(x for x in side if x[0] < 0) for side in (givers, takers))
        while givers and takers:
            units = min(-givers[0][0], -takers[0][0])
            want.append((*key, givers[0][1], takers[0][1], float(units)))
            for side in (givers, takers):
                side[0][0] += units
                if side[0][0] == 0:
                    side.pop(0)
    assert want
    assert_same_rows(spark_rows(jobs.stock_rebalancing_plan(spark, sf01)), want)


def test_every_delivered_row_has_one_outcome(spark, tmp_path):
    sale = lambda line, product, units=1.0, day=20240105: (line, day, product, None, 1, None, units, Decimal(1), None)
    folder = write_star(
        spark, tmp_path, dim_product=[(1, *"abcdefgh")], dim_channel=[(1, "Web")],
        fact_sales=[sale(1, 1)] * 2500 + [sale(1, 1, 2.0), sale(2, 9), sale(2, 9), sale(3, None, float("nan")),
                                          sale(3, None, float("nan")), sale(4, 1, day=-1), sale(5, 1, day=1)])
    got = {(r.Table, r.Outcome): r.Rows for r in jobs.raw_load_quarantine(spark, folder).collect()}
    assert got == {("fact_sales", "accepted"): 4, ("fact_sales", "unknown_key"): 3, ("fact_sales", "repeated_row"): 2500}
    accepted = spark.read.parquet(jobs.output_dir(spark, folder, "intake", "fact_sales") + "/Outcome=accepted")
    assert sorted(r.Sales_Line_ID for r in accepted.collect()) == [1, 1, 3, 4]


def test_marts_from_text_equal_marts_from_tables(spark, sf01, tmp_path):
    s, exports = jobs.star(spark, sf01), f"{tmp_path}/exports"
    names = ("dim_date", "dim_product", "dim_store", "dim_supplier", *FACTS)
    for name in names[:-1]:
        write_delimited(s[name].select(*[F.col(c).cast("string") for c in s[name].columns]), f"{exports}/{name}", sep=";")
    types = {name: s[name].schema for name in names}
    with pytest.raises(MissingColumnsError, match="fact_logistics_events: no export"):
        jobs.marts_from_text_exports(spark, exports, types, f"{tmp_path}/marts")
    events = s[names[-1]]
    write_delimited(events.select(*[F.col(c).cast("string") for c in events.columns]), f"{exports}/{names[-1]}", sep=";")
    got = spark_rows(jobs.marts_from_text_exports(spark, exports, types, f"{tmp_path}/marts"))
    direct = {"bridge_mart": jobs.build_bridge(s), "supplier_scorecard": jobs.build_scorecard(s),
              "dc_flows_mart": jobs.build_lanes(s), "inventory_mart": jobs.build_inventory(s)}
    from shelfwise.plans.intake import control_sheet
    assert_same_rows(got, spark_rows(control_sheet(direct)))
