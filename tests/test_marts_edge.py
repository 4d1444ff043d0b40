"""Marts and summaries on tiny hand-built tables (made up for the test),
including the worked examples of each definition."""

import math
from decimal import Decimal

import pytest

from shelfwise.plans import diagnostics, jobs, marts
from shelfwise.operators.statistics import describe_values

from tests.star_builder import write_star

NAN = float("nan")


@pytest.fixture(scope="module")
def bridge_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("bridge")
    return write_star(
        spark, folder,
        dim_product=[(1, "p1", "B", "Cat", "Sub", "Low", "Active", "A", "X")],
        dim_store=[(10, "s", "Mall", "DE", "EU", 1.0, 0.0)],
        fact_sales=[
            (1, 20240105, 1, 10, 1, 1, 2.0, Decimal("10.00"), Decimal("3.00")),
            (1, 20240105, 1, 10, 1, 1, 2.0, Decimal("10.00"), Decimal("3.00")),     # repeated row counts
            (2, 20240110, 1, None, 1, 1, NAN, None, None),                           # null store, all missing
            (3, -1, 1, 10, 1, 1, 1.0, Decimal("1.00"), Decimal("1.00")),             # unknown month
            (4, 20240201, 2, 10, 1, 1, -1.0, Decimal("-5.00"), Decimal("-1.00")),    # refund, unknown product
        ],
        fact_returns=[(1, 20231201, 20240120, 1, 10, 1, 1, 1.0, "x"),
                      (2, None, 20240120, 1, None, 1, 1, NAN, "y")],
        fact_inventory_snapshot=[(20240131, 1, 10, 5.0, 4.0, 3.0, 0.0, 0.0, 4.0),
                                 (20240131, 1, 10, 5.0, 4.0, 3.0, 0.0, 0.0, 2.0)],  # re-sent lower stock
        fact_purchase_orders=[(1, 1, 7, 1, None, 1, 20231201, 20240101, None, 5.0, None, 3.0, None, "y", "1")],
    )


def test_bridge_edge_rules(spark, bridge_folder):
    rows = {(r.Product_ID, r.Store_ID, r.YearMonth): r for r in jobs.bridge_mart(spark, bridge_folder).collect()}
    assert set(rows) == {(1, 10, "202401"), (1, None, "202401"), (1, 10, None), (2, 10, "202402")}
    main = rows[(1, 10, "202401")]
    assert main.Units_Sold_Month == 4.0 and main.Net_Sales_Month == Decimal("20.00")
    assert main.Return_Qty_Month == 1.0
    assert main.Units_Replenished_Month == 6.0 and main.Stock_End_Month == 4.0   # largest, not latest
    assert main.PO_Qty_Ordered_Month is None                                     # no PO at this grain
    assert main.Category == "Cat" and main.Store_Type == "Mall"
    null_store = rows[(1, None, "202401")]
    assert null_store.Units_Sold_Month == 0.0 and null_store.Net_Sales_Month == Decimal("0.00")
    assert null_store.Return_Qty_Month == 0.0                                     # null keys match null keys
    assert null_store.Store_Type is None
    # The PO has not arrived, so it sits in the null month of a null store, which has no sales.
    refund = rows[(2, 10, "202402")]
    assert refund.Units_Sold_Month == -1.0 and refund.Brand is None


def test_supplier_po_example(spark, tmp_path):
    folder = write_star(spark, tmp_path, fact_purchase_orders=[
        (1, 1, 7, 1, 10, 1, 20241201, None, None, 10.0, 10.0, None, None, "yes", "0"),
        (1, 2, 7, 1, 10, 1, 20241202, None, None, 10.0, 11.0, None, None, " Y", "0"),
    ])
    r = jobs.supplier_po_yearly(spark, folder).first()
    assert (r.Supplier_ID, r.Year, r.PO_Lines_Count, r.PO_Late_Count) == (7, 2024, 1, 2)
    assert math.isclose(r.PO_Pct_Late, 2.0) and math.isclose(r.PO_FillRate_Year, 1.05)


def test_supplier_invoice_example(spark, tmp_path):
    folder = write_star(spark, tmp_path, fact_supplier_invoices=[
        (1, 7, None, None, 1, 20241201, 20241210, 20241214, Decimal("5.00"), None, None),
        (2, 7, None, None, 1, 20241202, 20241210, 20241208, Decimal("-2.00"), None, None),
        (3, 7, None, None, 1, 20241203, 20241210, None, Decimal("1.00"), None, None),
    ])
    r = jobs.supplier_invoice_yearly(spark, folder).first()
    assert (r.Year, r.Invoices_Count, r.Invoices_Late_Count) == (2024, 3, 1)
    assert math.isclose(r.Payment_Delay_Days_Avg, 1.0) and math.isclose(r.Invoices_Pct_Late, 1 / 3)
    assert r.Invoiced_Amount_Year == Decimal("4.00")


def test_demand_supply_example(spark):
    df = spark.createDataFrame([("c", 10.0, 5.0), ("c", 2.0, 4.0), ("c", None, 3.0), ("c", 3.0, 0.0)],
                               "Category string, Units_Replenished_Month double, Units_Sold_Month double")
    r = diagnostics.demand_supply_by_category(df).first()
    assert r.Rows == 4 and math.isclose(r.Avg_Gap, 2.0)
    assert math.isclose(r.Overbuy_Pct, 0.5) and math.isclose(r.Underbuy_Pct, 0.25)
    assert math.isclose(r.Ratio_Avg, 1.25)


def test_describe_example(spark):
    df = spark.createDataFrame([("m", 1.0), ("m", 2.0), ("m", 3.0), ("m", 4.0), ("m", None), ("e", None)],
                               "Metric string, value double")
    got = {r.Metric: r for r in describe_values(df, ["Metric"]).collect()}
    m = got["m"]
    assert m["count"] == 4 and math.isclose(m["mean"], 2.5) and math.isclose(m["std"], 1.290994, rel_tol=1e-6)
    assert (m["p25"], m["p50"], m["p75"], m["min"], m["max"]) == (1.75, 2.5, 3.25, 1.0, 4.0)
    e = got["e"]
    assert e["count"] == 0 and e["mean"] is None and e["p50"] is None


def test_lane_mart_fallbacks_without_optional_columns(spark, tmp_path):
    folder = write_star(spark, tmp_path, dim_store=[(9001, "dc", "DC", "DE", "EU", 0.0, 1.0)])
    s = jobs.star(spark, folder)
    feed = spark.createDataFrame([(1, 20240105, None, 9001, "n"), (2, 20240105, None, 9001, "Y")],
                                 "ID long, date_id_event long, from_store_id long, to_store_id long, OTIF_Flag string")
    out = marts.dc_flows_mart(feed, s.calendar, s.roles).collect()
    assert len(out) == 1
    r = out[0].asDict()
    # No id column: the first column identifies events; no volume: one unit per event.
    assert r["Events_Count"] == 2 and r["Units_Moved_Total"] == 2.0
    assert r["Flow_Type"] == "Supplier_to_DC" and math.isclose(r["Late_Share"], 0.5)
    assert "Damage_Loss_Total" not in r and "Transit_Days_Avg" not in r and "Units_Planned_Total" not in r
