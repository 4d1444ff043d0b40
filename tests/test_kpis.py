"""KPIs against values worked out by hand (rows made up for the test)."""

import math
from decimal import Decimal

from shelfwise.plans import jobs

from tests.star_builder import write_star


def table(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def stock(product, store, end, sold, day=20240131):
    return (day, product, store, end, sold, 0.0, 0.0, 0.0, end)


STOCK = [
    stock(1, 10, 30.0, 31.0),    # 30 days of cover: in the middle band
    stock(2, 10, 29.0, 31.0),    # 29 days: low
    stock(3, 10, 180.0, 31.0),   # 180 days: still in the middle band
    stock(4, 10, 181.0, 31.0),   # overstock
    stock(5, 10, 7.0, 0.0),      # stock that doesn't sell: overstock
    stock(6, 10, 7.0, None),     # the same with unknown sales
    stock(7, 10, 0.0, 3.0),      # sold out
    stock(8, 10, 0.0, 0.0),      # not active
    stock(1, 77, 4.0, 1.0),      # a store that is not in the list; 124 days
]


def test_coverage_kpis(spark, tmp_path):
    folder = write_star(spark, tmp_path, fact_inventory_snapshot=STOCK,
                        dim_store=[(10, "s", "Mall", "DE", "EU", 1.0, 0.0)])
    bands = table(jobs.coverage_bands(spark, folder), "Coverage_Band")
    assert {k[0]: (r["Positions"], r["Stock_Units"]) for k, r in bands.items()} == {
        "zero": (1, 0.0), "<30": (1, 29.0), "30-180": (3, 214.0), ">180": (3, 195.0)}
    typed = table(jobs.coverage_bands_by_store_type(spark, folder), "Store_Type", "Coverage_Band")
    assert typed[(None, "30-180")]["Share"] == 1.0
    assert typed[("Mall", ">180")]["Positions"] == 3 and math.isclose(typed[("Mall", ">180")]["Share"], 3 / 7)
    low, over = jobs.low_coverage_share(spark, folder).first(), jobs.overstock_share(spark, folder).first()
    zero = jobs.zero_stock_share(spark, folder).first()
    assert (low.Active_Positions, low.Low_Coverage_Share) == (8, 1 / 8)
    assert (over.Overstock_Positions, over.Overstock_Units) == (3, 195.0)
    assert zero.Zero_Stock_Share == 1 / 8
    assert jobs.inventory_trend(spark, folder).first().Stock_End_Total == 438.0


def po(line, supplier, day, ordered, received, planned, actual, late="n"):
    return (line, 1, supplier, 1, 10, 1, day, day, day, ordered, received, planned, actual, late, late)


def test_purchase_kpis(spark, tmp_path):
    folder = write_star(spark, tmp_path, fact_purchase_orders=[
        po(1, 7, 20241105, 10.0, 6.0, 5.0, 6.0), po(2, 7, 20241205, 10.0, 15.0, 5.0, 8.0),  # over-delivery
        po(3, 7, 20250405, 10.0, 10.0, 5.0, 10.0), po(4, 8, 20250405, 10.0, None, 5.0, None),
        po(5, 8, -1, 4.0, 4.0, 5.0, 4.0)])
    fill = table(jobs.po_fill_underfill(spark, folder), "Year")
    assert fill[(2024,)]["Underfilled_Units"] == 4.0  # the surplus of another line doesn't offset it
    drift = table(jobs.po_lead_time_drift(spark, folder), "Supplier_ID", "Quarter")
    assert {k: (r["PO_Lines"], r["Delay_Days_Avg"], r["Delay_Change"]) for k, r in drift.items()} == {
        (7, "2024Q4"): (2, 2.0, None), (7, "2025Q2"): (1, 5.0, 3.0), (8, None): (1, -1.0, None)}


def test_payment_trend(spark, tmp_path):
    row = lambda invoice, day, due, paid: (invoice, 7, 1, 1, 1, day, due, paid, Decimal("1.00"), None, None)
    folder = write_star(spark, tmp_path, fact_supplier_invoices=[
        row(1, 20240105, 20240110, 20240113), row(1, 20240105, 20240110, 20240111), row(2, 20240107, 20240110, 20240108),
        row(3, 20240108, 20240110, -1), row(4, -1, 20240110, 20240110)])
    trend = table(jobs.supplier_payment_delay_trend(spark, folder), "YearMonth")
    assert trend[("202401",)] == {
        "YearMonth": "202401", "Invoices": 3, "Paid_Lines": 3, "Payment_Delay_Days_Avg": 2 / 3, "Late_Invoices": 1,
        "Late_Invoice_Share": 1 / 3, "Invoices_Pct_Late": 2 / 3}
    assert trend[(None,)]["Late_Invoices"] == 0


def test_delivery_kpis(spark, tmp_path):
    event = lambda n, late, units, days: (n, 20240105, 9001, 10, 1, 7, 1, units, units, "0", days, "2", late, None)
    folder = write_star(spark, tmp_path, fact_logistics_events=[
        event(1, "y", "5", "4"), event(2, "n", "5", "2"), event(3, "?", "5", None), event(4, "Y", "15", "3")],
        dim_store=[(10, "s", "Mall", "DE", "EU", 1.0, 0.0), (9001, "dc", "DC", "DE", "EU", 0.0, 1.0)])
    sla = jobs.sla_breach_trend(spark, folder).first()
    assert (sla.Events, sla.Known_Events, sla.Late_Events, sla.SLA_Breach_Share) == (4, 3, 2, 2 / 3)
    exposed = jobs.destination_exposure(spark, folder).first()
    assert (exposed.to_store_id, exposed.Late_Events, exposed.Late_Units) == (10, 2, 20.0)
    transit = jobs.transit_time(spark, folder).first()
    assert (transit.Events, transit.Transit_Events, transit.Transit_Days_Avg) == (4, 3, 3.0)
