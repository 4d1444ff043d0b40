"""Each check passes on clean rows and catches a planted fault (rows made
up for the test)."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.report import verdict
from shelfwise.plans import jobs, quality

from tests.star_builder import write_star

CLEAN = dict(
    dim_product=[(1, "p", "B", "C", "S", "Low", "Active", "A", "X")],
    dim_store=[(10, "s", "Mall", "DE", "EU", 1.0, 0.0), (9001, "dc", "DC", "DE", "EU", 0.0, 1.0)],
    dim_supplier=[(7, "sup", "Goods", "EU", "DE", 0.9, "Spot")],
    dim_channel=[(1, "web")],
    dim_currency=[(1, "EUR")],
    fact_sales=[(1, 20240105, 1, 10, 1, 1, 2.0, Decimal("10.00"), Decimal("3.00"))],
    fact_inventory_snapshot=[(20240131, 1, 10, 5.0, 2.0, 3.0, 0.0, 0.0, 6.0)],
    fact_purchase_orders=[(1, 1, 7, 1, 10, 1, 20240101, 20240110, 20240112, 5.0, 5.0, 9.0, 11.0, "y", "1")],
    fact_supplier_invoices=[(1, 7, 1, 1, 1, 20240112, 20240201, 20240203, Decimal("9.00"), 2.0, "Y")],
    fact_logistics_events=[(1, 20240105, None, 9001, 1, 7, 1, "5", "5", "0", "2", "2", "n", None)],
)


def built(s):
    return {"bridge_mart": jobs.build_bridge(s), "supplier_scorecard": jobs.build_scorecard(s), "dc_flows_mart": jobs.build_lanes(s),
            "inventory_mart": jobs.build_inventory(s), "bridge_rebuild": jobs.build_rebuild(s)}


def suite(spark, folder):
    s = jobs.star(spark, folder)
    report = jobs.quality_report(s, built(s), f"{folder}/checks")
    return {(r.check, r.subject): r for r in report.collect()}, verdict(report)


def test_clean_tables_pass(spark, tmp_path):
    rows, passed = suite(spark, write_star(spark, tmp_path, **CLEAN))
    failing = [k for k, r in rows.items() if r.status == "FAIL"]
    assert failing == [] and passed
    assert len([k for k in rows if k[0] == "foreign_key"]) == 32
    assert rows[("key_coverage", "both")].n_bad == 1


@pytest.mark.parametrize("fault, check, subject", [
    ({"fact_sales": [(1, 20240105, 99, 10, 1, 1, 2.0, Decimal("1.00"), Decimal("1.00"))]},
     "foreign_key", "fact_sales.Product_ID"),
    ({"dim_store": CLEAN["dim_store"] + [(10, "twin", "Street", "DE", "EU", 1.0, 0.0)]},
     "duplicate_keys", "dim_store"),
    ({"fact_inventory_snapshot": [(20240131, 1, 10, 5.0, 2.0, 3.0, 0.0, 0.0, 9.0)]},
     "stock_balance", "inventory_mart"),
    ({"fact_supplier_invoices": [(1, 7, 1, 2, 1, 20240112, 20240201, 20240203, Decimal("9.00"), 2.0, "Y")]},
     "po_linkage", "fact_supplier_invoices.(PO_ID, PO_Line_ID)"),
    ({"fact_supplier_invoices": [(1, 7, 1, 1, 1, 20240112, 20240201, 20240203, Decimal("9.00"), 5.0, "Y")]},
     "metric_diff", "supplier:Payment_Delay_Days_Avg"),
    ({"fact_logistics_events": [(1, 20240105, None, 9001, 1, 7, 1, "5", "5", "0", "2", "2", "y", None),
                                (2, 20240105, None, 9001, 1, 7, 1, "5", "5", "0", "2", "2", "?", None)]},
     "metric_diff", "dc:Late_Share"),
])
def test_planted_fault_is_caught(spark, tmp_path, fault, check, subject):
    tables = dict(CLEAN)
    tables.update(fault)
    rows, passed = suite(spark, write_star(spark, tmp_path, **tables))
    assert rows[(check, subject)].status == "FAIL"
    assert not passed


def test_reconcile_bridge_catches_an_altered_mart(spark, tmp_path):
    folder = write_star(spark, tmp_path, **CLEAN)
    s = jobs.star(spark, folder)
    bridge = jobs.build_bridge(s).withColumn("Units_Sold_Month", F.col("Units_Sold_Month") + 1)
    rows = {r.subject: r for r in quality.reconcile_bridge(bridge, jobs.build_rebuild(s)).collect()}
    assert rows["bridge:Units_Sold_Month"].status == "FAIL"
    assert rows["bridge:Units_Sold_Month"].examples == ["1|10|202401"]
    assert rows["bridge:Net_Sales_Month"].status == "PASS"


def test_orphans_match_the_foreign_key_counts(spark, sf01):
    s = jobs.star(spark, sf01)
    orphans = quality.orphan_keys(s.tables).groupBy("subject").count().collect()
    fk = {r.subject: r.n_bad for r in quality.check_foreign_keys(s.tables).collect()}
    assert {r.subject: r["count"] for r in orphans} == {k: v for k, v in fk.items() if v}


def test_invoice_lines_without_po_match_linkage(spark, sf01):
    s = jobs.star(spark, sf01)
    missing = quality.invoice_lines_without_po(s["fact_supplier_invoices"], s["fact_purchase_orders"]).count()
    link = quality.check_po_linkage(s["fact_supplier_invoices"], s["fact_purchase_orders"]).first()
    assert missing == link.n_bad and link.examples[0] == "null-null"


def test_duplicate_report_bounds(spark, sf01):
    for r in jobs.duplicate_rows_report(spark, sf01).collect():
        assert r.Repeated_Keys >= r.Repeated_Rows >= 0


def test_missing_columns_skip_their_checks_alone(spark, tmp_path):
    folder = write_star(spark, tmp_path, **CLEAN)
    s = jobs.star(spark, folder)
    s = s.with_tables(fact_purchase_orders=s["fact_purchase_orders"].drop("Is_Late_PO"),
                      fact_supplier_invoices=s["fact_supplier_invoices"].drop("PO_Line_ID"))
    lanes = jobs.build_lanes(s).drop("Damage_Loss_Total")
    report = jobs.quality_report(s, built(s) | {"dc_flows_mart": lanes}, f"{folder}/checks")
    status = {(r.check, r.subject): r.status for r in report.collect()}
    assert status[("metric_diff", "supplier:PO_Late_Count")] == "SKIP"
    assert status[("metric_diff", "dc:Damage_Loss_Total")] == "SKIP"
    assert status[("po_linkage", "fact_supplier_invoices.(PO_ID, PO_Line_ID)")] == "SKIP"
    assert status[("metric_diff", "bridge:Units_Sold_Month")] == "PASS"
    assert status[("metric_diff", "supplier:PO_Lines_Count")] == "PASS"


def test_an_altered_published_mart_fails_the_audit(spark, tmp_path):
    folder = write_star(spark, tmp_path / "tables", **CLEAN)
    s, published = jobs.star(spark, folder), str(tmp_path / "published")
    altered = jobs.build_bridge(s).withColumn("Units_Sold_Month", F.col("Units_Sold_Month") + 1)
    for name, mart in (("bridge_mart", altered), ("supplier_scorecard", jobs.build_scorecard(s)),
                       ("dc_flows_mart", jobs.build_lanes(s)), ("inventory_mart", jobs.build_inventory(s))):
        mart.write.parquet(f"{published}/{name}")
    report, passed = jobs.audit_published(spark, folder, published)
    assert not passed
    assert [r.subject for r in report.where("status = 'FAIL'").collect()] == ["bridge:Units_Sold_Month"]


def test_a_missing_published_mart_skips_its_checks_alone(spark, tmp_path):
    folder = write_star(spark, tmp_path / "tables", **CLEAN)
    s, published = jobs.star(spark, folder), str(tmp_path / "published")
    for name in ("supplier_scorecard", "dc_flows_mart", "inventory_mart"):
        built(s)[name].write.parquet(f"{published}/{name}")
    report, passed = jobs.audit_published(spark, folder, published)
    status = {(r.stage, r.check, r.subject): r.status for r in report.collect()}
    assert passed
    assert {k for k, v in status.items() if v == "SKIP"} == {
        ("grain", "duplicate_keys", "bridge_mart"), ("bridge", "metric_diff", "bridge_mart"), ("bridge", "key_coverage", "bridge_mart")}
    assert status["inventory", "row_count", "fact_inventory_snapshot vs inventory_mart"] == "PASS"
    assert sum(k[1] == "foreign_key" for k in status) == 32


def test_a_missing_input_column_skips_the_checks_of_its_mart(spark, tmp_path):
    folder = write_star(spark, tmp_path, **CLEAN)
    spark.read.parquet(f"{folder}/fact_logistics_events.parquet").drop("to_store_id").write.parquet(f"{folder}/feed")
    spark.read.parquet(f"{folder}/feed").write.mode("overwrite").parquet(f"{folder}/fact_logistics_events.parquet")
    report, passed = jobs.run_quality_suite(spark, folder)
    status = {(r.check, r.subject): r.status for r in report.collect()}
    assert status["metric_diff", "dc_flows_mart"] == "SKIP" and status["foreign_key", "fact_logistics_events.to_store_id"] == "SKIP"
    assert status["metric_diff", "bridge:Units_Sold_Month"] == "PASS" and passed
