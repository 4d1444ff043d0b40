"""Runnable jobs: each takes a session and the folder holding the tables.

Jobs wire tables to the DataFrame operators of :mod:`shelfwise.plans`.  The
mart jobs check their column contracts first, then write their table into
the output folder (see :func:`shelfwise.session.outputs_dir`) and return it
as read back from the files.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.plans import diagnostics, governance, intake, kpis, marts, planning, quality, staging
from shelfwise.plans.context import Star
from shelfwise.operators.lookups import attach_calendar, bounded_broadcast
from shelfwise.operators.report import FAIL, SKIP, fixed_report, verdict
from shelfwise.plans.writing import side_by_side, write_table
from shelfwise.session import outputs_dir, work_dir
from shelfwise.sources.contracts import MissingColumnsError, check_job_inputs, required_columns_report, require_columns
from shelfwise.sources.delimited import read_delimited_typed, write_delimited
from shelfwise.sources.tables import Tables, load_tables


def star(spark: SparkSession, folder: str) -> Star:
    return Star(load_tables(spark, folder))


def output_dir(spark: SparkSession, folder: str, *parts: str) -> str:
    """Where a job writes its outputs for the tables in ``folder``.

    Outputs of different table folders never overwrite each other; running a
    job again over the same folder replaces its previous outputs.
    """
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:10]
    name = folder.rstrip("/").rsplit("/", 1)[-1] or "tables"
    return outputs_dir(spark, f"{name}-{tag}", *parts)


# -- builders shared by several jobs (no writing) ---------------------------

def build_bridge(s: Star, extra_product_columns: tuple[str, ...] = ()) -> DataFrame:
    measures = marts.bridge_measures(s["fact_sales"], s["fact_returns"], s["fact_inventory_snapshot"],
                                     s["fact_purchase_orders"], s.calendar)
    return marts.bridge_mart(measures, s["dim_product"], s.store_attributes, extra_product_columns)


def build_scorecard(s: Star, po_count: str = "orders") -> DataFrame:
    po = marts.supplier_po_yearly(s["fact_purchase_orders"], s.calendar, po_count=po_count)
    inv = marts.supplier_invoice_yearly(s["fact_supplier_invoices"], s.calendar)
    return marts.supplier_scorecard(po, inv, s["dim_supplier"])


def build_lanes(s: Star) -> DataFrame:
    return marts.dc_flows_mart(s["fact_logistics_events"], s.calendar, s.roles)


def build_inventory(s: Star) -> DataFrame:
    return marts.inventory_mart(s["fact_inventory_snapshot"], s.calendar)


def build_typed_events(s: Star) -> DataFrame:
    return marts.logistics_events_typed(s["fact_logistics_events"], s.calendar, s.roles)


# -- mart jobs (check, build, write) -----------------------------------------

def bridge_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly product x store mart of sales, returns, stock and PO receipts."""
    s = star(spark, folder)
    check_job_inputs("bridge_mart", s.tables)
    return write_table(build_bridge(s), output_dir(spark, folder, "marts", "bridge_mart"), ["YearMonth"])


def supplier_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier x year scorecard of PO execution and invoice payment."""
    s = star(spark, folder)
    check_job_inputs("supplier_scorecard", s.tables)
    return write_table(build_scorecard(s), output_dir(spark, folder, "marts", "supplier_scorecard"))


def dc_flows_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Lane x month mart of goods movements, with its two by-products written too."""
    s = star(spark, folder)
    check_job_inputs("dc_flows_mart", s.tables)
    lanes = write_table(build_lanes(s), output_dir(spark, folder, "marts", "dc_flows_mart"), ["YearMonth"])
    write_table(marts.dc_flows_summary(lanes), output_dir(spark, folder, "marts", "dc_flows_summary"))
    write_table(marts.dc_to_store_flows(lanes), output_dir(spark, folder, "marts", "dc_to_store_flows"))
    return lanes


def dc_flows_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lane mart by flow type."""
    return marts.dc_flows_summary(build_lanes(star(spark, folder)))


def dc_to_store_flows(spark: SparkSession, folder: str) -> DataFrame:
    """DC-to-store lanes, for replenishment review."""
    return marts.dc_to_store_flows(build_lanes(star(spark, folder)))


def inventory_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows with month and days of coverage."""
    s = star(spark, folder)
    check_job_inputs("inventory_mart", s.tables)
    return write_table(build_inventory(s), output_dir(spark, folder, "marts", "inventory_mart"), ["YearMonth"])


def logistics_events_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, classified logistics feed, written partitioned by event month."""
    s = star(spark, folder)
    return write_table(build_typed_events(s), output_dir(spark, folder, "staging", "logistics_events_typed"),
                       ["YearMonth"])


# -- monthly and yearly fact aggregates --------------------------------------

def sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return marts.sales_monthly(s["fact_sales"], s.calendar)


def returns_monthly(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return marts.returns_monthly(s["fact_returns"], s.calendar)


def inventory_monthly(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return marts.inventory_monthly(s["fact_inventory_snapshot"], s.calendar)


def po_monthly(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return marts.po_monthly(s["fact_purchase_orders"], s.calendar)


def supplier_po_yearly(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return marts.supplier_po_yearly(s["fact_purchase_orders"], s.calendar)


def supplier_invoice_yearly(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return marts.supplier_invoice_yearly(s["fact_supplier_invoices"], s.calendar)


# -- staging views ------------------------------------------------------------

def po_lines_typed(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return staging.po_lines_typed(s["fact_purchase_orders"], s.calendar)


def invoice_payment_status(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return staging.invoice_payment_status(s["fact_supplier_invoices"], s.calendar)


def calendar_months(spark: SparkSession, folder: str) -> DataFrame:
    return staging.calendar_months(star(spark, folder)["dim_date"])


def stock_balance_rows(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stock_balance_rows(build_inventory(star(spark, folder)))


def bridge_gap_rows(spark: SparkSession, folder: str) -> DataFrame:
    return staging.bridge_gap_rows(build_bridge(star(spark, folder)))


def supplier_reliability_bands(spark: SparkSession, folder: str) -> DataFrame:
    return staging.supplier_reliability_bands(star(spark, folder)["dim_supplier"])


# -- diagnostics ----------------------------------------------------------------

def write_summary(spark: SparkSession, folder: str, name: str, summary: DataFrame) -> DataFrame:
    return diagnostics.in_reading_order(write_table(summary, output_dir(spark, folder, "diagnostics", name)))


#: The leading columns that name a row of each summary.
SUMMARY_KEYS = {
    "demand_supply_by_category": 1, "demand_supply_by_store_type": 1, "demand_supply_abcxyz": 2,
    "demand_supply_heatmap": 2, "supplier_overall_summary": 1, "supplier_overall_extra_kpi": 1,
    "supplier_by_region": 1, "supplier_by_category": 1, "supplier_by_reliability_band": 1}


def build_summaries(bridge: DataFrame, scorecard: DataFrame, dim_product: DataFrame) -> dict[str, DataFrame]:
    """All nine diagnostics of a bridge mart and a scorecard, by name."""
    classed = with_product_classes(bridge, dim_product)
    return {name: getattr(diagnostics, name)(classed if name == "demand_supply_abcxyz" else
                                             bridge if name.startswith("demand") else scorecard)
            for name in SUMMARY_KEYS}


def diagnose_published(spark: SparkSession, folder: str, published: str) -> DataFrame:
    """Summarises the marts written to ``published`` without reading the raw facts.

    Writes each summary as a table and returns them stacked, one row per value.
    """
    marts_read = {}
    for name, columns in PUBLISHED_COLUMNS.items():
        mart = spark.read.parquet(f"{published}/{name}")
        marts_read[name] = require_columns(mart, columns, name)
    summaries = build_summaries(marts_read["bridge_mart"], marts_read["supplier_scorecard"],
                                star(spark, folder)["dim_product"])
    parts = []
    for name, summary in summaries.items():
        written = write_table(summary, output_dir(spark, folder, "published_diagnostics", name))
        keys, values = written.columns[:SUMMARY_KEYS[name]], written.columns[SUMMARY_KEYS[name]:]
        group = [F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")] * (2 - len(keys))
        parts.append(written.select(
            F.lit(name).alias("Summary"), group[0].alias("Group_1"), group[1].alias("Group_2"),
            F.inline(F.array(*[F.struct(F.lit(v).alias("Measure"), F.col(v).cast("double").alias("Value"))
                               for v in values]))))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


#: What the diagnostics need of the published marts.
PUBLISHED_COLUMNS = {
    "bridge_mart": ("Product_ID", "Store_ID", "YearMonth", "Category", "Store_Type", "Units_Sold_Month",
                    "Units_Replenished_Month"),
    "supplier_scorecard": ("Supplier_ID", "Year", "Supplier_Category", "Region", "Reliability_Score", "PO_Lines_Count",
                           "PO_LT_Planned_Avg", "PO_LT_Actual_Avg", "PO_FillRate_Year", "PO_Pct_Late",
                           "Payment_Delay_Days_Avg", "Invoices_Pct_Late")}

def demand_supply_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return write_summary(spark, folder, "demand_supply_by_category", diagnostics.demand_supply_by_category(build_bridge(star(spark, folder))))


def demand_supply_by_store_type(spark: SparkSession, folder: str) -> DataFrame:
    return write_summary(spark, folder, "demand_supply_by_store_type", diagnostics.demand_supply_by_store_type(build_bridge(star(spark, folder))))


def demand_supply_abcxyz(spark: SparkSession, folder: str) -> DataFrame:
    bridge = build_bridge(star(spark, folder), ("ABC_Class", "XYZ_Class"))
    return write_summary(spark, folder, "demand_supply_abcxyz", diagnostics.demand_supply_abcxyz(bridge))


def with_product_classes(bridge: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Bridge rows with the products' ABC/XYZ classes looked up (null when
    the product or the class is missing)."""
    cols = [F.col(c) if c in dim_product.columns else F.lit(None).cast("string").alias(c)
            for c in ("ABC_Class", "XYZ_Class")]
    prod = dim_product.select(F.col("Product_ID").alias("__pid"), *cols)
    return bridge.join(prod, F.col("Product_ID") == F.col("__pid"), "left").drop("__pid")


def demand_supply_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return write_summary(spark, folder, "demand_supply_heatmap", diagnostics.demand_supply_heatmap(build_bridge(star(spark, folder))))


def supplier_overall_summary(spark: SparkSession, folder: str) -> DataFrame:
    return write_summary(spark, folder, "supplier_overall_summary", diagnostics.supplier_overall_summary(build_scorecard(star(spark, folder))))


def supplier_overall_extra_kpi(spark: SparkSession, folder: str) -> DataFrame:
    return write_summary(spark, folder, "supplier_overall_extra_kpi", diagnostics.supplier_overall_extra_kpi(build_scorecard(star(spark, folder))))


def supplier_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return write_summary(spark, folder, "supplier_by_region", diagnostics.supplier_by_region(build_scorecard(star(spark, folder))))


def supplier_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return write_summary(spark, folder, "supplier_by_category", diagnostics.supplier_by_category(build_scorecard(star(spark, folder))))


def supplier_by_reliability_band(spark: SparkSession, folder: str) -> DataFrame:
    return write_summary(spark, folder, "supplier_by_reliability_band", diagnostics.supplier_by_reliability_band(build_scorecard(star(spark, folder))))


def describe_po_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return diagnostics.describe_po_lead_times(s["fact_purchase_orders"], s.calendar)


def approx_lead_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return diagnostics.approx_lead_time_quantiles(s["fact_purchase_orders"], s.calendar)


def approx_assortment_breadth(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return diagnostics.assortment_breadth(s["fact_sales"], s.calendar)


# -- KPIs -----------------------------------------------------------------------

def positions(s: Star) -> DataFrame:
    return kpis.inventory_positions(build_inventory(s))


def zero_stock_share(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.zero_stock_share(positions(star(spark, folder)))


def zero_stock_by_category(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return kpis.zero_stock_by_category(positions(s), s["dim_product"])


def low_coverage_share(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.low_coverage_share(positions(star(spark, folder)))


def overstock_share(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.overstock_share(positions(star(spark, folder)))


def coverage_bands(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.coverage_bands(positions(star(spark, folder)))


def coverage_bands_by_store_type(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage bands of active positions per store type."""
    s = star(spark, folder)
    return kpis.coverage_bands_by_store_type(positions(s), s["dim_store"])


def stock_cover_by_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage bands of active positions by the supplier of the product."""
    s = star(spark, folder)
    return kpis.stock_cover_by_supplier(positions(s), s["fact_purchase_orders"])


def supplier_payment_delay_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Payment delay and late invoices per month."""
    s = star(spark, folder)
    return kpis.payment_delay_trend(s["fact_supplier_invoices"], s.calendar)


def po_lead_time_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How each supplier's lead time against plan changes from quarter to quarter."""
    s = star(spark, folder)
    return kpis.lead_time_drift(s["fact_purchase_orders"], s.calendar)


def inventory_trend(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.inventory_trend(positions(star(spark, folder)))


def build_capital(s: Star, pos: DataFrame, year: int = kpis.REVIEW_YEAR) -> DataFrame:
    cost = kpis.unit_cost_by_product(s["fact_sales"], s.calendar, year)
    return kpis.capital_trapped(pos, cost, s["dim_product"], year)


def capital_trapped(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return build_capital(s, positions(s))


def counted_lines(s: Star) -> DataFrame:
    return kpis.counted_po_lines(s["fact_purchase_orders"], s.calendar)


def po_fill_underfill(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.po_fill_underfill(counted_lines(star(spark, folder)))


def po_fill_underfill_by_subcategory(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return kpis.po_fill_underfill_by_subcategory(counted_lines(s), s["dim_product"])


def supplier_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.supplier_concentration(counted_lines(star(spark, folder)))


def build_risk(s: Star) -> DataFrame:
    return kpis.supplier_risk_score(build_scorecard(s, po_count="rows"))


def supplier_risk_score(spark: SparkSession, folder: str) -> DataFrame:
    return build_risk(star(spark, folder))


def high_risk_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.high_risk_suppliers(build_risk(star(spark, folder)))


def reliability_delay_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.reliability_delay_matrix(build_scorecard(star(spark, folder)))


def supplier_rate_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.supplier_rate_distribution(build_scorecard(star(spark, folder)))


def classified(s: Star) -> DataFrame:
    resolved, _ = marts.resolve_logistics_roles(s["fact_logistics_events"])
    return marts.classified_events(resolved, s.calendar, s.roles)


def transit_time(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.transit_time(classified(star(spark, folder)))


def sla_breach_trend(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    resolved, _ = marts.resolve_logistics_roles(s["fact_logistics_events"])
    return kpis.sla_breach(attach_calendar(resolved, s.calendar, "date_id_event", {"YearMonth": "YearMonth"}))


def destination_exposure(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return kpis.destination_exposure(classified(s), s.store_attributes)


def dc_throughput(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return kpis.dc_throughput(classified(s), s.roles)


def late_reported_events(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return kpis.late_reported_events(s["fact_logistics_events"], s.calendar)


def executive_overview(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    pos = positions(s)
    fill = kpis.po_fill_underfill(counted_lines(s))
    return kpis.executive_overview(build_capital(s, pos), pos, fill, classified(s))


# -- quality checks ---------------------------------------------------------------

def build_rebuild(s: Star) -> DataFrame:
    return quality.bridge_rebuild(s["fact_sales"], s["fact_returns"], s["fact_inventory_snapshot"],
                                  s["fact_purchase_orders"], s.calendar)


def grain_subjects(s: Star, bridge: DataFrame, inventory: DataFrame, rebuild: DataFrame) -> dict:
    return {name: (mart, MART_GRAINS[name]) for name, mart in (
        ("inventory_mart", inventory), ("bridge_mart", bridge), ("bridge_rebuild", rebuild))} | dimension_subjects(s)


def dimension_subjects(s: Star) -> dict:
    return {dim: (s[dim], (key,)) for dim, key in quality.DIMENSION_KEYS.values()}


MART_GRAINS = {"inventory_mart": ("Date_ID", "Product_ID", "Store_ID"), "bridge_mart": marts.GRAIN,
               "bridge_rebuild": marts.GRAIN}


def quality_report(s: Star, given: Mapping[str, DataFrame | Exception], checks_dir: str) -> DataFrame:
    """Every check over the marts and the raw tables, as one report.

    ``given`` holds the four marts and ``bridge_rebuild``, the bridge measures built a
    second way; one that could not be read or built is the error instead.  The checks run
    side by side and are written one by one, so one that can't run never stops the others:
    a missing table or column gives a SKIP row, any other error a FAIL row, with the
    message among the examples.
    """
    def mart(name: str) -> DataFrame:
        if isinstance(given[name], Exception):
            raise given[name]
        return given[name]

    def scorecard() -> DataFrame:
        audit = quality.scorecard_audit(s["fact_purchase_orders"], s["fact_supplier_invoices"], s.calendar)
        return quality.reconcile_scorecard(mart("supplier_scorecard"), *audit)

    # What each check reports on if it can't run, and the check.  The longest come first.
    checks: list[tuple[str, str, str, Callable[[], DataFrame]]] = [
        ("keys", "foreign_key", "raw tables", lambda: quality.check_foreign_keys(s.tables)),
        ("bridge", "metric_diff", "bridge_mart",
         lambda: quality.reconcile_bridge(mart("bridge_mart"), mart("bridge_rebuild"))),
        ("scorecard", "metric_diff", "supplier_scorecard", scorecard),
        ("dc_flows", "metric_diff", "dc_flows_mart",
         lambda: quality.reconcile_dc_flows(mart("dc_flows_mart"), quality.lanes_audit(classified(s)))),
        ("bridge", "key_coverage", "bridge_mart",
         lambda: quality.check_key_coverage(mart("bridge_mart"), mart("bridge_rebuild"))),
        *[("grain", "duplicate_keys", name, lambda name=name, keys=keys: quality.check_grain({name: (mart(name), keys)}))
          for name, keys in MART_GRAINS.items()],
        ("grain", "duplicate_keys", "dimensions", lambda: quality.check_grain(dimension_subjects(s))),
        ("keys", "po_linkage", "fact_supplier_invoices",
         lambda: quality.check_po_linkage(s["fact_supplier_invoices"], s["fact_purchase_orders"])),
        ("inventory", "stock_balance", "inventory_mart", lambda: quality.check_stock_balance(mart("inventory_mart"))),
        ("inventory", "row_count", "inventory_mart",
         lambda: quality.check_row_count(s["fact_inventory_snapshot"], mart("inventory_mart"))),
    ]
    paths = [f"{checks_dir}/{stage}_{check}_{subject.replace(' ', '_')}" for stage, check, subject, _ in checks]
    s.calendar, s.roles  # looked up once, before the checks start
    results = side_by_side(s.spark, [lambda run=run, path=path: write_table(run(), path)
                            for (*_, run), path in zip(checks, paths, strict=True)])
    rows = [(stage, check, subject, None, None, None, 0, SKIP if is_absence(error) else FAIL, [str(error)[:300]])
            for (stage, check, subject, _), error in zip(checks, results, strict=True) if isinstance(error, Exception)]
    return reduce(DataFrame.unionByName, [r for r in results if isinstance(r, DataFrame)], fixed_report(s.spark, rows))


def is_absence(error: Exception) -> bool:
    """Whether a table or column is missing, rather than something going wrong."""
    condition = error.getCondition() or "" if isinstance(error, PySparkException) else ""
    return isinstance(error, MissingColumnsError) or condition.startswith(("UNRESOLVED_COLUMN", "PATH_NOT_FOUND"))


MART_JOBS = ("bridge_mart", "supplier_scorecard", "dc_flows_mart", "inventory_mart")


def run_quality_suite(spark: SparkSession, folder: str) -> tuple[DataFrame, bool]:
    """Build and write the four marts, check them, write the report and
    return it with the verdict (pass only without FAIL rows).

    A mart whose inputs lack a column is not built; its checks are skipped.
    """
    s = star(spark, folder)
    s.calendar, s.roles, s.store_attributes  # looked up once, before the marts are built

    def build(name: str, make: Callable[[Star], DataFrame]) -> DataFrame:
        check_job_inputs(name, s.tables)
        # These copies only cut lineage for the checks, so they are written flat;
        # the published marts are partitioned by month.
        return write_table(make(s), output_dir(spark, folder, "quality", name))

    makers = (build_bridge, build_scorecard, build_lanes, build_inventory)
    built = side_by_side(spark, [lambda name=name, make=make: build(name, make) for name, make in zip(MART_JOBS, makers, strict=True)]
                         + [lambda: rebuild_bridge(spark, folder, s)])
    return write_report(spark, folder, s, dict(zip((*MART_JOBS, "bridge_rebuild"), built, strict=True)))


def audit_published(spark: SparkSession, folder: str, published: str) -> tuple[DataFrame, bool]:
    """Check the four marts in the folder ``published`` against the current raw facts.

    The marts are only read; the checks of one that is missing are skipped.  Writes the
    report and returns it with the verdict.
    """
    s = star(spark, folder)
    found = side_by_side(spark, [lambda name=name: _read_mart(spark, f"{published}/{name}") for name in MART_JOBS]
                         + [lambda: rebuild_bridge(spark, folder, s)])
    return write_report(spark, folder, s, dict(zip((*MART_JOBS, "bridge_rebuild"), found, strict=True)))


def rebuild_bridge(spark: SparkSession, folder: str, s: Star) -> DataFrame:
    return write_table(build_rebuild(s), output_dir(spark, folder, "audit", "bridge_rebuild"))


def write_report(spark: SparkSession, folder: str, s: Star, given: Mapping[str, DataFrame | Exception]) -> tuple[DataFrame, bool]:
    report = write_table(quality_report(s, given, output_dir(spark, folder, "audit", "checks")),
                         output_dir(spark, folder, "audit", "report"))
    return report, verdict(report)


def _read_mart(spark: SparkSession, path: str) -> DataFrame:
    """A written mart; its month partition stays text."""
    mart = spark.read.parquet(path)
    return mart.withColumn("YearMonth", F.col("YearMonth").cast("string")) if "YearMonth" in mart.columns else mart


def quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    report, _ = run_quality_suite(spark, folder)
    return report


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(star(spark, folder).tables)


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_keys(star(spark, folder).tables)


def check_po_linkage(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return quality.check_po_linkage(s["fact_supplier_invoices"], s["fact_purchase_orders"])


def invoice_lines_without_po(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return quality.invoice_lines_without_po(s["fact_supplier_invoices"], s["fact_purchase_orders"])


def check_grain(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return quality.check_grain(grain_subjects(s, build_bridge(s), build_inventory(s), build_rebuild(s)))


def check_row_count(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return quality.check_row_count(s["fact_inventory_snapshot"], build_inventory(s))


def check_stock_balance(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_stock_balance(build_inventory(star(spark, folder)))


def check_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return quality.check_key_coverage(build_bridge(s), build_rebuild(s))


def reconcile_bridge(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return quality.reconcile_bridge(build_bridge(s), build_rebuild(s))


def reconcile_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    po_audit, inv_audit = quality.scorecard_audit(s["fact_purchase_orders"], s["fact_supplier_invoices"],
                                                  s.calendar)
    return quality.reconcile_scorecard(build_scorecard(s), po_audit, inv_audit)


def reconcile_dc_flows(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return quality.reconcile_dc_flows(build_lanes(s), quality.lanes_audit(classified(s)))


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_rows_report(star(spark, folder).tables)


# -- inputs, exports and the end-to-end run ---------------------------------------

def require_columns_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing required columns per mart job and input table."""
    return required_columns_report(spark, star(spark, folder).tables)


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the bridge mart as headed delimited text (replacing an earlier
    export) and read it back with the mart's types."""
    bridge = build_bridge(star(spark, folder))
    path = output_dir(spark, folder, "exports", "bridge_mart_csv")
    write_delimited(bridge, path)
    return read_delimited_typed(spark, path, bridge.schema)


RUN_OUTPUT_SCHEMA = "Output string, Rows bigint, Passed boolean"


def marts_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """Build the four marts, then the diagnostics, then the quality suite.

    Every output overwrites its previous version, and each later job reads
    the written files of the marts it depends on, so a rerun -- complete or
    after a stop part-way -- ends with the same outputs.  Returns one row
    per written output with its row count and the suite's verdict.
    """
    s = star(spark, folder)
    out = lambda name: output_dir(spark, folder, "run", name)
    written: list[tuple[str, DataFrame]] = []

    def keep(name: str, df: DataFrame, partition_by=()) -> DataFrame:
        result = write_table(df, out(name), partition_by)
        written.append((name, result))
        return result

    check_job_inputs("bridge_mart", s.tables)
    bridge = keep("bridge_mart", build_bridge(s), ["YearMonth"])
    check_job_inputs("supplier_scorecard", s.tables)
    scorecard = keep("supplier_scorecard", build_scorecard(s))
    check_job_inputs("dc_flows_mart", s.tables)
    lanes = keep("dc_flows_mart", build_lanes(s), ["YearMonth"])
    keep("dc_flows_summary", marts.dc_flows_summary(lanes))
    keep("dc_to_store_flows", marts.dc_to_store_flows(lanes))
    check_job_inputs("inventory_mart", s.tables)
    inventory = keep("inventory_mart", build_inventory(s), ["YearMonth"])

    for name, summary in build_summaries(bridge, scorecard, s["dim_product"]).items():
        keep(name, summary)

    given = {"bridge_mart": bridge, "supplier_scorecard": scorecard, "dc_flows_mart": lanes, "inventory_mart": inventory,
             "bridge_rebuild": write_table(build_rebuild(s), out("bridge_rebuild"))}
    report = keep("quality_suite", quality_report(s, given, out("checks")))
    passed = verdict(report)
    rows = [(name, df.count(), passed) for name, df in written]
    return write_table(spark.createDataFrame(rows, RUN_OUTPUT_SCHEMA), out("verdict"))


def inventory_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Product x store x month positions with stock, sold, coverage and the
    zero-stock, low-coverage and overstock flags behind the inventory KPIs."""
    return positions(star(spark, folder))


def counted_po_lines(spark: SparkSession, folder: str) -> DataFrame:
    """PO lines with both quantities known, with order year and underfill,
    behind the fill-rate KPIs."""
    return counted_lines(star(spark, folder))


def bridge_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """The bridge measures rebuilt independently from the raw facts (each
    fact aggregated on its own, matched to the sales grains), as the
    reconciliation and key-coverage checks compare it with the mart."""
    return build_rebuild(star(spark, folder))


def dashboard_kpi_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Sign-off sheet of the board KPIs for the review year, computed with
    this library's definitions, to compare a migrated dashboard against."""
    s = star(spark, folder)
    pos = positions(s)
    lines = counted_lines(s)
    return kpis.kpi_signoff_sheet(build_capital(s, pos), pos, lines, kpis.supplier_concentration(lines),
                                  classified(s))


# -- planning and intake ------------------------------------------------------------

def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next month's demand per product and store, with a backtest over the review year."""
    return planning.demand_forecast(positions(star(spark, folder)))


def stock_rebalancing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Units that overstocked stores should send to stores about to run out."""
    return planning.stock_rebalancing_plan(positions(star(spark, folder)))


def supplier_dependency(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue that rests on products a single supplier delivers, per supplier and year."""
    s = star(spark, folder)
    return planning.supplier_dependency(s["fact_purchase_orders"], s["fact_sales"], s.calendar)


def invoice_three_way_match(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines matched with order and receipt; the exceptions are written as a table of their own."""
    s = star(spark, folder)
    matched = write_table(planning.invoice_three_way_match(s["fact_supplier_invoices"], s["fact_purchase_orders"]),
                          output_dir(spark, folder, "payment", "invoice_lines"))
    write_table(matched.where("Match_Status <> 'matched'"), output_dir(spark, folder, "payment", "exceptions"))
    return matched


def supplier_delay_penalties(spark: SparkSession, folder: str) -> DataFrame:
    """The contract penalty of every late PO line, as a basis for claims."""
    s = star(spark, folder)
    return governance.delay_penalties(s["fact_purchase_orders"], s["fact_supplier_invoices"], s.calendar)


def rolling_store_governance(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling twelve-month risk sheet per store; the monthly measures behind it are written as a table."""
    s = star(spark, folder)
    events, _ = marts.resolve_logistics_roles(s["fact_logistics_events"])
    monthly = governance.monthly_store_measures(positions(s), s["fact_purchase_orders"], events, s["fact_sales"], s.calendar)
    monthly = write_table(monthly, output_dir(spark, folder, "governance", "monthly_store_measures"))
    return governance.rolling_store_sheet(monthly, s["dim_store"], s.calendar)


def raw_load_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Split each fact into accepted and quarantined rows; returns their numbers.

    Each fact is written partitioned by Outcome, so ``Outcome=accepted`` is a clean
    table by itself and the other partitions name the reason.
    """
    s, out = star(spark, folder), None
    keys = {target: bounded_broadcast(s[dim].select(F.col(key).alias("known")).where("known is not null").distinct())
            for target, (dim, key) in quality.DIMENSION_KEYS.items()}
    for fact, rules in quality.FOREIGN_KEY_RULES.items():
        split = write_table(intake.split_load(s[fact], rules, keys), output_dir(spark, folder, "intake", fact), ["Outcome"])
        part = split.groupBy("Outcome").agg(F.count("*").alias("Rows")).select(F.lit(fact).alias("Table"), "Outcome", "Rows")
        out = part if out is None else out.unionByName(part)
    return out


def load_text_exports(spark: SparkSession, exports: str, types: Mapping[str, StructType], target: str,
                      required: Callable[[str], Iterable[str]]) -> dict[str, DataFrame]:
    """Reads headed text exports once and writes them to ``target`` as typed tables."""
    tables = intake.read_exports(spark, exports, types, required)
    written = side_by_side(spark, [lambda name=name, table=table: write_table(table, f"{target}/{name}", as_read=True)
                                   for name, table in tables.items()])
    for result in written:
        if isinstance(result, Exception):
            raise result
    return dict(zip(tables, written, strict=True))


def typed_exports_intake(spark: SparkSession, exports: str, types: Mapping[str, StructType], target: str) -> DataFrame:
    """Load headed text exports into typed tables in ``target``, whatever junk their columns hold.

    ``types`` names the tables, each lying in ``exports`` under its name, and their column
    types; all of these columns must be there.  Returns how much of each column was filled
    and how much unreadable.  The written tables name the unreadable columns of each row.
    """
    return intake.reading_report(load_text_exports(spark, exports, types, target, lambda name: types[name].names))


def marts_from_text_exports(spark: SparkSession, exports: str, types: Mapping[str, StructType], target: str) -> DataFrame:
    """Build the four marts from headed text exports and write them to ``target``, replacing earlier ones.

    ``types`` names the tables, each lying in ``exports`` under its name, and their
    column types.  Unreadable values count as missing.  Returns a control sheet with one row
    per mart column.
    """
    typed = load_text_exports(spark, exports, types, work_dir(spark, "typed", uuid.uuid4().hex), intake.needed_by_marts)
    s = Star(Tables(spark, exports, typed))
    return intake.control_sheet({name: write_table(build(s), f"{target}/{name}") for name, build in zip(
        MART_JOBS, (build_bridge, build_scorecard, build_lanes, build_inventory), strict=True)})
