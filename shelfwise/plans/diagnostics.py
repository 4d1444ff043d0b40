"""Diagnostics over the marts: demand-supply gap summaries of the bridge,
supplier execution summaries of the scorecard, and distribution statistics
of PO lead times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expressions import (band_rank, nan_to_null, reliability_band, share_of,
                                             sum0)
from shelfwise.operators.lookups import attach_calendar
from shelfwise.operators.statistics import STAT_COLUMNS, describe_values, stack_metrics
from shelfwise.plans.marts import po_lines_with_year
from shelfwise.plans.staging import with_demand_supply_gap

def _gap_aggregates() -> list:
    return [F.count(F.lit(1)).alias("Rows"),
            F.avg("Demand_Supply_Gap").alias("Avg_Gap"),
            F.avg(F.col("Overbuy_Flag").cast("int")).alias("Overbuy_Pct"),
            F.avg(F.col("Underbuy_Flag").cast("int")).alias("Underbuy_Pct"),
            F.avg("Repl_Sales_Ratio").alias("Ratio_Avg")]


def in_reading_order(summary: DataFrame) -> DataFrame:
    """A summary's rows as a reader expects them: bands in their order, else the largest group first.

    Ties come by key.  Written tables keep no order, so this also applies to what is read back.
    """
    size = next((c for c in ("Rows", "Suppliers") if c in summary.columns), None)
    if "Reliability_Band" in summary.columns:
        return summary.orderBy(band_rank("Reliability_Band"))
    if size is None:
        return summary
    return summary.orderBy(F.desc(size), *[F.col(c).asc_nulls_first() for c in summary.columns[:summary.columns.index(size)]])


def demand_supply_summary(bridge: DataFrame, by: Sequence[str]) -> DataFrame:
    """Gap measures per group, largest group first (ties by key)."""
    return in_reading_order(with_demand_supply_gap(bridge).groupBy(*by).agg(*_gap_aggregates()))


def demand_supply_by_category(bridge: DataFrame) -> DataFrame:
    return demand_supply_summary(bridge, ["Category"])


def demand_supply_by_store_type(bridge: DataFrame) -> DataFrame:
    return demand_supply_summary(bridge, ["Store_Type"])


def demand_supply_abcxyz(bridge_with_classes: DataFrame) -> DataFrame:
    """Requires the bridge rows to carry the products' ABC and XYZ classes."""
    return demand_supply_summary(bridge_with_classes, ["ABC_Class", "XYZ_Class"])


def demand_supply_heatmap(bridge: DataFrame) -> DataFrame:
    """Category x store type cells in long form (never pivoted)."""
    g = with_demand_supply_gap(bridge).groupBy("Category", "Store_Type").agg(*_gap_aggregates())
    return g.select("Category", "Store_Type", "Avg_Gap", "Overbuy_Pct", "Underbuy_Pct")


# --------------------------------------------------------------------------
# Supplier diagnostics over the scorecard

SUMMARY_METRICS = ("PO_FillRate_Year", "PO_LT_Actual_Avg", "PO_LT_Planned_Avg", "PO_Pct_Late",
                   "Invoices_Pct_Late", "Payment_Delay_Days_Avg")

# (Metric label, scorecard column, comparison, threshold); comparisons are strict.
EXTRA_KPIS = (("FillRate_lt_0.95_Pct", "PO_FillRate_Year", "lt", 0.95),
              ("FillRate_gt_1.02_Pct", "PO_FillRate_Year", "gt", 1.02),
              ("PO_Pct_Late_gt_0.10_Share", "PO_Pct_Late", "gt", 0.10),
              ("Invoices_Pct_Late_gt_0.10_Share", "Invoices_Pct_Late", "gt", 0.10))

SUPPLIER_MEASURES = (("Avg_FillRate", "PO_FillRate_Year"), ("Avg_LT_Planned", "PO_LT_Planned_Avg"),
                     ("Avg_LT_Actual", "PO_LT_Actual_Avg"), ("Avg_PO_Pct_Late", "PO_Pct_Late"),
                     ("Avg_Invoices_Pct_Late", "Invoices_Pct_Late"),
                     ("Avg_Payment_Delay_Days", "Payment_Delay_Days_Avg"))


def supplier_overall_summary(scorecard: DataFrame) -> DataFrame:
    """count/mean/std/min/quartiles/max over supplier-years, per metric."""
    present = [m for m in SUMMARY_METRICS if m in scorecard.columns]
    # A row without a value for each metric, so that one without any values is listed too.
    named = scorecard.sparkSession.createDataFrame([(m, None) for m in SUMMARY_METRICS], "Metric string, value double")
    long_df = stack_metrics(scorecard, [], present).unionByName(named) if present else named
    return describe_values(long_df, ["Metric"]).select("Metric", *STAT_COLUMNS)


def supplier_overall_extra_kpi(scorecard: DataFrame) -> DataFrame:
    """Shares of supplier-years beyond fixed thresholds, as (Metric, Value)."""
    aggs = []
    for label, column, op, threshold in EXTRA_KPIS:
        v = nan_to_null(column)
        cond = v < threshold if op == "lt" else v > threshold
        aggs.append(share_of(cond).alias(label))
    wide = scorecard.agg(*aggs)
    # The labels contain dots, so they are quoted as column names.
    return wide.unpivot([], [F.col(f"`{k[0]}`") for k in EXTRA_KPIS], "Metric", "Value")


def supplier_summary(scorecard: DataFrame, by: str) -> DataFrame:
    """Supplier measures per group: distinct suppliers and years, PO count
    sum and unweighted means over supplier-years."""
    return scorecard.groupBy(by).agg(
        F.countDistinct("Supplier_ID").alias("Suppliers"), F.countDistinct("Year").alias("Years"),
        sum0("PO_Lines_Count").cast("long").alias("PO_Lines"),
        *[F.avg(nan_to_null(src)).alias(out) for out, src in SUPPLIER_MEASURES])


def supplier_by_region(scorecard: DataFrame) -> DataFrame:
    return in_reading_order(supplier_summary(scorecard, "Region"))


def supplier_by_category(scorecard: DataFrame) -> DataFrame:
    return in_reading_order(supplier_summary(scorecard, "Supplier_Category"))


def supplier_by_reliability_band(scorecard: DataFrame) -> DataFrame:
    banded = scorecard.withColumn("Reliability_Band", reliability_band("Reliability_Score"))
    return in_reading_order(supplier_summary(banded, "Reliability_Band"))


# --------------------------------------------------------------------------
# PO lead-time distributions

LEAD_TIME_METRICS = ("Lead_Time_Days_Planned", "Lead_Time_Days_Actual", "Delay_Days")


def describe_po_lead_times(fact_pos: DataFrame, calendar: DataFrame) -> DataFrame:
    """Exact distribution statistics per order year for planned, actual and
    delay (actual minus planned) lead times, over every PO line."""
    p = po_lines_with_year(fact_pos, calendar)
    planned = nan_to_null("Lead_Time_Days_Planned")
    actual = nan_to_null("Lead_Time_Days_Actual")
    p = p.select(F.col("Year").cast("int").alias("Year"), planned.alias("Lead_Time_Days_Planned"),
                 actual.alias("Lead_Time_Days_Actual"), (actual - planned).alias("Delay_Days"))
    long_df = stack_metrics(p, ["Year"], LEAD_TIME_METRICS)
    return describe_values(long_df, ["Year", "Metric"]).select("Year", "Metric", *STAT_COLUMNS)


def approx_lead_time_quantiles(fact_pos: DataFrame, calendar: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median, 90th and 99th percentile of actual lead time per supplier
    and order year from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per group and partition,
    so a supplier with a tenth of all lines costs no more memory than any
    other; with ``accuracy=1000`` the rank error is at most 0.1% of the
    group's lines, and groups of up to a few hundred lines are exact.
    """
    p = po_lines_with_year(fact_pos, calendar)
    v = nan_to_null("Lead_Time_Days_Actual")
    p = p.select("Supplier_ID", F.col("Year").cast("int").alias("Year"), v.alias("lt")).where(F.col("lt").isNotNull())
    q = F.percentile_approx("lt", [0.5, 0.9, 0.99], accuracy)
    g = p.groupBy("Supplier_ID", "Year").agg(F.count(F.lit(1)).alias("Lines"), q.alias("__q"))
    return g.select("Supplier_ID", "Year", "Lines", F.col("__q")[0].alias("P50"),
                    F.col("__q")[1].alias("P90"), F.col("__q")[2].alias("P99"))


def assortment_breadth(fact_sales: DataFrame, calendar: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct products sold (units > 0) per store and month.

    By default the count is exact: Spark plans a distinct count as a
    partial aggregation on (store, month, product) followed by a count, so
    it scales with the number of distinct triples, not lines.  Passing
    ``rsd`` switches to a HyperLogLog sketch with that relative error.
    """
    s = attach_calendar(fact_sales.select("Store_ID", "Product_ID", "Date_ID", "Units_Sold"),
                        calendar, "Date_ID", {"YearMonth": "YearMonth"})
    sold = F.when(nan_to_null("Units_Sold") > 0, F.col("Product_ID"))
    count = F.approx_count_distinct(sold, rsd) if rsd else F.countDistinct(sold)
    return s.groupBy("Store_ID", "YearMonth").agg(count.cast("long").alias("Products_Sold"))
