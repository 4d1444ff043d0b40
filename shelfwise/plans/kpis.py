"""Risk KPIs of the inventory, procurement and distribution dashboard.

Definitions (thresholds are parameters):

* A *position* is a product x store x month of the inventory mart.  Its
  stock is the largest non-missing closing stock and its sold units the
  largest non-missing units sold among the month's snapshot rows (repeated
  or re-sent rows describe the same month, so nothing is added up).
* Coverage = stock x days in the month / sold; null when sold is 0 or null.
* Active: stock > 0 or sold > 0.  Zero stock: active with stock null or <= 0.
  Low coverage: stock > 0 and coverage < 30 days.  Overstock: coverage >
  180 days, or stock > 0 with nothing sold.
* PO fill counts lines with both quantities known; over-delivery on one
  line never offsets a shortfall on another.
* Supplier risk is 100 x the mean of the available components (underfill,
  late lines, low reliability), each clamped to [0, 1].
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expressions import (is_true, nan_to_null, ratio_double, reliability_band,
                                             sum0)
from shelfwise.operators.lookups import attach_calendar
from shelfwise.operators.ranking import running_share
from shelfwise.plans.marts import invoice_lines_with_delay, po_lines_with_year

LOW_COVERAGE_DAYS = 30.0
OVERSTOCK_DAYS = 180.0
REVIEW_YEAR = 2025


def days_in_month(year_month: Column) -> Column:
    first = F.try_to_date(F.concat(year_month, F.lit("01")), "yyyyMMdd")
    return F.dayofmonth(F.last_day(first))


def inventory_positions(inventory: DataFrame) -> DataFrame:
    """Positions with stock, sold, coverage and the KPI flags."""
    pos = (inventory.where(F.col("YearMonth").isNotNull())
           .groupBy("Product_ID", "Store_ID", "YearMonth")
           .agg(F.max(nan_to_null("Stock_End")).alias("Stock"),
                F.max(nan_to_null("Units_Sold")).alias("Sold")))
    coverage = F.try_divide(F.col("Stock") * days_in_month(F.col("YearMonth")), F.col("Sold"))
    stock_pos = is_true(F.col("Stock") > 0)
    no_sales = F.col("Sold").isNull() | (F.col("Sold") == 0)
    return (pos.withColumn("Coverage", coverage.cast("double"))
            .withColumn("Active", stock_pos | is_true(F.col("Sold") > 0))
            .withColumn("Zero_Stock", F.col("Active") & ~stock_pos)
            .withColumn("Low_Coverage", F.col("Active") & stock_pos & is_true(F.col("Coverage") < LOW_COVERAGE_DAYS))
            .withColumn("Overstock", F.col("Active") & (is_true(F.col("Coverage") > OVERSTOCK_DAYS)
                                                        | (stock_pos & no_sales))))


def _monthly_share(positions: DataFrame, flag: str, count_name: str, share_name: str,
                   extra: list | None = None) -> DataFrame:
    g = positions.groupBy("YearMonth").agg(
        F.count_if("Active").alias("Active_Positions"), F.count_if(flag).alias(count_name), *(extra or []))
    g = g.where(F.col("Active_Positions") > 0)
    return g.withColumn(share_name, ratio_double(count_name, "Active_Positions"))


def zero_stock_share(positions: DataFrame) -> DataFrame:
    return _monthly_share(positions, "Zero_Stock", "Zero_Stock_Positions", "Zero_Stock_Share")


def low_coverage_share(positions: DataFrame) -> DataFrame:
    return _monthly_share(positions, "Low_Coverage", "Low_Coverage_Positions", "Low_Coverage_Share")


def overstock_share(positions: DataFrame) -> DataFrame:
    units = sum0(F.when(F.col("Overstock"), F.col("Stock"))).cast("double").alias("Overstock_Units")
    out = _monthly_share(positions, "Overstock", "Overstock_Positions", "Overstock_Share", [units])
    return out.select("YearMonth", "Active_Positions", "Overstock_Positions", "Overstock_Units",
                      "Overstock_Share")


def year_months(year: int) -> tuple[str, str]:
    return f"{year}01", f"{year}12"


def zero_stock_by_category(positions: DataFrame, dim_product: DataFrame, year: int = REVIEW_YEAR) -> DataFrame:
    lo, hi = year_months(year)
    p = positions.where(F.col("YearMonth").between(lo, hi))
    prod = dim_product.select(F.col("Product_ID").alias("__pid"), "Category")
    p = p.join(prod, F.col("Product_ID") == F.col("__pid"), "left")
    g = p.groupBy("Category").agg(F.count_if("Active").alias("Active_Positions"),
                                  F.count_if("Zero_Stock").alias("Zero_Stock_Positions"))
    return (g.where(F.col("Active_Positions") > 0)
            .withColumn("Zero_Stock_Share", ratio_double("Zero_Stock_Positions", "Active_Positions")))


def _coverage_band_totals(positions: DataFrame, *by: str) -> DataFrame:
    stock_pos = is_true(F.col("Stock") > 0)
    no_sales = F.col("Sold").isNull() | (F.col("Sold") == 0)
    band = (F.when(~stock_pos, F.lit("zero"))
            .when(no_sales | is_true(F.col("Coverage") > OVERSTOCK_DAYS), F.lit(">180"))
            .when(is_true(F.col("Coverage") < LOW_COVERAGE_DAYS), F.lit("<30"))
            .otherwise(F.lit("30-180")))
    g = (positions.where("Active").withColumn("Coverage_Band", band)
         .groupBy(*by, "Coverage_Band")
         .agg(F.count(F.lit(1)).alias("Positions"),
              sum0(F.when(stock_pos, F.col("Stock"))).cast("double").alias("Stock_Units")))
    # At most four rows per group, so the window costs nothing.
    total = F.sum("Positions").over(Window.partitionBy(*by))
    return g.withColumn("Share", ratio_double(F.col("Positions"), total))


def coverage_bands(positions: DataFrame) -> DataFrame:
    """Active positions and their stock in the bands zero, <30, 30-180, >180."""
    return _coverage_band_totals(positions)


def coverage_bands_by_store_type(positions: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Coverage bands per store type; positions of unknown stores have type null."""
    types = dim_store.select(F.col("Store_ID").alias("__sid"), "Store_Type")
    typed = positions.join(types, F.col("Store_ID") == F.col("__sid"), "left")
    return _coverage_band_totals(typed, "Store_Type")


def main_suppliers(fact_pos: DataFrame) -> DataFrame:
    """Each ordered product's supplier: the one with most orders for it, on a tie the smallest ID."""
    orders = (fact_pos.select("Product_ID", "Supplier_ID", "PO_ID").distinct()
              .groupBy("Product_ID", "Supplier_ID").agg(F.count("PO_ID").alias("_orders")))
    return orders.groupBy("Product_ID").agg(
        F.min_by("Supplier_ID", F.struct(-F.col("_orders"), "Supplier_ID")).alias("Supplier_ID"))


def stock_cover_by_supplier(positions: DataFrame, fact_pos: DataFrame) -> DataFrame:
    """Coverage bands per main supplier; products that were never ordered have supplier null."""
    suppliers = main_suppliers(fact_pos).withColumnRenamed("Product_ID", "__pid")
    supplied = positions.join(suppliers, F.col("Product_ID") == F.col("__pid"), "left")
    return _coverage_band_totals(supplied, "Supplier_ID")


def payment_delay_trend(fact_invoices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Mean payment delay and late invoices per invoice month.

    Lines are first combined per invoice, so distinct invoices are counted
    without a second pass over the lines.
    """
    lines = attach_calendar(invoice_lines_with_delay(fact_invoices, calendar), calendar, "Date_ID_Invoice",
                            {"YearMonth": "YearMonth"})
    invoices = lines.groupBy("YearMonth", "Invoice_ID").agg(
        F.count("Delay_Days").alias("__paid"), F.sum("Delay_Days").alias("__days"),
        F.count_if(F.col("Delay_Days") > 0).alias("__late"))
    months = invoices.groupBy("YearMonth").agg(
        F.count("Invoice_ID").alias("Invoices"), F.sum("__paid").alias("Paid_Lines"), F.sum("__days").alias("__days"),
        F.count_if((F.col("__late") > 0) & F.col("Invoice_ID").isNotNull()).alias("Late_Invoices"),
        F.sum("__late").alias("__late"))
    return months.select("YearMonth", "Invoices", "Paid_Lines",
                         ratio_double("__days", "Paid_Lines").alias("Payment_Delay_Days_Avg"), "Late_Invoices",
                         ratio_double("Late_Invoices", "Invoices").alias("Late_Invoice_Share"),
                         ratio_double("__late", "Invoices").alias("Invoices_Pct_Late"))


def lead_time_drift(fact_pos: DataFrame, calendar: DataFrame) -> DataFrame:
    """Mean actual minus planned lead time per supplier and quarter, with its change
    since the supplier's last quarter; the unknown quarter stands apart."""
    dated = attach_calendar(fact_pos, calendar, "Date_ID_PO", {"__year": "Year", "__month": "MonthNumber"})
    delay = nan_to_null("Lead_Time_Days_Actual") - nan_to_null("Lead_Time_Days_Planned")
    quarter = F.concat(F.col("__year").cast("string"), F.lit("Q"), F.ceil(F.col("__month") / 3).cast("string"))
    rows = (dated.select("Supplier_ID", quarter.alias("Quarter"), delay.alias("__delay")).where("__delay is not null")
            .groupBy("Supplier_ID", "Quarter")
            .agg(F.count(F.lit(1)).alias("PO_Lines"), F.avg("__delay").cast("double").alias("Delay_Days_Avg")))
    earlier = F.lag("Delay_Days_Avg").over(
        Window.partitionBy("Supplier_ID", F.col("Quarter").isNull()).orderBy("Quarter"))
    return rows.withColumn("Delay_Change", F.when(F.col("Quarter").isNotNull(), F.col("Delay_Days_Avg") - earlier))


def inventory_trend(positions: DataFrame) -> DataFrame:
    return positions.groupBy("YearMonth").agg(F.count(F.lit(1)).alias("Positions"),
                                              sum0("Stock").cast("double").alias("Stock_End_Total"))


def unit_cost_by_product(fact_sales: DataFrame, calendar: DataFrame, year: int = REVIEW_YEAR) -> DataFrame:
    """(net sales - gross profit) / units over the year's sale lines; null
    unless the units add up to a positive number."""
    s = attach_calendar(fact_sales.select("Product_ID", "Date_ID", "Units_Sold", "Net_Sales", "Gross_Profit"),
                        calendar, "Date_ID", {"__year": "Year"}).where(F.col("__year") == year)
    g = s.groupBy("Product_ID").agg(F.sum("Net_Sales").alias("__net"), F.sum("Gross_Profit").alias("__gp"),
                                    F.sum(nan_to_null("Units_Sold")).alias("__units"))
    cost = (F.coalesce(F.col("__net"), F.lit(0)) - F.coalesce(F.col("__gp"), F.lit(0))).cast("double")
    return g.select("Product_ID", F.when(F.col("__units") > 0, cost / F.col("__units")).alias("Unit_Cost"))


def capital_trapped(positions: DataFrame, unit_cost: DataFrame, dim_product: DataFrame,
                    year: int = REVIEW_YEAR) -> DataFrame:
    """Cost value of overstocked units in the year's last month, by category."""
    month = f"{year}12"
    over = positions.where((F.col("YearMonth") == month) & F.col("Overstock"))
    cost = unit_cost.withColumnRenamed("Product_ID", "__cpid")
    prod = dim_product.select(F.col("Product_ID").alias("__pid"), "Category")
    over = (over.join(cost, F.col("Product_ID") == F.col("__cpid"), "left")
            .join(prod, F.col("Product_ID") == F.col("__pid"), "left"))
    return over.groupBy("Category").agg(
        F.count(F.lit(1)).alias("Overstock_Positions"),
        sum0("Stock").cast("double").alias("Overstock_Units"),
        sum0(F.col("Stock") * F.col("Unit_Cost")).cast("double").alias("Capital_Trapped"))


# --------------------------------------------------------------------------
# Procurement

def counted_po_lines(fact_pos: DataFrame, calendar: DataFrame) -> DataFrame:
    """PO lines with both quantities known, with order year and underfill."""
    p = po_lines_with_year(fact_pos, calendar)
    ordered, received = nan_to_null("Order_Qty"), nan_to_null("Received_Qty")
    p = p.select("Supplier_ID", "Product_ID", F.col("Year").cast("int").alias("Year"),
                 ordered.alias("Ordered"), received.alias("Received"))
    p = p.where(F.col("Ordered").isNotNull() & F.col("Received").isNotNull())
    return p.withColumn("Underfill", F.greatest(F.col("Ordered") - F.col("Received"), F.lit(0.0)))


def _fill_aggregates() -> list:
    return [F.count(F.lit(1)).alias("PO_Lines"), F.sum("Ordered").alias("Ordered_Units"),
            F.sum("Received").alias("Received_Units"),
            ratio_double(F.sum("Received"), F.sum("Ordered")).alias("Fill_Rate"),
            F.sum("Underfill").alias("Underfilled_Units"),
            F.count_if(F.col("Received") < F.col("Ordered")).alias("Short_Lines"),
            ratio_double(F.count_if(F.col("Received") < F.col("Ordered")), F.count(F.lit(1)))
            .alias("Short_Line_Share")]


def po_fill_underfill(lines: DataFrame) -> DataFrame:
    return lines.groupBy("Year").agg(*_fill_aggregates())


def po_fill_underfill_by_subcategory(lines: DataFrame, dim_product: DataFrame, year: int = REVIEW_YEAR) -> DataFrame:
    prod = dim_product.select(F.col("Product_ID").alias("__pid"), "Subcategory")
    p = lines.where(F.col("Year") == year).join(prod, F.col("Product_ID") == F.col("__pid"), "left")
    return p.groupBy("Subcategory").agg(*_fill_aggregates())


def supplier_concentration(lines: DataFrame) -> DataFrame:
    """Each supplier's share and cumulative share of the year's underfill."""
    per = lines.groupBy("Year", "Supplier_ID").agg(F.sum("Underfill").alias("Underfilled_Units"))
    ranked = running_share(per, "Year", "Underfilled_Units", "Supplier_ID")
    return ranked.select("Year", "Supplier_ID", F.col("Rank").cast("int").alias("Rank"),
                         "Underfilled_Units", "Share", "Cumulative_Share")


def _clamp01(c: Column) -> Column:
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0)))


def supplier_risk_score(scorecard_by_rows: DataFrame) -> DataFrame:
    """Composite risk per supplier-year registration.

    Expects a scorecard whose ``PO_Lines_Count`` counts PO line rows, so the
    late component is late lines over lines.  Components that cannot be
    computed drop out of the mean instead of counting as zero risk.
    """
    under = _clamp01(1.0 - nan_to_null("PO_FillRate_Year"))
    late = _clamp01(ratio_double("PO_Late_Count", "PO_Lines_Count"))
    rel = _clamp01(1.0 - nan_to_null("Reliability_Score"))
    parts = [under, late, rel]
    n = reduce(lambda a, b: a + b, [F.when(p.isNotNull(), 1).otherwise(0) for p in parts])
    total = reduce(lambda a, b: a + b, [F.coalesce(p, F.lit(0.0)) for p in parts])
    score = F.when(n > 0, F.lit(100.0) * total / n)
    return scorecard_by_rows.select("Supplier_ID", "Year", "Supplier_Name", under.alias("Underfill_Risk"),
                                    late.alias("Late_Risk"), rel.alias("Reliability_Risk"),
                                    score.alias("Risk_Score"))


def high_risk_suppliers(risk: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` highest scores per year.

    ``row_number() <= n`` is planned with a per-partition group limit before
    the shuffle, so each year ships at most ``n`` rows per task.
    """
    w = Window.partitionBy("Year").orderBy(F.desc("Risk_Score"), F.asc("Supplier_ID"),
                                           F.col("Supplier_Name").asc_nulls_last())
    r = (risk.where(F.col("Risk_Score").isNotNull() & F.col("Year").isNotNull())
         .withColumn("Rank", F.row_number().over(w)).where(F.col("Rank") <= top_n))
    return r.select("Year", F.col("Rank").cast("int").alias("Rank"), "Supplier_ID", "Supplier_Name", "Risk_Score")


def reliability_delay_matrix(scorecard: DataFrame, year: int = REVIEW_YEAR) -> DataFrame:
    sc = scorecard.where(F.col("Year") == year)
    actual, planned = nan_to_null("PO_LT_Actual_Avg"), nan_to_null("PO_LT_Planned_Avg")
    delay = (F.when(actual.isNull() | planned.isNull(), F.lit("unknown"))
             .when(actual > planned, F.lit("late")).otherwise(F.lit("on_time")))
    return (sc.select("Supplier_ID", reliability_band("Reliability_Score").alias("Reliability_Band"),
                      delay.alias("Delay_Class"))
            .groupBy("Reliability_Band", "Delay_Class")
            .agg(F.countDistinct("Supplier_ID").alias("Suppliers")))


RATE_METRICS = ("PO_FillRate_Year", "PO_Pct_Late")
BUCKET_WIDTH_INVERSE = 20  # buckets are 1/20 = 0.05 wide
OVERFLOW_FROM = 1.2


def supplier_rate_distribution(scorecard: DataFrame) -> DataFrame:
    """Histogram of fill rate and late share in 0.05 buckets; values from
    1.2 share one overflow bucket and negative values the bucket below 0."""
    long_df = (scorecard.select(*[nan_to_null(m).alias(m) for m in RATE_METRICS])
               .unpivot([], list(RATE_METRICS), "Metric", "v").where(F.col("v").isNotNull()))
    k = F.floor(F.col("v") * F.lit(float(BUCKET_WIDTH_INVERSE)))
    overflow = (F.col("v") >= OVERFLOW_FROM) | (k >= int(OVERFLOW_FROM * BUCKET_WIDTH_INVERSE))
    k = F.when(F.col("v") < 0, F.lit(-1)).otherwise(k)
    low = F.when(overflow, F.lit(OVERFLOW_FROM)).otherwise(k / F.lit(float(BUCKET_WIDTH_INVERSE)))
    high = F.when(overflow, F.lit(None).cast("double")).otherwise((k + 1) / F.lit(float(BUCKET_WIDTH_INVERSE)))
    return (long_df.select("Metric", low.cast("double").alias("Bucket_Low"), high.cast("double").alias("Bucket_High"))
            .groupBy("Metric", "Bucket_Low", "Bucket_High").agg(F.count(F.lit(1)).alias("Supplier_Years")))


# --------------------------------------------------------------------------
# Distribution network

def transit_time(classified: DataFrame) -> DataFrame:
    """Mean transit days over individual movements by year and flow type."""
    return classified.groupBy(F.col("Year").cast("int").alias("Year"), "Flow_Type").agg(
        F.count(F.lit(1)).alias("Events"), F.count("transit_days_actual").alias("Transit_Events"),
        F.avg("transit_days_actual").alias("Transit_Days_Avg"),
        F.avg("transit_days_planned").alias("Planned_Days_Avg"))


def sla_breach(events_with_month: DataFrame, by: str = "YearMonth") -> DataFrame:
    """Late movements over movements with a known late flag."""
    return events_with_month.groupBy(by).agg(
        F.count(F.lit(1)).alias("Events"), F.count("Late_Flag").alias("Known_Events"),
        F.count_if(F.col("Late_Flag") == 1).alias("Late_Events"),
        ratio_double(F.count_if(F.col("Late_Flag") == 1), F.count("Late_Flag")).alias("SLA_Breach_Share"))


def destination_exposure(classified: DataFrame, store_types: DataFrame) -> DataFrame:
    late = classified.where(F.col("Late_Flag") == 1)
    g = late.groupBy(F.col("Year").cast("int").alias("Year"), "to_store_id").agg(
        F.count(F.lit(1)).alias("Late_Events"), sum0("units_moved").cast("double").alias("Late_Units"))
    # Destinations per year are bounded by the store list, so the yearly
    # total is a small window.
    total = F.sum("Late_Units").over(Window.partitionBy("Year"))
    g = g.withColumn("Late_Units_Share", ratio_double(F.col("Late_Units"), total))
    st = store_types.select(F.col("Store_ID").alias("__sid"), "Store_Type")
    g = g.join(st, F.col("to_store_id") == F.col("__sid"), "left")
    return g.select("Year", "to_store_id", "Store_Type", "Late_Events", "Late_Units", "Late_Units_Share")


def dc_throughput(classified: DataFrame, roles: DataFrame) -> DataFrame:
    """Inbound and outbound movements and units per DC and month.

    Each movement is emitted once per end (destination as inbound, origin as
    outbound) and matched against the DC list, so a DC-to-DC movement counts
    for both DCs in one pass over the feed.
    """
    ends = classified.select(
        "YearMonth", "units_moved", "Late_Flag",
        F.explode(F.array(F.struct(F.col("to_store_id").alias("id"), F.lit(True).alias("inbound")),
                          F.struct(F.col("from_store_id").alias("id"), F.lit(False).alias("inbound"))))
        .alias("__end"))
    ends = ends.select("YearMonth", "units_moved", "Late_Flag", F.col("__end.id").alias("DC_ID"),
                       F.col("__end.inbound").alias("Inbound"))
    dcs = roles.where(F.col("Is_DC") == 1).select(F.col("Store_ID").alias("__dc"))
    ends = ends.join(dcs, F.col("DC_ID") == F.col("__dc"), "inner")
    return ends.groupBy("DC_ID", "YearMonth").agg(
        F.count_if("Inbound").alias("Inbound_Events"),
        sum0(F.when(F.col("Inbound"), F.col("units_moved"))).cast("double").alias("Inbound_Units"),
        F.count_if(~F.col("Inbound")).alias("Outbound_Events"),
        sum0(F.when(~F.col("Inbound"), F.col("units_moved"))).cast("double").alias("Outbound_Units"),
        F.avg("Late_Flag").alias("Late_Share"))


LATE_REPORT_DAYS = 2


def late_reported_events(events: DataFrame, calendar: DataFrame, min_lag_days: int = LATE_REPORT_DAYS) -> DataFrame:
    """Movements reported by the carrier ``min_lag_days`` or more after they happened."""
    ev = attach_calendar(events.select("date_id_event", "recorded_at"), calendar, "date_id_event",
                         {"YearMonth": "YearMonth", "__event_date": "Date"})
    ev = ev.where(F.col("__event_date").isNotNull())
    lag = F.datediff(F.to_date(F.col("recorded_at")), F.col("__event_date"))
    ev = ev.withColumn("__lag", lag)
    return ev.groupBy("YearMonth").agg(
        F.count(F.lit(1)).alias("Events"), F.count_if(F.col("__lag") >= min_lag_days).alias("Late_Reported"),
        ratio_double(F.count_if(F.col("__lag") >= min_lag_days), F.count(F.lit(1))).alias("Late_Reported_Share"),
        F.max("__lag").cast("int").alias("Max_Lag_Days"))


# --------------------------------------------------------------------------
# Board snapshot

def executive_overview(capital: DataFrame, positions: DataFrame, fill: DataFrame, classified: DataFrame,
                       year: int = REVIEW_YEAR) -> DataFrame:
    """One row for the review year; components without data are null.

    Each component is a one-row aggregate keyed by the year; they are
    stacked and collapsed by key rather than cross-joined.
    """
    lo, hi = year_months(year)
    y = F.lit(year).cast("int").alias("Year")
    parts = [
        capital.agg(F.sum("Capital_Trapped").cast("double").alias("Capital_Trapped")).select(y, "*"),
        positions.where(F.col("YearMonth").between(lo, hi))
        .agg(ratio_double(F.count_if("Zero_Stock"), F.count_if("Active")).alias("Zero_Stock_Share")).select(y, "*"),
        fill.where(F.col("Year") == year).agg(F.max("Fill_Rate").alias("PO_Fill_Rate")).select(y, "*"),
        classified.where(F.col("Year") == year)
        .agg(ratio_double(F.count_if(F.col("Late_Flag") == 1), F.count("Late_Flag")).alias("SLA_Breach_Share"))
        .select(y, "*"),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    cols = ("Capital_Trapped", "Zero_Stock_Share", "PO_Fill_Rate", "SLA_Breach_Share")
    return stacked.groupBy("Year").agg(*[F.max(c).alias(c) for c in cols])


def kpi_signoff_sheet(capital: DataFrame, positions: DataFrame, lines: DataFrame, concentration: DataFrame,
                      classified: DataFrame, year: int = REVIEW_YEAR, top_n: int = 10) -> DataFrame:
    """The board KPIs of the review year in long form (KPI, Year, Value),
    for comparing a migrated dashboard line by line.

    Every value follows this module's definitions; each is a one-row
    aggregate, and the rows are stacked (no joins).  A KPI without data has
    a null value but keeps its row.
    """
    lo, hi = year_months(year)
    pos = positions.where(F.col("YearMonth").between(lo, hi))
    fill = lines.where(F.col("Year") == year)
    events = classified.where(F.col("Year") == year)
    values = [
        ("Capital_Trapped", capital.agg(F.sum("Capital_Trapped").cast("double"))),
        ("Zero_Stock_Share", pos.agg(ratio_double(F.count_if("Zero_Stock"), F.count_if("Active")))),
        ("Low_Coverage_Share", pos.agg(ratio_double(F.count_if("Low_Coverage"), F.count_if("Active")))),
        ("Overstock_Share", pos.agg(ratio_double(F.count_if("Overstock"), F.count_if("Active")))),
        ("PO_Fill_Rate", fill.agg(ratio_double(F.sum("Received"), F.sum("Ordered")))),
        ("Underfilled_Units", fill.agg(F.sum("Underfill").cast("double"))),
        ("Short_Line_Share", fill.agg(ratio_double(F.count_if(F.col("Received") < F.col("Ordered")),
                                                   F.count(F.lit(1))))),
        (f"Top{top_n}_Supplier_Underfill_Share",
         concentration.where((F.col("Year") == year) & (F.col("Rank") <= top_n))
         .agg(F.max("Cumulative_Share").cast("double"))),
        ("SLA_Breach_Share", events.agg(ratio_double(F.count_if(F.col("Late_Flag") == 1), F.count("Late_Flag")))),
    ]
    rows = [df.select(F.lit(name).alias("KPI"), F.lit(year).cast("int").alias("Year"),
                      F.col(df.columns[0]).cast("double").alias("Value")) for name, df in values]
    return reduce(lambda a, b: a.unionByName(b), rows)
