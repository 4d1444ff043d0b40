"""Following up on risks: contract penalties of suppliers and a rolling risk sheet per store."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expressions import nan_to_null, ratio_double
from shelfwise.operators.lookups import attach_calendar, attach_tier

# (from this many days of delay on, share of the line's value), as agreed with suppliers.
PENALTY_TIERS = ((1, Decimal("0.02")), (4, Decimal("0.05")), (8, Decimal("0.10")))


def delay_penalties(fact_pos: DataFrame, fact_invoices: DataFrame, calendar: DataFrame,
                    tiers: Sequence[tuple[int, Decimal]] = PENALTY_TIERS) -> DataFrame:
    """The penalty of every PO line that came late and was invoiced.

    A line sent several times counts with its longest known delay, and a copied invoice
    row counts once.  ``tiers`` holds the first day of each tier and its rate; a delay
    before the first tier costs nothing.
    """
    line = ["Supplier_ID", "PO_ID", "PO_Line_ID"]
    dated = attach_calendar(fact_pos.select(*line, "Date_ID_ActualArrival", "Date_ID_ExpectedArrival"), calendar,
                            "Date_ID_ActualArrival", {"Arrived": "Date"})
    dated = attach_calendar(dated, calendar, "Date_ID_ExpectedArrival", {"Expected": "Date"})
    late = (dated.groupBy(*line).agg(F.max(F.datediff("Arrived", "Expected")).alias("Delay_Days"))
            .where(F.col("Delay_Days") > 0))
    value = (fact_invoices.distinct().groupBy(*line).agg(F.sum("Invoiced_Amount").cast("decimal(28,2)").alias("Line_Value"))
             .where(F.col("Line_Value") > 0))
    rated = attach_tier(late.join(value, line), "Delay_Days", late.sparkSession.createDataFrame(
        list(tiers), "First_Day int, Penalty_Rate decimal(4,2)"), "First_Day")
    rate = F.coalesce("Penalty_Rate", F.lit(0)).cast("decimal(4,2)")
    return rated.select(*line, "Delay_Days", "Line_Value", rate.alias("Penalty_Rate"),
                        (F.col("Line_Value") * rate).cast("decimal(28,4)").alias("Penalty"))


# -- rolling risk sheet --------------------------------------------------------------

MONTHS = 12
COUNTED = ("Active", "Zero", "Ordered", "Received", "Known", "Late")


def month_number(label: Column) -> Column:
    """Months since year 0 of a ``YYYYMM`` label, so that neighbouring months differ by 1."""
    number = label.cast("int")
    return F.floor(number / 100).cast("int") * 12 + number % 100 - 1


def monthly_store_measures(positions: DataFrame, fact_pos: DataFrame, events: DataFrame, fact_sales: DataFrame,
                           calendar: DataFrame) -> DataFrame:
    """Per store and month what the rolling sheet adds up, and a sketch of the products sold.

    Sketches merge, so one stored month serves every window that covers it.
    """
    month = {"YearMonth": "YearMonth"}
    count = lambda condition, name: F.count_if(condition).cast("double").alias(name)
    stock = positions.groupBy("Store_ID", "YearMonth").agg(count(F.col("Active"), "Active"), count(F.col("Zero_Stock"), "Zero"))
    lines = attach_calendar(fact_pos.select("Store_ID", "Date_ID_PO", nan_to_null("Order_Qty").alias("Ordered"),
                                            nan_to_null("Received_Qty").alias("Received")), calendar, "Date_ID_PO", month)
    filled = (lines.where("Ordered is not null and Received is not null").groupBy("Store_ID", "YearMonth")
              .agg(F.sum("Ordered").alias("Ordered"), F.sum("Received").alias("Received")))
    moved = attach_calendar(events, calendar, "date_id_event", month).groupBy(F.col("to_store_id").alias("Store_ID"), "YearMonth").agg(
        count(F.col("Late_Flag").isNotNull(), "Known"), count(F.col("Late_Flag") == 1, "Late"))
    sold = attach_calendar(fact_sales.where(nan_to_null("Units_Sold") > 0).select("Store_ID", "Product_ID", "Date_ID"),
                           calendar, "Date_ID", month)
    breadth = sold.groupBy("Store_ID", "YearMonth").agg(F.hll_sketch_agg("Product_ID", 14).alias("Products"))
    stacked = stock
    for part in (filled, moved, breadth):
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return stacked.where("Store_ID is not null and YearMonth is not null")


def rolling_store_sheet(monthly: DataFrame, dim_store: DataFrame, calendar: DataFrame, months: int = MONTHS) -> DataFrame:
    """Risk measures per store over the ``months`` calendar months up to each month.

    Counts are pooled, shares never averaged.  Each month is added to the windows that
    cover it, so a store's history is never sorted or held in one task.  Product numbers
    are estimates with a standard error below 1%.
    """
    labels = [r.YearMonth for r in calendar.select("YearMonth").where("YearMonth is not null").distinct().collect()]
    every = dim_store.select("Store_ID", F.explode(F.array(*map(F.lit, sorted(labels)))).alias("YearMonth"))
    first = month_number(F.col("YearMonth"))
    windows = monthly.select("Store_ID", F.explode(F.sequence(first, first + months - 1)).alias("_month"), *COUNTED, "Products")
    listed = every.select("Store_ID", first.alias("_month"), "YearMonth")
    pooled = (windows.unionByName(listed, allowMissingColumns=True).groupBy("Store_ID", "_month")
              .agg(F.max("YearMonth").alias("YearMonth"), *[F.sum(c).alias(c) for c in COUNTED],
                   F.hll_union_agg("Products").alias("Products")).where("YearMonth is not null"))
    return pooled.select("Store_ID", "YearMonth", ratio_double("Zero", "Active").alias("Zero_Stock_Share"),
                         ratio_double("Received", "Ordered").alias("PO_Fill_Rate"),
                         ratio_double("Late", "Known").alias("SLA_Breach_Share"),
                         F.coalesce(F.hll_sketch_estimate("Products"), F.lit(0)).alias("Products_Sold"))


#: DuckDB SQL for :func:`rolling_store_sheet` with exact product numbers.
ROLLING_SHEET_SQL = """
-- uses: inventory_positions, logistics_events_typed, calendar_months
WITH months AS (SELECT DISTINCT YearMonth, left(YearMonth, 4)::INT * 12 + right(YearMonth, 2)::INT AS n
                FROM (SELECT printf('%04d%02d', "Year", MonthNumber) AS YearMonth FROM dim_date WHERE "Year" IS NOT NULL)),
days AS (SELECT Date_ID, "Year" * 12 + MonthNumber AS n FROM dim_date WHERE "Year" IS NOT NULL),
stock AS (SELECT Store_ID, m.n, count(*) FILTER (Active) AS active, count(*) FILTER (Zero_Stock) AS zero
          FROM inventory_positions JOIN months m USING (YearMonth) GROUP BY ALL),
filled AS (SELECT Store_ID, d.n, sum(Order_Qty) AS ordered, sum(Received_Qty) AS received FROM fact_purchase_orders
           JOIN days d ON Date_ID_PO = Date_ID WHERE NOT isnan(Order_Qty) AND NOT isnan(Received_Qty) GROUP BY ALL),
moved AS (SELECT to_store_id AS Store_ID, m.n, count(Late_Flag) AS known, sum(Late_Flag) AS late
          FROM logistics_events_typed JOIN months m USING (YearMonth) GROUP BY ALL),
sold AS (SELECT DISTINCT Store_ID, d.n, Product_ID FROM fact_sales JOIN days d USING (Date_ID)
         WHERE Units_Sold > 0 AND NOT isnan(Units_Sold))
SELECT s.Store_ID, m.YearMonth,
       (SELECT sum(zero) / nullif(sum(active), 0) FROM stock x WHERE x.Store_ID = s.Store_ID AND x.n BETWEEN m.n - 11 AND m.n),
       (SELECT sum(received) / nullif(sum(ordered), 0) FROM filled x WHERE x.Store_ID = s.Store_ID AND x.n BETWEEN m.n - 11 AND m.n),
       (SELECT sum(late) / nullif(sum(known), 0) FROM moved x WHERE x.Store_ID = s.Store_ID AND x.n BETWEEN m.n - 11 AND m.n),
       (SELECT count(DISTINCT Product_ID) FROM sold x WHERE x.Store_ID = s.Store_ID AND x.n BETWEEN m.n - 11 AND m.n)
FROM dim_store s, months m
"""
