"""Planning tables: demand forecast, stock rebalancing, supplier dependency and
matching invoices with orders and receipts before payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expressions import MONEY, is_true, nan_to_null, ratio_double, sum0
from shelfwise.operators.lookups import attach_calendar
from shelfwise.plans.kpis import LOW_COVERAGE_DAYS, OVERSTOCK_DAYS, REVIEW_YEAR, days_in_month, year_months


def demand_forecast(positions: DataFrame, year: int = REVIEW_YEAR) -> DataFrame:
    """Expected demand per product and store: next month, and a backtest over ``year``.

    The expectation is the mean demand of all earlier months that have one, so a row
    depends on nothing from its own month on.  A window holds one position's months.
    """
    months = Window.partitionBy("Product_ID", "Store_ID").orderBy("YearMonth")
    mean = lambda last: F.greatest(F.lit(0.0), F.avg("Sold").over(months.rowsBetween(Window.unboundedPreceding, last)))
    demand = positions.where(F.col("Sold").isNotNull()).select("Product_ID", "Store_ID", "YearMonth", "Sold")
    latest = demand.agg(F.max("YearMonth").alias("_latest"))
    known = (demand.withColumn("_before", mean(-1)).withColumn("_upto", mean(0))
             .withColumn("_earlier", F.count("*").over(months.rowsBetween(Window.unboundedPreceding, -1)))
             .crossJoin(F.broadcast(latest)))  # one row
    following = F.date_format(F.add_months(F.to_date(F.concat("YearMonth", F.lit("01")), "yyyyMMdd"), 1), "yyyyMM")
    row = lambda month, actual, forecast: F.struct(
        month.alias("YearMonth"), actual.alias("Actual_Units"), forecast.alias("Forecast_Units"))
    tested = F.col("YearMonth").between(*year_months(year)) & (F.col("_earlier") > 0)
    rows = F.array_compact(F.array(
        F.when(tested, row(F.col("YearMonth"), F.col("Sold"), F.col("_before"))),
        F.when(F.col("YearMonth") == F.col("_latest"), row(following, F.lit(None).cast("double"), F.col("_upto")))))
    return known.select("Product_ID", "Store_ID", F.inline(rows))


def stock_rebalancing_plan(positions: DataFrame) -> DataFrame:
    """Whole units that overstocked stores send to stores about to run out, per month and product.

    Givers queue by surplus and takers by need, and the first in each queue trade.
    Laid end to end, both queues cut the traded units at their own places; between
    two neighbouring cuts one giver serves one taker.  So the plan never pairs all
    stores, and a window holds no more than a product's stores.
    """
    sold, stock = F.coalesce("Sold", F.lit(0.0)), F.greatest(F.coalesce("Stock", F.lit(0.0)), F.lit(0.0))
    days = days_in_month(F.col("YearMonth"))
    short = (F.col("Sold") > 0) & ((stock == 0) | is_true(F.col("Coverage") < LOW_COVERAGE_DAYS))
    sides = positions.select(
        "YearMonth", "Product_ID", F.struct("Store_ID").alias("_store"), F.col("Overstock").alias("_gives"),
        F.when(F.col("Overstock"), F.floor(F.col("Stock") - OVERSTOCK_DAYS * sold / days))
        .when(short, F.ceil(LOW_COVERAGE_DAYS * sold / days - stock)).alias("_units")).where("_units > 0")
    group = ("YearMonth", "Product_ID")
    queue = Window.partitionBy(*group, "_gives").orderBy(F.desc("_units"), "_store")
    cuts = sides.withColumn("_end", F.sum("_units").over(queue.rowsBetween(Window.unboundedPreceding, 0)))
    along = Window.partitionBy(*group).orderBy("_end")
    ahead = along.rowsBetween(0, Window.unboundedFollowing)
    at_cut = lambda gives: F.first(F.when(F.col("_gives") == gives, F.col("_store")), ignorenulls=True).over(ahead)
    return (cuts.select(*group, at_cut(True).alias("_from"), at_cut(False).alias("_to"),
                        (F.col("_end") - F.lag("_end", 1, 0).over(along)).cast("double").alias("Units"))
            .where("_from is not null and _to is not null and Units > 0")
            .select(*group, F.col("_from.Store_ID").alias("From_Store_ID"), F.col("_to.Store_ID").alias("To_Store_ID"),
                    "Units"))


def supplier_dependency(fact_pos: DataFrame, fact_sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per supplier and year: delivered products, those nobody else delivered, and the revenue on them.

    Both facts shrink to one row per product and year before they meet.
    """
    delivered = (attach_calendar(fact_pos.where(nan_to_null("Received_Qty") > 0), calendar, "Date_ID_PO", {"Year": "Year"})
                 .select("Supplier_ID", "Product_ID", "Year").distinct())
    sole = (delivered.where(F.col("Product_ID").isNotNull()).groupBy("Product_ID", "Year")
            .agg(F.count("*").alias("_suppliers"), F.max("Supplier_ID").alias("Supplier_ID")).where("_suppliers = 1"))
    sales = (attach_calendar(fact_sales, calendar, "Date_ID", {"Year": "Year"}).groupBy("Product_ID", "Year")
             .agg(F.sum("Net_Sales").cast(MONEY).alias("_net"))
             .select(F.col("Product_ID").alias("_product"), F.col("Year").alias("_year"), "_net"))
    earned = sole.join(sales, (F.col("Product_ID") == F.col("_product")) & F.col("Year").eqNullSafe(F.col("_year")), "left")
    counted = F.col("Product_ID").isNotNull().cast("long")
    none = F.lit(0).cast("long")
    stacked = (delivered.select("Supplier_ID", "Year", counted.alias("_all"), none.alias("_sole"),
                                F.lit(None).cast(MONEY).alias("_net"))
               .unionByName(earned.select("Supplier_ID", "Year", none.alias("_all"), F.lit(1).cast("long").alias("_sole"), "_net")))
    total = sales.groupBy("_year").agg(F.sum("_net").alias("_total"))
    return (stacked.groupBy("Supplier_ID", "Year")
            .agg(F.sum("_all").alias("Products"), F.sum("_sole").alias("Sole_Products"),
                 sum0("_net").cast(MONEY).alias("Sole_Net_Sales"))
            .join(total, F.col("Year").eqNullSafe(F.col("_year")), "left")
            .select("Supplier_ID", "Year", "Products", "Sole_Products", "Sole_Net_Sales",
                    ratio_double("Sole_Net_Sales", "_total").alias("Sales_Share")))


def invoice_three_way_match(fact_invoices: DataFrame, fact_pos: DataFrame) -> DataFrame:
    """Each invoice line with the first reason not to pay it, or ``matched``.

    Invoices without an order are set apart first: their null link would gather
    them in one task.  A PO line has few suppliers, so their set stays small.
    """
    link, line = ["PO_ID", "PO_Line_ID"], ["Invoice_ID", "PO_ID", "PO_Line_ID"]
    linked = F.col("PO_ID").isNotNull() & F.col("PO_Line_ID").isNotNull()
    sums = (F.count("*").alias("Invoice_Lines"), sum0("Invoiced_Amount").cast(MONEY).alias("Invoiced_Amount"))
    unlinked = fact_invoices.where(~linked).groupBy(*line).agg(*sums).withColumn("Match_Status", F.lit("no_po"))
    billed = fact_invoices.where(linked).groupBy(*line).agg(*sums, F.collect_set("Supplier_ID").alias("_named"))
    bills = billed.groupBy(*link).agg(F.count("*").alias("_invoices"))
    orders = fact_pos.where(linked).groupBy(*link).agg(
        F.collect_set("Supplier_ID").alias("_suppliers"),
        F.bool_or(is_true(nan_to_null("Received_Qty") > 0)).alias("_received"))
    status = (F.when(F.col("_received").isNull(), "unknown_line")
              .when(F.size(F.array_except("_named", "_suppliers")) > 0, "other_supplier")
              .when(~F.col("_received"), "not_received")
              .when((F.col("Invoice_Lines") > 1) | (F.col("_invoices") > 1), "billed_again")
              .otherwise("matched"))
    matched = billed.join(bills, link).join(orders, link, "left").withColumn("Match_Status", status)
    return matched.select(*unlinked.columns).unionByName(unlinked)
