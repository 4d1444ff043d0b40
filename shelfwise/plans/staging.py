"""Row-level staging views: typed PO lines, invoice payment status, calendar
months, stock balance per snapshot row, bridge rows with their gap, and
suppliers with their reliability band.  One output row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expressions import (is_true, nan_to_null, normalize_flag, reliability_band,
                                             safe_ratio, truthy_flag, year_month_label)
from shelfwise.plans.marts import invoice_lines_with_delay, po_lines_with_year


def po_lines_typed(fact_pos: DataFrame, calendar: DataFrame) -> DataFrame:
    """PO lines with order year and both late flags read the same way.

    ``Late_Flag`` is three-valued (unrecognised text is null);
    ``Late_PO_Flag`` is two-valued (anything but a true token is 0), so
    ``Flags_Agree`` is null exactly when the line's own flag is unreadable.
    """
    p = po_lines_with_year(fact_pos, calendar)
    late = normalize_flag("Is_Late")
    late_po = truthy_flag("Is_Late_PO")
    return p.select("PO_ID", "PO_Line_ID", "Supplier_ID", "Product_ID", "Store_ID",
                    F.col("Year").cast("int").alias("Year"),
                    *[nan_to_null(c).alias(c) for c in ("Order_Qty", "Received_Qty",
                                                        "Lead_Time_Days_Planned", "Lead_Time_Days_Actual")],
                    late.alias("Late_Flag"), late_po.alias("Late_PO_Flag"),
                    (late == late_po).alias("Flags_Agree"))


def invoice_payment_status(fact_invoices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per invoice line: delay from the calendar dates, unpaid and late
    status, and whether the stored delay and late flag agree."""
    inv = invoice_lines_with_delay(fact_invoices, calendar)
    stored = nan_to_null("Payment_Delay_Days")
    return inv.select("Invoice_ID", "Supplier_ID", "PO_ID", "PO_Line_ID",
                      F.col("Delay_Days").cast("int").alias("Delay_Days"),
                      F.col("Paid_Date").isNull().alias("Is_Unpaid"),
                      is_true(F.col("Delay_Days") > 0).alias("Is_Late"),
                      (stored == F.col("Delay_Days").cast("double")).alias("Stored_Delay_Agrees"),
                      normalize_flag("Is_Invoice_Late").alias("Stored_Late_Flag"))


def calendar_months(dim_date: DataFrame) -> DataFrame:
    """Months of the calendar with their computed label and day span, and
    whether every stored label of the month matches the computed one."""
    label = year_month_label("Year", "MonthNumber")
    d = dim_date.where(F.col("Year").isNotNull() & F.col("MonthNumber").isNotNull())
    months = (d.groupBy(F.col("Year").cast("int").alias("Year"),
                        F.col("MonthNumber").cast("int").alias("MonthNumber"))
              .agg(F.count(F.lit(1)).alias("Days"),
                   F.min("Date").alias("First_Date"), F.max("Date").alias("Last_Date"),
                   F.bool_and(is_true(F.col("YearMonth") == label)).alias("Stored_Agrees")))
    return months.select("Year", "MonthNumber", year_month_label("Year", "MonthNumber").alias("YearMonth"),
                         "Days", "First_Date", "Last_Date", "Stored_Agrees")


def stock_theoretical(df: DataFrame) -> F.Column:
    return (F.col("Stock_Begin") - F.col("Units_Sold") + F.col("Units_Replenished")
            + F.col("Units_Returned_Resellable") - F.col("Units_Shrinkage"))


def stock_balance_rows(inventory: DataFrame) -> DataFrame:
    """Each inventory mart row with its theoretical closing stock, the
    difference to the booked closing stock and a balanced flag."""
    theo = stock_theoretical(inventory)
    diff = theo - F.col("Stock_End")
    return inventory.select("Date_ID", "Product_ID", "Store_ID", "Stock_End",
                            theo.alias("Stock_Theoretical"), diff.alias("Stock_Diff"),
                            is_true(F.bround(diff, 6) == 0).alias("Balanced"))


def with_demand_supply_gap(bridge: DataFrame) -> DataFrame:
    """Adds gap, replenishment-to-sales ratio and over-/under-buy flags.

    A null gap sets neither flag, so such rows still count in the shares'
    denominators.
    """
    gap = F.col("Units_Replenished_Month") - F.col("Units_Sold_Month")
    return (bridge.withColumn("Demand_Supply_Gap", gap)
            .withColumn("Repl_Sales_Ratio", safe_ratio("Units_Replenished_Month", "Units_Sold_Month"))
            .withColumn("Overbuy_Flag", is_true(F.col("Demand_Supply_Gap") > 0))
            .withColumn("Underbuy_Flag", is_true(F.col("Demand_Supply_Gap") < 0)))


def bridge_gap_rows(bridge: DataFrame) -> DataFrame:
    return with_demand_supply_gap(bridge).select(
        "Product_ID", "Store_ID", "YearMonth", "Demand_Supply_Gap", "Repl_Sales_Ratio",
        "Overbuy_Flag", "Underbuy_Flag")


def supplier_reliability_bands(dim_supplier: DataFrame) -> DataFrame:
    """Every supplier registration with its reliability band."""
    score = nan_to_null("Reliability_Score")
    return dim_supplier.select("Supplier_ID", "Supplier_Name", score.alias("Reliability_Score"),
                               reliability_band(score).alias("Reliability_Band"))
