"""The marts: product x store x month bridge, supplier x year scorecard,
distribution lanes x month, and the monthly inventory mart.

Every function takes DataFrames and returns a DataFrame; nothing here runs a
Spark action.  Calendar and store lookups are passed in already prepared
(see :mod:`shelfwise.plans.context`) so one job hints a broadcast once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expressions import (MONEY, classify_flow, nan_to_null, normalize_flag,
                                             number_from_text, ratio_double, sum0)
from shelfwise.operators.lookups import attach_calendar, attach_endpoint_roles
from shelfwise.sources.contracts import resolve_column

GRAIN = ("Product_ID", "Store_ID", "YearMonth")

# (output column, aggregate, source column) for each fact feeding the bridge.
SALES_MEASURES = (("Units_Sold_Month", "sum", "Units_Sold"),
                  ("Net_Sales_Month", "sum", "Net_Sales"),
                  ("Gross_Profit_Month", "sum", "Gross_Profit"))
RETURNS_MEASURES = (("Return_Qty_Month", "sum", "Return_Qty"),)
INVENTORY_MEASURES = (("Units_Replenished_Month", "sum", "Units_Replenished"),
                      ("Units_Shrinkage_Month", "sum", "Units_Shrinkage"),
                      ("Stock_End_Month", "max", "Stock_End"))
PO_MEASURES = (("PO_Qty_Ordered_Month", "sum", "Order_Qty"),
               ("PO_Qty_Received_Month", "sum", "Received_Qty"),
               ("PO_LT_Actual_Avg", "avg", "Lead_Time_Days_Actual"))
MONEY_COLUMNS = {"Net_Sales_Month", "Gross_Profit_Month", "Invoiced_Amount_Year"}

PRODUCT_ATTRIBUTES = ("Brand", "Category", "Subcategory", "Price_Band", "Lifecycle_Flag")
STORE_ATTRIBUTES = ("Store_Type", "Country", "Region")
BRIDGE_COLUMNS = (GRAIN + tuple(m[0] for m in SALES_MEASURES + RETURNS_MEASURES + INVENTORY_MEASURES
                                + PO_MEASURES) + PRODUCT_ATTRIBUTES + STORE_ATTRIBUTES)


def _prepared(df: DataFrame, name: str) -> Column:
    """A measure column with NaN made null (decimals pass through)."""
    dtype = dict(df.dtypes)[name]
    return F.col(name) if dtype.startswith("decimal") else nan_to_null(name)


def _aggregate(kind: str, out: str, value: Column) -> Column:
    if kind == "sum":
        expr = sum0(value)
    elif kind == "max":
        expr = F.max(value)
    else:
        expr = F.avg(value)
    return expr.cast(MONEY if out in MONEY_COLUMNS else "double")


def _monthly(fact: DataFrame, calendar: DataFrame, date_key: str, measures) -> DataFrame:
    rows = fact.select("Product_ID", "Store_ID", date_key,
                       *[_prepared(fact, src).alias(out) for out, _, src in measures])
    rows = attach_calendar(rows, calendar, date_key, {"YearMonth": "YearMonth"})
    return rows.groupBy(*GRAIN).agg(*[_aggregate(kind, out, F.col(out)).alias(out)
                                      for out, kind, _ in measures])


def sales_monthly(fact_sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Units, net sales and gross profit per product, store and sale month."""
    return _monthly(fact_sales, calendar, "Date_ID", SALES_MEASURES)


def returns_monthly(fact_returns: DataFrame, calendar: DataFrame) -> DataFrame:
    """Returned quantity per product, store and month of the return itself."""
    return _monthly(fact_returns, calendar, "Date_ID_Return", RETURNS_MEASURES)


def inventory_monthly(fact_inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Replenishment and shrinkage sums and the largest month-end stock."""
    return _monthly(fact_inventory, calendar, "Date_ID", INVENTORY_MEASURES)


def po_monthly(fact_pos: DataFrame, calendar: DataFrame) -> DataFrame:
    """PO units and mean actual lead time per product, destination and arrival month."""
    return _monthly(fact_pos, calendar, "Date_ID_ActualArrival", PO_MEASURES)


#: What each fact adds to the bridge: its month key and its measures.
BRIDGE_FACTS = (("fact_sales", "Date_ID", SALES_MEASURES),
                ("fact_returns", "Date_ID_Return", RETURNS_MEASURES),
                ("fact_inventory_snapshot", "Date_ID", INVENTORY_MEASURES),
                ("fact_purchase_orders", "Date_ID_ActualArrival", PO_MEASURES))


def stacked_facts(facts: Sequence[DataFrame], calendar: DataFrame) -> DataFrame:
    """The rows of the four facts in :data:`BRIDGE_FACTS`, one below the other, each with the
    number of its fact, its month and its measures."""
    parts = []
    for tag, (fact, (_, key, measures)) in enumerate(zip(facts, BRIDGE_FACTS, strict=True)):
        parts.append(fact.select("Product_ID", "Store_ID", F.col(key).alias("__date"),
                                 F.lit(tag).alias("__fact"),
                                 *[_prepared(fact, src).alias(out) for out, _, src in measures]))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return attach_calendar(stacked, calendar, "__date", {"YearMonth": "YearMonth"})


def bridge_measures(fact_sales: DataFrame, fact_returns: DataFrame, fact_inventory: DataFrame,
                    fact_pos: DataFrame, calendar: DataFrame) -> DataFrame:
    """The ten monthly measures of the four facts, aligned on the sales grain.

    Instead of aggregating each fact and chaining null-safe joins (each of
    which re-shuffles both sides), the four facts are tagged, stacked and
    aggregated in a single shuffle.  A fact contributes a measure only when
    it has rows at the grain, so absent facts stay null while facts whose
    values are all missing give 0 for sums; only grains with sales are kept.
    Null keys group together, which matches null keys across facts.
    """
    stacked = stacked_facts((fact_sales, fact_returns, fact_inventory, fact_pos), calendar)
    aggs = [(F.count_if(F.col("__fact") == 0) > 0).alias("__has_sales")]
    for tag, (_, _, measures) in enumerate(BRIDGE_FACTS):
        present = F.count_if(F.col("__fact") == tag) > 0
        for out, kind, _ in measures:
            aggs.append(F.when(present, _aggregate(kind, out, F.col(out))).alias(out))
    return stacked.groupBy(*GRAIN).agg(*aggs).where("__has_sales").drop("__has_sales")


def bridge_mart(measures: DataFrame, dim_product: DataFrame, store_attributes: DataFrame,
                extra_product_columns: tuple[str, ...] = ()) -> DataFrame:
    """Enrich the aligned measures with product and store attributes.

    Unmatched (or null) product and store keys keep their rows with null
    attributes.  A duplicated dimension key would repeat mart rows; the
    grain check reports that instead of hiding it.  ``extra_product_columns``
    (for instance the ABC/XYZ classes) ride along in the same join; ones the
    product table lacks come out null.
    """
    extras = [F.col(c) if c in dim_product.columns else F.lit(None).cast("string").alias(c)
              for c in extra_product_columns]
    prod = dim_product.select(F.col("Product_ID").alias("__pid"), *PRODUCT_ATTRIBUTES, *extras)
    store = store_attributes.select(F.col("Store_ID").alias("__sid"), *STORE_ATTRIBUTES)
    out = (measures.join(prod, F.col("Product_ID") == F.col("__pid"), "left")
           .join(store, F.col("Store_ID") == F.col("__sid"), "left"))
    return out.select(*BRIDGE_COLUMNS, *extra_product_columns)


# --------------------------------------------------------------------------
# Supplier scorecard

PO_YEARLY_COLUMNS = ("Supplier_ID", "Year", "PO_Lines_Count", "PO_Units_Ordered_Year",
                     "PO_Units_Received_Year", "PO_LT_Planned_Avg", "PO_LT_Actual_Avg",
                     "PO_Late_Count", "PO_FillRate_Year", "PO_Pct_Late")
INVOICE_YEARLY_COLUMNS = ("Supplier_ID", "Year", "Invoices_Count", "Invoiced_Amount_Year",
                          "Payment_Delay_Days_Avg", "Invoices_Late_Count", "Invoices_Pct_Late")
SUPPLIER_ATTRIBUTES = ("Supplier_Name", "Supplier_Category", "Region", "Country",
                       "Reliability_Score", "Contract_Type")
SCORECARD_COLUMNS = PO_YEARLY_COLUMNS + INVOICE_YEARLY_COLUMNS[2:] + SUPPLIER_ATTRIBUTES


def po_lines_with_year(fact_pos: DataFrame, calendar: DataFrame) -> DataFrame:
    """PO lines with the order year looked up from the PO date."""
    return attach_calendar(fact_pos, calendar, "Date_ID_PO", {"Year": "Year"})


def supplier_po_yearly(fact_pos: DataFrame, calendar: DataFrame, po_count: str = "orders") -> DataFrame:
    """PO execution per supplier and order year.

    ``PO_Lines_Count`` counts distinct orders by default (so the late share,
    late lines over orders, can exceed 1); ``po_count="lines"`` counts
    non-null line ids and ``po_count="rows"`` every line row.
    Spark plans the single distinct count as two aggregation steps, both
    with map-side combining, so a dominant supplier does not skew a task.
    """
    p = po_lines_with_year(fact_pos, calendar)
    lines = {"orders": F.countDistinct("PO_ID"), "lines": F.count("PO_Line_ID"),
             "rows": F.count(F.lit(1))}[po_count].cast("long")
    agg = p.groupBy("Supplier_ID", "Year").agg(
        lines.alias("PO_Lines_Count"),
        sum0(nan_to_null("Order_Qty")).cast("double").alias("PO_Units_Ordered_Year"),
        sum0(nan_to_null("Received_Qty")).cast("double").alias("PO_Units_Received_Year"),
        F.avg(nan_to_null("Lead_Time_Days_Planned")).alias("PO_LT_Planned_Avg"),
        F.avg(nan_to_null("Lead_Time_Days_Actual")).alias("PO_LT_Actual_Avg"),
        F.count_if(normalize_flag("Is_Late") == 1).cast("long").alias("PO_Late_Count"))
    return agg.select(
        "Supplier_ID", F.col("Year").cast("int").alias("Year"), "PO_Lines_Count", "PO_Units_Ordered_Year",
        "PO_Units_Received_Year", "PO_LT_Planned_Avg", "PO_LT_Actual_Avg", "PO_Late_Count",
        ratio_double("PO_Units_Received_Year", "PO_Units_Ordered_Year").alias("PO_FillRate_Year"),
        ratio_double("PO_Late_Count", "PO_Lines_Count").alias("PO_Pct_Late"))


def invoice_lines_with_delay(fact_invoices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Invoice lines with invoice year, due and paid dates and the payment delay."""
    inv = attach_calendar(fact_invoices, calendar, "Date_ID_Invoice", {"Year": "Year"})
    inv = attach_calendar(inv, calendar, "Date_ID_Due", {"Due_Date": "Date"})
    inv = attach_calendar(inv, calendar, "Date_ID_Paid", {"Paid_Date": "Date"})
    return inv.withColumn("Delay_Days", F.datediff("Paid_Date", "Due_Date"))


def supplier_invoice_yearly(fact_invoices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Invoicing and payment delay per supplier and invoice year."""
    inv = invoice_lines_with_delay(fact_invoices, calendar)
    agg = inv.groupBy("Supplier_ID", "Year").agg(
        F.countDistinct("Invoice_ID").cast("long").alias("Invoices_Count"),
        sum0("Invoiced_Amount").cast(MONEY).alias("Invoiced_Amount_Year"),
        F.avg("Delay_Days").cast("double").alias("Payment_Delay_Days_Avg"),
        F.count_if(F.col("Delay_Days") > 0).cast("long").alias("Invoices_Late_Count"))
    return agg.select(
        "Supplier_ID", F.col("Year").cast("int").alias("Year"), "Invoices_Count", "Invoiced_Amount_Year",
        "Payment_Delay_Days_Avg", "Invoices_Late_Count",
        ratio_double("Invoices_Late_Count", "Invoices_Count").alias("Invoices_Pct_Late"))


def supplier_attributes(dim_supplier: DataFrame) -> DataFrame:
    return dim_supplier.select("Supplier_ID", "Supplier_Name", "Supplier_Category", "Region", "Country",
                               nan_to_null("Reliability_Score").alias("Reliability_Score"),
                               "Contract_Type")


def supplier_scorecard(po_yearly: DataFrame, invoice_yearly: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    """Supplier-years with POs or invoices; a missing side stays null.

    The two yearly aggregates are stacked and regrouped on the key (each
    side has at most one row per key), which is the null-safe full outer
    match without a join.  Every dimension row of the supplier is attached,
    so a re-registered supplier appears once per registration.
    """
    po = po_yearly.withColumn("__side", F.lit(0))
    inv = invoice_yearly.withColumn("__side", F.lit(1))
    both = po.unionByName(inv, allowMissingColumns=True)
    measures = [c for c in SCORECARD_COLUMNS[2:] if c not in SUPPLIER_ATTRIBUTES]
    merged = both.groupBy("Supplier_ID", "Year").agg(*[F.max(c).alias(c) for c in measures])
    attrs = supplier_attributes(dim_supplier).withColumnRenamed("Supplier_ID", "__sup")
    out = merged.join(attrs, F.col("Supplier_ID") == F.col("__sup"), "left")
    return out.select(*SCORECARD_COLUMNS)


# --------------------------------------------------------------------------
# Logistics: typed events and the lane mart

# Accepted source names per role, first present wins (any case).  Roles
# without a present name fall back as described in ``resolve_logistics_roles``.
LOGISTICS_ROLES = {
    "event_id": ("event_id", "Logistics_Event_ID"),
    "date_id_event": ("date_id_event",),
    "from_store_id": ("from_store_id",),
    "to_store_id": ("to_store_id",),
    "units_moved": ("Units_Actual", "Units_Moved", "Qty", "Quantity"),
    "units_planned": ("Units_Planned", "Planned_Units"),
    "units_damaged": ("Damage_Qty", "Units_Damaged", "Lost_Units", "units_lost"),
    "transit_days_actual": ("transit_days_actual",),
    "transit_days_planned": ("transit_days_planned",),
    "late": ("Is_Late", "Late_Flag", "OTIF_Flag"),
}
# A late-flag source whose meaning is the opposite (on time, in full).
INVERTED_LATE_SOURCES = ("otif_flag",)
PASS_THROUGH = ("product_id", "supplier_id", "channel_id", "recorded_at")

LANE_KEYS = ("YearMonth", "from_store_id", "to_store_id", "Flow_Type")


def _as_number(df: DataFrame, name: str) -> Column:
    dtype = dict(df.dtypes)[name]
    return number_from_text(name) if dtype == "string" else nan_to_null(name)


def resolve_logistics_roles(events: DataFrame) -> tuple[DataFrame, set[str]]:
    """Map a logistics feed onto canonical role columns.

    Returns the projected feed and the set of optional measure roles that
    were found.  Fallbacks apply to a whole column: without a volume column
    the planned units are used, else one unit per event; without a date,
    origin or destination column the role is null for every row; without an
    event id column the feed's first column identifies events.
    """
    cols = events.columns
    found = {role: resolve_column(cols, cands) for role, cands in LOGISTICS_ROLES.items()}
    out = []
    event_src = found["event_id"] or cols[0]
    out.append(F.col(event_src).cast("long").alias("event_id"))
    for role in ("date_id_event", "from_store_id", "to_store_id"):
        src = found[role]
        out.append((F.col(src) if src else F.lit(None)).cast("long").alias(role))
    present: set[str] = set()
    for role in ("units_planned", "units_damaged", "transit_days_actual", "transit_days_planned"):
        src = found[role]
        if src:
            present.add(role)
            out.append(_as_number(events, src).alias(role))
        else:
            out.append(F.lit(None).cast("double").alias(role))
    if found["units_moved"]:
        volume = _as_number(events, found["units_moved"])
        present.add("units_moved")
    elif found["units_planned"]:
        volume = _as_number(events, found["units_planned"])
    else:
        volume = F.lit(1.0)
    out.append(volume.alias("units_moved"))
    late_src = found["late"]
    if late_src:
        flag = normalize_flag(late_src)
        if late_src.lower() in INVERTED_LATE_SOURCES:
            flag = (F.lit(1) - flag).cast("int")
        out.append(flag.alias("Late_Flag"))
        out.append(F.col(late_src).cast("string").alias("__late_text"))
        present.add("late")
    else:
        out.append(F.lit(None).cast("int").alias("Late_Flag"))
        out.append(F.lit(None).cast("string").alias("__late_text"))
    for name in PASS_THROUGH:
        src = resolve_column(cols, (name,))
        out.append((F.col(src) if src else F.lit(None)).alias(name))
    return events.select(*out), present


def classified_events(resolved: DataFrame, calendar: DataFrame, roles: DataFrame) -> DataFrame:
    """Attach the event month and classify each movement by flow type."""
    ev = attach_calendar(resolved, calendar, "date_id_event", {"YearMonth": "YearMonth", "Year": "Year"})
    ev = attach_endpoint_roles(ev, roles, "from_store_id", "to_store_id")
    return ev.withColumn("Flow_Type", classify_flow("from_store_id", F.col("From_Is_Store"),
                                                    F.col("From_Is_DC"), F.col("To_Is_Store"),
                                                    F.col("To_Is_DC")))


TYPED_EVENT_COLUMNS = ("event_id", "date_id_event", "YearMonth", "from_store_id", "to_store_id",
                       "Flow_Type", "product_id", "supplier_id", "units_moved", "units_planned",
                       "units_damaged", "transit_days_actual", "transit_days_planned", "Late_Flag",
                       "recorded_at")


def logistics_events_typed(events: DataFrame, calendar: DataFrame, roles: DataFrame) -> DataFrame:
    """Typed staging copy of the feed: numbers parsed, flag normalised,
    month and flow type attached.  One row per feed row."""
    resolved, _ = resolve_logistics_roles(events)
    return classified_events(resolved, calendar, roles).select(*TYPED_EVENT_COLUMNS)


def lane_aggregates(classified: DataFrame, present: set[str]) -> list[Column]:
    """Lane measures; optional ones only when their source column exists."""
    aggs = [F.count("event_id").cast("long").alias("Events_Count"),
            sum0("units_moved").cast("double").alias("Units_Moved_Total"),
            F.avg("Late_Flag").cast("double").alias("Late_Share")]
    if "units_planned" in present:
        aggs.append(sum0("units_planned").cast("double").alias("Units_Planned_Total"))
    if "units_damaged" in present:
        aggs.append(sum0("units_damaged").cast("double").alias("Damage_Loss_Total"))
    # Transit days come from the actual column, else (as a whole column) the planned one.
    transit = next((c for c in ("transit_days_actual", "transit_days_planned") if c in present), None)
    if transit:
        aggs.append(F.avg(transit).cast("double").alias("Transit_Days_Avg"))
    return aggs


def dc_flows_mart(events: DataFrame, calendar: DataFrame, roles: DataFrame) -> DataFrame:
    """Movements aggregated by month and lane (origin, destination, flow type).

    Inbound supplier deliveries all share a null origin; grouping keeps the
    destination and month in the key and combines map-side, so that third
    of the feed spreads over many groups instead of one task.
    """
    resolved, present = resolve_logistics_roles(events)
    classified = classified_events(resolved, calendar, roles)
    return classified.groupBy(*LANE_KEYS).agg(*lane_aggregates(classified, present))


def dc_flows_summary(lanes: DataFrame) -> DataFrame:
    """Lane mart by flow type: sums, and unweighted means of lane means."""
    aggs = [F.sum("Events_Count").cast("long").alias("Events"),
            F.sum("Units_Moved_Total").cast("double").alias("Units_Moved"),
            F.avg("Late_Share").alias("Late_Share_Avg")]
    if "Damage_Loss_Total" in lanes.columns:
        aggs.append(F.sum("Damage_Loss_Total").cast("double").alias("Damage_Loss_Total"))
    if "Transit_Days_Avg" in lanes.columns:
        aggs.append(F.avg("Transit_Days_Avg").alias("Transit_Days_Avg"))
    return lanes.groupBy("Flow_Type").agg(*aggs)


def dc_to_store_flows(lanes: DataFrame) -> DataFrame:
    """The DC-to-store lanes of the lane mart, unchanged."""
    return lanes.where(F.col("Flow_Type") == "DC_to_Store")


# --------------------------------------------------------------------------
# Inventory mart

INVENTORY_VALUE_COLUMNS = ("Stock_Begin", "Units_Sold", "Units_Replenished", "Units_Shrinkage",
                           "Units_Returned_Resellable", "Stock_End")
INVENTORY_MART_COLUMNS = (("Date_ID", "Product_ID", "Store_ID", "YearMonth") + INVENTORY_VALUE_COLUMNS
                          + ("Coverage_Days",))


def inventory_mart(fact_inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per snapshot row with its month and days of stock coverage.

    Coverage = closing stock x days in the month / units sold; null when the
    month is unknown, stock is missing, or nothing was sold.  Nothing is
    merged: repeated and re-sent rows stay for the checks to see.
    """
    rows = fact_inventory.select("Date_ID", "Product_ID", "Store_ID",
                                 *[nan_to_null(c).alias(c) for c in INVENTORY_VALUE_COLUMNS])
    rows = attach_calendar(rows, calendar, "Date_ID", {"YearMonth": "YearMonth", "__days": "Days_In_Month"})
    coverage = F.try_divide(F.col("Stock_End") * F.col("__days"), F.col("Units_Sold"))
    coverage = F.when(F.col("YearMonth").isNotNull(), coverage)
    return rows.withColumn("Coverage_Days", coverage.cast("double")).select(*INVENTORY_MART_COLUMNS)
