"""Marts kept up to date from each delivery alone, without the raw rows of earlier ones.

A delivery leaves partial aggregates behind: sums, counts, largest values, and which IDs
occurred, as bitmaps of 64 IDs each.  All of them merge, so the marts follow from the
partial aggregates of all deliveries, and an order or invoice that is spread over
deliveries counts once.  Each delivery writes a folder of its own.  Applied again, it
replaces that folder with the same rows, and nothing changes.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expressions import MONEY, nan_to_null, normalize_flag, ratio_double
from shelfwise.plans import marts
from shelfwise.plans.context import Star
from shelfwise.plans.writing import read_written, write_table

MERGES = {"sum": F.sum, "max": F.max, "bits": F.bit_or}


def merged(partials: DataFrame, keys: Sequence[str], kinds: Mapping[str, str]) -> DataFrame:
    """One row per key from the partial aggregates of all deliveries."""
    return partials.groupBy(*keys).agg(*[MERGES[kind](name).alias(name) for name, kind in kinds.items()])


def known_sum(value: Column, name: str) -> list[Column]:
    """Sum and number of the known values, from which means follow."""
    return [F.sum(value).alias(name), F.count(value).alias(f"{name}_Known")]


def mean_of(name: str) -> Column:
    return ratio_double(name, f"{name}_Known")


# -- product x store x month ---------------------------------------------------

def bridge_partials(s: Star) -> DataFrame:
    aggregates = []
    for tag, (_, _, measures) in enumerate(marts.BRIDGE_FACTS):
        aggregates.append(F.count_if(F.col("__fact") == tag).alias(f"Rows_{tag}"))
        for out, kind, _ in measures:
            aggregates += known_sum(F.col(out), out) if kind == "avg" else [MERGES[kind](out).alias(out)]
    stacked = marts.stacked_facts([s[fact] for fact, *_ in marts.BRIDGE_FACTS], s.calendar)
    return stacked.groupBy(*marts.GRAIN).agg(*aggregates)


def bridge_from(partials: DataFrame, s: Star) -> DataFrame:
    """The bridge mart: grains with sales, whichever delivery their other facts came with."""
    largest = {out for _, _, measures in marts.BRIDGE_FACTS for out, kind, _ in measures if kind == "max"}
    whole = merged(partials, marts.GRAIN, {c: "max" if c in largest else "sum" for c in partials.columns
                                           if c not in (*marts.GRAIN, DELIVERY)})
    measures = []
    for tag, (_, _, columns) in enumerate(marts.BRIDGE_FACTS):
        for out, kind, _ in columns:
            value = {"avg": mean_of(out), "max": F.col(out), "sum": F.coalesce(F.col(out), F.lit(0))}[kind]
            value = value.cast(MONEY if out in marts.MONEY_COLUMNS else "double")
            measures.append(F.when(F.col(f"Rows_{tag}") > 0, value).alias(out))
    return marts.bridge_mart(whole.where("Rows_0 > 0").select(*marts.GRAIN, *measures), s["dim_product"], s.store_attributes)


# -- supplier x year -------------------------------------------------------------

SUPPLIER_YEAR = ("Supplier_ID", "Year")


def id_bitmap(column: str) -> tuple[Column, Column]:
    """Which bitmap an ID belongs to, and the bitmap with its bit set."""
    bit = F.expr(f"shiftleft(1L, cast(pmod({column}, 64) as int))")
    return F.shiftright(column, 6).alias("Bitmap"), F.bit_or(bit).alias("Ids")


def order_partials(s: Star) -> DataFrame:
    bitmap, ids = id_bitmap("PO_ID")
    value = lambda name: nan_to_null(name)
    return marts.po_lines_with_year(s["fact_purchase_orders"], s.calendar).groupBy(*SUPPLIER_YEAR, bitmap).agg(
        ids, F.sum(value("Order_Qty")).alias("Ordered"), F.sum(value("Received_Qty")).alias("Received"),
        *known_sum(value("Lead_Time_Days_Planned"), "Planned"), *known_sum(value("Lead_Time_Days_Actual"), "Actual"),
        F.count_if(normalize_flag("Is_Late") == 1).alias("Late"))


def invoice_partials(s: Star) -> DataFrame:
    bitmap, ids = id_bitmap("Invoice_ID")
    lines = marts.invoice_lines_with_delay(s["fact_supplier_invoices"], s.calendar)
    return lines.groupBy(*SUPPLIER_YEAR, bitmap).agg(
        ids, F.sum("Invoiced_Amount").alias("Amount"), *known_sum(F.col("Delay_Days"), "Delay"),
        F.count_if(F.col("Delay_Days") > 0).alias("Late"))


def per_supplier_year(partials: DataFrame) -> DataFrame:
    """The sums per supplier and year, and in ``Ids`` how many different IDs occurred."""
    kinds = {c: "sum" for c in partials.columns if c not in (*SUPPLIER_YEAR, "Bitmap", "Ids", DELIVERY)}
    whole = merged(partials, [*SUPPLIER_YEAR, "Bitmap"], kinds | {"Ids": "bits"})
    return merged(whole.withColumn("Ids", F.bit_count("Ids").cast("long")), SUPPLIER_YEAR, kinds | {"Ids": "sum"})


def scorecard_from(orders: DataFrame, invoices: DataFrame, s: Star) -> DataFrame:
    number = lambda name: F.coalesce(F.col(name), F.lit(0))
    year = F.col("Year").cast("int").alias("Year")
    po = per_supplier_year(orders).select(
        "Supplier_ID", year, number("Ids").alias("PO_Lines_Count"), number("Ordered").cast("double").alias("PO_Units_Ordered_Year"),
        number("Received").cast("double").alias("PO_Units_Received_Year"), mean_of("Planned").alias("PO_LT_Planned_Avg"),
        mean_of("Actual").alias("PO_LT_Actual_Avg"), F.col("Late").alias("PO_Late_Count"),
        ratio_double(number("Received"), number("Ordered")).alias("PO_FillRate_Year"),
        ratio_double("Late", number("Ids")).alias("PO_Pct_Late"))
    invoiced = per_supplier_year(invoices).select(
        "Supplier_ID", year, number("Ids").alias("Invoices_Count"), number("Amount").cast(MONEY).alias("Invoiced_Amount_Year"),
        mean_of("Delay").alias("Payment_Delay_Days_Avg"), F.col("Late").alias("Invoices_Late_Count"),
        ratio_double("Late", number("Ids")).alias("Invoices_Pct_Late"))
    return marts.supplier_scorecard(po, invoiced, s["dim_supplier"])


# -- lane x month ------------------------------------------------------------------

def lane_partials(s: Star) -> DataFrame:
    resolved, _ = marts.resolve_logistics_roles(s["fact_logistics_events"])
    return marts.classified_events(resolved, s.calendar, s.roles).groupBy(*marts.LANE_KEYS).agg(
        F.count("event_id").alias("Events"), F.sum("units_moved").alias("Moved"), F.sum("units_planned").alias("Planned"),
        F.sum("units_damaged").alias("Damaged"), *known_sum(F.col("Late_Flag"), "Late"),
        *known_sum(F.col("transit_days_actual"), "Transit"))


def lanes_from(partials: DataFrame, s: Star) -> DataFrame:
    whole = merged(partials, marts.LANE_KEYS, {c: "sum" for c in partials.columns if c not in (*marts.LANE_KEYS, DELIVERY)})
    total = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("double")
    return whole.select(*marts.LANE_KEYS, F.col("Events").alias("Events_Count"), total("Moved").alias("Units_Moved_Total"),
                        mean_of("Late").alias("Late_Share"), total("Planned").alias("Units_Planned_Total"),
                        total("Damaged").alias("Damage_Loss_Total"), mean_of("Transit").alias("Transit_Days_Avg"))


# -- applying a delivery ---------------------------------------------------------------

DELIVERY = "Delivery"


def apply_delivery(s: Star, delivery: str, target: str) -> dict[str, DataFrame]:
    """Brings the four marts in ``target`` up to date with one delivery and returns them.

    ``s`` has the complete dimensions and the delivery's fact rows only.  ``delivery``
    names it; a repeated name replaces what that delivery brought before.  Only months
    with new rows are written anew in the month-partitioned marts.  Partial aggregates lie
    in ``target`` under ``partials``.  Every delivery of the logistics feed has the same columns.
    """
    if not re.fullmatch(r"[A-Za-z0-9.-]+", delivery):
        raise ValueError(f"a delivery's name has letters, digits, dots and hyphens only, not {delivery!r}")

    def kept(new: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
        own = write_table(new, f"{folder}/{DELIVERY}={delivery}")
        return own, read_written(s.spark, folder, new.schema)

    def months_anew(new: DataFrame, name: str, build) -> DataFrame:
        own, every = kept(new, f"{target}/partials/{name}")
        months = [row.YearMonth for row in own.select("YearMonth").distinct().collect()]  # the calendar bounds them
        touched = F.coalesce(F.col("YearMonth").isin([m for m in months if m]), F.lit(None in months))
        mart = build(every.where(touched), s)
        (mart.hint("rebalance", "YearMonth").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("YearMonth").parquet(f"{target}/{name}"))
        return read_written(s.spark, f"{target}/{name}", mart.schema)

    _, orders = kept(order_partials(s), f"{target}/partials/orders")
    _, invoices = kept(invoice_partials(s), f"{target}/partials/invoices")
    # The inventory mart has a row per snapshot row, so each delivery just adds its own.
    _, inventory = kept(marts.inventory_mart(s["fact_inventory_snapshot"], s.calendar), f"{target}/inventory_mart")
    return {"bridge_mart": months_anew(bridge_partials(s), "bridge_mart", bridge_from),
            "supplier_scorecard": write_table(scorecard_from(orders, invoices, s), f"{target}/supplier_scorecard"),
            "dc_flows_mart": months_anew(lane_partials(s), "dc_flows_mart", lanes_from),
            "inventory_mart": inventory}
