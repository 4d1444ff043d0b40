"""Refresh jobs: month-scoped bridge refresh and the end-to-end mart run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.lookups import attach_calendar
from shelfwise.plans import marts
from shelfwise.plans.context import Star
from shelfwise.plans.writing import read_written

# The month key of each fact feeding the bridge mart.
BRIDGE_MONTH_KEYS = {
    "fact_sales": "Date_ID",
    "fact_returns": "Date_ID_Return",
    "fact_inventory_snapshot": "Date_ID",
    "fact_purchase_orders": "Date_ID_ActualArrival",
}


def touched_months(new_rows: Mapping[str, DataFrame], calendar: DataFrame) -> DataFrame:
    """Distinct bridge months (null included) that received new fact rows."""
    parts = []
    for fact, rows in new_rows.items():
        key = BRIDGE_MONTH_KEYS[fact]
        months = attach_calendar(rows.select(key), calendar, key, {"YearMonth": "YearMonth"})
        parts.append(months.select("YearMonth"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _dates_within(key: str, months: list[str]) -> Column:
    """Date keys (yyyyMMdd) of the given months, as ranges that a scan can skip files by."""
    condition, numbers = F.lit(False), sorted(int(m) for m in months)
    while numbers:
        first = last = numbers.pop(0)
        while numbers and numbers[0] == (last + 1 if last % 100 < 12 else last + 89):
            last = numbers.pop(0)
        condition = condition | F.col(key).between(first * 100, last * 100 + 99)
    return condition


def refresh_bridge_months(star: Star, mart_path: str, new_rows: Mapping[str, DataFrame]) -> DataFrame:
    """Replace the written bridge rows of every month that received new rows.

    ``star`` holds the complete facts (old and new rows); ``new_rows`` the
    rows that arrived since the mart was written.  Each fact row belongs to
    exactly one bridge month through its own month key, so the touched
    months are rebuilt from all their fact rows and written with dynamic
    partition overwrite: other months' files are left as written.  Running
    the same refresh again rewrites the same months with the same rows.
    """
    # At most the calendar's months and null.
    months = [row.YearMonth for row in touched_months(new_rows, star.calendar).collect()]
    in_months = F.col("__row_ym").isin([m for m in months if m is not None])
    if None in months:
        in_months = in_months | F.col("__row_ym").isNull()
    facts = {}
    for fact, key in BRIDGE_MONTH_KEYS.items():
        rows = star[fact]
        if None not in months:  # keys without a month may have any value, so they need every row
            rows = rows.where(_dates_within(key, months))
        rows = attach_calendar(rows, star.calendar, key, {"__row_ym": "YearMonth"})
        facts[fact] = rows.where(in_months).drop("__row_ym")
    measures = marts.bridge_measures(facts["fact_sales"], facts["fact_returns"], facts["fact_inventory_snapshot"],
                                     facts["fact_purchase_orders"], star.calendar)
    rebuilt = marts.bridge_mart(measures, star["dim_product"], star.store_attributes)
    (rebuilt.hint("rebalance", "YearMonth").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("YearMonth").parquet(mart_path))
    return read_written(star.spark, mart_path, rebuilt.schema)
