"""Dimension lookups: the calendar, store roles and bounded broadcasts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expressions import nan_to_null, number_from_text, year_month_label

# Upper bound on rows of a dimension we are willing to ship to every task.
# The calendar (one row per day) and the store list are far below it; a
# product or supplier dimension grows with the business and is left to
# Spark's own size-based choice instead.
BROADCAST_ROW_LIMIT = 250_000


def within_rows(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.  Counting at most
    ``max_rows + 1`` rows is a cheap, bounded job even on a huge table."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after checking the side really is small;
    beyond the bound the frame is returned unhinted and Spark plans a
    shuffle join instead."""
    return F.broadcast(df) if within_rows(df, max_rows) else df


def month_calendar(dim_date: DataFrame) -> DataFrame:
    """Calendar keyed by ``Date_ID`` with the computed ``YYYYMM`` label.

    The label is built from ``Year`` and ``MonthNumber`` rather than read
    from the stored column, whose format varies; the unknown member and any
    key missing here resolve to null.
    """
    cols = [F.col("Date_ID"), F.col("Year").cast("int").alias("Year"),
            F.col("MonthNumber").cast("int").alias("MonthNumber"),
            year_month_label("Year", "MonthNumber").alias("YearMonth"),
            F.dayofmonth(F.last_day(F.make_date(F.col("Year"), F.col("MonthNumber"), F.lit(1))))
            .alias("Days_In_Month")]
    if "Date" in dim_date.columns:
        cols.append(F.col("Date"))
    return dim_date.select(*cols)


def attach_calendar(df: DataFrame, calendar: DataFrame, key: str, attrs: Mapping[str, str]) -> DataFrame:
    """Left-join calendar attributes for the date key ``key``.

    ``attrs`` maps output names to calendar columns, so one fact can look up
    several date roles without clashing names.  Keys that are null or absent
    from the calendar give nulls; no fact row is lost or repeated as long as
    the calendar key is unique.
    """
    lookup_key = f"__cal_{key}"
    lookup = calendar.select(F.col("Date_ID").alias(lookup_key),
                             *[F.col(src).alias(dst) for dst, src in attrs.items()])
    return df.join(lookup, F.col(key) == F.col(lookup_key), "left").drop(lookup_key)


def store_roles(dim_store: DataFrame) -> DataFrame:
    """Store key with numeric store/DC role flags (1 marks the role)."""
    return dim_store.select("Store_ID", nan_to_null("Is_Store").alias("Is_Store"),
                            nan_to_null("Is_DC").alias("Is_DC"))


def attach_endpoint_roles(df: DataFrame, roles: DataFrame, from_col: str, to_col: str) -> DataFrame:
    """Add ``From_``/``To_`` role flags for both ends of a movement."""
    src = roles.select(F.col("Store_ID").alias("__from_id"), F.col("Is_Store").alias("From_Is_Store"),
                       F.col("Is_DC").alias("From_Is_DC"))
    dst = roles.select(F.col("Store_ID").alias("__to_id"), F.col("Is_Store").alias("To_Is_Store"),
                       F.col("Is_DC").alias("To_Is_DC"))
    out = df.join(src, F.col(from_col) == F.col("__from_id"), "left").drop("__from_id")
    return out.join(dst, F.col(to_col) == F.col("__to_id"), "left").drop("__to_id")


def attach_tier(df: DataFrame, value: str, tiers: DataFrame, first: str, bins: int = 64) -> DataFrame:
    """Left-join the tier whose range holds ``value``; a tier reaches from its ``first`` value to the next tier's.

    The span between the lowest and the highest bound is cut into ``bins`` of equal width.
    Each tier is listed under the bins that it meets and each row under one, so the match is
    a join on equal keys and not a comparison of every row with every tier.  Values
    before the first tier, and missing ones, match none.  Tiers are few: they are a table of terms.
    """
    low, high = tiers.agg(F.min(first), F.max(first)).first()
    if low is None:
        return df.join(tiers.drop(first), F.lit(False), "left")
    width = (float(high) - float(low)) / bins or 1.0
    place = lambda c: F.greatest(F.lit(-1), F.least(F.lit(bins), F.floor((c.cast("double") - float(low)) / width))).cast("int")
    until = F.lead(first).over(Window.partitionBy().orderBy(first))
    listed = (tiers.withColumn("__until", until).withColumnRenamed(first, "__from")
              .withColumn("__bin", F.explode(F.sequence(place(F.col("__from")), F.coalesce(place(F.col("__until")), F.lit(bins))))))
    inside = (F.col(value) >= F.col("__from")) & (F.col("__until").isNull() | (F.col(value) < F.col("__until")))
    return (df.withColumn("__place", place(F.col(value)))
            .join(F.broadcast(listed), (F.col("__place") == F.col("__bin")) & inside, "left")
            .drop("__place", "__bin", "__from", "__until"))


def attach_dimension(df: DataFrame, dim: DataFrame, key: str, attrs: Sequence[str],
                     dim_key: str | None = None) -> DataFrame:
    """Left-join dimension attributes on ``key``; unmatched and null keys
    keep their rows with null attributes.  A duplicated dimension key
    repeats rows, which the grain checks report rather than hide."""
    lookup_key = f"__dim_{key}"
    lookup = dim.select(F.col(dim_key or key).alias(lookup_key), *attrs)
    return df.join(lookup, F.col(key) == F.col(lookup_key), "left").drop(lookup_key)


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Make the named columns numbers: text must be a plain decimal, NaN is
    missing; names absent from ``df`` are skipped."""
    types = dict(df.dtypes)
    out = []
    for c in df.columns:
        if c in columns:
            expr = number_from_text(c) if types[c] == "string" else nan_to_null(c)
            out.append(expr.alias(c))
        else:
            out.append(F.col(f"`{c}`"))
    return df.select(*out)
