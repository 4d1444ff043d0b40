"""Rank, running share and quantiles within a group, without one task per group.

A window partitioned by the group (say, the year) would sort every member
of a group in a single task.  Here the rows are range-partitioned on the
full sort order instead, running sums are computed inside each range, and
each range then adds the totals of the ranges before it.  Ranges are
contiguous in sort order, so the block table has at most
``ranges + groups`` rows.  Numbering the ranges runs a Spark job.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import work_dir


def running_totals(df: DataFrame, group: str, order: list[Column], value: str,
                   num_ranges: int | None = None) -> DataFrame:
    """Adds ``__rank`` (1-based position in ``order`` within ``group``),
    ``__cum`` (running sum of ``value`` up to and including the row) and
    ``__total`` (the group's sum), computed range by range.

    ``order`` must make rows unique within a group.  ``group`` may be a
    struct column to group by several columns.
    """
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges (they stay contiguous), so small inputs get few ranges.
    sort_keys = [F.col(group).asc_nulls_first(), *order]
    ranged = df.repartitionByRange(num_ranges, *sort_keys) if num_ranges else df.repartitionByRange(*sort_keys)
    # The rows and the block totals below must see the same ranges.  Spark samples the
    # boundaries anew for each branch of a plan, so the numbered rows are written once.
    work_dir(df.sparkSession)
    ranged = ranged.withColumn("__range", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("__range", group).orderBy(*order)
    local = (ranged.withColumn("__local_rank", F.row_number().over(inside))
             .withColumn("__local_sum", F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, 0))))
    blocks = local.groupBy("__range", group).agg(F.max("__local_rank").alias("__n"),
                                                  F.sum(value).alias("__s"))
    before = Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        F.col("__range").alias("__b_range"), F.col(group).alias("__b_group"),
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__rank_offset"),
        F.coalesce(F.sum("__s").over(before), F.lit(0)).alias("__sum_offset"),
        F.sum("__s").over(Window.partitionBy(group)).alias("__total"))
    joined = local.join(offsets,
                        (F.col("__range") == F.col("__b_range")) & F.col(group).eqNullSafe(F.col("__b_group")),
                        "inner")
    return joined.select(*df.columns, (F.col("__local_rank") + F.col("__rank_offset")).alias("__rank"),
                         (F.col("__local_sum") + F.col("__sum_offset")).alias("__cum"), "__total")


def running_share(df: DataFrame, group: str, value: str, tiebreak: str,
                  num_ranges: int | None = None) -> DataFrame:
    """Adds ``Rank`` (1 = largest ``value`` in the group, ties by ``tiebreak``
    ascending), ``Share`` of the group total and ``Cumulative_Share`` of
    ranks 1..Rank.  Shares are null when the group total is 0 or null.

    ``(group, tiebreak)`` must be unique, which holds for aggregated input.
    """
    order = [F.col(value).desc_nulls_last(), F.col(tiebreak).asc_nulls_first()]
    ranked = running_totals(df, group, order, value, num_ranges)
    total = F.col("__total").cast("double")
    share = F.when(total != 0, F.col(value).cast("double") / total)
    cumulative = F.when(total != 0, F.col("__cum").cast("double") / total)
    return ranked.select(*df.columns, F.col("__rank").alias("Rank"), share.alias("Share"),
                         cumulative.alias("Cumulative_Share"))


#: Groups whose summaries are sent to every task; more of them are joined instead.
GROUP_LIMIT = 10_000


def exact_quantiles(long_df: DataFrame, group_cols: Sequence[str], value: str, quantiles: Sequence[float],
                    also: Sequence[Column] = (), accuracy: int = 10_000) -> DataFrame:
    """Exact quantiles per group by linear interpolation between order
    statistics (zero-based position q x (count - 1)).

    A first pass takes a sketch of each group, which brackets every quantile between two
    values.  A second one counts the values on both sides of each bracket, which combines
    map-side, and sorts only those inside, a few per ``accuracy`` of the group.  Rounding can
    put an order statistic right beside its bracket, so the nearest values there count
    too.  The first pass runs
    a Spark job here.  Returns one row per group, columns ``q0, q1, ...`` in the order
    of ``quantiles`` (null for a group without a value), then the aggregates in ``also``.
    """
    groups, margin = list(group_cols), 4 / accuracy  # the sketch is off by 1 / accuracy at most
    ends = [min(max(q + side, 0.0), 1.0) for q in quantiles for side in (-margin, margin)]
    given = F.col(value)
    summary = long_df.groupBy(*groups).agg(
        F.percentile_approx(given, ends, accuracy).alias("__ends"), F.count(given).alias("__n"),
        F.min(given).alias("__min"), F.max(given).alias("__max"), *also)
    kept = summary.columns[len(groups) + 4:]
    rows = summary.limit(GROUP_LIMIT + 1).collect()
    if len(rows) <= GROUP_LIMIT:
        summary = F.broadcast(long_df.sparkSession.createDataFrame(rows, summary.schema))

    brackets = []
    for i, q in enumerate(quantiles):
        low, high = (F.col("__min") if q <= margin else F.col("__ends")[2 * i],
                     F.col("__max") if q >= 1 - margin else F.col("__ends")[2 * i + 1])
        brackets.append(F.struct(F.lit(i).alias("__i"), low.alias("__low"), high.alias("__high"),
                                 (F.lit(float(q)) * (F.col("__n") - 1)).alias("__at")))
    near = summary.where("__n > 0").select(*[F.col(g).alias(f"__g_{g}") for g in groups], F.inline(F.array(*brackets)))
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"__g_{g}")) for g in groups])
    side = F.when(given < F.col("__low"), 0).when(given <= F.col("__high"), 1).otherwise(2)
    counted = (long_df.where(given.isNotNull()).join(near, same).withColumn("__side", side)
               .groupBy(*groups, "__i", "__at", "__side", F.when(F.col("__side") == 1, given).alias("__inside"))
               .agg(F.count("*").alias("__c"), F.max(given).alias("__last"), F.min(given).alias("__first"))
               .withColumn("__v", F.when(F.col("__side") == 0, F.col("__last")).otherwise(F.col("__first"))))
    upto = F.sum("__c").over(Window.partitionBy(*groups, "__i").orderBy("__side", "__inside"))
    ranked = counted.withColumn("__upto", upto)
    holds = lambda rank: (F.col("__upto") - F.col("__c") <= rank) & (rank < F.col("__upto"))
    picked = ranked.select(*groups, "__i", "__at", F.when(holds(F.floor("__at")), F.col("__v")).alias("__lo"),
                           F.when(holds(F.ceil("__at")), F.col("__v")).alias("__hi"))
    # The summaries join the order statistics in the last aggregation; its groups are theirs.
    stacked = picked.where("__lo is not null or __hi is not null").unionByName(
        summary.select(*groups, *kept), allowMissingColumns=True)
    chosen = lambda name, i: F.max(F.when(F.col("__i") == i, F.col(name)))
    part = lambda i: chosen("__at", i) - F.floor(chosen("__at", i))
    return stacked.groupBy(*groups).agg(
        *[(chosen("__lo", i) + part(i) * (chosen("__hi", i) - chosen("__lo", i))).alias(f"q{i}") for i in range(len(quantiles))],
        *[F.max(name).alias(name) for name in kept])
