"""Distribution statistics, duplicate counts and stacked metric tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expressions import nan_to_null
from shelfwise.operators.ranking import exact_quantiles

STAT_COLUMNS = ("count", "mean", "std", "min", "p25", "p50", "p75", "max")


def stack_metrics(df: DataFrame, ids: Sequence[str], metrics: Sequence[str],
                  name: str = "Metric", value: str = "value") -> DataFrame:
    """Long form: one row per input row and metric, values as doubles."""
    casted = df.select(*ids, *[nan_to_null(m).alias(m) for m in metrics])
    return casted.unpivot(list(ids), list(metrics), name, value)


def describe_values(long_df: DataFrame, group_cols: Sequence[str], value: str = "value") -> DataFrame:
    """count, mean, sample std, min, exact linear quartiles and max per group.

    Statistics run over non-null values; a group without any gives count 0
    and nulls.  They combine map-side in the first pass of :func:`exact_quantiles`,
    which never gathers a group into one task.
    """
    v = F.col(value)
    stats = [F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
             F.min(v).alias("min"), F.max(v).alias("max")]
    found = exact_quantiles(long_df, group_cols, value, (0.25, 0.5, 0.75), also=stats)
    return found.withColumnsRenamed({"q0": "p25", "q1": "p50", "q2": "p75"}).select(*group_cols, *STAT_COLUMNS)


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key value, null components grouping together."""
    return df.groupBy(*keys).count()
