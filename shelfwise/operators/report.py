"""The common data-quality report: one row per check and subject."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, LongType, DoubleType, StringType, StructField,
                               StructType)

REPORT_SCHEMA = StructType([
    StructField("stage", StringType()),
    StructField("check", StringType()),
    StructField("subject", StringType()),
    StructField("n_total", LongType()),
    StructField("n_bad", LongType()),
    StructField("share_bad", DoubleType()),
    StructField("n_null_mismatch", LongType()),
    StructField("status", StringType()),
    StructField("examples", ArrayType(StringType())),
])
REPORT_COLUMNS = tuple(f.name for f in REPORT_SCHEMA.fields)

PASS, FAIL, SKIP, INFO = "PASS", "FAIL", "SKIP", "INFO"
EXAMPLE_LIMIT = 10


def fail_if_any(n_total: Column, n_bad: Column) -> Column:
    return F.when(n_bad > 0, F.lit(FAIL)).otherwise(F.lit(PASS))


def smallest_examples(offenders: DataFrame, sort_cols: Sequence[str], text: Column,
                      subject: str = "subject", k: int = EXAMPLE_LIMIT) -> DataFrame:
    """Up to ``k`` offending keys per subject, smallest first, as text.

    ``row_number() <= k`` lets Spark keep only ``k`` rows per subject in each
    partition before the shuffle, so a subject with millions of offenders
    still sends at most ``k`` rows per task to the final merge.
    """
    order = [F.col(c).asc_nulls_first() for c in sort_cols]
    w = Window.partitionBy(subject).orderBy(*order)
    top = (offenders.select(subject, *sort_cols, text.alias("__text"))
           .withColumn("__rn", F.row_number().over(w))
           .where(F.col("__rn") <= k))
    return (top.groupBy(subject)
            .agg(F.sort_array(F.collect_list(F.struct("__rn", "__text"))).alias("__ex"))
            .select(subject, F.transform("__ex", lambda s: s["__text"]).alias("examples")))


def build_report(stage: str, check: str, counts: DataFrame, examples: DataFrame | None = None,
                 status: Callable[[Column, Column], Column] = fail_if_any,
                 subjects: Sequence[str] | None = None) -> DataFrame:
    """Assemble report rows from per-subject counts and optional examples.

    ``counts`` has ``subject``, ``n_total``, ``n_bad`` and optionally
    ``n_null_mismatch``; ``examples`` has ``subject`` and ``examples``.
    When ``subjects`` is given, every one of them gets a row, with zero
    counts if nothing was counted for it (for instance an empty table).
    The parts are stacked and collapsed by subject (one small aggregation)
    rather than joined, so no join on a constant key can arise.
    """
    array_type = ArrayType(StringType())
    null_long = F.lit(None).cast("long")
    null_mismatch = F.col("n_null_mismatch") if "n_null_mismatch" in counts.columns else F.lit(0)
    parts = [counts.select(F.col("subject").cast("string").alias("subject"),
                           F.col("n_total").cast("long").alias("n_total"),
                           F.col("n_bad").cast("long").alias("n_bad"),
                           null_mismatch.cast("long").alias("n_null_mismatch"),
                           F.lit(None).cast(array_type).alias("examples"))]
    if examples is not None:
        parts.append(examples.select(F.col("subject").cast("string").alias("subject"), null_long.alias("n_total"),
                                     null_long.alias("n_bad"), null_long.alias("n_null_mismatch"),
                                     F.col("examples").cast(array_type).alias("examples")))
    if subjects is not None:
        listed = counts.sparkSession.createDataFrame([(s_, 0, 0, 0) for s_ in subjects],
                                                     "subject string, n_total long, n_bad long, n_null_mismatch long")
        parts.append(listed.withColumn("examples", F.lit(None).cast(array_type)))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    merged = stacked.groupBy("subject").agg(
        F.max("n_total").alias("n_total"), F.max("n_bad").alias("n_bad"),
        F.coalesce(F.max("n_null_mismatch"), F.lit(0)).alias("n_null_mismatch"),
        F.max("examples").alias("examples"))
    if subjects is None:
        merged = merged.where(F.col("n_total").isNotNull())
    n_total = F.col("n_total")
    n_bad = F.col("n_bad")
    return merged.select(
        F.lit(stage).alias("stage"), F.lit(check).alias("check"), "subject",
        n_total.alias("n_total"), n_bad.alias("n_bad"),
        F.try_divide(n_bad.cast("double"), n_total.cast("double")).alias("share_bad"),
        F.col("n_null_mismatch").cast("long").alias("n_null_mismatch"),
        status(n_total, n_bad).alias("status"),
        F.coalesce(F.col("examples"), F.array().cast(array_type)).alias("examples"))


def fixed_report(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Report rows known while planning (for instance SKIP for absent columns)."""
    return spark.createDataFrame(list(rows), REPORT_SCHEMA)


def verdict(report: DataFrame) -> bool:
    """The suite passes only when no row failed.  This runs one small job."""
    row = report.agg(F.count_if(F.col("status") == FAIL).alias("fails")).first()
    return row["fails"] == 0
