"""Helpers shared by the corpus operators."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.session import work_dir

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    The rows go to a table in the shared checkpoint folder, so a lost executor costs
    a reread and not a recomputation.  Meant for narrow tables without texts.  As
    Parquet they take a fraction of a checkpoint's bytes, and each reader gets
    only its columns.
    """
    path = work_dir(df.sparkSession, "settled", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_ids(df: DataFrame, name: str = "_row") -> DataFrame:
    """``df`` with a unique number per row in column ``name``.

    The rows are written, texts included: numbers given anew at each use could differ.
    """
    path = work_dir(df.sparkSession, "rows", uuid.uuid4().hex)
    numbered_rows = df.withColumn(name, F.monotonically_increasing_id())
    numbered_rows.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(numbered_rows.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or if ``df`` has such a column already, that name with underscores behind it."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def ship_package(df: DataFrame) -> None:
    """Lets the executors import this package, once per application.

    Functions that run in Python workers are looked up there by name, and a
    cluster need not have the package installed.
    """
    context, package = df.sparkSession.sparkContext, Path(__file__).parents[1]
    if not any(name.endswith(f"/{package.name}.zip") for name in context.listFiles):
        folder = tempfile.mkdtemp(prefix=f"{package.name}-")  # Spark sends the file from here to the executors
        context.addPyFile(shutil.make_archive(f"{folder}/{package.name}", "zip", package.parent, package.name))


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def numbered(rows: DataFrame, groups: Sequence[str], order: Sequence[str], name: str,
             slices: int = 1024) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in column ``name``.

    Each group is cut into ``slices`` by a hash of the ``order`` columns.  Slice
    counts give each slice its first number and a window numbers the rows
    inside a slice, so no task ever sorts a whole group.  The numbering is a
    function of the rows alone.  ``groups`` must not be null.
    """
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    keys = [*groups, "_slice"]
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy(*keys).agg(F.count("*").alias("_rows"))
              .select(*keys, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(*keys).orderBy(*order)
    return (sliced.join(starts, keys)
            .withColumn(name, F.col("_start") + F.row_number().over(inside) - 1)
            .drop("_slice", "_start"))


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
