"""Writing marts as Parquet tables and reading them back.

Reading back what was written cuts the lineage: later jobs start from the
files, so a lost executor never forces a rebuild from the raw facts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.contracts import MissingColumnsError


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), *, as_read: bool = False) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the written rows.

    Partition columns keep their declared type on the way back (Spark would
    otherwise infer ``YYYYMM`` labels as integers).  ``as_read`` suits rows that come
    straight from files: each task writes what it read, and nothing is shuffled.
    """
    schema = df.schema
    # A rebalance lets adaptive execution size the output files: small
    # partitions are merged and oversized ones (a big month) are split, so
    # neither thousands of tiny files nor one huge task per month appear.
    balanced = df if as_read else df.hint("rebalance", *partition_by)
    writer = balanced.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_written(df.sparkSession, path, schema)


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a written table with its schema and original column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


#: Small jobs that share the cluster.  Each uses few of its cores while Spark plans and schedules it.
JOBS_AT_ONCE = 4


def side_by_side(spark: SparkSession, jobs: Sequence[Callable[[], DataFrame]]) -> list[DataFrame | Exception]:
    """Runs independent jobs from a few driver threads; results come in the order of ``jobs``.

    A job that Spark can't run, or that lacks a column, gives its error instead of a
    table, and the others go on.
    """
    def attempt(job: Callable[[], DataFrame]) -> DataFrame | Exception:
        try:
            return job()
        except (PySparkException, MissingColumnsError) as error:
            return error

    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(lambda job=job: attempt(job))) for job in jobs]
        return [job.result() for job in running]
