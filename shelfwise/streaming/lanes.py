"""The lane mart and the monthly SLA breach share, kept current from the
logistics feed read as a stream.

Both use Spark's stateful streaming aggregation: the running per-key
totals live in the checkpointed state store, so a stopped query resumes
where it stopped and never counts a file twice.  No watermark is set,
because carriers report movements weeks late and every one of them must
still update its own month; the state is bounded by the number of lanes x
months, not by events.

Each micro-batch emits the keys whose totals changed (update mode) with
their full current values.  Those rows are upserted into the written table:
the months they touch are rewritten from the old rows of those months plus
the updated rows, with dynamic partition overwrite, so other months' files
stay as written.  Replaying a batch after a failure writes the same values
again, which makes the sink idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import Future
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from shelfwise.functions.expressions import ratio_double
from shelfwise.operators.lookups import attach_calendar
from shelfwise.plans import marts
from shelfwise.session import work_dir


BATCH = StructType([StructField("id", LongType())])


def lane_aggregation(events: DataFrame, calendar: DataFrame, roles: DataFrame) -> DataFrame:
    """Streaming (or batch) lane aggregation of a raw logistics feed."""
    resolved, present = marts.resolve_logistics_roles(events)
    classified = marts.classified_events(resolved, calendar, roles)
    return classified.groupBy(*marts.LANE_KEYS).agg(*marts.lane_aggregates(classified, present))


def sla_aggregation(events: DataFrame, calendar: DataFrame) -> DataFrame:
    """Streaming (or batch) monthly counts behind the SLA breach share."""
    resolved, _ = marts.resolve_logistics_roles(events)
    ev = attach_calendar(resolved, calendar, "date_id_event", {"YearMonth": "YearMonth"})
    return ev.groupBy("YearMonth").agg(F.count(F.lit(1)).alias("Events"),
                                       F.count("Late_Flag").alias("Known_Events"),
                                       F.count_if(F.col("Late_Flag") == 1).alias("Late_Events"))


def with_sla_share(counts: DataFrame) -> DataFrame:
    return counts.withColumn("SLA_Breach_Share", ratio_double("Late_Events", "Known_Events"))


def _read_existing(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def upsert_by_key(updates: DataFrame, path: str, keys: Sequence[str], month: str = "YearMonth",
                  batch_id: int | None = None, query_id: str = "batch") -> None:
    """Merge ``updates`` (full rows, unique on ``keys``) into the table at
    ``path``, partitioned by ``month``; only touched months are rewritten.

    With a ``batch_id`` the merged months are first written to
    ``<path>/_staging/<query_id>``, over those of the query's last batch, followed by
    a marker that holds the batch number, and the table's months are then replaced
    from that copy.  A query with a new checkpoint has an ID, and so a copy, of its own.  If the process dies
    while the months are being replaced, the replayed batch finds the
    completed copy and applies it again instead of merging with a
    half-replaced table, so no lane is lost.  Folders starting with ``_``
    are ignored by readers of the table.
    """
    spark = updates.sparkSession
    schema = updates.schema
    staged = f"{path}/_staging/{query_id}" if batch_id is not None else None
    marker = _read_existing(spark, f"{staged}_done", BATCH) if staged else None
    if marker is not None and marker.where(F.col("id") == batch_id).count():
        merged = _read_existing(spark, staged, schema)
    else:
        updates = updates.persist()
        try:
            if updates.isEmpty():
                return
            existing = _read_existing(spark, path, schema)
            merged = updates
            if existing is not None:
                touched = updates.select(F.col(month).alias("__m")).distinct()
                upd_keys = updates.select(*[F.col(k).alias(f"__k_{k}") for k in keys])
                same_key = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__k_{k}")) for k in keys])
                kept = (existing.join(F.broadcast(touched), F.col(month).eqNullSafe(F.col("__m")), "left_semi")
                        .join(upd_keys, same_key, "left_anti"))
                merged = kept.unionByName(updates)
            if staged:
                merged.write.mode("overwrite").parquet(staged)
                spark.range(batch_id, batch_id + 1).coalesce(1).write.mode("overwrite").parquet(f"{staged}_done")
                merged = _read_existing(spark, staged, schema)
            else:
                # Without a batch id the merge is materialised in the shared
                # checkpoint folder before the table it reads from is rewritten.
                work_dir(spark)
                merged = merged.checkpoint(eager=True)
        finally:
            updates.unpersist()
    (merged.hint("rebalance", month).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(month).parquet(path))


def _start(agg: DataFrame, sink, checkpoint: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    """Starts the query; ``sink`` also gets the ID that its checkpoint keeps."""
    query_id: Future[str] = Future()
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch: sink(df, batch, query_id.result())))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    query = writer.start()
    query_id.set_result(query.id)
    return query


def read_feed(spark: SparkSession, source: str, schema: StructType,
              max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_lane_mart_stream(spark: SparkSession, source: str, schema: StructType, calendar: DataFrame,
                           roles: DataFrame, mart_path: str, checkpoint: str, *,
                           max_files_per_trigger: int | None = None, available_now: bool = True,
                           processing_time: str | None = None) -> StreamingQuery:
    """Maintain the lane mart at ``mart_path`` from Parquet files landing in ``source``."""
    agg = lane_aggregation(read_feed(spark, source, schema, max_files_per_trigger), calendar, roles)
    return _start(agg, lambda df, batch, query: upsert_by_key(df, mart_path, marts.LANE_KEYS, batch_id=batch,
                                                             query_id=query),
                  checkpoint, available_now, processing_time)


def start_sla_stream(spark: SparkSession, source: str, schema: StructType, calendar: DataFrame,
                     table_path: str, checkpoint: str, *, max_files_per_trigger: int | None = None,
                     available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Maintain the monthly SLA breach share at ``table_path``."""
    agg = sla_aggregation(read_feed(spark, source, schema, max_files_per_trigger), calendar)
    return _start(agg, lambda df, batch, query: upsert_by_key(with_sla_share(df), table_path, ["YearMonth"],
                                                             batch_id=batch, query_id=query),
                  checkpoint, available_now, processing_time)


LANE_MART_SCHEMA = ("YearMonth string, from_store_id bigint, to_store_id bigint, Flow_Type string, "
                    "Events_Count bigint, Units_Moved_Total double, Late_Share double, "
                    "Units_Planned_Total double, Damage_Loss_Total double, Transit_Days_Avg double")
SLA_SCHEMA = "YearMonth string, Events bigint, Known_Events bigint, Late_Events bigint, SLA_Breach_Share double"


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table maintained by these streams with its declared schema
    (the month partition stays text)."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[c.strip().split(" ")[0] for c in schema.split(",")])
