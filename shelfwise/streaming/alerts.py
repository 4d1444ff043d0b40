"""One alert whenever deliveries to a destination start to breach the SLA.

A destination is in breach while ``late`` or more of its latest ``of`` movements
came late.  Whether a movement starts a breach depends on those latest ones
alone, so the stream carries over a few rows per destination, not its history.

Reports may reach the stream out of order.  A movement is final once reports
have gone ``wait`` beyond it; until then it stays open and is judged again with
what has arrived since.  So it makes no difference how the feed is cut into
files and batches.  Reports that come later than that, among them repeats of
final ones, are left out, as behind a watermark.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfwise.functions.expressions import normalize_flag
from shelfwise.streaming.lanes import read_feed

ALERTS = "to_store_id bigint, event_id bigint, recorded_at timestamp_ntz, Late_Since timestamp_ntz"
OPEN = "event_id bigint, recorded_at timestamp_ntz, to_store_id bigint, Late boolean, Final_Before timestamp_ntz, Batch bigint"


@dataclass(frozen=True)
class BreachRule:
    """``late`` of the latest ``of`` movements start a breach; reports are put in order within ``wait``."""

    late: int = 3
    of: int = 10
    wait: str = "1 hour"

    def __post_init__(self) -> None:
        if not 1 <= self.late <= self.of:
            raise ValueError("a breach needs at least one late movement and at most all of them")


def known_movements(feed: DataFrame) -> DataFrame:
    """Movements with a report time and a known late flag."""
    flagged = feed.select("event_id", F.col("recorded_at").cast("timestamp_ntz"), "to_store_id", (normalize_flag("is_late") == 1).alias("Late"))
    return flagged.where("recorded_at is not null and Late is not null")


def breach_starts(movements: DataFrame, rule: BreachRule) -> DataFrame:
    """The movements that start a breach, with the report time of the earliest late one behind it.

    Only a late movement can start one.  So each movement gets its place in its
    destination's order, and each late one its place among the late.  Then the n-th
    late one starts a breach if the (n - late + 1)-th is among the latest ``of`` and
    the (n - late)-th had already left them.  Places are counted per day and added up
    over days, so no task ever sorts all movements of a busy destination.
    """
    dated = movements.withColumn("_day", F.to_date("recorded_at"))
    so_far = (Window.partitionBy("to_store_id", "_day").orderBy("recorded_at", "event_id")
              .rowsBetween(Window.unboundedPreceding, 0))
    late = (dated.withColumn("_place", F.count("*").over(so_far)).withColumn("_nth", F.count_if("Late").over(so_far))
            .where("Late"))
    earlier = Window.partitionBy("to_store_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (dated.groupBy("to_store_id", "_day").agg(F.count("*").alias("_all"), F.count_if("Late").alias("_late"))
            .select(F.col("to_store_id").alias("_store"), F.col("_day").alias("_date"),
                    F.coalesce(F.sum("_all").over(earlier), F.lit(0)).alias("_all_before"),
                    F.coalesce(F.sum("_late").over(earlier), F.lit(0)).alias("_late_before")))
    placed = late.join(days, F.col("to_store_id").eqNullSafe(F.col("_store")) & (F.col("_day") == F.col("_date"))).select(
        "to_store_id", (F.col("_nth") + F.col("_late_before")).alias("_nth"),
        F.struct((F.col("_place") + F.col("_all_before")).alias("place"), "event_id", "recorded_at").alias("_movement"))
    # Each late movement also goes to the two later ones that ask for it.
    behind = F.explode(F.array(F.lit(0), F.lit(rule.late - 1), F.lit(rule.late)))
    at = lambda n: F.max(F.when(F.col("_behind") == n, F.col("_movement")))
    compared = (placed.withColumn("_behind", behind)
                .groupBy("to_store_id", (F.col("_nth") + F.col("_behind")).alias("_nth"))
                .agg(at(0).alias("_own"), at(rule.late - 1).alias("_first"), at(rule.late).alias("_left")))
    distance = lambda name: F.col("_own.place") - F.col(f"{name}.place")
    starts = (distance("_first") < rule.of) & (F.col("_left").isNull() | (distance("_left") > rule.of))
    return compared.where(starts).select("to_store_id", "_own.event_id", "_own.recorded_at",
                                         F.col("_first.recorded_at").alias("Late_Since"))


def _moment(at: datetime | None) -> Column:
    """A literal without a time zone, like the report times."""
    return F.lit(at and at.isoformat()).cast("timestamp_ntz")


def _judge(batch: DataFrame, number: int, path: str, rule: BreachRule) -> None:
    """Raise the alerts that the batch makes final, and keep what later ones need.

    Open rows alternate between two folders: a batch that is repeated after a failure
    still finds what the one before it left, and writes the same files again.
    """
    spark, slot = batch.sparkSession, f"{path}/open"
    fresh = known_movements(batch)
    final_before = None
    if number:
        held = spark.read.schema(OPEN).parquet(f"{slot}/{(number - 1) % 2}")
        final_before = held.agg(F.max("Final_Before")).first()[0]
        if final_before is not None:
            fresh = fresh.where(F.col("recorded_at") >= _moment(final_before))
        fresh = held.select(*fresh.columns).unionByName(fresh)
    # Rows with the same event_id are one movement.
    movements = (fresh.groupBy("event_id").agg(F.max(F.struct("recorded_at", "to_store_id", "Late")).alias("_row"))
                 .select("event_id", "_row.*").persist())
    try:
        reached = movements.agg(F.max("recorded_at") - F.expr(f"interval {rule.wait}")).first()[0]
        now_final = max((t for t in (final_before, reached) if t is not None), default=None)
        is_final = F.col("recorded_at") < _moment(now_final)
        newly = is_final if final_before is None else is_final & (F.col("recorded_at") >= _moment(final_before))
        (breach_starts(movements.where(is_final), rule).where(newly).withColumn("Batch", F.lit(number).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("Batch").parquet(f"{path}/raised"))
        latest = Window.partitionBy("to_store_id").orderBy(F.desc("recorded_at"), F.desc("event_id"))
        behind = (movements.where(is_final).withColumn("_n", F.row_number().over(latest))
                  .where(F.col("_n") <= rule.of).drop("_n"))
        (movements.where(~is_final).unionByName(behind)
         .withColumn("Final_Before", _moment(now_final)).withColumn("Batch", F.lit(number).cast("long"))
         .write.mode("overwrite").parquet(f"{slot}/{number % 2}"))
    finally:
        movements.unpersist()


def start_breach_alerts(spark: SparkSession, source: str, schema: StructType, path: str, checkpoint: str, *,
                        rule: BreachRule = BreachRule(), max_files_per_trigger: int | None = None,
                        available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    """Raise alerts in the table at ``path`` from Parquet files landing in ``source``.

    A stopped query goes on from its checkpoint.  A new checkpoint needs a new ``path``.
    """
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return (read_feed(spark, source, schema, max_files_per_trigger).writeStream
            .option("checkpointLocation", checkpoint).trigger(**trigger)
            .foreachBatch(lambda batch, number: _judge(batch, number, path, rule)).start())


def read_alerts(spark: SparkSession, path: str, rule: BreachRule = BreachRule(), *, open_too: bool = True) -> DataFrame:
    """One row per breach.

    With ``open_too`` also those started by movements of the last ``wait``, which a
    report still under way could change.  ``rule`` must be that of the stream.
    """
    raised = spark.read.schema(ALERTS).parquet(f"{path}/raised").select("to_store_id", "event_id", "recorded_at", "Late_Since")
    if not open_too:
        return raised
    held = spark.read.schema(OPEN).option("recursiveFileLookup", True).parquet(f"{path}/open")
    batch, final_before = held.agg(F.max("Batch"), F.max_by("Final_Before", "Batch")).first()
    starts = breach_starts(held.where(F.col("Batch") == F.lit(batch).cast("long")), rule)
    return raised.unionByName(starts.where(F.col("recorded_at") >= _moment(final_before)))
