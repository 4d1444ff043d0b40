"""Mixing sources to target word shares by entropy balancing."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import WORD, numbered, settle

NEWTON_STEPS = 40
REPAIRS = 4


def source_targets(sources: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Adds each source's ``target`` share of all words.

    Sources in code-point order, null last, take ``weights`` in turn.  A target
    stops at ``most`` times the source's words and the excess goes to the others
    by weight until none is above.  That fixed point is ``min(cap, level *
    weight)``; the level follows from one pass in order of cap per weight.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("_ratio", "_turn")
    upto, everything = by_cap.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy()
    ranked = (sources.withColumn("_turn", F.row_number().over(turn) - 1)
              .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                  (F.col("_turn") % len(weights) + 1).cast("int")))
              .withColumn("_cap", F.col("source_size") * F.lit(float(most)))
              .withColumn("_ratio", F.col("_cap") / F.col("_weight")))
    # With the sources up to this one at their caps, the others share what is left.
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(upto), F.lit(0.0)) + F.col("_cap")
    open_weight = F.sum("_weight").over(everything) - F.sum("_weight").over(upto) + F.col("_weight")
    levels = ranked.withColumn("_level", left / open_weight)
    # The first source whose cap is not reached sets the level for all after it.
    level = F.min(F.when(F.col("_ratio") >= F.col("_level"), F.struct("_ratio", "_turn", "_level"))).over(everything)
    return (levels.withColumn("target", F.least(F.col("_cap"), F.coalesce(level["_level"], F.lit(float("inf")))
                                                * F.col("_weight")))
            .drop("_turn", "_weight", "_cap", "_ratio", "_level"))


def tilted(size: Column, scale: Column, tilt: Column, most: float) -> Column:
    """The rate at which documents of a size enter the mix: ``exp(tilt * size / scale)``, ``most`` at the most."""
    return F.least(F.lit(float(most)), F.exp(tilt * size / scale))


def balancing_tilt(bins: Column, words: Column, scale: Column, target: Column, most: float) -> Column:
    """The tilt with which a source's documents give ``target`` words.

    Of all rates that take so many words from a source and none above ``most``, entropy
    balancing picks those closest, in Kullback-Leibler divergence summed over documents,
    to taking every document once.  They are :func:`tilted` by the multiplier of the word
    constraint, where the gradient of the convex dual is 0.  Newton steps on the
    logarithm of the words taken find it; a step that leaves the known bracket halves that instead.
    ``bins`` holds the number of documents of each size, so a step costs no more for a
    source with many documents.  Each source has a dual of its own, and all are solved
    side by side.
    """
    shortest = F.array_min(F.transform(bins, lambda b: b["size"])) / scale
    low = F.least(F.lit(0.0), F.log(target / words)) / shortest  # here even the shortest text gives too little
    high = F.lit(math.log(most)) / shortest  # and here every text is taken as often as it may be

    def taken(tilt: Column) -> Column:
        """Words taken at a tilt, and their derivative."""
        def add(so_far: Column, b: Column) -> Column:
            given = b["count"] * b["size"] * tilted(b["size"], scale, tilt, most)
            below = F.exp(tilt * b["size"] / scale) < most
            return F.struct((so_far["words"] + given).alias("words"),
                            (so_far["slope"] + F.when(below, given * b["size"] / scale).otherwise(0.0)).alias("slope"))
        return F.aggregate(bins, F.struct(F.lit(0.0).alias("words"), F.lit(0.0).alias("slope")), add)

    def step(state: Column, _: Column) -> Column:
        # The words taken are computed once, as the only element that the inner function sees.
        def moved(now: Column) -> Column:
            over, at = now["words"] > target, state["tilt"]
            low, high = F.when(over, state["low"]).otherwise(at), F.when(over, at).otherwise(state["high"])
            newton = at - F.try_divide(F.log(now["words"] / target) * now["words"], now["slope"])
            inside = F.coalesce((newton >= low) & (newton <= high), F.lit(False))
            return F.struct(low.alias("low"), high.alias("high"), F.when(inside, newton).otherwise((low + high) / 2).alias("tilt"))
        return F.transform(F.array(taken(state["tilt"])), moved)[0]

    start = F.struct(low.alias("low"), high.alias("high"), F.lit(0.0).alias("tilt"))
    solved = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), start, step)["tilt"]
    return F.when(target < words * most, solved).otherwise(high)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0,
                key: str = "doc_id", text: str = "text", source: str = "source", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: ``key``, ``keep``, size, source_size, target, copies, taken.

    ``size`` counts the words of the text (null: 0).  Documents of one source and
    size form a bin and have one rate (see :func:`balancing_tilt`).  A source that gives
    more than its own words repeats its long texts first; one that gives less leaves
    those out first.  Rates times bin counts, accumulated from the longest texts
    down, are rounded to whole copies, which keeps a source within half its
    longest text of the target.  Up to four single-copy repairs per source then
    close most of the rest.  Copies are dealt evenly inside a bin, so none exceeds
    ``most`` (rounded down when it is no whole number).  Texts without words have
    no copies to give and get one.  The outcome depends on the rows alone.
    """
    most_copies = int(most)
    sizes = settle(docs.select(
        F.col(key), *keep, F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        # A key that is never null, for grouping and joining.
        .withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))))

    bins = sizes.groupBy("_source", "source", "size").agg(F.count("*").alias("_count"))
    some = F.when(F.col("size") > 0, F.struct("size", F.col("_count").alias("count")))
    totals = bins.groupBy("_source", "source").agg(
        F.sum(F.col("size") * F.col("_count")).alias("source_size"), F.collect_list(some).alias("_bins"),
        F.sum(F.when(F.col("size") > 0, F.col("_count"))).alias("_texts"))
    scale = F.col("source_size") / F.col("_texts")  # the mean length keeps tilts near 1
    rates = (source_targets(totals, weights, most).withColumn("_scale", scale)
             .select("_source", "source_size", "target", "_scale", F.when(F.col("source_size") > 0, balancing_tilt(
                 F.col("_bins"), F.col("source_size"), F.col("_scale"), F.col("target"), most)).alias("_tilt")))

    longest = Window.partitionBy("_source").orderBy(F.desc("size"))
    per_source = Window.partitionBy("_source")
    rate = F.when(F.col("size") > 0, tilted(F.col("size"), F.col("_scale"), F.col("_tilt"), most)).otherwise(0.0)
    upto = F.sum(F.col("_count") * rate).over(longest.rowsBetween(Window.unboundedPreceding, 0))
    planned = (bins.drop("source").join(rates, "_source")
               .withColumn("_upto", F.floor(upto + 0.5))
               .withColumn("_copies", F.col("_upto") - F.coalesce(F.lag("_upto").over(longest), F.lit(0)))
               .withColumn("_copies", F.least(F.col("_copies"), F.col("_count") * most_copies)))
    for _ in range(REPAIRS):
        missing = F.col("target") - F.sum(F.col("_copies") * F.col("size")).over(per_source)
        step = F.when(F.col("_missing") > 0, 1).otherwise(-1)
        allowed = (F.col("size") > 0) & (F.col("_copies") + step).between(0, F.col("_count") * most_copies)
        after = F.abs(F.col("_missing") - step * F.col("size"))
        best = F.min(F.when(allowed & (after < F.abs(F.col("_missing"))), F.struct(after, F.col("size")))).over(per_source)
        planned = (planned.withColumn("_missing", missing)
                   .withColumn("_best", best)
                   .withColumn("_copies", F.col("_copies") + F.when(F.col("_best")["size"] == F.col("size"), step)
                               .otherwise(0)))
    plan = planned.select("_source", "size", "source_size", "target", "_count", "_copies")

    ranked = numbered(sizes.drop("source"), ["_source", "size"], [key], "_rank")
    # As doubles: the product may exceed a 64-bit integer.
    dealt = lambda rank: F.floor(rank.cast("double") * F.col("_copies") / F.col("_count"))
    return (ranked.join(plan, ["_source", "size"])
            .withColumn("copies", F.when(F.col("size") == 0, 1)
                        .otherwise(dealt(F.col("_rank") + 1) - dealt(F.col("_rank"))).cast("int"))
            .select(key, *keep, "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))
