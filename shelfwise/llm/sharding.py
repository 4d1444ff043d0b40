"""Rendezvous hashing of stable record keys over weighted shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import numbered


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, with the highest score for ``key``.

    Shard ``s`` scores ``-weight / ln(u)``, where ``u`` in (0, 1) is a hash of
    the key and ``s``.  Each shard so receives its share of the weights.  No
    score depends on the other shards: adding a shard moves records only into
    it, removing one moves only its own records.  Equal keys, null included,
    share a shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("each shard needs a weight above zero")
    scores = []
    for shard, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)  # 53 bits: exact as a double
        u = (bits.cast("double") + F.lit(0.5)) / F.lit(float(2 ** 53))
        scores.append(F.struct((F.lit(-float(weight)) / F.ln(u)).alias("score"), F.lit(shard).alias("shard")))
    best = scores[0] if len(scores) == 1 else F.greatest(*scores)
    return best["shard"]


def shard_records(records: DataFrame, key: str, weights: Sequence[float], added_weight: float = 1.0,
                  text: str = "text") -> DataFrame:
    """One row per record: ``key``, size, text_crc32, shard, slot, grown_shard.

    ``size`` is the UTF-8 length plus 1 for a line end (null text: 1), ``slot``
    numbers a shard's records from 0, and ``grown_shard`` is the shard once one
    more of ``added_weight`` exists.  Repeated keys share a shard and get slots
    of their own; a null text has the checksum of an empty one.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    placed = records.select(
        F.col(key),
        (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        rendezvous_shard(F.col(key), weights).alias("shard"),
        rendezvous_shard(F.col(key), [*weights, added_weight]).alias("grown_shard"))
    return numbered(placed, ["shard"], [key], "slot")
