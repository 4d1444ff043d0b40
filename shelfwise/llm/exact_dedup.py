"""Exact deduplication by content hash, with the bytes compared inside groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import lower_ascii, text_or_empty


def content_hash(text: Column) -> Column:
    """128-bit hash of a text's UTF-8 bytes."""
    return F.unhex(F.md5(text.cast("binary")))


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: str = "smallest",
                     hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row per document: ``key``, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty.  Of each group the row with the smallest (or ``keep="largest"``) key
    stays.  Rows that repeat that key all count as kept; a null key stays only
    when its whole group has none.

    Rows meet under their 128-bit hash and their bytes: Spark compares the texts
    of a group while it combines them, before the shuffle, so a text that a
    third of all rows share travels once per task.  Two texts of one hash form
    two groups.  The way back to the rows needs only digests.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    normal = lower_ascii(text_or_empty(text))
    groups = (docs.select(F.col(key).alias("_id"), normal.alias("_text"))
              .groupBy(hashed(F.col("_text")).alias("_hash"), "_text")
              .agg(pick("_id").alias("keep_id"), F.count("*").alias("group_size"))
              .select("_hash", F.sha2(F.col("_text").cast("binary"), 256).alias("text_sha256"),
                      "keep_id", "group_size"))
    rows = (docs.select(F.col(key), normal.alias("_text"))
            .select(key, hashed(F.col("_text")).alias("_hash"),
                    F.sha2(F.col("_text").cast("binary"), 256).alias("text_sha256")))
    return (rows.join(groups, ["_hash", "text_sha256"])
            .select(key, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))
