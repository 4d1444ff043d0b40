"""The corpus operators applied to whole tables, with production settings.

Each job takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (chat, exact_dedup, mixing, negatives, packing, periodic, pieces, pii, quality_rules,
                           sharding, simhash, suffixes, warc)
from shelfwise.llm.common import read_corpus
from shelfwise.llm.pii_examples import labelled_examples
from shelfwise.session import work_dir

SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
TEXT_END = 1  # the id that closes a packed document


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document goes among 16 equal shards, and with one more."""
    placed = sharding.shard_records(read_corpus(spark, folder), "doc_id", [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text statistics and whether the quality rules keep it."""
    return quality_rules.judge_quality(read_corpus(spark, folder), read_corpus(spark, folder, "labels"))


def group_equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts; the newest of a group stays."""
    return exact_dedup.duplicate_groups(read_corpus(spark, folder), keep="largest")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many copies of each document reach the target shares of the sources."""
    return mixing.mix_sources(read_corpus(spark, folder), SOURCE_WEIGHTS)


def describe_conversations(conversations: DataFrame) -> DataFrame:
    """What the formatted conversations say when read back."""
    return chat.read_conversations(chat.format_conversations(conversations))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the 400-byte passages that also stand elsewhere: counts and a digest."""
    return suffixes.remove_repeats(read_corpus(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def locate_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's personal data: counts by kind and positions."""
    found = pii.find_personal_data(read_corpus(spark, folder), labelled_examples())

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_rule = listed(F.filter("spans", lambda s: s["by_rule"]))
    return found.select("doc_id", *map(counted, pii.KINDS), F.sha2(by_rule.cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of pieces, with digests of its ids and of the decoded text."""
    return describe_pieces(read_corpus(spark, folder))


def describe_pieces(docs: DataFrame) -> DataFrame:
    return pieces.encode_texts(docs).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the group that near-copies connect it to."""
    return simhash.near_duplicates(read_corpus(spark, folder))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages as web archives, gives each record its own gzip member, and reads them back."""
    archives = work_dir(spark, "archives", uuid.uuid4().hex)
    crawl = warc.write_archives(read_corpus(spark, folder, "pages"), f"{archives}/crawl")
    index = warc.normalise_archives(crawl, f"{archives}/records")
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return warc.read_records(index).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                                           "record_type", page("refers_to").alias("refers_to"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document lies in training sequences of 2048 ids."""
    return packing.pack_documents(read_corpus(spark, folder), TEXT_END, keep_ids=False).drop("ids")


def describe_runs(docs: DataFrame) -> DataFrame:
    """How much each document repeats itself: its runs, the one with the most turns, and what is left without them."""
    found = periodic.find_runs(docs)
    # Lengths over periods are compared as fractions; of equal ones the first in order stays ahead.
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    listed = F.array_join(F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"])), "")
    return found.withColumn("_most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_most.start", "_most.length", "_most.period",
        F.expr("1000 * _most.length div _most.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector, to train embeddings with."""
    return negatives.mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)


#: DuckDB SQL that states what :func:`group_equal_documents` returns.
EQUAL_DOCUMENTS_SQL = (Path(__file__).parent / "equal_documents.sql").read_text()
