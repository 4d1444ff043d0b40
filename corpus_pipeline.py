"""Preparing a corpus for training: filter, deduplicate, mix and tokenize documents.

Each stage takes (session, documents, folder with the tables) and works on all
that the stage before has kept.  All but the last return documents with the
columns they came with.

A doc_id should name one document.  Where rows share one or have none, each is still
judged and copied by itself.  Of rows with equal texts, exact deduplication keeps one.
Further columns, whatever their names, pass through unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import exact_dedup, jobs, mixing, quality_rules, simhash
from shelfwise.llm.common import free_name, read_corpus, with_row_ids
from shelfwise.session import work_dir


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number for each row, in a column whose name is returned."""
    name = free_name(docs, "_row")
    return with_row_ids(docs, name), name


def _without(rows: DataFrame, failed: DataFrame, row: str) -> DataFrame:
    """``rows`` without those whose number is in ``failed``."""
    return rows.join(failed.select(row), row, "left_anti").drop(row)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows, row = _numbered(docs)
    verdicts = quality_rules.judge_quality(rows, read_corpus(spark, folder, "labels"), keep=(row,))
    return _without(rows, verdicts.filter("not kept"), row)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The newest of all documents with equal texts; of rows that share a doc_id, one."""
    rows, row = _numbered(docs)
    # The largest doc_id wins, and those without one only among themselves.
    named = rows.select(F.struct("doc_id", F.col(row).alias("row")).alias("_key"), "text")
    copies = exact_dedup.duplicate_groups(named, key="_key", keep="largest").filter("not kept")
    return _without(rows, copies.select(F.col("_key.row").alias(row)), row)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group that near-copies connect."""
    rows, row = _numbered(docs)
    # In order of doc_id, those without one last.
    named = rows.select(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.col(row).alias("row")).alias("_key"), "text")
    groups = simhash.near_duplicates(named, key="_key", shingle=3, most_bits=3)
    return _without(rows, groups.filter("_key.row <> component_id.row").select(F.col("_key.row").alias(row)), row)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """As many copies of each document as the target shares of the sources ask for.

    Rows of equal length and source are dealt copies in order of doc_id and text.
    """
    rows, row = _numbered(docs)
    # Copies are dealt by doc_id and text, so that the outcome does not depend on how rows are stored.
    named = rows.select(F.struct("doc_id", F.xxhash64("text").alias("_hash")).alias("_key"), F.col(row).alias("_row"), "text", "source")
    times = free_name(rows, "_copies")
    copies = (mixing.mix_sources(named, jobs.SOURCE_WEIGHTS, key="_key", keep=("_row",))
              .select(F.col("_row").alias(row), F.col("copies").alias(times)).filter(F.col(times) != 1))
    return (rows.join(copies, row, "left")
            .withColumn(times, F.explode(F.array_repeat(F.lit(1), F.coalesce(times, F.lit(1)))))
            .select(docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Number of pieces and digests of each document."""
    return jobs.describe_pieces(docs)


STAGES = [
    ("quality rules", keep_good),
    ("exact duplicates", keep_distinct),
    ("near duplicates", keep_dissimilar),
    ("source mix", mix),
    ("pieces", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents, each to what the one before has written."""
    docs, written = read_corpus(spark, folder), work_dir(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{written}/{number}")
        docs = spark.read.parquet(f"{written}/{number}")
    return STAGES[-1][1](spark, docs, folder)
