"""Mining hard negatives: rows of other labels that score close to an anchor's positives."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import settle, ship_package, with_row_ids

BLOCK_ROWS = 4096  # rows that a task compares at once with a block of anchors
BLOCK_ANCHORS = 512
TERMS = 4096  # products that are summed in float32
EXACT = 1 << 24  # float32 holds every integer up to here
LARGEST = 2.0 ** 61  # squared lengths from here on could give scores beyond 64 bits


def residue_primes(terms: int, largest: float) -> list[int]:
    """Primes whose product tells apart all scores up to ``largest``.

    They are as large as they may be for a float32 sum of ``terms`` products of
    residues to stay exact.
    """
    primes, at, product = [], min(2 * math.isqrt(EXACT // max(terms, 1)), 4093) + 1, 1
    while product <= 2 * largest + 1:
        at -= 1
        if all(at % d for d in range(2, math.isqrt(at) + 1)):
            primes.append(at)
            product *= at
    return primes


def residues(cells: np.ndarray, prime: int) -> np.ndarray:
    """Whole numbers modulo ``prime``, nearest to 0, as float32."""
    rest = np.fmod(cells, prime)
    return (rest - prime * np.rint(rest / prime)).astype(np.float32)


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two matrices of whole numbers (float64), as exact int64.

    The matrices are multiplied modulo several primes in float32.  The Chinese remainder
    theorem then gives the digits of each score in the mixed base of the primes; digits
    nearest to 0 give negative scores their sign.
    """
    size = a.shape[1]
    longest = max(float((x * x).sum(axis=1).max(initial=0)) for x in (a, b))  # no score is larger
    score, weight, known = np.zeros((len(a), len(b)), np.int64), 1, []
    for prime in residue_primes(min(size, TERMS), longest * 1.001):
        x, y = residues(a, prime), residues(b, prime)
        rest = np.zeros_like(score)
        for at in range(0, size, TERMS):
            rest += np.rint(x[:, at:at + TERMS] @ y[:, at:at + TERMS].T).astype(np.int64)
        factor = 1
        for other, digit in known:
            rest -= digit * factor
            factor = factor * other % prime
        digit = rest % prime * pow(factor, -1, prime) % prime
        digit -= prime * (digit > prime // 2)
        known.append((prime, digit))
        score += digit * weight
        weight *= prime
    return score


def best(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` best allowed scores of each row; of equal ones the first columns."""
    if scores.shape[1] > count:  # whatever scores below the count-th best of its row is out
        lowest = np.iinfo(np.int64).min
        bar = np.partition(np.where(allowed, scores, lowest), -count, axis=1)[:, -count]
        allowed = allowed & (scores >= bar[:, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort([column, -scores[row, column], row])
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < count], column[rank < count]


FOUND = "anchor long, place int, key {}, row long, score long"
Choice = Iterator[tuple[int, np.ndarray, int]]


def compare(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int,
            choose: Callable[[pa.Table, pa.Table, np.ndarray, np.ndarray], Choice]) -> DataFrame:
    """Scores all anchors against all rows, block by block, and returns what ``choose`` asks for.

    Rows and anchors fall into blocks of like size by a hash.  A task gets one block of
    either, so neither side is ever held whole.  ``choose`` gets both blocks, their
    scores and where the labels agree; it yields numbered masks of allowed pairs and how
    many of each anchor's best to return.
    """
    row_blocks, anchor_blocks = max(1, -(-n_rows // BLOCK_ROWS)), max(1, -(-n_anchors // BLOCK_ANCHORS))
    own = lambda count: F.pmod(F.xxhash64("row"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = anchors.select("*", own(anchor_blocks).alias("part"), every(row_blocks).alias("block"))
    # Both sides come from one table; new names let Spark tell their columns apart.
    right = rows.select(*[F.col(name).alias(name) for name in rows.columns],
                        every(anchor_blocks).alias("part"), own(row_blocks).alias("block"))
    key = rows.schema["key"].dataType.simpleString()

    def run(one: pa.Table, other: pa.Table) -> pa.Table:
        other = other.sort_by([("key", "ascending"), ("row", "ascending")])  # rows without a key come last
        found = [pa.table({"anchor": one["row"][:0], "place": pa.array([], pa.int32()), "key": other["key"][:0],
                           "row": other["row"][:0], "score": pa.array([], pa.int64())})]
        for size in pc.unique(one["size"]).to_pylist():
            a, b = (t.filter(pc.equal(t["size"], size)) for t in (one, other))
            cells = [np.floor(pc.list_flatten(t["cells"]).to_numpy()).reshape(t.num_rows, size) for t in (a, b)]
            scores = exact_scores(*cells)
            labels = np.unique([*a["label"].to_pylist(), *b["label"].to_pylist()], return_inverse=True)[1]
            for place, allowed, count in choose(a, b, scores, labels[:len(scores), None] == labels[None, len(scores):]):
                at, to = best(scores, allowed, count)
                found.append(pa.table({"anchor": a["row"].take(at), "place": np.full(len(at), place, np.int32),
                                       "key": b["key"].take(to), "row": b["row"].take(to), "score": scores[at, to]}))
        return pa.concat_tables(found)

    return left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInArrow(run, FOUND.format(key))


def ranked(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` best of what all blocks have found for each anchor and place, ranked from 1."""
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), F.asc_nulls_last("key"), "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90), scale: float = 256, key: str = "vec_id",
                        vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row per anchor, positive and hard negative: anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score.

    Components times ``scale`` are rounded down to whole numbers, and a score is the exact
    inner product of two rows.  Higher scores come first, of equal ones the smaller key.
    The positives of an anchor are its best other rows of the same label.  The negatives
    of a positive are the best rows of other labels whose score lies within ``window``,
    in percent of the positive's score.

    Rows without a label or vector, or with a component that is missing or not finite,
    take no part, nor do rows so long (2^30 and more after scaling) that scores could
    exceed 64 bits.  Rows meet only rows with as many components.  Repeated rows and
    rows that share a key count as rows of their own; rows without a key come last.
    """
    ship_package(vectors)
    scaled = F.transform(vector, lambda x: x.cast("double") * F.lit(float(scale)))
    length = F.aggregate("cells", F.lit(0.0), lambda total, x: total + (F.abs(x) + 1) * (F.abs(x) + 1))
    rows = with_row_ids(
        vectors.select(F.col(key).alias("key"), F.col(label).cast("string").alias("label"), scaled.alias("cells"),
                       F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
        .where(F.col("label").isNotNull() & F.coalesce(length < LARGEST, F.lit(False)))
        .withColumn("size", F.size("cells")), "row")
    anchors = rows.where("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")
    n_anchors, n_rows = anchors.count(), rows.count()

    def same_label(a: pa.Table, b: pa.Table, scores: np.ndarray, same: np.ndarray) -> Choice:
        yield 0, same & (a["row"].to_numpy()[:, None] != b["row"].to_numpy()[None, :]), positives

    def within_window(a: pa.Table, b: pa.Table, scores: np.ndarray, same: np.ndarray) -> Choice:
        goals = a["goals"].to_pylist()
        for place in range(positives):
            # Bounds in whole numbers; an anchor with fewer positives gets an empty window.
            own = [g[place] if place < len(g) else None for g in goals]
            low = np.array([1 if g is None else -(-window[0] * g // 100) for g in own], np.int64)
            high = np.array([0 if g is None else window[1] * g // 100 for g in own], np.int64)
            yield place + 1, ~same & (scores >= low[:, None]) & (scores <= high[:, None]), negatives

    near = settle(ranked(compare(anchors, rows, n_anchors, n_rows, same_label), positives))
    goals = near.groupBy(F.col("anchor").alias("row")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "score")))["score"].alias("goals"))
    far = ranked(compare(anchors.join(goals, "row"), rows, n_anchors, n_rows, within_window), negatives)
    names = anchors.select(F.col("row").alias("anchor"), F.col("key").alias("anchor_id"))
    pairs = near.join(names, "anchor").select("anchor", F.col("rank").alias("place"), "anchor_id",
                                              F.col("key").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(pairs, ["anchor", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("key").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
