"""Near-duplicates by SimHash, found through Golay-coded keys.

The binary Golay code of length 23 is perfect: each 23-bit word lies within three
bits of exactly one of its 4096 codewords.  A segment of a fingerprint is decoded
to the index of that codeword, and, when it lies three bits away, also to the
five codewords at four bits.  Two segments that differ in one bit then always
share an index: the nearest codeword of either is among the indices of the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, permutations, product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import settle, ship_package

GENERATOR = 0b101011100011  # of the Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
SEGMENTS = ((0, 21), (21, 21), (42, 22))  # first bit and width; together 64 bits
MOST_BITS = 3
BLOCK = 20_000


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash over word shingles, A-Z lower-cased; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII rules only
    if not words:
        return 0
    totals, count = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    for at in range(0, count, BLOCK):
        part = words[at:at + BLOCK + shingle - 1]
        strings = map(b" ".join, zip(*(part[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(part)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, strings, repeat(seed)), ">u8")
        totals += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * totals > count).tobytes(), "big")


@cache
def golay_errors() -> np.ndarray:
    """Per syndrome the error patterns of the codewords nearby: the nearest, then those at four bits.

    Unused places hold -1.
    """
    patterns = [sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)]
    table, used = np.full((2048, 6), -1, np.int64), np.zeros(2048, int)
    for pattern, syndrome in zip(patterns, syndromes(np.array(patterns, np.int64)), strict=True):
        if pattern.bit_count() < 4 or table[syndrome, 0].item().bit_count() == 3:
            table[syndrome, used[syndrome]] = pattern
            used[syndrome] += 1
    return table


def syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words divided by the code's generator."""
    left = words.astype(np.int64)
    for bit in range(22, 10, -1):
        left = np.where(left >> bit & 1, left ^ (GENERATOR << (bit - 11)), left)
    return left


def golay_indices(words: np.ndarray) -> np.ndarray:
    """Per word up to six codeword indices (12 bits), nearest first; -1 where there are fewer."""
    errors = golay_errors()[syndromes(words)]
    return np.where(errors < 0, -1, (words[:, None].astype(np.int64) ^ errors) >> 11)


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(positions in ``prints``, keys): any two prints within three bits share a key.

    Three errors over three segments leave these cases.
      * Two segments are equal: both, whole, form the key.
      * One segment is equal and another differs in one bit: the key is the whole
        segment and an index of the other.
      * Each segment differs in one bit: the key is an index of each.
    One differing bit changes a segment's parity.  So only prints with an even
    segment need all indices; odd ones give the nearest alone.
    """
    parts = [(prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    codes = [golay_indices(p) for p in parts]
    even = [np.bitwise_count(p) % 2 == 0 for p in parts]
    everyone, owners, keys = np.arange(len(prints)), [], []

    def give(which: np.ndarray, key: np.ndarray, tag: int) -> None:
        owners.append(everyone[which])
        keys.append(key[which] | np.int64(tag) << np.int64(58))

    for tag, (i, j) in enumerate(combinations(range(3), 2)):
        give(everyone >= 0, parts[i] | parts[j] << 22, tag)
    for tag, (i, j) in enumerate(permutations(range(3), 2), start=3):
        for n in range(6):
            code = codes[j][:, n]
            give((code >= 0) & (even[j] | (n == 0)), parts[i] | code << 22, tag)
    for ns in product(range(6), repeat=3):
        a, b, c = (codes[s][:, n] for s, n in enumerate(ns))
        give((a >= 0) & (b >= 0) & (c >= 0) & (even[0] | (ns == (0, 0, 0))), a | b << 12 | c << 24, 9)
    return np.concatenate(owners), np.concatenate(keys)


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["_id", "_print"])
    return run


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        every = batch.column(0).to_numpy(zero_copy_only=False)
        for at in range(0, len(every), BLOCK // 4):
            prints = every[at:at + BLOCK // 4]
            owners, keys = golay_keys(prints.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[owners])], ["_key", "_print"])


def _forest(prints: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links that connect what chains of close prints connect, at most one per print."""
    left, links = prints[1:], []
    frontier = prints[:1]
    while len(left):
        reached = np.zeros(len(left), bool)
        source = np.zeros(len(left), np.int64)
        for p in frontier:
            new = ~reached & (np.bitwise_count(left.view(np.uint64) ^ p.view(np.uint64)) <= most_bits)
            source[new], reached[new] = p, True
        links += zip(source[reached].tolist(), left[reached].tolist(), strict=True)
        frontier, left = left[reached], left[~reached]
        if not len(frontier):  # this tree is complete: start the next
            frontier, left = left[:1], left[1:]
    return links


def _links(most_bits: int):
    """Links inside each run of equal keys; rows come sorted by key and print."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys, held = np.empty(0, np.int64), np.empty(0, np.int64)

        def linked(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, int)
            sizes = np.diff(np.r_[starts, len(keys)])
            twos = starts[sizes == 2]
            close = twos[np.bitwise_count(prints[twos].view(np.uint64) ^ prints[twos + 1].view(np.uint64)) <= most_bits]
            more = [link for s, n in zip(starts[sizes > 2], sizes[sizes > 2], strict=True)
                    for link in _forest(np.unique(prints[s:s + n]), most_bits)]
            a, b = np.array(more, np.int64).reshape(-1, 2).T
            a, b = np.r_[prints[close], a], np.r_[prints[close + 1], b]
            return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["_a", "_b"])

        for batch in batches:
            keys = np.r_[held_keys, batch.column(0).to_numpy(zero_copy_only=False)]
            prints = np.r_[held, batch.column(1).to_numpy(zero_copy_only=False)]
            if not len(keys):
                continue
            last = np.searchsorted(keys, keys[-1])  # the last run may go on in the next batch
            yield linked(keys[:last], prints[:last])
            held_keys, held = keys[last:], prints[last:]
        yield linked(held_keys, held)
    return run


def connected(links: DataFrame) -> DataFrame:
    """(_node, _root): the smallest node that links (_a, _b) reach, for each linked node.

    Alternates two steps until nothing changes: each node's larger neighbours
    link to its smallest one, then its smaller neighbours do.  Paths halve each
    time and links never multiply.  Every step works on a written table.
    """
    both = lambda e: e.select("_a", "_b").unionByName(e.select(F.col("_b").alias("_a"), F.col("_a").alias("_b")))

    def step(edges: DataFrame, larger: bool) -> DataFrame:
        near = both(edges) if larger else edges.select(F.greatest("_a", "_b").alias("_a"), F.least("_a", "_b").alias("_b"))
        least = near.groupBy("_a").agg(F.min("_b").alias("_m")).withColumn("_m", F.least("_a", "_m"))
        joined = near.join(least, "_a")
        moved = joined.filter(F.col("_b") > F.col("_a")) if larger else joined
        out = moved.select(F.col("_b").alias("_a"), F.col("_m").alias("_b"))
        if not larger:
            out = out.unionByName(least.select("_a", F.col("_m").alias("_b")))
        return out.filter("_a <> _b").distinct()

    edges, before = settle(links.select("_a", "_b").filter("_a <> _b").distinct()), None
    while True:
        edges = settle(step(step(edges, larger=True), larger=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("_a", "_b").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.select(F.col("_a").alias("_node"), F.col("_b").alias("_root"))
        before = now


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    most_bits: int = MOST_BITS) -> DataFrame:
    """One row per document: ``key``, fingerprint (16 hex digits), component_id.

    Documents link when their fingerprints differ in at most ``most_bits`` (up to
    3).  ``component_id`` is the smallest key that links reach, its own included.
    Null and empty texts have fingerprint zero and link like any other.  Equal
    fingerprints count once in the search, however many documents share one.  A
    key's bucket yields a spanning forest, not its pairs.
    """
    ship_package(docs)
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError("the keys find differences of at most 3 bits")
    id_type = docs.schema[key].dataType.simpleString()
    prints = settle(docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"))
                    .mapInArrow(_fingerprints(shingle), f"_id {id_type}, _print long"))
    distinct = prints.groupBy("_print").agg(F.min("_id").alias("_first"))
    # A fingerprint of 8 bytes becomes many keys: spread by number of rows, not by their small size.
    # Without a key, as Spark leaves out a repartition by the column that was just grouped by.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = distinct.select("_print").repartition(tasks).mapInArrow(_keys, "_key long, _print long")
    links = (keyed.repartition("_key").sortWithinPartitions("_key", "_print")
             .mapInArrow(_links(most_bits), "_a long, _b long"))
    roots = connected(links)
    member = distinct.join(roots, F.col("_print") == F.col("_node"), "left").select(
        "_print", "_first", F.coalesce("_root", "_print").alias("_root"))
    first = member.groupBy("_root").agg(F.min("_first").alias("component_id"))
    classes = member.join(first, "_root").select("_print", "component_id")
    return prints.join(classes, "_print").select(
        F.col("_id").alias(key), F.lower(F.lpad(F.hex("_print"), 16, "0")).alias("fingerprint"), "component_id")
