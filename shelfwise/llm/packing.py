"""Packing tokenized documents into training sequences of equal length."""

from __future__ import annotations

import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm.common import numbered, settle, ship_package

CAPACITY = 2048  # ids of a sequence
SLACK = 4  # places that the end of a document may leave empty
SHARED = 1 << 62  # first number of the sequences that several workers fill

# How this kind of vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteEncoder:
    """Encodes texts with a byte-level BPE vocabulary.

    The file's merges are run by tiktoken, which gives the ids of the tokenizers
    library several times as fast.  Ids are little-endian unsigned 32-bit integers.
    """

    def __init__(self, vocabulary: str):
        self.library = Tokenizer.from_str(vocabulary)
        content = json.loads(vocabulary)
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        # Printable bytes stand for themselves in the file, the others for the characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = sorted(set(range(256)) - set(printable))
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(map(byte_of.__getitem__, piece)): i for piece, i in content["model"]["vocab"].items()
                 if piece not in special}
        self.merges = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        return self.merges.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

    def confirm(self, text: str, packed: bytes) -> None:
        if self.library.encode(text, add_special_tokens=False).ids != memoryview(packed).cast("I").tolist():
            raise ValueError(f"the tokenizers library encodes {text[:40]!r} otherwise")


@lru_cache(maxsize=1)
def encoder_of(vocabulary: str) -> ByteEncoder:
    """One encoder for all tasks of a worker process."""
    return ByteEncoder(vocabulary)


@lru_cache(maxsize=4)
def cuts(capacity: int, slack: int) -> list[list[tuple[int, int]]]:
    """How to cut each length below ``capacity``: (length, slot) of its pieces.

    Slots are reciprocals of the capacity: k of them fill a sequence.  A rest that
    leaves at most ``slack`` places of its slot empty stays whole; of any other one
    the largest slot that it fills is cut off.
    """
    slots = sorted({capacity // k for k in range(1, capacity + 1)})
    above = np.searchsorted(slots, np.arange(capacity + 1))
    pieces: list[list[tuple[int, int]]] = [[]]
    for rest in range(1, capacity + 1):
        slot = slots[above[rest]]
        if slot - rest > slack:
            slot = slots[above[rest] - 1]
            pieces.append([(slot, slot), *pieces[rest - slot]])
        else:
            pieces.append([(rest, slot)])
    return pieces


class Bins:
    """The sequences that one worker fills, one open at a time for each slot size.

    A sequence takes as many pieces of its slot size as fit, wherever they come from,
    so workers need nothing of each other.  A piece is a list that starts with its length.
    """

    def __init__(self, capacity: int, first: int):
        self.capacity, self.next, self.open = capacity, first, defaultdict(list)

    def add(self, slot: int, piece: list) -> list[list]:
        """Takes a piece; returns the pieces of its sequence, with their places, if that is now full."""
        self.open[slot].append(piece)
        if len(self.open[slot]) < self.capacity // slot:
            return []
        offset, pieces = 0, self.open.pop(slot)
        for piece in pieces:
            piece += [self.next, offset]
            offset += piece[0]
        self.next += 1
        return pieces


def cut_and_fill(docs: DataFrame, vocabulary: str, end_id: int, capacity: int, slack: int, keep_ids: bool) -> DataFrame:
    """Encodes and cuts the documents; each task fills sequences of its own.

    Pieces of sequences that a task leaves unfilled have no sequence_id yet.
    """
    names = "length long, piece long, _id {}, start long, ids_crc32 long, doc_tokens long, slot int, ids binary, " \
            "sequence_id long, offset long".format(docs.schema[0].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, plan, end = encoder_of(vocabulary), cuts(capacity, slack), end_id.to_bytes(4, "little")
        number = TaskContext.get().partitionId() << 33
        bins = Bins(capacity, number)
        for whole in batches:
            kinds = [pa.int64(), pa.int64(), whole.schema[0].type, pa.int64(), pa.int64(), pa.int64(), pa.int32(),
                     pa.binary(), pa.int64(), pa.int64()]
            table = lambda rows: pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds, strict=True)],
                [field.split()[0] for field in names.split(", ")])
            for at in range(0, whole.num_rows, 500):
                placed = []
                for i, (key, text) in enumerate(zip(*(c.to_pylist() for c in whole.slice(at, 500).columns), strict=True)):
                    ids = encoder.encode(text or "")
                    if i == 0:
                        encoder.confirm(text or "", ids)
                    ids += end
                    total, start = len(ids) // 4, 0
                    for length, slot in [(capacity, capacity)] * (total // capacity) + plan[total % capacity]:
                        own = ids[4 * start:4 * (start + length)]
                        placed += bins.add(slot, [length, number, key, start, zlib.crc32(own), total, slot,
                                                  own if keep_ids else None])
                        number, start = number + 1, start + length
                if placed:
                    yield table(placed)
        rest = [[*piece, None, None] for pieces in bins.open.values() for piece in pieces]
        if rest:
            yield table(rest)

    return settle(docs.mapInArrow(run, names))


def fill_last(pieces: DataFrame, capacity: int) -> DataFrame:
    """Places the pieces that are too few to fill a sequence of their slot size, longest first.

    They are fewer than ``capacity // slot`` for each of the slot sizes, whatever the
    number of documents, so one task takes them all.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = list(batches)
        if not given:
            return
        table = pa.Table.from_batches(given).sort_by([("length", "descending"), ("piece", "ascending")])
        lengths = table["length"].to_pylist()
        free, places = np.full(len(lengths), capacity), []
        for length in lengths:
            at = int(np.argmax(free >= length))
            places.append((SHARED + at, capacity - int(free[at])))
            free[at] -= length
        for name, values in zip(("sequence_id", "offset"), zip(*places), strict=True):
            table = table.set_column(table.schema.get_field_index(name), name, pa.array(values, pa.int64()))
        yield from table.to_batches()

    return pieces.repartition(1).mapInArrow(run, pieces.schema)


def pack_documents(docs: DataFrame, end_id: int, vocabulary_file: str | None = None, key: str = "doc_id",
                   text: str = "text", capacity: int = CAPACITY, slack: int = SLACK, keep_ids: bool = True) -> DataFrame:
    """One row per piece of a document: ``key``, start, length, ids_crc32, doc_tokens, sequence_id, offset, ids.

    A document is the ids of its whole text and ``end_id``; a null text counts as
    empty.  Pieces of one sequence lie side by side from offset 0.  Lengths that miss
    a reciprocal of the capacity are cut at one, so that k pieces fill a sequence; each
    task fills its own, and what tasks leave over is filled together by the same rule.
    Rows are packed one by one, so missing or repeated keys do no harm.  An empty table
    gives no rows.  ``ids`` (binary, four little-endian bytes each) is null without ``keep_ids``.

    ``vocabulary_file`` is read once, here; the default is ``byte_bpe_50k.json`` in
    the folder that TOKENIZER_DIR names.
    """
    ship_package(docs)
    with open(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    pieces = cut_and_fill(docs.select(F.col(key).alias("_id"), F.col(text).alias("_text")),
                          vocabulary, end_id, capacity, slack, keep_ids)
    left = pieces.where("sequence_id is null")
    fit = F.floor(F.lit(capacity) / F.col("slot"))
    counts = left.groupBy("slot").agg(F.count("*").alias("_count"))  # a row for each of some 90 slot sizes
    left = (numbered(left.drop("sequence_id", "offset"), ["slot"], ["piece"], "_number").drop("_rows")
            .join(F.broadcast(counts), "slot")
            .withColumn("sequence_id", F.when(F.col("_number") < F.col("_count") - F.col("_count") % fit,
                                              F.shiftleft(F.col("slot").cast("long"), 44) + F.lit(SHARED)
                                              + F.lit(capacity) + F.floor(F.col("_number") / fit))))
    left = settle(left.drop("_number", "_count"))
    before = Window.partitionBy("sequence_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    shared = (left.where("sequence_id is not null")
              .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))))
    last = left.where("sequence_id is null").withColumn("offset", F.lit(None).cast("long"))
    return (pieces.where("sequence_id is not null").unionByName(shared)
            .unionByName(fill_last(last.select(pieces.columns), capacity))
            .select(F.col("_id").alias(key), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"))


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, ids (binary) and lengths of the pieces, in order.

    A sequence holds no more than its capacity, so no group is large.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    return (packed.groupBy("sequence_id").agg(parts.alias("_parts"))
            .select("sequence_id", F.expr("aggregate(_parts, X'', (all, p) -> all || p.ids)").alias("ids"),
                    F.col("_parts.length").alias("lengths")))
