"""Removing byte strings that occur more than once in a corpus, with suffix arrays.

One array over the whole corpus would not fit a machine, and most of a corpus
is unique.  So windows of ``length`` bytes are dealt to shards by content: each
window belongs to its anchor, the 64-byte string in it with the smallest hash.
Equal windows have equal anchors.  Neighbouring windows with one anchor form a
region.

* An anchor that occurs once rules out all its windows.
* Regions that are equal as a whole repeat each other, known from their hashes.
* What is left are different regions of one anchor, such as the edges of a
  passage.  A suffix array per shard finds the windows they share.
* An anchor with more different regions than a shard holds, such as one at the edge
  of a passage that a third of all texts quote, is split further by what stands
  around it, down to single windows that are counted by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import settle, ship_package, with_row_ids
from shelfwise.llm.suffix_array import BASE, RollingHash, common_prefixes, suffix_array

ANCHOR = 64
BATCH_BYTES = 2_000_000
SHARD_BYTES = 2_000_000   # text in one suffix array
CROWD = 2500              # different regions of one anchor that a suffix array takes
BLOCK = 16                # neighbouring windows that are ruled out together
PLACE_BITS = np.uint64(24)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, from running minima inside blocks."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def regions(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """(text number, start, bytes, anchor, content) of the regions of all texts.

    ``anchor`` and ``content`` are hashes; that of the content covers the place of the
    anchor.  A region's windows start at its first ``bytes - length + 1`` places.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    hashes = RollingHash(data)
    grams = hashes.windows(ANCHOR)
    packed = grams >> PLACE_BITS << PLACE_BITS | np.arange(len(grams), dtype=np.uint64)
    anchor_at = (_sliding_least(packed, length - ANCHOR + 1) & np.uint64((1 << 24) - 1)).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)[:len(anchor_at)]
    first = np.concatenate([[True], (anchor_at[1:] != anchor_at[:-1]) | (owner[1:] != owner[:-1])])
    start = np.flatnonzero(first)
    stop = np.append(start[1:], len(anchor_at))
    text = owner[start]
    stop = np.minimum(stop, ends[text] - length + 1)  # windows stay inside their text
    start, stop, text = (x[stop > start] for x in (start, stop, text))
    size, at = stop - start + length - 1, anchor_at[start]
    content = hashes.of(start, size) ^ (at - start).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return text, start - (ends - sizes)[text], size, grams[at].view(np.int64), content.view(np.int64)


def _encoded(column: pa.Array) -> list[bytes]:
    return [v or b"" for v in column.cast(pa.binary()).to_pylist()]


def _find_regions(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, at = _encoded(batch.column(1)), 0
            while at < len(texts):
                stop, held = at, 0
                while stop < len(texts) and (stop == at or held + len(texts[stop]) <= BATCH_BYTES):
                    held += len(texts[stop])
                    stop += 1
                for offset, part in _pieces(texts[at:stop], length):
                    text, start, size, anchor, content = regions(part, length)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(at + text)), pa.array(offset + start), pa.array(size),
                         pa.array(anchor), pa.array(content)], ["_id", "_start", "_size", "_anchor", "_content"])
                at = stop
    return run


def _pieces(texts: list[bytes], length: int) -> Iterator[tuple[int, list[bytes]]]:
    """The texts at once, or a very long one in pieces whose windows don't repeat."""
    if len(texts) > 1 or len(texts[0]) <= 1 << 23:
        yield 0, texts
        return
    for at in range(0, len(texts[0]) - length + 1, 1 << 23):
        yield at, [texts[0][at:at + (1 << 23) + length - 1]]


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Places in each text where a ``length``-byte string starts that starts elsewhere too."""
    sizes = np.array([len(t) for t in texts])
    # 1 stands between texts, and no string with one in it counts.
    joined = np.frombuffer(b"\0".join(texts), np.uint8).astype(np.int16) + 2
    firsts = np.cumsum(sizes + 1) - sizes - 1
    joined[firsts[1:] - 1] = 1
    order = suffix_array(joined)
    shared = common_prefixes(joined, order, length, length) > 0
    # The suffix sorted before one that shares enough starts a repeat as well.
    shared[order[:-1][shared[order[1:]]]] = True
    return [np.flatnonzero(shared[a:a + max(n - length + 1, 0)]) for a, n in zip(firsts, sizes, strict=True)]


def _runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each row of consecutive numbers."""
    breaks = np.flatnonzero(np.diff(starts) > 1)
    return starts[np.append(0, breaks + 1)], starts[np.append(breaks, len(starts) - 1)]


def _search_shards(length: int):
    """Suffix arrays over the anchors of a partition, several to an array; rows come sorted by anchor."""
    def search(ids: list, starts: list[int], texts: list[bytes], id_type: pa.DataType) -> pa.RecordBatch:
        found = [(i, start + a, start + b + length) for i, start, hits in
                 zip(ids, starts, repeated_starts(texts, length) if texts else [], strict=True) if len(hits)
                 for a, b in zip(*(x.tolist() for x in _runs(hits)), strict=True)]
        columns = list(zip(*found, strict=True)) or [[]] * 3
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (id_type, pa.int64(), pa.int64()), strict=True)], ["_id", "_from", "_to"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, starts, texts, held, last, id_type = [], [], [], 0, None, None
        for batch in batches:
            id_type = batch.schema.field(1).type
            for anchor, i, start, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if anchor != last and held >= SHARD_BYTES:
                    yield search(ids, starts, texts, id_type)
                    ids, starts, texts, held = [], [], [], 0
                last = anchor
                ids.append(i)
                starts.append(start)
                texts.append(text)
                held += len(text)
        if texts:
            yield search(ids, starts, texts, id_type)
    return run


def _windows_of(anchors: np.ndarray, texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """The windows of regions in blocks: (region, first window, core) per block, block ends, window hashes.

    Blocks are cut by distance to the anchor, so equal windows of two regions lie in like
    blocks.  The core is what all windows of such a block have in common, as a hash.
    """
    sizes = np.array([len(t) for t in texts])
    data, firsts = np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes) - sizes
    hashes, region = RollingHash(data), np.repeat(np.arange(len(texts)), sizes)
    grams = hashes.windows(ANCHOR).view(np.int64)
    hits = np.flatnonzero(grams == anchors[region[:len(grams)]])
    anchor_at = hits[np.unique(region[hits], return_index=True)[1]]  # the leftmost of each region
    at = np.flatnonzero(np.arange(len(data)) - firsts[region] <= (sizes - length)[region])
    region = region[at]
    block = (anchor_at[region] - at) // BLOCK
    new = np.flatnonzero(np.r_[True, (region[1:] != region[:-1]) | (block[1:] != block[:-1])])
    region, first, block = region[new], at[new], block[new]
    core = hashes.of(anchor_at[region] - BLOCK * block, length - BLOCK + 1) ^ block.astype(np.uint64) * BASE
    return region, first - firsts[region], core.view(np.int64), np.append(new, len(at)), hashes.of(at, length).view(np.int64)


def _split_crowds(length: int):
    """Crowded regions become a row per block of windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _cut(batches):
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                region, first, core, ends, windows = _windows_of(part.column(0).to_numpy(), part.column(3).to_pylist(), length)
                starts = part.column(2).to_numpy()[region]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(core), part.column(1).take(pa.array(region)), pa.array(starts), pa.array(starts + first),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(windows))],
                    ["_core", "_id", "_region", "_first", "_windows"])
    return run


def _recurring(rows: DataFrame, *names: str) -> DataFrame:
    """The rows whose values of ``names`` others have too.

    The values are written first.  So the join shuffles both sides anew, and Spark can
    split a value that very many rows share.
    """
    often = settle(rows.groupBy(*names).agg(F.count("*").alias("_n")).filter("_n > 1").select(*names))
    return rows.join(often, list(names))


def _crowded_stretches(texts: DataFrame, length: int) -> DataFrame:
    """(_id, _from, _to) of the repeated windows of crowded regions."""
    kind = texts.schema["_id"].dataType.simpleString()
    blocks = settle(texts.mapInArrow(
        _split_crowds(length), f"_core long, _id {kind}, _region long, _first long, _windows array<long>"))
    windows = (_recurring(blocks, "_core").select("_core", "_id", "_region", "_first", F.posexplode("_windows").alias("_n", "_window"))
               .select("_core", "_id", "_region", (F.col("_first") + F.col("_n")).alias("_at"), "_window"))
    # The windows of a region all hold its anchor, so two repeats always touch and the outermost say it all.
    # Equal windows have equal cores, and two hashes keep different ones apart in a very large corpus.
    return _recurring(windows, "_core", "_window").groupBy("_id", "_region").agg(
        F.min("_at").alias("_from"), (F.max("_at") + length).alias("_to")).drop("_region")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with a list of wanted regions become a row per region."""
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            batch = whole.slice(at, 500)
            owners, rows = [], []
            for n, (text, wanted) in enumerate(zip(_encoded(batch.column(1)), batch.column(2).to_pylist(), strict=True)):
                owners += [n] * len(wanted)
                rows += [(w["_anchor"], w["_start"], text[w["_start"]:w["_start"] + w["_size"]]) for w in wanted]
            anchors, starts, parts = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors, pa.int64()), batch.column(0).take(pa.array(owners, pa.int64())),
                 pa.array(starts, pa.int64()), pa.array(parts, pa.binary())], ["_anchor", "_id", "_start", "_text"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leaves out the union of a text's repeated stretches."""
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            batch, rows = whole.slice(at, 500), []
            for text, stretches in zip(_encoded(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                kept, done, spans = [], 0, 0
                for a, b in sorted((s["_from"], s["_to"]) for s in stretches or ()):
                    if a > done or not spans:
                        kept.append(text[done:a])
                        spans += 1
                    done = max(done, b)
                kept = b"".join([*kept, text[done:]])
                rows.append((len(text), len(text) - len(kept), spans, kept))
            columns = [pa.array(c, t) for c, t in
                       zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["_id", "n_bytes", "n_removed", "n_spans", "kept"])


def repeated_stretches(docs: DataFrame, length: int, crowd: int = CROWD) -> DataFrame:
    """(_id, _from, _to): byte stretches of ``_text`` covered by strings that occur elsewhere too."""
    kind = docs.schema["_id"].dataType.simpleString()
    found = settle(docs.filter(F.octet_length("_text") >= length).mapInArrow(
        _find_regions(length), f"_id {kind}, _start long, _size long, _anchor long, _content long"))
    same = found.groupBy("_anchor", "_content").agg(
        F.count("*").alias("_copies"), F.min(F.struct("_id", "_start", "_size")).alias("_one"))
    anchors = same.groupBy("_anchor").agg(F.count("*").alias("_kinds"), F.max("_copies").alias("_most"))
    kinds = settle(same.join(anchors.filter("_kinds > 1 or _most > 1"), "_anchor").drop("_most"))

    whole = found.join(kinds.filter("_copies > 1").select("_anchor", "_content"), ["_anchor", "_content"]).select(
        "_id", F.col("_start").alias("_from"), (F.col("_start") + F.col("_size")).alias("_to"))

    def wanted(which: str) -> DataFrame:
        """Per text, the regions whose anchor has others; one region of each content."""
        return (kinds.filter(which).select("_anchor", "_one.*").groupBy("_id")
                .agg(F.collect_list(F.struct("_anchor", "_start", "_size")).alias("_wanted")))  # as many as a text has

    def texts_with(regions: DataFrame) -> DataFrame:
        return docs.join(regions, "_id").select("_id", "_text", "_wanted")

    texts = texts_with(wanted(f"_kinds between 2 and {crowd}")).mapInArrow(
        _cut, f"_anchor long, _id {kind}, _start long, _text binary")
    edges = (texts.repartition("_anchor").sortWithinPartitions("_anchor").select("_anchor", "_id", "_start", "_text")
             .mapInArrow(_search_shards(length), f"_id {kind}, _from long, _to long"))
    stretches, crowded = whole.unionByName(edges), f"_kinds > {crowd}"
    if kinds.filter(crowded).isEmpty():
        return stretches
    # Written first, the list has a known size, and Spark need not shuffle all texts for a short one.
    return stretches.unionByName(_crowded_stretches(texts_with(settle(wanted(crowded))), length))


def remove_repeats(docs: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text",
                   crowd: int = CROWD) -> DataFrame:
    """One row per document: ``key``, n_bytes, n_removed, n_spans, kept (binary).

    Removes each UTF-8 byte covered by a ``length``-byte string that starts anywhere
    else too, in the same text or another one.  Strings are judged on the input, so
    all copies go, and never reach over the end of a text.  Null texts count as
    empty.  Rows may share a ``key`` or have none.  ``crowd`` is the
    number of different surroundings of one string that go to one suffix array; it
    bounds memory and does not change the result.
    """
    ship_package(docs)
    if length < 2 * ANCHOR:
        raise ValueError(f"strings must have {2 * ANCHOR} bytes or more")
    rows = with_row_ids(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")), "_id")
    stretches = (repeated_stretches(rows.select("_id", "_text"), length, crowd).groupBy("_id")
                 .agg(F.collect_set(F.struct("_from", "_to")).alias("_stretches")))  # as many as a text has
    kind = rows.schema["_key"].dataType.simpleString()
    return (rows.join(stretches, "_id", "left").select(F.col("_key").alias("_id"), "_text", "_stretches")
            .mapInArrow(_remove, f"_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("_id", key))
