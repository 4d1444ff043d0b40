"""Encoding and decoding with SentencePiece vocabularies of the merge type."""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import ship_package

SPACE = "\u2581"  # stands for a space inside pieces
REMEMBERED = 1_000_000  # encoded parts that a worker keeps
SHORT = (6, 9, 13, 24)  # lengths up to which parts are merged side by side
END, NEVER = -1, 1 << 40

_PARTS = re.compile(f"{SPACE}+[^{SPACE}]*")


class MergeEncoder:
    """Encodes texts by merging the best-scored pair of neighbours first.

    No piece has a space behind another character, so no merge crosses from one
    part (spaces and the word behind them) into the next and each part can be
    encoded alone.  Results are kept as little-endian unsigned 32-bit integers.
    """

    def __init__(self, model: bytes):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = lib.get_piece_size()
        plain = [i for i in range(size) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))]
        pieces = {lib.id_to_piece(i): i for i in plain}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces):
            raise ValueError("this vocabulary has pieces that reach over a space")
        if any(lib.is_unused(i) for i in plain) or not {c for piece in pieces for c in piece} <= pieces.keys():
            raise ValueError("vocabularies with unused pieces or without single characters are not supported")
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.begin, self.end = (i.to_bytes(4, "little") for i in (lib.bos_id(), lib.eos_id()))
        self.single = {chr(i) for i in range(128)} | {piece for piece in pieces if len(piece) == 1}
        # The symbol of each character; 0 for those that need several bytes.
        self.symbols = np.zeros(0x110000, np.int64)
        self.symbols[:128] = self.bytes[:128]
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        # Which neighbours make which piece, and how early it is due: 0 for the best score.
        due = np.zeros(size, np.int64)
        due[plain] = np.unique([-lib.get_score(i) for i in plain], return_inverse=True)[1]
        pairs = sorted((pieces[p[:k]] << 32 | pieces[p[k:]], i) for p, i in pieces.items() for k in range(1, len(p))
                       if p[:k] in pieces and p[k:] in pieces)
        self.pairs, self.made = np.array(pairs, np.int64).reshape(-1, 2).T.copy()
        self.due = due[self.made]
        self.known: dict[str, bytes] = {}

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """When each pair is due, NEVER if it makes no piece, and the piece."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.due[at], NEVER), self.made[at]

    def merge_short(self, parts: list[str]) -> list[bytes]:
        """Encodes parts side by side, each row with an agenda of its neighbouring pairs.

        Each round takes the pair due first from every agenda, the leftmost if
        several are, merges it and enters the two pairs that the merge has made.
        """
        lengths = np.array([len(p) for p in parts])
        width = int(lengths.max()) + 1
        symbols = np.full((len(parts), width), END, np.int64)
        symbols[np.arange(width) < lengths[:, None]] = self.symbols[np.frombuffer("".join(parts).encode("utf-32-le"), "<u4")]
        done = symbols.copy()
        agenda, makes = self.look_up(symbols[:, :-1], symbols[:, 1:])
        rows, places = np.arange(len(parts)), np.arange(width)
        while True:
            first = agenda.argmin(axis=1)
            going = agenda[np.arange(len(agenda)), first] < NEVER
            done[rows[~going], :symbols.shape[1]] = symbols[~going]
            symbols, agenda, makes, rows, first = (x[going] for x in (symbols, agenda, makes, rows, first))
            if not len(rows):
                break
            all_rows, behind = np.arange(len(rows)), places[:symbols.shape[1]] > first[:, None]
            symbols[all_rows, first] = makes[all_rows, first]
            close_up = lambda x, fill, gap: np.where(gap, np.pad(x[:, 1:], ((0, 0), (0, 1)), constant_values=fill), x)
            symbols = close_up(symbols, END, behind)
            agenda, makes = close_up(agenda, NEVER, behind[:, :-1]), close_up(makes, 0, behind[:, :-1])
            for left in (first - 1, first):
                some = (left >= 0) & (left < agenda.shape[1])
                r, at = all_rows[some], left[some]
                agenda[r, at], makes[r, at] = self.look_up(symbols[r, at], symbols[r, at + 1])
        counts = (done != END).argmin(axis=1)
        packed = done[places < counts[:, None]].astype("<u4").tobytes()
        ends = 4 * np.cumsum(counts)
        return [packed[a:b] for a, b in zip((ends - 4 * counts).tolist(), ends.tolist(), strict=True)]

    def merge_long(self, part: str) -> bytes:
        """Encodes one part of any length and any characters, its agenda in a heap."""
        symbols = [[int(s)] if (s := self.symbols[ord(c)]) else [self.bytes[b] for b in c.encode()] for c in part]
        symbols = np.array([s for group in symbols for s in group], np.int64)
        due, makes = (x.tolist() for x in self.look_up(symbols[:-1], symbols[1:]))
        symbols = symbols.tolist()
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(when, i, symbols[i], symbols[i + 1], makes[i]) for i, when in enumerate(due) if when < NEVER]
        heapify(agenda)
        while agenda:
            _, i, left, right, made = heappop(agenda)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue  # another merge was due before and took one of them
            symbols[i], symbols[j], after[i] = made, END, after[j]
            if after[j] < n:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n:
                    when, made = self.look_up(np.int64(symbols[a]), np.int64(symbols[b]))
                    if when < NEVER:
                        heappush(agenda, (int(when), a, symbols[a], symbols[b], int(made)))
        return np.array([s for s in symbols if s != END], "<u4").tobytes()

    def learn(self, parts: set[str]) -> dict[str, bytes]:
        """The ids of distinct parts; those of like length are merged together."""
        packed, groups = {}, [[] for _ in SHORT]
        for part in parts:
            size = bisect_left(SHORT, len(part))
            if size < len(SHORT) and self.single.issuperset(part):
                groups[size].append(part)
            else:
                packed[part] = self.merge_long(part)
        for group in filter(None, groups):
            packed.update(zip(group, self.merge_short(group), strict=True))
        self.confirm(packed)
        return packed

    def confirm(self, packed: dict[str, bytes]) -> None:
        """Has the library encode the same parts, each behind a letter, which keeps its spaces."""
        lead = self.library.encode("x")
        for (part, ids), want in zip(packed.items(), self.library.encode([f"x{part}" for part in packed], num_threads=1),
                                     strict=True):
            if want[:len(lead)] != lead or memoryview(ids).cast("I").tolist() != want[len(lead):]:
                raise ValueError(f"the library encodes {part[:40]!r} otherwise")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text between the begin and end ids, four bytes each."""
        split = [_PARTS.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        found = [list(map(self.known.get, parts)) for parts in split]
        gaps = [[i for i, packed in enumerate(ids) if packed is None] for ids in found]
        learned = self.learn({parts[i] for parts, places in zip(split, gaps, strict=True) for i in places})
        for parts, ids, places in zip(split, found, gaps, strict=True):
            for i in places:
                ids[i] = learned[parts[i]]
        if len(self.known) + len(learned) > REMEMBERED:
            self.known.clear()
        self.known |= learned
        return [b"".join([self.begin, *ids, self.end]) for ids in found]


@lru_cache(maxsize=1)
def encoder_of(model: bytes) -> MergeEncoder:
    """One encoder for all tasks of a worker process."""
    return MergeEncoder(model)


def encode_texts(docs: DataFrame, model_file: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ids (binary, four little-endian bytes each), decoded.

    Whole texts are encoded as the sentencepiece library does, with begin and end
    ids, and decoded by the library.  A null text counts as empty.  The library also
    encodes every part that a worker meets for the first time, and the first whole text
    of every 500; a difference is an error.
    ``model_file`` is read once, here; the default is ``piece_bpe_32k.model`` in
    the folder that TOKENIZER_DIR names.
    """
    ship_package(docs)
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model)
        library = encoder.library
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = [t or "" for t in batch.column(1).to_pylist()]
                packed = encoder.encode(texts)
                ids = [memoryview(p).cast("I").tolist() for p in packed]
                if library.encode(texts[0], add_bos=True, add_eos=True) != ids[0]:
                    raise ValueError("the library encodes a text otherwise")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(packed, pa.binary()), pa.array(library.decode(ids, num_threads=1))],
                    ["_id", "ids", "decoded"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"))
            .mapInArrow(run, f"_id {kind}, ids binary, decoded string").withColumnRenamed("_id", key))
