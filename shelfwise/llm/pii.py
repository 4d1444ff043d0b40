"""Finding personal data: exact rules, widened by a conditional random field.

The rules find well-formed e-mail addresses, IP addresses, payment cards and
international phone numbers.  A linear-chain conditional random field over the
shapes of words, trained from a small labelled table, adds what the rules miss,
such as phone numbers without a country code.  Whatever the rules find stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import ship_package

KINDS = ("email", "ip", "card", "phone")
LABELS = ("O", *(f"{part}-{kind}" for kind in KINDS for part in "BI"))
Span = tuple[str, int, int]

_EMAIL_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CLUE = re.compile(r"[0-9@]")  # no span is without one
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_NAME_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _valid(kind: str, text: str) -> bool:
    if kind == "ip":
        return all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in text.split("."))
    if kind == "card":
        return 13 <= len(d := _digits(text)) <= 19 and luhn(d)
    return kind == "email" or 9 <= len(_digits(text)) <= 15


def _emails(text: str) -> Iterator[Span]:
    """Walks from one @ to the next, so a long run of letters without one costs nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _NAME_CHARS:
            start -= 1
        if start < at and (host := _EMAIL_HOST.match(text, at + 1)):
            yield "email", start, host.end()
            done = host.end()
        at = text.find("@", max(at + 1, done))


def rule_spans(text: str) -> list[Span]:
    """Leftmost spans of each kind, by kind and start; ends are exclusive."""
    if not _CLUE.search(text):
        return []
    found = list(_emails(text))
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if _valid(kind, m.group())]
    return found


# ---------------------------------------------------------------- the random field

def windows(text: str) -> list[list[tuple[int, int]]]:
    """Word positions around the words with a digit or @, one more word on either side."""
    words = [m.span() for m in _WORD.finditer(text)]
    ranges: list[list[int]] = []
    for i, (a, b) in enumerate(words):
        if _CLUE.search(text, a, b):
            if ranges and i - 1 <= ranges[-1][1]:
                ranges[-1][1] = i + 2
            else:
                ranges.append([max(i - 1, 0), i + 2])
    return [words[a:b] for a, b in ranges]


def shape(word: str) -> str:
    """Letters as a, digits as 0 with their number up to 5, other characters as they are."""
    kept = re.sub(r"[^\W\d_]+", "a", word)
    return re.sub(r"[0-9]+", lambda m: f"0{min(len(m[0]), 5)}", kept)


def features(words: Sequence[str]) -> list[list[str]]:
    shapes = [shape(w.strip(".,;:!?\"'*#$%&|")) for w in words]
    padded = ["<", *shapes, ">"]
    return [[f"s={s}", f"p={padded[i]}", f"n={padded[i + 2]}", f"d={min(len(_digits(w)), 20)}",
             f"@={'@' in w}", f"a={bool(re.search('[A-Za-z]', w))}", f"+={w[:1]}"]
            for i, (w, s) in enumerate(zip(words, shapes, strict=True))]


@dataclass
class ShapeField:
    """Weights of a linear-chain conditional random field."""

    index: dict[str, int]
    emit: np.ndarray   # feature x label
    move: np.ndarray   # label x label

    def scores(self, sequences: Sequence[list[list[str]]]) -> np.ndarray:
        """Label scores, sequences x length x labels, padded with zeros."""
        out = np.zeros((len(sequences), max(map(len, sequences)), len(LABELS)))
        for n, sequence in enumerate(sequences):
            for t, names in enumerate(sequence):
                out[n, t] = self.emit[[i for x in names if (i := self.index.get(x)) is not None]].sum(axis=0)
        return out

    def decode(self, sequences: Sequence[list[list[str]]]) -> list[np.ndarray]:
        """The best labels of each sequence, by Viterbi over the whole batch at once."""
        if not sequences:
            return []
        scores, lengths = self.scores(sequences), np.array([len(s) for s in sequences])
        best, back = scores[:, 0] + _START, np.zeros(scores.shape, np.int8)
        for t in range(1, scores.shape[1]):
            through = best[:, :, None] + self.move
            back[:, t] = through.argmax(axis=1)
            best = np.where((t < lengths)[:, None], through.max(axis=1) + scores[:, t], best)
        labels = np.zeros(scores.shape[:2], np.int8)
        now, rows = best.argmax(axis=1), np.arange(len(sequences))
        for t in range(scores.shape[1] - 1, -1, -1):
            labels[:, t] = now
            now = np.where(t < lengths, back[rows, t, now], now)
        return [row[:n] for row, n in zip(labels, lengths, strict=True)]


_NEVER = -1e4
_START = np.array([_NEVER if name[0] == "I" else 0.0 for name in LABELS])
_ALLOWED = np.array([[0.0 if b[0] != "I" or a[2:] == b[2:] and a != "O" else _NEVER for b in LABELS] for a in LABELS])


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def train(labelled: Iterable[tuple[str, Sequence[Span]]], steps: int = 150, rate: float = 0.2,
          decay: float = 1e-3) -> ShapeField:
    """Fits the field to (text, spans) rows by gradient ascent on the likelihood.

    Runs where it is called and holds all windows, so the table should have
    hundreds of rows, not millions.  The same table gives the same weights.
    """
    sequences, targets = [], []
    for text, spans in labelled:
        for window in windows(text):
            sequences.append(features([text[a:b] for a, b in window]))
            row, before = [], None
            for a, b in window:
                span = next((s for s in spans if s[1] < b and a < s[2]), None)
                row.append(0 if span is None else LABELS.index(f"{'I' if span == before else 'B'}-{span[0]}"))
                before = span
            targets.append(row)
    index = {name: i for i, name in enumerate(sorted({x for s in sequences for t in s for x in t}))}
    field = ShapeField(index, np.zeros((len(index), len(LABELS))), _ALLOWED.copy())
    if not sequences:
        return field
    n, length = len(sequences), max(map(len, sequences))
    there = np.arange(length) < np.array([len(s) for s in sequences])[:, None]
    ids = [(i, t, index[x]) for i, s in enumerate(sequences) for t, names in enumerate(s) for x in names]
    seq, pos, feat = np.array(ids).T
    gold = np.zeros((n, length, len(LABELS)))
    gold_moves = np.zeros_like(field.move)
    for i, row in enumerate(targets):
        gold[i, np.arange(len(row)), row] = 1
        np.add.at(gold_moves, (row[:-1], row[1:]), 1)
    square = [np.full_like(field.emit, 1e-8), np.full_like(field.move, 1e-8)]
    for _ in range(steps):
        scores = np.zeros_like(gold)
        np.add.at(scores, (seq, pos), field.emit[feat])
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0] + _START
        for t in range(1, length):
            ahead[:, t] = np.where(there[:, t, None], _log_sum(ahead[:, t - 1, :, None] + field.move, 1) + scores[:, t],
                                   ahead[:, t - 1])
        for t in range(length - 2, -1, -1):
            step = _log_sum(field.move + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(there[:, t + 1, None], step, 0)
        total = _log_sum(ahead[:, -1], 1)
        chance = np.exp(ahead + behind - total[:, None, None]) * there[..., None]
        pairs = np.exp(ahead[:, :-1, :, None] + field.move + (scores + behind)[:, 1:, None, :]
                       - total[:, None, None, None]) * there[:, 1:, None, None]
        emit = -decay * n * field.emit
        np.add.at(emit, feat, (gold - chance)[seq, pos])
        moves = (gold_moves - pairs.sum(axis=(0, 1))) * (_ALLOWED == 0)
        for weights, slope, seen in zip((field.emit, field.move), (emit, moves), square, strict=True):
            seen += slope ** 2
            weights += rate * slope / np.sqrt(seen)
    return field


def model_spans(field: ShapeField, texts: Sequence[str]) -> list[list[Span]]:
    """Spans that the field finds, checked for a plausible form, by text."""
    where = [(i, w) for i, text in enumerate(texts) if _CLUE.search(text) for w in windows(text)]
    out: list[list[Span]] = [[] for _ in texts]
    where.sort(key=lambda x: len(x[1]))  # windows of like length share a batch
    at = 0
    while at < len(where):
        size = max(1, 50_000 // len(where[min(at + 500, len(where)) - 1][1]))
        batch = where[at:at + min(size, 500)]
        at += len(batch)
        labels = field.decode([features([texts[i][a:b] for a, b in w]) for i, w in batch])
        for (i, window), row in zip(batch, labels, strict=True):
            for t, label in enumerate(row):
                if LABELS[label][0] == "B":
                    end = t + 1
                    while end < len(row) and row[end] == label + 1:
                        end += 1
                    if span := _trimmed(texts[i], LABELS[label][2:], window[t][0], window[end - 1][1]):
                        out[i].append(span)
    return out


def _trimmed(text: str, kind: str, start: int, end: int) -> Span | None:
    """The span without surrounding marks, or nothing if it can't be of its kind."""
    inner = text[start:end]
    body = inner.lstrip(".,;:!?\"'*#$%&|<>[]{}" + ("" if kind == "phone" else "()"))
    start, body = start + len(inner) - len(body), body.rstrip(".,;:!?\"'*#$%&|<>[]{}()")
    numbers = _digits(body)
    plausible = {"email": 0 < body.find("@") < len(body) - 1,
                 "ip": bool(_IP.fullmatch(body)) and _valid("ip", body),
                 "card": 13 <= len(numbers) <= 19 and luhn(numbers),
                 "phone": 7 <= len(numbers) <= 15 and not re.search(r"[^-0-9 ().+/]", body)}[kind]
    return (kind, start, start + len(body)) if plausible else None


def find_personal_data(docs: DataFrame, labelled: Iterable[tuple[str, Sequence[Span]]], key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """One row per document: ``key`` and ``spans``, an array of (kind, start, end, by_rule).

    Positions are code points, ends exclusive, in the order of :data:`KINDS` and
    then of their start.  The field, trained here from ``labelled``, adds only
    spans that touch none found by a rule.  Null and empty texts have no spans;
    with an empty ``labelled`` the rules stand alone.
    """
    ship_package(docs)
    field = train(labelled)
    learned = bool(field.index)
    kind_of = docs.schema[key].dataType.simpleString()
    row = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_rule", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                texts = [t or "" for t in batch.column(1).to_pylist()]
                more = model_spans(field, texts) if learned else [[]] * len(texts)
                spans = []
                for content, extra in zip(texts, more, strict=True):
                    base = rule_spans(content)
                    free = [s for s in extra if all(s[2] <= b[1] or b[2] <= s[1] for b in base)]
                    found = [(*s, True) for s in base] + [(*s, False) for s in free]
                    found.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
                    spans.append([dict(zip(("kind", "start", "end", "by_rule"), s, strict=True)) for s in found])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(row))], ["_id", "spans"])

    return (docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"))
            .mapInArrow(run, f"_id {kind_of}, spans array<struct<kind:string,start:int,end:int,by_rule:boolean>>")
            .withColumnRenamed("_id", key))
