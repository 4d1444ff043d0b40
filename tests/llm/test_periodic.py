"""Repeating stretches of words against plain search.  Texts are made up for the tests."""

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from shelfwise.llm import jobs, periodic


def runs_by_hand(words, shortest, turns):
    smallest = {}
    for period in range(1, len(words) // turns + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(shortest, turns * period):
                smallest.setdefault((start, i + period), period)
            i += i == start
    return sorted((s, e - s, q) for (s, e), q in smallest.items())


def looped(rng, size, letters):
    words = [rng.choice(letters) for _ in range(size)]
    if size > 20 and rng.random() < .5:
        start = rng.randrange(size)
        period = 1 + (size - start) // rng.randrange(3, 9)
        words[start:] = [words[start + i % period] for i in range(size - start)]
    return words


@pytest.mark.parametrize("shortest, turns", [(24, 3), (6, 3), (4, 2)])
def test_runs_match_plain_search(shortest, turns):
    rng = random.Random(shortest)
    for _ in range(400):
        texts = [looped(rng, rng.choice([0, 1, 5, 30, 80, 200]), range(1, rng.choice([2, 3, 10, 60]))) for _ in range(4)]
        got = periodic.runs(np.array([w for t in texts for w in t], np.int64), np.array([len(t) for t in texts]), shortest, turns)
        assert [tuple(run) for run in got.T.tolist()] == [(i, *r) for i, t in enumerate(texts) for r in runs_by_hand(t, shortest, turns)]


def test_documents_are_described_and_collapsed(spark):
    rng = random.Random(9)
    texts = ["\t ".join(looped(rng, rng.choice([3, 60, 300]), ["a", "b", "é", "漢\x85", "d"])) for _ in range(80)]
    texts += [None, "", " \n", "x " * 2000, "one two three " * 8, "one two three " * 8, "a b " * 12 + "c d " * 12]
    table = spark.createDataFrame([(i if i % 9 else None, t, "x") for i, t in enumerate(texts)],
                                  "doc_id long, text string, runs string")
    hashed = lambda data: hashlib.sha256(data).hexdigest()
    want = []
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = runs_by_hand(words, 24, 3)
        gone = {j for s, n, q in runs for j in range(s + q, s + n)}
        s, n, q = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None, None, None))
        want.append((i if i % 9 else None, len(runs), s, n, q, None if q is None else 1000 * n // q,
                     hashed("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()),
                     hashed(b" ".join(w for j, w in enumerate(words) if j not in gone))))
    assert sorted(map(tuple, jobs.describe_runs(table).collect()), key=str) == sorted(want, key=str)
    assert jobs.describe_runs(table.limit(0)).count() == 0
