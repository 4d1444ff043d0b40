"""Hard negatives against plain search.  Vectors are made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import negatives


@pytest.mark.parametrize("size, largest", [(1, 300), (64, 300), (5000, 40), (64, 1e8), (3, 1e9), (0, 1)])
def test_scores_are_exact(size, largest):
    rng = np.random.default_rng(size)
    a, b = (np.floor(rng.uniform(-largest, largest, (n, size))) for n in (7, 11))
    want = [[sum(int(x) * int(y) for x, y in zip(p, q)) for q in b] for p in a]
    assert negatives.exact_scores(a, b).tolist() == want


def test_best_takes_the_first_of_equal_scores():
    scores = np.array([[3, 9, 9, 9, 1], [5, 5, 5, 5, 5]])
    row, column = negatives.best(scores, np.array([[1, 0, 1, 1, 1], [1, 1, 1, 0, 0]], bool), 2)
    assert list(zip(row.tolist(), column.tolist())) == [(0, 2), (0, 3), (1, 0), (1, 1)]


def mined_by_hand(rows):
    valid = [(k, label, [math.floor(256 * x) for x in v]) for k, v, label in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    order, out = lambda found: sorted(found, key=lambda f: (-f[0], f[1] is None, f[1] or 0)), []
    for i, (anchor, label, v) in enumerate(valid):
        if anchor is None or anchor % 100:
            continue
        scored = [(sum(x * y for x, y in zip(v, w)), k, own) for j, (k, own, w) in enumerate(valid)
                  if j != i and len(w) == len(v)]
        for score, positive, _ in order([s for s in scored if s[2] == label])[:5]:
            fit = order([s for s in scored if s[2] != label and 30 * score <= 100 * s[0] <= 90 * score])[:10]
            out += [(anchor, positive, n, negative, score, other) for n, (other, negative, _) in enumerate(fit, 1)]
    return out


@pytest.mark.parametrize("block", [4096, 50])
def test_negatives_match_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 3)
    rng = random.Random(1)
    near = lambda: [rng.gauss(1, 1) for _ in range(8)]
    common = near()
    rows = [(i * 25, common if i % 5 == 0 else near(), rng.randrange(3)) for i in range(300)]
    rows += [(None, near(), 1), (100, near(), None), (200, None, 1), (300, [1.0, None], 1), (400, [math.nan] * 8, 1),
             (500, [math.inf] * 8, 1), (600, near()[:5], 1), (601, near()[:5], 1), (602, [2.0] * 5, 2), (700, [], 0),
             (800, common, 1), (800, common, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("row", F.lit("x"))
    got = negatives.mine_hard_negatives(table.repartition(5), F.col("vec_id") % 100 == 0)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(mined_by_hand(rows), key=str)
    assert negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
