"""Entropy balancing against a plain solver.  Texts are made up for the tests."""

import math
import random

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import mixing


def tilt_by_bisection(sizes, target, most):
    mean = sum(sizes) / len(sizes)
    taken = lambda tilt: sum(n * min(most, math.exp(min(tilt * n / mean, 50))) for n in sizes)
    low, high = -1e6, 1e6
    for _ in range(300):
        middle = (low + high) / 2
        low, high = (low, middle) if taken(middle) > target else (middle, high)
    return low


@pytest.mark.parametrize("share", [1e-6, 0.03, 0.4, 0.999, 1.0, 1.3, 2.5, 2.999])
def test_tilt_matches_a_plain_solver(spark, share):
    rng = random.Random(3)
    sizes = [rng.choice([1, 5, 40, 300, 2000]) + rng.randrange(9) for _ in range(500)]
    words, bins = sum(sizes), [(n, sizes.count(n)) for n in set(sizes)]
    table = spark.createDataFrame([(bins,)], "bins array<struct<size: long, count: long>>")
    tilt = mixing.balancing_tilt(F.col("bins"), F.lit(words), F.lit(words / len(sizes)), F.lit(share * words), 3.0)
    assert table.select(tilt).first()[0] == pytest.approx(tilt_by_bisection(sizes, share * words, 3.0), rel=1e-6, abs=1e-9)


def test_rates_tilt_between_sizes(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.choice([10, 100, 1000]), "ab"[i % 2]) for i in range(4000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), (5, 2))
    found = {(r.source_size, r.size): (r.copies, r.target) for r in
             mixed.groupBy("source_size", "size").agg(F.avg("copies").alias("copies"), F.first("target").alias("target")).collect()}
    by_source = [[len(text.split()) for _, text, s in rows if s == name] for name in "ab"]
    for sizes in by_source:
        words = sum(sizes)
        target, mean = found[words, 10][1], words / len(sizes)
        tilt = tilt_by_bisection(sizes, target, 3.0)
        for size in (10, 100, 1000):
            assert found[words, size][0] == pytest.approx(min(3.0, math.exp(tilt * size / mean)), abs=0.01)
        assert (found[words, 1000][0] > found[words, 10][0]) == (target > words)
