"""Breach alerts from a stream against a plain walk over the movements, all made up for the test."""

import random
from collections import defaultdict, deque
from datetime import datetime, timedelta

import pytest

from shelfwise.streaming.alerts import BreachRule, breach_starts, known_movements, read_alerts, start_breach_alerts

FEED = "event_id bigint, recorded_at timestamp, to_store_id bigint, is_late string"


def feed_rows(count: int, seed: int) -> list[tuple]:
    """Reports in order, with ties, repeats, unknown flags and a destination that is null."""
    rng, at, rows = random.Random(seed), datetime(2024, 3, 1, 20), []
    for n in range(count):
        at += timedelta(minutes=rng.choice((0, 0, 5, 40)))
        store = rng.choice((None, 1, 1, 1, 2, 3))
        rows.append((rng.randrange(10**6) * 1000 + n, at, store, rng.choice(("Y", "n", "N ", "0", "no", "?", None, "1"))))
        if rng.random() < 0.1:
            rows.append(rows[-1])
    return rows


def walked(rows: list[tuple], rule: BreachRule) -> list[tuple]:
    latest, found = defaultdict(lambda: deque(maxlen=rule.of)), []
    for event, at, store, flag in sorted(set(rows), key=lambda r: (r[1], r[0])):
        if flag in ("?", None):
            continue
        before = sum(late for _, late in latest[store])
        latest[store].append((at, flag in ("Y", "1")))
        late = [t for t, is_late in latest[store] if is_late]
        if before < rule.late <= len(late):
            found.append((store, event, at, late[0]))
    return sorted(found, key=str)


@pytest.mark.parametrize("rule", [BreachRule(), BreachRule(1, 1), BreachRule(1, 4), BreachRule(4, 4), BreachRule(2, 7)])
def test_starts_equal_a_walk_over_the_movements(spark, rule):
    rows = feed_rows(600, seed=rule.of)
    starts = breach_starts(known_movements(spark.createDataFrame(sorted(set(rows), key=str), FEED)), rule)
    want = walked(rows, rule)
    assert want and sorted(map(tuple, starts.collect()), key=str) == want


def test_batches_restarts_and_disorder_change_nothing(spark, tmp_path):
    rule, rows = BreachRule(wait="3 hours"), feed_rows(500, seed=5)
    source, path, checkpoint = (str(tmp_path / name) for name in ("landing", "alerts", "checkpoint"))
    # Out of order by up to two hours and a half, so neighbours end up in different files.
    rng = random.Random(1)
    arrived = sorted(rows, key=lambda r: r[1] + timedelta(minutes=rng.randrange(150)))
    schema, raised = spark.createDataFrame([], FEED).schema, set()
    for first, last in ((0, 7), (7, 200), (200, 201), (201, 480), (480, len(arrived))):
        spark.createDataFrame(arrived[first:last], FEED).coalesce(1).write.mode("append").parquet(source)
        start_breach_alerts(spark, source, schema, path, checkpoint, rule=rule).awaitTermination()
        final = [tuple(r) for r in read_alerts(spark, path, rule, open_too=False).collect()]
        assert len(set(final)) == len(final) and raised <= set(final)  # none twice, none taken back
        raised = set(final)
    start_breach_alerts(spark, source, schema, path, checkpoint, rule=rule).awaitTermination()
    want = walked(rows, rule)
    assert raised and raised <= set(want)
    assert sorted(map(tuple, read_alerts(spark, path, rule).collect()), key=str) == want


def test_a_feed_without_movements_raises_nothing(spark, tmp_path):
    source, path, checkpoint = (str(tmp_path / name) for name in ("landing", "alerts", "checkpoint"))
    unknown = spark.createDataFrame([(1, None, 1, "Y"), (2, datetime(2024, 3, 1), None, "?")], FEED)
    for _ in range(2):
        unknown.write.mode("append").parquet(source)
        start_breach_alerts(spark, source, unknown.schema, path, checkpoint).awaitTermination()
    assert read_alerts(spark, path).count() == 0


def test_a_rule_no_destination_can_meet_is_refused():
    with pytest.raises(ValueError):
        BreachRule(late=4, of=3)
