"""Behaviour that must not depend on the size of the data, checked with small limits."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from orderloom.operators import idle, sliced, states, wip
from orderloom.sources.store import VersionedTable


def test_curves_are_sorted_with_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(wip, "TARGET_ROWS_PER_BUCKET", 5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [(float(i % 50), float(i % 50 + i % 7), float(i % 50 + 1)) for i in range(200)]
        orders = spark.createDataFrame(rows, "arrival_time double, end_pick_time double, start_pick_time double")
        for curve, closing in ((wip.orders_in_system(orders), 1), (wip.queue_depth(orders), 2)):
            changes = sorted([(r[0], -1) for r in rows] + [(r[closing], 1) for r in rows])
            expected, count = [], 0
            for t, down in changes:
                count -= down
                expected.append((t, count))
            assert [tuple(r) for r in curve.collect()] == expected
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_only_busy_keys_are_sliced(spark):
    rows = [("hot", float(i)) for i in range(100)] + [(f"p{k}", float(i)) for k in range(20) for i in range(5)]
    cut = sliced.with_slices(spark.createDataFrame(rows, "k string, t double"), "k", "t", 10)
    slices = {r.k: r.n for r in cut.groupBy("k").agg(F.countDistinct(sliced.SLICE).alias("n")).collect()}
    assert 10 <= slices.pop("hot") <= 12
    assert set(slices.values()) == {1}


def test_sliced_intervals_equal_whole_ones(spark, monkeypatch):
    rows = [("a" if i % 3 else "b", "s", float(i // 2), i) for i in range(90)]
    log = spark.createDataFrame(rows + rows[:9], "picker_id string, state string, timestamp double, seq long")
    whole = sorted(map(tuple, states.state_intervals(log, 1000.0).collect()), key=str)
    monkeypatch.setattr(states, "TARGET_ROWS_PER_SLICE", 7)
    for width in (None, 4.0):
        assert sorted(map(tuple, states.state_intervals(log, width).collect()), key=str) == whole


def test_writers_at_the_same_time_lose_nothing(spark, scratch_dir):
    tables = [VersionedTable(spark, scratch_dir + "/raced") for _ in range(4)]
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: tables[i].replace(spark.range(i + 1)), range(4)))
    assert tables[0].versions() == [1, 2, 3, 4]
    counts = [spark.read.parquet(tables[0].version_path(v)).count() for v in range(1, 5)]
    assert sorted(counts) == [1, 2, 3, 4]
    with pytest.raises(RuntimeError):
        tables[0].replace(spark.range(1), version=2)


def test_idle_minutes_equal_a_count_minute_by_minute(spark, monkeypatch):
    """All times are whole minutes, so sampling each minute's middle is exact."""
    monkeypatch.setattr(wip, "TARGET_ROWS_PER_BUCKET", 20)
    rng = random.Random(2)
    shifts = [(1, 100.0, 400.0), (2, 300.0, 900.0)]
    pickers = [("ann", 1), ("bo", 2), ("bo", 1), ("cy", 2), ("ann", 1), ("di", 9)]
    orders = []
    for _ in range(60):
        a = rng.randrange(1900)
        start = rng.choice([None, a + rng.randrange(-20, 60)])
        orders.append((float(a), start and float(start), float(a + 90) if rng.random() < 0.5 else None))
    orders.append((None, 5.0, None))
    intervals = []
    for name in ("ann", "bo"):
        t = 0
        while t < 1900:
            end = t + rng.randrange(1, 200)
            intervals.append((name, rng.choice(["waiting", "picking"]), float(t), float(end)))
            t = end
        intervals.append((name, "waiting", float(t), None))
    found = idle.picker_idle_on_shift(
        spark.createDataFrame(intervals, "picker_id string, state string, start_time double, end_time double"),
        spark.createDataFrame(pickers, "picker_id string, shift_id int"),
        spark.createDataFrame(shifts, "shift_id int, start_time double, end_time double"),
        spark.createDataFrame(orders, "arrival_time double, start_pick_time double, end_pick_time double"))

    def queue(x):
        return sum(a is not None and a <= x and not (s is not None and s <= x) and not (e is not None and e <= x)
                   for a, s, e in orders)

    expected = {}
    for name, shift in {p for p in pickers if p[1] != 9}:
        _, opens, closes = next(s for s in shifts if s[0] == shift)
        lengths = [queue(m + 0.5) for who, state, a, b in intervals if who == name and state == "waiting" and b
                   for m in range(int(a), int(b)) if opens <= (m + 0.5) % 960 < closes]
        busy = [n for n in lengths if n]
        expected[name, shift] = (len(lengths), len(busy), sum(busy) / len(busy) if busy else None)
    rows = found.collect()
    assert len(rows) == len(expected)
    for r in rows:
        assert (r.waiting_minutes, r.idle_minutes, r.avg_queue) == pytest.approx(expected[r.picker_id, r.shift_id])
