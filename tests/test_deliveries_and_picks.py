"""Restated KPIs, late deliveries, picks out of order and pruning, on worked cases and by brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.operators import deliveries, kpis, lifecycle, picks
from orderloom.plans import jobs
from orderloom.sources.store import VersionedTable
from orderloom.sources.tables import Tables
from tests.conftest import data_root

ORDER_SCHEMA = schemas.ORDER_EVENTS


def test_restatements_match_a_merge_per_day(spark):
    folder = str(data_root() / "sf0.001")
    t = Tables(spark, folder)
    stored, log = t.order_events().cache(), t.order_log().cache()
    landed = t.log_delivery_rows().join(t.log_deliveries(), "delivery_id").cache()
    found = {r.day: r for r in jobs.daily_kpi_restatements(spark, folder).collect()}
    final = {r.day: r for r in kpis.daily_kpis(lifecycle.merge_order_lifecycle(stored, log)).collect()}
    assert set(final) <= set(found)
    changed = 0
    for day, row in found.items():
        known = log.join(landed.where(F.col("landed_at") <= 960 * (day + 1)).select("seq").distinct(), "seq", "left_semi")
        first = kpis.daily_kpis(lifecycle.merge_order_lifecycle(stored, known)).where(F.col("day") == day).first()
        for name, expected in (("first", first), ("final", final.get(day))):
            assert row[f"{name}_completed"] == (expected.completed if expected else 0)
            for value in ("avg_cycle_time", "prop_on_time"):
                wanted, got = expected[value] if expected else None, row[f"{name}_{value}"]
                assert got == wanted or math.isclose(got, wanted, rel_tol=1e-9)
        changed += row.first_completed != row.final_completed
    assert changed
    for table in (stored, log, landed):
        table.unpersist()


def test_an_event_that_lands_late_changes_only_the_final_figures(spark):
    stored = spark.createDataFrame([("a", 900.0, 950.0, 905.0, None, "p")], ORDER_SCHEMA)
    log = spark.createDataFrame([(1, "a", "pick_end", 910.0, None, None)], schemas.ORDER_LOG)
    for landed_at, first in ((960.0, 1), (960.5, 0)):
        shipped = spark.createDataFrame([(7, 1, landed_at)], schemas.LOG_DELIVERIES)
        rows = spark.createDataFrame([(7, 1)], schemas.LOG_DELIVERY_ROWS)
        row = deliveries.daily_kpi_restatements(stored, log, shipped, rows).collect()
        assert [tuple(r) for r in row] == [
            (0, first, 1, 10.0 if first else None, 10.0, 1.0 if first else None, 1.0)]


def draw_log(draw, orders, size):
    """Made-up milestone rows of few orders, with repeats and unknown kinds."""
    rows = []
    for seq in range(size):
        kind = str(draw.choice(["arrival", "pick_start", "pick_end", "pick_cancel"], p=[0.3, 0.3, 0.3, 0.1]))
        t = float(draw.integers(0, 9)) if draw.random() < 0.9 else None
        rows.append((seq, str(draw.choice(orders)), kind, t, 50.0 if kind == "arrival" else None, "p" if kind == "pick_start" else None))
    return rows + rows[:5]


def test_replay_starts_at_the_earliest_late_event(spark):
    log = spark.createDataFrame(
        [(s, "a", "arrival", t, None, None) for s, t in ((1, 50.0), (2, 30.0), (3, 40.0), (4, 60.0), (5, None))], schemas.ORDER_LOG)
    shipped = spark.createDataFrame([(1, 9, 70.0), (2, 9, 80.0), (3, 9, 90.0)], schemas.LOG_DELIVERIES)
    rows = spark.createDataFrame([(1, 1), (1, 1), (2, 2), (2, 3), (2, 4), (2, 5), (2, 99)], schemas.LOG_DELIVERY_ROWS)
    found = deliveries.order_log_replay_lag(log, shipped, rows, slice_rows=1)
    assert sorted(map(tuple, found.collect())) == [(1, 9, 1, 0, 0.0, None), (2, 9, 3, 2, 20.0, 30.0), (3, 9, 0, 0, 0.0, None)]


def test_pick_is_confirmed_only_while_the_picker_was_picking(spark):
    orders = spark.createDataFrame([
        ("a", 0.0, 99.0, 10.0, 20.0, "p"), ("b", 0.0, 99.0, 12.0, 14.0, "p"), ("c", 0.0, 99.0, 5.0, 9.0, "nobody"),
        ("d", 0.0, 99.0, 9.0, 5.0, "p"), ("e", 0.0, 99.0, 18.0, 90.0, "p")], ORDER_SCHEMA)
    log = [(1, "getting_order", 10.0, 10.0), (2, "picking", 10.0, 15.0), (3, "waiting", 15.0, 19.0), (4, "picking", 19.0, None)]
    intervals = spark.createDataFrame(
        [("p", seq, state, start, end, end - start if end else None) for seq, state, start, end in log], schemas.STATE_INTERVALS)
    for slice_rows in (1, 1000):
        found = picks.pick_state_reconciliation(orders, intervals, slice_rows)
        assert sorted(map(tuple, found.collect())) == [
            ("a", "p", 10.0, 5.0, 4.0), ("b", "p", 2.0, 2.0, 0.0), ("c", "nobody", 4.0, 0.0, 0.0), ("e", "p", 72.0, 0.0, 1.0)]


@pytest.mark.parametrize("slice_rows", [3, 20, 1000])
def test_overtakes_match_all_pairs(spark, slice_rows):
    draw = np.random.default_rng(slice_rows)
    rows = []
    for i in range(150):  # few distinct times, so that many orders tie
        arrival, start = float(draw.integers(0, 12)), float(draw.integers(0, 15))
        state = draw.integers(0, 8)
        rows.append((str(i), arrival if state != 1 else None, 0.0, start if state > 2 else None, 20.0 if state == 2 else None, None))
    expected = sorted(
        (o[0], None, sum(p[1] is not None and p[3] is not None and p[1] < o[1] and p[3] > o[3] for p in rows),
         sum(p[1] is not None and p[1] < o[1] and p[3] is None and p[4] is None for p in rows))
        for o in rows if o[1] is not None and o[3] is not None)
    found = picks.queue_overtakes(spark.createDataFrame(rows, ORDER_SCHEMA), slice_rows)
    assert sorted(map(tuple, found.collect())) == expected


def test_no_orders_give_no_overtakes(spark):
    assert picks.queue_overtakes(spark.createDataFrame([], ORDER_SCHEMA)).count() == 0


def test_pruning_keeps_the_current_version_and_those_of_others(spark, scratch_dir):
    path = scratch_dir + "/pruned"
    VersionedTable(spark, path).replace(spark.range(1))
    table = VersionedTable(spark, path)
    for rows in (2, 3, 4):
        table.replace(spark.range(rows))
    assert table.prune() == [2, 3]
    assert table.versions() == [1, 4]
    assert table.read().count() == 4
    assert table.prune() == []


def test_history_of_the_order_table_is_pruned(spark):
    folder = str(data_root() / "sf0.001")
    found = [tuple(r) for r in jobs.prune_table_versions(spark, folder).orderBy("version").collect()]
    merged = jobs.merged_lifecycle(spark, folder).count()
    assert [(v, removed) for v, _, removed in found] == [(1, True), (2, True), (3, False)]
    assert found[0][1] == Tables(spark, folder).order_events().count() and found[2][1] == merged
