"""Laws that hold for any well-formed log, checked on generated tables."""

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderloom import schemas
from orderloom.operators import kpis, lifecycle, roster, states, wip

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

times = st.integers(min_value=0, max_value=3000).map(float)


@st.composite
def order_tables(draw, complete=False):
    n = draw(st.integers(min_value=1, max_value=40))
    rows = []
    for i in range(n):
        a = draw(times)
        wait = draw(st.one_of(st.none(), st.integers(0, 200))) if not complete else draw(st.integers(0, 200))
        start = None if wait is None else a + wait
        pick = draw(st.one_of(st.none(), st.integers(0, 30))) if not complete else draw(st.integers(0, 30))
        end = None if start is None or pick is None else start + pick
        picker = None if start is None else f"p{draw(st.integers(0, 4))}"
        rows.append((str(i), a, a + draw(st.integers(45, 240)), start, end, picker))
    return rows


@SETTINGS
@given(rows=order_tables(), width=st.sampled_from([0.5, 7.0, None]))
def test_wip_laws(spark, rows, width):
    orders = spark.createDataFrame(rows, schemas.ORDER_EVENTS)
    curve = sorted((r[0], r[1]) for r in wip.orders_in_system(orders, width).collect())
    arrivals = len(rows)
    completions = sum(1 for r in rows if r[4] is not None)
    assert len(curve) == arrivals + completions
    assert all(v >= 0 for _, v in curve)
    unfinished = arrivals - completions
    # The final state of the curve is the number of unfinished orders.
    final = kpis.dashboard_summary(orders, wip.orders_in_system(orders, width)).first()["final_orders_in_system"]
    assert final == unfinished
    one_bucket = sorted((r[0], r[1]) for r in wip.orders_in_system(orders, 1e9).collect())
    assert curve == one_bucket


@SETTINGS
@given(rows=order_tables(complete=True))
def test_area_under_wip_equals_total_cycle_time(spark, rows):
    orders = spark.createDataFrame(rows, schemas.ORDER_EVENTS)
    # Rebuild the step function from the curve alone. At one time the +1
    # rows come first (rising to a peak) and the -1 rows after, so the value
    # after all changes at t follows from the previous value, the number of
    # rows at t and their maximum.
    at = {}
    for t, v in wip.orders_in_system(orders).collect():
        at.setdefault(t, []).append(v)
    points = sorted(at)
    level, levels = 0, []
    for t in points:
        count, peak = len(at[t]), max(at[t])
        rises = peak - level if peak > level else 0
        level = level + rises - (count - rises)
        levels.append(level)
    area = sum(levels[i] * (points[i + 1] - points[i]) for i in range(len(points) - 1))
    assert levels[-1] == 0
    total = sum(r[4] - r[1] for r in rows)
    assert math.isclose(area, total, abs_tol=1e-6)


@SETTINGS
@given(rows=order_tables())
def test_workload_sums_to_order_count(spark, rows):
    orders = spark.createDataFrame(rows, schemas.ORDER_EVENTS)
    assert sum(r[1] for r in kpis.picker_workload(orders).collect()) == len(rows)


@st.composite
def state_logs(draw):
    n = draw(st.integers(min_value=1, max_value=60))
    names = ["getting_order", "picking", "waiting", "off_shift", "Waiting", "waiting "]
    rows = []
    for seq in range(n):
        rows.append((f"p{draw(st.integers(0, 3))}", draw(st.sampled_from(names)), float(draw(st.integers(0, 500))), seq))
    repeats = draw(st.lists(st.sampled_from(rows), max_size=5))
    return rows + repeats


@SETTINGS
@given(rows=state_logs(), slice_minutes=st.sampled_from([1.0, 13.0, None]))
def test_state_shares_sum_to_one(spark, rows, slice_minutes):
    df = spark.createDataFrame(rows, schemas.PICKER_STATES)
    intervals = states.state_intervals(df, slice_minutes)
    assert all(r["duration"] is None or r["duration"] >= 0 for r in intervals.collect())
    assert intervals.count() == len({r[3] for r in rows})
    shares = states.state_shares(states.state_durations(intervals)).collect()
    totals = {}
    for r in shares:
        if r["proportion"] is not None:
            totals[r["picker_id"]] = totals.get(r["picker_id"], 0.0) + r["proportion"]
    assert all(math.isclose(v, 1.0, rel_tol=1e-9) for v in totals.values())
    one_slice = sorted(tuple(r) for r in states.state_intervals(df, 1e9).collect())
    assert sorted(tuple(r) for r in intervals.collect()) == one_slice


@SETTINGS
@given(rows=state_logs())
def test_results_do_not_depend_on_partitioning(spark, rows):
    df = spark.createDataFrame(rows, schemas.PICKER_STATES)
    a = sorted(map(tuple, states.state_durations(states.state_intervals(df)).collect()), key=str)
    b = sorted(map(tuple, states.state_durations(states.state_intervals(df.repartition(7))).collect()), key=str)
    assert a == b


def test_lifecycle_fold_is_idempotent_under_redelivery(spark):
    log = spark.createDataFrame(
        [(1, "a", "arrival", 1.0, 50.0, None), (2, "a", "pick_start", 2.0, None, "x"),
         (3, "a", "pick_end", 4.0, None, None)],
        schemas.ORDER_LOG,
    )
    once = sorted(map(tuple, lifecycle.build_order_lifecycle(log).collect()))
    twice = sorted(map(tuple, lifecycle.build_order_lifecycle(log.unionByName(log)).collect()))
    assert once == twice == [("a", 1.0, 50.0, 2.0, 4.0, "x")]


@pytest.mark.parametrize("n", [1, 2, 3, 10])
def test_roster_round_trip(spark, n):
    shifts = spark.createDataFrame([(1, "Early", 0.0, 480.0), (2, "Late", 480.0, 960.0)], schemas.SHIFTS)
    skills = spark.createDataFrame([(1, "Novice", 1.25), (2, "Core", 1.0)], schemas.SKILLS)
    pickers = spark.createDataFrame([(f"p{i}", 1 + i % 2, 1 + (i // 2) % 2) for i in range(n)], schemas.PICKERS)
    back = roster.roster_ids(roster.roster_labels(pickers, shifts, skills), shifts, skills)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, pickers.collect()))
