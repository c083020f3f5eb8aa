"""Hand-worked cases on small tables built here, including odd rows."""

import math

import pytest
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.operators import calendar, kpis, lifecycle, roster, states, wip

NAN = float("nan")

SHIFTS = [(1, "Day Shift", 0.0, 480.0), (2, "Night Shift", 480.0, 960.0)]
SKILLS = [(1, "Junior", 1.2), (2, "Standard", 1.0), (3, "Expert", 0.8)]
PICKERS = [("Picker 1", 1, 1), ("Picker 2", 1, 2), ("Picker 3", 2, 3)]

ORDERS = [
    ("0", 1.0, 61.0, 2.0, 8.0, "Picker 1"),      # on time
    ("1", 2.0, 100.0, 3.0, 8.0, "Picker 2"),     # completion tie
    ("2", 8.0, 68.0, 62.0, 68.0, "Picker 1"),    # arrival ties completions; ends exactly when due
    ("3", 400.0, 470.0, 480.0, 484.0, "Picker 3"),  # late
    ("4", 900.0, 1000.0, 956.0, None, "Picker 3"),  # in progress
    ("10", 910.0, 970.0, None, NAN, None),       # never picked; NaN end from an older writer
]


@pytest.fixture
def dims(spark):
    return (
        spark.createDataFrame(SHIFTS, schemas.SHIFTS),
        spark.createDataFrame(SKILLS, schemas.SKILLS),
        spark.createDataFrame(PICKERS, schemas.PICKERS),
    )


@pytest.fixture
def orders(spark):
    df = spark.createDataFrame(ORDERS, schemas.ORDER_EVENTS)
    return df.withColumn("end_pick_time", F.nanvl("end_pick_time", F.lit(None).cast("double")))


def test_cycle_time_and_service_rate(orders):
    assert kpis.avg_cycle_time(orders).first()[0] == pytest.approx(39.25)
    assert kpis.service_rate(orders).first()[0] == pytest.approx(0.75)


def test_kpis_null_without_completions(orders):
    open_only = orders.where(F.col("order_id").isin("4", "10"))
    assert kpis.avg_cycle_time(open_only).first()[0] is None
    assert kpis.service_rate(open_only).first()[0] is None


def test_picker_workload_sorted_with_null_group_last(orders):
    got = [tuple(r) for r in kpis.picker_workload(orders).collect()]
    assert got == [("Picker 1", 2), ("Picker 2", 1), ("Picker 3", 2), (None, 1)]


def test_workload_by_shift_skill_star_join(spark, orders, dims):
    shifts, skills, pickers = dims
    got = [tuple(r) for r in roster.workload_by_shift_skill(orders, pickers, shifts, skills).collect()]
    assert got == [
        ("Picker 1", "Day Shift", "Junior", 2),
        ("Picker 3", "Night Shift", "Expert", 2),
        ("Picker 2", "Day Shift", "Standard", 1),
    ]
    doubled = pickers.unionByName(pickers.where(F.col("picker_id") == "Picker 1"))
    got = {r[0]: r[3] for r in roster.workload_by_shift_skill(orders, doubled, shifts, skills).collect()}
    assert got["Picker 1"] == 4


def _curve(df, col):
    return sorted((r["t"], r[col]) for r in df.collect())


@pytest.mark.parametrize("width", [0.5, 15.0, 960.0])
def test_orders_in_system_ties_and_bucket_width(orders, width):
    got = _curve(wip.orders_in_system(orders, width), "orders_in_system")
    assert got == [(1, 1), (2, 2), (8, 1), (8, 2), (8, 3), (68, 0), (400, 1), (484, 0), (900, 1), (910, 2)]


@pytest.mark.parametrize("width", [1.0, 960.0])
def test_queue_depth(orders, width):
    got = _curve(wip.queue_depth(orders, width), "queue_depth")
    assert got == [(1, 1), (2, 1), (2, 2), (3, 0), (8, 1), (62, 0), (400, 1), (480, 0), (900, 1), (910, 2),
                   (956, 1)]


STATES = [
    ("Picker 1", "waiting", 0.0, 0),
    ("Picker 1", "getting_order", 2.0, 1),
    ("Picker 1", "picking", 2.0, 2),
    ("Picker 1", "waiting", 8.0, 3),
    ("Picker 1", "off_shift", 480.0, 4),
    ("Picker 2", "getting_order", 3.0, 5),
    ("Picker 2", "picking", 3.0, 6),
    ("Picker 3", "off_shift", 0.0, 7),
    ("Picker 1", "getting_order", 2.0, 1),   # delivered twice
]


@pytest.mark.parametrize("slice_minutes", [1.0, 60.0, 10000.0])
def test_state_durations_shares_and_percentages(spark, slice_minutes):
    st = spark.createDataFrame(STATES, schemas.PICKER_STATES)
    intervals = states.state_intervals(st, slice_minutes)
    assert intervals.count() == 8
    d = {(r[0], r[1]): r[2] for r in states.state_durations(intervals).collect()}
    assert d == {
        ("Picker 1", "waiting"): 474.0, ("Picker 1", "getting_order"): 0.0, ("Picker 1", "picking"): 6.0,
        ("Picker 1", "off_shift"): None, ("Picker 2", "getting_order"): 0.0, ("Picker 2", "picking"): None,
        ("Picker 3", "off_shift"): None,
    }
    durations = states.state_durations(intervals)
    shares = {(r[0], r[1]): r[3] for r in states.state_shares(durations).collect()}
    assert shares[("Picker 1", "picking")] == pytest.approx(0.0125)
    assert shares[("Picker 1", "waiting")] == pytest.approx(0.9875)
    assert shares[("Picker 2", "getting_order")] is None   # zero total
    assert shares[("Picker 1", "off_shift")] is None
    pct = {(r[0], r[1]): (r[3], r[4]) for r in states.state_percentages(durations).collect()}
    assert pct[("Picker 1", "picking")] == (480.0, 1.25)
    assert pct[("Picker 1", "waiting")] == (480.0, 98.75)
    assert pct[("Picker 3", "off_shift")] == (None, None)


LOG = [
    (1, "A", "arrival", 1.0, 61.0, None), (2, "A", "pick_start", 2.0, None, "Picker 1"),
    (3, "A", "pick_end", 8.0, None, None),
    (4, "B", "pick_start", 3.0, None, "Picker 2"),
    (5, "C", "arrival", 4.0, 70.0, None), (6, "C", "pick_start", 5.0, None, "Picker 2"),
    (7, "C", "arrival", 6.0, 90.0, None),
    (8, "D", "arrival", 7.0, 80.0, None), (9, "D", "pick_end", 9.0, None, None),
    (10, "E", "arrival", 10.0, 100.0, None), (11, "E", "pick_start", 11.0, None, "Picker 1"),
    (12, "E", "pick_end", 17.0, None, None), (13, "E", "pick_start", 18.0, None, "Picker 2"),
    (14, "F", "pick_start", 19.0, None, "Picker 1"), (15, "F", "arrival", 20.0, 120.0, None),
    (3, "A", "pick_end", 8.0, None, None),              # delivered twice
    (16, "A", "Pick_End", 30.0, None, None),            # kind outside the three: ignored
    (17, "D", "pick_start", NAN, None, "Picker 3"),     # NaN time means missing
]

EXPECTED_LIFECYCLE = {
    "A": (1.0, 61.0, 2.0, 8.0, "Picker 1"),
    "C": (6.0, 90.0, None, None, None),
    "D": (7.0, 80.0, None, 9.0, "Picker 3"),
    "E": (10.0, 100.0, 18.0, 17.0, "Picker 2"),
    "F": (20.0, 120.0, None, None, None),
}


def test_order_lifecycle_fold(spark):
    log = spark.createDataFrame(LOG, schemas.ORDER_LOG)
    got = {r[0]: tuple(r[1:]) for r in lifecycle.build_order_lifecycle(log).collect()}
    assert got == EXPECTED_LIFECYCLE


def test_fold_ignores_delivery_order(spark):
    log = spark.createDataFrame(list(reversed(LOG)), schemas.ORDER_LOG).repartition(5)
    got = {r[0]: tuple(r[1:]) for r in lifecycle.build_order_lifecycle(log).collect()}
    assert got == EXPECTED_LIFECYCLE


def test_lifecycle_as_of_position(spark):
    log = spark.createDataFrame(LOG, schemas.ORDER_LOG)
    got = {r[0]: tuple(r[1:]) for r in lifecycle.order_lifecycle_as_of(log, 6).collect()}
    assert got == {"A": (1.0, 61.0, 2.0, 8.0, "Picker 1"), "C": (4.0, 70.0, 5.0, None, "Picker 2")}


def test_lifecycle_anomalies(spark):
    log = spark.createDataFrame(LOG, schemas.ORDER_LOG)
    got = {r[0]: r[1] for r in lifecycle.lifecycle_anomalies(log).collect()}
    assert got == {"no_arrival": 1, "repeated_arrival": 1, "start_before_arrival": 2, "repeated_start": 1,
                   "end_without_start": 0, "end_before_start": 1}


def test_merge_updates_and_inserts(spark):
    stored = spark.createDataFrame(
        [("A", 1.0, 61.0, None, None, None), ("Z", 0.5, 50.0, 1.0, None, "Picker 9")], schemas.ORDER_EVENTS
    )
    log = spark.createDataFrame(
        [(20, "Z", "pick_end", 7.0, None, None), (21, "N", "arrival", 9.0, 99.0, None),
         (22, "Q", "pick_end", 9.5, None, None)],
        schemas.ORDER_LOG,
    )
    merged = lifecycle.merge_order_lifecycle(stored, log)
    got = {r[0]: tuple(r[1:]) for r in merged.collect()}
    assert got == {
        "A": (1.0, 61.0, None, None, None),
        "Z": (0.5, 50.0, 1.0, 7.0, "Picker 9"),
        "N": (9.0, 99.0, None, None, None),
    }
    again = {r[0]: tuple(r[1:]) for r in lifecycle.merge_order_lifecycle(merged, log).collect()}
    assert again == got


def test_shift_status_boundaries(spark, dims):
    shifts, skills, pickers = dims
    st = spark.createDataFrame(
        [("Picker 1", "waiting", t, i) for i, t in enumerate([0.0, 474.0, 475.0, 480.0, 960.0])]
        + [("Picker 3", "waiting", t, 10 + i) for i, t in enumerate([0.0, 956.0, 1000.0])],
        schemas.PICKER_STATES,
    )
    got = {(r["picker_id"], r["timestamp"]): (r["time_of_day"], r["on_shift"], r["minutes_left"],
                                                r["minutes_to_next_shift"])
           for r in calendar.shift_status(st, pickers, shifts).collect()}
    assert got[("Picker 1", 0.0)] == (0.0, True, 480.0, None)
    assert got[("Picker 1", 474.0)] == (474.0, True, 6.0, None)
    assert got[("Picker 1", 480.0)] == (480.0, False, None, 480.0)
    assert got[("Picker 1", 960.0)] == (0.0, True, 480.0, None)
    assert got[("Picker 3", 0.0)] == (0.0, False, None, 480.0)
    assert got[("Picker 3", 956.0)] == (956.0, True, 4.0, None)
    assert got[("Picker 3", 1000.0)] == (40.0, False, None, 440.0)


def test_pick_fits_shift_boundary(spark, dims):
    shifts, skills, pickers = dims
    o = spark.createDataFrame(
        [("a", 0.0, 60.0, 474.0, None, "Picker 1"), ("b", 0.0, 60.0, 475.0, None, "Picker 1"),
         ("c", 0.0, 60.0, 955.0, None, "Picker 3"), ("d", 0.0, 60.0, 200.0, None, "Nobody")],
        schemas.ORDER_EVENTS,
    )
    got = {r["order_id"]: (r["expected_pick_time"], r["fits"])
           for r in calendar.pick_fits_shift(o, pickers, shifts, skills).collect()}
    assert got == {"a": (pytest.approx(6.0), True), "b": (pytest.approx(6.0), False), "c": (pytest.approx(4.0), True)}


def test_shift_calendar_whole_days_only(spark, dims):
    shifts = dims[0]
    assert calendar.shift_calendar(shifts, 6720.0).count() == 14
    assert calendar.shift_calendar(shifts, 2000.0).count() == 4
    assert calendar.shift_calendar(shifts, 959.0).count() == 0


def test_wip_by_shift_labels_partial_days(spark, orders, dims):
    got = {(r["t"], r["shift_id"]) for r in wip.wip_by_shift(wip.orders_in_system(orders), dims[0]).collect()}
    assert {(1.0, 1), (400.0, 1), (900.0, 2), (910.0, 2)} <= got


def test_roster_lookups(spark, dims):
    shifts, skills, _ = dims
    odd = spark.createDataFrame([("Picker 9", 7, 1), ("Picker 8", None, None)], schemas.PICKERS)
    got = {r[0]: (r[1], r[2]) for r in roster.roster_labels(odd, shifts, skills).collect()}
    assert got == {"Picker 9": ("", "Junior"), "Picker 8": ("", "")}
    edits = spark.createDataFrame(
        [("Picker 9", "Weekend", "Expert"), ("Picker 7", "day shift", "Junior"), (None, None, None)],
        schemas.ROSTER_EDITS,
    )
    got = [tuple(r) for r in roster.roster_ids(edits, shifts, skills).collect()]
    assert sorted(got, key=str) == sorted([("Picker 9", None, 3), ("Picker 7", None, 1), (None, None, None)], key=str)
    _, rejects = roster.picker_profiles(odd, shifts, skills)
    assert {(r[0], r[3]) for r in rejects.collect()} == {
        ("Picker 9", "unknown_shift"), ("Picker 8", "missing_shift"), ("Picker 8", "missing_skill")}


def test_roster_labels_then_ids_round_trip(spark, dims):
    shifts, skills, pickers = dims
    labels = roster.roster_labels(pickers, shifts, skills)
    back = roster.roster_ids(labels, shifts, skills)
    assert sorted(tuple(r) for r in back.collect()) == sorted(PICKERS)


def test_wip_daily_average_area_law(spark, orders):
    per_day = {r[0]: r[1] for r in wip.wip_daily_average(orders, 1920.0).collect()}
    # Time in system clipped to [0, 1920): 7 + 6 + 60 + 84 + (1920 - 900) + (1920 - 910).
    total = 7 + 6 + 60 + 84 + 1020 + 1010
    assert math.isclose(sum(per_day.values()) * 960, total)
