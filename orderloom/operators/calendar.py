"""Repeating shift calendar and the shift rules of the dispatch model.

Shift templates repeat every working day as half-open windows
``[start_time, end_time)`` in minutes of the day. A picker is on shift at a
time when its time of day falls inside the window; a pick may start only
when at least the expected pick time (base time x speed factor) is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.config import BASE_PICK_TIME, DAY_MINUTES, FACT_HORIZON
from orderloom.functions import time_of_day


def _days(horizon: float, day_minutes: float) -> int:
    return int(float(horizon) // float(day_minutes))


def _day_column(horizon: float, day_minutes: float):
    """Explode one row per whole day; a trailing partial day gets none."""
    n = _days(horizon, day_minutes)
    if n <= 0:
        return None
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias("day")


def shift_calendar(shifts: DataFrame, horizon: float = FACT_HORIZON, day_minutes: float = DAY_MINUTES) -> DataFrame:
    """Each template repeated for every whole day of the horizon."""
    day = _day_column(horizon, day_minutes)
    if day is None:
        return shifts.where(F.lit(False)).select(
            "shift_id", "shift_name", "start_time", "end_time", F.lit(0).cast("long").alias("day")
        )
    d = F.lit(float(day_minutes))
    return shifts.select("shift_id", "shift_name", "start_time", "end_time", day).select(
        "shift_id", "shift_name",
        (F.col("start_time") + d * F.col("day")).alias("start_time"),
        (F.col("end_time") + d * F.col("day")).alias("end_time"),
        "day",
    )


def picker_availability(pickers: DataFrame, shifts: DataFrame, horizon: float = FACT_HORIZON,
                        day_minutes: float = DAY_MINUTES) -> DataFrame:
    """Each rostered picker's on-shift intervals over the horizon."""
    pairs = pickers.select("picker_id", "shift_id").distinct()
    cal = shift_calendar(shifts, horizon, day_minutes)
    return pairs.join(cal, "shift_id").select("picker_id", "shift_id", "day", "start_time", "end_time")


def _shift_fields(tod, start, end, day_minutes: float):
    on = (start <= tod) & (tod < end)
    return {
        "on_shift": on,
        "minutes_left": F.when(on, end - tod),
        "minutes_to_next_shift": F.when(~on, F.pmod(start - tod, F.lit(float(day_minutes)))),
    }


def shift_status(states: DataFrame, pickers: DataFrame, shifts: DataFrame, day_minutes: float = DAY_MINUTES) -> DataFrame:
    """For each logged state row and roster shift: on shift, minutes left or to the next shift."""
    rows = states.select("picker_id", "seq", "timestamp").dropDuplicates(["seq"])
    pairs = pickers.select("picker_id", "shift_id").distinct().join(
        shifts.select("shift_id", F.col("start_time").alias("_s"), F.col("end_time").alias("_e")), "shift_id"
    )
    j = rows.join(pairs, "picker_id").withColumn("time_of_day", time_of_day("timestamp", day_minutes))
    f = _shift_fields(F.col("time_of_day"), F.col("_s"), F.col("_e"), day_minutes)
    return j.select(
        "picker_id", "seq", "timestamp", "shift_id", "time_of_day",
        f["on_shift"].alias("on_shift"), f["minutes_left"].alias("minutes_left"),
        f["minutes_to_next_shift"].alias("minutes_to_next_shift"),
    )


def pick_fits_shift(orders: DataFrame, pickers: DataFrame, shifts: DataFrame, skills: DataFrame,
                    base_pick_time: float = BASE_PICK_TIME, day_minutes: float = DAY_MINUTES) -> DataFrame:
    """Audit each pick start: on shift with at least the expected pick time left?"""
    entries = (
        pickers.select("picker_id", "shift_id", "skill_id").distinct()
        .join(shifts.select("shift_id", F.col("start_time").alias("_s"), F.col("end_time").alias("_e")), "shift_id")
        .join(skills.select("skill_id", "speed_factor"), "skill_id")
    )
    starts = orders.where(F.col("start_pick_time").isNotNull() & F.col("picker_id").isNotNull()).select(
        "order_id", "picker_id", "start_pick_time"
    )
    j = starts.join(entries, "picker_id").withColumn("_tod", time_of_day("start_pick_time", day_minutes))
    f = _shift_fields(F.col("_tod"), F.col("_s"), F.col("_e"), day_minutes)
    expected = F.lit(float(base_pick_time)) * F.col("speed_factor")
    return j.select(
        "order_id", "picker_id", "start_pick_time", "shift_id", "skill_id",
        f["on_shift"].alias("on_shift"), f["minutes_left"].alias("minutes_left"),
        expected.alias("expected_pick_time"),
        (f["on_shift"] & (f["minutes_left"] >= expected)).alias("fits"),
    )


# Equivalent SQL (DuckDB) used by the tests.
SHIFT_CALENDAR_SQL = """
SELECT shift_id, shift_name, start_time + 960.0 * d AS start_time, end_time + 960.0 * d AS end_time,
       CAST(d AS BIGINT) AS day
FROM shifts, range(21) r(d)
"""

PICKER_AVAILABILITY_SQL = """
SELECT p.picker_id, p.shift_id, CAST(d AS BIGINT) AS day, s.start_time + 960.0 * d AS start_time,
       s.end_time + 960.0 * d AS end_time
FROM (SELECT DISTINCT picker_id, shift_id FROM pickers) p JOIN shifts s ON p.shift_id = s.shift_id, range(21) r(d)
"""

SHIFT_STATUS_SQL = """
WITH st AS (SELECT DISTINCT picker_id, seq, timestamp FROM picker_states),
pairs AS (SELECT DISTINCT p.picker_id, p.shift_id, s.start_time, s.end_time
          FROM pickers p JOIN shifts s ON p.shift_id = s.shift_id),
j AS (SELECT st.picker_id, st.seq, st.timestamp, pairs.shift_id, ((st.timestamp % 960) + 960) % 960 AS tod,
             pairs.start_time, pairs.end_time
      FROM st JOIN pairs ON st.picker_id = pairs.picker_id)
SELECT picker_id, seq, timestamp, shift_id, tod AS time_of_day,
       start_time <= tod AND tod < end_time AS on_shift,
       CASE WHEN start_time <= tod AND tod < end_time THEN end_time - tod END AS minutes_left,
       CASE WHEN NOT (start_time <= tod AND tod < end_time)
            THEN (((start_time - tod) % 960) + 960) % 960 END AS minutes_to_next_shift
FROM j
"""

PICK_FITS_SHIFT_SQL = """
WITH o AS (SELECT order_id, picker_id, start_pick_time FROM order_events
           WHERE start_pick_time IS NOT NULL AND NOT isnan(start_pick_time) AND picker_id IS NOT NULL),
e AS (SELECT DISTINCT p.picker_id, p.shift_id, p.skill_id, s.start_time, s.end_time, k.speed_factor
      FROM pickers p JOIN shifts s ON p.shift_id = s.shift_id JOIN skills k ON p.skill_id = k.skill_id),
j AS (SELECT o.*, e.shift_id, e.skill_id, e.start_time, e.end_time, e.speed_factor,
             ((o.start_pick_time % 960) + 960) % 960 AS tod
      FROM o JOIN e ON o.picker_id = e.picker_id)
SELECT order_id, picker_id, start_pick_time, shift_id, skill_id,
       start_time <= tod AND tod < end_time AS on_shift,
       CASE WHEN start_time <= tod AND tod < end_time THEN end_time - tod END AS minutes_left,
       5 * speed_factor AS expected_pick_time,
       coalesce(start_time <= tod AND tod < end_time AND end_time - tod >= 5 * speed_factor, false) AS fits
FROM j
"""
