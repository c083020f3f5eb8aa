"""Picker state log: intervals, durations, shares and reports.

A state lasts from its row's ``timestamp`` until the picker's next row,
ordered by ``(timestamp, seq)``: ``seq`` breaks ties, so a ``getting_order``
and its ``picking`` logged at the same minute keep their emission order.
A picker's last state is open (NULL end and duration) and is never counted
as zero or stretched to a horizon. Rows delivered twice count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.config import (
    CORE_STATES,
    DAY_MINUTES,
    FACT_HORIZON,
    SEQ_SLICE,
    STATE_SLICE_MINUTES,
    TARGET_ROWS_PER_SLICE,
)
from orderloom.functions import day_index, ratio, round_half_up
from orderloom.operators import sliced

INTERVAL_COLUMNS = ["picker_id", "seq", "state", "start_time", "end_time", "duration"]


def _ordered_states(states: DataFrame, slice_minutes):
    """Distinct state rows ordered per (picker, slice)."""
    rows = sliced.with_slices(
        states.select("picker_id", "state", "timestamp", "seq"), "picker_id", "timestamp", TARGET_ROWS_PER_SLICE,
        slice_minutes)
    return sliced.distinct_in_order(rows, "picker_id", ["timestamp", "seq"], "seq")


def intervals_with_next_state(states: DataFrame, slice_minutes: float | None = STATE_SLICE_MINUTES) -> DataFrame:
    """State intervals plus ``next_state``, the state the picker moved to."""
    rows, w = _ordered_states(states, slice_minutes)
    linked = sliced.with_next(rows, "picker_id", w, ["timestamp", "seq"], ["timestamp", "state"])
    return linked.select(
        "picker_id",
        "seq",
        "state",
        F.col("timestamp").alias("start_time"),
        F.col("next_timestamp").alias("end_time"),
        (F.col("next_timestamp") - F.col("timestamp")).alias("duration"),
        F.col("next_state"),
    )


def state_intervals(states: DataFrame, slice_minutes: float | None = STATE_SLICE_MINUTES) -> DataFrame:
    """One interval per distinct state row; the picker's last one stays open."""
    return intervals_with_next_state(states, slice_minutes).select(*INTERVAL_COLUMNS)


def state_durations(intervals: DataFrame) -> DataFrame:
    """Minutes per (picker, state); NULL when only an open interval exists."""
    return intervals.groupBy("picker_id", "state").agg(F.sum("duration").alias("duration"))


def state_shares(durations: DataFrame) -> DataFrame:
    """Each state's share of the picker's logged time, off-shift included."""
    total = F.sum("duration").over(Window.partitionBy("picker_id"))
    return durations.select("picker_id", "state", "duration", ratio("duration", total).alias("proportion"))


def state_percentages(durations: DataFrame) -> DataFrame:
    """Shares as percentages rounded half up to two places, with totals."""
    total = F.sum("duration").over(Window.partitionBy("picker_id"))
    d = durations.select(
        "picker_id", "state", F.col("duration").alias("state_duration"), total.alias("total_duration")
    )
    return d.withColumn(
        "prop", round_half_up(ratio(F.col("state_duration") * F.lit(100.0), "total_duration"), 2)
    )


def state_transitions(intervals_next: DataFrame) -> DataFrame:
    """How often each (from, to) move happens and how long the from state lasted."""
    per_picker = (
        intervals_next.where(F.col("end_time").isNotNull())
        .groupBy(F.col("state").alias("from_state"), F.col("next_state").alias("to_state"), "picker_id")
        .agg(F.count("*").alias("n"), F.sum("duration").alias("minutes"))
    )
    return per_picker.groupBy("from_state", "to_state").agg(
        F.sum("n").alias("transitions"),
        F.count("*").alias("pickers"),
        (F.sum("minutes") / F.sum("n")).alias("mean_minutes"),
    )


def state_log_quality(states: DataFrame, pickers: DataFrame, seq_slice: float | None = SEQ_SLICE) -> DataFrame:
    """Per picker: repeated deliveries, clock regressions, odd states, roster presence."""
    raw = states.groupBy("picker_id").agg(F.count("*").alias("rows"))
    cut = sliced.with_slices(
        states.select("picker_id", "state", "timestamp", "seq"), "picker_id", "seq", TARGET_ROWS_PER_SLICE, seq_slice)
    rows, w = sliced.distinct_in_order(cut, "picker_id", ["seq"], "seq")
    linked = sliced.with_previous(rows, "picker_id", w, ["seq"], ["timestamp"])
    distinct_stats = linked.groupBy("picker_id").agg(
        F.count("*").alias("distinct_rows"),
        F.count_if(F.col("timestamp") < F.col("prev_timestamp")).alias("clock_regressions"),
        F.count_if(~F.col("state").isin(*CORE_STATES)).alias("other_states"),
    )
    roster = pickers.select("picker_id").distinct().withColumn("on_roster", F.lit(True))
    return (
        raw.join(distinct_stats, "picker_id")
        .join(roster, "picker_id", "left")
        .select(
            "picker_id",
            "rows",
            (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
            "clock_regressions",
            "other_states",
            F.coalesce(F.col("on_roster"), F.lit(False)).alias("on_roster"),
        )
    )


def state_shares_by_day(intervals: DataFrame, day_minutes: float = DAY_MINUTES) -> DataFrame:
    """Minutes per (picker, day, state) with intervals cut at day boundaries."""
    d = float(day_minutes)
    closed = intervals.where(F.col("end_time").isNotNull())
    first_day = day_index("start_time", d)
    last_day = F.greatest(first_day, (F.ceil(F.col("end_time") / F.lit(d)) - 1).cast("long"))
    pieces = closed.select(
        "picker_id", "state", "start_time", "end_time", F.explode(F.sequence(first_day, last_day)).alias("day")
    ).withColumn(
        "minutes",
        F.least(F.col("end_time"), (F.col("day") + 1) * F.lit(d))
        - F.greatest(F.col("start_time"), F.col("day") * F.lit(d)),
    )
    per_state = pieces.groupBy("picker_id", "day", "state").agg(F.sum("minutes").alias("minutes"))
    total = F.sum("minutes").over(Window.partitionBy("picker_id", "day"))
    return per_state.select("picker_id", "day", "state", "minutes", ratio("minutes", total).alias("proportion"))


def _window_measure(x, start, end, day_minutes: float):
    """Minutes of the repeating windows [start + d*day, end + d*day) before time x."""
    d = F.lit(float(day_minutes))
    length = end - start
    return F.floor(x / d) * length + F.least(F.greatest(F.pmod(x, d) - start, F.lit(0.0)), length)


def on_shift_minutes(a, b, start, end, day_minutes: float = DAY_MINUTES):
    """Length of [a, b) inside the picker's repeating shift windows (closed form)."""
    return _window_measure(b, start, end, day_minutes) - _window_measure(a, start, end, day_minutes)


def roster_shift_pairs(pickers: DataFrame, shifts: DataFrame) -> DataFrame:
    """Distinct (picker, shift) roster pairs whose shift is a known template."""
    return (
        pickers.select("picker_id", "shift_id").distinct()
        .join(shifts.select("shift_id", F.col("start_time").alias("s_start"), F.col("end_time").alias("s_end")),
              "shift_id")
    )


def _closed_minutes(intervals, pickers, shifts, day_minutes, horizon=None):
    """Per (picker, shift, state): closed minutes and the part inside shift windows."""
    closed = intervals.where(F.col("end_time").isNotNull()).select("picker_id", "state", "start_time", "end_time")
    if horizon is not None:
        closed = closed.select(
            "picker_id", "state",
            F.greatest(F.col("start_time"), F.lit(0.0)).alias("start_time"),
            F.least(F.col("end_time"), F.lit(float(horizon))).alias("end_time"),
        ).where(F.col("end_time") > F.col("start_time"))
    # Measured against every shift template (a handful), so that the log is summed
    # before it meets the roster: a busy badge joins as one row per shift and state.
    templates = shifts.select("shift_id", F.col("start_time").alias("s_start"), F.col("end_time").alias("s_end"))
    inside = on_shift_minutes(F.col("start_time"), F.col("end_time"), F.col("s_start"), F.col("s_end"), day_minutes)
    summed = closed.join(templates).groupBy("picker_id", "shift_id", "state").agg(
        F.sum(inside).alias("on_shift_minutes"),
        F.sum(F.col("end_time") - F.col("start_time")).alias("minutes"),
    )
    return summed.join(roster_shift_pairs(pickers, shifts).select("picker_id", "shift_id"), ["picker_id", "shift_id"])


def state_minutes_by_shift(intervals: DataFrame, pickers: DataFrame, shifts: DataFrame,
                           day_minutes: float = DAY_MINUTES) -> DataFrame:
    """Minutes per (picker, shift, state) inside and outside the picker's shift windows."""
    per_state = _closed_minutes(intervals, pickers, shifts, day_minutes)
    return per_state.select(
        "picker_id", "shift_id", "state", "on_shift_minutes",
        (F.col("minutes") - F.col("on_shift_minutes")).alias("off_shift_minutes"),
    )


def picker_utilization(intervals: DataFrame, pickers: DataFrame, shifts: DataFrame,
                       day_minutes: float = DAY_MINUTES, horizon: float = FACT_HORIZON) -> DataFrame:
    """Share of scheduled shift time spent picking, and share with no logged state."""
    days = float(int(horizon // day_minutes))
    per_state = _closed_minutes(intervals, pickers, shifts, day_minutes, horizon)
    per_pair = per_state.groupBy("picker_id", "shift_id").agg(
        F.sum(F.when(F.col("state") == "picking", F.col("on_shift_minutes")).otherwise(0.0)).alias("picking_minutes"),
        F.sum("on_shift_minutes").alias("logged_minutes"),
    )
    pairs = roster_shift_pairs(pickers, shifts).select(
        "picker_id", "shift_id", (F.lit(days) * (F.col("s_end") - F.col("s_start"))).alias("scheduled_minutes")
    )
    j = pairs.join(per_pair, ["picker_id", "shift_id"], "left").na.fill(0.0, ["picking_minutes", "logged_minutes"])
    return j.select(
        "picker_id", "shift_id", "scheduled_minutes", "picking_minutes", "logged_minutes",
        ratio("picking_minutes", "scheduled_minutes").alias("utilization"),
        (F.lit(1.0) - ratio("logged_minutes", "scheduled_minutes")).alias("unlogged_share"),
    )


def active_pickers_per_day(states: DataFrame, day_minutes: float = DAY_MINUTES) -> DataFrame:
    """Distinct pickers logging any state, and any 'picking', per day.

    Counted exactly with a two-level aggregation: (day, picker) pairs first,
    then per day. The pairs are bounded by pickers x days, so this stays
    cheap on very large logs and needs no sketch.
    """
    pairs = states.groupBy(day_index("timestamp", day_minutes).alias("day"), "picker_id").agg(
        F.count("*").alias("n"), F.max(F.col("state") == "picking").alias("picked")
    )
    return pairs.groupBy("day").agg(
        F.sum("n").alias("rows"),
        F.count("*").alias("active_pickers"),
        F.count_if("picked").alias("picking_pickers"),
    )


def merge_state_intervals(stored: DataFrame, new_states: DataFrame,
                          slice_minutes: float | None = STATE_SLICE_MINUTES) -> DataFrame:
    """Bring a stored interval table up to date with newly arrived state rows.

    Only pickers that received rows are recomputed, from their stored
    intervals (which carry every earlier row) plus the new rows; open
    intervals close, new rows become intervals and an earlier interval is
    split when a late row falls inside it. Other pickers keep their stored
    rows untouched. Re-applying the same rows changes nothing.
    """
    touched = new_states.select("picker_id").distinct()
    kept = stored.join(touched, "picker_id", "left_anti")
    earlier = stored.join(touched, "picker_id", "left_semi").select(
        "picker_id", "state", F.col("start_time").alias("timestamp"), "seq"
    )
    rebuilt = state_intervals(
        earlier.unionByName(new_states.select("picker_id", "state", "timestamp", "seq")), slice_minutes
    )
    return kept.select(*INTERVAL_COLUMNS).unionByName(rebuilt)


# Equivalent SQL (DuckDB) used by the tests.
INTERVALS_SQL = """
SELECT picker_id, seq, state, timestamp AS start_time,
       lead(timestamp) OVER w AS end_time,
       lead(timestamp) OVER w - timestamp AS duration,
       lead(state) OVER w AS next_state
FROM (SELECT DISTINCT * FROM picker_states)
WINDOW w AS (PARTITION BY picker_id ORDER BY timestamp, seq)
"""

STATE_INTERVALS_SQL = f"SELECT picker_id, seq, state, start_time, end_time, duration FROM ({INTERVALS_SQL})"

STATE_DURATIONS_SQL = f"""
SELECT picker_id, state, sum(duration) AS duration FROM ({INTERVALS_SQL}) GROUP BY picker_id, state
"""

STATE_SHARES_SQL = f"""
SELECT picker_id, state, duration,
       duration / NULLIF(sum(duration) OVER (PARTITION BY picker_id), 0) AS proportion
FROM ({STATE_DURATIONS_SQL})
"""

STATE_PERCENTAGES_SQL = f"""
SELECT picker_id, state, duration AS state_duration,
       sum(duration) OVER (PARTITION BY picker_id) AS total_duration,
       floor(100 * (100.0 * duration / NULLIF(sum(duration) OVER (PARTITION BY picker_id), 0)) + 0.5) / 100 AS prop
FROM ({STATE_DURATIONS_SQL})
"""

STATE_TRANSITIONS_SQL = f"""
SELECT state AS from_state, next_state AS to_state, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(DISTINCT picker_id) AS BIGINT) AS pickers, avg(duration) AS mean_minutes
FROM ({INTERVALS_SQL}) WHERE end_time IS NOT NULL GROUP BY 1, 2
"""

STATE_LOG_QUALITY_SQL = """
WITH raw AS (SELECT picker_id, count(*) AS n FROM picker_states GROUP BY picker_id),
d AS (SELECT DISTINCT * FROM picker_states),
o AS (SELECT *, lag(timestamp) OVER (PARTITION BY picker_id ORDER BY seq) AS prev_ts FROM d),
s AS (SELECT picker_id, count(*) AS nd,
             count(*) FILTER (WHERE timestamp < prev_ts) AS regressions,
             count(*) FILTER (WHERE state NOT IN ('getting_order', 'picking', 'waiting', 'off_shift')) AS other
      FROM o GROUP BY picker_id)
SELECT r.picker_id, CAST(r.n AS BIGINT) AS rows, CAST(r.n - s.nd AS BIGINT) AS repeated_rows,
       CAST(s.regressions AS BIGINT) AS clock_regressions, CAST(s.other AS BIGINT) AS other_states,
       r.picker_id IN (SELECT picker_id FROM pickers) AS on_roster
FROM raw r JOIN s USING (picker_id)
"""

STATE_SHARES_BY_DAY_SQL = f"""
WITH iv AS (SELECT * FROM ({INTERVALS_SQL}) WHERE end_time IS NOT NULL),
pieces AS (
  SELECT picker_id, state, CAST(g.day AS BIGINT) AS day,
         least(end_time, (g.day + 1) * 960.0) - greatest(start_time, g.day * 960.0) AS minutes
  FROM iv, LATERAL (SELECT unnest(generate_series(CAST(floor(start_time / 960) AS BIGINT),
        greatest(CAST(floor(start_time / 960) AS BIGINT), CAST(ceil(end_time / 960) AS BIGINT) - 1))) AS day) g),
ps AS (SELECT picker_id, day, state, sum(minutes) AS minutes FROM pieces GROUP BY ALL)
SELECT picker_id, day, state, minutes,
       minutes / NULLIF(sum(minutes) OVER (PARTITION BY picker_id, day), 0) AS proportion
FROM ps
"""

_PAIRS_SQL = """
SELECT DISTINCT p.picker_id, p.shift_id, s.start_time AS s_start, s.end_time AS s_end
FROM pickers p JOIN shifts s ON p.shift_id = s.shift_id
"""

_ON_SHIFT_SQL = """
(floor(b / 960) * (s_end - s_start) + least(greatest(((b % 960) + 960) % 960 - s_start, 0), s_end - s_start))
- (floor(a / 960) * (s_end - s_start) + least(greatest(((a % 960) + 960) % 960 - s_start, 0), s_end - s_start))
"""

STATE_MINUTES_BY_SHIFT_SQL = f"""
WITH iv AS (SELECT picker_id, state, start_time AS a, end_time AS b FROM ({INTERVALS_SQL}) WHERE end_time IS NOT NULL),
j AS (SELECT * FROM iv JOIN ({_PAIRS_SQL}) USING (picker_id))
SELECT picker_id, shift_id, state, sum({_ON_SHIFT_SQL}) AS on_shift_minutes,
       sum(b - a) - sum({_ON_SHIFT_SQL}) AS off_shift_minutes
FROM j GROUP BY picker_id, shift_id, state
"""

PICKER_UTILIZATION_SQL = f"""
WITH iv AS (SELECT picker_id, state, greatest(start_time, 0) AS a, least(end_time, 20160.0) AS b
            FROM ({INTERVALS_SQL}) WHERE end_time IS NOT NULL),
iv2 AS (SELECT * FROM iv WHERE b > a),
pairs AS ({_PAIRS_SQL}),
m AS (SELECT picker_id, shift_id,
             sum(CASE WHEN state = 'picking' THEN {_ON_SHIFT_SQL} ELSE 0 END) AS picking_minutes,
             sum({_ON_SHIFT_SQL}) AS logged_minutes
      FROM iv2 JOIN pairs USING (picker_id) GROUP BY picker_id, shift_id)
SELECT p.picker_id, p.shift_id, 21 * (p.s_end - p.s_start) AS scheduled_minutes,
       coalesce(m.picking_minutes, 0) AS picking_minutes, coalesce(m.logged_minutes, 0) AS logged_minutes,
       coalesce(m.picking_minutes, 0) / NULLIF(21 * (p.s_end - p.s_start), 0) AS utilization,
       1 - coalesce(m.logged_minutes, 0) / NULLIF(21 * (p.s_end - p.s_start), 0) AS unlogged_share
FROM pairs p LEFT JOIN m USING (picker_id, shift_id)
"""

ACTIVE_PICKERS_PER_DAY_SQL = """
SELECT CAST(floor(timestamp / 960) AS BIGINT) AS day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT picker_id) AS BIGINT) AS active_pickers,
       CAST(count(DISTINCT picker_id) FILTER (WHERE state = 'picking') AS BIGINT) AS picking_pickers
FROM picker_states GROUP BY 1
"""
