"""Order KPIs over the lifecycle table.

Cycle time runs from arrival to the end of the pick, so it includes time in
the queue. An order is on time when it ends at or before its due time.
The completed-only KPIs ignore unfinished orders, even overdue ones, which
flatters an overloaded system; ``overdue_open_orders`` and
``order_status_as_of`` report that hidden backlog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.config import DAY_MINUTES, SNAPSHOT_TIME
from orderloom.functions import day_index, ratio, time_of_day
from orderloom.operators.lifecycle import MERGE_ORDER_LIFECYCLE_SQL, STORED_ORDERS_SQL

def _end():
    return F.col("end_pick_time")


def _due():
    return F.col("due_date")


def _arr():
    return F.col("arrival_time")


def _start():
    return F.col("start_pick_time")


def _cycle():
    return _end() - _arr()


def _on_time():
    return _end() <= _due()


def completed_orders(orders: DataFrame) -> DataFrame:
    """Orders with an end, their cycle time and a 0/1 on-time flag."""
    return orders.where(_end().isNotNull()).select(
        "order_id", "picker_id", "arrival_time", "due_date", "end_pick_time",
        _cycle().alias("cycle_time"),
        F.when(_on_time(), 1).otherwise(0).cast("int").alias("on_time"),
    )


def avg_cycle_time(orders: DataFrame) -> DataFrame:
    """Mean cycle time of completed orders, one row; NULL when none completed."""
    return orders.where(_end().isNotNull()).agg(F.avg(_cycle()).alias("avg_cycle_time"))


def service_rate(orders: DataFrame) -> DataFrame:
    """Share of completed orders that ended on or before their due time."""
    done = orders.where(_end().isNotNull())
    return done.agg(ratio(F.count_if(_on_time()), F.count("*")).alias("prop_on_time"))


def picker_workload(orders: DataFrame) -> DataFrame:
    """Orders per picker, in progress included; the NULL group was never picked."""
    return (
        orders.groupBy("picker_id")
        .agg(F.count("*").alias("orders_handled"))
        .orderBy(F.col("picker_id").asc_nulls_last())
    )


def late_orders(orders: DataFrame) -> DataFrame:
    """Completed orders that ended after their due time."""
    return orders.where(_end().isNotNull() & _due().isNotNull() & (_end() > _due())).select(
        "order_id", "picker_id", "due_date", "end_pick_time",
        (_end() - _due()).alias("minutes_late"),
        (_start() - _arr()).alias("queue_minutes"),
    )


def overdue_open_orders(orders: DataFrame, as_of: float = SNAPSHOT_TIME) -> DataFrame:
    """Orders unfinished at ``as_of`` whose due time has passed."""
    t = F.lit(float(as_of))
    queued = _start().isNull() | (_start() > t)
    open_at = (_arr() <= t) & (_end().isNull() | (_end() > t)) & (_due() < t)
    return orders.where(open_at).select(
        "order_id",
        F.when(queued, "queued").otherwise("in_progress").alias("status"),
        F.when(~queued, F.col("picker_id")).alias("picker_id"),
        "due_date",
        (t - _due()).alias("minutes_overdue"),
    )


def order_status_as_of(orders: DataFrame, as_of: float = SNAPSHOT_TIME) -> DataFrame:
    """Orders by status at ``as_of`` with how many of each are past due."""
    t = F.lit(float(as_of))
    status = (
        F.when(_end() <= t, "complete").when(_start() <= t, "in_progress").otherwise("queued")
    )
    past_due = F.when(status == "complete", _end() > _due()).otherwise(_due() < t)
    return (
        orders.where(_arr() <= t)
        .select(status.alias("status"), past_due.alias("past_due"))
        .groupBy("status")
        .agg(F.count("*").alias("orders"), F.count_if(F.coalesce("past_due", F.lit(False))).alias("past_due"))
    )


def queue_wait_stats(orders: DataFrame, day_minutes: float = DAY_MINUTES) -> DataFrame:
    """Per arrival day: orders, started, never started and the wait before a pick."""
    wait = _start() - _arr()
    return (
        orders.where(_arr().isNotNull())
        .groupBy(day_index(_arr(), day_minutes).alias("day"))
        .agg(
            F.count("*").alias("orders"),
            F.count(_start()).alias("started"),
            F.avg(wait).alias("avg_wait"),
            F.max(wait).alias("max_wait"),
        )
        .select("day", "orders", "started", (F.col("orders") - F.col("started")).alias("unstarted"),
                "avg_wait", "max_wait")
    )


def daily_kpis(orders: DataFrame, day_minutes: float = DAY_MINUTES) -> DataFrame:
    """Per completion day: completed, mean cycle time, on-time share and mean wait."""
    return (
        orders.where(_end().isNotNull())
        .groupBy(day_index(_end(), day_minutes).alias("day"))
        .agg(
            F.count("*").alias("completed"),
            F.avg(_cycle()).alias("avg_cycle_time"),
            ratio(F.count_if(_on_time()), F.count("*")).alias("prop_on_time"),
            F.avg(_start() - _arr()).alias("avg_wait"),
        )
    )


def kpis_by_completion_shift(orders: DataFrame, shifts: DataFrame, day_minutes: float = DAY_MINUTES) -> DataFrame:
    """Completed orders grouped by every shift template covering their end time."""
    tod = time_of_day(_end(), day_minutes)
    done = orders.where(_end().isNotNull()).select(
        _cycle().alias("cycle"), _on_time().alias("on_time"), tod.alias("_tod")
    )
    s = shifts.select("shift_id", F.col("start_time").alias("_s"), F.col("end_time").alias("_e"))
    j = done.join(s, (F.col("_s") <= F.col("_tod")) & (F.col("_tod") < F.col("_e")), "left")
    return j.groupBy("shift_id").agg(
        F.count("*").alias("completed"),
        F.avg("cycle").alias("avg_cycle_time"),
        ratio(F.count_if("on_time"), F.count("*")).alias("prop_on_time"),
    )


def lead_time_service(orders: DataFrame, band_minutes: float = 30.0) -> DataFrame:
    """On-time share of completed orders by 30-minute band of granted lead time."""
    b = F.lit(float(band_minutes))
    band = b * F.floor((_due() - _arr()) / b)
    return (
        orders.where(_end().isNotNull())
        .groupBy(band.cast("double").alias("band_start"))
        .agg(
            F.count("*").alias("completed"),
            F.count_if(_on_time()).alias("on_time"),
            F.avg(_cycle()).alias("avg_cycle_time"),
        )
        .select("band_start", "completed", "on_time", ratio("on_time", "completed").alias("prop_on_time"),
                "avg_cycle_time")
    )


def throughput_by_hour(orders: DataFrame, hour_minutes: float = 60.0) -> DataFrame:
    """Completions per hour of the horizon with the on-time count."""
    return (
        orders.where(_end().isNotNull())
        .groupBy(F.floor(_end() / F.lit(float(hour_minutes))).cast("long").alias("hour_index"))
        .agg(F.count("*").alias("completed"), F.count_if(_on_time()).alias("on_time"),
             F.avg(_cycle()).alias("avg_cycle_time"))
    )


def cycle_time_percentiles(orders: DataFrame, day_minutes: float = DAY_MINUTES, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 cycle time per completion day.

    ``percentile_approx`` keeps a bounded quantile sketch per day, so a day
    with billions of completions never gathers its values in one buffer;
    with ``accuracy`` 10,000 the returned rank is within 0.01% of n.
    """
    pct = F.percentile_approx(_cycle(), [0.5, 0.9, 0.99], accuracy)
    return (
        orders.where(_end().isNotNull())
        .groupBy(day_index(_end(), day_minutes).alias("day"))
        .agg(F.count("*").alias("completed"), pct.alias("_p"))
        .select("day", "completed", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"),
                F.col("_p")[2].alias("p99"))
    )


def picker_daily_workload(orders: DataFrame, day_minutes: float = DAY_MINUTES) -> DataFrame:
    """Per (picker, start day): picks started, finished and minutes spent picking."""
    return (
        orders.where(F.col("picker_id").isNotNull() & _start().isNotNull())
        .groupBy("picker_id", day_index(_start(), day_minutes).alias("day"))
        .agg(
            F.count("*").alias("started"),
            F.count(_end()).alias("completed"),
            F.coalesce(F.sum(_end() - _start()), F.lit(0.0)).alias("pick_minutes"),
        )
    )


def dashboard_summary(orders: DataFrame, curve: DataFrame) -> DataFrame:
    """One row: completions, mean cycle time, picker counts and WIP peak and end."""
    o = orders.agg(
        F.count(_end()).alias("completed_orders"),
        F.avg(F.when(_end().isNotNull(), _cycle())).alias("avg_cycle_time"),
        F.count_distinct("picker_id").alias("pickers_with_orders"),
        F.count_if(F.col("picker_id").isNull()).alias("unpicked_orders"),
        F.count_if(_end().isNull()).alias("final_orders_in_system"),
    )
    peak = curve.agg(F.max("orders_in_system").alias("peak_orders_in_system"))
    # Both sides are single-row aggregates, so this join pairs one row with one.
    return o.join(peak, F.lit(True)).select(
        "completed_orders", "avg_cycle_time", "pickers_with_orders", "unpicked_orders",
        "peak_orders_in_system", "final_orders_in_system",
    )


# Equivalent SQL (DuckDB) used by the tests.
_O = f"({STORED_ORDERS_SQL}) o"

COMPLETED_ORDERS_SQL = f"""
SELECT order_id, picker_id, arrival_time, due_date, end_pick_time, end_pick_time - arrival_time AS cycle_time,
       CAST(CASE WHEN end_pick_time <= due_date THEN 1 ELSE 0 END AS INTEGER) AS on_time
FROM {_O} WHERE end_pick_time IS NOT NULL
"""

AVG_CYCLE_TIME_SQL = f"SELECT avg(end_pick_time - arrival_time) AS avg_cycle_time FROM {_O} WHERE end_pick_time IS NOT NULL"

SERVICE_RATE_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE end_pick_time <= due_date) AS DOUBLE) / NULLIF(count(*), 0) AS prop_on_time
FROM {_O} WHERE end_pick_time IS NOT NULL
"""

PICKER_WORKLOAD_SQL = f"""
SELECT picker_id, CAST(count(order_id) AS BIGINT) AS orders_handled FROM {_O}
GROUP BY picker_id ORDER BY picker_id NULLS LAST
"""

LATE_ORDERS_SQL = f"""
SELECT order_id, picker_id, due_date, end_pick_time, end_pick_time - due_date AS minutes_late,
       start_pick_time - arrival_time AS queue_minutes
FROM {_O} WHERE end_pick_time > due_date
"""

OVERDUE_OPEN_ORDERS_SQL = f"""
SELECT order_id,
       CASE WHEN start_pick_time IS NULL OR start_pick_time > 6720 THEN 'queued' ELSE 'in_progress' END AS status,
       CASE WHEN start_pick_time IS NULL OR start_pick_time > 6720 THEN NULL ELSE picker_id END AS picker_id,
       due_date, 6720.0 - due_date AS minutes_overdue
FROM {_O}
WHERE arrival_time <= 6720 AND (end_pick_time IS NULL OR end_pick_time > 6720) AND due_date < 6720
"""

ORDER_STATUS_AS_OF_SQL = f"""
WITH s AS (
  SELECT CASE WHEN end_pick_time <= 6720 THEN 'complete' WHEN start_pick_time <= 6720 THEN 'in_progress'
              ELSE 'queued' END AS status, end_pick_time, due_date
  FROM {_O} WHERE arrival_time <= 6720)
SELECT status, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE CASE WHEN status = 'complete' THEN end_pick_time > due_date
                                        ELSE due_date < 6720 END) AS BIGINT) AS past_due
FROM s GROUP BY status
"""

QUEUE_WAIT_STATS_SQL = f"""
SELECT CAST(floor(arrival_time / 960) AS BIGINT) AS day, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(start_pick_time) AS BIGINT) AS started,
       CAST(count(*) - count(start_pick_time) AS BIGINT) AS unstarted,
       avg(start_pick_time - arrival_time) AS avg_wait, max(start_pick_time - arrival_time) AS max_wait
FROM {_O} GROUP BY 1
"""

KPIS_BY_COMPLETION_SHIFT_SQL = f"""
WITH d AS (SELECT *, ((end_pick_time % 960) + 960) % 960 AS tod FROM {_O} WHERE end_pick_time IS NOT NULL)
SELECT s.shift_id, CAST(count(*) AS BIGINT) AS completed, avg(end_pick_time - arrival_time) AS avg_cycle_time,
       CAST(count(*) FILTER (WHERE end_pick_time <= due_date) AS DOUBLE) / count(*) AS prop_on_time
FROM d LEFT JOIN shifts s ON s.start_time <= d.tod AND d.tod < s.end_time
GROUP BY s.shift_id
"""

LEAD_TIME_SERVICE_SQL = f"""
SELECT 30.0 * floor((due_date - arrival_time) / 30) AS band_start, CAST(count(*) AS BIGINT) AS completed,
       CAST(count(*) FILTER (WHERE end_pick_time <= due_date) AS BIGINT) AS on_time,
       CAST(count(*) FILTER (WHERE end_pick_time <= due_date) AS DOUBLE) / count(*) AS prop_on_time,
       avg(end_pick_time - arrival_time) AS avg_cycle_time
FROM {_O} WHERE end_pick_time IS NOT NULL GROUP BY 1
"""

THROUGHPUT_BY_HOUR_SQL = f"""
SELECT CAST(floor(end_pick_time / 60) AS BIGINT) AS hour_index, CAST(count(*) AS BIGINT) AS completed,
       CAST(count(*) FILTER (WHERE end_pick_time <= due_date) AS BIGINT) AS on_time,
       avg(end_pick_time - arrival_time) AS avg_cycle_time
FROM {_O} WHERE end_pick_time IS NOT NULL GROUP BY 1
"""

DASHBOARD_SUMMARY_SQL = f"""
WITH o AS ({STORED_ORDERS_SQL}),
ev AS (SELECT arrival_time AS t, 1 AS delta FROM o UNION ALL SELECT end_pick_time, -1 FROM o),
w AS (SELECT sum(delta) OVER (ORDER BY t, delta DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
      FROM ev WHERE t IS NOT NULL)
SELECT CAST(count(end_pick_time) AS BIGINT) AS completed_orders,
       avg(end_pick_time - arrival_time) AS avg_cycle_time,
       CAST(count(DISTINCT picker_id) AS BIGINT) AS pickers_with_orders,
       CAST(count(*) FILTER (WHERE picker_id IS NULL) AS BIGINT) AS unpicked_orders,
       CAST((SELECT max(v) FROM w) AS BIGINT) AS peak_orders_in_system,
       CAST(count(*) FILTER (WHERE end_pick_time IS NULL) AS BIGINT) AS final_orders_in_system
FROM o
"""

def summary_sql_over(orders_sql: str) -> str:
    """The dashboard summary SQL computed over another order query."""
    return DASHBOARD_SUMMARY_SQL.replace(f"WITH o AS ({STORED_ORDERS_SQL})", f"WITH o AS ({orders_sql})")

# KPIs over the up-to-date lifecycle (the stored table merged with the log).

DAILY_KPIS_SQL = f"""
SELECT CAST(floor(end_pick_time / 960) AS BIGINT) AS day, CAST(count(*) AS BIGINT) AS completed,
       avg(end_pick_time - arrival_time) AS avg_cycle_time,
       CAST(count(*) FILTER (WHERE end_pick_time <= due_date) AS DOUBLE) / count(*) AS prop_on_time,
       avg(start_pick_time - arrival_time) AS avg_wait
FROM ({MERGE_ORDER_LIFECYCLE_SQL}) WHERE end_pick_time IS NOT NULL GROUP BY 1
"""

PICKER_DAILY_WORKLOAD_SQL = f"""
SELECT picker_id, CAST(floor(start_pick_time / 960) AS BIGINT) AS day, CAST(count(*) AS BIGINT) AS started,
       CAST(count(end_pick_time) AS BIGINT) AS completed,
       coalesce(sum(end_pick_time - start_pick_time), 0) AS pick_minutes
FROM ({MERGE_ORDER_LIFECYCLE_SQL}) WHERE picker_id IS NOT NULL AND start_pick_time IS NOT NULL GROUP BY 1, 2
"""
