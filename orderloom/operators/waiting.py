"""How long orders wait for a picker, with those that still wait taken into account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.config import DAY_MINUTES
from orderloom.operators.wip import label_shifts


def observed_waits(orders: DataFrame) -> DataFrame:
    """``arrival_time`` and ``wait`` of every order, and whether the wait has ended (``started``).

    Orders still queued have waited until the last event of all. Orders that ended
    without a start, and waits below zero, say nothing and are left out.
    """
    times = [F.max(c) for c in ("arrival_time", "start_pick_time", "end_pick_time")]
    last = orders.agg(F.greatest(*times).alias("last"))
    started = F.col("start_pick_time").isNotNull()
    return (
        orders.where(started | F.col("end_pick_time").isNull())
        .join(F.broadcast(last))  # one row
        .select("arrival_time", started.alias("started"),
                (F.coalesce("start_pick_time", "last") - F.col("arrival_time")).alias("wait"))
        .where("wait >= 0")
    )


def pick_wait_survival(orders: DataFrame, shifts: DataFrame, day_minutes: float = DAY_MINUTES) -> DataFrame:
    """Chance, by shift of arrival, that an order waits longer than each whole minute.

    The Kaplan-Meier estimate: at every wait after which orders were started, the share of
    those that had waited at least as long and were not. Equal waits are added up first and
    ordered within their minute, so no task orders all waits of a shift.
    """
    waits = label_shifts(observed_waits(orders), shifts, "arrival_time", day_minutes).where("shift_id IS NOT NULL")
    per_wait = waits.groupBy("shift_id", "wait").agg(F.count("*").alias("n"), F.count_if("started").alias("picked"))
    per_wait = per_wait.withColumn("minute", F.ceil("wait").cast("int"))

    shift = Window.partitionBy("shift_id").orderBy("minute")
    later = shift.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    per_minute = per_wait.groupBy("shift_id", "minute").agg(F.sum("n").alias("n")).select(
        "shift_id", "minute", F.sum("n").over(later).alias("at_start"))
    shorter = Window.partitionBy("shift_id", "minute").orderBy("wait").rowsBetween(Window.unboundedPreceding, -1)
    at_risk = F.col("at_start") - F.coalesce(F.sum("n").over(shorter), F.lit(0))
    steps = per_wait.join(per_minute, ["shift_id", "minute"]).withColumn("at_risk", at_risk).groupBy("shift_id", "minute").agg(
        F.sum("picked").alias("picked"), F.product(1 - F.col("picked") / F.col("at_risk")).alias("left"))

    longest = steps.where("picked > 0").groupBy("shift_id").agg(F.max("minute").alias("longest"))
    minutes = longest.select("shift_id", F.explode(F.sequence(F.lit(0), "longest")).alias("minute"))
    upto = shift.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return minutes.join(steps, ["shift_id", "minute"], "left").select(
        "shift_id", "minute", F.sum(F.coalesce("picked", F.lit(0))).over(upto).alias("started"),
        F.product(F.coalesce("left", F.lit(1.0))).over(upto).alias("still_waiting"))


# Equivalent SQL (DuckDB) used by the tests, over the given query for the orders.
PICK_WAIT_SURVIVAL_SQL = """
WITH o AS ({orders}),
w AS (SELECT arrival_time, start_pick_time IS NOT NULL AS started,
             coalesce(start_pick_time, (SELECT max(greatest(arrival_time, start_pick_time, end_pick_time)) FROM o))
               - arrival_time AS wait
      FROM o WHERE start_pick_time IS NOT NULL OR end_pick_time IS NULL),
s AS (SELECT shift_id, wait, count(*) AS n, count(*) FILTER (WHERE started) AS picked
      FROM w JOIN shifts ON start_time <= ((arrival_time % 960) + 960) % 960 AND ((arrival_time % 960) + 960) % 960 < end_time
      WHERE wait >= 0 GROUP BY ALL),
r AS (SELECT *, 1 - picked / sum(n) OVER (PARTITION BY shift_id ORDER BY wait DESC) AS kept FROM s),
m AS (SELECT shift_id, unnest(range(0, CAST(ceil(max(wait)) AS BIGINT) + 1)) AS minute FROM s WHERE picked > 0 GROUP BY shift_id)
SELECT m.shift_id, CAST(minute AS INTEGER) AS minute, CAST(coalesce(sum(picked), 0) AS BIGINT) AS started,
       coalesce(product(kept), 1.0) AS still_waiting
FROM m LEFT JOIN r ON r.shift_id = m.shift_id AND r.wait <= m.minute GROUP BY ALL
"""
