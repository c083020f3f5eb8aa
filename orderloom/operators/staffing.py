"""Who was there while late orders queued."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.config import WIP_BUCKET_MINUTES
from orderloom.operators.wip import running_sums

GROUPS = {"waiting_pickers": ["waiting"], "working_pickers": ["getting_order", "picking"], "off_pickers": ["off_shift"]}
EXACT = "decimal(24,12)"  # minutes; sums of these stay exact, so short waits don't suffer from large totals


def late_order_staffing(orders: DataFrame, intervals: DataFrame,
                        bucket_minutes: float | None = WIP_BUCKET_MINUTES) -> DataFrame:
    """Mean number of pickers waiting, working and off shift while each late order queued.

    The picker minutes spent in a state up to time x are x times the sum of the changes
    before x, less the sum of each change times its own time. Running sums over the ends
    of all intervals therefore give them at the arrival and the start of every late order,
    without pairing orders with intervals. Without a wait above zero the means are NULL.
    """
    def end(t, sign: int):
        return F.struct(t.try_cast(EXACT).alias("t"), F.lit(sign).alias("sign"))

    changes = intervals.where(F.col("end_time").isNotNull() & F.col("state").isin(*sum(GROUPS.values(), []))).select(
        "state", F.inline(F.array(end(F.col("start_time"), 1), end(F.col("end_time"), -1))))
    deltas = changes.groupBy("t").agg(  # an interval that ends as another starts leaves no change
        *[F.coalesce(F.sum(F.when(F.col("state").isin(*names), F.col("sign"))), F.lit(0)).alias(name)
          for name, names in GROUPS.items()])

    arrival, start, due, done = (F.col(c) for c in ("arrival_time", "start_pick_time", "due_date", "end_pick_time"))
    late = orders.where(done > due).select(
        "order_id", (done - due).alias("late_minutes"), (start - arrival).alias("wait_minutes"),
        F.inline(F.when(start > arrival, F.array(end(arrival, -1), end(start, 1))).otherwise(F.array(end(done, 0)))))

    rows = deltas.where("t IS NOT NULL").unionByName(late, allowMissingColumns=True)
    rows = rows.withColumns({name: F.coalesce(name, F.lit(0)).cast("decimal(10,0)") for name in GROUPS})
    rows = rows.withColumns({f"{name}_t": F.col(name) * F.col("t") for name in GROUPS})
    sums = {f"_{c}": c for name in GROUPS for c in (name, f"{name}_t")}
    at_ends = running_sums(rows, [F.col("t")], sums, bucket_minutes).where("order_id IS NOT NULL")

    def between(x):  # the value at the start less that at the arrival
        return F.sum(F.when(F.col("sign") > 0, x).when(F.col("sign") < 0, -x)).cast("double")

    def mean(name: str):
        minutes = F.col(f"_{name}").cast("decimal(10,0)") * F.col("t") - F.col(f"_{name}_t").cast("decimal(35,12)")
        return (between(minutes) / between(F.col("t"))).alias(name)

    return at_ends.groupBy("order_id", "late_minutes", "wait_minutes").agg(*[mean(name) for name in GROUPS])


# Equivalent SQL (DuckDB) used by the tests, over the given queries for the orders and intervals.
LATE_ORDER_STAFFING_SQL = """
WITH o AS MATERIALIZED (SELECT order_id, end_pick_time - due_date AS late_minutes, start_pick_time - arrival_time AS wait_minutes,
                  arrival_time AS a, start_pick_time AS s FROM ({orders}) WHERE end_pick_time > due_date),
i AS MATERIALIZED (SELECT state, start_time AS b, end_time AS e FROM ({intervals}) WHERE end_time > start_time),
m AS (SELECT order_id, state, sum(least(e, s) - greatest(a, b)) / any_value(wait_minutes) AS n
      FROM o JOIN i ON b < s AND e > a WHERE wait_minutes > 0 GROUP BY ALL)
SELECT order_id, late_minutes, wait_minutes,
       CASE WHEN wait_minutes > 0 THEN coalesce(sum(n) FILTER (WHERE state = 'waiting'), 0) END AS waiting_pickers,
       CASE WHEN wait_minutes > 0 THEN coalesce(sum(n) FILTER (WHERE state IN ('getting_order', 'picking')), 0) END AS working_pickers,
       CASE WHEN wait_minutes > 0 THEN coalesce(sum(n) FILTER (WHERE state = 'off_shift'), 0) END AS off_pickers
FROM o LEFT JOIN m USING (order_id) GROUP BY order_id, late_minutes, wait_minutes
"""
