"""Checks of single picks: against the picker's state log, and against the queue's order."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.config import TARGET_ROWS_PER_SLICE
from orderloom.operators import sliced
from orderloom.operators.lifecycle import MERGE_ORDER_LIFECYCLE_SQL
from orderloom.operators.states import STATE_INTERVALS_SQL
from orderloom.operators.wip import running_sums
from orderloom.sources.store import VersionedTable, new_output_dir


def pick_state_reconciliation(orders: DataFrame, intervals: DataFrame,
                              slice_rows: int = TARGET_ROWS_PER_SLICE) -> DataFrame:
    """Minutes of each pick during which its picker's state was, and was not, ``picking``.

    A picker's minutes in a state up to time x are the lengths of the intervals begun
    by then, less what the last one has left at x. The difference between a pick's two
    ends is its covered time, so picks are never paired with intervals.
    """
    picked = orders.where("picker_id IS NOT NULL AND end_pick_time >= start_pick_time")
    ends = picked.select("order_id", "picker_id", F.inline(F.array(
        F.struct(F.col("start_pick_time").alias("t"), F.lit(-1).alias("sign")),
        F.struct(F.col("end_pick_time").alias("t"), F.lit(1).alias("sign")))))
    states = {"confirmed": F.col("state") == "picking", "contradicted": F.col("state") != "picking"}
    known = intervals.where("end_time > start_time").select(
        "picker_id", F.col("start_time").alias("t"),
        *[F.when(held, F.col("duration")).alias(f"{name}_length") for name, held in states.items()],
        *[F.when(held, F.col("end_time")).alias(f"{name}_end") for name, held in states.items()])
    rows = sliced.with_slices(ends.unionByName(known, allowMissingColumns=True), "picker_id", "t", slice_rows)
    sums = sliced.running(
        rows, "picker_id", "t", {f"{name}_sum": f"{name}_length" for name in states},
        {f"{name}_until": f"{name}_end" for name in states}).where("sign IS NOT NULL")

    def covered(name: str):
        left = F.greatest(F.col(f"{name}_until") - F.col("t"), F.lit(0.0))
        return F.greatest(F.sum(F.col("sign") * (F.col(f"{name}_sum") - left)), F.lit(0.0)).alias(f"{name}_minutes")

    return sums.groupBy("order_id", "picker_id").agg(
        F.sum(F.col("sign") * F.col("t")).alias("pick_minutes"), *[covered(name) for name in states])


def _lower_and_higher(low: np.ndarray, high: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each point, the weight of all points lower in ``low`` and higher in ``high``.

    Points are taken from the highest down. Splitting them by one bit of their rank in
    ``low`` at a time, each point in an upper half counts those of the lower half
    that came before it.
    """
    order = np.lexsort((-low, -high))
    ranks, weights = np.unique(low, return_inverse=True)[1][order], weights[order]
    found, at = np.zeros(len(order), np.int64), np.arange(len(order))
    for bit in reversed(range(int(ranks.max()).bit_length())):
        group, upper = ranks[at] >> (bit + 1), (ranks[at] >> bit) & 1 == 1
        below = np.concatenate([[0], np.cumsum(np.where(upper, 0, weights[at]))])
        found[at] += np.where(upper, below[1:] - below[np.searchsorted(group, group)], 0)
        at = at[np.argsort(ranks[at] >> bit, kind="stable")]
    result = np.empty_like(found)
    result[order] = found
    return result


def _count_overtaken(rows: DataFrame, groups: list[str], low: str, high: str) -> DataFrame:
    """Add to ``overtaken`` the orders of the same group that are lower in one column and higher in the other."""

    def count(part: pd.DataFrame) -> pd.DataFrame:
        more = _lower_and_higher(part[low].to_numpy(), part[high].to_numpy(), part["orders"].to_numpy())
        return part.assign(overtaken=part["overtaken"] + more)

    return rows.groupBy(*groups).applyInPandas(count, rows.schema)


def queue_overtakes(orders: DataFrame, slice_rows: int = TARGET_ROWS_PER_SLICE) -> DataFrame:
    """Per picked order, the older orders picked after it and those not picked at all.

    Orders are cut into slices by arrival and again by start. An overtaken order is in
    the same arrival slice, or in an earlier one with the same start slice, or in an
    earlier and a later one. The first two are counted slice by slice, the third from
    the number of orders in each pair of slices. Orders with the same two times are
    counted once with their number, so a burst of equal times stays small.
    """
    spark, waited = orders.sparkSession, orders.where("arrival_time IS NOT NULL")
    folder = new_output_dir(spark, "overtakes")
    times = waited.where("start_pick_time IS NOT NULL OR end_pick_time IS NULL").groupBy(
        "arrival_time", "start_pick_time").agg(F.count("*").alias("orders"))
    times = VersionedTable(spark, folder + "/times").replace(times)
    slices = max(1, math.ceil(times.count() / slice_rows))
    never_picked = F.when(F.col("start_pick_time").isNull(), F.col("orders")).otherwise(0)
    # At equal times picked orders come first, so that they do not count what arrived with them.
    curve = running_sums(times.select("*", F.col("arrival_time").alias("t"), never_picked.alias("open")),
                         [F.col("t"), F.col("open")], {"left_behind": "open"}).where("start_pick_time IS NOT NULL")
    placed = (
        curve.select("arrival_time", "start_pick_time", "orders", "left_behind", F.lit(0).cast("long").alias("overtaken"))
        .repartitionByRange(slices, "arrival_time", "start_pick_time").withColumn("arrival_slice", F.spark_partition_id())
        .repartitionByRange(slices, "start_pick_time", "arrival_time").withColumn("start_slice", F.spark_partition_id())
    )
    # Written once: another run of the range partitioning could draw other bounds.
    placed = VersionedTable(spark, folder + "/slices").replace(placed)
    near = _count_overtaken(placed, ["arrival_slice"], "arrival_time", "start_pick_time")
    near = _count_overtaken(near, ["start_slice"], "arrival_slice", "start_pick_time")
    pairs = placed.groupBy("arrival_slice", "start_slice").agg(
        F.sum("orders").alias("orders"), F.lit(0).cast("long").alias("overtaken"))
    far = _count_overtaken(pairs, [], "arrival_slice", "start_slice").withColumnRenamed("overtaken", "far")
    counts = near.join(far.drop("orders"), ["arrival_slice", "start_slice"]).select(
        "arrival_time", "start_pick_time", (F.col("overtaken") + F.col("far")).alias("overtaken"), "left_behind")
    return waited.join(counts, ["arrival_time", "start_pick_time"]).select(
        "order_id", "picker_id", "overtaken", "left_behind")


# Equivalent SQL (DuckDB) used by the tests.
PICK_STATE_RECONCILIATION_SQL = f"""
WITH picks AS (
  SELECT order_id, picker_id, start_pick_time AS a, end_pick_time AS b FROM ({MERGE_ORDER_LIFECYCLE_SQL})
  WHERE picker_id IS NOT NULL AND end_pick_time >= start_pick_time),
covered AS (
  SELECT p.order_id, i.state, least(p.b, i.end_time) - greatest(p.a, i.start_time) AS minutes
  FROM picks p JOIN ({STATE_INTERVALS_SQL}) i
    ON i.picker_id = p.picker_id AND i.start_time < p.b AND i.end_time > p.a)
SELECT p.order_id, p.picker_id, p.b - p.a AS pick_minutes,
       coalesce(sum(minutes) FILTER (WHERE state = 'picking'), 0) AS confirmed_minutes,
       coalesce(sum(minutes) FILTER (WHERE state <> 'picking'), 0) AS contradicted_minutes
FROM picks p LEFT JOIN covered c USING (order_id) GROUP BY ALL
"""

QUEUE_OVERTAKES_SQL = f"""
WITH orders AS MATERIALIZED ({MERGE_ORDER_LIFECYCLE_SQL}),
overtaken AS (
  SELECT o.order_id, count(*) AS n FROM orders o
  JOIN orders p ON p.arrival_time < o.arrival_time AND p.start_pick_time > o.start_pick_time GROUP BY 1),
left_behind AS (
  SELECT o.order_id, count(*) AS n FROM orders o
  JOIN (SELECT * FROM orders WHERE start_pick_time IS NULL AND end_pick_time IS NULL) p
    ON p.arrival_time < o.arrival_time GROUP BY 1)
SELECT o.order_id, o.picker_id, coalesce(v.n, 0) AS overtaken, coalesce(l.n, 0) AS left_behind
FROM orders o LEFT JOIN overtaken v USING (order_id) LEFT JOIN left_behind l USING (order_id)
WHERE o.arrival_time IS NOT NULL AND o.start_pick_time IS NOT NULL
"""
