"""Idle time of pickers on shift while orders were waiting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.config import DAY_MINUTES, WIP_BUCKET_MINUTES
from orderloom.operators.states import roster_shift_pairs
from orderloom.operators.wip import running_sums


def _queue_changes(orders: DataFrame) -> DataFrame:
    """Net change of the queue's length at each time, with the length that follows."""
    leaves = F.least("start_pick_time", "end_pick_time")
    queued = orders.where(F.col("arrival_time").isNotNull() & (leaves.isNull() | (leaves > F.col("arrival_time"))))
    changes = F.array(
        F.struct(F.col("arrival_time").alias("t"), F.lit(1).alias("delta")),
        F.struct(leaves.alias("t"), F.lit(-1).alias("delta")),
    )
    net = queued.select(F.inline(changes)).where("t IS NOT NULL").groupBy("t").agg(F.sum("delta").alias("delta"))
    return running_sums(net, [F.col("t")], {"queue": "delta"})


def _waiting_on_shift(intervals: DataFrame, shifts: DataFrame, day_minutes: float) -> DataFrame:
    """Parts of the waiting intervals inside each shift template's daily windows."""
    day = F.lit(float(day_minutes))
    waiting = intervals.where("state = 'waiting' AND end_time > start_time")
    days = F.sequence(F.floor(F.col("start_time") / day), F.floor(F.col("end_time") / day))
    templates = shifts.select("shift_id", F.col("start_time").alias("opens"), F.col("end_time").alias("closes"))
    return (
        waiting.select("picker_id", "start_time", "end_time", F.explode(days).alias("day"))
        .join(templates)
        .select(
            "picker_id", "shift_id",
            F.greatest("start_time", F.col("opens") + F.col("day") * day).alias("begins"),
            F.least("end_time", F.col("closes") + F.col("day") * day).alias("ends"),
        )
        .where("ends > begins")
    )


def picker_idle_on_shift(intervals: DataFrame, pickers: DataFrame, shifts: DataFrame, orders: DataFrame,
                         day_minutes: float = DAY_MINUTES,
                         bucket_minutes: float | None = WIP_BUCKET_MINUTES) -> DataFrame:
    """Minutes each picker waited on shift, those with orders queued, and how long that queue was.

    The area under the queue's curve up to time x is x times the sum of the changes
    before x, less the sum of each change times its own time. Two running sums over
    the changes and the ends of all waiting periods therefore give the queue over
    every period, without pairing periods with orders.
    """
    changes = _queue_changes(orders)
    busy = (F.col("queue") > 0).cast("long") - (F.col("queue") - F.col("delta") > 0).cast("long")
    nobody = [F.lit(None).cast("string").alias("picker_id"), F.lit(None).cast("int").alias("shift_id")]
    changes = changes.select("t", "delta", busy.alias("busy"), F.lit(0).alias("sign"), *nobody)
    ends = F.array(
        F.struct(F.col("begins").alias("t"), F.lit(-1).alias("sign")), F.struct(F.col("ends").alias("t"), F.lit(1).alias("sign")))
    periods = _waiting_on_shift(intervals, shifts, day_minutes).select("picker_id", "shift_id", F.inline(ends)).select(
        "t", F.lit(0).alias("delta"), F.lit(0).alias("busy"), "sign", "picker_id", "shift_id")
    rows = changes.union(periods).withColumns({
        "delta_t": F.col("delta") * F.col("t"), "busy_t": F.col("busy") * F.col("t")})
    sums = running_sums(
        rows, [F.col("t")], {"d": "delta", "dt": "delta_t", "b": "busy", "bt": "busy_t"}, bucket_minutes).where("sign <> 0")
    per_pair = sums.groupBy("picker_id", "shift_id").agg(
        F.sum(F.col("sign") * F.col("t")).alias("waiting_minutes"),
        F.sum(F.col("sign") * (F.col("b") * F.col("t") - F.col("bt"))).alias("idle_minutes"),
        F.sum(F.col("sign") * (F.col("d") * F.col("t") - F.col("dt"))).alias("queue_minutes"),
    )
    idle = F.least(F.greatest(F.coalesce("idle_minutes", F.lit(0.0)), F.lit(0.0)), F.coalesce("waiting_minutes", F.lit(0.0)))
    idle = F.when(idle < 1e-6, 0.0).otherwise(idle)  # what rounding leaves of nothing
    return roster_shift_pairs(pickers, shifts).join(per_pair, ["picker_id", "shift_id"], "left").select(
        "picker_id", "shift_id", F.coalesce("waiting_minutes", F.lit(0.0)).alias("waiting_minutes"),
        idle.alias("idle_minutes"), F.when(idle > 0, F.col("queue_minutes") / idle).alias("avg_queue"))
