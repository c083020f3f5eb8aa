"""Order KPIs in a cube by day, shift and skill that answers every roll-up.

Distinct pickers and percentiles can't be added up. The cube stores sketches of them,
which merge: a theta sketch of the pickers and a KLL sketch of the cycle times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.config import DAY_MINUTES
from orderloom.functions import day_index

DIMENSIONS = ["day", "shift_id", "skill_id"]
PICKERS_LOG2 = 14   # the picker sketch is exact up to 2^14 pickers, then within about 1 %
CYCLE_ITEMS = 1600  # size of the cycle time sketch: ranks are off by about 0.2 %


def kpi_cube(orders: DataFrame, pickers: DataFrame, day_minutes: float = DAY_MINUTES) -> DataFrame:
    """One row per day of completion, shift and skill: orders and the two sketches.

    A picker whose roster rows are missing or contradict each other has no shift or skill.
    """
    entry = F.struct("shift_id", "skill_id")
    roster = pickers.groupBy("picker_id").agg(F.min(entry).alias("entry"), F.max(entry).alias("other"))
    roster = roster.where(F.col("entry").eqNullSafe(F.col("other"))).select("picker_id", "entry.*")
    done = orders.where("end_pick_time IS NOT NULL").join(roster, "picker_id", "left")
    picker = F.when(F.col("picker_id").isNotNull(), F.xxhash64("picker_id"))
    return done.groupBy(day_index("end_pick_time", day_minutes).alias("day"), "shift_id", "skill_id").agg(
        F.count("*").alias("completed"), F.theta_sketch_agg(picker, PICKERS_LOG2).alias("pickers"),
        F.kll_sketch_agg_double(F.col("end_pick_time") - F.col("arrival_time"), CYCLE_ITEMS).alias("cycle_times"))


def roll_up(cube: DataFrame) -> DataFrame:
    """Orders, distinct pickers and cycle-time percentiles by every choice of dimensions.

    ``by_day``, ``by_shift`` and ``by_skill`` tell which dimensions a row is grouped by.
    """
    used = [(F.grouping(c) == 0).alias(f"by_{c.removesuffix('_id')}") for c in DIMENSIONS]
    merged = cube.cube(*DIMENSIONS).agg(
        *used, F.sum("completed").alias("completed"), F.theta_union_agg("pickers", PICKERS_LOG2).alias("pickers"),
        F.kll_merge_agg_double("cycle_times", CYCLE_ITEMS).alias("cycle_times"))
    timed = F.kll_sketch_get_n_double("cycle_times") > 0

    def percentile(share: float):
        return F.when(timed, F.kll_sketch_get_quantile_double("cycle_times", F.lit(share)))

    return merged.select(
        "by_day", "by_shift", "by_skill", *DIMENSIONS, "completed", F.theta_sketch_estimate("pickers").alias("pickers"),
        percentile(0.5).alias("p50"), percentile(0.9).alias("p90"))
