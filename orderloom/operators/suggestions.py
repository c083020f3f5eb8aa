"""Roster entries suggested by the picks that people have logged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.config import BASE_PICK_TIME, DAY_MINUTES
from orderloom.functions import time_of_day


def settled_pickers(pickers: DataFrame, shifts: DataFrame, skills: DataFrame) -> DataFrame:
    """``picker_id`` of those whose roster rows all name the same known shift and skill."""
    entries = pickers.groupBy("picker_id").agg(
        *[F.max(c).alias(c) for c in ("shift_id", "skill_id")],
        F.bool_and(F.col("shift_id").isNotNull() & F.col("skill_id").isNotNull()).alias("complete"),
        ((F.min("shift_id") == F.max("shift_id")) & (F.min("skill_id") == F.max("skill_id"))).alias("agreed"))
    return (
        entries.where("complete AND agreed")
        .join(shifts, "shift_id", "left_semi").join(skills, "skill_id", "left_semi").select("picker_id")
    )


def suggest_roster_entries(orders: DataFrame, pickers: DataFrame, shifts: DataFrame, skills: DataFrame,
                           day_minutes: float = DAY_MINUTES, base_pick_time: float = BASE_PICK_TIME) -> DataFrame:
    """A shift and skill for each picker with picks whose roster entry is missing, incomplete, unknown or contradictory.

    The shift is the template that covers most of the picker's starts, the skill the one whose
    expected pick time is nearest to the picker's mean. Ties go to the lower id.

    Each pick counts once for every template that covers it and once for a template without an id
    that covers the whole day. So one aggregation, partial before its shuffle, gives the totals too.
    """
    minutes = F.col("end_pick_time") - F.col("start_pick_time")
    picks = orders.where("picker_id IS NOT NULL AND end_pick_time >= start_pick_time").select(
        "picker_id", minutes.alias("minutes"), time_of_day("start_pick_time", day_minutes).alias("at"))
    whole_day = orders.sparkSession.range(1).select(
        F.lit(None).cast("int").alias("shift_id"), F.lit(0.0).alias("opens"), F.lit(float("inf")).alias("closes"))
    templates = shifts.select("shift_id", F.col("start_time").alias("opens"), F.col("end_time").alias("closes")).union(whole_day)
    per_template = picks.join(templates, (F.col("opens") <= F.col("at")) & (F.col("at") < F.col("closes"))).groupBy(
        "picker_id", "shift_id").agg(F.count("*").alias("picks"), F.avg("minutes").alias("avg_pick_time"))

    total = F.col("shift_id").isNull()
    found = per_template.groupBy("picker_id").agg(
        F.max(F.when(~total, F.struct("picks", (-F.col("shift_id")).alias("low_id")))).alias("_most"),
        F.max(F.when(total, F.col("picks"))).alias("picks"), F.max(F.when(total, F.col("avg_pick_time"))).alias("avg_pick_time"))
    found = found.join(settled_pickers(pickers, shifts, skills), "picker_id", "left_anti")

    levels = skills.where("speed_factor IS NOT NULL").agg(F.collect_list(F.struct("skill_id", "speed_factor")).alias("_levels"))
    nearest = F.array_min(F.transform("_levels", lambda level: F.struct(
        F.abs(level.speed_factor * base_pick_time - F.col("avg_pick_time")).alias("gap"), level.skill_id.alias("skill_id"))))
    return found.join(levels).select(  # one row: the skill levels as an array
        "picker_id", (-F.col("_most").getField("low_id")).alias("shift_id"), nearest.skill_id.alias("skill_id"), "picks", "avg_pick_time")


# Equivalent SQL (DuckDB) used by the tests, over the given query for the orders.
SUGGEST_ROSTER_ENTRIES_SQL = """
WITH p AS (SELECT picker_id, start_pick_time AS s, end_pick_time - start_pick_time AS minutes FROM ({orders})
           WHERE picker_id IS NOT NULL AND end_pick_time >= start_pick_time),
settled AS (SELECT picker_id FROM pickers r LEFT JOIN shifts USING (shift_id) LEFT JOIN skills USING (skill_id)
            GROUP BY picker_id
            HAVING count(DISTINCT (r.shift_id, r.skill_id)) = 1 AND bool_and(shift_name IS NOT NULL AND skill_name IS NOT NULL)),
t AS (SELECT picker_id, count(*) AS picks, avg(minutes) AS avg_pick_time FROM p
      WHERE picker_id NOT IN (FROM settled) GROUP BY 1)
SELECT picker_id,
       (SELECT shift_id FROM p JOIN shifts ON start_time <= ((s % 960) + 960) % 960 AND ((s % 960) + 960) % 960 < end_time
        WHERE p.picker_id = t.picker_id GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS shift_id,
       (SELECT arg_min(skill_id, (abs(5 * speed_factor - avg_pick_time), skill_id)) FROM skills) AS skill_id,
       picks, avg_pick_time
FROM t
"""
