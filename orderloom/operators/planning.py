"""Staffing and calibration: capacity, demand, backlog and model inputs.

Capacity counts the whole picks that fit in one shift at a picker's
expected pick time (base time x speed factor). Demand counts arrivals by
the shift template covering their time of day, averaged over the observed
days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.config import BASE_PICK_TIME, DAY_MINUTES, SNAPSHOT_TIME
from orderloom.functions import day_index, ratio, time_of_day
from orderloom.operators.lifecycle import STORED_ORDERS_SQL


def _valid_roster(pickers: DataFrame, shifts: DataFrame, skills: DataFrame, base_pick_time: float) -> DataFrame:
    """Distinct roster rows with known shift and skill and their picks per shift."""
    minutes = F.col("end_time") - F.col("start_time")
    return (
        pickers.select("picker_id", "shift_id", "skill_id").distinct()
        .join(shifts.select("shift_id", "start_time", "end_time"), "shift_id")
        .join(skills.select("skill_id", "speed_factor"), "skill_id")
        .withColumn("shift_minutes", minutes)
        .withColumn(
            "picks", F.floor(minutes / (F.lit(float(base_pick_time)) * F.col("speed_factor"))).cast("long")
        )
    )


def roster_capacity(pickers: DataFrame, shifts: DataFrame, skills: DataFrame,
                    base_pick_time: float = BASE_PICK_TIME) -> DataFrame:
    """Orders each (shift, skill) group can pick per day."""
    r = _valid_roster(pickers, shifts, skills, base_pick_time)
    return r.groupBy("shift_id", "skill_id").agg(
        F.count_distinct("picker_id").alias("pickers"),
        F.first("shift_minutes").alias("shift_minutes"),
        F.sum("picks").alias("orders_per_day"),
    )


def demand_vs_capacity(orders: DataFrame, pickers: DataFrame, shifts: DataFrame, skills: DataFrame,
                       days: float = SNAPSHOT_TIME / DAY_MINUTES, base_pick_time: float = BASE_PICK_TIME,
                       day_minutes: float = DAY_MINUTES) -> DataFrame:
    """Per template: arrivals per day against the picks its roster can do per day."""
    tod = orders.where(F.col("arrival_time").isNotNull()).select(time_of_day("arrival_time", day_minutes).alias("_tod"))
    s = shifts.select("shift_id", F.col("start_time").alias("_s"), F.col("end_time").alias("_e"))
    demand = tod.join(s, (F.col("_s") <= F.col("_tod")) & (F.col("_tod") < F.col("_e"))).groupBy("shift_id").agg(
        F.count("*").alias("_arrivals")
    )
    capacity = _valid_roster(pickers, shifts, skills, base_pick_time).groupBy("shift_id").agg(
        F.sum("picks").alias("_cap")
    )
    j = shifts.select("shift_id").join(demand, "shift_id", "left").join(capacity, "shift_id", "left")
    demand_per_day = F.coalesce(F.col("_arrivals"), F.lit(0)) / F.lit(float(days))
    cap = F.coalesce(F.col("_cap"), F.lit(0)).cast("long")
    return j.select(
        "shift_id", demand_per_day.alias("demand_per_day"), cap.alias("capacity_per_day"),
        ratio(demand_per_day, cap).alias("load_ratio"),
    )


def backlog_projection(orders: DataFrame, capacity: DataFrame, observed_days: int = 7, projected_days: int = 7,
                       day_minutes: float = DAY_MINUTES) -> DataFrame:
    """Carry the unpicked backlog day to day against total daily capacity.

    ``backlog(d) = max(0, backlog(d-1) + arrivals(d) - C)`` is evaluated in
    closed form (Lindley): with S the running sum of arrivals - C,
    backlog(d) = S(d) - min(0, min over j <= d of S(j)), so a running sum and
    a running minimum over the few day rows replace the recursion.
    """
    spark = orders.sparkSession
    total_cap = capacity.agg(F.coalesce(F.sum("capacity_per_day"), F.lit(0)).cast("double").alias("capacity"))
    per_day = (
        orders.where(F.col("arrival_time").isNotNull())
        .groupBy(day_index("arrival_time", day_minutes).alias("day"))
        .agg(F.count("*").cast("double").alias("_n"))
    )
    observed = spark.range(observed_days).withColumnRenamed("id", "day").join(per_day, "day", "left").na.fill(0.0, ["_n"])
    mean = observed.agg(F.avg("_n").alias("_mean"))
    days = spark.range(observed_days + projected_days).withColumnRenamed("id", "day")
    j = (
        days.join(observed, "day", "left")
        .join(mean, F.lit(True))
        .join(total_cap, F.lit(True))
        .select(
            "day",
            F.when(F.col("day") < observed_days, F.col("_n")).otherwise(F.col("_mean")).alias("arrivals"),
            "capacity",
        )
    )
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = F.sum(F.col("arrivals") - F.col("capacity")).over(upto)
    with_s = j.withColumn("_s", s)
    return with_s.select(
        "day", "arrivals", "capacity",
        (F.col("_s") - F.least(F.min("_s").over(upto), F.lit(0.0))).alias("backlog"),
    )


def simulation_calibration(orders: DataFrame) -> DataFrame:
    """Simulator inputs estimated from the orders, one row."""
    a = F.col("arrival_time")
    lead = F.col("due_date") - a
    arrived = orders.where(a.isNotNull())
    stats = arrived.agg(
        F.count("*").alias("orders"),
        F.min(a).alias("_lo"), F.max(a).alias("_hi"),
        F.min(lead).alias("min_lead_time"), F.max(lead).alias("max_lead_time"), F.avg(lead).alias("mean_lead_time"),
        F.avg(F.col("end_pick_time") - F.col("start_pick_time")).alias("mean_pick_time"),
        F.count("start_pick_time").alias("_started"),
    )
    return stats.select(
        "orders",
        F.when(F.col("orders") >= 2, (F.col("_hi") - F.col("_lo")) / (F.col("orders") - 1)).alias("mean_interarrival"),
        "min_lead_time", "max_lead_time", "mean_lead_time", "mean_pick_time",
        ratio("_started", "orders").alias("started_share"),
    )


def speed_factor_estimates(orders: DataFrame, pickers: DataFrame, skills: DataFrame,
                           base_pick_time: float = BASE_PICK_TIME) -> DataFrame:
    """Observed speed factor per skill from pickers with exactly one known skill."""
    known = pickers.select("picker_id", "skill_id").distinct().join(skills.select("skill_id"), "skill_id")
    single = known.groupBy("picker_id").agg(F.count("*").alias("_k"), F.first("skill_id").alias("skill_id")).where(
        F.col("_k") == 1
    )
    picks = orders.where(
        F.col("picker_id").isNotNull() & F.col("start_pick_time").isNotNull() & F.col("end_pick_time").isNotNull()
    ).groupBy("picker_id").agg(
        F.count("*").alias("_n"), F.sum(F.col("end_pick_time") - F.col("start_pick_time")).alias("_m")
    )
    per_skill = picks.join(single, "picker_id").groupBy("skill_id").agg(
        F.sum("_n").alias("picks"), F.sum("_m").alias("_m")
    )
    observed = F.col("_m") / F.col("picks") / F.lit(float(base_pick_time))
    return per_skill.join(skills.select("skill_id", "speed_factor"), "skill_id").select(
        "skill_id", "picks", observed.alias("observed_factor"), F.col("speed_factor").alias("configured_factor"),
        ratio(observed, F.col("speed_factor")).alias("ratio"),
    )


def arrival_profile(orders: DataFrame, days: float = SNAPSHOT_TIME / DAY_MINUTES, day_minutes: float = DAY_MINUTES,
                    hour_minutes: float = 60.0) -> DataFrame:
    """Arrivals per hour of the working day, averaged over days, with mean lead time."""
    hour = F.floor(time_of_day("arrival_time", day_minutes) / F.lit(float(hour_minutes))).cast("int")
    return (
        orders.where(F.col("arrival_time").isNotNull())
        .groupBy(hour.alias("hour"))
        .agg(F.count("*").alias("arrivals"), F.avg(F.col("due_date") - F.col("arrival_time")).alias("mean_lead_time"))
        .select("hour", "arrivals", (F.col("arrivals") / F.lit(float(days))).alias("arrivals_per_day"),
                "mean_lead_time")
    )


# Equivalent SQL (DuckDB) used by the tests.
_O = f"({STORED_ORDERS_SQL}) o"

_VALID_ROSTER_SQL = """
SELECT DISTINCT p.picker_id, p.shift_id, p.skill_id, s.end_time - s.start_time AS shift_minutes,
       CAST(floor((s.end_time - s.start_time) / (5 * k.speed_factor)) AS BIGINT) AS picks
FROM pickers p JOIN shifts s ON p.shift_id = s.shift_id JOIN skills k ON p.skill_id = k.skill_id
"""

ROSTER_CAPACITY_SQL = f"""
SELECT shift_id, skill_id, CAST(count(DISTINCT picker_id) AS BIGINT) AS pickers, any_value(shift_minutes) AS shift_minutes,
       CAST(sum(picks) AS BIGINT) AS orders_per_day
FROM ({_VALID_ROSTER_SQL}) GROUP BY shift_id, skill_id
"""

DEMAND_VS_CAPACITY_SQL = f"""
WITH d AS (SELECT s.shift_id, count(o.order_id) AS n FROM shifts s LEFT JOIN {_O}
             ON s.start_time <= ((o.arrival_time % 960) + 960) % 960 AND ((o.arrival_time % 960) + 960) % 960 < s.end_time
           GROUP BY s.shift_id),
c AS (SELECT shift_id, sum(picks) AS cap FROM ({_VALID_ROSTER_SQL}) GROUP BY shift_id)
SELECT d.shift_id, d.n / 7.0 AS demand_per_day, CAST(coalesce(c.cap, 0) AS BIGINT) AS capacity_per_day,
       (d.n / 7.0) / NULLIF(coalesce(c.cap, 0), 0) AS load_ratio
FROM d LEFT JOIN c USING (shift_id)
"""

SIMULATION_CALIBRATION_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS orders,
       CASE WHEN count(*) >= 2 THEN (max(arrival_time) - min(arrival_time)) / (count(*) - 1) END AS mean_interarrival,
       min(due_date - arrival_time) AS min_lead_time, max(due_date - arrival_time) AS max_lead_time,
       avg(due_date - arrival_time) AS mean_lead_time, avg(end_pick_time - start_pick_time) AS mean_pick_time,
       CAST(count(start_pick_time) AS DOUBLE) / NULLIF(count(*), 0) AS started_share
FROM {_O} WHERE arrival_time IS NOT NULL
"""

SPEED_FACTOR_ESTIMATES_SQL = f"""
WITH k AS (SELECT DISTINCT p.picker_id, p.skill_id FROM pickers p JOIN skills s ON p.skill_id = s.skill_id),
one AS (SELECT picker_id, min(skill_id) AS skill_id FROM k GROUP BY picker_id HAVING count(*) = 1),
c AS (SELECT * FROM {_O} WHERE picker_id IS NOT NULL AND start_pick_time IS NOT NULL AND end_pick_time IS NOT NULL)
SELECT one.skill_id, CAST(count(*) AS BIGINT) AS picks, avg(end_pick_time - start_pick_time) / 5 AS observed_factor,
       any_value(s.speed_factor) AS configured_factor,
       avg(end_pick_time - start_pick_time) / 5 / any_value(s.speed_factor) AS ratio
FROM c JOIN one USING (picker_id) JOIN skills s ON s.skill_id = one.skill_id GROUP BY one.skill_id
"""

ARRIVAL_PROFILE_SQL = f"""
SELECT CAST(floor((((arrival_time % 960) + 960) % 960) / 60) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS arrivals,
       count(*) / 7.0 AS arrivals_per_day, avg(due_date - arrival_time) AS mean_lead_time
FROM {_O} WHERE arrival_time IS NOT NULL GROUP BY 1
"""

BACKLOG_PROJECTION_SQL = f"""
WITH RECURSIVE
cap AS (SELECT CAST(coalesce(sum(capacity_per_day), 0) AS DOUBLE) AS c FROM ({DEMAND_VS_CAPACITY_SQL})),
obs AS (SELECT CAST(d AS BIGINT) AS day,
               CAST((SELECT count(*) FROM {_O} WHERE floor(arrival_time / 960) = d) AS DOUBLE) AS arrivals
        FROM range(7) r(d)),
arr AS (SELECT day, arrivals FROM obs
        UNION ALL SELECT CAST(d AS BIGINT), (SELECT avg(arrivals) FROM obs) FROM range(7, 14) r(d)),
rec(day, arrivals, backlog) AS (
  SELECT day, arrivals, greatest(0, arrivals - (SELECT c FROM cap)) FROM arr WHERE day = 0
  UNION ALL
  SELECT a.day, a.arrivals, greatest(0, r.backlog + a.arrivals - (SELECT c FROM cap))
  FROM rec r JOIN arr a ON a.day = r.day + 1)
SELECT day, arrivals, (SELECT c FROM cap) AS capacity, backlog FROM rec
"""
