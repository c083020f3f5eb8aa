"""Roster enrichment: shift and skill lookups, validation and workload joins.

The roster is stored without a key: a picker may be listed twice with equal
rows (which multiplies joined counts, as the star join does) or with
conflicting shifts or skills. Lookups are joins against the shift and skill
dimensions; Spark broadcasts a side only when its measured size is under
the broadcast threshold and otherwise shuffles. Counts over orders are
aggregated per picker before any roster join, so the joins see one row per
picker instead of one per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.config import BASE_PICK_TIME, TOP_K
from orderloom.functions import ratio
from orderloom.operators.lifecycle import STORED_ORDERS_SQL

ORDER_FIELDS = ["order_id", "arrival_time", "due_date", "start_pick_time", "end_pick_time", "picker_id"]


def roster_labels(pickers: DataFrame, shifts: DataFrame, skills: DataFrame) -> DataFrame:
    """Roster with shift and skill names; an unknown or NULL id gives ''."""
    return (
        pickers.join(shifts.select("shift_id", "shift_name"), "shift_id", "left")
        .join(skills.select("skill_id", "skill_name"), "skill_id", "left")
        .select(
            "picker_id",
            F.coalesce(F.col("shift_name"), F.lit("")).alias("shift_name"),
            F.coalesce(F.col("skill_name"), F.lit("")).alias("skill_name"),
        )
    )


def roster_ids(edits: DataFrame, shifts: DataFrame, skills: DataFrame) -> DataFrame:
    """Edited roster names back to ids by exact match; no match gives NULL."""
    return (
        edits.join(shifts.select("shift_name", "shift_id"), "shift_name", "left")
        .join(skills.select("skill_name", "skill_id"), "skill_name", "left")
        .select("picker_id", "shift_id", "skill_id")
    )


def apply_roster_edits(edits: DataFrame, shifts: DataFrame, skills: DataFrame):
    """Roster rows to store and the rows to report.

    Returns ``(roster, report)``: the roster keeps every row with a picker,
    ids resolved by exact name; the report lists rows with no picker and
    rows whose shift or skill name matched nothing.
    """
    resolved = (
        edits.join(shifts.select("shift_name", "shift_id"), "shift_name", "left")
        .join(skills.select("skill_name", "skill_id"), "skill_name", "left")
    )
    roster = resolved.where(F.col("picker_id").isNotNull()).select("picker_id", "shift_id", "skill_id")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("picker_id").isNull(), F.lit("empty_row")),
            F.when(F.col("picker_id").isNotNull() & F.col("shift_id").isNull(), F.lit("unknown_shift")),
            F.when(F.col("picker_id").isNotNull() & F.col("skill_id").isNull(), F.lit("unknown_skill")),
        )
    )
    report = resolved.select(
        "picker_id", "shift_name", "skill_name", F.explode(reasons).alias("reason")
    )
    return roster, report


def picker_profiles(pickers: DataFrame, shifts: DataFrame, skills: DataFrame, base_pick_time: float = BASE_PICK_TIME):
    """Rostered pickers with shift bounds, speed factor and expected pick time.

    Returns ``(profiles, rejects)``; rejects are roster rows whose shift or
    skill is NULL or unknown, with the failing column.
    """
    s = shifts.select("shift_id", F.col("start_time").alias("shift_start"), F.col("end_time").alias("shift_end"))
    k = skills.select("skill_id", "speed_factor")
    j = pickers.join(s, "shift_id", "left").join(k, "skill_id", "left")
    ok = F.col("shift_start").isNotNull() & F.col("speed_factor").isNotNull()
    profiles = j.where(ok).select(
        "picker_id", "shift_id", "shift_start", "shift_end", "skill_id", "speed_factor",
        (F.lit(float(base_pick_time)) * F.col("speed_factor")).alias("expected_pick_time"),
    )
    failing = F.array_compact(
        F.array(
            F.when(F.col("shift_id").isNull(), F.lit("missing_shift")),
            F.when(F.col("shift_id").isNotNull() & F.col("shift_start").isNull(), F.lit("unknown_shift")),
            F.when(F.col("skill_id").isNull(), F.lit("missing_skill")),
            F.when(F.col("skill_id").isNotNull() & F.col("speed_factor").isNull(), F.lit("unknown_skill")),
        )
    )
    rejects = j.where(~ok).select("picker_id", "shift_id", "skill_id", F.explode(failing).alias("problem"))
    return profiles, rejects


ROSTER_PROBLEMS = ["duplicate", "conflict", "missing_shift", "missing_skill", "unknown_shift", "unknown_skill"]


def roster_validation(pickers: DataFrame, shifts: DataFrame, skills: DataFrame) -> DataFrame:
    """Every roster problem per picker: duplicates, conflicts, missing or unknown ids."""
    known_shift = shifts.select("shift_id", F.lit(True).alias("_ks"))
    known_skill = skills.select("skill_id", F.lit(True).alias("_kk"))
    per_row = pickers.groupBy("picker_id", "shift_id", "skill_id").agg(F.count("*").alias("n"))
    per_row = per_row.join(known_shift, "shift_id", "left").join(known_skill, "skill_id", "left")
    per_picker = per_row.groupBy("picker_id").agg(
        F.sum("n").alias("rows"),
        (F.max("n") >= 2).alias("duplicate"),
        (F.count("*") >= 2).alias("conflict"),
        F.max(F.col("shift_id").isNull()).alias("missing_shift"),
        F.max(F.col("skill_id").isNull()).alias("missing_skill"),
        F.max(F.col("shift_id").isNotNull() & F.col("_ks").isNull()).alias("unknown_shift"),
        F.max(F.col("skill_id").isNotNull() & F.col("_kk").isNull()).alias("unknown_skill"),
    )
    problems = F.array_compact(F.array(*[F.when(F.col(p), F.lit(p)) for p in ROSTER_PROBLEMS]))
    return per_picker.select("picker_id", F.explode(problems).alias("problem"), F.col("rows").cast("long"))


def enriched_roster(pickers: DataFrame, shifts: DataFrame, skills: DataFrame) -> DataFrame:
    """Roster rows whose shift and skill are both known, with their names."""
    return (
        pickers.join(shifts.select("shift_id", "shift_name"), "shift_id")
        .join(skills.select("skill_id", "skill_name"), "skill_id")
        .select("picker_id", "shift_id", "shift_name", "skill_id", "skill_name")
    )


def orders_enriched(orders: DataFrame, pickers: DataFrame, shifts: DataFrame, skills: DataFrame) -> DataFrame:
    """Assigned orders with shift and skill names (inner star join)."""
    roster = enriched_roster(pickers, shifts, skills)
    return orders.where(F.col("picker_id").isNotNull()).join(roster, "picker_id").select(
        *ORDER_FIELDS, "shift_id", "shift_name", "skill_id", "skill_name"
    )


def workload_by_shift_skill(orders: DataFrame, pickers: DataFrame, shifts: DataFrame, skills: DataFrame) -> DataFrame:
    """Assigned orders per (picker, shift name, skill name), busiest first."""
    per_picker = orders.where(F.col("picker_id").isNotNull()).groupBy("picker_id").agg(F.count("*").alias("n"))
    roster = enriched_roster(pickers, shifts, skills)
    return (
        per_picker.join(roster, "picker_id")
        .groupBy("picker_id", "shift_name", "skill_name")
        .agg(F.sum("n").alias("picked_orders"))
        .orderBy(F.desc("picked_orders"), "picker_id", "shift_name", "skill_name")
    )


def _completed_picks(orders: DataFrame) -> DataFrame:
    return orders.where(
        F.col("picker_id").isNotNull() & F.col("start_pick_time").isNotNull() & F.col("end_pick_time").isNotNull()
    )


def picker_performance(orders: DataFrame, pickers: DataFrame, skills: DataFrame,
                       base_pick_time: float = BASE_PICK_TIME) -> DataFrame:
    """Per picker and roster skill: picks finished, mean pick time against expected, on-time share."""
    per_picker = _completed_picks(orders).groupBy("picker_id").agg(
        F.count("*").alias("completed"),
        F.avg(F.col("end_pick_time") - F.col("start_pick_time")).alias("avg_pick_time"),
        ratio(F.count_if(F.col("end_pick_time") <= F.col("due_date")), F.count("*")).alias("prop_on_time"),
    )
    skill_rows = (
        pickers.select("picker_id", "skill_id").distinct()
        .join(skills.select("skill_id", "speed_factor"), "skill_id")
    )
    j = per_picker.join(skill_rows, "picker_id", "left")
    expected = F.lit(float(base_pick_time)) * F.col("speed_factor")
    return j.select(
        "picker_id", "skill_id", "completed", "avg_pick_time",
        expected.alias("expected_pick_time"),
        ratio("avg_pick_time", expected).alias("pace"),
        "prop_on_time",
    )


def top_pickers_by_shift(orders: DataFrame, pickers: DataFrame, shifts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k pickers with most completed picks per shift of their roster entry.

    ``row_number() <= k`` is planned as a window group limit, so each task
    keeps only its local top k per shift before the shuffle.
    """
    done = orders.where(F.col("end_pick_time").isNotNull() & F.col("picker_id").isNotNull())
    per_picker = done.groupBy("picker_id").agg(F.count("*").alias("completed"))
    pairs = pickers.select("picker_id", "shift_id").distinct().join(shifts.select("shift_id"), "shift_id")
    ranked = pairs.join(per_picker, "picker_id").where(F.col("completed") > 0)
    w = Window.partitionBy("shift_id").orderBy(F.desc("completed"), F.asc("picker_id"))
    return (
        ranked.withColumn("picker_rank", F.row_number().over(w))
        .where(F.col("picker_rank") <= k)
        .select("shift_id", F.col("picker_rank").cast("int"), "picker_id", "completed")
    )


def workload_spread(orders: DataFrame, pickers: DataFrame, shifts: DataFrame) -> DataFrame:
    """How evenly orders spread over each shift's pickers."""
    per_picker = orders.where(F.col("picker_id").isNotNull()).groupBy("picker_id").agg(F.count("*").alias("n"))
    pairs = pickers.select("picker_id", "shift_id").distinct().join(shifts.select("shift_id"), "shift_id")
    j = pairs.join(per_picker, "picker_id", "left").select(
        "shift_id", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )
    return j.groupBy("shift_id").agg(
        F.count("*").alias("pickers"),
        F.min("n").alias("min_orders"),
        F.max("n").alias("max_orders"),
        F.avg("n").alias("mean_orders"),
        F.stddev_pop("n").alias("stddev_orders"),
        ratio(F.max("n"), F.sum("n")).alias("max_share"),
    )


# Equivalent SQL (DuckDB) used by the tests.
_O = f"({STORED_ORDERS_SQL}) o"

ROSTER_LABELS_SQL = """
SELECT p.picker_id, coalesce(s.shift_name, '') AS shift_name, coalesce(k.skill_name, '') AS skill_name
FROM pickers p LEFT JOIN shifts s ON p.shift_id = s.shift_id LEFT JOIN skills k ON p.skill_id = k.skill_id
"""

ROSTER_IDS_SQL = """
SELECT e.picker_id, s.shift_id, k.skill_id
FROM roster_edits e LEFT JOIN shifts s ON e.shift_name = s.shift_name LEFT JOIN skills k ON e.skill_name = k.skill_name
"""

APPLY_ROSTER_EDITS_SQL = ROSTER_IDS_SQL + " WHERE e.picker_id IS NOT NULL"

PICKER_PROFILES_SQL = """
SELECT p.picker_id, p.shift_id, s.start_time AS shift_start, s.end_time AS shift_end, p.skill_id, k.speed_factor,
       5 * k.speed_factor AS expected_pick_time
FROM pickers p JOIN shifts s ON p.shift_id = s.shift_id JOIN skills k ON p.skill_id = k.skill_id
"""

ROSTER_VALIDATION_SQL = """
WITH g AS (SELECT picker_id, shift_id, skill_id, count(*) AS n FROM pickers GROUP BY ALL),
pp AS (
  SELECT picker_id, CAST(sum(n) AS BIGINT) AS rows, max(n) >= 2 AS duplicate, count(*) >= 2 AS conflict,
         bool_or(shift_id IS NULL) AS missing_shift, bool_or(skill_id IS NULL) AS missing_skill,
         bool_or(shift_id IS NOT NULL AND shift_id NOT IN (SELECT shift_id FROM shifts)) AS unknown_shift,
         bool_or(skill_id IS NOT NULL AND skill_id NOT IN (SELECT skill_id FROM skills)) AS unknown_skill
  FROM g GROUP BY picker_id)
SELECT picker_id, 'duplicate' AS problem, rows FROM pp WHERE duplicate
UNION ALL SELECT picker_id, 'conflict', rows FROM pp WHERE conflict
UNION ALL SELECT picker_id, 'missing_shift', rows FROM pp WHERE missing_shift
UNION ALL SELECT picker_id, 'missing_skill', rows FROM pp WHERE missing_skill
UNION ALL SELECT picker_id, 'unknown_shift', rows FROM pp WHERE unknown_shift
UNION ALL SELECT picker_id, 'unknown_skill', rows FROM pp WHERE unknown_skill
"""

ORDERS_ENRICHED_SQL = f"""
SELECT o.order_id, o.arrival_time, o.due_date, o.start_pick_time, o.end_pick_time, o.picker_id,
       p.shift_id, s.shift_name, p.skill_id, k.skill_name
FROM {_O} JOIN pickers p ON o.picker_id = p.picker_id JOIN shifts s ON p.shift_id = s.shift_id
JOIN skills k ON p.skill_id = k.skill_id
"""

WORKLOAD_BY_SHIFT_SKILL_SQL = f"""
SELECT picker_id, shift_name, skill_name, CAST(count(*) AS BIGINT) AS picked_orders
FROM ({ORDERS_ENRICHED_SQL}) GROUP BY picker_id, shift_name, skill_name
ORDER BY picked_orders DESC, picker_id, shift_name, skill_name
"""

PICKER_PERFORMANCE_SQL = f"""
WITH c AS (SELECT * FROM {_O} WHERE picker_id IS NOT NULL AND start_pick_time IS NOT NULL AND end_pick_time IS NOT NULL),
r AS (SELECT DISTINCT p.picker_id, p.skill_id, k.speed_factor FROM pickers p JOIN skills k ON p.skill_id = k.skill_id)
SELECT c.picker_id, r.skill_id, CAST(count(*) AS BIGINT) AS completed,
       avg(end_pick_time - start_pick_time) AS avg_pick_time, 5 * r.speed_factor AS expected_pick_time,
       avg(end_pick_time - start_pick_time) / (5 * r.speed_factor) AS pace,
       CAST(count(*) FILTER (WHERE end_pick_time <= due_date) AS DOUBLE) / count(*) AS prop_on_time
FROM c LEFT JOIN r ON c.picker_id = r.picker_id GROUP BY c.picker_id, r.skill_id, r.speed_factor
"""

TOP_PICKERS_BY_SHIFT_SQL = f"""
WITH pairs AS (SELECT DISTINCT p.picker_id, p.shift_id FROM pickers p JOIN shifts s ON p.shift_id = s.shift_id),
c AS (SELECT picker_id, count(*) AS completed FROM {_O} WHERE end_pick_time IS NOT NULL GROUP BY picker_id),
r AS (SELECT pairs.shift_id, pairs.picker_id, c.completed,
             row_number() OVER (PARTITION BY pairs.shift_id ORDER BY c.completed DESC, pairs.picker_id) AS rk
      FROM pairs JOIN c ON pairs.picker_id = c.picker_id WHERE c.completed > 0)
SELECT shift_id, CAST(rk AS INTEGER) AS picker_rank, picker_id, CAST(completed AS BIGINT) AS completed
FROM r WHERE rk <= 10
"""

WORKLOAD_SPREAD_SQL = f"""
WITH pairs AS (SELECT DISTINCT p.picker_id, p.shift_id FROM pickers p JOIN shifts s ON p.shift_id = s.shift_id),
c AS (SELECT picker_id, count(*) AS n FROM {_O} WHERE picker_id IS NOT NULL GROUP BY picker_id),
j AS (SELECT pairs.shift_id, coalesce(c.n, 0) AS n FROM pairs LEFT JOIN c ON pairs.picker_id = c.picker_id)
SELECT shift_id, CAST(count(*) AS BIGINT) AS pickers, CAST(min(n) AS BIGINT) AS min_orders,
       CAST(max(n) AS BIGINT) AS max_orders, avg(n) AS mean_orders, stddev_pop(n) AS stddev_orders,
       max(n) / NULLIF(sum(n), 0) AS max_share
FROM j GROUP BY shift_id
"""
