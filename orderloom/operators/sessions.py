"""Unbroken work sessions from the state log, whatever the roster says."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.config import STATE_SLICE_MINUTES
from orderloom.operators.states import STATE_INTERVALS_SQL

LONGEST_SILENCE = 30.0  # minutes without a state change after which the picker has left


def picker_work_sessions(intervals: DataFrame, longest: float = LONGEST_SILENCE,
                         slice_minutes: float = STATE_SLICE_MINUTES) -> DataFrame:
    """Join each picker's successive work intervals into sessions.

    Work is a closed interval of at most ``longest`` minutes in another state than
    ``off_shift``. Sessions are found within time slices first. Only those that reach the
    edge of their slice, two at most in each, are then linked along the picker's time, so
    that a busy badge stays spread over tasks.
    """
    picker_slice = ["picker_id", F.floor(F.col("start_time") / float(slice_minutes))]
    order = Window.partitionBy(*picker_slice).orderBy("start_time", "seq")
    work = F.coalesce(F.col("end_time").isNotNull() & (F.col("state") != "off_shift") & (F.col("duration") <= longest), F.lit(False))
    marked = intervals.select(
        "picker_id", "seq", "start_time", "end_time", picker_slice[1].alias("slice"), work.alias("work"),
        F.when(F.col("state") == "picking", F.col("duration")).alias("picking"),
        F.sum((~work).cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("breaks"),
        F.lag("seq").over(order).isNull().alias("opens"), F.lead("seq").over(order).isNull().alias("closes"))
    first = F.min(F.struct("start_time", "seq")).alias("first")
    sums = [F.max("end_time").alias("end_time"), F.sum("picks").alias("picks"), F.sum("picking_minutes").alias("picking_minutes")]
    pieces = marked.where("work").groupBy("picker_id", "slice", "breaks").agg(
        first, F.max("end_time").alias("end_time"), F.count("picking").alias("picks"),
        F.coalesce(F.sum("picking"), F.lit(0.0)).alias("picking_minutes"), F.max("opens").alias("opens"), F.max("closes").alias("closes"))

    along = Window.partitionBy("picker_id").orderBy("first")
    # A slice in between without work starts later than the piece before it ended.
    follows = F.col("opens") & F.lag("closes").over(along) & (F.lag("end_time").over(along) == F.col("first.start_time"))
    edges = pieces.where("opens OR closes").withColumn("new", (~F.coalesce(follows, F.lit(False))).cast("int"))
    linked = edges.withColumn("session", F.sum("new").over(along.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        "picker_id", "session").agg(F.min("first").alias("first"), *sums)
    columns = ["picker_id", F.col("first.seq").alias("first_seq"), F.col("first.start_time").alias("start_time"),
               "end_time", "picks", "picking_minutes"]
    return pieces.where("NOT opens AND NOT closes").select(*columns).union(linked.select(*columns))


# Equivalent SQL (DuckDB) used by the tests.
PICKER_WORK_SESSIONS_SQL = f"""
WITH i AS (SELECT *, coalesce(end_time IS NOT NULL AND state <> 'off_shift' AND duration <= 30, false) AS work
           FROM ({STATE_INTERVALS_SQL})),
g AS (SELECT *, count(*) FILTER (WHERE NOT work) OVER (PARTITION BY picker_id ORDER BY start_time, seq) AS breaks FROM i)
SELECT picker_id, arg_min(seq, (start_time, seq)) AS first_seq, min(start_time) AS start_time, max(end_time) AS end_time,
       CAST(count(*) FILTER (WHERE state = 'picking') AS BIGINT) AS picks,
       coalesce(sum(duration) FILTER (WHERE state = 'picking'), 0) AS picking_minutes
FROM g WHERE work GROUP BY picker_id, breaks
"""
