"""Work in process (WIP) and queue depth over time.

WIP is a step function: +1 at each arrival, -1 at each end of pick. At equal
times all +1 come before any -1, so the running count never dips below zero
on a tie. The running sum is computed in two levels so that no stage holds
the whole series in one task:

1. every change gets a bucket ``floor(t / width)`` (equal times share one);
2. per-bucket totals, summed over earlier buckets, give each bucket's
   offset (a window over one row per bucket);
3. a running sum partitioned by bucket, plus the offset, gives each row.

Counts at a small set of sample times (hourly samples, shift starts) are
computed without any per-row window: each order adds +1 from the first
sample at or after it enters and -1 from the first sample at or after it
leaves, and the per-sample totals are accumulated over the few samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.config import DAY_MINUTES, LEAST_BUCKETS, SNAPSHOT_TIME, TARGET_ROWS_PER_BUCKET, WIP_BUCKET_MINUTES
from orderloom.functions import day_index, time_of_day
from orderloom.operators.lifecycle import STORED_ORDERS_SQL


def order_deltas(orders: DataFrame) -> DataFrame:
    """Two rows per order: (arrival_time, +1) and (end_pick_time, -1)."""
    changes = F.array(
        F.struct(F.col("arrival_time").alias("t"), F.lit(1).alias("delta")),
        F.struct(F.col("end_pick_time").alias("t"), F.lit(-1).alias("delta")),
    )
    return orders.select(F.inline(changes))


def _changes(orders: DataFrame, closing: str) -> DataFrame:
    changes = F.array(
        F.struct(F.col("arrival_time").alias("t"), F.lit(1).alias("delta")),
        F.struct(F.col(closing).alias("t"), F.lit(-1).alias("delta")),
    )
    return orders.select(F.inline(changes)).where(F.col("t").isNotNull())


def _bucket_width(rows: DataFrame) -> float:
    """Minutes per bucket, for LEAST_BUCKETS or more of about TARGET_ROWS_PER_BUCKET rows at most."""
    number, low, high = rows.agg(F.count("t"), F.min("t"), F.max("t")).first()
    buckets = max(LEAST_BUCKETS, number / TARGET_ROWS_PER_BUCKET)
    return max((high - low) / buckets, 1e-6) if number else 1.0


def running_sums(rows: DataFrame, order_cols: list, sums: dict, bucket_minutes: float | None = WIP_BUCKET_MINUTES) -> DataFrame:
    """Running sums over the whole series ordered by ``order_cols`` (first is ``t``).

    ``sums`` maps an output name to the column whose running sum it holds.
    Rows with NULL ``t`` must be removed first. The output keeps every
    input column and adds the running sums.
    """
    if bucket_minutes is None:
        bucket_minutes = _bucket_width(rows)
    width = F.lit(float(bucket_minutes))
    keyed = rows.withColumn("_bucket", F.floor(F.col("t") / width).cast("long"))
    totals = keyed.groupBy("_bucket").agg(*[F.sum(src).alias(f"_tot_{out}") for out, src in sums.items()])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket",
        *[F.coalesce(F.sum(f"_tot_{out}").over(before), F.lit(0)).alias(f"_off_{out}") for out in sums],
    )
    inside = Window.partitionBy("_bucket").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = keyed.withColumns({f"_loc_{out}": F.sum(src).over(inside) for out, src in sums.items()})
    joined = local.join(offsets, "_bucket")
    return joined.withColumns(
        {out: F.col(f"_off_{out}") + F.col(f"_loc_{out}") for out in sums}
    ).drop("_bucket", *[f"_off_{o}" for o in sums], *[f"_loc_{o}" for o in sums])


def running_count(changes: DataFrame, name: str, bucket_minutes: float | None = WIP_BUCKET_MINUTES) -> DataFrame:
    """Running sum of ``delta`` ordered by (t, +1 before -1), one unsorted row per change."""
    ordered = [F.col("t"), F.col("delta").desc()]
    return running_sums(changes, ordered, {name: "delta"}, bucket_minutes)


def _in_order(curve: DataFrame, name: str) -> DataFrame:
    """The curve sorted by time; at equal times counts first rise, then fall."""
    return curve.orderBy("t", F.col("delta").desc(), F.col("delta") * F.col(name)).select("t", name)


def orders_in_system(orders: DataFrame, bucket_minutes: float | None = WIP_BUCKET_MINUTES) -> DataFrame:
    """WIP curve: one row per arrival or completion with the running count."""
    curve = running_count(_changes(orders, "end_pick_time"), "orders_in_system", bucket_minutes)
    return _in_order(curve, "orders_in_system")


def queue_depth(orders: DataFrame, bucket_minutes: float | None = WIP_BUCKET_MINUTES) -> DataFrame:
    """Orders waiting for a picker: closed by the start of the pick."""
    return _in_order(running_count(_changes(orders, "start_pick_time"), "queue_depth", bucket_minutes), "queue_depth")


def label_shifts(points: DataFrame, shifts: DataFrame, t: str = "t", day_minutes: float = DAY_MINUTES) -> DataFrame:
    """Add ``day`` and every covering template (NULL shift when none covers).

    The templates are a small dimension; the range condition runs as a
    broadcast nested-loop join, one pass over the points.
    """
    tod = "_tod"
    p = points.withColumns({"day": day_index(t, day_minutes), tod: time_of_day(t, day_minutes)})
    s = shifts.select("shift_id", "shift_name", F.col("start_time").alias("_s"), F.col("end_time").alias("_e"))
    cond = (F.col("_s") <= F.col(tod)) & (F.col(tod) < F.col("_e"))
    return p.join(s, cond, "left").drop(tod, "_s", "_e")


def wip_by_shift(curve: DataFrame, shifts: DataFrame, day_minutes: float = DAY_MINUTES) -> DataFrame:
    """Each WIP point with its day and covering shift templates."""
    return label_shifts(curve, shifts, "t", day_minutes).select(
        "t", "orders_in_system", "day", "shift_id", "shift_name"
    )


def _first_sample_at_or_after(x, step: float):
    return F.ceil(x / F.lit(step)).cast("long")


def wip_hourly_samples(orders: DataFrame, horizon: float = SNAPSHOT_TIME, step: float = 60.0) -> DataFrame:
    """Orders in the system and in the queue at every whole hour of the horizon."""
    n = int(horizon // step)
    spark = orders.sparkSession
    enter = _first_sample_at_or_after(F.col("arrival_time"), step)

    def leave(col):
        # An order leaves at its end (or start) but never before it entered.
        return _first_sample_at_or_after(
            F.when(F.col(col).isNotNull(), F.greatest(F.col("arrival_time"), F.col(col))), step
        )

    events = orders.where(F.col("arrival_time").isNotNull()).select(
        F.inline(
            F.array(
                F.struct(enter.alias("h"), F.lit(1).alias("wip"), F.lit(1).alias("queued")),
                F.struct(leave("end_pick_time").alias("h"), F.lit(-1).alias("wip"), F.lit(0).alias("queued")),
                F.struct(leave("start_pick_time").alias("h"), F.lit(0).alias("wip"), F.lit(-1).alias("queued")),
            )
        )
    ).where(F.col("h").isNotNull())
    # Changes before the first sample apply from sample 0; those after the
    # last sample never apply.
    per_sample = (
        events.withColumn("h", F.greatest(F.col("h"), F.lit(0)))
        .where(F.col("h") < n)
        .groupBy("h")
        .agg(F.sum("wip").alias("wip"), F.sum("queued").alias("queued"))
    )
    samples = spark.range(n).withColumnRenamed("id", "h")
    upto = Window.orderBy("h").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        samples.join(per_sample, "h", "left")
        .na.fill(0, ["wip", "queued"])
        .select(
            (F.col("h") * F.lit(step)).cast("double").alias("sample_time"),
            F.sum("wip").over(upto).cast("long").alias("orders_in_system"),
            F.sum("queued").over(upto).cast("long").alias("queued"),
        )
    )


def backlog_at_times(orders: DataFrame, samples: DataFrame, bucket_minutes: float | None = WIP_BUCKET_MINUTES) -> DataFrame:
    """Orders in the system, queued and overdue at each sample time ``s``.

    Sample rows are merged into the stream of order changes as markers and
    read off the running sums. At equal times a marker sees every change
    that applies at that instant (arrival <= s, end <= s, start <= s) and
    none that does not (an order becomes overdue only after its due time).
    ``samples`` keeps its own columns; ``s`` is the sample time.
    """
    a, e, st, due = (F.col(c) for c in ("arrival_time", "end_pick_time", "start_pick_time", "due_date"))
    leave_e = F.when(e.isNotNull(), F.greatest(a, e))
    leave_s = F.when(st.isNotNull(), F.greatest(a, st))
    overdue_from = F.greatest(a, due)
    overdue = due.isNotNull() & (e.isNull() | (e > overdue_from))

    def change(t, rank, wip, queued, late):
        return F.struct(
            t.alias("t"), F.lit(rank).alias("_rank") if isinstance(rank, int) else rank.alias("_rank"),
            F.lit(wip).alias("_wip"), F.lit(queued).alias("_queued"), F.lit(late).alias("_overdue"),
        )

    changes = orders.where(a.isNotNull()).select(
        F.inline(
            F.array(
                change(a, 0, 1, 1, 0),
                change(leave_e, 0, -1, 0, 0),
                change(leave_s, 0, 0, -1, 0),
                change(F.when(overdue, overdue_from), F.when(a > due, 0).otherwise(2), 0, 0, 1),
                change(F.when(overdue, leave_e), 0, 0, 0, -1),
            )
        )
    ).where(F.col("t").isNotNull())
    sample_cols = [c for c in samples.columns if c != "s"]
    markers = samples.select(
        *sample_cols, F.col("s").cast("double").alias("t"), F.lit(1).alias("_rank"),
        F.lit(0).alias("_wip"), F.lit(0).alias("_queued"), F.lit(0).alias("_overdue"),
        F.lit(True).alias("_marker"),
    )
    rows = markers.unionByName(changes.withColumn("_marker", F.lit(False)), allowMissingColumns=True)
    sums = running_sums(
        rows, [F.col("t"), F.col("_rank")],
        {"orders_in_system": "_wip", "queued": "_queued", "overdue": "_overdue"}, bucket_minutes,
    )
    return sums.where(F.col("_marker")).select(
        *sample_cols, F.col("t").alias("s"), "orders_in_system", "queued", "overdue"
    )


def wip_daily_average(orders: DataFrame, horizon: float = SNAPSHOT_TIME, day_minutes: float = DAY_MINUTES) -> DataFrame:
    """Time-weighted mean WIP per day of the horizon (area under the curve / day)."""
    d = float(day_minutes)
    h = float(horizon)
    days = int(h // d)
    start = F.greatest(F.col("arrival_time"), F.lit(0.0))
    end = F.least(F.coalesce(F.col("end_pick_time"), F.lit(h)), F.lit(h))
    arrived = orders.where(F.col("arrival_time").isNotNull())
    spans = arrived.select(start.alias("a"), end.alias("b")).where(F.col("b") > F.col("a"))
    first = day_index("a", d)
    last = (F.ceil(F.col("b") / F.lit(d)) - 1).cast("long")
    pieces = spans.select("a", "b", F.explode(F.sequence(first, F.greatest(first, last))).alias("day")).select(
        "day",
        (F.least(F.col("b"), (F.col("day") + 1) * F.lit(d)) - F.greatest(F.col("a"), F.col("day") * F.lit(d))).alias("m"),
    )
    per_day = pieces.groupBy("day").agg(F.sum("m").alias("m"))
    spark = orders.sparkSession
    return (
        spark.range(days).withColumnRenamed("id", "day")
        .join(per_day, "day", "left")
        .select("day", (F.coalesce(F.col("m"), F.lit(0.0)) / F.lit(d)).alias("avg_orders_in_system"))
    )


def shift_load_summary(orders: DataFrame, shifts: DataFrame, day_minutes: float = DAY_MINUTES,
                       bucket_minutes: float | None = WIP_BUCKET_MINUTES) -> DataFrame:
    """Per (day, shift): arrivals, completions and the peak WIP and queue seen."""
    def change(t: str, wip: int, queued: int):
        return F.struct(F.col(t).alias("t"), F.lit(wip).alias("wip"), F.lit(queued).alias("queued"))

    changes = orders.select(F.inline(F.array(
        change("arrival_time", 1, 1), change("end_pick_time", -1, 0), change("start_pick_time", 0, -1)
    ))).where(F.col("t").isNotNull())
    # One pass counts both: at equal times every arrival comes before the orders that leave.
    sums = running_sums(changes, [F.col("t"), (F.col("wip") + F.col("queued")).desc()],
                        {"in_system": "wip", "in_queue": "queued"}, bucket_minutes)
    points = sums.select(
        "t", (F.col("wip") == 1).cast("int").alias("a"), (F.col("wip") == -1).cast("int").alias("c"),
        F.when(F.col("wip") != 0, F.col("in_system")).alias("w"), F.when(F.col("queued") != 0, F.col("in_queue")).alias("q"))
    labelled = label_shifts(points, shifts, "t", day_minutes).where(F.col("shift_id").isNotNull())
    return labelled.groupBy("day", "shift_id").agg(
        F.sum("a").cast("long").alias("arrivals"),
        F.sum("c").cast("long").alias("completions"),
        F.max("w").alias("peak_wip"),
        F.max("q").alias("peak_queue"),
    )


def backlog_at_shift_change(orders: DataFrame, calendar: DataFrame,
                            bucket_minutes: float | None = WIP_BUCKET_MINUTES) -> DataFrame:
    """What each calendar shift inherits: WIP, queue and overdue at its start."""
    samples = calendar.select("day", "shift_id", F.col("start_time").alias("s"))
    return backlog_at_times(orders, samples, bucket_minutes).select(
        "day", "shift_id", F.col("s").alias("start_time"), "orders_in_system", "queued", "overdue"
    )


# Equivalent SQL (DuckDB) used by the tests.

ORDER_DELTAS_SQL = f"""
WITH o AS ({STORED_ORDERS_SQL})
SELECT arrival_time AS t, 1 AS delta FROM o UNION ALL SELECT end_pick_time AS t, -1 AS delta FROM o
"""

ORDERS_IN_SYSTEM_SQL = f"""
WITH o AS ({STORED_ORDERS_SQL}),
ev AS (SELECT arrival_time AS t, 1 AS delta FROM o UNION ALL SELECT end_pick_time, -1 FROM o)
SELECT t, CAST(sum(delta) OVER (ORDER BY t, delta DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS BIGINT) AS orders_in_system
FROM ev WHERE t IS NOT NULL
"""

QUEUE_DEPTH_SQL = f"""
WITH o AS ({STORED_ORDERS_SQL}),
ev AS (SELECT arrival_time AS t, 1 AS delta FROM o UNION ALL SELECT start_pick_time, -1 FROM o)
SELECT t, CAST(sum(delta) OVER (ORDER BY t, delta DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS BIGINT) AS queue_depth
FROM ev WHERE t IS NOT NULL
"""

WIP_BY_SHIFT_SQL = f"""
WITH w AS ({ORDERS_IN_SYSTEM_SQL}),
p AS (SELECT t, orders_in_system, CAST(floor(t / 960) AS BIGINT) AS day, ((t % 960) + 960) % 960 AS tod FROM w)
SELECT p.t, p.orders_in_system, p.day, s.shift_id, s.shift_name
FROM p LEFT JOIN shifts s ON s.start_time <= p.tod AND p.tod < s.end_time
"""

WIP_HOURLY_SAMPLES_SQL = f"""
WITH o AS ({STORED_ORDERS_SQL}),
s AS (SELECT CAST(h * 60 AS DOUBLE) AS sample_time FROM range(112) r(h))
SELECT s.sample_time,
       CAST(count(*) FILTER (WHERE o.arrival_time <= s.sample_time
                             AND (o.end_pick_time IS NULL OR o.end_pick_time > s.sample_time)) AS BIGINT)
         AS orders_in_system,
       CAST(count(*) FILTER (WHERE o.arrival_time <= s.sample_time
                             AND (o.start_pick_time IS NULL OR o.start_pick_time > s.sample_time)) AS BIGINT)
         AS queued
FROM s, o GROUP BY s.sample_time
"""

SHIFT_LOAD_SUMMARY_SQL = f"""
WITH o AS ({STORED_ORDERS_SQL}),
pts AS (
  SELECT arrival_time AS t, 1 AS a, 0 AS c, NULL::BIGINT AS w, NULL::BIGINT AS q FROM o WHERE arrival_time IS NOT NULL
  UNION ALL SELECT end_pick_time, 0, 1, NULL, NULL FROM o WHERE end_pick_time IS NOT NULL
  UNION ALL SELECT t, 0, 0, orders_in_system, NULL FROM ({ORDERS_IN_SYSTEM_SQL})
  UNION ALL SELECT t, 0, 0, NULL, queue_depth FROM ({QUEUE_DEPTH_SQL})),
lab AS (SELECT CAST(floor(t / 960) AS BIGINT) AS day, s.shift_id, a, c, w, q
        FROM pts JOIN shifts s ON s.start_time <= ((t % 960) + 960) % 960 AND ((t % 960) + 960) % 960 < s.end_time)
SELECT day, shift_id, CAST(sum(a) AS BIGINT) AS arrivals, CAST(sum(c) AS BIGINT) AS completions,
       max(w) AS peak_wip, max(q) AS peak_queue
FROM lab GROUP BY day, shift_id
"""

BACKLOG_AT_SHIFT_CHANGE_SQL = f"""
WITH o AS ({STORED_ORDERS_SQL}),
cal AS (SELECT CAST(d AS BIGINT) AS day, shift_id, start_time + 960.0 * d AS s FROM shifts, range(7) r(d))
SELECT cal.day, cal.shift_id, cal.s AS start_time,
  CAST(count(o.order_id) FILTER (WHERE o.arrival_time <= cal.s AND (o.end_pick_time IS NULL OR o.end_pick_time > cal.s)) AS BIGINT) AS orders_in_system,
  CAST(count(o.order_id) FILTER (WHERE o.arrival_time <= cal.s AND (o.start_pick_time IS NULL OR o.start_pick_time > cal.s)) AS BIGINT) AS queued,
  CAST(count(o.order_id) FILTER (WHERE o.arrival_time <= cal.s AND (o.end_pick_time IS NULL OR o.end_pick_time > cal.s) AND o.due_date < cal.s) AS BIGINT) AS overdue
FROM cal, o GROUP BY cal.day, cal.shift_id, cal.s
"""

WIP_DAILY_AVERAGE_SQL = f"""
WITH o AS ({STORED_ORDERS_SQL}),
sp AS (SELECT greatest(arrival_time, 0) AS a, least(coalesce(end_pick_time, 6720.0), 6720.0) AS b FROM o),
d AS (SELECT CAST(x AS BIGINT) AS day FROM range(7) r(x))
SELECT d.day, coalesce(sum(greatest(least(sp.b, (d.day + 1) * 960.0) - greatest(sp.a, d.day * 960.0), 0)), 0) / 960.0
       AS avg_orders_in_system
FROM d, sp GROUP BY d.day
"""
