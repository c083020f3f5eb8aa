"""Order lifecycle: fold the milestone log into one row per order.

The log holds ``arrival``, ``pick_start`` and ``pick_end`` events ordered by
``seq``. The fold keeps, per order, the last arrival A; the start (with its
picker) and the end are the highest-``seq`` ones above A's. A later arrival
therefore resets the order, a start logged before the last arrival is
ignored, an end needs no start, and a second start keeps an earlier end.

The fold is one hash aggregation on ``order_id`` built from ``max`` and
``max_by`` over primitive columns, so it aggregates partially on the map
side (a hot order never reaches a single task as raw rows) and is idempotent
under repeated deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.config import ORDER_KINDS
from orderloom.functions import nan_to_null
from orderloom.schemas import ORDER_COLUMNS

PARTIAL_COLUMNS = [
    "arrival_seq", "arrival_t", "arrival_due", "first_arrival_seq",
    "start_seq", "start_t", "start_picker", "first_start_seq",
    "end_seq", "end_t",
]


def clean_log(log: DataFrame) -> DataFrame:
    """Keep the three exact kinds and read NaN times as NULL."""
    return log.where(F.col("kind").isin(*ORDER_KINDS)).withColumns(
        {"t": nan_to_null("t"), "due_date": nan_to_null("due_date")}
    )


def _seq_of(kind: str):
    return F.when(F.col("kind") == kind, F.col("seq"))


def milestone_partials(log: DataFrame, extra=()) -> DataFrame:
    """Per order, the latest event of each kind (by ``seq``) and its values.

    ``extra`` adds further aggregate columns over the cleaned rows.
    """
    return clean_log(log).groupBy("order_id").agg(
        *extra,
        F.max(_seq_of("arrival")).alias("arrival_seq"),
        F.max_by("t", _seq_of("arrival")).alias("arrival_t"),
        F.max_by("due_date", _seq_of("arrival")).alias("arrival_due"),
        F.min(_seq_of("arrival")).alias("first_arrival_seq"),
        F.max(_seq_of("pick_start")).alias("start_seq"),
        F.max_by("t", _seq_of("pick_start")).alias("start_t"),
        F.max_by("picker_id", _seq_of("pick_start")).alias("start_picker"),
        F.min(_seq_of("pick_start")).alias("first_start_seq"),
        F.max(_seq_of("pick_end")).alias("end_seq"),
        F.max_by("t", _seq_of("pick_end")).alias("end_t"),
    )


def _after_arrival(col: str):
    return F.col(col) > F.col("arrival_seq")


def lifecycle_from_partials(partials: DataFrame) -> DataFrame:
    """Resolve the partial milestones into lifecycle rows (orders that arrived)."""
    return partials.where(F.col("arrival_seq").isNotNull()).select(
        "order_id",
        F.col("arrival_t").alias("arrival_time"),
        F.col("arrival_due").alias("due_date"),
        F.when(_after_arrival("start_seq"), F.col("start_t")).alias("start_pick_time"),
        F.when(_after_arrival("end_seq"), F.col("end_t")).alias("end_pick_time"),
        F.when(_after_arrival("start_seq"), F.col("start_picker")).alias("picker_id"),
    )


def build_order_lifecycle(log: DataFrame) -> DataFrame:
    """One lifecycle row per order with at least one arrival."""
    return lifecycle_from_partials(milestone_partials(log))


def order_lifecycle_as_of(log: DataFrame, position: int) -> DataFrame:
    """The lifecycle as it stood after log position ``position`` (a seq)."""
    return build_order_lifecycle(log.where(F.col("seq") <= F.lit(position)))


def merge_order_lifecycle(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Apply a newer log to the stored lifecycle table (an upsert by order).

    An order with a log arrival gets its freshly folded row. A stored order
    without one keeps its row, with the latest logged start (and picker)
    and end written over it. Log events of orders neither stored nor
    arrived give nothing. Re-applying the same log changes nothing.
    """
    p = milestone_partials(log)
    s = stored.select(*ORDER_COLUMNS, F.lit(True).alias("_stored"))
    return merged_rows(s.join(p, "order_id", "full_outer"))


def merged_rows(joined: DataFrame, *extra: str) -> DataFrame:
    """Resolve stored orders joined with their partial milestones; keeps ``extra`` columns."""
    arrived = F.col("arrival_seq").isNotNull()
    has_start = F.col("start_seq").isNotNull()
    has_end = F.col("end_seq").isNotNull()

    def pick(built, kept):
        return F.when(arrived, built).otherwise(kept)

    return joined.where(arrived | F.col("_stored").isNotNull()).select(
        *extra,
        "order_id",
        pick(F.col("arrival_t"), F.col("arrival_time")).alias("arrival_time"),
        pick(F.col("arrival_due"), F.col("due_date")).alias("due_date"),
        pick(
            F.when(_after_arrival("start_seq"), F.col("start_t")),
            F.when(has_start, F.col("start_t")).otherwise(F.col("start_pick_time")),
        ).alias("start_pick_time"),
        pick(
            F.when(_after_arrival("end_seq"), F.col("end_t")),
            F.when(has_end, F.col("end_t")).otherwise(F.col("end_pick_time")),
        ).alias("end_pick_time"),
        pick(
            F.when(_after_arrival("start_seq"), F.col("start_picker")),
            F.when(has_start, F.col("start_picker")).otherwise(F.col("picker_id")),
        ).alias("picker_id"),
    )


ANOMALIES = [
    "no_arrival",
    "repeated_arrival",
    "start_before_arrival",
    "repeated_start",
    "end_without_start",
    "end_before_start",
]


def lifecycle_anomalies(log: DataFrame) -> DataFrame:
    """Count the orders behind each event pattern the fold resolves silently."""
    p = milestone_partials(log)
    # Starts after the last arrival: two or more distinct ones means the
    # earliest and the latest of them differ.
    starts_after = (
        clean_log(log).where(F.col("kind") == "pick_start").select("order_id", "seq")
        .join(p.where(F.col("arrival_seq").isNotNull()).select("order_id", "arrival_seq"), "order_id")
        .where(F.col("seq") > F.col("arrival_seq"))
        .groupBy("order_id")
        .agg((F.min("seq") < F.max("seq")).alias("_repeated_start"))
    )
    j = p.join(starts_after, "order_id", "left")
    a = F.col("arrival_seq")
    start_after = F.col("start_seq") > a
    start_t = F.when(start_after, F.col("start_t"))
    end_t = F.when(F.col("end_seq") > a, F.col("end_t"))
    flags = {
        "no_arrival": a.isNull(),
        "repeated_arrival": F.col("first_arrival_seq") < a,
        "start_before_arrival": F.col("first_start_seq") < a,
        "repeated_start": F.coalesce(F.col("_repeated_start"), F.lit(False)),
        "end_without_start": (F.col("end_seq") > a) & ~F.coalesce(start_after, F.lit(False)),
        "end_before_start": end_t < start_t,
    }
    counts = j.agg(*[F.count_if(F.coalesce(flags[n], F.lit(False))).alias(n) for n in ANOMALIES])
    pairs = ", ".join(f"'{n}', `{n}`" for n in ANOMALIES)
    return counts.selectExpr(f"stack({len(ANOMALIES)}, {pairs}) AS (anomaly, orders)").select(
        "anomaly", F.col("orders").cast("long")
    )


CONFLICTS = ["reset_by_arrival", "start_overwritten", "end_overwritten", "start_after_end"]


def merge_conflicts(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Stored orders whose newer log events would overwrite stored milestones."""
    seen = clean_log(log).groupBy("order_id").agg(
        F.max(F.col("kind") == "arrival").alias("has_arrival"),
        F.max(F.col("kind") == "pick_start").alias("has_start"),
        F.max(F.col("kind") == "pick_end").alias("has_end"),
    )
    j = stored.select("order_id", "start_pick_time", "end_pick_time").join(seen, "order_id")
    stored_end = F.col("end_pick_time").isNotNull()
    rules = {
        "reset_by_arrival": F.col("has_arrival"),
        "start_overwritten": F.col("start_pick_time").isNotNull() & F.col("has_start"),
        "end_overwritten": stored_end & F.col("has_end"),
        "start_after_end": stored_end & F.col("has_start"),
    }
    tagged = F.array(*[F.when(rules[c], F.lit(c)) for c in CONFLICTS])
    return j.select("order_id", F.explode(F.array_compact(tagged)).alias("conflict"))


# Equivalent SQL (DuckDB) used by the tests: the same results stated with window
# functions over the raw tables.
CLEAN_LOG_SQL = """
SELECT DISTINCT seq, order_id, kind,
       CASE WHEN isnan(t) THEN NULL ELSE t END AS t,
       CASE WHEN isnan(due_date) THEN NULL ELSE due_date END AS due_date,
       picker_id
FROM order_log WHERE kind IN ('arrival', 'pick_start', 'pick_end')
"""

BUILD_ORDER_LIFECYCLE_SQL = f"""
WITH clean AS ({CLEAN_LOG_SQL}),
last_arrival AS (
  SELECT order_id, seq AS a_seq, t AS arrival_time, due_date FROM clean WHERE kind = 'arrival'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1),
last_start AS (
  SELECT c.order_id, c.t AS start_pick_time, c.picker_id FROM clean c JOIN last_arrival a USING (order_id)
  WHERE c.kind = 'pick_start' AND c.seq > a.a_seq
  QUALIFY row_number() OVER (PARTITION BY c.order_id ORDER BY c.seq DESC) = 1),
last_end AS (
  SELECT c.order_id, c.t AS end_pick_time FROM clean c JOIN last_arrival a USING (order_id)
  WHERE c.kind = 'pick_end' AND c.seq > a.a_seq
  QUALIFY row_number() OVER (PARTITION BY c.order_id ORDER BY c.seq DESC) = 1)
SELECT a.order_id, a.arrival_time, a.due_date, s.start_pick_time, e.end_pick_time, s.picker_id
FROM last_arrival a LEFT JOIN last_start s USING (order_id) LEFT JOIN last_end e USING (order_id)
"""

STORED_ORDERS_SQL = """
SELECT order_id,
       CASE WHEN isnan(arrival_time) THEN NULL ELSE arrival_time END AS arrival_time,
       CASE WHEN isnan(due_date) THEN NULL ELSE due_date END AS due_date,
       CASE WHEN isnan(start_pick_time) THEN NULL ELSE start_pick_time END AS start_pick_time,
       CASE WHEN isnan(end_pick_time) THEN NULL ELSE end_pick_time END AS end_pick_time,
       picker_id
FROM order_events
"""

MERGE_ORDER_LIFECYCLE_SQL = f"""
WITH clean AS ({CLEAN_LOG_SQL}),
stored AS ({STORED_ORDERS_SQL}),
built AS ({BUILD_ORDER_LIFECYCLE_SQL}),
log_start AS (
  SELECT order_id, t, picker_id FROM clean WHERE kind = 'pick_start'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1),
log_end AS (
  SELECT order_id, t FROM clean WHERE kind = 'pick_end'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1)
SELECT * FROM built
UNION ALL
SELECT s.order_id, s.arrival_time, s.due_date,
       CASE WHEN ls.order_id IS NOT NULL THEN ls.t ELSE s.start_pick_time END,
       CASE WHEN le.order_id IS NOT NULL THEN le.t ELSE s.end_pick_time END,
       CASE WHEN ls.order_id IS NOT NULL THEN ls.picker_id ELSE s.picker_id END
FROM stored s LEFT JOIN log_start ls USING (order_id) LEFT JOIN log_end le USING (order_id)
WHERE s.order_id NOT IN (SELECT order_id FROM built)
"""

ORDER_LIFECYCLE_AS_OF_SQL = BUILD_ORDER_LIFECYCLE_SQL.replace(
    "FROM order_log WHERE",
    "FROM order_log WHERE seq <= (SELECT quantile_disc(seq, 0.5) FROM (SELECT DISTINCT seq FROM order_log)) AND",
)

LIFECYCLE_ANOMALIES_SQL = f"""
WITH clean AS ({CLEAN_LOG_SQL}),
per_order AS (
  SELECT order_id,
         max(seq) FILTER (WHERE kind = 'arrival') AS a_seq,
         count(*) FILTER (WHERE kind = 'arrival') AS arrivals,
         min(seq) FILTER (WHERE kind = 'pick_start') AS first_start
  FROM clean GROUP BY order_id),
after_a AS (
  SELECT p.order_id,
         count(*) FILTER (WHERE c.kind = 'pick_start' AND c.seq > p.a_seq) AS starts_after,
         count(*) FILTER (WHERE c.kind = 'pick_end' AND c.seq > p.a_seq) AS ends_after
  FROM per_order p JOIN clean c USING (order_id) GROUP BY p.order_id),
built AS ({BUILD_ORDER_LIFECYCLE_SQL}),
flags AS (
  SELECT p.order_id,
         p.a_seq IS NULL AS no_arrival,
         p.arrivals >= 2 AS repeated_arrival,
         coalesce(p.first_start < p.a_seq, false) AS start_before_arrival,
         coalesce(x.starts_after >= 2, false) AS repeated_start,
         coalesce(x.ends_after >= 1 AND x.starts_after = 0, false) AS end_without_start,
         coalesce(b.end_pick_time < b.start_pick_time, false) AS end_before_start
  FROM per_order p JOIN after_a x USING (order_id) LEFT JOIN built b USING (order_id))
SELECT 'no_arrival' AS anomaly, CAST(count(*) FILTER (WHERE no_arrival) AS BIGINT) AS orders FROM flags
UNION ALL SELECT 'repeated_arrival', CAST(count(*) FILTER (WHERE repeated_arrival) AS BIGINT) FROM flags
UNION ALL SELECT 'start_before_arrival', CAST(count(*) FILTER (WHERE start_before_arrival) AS BIGINT) FROM flags
UNION ALL SELECT 'repeated_start', CAST(count(*) FILTER (WHERE repeated_start) AS BIGINT) FROM flags
UNION ALL SELECT 'end_without_start', CAST(count(*) FILTER (WHERE end_without_start) AS BIGINT) FROM flags
UNION ALL SELECT 'end_before_start', CAST(count(*) FILTER (WHERE end_before_start) AS BIGINT) FROM flags
"""

MERGE_CONFLICTS_SQL = f"""
WITH clean AS ({CLEAN_LOG_SQL}),
stored AS ({STORED_ORDERS_SQL}),
seen AS (
  SELECT order_id, bool_or(kind = 'arrival') AS a, bool_or(kind = 'pick_start') AS s,
         bool_or(kind = 'pick_end') AS e
  FROM clean GROUP BY order_id),
j AS (SELECT * FROM stored JOIN seen USING (order_id))
SELECT order_id, 'reset_by_arrival' AS conflict FROM j WHERE a
UNION ALL SELECT order_id, 'start_overwritten' FROM j WHERE start_pick_time IS NOT NULL AND s
UNION ALL SELECT order_id, 'end_overwritten' FROM j WHERE end_pick_time IS NOT NULL AND e
UNION ALL SELECT order_id, 'start_after_end' FROM j WHERE end_pick_time IS NOT NULL AND s
"""
