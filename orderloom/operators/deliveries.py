"""Late deliveries of the milestone log: replay lag and restated KPIs.

Scanner feeds ship the log in files, so events land after the minute they tell
of. These reports show how far back late events reach, what they change and what each
delivery brings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.config import DAY_MINUTES, TARGET_ROWS_PER_SLICE
from orderloom.functions import day_index, ratio
from orderloom.operators import sliced
from orderloom.operators.lifecycle import clean_log, merged_rows

STORED_BEFORE, NEVER_LANDED = -(2**62), 2**62  # days on which stored orders and undelivered events are known


def order_log_replay_lag(log: DataFrame, deliveries: DataFrame, delivery_rows: DataFrame,
                         slice_rows: int = TARGET_ROWS_PER_SLICE) -> DataFrame:
    """Per delivery, its events and how many of them are older than an earlier one of the feed.

    An event is late when the feed has shipped one with a lower ``seq`` and a later
    time; its lag is the distance to the latest such time. ``replay_from`` is the
    earliest late event's time.
    """
    times = log.where("t IS NOT NULL").groupBy("seq").agg(F.max("t").alias("t"))
    feeds = deliveries.select("delivery_id", "feed_id")
    entries = delivery_rows.select("delivery_id", "seq").distinct().join(times, "seq").join(feeds, "delivery_id")
    entries = sliced.with_slices(entries, "feed_id", "seq", slice_rows)
    marked = sliced.running(entries, "feed_id", "seq", peaks={"high_mark": "t"}, earlier_only=True)
    late = F.col("high_mark") > F.col("t")
    found = marked.groupBy("delivery_id").agg(
        F.count("*").alias("events"), F.count_if(late).alias("late_events"),
        F.max(F.when(late, F.col("high_mark") - F.col("t"))).alias("max_lag"), F.min(F.when(late, F.col("t"))).alias("replay_from"))
    return feeds.join(found, "delivery_id", "left").select(
        "delivery_id", "feed_id", F.coalesce("events", F.lit(0)).alias("events"),
        F.coalesce("late_events", F.lit(0)).alias("late_events"), F.coalesce("max_lag", F.lit(0.0)).alias("max_lag"),
        "replay_from")


def _order_versions(stored: DataFrame, events: DataFrame, stored_from) -> DataFrame:
    """Every state an order has been known in.

    A state holds from ``known_from`` until ``next_from``; stored orders are known from
    ``stored_from`` on. Events are folded per order and ``known_from`` first, so that an
    order has at most one row for each, however often it was logged.
    """

    def latest(kind: str, *values: str):
        return F.max(F.when(F.col("kind") == kind, F.struct("seq", *values))).alias(kind)

    folded = events.groupBy("order_id", "known_from").agg(
        latest("arrival", "t", "due_date"), latest("pick_start", "t", "picker_id"), latest("pick_end", "t"))
    kept = F.struct("arrival_time", "due_date", "start_pick_time", "end_pick_time", "picker_id").alias("kept")
    rows = folded.unionByName(
        stored.select("order_id", stored_from.alias("known_from"), kept), allowMissingColumns=True)
    order = Window.partitionBy("order_id").orderBy("known_from")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = rows.select(
        "order_id", "known_from", F.lead("known_from").over(order).alias("next_from"),
        *[F.max(c).over(so_far).alias(c) for c in ("arrival", "pick_start", "pick_end", "kept")])
    return merged_rows(known.select(
        "order_id", "known_from", "next_from", "kept.*", F.when(F.col("kept").isNotNull(), True).alias("_stored"),
        F.col("arrival.seq").alias("arrival_seq"), F.col("arrival.t").alias("arrival_t"),
        F.col("arrival.due_date").alias("arrival_due"),
        F.col("pick_start.seq").alias("start_seq"), F.col("pick_start.t").alias("start_t"),
        F.col("pick_start.picker_id").alias("start_picker"),
        F.col("pick_end.seq").alias("end_seq"), F.col("pick_end.t").alias("end_t"),
    ), "known_from", "next_from")


def daily_kpi_restatements(stored: DataFrame, log: DataFrame, deliveries: DataFrame, delivery_rows: DataFrame,
                           day_minutes: float = DAY_MINUTES) -> DataFrame:
    """Completions, cycle time and on-time share per day, as first known and as final.

    The first figures use the events that had landed when the day closed, the final
    ones the whole log. One pass over the states of each order serves all days.
    """
    landed = delivery_rows.join(deliveries, "delivery_id").groupBy("seq").agg(F.min("landed_at").alias("landed_at"))
    closes = (F.ceil(F.col("landed_at") / F.lit(float(day_minutes))) - 1).cast("long")
    events = clean_log(log).join(landed, "seq", "left").withColumn("known_from", F.coalesce(closes, F.lit(NEVER_LANDED)))
    done = _order_versions(stored, events, F.lit(STORED_BEFORE)).where("end_pick_time IS NOT NULL")
    done = done.withColumn("day", day_index("end_pick_time", day_minutes))
    last = F.col("next_from").isNull()
    uses = {
        "first": (F.col("known_from") <= F.col("day")) & (last | (F.col("day") < F.col("next_from"))),
        "final": last,
    }
    cycle, on_time = F.col("end_pick_time") - F.col("arrival_time"), F.col("end_pick_time") <= F.col("due_date")
    measures = {
        "completed": F.count_if,
        "avg_cycle_time": lambda used: F.avg(F.when(used, cycle)),
        "prop_on_time": lambda used: ratio(F.count_if(used & on_time), F.count_if(used)),
    }
    return done.where(uses["first"] | uses["final"]).groupBy("day").agg(
        *[measure(used).alias(f"{use}_{name}") for name, measure in measures.items() for use, used in uses.items()])


def _position(landed_at, delivery_id):
    return F.struct(landed_at.cast("double").alias("landed_at"), delivery_id.cast("long").alias("delivery_id"))


def delivery_effects(stored: DataFrame, log: DataFrame, deliveries: DataFrame, delivery_rows: DataFrame,
                     applied: DataFrame) -> DataFrame:
    """What each delivery not yet in ``applied`` adds, changes, repeats or lacks.

    Deliveries take effect in the order they landed, after all applied ones. No merge runs
    per delivery: the states of each order are lined up by the delivery that brought them,
    and each is compared with the one before. Listings of unknown deliveries are ignored.
    """
    before = F.lit(float("-inf"))
    stored_from, applied_from = _position(before, F.lit(0)), _position(before, F.lit(1))
    pending = deliveries.join(applied, "delivery_id", "left_anti").select(
        "delivery_id", _position(F.col("landed_at"), F.col("delivery_id")).alias("position"))
    known = pending.union(deliveries.join(applied, "delivery_id", "left_semi").select("delivery_id", applied_from))
    listed = delivery_rows.join(known, "delivery_id").select("seq", "position").distinct().withColumn(
        "known_from", F.min("position").over(Window.partitionBy("seq")))

    logged = log.select("seq", F.lit(True).alias("logged")).distinct()
    first = F.col("position") == F.col("known_from")
    rows = listed.where(F.col("position.landed_at") > before).join(logged, "seq", "left").groupBy(F.col("position.delivery_id").alias("delivery_id")).agg(
        F.count_if(F.col("logged") & first).alias("new_rows"), F.count_if(F.col("logged") & ~first).alias("repeated_rows"),
        F.count_if(F.col("logged").isNull()).alias("missing_rows"))

    events = clean_log(log).join(listed.where(first).select("seq", "known_from"), "seq")
    row = F.struct("arrival_time", "due_date", "start_pick_time", "end_pick_time", "picker_id")
    earlier = F.lag(row).over(Window.partitionBy("order_id").orderBy("known_from"))
    changes = _order_versions(stored, events, stored_from).select("known_from.*", row.alias("row"), earlier.alias("earlier"))
    orders = changes.where(F.col("landed_at") > before).groupBy("delivery_id").agg(
        F.count_if(F.col("earlier").isNull()).alias("orders_added"),
        F.count_if(F.col("earlier").isNotNull() & ~F.col("row").eqNullSafe(F.col("earlier"))).alias("orders_changed"))

    counts = ["new_rows", "repeated_rows", "missing_rows", "orders_added", "orders_changed"]
    return pending.join(rows, "delivery_id", "left").join(orders, "delivery_id", "left").select(
        "delivery_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


def landed_log(log: DataFrame, deliveries: DataFrame, delivery_rows: DataFrame) -> DataFrame:
    """The log rows that some known delivery has shipped."""
    return log.join(delivery_rows.join(deliveries, "delivery_id", "left_semi"), "seq", "left_semi")


# Equivalent SQL (DuckDB) used by the tests.
ORDER_LOG_REPLAY_LAG_SQL = """
WITH entries AS (
  SELECT DISTINCT r.delivery_id, d.feed_id, r.seq, l.t
  FROM log_delivery_rows r JOIN log_deliveries d USING (delivery_id) JOIN order_log l USING (seq)
  WHERE l.t IS NOT NULL AND NOT isnan(l.t)),
marked AS (
  SELECT *, max(t) OVER (PARTITION BY feed_id ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM entries)
SELECT d.delivery_id, d.feed_id, count(m.seq) AS events, count(*) FILTER (WHERE high > t) AS late_events,
       coalesce(max(high - t) FILTER (WHERE high > t), 0) AS max_lag, min(t) FILTER (WHERE high > t) AS replay_from
FROM log_deliveries d LEFT JOIN marked m USING (delivery_id) GROUP BY ALL
"""
