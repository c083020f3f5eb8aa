"""Declared schemas of the stored tables.

Times are DOUBLE minutes since a common origin. Facts are read and written
with these schemas and cast by column name, never by position.
"""

from pyspark.sql import types as T

SHIFTS = T.StructType([
    T.StructField("shift_id", T.IntegerType()),
    T.StructField("shift_name", T.StringType()),
    T.StructField("start_time", T.DoubleType()),
    T.StructField("end_time", T.DoubleType()),
])

SKILLS = T.StructType([
    T.StructField("skill_id", T.IntegerType()),
    T.StructField("skill_name", T.StringType()),
    T.StructField("speed_factor", T.DoubleType()),
])

PICKERS = T.StructType([
    T.StructField("picker_id", T.StringType()),
    T.StructField("shift_id", T.IntegerType()),
    T.StructField("skill_id", T.IntegerType()),
])

ROSTER_EDITS = T.StructType([
    T.StructField("picker_id", T.StringType()),
    T.StructField("shift_name", T.StringType()),
    T.StructField("skill_name", T.StringType()),
])

ORDER_EVENTS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("arrival_time", T.DoubleType()),
    T.StructField("due_date", T.DoubleType()),
    T.StructField("start_pick_time", T.DoubleType()),
    T.StructField("end_pick_time", T.DoubleType()),
    T.StructField("picker_id", T.StringType()),
])

ORDER_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("t", T.DoubleType()),
    T.StructField("due_date", T.DoubleType()),
    T.StructField("picker_id", T.StringType()),
])

PICKER_STATES = T.StructType([
    T.StructField("picker_id", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("seq", T.LongType()),
])

STATE_INTERVALS = T.StructType([
    T.StructField("picker_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("start_time", T.DoubleType()),
    T.StructField("end_time", T.DoubleType()),
    T.StructField("duration", T.DoubleType()),
])

LOG_DELIVERIES = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("landed_at", T.DoubleType()),
])

APPLIED_DELIVERIES = T.StructType([
    T.StructField(name, T.LongType())
    for name in ("delivery_id", "new_rows", "repeated_rows", "missing_rows", "orders_added", "orders_changed")
])

LOG_DELIVERY_ROWS = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("seq", T.LongType()),
])

TABLES = {
    "shifts": SHIFTS,
    "skills": SKILLS,
    "pickers": PICKERS,
    "roster_edits": ROSTER_EDITS,
    "order_events": ORDER_EVENTS,
    "order_log": ORDER_LOG,
    "picker_states": PICKER_STATES,
    "log_deliveries": LOG_DELIVERIES,
    "log_delivery_rows": LOG_DELIVERY_ROWS,
}

ORDER_COLUMNS = [f.name for f in ORDER_EVENTS.fields]
STATE_COLUMNS = [f.name for f in PICKER_STATES.fields]
LOG_COLUMNS = [f.name for f in ORDER_LOG.fields]
