"""Model parameters shared by the operators.

The defaults describe the warehouse model the tables come from: a working
day of two 480-minute shifts, a base pick time of five minutes, a stored
order snapshot taken at the end of day seven and facts spanning 21 days.
Every operator takes these as keyword arguments, so other sites can pass
their own.
"""

DAY_MINUTES = 960.0          # minutes in one working day
BASE_PICK_TIME = 5.0         # minutes one pick takes at speed factor 1.0
SNAPSHOT_TIME = 6720.0       # minute the stored order table was written (7 days)
FACT_HORIZON = 20160.0       # span of the stored facts, 21 working days
TOP_K = 10                   # pickers kept per shift in the ranking report
PREVIEW_ROWS = 20            # rows in the quick look at the order table

# Milestone kinds the lifecycle fold applies; anything else is ignored.
ORDER_KINDS = ("arrival", "pick_start", "pick_end")
# States the picker model emits; other values are kept but reported.
CORE_STATES = ("getting_order", "picking", "waiting", "off_shift")

# Granularity of the two-level running sums and of the per-picker slices of
# the logs. Rows are spread over (key, slice) groups so that a busy key or a
# burst of events never lands in a single task. Fixed widths need no pass over
# the data; ``None`` sizes them from the data, so that a bucket, or a slice of
# a busy picker, holds about the target number of rows.
WIP_BUCKET_MINUTES = 10.0
STATE_SLICE_MINUTES = 240.0
SEQ_SLICE = 1_000_000        # consecutive seq numbers in one slice
TARGET_ROWS_PER_BUCKET = 2_000_000
LEAST_BUCKETS = 16
TARGET_ROWS_PER_SLICE = 1_000_000
# The stored state table has a part for each range of this many seq numbers; new rows
# are compared with the parts that they belong to.
STATE_PART_SEQS = 50_000_000
# Pickers are dealt over this many parts of the stored interval table; a merge
# rewrites the parts whose pickers have new rows.
INTERVAL_BUCKETS = 32
# Streams keep per-slice summaries, so their slice width must not change
# between micro-batches: it is fixed.
STREAM_SLICE_MINUTES = 60.0

# Streaming changelogs are compacted into a snapshot every this many
# micro-batches, so per-batch reads stay proportional to the live keys.
COMPACT_EVERY_BATCHES = 10
# Parts of a stored table are joined when micro-batches have left more folders in them.
MOST_FOLDERS_PER_PART = 50
