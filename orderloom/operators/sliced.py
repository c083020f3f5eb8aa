"""Neighbour lookups within a key that stay spread when one key is hot.

A plain ``lead``/``lag`` window partitioned by picker sends every row of a
picker to one task; a shared badge holding a large share of the log would
then serialise the whole job. Here rows are first cut into slices of the
ordering value (time or sequence), so the window runs per (key, slice).
Only the last (or first) row of each slice needs a neighbour from another
slice; it comes from the slice heads (or tails), one row per (key, slice),
linked by a small window per key and joined back on (key, slice). The big
side of that join is already partitioned on (key, slice) by the window's
shuffle, so the log is shuffled once.

Repeated deliveries (rows equal in all columns) are adjacent in this order,
so they are dropped in the same window pass, without a separate shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE = "_slice"
MIN_WIDTH = 1e-6


def with_slices(df: DataFrame, key: str, value: str, target_rows: int, width: float | None = None) -> DataFrame:
    """Add the slice number of every row.

    A key with more than ``target_rows`` rows is cut into slices of about that many,
    evenly over its own span of ``value``; every other key is one slice. The row
    counts are aggregated before their shuffle, and only busy keys are joined
    back. A given ``width`` cuts all keys alike.
    """
    if width is not None:
        return df.withColumn(SLICE, F.floor(F.col(value) / F.lit(float(width))).cast("long"))
    busy = df.groupBy(key).agg(
        F.count("*").alias("_rows"), F.min(value).alias("_low"), F.max(value).alias("_high")
    ).where(F.col("_rows") > target_rows)
    step = F.greatest((F.col("_high") - F.col("_low")) * F.lit(float(target_rows)) / F.col("_rows"), F.lit(MIN_WIDTH))
    busy = busy.select(key, "_low", step.alias("_width"))
    number = F.floor((F.col(value) - F.col("_low")) / F.col("_width")).cast("long")
    return df.join(busy, key, "left").withColumn(SLICE, F.coalesce(number, F.lit(0))).drop("_low", "_width")


def distinct_in_order(df: DataFrame, key: str, order_cols: list[str], unique_col: str):
    """Prepare sliced rows and give the window spec ordering them within (key, slice).

    Repeated deliveries (rows equal in all columns, so equal in
    ``unique_col`` and adjacent in this order) are dropped by the neighbour
    lookups in the same window pass. Rows with a NULL key are dropped (the
    key columns are never null in the stored tables).
    """
    kept = df.where(F.col(key).isNotNull() & F.col(unique_col).isNotNull()).withColumn("_unique", F.col(unique_col))
    return kept, Window.partitionBy(key, SLICE).orderBy(*order_cols)


def _link(rows: DataFrame, key: str, w, value_cols: list[str], prefix: str, forward: bool) -> DataFrame:
    shift = F.lead if forward else F.lag
    # A row whose neighbour (in the lookup direction) is its own copy is a
    # repeated delivery: drop it and keep the copy that sees the true neighbour.
    distinct = F.col("_near_unique").isNull() | (F.col("_near_unique") != F.col("_unique"))
    marked = rows.withColumns({f"_l_{c}": shift(c).over(w) for c in value_cols}).withColumns({
        "_near_unique": shift("_unique").over(w),
        "_has_link": shift(F.lit(True)).over(w),
        "_edge": (F.lag if forward else F.lead)(F.lit(True)).over(w).isNull(),
    })
    local = marked.where(distinct)
    # Slice heads (forward) or tails (backward), one row per (key, slice),
    # taken before dropping copies: a copy carries the same values.
    edges = marked.where(F.col("_edge")).select(key, SLICE, F.struct(*value_cols).alias("_v"))
    per_key = Window.partitionBy(key).orderBy(SLICE)
    neighbour = edges.select(key, SLICE, shift("_v").over(per_key).alias("_nv"))
    joined = local.join(neighbour, [key, SLICE], "left")
    return joined.withColumns(
        {
            f"{prefix}{c}": F.when(F.col("_has_link"), F.col(f"_l_{c}")).otherwise(F.col(f"_nv.{c}"))
            for c in value_cols
        }
    ).drop("_nv", "_has_link", "_edge", "_near_unique", "_unique", *[f"_l_{c}" for c in value_cols])


def with_next(rows: DataFrame, key: str, w, order_cols: list[str], value_cols: list[str], prefix: str = "next_"):
    """Add the values of the following row of the same key, NULL for the last."""
    return _link(rows, key, w, value_cols, prefix, True)


def with_previous(rows: DataFrame, key: str, w, order_cols: list[str], value_cols: list[str], prefix: str = "prev_"):
    """Add the values of the preceding row of the same key, NULL for the first."""
    return _link(rows, key, w, value_cols, prefix, False)


def running(rows: DataFrame, key: str, value: str, sums=None, peaks=None, earlier_only: bool = False) -> DataFrame:
    """Add running sums and maxima per key, over its rows up to each row's ``value``.

    ``sums`` and ``peaks`` map output names to columns. ``rows`` carry slice numbers;
    slice totals, one row per (key, slice), bring in what lies before a slice. Rows
    equal in ``value`` count for each other, unless ``earlier_only`` asks for lower
    whole numbers alone. A sum over nothing is 0, a maximum NULL.
    """
    parts = {n: (F.sum, c) for n, c in (sums or {}).items()} | {n: (F.max, c) for n, c in (peaks or {}).items()}
    inside = Window.partitionBy(key, SLICE).orderBy(value).rangeBetween(
        Window.unboundedPreceding, -1 if earlier_only else Window.currentRow)
    before = Window.partitionBy(key).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(key, SLICE).agg(*[f(c).alias(f"_t_{n}") for n, (f, c) in parts.items()]).select(
        key, SLICE, *[f(f"_t_{n}").over(before).alias(f"_b_{n}") for n, (f, _) in parts.items()])
    found = rows.withColumns({n: f(c).over(inside) for n, (f, c) in parts.items()}).join(totals, [key, SLICE])
    return found.withColumns({
        n: F.coalesce(n, F.lit(0)) + F.coalesce(f"_b_{n}", F.lit(0)) if f is F.sum else F.greatest(n, f"_b_{n}")
        for n, (f, _) in parts.items()
    }).drop(SLICE, *[f"_b_{n}" for n in parts])
