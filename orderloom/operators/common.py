"""Distributed helpers shared by several operators."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def kth_smallest(values: DataFrame, column: str, k: int, rows_per_bucket: int = 1_000_000):
    """Exact k-th smallest (1-based) value of ``column``, without a global sort.

    Values are cut into equal-width buckets sized from a min/max/count pass;
    per-bucket counts locate the bucket holding rank ``k``, and only that
    bucket is ordered. Only a few scalars and one row per bucket reach the
    driver. Returns None when there are fewer than ``k`` values.
    """
    stats = values.agg(
        F.count(column).alias("n"), F.min(column).alias("lo"), F.max(column).alias("hi")
    ).first()
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    if k < 1 or n < k:
        return None
    buckets = max(1, math.ceil(n / rows_per_bucket))
    width = (float(hi) - float(lo)) / buckets if hi != lo else 1.0
    bucket = F.least(
        F.floor((F.col(column) - F.lit(lo)) / F.lit(width)).cast("long"), F.lit(buckets - 1)
    )
    keyed = values.where(F.col(column).isNotNull()).withColumn("_bucket", bucket)
    counts = sorted(
        (r["_bucket"], r["c"]) for r in keyed.groupBy("_bucket").agg(F.count("*").alias("c")).collect()
    )
    seen = 0
    for b, c in counts:
        if seen + c >= k:
            rank = k - seen
            w = Window.partitionBy("_bucket").orderBy(column)
            row = (
                keyed.where(F.col("_bucket") == b)
                .withColumn("_rank", F.row_number().over(w))
                .where(F.col("_rank") == rank)
                .select(column)
                .first()
            )
            return row[0]
        seen += c
    return None


def lower_median(values: DataFrame, column: str):
    """Median of the values, the lower middle one for an even count."""
    n = values.where(F.col(column).isNotNull()).count()
    return kth_smallest(values, column, (n + 1) // 2) if n else None
