"""When the rate of arriving orders changed."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOUR = 60.0
_PERIODS = "from_hour long, to_hour long, arrivals long, arrivals_per_hour double"


def best_periods(counts: np.ndarray) -> list[tuple[int, int]]:
    """Cut a series of hourly counts into periods of even rates: (first, one past the last) of each.

    Minimises, over all ways to cut, 2 ln(hours) for each period less twice the
    log-likelihood of its counts at its mean rate; in a tie, fewer periods win. Works
    forwards hour by hour. A start that is already worse than the best cut so far can't
    catch up and is dropped.
    """
    total = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    price = 2 * np.log(len(counts)) if len(counts) else 0.0
    best, number, begins = np.zeros(len(total)), np.zeros(len(total), int), np.zeros(len(total), int)
    starts = np.zeros(1, int)
    for end in range(1, len(total)):
        arrivals = total[end] - total[starts]
        costs = best[starts] - 2 * arrivals * np.log(np.where(arrivals > 0, arrivals, 1) / (end - starts))
        costs = np.where(arrivals > 0, costs, best[starts])
        near = np.flatnonzero(np.isclose(costs, costs.min(), rtol=1e-12, atol=1e-9))
        chosen = near[np.argmin(number[starts[near]])]
        begins[end], number[end] = starts[chosen], number[starts[chosen]] + 1
        best[end] = costs[chosen] + price
        starts = np.append(starts[costs <= best[end] + 1e-6], end)
    cuts, end = [], len(counts)
    while end:
        cuts.append((int(begins[end]), end))
        end = int(begins[end])
    return cuts[::-1]


def arrival_rate_changes(orders: DataFrame) -> DataFrame:
    """Periods of whole hours with an even rate of arrivals: first and last hour, arrivals, and rate.

    The first and the last hour may be cut short and are left out. Orders are counted by
    hour on the cluster; only the counts, one for each hour of the calendar, are compared.
    """
    spark = orders.sparkSession
    hours = orders.where("arrival_time IS NOT NULL").groupBy(F.floor(F.col("arrival_time") / HOUR).alias("hour")).count()
    found = {r.hour: r["count"] for r in hours.collect()}
    first = min(found, default=0) + 1
    counts = np.array([found.get(h, 0) for h in range(first, max(found, default=0))], int)
    rows = [(first + a, first + b - 1, int(counts[a:b].sum()), float(counts[a:b].mean())) for a, b in best_periods(counts)]
    return spark.createDataFrame(rows, _PERIODS)
