"""Scalar column helpers.

Every helper returns a ``Column`` built from ``pyspark.sql.functions`` so the
expressions stay inside whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.config import DAY_MINUTES


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN from older writers means a missing value: turn it into NULL."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def time_of_day(t, day_minutes: float = DAY_MINUTES) -> Column:
    """Minute within the working day; non-negative for negative times too."""
    return F.pmod(_col(t), F.lit(float(day_minutes)))


def day_index(t, day_minutes: float = DAY_MINUTES) -> Column:
    """Working day a time falls in, as BIGINT."""
    return F.floor(_col(t) / F.lit(float(day_minutes))).cast("long")


def ratio(numerator, denominator) -> Column:
    """Real division that gives NULL instead of failing on a zero divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def round_half_up(x, places: int = 2) -> Column:
    """Round a non-negative double half up: floor(x * 10^p + 0.5) / 10^p."""
    scale = float(10 ** places)
    return F.floor(_col(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)
