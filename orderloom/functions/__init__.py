"""Column expressions shared by the operators (all JVM-side built-ins)."""

from orderloom.functions.columns import (
    day_index,
    nan_to_null,
    ratio,
    round_half_up,
    time_of_day,
)
