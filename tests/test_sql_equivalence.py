"""Each job against an equivalent query stated independently in SQL (DuckDB)."""

import pytest

from orderloom.operators import calendar, deliveries, lifecycle, picks, states, wip
from tests.compare import duck_rows, same_rows, spark_rows
from tests.conftest import data_root

SCALES = ["sf0.001", "odd", "sf0.01"]


def _folder(scale):
    root = data_root()
    return root / scale if (root / scale).exists() else root.parent / scale


def _merged(tables):
    return lifecycle.merge_order_lifecycle(tables.order_events(), tables.order_log())


# The same checks with small explicit widths, so hot keys are cut into many
# slices and the series into many buckets, exercising the slice-boundary
# links and the bucket offsets.
SLICED = {
    "state_intervals": (lambda t: states.state_intervals(t.picker_states(), 7.0), states.STATE_INTERVALS_SQL),
    "state_transitions": (
        lambda t: states.state_transitions(states.intervals_with_next_state(t.picker_states(), 3.0)),
        states.STATE_TRANSITIONS_SQL,
    ),
    "state_log_quality": (
        lambda t: states.state_log_quality(t.picker_states(), t.pickers(), seq_slice=997),
        states.STATE_LOG_QUALITY_SQL,
    ),
    "order_log_replay_lag": (
        lambda t: deliveries.order_log_replay_lag(t.order_log(), t.log_deliveries(), t.log_delivery_rows(), 50),
        deliveries.ORDER_LOG_REPLAY_LAG_SQL,
    ),
    "pick_state_reconciliation": (
        lambda t: picks.pick_state_reconciliation(_merged(t), states.state_intervals(t.picker_states()), 40),
        picks.PICK_STATE_RECONCILIATION_SQL,
    ),
    "queue_overtakes": (lambda t: picks.queue_overtakes(_merged(t), 300), picks.QUEUE_OVERTAKES_SQL),
    "orders_in_system": (lambda t: wip.orders_in_system(t.order_events(), 3.0), wip.ORDERS_IN_SYSTEM_SQL),
    "queue_depth": (lambda t: wip.queue_depth(t.order_events(), 0.5), wip.QUEUE_DEPTH_SQL),
    "backlog_at_shift_change": (
        lambda t: wip.backlog_at_shift_change(t.order_events(), calendar.shift_calendar(t.shifts(), 6720.0), 1.0),
        wip.BACKLOG_AT_SHIFT_CHANGE_SQL,
    ),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(SLICED))
def test_sliced_matches_equivalent_sql(spark, name, scale):
    from orderloom.sources.tables import Tables

    build, sql = SLICED[name]
    folder = _folder(scale)
    actual = spark_rows(build(Tables(spark, str(folder))))
    same_rows(actual, duck_rows(folder, sql))
