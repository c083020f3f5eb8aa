"""Physical-plan checks: JVM-side expressions, pruned scans, spread windows."""

import contextlib
import io
import re

import pytest

from orderloom.operators import states, wip
from orderloom.plans import jobs
from orderloom.sources.tables import Tables
from tests.conftest import data_root

READ_ONLY_JOBS = [
    jobs.completed_orders, jobs.avg_cycle_time, jobs.service_rate, jobs.picker_workload, jobs.late_orders,
    jobs.overdue_open_orders, jobs.order_status_as_of, jobs.queue_wait_stats, jobs.daily_kpis,
    jobs.picker_daily_workload, jobs.kpis_by_completion_shift, jobs.lead_time_service, jobs.throughput_by_hour,
    jobs.cycle_time_percentiles, jobs.roster_labels, jobs.roster_ids, jobs.roster_validation,
    jobs.orders_enriched, jobs.workload_by_shift_skill, jobs.picker_performance, jobs.top_pickers_by_shift,
    jobs.workload_spread, jobs.shift_calendar, jobs.picker_availability, jobs.shift_status,
    jobs.pick_fits_shift, jobs.state_intervals, jobs.state_durations, jobs.state_shares,
    jobs.state_percentages, jobs.state_transitions, jobs.state_log_quality, jobs.state_shares_by_day,
    jobs.state_minutes_by_shift, jobs.picker_utilization, jobs.active_pickers_per_day, jobs.order_deltas,
    jobs.orders_in_system, jobs.queue_depth, jobs.wip_by_shift, jobs.wip_hourly_samples,
    jobs.shift_load_summary, jobs.backlog_at_shift_change, jobs.wip_daily_average, jobs.roster_capacity,
    jobs.demand_vs_capacity, jobs.backlog_projection, jobs.simulation_calibration,
    jobs.speed_factor_estimates, jobs.arrival_profile, jobs.lifecycle_anomalies, jobs.merge_conflicts,
    jobs.order_lifecycle_as_of, jobs.preview_orders,
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, job):
    plan = plan_of(job(spark, str(data_root() / "sf0.001")))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = plan_of(jobs.avg_cycle_time(spark, str(data_root() / "sf0.001")))
    assert "ReadSchema: struct<arrival_time:double,end_pick_time:double>" in plan


def test_wip_windows_are_bucketed_when_cut(spark):
    orders = Tables(spark, str(data_root() / "sf0.001")).order_events()
    plan = plan_of(wip.orders_in_system(orders, bucket_minutes=30.0))
    assert "windowspecdefinition(_bucket" in plan


def test_state_windows_are_sliced_when_cut(spark):
    st = Tables(spark, str(data_root() / "sf0.001")).picker_states()
    plan = plan_of(states.state_intervals(st, slice_minutes=30.0))
    assert re.search(r"windowspecdefinition\(picker_id#\d+, _slice#\d+", plan)
    assert re.search(r"hashpartitioning\(picker_id#\d+, _slice#\d+", plan)


def test_as_of_filter_reaches_the_scan(spark):
    plan = plan_of(jobs.order_status_as_of(spark, str(data_root() / "sf0.001")))
    assert "LessThanOrEqual(arrival_time,6720.0)" in plan
