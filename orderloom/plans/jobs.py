"""One job per report or maintenance task.

Every job takes a ``SparkSession`` and the folder holding the tables
(``<data_dir>/<table>.parquet``) and returns a lazy DataFrame. Jobs that
store results write them under ``out_dir`` (default: a fresh folder under
the session's ``spark.checkpoint.dir``) and return a scan of what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.config import FACT_HORIZON, INTERVAL_BUCKETS, SNAPSHOT_TIME, STATE_PART_SEQS
from orderloom.operators import (
    badges, calendar, cube, deliveries, demand, idle, kpis, lifecycle, picks, planning, roster, sessions, staffing, states,
    suggestions, waiting, wip,
)
from orderloom.operators.common import lower_median
from orderloom.sources import loaders
from orderloom.sources.parts import PartTable
from orderloom.sources.store import VersionedTable, new_output_dir
from orderloom.sources.tables import ORDER_TIME_COLUMNS, Tables, nan_as_null


def _out(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir.rstrip("/") if out_dir else new_output_dir(spark, label)


# --- Loads, ingestion and storage -------------------------------------------------


def load_shifts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check the shift templates and store the shift dimension."""
    checked = loaders.load_shifts(Tables(spark, data_dir).shifts())
    return VersionedTable(spark, _out(spark, out_dir, "shifts") + "/shifts", schemas.SHIFTS).replace(checked)


def load_skills(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check the skill levels and store the skill dimension."""
    checked = loaders.load_skills(Tables(spark, data_dir).skills())
    return VersionedTable(spark, _out(spark, out_dir, "skills") + "/skills", schemas.SKILLS).replace(checked)


def load_pickers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the roster as given, every row kept."""
    roster_df = loaders.load_pickers(Tables(spark, data_dir).pickers())
    return VersionedTable(spark, _out(spark, out_dir, "pickers") + "/pickers", schemas.PICKERS).replace(roster_df)


def apply_roster_edits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Resolve an edited roster to ids, report bad rows and replace the stored roster."""
    t = Tables(spark, data_dir)
    base = _out(spark, out_dir, "roster-edits")
    new_roster, report = roster.apply_roster_edits(t.roster_edits(), t.shifts(), t.skills())
    VersionedTable(spark, base + "/roster_edit_report").replace(report)
    return VersionedTable(spark, base + "/pickers", schemas.PICKERS).replace(new_roster)


def ingest_order_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """De-duplicate the raw milestone log, quarantine invalid rows, store the clean log."""
    base = _out(spark, out_dir, "order-log")
    return loaders.ingest_order_log(
        Tables(spark, data_dir).raw("order_log"),
        VersionedTable(spark, base + "/order_log", schemas.ORDER_LOG),
        VersionedTable(spark, base + "/order_log_quarantine"),
    )


def ingest_picker_states(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append distinct state rows to the stored state table, quarantining NaN times."""
    base = _out(spark, out_dir, "picker-states")
    return loaders.ingest_picker_states(
        Tables(spark, data_dir).raw("picker_states"),
        PartTable(spark, base + "/picker_states", schemas.PICKER_STATES, "seq", width=STATE_PART_SEQS),
        VersionedTable(spark, base + "/picker_states_quarantine"),
    )


def write_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cast both fact tables to their schemas, NaN to NULL, and replace the stored copies."""
    t = Tables(spark, data_dir)
    base = _out(spark, out_dir, "snapshot")
    return loaders.write_snapshot(
        t.raw("order_events"), t.raw("picker_states"),
        VersionedTable(spark, base + "/order_events", schemas.ORDER_EVENTS),
        VersionedTable(spark, base + "/picker_states", schemas.PICKER_STATES),
    )


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five tables as SQL views; return the order table scan."""
    return loaders.register_views(spark, data_dir)


def preview_orders(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """First n orders by order_id."""
    return loaders.preview_orders(Tables(spark, data_dir).order_events(), n)


# --- Lifecycle ----------------------------------------------------------------------


def build_order_lifecycle(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fold the milestone log into the order table and store it."""
    built = lifecycle.build_order_lifecycle(Tables(spark, data_dir).order_log())
    table = VersionedTable(spark, _out(spark, out_dir, "lifecycle") + "/order_events", schemas.ORDER_EVENTS)
    return table.replace(built)


def merged_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored order table brought up to date with the newer log (lazy)."""
    t = Tables(spark, data_dir)
    return lifecycle.merge_order_lifecycle(t.order_events(), t.order_log())


def merge_order_lifecycle(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the newer log into the order table and replace it atomically."""
    table = VersionedTable(spark, _out(spark, out_dir, "merged") + "/order_events", schemas.ORDER_EVENTS)
    return table.replace(merged_lifecycle(spark, data_dir))


def order_lifecycle_as_of(spark: SparkSession, data_dir: str, position: int | None = None) -> DataFrame:
    """The lifecycle after log position ``position`` (default: median distinct seq)."""
    log = Tables(spark, data_dir).order_log()
    if position is None:
        position = lower_median(log.select("seq").distinct(), "seq")
    return lifecycle.order_lifecycle_as_of(log, position if position is not None else -1)


def lifecycle_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.lifecycle_anomalies(Tables(spark, data_dir).order_log())


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return lifecycle.merge_conflicts(t.order_events(), t.order_log())


def prune_table_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the order table as it stood, half merged and merged, then drop the superseded copies."""
    t = Tables(spark, data_dir)
    stored, log = t.order_events(), t.order_log()
    position = lower_median(log.select("seq").distinct(), "seq")
    half = log.where(F.col("seq") <= F.lit(position))
    table = VersionedTable(spark, new_output_dir(spark, "pruned") + "/order_events", schemas.ORDER_EVENTS)
    history = [stored, lifecycle.merge_order_lifecycle(stored, half), lifecycle.merge_order_lifecycle(stored, log)]
    held = [table.replace(orders).count() for orders in history]
    removed = table.prune()
    return spark.createDataFrame(
        [(version, rows, version in removed) for version, rows in enumerate(held, 1)],
        "version long, rows long, removed boolean")


def order_log_replay_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each delivery of the milestone log runs behind event time."""
    t = Tables(spark, data_dir)
    return deliveries.order_log_replay_lag(t.order_log(), t.log_deliveries(), t.log_delivery_rows())


def apply_deliveries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply scanner deliveries to the order table as they landed, and record what each one brought."""
    t = Tables(spark, data_dir)
    base = _out(spark, out_dir, "deliveries")
    return loaders.apply_deliveries(
        t.order_events(), t.order_log(), t.log_deliveries(), t.log_delivery_rows(),
        VersionedTable(spark, base + "/order_events", schemas.ORDER_EVENTS),
        VersionedTable(spark, base + "/applied_deliveries", schemas.APPLIED_DELIVERIES))


def daily_kpi_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's KPIs as known when it closed, beside what they became."""
    t = Tables(spark, data_dir)
    return deliveries.daily_kpi_restatements(t.order_events(), t.order_log(), t.log_deliveries(), t.log_delivery_rows())


def pick_state_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each pick the picker's own state log confirms or contradicts."""
    intervals = states.state_intervals(Tables(spark, data_dir).picker_states())
    return picks.pick_state_reconciliation(merged_lifecycle(spark, data_dir), intervals)


def queue_overtakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many older orders each picked order was picked ahead of."""
    return picks.queue_overtakes(merged_lifecycle(spark, data_dir))


# --- Order KPIs ---------------------------------------------------------------------


def _orders(spark, data_dir):
    return Tables(spark, data_dir).order_events()


def completed_orders(spark, data_dir):
    return kpis.completed_orders(_orders(spark, data_dir))


def avg_cycle_time(spark, data_dir):
    return kpis.avg_cycle_time(_orders(spark, data_dir))


def service_rate(spark, data_dir):
    return kpis.service_rate(_orders(spark, data_dir))


def picker_workload(spark, data_dir):
    return kpis.picker_workload(_orders(spark, data_dir))


def late_orders(spark, data_dir):
    return kpis.late_orders(_orders(spark, data_dir))


def _orders_arrived_by(spark, data_dir, as_of: float):
    """Orders that arrived by ``as_of``, filtered on the stored column.

    The predicate sits below the NaN-to-NULL projection so it reaches the
    Parquet scan; a NaN arrival fails it just as a NULL one would.
    """
    raw = Tables(spark, data_dir).raw("order_events").where(F.col("arrival_time") <= F.lit(float(as_of)))
    return nan_as_null(raw, ORDER_TIME_COLUMNS)


def overdue_open_orders(spark, data_dir, as_of: float = SNAPSHOT_TIME):
    return kpis.overdue_open_orders(_orders_arrived_by(spark, data_dir, as_of), as_of)


def order_status_as_of(spark, data_dir, as_of: float = SNAPSHOT_TIME):
    return kpis.order_status_as_of(_orders_arrived_by(spark, data_dir, as_of), as_of)


def queue_wait_stats(spark, data_dir):
    return kpis.queue_wait_stats(_orders(spark, data_dir))


def daily_kpis(spark, data_dir):
    return kpis.daily_kpis(merged_lifecycle(spark, data_dir))


def picker_daily_workload(spark, data_dir):
    return kpis.picker_daily_workload(merged_lifecycle(spark, data_dir))


def kpis_by_completion_shift(spark, data_dir):
    t = Tables(spark, data_dir)
    return kpis.kpis_by_completion_shift(t.order_events(), t.shifts())


def lead_time_service(spark, data_dir):
    return kpis.lead_time_service(_orders(spark, data_dir))


def throughput_by_hour(spark, data_dir):
    return kpis.throughput_by_hour(_orders(spark, data_dir))


def cycle_time_percentiles(spark, data_dir):
    return kpis.cycle_time_percentiles(_orders(spark, data_dir))


def pick_wait_survival(spark, data_dir):
    """Chance that an order waits longer than a given time for a picker, by shift of arrival."""
    return waiting.pick_wait_survival(merged_lifecycle(spark, data_dir), Tables(spark, data_dir).shifts())


def arrival_rate_changes(spark, data_dir):
    """Periods in which orders arrived at an even rate."""
    return demand.arrival_rate_changes(merged_lifecycle(spark, data_dir))


def kpi_sketch_cube(spark, data_dir, out_dir: str | None = None):
    """Store the KPI cube and answer every roll-up from it."""
    built = cube.kpi_cube(merged_lifecycle(spark, data_dir), Tables(spark, data_dir).pickers())
    return cube.roll_up(VersionedTable(spark, _out(spark, out_dir, "kpi-cube") + "/kpi_cube").replace(built))


# --- Roster -------------------------------------------------------------------------


def roster_labels(spark, data_dir):
    t = Tables(spark, data_dir)
    return roster.roster_labels(t.pickers(), t.shifts(), t.skills())


def roster_ids(spark, data_dir):
    t = Tables(spark, data_dir)
    return roster.roster_ids(t.roster_edits(), t.shifts(), t.skills())


def picker_profiles(spark, data_dir, out_dir: str | None = None):
    """Profiles of valid roster rows; the rejected rows are stored as a report."""
    t = Tables(spark, data_dir)
    profiles, rejects = roster.picker_profiles(t.pickers(), t.shifts(), t.skills())
    VersionedTable(spark, _out(spark, out_dir, "profiles") + "/roster_rejects").replace(rejects)
    return profiles


def suggest_roster_entries(spark, data_dir):
    """The shift and skill that logged picks suggest for pickers without a sound roster entry."""
    t = Tables(spark, data_dir)
    return suggestions.suggest_roster_entries(merged_lifecycle(spark, data_dir), t.pickers(), t.shifts(), t.skills())


def roster_validation(spark, data_dir):
    t = Tables(spark, data_dir)
    return roster.roster_validation(t.pickers(), t.shifts(), t.skills())


def orders_enriched(spark, data_dir):
    t = Tables(spark, data_dir)
    return roster.orders_enriched(t.order_events(), t.pickers(), t.shifts(), t.skills())


def workload_by_shift_skill(spark, data_dir):
    t = Tables(spark, data_dir)
    return roster.workload_by_shift_skill(t.order_events(), t.pickers(), t.shifts(), t.skills())


def picker_performance(spark, data_dir):
    t = Tables(spark, data_dir)
    return roster.picker_performance(t.order_events(), t.pickers(), t.skills())


def top_pickers_by_shift(spark, data_dir):
    t = Tables(spark, data_dir)
    return roster.top_pickers_by_shift(t.order_events(), t.pickers(), t.shifts())


def workload_spread(spark, data_dir):
    t = Tables(spark, data_dir)
    return roster.workload_spread(t.order_events(), t.pickers(), t.shifts())


# --- Calendar and shift rules -----------------------------------------------------------


def shift_calendar(spark, data_dir, horizon: float = FACT_HORIZON):
    return calendar.shift_calendar(Tables(spark, data_dir).shifts(), horizon)


def picker_availability(spark, data_dir, horizon: float = FACT_HORIZON):
    t = Tables(spark, data_dir)
    return calendar.picker_availability(t.pickers(), t.shifts(), horizon)


def shift_status(spark, data_dir):
    t = Tables(spark, data_dir)
    return calendar.shift_status(t.picker_states(), t.pickers(), t.shifts())


def pick_fits_shift(spark, data_dir):
    t = Tables(spark, data_dir)
    return calendar.pick_fits_shift(t.order_events(), t.pickers(), t.shifts(), t.skills())


# --- Picker states -------------------------------------------------------------------------


def _intervals(spark, data_dir):
    return states.state_intervals(Tables(spark, data_dir).picker_states())


def state_intervals(spark, data_dir):
    return _intervals(spark, data_dir)


def state_durations(spark, data_dir):
    return states.state_durations(_intervals(spark, data_dir))


def state_shares(spark, data_dir):
    return states.state_shares(states.state_durations(_intervals(spark, data_dir)))


def state_percentages(spark, data_dir):
    return states.state_percentages(states.state_durations(_intervals(spark, data_dir)))


def state_transitions(spark, data_dir):
    return states.state_transitions(states.intervals_with_next_state(Tables(spark, data_dir).picker_states()))


def state_log_quality(spark, data_dir):
    t = Tables(spark, data_dir)
    return states.state_log_quality(t.picker_states(), t.pickers())


def state_shares_by_day(spark, data_dir):
    return states.state_shares_by_day(_intervals(spark, data_dir))


def state_minutes_by_shift(spark, data_dir):
    t = Tables(spark, data_dir)
    return states.state_minutes_by_shift(states.state_intervals(t.picker_states()), t.pickers(), t.shifts())


def picker_utilization(spark, data_dir):
    t = Tables(spark, data_dir)
    return states.picker_utilization(states.state_intervals(t.picker_states()), t.pickers(), t.shifts())


def picker_idle_on_shift(spark, data_dir):
    """Minutes each picker waited on shift while orders were queued."""
    t = Tables(spark, data_dir)
    intervals = states.state_intervals(t.picker_states())
    return idle.picker_idle_on_shift(intervals, t.pickers(), t.shifts(), merged_lifecycle(spark, data_dir))


def late_order_staffing(spark, data_dir):
    """How many pickers waited, worked or were off shift while each late order queued."""
    return staffing.late_order_staffing(merged_lifecycle(spark, data_dir), _intervals(spark, data_dir))


def picker_work_sessions(spark, data_dir):
    """Unbroken work sessions of every picker."""
    return sessions.picker_work_sessions(_intervals(spark, data_dir))


def picker_id_variants(spark, data_dir):
    """Logged picker ids off the roster, each with the roster id that it misspells."""
    t = Tables(spark, data_dir)
    logged = badges.logged_picker_ids(t.order_events(), t.order_log(), t.picker_states())
    return badges.picker_id_variants(logged, t.pickers())


def active_pickers_per_day(spark, data_dir):
    return states.active_pickers_per_day(Tables(spark, data_dir).picker_states())


def merge_state_intervals(spark, data_dir, position: int | None = None, out_dir: str | None = None):
    """Store intervals of the rows up to ``position``, then merge the later rows in."""
    st = Tables(spark, data_dir).picker_states()
    if position is None:
        position = lower_median(st.select("seq").distinct(), "seq")
    earlier = st.where(F.col("seq") <= position)
    later = st.where(F.col("seq") > position)
    table = PartTable(spark, _out(spark, out_dir, "intervals") + "/state_intervals", schemas.STATE_INTERVALS,
                      "picker_id", INTERVAL_BUCKETS)
    loaders.merge_stored_intervals(earlier, table)
    return loaders.merge_stored_intervals(later, table)


# --- Work in process -------------------------------------------------------------------------


def order_deltas(spark, data_dir):
    return wip.order_deltas(_orders(spark, data_dir))


def orders_in_system(spark, data_dir):
    return wip.orders_in_system(_orders(spark, data_dir))


def queue_depth(spark, data_dir):
    return wip.queue_depth(_orders(spark, data_dir))


def wip_by_shift(spark, data_dir):
    t = Tables(spark, data_dir)
    return wip.wip_by_shift(wip.orders_in_system(t.order_events()), t.shifts())


def wip_hourly_samples(spark, data_dir, horizon: float = SNAPSHOT_TIME):
    return wip.wip_hourly_samples(_orders(spark, data_dir), horizon)


def shift_load_summary(spark, data_dir):
    t = Tables(spark, data_dir)
    return wip.shift_load_summary(t.order_events(), t.shifts())


def backlog_at_shift_change(spark, data_dir, horizon: float = SNAPSHOT_TIME):
    t = Tables(spark, data_dir)
    return wip.backlog_at_shift_change(t.order_events(), calendar.shift_calendar(t.shifts(), horizon))


def wip_daily_average(spark, data_dir, horizon: float = SNAPSHOT_TIME):
    return wip.wip_daily_average(_orders(spark, data_dir), horizon)


# --- Planning ----------------------------------------------------------------------------------


def roster_capacity(spark, data_dir):
    t = Tables(spark, data_dir)
    return planning.roster_capacity(t.pickers(), t.shifts(), t.skills())


def demand_vs_capacity(spark, data_dir):
    t = Tables(spark, data_dir)
    return planning.demand_vs_capacity(t.order_events(), t.pickers(), t.shifts(), t.skills())


def backlog_projection(spark, data_dir):
    t = Tables(spark, data_dir)
    cap = planning.demand_vs_capacity(t.order_events(), t.pickers(), t.shifts(), t.skills())
    return planning.backlog_projection(t.order_events(), cap)


def simulation_calibration(spark, data_dir):
    return planning.simulation_calibration(_orders(spark, data_dir))


def speed_factor_estimates(spark, data_dir):
    t = Tables(spark, data_dir)
    return planning.speed_factor_estimates(t.order_events(), t.pickers(), t.skills())


def arrival_profile(spark, data_dir):
    return planning.arrival_profile(_orders(spark, data_dir))


# --- Streaming ------------------------------------------------------------------------------------
# Each job streams the table file of ``data_dir`` (any folder of such files
# works the same way, e.g. a landing folder receiving new parts), processes
# everything available, and returns the table the stream maintains.


def stream_order_lifecycle(spark, data_dir, out_dir: str | None = None):
    from orderloom.streaming import orders as s

    return s.stream_order_lifecycle(spark, data_dir, _out(spark, out_dir, "stream-lifecycle"), "order_log.parquet")


def stream_completion_windows(spark, data_dir, out_dir: str | None = None):
    from orderloom.streaming import orders as s

    return s.stream_completion_windows(spark, data_dir, _out(spark, out_dir, "stream-windows"), "order_log.parquet")


def stream_orders_in_system(spark, data_dir, out_dir: str | None = None):
    from orderloom.streaming import orders as s

    return s.stream_orders_in_system(spark, data_dir, _out(spark, out_dir, "stream-wip"), "order_log.parquet")


def stream_sla_breaches(spark, data_dir, out_dir: str | None = None):
    from orderloom.streaming import orders as s

    return s.stream_sla_breaches(spark, data_dir, _out(spark, out_dir, "stream-sla"), "order_log.parquet")


def stream_state_log(spark, data_dir, out_dir: str | None = None):
    from orderloom.streaming import states as s

    return s.stream_state_log(spark, data_dir, _out(spark, out_dir, "stream-states"), "picker_states.parquet")


def current_picker_state(spark, data_dir, out_dir: str | None = None):
    from orderloom.streaming import states as s

    return s.current_picker_state(spark, data_dir, _out(spark, out_dir, "stream-board"), "picker_states.parquet")


def stream_state_durations(spark, data_dir, out_dir: str | None = None):
    from orderloom.streaming import states as s

    return s.stream_state_durations(spark, data_dir, _out(spark, out_dir, "stream-durations"), "picker_states.parquet")


# --- Dashboards and models ----------------------------------------------------------------------


def dashboard_refresh(spark, data_dir, out_dir: str | None = None):
    """The dashboard's run: publish workload, state shares and WIP; return the summary row."""
    t = Tables(spark, data_dir)
    base = _out(spark, out_dir, "dashboard")
    orders = t.order_events()
    VersionedTable(spark, base + "/picker_workload").replace(kpis.picker_workload(orders))
    VersionedTable(spark, base + "/state_shares").replace(
        states.state_shares(states.state_durations(states.state_intervals(t.picker_states())))
    )
    curve = VersionedTable(spark, base + "/orders_in_system").replace(wip.orders_in_system(orders))
    return kpis.dashboard_summary(orders, curve)


def whole_week_dashboard_from_log(spark, data_dir, out_dir: str | None = None):
    """Merge the log into the order table, then refresh every KPI and chart table.

    The merged table is written first and every KPI reads it back, so the
    fold runs once. Returns the dashboard summary over the merged orders.
    """
    t = Tables(spark, data_dir)
    base = _out(spark, out_dir, "week")
    orders = VersionedTable(spark, base + "/order_events", schemas.ORDER_EVENTS).replace(
        lifecycle.merge_order_lifecycle(t.order_events(), t.order_log())
    )
    pickers, shifts, skills = t.pickers(), t.shifts(), t.skills()
    intervals = VersionedTable(spark, base + "/state_intervals").replace(states.state_intervals(t.picker_states()))
    durations = states.state_durations(intervals)
    curve = VersionedTable(spark, base + "/orders_in_system").replace(wip.orders_in_system(orders))
    tables = {
        "avg_cycle_time": kpis.avg_cycle_time(orders),
        "service_rate": kpis.service_rate(orders),
        "picker_workload": kpis.picker_workload(orders),
        "daily_kpis": kpis.daily_kpis(orders),
        "workload_by_shift_skill": roster.workload_by_shift_skill(orders, pickers, shifts, skills),
        "state_shares": states.state_shares(durations),
        "state_percentages": states.state_percentages(durations),
        "queue_depth": wip.queue_depth(orders),
        "wip_by_shift": wip.wip_by_shift(curve, shifts),
        "shift_load_summary": wip.shift_load_summary(orders, shifts),
        "shift_calendar": calendar.shift_calendar(shifts),
    }
    for name, df in tables.items():
        VersionedTable(spark, f"{base}/{name}").replace(df)
    return kpis.dashboard_summary(orders, curve)


def late_order_risk_model(spark, data_dir):
    """Risk that each open order finishes late, from a model of completed orders."""
    from orderloom.operators import risk

    t = Tables(spark, data_dir)
    return risk.late_order_risk(t.order_events(), t.pickers(), t.shifts())


# Equivalent SQL (DuckDB) of reports over the merged lifecycle.
SUGGEST_ROSTER_ENTRIES_SQL = suggestions.SUGGEST_ROSTER_ENTRIES_SQL.format(orders=lifecycle.MERGE_ORDER_LIFECYCLE_SQL)
LATE_ORDER_STAFFING_SQL = staffing.LATE_ORDER_STAFFING_SQL.format(
    orders=lifecycle.MERGE_ORDER_LIFECYCLE_SQL, intervals=states.STATE_INTERVALS_SQL)
PICK_WAIT_SURVIVAL_SQL = waiting.PICK_WAIT_SURVIVAL_SQL.format(orders=lifecycle.MERGE_ORDER_LIFECYCLE_SQL)
WHOLE_WEEK_DASHBOARD_SQL = kpis.summary_sql_over(lifecycle.MERGE_ORDER_LIFECYCLE_SQL)
