"""Storage laws and the exact order-statistic search."""

import tempfile

import pytest
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.operators.common import kth_smallest, lower_median
from orderloom.plans import jobs
from tests.conftest import data_root


@pytest.mark.parametrize("rows_per_bucket", [1, 7, 1000])
def test_kth_smallest_matches_sorting(spark, rows_per_bucket):
    values = [float(v) for v in [5, 3, 3, 9, -2, 7, 7, 7, 0, 12, 4, 4]]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    ordered = sorted(values)
    for k in range(1, len(values) + 1):
        assert kth_smallest(df, "x", k, rows_per_bucket) == ordered[k - 1]
    assert kth_smallest(df, "x", len(values) + 1, rows_per_bucket) is None


def test_lower_median_of_even_count(spark):
    df = spark.createDataFrame([(v,) for v in [10, 2, 8, 4]], "x long")
    assert lower_median(df, "x") == 4


def test_snapshot_written_twice_leaves_one_copy(spark):
    folder = str(data_root() / "sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = jobs.write_snapshot(spark, folder, out_dir=out).count()
    second = jobs.write_snapshot(spark, folder, out_dir=out)
    assert second.count() == first
    assert second.select("order_id").distinct().count() == first


def test_ingesting_the_same_states_twice_changes_nothing(spark):
    folder = str(data_root() / "odd")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    once = sorted(map(tuple, jobs.ingest_picker_states(spark, folder, out_dir=out).collect()))
    twice = sorted(map(tuple, jobs.ingest_picker_states(spark, folder, out_dir=out).collect()))
    assert once == twice
    assert len({r[3] for r in once}) == len(once)


def test_merge_rerun_changes_nothing(spark):
    folder = str(data_root() / "odd")
    merged = jobs.merged_lifecycle(spark, folder)
    from orderloom.operators import lifecycle
    from orderloom.sources.tables import Tables

    again = lifecycle.merge_order_lifecycle(merged, Tables(spark, folder).order_log())
    a = sorted(map(tuple, merged.collect()), key=str)
    b = sorted(map(tuple, again.collect()), key=str)
    assert a == b


def test_ingest_quarantines_invalid_rows(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [
        (1, "a", "arrival", 1.0, 60.0, None),
        (1, "a", "arrival", 1.0, 60.0, None),          # delivered twice
        (2, "a", "Pick_End", 5.0, None, None),         # kind outside the three
        (3, "b", "arrival", 2.0, None, None),          # arrival without due time
        (4, "b", "pick_start", float("nan"), None, "x"),  # NaN time
    ]
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, schemas.ORDER_LOG).coalesce(1).write.parquet(src + "/order_log.parquet")
    clean = jobs.ingest_order_log(spark, src, out_dir=out)
    assert [tuple(r) for r in clean.collect()] == [(1, "a", "arrival", 1.0, 60.0, None)]
    quarantine = spark.read.parquet(out + "/order_log_quarantine/v=000000000001")
    assert sorted(r["reason"] for r in quarantine.collect()) == [
        "arrival without due_date", "missing t", "unknown kind"]
    assert quarantine.where(F.col("seq") == 2).count() == 1
