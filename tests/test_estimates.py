"""Queries without an exact SQL statement: sketches and the risk model."""

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from orderloom.operators import kpis, risk
from orderloom.plans import jobs
from orderloom.sources.tables import Tables
from tests.conftest import data_root


def test_cycle_time_percentiles_within_rank_tolerance(spark):
    folder = str(data_root() / "sf0.01")
    got = {r["day"]: r for r in jobs.cycle_time_percentiles(spark, folder).collect()}
    orders = Tables(spark, folder).order_events().where(F.col("end_pick_time").isNotNull())
    per_day = {}
    for r in orders.select(
        F.floor(F.col("end_pick_time") / 960).cast("long").alias("day"),
        (F.col("end_pick_time") - F.col("arrival_time")).alias("c"),
    ).collect():
        per_day.setdefault(r["day"], []).append(r["c"])
    assert set(got) == set(per_day)
    for day, values in per_day.items():
        values.sort()
        n = len(values)
        assert got[day]["completed"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact_rank = math.ceil(q * n)
            allowed = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[day][col]]
            assert ranks, f"day {day} {col} is not one of the day's cycle times"
            assert min(abs(r - exact_rank) for r in ranks) <= allowed


def test_cycle_time_percentiles_small_exact(spark):
    rows = [(str(i), 0.0, 100.0, None, float(i), None) for i in range(1, 101)]
    orders = spark.createDataFrame(rows, "order_id string, arrival_time double, due_date double, "
                                         "start_pick_time double, end_pick_time double, picker_id string")
    r = kpis.cycle_time_percentiles(orders).first()
    assert (r["completed"], r["p50"], r["p90"], r["p99"]) == (100, 50.0, 90.0, 99.0)


def test_late_risk_model_beats_chance_on_held_out_orders(spark):
    t = Tables(spark, str(data_root() / "sf0.01"))
    features = risk.order_features(t.order_events(), t.pickers(), t.shifts()).where(F.col("late").isNotNull())
    train, test = features.randomSplit([0.8, 0.2], seed=11)
    model = risk.train_late_risk(train)
    auc = BinaryClassificationEvaluator(labelCol="late").evaluate(model.transform(test))
    assert auc > 0.75


def test_late_risk_scores_every_open_order(spark):
    folder = str(data_root() / "sf0.001")
    scored = jobs.late_order_risk_model(spark, folder)
    open_orders = Tables(spark, folder).order_events().where(F.col("end_pick_time").isNull()).count()
    rows = scored.collect()
    assert len(rows) == open_orders
    assert all(0.0 <= r["late_probability"] <= 1.0 for r in rows)
