"""Late-order risk: learn from completed orders which open orders will be late.

Features per order: the lead time granted (due - arrival), the queue depth
the order joined (orders waiting for a picker right after its arrival,
itself included), the shift template covering its arrival time of day and
how many rostered pickers that shift has. A logistic regression (Spark ML,
trained with distributed gradient aggregation) is fitted on completed
orders labelled late when they ended after their due time, then scores
the orders that have not ended.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.config import DAY_MINUTES, WIP_BUCKET_MINUTES
from orderloom.functions import time_of_day
from orderloom.operators.wip import running_sums

FEATURES = ["lead_time", "queue_at_arrival", "shift_pickers"]


def order_features(orders: DataFrame, pickers: DataFrame, shifts: DataFrame,
                   day_minutes: float = DAY_MINUTES, bucket_minutes: float | None = WIP_BUCKET_MINUTES) -> DataFrame:
    """One feature row per arrived order, with ``late`` (NULL while unfinished)."""
    a = orders.where(F.col("arrival_time").isNotNull())
    changes = a.select(
        F.inline(F.array(
            F.struct(F.col("order_id"), F.col("arrival_time").alias("t"), F.lit(1).alias("delta")),
            F.struct(F.col("order_id"), F.col("start_pick_time").alias("t"), F.lit(-1).alias("delta")),
        ))
    ).where(F.col("t").isNotNull())
    queue = running_sums(changes, [F.col("t"), F.col("delta").desc()], {"queue_at_arrival": "delta"}, bucket_minutes)
    at_arrival = queue.where(F.col("delta") == 1).select("order_id", "queue_at_arrival")
    staffed = pickers.select("picker_id", "shift_id").distinct().groupBy("shift_id").agg(
        F.count("*").alias("shift_pickers")
    )
    templates = shifts.select("shift_id", F.col("start_time").alias("_s"), F.col("end_time").alias("_e"))
    tod = a.select("order_id", time_of_day("arrival_time", day_minutes).alias("_tod"))
    covering = (
        tod.join(templates, (F.col("_s") <= F.col("_tod")) & (F.col("_tod") < F.col("_e")), "left")
        .groupBy("order_id").agg(F.min("shift_id").alias("shift_id"))
    )
    base = a.select(
        "order_id", "due_date", "end_pick_time",
        (F.col("due_date") - F.col("arrival_time")).alias("lead_time"),
        F.when(F.col("end_pick_time").isNotNull(), (F.col("end_pick_time") > F.col("due_date")).cast("double"))
        .alias("late"),
    )
    return (
        base.join(at_arrival, "order_id", "left")
        .join(covering, "order_id", "left")
        .join(staffed, "shift_id", "left")
        .select(
            "order_id", "due_date", "end_pick_time", "late",
            F.coalesce("lead_time", F.lit(0.0)).alias("lead_time"),
            F.coalesce("queue_at_arrival", F.lit(0)).cast("double").alias("queue_at_arrival"),
            F.coalesce(F.col("shift_id").cast("string"), F.lit("none")).alias("shift"),
            F.coalesce("shift_pickers", F.lit(0)).cast("double").alias("shift_pickers"),
        )
    )


def late_risk_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="shift", outputCol="shift_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["shift_index"], outputCols=["shift_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=FEATURES + ["shift_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="late", maxIter=50, regParam=0.01,
                           standardization=True),
    ])


def train_late_risk(features: DataFrame) -> PipelineModel:
    """Fit the model on completed orders."""
    return late_risk_pipeline().fit(features.where(F.col("late").isNotNull()))


def score_late_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Probability of finishing late for each row of ``features``."""
    scored = model.transform(features)
    return scored.select(
        "order_id", "due_date", "lead_time", "queue_at_arrival", "shift", "shift_pickers",
        vector_to_array("probability")[1].alias("late_probability"),
        (F.col("prediction") == 1.0).alias("predicted_late"),
    )


def late_order_risk(orders: DataFrame, pickers: DataFrame, shifts: DataFrame) -> DataFrame:
    """Risk scores of the open (unfinished) orders, from a model of the completed ones."""
    features = order_features(orders, pickers, shifts)
    model = train_late_risk(features)
    return score_late_risk(model, features.where(F.col("end_pick_time").isNull()))
