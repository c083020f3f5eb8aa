"""Turn raw documents into a training mixture, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents that go on.
``run`` stores the result of every stage and hands a scan of it to the next one.
All stages but the last return the columns of ``documents``; the last repeats each
document as often as the mixture wants it.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.decontaminate import benchmark_passages
from orderloom.llm.language import identify_language, language_model, sure_language
from orderloom.llm.mixture import mixing_rates
from orderloom.llm.near_duplicates import near_duplicates
from orderloom.llm.stored import stored
from orderloom.llm.toxicity import score_toxicity, toxicity_model
from orderloom.sources.tables import table_path

TOXIC_FROM = 0.7
BATCH_LIMIT, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 * 2**20


def _in_small_batches(stage):
    """Let Spark hand texts to Python in batches of about BATCH_BYTES, unless the session sets a limit of its own.

    By default only rows are counted, and an executor holds several copies of 10,000 texts
    for every task. The limit stays in the session, since a stage's result is computed later.
    """
    @wraps(stage)
    def limited(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        if spark.conf.get(BATCH_LIMIT, None) is None:
            spark.conf.set(BATCH_LIMIT, str(BATCH_BYTES))
        return stage(spark, docs, data_dir)

    return limited


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is not among the rejected ones; rows without an id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def _judged(docs: DataFrame, judge, passes) -> DataFrame:
    """The rows of ``docs`` that pass by what ``judge`` adds to them.

    Other columns than the id and text are packed away meanwhile, so that their names
    can't clash with what is added.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("_others"))
    return judge(packed).where(passes).select(
        *[c if c in ("doc_id", "text") else F.col("_others").getField(c).alias(c) for c in docs.columns])


@_in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that are probably toxic, as learned from the labelled ones."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", F.col("toxic").alias("label"))
    model = toxicity_model(docs, labels)
    return _judged(docs, lambda rows: score_toxicity(rows, model), F.col("score") < TOXIC_FROM)


@_in_small_batches
def drop_unknown_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents without letters, or too mixed to name a language."""
    model = language_model(docs)
    return _judged(docs, lambda rows: identify_language(rows, model), sure_language())


@_in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one row of it where its id repeats.

    Of rows with the same id, the one whose text comes first stays. Rows without an id all stay.
    """
    docs = _without(docs, near_duplicates(docs).where(~F.col("kept")))
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("uses")).where("doc_id IS NOT NULL AND uses > 1")
    first = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(
        F.min_by(F.struct(*docs.columns), F.coalesce("text", F.lit(""))).alias("row"))
    return _without(docs, repeated).union(first.select("row.*"))


@_in_small_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that repeat an item of the benchmark."""
    return _without(docs, benchmark_passages(docs, spark.read.parquet(table_path(data_dir, "benchmark"))))


@_in_small_batches
def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that small language domains get a larger share of tokens.

    Adds the fitted ``rate`` and the number ``copy`` of each repetition, from 1, in place
    of columns with these names. Rows that repeat an id share one rate.
    """
    rates = mixing_rates(docs, docs.withColumn("label", F.col("lang"))).dropDuplicates(["doc_id"]).where("copies > 0")
    rates = rates.select("doc_id", "rate", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    docs = docs.drop("rate", "copy")
    return docs.join(rates, docs.doc_id.eqNullSafe(rates.doc_id)).drop(rates.doc_id)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixture", mix_domains),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents in ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
