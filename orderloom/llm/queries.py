"""Jobs over the stored text and vector tables: job(spark, data_dir) returns a DataFrame.

Each job reads ``<data_dir>/<table>.parquet``, applies one operator with its
production settings to the whole table and returns the operator's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.centroids import cluster_vectors
from orderloom.llm.decontaminate import benchmark_passages
from orderloom.llm.language import identify_language, language_model
from orderloom.llm.language_model import score_texts
from orderloom.llm.main_text import extract_main_text
from orderloom.llm.mixture import mixing_rates
from orderloom.llm.near_duplicates import near_duplicates
from orderloom.llm.nearest import nearest_vectors
from orderloom.llm.quality import quality_model, score_quality
from orderloom.llm.stored import fold
from orderloom.llm.toxicity import score_toxicity, toxicity_model
from orderloom.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls
from orderloom.llm.warc import assemble_captures, base32_sha1, read_records, write_warc
from orderloom.sources.store import new_output_dir
from orderloom.sources.tables import table_path

TOXIC_FROM, GOOD_FROM = 0.7, 0.3  # scores from which a document counts as toxic, or as good text
SITE_RULES = [
    Rule(BLOCK, "net"), Rule(ALLOW, "example.net", "/en/"), Rule(BLOCK, "example.com", "/de/"), Rule(ALLOW, "org", "/fr/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat each other, and the one to keep of each group."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def corpus_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a model of the corpus, a fifth of it held out."""
    documents = _table(spark, data_dir, "documents")
    held_out = fold("doc_id", 5) == 1
    return score_texts(documents, documents.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from two thirds of the labelled ones."""
    documents = _table(spark, data_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    model = toxicity_model(documents, _labels(spark, data_dir, "toxic").where(~held_out))
    return score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is good text, learned from four fifths of the labelled ones."""
    documents = _table(spark, data_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    model = quality_model(documents.where(~held_out), _labels(spark, data_dir, "quality").where(~held_out))
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document's text, learned from three quarters of the documents."""
    documents = _table(spark, data_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    model = language_model(documents.where(~held_out))
    return identify_language(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document so that small language domains get a larger share of tokens."""
    documents = _table(spark, data_dir, "documents")
    return mixing_rates(documents, documents.withColumn("label", F.col("lang")))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl each page, by the site rules and a classifier that extends them."""
    return judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), SITE_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as WARC records, read the archive back and list its captures."""
    path = new_output_dir(spark, "warc")
    write_warc(_table(spark, data_dir, "pages").select(
        F.col("page_id").alias("capture_id"), "url", F.col("html").alias("payload")), path)
    captures = assemble_captures(read_records(spark, path))
    revisit = F.col("response.record_type") == "revisit"
    length = F.regexp_extract(F.col("metadata.block").cast("string"), r"payload-length: (\d+)", 1).cast("long")
    return captures.select(
        _capture_id("record_id").alias("page_id"),
        F.when(revisit, length).otherwise(F.octet_length("response.payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.substring_index("response.payload_digest", ":", -1))
        .otherwise(base32_sha1(F.col("response.payload"))).alias("payload_digest"),
        F.col("response.record_type").alias("record_type"), _capture_id("response.refers_to").alias("refers_to"),
        "request", "metadata")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most similar vectors of every twentieth one."""
    return nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vectors of 64 components in 40 clusters, after five rounds of k-means."""
    return cluster_vectors(_table(spark, data_dir, "embeddings"), clusters=40, rounds=5, dimensions=64, seed=2)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of each web page as plain text."""
    return extract_main_text(_table(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents repeat items of the benchmark that a model will be tested on."""
    return benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def _capture_id(column: str):
    return F.regexp_extract(column, r"urn:capture:(-?\d+):", 1).try_cast("long")


def _labels(spark: SparkSession, data_dir: str, mark: str) -> DataFrame:
    """One of the marks of the labelled documents, as ``label``."""
    return _table(spark, data_dir, "labels").select("doc_id", F.col(mark).alias("label"))
