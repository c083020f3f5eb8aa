"""The corpus pipeline on made-up documents, odd rows included."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_text_models import sentence

# Names that the stages use for their own columns must not disturb them.
EXTRA = ["score", "label", "kept", "component_id", "lang_pred", "rate", "copies", "copy", "n_tokens", "item_id"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{c} string" for c in EXTRA)
ITEM = " ".join(f"question{i}" for i in range(20))


def row(doc_id, text, lang="aa"):
    return (doc_id, text, lang, None, None, *EXTRA)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(6)
    docs = [row(i, sentence(rng, lang), lang) for i, lang in enumerate(["aa", "aa", "bb"] * 60)]
    toxic = set(range(0, 180, 6))
    for i in toxic:  # invented slurs
        docs[i] = row(i, docs[i][1] + " grukko fwezzap grukkofwez fwezzapko" * 4, docs[i][2])
    docs += [row(300, docs[1][1]), row(301, docs[1][1] + " ba"), row(1, docs[1][1]),      # copies, one with the same id
             row(310, f"{docs[2][1]} {ITEM} {docs[4][1]}", "bb"),                         # repeats a benchmark item
             row(320, None), row(321, ""), row(322, "12 34 !!"), row(None, docs[7][1]), row(330, sentence(rng, "aa", 9000), None)]
    return docs, toxic


def store(spark, folder, docs, labels, items):
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_removes_what_it_should(spark, tmp_path, corpus):
    docs, toxic = corpus
    labels = [(i, None, int(i in toxic)) for i in range(180)] + [(None, None, 1), (2, None, None), (9999, 1, 1)]
    store(spark, tmp_path, docs, labels, [(1, ITEM), (2, None), (None, "")])
    table = spark.read.parquet(f"{tmp_path}/documents.parquet")
    gone = {"toxicity": toxic, "language": {320, 321, 322}, "near_duplicates": {300, 301}, "decontamination": {310}}
    everything = sorted((d[0] for d in docs), key=str)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, table, str(tmp_path))
        assert left.columns == table.columns
        expected = [d for d in everything if d not in gone[name]]
        if name == "near_duplicates":
            expected.remove(1)  # the repeated row
        assert sorted((r.doc_id for r in left.select("doc_id").collect()), key=str) == expected, name
    result = corpus_pipeline.run(spark, str(tmp_path))
    found = result.select("doc_id", "rate", "copy").collect()
    assert set(result.columns) == set(table.columns)
    assert {r.doc_id for r in found} <= set(everything) - set().union(*gone.values())
    assert all(1 <= r["copy"] <= r.rate + 1 for r in found) and len({(r.doc_id, r["copy"]) for r in found}) == len(found)


def test_empty_tables(spark, tmp_path):
    store(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_long_texts_reach_python_in_small_batches(spark, tmp_path, monkeypatch):
    def score(rows, model):
        def oversized(batches):
            for batch in batches:
                scores = pa.array([float(batch.nbytes > 2 * corpus_pipeline.BATCH_BYTES)] * batch.num_rows)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

        return rows.select("doc_id", "text").mapInArrow(oversized, "doc_id long, score double").withColumns(
            {"text": F.lit(""), "_others": F.lit(None).cast(rows.schema["_others"].dataType)})

    monkeypatch.setattr(corpus_pipeline, "score_toxicity", score)
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    store(spark, tmp_path, [], [], [])
    docs = spark.range(0, 60, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 100_000).alias("text"))
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 60
