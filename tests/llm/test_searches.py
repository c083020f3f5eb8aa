"""Archives, URL rules, vector search and benchmark passages on small made-up rows."""

import base64
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from orderloom.llm import warc
from orderloom.llm.decontaminate import benchmark_passages
from orderloom.llm.nearest import nearest_vectors
from orderloom.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls


def test_archive_round_trip(spark, scratch_dir):
    pages = [(3, "http://a.b/c d", "same"), (1, "http://x\r\nWARC-Type: y", "same"), (2, None, None), (7, "u", ""),
             (8, "u", "WARC/1.1\r\n\r\n\r\nContent-Length: 5\r\n\r\n é\n\n"), (9, "u", "x" * 100_000), (9, "u", "x" * 100_000)]
    warc.write_warc(spark.createDataFrame(pages, "capture_id long, url string, payload string"), scratch_dir + "/warc")
    found = warc.assemble_captures(warc.read_records(spark, scratch_dir + "/warc")).collect()
    assert len(found) == 6  # the page given twice is one capture
    texts, first = {p[0]: (p[2] or "").encode() for p in pages}, {"same": 1, "": 2}
    for r in found:
        page = int(r.record_id.split(":")[2])
        digest = base64.b32encode(hashlib.sha1(texts[page]).digest()).decode()
        assert r.response.payload_digest == "sha1:" + digest
        assert r.request.block.startswith(b"GET ") and f"payload-length: {len(texts[page])}".encode() in r.metadata.block
        origin = first.get(texts[page].decode(), page)
        assert r.response.record_type == ("response" if origin == page else "revisit")
        assert bytes(r.response.payload) == (texts[page] if origin == page else b"")
        assert origin == page or f":{origin}:" in r.response.refers_to


def test_url_rules_and_classifier(spark):
    rules = [Rule(BLOCK, "net"), Rule(ALLOW, "good.net", "/en/"), Rule(BLOCK, "a.com", "/x")]
    urls = {
        "http://A.Good.net/en/1?q": ("a.good.net", "/en/1", "good.net/en/", ALLOW), "http://good.net": ("good.net", "", None, None),
        "https://sub.a.com/xy#z": ("sub.a.com", "/xy", "a.com/x", BLOCK), "http://ba.com/x": ("ba.com", "/x", None, None),
        "nothing": ("", "", None, None), None: ("", "", None, None), "://h.net/": ("h.net", "/", "net/", BLOCK),
    }
    rows = spark.createDataFrame([(u, "old") for u in [*urls, None]], "url string, verdict string")
    for labelled in (None, spark.createDataFrame([], "url string, label int")):
        found = judge_urls(rows, rules, labelled).collect()
        assert len(found) == 8
        for r in found:
            host, path, rule, verdict = urls[r.url]
            assert (r.host, r.path, r.rule) == (host, path, rule)
            assert r.verdict == verdict or verdict is None and r.verdict in (ALLOW, BLOCK)
    labelled = spark.createDataFrame([(f"http://s{i}.org/{'casino' if i % 2 else 'school'}/{i}", i % 2) for i in range(80)], "url string, label int")
    asked = spark.createDataFrame([("http://new.org/casino/x",), ("http://new.org/school/x",)], "url string")
    assert [r.verdict for r in judge_urls(asked, rules, labelled).orderBy("url").collect()] == [BLOCK, ALLOW]


def test_nearest_vectors_find_what_brute_force_finds(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((600, 16)) * rng.uniform(0.5, 2, (600, 1))
    vectors[100:160] = 2 * vectors[100]  # equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1010, [0.0] * 16), (1020, [float("nan")] * 16), (1030, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors(table, F.col("vec_id") % 10 == 0, 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 600, 10):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(600), -scores))[:5]) & set(found[q]))
    assert set(found) == set(range(0, 600, 10)) and hits >= 0.9 * 300
    others = np.delete(np.arange(600), 100)
    assert found[100] == others[np.lexsort((others, -(vectors @ vectors[100])[others]))[:5]].tolist()
    assert nearest_vectors(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_benchmark_passages(spark):
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(3000)}"
    items = [[word() for _ in range(rng.randrange(15, 50))] for _ in range(30)]
    docs, expected = [], set()
    for i in range(120):
        text = [word() for _ in range(rng.randrange(0, 400))]
        if i % 3 == 0:
            item = rng.randrange(30)
            leak = list(items[item])
            if i % 2:
                leak[len(leak) // 2] = "Changed"
            at = rng.randrange(len(text) + 1)
            text[at:at] = [w.upper() + "," for w in leak]
            expected.add((i, item, at))
        docs.append((i, " ".join(text)))
    docs += [(500, None), (501, ""), (502, "the " * 2000), (None, " ".join(items[0]))]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(99, None), (98, "too short")], "item_id long, text string")
    found = benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found if r.doc_id is not None} == expected
    assert all(r.edits <= 1 for r in found) and len(found) == len(expected) + 1
    assert benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), benchmark.limit(0)).count() == 0


def test_benchmark_passages_with_a_quarter_of_the_words_edited(spark):
    """Made-up copies with words replaced, left out or added at random places."""
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(3000)}"
    items = [[word() for _ in range(size)] for size in range(12, 61)]
    docs = []
    for i in range(20 * len(items)):
        copy = list(items[i % len(items)])
        for _ in range(rng.randrange(len(copy) // 4 + 1) if i % 2 else len(copy) // 4):
            at = rng.randrange(len(copy))
            copy[at : at + rng.randrange(2)] = [word()] * rng.randrange(2)
        before = [word() for _ in range(rng.randrange(30))]
        docs.append((i, " ".join(before + copy + [word() for _ in range(rng.randrange(30))])))
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i % len(items)) for i in range(len(docs))]
    assert all(r.edits <= len(items[r.item_id]) // 4 for r in found)


def test_short_benchmark_items(spark):
    items = ["yes", "Who wrote", "how old is", "where is the moon", "which of the five is not a river here"]
    docs = ["yes yes, no", "he said who wrote it", "how very old is", "see: where was the moon", "which of the six is not a river there", "who is the"]
    benchmark = spark.createDataFrame(list(enumerate([*items, "", "?!"])), "item_id long, text string")
    found = benchmark_passages(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, r.edits) for r in found) == [
        (0, 0, 0, 0), (0, 0, 1, 0), (1, 1, 2, 0), (3, 3, 1, 1), (4, 4, 0, 2)]


def test_repeated_vectors_take_no_places(spark):
    rows = [(0, [1.0, 0.0])] + 3 * [(1, [9.0, 0.0])] + 30 * [(2, [8.0, 0.0])] + [(i, [8.0, 0.0]) for i in (3, 4)] + [(5, [7.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") == 0, 5).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in found] == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]


def test_benchmark_passages_equal_a_comparison_of_every_text_with_every_item(spark):
    """Few different words, so that many texts come near an item by chance."""
    rng = random.Random(8)
    some = lambda size: [rng.choice("abcdefghijkl") for _ in range(size)]
    items, docs = [some(size) for size in range(1, 25)], [some(rng.randrange(60)) for _ in range(150)]
    for i in range(0, 150, 2):
        copy = list(rng.choice(items))
        copy[rng.randrange(len(copy))] = "z"
        docs[i][5:5] = copy

    def fewest_edits(item, text):
        costs = [0] * (len(text) + 1)
        for i, word in enumerate(item, 1):
            row = [i]
            for j, other in enumerate(text, 1):
                row.append(min(costs[j - 1] + (word != other), costs[j] + 1, row[-1] + 1))
            costs = row
        return min(costs)

    edits = {(d, i): fewest_edits(item, text) for d, text in enumerate(docs) for i, item in enumerate(items)}
    expected = {pair for pair, n in edits.items() if n <= len(items[pair[1]]) // 4}
    tables = [spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], schema)
              for rows, schema in ((docs, "doc_id long, text string"), (items, "item_id long, text string"))]
    rows = benchmark_passages(*tables).collect()
    found = {(r.doc_id, r.item_id) for r in rows}
    assert found <= expected and {pair for pair in expected if edits[pair] == 0} <= found
    assert len(found) >= 0.98 * len(expected)
    assert all(r.edits >= edits[r.doc_id, r.item_id] for r in rows)
