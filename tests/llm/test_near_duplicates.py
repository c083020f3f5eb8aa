import random

import pytest

from orderloom.llm import components
from orderloom.llm import near_duplicates as nd


def brute_force(rows):
    """Component and shingle count of every document by comparing all pairs."""
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                linked = sets[a] and sets[b] and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common)
                if linked and group[b] < group[a]:
                    group[a], changed = group[b], True
    return {(d, len(sets[d]), group[d], group[d] == d) for d in sets}


def made_up_documents():
    """Made-up texts: a large family of edited copies, small families, short and odd texts."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    rows, base = [], [rng.choice(words) for _ in range(120)]
    for i in range(60):
        text = list(base)
        for _ in range(rng.choice([0, 1, 2, 3, 5, 8])):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((i, " ".join(text)))
    for i in range(60, 100, 2):
        text = [rng.choice(words) for _ in range(rng.randrange(6, 80))]
        rows += [(i, " ".join(text)), (i + 1, " ".join([*text[:-1], "other"]))]
    rows += [(200, None), (201, ""), (202, " \t\n"), (203, "One two"), (204, "one\ttwo "), (205, "one two three"),
             (206, "É é"), (207, "é é"), (208, "x " * 5000), (209, "x " * 90)]
    return rows


def result(spark, rows, schema="doc_id long, text string"):
    return {tuple(r) for r in nd.near_duplicates(spark.createDataFrame(rows, schema)).collect()}


def test_groups_equal_brute_force(spark):
    rows = made_up_documents()
    assert result(spark, rows) == brute_force(rows)


def test_families_cut_into_blocks_give_the_same_groups(spark, monkeypatch):
    rows = made_up_documents()
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", 900)
    assert result(spark, rows) == brute_force(rows)


def plans(spark, monkeypatch, module, call):
    """The physical plans of what ``call`` stores, by label."""
    found, store = [], module.stored

    def spy(df, label):
        found.append((label, df._jdf.queryExecution().executedPlan().toString()))
        return store(df, label)

    monkeypatch.setattr(module, "stored", spy)
    call()
    return found


def test_nodes_are_repeated_for_their_blocks_after_the_join_with_texts(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", 900)
    found = plans(spark, monkeypatch, nd, lambda: result(spark, made_up_documents()))
    links = [plan for label, plan in found if label == "links"]
    assert len(links) == 2
    assert all(plan.index("Generate") < plan.index("Join") for plan in links)


def test_many_nodes_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(nd, "BROADCAST_NODES", 10)
    found = plans(spark, monkeypatch, nd, lambda: result(spark, made_up_documents()))
    assert not any("BroadcastExchange" in plan for label, plan in found if label == "links")


def test_texts_stay_in_place_for_few_nodes(spark, monkeypatch):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        found = plans(spark, monkeypatch, nd, lambda: result(spark, made_up_documents()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    links = [plan for label, plan in found if label == "links"]
    assert links and all("BroadcastExchange" in plan and "SortMergeJoin" not in plan for plan in links)


def test_components_are_found_in_few_passes(spark, monkeypatch):
    edges = spark.range(0, 2000, 1, 8).selectExpr("id AS a", "id + 1 AS b")
    found = plans(spark, monkeypatch, components, lambda: components.connected_components(edges))
    assert len(found) <= 6


def test_components_are_found_without_broadcasts(spark, monkeypatch):
    edges = spark.createDataFrame([(i, i + 1) for i in range(9)], "a long, b long")
    found = plans(spark, monkeypatch, components, lambda: components.connected_components(edges))
    assert len(found) > 2 and not any("BroadcastExchange" in plan for _, plan in found)


def test_odd_rows(spark):
    assert result(spark, []) == set()
    rows = [(None, "a b c", "x"), (5, "a b c", None), (5, "a b c", "y"), (4, "a b c", "z"), (9, None, None)]
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(None, 1, None, True), (5, 1, 4, False), (5, 1, 4, False), (4, 1, 4, True), (9, 0, 9, True)], key=str)


def test_texts_under_one_id_join_their_groups(spark):
    rows = [(5, "a b c"), (5, "x y z"), (7, "a b c"), (3, "x y z"), (8, "other")]
    assert result(spark, rows) == {(5, 1, 3, False), (7, 1, 3, False), (3, 1, 3, True), (8, 1, 8, True)}


@pytest.mark.parametrize("edges, expected", [
    ([(i, i + 1) for i in range(30)], {(i, 0) for i in range(1, 31)}),
    ([(1, 1)], set()),
    ([(5, 3), (3, 5), (5, 9), (2, 1)], {(5, 3), (9, 3), (2, 1)}),
])
def test_connected_components(spark, edges, expected):
    from orderloom.llm.components import connected_components

    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == expected
