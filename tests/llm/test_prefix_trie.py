"""The trie over small made-up conversations, against one built with Python dictionaries."""

import hashlib
import random

from orderloom.llm.prefix_trie import SpillingQueue, prefix_trie


def plain_trie(conversations):
    """The trie of {conv_id: [(role, text), ...]}, one dictionary entry for each beginning."""
    members, children = {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)

    def totals(path):
        below = [totals(c) for c in children.get(path, [])]
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        return sum(leaves for leaves, _ in below) or 1, own + sum(saved for _, saved in below)

    rows = set()
    for path, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        rows.add((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children.get(path, [])),
                  *totals(path), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_same_trie_as_with_dictionaries(spark):
    rng = random.Random(4)
    conversations = {c: [(rng.choice("ab"), rng.choice(["x", "é" * 9, ""])) for _ in range(rng.randrange(9))] for c in range(300)}
    conversations |= {1000 + c: [("a", "same"), ("b", "same")] for c in range(200)}     # many equal ones
    conversations |= {5000: [("a", "same")] * 2500, 5001: [("a", "same")] * 2400 + [("b", "x")], 5002: []}
    rows = [(c, n, role, text or None, 1) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(
        [(c, n or None, *rest) for c, n, *rest in rows] + [(None, 1, "a", "x", 1)],
        "conv_id long, turn long, role string, text string, depth int").repartition(7)
    named = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    expected = plain_trie({c: turns for c, turns in conversations.items() if c < 5000})
    short = table.where("conv_id < 5000 OR conv_id IS NULL")
    for members in (4, 1000):
        assert {tuple(r) for r in prefix_trie(short, named.where("conv_id < 5000"), members).collect()} == expected
    long = prefix_trie(table.where("conv_id >= 5000"), named.where("conv_id >= 5000")).orderBy("depth", "conv_id").collect()
    assert len(long) == 2502 and tuple(long[0])[:7] == (5000, 0, None, 3, 1, 2, 2400 * 4)
    assert tuple(long[2400])[:7] == (5000, 2400, 5000, 2, 2, 2, 4)


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(table).count() == 0
    only = prefix_trie(table, spark.createDataFrame([(12,), (3,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,12").hexdigest())]


def test_queue_spills_in_order():
    queue, rng = SpillingQueue(most=5), random.Random(1)
    keys = [rng.randrange(10) for _ in range(100)]
    for n, key in enumerate(keys):
        queue.push((key, n))
    assert len(queue.heap) <= 5 and queue.runs
    for key in range(10):
        assert sorted(n for _, n in queue.pop_for(key)) == [n for n, k in enumerate(keys) if k == key]
