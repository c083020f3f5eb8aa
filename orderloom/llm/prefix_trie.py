"""How far conversations share their beginnings: a trie over their turns.

Each distinct beginning of a conversation is a node, named by a 128-bit fingerprint of
its turns. Fingerprints, member counts and children come from ordinary groupings. Totals
over whole subtrees are passed upwards by time-forward processing: nodes are sorted with
the deepest first, and each sends its total to its parent through a priority queue that
hands it over when the parent's turn comes, so that a subtree need not fit in memory.

The trie is cut into shards for that. A node's level is the order of magnitude of its
number of members; linked nodes of one level form a shard, whose width is bounded by
MEMBERS_PER_LEVEL. Each level is one pass, and what its topmost nodes send reaches the
levels above. Nodes with a single member end in one leaf and share nothing, so they need
no pass.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import pickle
import tempfile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.stored import stored

ROOT = bytes(16)
MEMBERS_PER_LEVEL = 1000
TURNS_PER_SLICE = 1000   # long conversations are numbered in slices of the turn number
IDS_PER_PIECE = 4096     # ids of one piece of the text that a node's digest covers
QUEUED = 200_000         # messages that a queue holds in memory


def _sixteen_bytes(high: Column, low: Column) -> Column:
    return F.unhex(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def _paths(turns: DataFrame) -> DataFrame:
    """The ``node`` and ``parent`` of every turn, its ``depth`` and the ``bytes`` of its text.

    A node's fingerprint combines the hashes of its turns, each with its depth, by
    exclusive or, so that it can be put together from slices of a long conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.octet_length(text).cast("long").alias("bytes"),
        F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), text, role).alias("b"),
        F.coalesce(F.floor(F.col("turn") / TURNS_PER_SLICE), F.lit(-(2**62))).alias("slice"))
    inside = Window.partitionBy("conv_id", "slice")
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("conv_id", "slice").agg(F.count("*").alias("turns")).select(
        "conv_id", "slice", F.coalesce(F.sum("turns").over(earlier), F.lit(0)).alias("before"))
    placed = rows.withColumn("place", F.row_number().over(inside.orderBy("turn", "a", "b"))).join(
        offsets, ["conv_id", "slice"]).withColumn("depth", F.col("before") + F.col("place")).select(
        "conv_id", "slice", "depth", "bytes", F.xxhash64("depth", "a", "b").alias("high"), F.xxhash64("b", "depth", "a").alias("low"))

    upto = inside.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    whole = placed.groupBy("conv_id", "slice").agg(F.bit_xor("high").alias("h"), F.bit_xor("low").alias("l")).select(
        "conv_id", "slice", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(c) for c in ("h", "l")])
    found = placed.withColumns({"h_inside": F.bit_xor("high").over(upto), "l_inside": F.bit_xor("low").over(upto)}).join(
        whole, ["conv_id", "slice"])
    high, low = F.col("h").bitwiseXOR(F.col("h_inside")), F.col("l").bitwiseXOR(F.col("l_inside"))
    return found.select(
        "conv_id", "depth", "bytes", _sixteen_bytes(high, low).alias("node"),
        _sixteen_bytes(high.bitwiseXOR(F.col("high")), low.bitwiseXOR(F.col("low"))).alias("parent"))


class SpillingQueue:
    """A priority queue that moves its messages to sorted files of its own when it holds too many.

    The files belong to the running task alone and vanish with it; a task that is run
    again starts afresh.
    """

    def __init__(self, most: int = QUEUED):
        self.most, self.heap, self.runs = most, [], []

    def push(self, message: tuple) -> None:
        heapq.heappush(self.heap, message)
        if len(self.heap) > self.most:
            run = tempfile.TemporaryFile()
            for kept in sorted(self.heap):
                pickle.dump(kept, run)
            run.seek(0)
            self.heap = []
            self._next_of(run)

    def _next_of(self, run) -> None:
        try:
            heapq.heappush(self.runs, (pickle.load(run), id(run), run))
        except EOFError:
            run.close()

    def pop_for(self, key: tuple):
        """All messages whose first part is ``key``; none may be left for an earlier key."""
        while True:
            if self.heap and self.heap[0][0] == key:
                yield heapq.heappop(self.heap)
            elif self.runs and self.runs[0][0][0] == key:
                message, _, run = heapq.heappop(self.runs)
                self._next_of(run)
                yield message
            else:
                return


def _pass_upwards(batches):
    """Subtree totals of nodes that come shard by shard, the deepest first."""
    queue = SpillingQueue()
    for batch in batches:
        totals = []
        for shard, depth, node, parent, leaves, saved in zip(*[c.to_pylist() for c in batch.columns]):
            for _, more_leaves, more_saved in queue.pop_for((shard, -depth, node)):
                leaves, saved = leaves + more_leaves, saved + more_saved
            if node != shard:
                queue.push(((shard, 1 - depth, parent), leaves, saved))
            totals.append((leaves, saved))
        leaves, saved = zip(*totals) if totals else ((), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), batch.column(3), pa.array(leaves, pa.int64()), pa.array(saved, pa.int64())],
            ["shard", "node", "parent", "n_leaves", "saved_tokens"])


def _subtree_totals(nodes: DataFrame, paths: DataFrame, conversations: int, members: int) -> DataFrame:
    """``n_leaves`` and ``saved_tokens`` of every node with several members, and of the root."""
    level = F.floor(F.log(F.col("n_convs").cast("double")) / math.log(members) + 1e-9).cast("int")
    shared = nodes.where("n_convs > 1 AND depth > 0").withColumn("level", level)
    # The topmost node of a level on the way to a node names the node's shard.
    tops = paths.join(shared.select("node", "level"), "node").groupBy("conv_id", "level").agg(
        F.min_by("node", "depth").alias("shard"))
    shared = stored(shared.join(tops, ["conv_id", "level"]), "shared_nodes")
    # A node with one member ends in one leaf, and so does one without children.
    sent = stored(
        nodes.where("depth > 0 AND (n_convs = 1 OR n_children = 0)")
        .groupBy(F.when(F.col("n_convs") == 1, F.col("parent")).otherwise(F.col("node")).alias("node"))
        .agg(F.count("*").alias("leaves"), F.lit(0).cast("long").alias("saved")), "leaves")
    totals = None
    for number in range(int(math.log(max(conversations, 2)) / math.log(members) + 1e-9) + 1):
        received = sent.groupBy("node").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        due = shared.where(F.col("level") == number).join(received, "node", "left").select(
            "shard", "depth", "node", "parent", F.coalesce("leaves", F.lit(0)).alias("leaves"),
            (F.coalesce("saved", F.lit(0)) + (F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
        passed = stored(
            due.repartition("shard").sortWithinPartitions("shard", F.desc("depth"), "node")
            .mapInArrow(_pass_upwards, "shard binary, node binary, parent binary, n_leaves long, saved_tokens long"), "subtrees")
        sent = sent.union(passed.where("node = shard").select("parent", "n_leaves", "saved_tokens"))
        done = passed.select("node", "n_leaves", "saved_tokens")
        totals = totals.union(done) if totals else done
    top = sent.where(F.col("node") == F.lit(ROOT)).groupBy("node").agg(F.sum("leaves"), F.sum("saved"))
    return totals.union(top)


def _digests(batches):
    """SHA-256 of the pieces of text of each node, which come in order."""
    current, digest = None, None
    for batch in batches:
        nodes, digests = [], []
        for node, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if node == current:
                digest.update(b",")
            else:
                if current is not None:
                    nodes.append(current)
                    digests.append(digest.hexdigest())
                current, digest = node, hashlib.sha256()
            digest.update(piece.encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
    if current is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def _digests_of_ends(ends: DataFrame) -> DataFrame:
    """Per node, the digest of the comma-joined ids of the conversations that end there.

    Ids are joined piece by piece, so a node where very many conversations end sends
    few rows to the task that takes its digest.
    """
    pieces = ends.groupBy("node", F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids").mapInArrow(
        _digests, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, members: int = MEMBERS_PER_LEVEL) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    Takes ``conv_id`` (whole number), ``turn``, ``role`` and ``text``; other columns are
    ignored. ``conversations`` may name further ``conv_id`` that have no turns. Returns
    ``conv_id`` (the smallest member), ``depth`` (turns in the beginning),
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` of the
    subtree, ``saved_tokens`` (bytes of text that the members need not store or read
    again, over the subtree) and ``ends_sha256`` (digest of the ids, in ascending order,
    of conversations that end here).

    Missing turn numbers come first. Turns with equal numbers come in an order that only
    their content decides, and repeated rows are turns of their own. A missing role or text is empty; rows without a ``conv_id`` take no part.
    Empty tables give an empty result.
    """
    paths = stored(_paths(turns.where("conv_id IS NOT NULL")), "paths")
    ids = paths.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))
    last = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = stored(ids.distinct().join(last, "conv_id", "left").select(
        "conv_id", F.coalesce("node", F.lit(ROOT)).alias("node")), "ends")

    zero = F.lit(0).cast("long")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), zero.alias("depth"), zero.alias("bytes"),
        "conv_id", "n_convs")
    nodes = root.union(paths.groupBy("node").agg(
        F.any_value("parent"), F.any_value("depth"), F.any_value("bytes"), F.min("conv_id"), F.count("*")))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", zero)), "nodes")

    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    totals = _subtree_totals(nodes, paths, ends.count(), members)
    return (
        nodes.join(totals, "node", "left").join(_digests_of_ends(ends), "node", "left").join(parents, "parent", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
            F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", zero).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
    )
