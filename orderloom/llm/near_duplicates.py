"""Near-duplicate documents by MinHash signatures and an inverted index.

Every document is posted under each (coordinate, value) pair of its signature.
Two documents that agree on at least MATCHES of the COORDINATES must share one
of their COORDINATES - MATCHES + 1 rarest pairs, so only this prefix is merged
and frequent pairs (a licence line, a page footer) are skipped. Documents that
meet in the prefix form a family. Inside a family, signature collisions are
counted, pairs above the threshold are compared on their full shingle sets, and
pairs already known to be connected are skipped.

Texts with equal shingle sets count as one node throughout, so a large group of
copies costs one comparison. A family too large for one task is cut into blocks:
every block meets the family's first block, and only what stays outside the
family's main group then meets all other blocks.

Tables with a row for each node or pair are merged, never broadcast: their files
are so small that Spark would send millions of rows through its driver. Only up to
BROADCAST_NODES nodes are broadcast to find their texts, so that the texts stay where
they are; for more nodes, every text is shuffled once.

A pair at a similarity of 0.75 falls below the threshold with a probability of
about one in 100,000; links that are reported are always exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.components import connected_components
from orderloom.llm.stored import stored
from orderloom.llm.words import shingle_set

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
COORDINATES = 48
MATCHES = 23
BLOCK_SHINGLES = 200_000
BROADCAST_NODES = 100_000

_random = np.random.default_rng(20)
_FACTORS = (_random.integers(0, 2**31, COORDINATES) * 2 + 1).astype(np.uint32)
_OFFSETS = _random.integers(0, 2**32, COORDINATES).astype(np.uint32)
_HASHES_AT_ONCE = 20_000


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of COORDINATES random orders over a shingle set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(COORDINATES, 2**32 - 1, np.uint32)
    for i in range(0, len(short), _HASHES_AT_ONCE):
        np.minimum(low, (short[i : i + _HASHES_AT_ONCE, None] * _FACTORS + _OFFSETS).min(axis=0), out=low)
    return low


def _signatures(batches):
    for batch in batches:
        sizes, keys, signatures = [], [], []
        for text in batch.column("text").to_pylist():
            shingles = shingle_set(text, SHINGLE_WORDS)
            sizes.append(len(shingles))
            digest = xxhash.xxh3_128_intdigest(shingles.tobytes())
            keys.append([(digest >> 64) - 2**63, digest % 2**64 - 2**63] if len(shingles) else None)
            signatures.append(signature(shingles).tolist() if len(shingles) else None)
        longs = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, longs), pa.array(signatures, longs)],
            ["doc_id", "n_shingles", "set_key", "signature"])


def _rare_pairs(nodes: DataFrame) -> DataFrame:
    """The signature pairs (node, pair) of each node's prefix that another node has too."""
    pairs = nodes.select("node", F.posexplode("signature").alias("place", "value")).select(
        "node", (F.shiftleft(F.col("place").cast("long"), 32) + F.col("value")).alias("pair"))
    shared = pairs.groupBy("pair").agg(F.count("*").alias("uses")).where("uses > 1")
    prefix = COORDINATES - MATCHES + 1
    return (
        pairs.join(shared.hint("merge"), "pair").groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("uses", "pair"))).alias("pairs"))
        # Pairs that no other node has come first in the prefix and take up places.
        .withColumn("places", prefix - (COORDINATES - F.size("pairs")))
        .where("places > 0")
        .select("node", F.explode(F.slice("pairs", F.lit(1), F.col("places"))).alias("p"))
        .select("node", "p.pair")
    )


def _link_family(nodes, groups, probes, sets) -> list[tuple[int, int]]:
    """Edges that join the groups of linked texts; only rows in ``probes`` look for partners."""
    signatures = np.array([signature(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    groups, edges = groups.copy(), []
    for i in np.flatnonzero(probes):
        others = np.flatnonzero(groups != groups[i])
        others = others[(signatures[others] == signatures[i]).sum(axis=1) >= MATCHES]
        if not len(others):
            continue
        start, end = np.searchsorted(values, sets[i], "left"), np.searchsorted(values, sets[i], "right")
        spans = end - start
        at = np.repeat(start - np.concatenate(([0], np.cumsum(spans)[:-1])), spans) + np.arange(spans.sum())
        common = np.bincount(owners[at], minlength=len(sets))[others]
        linked = others[100 * common >= SIMILARITY_PERCENT * (sizes[others] + sizes[i] - common)]
        edges += [(int(nodes[i]), int(nodes[j])) for j in linked]
        groups[np.isin(groups, groups[linked])] = groups[i]
    return edges


def _link_block(block: pd.DataFrame) -> pd.DataFrame:
    edges = []
    for _, family in block.sort_values("probe", ascending=False).drop_duplicates(["node", "text"]).groupby("family"):
        if len(family) > 1:
            sets = [shingle_set(text, SHINGLE_WORDS) for text in family.text]
            edges += _link_family(family.node.to_numpy(), family["group"].to_numpy(), family.probe.to_numpy(), sets)
    return pd.DataFrame(edges, columns=["a", "b"], dtype="int64")


def _block(probe: bool, *keys) -> Column:
    return F.struct(F.xxhash64(*keys).alias("block"), F.lit(probe).alias("probe"))


def _links(nodes: DataFrame, blocks: Column, texts: DataFrame) -> DataFrame:
    """Exact links within the ``blocks`` (block, probe) of each of ``nodes`` (node, family, group, ...).

    Texts are joined before a node is repeated for its blocks. Spark judges a table
    by its files and would broadcast the repeated rows, which can be many times larger.
    """
    nodes = nodes.hint("merge" if nodes.count() > BROADCAST_NODES else "broadcast")
    return stored(
        nodes.join(texts.select(F.col("doc_id").alias("node"), "text"), "node")
        .select("node", "family", "group", "text", F.inline(blocks))
        .groupBy("block").applyInPandas(_link_block, "a long, b long"), "links")


def _outside(large: DataFrame, groups: DataFrame) -> DataFrame:
    """Nodes of the large families of which some are outside the main group, dealt to blocks for those."""
    large = large.join(groups.hint("merge"), "node", "left").withColumn("group", F.coalesce("component", "node"))
    main = large.groupBy("family", "group").agg(F.count("*").alias("size")).groupBy("family").agg(
        F.max_by("group", "size").alias("main"))
    large = large.join(main, "family").withColumn("outside", F.col("group") != F.col("main"))
    probes = large.where("outside").groupBy("family").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("probe_blocks"))
    return stored(large.join(probes, "family").withColumn(
        "probe_part", F.pmod(F.xxhash64("node", F.lit(1)), F.col("probe_blocks"))), "outside")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of 0.75 or more.

    Takes ``doc_id`` (whole number) and ``text``; other columns are ignored.
    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id reachable over links) and ``kept`` (whether the document is
    the one that stands for its group).

    A missing text or one without words has no shingles and no links. A row
    without an id is kept, with a NULL component. Rows that repeat an id are one
    node: each is returned with the component of the id, and their texts link
    it like any other. An empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(texts.mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_key array<long>, signature array<long>"), "signatures")

    keyed = signed.where("set_key IS NOT NULL AND doc_id IS NOT NULL").select(
        "doc_id", F.col("set_key")[0].alias("k0"), F.col("set_key")[1].alias("k1"), "n_shingles", "signature")
    copies = keyed.groupBy("k0", "k1").agg(F.min("doc_id").alias("node"))
    member = stored(keyed.join(copies.hint("merge"), ["k0", "k1"]).select(
        "doc_id", "node", "n_shingles", F.when(F.col("doc_id") == F.col("node"), F.col("signature")).alias("signature")), "nodes")
    nodes = member.where("doc_id = node").select("node", "n_shingles", "signature")
    # An id belongs to the node of each of its texts, and so links them where they differ.
    copied = member.where("doc_id <> node").select(F.col("node").alias("a"), F.col("doc_id").alias("b"))

    pairs = stored(_rare_pairs(nodes), "pairs")
    first = pairs.groupBy("pair").agg(F.min("node").alias("first")).hint("merge")
    families = connected_components(pairs.join(first, "pair").select(F.col("node").alias("a"), F.col("first").alias("b")))
    families = families.union(families.select("component", "component").distinct())
    sized = stored(families.hint("merge").join(nodes.select("node", "n_shingles"), "node").select(
        "node", F.col("component").alias("family"), "n_shingles"), "families")
    weights = sized.groupBy("family").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    shingles = sized.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    members = stored(
        sized.join(weights, "family")
        .withColumn("part", F.pmod(F.xxhash64("node"), F.col("blocks"))), "members")

    everywhere = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    meets = F.when(F.col("part") == 0, everywhere).otherwise(F.array("part"))
    # Small families share blocks; those of a large family have blocks of their own.
    shared_block = F.pmod(F.xxhash64("family"), F.lit(1 + shingles // BLOCK_SHINGLES))
    links = _links(
        members.withColumn("group", F.col("node")),
        F.when(F.col("blocks") == 1, F.array(F.struct(shared_block.alias("block"), F.lit(True).alias("probe"))))
        .otherwise(F.transform(meets, lambda part: _block(True, "family", part))), texts).union(copied)
    groups = connected_components(links)

    large = members.where("blocks > 1")
    if not large.isEmpty():
        large = _outside(large, groups)
    if not large.isEmpty():
        asked = F.transform(
            F.sequence(F.lit(0).cast("long"), F.col("probe_blocks") - 1), lambda part: _block(False, "family", "part", part))
        asking = F.transform(everywhere, lambda part: _block(True, "family", part, "probe_part"))
        links = links.union(_links(large, F.when(F.col("outside"), F.concat(asked, asking)).otherwise(asked), texts))
        groups = connected_components(links)

    return signed.select("doc_id", "n_shingles").join(
        groups.hint("merge").withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.lit(True)).alias("kept"))
