"""The prefix trie of a corpus of conversations: which beginnings they share, and what that saves.

Every distinct beginning is a node. Most of them belong to a single conversation, and a
count-min sketch of all beginnings' digests finds these cheaply: it never counts too few, so
an estimate of one is a proof. Whatever follows such a beginning is described where it lies;
only beginnings that may be shared are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestkit.llm.storage import written
from harvestkit.session import ship_package

_SLICE = 1 << 16     # cells of the sketch that are merged together
_WORD = r"[^\x20\x09-\x0D]+"
_NODE = ["a", "b"]   # a digest's two halves


def _running(rows: DataFrame, key: str, order: list[Column], columns: list[str], total=F.sum, add=Column.__add__) -> DataFrame:
    """Replace ``columns`` by their total over the row and all rows before it under the same
    ``key``. Totals are taken by ``block`` first, so a key with very many rows is spread."""
    inside = Window.partitionBy(key, "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(key, "block").agg(*[total(c).alias(c) for c in columns])
              .select(key, "block", *[F.coalesce(total(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in columns]))
    return (rows.join(before, [key, "block"])
            .withColumns({c: add(total(c).over(inside), F.col(f"{c}_before")) for c in columns})
            .drop(*[f"{c}_before" for c in columns]))


def conversation_prefixes(turns: DataFrame, conversations: DataFrame, block_turns: int) -> DataFrame:
    """Every beginning of every conversation, the empty one included.

    Gives ``conv_id``, ``depth``, the digest (``a``, ``b``) of the beginning and that of the
    one before it (``parent_a``, ``parent_b``), the ``words`` of its last turn, and ``whole``:
    whether the conversation ends there.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("depth"), F.col("turn").cast("long").alias("turn"), F.xxhash64(role, text).alias("a"),
        F.xxhash64(text, role).alias("b"), F.regexp_count(text, F.lit(_WORD)).cast("long").alias("words"))
    roots = conversations.where("conv_id is not null").select("conv_id").distinct().select(
        "conv_id", F.lit(0).alias("depth"), *[F.lit(None).cast("long").alias(c) for c in ("turn", "a", "b")], F.lit(0).cast("long").alias("words"))
    # The root and turns without a number come first.
    block = F.coalesce(F.floor(F.col("turn") / block_turns), F.lit(-1 << 62))
    rows = written(rows.unionByName(roots).withColumn("block", block).withColumn("root", F.col("depth") == 0), "trie-turns")
    order = [F.desc("root"), F.asc_nulls_first("turn"), F.asc("a"), F.asc("b")]
    # A turn's hash depends on its depth, so the exclusive-or of all hashes up to a turn
    # depends on their order.
    rows = written(_running(rows, "conv_id", order, ["depth"])
                   .withColumns({c: F.xxhash64("depth", c) for c in _NODE} | {f"own_{c}": F.xxhash64("depth", c) for c in _NODE}), "trie-depths")
    last = rows.groupBy("conv_id").agg(F.max("depth").alias("last"))
    return (_running(rows, "conv_id", [F.asc("depth")], _NODE, F.bit_xor, Column.bitwiseXOR).join(last, "conv_id")
            .select("conv_id", "depth", *_NODE, *[F.col(c).bitwiseXOR(F.col(f"own_{c}")).alias(f"parent_{c}") for c in _NODE],
                    "words", (F.col("depth") == F.col("last")).alias("whole")))


def _single_cells(prefixes: DataFrame, cells: int) -> np.ndarray:
    """A count-min sketch of the digests with two rows of ``cells`` counters, as bits: whether
    a counter is one at most. Counters stop at two."""

    def count(batches):
        seen = np.zeros((2, cells), np.uint8)
        for batch in batches:
            for row, digests in enumerate(batch.columns):
                cell, times = np.unique(digests.to_numpy() & (cells - 1), return_counts=True)
                seen[row, cell] = np.minimum(seen[row, cell] + np.minimum(times, 2), 2)
        slices = seen.reshape(-1, min(cells, _SLICE))
        used = np.flatnonzero(slices.any(axis=1))
        for at in used.tolist():
            yield pa.record_batch([pa.array([at]), pa.array([slices[at].tobytes()], pa.binary())], ["slice", "counts"])

    def merge(batches):
        merged = {}
        for batch in batches:
            for at, counts in zip(*(c.to_pylist() for c in batch.columns)):
                merged[at] = np.minimum(merged.get(at, 0) + np.frombuffer(counts, np.uint8), 2)
        for at, counts in merged.items():
            yield pa.record_batch([pa.array([at]), pa.array([np.packbits(counts < 2).tobytes()], pa.binary())], ["slice", "bits"])

    single = np.zeros((2 * cells // min(cells, _SLICE), min(cells, _SLICE) // 8), np.uint8)
    for row in (prefixes.select(*_NODE).mapInArrow(count, "slice long, counts binary")
                .repartition("slice").mapInArrow(merge, "slice long, bits binary").collect()):
        single[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return single.reshape(2, -1)


def _screened(prefixes: DataFrame, single, proven: bool) -> DataFrame:
    """The prefixes whose parent is proven (or not) to belong to one conversation."""

    def screen(batches):
        for batch in batches:
            alone = np.zeros(batch.num_rows, bool)
            for row, name in enumerate(("parent_a", "parent_b")):
                cell = batch.column(name).to_numpy() & (single.value.shape[1] * 8 - 1)
                alone |= (single.value[row, cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
            alone &= batch.column("depth").to_numpy() > 0
            yield batch.filter(pa.array(alone == proven))

    return prefixes.mapInArrow(screen, prefixes.schema)


def _hashed_ids(members: DataFrame) -> DataFrame:
    """``ends_sha256`` per node: the hash of its members' ids, ascending and joined by commas.
    The ids of a large node are joined in many tasks, and hashed as a stream."""

    def join(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b, ids = (c.to_numpy() for c in batch.columns)
            heads = np.flatnonzero((np.diff(a, prepend=a[0]) != 0) | (np.diff(b, prepend=b[0]) != 0))
            cuts = [0, *heads.tolist(), len(ids)]
            joined = [",".join(map(str, ids[i:j].tolist())) for i, j in zip(cuts, cuts[1:])]
            yield pa.record_batch([pa.array(c[cuts[:-1]]) for c in (a, b, ids)] + [pa.array(joined, pa.string())], ["a", "b", "conv_id", "ids"])

    def digest(batches):
        parts = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for (a, b), rows in groupby(parts, key=lambda row: row[:2]):
            sha, comma = hashlib.sha256(), b""
            for *_, ids in rows:
                sha.update(comma + ids.encode())
                comma = b","
            yield pa.record_batch([pa.array([a]), pa.array([b]), pa.array([sha.hexdigest()])], ["a", "b", "ends_sha256"])

    order = [*_NODE, "conv_id"]
    return (members.select(order).repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(join, "a long, b long, conv_id long, ids string")
            .repartition(*_NODE).sortWithinPartitions(*order).mapInArrow(digest, "a long, b long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most_cells: int = 1 << 26, block_turns: int = 1000) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns
    are ordered by ``turn``, those without a number first; turns that share a number follow in
    an order that depends on their content alone, and repeated rows count each. Null roles
    and texts are empty. Rows without a ``conv_id`` belong to no conversation. ``conversations``
    lists the ids of all conversations, for those without turns; by default they are those in
    ``turns``. An empty table has no beginnings.

    Gives the smallest ``conv_id`` that starts this way, ``depth`` (its turns),
    ``parent_conv_id`` (that of the beginning one turn shorter), ``n_convs``, ``n_children``,
    ``n_leaves`` (childless ones below it, or itself), ``saved_tokens`` (words that need
    no second reading if shared turns are read once, below it and itself), and ``ends_sha256``
    of the ids of those that end here.

    The sketch has four counters for each beginning, up to ``most_cells`` in a row, and takes a
    quarter of a byte for each on the driver. Beyond that it proves less, and more is grouped.
    A conversation is spread over tasks by blocks of ``block_turns`` turn numbers.
    """
    spark = turns.sparkSession
    ship_package(spark)
    prefixes = written(conversation_prefixes(turns, turns if conversations is None else conversations, block_turns), "conversation-prefixes")
    cells = min(most_cells, 1 << max(12, (4 * prefixes.count()).bit_length()))
    single = spark.sparkContext.broadcast(_single_cells(prefixes, cells))

    # What follows a single conversation's beginning is single, too.
    is_end = F.when(F.col("whole"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(F.sha2(F.lit(""), 256))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    tails = _screened(prefixes, single, proven=True).select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), one.alias("n_convs"), F.when(F.col("whole"), none).otherwise(one).alias("n_children"),
        one.alias("n_leaves"), none.alias("saved_tokens"), is_end.alias("ends_sha256"))

    members = written(_screened(prefixes, single, proven=False), "shared-prefixes")
    nodes = written(members.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("whole").alias("n_ends"),
        *[F.max(c).alias(c) for c in ("depth", "words", "parent_a", "parent_b")]), "trie-nodes")
    parents = nodes.where("n_convs > 1").select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("shared_parent"))
    nodes = written(nodes.join(parents, ["parent_a", "parent_b"], "left"), "trie-nodes")

    # Each node is counted for its smallest member. What lies below a node is then what counts
    # for any of its members, less what counts for the smallest one above the node.
    leaf = F.when(F.col("n_convs") > 1, F.col("n_ends") == F.col("n_convs")).otherwise(F.col("shared_parent").isNotNull())
    sums = ["n_leaves", "saved_tokens"]
    counted = written(nodes.select(*_NODE, "conv_id", "depth", "n_convs", F.floor(F.col("depth") / block_turns).alias("block"), leaf.cast("long").alias("n_leaves"),
                                   ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), "trie-counts")
    of_member = counted.groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in sums])
    above = _running(counted.withColumns({f"own_{c}": F.col(c) for c in sums}), "conv_id", [F.asc("depth")], sums).where("n_convs > 1")
    below = (members.join(of_member, "conv_id").select(*_NODE, *sums, none.alias("n_children"))
             .unionByName(above.select(*_NODE, *[(F.col(f"own_{c}") - F.col(c)).alias(c) for c in sums], none.alias("n_children")))
             .unionByName(nodes.where("shared_parent is not null").select(
                 F.col("parent_a").alias("a"), F.col("parent_b").alias("b"), *[none.alias(c) for c in sums], one.alias("n_children")))
             .groupBy(*_NODE).agg(*[F.sum(c).alias(c) for c in (*sums, "n_children")]))
    is_single = F.col("n_convs") == 1
    shared = (nodes.join(below, _NODE, "left").join(_hashed_ids(members.where("whole")), _NODE, "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("shared_parent", "conv_id")).alias("parent_conv_id"), "n_convs",
        F.when(is_single, 1 - F.col("n_ends")).otherwise(F.col("n_children")).alias("n_children"),
        F.when(is_single, one).otherwise(F.col("n_leaves")).alias("n_leaves"),
        F.when(is_single, none).otherwise(F.col("saved_tokens")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
    return shared.unionByName(tails)
