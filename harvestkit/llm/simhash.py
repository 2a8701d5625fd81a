"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are found exactly: cut into two blocks more
than the distance, two close fingerprints agree in at least two blocks, so they meet in a
bucket for that pair of blocks. Buckets are compared tile by tile with exclusive-or and bit
counts; tiles whose population counts differ by more than the distance are skipped.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from harvestkit.llm.storage import written
from harvestkit.operators.analytics import connected_components
from harvestkit.sources.tables import table

_BITS = 64


def fingerprint(text: bytes | None, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a UTF-8 text: a bit is set if it is set in over half of the shingles'
    XXH64 hashes. A-Z count as lower case. A text of fewer words is one shingle; one
    without words has fingerprint 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.array([xxh64_intdigest(s, seed) for s in shingles], "<u8")
    ones = sum(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
               for part in np.array_split(hashes, len(hashes) // 100_000 + 1))
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a signed number) of every ``text``."""

    def run(batches):
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, fingerprint long")


def _merge(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``root`` (each place's group, named by its first place) after linking places i and j."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (root[root] != root).any():
            root = root[root]


def linked_groups(values: np.ndarray, distance: int, tile: int = 1024) -> np.ndarray:
    """For each fingerprint the first place of its group, where fingerprints that differ in at
    most ``distance`` bits are linked. Pairs are held for one pair of tiles at a time."""
    counts = np.bitwise_count(values)
    order = np.argsort(counts, kind="stable")
    tiles, root = [order[i:i + tile] for i in range(0, len(order), tile)], np.arange(len(values))
    for n, a in enumerate(tiles):
        for b in tiles[n:]:
            if int(counts[b[0]]) - int(counts[a[-1]]) > distance:
                break  # the tiles are ordered by population count
            i, j = np.nonzero(np.bitwise_count(values[a][:, None] ^ values[b]) <= distance)
            root = _merge(root, a[i], b[j])
    return root


def _links(nodes: DataFrame, distance: int, bucket_limit: int) -> DataFrame:
    """Links (``src``, ``dst``) that connect all ``nodes`` (``fingerprint``, ``node``) within
    the distance; of links inside a group, as many as connect it."""
    blocks = distance + 2
    edges_of_blocks = np.linspace(0, _BITS, blocks + 1).astype(int)
    mask = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges_of_blocks, edges_of_blocks[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    keys = F.array(*[F.struct(F.lit(n).alias("kind"), F.col("fingerprint").bitwiseAND(F.lit(signed(a | b)).cast("long")).alias("key"))
                     for n, (a, b) in enumerate(combinations(mask, 2))])
    keyed = nodes.select("fingerprint", "node", F.inline(keys))
    sizes = keyed.groupBy("kind", "key").agg(F.count("*").alias("size")).where("size > 1")
    buckets = written(keyed.join(sizes, ["kind", "key"]), "simhash-buckets")

    def compare(batches):
        held = []
        for batch in batches:
            held.append(batch)
            kind, key = (batch.column(i).to_numpy() for i in (0, 1))
            last = np.flatnonzero((kind != kind[-1]) | (key != key[-1]))
            if len(last):  # all buckets but the last are complete
                cut = int(last[-1]) + 1
                held[-1] = batch.slice(0, cut)
                yield from pairs(pa.Table.from_batches(held))
                held = [batch.slice(cut)]
        if held:
            yield from pairs(pa.Table.from_batches(held))

    def pairs(rows: pa.Table):
        kind, key, values, node = (rows.column(i).to_numpy() for i in range(4))
        heads = np.flatnonzero((np.diff(kind, prepend=-1) != 0) | np.append(True, key[1:] != key[:-1]))
        for a, b in zip(heads, np.append(heads[1:], len(key))):
            root = linked_groups(values[a:b].view(np.uint64), distance)
            linked = np.flatnonzero(root != np.arange(b - a))
            if len(linked):  # one link for each member of a group, not one for each pair
                yield pa.record_batch([pa.array(node[a:b][root[linked]]), pa.array(node[a:b][linked])], ["src", "dst"])

    small = (buckets.where(F.col("size") <= bucket_limit).select("kind", "key", "fingerprint", "node")
             .repartition("kind", "key").sortWithinPartitions("kind", "key").mapInArrow(compare, "src long, dst long"))

    # A bucket above the limit is not compared pair by pair. Two fingerprints are within the
    # distance if some value lies between them, so all meet at the values around them.
    near, far = distance // 2, (distance + 1) // 2
    around = [(sum(1 << bit for bit in bits), n <= near) for n in range(far + 1) for bits in combinations(range(_BITS), n)]
    flips = F.array(*[F.struct(F.lit(signed(m)).cast("long").alias("flip"), F.lit(ok).alias("near")) for m, ok in around])
    large = buckets.where(F.col("size") > bucket_limit).select("fingerprint", "node").distinct()
    meeting = (large.select("fingerprint", "node", F.inline(flips))
               .select(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"), "node", "near"))
    hubs = meeting.groupBy("value").agg(F.min("node").alias("src"), F.max("node").alias("most"), F.bool_or("near").alias("any")).where("any and src < most")
    return small.unionByName(meeting.join(hubs, "value").where("node != src").select("src", F.col("node").alias("dst"))).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2, bucket_limit: int = 4096) -> DataFrame:
    """The near-duplicate group of every document, by SimHash over word shingles.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Documents whose
    fingerprints differ in at most ``distance`` bits are linked, and ``component_id`` is the
    smallest id that links lead to. Null and empty texts have fingerprint 0 and are linked
    like any other. Repeated rows are given each; a document without an id gets the group
    of its equals, and null if they have none.
    """
    marked = written(fingerprints(docs, shingle_words), "fingerprints")
    nodes = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    groups = connected_components(_links(nodes.where("node is not null"), distance, bucket_limit))
    grouped = (nodes.join(groups, "node", "left")
               .select("fingerprint", F.coalesce("label", "node").alias("component_id")))
    return (marked.join(grouped, "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the corpus: three-word shingles, at most two bits apart."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=3, distance=2)
