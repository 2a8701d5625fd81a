"""Benchmark passages in a corpus, found by greedy string tiling.

A passage that was copied in parts, or with its parts in another order, still shares long
word runs with the test item. Tiling marks the longest shared run, then the longest among
the unmarked words, and so on; the share of the item's words under tiles decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestkit.llm.storage import written
from harvestkit.sources.tables import table

_BASE = 0x9E3779B97F4A7C15
_MATCHES = "doc_id long, item_id long, coverage double, n_tiles int"


# Scripts that are written without spaces between words.
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def _words(texts: pa.Array) -> pa.Array:
    """Lower-case words of each text: runs of letters and digits, and single characters where
    a script has no spaces."""
    lower = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    return pc.split_pattern_regex(pc.replace_substring_regex(lower, _UNSPACED, r" \1 "), r"[^\p{L}\p{N}]+")


def run_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``length`` ids, put together from runs of half the length."""
    with np.errstate(over="ignore"):
        if length == 1:
            mixed = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
            return mixed ^ (mixed >> np.uint64(32))
        half = length // 2
        short = run_hashes(ids, half)
        runs = short[:-half] * np.uint64(pow(_BASE, half, 2**64)) + short[half:]
        return runs if length % 2 == 0 else runs[:-1] * np.uint64(_BASE) + run_hashes(ids[length - 1:], 1)


def tile(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling: (place in item, place in text, length) of non-overlapping
    shared runs of at least ``least`` ids, each the longest left when it was marked."""
    marked, tiles, most = (np.zeros(len(item), bool), np.zeros(len(text), bool)), [], min(len(item), len(text))

    def free_runs(length: int) -> list[tuple[np.ndarray, np.ndarray]]:
        out = []
        for ids, marks in zip((item, text), marked):
            used = np.concatenate([[0], np.cumsum(marks)])
            at = np.flatnonzero(used[length:] == used[:-length])
            out.append((at, run_hashes(ids, length)[at]))
        return out

    while most >= least:
        low, high = least - 1, most  # if a run is shared, so are its parts: search by halves
        while low < high:
            middle = (low + high + 1) // 2
            (_, a), (_, b) = free_runs(middle)
            low, high = (middle, high) if np.isin(a, b).any() else (low, middle - 1)
        if low < least:
            break
        (in_item, a), (in_text, b) = free_runs(low)
        order = np.argsort(b, kind="stable")
        first, last = np.searchsorted(b[order], a), np.searchsorted(b[order], a, "right")
        for i, f, t in zip(in_item, first, last):
            if marked[0][i:i + low].any():
                continue
            for j in in_text[order[f:t]]:
                if not marked[1][j:j + low].any() and np.array_equal(item[i:i + low], text[j:j + low]):
                    marked[0][i:i + low] = marked[1][j:j + low] = True
                    tiles.append((int(i), int(j), low))
                    break
        most = low - 1  # every free pair of this length has been tried
    return tiles


class _Items:
    """Test items as word ids, with the places of every run of ``seed`` words."""

    def __init__(self, names: list, texts: list, seed: int):
        words = _words(pa.array(texts, pa.large_string()))
        flat = words.flatten()
        self.vocabulary = pc.unique(flat.filter(pc.not_equal(flat, "")))
        ids = pc.index_in(flat, self.vocabulary).fill_null(-1).to_numpy(zero_copy_only=False)
        self.names, self.seed = names, seed
        self.ids = [p[p >= 0] for p in np.split(ids, words.offsets.to_numpy()[1:-1])]
        runs = [run_hashes(i, seed) if len(i) >= seed else np.zeros(0, np.uint64) for i in self.ids]
        hashes, sizes = np.concatenate(runs), [len(r) for r in runs]
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(runs)), sizes)[order]
        self.place = np.concatenate([np.arange(n) for n in sizes])[order]

    def matches(self, texts: pa.Array, coverage: float) -> Iterator[tuple[int, int, float, int]]:
        """(text number, item, share of the item under tiles, tiles) of the copied items."""
        words = _words(texts)
        starts = words.offsets.to_numpy() - words.offsets[0].as_py()
        ids = pc.index_in(words.flatten(), self.vocabulary).fill_null(-1).to_numpy(zero_copy_only=False)
        if len(ids) < self.seed or not len(self.hashes):
            return
        hashes = run_hashes(ids, self.seed)
        first = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        at = np.flatnonzero(self.hashes[first] == hashes)
        text = np.searchsorted(starts, at, "right") - 1
        inside = at + self.seed <= starts[text + 1]
        if not inside.any():
            return
        # Shared runs, each once per text, with every place in the items where they occur.
        text, first = np.unique(np.stack([text[inside], first[at][inside]]), axis=1)
        n = np.searchsorted(self.hashes, self.hashes[first], "right") - first
        seeds = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        text, item, place = np.repeat(text, n), self.item[seeds], self.place[seeds]
        order = np.lexsort((place, item, text))
        text, item, place = text[order], item[order], place[order]
        # Words that any seed covers: tiles can't cover more, so most pairs end here.
        heads = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (item[1:] != item[:-1])]))
        step = np.minimum(np.diff(place, append=0), self.seed)
        step[np.append(heads[1:], len(text)) - 1] = self.seed
        for head, most in zip(heads, np.add.reduceat(step, heads)):
            ids_of_item, t = self.ids[item[head]], text[head]
            if most >= coverage * len(ids_of_item):
                tiles = tile(ids_of_item, ids[starts[t]:starts[t + 1]], self.seed)
                share = sum(length for _, _, length in tiles) / len(ids_of_item)
                if share >= coverage:
                    yield int(t), self.names[item[head]], share, len(tiles)


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8, seed: int = 5,
                 block_bytes: int = 32 << 20, rows: int = 1000) -> DataFrame:
    """Pairs of a document and a test item that it contains, in whatever order.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. Words are
    compared in lower case and without punctuation. A pair is given if tiles of at least
    ``seed`` words cover at least ``coverage`` of the item's words, with that share and the
    number of tiles. Null and empty texts, and items under ``seed`` words, match nothing;
    repeated items count once.

    Items reach the tasks in blocks of about ``block_bytes``; with a larger benchmark the
    documents are read once for each block.
    """
    spark = docs.sparkSession
    benchmark = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    found = None
    for block in range(blocks):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if not items:
            continue
        known = spark.sparkContext.broadcast(([i.item_id for i in items], [i.text for i in items]))

        def search(batches, known=known):
            index = _Items(*known.value, seed)
            for batch in batches:
                for at in range(0, batch.num_rows, rows):
                    part = batch.slice(at, rows)
                    out = [(part.column(0)[t].as_py(), *rest) for t, *rest in index.matches(part.column(1), coverage)]
                    if out:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.float64(), pa.int32()))],
                                              ["doc_id", "item_id", "coverage", "n_tiles"])

        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, _MATCHES)
        found = part if found is None else found.unionByName(part)
    return spark.createDataFrame([], _MATCHES) if found is None else found


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no test item. Rows that share an id stay or go together;
    documents without an id stay."""
    found = written(contaminated(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the corpus that contain benchmark passages, with the passages' ids."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
