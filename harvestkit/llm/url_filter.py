"""URL rules looked up in cascades of Bloom filters.

A Bloom filter never misses a listed key but also accepts a few others. When every key that
will ever be asked for is known, a second filter can hold those mistakes, a third the
mistakes of the second, and so on until none is left. The cascade then answers exactly, in
a few bits per rule, and each page is judged where it lies: no page is joined with a rule.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestkit.llm.storage import written
from harvestkit.sources.tables import table

# Rules that apply to a crawl, as (host, path, action).
CRAWL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
               ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
_ACTIONS = ("allow", "block")
_NO_HIT = 2**62


class Level(NamedTuple):
    """One Bloom filter: its bits in 64-bit words, and how many bits a key sets."""

    words: np.ndarray
    n_hashes: int


def _positions(h1: np.ndarray, h2: np.ndarray, level: int, n_words: int, n_hashes: int) -> np.ndarray:
    """Bit positions of keys at a level, one row per key. Each level mixes the keys' two
    hashes anew, so its mistakes do not repeat those of the level before."""
    def mix(h):
        with np.errstate(over="ignore"):
            h = h.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
            h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            return h ^ (h >> np.uint64(31))
    with np.errstate(over="ignore"):
        steps = mix(h1)[:, None] + np.arange(n_hashes, dtype=np.uint64) * (mix(h2) | np.uint64(1))[:, None]
    return steps % np.uint64(n_words * 64)


def depths(levels: list[Level], h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
    """How many levels in a row accept each key. The key is listed if that is odd."""
    depth, left = np.zeros(len(h1), np.int64), np.arange(len(h1))
    for number, (words, n_hashes) in enumerate(levels):
        at = _positions(h1[left], h2[left], number, len(words), n_hashes)
        left = left[((words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=1)]
        depth[left] += 1
    return depth


def build_cascade(keys: DataFrame) -> list[Level]:
    """The cascade for ``keys``: their hashes ``h1`` and ``h2``, and whether each is ``listed``.

    Each level holds the keys that the levels so far get wrong, and there are levels until
    none is wrong. Its bits are set by Spark; only the finished words reach the driver.
    """
    sc, levels = keys.sparkSession.sparkContext, []
    while True:
        known, number = sc.broadcast(levels), len(levels)

        @F.pandas_udf("long")
        def depth(h1: pd.Series, h2: pd.Series) -> pd.Series:
            return pd.Series(depths(known.value, h1.to_numpy(), h2.to_numpy()))

        reached = keys.where(depth("h1", "h2") == number)
        wrong = F.col("listed") == F.lit(number % 2 == 0)
        counts = reached.agg(F.count_if(wrong), F.count_if(~wrong)).first()
        if not counts[0]:
            return levels
        rate = min(0.5, max(1e-6, counts[0] / max(counts[1], 1) / 2)) if number == 0 else 0.5
        n_hashes = max(1, round(-math.log2(rate)))
        n_words = max(1, math.ceil(counts[0] * n_hashes / math.log(2) / 64))

        @F.pandas_udf("array<long>")
        def positions(h1: pd.Series, h2: pd.Series) -> pd.Series:
            return pd.Series(list(_positions(h1.to_numpy(), h2.to_numpy(), number, n_words, n_hashes).astype(np.int64)))

        bits = (reached.where(wrong).select(F.explode(positions("h1", "h2")).alias("at"))
                .groupBy(F.shiftright("at", 6).alias("word"))
                .agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits")).toPandas())
        words = np.zeros(n_words, np.uint64)
        words[bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).view(np.uint64)
        levels.append(Level(words, n_hashes))


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both are empty without a ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract("url", "://([^/?#]*)([^?#]*)", n), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                              "path": part(2)})


def _first_hit(cascades, part: int, parts: int):
    """The first key of a page that a rule names, as twice its place plus its action."""

    @F.pandas_udf("long")
    def search(first: pd.Series, second: pd.Series) -> pd.Series:
        sizes = first.map(len).to_numpy()
        h1, h2 = (np.concatenate([np.zeros(0, np.int64), *s]).astype(np.int64) for s in (first, second))
        place = np.arange(len(h1)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        hit = np.full(len(first), _NO_HIT)
        for action, levels in enumerate(cascades.value):
            found = (depths(levels, h1, h2) % 2 == 1) & (h2 % parts == part)
            np.minimum.at(hit, np.repeat(np.arange(len(first)), sizes)[found], place[found] * 2 + action)
        return pd.Series(hit)

    return search


def filter_urls(pages: DataFrame, rules: DataFrame, filter_bytes: int = 32 << 20) -> DataFrame:
    """Judge each page's ``url`` by the longest rule that fits it.

    ``rules`` has ``host``, ``path`` and ``action`` ('allow' or 'block'). A rule fits its host
    and all subdomains where the path starts with the rule's. Of fitting rules of one length
    that with the longer host wins; a rule given with both actions blocks. Adds ``host``,
    ``path``, ``rule`` (host and path; null without one) and ``verdict``; without a rule a
    page is allowed. Null urls have an empty host and path.

    The filters are broadcast. Where they would exceed ``filter_bytes`` the rules are split
    by hash, and the pages pass once for each part.
    """
    spark = pages.sparkSession
    rules = rules.select(F.lower(F.coalesce("host", F.lit(""))).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "action")
    shape = rules.agg(F.count("*"), F.max(F.size(F.split("host", "[.]"))), F.collect_set(F.length("path"))).first()
    n_rules, labels, lengths = shape[0], shape[1] or 0, sorted(shape[2] or [])

    # Every host suffix and path prefix that a rule could name, longest first.
    prefixes = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths])
                        if lengths else F.array().cast("array<string>"), lambda p: p.isNotNull())
    suffixes = F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(F.lit(labels), F.size(F.split("host", "[.]"))))),
                                            lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n)))
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.struct(
        (-F.length(s) - F.length(p)).alias("a"), (-F.length(s)).alias("b"), F.concat(s, p).alias("key")))))
    judged = with_host_and_path(pages).withColumn("_keys", F.sort_array(keys)["key"]).withColumn("_hit", F.lit(_NO_HIT))

    h1, h2 = (lambda k: F.xxhash64(k)), (lambda k: F.xxhash64(k, F.lit(1)))
    universe = written(
        judged.select(F.explode("_keys").alias("key"), F.lit(None).cast("string").alias("action"))
        .unionByName(rules.select(F.concat("host", "path").alias("key"), "action"))
        .groupBy("key").agg(F.max("action").alias("action")).select(h1("key").alias("h1"), h2("key").alias("h2"), "action"), "url-keys")

    # About 20 bits a rule for its own filter and those behind it.
    parts = max(1, math.ceil(n_rules * 20 / 8 / filter_bytes))
    for part in range(parts):
        own = universe.where(F.pmod("h2", F.lit(parts)) == part)
        cascades = spark.sparkContext.broadcast(
            [build_cascade(own.select("h1", "h2", F.coalesce(F.col("action") == a, F.lit(False)).alias("listed"))) for a in _ACTIONS])

        search = _first_hit(cascades, part, parts)
        judged = judged.withColumn("_hit", F.least("_hit", search(F.transform("_keys", h1), F.transform("_keys", h2))))
        if parts > 1:
            judged = written(judged, "url-verdicts")
    found = F.col("_hit") < _NO_HIT
    return judged.withColumns({
        "rule": F.when(found, F.get("_keys", F.shiftright("_hit", 1).cast("int"))),
        "verdict": F.when(found & (F.col("_hit") % 2 == 1), "block").otherwise("allow")}).drop("_keys", "_hit")


def url_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every crawled page by the crawl's URL rules."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return filter_urls(pages, spark.createDataFrame(CRAWL_RULES, "host string, path string, action string")).drop("url")
