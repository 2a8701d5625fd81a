"""Languages of a text as a mixture, estimated from letter trigrams.

A model gives each language's probability of every trigram. Expectation maximisation then
finds the shares of languages that explain a document best, and a penalty for each further
language keeps names and quotations from adding one.
"""

from __future__ import annotations

import functools
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestkit.llm.storage import drawn
from harvestkit.session import ship_package
from harvestkit.sources.tables import table

_BUCKETS = 1 << 16
_PREDICTIONS = "doc_id long, lang_pred string, score double, languages map<string,double>"


class LanguageModel(NamedTuple):
    """Languages, and for each trigram bucket their probabilities relative to the likeliest."""

    languages: list[str]
    relative: np.ndarray


@functools.cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def trigrams(text: str | None) -> np.ndarray:
    """Buckets of the lower-case letter trigrams of a text; other characters count as a
    space. Empty if the text has no letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[codes]
    if not letter.any():
        return np.zeros(0, np.uint32)
    codes = np.concatenate([[32], np.where(letter, codes, 32), [32]]).astype(np.uint32)
    letter = codes != 32
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA6B) + codes[2:] * np.uint32(0xC2B2AE35)
    return ((mixed ^ (mixed >> np.uint32(15))) & np.uint32(_BUCKETS - 1))[letter[:-2] | letter[1:-1] | letter[2:]]


def learn_languages(labelled: DataFrame, documents_per_language: int = 5000) -> LanguageModel:
    """Learn trigram probabilities from ``text`` and ``lang``.

    About ``documents_per_language`` rows of each language are used, drawn by a hash of their
    text, which bounds the time to learn and leaves no language out. Rows without a text or
    language teach nothing, repeated rows are drawn together, and an empty table gives a model
    without languages.
    """
    labelled = labelled.where("text is not null and lang is not null").select("lang", "text")
    # One row per language, as in the model itself.
    shares = {row.lang: min(1.0, documents_per_language / row["count"]) for row in labelled.groupBy("lang").count().collect()}
    by_language = F.create_map(*[F.lit(v) for pair in shares.items() for v in pair]) if shares else F.lit(None).cast("map<string,double>")
    sample = labelled.where(drawn(F.try_element_at(by_language, F.col("lang")), "text"))

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = np.bincount(trigrams(text), minlength=_BUCKETS)
                totals[lang] = totals[lang] + found if lang in totals else found
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.record_batch([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used], pa.int64())],
                                  ["lang", "bucket", "n"])

    counts = sample.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table_ = np.full((_BUCKETS, len(languages)), 0.1)
    table_[counts["bucket"], np.searchsorted(languages, counts["lang"])] += counts["n"]
    table_ /= table_.sum(axis=0)
    return LanguageModel(languages, (table_ / table_.max(axis=1, keepdims=True, initial=1e-300)).astype(np.float32))


def _shares(likely: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Expectation maximisation: the mixture of columns that explains the rows best."""
    shares = np.full(likely.shape[1], 1 / likely.shape[1], np.float32)
    for _ in range(rounds):
        shares = shares * ((1 / (likely @ shares)) @ likely) / len(likely)
    return shares / shares.sum()


def mixture(model: LanguageModel, text: str | None, penalty: float = 8.0) -> dict[str, float]:
    """Shares of the languages of a text, the largest first; empty without letters.

    Languages are added in the order of their share in a mixture of all, as long as each
    raises the log-likelihood by more than ``penalty`` times half the log of the text's size.
    """
    grams = trigrams(text)
    if not len(grams) or not model.languages:
        return {}
    likely = model.relative[grams]
    ranked = np.argsort(-_shares(likely), kind="stable")
    chosen, shares = ranked[:1], np.ones(1, np.float32)
    fit = float(np.log(likely[:, chosen[0]]).sum())
    for size in range(2, len(ranked) + 1):
        more = _shares(likely[:, ranked[:size]])
        better = float(np.log(likely[:, ranked[:size]] @ more).sum())
        if better - fit <= penalty * math.log(len(grams)) / 2:
            break
        chosen, shares, fit = ranked[:size], more, better
    return {model.languages[chosen[i]]: float(shares[i]) for i in np.argsort(-shares, kind="stable")}


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The main language of each ``text`` as ``lang_pred``, its share of the text as ``score``,
    and the shares of all its languages. A text that is null or has no letter is 'und' with
    score 0. ``docs`` has ``doc_id``; other columns are ignored."""
    ship_package(docs.sparkSession)
    known = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for batch in batches:
            found = [mixture(known.value, text.as_py()) for text in batch.column(1)]
            yield pa.record_batch([
                batch.column(0), pa.array([next(iter(f), "und") for f in found], pa.string()),
                pa.array([next(iter(f.values()), 0.0) for f in found], pa.float64()),
                pa.array([list(f.items()) for f in found], pa.map_(pa.string(), pa.float64()))],
                ["doc_id", "lang_pred", "score", "languages"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, _PREDICTIONS)


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from the labelled documents outside the held-out quarter and predict all."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return (identify_languages(docs, learn_languages(docs.where(~held_out)))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"))
