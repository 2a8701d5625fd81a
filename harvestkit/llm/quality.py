"""Quality rules whose thresholds come from the corpus itself.

What is normal differs by language and source: a source of tables has more bars than one of
novels. Quantile sketches of each measure, kept per language and source and merged upwards,
set the limit beyond which a document counts as an outlier of its own kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestkit.llm.storage import written
from harvestkit.sources.tables import table

_SPACE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Measures, and how far beyond the usual spread a value must lie at least to count against a
# document. Without it, a measure that is zero in most documents would reject every other one.
_MEASURES = {
    "symbols": ("try_divide(n_symbols, n_words)", 0.1),
    "repeated": ("try_divide(n_repeat_words, n_words)", 0.25),
    "same_lines": ("try_divide(n_dup_lines, n_lines)", 0.4),
    "word_length": ("try_divide(word_chars, n_words)", 1.0),
}


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def measure(docs: DataFrame) -> DataFrame:
    """Add the counts of each whole ``text`` that the rules use; a null text has none.

    A word is a run of characters other than ASCII white space. ``n_dup_lines`` are lines
    with a word that equal an earlier one, ``n_repeat_words`` the words inside three-word
    windows that occur at least twice.
    """
    text = F.coalesce("text", F.lit(""))
    counted = docs.withColumns({
        "_words": F.filter(F.split(F.translate(text, _SPACE, " " * len(_SPACE)), " "), lambda w: w != ""),
        "_lines": F.filter(F.split(text, "\n"), lambda line: _without(line, _SPACE) != ""),
        "word_chars": F.length(_without(text, _SPACE)).cast("long"),
        "n_symbols": (F.length(text) - F.length(_without(text, _SYMBOLS))).cast("long"),
    }).withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.slice(F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))),
                            F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))),
    }).drop("_words", "_lines")
    # Equal windows are neighbours once sorted; only texts that repeat one are sorted.
    ordered = counted.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))))).drop("_windows")
    places = ordered.withColumn("_at", F.sort_array(F.transform(
        F.filter("_sorted", lambda x, i: F.coalesce(x["h"] == F.get("_sorted", i - 1)["h"], F.lit(False))
                 | F.coalesce(x["h"] == F.get("_sorted", i + 1)["h"], F.lit(False))), lambda x: x["at"]))).drop("_sorted")
    covered = F.transform("_at", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("_at", i + 1) - at, F.lit(3))))
    return places.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0).cast("long"))).drop("_at")


def thresholds(measured: DataFrame, least_documents: int = 100, spread: float = 7.0) -> DataFrame:
    """Limits of every measure per ``lang`` and ``source``.

    A limit lies ``spread`` median deviations from the median, and further by the measure's
    least distance. Neither moves far if a third of the documents are bad. A source may be stricter than its language but never laxer, as
    one with many bad documents would otherwise pass them as its norm. Groups under
    ``least_documents`` take the limits of their language, and small languages those of the
    corpus; sketches merge, so no document is read again for that.
    """
    values = measured.where("n_words > 0").select("lang", "source", *[F.expr(v).alias(m) for m, (v, _) in _MEASURES.items()])
    merged = [F.expr(f"kll_merge_agg_double({m})").alias(m) for m in _MEASURES]
    by_source = written(values.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.expr(f"kll_sketch_agg_double({m})").alias(m) for m in _MEASURES]), "quality-sketches")
    by_lang = by_source.groupBy("lang").agg(F.sum("n").alias("n"), *merged)
    everything = by_source.agg(F.sum("n").alias("n"), *merged).where("n > 0")

    def limits(groups: DataFrame) -> Column:
        # The median deviation is that of quantiles at even distances.
        quantiles = lambda m: F.array(*[F.expr(f"kll_sketch_get_quantile_double({m}, {(2 * n + 1) / 82}D)") for n in range(41)])

        def limit(m: str, least: float, side: int) -> Column:
            values = quantiles(m)
            median = F.get(values, 20)
            deviation = F.get(F.sort_array(F.transform(values, lambda v: F.abs(v - median))), 20)
            return median + side * (spread * deviation + least)

        return F.struct(*[c for m, (_, least) in _MEASURES.items() for c in (
            limit(m, least, -1).alias(f"{m}_low"), limit(m, least, 1).alias(f"{m}_high"))]).alias("limits")

    own = by_source.select("lang", "source", "n", limits(by_source))
    wider = by_lang.select(F.col("lang").alias("_lang"), F.col("n").alias("_n"), limits(by_lang).alias("_limits"))
    widest = everything.select(limits(everything)).first()
    if widest is None:
        return own.select("lang", "source", "limits")
    corpus = F.struct(*[F.lit(v).cast("double").alias(k) for k, v in widest.limits.asDict().items()])
    bounded = F.struct(*[c for m in _MEASURES for c in (
        F.greatest(f"limits.{m}_low", f"_limits.{m}_low").alias(f"{m}_low"),
        F.least(f"limits.{m}_high", f"_limits.{m}_high").alias(f"{m}_high"))])
    return own.join(wider, F.col("lang").eqNullSafe(F.col("_lang"))).select("lang", "source", F.when(
        F.col("n") >= least_documents, bounded).when(F.col("_n") >= least_documents, F.col("_limits")).otherwise(corpus).alias("limits"))


def judge(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Apply the rules to every document.

    ``docs`` has ``text``, ``lang`` and ``source``; null languages and sources are groups of
    their own. Gives the columns ``keep`` as the struct ``doc``, with the counts,
    ``base_failed`` (under 50 words, or over half of them in repeated windows) and ``kept``.
    Documents that fail the base rules do not shape the thresholds. Repeated rows are judged
    each.
    """
    measured = written(measure(docs.select(F.struct(*keep).alias("doc"), "text", "lang", "source"))
                       .drop("text"), "quality-counts").withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    limits = written(thresholds(measured.where("not base_failed")), "quality-limits").select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), "limits")
    usual = F.lit(True)
    for m, (value, _) in _MEASURES.items():
        usual = usual & F.coalesce(F.expr(value).between(F.col(f"limits.{m}_low"), F.col(f"limits.{m}_high")), F.lit(True))
    return (measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
            .select("doc", *COUNTS, "base_failed", (~F.col("base_failed") & usual).alias("kept")))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document of the corpus."""
    return judge(table(spark, folder, "documents"), ["doc_id"]).select("doc.doc_id", *COUNTS, "base_failed", "kept")
