"""Personal data in texts: known formats, and identifiers found through their surroundings.

Addresses and numbers of a known format are matched directly. They also teach the words that
announce such data. A phrase that nearly always stands before known identifiers marks the
other identifiers behind it too, whatever their format, and those support further phrases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestkit.llm.storage import written
from harvestkit.sources.tables import table

KINDS = ("email", "ip", "card", "phone", "id")
# Matches are those of the plain formats, but written so that a long run of letters or
# digits is read once: it is entered at its start only and never given back.
_FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Full stops behind an identifier end a sentence and are no part of it.
_IDENTIFIER = r"(?<![A-Za-z0-9._@+-])(?=[A-Za-z._@+-]*+[0-9])[A-Za-z0-9][A-Za-z0-9._@+-]{4,}[A-Za-z0-9_@+-]"
# A key in hexadecimal digits: no format of personal data, but known to be private.
_KEY = r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]{32,}$"
_MATCHES = "array<struct<start:int,end:int,value:string,before:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, "[.]"), lambda part: F.coalesce(
            F.regexp_replace(part, "^0+(?=[0-9])", "").try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def matches(text: Column, pattern: str) -> Column:
    """All matches with their places in code points, and the 48 characters before each. The
    texts between matches give the places, as Spark itself reports only what was matched."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("value"))
    step = lambda so_far, piece: F.struct(
        (so_far["at"] + F.length(piece["gap"]) + F.length(piece["value"])).alias("at"),
        F.concat(so_far["found"], F.array(F.struct(
            (so_far["at"] + F.length(piece["gap"])).alias("start"),
            (so_far["at"] + F.length(piece["gap"]) + F.length(piece["value"])).alias("end"),
            piece["value"].alias("value"), F.right(piece["gap"], F.lit(48)).alias("before")))).alias("found"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_MATCHES).alias("found"))
    # The last gap has no match behind it.
    return F.aggregate(F.filter(pieces, lambda p: p["value"].isNotNull()), start, step, lambda end: end["found"])


def _phrase(before: Column) -> Column:
    """The last two words of a text, digits as 0."""
    return F.regexp_replace(F.regexp_replace(F.regexp_extract(
        F.lower(before), r"(?:^|\s)((?:\S{1,20}\s+)?\S{1,20}\s*)$", 1), r"[0-9]", "0"), r"\s+", " ")


def known_formats(text: Column) -> Column:
    """Data in a known format: ``kind`` as a place in KINDS, ``start``, ``end``, ``value`` and
    the ``phrase`` before it, which reaches back to the last identifier at most."""
    return F.concat(*[F.transform(
        F.filter(matches(text, pattern), lambda m: _valid(kind, m["value"])),
        lambda m: F.struct(F.lit(n).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"),
                           _phrase(F.element_at(F.split(m["before"], _IDENTIFIER), -1)).alias("phrase")))
        for n, (kind, pattern) in enumerate(_FORMATS.items())])


def telling_phrases(seen: DataFrame, least_values: int = 5, confidence: float = 0.8, rounds: int = 3) -> DataFrame:
    """Phrases that announce private identifiers.

    ``seen`` has ``phrase``, ``value`` and whether the value is a ``seed``, that is known to be
    private. A phrase scores the mean of its values' scores; a value that is no seed scores
    the chance that one of its confident phrases is right. Phrases with fewer than
    ``least_values`` different values are left out. Gives the phrases that reach
    ``confidence`` after ``rounds`` rounds.
    """
    edges = seen.groupBy("phrase", "value").agg(F.bool_or("seed").alias("seed"))
    phrases = written(edges.groupBy("phrase").agg(F.count("*").alias("n"), F.count_if("seed").alias("seeds"))
                      .where(F.col("n") >= least_values), "phrases")
    open_edges = written(edges.where(~F.col("seed")).join(phrases, "phrase"), "phrase-values")
    sure = phrases.select("phrase", (F.col("seeds") / F.col("n")).alias("sure")).where(F.col("sure") >= confidence)
    for _ in range(rounds - 1):
        # Only phrases that share a value with a confident one can gain; the others keep their score.
        sure = written(sure, "telling-phrases")
        doubt = F.log(F.greatest(1 - F.col("sure"), F.lit(1e-9)))
        values = open_edges.join(sure, "phrase").groupBy("value").agg((1 - F.exp(F.sum(doubt))).alias("found"))
        gained = open_edges.join(values, "value").groupBy("phrase").agg(
            ((F.max("seeds") + F.sum("found")) / F.max("n")).alias("sure")).where(F.col("sure") >= confidence)
        sure = sure.unionByName(gained).groupBy("phrase").agg(F.max("sure").alias("sure"))
    return sure.select("phrase")


def find_personal_data(docs: DataFrame, keep: list[str]) -> DataFrame:
    """All personal data in each ``text``: the columns ``keep`` as the struct ``doc``, the
    ``known`` spans of a known format, and ``spans`` with those and the identifiers found
    through their surroundings.

    Spans count code points, their end exclusive, and are ordered by kind and start. Known
    ones may overlap between kinds; found ones overlap none. A null text has none. Rows are
    told apart by id and text, so repeated rows get the same spans.
    """
    text = F.coalesce("text", F.lit(""))
    staged = written(docs.select(
        F.struct(*keep).alias("doc"), F.xxhash64("doc_id", "text").alias("_row"), known_formats(text).alias("_known"),
        F.transform(matches(text, _IDENTIFIER), lambda m: F.struct(
            m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"), _phrase(m["before"]).alias("phrase"))).alias("_seen")),
        "personal-data").withColumn("known", F.transform("_known", lambda k: F.struct(
            k["kind"].alias("kind"), k["start"].alias("start"), k["end"].alias("end"))))
    # Known data teach their phrases; identifiers that are a part of them are not looked at again.
    is_key = F.col("seen.value").rlike(_KEY)
    seen = (staged.select("_row", "known", F.explode("_seen").alias("seen")).where("seen.phrase != ''")
            .where(is_key | ~F.exists("known", lambda k: (k["start"] < F.col("seen.end")) & (F.col("seen.start") < k["end"]))))
    taught = staged.select(F.explode("_known").alias("seen")).where("seen.phrase != ''")
    phrases = written(telling_phrases(seen.select("seen.phrase", "seen.value", is_key.alias("seed")).unionByName(
        taught.select("seen.phrase", "seen.value", F.lit(True).alias("seed")))), "telling-phrases")
    found = written(seen.select("_row", "seen.phrase", "seen.start", "seen.end").join(phrases, "phrase", "left_semi")
                    .groupBy("_row").agg(F.collect_set(F.struct(F.lit(len(KINDS) - 1).alias("kind"), "start", "end")).alias("_found")),
                    "found-identifiers")
    new = F.filter(F.coalesce("_found", F.array().cast("array<struct<kind:int,start:int,end:int>>")), lambda f: ~F.exists(
        "known", lambda k: (k["start"] < f["end"]) & (f["start"] < k["end"])))
    return staged.join(found, "_row", "left").select("doc", "known", F.sort_array(F.concat("known", new)).alias("spans"))


def listed(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by the name of its kind, such as
    [EMAIL]. Overlapping spans are replaced together, by the name of the first."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    # By start; the text before each span, its name, and at last the rest.
    by_start = F.sort_array(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    step = lambda so_far, s: F.struct(
        F.greatest(so_far["at"], s["end"]).alias("at"),
        F.when(s["start"] < so_far["at"], so_far["parts"]).otherwise(F.concat(so_far["parts"], F.array(
            F.substring("doc.text", so_far["at"] + 1, s["start"] - so_far["at"]), F.get(names, s["kind"])))).alias("parts"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    text = F.aggregate(by_start, start, step, lambda end: F.concat(
        F.array_join(end["parts"], ""), F.substring("doc.text", end["at"] + 1, F.length("doc.text"))))
    text = F.when(F.size("spans") > 0, text).otherwise(F.col("doc.text")).alias("text")
    return find_personal_data(docs, docs.columns).select(*[text if c == "text" else f"doc.`{c}`" for c in docs.columns])


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per known format, and all spans."""
    found = find_personal_data(table(spark, folder, "documents"), ["doc_id"])
    count = lambda n: F.size(F.filter("known", lambda k: k["kind"] == n)).cast("long")
    return found.select("doc.doc_id", *[count(n).alias(f"n_{kind}") for n, kind in enumerate(_FORMATS)],
                        F.sha2(listed("known"), 256).alias("base_sha256"), listed("spans").alias("spans"))
