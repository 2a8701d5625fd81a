"""Spelling variants: words one edit apart, the rare one pointing to the common one.

One inserted, deleted or replaced letter moves a word's letter counts by a distance (L1) of
two at most. So the words near a word lie close to it in the space of letter counts, where
k-d trees find them: a search leaves out every box that is further away, and what it finds
is then compared letter by letter. A tree is searched by the words of its own length and by
those one letter shorter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestkit.llm.storage import drawn, written
from harvestkit.session import ship_package

_REACH = 2
# Letters are those of Latin-1: a to z, and all characters from À on. A to Z count as a to z.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 0 for c in range(256))
# A counter for each of a to z, and six that the other letters share.
_COUNTER = np.array([1 << (c - 97 if c < 0xC0 else 26 + c % 6) if _FOLD[c] == c != 0 else 0 for c in range(256)], np.uint64)


def count_words(docs: DataFrame, min_letters: int, slice_bytes: int = 16 << 20) -> DataFrame:
    """How often each word of at least ``min_letters`` letters occurs in ``text``, as
    ``letters`` (the lower-cased word in Latin-1) and ``n``."""

    def count(batches):
        for batch in batches:
            texts = batch.column(0)
            part = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // slice_bytes
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
            for a, b in zip(cuts, cuts[1:]):
                yield _counted("\n".join(t or "" for t in texts[a:b].to_pylist()), min_letters)

    return (docs.select("text").mapInArrow(count, "letters binary, n long")
            .groupBy("letters").agg(F.sum("n").alias("n")))


def _counted(text: str, min_letters: int) -> pa.RecordBatch:
    folded = np.frombuffer(text.encode("latin-1", "replace").translate(_FOLD), np.uint8)
    is_letter = folded != 0
    edges = np.flatnonzero(np.diff(is_letter, prepend=False, append=False))
    lengths = edges[1::2] - edges[::2]
    long = lengths >= min_letters
    letters = folded[is_letter][np.repeat(long, lengths)]
    offsets = np.concatenate([[0], np.cumsum(lengths[long])])
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    found = words.value_counts()
    return pa.record_batch([found.field(0).cast(pa.binary()), found.field(1)], ["letters", "n"])


def letter_counts(words: np.ndarray) -> np.ndarray:
    """Letter counts of words of one length (a row of letters each), packed in 64 bits.

    Every counter has one bit for a first and one for a second occurrence. So the bits in
    which two words differ are never more than the distance of their full counts.
    """
    once, twice = np.zeros((2, len(words)), np.uint64)
    for letter in _COUNTER[words.T]:
        twice |= once & letter
        once |= letter
    return once | twice << np.uint64(32)


def _halving_bit(counts: np.ndarray) -> int | None:
    """The bit that divides the words most evenly; None if they are all alike."""
    ones = np.unpackbits(counts.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bit = int(np.argmin(np.abs(2 * ones - len(counts))))
    return bit if 0 < ones[bit] < len(counts) else None


def fit_boxes(counts: np.ndarray, limit: float) -> tuple[np.ndarray, np.ndarray]:
    """Divide the space of letter counts until no box holds more than ``limit`` of ``counts``.

    A box is given as the bits that bound it and their values in it.
    """
    bounds, values, todo = [], [], [(counts, 0, 0)]
    while todo:
        inside, bound, value = todo.pop()
        bit = _halving_bit(inside) if len(inside) > limit else None
        if bit is None:
            bounds.append(bound)
            values.append(value)
        else:
            is_set = (inside >> np.uint64(bit) & np.uint64(1)).astype(bool)
            todo += [(inside[~is_set], bound | 1 << bit, value), (inside[is_set], bound | 1 << bit, value | 1 << bit)]
    return np.array(bounds, np.uint64), np.array(values, np.uint64)


def close_counts(counts: np.ndarray, queries: np.ndarray, leaf: int = 128, tile: int = 8192) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all (query, word) pairs whose letter counts are within reach.

    The k-d tree over ``counts`` is built on the way down, by all queries together; those too
    far from a node's bounding box go no further.
    """
    todo = [(np.arange(len(counts)), np.arange(len(queries)))]
    while todo:
        words, asking = todo.pop()
        here, asked = counts[words], queries[asking]
        least, most = np.bitwise_and.reduce(here), np.bitwise_or.reduce(here)
        asking = asking[np.bitwise_count(asked & ~most | least & ~asked) <= _REACH]
        if not len(asking):
            continue
        bit = _halving_bit(here) if len(here) > leaf else None
        if bit is None:
            for at in range(0, len(asking), tile):
                for of in range(0, len(here), leaf):
                    q, w = np.nonzero(np.bitwise_count(queries[asking[at:at + tile], None] ^ here[of:of + leaf]) <= _REACH)
                    yield asking[at + q], words[of + w]
        else:
            is_set = (here >> np.uint64(bit) & np.uint64(1)).astype(bool)
            todo += [(words[~is_set], asking), (words[is_set], asking)]


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` become the row of ``b`` beside them by one replaced letter or,
    where ``b`` has one letter more, by one inserted letter."""
    size = a.shape[1]
    if b.shape[1] == size:
        return (a != b).sum(axis=1) == 1
    from_start = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    from_end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return from_start + from_end >= size


def _rows_of_length(letters: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, places, letters as rows) for each word length of an array."""
    lengths = pc.binary_length(letters).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == length)
        words = letters.take(pa.array(places)).cast(pa.large_binary())
        yield length, places, np.frombuffer(b"".join(words.to_pylist()), np.uint8).reshape(-1, length)


def near_words(words: DataFrame, sample_words: int = 100_000, box_words: int = 32_768) -> DataFrame:
    """All ordered pairs of ``words`` (``letters``, ``n``) that are one edit apart, as
    ``letters``, ``near`` and ``near_n``.

    Words are dealt to tasks by boxes of about ``box_words`` words of one length. The boxes
    are fitted to about ``sample_words`` of the words; every word is placed in one of them,
    and asks all those within reach.
    """
    share = min(1.0, sample_words / max(words.count(), 1))
    sample = pa.array([bytes(row.letters) for row in words.where(drawn(share, "letters")).select("letters").collect()], pa.binary())
    boxes = {length: fit_boxes(letter_counts(rows), max(box_words * share, 8)) for length, _, rows in _rows_of_length(sample)}
    anywhere = (np.zeros(1, np.uint64),) * 2  # the one box of a length that the sample lacks

    def deal(batches):
        for batch in batches:
            for length, places, rows in _rows_of_length(batch.column(0)):
                counts = letter_counts(rows)
                for of in (length, length + 1):
                    bounds, values = boxes.get(of, anywhere)
                    away = np.stack([np.bitwise_count((counts ^ value) & bound) for bound, value in zip(bounds, values)])
                    box, word = np.nonzero(away <= _REACH)
                    chosen = batch.take(pa.array(places[word]))
                    yield pa.record_batch([pa.array((of << 32) + box), pa.array((away[box, word] == 0) & (of == length)),
                                           *chosen.columns], ["box", "placed", "letters", "n"])

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        letters, n, found = table["letters"].combine_chunks(), table["n"].to_numpy(), []
        placed = np.flatnonzero(table["placed"].to_numpy())
        if len(placed):
            [(_, _, words_here)] = _rows_of_length(letters.take(pa.array(placed)))
            here = letter_counts(words_here)
            for length, places, asking in _rows_of_length(letters):
                for q, w in close_counts(here, letter_counts(asking)):
                    near = one_edit_apart(asking[q], words_here[w])
                    a, b = places[q[near]], placed[w[near]]
                    found.append((a, b))
                    if length < words_here.shape[1]:
                        found.append((b, a))
        a, b = (np.concatenate([np.zeros(0, np.int64), *side]) for side in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
        return pa.table({"letters": letters.take(pa.array(a)), "near": letters.take(pa.array(b)), "near_n": n[b]})

    return (words.select("letters", "n").mapInArrow(deal, "box long, placed boolean, letters binary, n long")
            .groupBy("box").applyInArrow(search, "letters binary, near binary, near_n long"))


def spelling_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """The words of all texts, each with the common spelling that it is a variant of.

    ``docs`` has ``text``; other columns are ignored, and null or empty texts have no words.
    Words are runs of the letters A to Z and À to ÿ, in lower case as far as A to Z go, with
    at least ``min_letters`` letters and ``min_count`` occurrences ``n``; repeated rows count
    each. ``form`` is the most frequent of the ``n_near`` words one edit apart (of equal
    ones, the first in code-point order), if it occurs ``times`` as often as the word, and
    ``form_n`` its count; else both are null. ``root`` is where following the forms ends: the
    word itself if it has none. An empty table has no words.
    """
    ship_package(docs.sparkSession)
    words = written(count_words(docs, min_letters).where(F.col("n") >= min_count), "words")
    # The order of a struct makes its least the most frequent word, then the first one.
    near = near_words(words).select("letters", F.lit(None).cast("long").alias("n"), F.struct((-F.col("near_n")).alias("less"), "near").alias("best"))
    own = words.select("letters", "n", F.lit(None).cast(near.schema["best"].dataType).alias("best"))
    form = F.col("best.less") <= -times * F.col("n")
    forms = written(own.unionByName(near).groupBy("letters").agg(F.max("n").alias("n"), F.count("best").alias("n_near"), F.min("best").alias("best"))
                    .select("letters", "n", "n_near", F.when(form, F.col("best.near")).alias("form"), F.when(form, -F.col("best.less")).alias("form_n")),
                    "spelling-forms")
    named = lambda c: F.decode(c, "ISO-8859-1").alias(c)
    return (forms.join(_roots(forms.where("form is not null").select("letters", "form")), "letters", "left")
            .withColumn("root", F.coalesce("root", "letters")).withColumnRenamed("letters", "word")
            .select(named("word"), named("form"), named("root"), "n", "n_near", "form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``letters`` and ``root``: the end of each chain of forms. Every round doubles how far a
    word looks ahead; counts grow along a chain, so it has an end and is short."""
    roots = forms.withColumnRenamed("form", "root")
    while True:
        ahead = roots.select(F.col("letters").alias("root"), F.col("root").alias("next"))
        looked = written(roots.join(ahead, "root", "left").select("letters", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        roots = looked.select("letters", "root")
        if looked.where("moved").isEmpty():
            return roots
