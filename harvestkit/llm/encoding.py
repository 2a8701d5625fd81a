"""Whole-text token ids from a byte-level BPE vocabulary, encoded word by word.

Byte-level BPE splits a text into words before it merges anything, so the ids of a text
are the ids of its words in a row. Words repeat, and a worker that remembers their ids
encodes a corpus many times faster than one that hands over each text as a whole.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Letters whose lower case and byte form do not depend on their neighbours.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_SPACE, _SOLID = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
# Parts between which no vocabulary merges: a plain word (with the space before it), a
# line break before a word, closing punctuation, else white space and what follows it.
_PARTS = re.compile(rf" ?[{_LETTERS}]+(?=[ \n,.!?|]|\Z)|\n(?=[{_LETTERS}])|[,.!?|]+(?=[ \n]|\Z)"
                    rf"|{_SPACE}*{_SOLID}+|{_SPACE}+")
_WORD = re.compile(f" ?[{_LETTERS}]+")
_PLAIN = re.compile(f"([{_LETTERS}]+)([,.!?|]*)")
_NOTHING = np.zeros(0, "<u4")


class _Remembered(dict):
    """A dict that computes missing values. With ``limit`` of them it forgets the younger half:
    frequent words are met early."""

    def __init__(self, compute, limit: int):
        super().__init__()
        self._compute, self._limit = compute, limit

    def __missing__(self, key):
        value = self._compute(key)
        if len(self) >= self._limit:
            for young in list(islice(reversed(self), len(self) // 2 + 1)):
                del self[young]
        self[key] = value
        return value


class TextEncoder:
    """Encodes texts to ids, given as little-endian unsigned 32-bit integers.

    ``path`` is a ``tokenizers`` JSON file with a byte-level BPE model. Special tokens are
    not added, and their names inside a text are ordinary text. ``remembered`` bounds the
    words whose ids are kept in memory.
    """

    def __init__(self, path: str, remembered: int = 350_000):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._tokenize = self._tokenizer.model.tokenize
        self.size = self._tokenizer.get_vocab_size()
        letters = [c for c in map(chr, range(256)) if re.match(f"[{_LETTERS}]", c)]
        self._lowers = self._as_model_text("A") == self._as_model_text("a")
        self._bytes = {ord(c): self._as_model_text(c) for c in letters}
        self._lead = self._as_model_text(" a")[: -len(self._as_model_text("a"))]
        self._parts = _Remembered(self._encode_part, remembered)
        self._spaced = _Remembered(self._encode_spaced, remembered)

    def _as_model_text(self, text: str) -> str:
        if self._tokenizer.normalizer:
            text = self._tokenizer.normalizer.normalize_str(text)
        return "".join(part for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _encode_part(self, part: str) -> bytes:
        if _WORD.fullmatch(part):
            return self._spaced[part[1:]] if part[0] == " " else self._encode_word("", part)
        return array("I", self._tokenizer.encode(part, add_special_tokens=False).ids).tobytes()

    def _encode_word(self, lead: str, word: str) -> bytes:
        if not word.isascii() or self._lowers and not word.islower():  # others stand for themselves
            word = word.translate(self._bytes)
        return array("I", [t.id for t in self._tokenize(lead + word)]).tobytes()

    def _encode_spaced(self, word: str) -> bytes | None:
        """Ids of a word after a space; None if its end joins the white space behind it."""
        if plain := _PLAIN.fullmatch(word):
            letters, end = plain.groups()
            return self._spaced[letters] + self._parts[end] if end else self._encode_word(self._lead, word)
        if not word or word[-1].isspace():
            return None
        return self.encode(" " + word)

    def encode(self, text: str) -> bytes:
        """Ids of one text as bytes."""
        return b"".join(map(self._parts.__getitem__, _PARTS.findall(text)))

    def encode_batch(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each whole text; none for a null or empty one. Texts are cut at single
        spaces, and each distinct word of the batch is looked up once."""
        if not len(texts):
            return []
        texts = texts.cast(pa.large_string()).fill_null("")
        if self._lowers:  # fewer different words to look up
            # The copy makes offsets start at 0; ``ascii_lower`` misreads those of a cast slice.
            texts = pc.ascii_lower(pa.concat_arrays([texts, pa.array([], texts.type)]))
        cut = pc.split_pattern(texts, " ")
        starts = cut.offsets.to_numpy() - cut.offsets[0].as_py()
        words = cut.flatten().dictionary_encode()
        codes = words.indices.to_numpy().astype(np.int64)
        firsts = pc.list_element(cut, 0).to_pylist()
        known = [self._spaced[w] for w in words.dictionary.to_numpy(zero_copy_only=False)]
        joined = np.array([ids is None for ids in known] + [False] * len(firsts))
        codes[starts[:-1]] = len(known) + np.arange(len(firsts))
        # A first word has no space before it, and may end in white space that more follows.
        joined[len(known):] = [f == "" or f[-1].isspace() for f in firsts]
        table = [ids or b"" for ids in known] + [self.encode(f) for f in firsts]
        lengths = np.fromiter(map(len, table), np.int64, len(table)) // 4
        flat = np.frombuffer(b"".join(table), "<u4")
        sizes = lengths[codes]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        source = np.repeat((np.cumsum(lengths) - lengths)[codes] - ends[:-1], sizes)
        ids = flat[source + np.arange(len(source))] if len(source) else _NOTHING
        out = np.split(ids, ends[starts[1:-1]])
        for i in np.flatnonzero(np.logical_or.reduceat(joined[codes], starts[:-1])):
            out[i] = np.frombuffer(self.encode(texts[int(i)].as_py()), "<u4")
        return out


@functools.cache
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this Python worker for a vocabulary file."""
    return TextEncoder(path)


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
