"""Best-fit packing of tokenised documents into sequences of fixed length."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestkit.llm.encoding import text_encoder, vocabulary_file
from harvestkit.session import ship_package
from harvestkit.sources.tables import table

_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


class BestFit:
    """Places pieces one after the other into the open sequence with the least room that
    still holds them.

    ``open_limit`` sequences are open at most; beyond that the fullest closes. Sequences are
    keyed by their free space, and one integer has a bit set for each free space that
    occurs, so the best fit is its lowest set bit at or above the piece's length.
    """

    def __init__(self, capacity: int, open_limit: int):
        self._capacity, self._open_limit = capacity, open_limit
        self._by_space, self._spaces, self._open, self._next = defaultdict(list), 0, 0, 0

    def _take(self, space: int) -> int:
        sequences = self._by_space[space]
        sequence = sequences.pop()
        if not sequences:
            self._spaces &= ~(1 << space)
        self._open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """(sequence number, offset in it) for a piece of 1 to ``capacity`` ids."""
        fits = self._spaces >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence, self._next = self._capacity, self._next, self._next + 1
        left = space - length
        if left:
            self._by_space[left].append(sequence)
            self._spaces |= 1 << left
            self._open += 1
            if self._open > self._open_limit:
                self._take((self._spaces & -self._spaces).bit_length() - 1)
        return sequence, self._capacity - space


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = 1024,
                   open_limit: int = 4096, rows: int = 1000) -> DataFrame:
    """Encode every text and place its ids in sequences of at most ``capacity`` ids.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Each document ends with
    ``end_id``, so a null or empty text is that id alone. Only documents longer than a
    sequence are cut, from their end into full sequences, which leaves the first piece
    shorter. Each task packs the documents it reads, and nothing is shuffled; a task leaves
    a few sequences unfilled, so large tasks waste least. Rows that share an id are packed
    each on its own. Gives one row per piece, with its ``ids`` as little-endian unsigned
    32-bit integers; ordered by ``offset``, the pieces of a ``sequence_id`` are gapless.
    """
    ship_package(docs.sparkSession)

    def pack(batches):
        part, bins, end = TaskContext.get().partitionId(), BestFit(capacity, open_limit), np.array([end_id], "<u4")
        for whole in batches:
            for at in range(0, whole.num_rows, rows):
                batch, out = whole.slice(at, rows), []
                for doc_id, ids in zip(batch.column(0).to_pylist(), text_encoder(vocabulary).encode_batch(batch.column(1))):
                    ids = np.concatenate([ids, end])
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        sequence, offset = bins.place(b - a)
                        out.append((doc_id, piece, a, b - a, ids[a:b].tobytes(), (part << 40) + sequence, offset))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), _TYPES)], _NAMES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, _SCHEMA)


_NAMES = [c.split()[0] for c in _SCHEMA.split(", ")]
_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]


def packing_report(docs: DataFrame, end_id: int = 2) -> DataFrame:
    """Where each piece of ``docs`` lies, with a checksum in place of its ids."""
    return (pack_documents(docs, vocabulary_file("byte_bpe_50k.json"), end_id)
            .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"))


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the corpus into sequences of 1024 ids."""
    return packing_report(table(spark, folder, "documents"))
