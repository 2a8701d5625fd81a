"""Training sequences without padding or mixed documents: lengths are powers of two.

Every document is cut into pieces whose lengths are the powers of two in its number of
tokens. Each piece is a sequence of its own, and sequences of equal length share a bucket, so
a training batch taken from one bucket needs no padding and no attention across documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestkit.llm.encoding import text_encoder, vocabulary_file
from harvestkit.session import ship_package
from harvestkit.sources.tables import table

_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def binary_lengths(n_tokens: int, longest: int) -> list[int]:
    """Powers of two that add up to ``n_tokens``, none above ``longest`` (itself a power of two), largest first."""
    whole, rest = divmod(n_tokens, longest)
    return [longest] * whole + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def decompose_documents(docs: DataFrame, vocabulary: str, end_id: int, longest: int = 2048, rows: int = 2000) -> DataFrame:
    """Encode every text and cut its ids into sequences whose lengths are powers of two.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Each document ends with
    ``end_id``, so a null or empty text is that id alone. Rows that share an id, or have
    none, are cut each on their own, and an empty table gives no sequences. Gives one row per
    sequence: its document, where it starts there, its ``length`` (the bucket), its ``ids``
    as little-endian unsigned 32-bit integers, and ``doc_tokens``, the document's ids in all.
    A sequence holds one piece, so ``offset`` is 0. Nothing is shuffled.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the longest sequence must be a power of two, not {longest}")
    ship_package(docs.sparkSession)

    def cut(batches):
        number, end = TaskContext.get().partitionId() << 40, np.array([end_id], "<u4")
        for whole in batches:
            for at in range(0, whole.num_rows, rows):
                batch, out = whole.slice(at, rows), []
                for doc_id, ids in zip(batch.column(0).to_pylist(), text_encoder(vocabulary).encode_batch(batch.column(1))):
                    ids, start = np.concatenate([ids, end]), 0
                    for length in binary_lengths(len(ids), longest):
                        out.append((doc_id, start, length, ids[start:start + length].tobytes(), len(ids), number, 0))
                        start, number = start + length, number + 1
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), _SCHEMA.types)], schema=_SCHEMA)

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"))


def write_buckets(sequences: DataFrame, folder: str) -> None:
    """Store sequences as Parquet with a folder ``length=<n>`` per bucket, so that a training
    job reads those of one length alone. ``folder`` must not exist yet."""
    sequences.write.partitionBy("length").parquet(folder)


def decomposition_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cut the corpus into sequences of up to 2048 ids, with a checksum in place of the ids."""
    return (decompose_documents(table(spark, folder, "documents"), vocabulary_file("word_bpe_49k.json"), end_id=1)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))
