"""Token-id files: every document compressed on its own with one shared dictionary.

Short documents hold too little text for a compressor to learn from. A zstandard dictionary
trained on id arrays of the corpus gives each of them that knowledge, so single documents
stay small and can still be read alone.

A file holds, in this order: the magic bytes, the dictionary's SHA-256 digest, one zstandard
frame per document, an Arrow table (document id, frame offset, number of ids), and the
table's offset as an unsigned 64-bit integer. Ids are little-endian unsigned integers of 16
bits where the vocabulary allows it, else of 32; the table's metadata says which.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestkit.llm.encoding import text_encoder, vocabulary_file
from harvestkit.llm.storage import create_file, drawn, new_folder, open_file, written
from harvestkit.sources.tables import table

MAGIC = b"TOKENS01"
_HEADER = len(MAGIC) + 32


@functools.lru_cache(maxsize=4)
def _dictionary(uri: str) -> zstandard.ZstdCompressionDict:
    with open_file(uri) as f:
        return zstandard.ZstdCompressionDict(f.read())


def _ids_of(batch: pa.RecordBatch, vocabulary: str, end_id: int, rows: int = 2000) -> Iterator[np.ndarray]:
    end = np.array([end_id], "<u4")
    for at in range(0, batch.num_rows, rows):
        for ids in text_encoder(vocabulary).encode_batch(batch.column(1).slice(at, rows)):
            yield np.concatenate([ids, end])


def train_dictionary(docs: DataFrame, vocabulary: str, end_id: int, id_bytes: int, folder: str,
                     sample_documents: int = 2000, longest: int = 8000, size: int = 65536) -> str:
    """Train the shared dictionary and store it; gives its URI.

    It learns from about ``sample_documents`` documents of at most ``longest`` characters,
    drawn by a hash: the short ones are those that a dictionary helps. With too
    few of them to learn from, the dictionary is empty.
    """
    short = docs.where(F.length("text").between(1, longest))
    share = min(1.0, sample_documents / max(short.count(), 1))
    sample = short.where(drawn(share, "doc_id", "text"))

    def encode(batches):
        for batch in batches:
            ids = [i.astype(f"<u{id_bytes}").tobytes() for i in _ids_of(batch, vocabulary, end_id)]
            yield pa.record_batch([pa.array(ids, pa.binary())], ["ids"])

    samples = [bytes(row.ids) for row in sample.mapInArrow(encode, "ids binary").collect()]
    try:
        trained = zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        trained = b""
    uri, out = create_file(folder, ".dictionary")
    with out:
        out.write(trained)
    return uri


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int,
                      file_bytes: int = 256 << 20) -> DataFrame:
    """Encode every text and write the ids to files in ascending document order.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Each document gets
    ``end_id`` after its ids, so a null or empty text is that id alone. Documents without an
    id come first; rows that share an id are ordered by text. Gives one row per file: its
    URI, the dictionary's, the ids of all files before it, and its number of documents and
    ids. An empty table gives no files.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    id_bytes = 2 if max(text_encoder(vocabulary).size, end_id + 1) <= 1 << 16 else 4
    dictionary = train_dictionary(docs, vocabulary, end_id, id_bytes, folder)

    def write(batches):
        part, number, shard = TaskContext.get().partitionId(), 0, None
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), _ids_of(batch, vocabulary, end_id)):
                shard = shard or _Shard(folder, dictionary, id_bytes)
                shard.add(doc_id, ids)
                if shard.size >= file_bytes:
                    yield shard.close(part, number)
                    number, shard = number + 1, None
        if shard:
            yield shard.close(part, number)

    files = written(docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
                    .mapInArrow(write, "part int, number int, file string, n_documents long, n_tokens long"),
                    "token-file-list")
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", F.lit(dictionary).alias("dictionary"), "n_documents", "n_tokens",
                        F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("start"))


class _Shard:
    """One file being written."""

    def __init__(self, folder: str, dictionary: str, id_bytes: int):
        self._dictionary, self._id_bytes = _dictionary(dictionary), id_bytes
        self._compress = zstandard.ZstdCompressor(dict_data=self._dictionary).compress
        self._uri, self._out = create_file(folder, ".tokens")
        self._out.write(MAGIC + hashlib.sha256(self._dictionary.as_bytes()).digest())
        self.size, self._index = _HEADER, ([], [], [])

    def add(self, doc_id, ids: np.ndarray) -> None:
        frame = self._compress(ids.astype(f"<u{self._id_bytes}").tobytes())
        self._out.write(frame)
        for column, value in zip(self._index, (doc_id, self.size, len(ids))):
            column.append(value)
        self.size += len(frame)

    def close(self, part: int, number: int) -> pa.RecordBatch:
        doc_ids, offsets, counts = self._index
        index = pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "offset": pa.array(offsets, pa.int64()),
                          "n_tokens": pa.array(counts, pa.int64())}).replace_schema_metadata({"id_bytes": str(self._id_bytes)})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, index.schema) as writer:
            writer.write_table(index)
        with self._out as out:
            out.write(sink.getvalue())
            out.write(self.size.to_bytes(8, "little"))
        return pa.RecordBatch.from_pylist([{"part": part, "number": number, "file": self._uri,
                                            "n_documents": len(counts), "n_tokens": sum(counts)}],
                                          pa.schema([("part", pa.int32()), ("number", pa.int32()), ("file", pa.string()),
                                                     ("n_documents", pa.int64()), ("n_tokens", pa.int64())]))


class TokenFile:
    """Reads single documents, or runs of them, from a token file."""

    def __init__(self, file: str, dictionary: str):
        known = _dictionary(dictionary)
        self._in = open_file(file)
        size = self._in.size()
        header = self._in.read_at(_HEADER, 0)
        if header != MAGIC + hashlib.sha256(known.as_bytes()).digest():
            raise ValueError(f"{file} is no token file, or was written with another dictionary")
        self._end = int.from_bytes(self._in.read_at(8, size - 8), "little")
        self.index = pa.ipc.open_file(pa.BufferReader(self._in.read_at(size - 8 - self._end, self._end))).read_all()
        self._type = f"<u{int(self.index.schema.metadata[b'id_bytes'])}"
        self._offsets = np.append(self.index["offset"].to_numpy(), self._end)
        self._decompress = zstandard.ZstdDecompressor(dict_data=known).decompress

    def __len__(self) -> int:
        return self.index.num_rows

    def documents(self, first: int, last: int) -> list[np.ndarray]:
        """Ids of the documents from position ``first`` up to ``last``, in one read."""
        base = int(self._offsets[first])
        data = memoryview(self._in.read_at(int(self._offsets[last]) - base, base))
        cuts = self._offsets[first:last + 1] - base
        return [np.frombuffer(self._decompress(data[a:b]), self._type).astype("<u4") for a, b in zip(cuts, cuts[1:])]


def read_token_files(files: DataFrame, rows: int = 256) -> DataFrame:
    """Every document of the listed files: ``doc_id``, ``start`` (the ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                shard, start = TokenFile(row["file"], row["dictionary"]), row["start"]
                for at in range(0, len(shard), rows):
                    part = shard.index.slice(at, rows)
                    counts = part["n_tokens"].to_numpy()
                    ids = shard.documents(at, at + part.num_rows)
                    yield pa.record_batch([
                        part["doc_id"].combine_chunks(), pa.array(start + np.cumsum(counts) - counts), pa.array(counts),
                        pa.array([i.tobytes() for i in ids], pa.binary())], ["doc_id", "start", "n_tokens", "ids"])
                    start += int(counts.sum())

    # One task per file: a list of files is too small for Spark to split by itself.
    return files.repartition(max(files.count(), 1)).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_files_job(spark: SparkSession, folder: str, end_id: int = 1) -> DataFrame:
    """Write the corpus as token files and read them back: per document its position, its
    number of ids and their checksum."""
    files = write_token_files(table(spark, folder, "documents"), new_folder(spark, "token-files"),
                              vocabulary_file("word_bpe_49k.json"), end_id)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
