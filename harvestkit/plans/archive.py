"""Harvest archives: each successful run exported as zip files in the harvest layout,
and the scan that reads such archives back as rows.

Layout of one run (run-level entries at the top, one directory per item):

    identify.xml, metadata_formats.xml, sets.xml, error_no_dublin_core
    <item>/id.xml, <item>/<prefix>.xml, <item>/files/<name>, <item>/error

``<item>`` is the stable item id of (endpoint URL, OAI identifier). A run is split into
shards of about equal bytes, an item's entries together. A task writes a shard as a stream
and holds a few pieces of an entry at a time, so entries and items may have any size.
"""

from __future__ import annotations

import io
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestkit.llm.storage import written
from harvestkit.operators import protocol as P
from harvestkit.operators.files import table_location
from harvestkit.session import shared_dir
from harvestkit.operators.links import record_files
from harvestkit.operators.records import capture_outcome
from harvestkit.sources.tables import table, without_copies

ENTRY_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("identifier", T.StringType()),
    T.StructField("entry", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("archive", T.StringType()),
    T.StructField("size", T.LongType()),
])
_ARROW_ENTRY = pa.schema([("run_id", pa.int64()), *[(name, pa.string()) for name in ("identifier", "entry", "path", "archive")], ("size", pa.int64())])


def safe_name(name: Column) -> Column:
    """A file name reduced to its part after the last '/' or '\\'; '.', '..' and ''
    become '_' so an entry never leaves its item directory."""
    base = F.regexp_extract(name, r"([^/\\]*)$", 1)
    return F.when(base.isin("", ".", ".."), F.lit("_")).otherwise(base)


def _answered_bodies(facts: DataFrame, responses: DataFrame) -> DataFrame:
    """Body of the answered response of each protocol request, with its outcome."""
    ans = P.answered(facts, "cursor")
    return ans.join(responses.select("resp_id", "body"), "resp_id")


def archive_runs(responses: DataFrame) -> DataFrame:
    """Runs whose Identify, ListMetadataFormats and first ListIdentifiers requests were
    answered with status 200 and OAI-PMH XML without an error."""
    facts = P.facts_of(responses.where(F.col("verb").isin("Identify", "ListMetadataFormats", "ListIdentifiers")))
    first_seen = F.min("fetched_at").over(Window.partitionBy("run_id", "request_url"))
    ans = P.answered(facts.withColumn("first_seen", first_seen), "first_seen")
    good = F.col("outcome") == "ok"
    per = ans.groupBy("run_id").agg(
        F.max_by(good, F.when(F.col("verb") == "Identify", F.struct("first_seen", "resp_id"))).alias("i"),
        F.max_by(good, F.when(F.col("verb") == "ListMetadataFormats", F.struct("first_seen", "resp_id"))).alias("f"),
        F.min_by(good, F.when(F.col("verb") == "ListIdentifiers", F.struct("first_seen", "resp_id"))).alias("l"))
    return per.where(F.coalesce(F.col("i") & F.col("f") & F.col("l"), F.lit(False))).select("run_id")


def header_xml(identifier: Column, datestamp: Column, set_specs: Column, deleted: Column) -> Column:
    """The header of an item as an OAI-PMH ``header`` element."""
    def esc(c: Column) -> Column:
        return F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))
    specs = F.array_join(F.transform(set_specs, lambda s: F.concat(F.lit("<setSpec>"), esc(s), F.lit("</setSpec>"))), "")
    return F.concat(F.lit('<header xmlns="http://www.openarchives.org/OAI/2.0/"'),
                    F.when(deleted, F.lit(' status="deleted"')).otherwise(F.lit("")), F.lit(">"),
                    F.lit("<identifier>"), esc(identifier), F.lit("</identifier>"),
                    F.lit("<datestamp>"), F.coalesce(esc(datestamp), F.lit("")), F.lit("</datestamp>"),
                    specs, F.lit("</header>"))


def archive_entries(responses: DataFrame, records: DataFrame, runs: DataFrame,
                    pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """(run_id, identifier, entry, path, content) of every entry of every archived run."""
    return sized_entries(responses, records, runs, pages, fetches)[0]


def sized_entries(responses: DataFrame, records: DataFrame, runs: DataFrame,
                  pages: DataFrame, fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The entries of every archived run, and (run_id, identifier, size) of the headers, records
    and files among them, which is known before their bytes are read."""
    # Responses are parsed once into compact facts; the qualifying runs are a few rows
    # per harvest. Both are written once to the shared folder because every part of
    # the archive reads them. The runs are read back as a table, so that Spark knows how few they are
    # and does not shuffle the captures that are joined with them.
    shared_dir(responses.sparkSession)
    facts = P.protocol_facts(responses).checkpoint()
    ok_runs = written(archive_runs(facts), "archived-runs")
    ok_facts = facts.join(ok_runs, "run_id", "left_semi")
    bodies = _answered_bodies(ok_facts, responses)
    first_body = (bodies.groupBy("run_id", "verb")
                  .agg(F.min_by(F.coalesce("body", F.lit("")), F.struct("cursor", "resp_id")).alias("body")))
    names = F.create_map(F.lit("Identify"), F.lit("identify.xml"), F.lit("ListMetadataFormats"),
                         F.lit("metadata_formats.xml"), F.lit("ListSets"), F.lit("sets.xml"))
    run_level = (first_body.where(F.col("verb").isin("Identify", "ListMetadataFormats", "ListSets"))
                 .select("run_id", F.lit(None).cast("string").alias("identifier"),
                         F.try_element_at(names, F.col("verb")).alias("entry"),
                         F.encode("body", "UTF-8").alias("content")))
    no_dc = (P.answered_formats(ok_facts)
             .where(~F.exists("formats", lambda f: f["prefix"].eqNullSafe("oai_dc")))
             .select("run_id", F.lit(None).cast("string").alias("identifier"), F.lit("error_no_dublin_core").alias("entry"),
                     F.encode(F.lit("oai_dc is not offered"), "UTF-8").alias("content")))
    headers = P.item_headers(ok_facts, runs).drop("item_id").checkpoint()
    id_xml = headers.select("run_id", "identifier", F.lit("id.xml").alias("entry"),
                            F.encode(header_xml(F.col("identifier"), F.col("datestamp"), F.col("set_specs"), F.col("deleted")),
                                     "UTF-8").alias("content"))
    listed = headers.select("run_id", "identifier", F.lit(True).alias("listed"))
    # Captures are parsed where they lie and only their outcomes meet the listed items. Which
    # capture or download gives an entry is settled by ids.
    seen = (capture_outcome(records.join(ok_runs, "run_id", "left_semi").withColumn("size", F.octet_length("body").cast("bigint")))
            .select("rec_id", "run_id", "identifier", "prefix", "outcome", "message", "fetched_at", "landing_urls", "size")
            .join(listed, ["run_id", "identifier"], "left").dropDuplicates(["rec_id"]).checkpoint())
    outcomes = seen.where("listed")
    last = (outcomes.where(F.col("outcome").isin("record", "deleted"))
            .groupBy("run_id", "identifier", "prefix").agg(F.max_by("rec_id", F.struct("fetched_at", "rec_id")).alias("rec_id")))
    # Most captures are an entry. The others are few, so Spark brings their ids to the bodies,
    # which stay where they lie until they go to their archive.
    left_out = written(seen.select("rec_id").join(last, "rec_id", "left_anti"), "captures-left-out")
    good = (without_copies(records.select("rec_id", "run_id", "identifier", "prefix", "body"), ["rec_id"])
            .where("rec_id is not null").join(ok_runs, "run_id", "left_semi").join(left_out, "rec_id", "left_anti")
            .select("run_id", "identifier", F.concat(F.col("prefix"), F.lit(".xml")).alias("entry"), F.encode("body", "UTF-8").alias("content")))
    failed = (outcomes.where(~F.col("outcome").isin("record", "deleted"))
              .groupBy("run_id", "identifier")
              .agg(F.max_by("message", F.struct("fetched_at", "rec_id")).alias("message"))
              .select("run_id", "identifier", F.lit("error").alias("entry"),
                      F.encode(F.coalesce("message", F.lit("error")), "UTF-8").alias("content")))
    page_items = (pages.join(ok_runs, "run_id", "left_semi")
                  .select("page_id", "run_id", "page_url"))
    urls = outcomes.select("run_id", "identifier", F.explode("landing_urls").alias("page_url")).distinct()
    downloads = written(record_files(pages.join(ok_runs, "run_id", "left_semi"), fetches)
                        .join(page_items, "page_id")
                        .join(urls, ["run_id", "page_url"])
                        .select("run_id", "identifier", F.concat(F.lit("files/"), safe_name(F.col("filename"))).alias("entry"), "fetch_id", "size")
                        .dropDuplicates(["run_id", "identifier", "entry"]), "archived-files")
    files = (downloads.join(without_copies(fetches.select("fetch_id", "body"), ["fetch_id"]), "fetch_id")
             .select("run_id", "identifier", "entry", F.col("body").alias("content")))
    items = id_xml.unionByName(good).unionByName(failed).unionByName(files)
    item_dir = P.item_id(F.col("request_url"), F.col("identifier"))
    items = items.join(runs.select("run_id", "request_url"), "run_id").select(
        "run_id", "identifier", "entry", F.concat_ws("/", item_dir, F.col("entry")).alias("path"), "content")
    top = run_level.unionByName(no_dc).select("run_id", "identifier", "entry", F.col("entry").alias("path"), "content")
    sizes = (id_xml.select("run_id", "identifier", F.length("content").cast("bigint").alias("size"))
             .unionByName(outcomes.join(left_out, "rec_id", "left_anti").select("run_id", "identifier", "size"))
             .unionByName(downloads.select("run_id", "identifier", "size")))
    return top.unionByName(items), sizes


def shards(entries: DataFrame, shard_bytes: int, buckets: int = 4096) -> DataFrame:
    """(run_id, bucket, shard): where the items of each run go, by running totals of bytes.

    Items are hashed to ``buckets``, and whole buckets to shards of about ``shard_bytes``; the
    run's own entries come first.
    """
    before = Window.partitionBy("run_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    return (entries.groupBy("run_id", _bucket(buckets).alias("bucket")).agg(F.sum("size").alias("size"))
            .select("run_id", "bucket", F.floor(F.coalesce(F.sum("size").over(before), F.lit(0)) / shard_bytes).alias("shard")))


def _bucket(buckets: int) -> Column:
    return F.when(F.col("identifier").isNull(), -1).otherwise(F.pmod(F.xxhash64("identifier"), F.lit(buckets)))


def write_archives(entries: DataFrame, base: str, shard_bytes: int = 256 << 20, piece_bytes: int = 64 << 10,
                   sizes: DataFrame | None = None) -> DataFrame:
    """Write every run's entries into zip shards under ``base``; return the entry list with
    archive path and byte size. Entries are stored sorted by path.

    ``sizes`` (run_id, identifier, size) say how many bytes the items have. Without them
    ``entries`` should be a stored table, as it is then read once for the sizes and once for the bytes.
    Most runs fill one shard. Only items of later shards are listed, which is a small table, so
    that the bytes are shuffled once: to their shards.
    """
    sized = entries.withColumn("size", F.length("content").cast("bigint"))
    last = F.floor(F.greatest(F.col("size") - 1, F.lit(0)) / piece_bytes)
    later = written(shards(sized if sizes is None else sizes, shard_bytes).where("shard > 0"), "later-shards")
    pieces = (sized.withColumn("bucket", _bucket(4096)).join(later, ["run_id", "bucket"], "left")
              .select("run_id", F.coalesce("shard", F.lit(0)).alias("shard"), "path", F.explode(F.sequence(F.lit(0), last)).alias("piece"), "identifier", "entry", "size", "content")
              .withColumn("content", F.substring("content", (F.col("piece") * piece_bytes + 1).cast("int"), F.lit(piece_bytes))))

    def write(batches):
        fs, root = pafs.FileSystem.from_uri(base)
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (run_id, shard), parts in groupby(rows, key=lambda row: row[:2]):
            folder = f"{root}/run_id={run_id}"
            fs.create_dir(folder, recursive=True)
            target, listing = f"{folder}/part-{shard:05d}.zip", []
            # A retried or speculative task writes its own temporary file and moves it into
            # place, so a reader never sees a half-written archive.
            staging = f"{target}.tmp-{uuid.uuid4().hex}"
            with fs.open_output_stream(staging) as out, zipfile.ZipFile(out, "w") as archive:
                for path, contents in groupby(parts, key=lambda row: row[2]):
                    info = zipfile.ZipInfo(path)
                    info.compress_type = zipfile.ZIP_DEFLATED
                    with archive.open(info, "w", force_zip64=True) as stored:
                        for *_, identifier, entry, size, content in contents:
                            stored.write(content)
                    listing.append({"run_id": run_id, "identifier": identifier, "entry": entry, "path": path, "archive": target, "size": size})
            fs.move(staging, target)
            yield from pa.Table.from_pylist(listing, _ARROW_ENTRY).to_batches(10_000)

    return (pieces.repartition("run_id", "shard").sortWithinPartitions("run_id", "shard", "path", "piece")
            .mapInArrow(write, ENTRY_SCHEMA))


def _as_uri(path: str) -> str:
    """A path as a URI pyarrow can open (local paths get the file scheme)."""
    if "://" in path:
        return path
    if path.startswith("file:"):
        path = path[len("file:"):]
    return "file://" + path


def build_archives(spark: SparkSession, folder: str) -> str:
    """Write the archives of the captures in ``folder`` to a new place; return it."""
    responses, records, runs, pages, fetches = [table(spark, folder, n) for n in (
        "oai_responses", "oai_records", "harvest_runs", "landing_pages", "file_fetches")]
    base = f"{table_location(spark, 'harvest_archive', folder)}/{uuid.uuid4().hex}"
    entries, sizes = sized_entries(responses, records, runs, pages, fetches)
    write_archives(entries, _as_uri(base), sizes=sizes).write.parquet(f"{base}/_entries")
    return base


def harvest_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export each successful harvest as zip archives and list their entries."""
    base = build_archives(spark, folder)
    return spark.read.parquet(f"{base}/_entries").select("run_id", "identifier", "entry")


_STORED = "harvest string, item string, name string, size long, content binary, error string"


def _stored_files(harvest: str, source, first: int = 0, last: int | None = None) -> Iterator[tuple]:
    """The files of an open archive, from number ``first`` up to ``last``."""
    try:
        with zipfile.ZipFile(source) as archive:
            for info in archive.infolist()[first:last]:
                if info.is_dir():
                    continue
                item, folder, name = info.filename.partition("/")
                item, name = (item, name) if folder else (None, item)
                try:
                    data = archive.read(info)
                    yield harvest, item, name, len(data), data, None
                except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError) as e:
                    yield harvest, item, name, None, None, str(e)
    except (zipfile.BadZipFile, EOFError, ValueError) as e:
        yield harvest, None, None, None, None, str(e)


def _frames(rows: Iterator[tuple], batch_bytes: int) -> Iterator[pd.DataFrame]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += row[3] or 0
        if size >= batch_bytes:
            yield pd.DataFrame(held, columns=[field.split()[0] for field in _STORED.split(", ")]).astype({"size": "Int64"})
            held, size = [], 0
    if held:
        yield pd.DataFrame(held, columns=[field.split()[0] for field in _STORED.split(", ")]).astype({"size": "Int64"})


def scan_archives(archives: DataFrame, batch_bytes: int = 16 << 20) -> DataFrame:
    """Every file stored in zip archives (``harvest``, ``content``): harvest, item, file name,
    size and bytes.

    Files without a folder belong to the harvest and have a null ``item``. An archive or file
    that cannot be read gives a row with the ``error`` and no content. Files are handed on in
    batches of about ``batch_bytes``.
    """
    def read(frames):
        yield from _frames((row for frame in frames for harvest, content in zip(frame["harvest"], frame["content"])
                            for row in _stored_files(harvest, io.BytesIO(content if content is not None else b""))), batch_bytes)

    return archives.mapInPandas(read, _STORED)


def scan_archive_files(spark: SparkSession, base: str, task_bytes: int = 128 << 20, batch_bytes: int = 16 << 20) -> DataFrame:
    """Like ``scan_archives``, for the zip files below ``base``, of any size.

    The directory at an archive's end is read first, and its files are dealt out in portions
    of about ``task_bytes``. Each portion is read by a task of its own, by ranges, so a large
    archive is read by many tasks. ``harvest`` is the archive's path.
    """
    paths = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.zip").load(base).select("path"))

    def portions(frames):
        for frame in frames:
            for path in frame["path"]:
                cuts, size = [0], 0
                try:
                    with _open(path) as source, zipfile.ZipFile(source) as archive:
                        infos = archive.infolist()
                except (zipfile.BadZipFile, EOFError, ValueError):
                    infos = []  # reading its one portion reports the error
                for n, info in enumerate(infos):
                    if size >= task_bytes:
                        cuts.append(n)
                        size = 0
                    size += info.compress_size
                yield pd.DataFrame({"path": path, "first": cuts, "last": [*cuts[1:], max(len(infos), 1)]})

    def read(frames):
        for frame in frames:
            for path, first, last in zip(frame["path"], frame["first"], frame["last"]):
                with _open(path) as source:
                    yield from _frames(_stored_files(path, source, first, last), batch_bytes)

    dealt = paths.mapInPandas(portions, "path string, first long, last long").checkpoint()
    return dealt.repartition(max(dealt.count(), 1)).mapInPandas(read, _STORED)


def _open(path: str):
    fs, name = pafs.FileSystem.from_uri(_as_uri(path))
    return fs.open_input_file(name)


def harvest_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every file of the stored harvests, with those that cannot be read."""
    return scan_archives(table(spark, folder, "stored_harvests").select(F.col("name").alias("harvest"), "content"))
