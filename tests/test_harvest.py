"""Harvest plans: routing, coverage, archives."""

from __future__ import annotations

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from builders import RECORD_COLUMNS, RESPONSE_COLUMNS, at, get_record, identify, list_formats, list_identifiers, token
from harvestkit.plans import archive
from harvestkit.sources.fetch import fetch_responses_job
from harvestkit.sources.tables import table

BASE = "https://repo.example.org/oai"


@pytest.fixture(scope="module")
def harvest_tables(spark):
    li = BASE + "?verb=ListIdentifiers&metadataPrefix=oai_dc"
    responses = spark.createDataFrame([
        (1, 1, "Identify", BASE + "?verb=Identify", 200, identify("R", "repo.example.org"), None, at(1)),
        (2, 1, "ListMetadataFormats", BASE + "?verb=ListMetadataFormats", 200, list_formats(["oai_dc", "qdc"]), None, at(2)),
        (3, 1, "ListIdentifiers", li, 200, list_identifiers([("oai:r:1", "2020-01-01", [], False),
                                                             ("oai:r:2", "2020-01-01", [], False)], token("")), None, at(3)),
        (4, 2, "Identify", "https://j.example.org/oai?verb=Identify", 503, "<html>down</html>", None, at(1)),
    ], RESPONSE_COLUMNS)
    page_url = "https://repo.example.org/handle/1/1"
    records = spark.createDataFrame([
        (1, 1, 7, "oai:r:1", "oai_dc", 200, get_record("oai:r:1", "2020-01-01", [
            ("title", "A"), ("identifier", page_url), ("identifier", "https://repo.example.org/handle/1/9")]), None, at(4)),
        (2, 1, 7, "oai:r:1", "qdc", 500, "<html>err</html>", None, at(5)),
        (3, 1, 7, "oai:r:2", "oai_dc", None, None, "timeout", at(6)),
        (4, 2, 8, "oai:j:1", "oai_dc", 200, get_record("oai:j:1", "2020-01-01", [("identifier", "https://j.example.org/a/1")]),
         None, at(7)),
    ], RECORD_COLUMNS)
    runs = spark.createDataFrame([(1, 7, BASE, at(0), at(100), None, None),
                                  (2, 8, "https://j.example.org/oai", at(0), at(100), None, None)],
                                 "run_id bigint, repo_id bigint, request_url string, started_at timestamp, "
                                 "finished_at timestamp, resume_of bigint, resume_token string")
    repos = spark.createDataFrame([(7, BASE, "REPOSITORY"), (8, "https://j.example.org/oai", "JOURNAL")],
                                  "repo_id bigint, base_url string, source_type string")
    html = ('<div class="panel panel-info"><a href="/bitstream/1/1/1/a.pdf">a</a>'
            '<a href="/bitstream/1/1/2/..%5Cb.pdf">b</a></div>')
    pages = spark.createDataFrame([(1, 1, page_url, 200, "text/html", html, at(8))],
                                  "page_id bigint, run_id bigint, page_url string, status int, content_type string, "
                                  "html string, fetched_at timestamp")
    fetches = spark.createDataFrame([
        (1, 1, "https://repo.example.org/bitstream/1/1/1/a.pdf", 200, {"Content-Disposition": 'attachment; filename="../../a.pdf"'}, b"%PDF-a", None, at(9)),
        (2, 1, "https://repo.example.org/bitstream/1/1/2/..%5Cb.pdf", 200, {}, b"%PDF-b", None, at(10)),
    ], "fetch_id bigint, run_id bigint, url string, status int, headers map<string,string>, body binary, error string, fetched_at timestamp")
    return responses, records, runs, repos, pages, fetches


def test_archive_layout_round_trip(spark, harvest_tables, tmp_path):
    responses, records, runs, _, pages, fetches = harvest_tables
    entries = archive.archive_entries(responses, records, runs, pages, fetches)
    listing = archive.write_archives(entries, "file://" + str(tmp_path)).collect()
    names = sorted(((r.identifier or ""), r.entry) for r in listing)
    assert names == sorted([("", "identify.xml"), ("", "metadata_formats.xml"),
                            ("oai:r:1", "id.xml"), ("oai:r:1", "oai_dc.xml"), ("oai:r:1", "error"),
                            ("oai:r:1", "files/a.pdf"), ("oai:r:1", "files/..%5Cb.pdf"),
                            ("oai:r:2", "id.xml"), ("oai:r:2", "error")])
    for row in listing:
        if row.identifier is not None:
            item_dir = row.path.split("/")[0]
            assert row.path == f"{item_dir}/{row.entry}" and ".." not in row.path.split("/")
    scanned = {(r.item, r.name): r.content for r in archive.scan_archive_files(spark, str(tmp_path)).collect()}
    oai_dc = [v for (item, name), v in scanned.items() if name == "oai_dc.xml"]
    assert oai_dc == [records.where("rec_id = 1").first().body.encode()]
    with zipfile.ZipFile(io.BytesIO(open(listing[0].archive.replace("file://", ""), "rb").read())) as zf:
        assert sorted(zf.namelist()) == sorted(r.path for r in listing)


def test_archive_takes_the_last_capture_of_listed_items(spark, harvest_tables, tmp_path):
    """The sizes of the entries are known before any body is read again."""
    responses, records, runs, _, pages, fetches = harvest_tables

    def capture(rec_id, identifier, title, minute, prefix="oai_dc"):
        return rec_id, 1, 7, identifier, prefix, 200, get_record(identifier, "2020-01-01", [("title", title)]), None, at(minute)

    more = [capture(10, "oai:r:2", "later", 20), capture(11, "oai:r:2", "earlier", 10), capture(12, "oai:r:9", "not listed", 10),
            capture(13, "oai:r:2", "other format", 5, "qdc"), (14, 1, 7, "oai:r:2", "mods", 200, None, None, at(9))]
    records.unionByName(spark.createDataFrame(more + more[:2] * 3, RECORD_COLUMNS)).write.parquet(f"{tmp_path}/records")
    entries, sizes = archive.sized_entries(responses, spark.read.parquet(f"{tmp_path}/records"), runs, pages, fetches)
    found = {(r.identifier, r.entry): bytes(r.content) for r in entries.collect()}
    assert len(found) == entries.count()
    assert {entry for item, entry in found if item == "oai:r:2"} == {"id.xml", "oai_dc.xml", "qdc.xml", "error"}
    assert b"later" in found["oai:r:2", "oai_dc.xml"] and not any(item == "oai:r:9" for item, _ in found)
    expected = {item: sum(len(v) for (of, entry), v in found.items() if of == item and entry != "error") for item, _ in found if item}
    assert {r.identifier: r.size for r in sizes.groupBy("identifier").agg(F.sum("size").alias("size")).collect()} == expected
    assert "body" not in sizes._jdf.queryExecution().executedPlan().toString()


def test_every_requested_url_is_fetched_once(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    wanted = {r.url for r in table(spark, folder, "fetch_requests").collect()}
    answered = [r.url for r in fetch_responses_job(spark, folder).collect()]
    assert len(answered) == len(wanted) and set(answered) == wanted


RUNS = "run_id bigint, repo_id bigint, request_url string, started_at timestamp, finished_at timestamp, resume_of bigint, resume_token string"


def test_unreadable_archives_are_reported(spark):
    sink = io.BytesIO()
    with zipfile.ZipFile(sink, "w") as archive_file:
        archive_file.writestr("identify.xml", "i")
        archive_file.writestr("item/files/a b.pdf", "")
    # Made up for the test: the second archive is cut off.
    stored = spark.createDataFrame([("good", bytearray(sink.getvalue())), ("cut", bytearray(sink.getvalue()[:40])), ("none", None)], "harvest string, content binary")
    rows = archive.scan_archives(stored, batch_bytes=1).collect()
    assert {(r.harvest, r.item, r.name, r.size) for r in rows if r.error is None} == {("good", None, "identify.xml", 1), ("good", "item", "files/a b.pdf", 0)}
    assert sorted(r.harvest for r in rows if r.error) == ["cut", "none"]


def test_archived_bytes_are_shuffled_only_to_their_archive(spark, tmp_path):
    rows = [(1, f"item {n}", "id.xml", f"{n}/id.xml", bytearray(b"x" * 50)) for n in range(20)]
    spark.createDataFrame(rows, "run_id long, identifier string, entry string, path string, content binary").write.parquet(f"{tmp_path}/entries")
    listing = archive.write_archives(spark.read.parquet(f"{tmp_path}/entries"), f"file://{tmp_path}/archives", shard_bytes=300)
    assert listing._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    found = listing.collect()
    assert len(found) == 20 and len({r.archive for r in found}) > 1


def test_large_items_span_pieces_and_portions(spark, tmp_path):
    """Items above the size of a shard are stored whole, and several tasks read an archive."""
    contents = {(run, f"item {n}", f"files/{n}"): bytes([n]) * (1000 * n) for run in (1, 2) for n in range(8)}
    entries = spark.createDataFrame([(run, None, "identify.xml", "identify.xml", b"") for run in (1, 2)] + [
        (run, item, entry, f"{item}/{entry}", bytearray(data)) for (run, item, entry), data in contents.items()],
        "run_id long, identifier string, entry string, path string, content binary")
    listing = archive.write_archives(entries, f"file://{tmp_path}", shard_bytes=5000, piece_bytes=300).collect()
    assert {(r.run_id, r.identifier, r.entry): r.size for r in listing if r.identifier} == {k: len(v) for k, v in contents.items()}
    archives = {r.archive for r in listing}
    assert 4 < len(archives) < 16
    (tmp_path / "cut.zip").write_bytes(b"PK made up for the test")
    files = archive.scan_archive_files(spark, str(tmp_path), task_bytes=1)
    assert files.rdd.getNumPartitions() == len(listing) + 1
    rows = files.collect()
    assert sorted(bytes(r.content) for r in rows if r.item) == sorted(contents.values())
    assert [r.error is None for r in rows if r.harvest.endswith("cut.zip")] == [False]
