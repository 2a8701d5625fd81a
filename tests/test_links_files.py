"""Landing pages, bitstream links, file names, content checks and file storage."""

from __future__ import annotations

import hashlib

import pytest
from builders import at
from harvestkit.functions.html import panel_hrefs_of
from harvestkit.operators import files, links

PAGE = "https://h.example.org/handle/1/2"
A, B = "/bitstream/1/2/a.pdf", "/bitstream/1/2/b.pdf"


def panel(*hrefs, cls="panel panel-info"):
    anchors = "".join(f'<a href="{h}">x</a>' if h is not None else "<a>x</a>" for h in hrefs)
    return f'<div class="{cls}"><div class="panel-body">{anchors}</div></div>'


def test_panel_anchor_rules():
    assert panel_hrefs_of(panel(A, A, "/help") + '<a href="/bitstream/1/2/9/out.pdf">o</a>') == [A, A, "/help"]
    assert panel_hrefs_of(panel(A, cls="panel panel-info wide")) == []
    assert panel_hrefs_of(panel(A, cls="panel-info panel")) == []
    assert panel_hrefs_of(panel("", None, A)) == [A]
    assert panel_hrefs_of('<div class="panel panel-info"><div class="panel panel-info"><a href="/x?a=1&amp;b=2">x</a></div></div>') == ["/x?a=1&b=2"]
    assert panel_hrefs_of(None) is None


CASES = {
    1: ([A, A, B, A], [A, B, A]),
    2: ([A, "/help", A], [A]),
    3: (["", None], []),
    4: (["/bitstream/1/23/c.pdf"], ["/bitstream/1/23/c.pdf"]),
    5: (["/bitstream/handle/1/2/a.pdf"], []),
    6: (["https://h.example.org/bitstream/1/2/a.pdf"], ["https://h.example.org/bitstream/1/2/a.pdf"]),
    7: (["https://elsewhere.example.org/bitstream/1/2/a.pdf"], []),
}


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(pid, 1, PAGE, 200, "text/html", panel(*hrefs), at(pid)) for pid, (hrefs, _) in CASES.items()]
    rows.append((8, 1, PAGE, 404, "text/html", panel(A), at(8)))
    rows.append((9, 1, PAGE, None, None, None, at(9)))
    return spark.createDataFrame(rows, "page_id bigint, run_id bigint, page_url string, status int, "
                                       "content_type string, html string, fetched_at timestamp")


def test_bitstream_links(pages):
    got = {}
    for r in links.bitstream_links(pages).collect():
        got.setdefault(r.page_id, []).append((r.link_no, r.url))
    for pid, (_, expected) in CASES.items():
        want = [(i, u if u.startswith("http") else "https://h.example.org" + u) for i, u in enumerate(expected)]
        assert sorted(got.get(pid, [])) == want, pid
    assert 8 not in got and 9 not in got


HEADERS = "map<string,string>"


@pytest.fixture(scope="module")
def fetches(spark):
    url_a, url_b = "https://h.example.org" + A, "https://h.example.org" + B
    rows = [
        (1, 1, url_a, 200, {"Content-Disposition": 'attachment; filename="tesis final.pdf"', "Content-Type": "application/pdf"}, b"%PDF-1.5 a", None, at(1)),
        (1, 1, url_a, 200, {"Content-Disposition": 'attachment; filename="tesis final.pdf"', "Content-Type": "application/pdf"}, b"%PDF-1.5 a", None, at(1)),
        (2, 1, url_b, 200, {"content-disposition": 'attachment; filename="a"; x="b"', "content-type": "application/pdf"}, b"<!DOCTYPE html><p>err", None, at(2)),
        (3, 1, "https://h.example.org/bitstream/1/2/a%20b.pdf?sequence=1", 200, {}, b"\xff\xd8\xff\xe0", None, at(3)),
        (4, 1, "https://h.example.org/x/a.pdf", 200, {"Content-Disposition": "inline; filename=x.pdf"}, b"", None, at(4)),
        (5, 1, "https://h.example.org/y/b.pdf", 404, {"Content-Type": "text/html"}, b"<html>404", None, at(5)),
        (6, 1, "https://h.example.org/z/c.pdf", None, None, None, "timeout", at(6)),
        (7, 1, "https://mirror.example.org/c.pdf", 200, {"Content-Type": "APPLICATION/PDF; q=1"}, b"%PDF-1.5 a", None, at(7)),
        (8, 1, "https://h.example.org/d/../../x", 200, {"Content-Disposition": 'attachment; filename="../../x"'}, b"PK\x03\x04", None, at(8)),
    ]
    return spark.createDataFrame(rows, f"fetch_id bigint, run_id bigint, url string, status int, headers {HEADERS}, "
                                       "body binary, error string, fetched_at timestamp")


def test_file_names(fetches):
    got = {r.fetch_id: r.filename for r in files.file_names(fetches).collect()}
    assert got == {1: "tesis final.pdf", 2: 'a"; x="b', 3: "a%20b.pdf?sequence=1", 4: "a.pdf", 5: "b.pdf",
                   7: "c.pdf", 8: "../../x"}


def test_type_mismatch(fetches):
    got = {r.fetch_id: (r.declared, r.sniffed) for r in files.file_type_mismatch(fetches).collect()}
    assert got == {2: ("application/pdf", "text/html"), 3: (None, "image/jpeg"), 8: (None, "application/zip")}


def test_checksum_dedup(fetches):
    rows = files.file_checksum_dedup(fetches).collect()
    assert len(rows) == 1
    row = rows[0]
    assert row.sha256 == hashlib.sha256(b"%PDF-1.5 a").hexdigest() and row.n_fetches == 2 and row.size == 10
    assert row.urls == ["https://h.example.org" + A, "https://mirror.example.org/c.pdf"]


def test_file_downloads_and_record_files(spark, pages, fetches):
    got = {(r.page_id, r.link_no): r.outcome for r in links.file_downloads(pages, fetches).collect()}
    assert got[(1, 0)] == "file" and got[(1, 1)] == "file"
    assert got[(4, 0)] == "missing"
    named = {(r.page_id, r.filename): r.link_no for r in links.record_files(pages, fetches).collect()}
    assert named[(1, "tesis final.pdf")] == 2 and named[(1, 'a"; x="b')] == 1


def test_file_store_rerun_changes_nothing(spark, fetches, tmp_path):
    path = str(tmp_path / "store")
    files.store_files(fetches, path)
    first = sorted(files.read_file_store(spark, path).collect())
    files.store_files(fetches, path)
    second = sorted(files.read_file_store(spark, path).collect())
    assert first == second and len(first) == 5
    assert {r.url for r in first} == {"https://h.example.org" + A, "https://h.example.org" + B,
                                      "https://h.example.org/bitstream/1/2/a%20b.pdf?sequence=1",
                                      "https://mirror.example.org/c.pdf", "https://h.example.org/d/../../x"}


def test_file_store_keeps_equal_bytes_once(spark, tmp_path):
    def fetched(rows):
        return spark.createDataFrame([(i, url, 200, {"content-type": kind}, body, at(i)) for i, url, kind, body in rows],
                                     f"fetch_id bigint, url string, status int, headers {HEADERS}, body binary, fetched_at timestamp")

    def state():
        held = {r.url: (r.content_type, bytes(r.content)) for r in files.file_contents(spark, path).collect()}
        return held, spark.read.parquet(f"{path}/contents").count()

    path = str(tmp_path / "store")
    rows = [(1, "u", "a", b"same"), (2, "v", "b", b"same"), (3, "w", "c", b"old"), (4, "w", "c", b"new"), (5, "x", "d", b"once"), (6, None, "e", b"?")]
    files.store_files(fetched(rows), path)
    expected = {"u": ("a", b"same"), "v": ("b", b"same"), "w": ("c", b"new"), "x": ("d", b"once")}
    assert state() == (expected, 3)
    files.store_files(fetched([(7, "u", "a", b"new"), (8, "v", "b", b"other")]), path)
    assert state() == ({"u": ("a", b"new"), "v": ("b", b"other")}, 4)


def test_size_quantiles_are_observed_sizes(spark):
    runs = spark.createDataFrame([(1, 7)], "run_id bigint, repo_id bigint")
    rows = [(i, 1, f"u{i}", 200, {}, b"x" * (i % 97 + 1), None, at(i)) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, f"fetch_id bigint, run_id bigint, url string, status int, headers {HEADERS}, "
                                     "body binary, error string, fetched_at timestamp")
    sizes = sorted(i % 97 + 1 for i in range(1, 1001))
    row = files.file_size_quantiles(df, runs).first()
    assert row.n_files == 1000
    for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        exact_rank = -(-int(q * 1000 * 1000) // 1000)
        ranks = [i + 1 for i, s in enumerate(sizes) if s == value]
        assert min(abs(r - exact_rank) for r in ranks) <= 10


def test_html_after_long_white_space_is_sniffed(spark):
    from pyspark.sql import functions as F
    bodies = [b" " * 5000 + b"<HTML><body>x", b"\n\t<!DOCTYPE html>", b"<html>", b"<?xml version='1.0'?><html/>", b"   x"]
    df = spark.createDataFrame([(b,) for b in bodies], "body binary")
    got = [r.t for r in df.select(files.sniffed_type(F.col("body")).alias("t")).collect()]
    assert got == ["text/html", "text/html", "text/html", None, None]
