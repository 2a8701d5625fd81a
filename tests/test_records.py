"""GetRecord captures: outcomes, usable records, latest versions and per-repository counts."""

from __future__ import annotations

import pytest

from builders import RECORD_COLUMNS, at, get_record, oai_error
from harvestkit.operators import records

ID1, ID2, ID3 = "oai:a.example.org:1", "oai:a.example.org:2", "oai:b.example.org:3"


@pytest.fixture(scope="module")
def captures(spark):
    rows = [
        # Usable Dublin Core record, Dublin Core bound to another prefix, a bare '&' in the title.
        (1, 10, 100, ID1, "oai_dc", 200, get_record(ID1, "2020-01-01", [
            ("title", "Título & más", "es"), ("title", "Title", "en"), ("creator", "Pérez, Ana"),
            ("identifier", "https://a.example.org/handle/1/1"), ("identifier", " https://x"),
            ("identifier", "local:1")], dc_prefix="d").replace("&amp;", "&"), None, at(1)),
        # Same rec_id again: an exact copy.
        (1, 10, 100, ID1, "oai_dc", 200, get_record(ID1, "2020-01-01", [
            ("title", "Título & más", "es"), ("title", "Title", "en"), ("creator", "Pérez, Ana"),
            ("identifier", "https://a.example.org/handle/1/1"), ("identifier", " https://x"),
            ("identifier", "local:1")], dc_prefix="d").replace("&amp;", "&"), None, at(1)),
        # A newer version of ID1 in a later run, then a deletion of ID2.
        (2, 11, 100, ID1, "oai_dc", 200, get_record(ID1, "2021-05-05", [("title", "Only one", "en")]), None, at(50)),
        (3, 10, 100, ID2, "oai_dc", 200, get_record(ID2, "2020-02-02", [("title", "Two", "es")]), None, at(2)),
        (4, 11, 100, ID2, "oai_dc", 200, get_record(ID2, "2022-02-02", deleted=True), None, at(51)),
        # Failures: network, HTTP, truncated body, protocol error, other format.
        (5, 10, 100, ID3, "oai_dc", None, None, "timeout", at(3)),
        (6, 10, 100, ID3, "oai_dc", 503, "<html>busy</html>", None, at(4)),
        (7, 10, 100, ID3, "oai_dc", 200, get_record(ID3, "2020-03-03", [("title", "T")])[:80], None, at(5)),
        (8, 10, 100, ID3, "qdc", 200, oai_error("idDoesNotExist"), None, at(6)),
        (9, 12, 200, ID3, "oai_dc", 200, get_record(ID3, "2020-03-03", [("title", "B", "es")]), None, at(7)),
        (10, 12, 200, "oai:b.example.org:4", "oai_dc", 200,
         get_record("oai:b.example.org:X", "2020-04-04", [("title", "Mismatch")]), None, at(8)),
    ]
    return spark.createDataFrame(rows, RECORD_COLUMNS)


def test_every_capture_gets_one_outcome(captures):
    got = {r.rec_id: (r.outcome, r.oai_error_code) for r in records.item_records(captures).collect()}
    assert got == {1: ("record", None), 2: ("record", None), 3: ("record", None), 4: ("deleted", None),
                   5: ("network_error", None), 6: ("http_error", None), 7: ("malformed", None),
                   8: ("oai_error", "idDoesNotExist"), 9: ("record", None), 10: ("record", None)}


def test_quarantine_reasons(captures):
    got = {r.rec_id: (r.valid, r.reason) for r in records.record_quarantine(captures).collect()}
    assert got[1] == (True, None)
    assert got[4] == (False, "deleted")
    assert got[5] == (False, "network") and got[6] == (False, "http") and got[7] == (False, "malformed")
    assert got[8] == (False, "oai_error") and got[10] == (False, "identifier_mismatch")


def test_item_errors_keep_every_failure(captures):
    got = {(r.run_id, r.identifier): r for r in records.item_errors(captures).collect()}
    row = got[(10, ID3)]
    assert row.n_errors == 4 and row.last_prefix == "qdc" and row.last_message == "oai idDoesNotExist"


def test_latest_versions_and_deletions(captures):
    got = {(r.repo_id, r.identifier): r for r in records.latest_record_versions(captures).collect()}
    assert got[(100, ID1)].rec_id == 2 and got[(100, ID1)].n_versions == 2
    assert got[(100, ID2)].deleted and got[(100, ID2)].rec_id == 4
    assert (100, ID3) not in got and got[(200, ID3)].rec_id == 9


def test_monthly_activity_counts_latest_versions(captures):
    got = {(r.repo_id, r.month): (r.n_items, r.n_deleted) for r in records.monthly_datestamp_activity(captures).collect()}
    # Latest versions: ID1 -> 2021-05 (rec 2), ID2 -> 2022-02 deleted (rec 4), repo 200 items -> 2020-03, 2020-04.
    assert got == {(100, "2021-05"): (1, 0), (100, "2022-02"): (1, 1), (200, "2020-03"): (1, 0), (200, "2020-04"): (1, 0)}
