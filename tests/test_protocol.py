"""Protocol responses: answered requests, paging, sets, formats, headers and outcomes."""

from __future__ import annotations

import pytest

from builders import RESPONSE_COLUMNS, at, identify, list_formats, list_identifiers, list_sets, oai_error, token
from harvestkit.operators import protocol as P

BASE = "https://repo.example.org/oai"
RUNS = "run_id bigint, repo_id bigint, request_url string, started_at timestamp, finished_at timestamp, resume_of bigint, resume_token string"


@pytest.fixture(scope="module")
def runs(spark):
    return spark.createDataFrame([
        (1, 7, BASE, at(0), at(100), None, None),
        (2, 7, BASE, at(200), None, None, None),
        (3, 7, BASE, at(300), at(400), 2, "p2"),
        (4, 8, "https://other.example.org/oai", at(0), at(10), None, None),
        (5, 7, BASE, at(500), at(600), None, None),
    ], RUNS)


@pytest.fixture(scope="module")
def responses(spark):
    li = BASE + "?verb=ListIdentifiers&metadataPrefix=oai_dc"
    rows = [
        (1, 1, "Identify", BASE + "?verb=Identify", 200, identify("Repo", "repo.example.org"), None, at(1)),
        (2, 1, "ListMetadataFormats", BASE + "?verb=ListMetadataFormats", 200, list_formats(["oai_dc", "qdc"]), None, at(2)),
        (3, 1, "ListSets", BASE + "?verb=ListSets", 200, list_sets([("s1", "One"), ("s2", None)], token("t1", 0, 3)), None, at(3)),
        (4, 1, "ListSets", BASE + "?verb=ListSets&resumptionToken=t1", 200, list_sets([("s3", "Three"), ("s1", "Again")], token(None, 2, 3)), None, at(4)),
        # First page answered 503, then retried successfully.
        (5, 1, "ListIdentifiers", li, 503, "<html>busy</html>", None, at(5)),
        (6, 1, "ListIdentifiers", li, 200, list_identifiers([("i1", "2020-01-01", ["s1"], False),
                                                            ("i2", "2020-01-02", ["s1", "s3"], False)], token("p2", 0, 3)), None, at(6)),
        (7, 1, "ListIdentifiers", li + "&resumptionToken=p2", 200,
         list_identifiers([("i3", "2020-01-03", [], True), ("i2", "2020-02-02", ["s9"], False)], token("", 2, 3)), None, at(7)),
        # Run 2 stopped after its first page; run 3 resumes from token p2.
        (8, 2, "Identify", BASE + "?verb=Identify", 200, identify("Repo", "repo.example.org"), None, at(201)),
        (9, 2, "ListMetadataFormats", BASE + "?verb=ListMetadataFormats", 200, list_formats(["oai_dc"]), None, at(202)),
        (10, 2, "ListIdentifiers", li, 200, list_identifiers([("i1", "2020-01-01", [], False), ("i2", "2020-01-02", [], False)],
                                                              token("p2", 0, 3)), None, at(203)),
        (11, 3, "ListIdentifiers", li + "&resumptionToken=p2", 200,
         list_identifiers([("i3", "2021-01-01", [], False)], token("", 2, 3)), None, at(301)),
        # Run 4: Identify answered with HTML; ListIdentifiers refused.
        (12, 4, "Identify", "https://other.example.org/oai?verb=Identify", 200, "<html>not oai</html>", None, at(1)),
        (13, 4, "ListMetadataFormats", "https://other.example.org/oai?verb=ListMetadataFormats", 200, list_formats(["nlm"]), None, at(2)),
        (14, 4, "ListIdentifiers", "https://other.example.org/oai?verb=ListIdentifiers&metadataPrefix=oai_dc", 200,
         oai_error("cannotDisseminateFormat", "ListIdentifiers"), None, at(3)),
        # Run 5: a later complete listing of repo 7.
        (15, 5, "Identify", BASE + "?verb=Identify", 200, identify("Repo", "repo.example.org"), None, at(501)),
        (16, 5, "ListMetadataFormats", BASE + "?verb=ListMetadataFormats", 200, list_formats(["oai_dc"]), None, at(502)),
        (17, 5, "ListSets", BASE + "?verb=ListSets", 200, oai_error("noSetHierarchy", "ListSets"), None, at(503)),
        (18, 5, "ListIdentifiers", li, 200, list_identifiers([("i1", "2020-01-01", [], False), ("i2", "2023-01-01", [], False),
                                                               ("i3", "2020-01-03", [], True), ("i4", "2023-01-01", [], False)]),
         None, at(504)),
    ]
    return spark.createDataFrame(rows, RESPONSE_COLUMNS)


def test_response_outcomes_and_retries(responses):
    got = {r.resp_id: (r.outcome, r.code, r.retried) for r in P.response_validation(responses).collect()}
    assert got[5] == ("http_error", None, True) and got[6] == ("ok", None, False)
    assert got[12] == ("not_oai", None, False)
    assert got[14] == ("oai_error", "cannotDisseminateFormat", False)


def test_identity_formats_and_missing_dublin_core(responses, runs):
    ident = {r.run_id: r for r in P.repository_identity(responses).collect()}
    assert set(ident) == {1, 2, 5} and ident[1].repository_identifier == "repo.example.org"
    assert ident[1].granularity == "YYYY-MM-DD"
    formats = sorted((r.run_id, r.format_pos, r.prefix, r.schema) for r in P.metadata_formats(responses).collect())
    assert formats[:2] == [(1, 0, "oai_dc", "s-oai_dc"), (1, 1, "qdc", "s-qdc")]
    missing = [(r.run_id, r.repo_id, r.offered) for r in P.missing_dublin_core(responses, runs).collect()]
    assert missing == [(4, 8, ["nlm"])]


def test_sets_follow_every_page(responses):
    got = {(r.run_id, r.set_spec): r.set_name for r in P.set_list(responses).collect()}
    assert got == {(1, "s1"): "One", (1, "s2"): None, (1, "s3"): "Three"}
    counts = {(r.run_id, r.set_spec): (r.set_name, r.n_items, r.n_deleted) for r in P.set_item_counts(responses).collect()}
    assert counts[(1, "s1")] == ("One", 2, 0) and counts[(1, "s2")] == (None, 0, 0)
    assert counts[(1, "s9")] == (None, 1, 0)


def test_headers_keep_greatest_datestamp_and_stable_ids(responses, runs):
    got = {(r.run_id, r.identifier): r for r in P.item_headers(responses, runs).collect()}
    assert got[(1, "i2")].datestamp == "2020-02-02" and got[(1, "i2")].set_specs == ["s9"]
    assert got[(1, "i3")].deleted
    assert got[(1, "i1")].item_id == got[(2, "i1")].item_id != got[(1, "i2")].item_id


def test_resumption_chain(responses):
    got = {r.run_id: (r.n_pages, r.n_headers, r.complete, r.list_size, r.consistent)
           for r in P.resumption_chain_check(responses).collect()}
    assert got[1] == (2, 4, True, 3, False)
    assert got[2] == (1, 2, False, 3, True)
    assert got[5] == (1, 4, True, None, True)


def test_change_detection_between_listings(responses, runs):
    got = {r.identifier: r.change for r in P.harvest_change_detection(responses, runs).collect()}
    assert got == {"i1": "unchanged", "i2": "changed", "i3": "unchanged", "i4": "new"}
