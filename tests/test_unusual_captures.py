"""Captures that hold something else than expected, and tables without rows."""

from __future__ import annotations

import json

from builders import OAI, RECORD_COLUMNS, RESPONSE_COLUMNS, at, envelope, get_record, identify, list_formats, list_identifiers, oai_error
from harvestkit.operators import protocol
from harvestkit.plans.live import record_failures

NO_RECORD = f'<OAI-PMH xmlns="{OAI}"><GetRecord/></OAI-PMH>'
BODIES = {1: get_record("i1", "2020"), 2: "<html><body>Busy</body></html>", 3: NO_RECORD, 4: oai_error("idDoesNotExist"),
          5: get_record("i5", "2020", deleted=True), 6: "<r"}
RUNS = "run_id long, repo_id long, request_url string, started_at timestamp, finished_at timestamp, resume_of long, resume_token string"


def captures(spark):
    return spark.createDataFrame([(n, 1, 1, f"i{n}", "oai_dc", 200, body, None, at(n)) for n, body in BODIES.items()], RECORD_COLUMNS)


def responses(spark, prefixes=("oai_dc",)):
    url = "https://repo.example.org/oai?verb="
    bodies = {"Identify": identify("R", "r"), "ListMetadataFormats": list_formats(list(prefixes)), "ListSets": envelope("ListSets", ""),
              "ListIdentifiers": list_identifiers([(f"i{n}", "2020", (), n == 5) for n in BODIES])}
    return spark.createDataFrame([(n, 1, verb, url + verb, 200, body, None, at(n)) for n, (verb, body) in enumerate(bodies.items())], RESPONSE_COLUMNS)


def runs(spark):
    return spark.createDataFrame([(1, 1, "https://repo.example.org/oai", at(0), at(9), None, None)], RUNS)


def test_format_without_prefix_does_not_hide_a_run(spark):
    assert [r.run_id for r in protocol.missing_dublin_core(responses(spark, ["", "mods"]), runs(spark)).collect()] == [1]
    assert protocol.missing_dublin_core(responses(spark, ["", "oai_dc"]), runs(spark)).collect() == []


def test_later_failures_are_added(spark, tmp_path):
    failures = spark.createDataFrame([(1, "u", "http_error", "500"), (2, "v", "missing", None)], "endpoint_id long, url string, outcome string, detail string")
    for seen in (failures.where("endpoint_id = 1"), failures, failures):
        record_failures(seen, f"{tmp_path}/failures")
    assert sorted(r.endpoint_id for r in spark.read.parquet(f"{tmp_path}/failures").collect()) == [1, 2]
