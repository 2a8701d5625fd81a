"""Live harvests over recorded webs: against a plain walk, and stopped half-way."""

from __future__ import annotations

import hashlib
import re
import sys
from html import unescape
from urllib.parse import urljoin
from xml.etree import ElementTree

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from builders import get_record, identify, list_formats, list_identifiers, oai_error, token
from harvestkit.plans.live import (first_requests, harvest, harvested_urls, live_harvest_job, named_requests,
                                   open_requests)
from harvestkit.sources.fetch import RecordedReplies, deal, fetch_in_turn, fetch_responses, in_lanes
from harvestkit.sources.tables import table

OAI = "{http://www.openarchives.org/OAI/2.0/}"
REPLIES = ("reply_id long, url string, status int, headers map<string,string>, body binary, error string, seconds int")
QUEUE = "endpoint_id long, base_url string, source_type string"


def walk(base: str, with_pages: bool, web: dict) -> dict:
    """All URLs of one endpoint with their last answers, one request at a time."""
    seen = {}

    def ask(url, protocol=True):
        if url not in seen:
            replies = web.get(url, [])
            for attempt in range(4):
                reply = replies[min(attempt, len(replies) - 1)] if replies else None
                answered = reply and reply.status is not None and (reply.seconds or 0) <= 30
                if not answered:
                    seen.setdefault(url, (None, None))
                    break
                seen[url] = (reply.status, bytes(reply.body) if reply.body is not None else None)
                if reply.status != 503 or not protocol:
                    break
        return seen[url]

    def parsed(url):
        status, body = ask(url)
        try:
            tree = ElementTree.fromstring(re.sub(rb"&(?![A-Za-z#][A-Za-z0-9]*;)", b"&amp;", body)) if status == 200 else None
        except ElementTree.ParseError:
            return None
        return tree if tree is not None and tree.tag == OAI + "OAI-PMH" else None

    named = {}
    for verb, arguments in (("Identify", ""), ("ListMetadataFormats", ""), ("ListSets", ""),
                            ("ListIdentifiers", "&metadataPrefix=oai_dc")):
        url = f"{base}?verb={verb}{arguments}"
        while url:
            tree = parsed(url)
            if tree is None or {e.get("code") for e in tree.iter(OAI + "error")} - {"noSetHierarchy", "noRecordsMatch"}:
                return {}
            named.setdefault(verb, []).extend(e.text for e in tree.iter() if e.tag in (OAI + "identifier", OAI + "metadataPrefix"))
            following = tree.findtext(f".//{OAI}resumptionToken")
            url = following and f"{base}?verb={verb}&resumptionToken={following}"
    pages = set()
    for prefix in set(named["ListMetadataFormats"]):
        for item in set(named["ListIdentifiers"]):
            tree = parsed(f"{base}?verb=GetRecord&metadataPrefix={prefix}&identifier={item}")
            if tree is not None and prefix == "oai_dc":
                pages |= {e.text for e in tree.iter("{http://purl.org/dc/elements/1.1/}identifier")
                          if re.match("https?://", e.text or "")}
    for page in pages if with_pages else ():
        status, body = ask(page, False)
        panels = re.findall(r'<div class="panel panel-info">.*?</div>', (body or b"").decode("latin-1"), re.S) if status == 200 else []
        for href in re.findall(r'href="([^"]+)"', " ".join(panels)):
            link = urljoin(page, unescape(href))
            if page.replace("handle", "bitstream") in link:
                ask(link, False)
    return seen


def test_harvest_equals_a_plain_walk(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    web = {}
    for reply in table(spark, folder, "web_replies").orderBy("reply_id").collect():
        web.setdefault(reply.url, []).append(reply)
    expected = {(e.endpoint_id, url): (status, body if body is None else hashlib.sha256(body).hexdigest())
                for e in table(spark, folder, "harvest_queue").collect()
                for url, (status, body) in walk(e.base_url, e.source_type == "REPOSITORY", web).items()}
    got = [((r.endpoint_id, r.url), (r.status, r.sha256)) for r in live_harvest_job(spark, folder).collect()]
    assert len(got) == len(expected) and dict(got) == expected


# Made-up endpoints: 'good' lists two pages and is busy at first, 'bad' refuses to list.
GOOD, BAD = "https://good.example.org/oai", "https://bad.example.org/oai"
PAGE = "https://good.example.org/handle/1/1"


@pytest.fixture(scope="module")
def recorded(spark):
    header = lambda name: (name, "2024-01-01", (), False)
    answers = [(GOOD + "?verb=Identify", 503, "busy"), (GOOD + "?verb=Identify", 200, identify("Good", "good"))]
    for base in (GOOD, BAD):
        answers += [(base + "?verb=ListMetadataFormats", 200, list_formats(["oai_dc"])),
                    (base + "?verb=ListSets", 200, oai_error("noSetHierarchy", "ListSets"))]
    answers += [
        (BAD + "?verb=Identify", 200, identify("Bad", "bad")),
        (BAD + "?verb=ListIdentifiers&metadataPrefix=oai_dc", 200, oai_error("badArgument", "ListIdentifiers")),
        (GOOD + "?verb=ListIdentifiers&metadataPrefix=oai_dc", 200, list_identifiers([header("i1")], token("t1"))),
        (GOOD + "?verb=ListIdentifiers&resumptionToken=t1", 200, list_identifiers([header("i2")], token(None))),
        (GOOD + "?verb=GetRecord&metadataPrefix=oai_dc&identifier=i1", 200, get_record("i1", "2024-01-01", [("identifier", PAGE)])),
        (PAGE, 200, '<div class="panel panel-info"><a href="../../bitstream/1/handle">x</a>'
                    '<a href="/bitstream/1/1/1/a.pdf">a</a></div>'),
        (PAGE.replace("handle", "bitstream") + "/1/a.pdf", 200, "%PDF-1.5"),
    ]
    return RecordedReplies.of(spark.createDataFrame(
        [(i, url, status, {"Content-Type": "text/html"}, body.encode(), None, 1) for i, (url, status, body) in enumerate(answers)], REPLIES))


def test_stopped_harvest_goes_on_without_repeats(spark, recorded, tmp_path):
    queue = spark.createDataFrame([(1, GOOD, "REPOSITORY"), (2, BAD, "REPOSITORY"), (3, None, None), (None, GOOD, None)], QUEUE)

    class Stopping(RecordedReplies):
        def get(self, url, attempt, timeout):
            if "GetRecord" in url:
                raise RuntimeError("stopped")
            return super().get(url, attempt, timeout)

    # The workers cannot import this module, so the class travels by value.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    folder = str(tmp_path / "harvest")
    with pytest.raises(Exception):
        harvest(queue, Stopping(recorded.path), folder)
    captures = harvest(queue, recorded, folder)
    assert captures.count() == captures.select("endpoint_id", "url").distinct().count()
    got = {r.url: r.status for r in harvested_urls(captures).collect()}
    assert len(got) == 9 and got[PAGE.replace("handle", "bitstream") + "/1/a.pdf"] == 200
    assert got[GOOD + "?verb=Identify"] == 200 and got[GOOD + "?verb=GetRecord&metadataPrefix=oai_dc&identifier=i2"] is None
    failures = spark.read.parquet(folder + "/failures").collect()
    assert [(f.endpoint_id, f.outcome, f.detail) for f in failures] == [(2, "oai_error", "badArgument")]


def test_short_rounds_find_the_same(spark, recorded, tmp_path):
    queue = spark.createDataFrame([(1, GOOD, "REPOSITORY")], QUEUE)
    captures = harvest(queue, recorded, str(tmp_path / "short"), requests_per_round=2)
    assert harvested_urls(captures).count() == 9
    # All captures together call for nothing that the rounds, each fed by its own answers, left out.
    assert open_requests(first_requests(queue).unionByName(named_requests(queue, captures, captures)), captures).isEmpty()


def test_formats_that_arrive_after_the_items(spark):
    """Items listed in an earlier round are requested in formats that a later answer offers."""
    queue = spark.createDataFrame([(1, GOOD, "JOURNAL")], QUEUE)
    captures = spark.createDataFrame(
        [(1, GOOD, "ListIdentifiers", "i", None, ["a", "b"], 1), (1, GOOD, "ListMetadataFormats", "f", None, ["oai_dc", "mods"], 2),
         (1, GOOD, "ListIdentifiers", "j", None, ["c"], 3)],
        "endpoint_id long, base_url string, kind string, url string, token string, found array<string>, round int")
    asked = lambda number: {tuple(r.url.split("metadataPrefix=")[1].split("&identifier="))
                            for r in named_requests(queue, captures.where(f"round = {number}"), captures.where(f"round <= {number}")).collect()}
    assert asked(1) == set()
    assert asked(2) == {(p, i) for p in ("oai_dc", "mods") for i in "ab"}
    assert asked(3) == {("oai_dc", "c"), ("mods", "c")}


def test_hosts_are_dealt_by_load(spark):
    """Large hosts never share a lane while another has less, and no host is split."""
    loads = {"big": 400, "large": 390, "middle": 200, **{f"small{n}": 2 for n in range(105)}}
    requests = spark.createDataFrame([(f"https://{host}.example.org/{n}",) for host, load in loads.items() for n in range(load)]
                                     + [("http://[",), (None,)], "url string")
    placed = in_lanes(requests, 4).select("url", F.spark_partition_id().alias("lane")).collect()
    assert len(placed) == sum(loads.values()) + 2
    lanes, sizes = {}, {}
    for url, lane in placed:
        sizes[lane] = sizes.get(lane, 0) + 1
        if url and "example" in url:
            lanes.setdefault(url.split("/")[2].split(".")[0], set()).add(lane)
    assert all(len(found) == 1 for found in lanes.values())
    assert len({min(lanes[host]) for host in ("big", "large", "middle")}) == 3
    assert max(sizes.values()) == 400
    assert in_lanes(requests.limit(0), 4).count() == 0


def test_dealing_goes_to_the_lane_with_least():
    assert deal([5, 4, 3, 3], 2, 1.0, 3) == ([0, 1, 2, 2], [1, 0])


class Clock:
    """A made-up web that notes when it is called."""

    def __init__(self, statuses):
        self.time, self.statuses, self.calls = 100.0, statuses, []

    def now(self):
        return self.time

    def sleep(self, seconds):
        self.time += seconds

    def get(self, url, attempt, timeout):
        self.calls.append((url, self.time))
        status = self.statuses[url][min(attempt, len(self.statuses[url])) - 1]
        return status, {}, b"", None


def test_pauses_per_host_and_repeats_busy_protocol_requests():
    a, b, f = "https://a.example.org/oai", "https://b.example.org/oai", "https://a.example.org/f.pdf"
    web = Clock({a: [503, 503, 200], b: [503], f: [503, 200]})
    requests = [dict(url=a, protocol=True), dict(url=f, protocol=False), dict(url=b, protocol=True)]
    got = {r["url"]: answer[:2] for r, answer in fetch_in_turn(requests, web)}
    assert got == {a: (3, 200), f: (1, 503), b: (4, 503)}
    for host in ("https://a.", "https://b."):
        times = [100.0] + [t for url, t in web.calls if url.startswith(host)]
        assert all(later - earlier >= 3 for earlier, later in zip(times, times[1:]))


def test_repeated_and_unreachable_urls(spark, recorded):
    rows = [(5, "page", PAGE), (3, "page", PAGE), (7, "oai", "https://nowhere.example.org/"), (8, "oai", None), (9, None, "http://[")]
    got = {r.request_id: (r.url, r.status, r.error) for r in
           fetch_responses(spark.createDataFrame(rows, "request_id long, kind string, url string"), recorded).collect()}
    assert got == {3: (PAGE, 200, None), 7: ("https://nowhere.example.org/", None, "unreachable"), 9: ("http://[", None, "unreachable")}
