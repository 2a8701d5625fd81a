"""Harvesting endpoints from their base URLs: describe, list, fetch records, pages and files.

All answers go to one capture table, a partition per round. A round fetches the requests that
wait, and its answers alone name the next ones. A stopped harvest goes on from the last round when
called again with the same folder.
"""

from __future__ import annotations

import uuid
from urllib.parse import urljoin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestkit.functions.html import panel_hrefs_of
from harvestkit.functions.oai import DC_NS, OAI_NS
from harvestkit.functions.xml import shred_document
from harvestkit.session import shared_dir
from harvestkit.sources.fetch import ANSWER_TYPE, RecordedReplies, fetch_table, stored_requests
from harvestkit.sources.tables import table
from harvestkit.sources.texts import charset_of, decode

# The requests that describe an endpoint, with their arguments.
DESCRIPTION = {"Identify": "", "ListMetadataFormats": "", "ListSets": "", "ListIdentifiers": "&metadataPrefix=oai_dc"}
# Errors that mean an empty list.
EMPTY_LIST = {"noSetHierarchy", "noRecordsMatch"}
# What the answers of a kind name for later requests: prefixes, items and landing pages.
NAMED = {"ListMetadataFormats": (OAI_NS, "metadataPrefix"), "ListIdentifiers": (OAI_NS, "identifier"),
         "dublin_core": (DC_NS, "identifier")}
REQUEST_TYPE = "endpoint_id long, base_url string, kind string, url string, protocol boolean"
READ_TYPE = "outcome string, detail string, token string, found array<string>"


def read_protocol(kind: str, body: bytes | None) -> tuple:
    """(outcome, detail, resumption token, named values) of a status-200 protocol answer."""
    elements, _ = shred_document(decode(body or b"", "utf-8")[1])
    if not elements or tuple(elements[0][4:6]) != (OAI_NS, "OAI-PMH"):
        return "not_oai", None, None, []
    errors = [e[8].get("code") for e in elements if e[2] == 1 and (e[4], e[5]) == (OAI_NS, "error")]
    serious = [code or "error" for code in errors if code not in EMPTY_LIST]
    if serious:
        return "oai_error", serious[0], None, []
    token = next((e[7] for e in elements if e[2] == 2 and (e[4], e[5]) == (OAI_NS, "resumptionToken")), None)
    found = [e[7] for e in elements if (e[4], e[5]) == NAMED.get(kind) and e[7]]
    if kind == "dublin_core":
        found = [url for url in found if url.startswith(("http://", "https://"))]
    return "ok", None, token, found


def file_links(page_url: str, headers: dict, body: bytes | None) -> list[str]:
    """Absolute links of a landing page's file panel that lead to the item's own files."""
    content_type = next((v for k, v in headers.items() if k.lower() == "content-type"), None)
    own, links = page_url.replace("handle", "bitstream"), []
    for href in panel_hrefs_of(decode(body or b"", charset_of(content_type))[1]):
        try:
            links.append(urljoin(page_url, href))
        except ValueError:  # an address that cannot be split
            continue
    return [link for link in links if own in link]


def read_answer(request: dict, answer: tuple) -> tuple[tuple, list[dict]]:
    """Outcome, detail, token and named values of an answer, and the next page of its list."""
    _, status, headers, body, error, _ = answer
    kind = request["kind"]
    if status is None:
        return ("no_answer", error, None, []), []
    if status != 200:
        return ("http_error", str(status), None, []), []
    if kind == "page":
        return ("ok", None, None, file_links(request["url"], headers, body)), []
    if not request["protocol"]:
        return ("ok", None, None, []), []
    read = read_protocol(kind, body)
    following = []
    if kind in DESCRIPTION and read[2]:
        url = f"{request['base_url']}?verb={kind}&resumptionToken={read[2]}"
        if url != request["url"]:
            following = [request | {"url": url}]
    return read, following


def failed_endpoints(captures: DataFrame) -> DataFrame:
    """The failed requests that describe or list an endpoint, with outcome and detail. An
    endpoint that has any gives no harvest."""
    return (captures.where(F.col("kind").isin(*DESCRIPTION) & (F.col("outcome") != "ok"))
            .select("endpoint_id", "url", "outcome", "detail"))


def first_requests(queue: DataFrame) -> DataFrame:
    """The requests that describe each endpoint. Endpoints without an id or a base URL are left out."""
    described = F.array(*[F.struct(F.lit(verb).alias("kind"), F.lit(f"?verb={verb}{arguments}").alias("query"))
                          for verb, arguments in DESCRIPTION.items()])
    return (queue.where(F.col("endpoint_id").isNotNull() & F.col("base_url").isNotNull())
            .select("endpoint_id", "base_url", F.inline(described))
            .select("endpoint_id", "base_url", "kind", F.concat("base_url", "query").alias("url")))


def named_requests(queue: DataFrame, answers: DataFrame, captures: DataFrame) -> DataFrame:
    """The requests that ``answers`` call for. Of the other ``captures``, only lists of formats
    are read, and lists of items where an answer brings new formats."""

    def named(source: DataFrame, kind: str) -> DataFrame:
        return source.where(F.col("kind") == kind).select("endpoint_id", "base_url", F.explode("found").alias("value"))

    pages_of_lists = (answers.where(F.col("kind").isin(*DESCRIPTION) & (F.col("token") != ""))
                      .select("endpoint_id", "base_url", "kind", F.concat(
                          "base_url", F.lit("?verb="), "kind", F.lit("&resumptionToken="), "token").alias("url")))
    # An endpoint offers a handful of formats: as one array, they meet each item without a many-to-many join.
    formats = named(captures, "ListMetadataFormats").groupBy("endpoint_id").agg(F.collect_set("value").alias("prefixes"))
    items = answers if named(answers, "ListMetadataFormats").isEmpty() else captures
    records = (named(items, "ListIdentifiers").join(formats, "endpoint_id")
               .select("endpoint_id", "base_url", "value", F.explode("prefixes").alias("prefix"))
               .select("endpoint_id", "base_url", F.when(F.col("prefix") == "oai_dc", "dublin_core").otherwise("record").alias("kind"),
                       F.concat("base_url", F.lit("?verb=GetRecord&metadataPrefix="), "prefix",
                                F.lit("&identifier="), "value").alias("url")))
    with_pages = queue.where(F.col("source_type") == "REPOSITORY").select("endpoint_id")
    pages = named(answers, "dublin_core").join(with_pages, "endpoint_id", "left_semi").select(
        "endpoint_id", "base_url", F.lit("page").alias("kind"), F.col("value").alias("url"))
    files = named(answers, "page").select("endpoint_id", "base_url", F.lit("file").alias("kind"), F.col("value").alias("url"))
    return pages_of_lists.unionByName(records).unionByName(pages).unionByName(files)


def open_requests(wanted: DataFrame, captures: DataFrame) -> DataFrame:
    """The ``wanted`` requests that the captures do not hold, once per endpoint and URL, without
    those of failed endpoints. Of the captures only addresses are read; where few requests are
    wanted, Spark sends these to the captures, which then are not shuffled."""
    # A landing page may also be linked as a file: 'page' is the greater word.
    once = stored_requests(wanted.groupBy("endpoint_id", "url").agg(F.max("base_url").alias("base_url"), F.max("kind").alias("kind")))
    address = ["endpoint_id", "url"]
    held = captures.select(address).join(once.select(address), address, "left_semi")
    return stored_requests(
        once.join(failed_endpoints(captures), "endpoint_id", "left_anti").join(held, address, "left_anti")
        .select("endpoint_id", "base_url", "kind", "url", (~F.col("kind").isin("page", "file")).alias("protocol")))


def harvest(queue: DataFrame, web, folder: str, requests_per_round: int = 1000, **manners) -> DataFrame:
    """Harvest every endpoint of ``queue`` (endpoint_id, base_url, source_type) into the capture
    table ``<folder>/captures``; failures go to ``<folder>/failures``. Returns the captures.

    A lane makes at most ``requests_per_round`` requests before its answers are stored: that
    much a stop can cost. ``manners`` are the timeout, retries and pause of ``fetch_in_turn``.
    """
    spark, path = queue.sparkSession, f"{folder}/captures"
    schema = ", ".join([REQUEST_TYPE, ANSWER_TYPE, READ_TYPE, "round int"])
    spark.createDataFrame([], schema).write.mode("append").partitionBy("round").parquet(path)

    def captured() -> DataFrame:
        return spark.read.schema(schema).parquet(path)

    done = captured().agg(F.max("round")).first()[0] or 0
    waiting = open_requests(first_requests(queue).unionByName(named_requests(queue, captured(), captured())), captured())
    while not waiting.isEmpty():
        done += 1
        (fetch_table(waiting, web, read_answer, READ_TYPE, requests_per_round, **manners)
         .write.mode("append").parquet(f"{path}/round={done}"))
        answers = captured().where(F.col("round") == done)
        waiting = open_requests(waiting.drop("protocol").unionByName(named_requests(queue, answers, captured())), captured())
    record_failures(failed_endpoints(captured()), f"{folder}/failures")
    return captured().drop("round")


def record_failures(failures: DataFrame, path: str) -> None:
    """Add to the table at ``path`` the failures that it lacks: a harvest may go on later with
    more endpoints."""
    spark = failures.sparkSession
    spark.createDataFrame([], failures.schema).write.mode("append").parquet(path)
    known = spark.read.schema(failures.schema).parquet(path)
    failures.join(known, ["endpoint_id", "url"], "left_anti").write.mode("append").parquet(path)


def harvested_urls(captures: DataFrame) -> DataFrame:
    """Status and body hash of every URL requested from endpoints that did not fail."""
    last = F.max_by(F.struct("status", F.sha2("body", 256).alias("sha256")), "fetched_at")
    return (captures.join(failed_endpoints(captures), "endpoint_id", "left_anti")
            .groupBy("endpoint_id", "url").agg(last.alias("last")).select("endpoint_id", "url", "last.*"))


def live_harvest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Harvest the queued endpoints from the recorded web, ``web_replies``."""
    web = RecordedReplies.of(table(spark, folder, "web_replies"))
    return harvested_urls(harvest(table(spark, folder, "harvest_queue"), web,
                                  f"{shared_dir(spark)}/harvestkit/harvest/{uuid.uuid4().hex}"))
