"""From landing pages to download links and files.

Pages are parsed once (``functions.html``); filtering, origin resolution and
de-duplication of repeated links happen inside each page's array with built-in
expressions, so link numbering needs no shuffle or window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestkit.functions.html import with_panel_hrefs
from harvestkit.functions.text import url_origin
from harvestkit.operators.files import file_name, is_success
from harvestkit.sources.tables import table

_ABSOLUTE = r"^[A-Za-z][A-Za-z0-9+.\-]*:"


def panel_anchors(pages: DataFrame) -> DataFrame:
    """Non-empty hrefs of anchors inside each page's file panel, numbered from 0."""
    parsed = with_panel_hrefs(pages.where(F.col("html").isNotNull()).select("page_id", "html"))
    return parsed.select("page_id", F.posexplode("hrefs").alias("pos", "href"))


def panel_anchors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered hrefs of each landing page's file panel."""
    return panel_anchors(table(spark, folder, "landing_pages"))


def resolve_links(hrefs: Column, page_url: Column) -> Column:
    """Absolute bitstream links of one page, repeated neighbours dropped.

    Relative hrefs get the page origin prefixed; absolute ones are kept as written
    only on the page's own origin. A link is kept when it contains the page URL with
    every 'handle' replaced by 'bitstream'.
    """
    origin = url_origin(page_url)
    pattern = F.replace(page_url, F.lit("handle"), F.lit("bitstream"))
    resolved = F.transform(hrefs, lambda h: F.when(~h.rlike(_ABSOLUTE), F.concat(origin, h))
                           .when(url_origin(h) == origin, h))
    return F.filter(resolved, lambda u: u.isNotNull() & u.contains(pattern))


def drop_repeats(links: Column) -> Column:
    """Drop an element equal to the one before it (A, A, B, A gives A, B, A)."""
    return F.filter(links, lambda x, i: (i == 0) | (x != F.get(links, i - 1)))


def bitstream_links(pages: DataFrame) -> DataFrame:
    """Numbered download links per page (status 200 pages), with the page's run."""
    parsed = with_panel_hrefs(pages.where(F.col("status") == 200)
                               .select("page_id", "run_id", "page_url", "html"))
    return (parsed.withColumn("kept", resolve_links(F.col("hrefs"), F.col("page_url")))
            .withColumn("links", drop_repeats(F.col("kept")))
            .select("page_id", "run_id", "page_url", F.posexplode("links").alias("link_no", "url")))


def bitstream_links_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each landing page's numbered absolute bitstream links."""
    return bitstream_links(table(spark, folder, "landing_pages")).select("page_id", "link_no", "url")


def fetch_outcomes(fetches: DataFrame) -> DataFrame:
    """Latest fetch per (run_id, url) with its outcome and file facts; no bodies."""
    facts = fetches.select(
        "run_id", "url", "fetch_id", "fetched_at", "status",
        F.coalesce(F.length("body"), F.lit(0)).cast("bigint").alias("size"),
        F.when(F.length("body") > 0, F.sha2("body", 256)).alias("sha256"),
        file_name(F.col("headers"), F.col("url")).alias("filename"))
    latest = F.max_by(F.struct("fetch_id", "status", "size", "sha256", "filename"), F.struct("fetched_at", "fetch_id"))
    outcome = (F.when(F.col("status").isNull(), "network_error")
               .when(~is_success(F.col("status")), "http_error")
               .when(F.col("size") == 0, "empty")
               .otherwise("file"))
    return (facts.groupBy("run_id", "url").agg(latest.alias("f"))
            .select("run_id", "url", "f.*").withColumn("outcome", outcome))


def file_downloads(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    links = bitstream_links(pages)
    fetched = fetch_outcomes(fetches)
    return (links.join(fetched, ["run_id", "url"], "left")
            .select("page_id", "link_no", "url", "fetch_id", F.coalesce("outcome", F.lit("missing")).alias("outcome")))


def file_downloads_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each bitstream link matched to its download and classified."""
    return file_downloads(table(spark, folder, "landing_pages"), table(spark, folder, "file_fetches"))


def record_files(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Files of each page, one per file name, the highest link number winning."""
    links = bitstream_links(pages)
    files = fetch_outcomes(fetches).where(F.col("outcome") == "file")
    joined = links.join(files, ["run_id", "url"])
    best = F.max_by(F.struct("link_no", "url", "size", "sha256", "fetch_id"), F.col("link_no"))
    return (joined.groupBy("page_id", "filename").agg(best.alias("b"))
            .select("page_id", "filename", "b.link_no", "b.url", "b.size", "b.sha256", "b.fetch_id"))


def record_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched files of each DSpace landing page, one per page and file name."""
    from harvestkit.plans.harvest import store_record_files
    result = record_files(table(spark, folder, "landing_pages"), table(spark, folder, "file_fetches"))
    return store_record_files(spark, result, table(spark, folder, "file_fetches"), folder)
