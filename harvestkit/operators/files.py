"""Downloaded files: naming, content checks, sizes and storage.

Hashes and sizes are computed where the bytes lie; only digests, lengths and keys
cross a shuffle.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestkit.functions.text import header_value
from harvestkit.session import shared_dir
from harvestkit.sources.tables import one_per_key, table


def is_success(status: Column) -> Column:
    return status.between(200, 299)


def stored_files(fetches: DataFrame) -> DataFrame:
    """Fetches that produced a file: 2xx status and a non-empty body."""
    return fetches.where(is_success(F.col("status")) & (F.length("body") > 0))


def file_name(headers: Column, url: Column) -> Column:
    """Name from Content-Disposition (between its first and last '"', when non-empty),
    else the URL after its last '/', query string and escapes kept."""
    cd = header_value(headers, "content-disposition")
    quoted = F.regexp_extract(F.coalesce(cd, F.lit("")), r'"(.*)"', 1)
    return F.when(quoted != "", quoted).otherwise(F.substring_index(url, "/", -1))


def content_type(headers: Column) -> Column:
    return header_value(headers, "content-type")


def file_names(fetches: DataFrame) -> DataFrame:
    return (fetches.where(F.col("headers").isNotNull())
            .select("fetch_id", "url", file_name(F.col("headers"), F.col("url")).alias("filename"))
            .dropDuplicates(["fetch_id"]))


def file_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each downloaded file's name from its headers or its URL."""
    return file_names(table(spark, folder, "file_fetches"))


def file_checksum_dedup(fetches: DataFrame) -> DataFrame:
    digests = (stored_files(fetches)
               .select("fetch_id", "url", F.sha2("body", 256).alias("sha256"), F.length("body").cast("bigint").alias("size"))
               .dropDuplicates(["fetch_id"]))
    # URL lists are collected only for bodies seen under two or more URLs.
    shared = (digests.groupBy("sha256").agg(F.count_distinct("url").alias("n_urls"))
              .where(F.col("n_urls") >= 2).select("sha256"))
    return (digests.join(shared, "sha256", "left_semi").groupBy("sha256")
            .agg(F.first("size").alias("size"), F.count("*").alias("n_fetches"),
                 F.array_sort(F.collect_set("url")).alias("urls")))


def file_checksum_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Identical bodies fetched under different URLs."""
    return file_checksum_dedup(table(spark, folder, "file_fetches"))


def sniffed_type(body: Column) -> Column:
    """Content type recognised from the leading bytes, or null."""
    head = F.hex(F.substring(body, 1, 5))
    # HTML may follow any amount of leading white space. Bodies that start with white
    # space are decoded whole; all others are decided by their first bytes.
    starts_with_space = F.hex(F.substring(body, 1, 1)).isin("20", "09", "0A", "0B", "0C", "0D")
    whole = F.make_valid_utf8(body.cast("string")).rlike(r"^(?i)\s*(<!doctype html|<html)")
    lead = F.lower(F.make_valid_utf8(F.substring(body, 1, 14).cast("string")))
    is_html = F.when(starts_with_space, whole).otherwise(lead.startswith("<!doctype html") | lead.startswith("<html"))
    return (F.when(head.startswith("255044462D"), "application/pdf")
            .when(head.startswith("FFD8FF"), "image/jpeg")
            .when(head.startswith("504B0304"), "application/zip")
            .when(is_html, "text/html"))


def declared_type(headers: Column) -> Column:
    return F.lower(F.trim(F.substring_index(content_type(headers), ";", 1)))


def file_type_mismatch(fetches: DataFrame) -> DataFrame:
    checked = (stored_files(fetches)
               .select("fetch_id", "url", declared_type(F.col("headers")).alias("declared"),
                       sniffed_type(F.col("body")).alias("sniffed")))
    return checked.where(~F.col("declared").eqNullSafe(F.col("sniffed"))).dropDuplicates(["fetch_id"])


def file_type_mismatch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Downloads whose bytes contradict their declared Content-Type."""
    return file_type_mismatch(table(spark, folder, "file_fetches"))


def file_size_quantiles(fetches: DataFrame, runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of file sizes per repository.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial sketches,
    so a repository holding most files costs no more memory than a small one.
    """
    sizes = (stored_files(fetches)
             .select("fetch_id", "run_id", F.length("body").cast("bigint").alias("size"))
             .dropDuplicates(["fetch_id"])
             .join(runs.select("run_id", "repo_id"), "run_id"))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return (sizes.groupBy("repo_id").agg(F.count("*").alias("n_files"), q.alias("q"))
            .select("repo_id", "n_files", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def file_size_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate file size percentiles per repository."""
    return file_size_quantiles(table(spark, folder, "file_fetches"), table(spark, folder, "harvest_runs"))


def latest_per_url(fetches: DataFrame, keys: list[str]) -> DataFrame:
    """The fetch with latest fetched_at, then largest fetch_id, per ``keys``."""
    order = F.struct("fetched_at", "fetch_id")
    return (fetches.groupBy(*keys).agg(F.max_by("fetch_id", order).alias("fetch_id")))


# Version of the layout and meaning of derived tables. Outputs of another version are
# never reused: streaming checkpoints, archives and published tables are found under
# their version.
TABLE_VERSION = 3


def table_location(spark: SparkSession, name: str, source_folder: str) -> str:
    """Stable location of a table derived from the captures in ``source_folder``."""
    tag = hashlib.sha1(source_folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/harvestkit/v{TABLE_VERSION}/{name}/{tag}"


CONTENTS_SCHEMA = "sha256 string, content binary"


def _contents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CONTENTS_SCHEMA).parquet(f"{path}/contents")


def store_files(fetches: DataFrame, path: str) -> None:
    """Store the latest version of each URL's file below ``path``.

    ``contents`` keeps the bytes once per SHA-256, however many URLs or runs delivered them;
    ``files`` names the content of each URL. Only bytes not stored yet are shuffled and written,
    so a rerun adds none. Contents are written first: after a stop between the two writes,
    every URL still has its old content. One writer at a time.
    """
    spark = fetches.sparkSession
    shared_dir(spark)  # where checkpoints go
    spark.createDataFrame([], CONTENTS_SCHEMA).write.mode("append").parquet(f"{path}/contents")
    files = stored_files(fetches).where(F.col("url").isNotNull()).withColumn("sha256", F.sha2("body", 256))
    described = files.select("url", "fetch_id", "fetched_at", content_type(F.col("headers")).alias("content_type"), "sha256")
    latest = F.max_by(F.struct("fetch_id", "content_type", "sha256"), F.struct("fetched_at", "fetch_id"))
    index = described.groupBy("url").agg(latest.alias("latest")).select("url", "latest.*").checkpoint()
    # One fetch brings the bytes of each new content.
    new = (index.join(_contents(spark, path).select("sha256"), "sha256", "left_anti")
           .groupBy("sha256").agg(F.min("fetch_id").alias("bringer")))
    brought = files.join(new, "sha256").where(F.col("fetch_id").eqNullSafe(F.col("bringer")))
    (one_per_key(brought.select("sha256", F.col("body").alias("content")), ["sha256"])
     .write.mode("append").parquet(f"{path}/contents"))
    index.write.mode("overwrite").parquet(f"{path}/files")


def read_file_store(spark: SparkSession, path: str) -> DataFrame:
    """Each URL's stored file with the size and digest of the bytes that the store holds."""
    held = _contents(spark, path).select("sha256", F.length("content").cast("bigint").alias("size"),
                                         F.sha2("content", 256).alias("found"))
    return (spark.read.parquet(f"{path}/files").join(held, "sha256")
            .select("url", "fetch_id", "content_type", "size", F.col("found").alias("sha256")))


def file_contents(spark: SparkSession, path: str) -> DataFrame:
    """The stored files with their bytes: ``url``, ``content_type`` and ``content``."""
    return (spark.read.parquet(f"{path}/files").join(_contents(spark, path), "sha256")
            .select("url", "content_type", "content"))


def file_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store file bytes keyed by URL, then read the table back."""
    path = table_location(spark, "file_store", folder)
    store_files(table(spark, folder, "file_fetches"), path)
    return read_file_store(spark, path)


# --------------------------------------------------------------------------- reference SQL
# The same answers stated in SQL over the capture tables, used as test oracles.

FILE_NAMES_SQL = """
WITH f AS (
    SELECT fetch_id, any_value(url) AS url, any_value(headers) AS headers
    FROM file_fetches WHERE headers IS NOT NULL GROUP BY fetch_id
), n AS (
    SELECT fetch_id, url,
           regexp_extract(coalesce(list_filter(map_entries(headers),
                                               lambda e: lower(e.key) = 'content-disposition')[1].value, ''),
                          '"(.*)"', 1) AS quoted
    FROM f
)
SELECT fetch_id, url, CASE WHEN quoted <> '' THEN quoted ELSE regexp_extract(url, '([^/]*)$', 1) END AS filename
FROM n
"""

FILE_CHECKSUM_DEDUP_SQL = """
WITH f AS (
    SELECT fetch_id, any_value(url) AS url, any_value(body) AS body FROM file_fetches
    WHERE status BETWEEN 200 AND 299 AND octet_length(body) > 0 GROUP BY fetch_id
)
SELECT sha256(body) AS sha256, any_value(octet_length(body)) AS size, count(*) AS n_fetches,
       list_sort(list_distinct(list(url))) AS urls
FROM f GROUP BY sha256(body) HAVING count(DISTINCT url) >= 2
"""

FILE_TYPE_MISMATCH_SQL = """
WITH f AS (
    SELECT fetch_id, any_value(url) AS url, any_value(headers) AS headers, any_value(body) AS body
    FROM file_fetches WHERE status BETWEEN 200 AND 299 AND octet_length(body) > 0 GROUP BY fetch_id
), t AS (
    SELECT fetch_id, url,
           lower(trim(split_part(list_filter(map_entries(headers),
                                             lambda e: lower(e.key) = 'content-type')[1].value, ';', 1))) AS declared,
           CASE WHEN starts_with(hex(body), '255044462D') THEN 'application/pdf'
                WHEN starts_with(hex(body), 'FFD8FF') THEN 'image/jpeg'
                WHEN starts_with(hex(body), '504B0304') THEN 'application/zip'
                WHEN regexp_matches(lower(body::VARCHAR), '^\\s*(<!doctype html|<html)') THEN 'text/html'
           END AS sniffed
    FROM f
)
SELECT fetch_id, url, declared, sniffed FROM t WHERE declared IS DISTINCT FROM sniffed
"""

FILE_STORE_SQL = """
WITH f AS (
    SELECT fetch_id, any_value(url) AS url, any_value(headers) AS headers, any_value(body) AS body,
           any_value(fetched_at) AS fetched_at
    FROM file_fetches WHERE status BETWEEN 200 AND 299 AND octet_length(body) > 0 GROUP BY fetch_id
), latest AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM f
)
SELECT url, fetch_id,
       list_filter(map_entries(headers), lambda e: lower(e.key) = 'content-type')[1].value AS content_type,
       octet_length(body) AS size, sha256(body) AS sha256
FROM latest WHERE rn = 1
"""
