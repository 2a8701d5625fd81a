"""Structured Streaming jobs over captures arriving as Parquet files.

State lives in the checkpoint folder under the shared folder, so a restarted query
resumes from its last committed batch: rows are neither lost nor counted twice.
Results are written per micro-batch with the batch id in the path, which makes a
replayed batch overwrite its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestkit.functions.text import url_host
from harvestkit.operators.files import table_location
from harvestkit.operators.records import ITEM_KEYS, VERSION_ORDER, usable_records
from harvestkit.sources.tables import table


def _stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """The table as a stream, stored as one file or as a folder of part files."""
    # As a pattern, since Spark takes any other path of a stream to be a folder.
    path = f"{folder.rstrip('/')}/{name}.parque[t]"
    schema = table(spark, folder, name).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _latest_version_dir(spark: SparkSession, base: str, before: int | None = None) -> str | None:
    """The ``batch=<id>`` folder with the greatest id (below ``before`` when given)."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    ids = [int(s.getPath().getName().split("=")[1]) for s in fs.listStatus(path)
           if s.getPath().getName().startswith("batch=")]
    ids = [i for i in ids if before is None or i < before]
    return f"{base}/batch={max(ids)}" if ids else None


# --------------------------------------------------------------------------- current versions

def current_versions_stream(records: DataFrame) -> DataFrame:
    """Streaming aggregate: the latest usable version of every item."""
    usable = usable_records(records).select("rec_id", "run_id", "fetched_at", "datestamp", "deleted", *ITEM_KEYS)
    value = F.struct("rec_id", "datestamp", "deleted")
    return (usable.groupBy(*ITEM_KEYS)
            .agg(F.max_by(value, F.struct(*VERSION_ORDER)).alias("v"))
            .select(*ITEM_KEYS, "v.rec_id", "v.datestamp", "v.deleted"))


def upsert_batch(spark: SparkSession, base: str):
    """foreachBatch writer: merge a batch of changed items into the current-version table.

    Version ``batch=<id>`` is the previous version minus the changed keys plus the
    changed rows; rewriting the same batch id gives the same version.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        previous = _latest_version_dir(spark, base, before=batch_id)
        merged = batch
        if previous is not None:
            merged = (spark.read.parquet(previous).join(batch.select(*ITEM_KEYS), ITEM_KEYS, "left_anti")
                      .unionByName(batch))
        merged.write.mode("overwrite").parquet(f"{base}/batch={batch_id}")

    return write


def stream_latest_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the current-version stream to the end of the captures and read the table."""
    base = table_location(spark, "stream_latest_records", folder)
    stream = current_versions_stream(_stream_table(spark, folder, "oai_records"))
    query = (stream.writeStream.outputMode("update")
             .option("checkpointLocation", f"{base}/_checkpoint")
             .foreachBatch(upsert_batch(spark, f"{base}/table"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    latest = _latest_version_dir(spark, f"{base}/table")
    if latest is None:
        return spark.createDataFrame([], "repo_id bigint, identifier string, rec_id bigint, datestamp string, deleted boolean")
    return spark.read.parquet(latest).select(*ITEM_KEYS, "rec_id", "datestamp", "deleted")


# --------------------------------------------------------------------------- fetch status

def fetch_status_stream(fetches: DataFrame) -> DataFrame:
    """Streaming counts of download outcomes per host; repeated fetch ids count once."""
    outcome = (F.when(F.col("status").isNull(), "network_error")
               .when(~F.col("status").between(200, 299), "http_error")
               .when(F.coalesce(F.length("body"), F.lit(0)) == 0, "empty")
               .otherwise("file"))
    # Only what is counted goes on; bodies stay where they are read.
    rows = (fetches.select("fetch_id", url_host(F.col("url")).alias("host"), outcome.alias("outcome"),
                           F.coalesce(F.length("body"), F.lit(0)).cast("bigint").alias("bytes"), "fetched_at")
            .dropDuplicates(["fetch_id"]))
    return rows.groupBy("host", "outcome").agg(
        F.count("*").alias("n_fetches"), F.sum("bytes").alias("total_bytes"),
        F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at"))


def stream_fetch_status_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the per-host outcome stream to the end of the captures and read the result."""
    base = table_location(spark, "stream_fetch_status", folder)
    stream = fetch_status_stream(_stream_table(spark, folder, "file_fetches"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/table/batch={batch_id}")

    query = (stream.writeStream.outputMode("complete")
             .option("checkpointLocation", f"{base}/_checkpoint")
             .foreachBatch(write).trigger(availableNow=True).start())
    query.awaitTermination()
    latest = _latest_version_dir(spark, f"{base}/table")
    if latest is None:
        return spark.createDataFrame([], "host string, outcome string, n_fetches bigint, total_bytes bigint, "
                                         "first_at timestamp, last_at timestamp")
    return spark.read.parquet(latest)


# The final state of the fetch-status stream stated in SQL over the whole table.
STREAM_FETCH_STATUS_SQL = """
WITH f AS (
    SELECT fetch_id, any_value(url) AS url, any_value(status) AS status, any_value(body) AS body,
           any_value(fetched_at) AS fetched_at
    FROM file_fetches GROUP BY fetch_id
)
SELECT lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)) AS host,
       CASE WHEN status IS NULL THEN 'network_error'
            WHEN status < 200 OR status > 299 THEN 'http_error'
            WHEN coalesce(octet_length(body), 0) = 0 THEN 'empty'
            ELSE 'file' END AS outcome,
       count(*) AS n_fetches, sum(coalesce(octet_length(body), 0)) AS total_bytes,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM f GROUP BY 1, 2
"""
