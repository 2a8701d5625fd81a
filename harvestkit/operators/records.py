"""GetRecord captures: parse once, classify, and pick each item's latest version.

A capture row is one ``GetRecord`` response for one item and metadata format.
"Usable" Dublin Core records are ``oai_dc`` captures with HTTP 200 whose body is a
well-formed OAI-PMH GetRecord response (a bare ``&`` reads as text) without a
protocol error. Repeated captures share a ``rec_id`` and are identical, so every
per-record result is deduplicated on ``rec_id`` after projection: the large body
is parsed where it lies and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestkit.functions import oai
from harvestkit.functions.text import strip_space
from harvestkit.functions.xml import shred_xml
from harvestkit.session import shared_dir
from harvestkit.sources.tables import table, without_copies

ITEM_KEYS = ["repo_id", "identifier"]
# Latest version of an item: greatest header datestamp text, then fetched_at, then rec_id.
VERSION_ORDER = ["datestamp", "fetched_at", "rec_id"]


def shred_records(records: DataFrame, keep_body: bool = False) -> DataFrame:
    """Parse each capture body and add the protocol facts of the response.

    Adds: ``elements``, ``xml_error``, ``is_oai`` (root is OAI-PMH), ``oai_error_code``
    and ``has_oai_error``, ``header`` (struct: identifier, datestamp, set_specs,
    deleted; null without a record header), ``datestamp``, ``deleted`` and ``dc``
    (Dublin Core elements under the record's metadata).
    """
    if is_parsed(records):
        return records
    parsed = shred_xml(records, "body", keep_body=keep_body)
    els = F.col("elements")
    # Each located element is its own column, so later expressions read it instead of
    # searching the array again.
    located = (parsed
               .withColumn("_err", oai.oai_error(els))
               .withColumn("_hdr", oai.record_header(els))
               .withColumn("_meta", oai.record_metadata(els)))
    hdr, meta, err = F.col("_hdr"), F.col("_meta"), F.col("_err")
    return (located
            .withColumn("is_oai", oai.is_oai_root(els))
            .withColumn("has_oai_error", err.isNotNull())
            .withColumn("oai_error_code", oai.attr(err, "code"))
            .withColumn("header", F.when(hdr.isNotNull(), oai.header_struct(els, hdr)))
            .withColumn("datestamp", F.col("header.datestamp"))
            .withColumn("deleted", F.coalesce(F.col("header.deleted"), F.lit(False)))
            .withColumn("dc", F.when(F.col("deleted"), F.array())
                        .otherwise(F.coalesce(oai.dc_elements(els, meta), F.array())))
            .drop("_err", "_hdr", "_meta"))


def is_parsed(records: DataFrame) -> bool:
    """Whether ``records`` is already a parsed capture table (see ``store_parsed_records``)."""
    return "dc" in records.columns and "elements" in records.columns


def _with_body(records: DataFrame, *cols: str) -> DataFrame:
    """The columns a parse needs (those present); a parsed table is passed on whole.

    The parse is a Python stage Catalyst cannot see through, so columns are pruned
    here, before it: callers that need fewer columns pass a narrower table.
    """
    if is_parsed(records):
        return records
    return records.select(*[c for c in cols if c in records.columns], "body")


def narrow(records: DataFrame, *cols: str) -> DataFrame:
    """Keep the key, filter and body columns of captures plus ``cols``."""
    base = ["rec_id", "prefix", "status"] + ([] if is_parsed(records) else ["body"])
    keep = list(dict.fromkeys([*base, *cols]))
    return records if is_parsed(records) else records.select(*keep)


def usable_condition() -> Column:
    return (F.col("elements").isNotNull() & F.col("is_oai") & ~F.col("has_oai_error")
            & F.col("header").isNotNull())


def usable_records(records: DataFrame, prefix: str = "oai_dc") -> DataFrame:
    """Usable records of one format (not yet deduplicated on ``rec_id``)."""
    wanted = _with_body(records.where((F.col("prefix") == prefix) & (F.col("status") == 200)),
                        "rec_id", "run_id", "repo_id", "identifier", "prefix", "status", "fetched_at")
    return shred_records(wanted).where(usable_condition())


def latest_versions(usable: DataFrame, *cols: str | Column) -> DataFrame:
    """One row per item (repo_id, identifier) holding its latest version's columns.

    ``max_by`` is a partial aggregate, so each task reduces its rows per item before
    the shuffle and repeated captures collapse for free.
    """
    base = ["rec_id", "run_id", "fetched_at", "datestamp", "deleted"]
    extra = [F.col(c) if isinstance(c, str) else c for c in cols if not (isinstance(c, str) and c in base)]
    value = F.struct(*[F.col(c) for c in base], *extra)
    order = F.struct(*VERSION_ORDER)
    return (usable.groupBy(*ITEM_KEYS)
            .agg(F.max_by(value, order).alias("v"))
            .select(*ITEM_KEYS, "v.*"))


def current_items(usable: DataFrame, *cols: str | Column) -> DataFrame:
    """Latest versions that are not deletions."""
    return latest_versions(usable, *cols).where(~F.col("deleted"))


# --------------------------------------------------------------------------- capture outcomes

def capture_outcome(records: DataFrame) -> DataFrame:
    """Sort every capture into record / deleted / an error kind, one row per rec_id.

    outcome: network_error (no status), http_error (not 200), malformed (not
    well-formed after reading a bare & as text, truncated, or declaring entities),
    not_oai (another document, such as a web page), oai_error (protocol error element,
    with its code), no_record (an answer without a record), deleted, else record.
    """
    parsed = shred_records(_with_body(records, "rec_id", "run_id", "repo_id", "identifier", "prefix",
                                      "status", "error", "fetched_at", "size"))
    outcome = (F.when(F.col("status").isNull(), "network_error")
               .when(F.col("status") != 200, "http_error")
               .when(F.col("elements").isNull(), "malformed")
               .when(~F.col("is_oai"), "not_oai")
               .when(F.col("has_oai_error"), "oai_error")
               .when(~F.exists("elements", lambda e: (e["ns"] == oai.OAI_NS) & (e["name"] == "record")), "no_record")
               .when(F.col("deleted"), "deleted")
               .otherwise("record"))
    return (parsed
            .withColumn("outcome", outcome)
            .withColumn("oai_error_code", F.when(F.col("outcome") == "oai_error", F.col("oai_error_code")))
            .withColumn("message", F.when(F.col("outcome") == "network_error", F.col("error"))
                        .when(F.col("outcome") == "http_error", F.concat(F.lit("http "), F.col("status").cast("string")))
                        .when(F.col("outcome") == "oai_error", F.concat(F.lit("oai "), F.coalesce(F.col("oai_error_code"), F.lit(""))))
                        .when(F.col("outcome").isin("malformed", "not_oai", "no_record"), F.col("outcome")))
            .withColumn("header_identifier", F.col("header.identifier"))
            .withColumn("landing_urls", F.when(
                (F.col("prefix") == "oai_dc") & (F.col("status") == 200) & usable_condition() & ~F.col("deleted"),
                F.filter(F.transform(F.filter(F.col("dc"), lambda e: (e["name"] == "identifier") & (e["text"] != "")),
                                     lambda e: e["text"]),
                         lambda v: v.startswith("http://") | v.startswith("https://"))))
            .drop("elements", "dc", "header"))


def item_records(records: DataFrame) -> DataFrame:
    return (capture_outcome(records)
            .select("rec_id", "run_id", "identifier", "prefix", "outcome", "oai_error_code")
            .dropDuplicates(["rec_id"]))


def item_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sort every capture into a record, a deleted record or an error with its kind.

    Writes the records (with their bodies) and an error table whose stage is the
    outcome, then returns the outcome of every capture.
    """
    from harvestkit.operators.files import table_location
    records = table(spark, folder, "oai_records")
    base = table_location(spark, "item_records", folder)
    outcomes = capture_outcome(records).select("rec_id", "run_id", "identifier", "prefix", "outcome",
                                               "oai_error_code", "message").dropDuplicates(["rec_id"])
    outcomes.write.mode("overwrite").parquet(f"{base}/outcomes")
    stored = spark.read.parquet(f"{base}/outcomes")
    kept = stored.where(F.col("outcome").isin("record", "deleted")).select("rec_id", "outcome")
    (without_copies(records, ["rec_id"]).join(kept, "rec_id")
     .write.mode("overwrite").parquet(f"{base}/records"))
    (stored.where(~F.col("outcome").isin("record", "deleted"))
     .select("rec_id", "run_id", "identifier", "prefix", F.col("outcome").alias("stage"),
             F.coalesce("message", "outcome").alias("message"))
     .write.mode("overwrite").parquet(f"{base}/errors"))
    return stored.select("rec_id", "run_id", "identifier", "prefix", "outcome", "oai_error_code")


def record_quarantine(records: DataFrame) -> DataFrame:
    """Validity of each capture with the first reason it is unfit to load."""
    out = capture_outcome(records)
    header_id = strip_space(F.col("header_identifier"))
    reason = (F.when(F.col("status").isNull(), "network")
              .when(F.col("status") != 200, "http")
              .when(F.col("elements_ok") == F.lit(False), "malformed")
              .when(~F.col("is_oai"), "not_oai")
              .when(F.col("has_oai_error"), "oai_error")
              .when(header_id.isNull() | (header_id != strip_space(F.col("identifier"))), "identifier_mismatch")
              .when(F.col("deleted"), "deleted"))
    return (out.withColumn("elements_ok", F.col("xml_error").isNull() & (F.col("outcome") != "malformed"))
            .withColumn("reason", reason)
            .select("rec_id", F.col("reason").isNull().alias("valid"), "reason")
            .dropDuplicates(["rec_id"]))


def record_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every capture; write the quarantined ones with their reason to their
    own table and return the validity of every capture."""
    from harvestkit.operators.files import table_location
    base = table_location(spark, "record_quarantine", folder)
    record_quarantine(table(spark, folder, "oai_records")).write.mode("overwrite").parquet(f"{base}/validity")
    validity = spark.read.parquet(f"{base}/validity")
    validity.where(~F.col("valid")).write.mode("overwrite").parquet(f"{base}/quarantine")
    return validity


def item_errors(records: DataFrame) -> DataFrame:
    """Failures per run and item, with the last one, as one error file per item keeps it."""
    failed = (capture_outcome(records)
              .where(F.col("outcome").isin("network_error", "http_error", "malformed", "oai_error"))
              .select("rec_id", "run_id", "identifier", "prefix", "fetched_at", "message")
              .dropDuplicates(["rec_id"]))
    last = F.max_by(F.struct("prefix", "message"), F.struct("fetched_at", "rec_id"))
    return (failed.groupBy("run_id", "identifier")
            .agg(F.count("*").alias("n_errors"), last.alias("last"))
            .select("run_id", "identifier", "n_errors",
                    F.col("last.prefix").alias("last_prefix"), F.col("last.message").alias("last_message")))


def item_errors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each item's failed captures and its last error message."""
    return item_errors(table(spark, folder, "oai_records"))


# --------------------------------------------------------------------------- versions

def latest_record_versions(records: DataFrame) -> DataFrame:
    usable = usable_records(records).select("rec_id", "run_id", "fetched_at", "datestamp", "deleted", *ITEM_KEYS)
    order = F.struct(*VERSION_ORDER)
    value = F.struct("rec_id", "run_id", "datestamp", "deleted")
    return (usable.groupBy(*ITEM_KEYS)
            .agg(F.max_by(value, order).alias("v"), F.count_distinct("datestamp").alias("n_versions"))
            .select(*ITEM_KEYS, "v.rec_id", "v.run_id", "v.datestamp", "v.deleted", "n_versions"))


def latest_record_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every harvested item, with deletions and versions seen."""
    return latest_record_versions(table(spark, folder, "oai_records"))


def monthly_datestamp_activity(records: DataFrame) -> DataFrame:
    latest = latest_versions(usable_records(records))
    month = F.substring("datestamp", 1, 7)
    return (latest.where(month.rlike(r"^[0-9]{4}-[0-9]{2}$"))
            .groupBy("repo_id", month.alias("month"))
            .agg(F.count("*").alias("n_items"), F.count_if("deleted").alias("n_deleted")))


def monthly_datestamp_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Items created, changed or deleted per repository and datestamp month."""
    return monthly_datestamp_activity(table(spark, folder, "oai_records"))


# --------------------------------------------------------------------------- raw storage

def repository_digests(records: DataFrame) -> DataFrame:
    """A digest of each repository's distinct captures: their number and the sum of their hashes,
    so that neither order nor copies matter. Bodies are hashed where they lie."""
    columns = sorted(records.columns)
    # A hash skips nulls, so their places are hashed as well.
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    total = F.sum(F.col("row").cast("decimal(20,0)"))
    return (records.select("repo_id", "rec_id", row.alias("row")).groupBy("repo_id", "rec_id").agg(F.min("row").alias("row"))
            .groupBy("repo_id").agg(F.count("*").alias("n"), F.concat_ws(":", F.count("*"), total).alias("digest")))


def store_raw_records(records: DataFrame, path: str) -> None:
    """Write captures once per rec_id, partitioned by repo_id, replacing only the partitions
    whose captures differ from the stored ones.

    Each stored row carries the digest of its partition (``digest``), so digest and rows always
    change together; a partition of which rows are missing is written again. Copies are removed
    without shuffling the other rows (``without_copies``). Rebalancing then gathers
    small repositories' rows in few files and spreads a large repository over as many tasks as
    its size asks for.
    """
    spark, schema = records.sparkSession, T.StructType([*records.schema.fields, T.StructField("digest", T.StringType())])
    shared_dir(spark)  # where checkpoints go
    spark.createDataFrame([], schema).write.mode("append").partitionBy("repo_id").parquet(path)
    stored = spark.read.schema(schema).parquet(path).groupBy("repo_id", "digest").agg(F.count("*").alias("n"))
    now = repository_digests(records).alias("now")
    same = F.expr("now.repo_id <=> stored.repo_id and now.digest = stored.digest and now.n = stored.n")
    changed = now.join(stored.alias("stored"), same, "left_anti").select("repo_id", "digest").checkpoint()
    if changed.isEmpty():
        return
    rows = (without_copies(records, ["rec_id"]).alias("records").join(changed.alias("changed"), F.expr("records.repo_id <=> changed.repo_id"))
            .select("records.*", "changed.digest"))
    (rows.hint("rebalance", "repo_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("repo_id").parquet(path))


def raw_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store raw captures partitioned by repository, then read the table back."""
    from harvestkit.operators.files import table_location
    path, records = table_location(spark, "raw_store", folder), table(spark, folder, "oai_records")
    store_raw_records(records, path)
    stored = spark.read.schema(records.schema).parquet(path)
    return stored.select("rec_id", "run_id", "repo_id", "identifier", "prefix", "status", "body", "error", "fetched_at")


# --------------------------------------------------------------------------- parsed store

def store_parsed_records(records: DataFrame, path: str) -> None:
    """Parse every capture once and store the result, partitioned by metadata prefix.

    Every function of this package that takes GetRecord captures also accepts this
    table, and then runs without Python: Dublin Core jobs read only the ``dc``
    column of the ``oai_dc`` partition. Copies of a capture are stored once.
    """
    parsed_once(records).write.mode("overwrite").partitionBy("prefix").parquet(path)


def parsed_once(records: DataFrame) -> DataFrame:
    """Every capture parsed, without copies, gathered by prefix. Elements take several times the
    space of a body, so bodies are dealt out first and parsed in the tasks that use the result."""
    return shred_records(without_copies(records, ["rec_id"]).hint("rebalance", "prefix"))


def read_parsed_records(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The stored table. With its ``schema`` given, an empty one can be read, too."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


RAW_STORE_SQL = """
SELECT rec_id, run_id, repo_id, identifier, prefix, status, body, error, fetched_at
FROM oai_records
QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY fetched_at) = 1
"""


def parsed_record_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every capture once into the parsed store (partitioned by metadata prefix)
    and list what it holds: per capture, whether it parsed and how many elements."""
    from harvestkit.operators.files import table_location
    path = table_location(spark, "parsed_record_store", folder)
    records = table(spark, folder, "oai_records")
    store_parsed_records(records, path)
    return (read_parsed_records(spark, path, shred_records(records).schema)
            .select("rec_id", "repo_id", "prefix", F.col("elements").isNotNull().alias("parsed"),
                    F.coalesce(F.size("elements"), F.lit(0)).alias("n_elements"), "xml_error"))
