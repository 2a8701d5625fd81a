"""Protocol responses (Identify, ListMetadataFormats, ListSets, ListIdentifiers).

Each response body is shredded once where it lies and reduced to compact facts
(outcome, resumption token, formats, sets, headers). A request is answered by its
last response: per run and request URL, the one with the latest ``fetched_at``, then
the largest ``resp_id``; that choice is a partial ``max_by`` aggregate over the
compact facts, so bodies never cross a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestkit.functions import oai
from harvestkit.functions.xml import shred_xml
from harvestkit.sources.tables import table

OAI_NS = oai.OAI_NS
ELS = "elements"


def _els() -> Column:
    return F.col(ELS)


def response_facts(responses: DataFrame) -> DataFrame:
    """Shred each response and add its outcome, error code and resumption token.

    outcome: network_error (no status), http_error (not 200), not_xml, not_oai (root
    is not OAI-PMH in the OAI namespace), oai_error (protocol error element), else ok.
    """
    # Columns are chosen before the parse, which Catalyst cannot see through.
    wanted = ["resp_id", "run_id", "verb", "request_url", "status", "fetched_at", "body"]
    parsed = shred_xml(responses.select(*[c for c in wanted if c in responses.columns]), "body")
    els = _els()
    located = (parsed
               .withColumn("_err", oai.oai_error(els))
               .withColumn("_tok", oai.first_where(els, lambda e: (e["ns"] == OAI_NS) & (e["name"] == "resumptionToken")
                                                   & (e["depth"] == 2))))
    err, token = F.col("_err"), F.col("_tok")
    outcome = (F.when(F.col("status").isNull(), "network_error")
               .when(F.col("status") != 200, "http_error")
               .when(F.col(ELS).isNull(), "not_xml")
               .when(~oai.is_oai_root(els), "not_oai")
               .when(err.isNotNull(), "oai_error")
               .otherwise("ok"))
    return (located
            .withColumn("outcome", outcome)
            .withColumn("code", F.when(F.col("outcome") == "oai_error", oai.attr(err, "code")))
            .withColumn("has_token", token.isNotNull())
            .withColumn("token", token["text"])
            .withColumn("cursor", F.coalesce(oai.attr(token, "cursor").try_cast("bigint"), F.lit(0).cast("bigint")))
            .withColumn("list_size", oai.attr(token, "completeListSize").try_cast("bigint"))
            .withColumn("last_page", ~F.col("has_token") | F.coalesce(F.col("token") == "", F.lit(True)))
            .drop("_err", "_tok"))


def page_headers(box: Column) -> Column:
    """Headers of a list page as structs, with their document position. ``box`` is the element
    named after the verb, here and below: a column of its own, as it is compared with every element."""
    els = _els()
    return F.coalesce(F.transform(oai.headers_of(els, box), lambda h: F.struct(
        h["pos"].alias("doc_pos"), oai.header_struct(els, h).alias("h"))), F.array())


def page_formats(box: Column) -> Column:
    els = _els()
    return F.coalesce(F.transform(oai.children(els, box, OAI_NS, "metadataFormat"), lambda m: F.struct(
        oai.child_text(els, m, OAI_NS, "metadataPrefix").alias("prefix"),
        oai.child_text(els, m, OAI_NS, "schema").alias("schema"),
        oai.child_text(els, m, OAI_NS, "metadataNamespace").alias("namespace"))), F.array())


def page_sets(box: Column) -> Column:
    els = _els()
    return F.coalesce(F.transform(oai.children(els, box, OAI_NS, "set"), lambda s: F.struct(
        s["pos"].alias("doc_pos"),
        oai.child_text(els, s, OAI_NS, "setSpec").alias("set_spec"),
        oai.child_text(els, s, OAI_NS, "setName").alias("set_name"))), F.array())


def identity_fields(box: Column) -> Column:
    """Identity fields of an Identify response (null where absent)."""
    els = _els()
    rid = oai.first_where(els, lambda e: (e["ns"] == oai.OAI_ID_NS) & (e["name"] == "repositoryIdentifier"))
    return F.struct(
        rid["text"].alias("repository_identifier"),
        oai.child_text(els, box, OAI_NS, "repositoryName").alias("repository_name"),
        oai.child_text(els, box, OAI_NS, "baseURL").alias("base_url"),
        oai.child_text(els, box, OAI_NS, "earliestDatestamp").alias("earliest_datestamp"),
        oai.child_text(els, box, OAI_NS, "deletedRecord").alias("deleted_record"),
        oai.child_text(els, box, OAI_NS, "granularity").alias("granularity"))


def protocol_facts(responses: DataFrame) -> DataFrame:
    """Every response parsed once and reduced to compact facts: outcome, token, and
    the payload of its verb (identity, formats, sets or headers). Jobs that read the
    responses several times can cache this instead of parsing again."""
    verb, box = F.col("verb"), F.col("_box")
    return (response_facts(responses)
            .withColumn("_box", oai.verb_element(_els(), verb))
            .withColumn("has_identify", F.when(verb == "Identify", box.isNotNull()))
            .withColumn("identity", F.when(verb == "Identify", identity_fields(box)))
            .withColumn("formats", F.when(verb == "ListMetadataFormats", page_formats(box)))
            .withColumn("sets", F.when(verb == "ListSets", page_sets(box)))
            .withColumn("headers", F.when(verb == "ListIdentifiers", page_headers(box)))
            .withColumn("n_headers", F.size(F.coalesce("headers", F.array())))
            .drop(ELS, "_box"))


def facts_of(responses: DataFrame, verb: str | None = None) -> DataFrame:
    """Protocol facts of ``responses`` (raw captures, or facts computed already)."""
    df = responses.where(F.col("verb") == verb) if verb else responses
    return df if "outcome" in df.columns else protocol_facts(df)


def answered(facts: DataFrame, *cols: str) -> DataFrame:
    """The last response per (run_id, request_url), carrying ``cols``."""
    keep = list(dict.fromkeys(["resp_id", "verb", "status", "outcome", "code", "fetched_at", *cols]))
    return (facts.groupBy("run_id", "request_url")
            .agg(F.max_by(F.struct(*keep), F.struct("fetched_at", "resp_id")).alias("a"))
            .select("run_id", "request_url", "a.*"))


# --------------------------------------------------------------------------- response_validation

def response_validation(responses: DataFrame) -> DataFrame:
    """Outcome and error code of every response, and whether it was retried later."""
    facts = facts_of(responses).select("resp_id", "run_id", "verb", "request_url", "fetched_at", "outcome", "code")
    latest = F.max(F.struct("fetched_at", "resp_id")).over(Window.partitionBy("run_id", "request_url"))
    return facts.select("resp_id", "run_id", "verb", "outcome", "code",
                        (F.struct("fetched_at", "resp_id") < latest).alias("retried"))


def response_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every protocol response classified as usable or failed, with retries marked."""
    return response_validation(table(spark, folder, "oai_responses"))


# --------------------------------------------------------------------------- identity

def repository_identity(responses: DataFrame) -> DataFrame:
    ans = answered(facts_of(responses, "Identify"), "has_identify", "identity")
    return (ans.where((F.col("outcome").isin("ok", "oai_error")) & F.col("has_identify"))
            .select("run_id", "resp_id", "identity.*")
            .withColumn("rn", F.row_number().over(Window.partitionBy("run_id").orderBy(F.col("resp_id").desc())))
            .where("rn = 1").drop("rn", "resp_id"))


def repository_identity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Identity fields from each run's answered Identify response."""
    return repository_identity(table(spark, folder, "oai_responses"))


# --------------------------------------------------------------------------- formats

def answered_formats(responses: DataFrame) -> DataFrame:
    """Per run, the format list of its answered ListMetadataFormats response (ok only)."""
    ans = answered(facts_of(responses, "ListMetadataFormats"), "formats").where(F.col("outcome") == "ok")
    w = Window.partitionBy("run_id").orderBy(F.col("fetched_at").desc(), F.col("resp_id").desc())
    return ans.withColumn("rn", F.row_number().over(w)).where("rn = 1").select("run_id", "formats")


def metadata_formats(responses: DataFrame) -> DataFrame:
    return (answered_formats(responses)
            .select("run_id", F.posexplode("formats").alias("format_pos", "f"))
            .select("run_id", "format_pos", "f.prefix", "f.schema", "f.namespace"))


def metadata_formats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata formats each run's endpoint offers, in server order."""
    return metadata_formats(table(spark, folder, "oai_responses"))


def missing_dublin_core(responses: DataFrame, runs: DataFrame) -> DataFrame:
    offered = answered_formats(responses).select(
        "run_id", F.transform("formats", lambda f: f["prefix"]).alias("offered"))
    return (offered.where(~F.exists("offered", lambda p: p.eqNullSafe("oai_dc")))
            .join(runs.select("run_id", "repo_id"), "run_id", "left")
            .select("run_id", "repo_id", "offered"))


def missing_dublin_core_job(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose endpoint does not offer oai_dc."""
    return missing_dublin_core(table(spark, folder, "oai_responses"), table(spark, folder, "harvest_runs"))


# --------------------------------------------------------------------------- sets

def set_rows(responses: DataFrame) -> DataFrame:
    """Sets of every answered ListSets page (status 200, OAI XML), with page order."""
    ans = answered(facts_of(responses, "ListSets"), "cursor", "sets").where(F.col("outcome").isin("ok", "oai_error"))
    return (ans.select("run_id", "cursor", "resp_id", F.explode("sets").alias("s"))
            .select("run_id", "cursor", "resp_id", "s.doc_pos", "s.set_spec", "s.set_name"))


def set_list(responses: DataFrame) -> DataFrame:
    first = F.min_by("set_name", F.struct("cursor", "resp_id", "doc_pos"))
    return (set_rows(responses).where(F.col("set_spec").isNotNull())
            .groupBy("run_id", "set_spec").agg(first.alias("set_name")))


def set_list_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every set of each run's endpoint, over all ListSets pages."""
    return set_list(table(spark, folder, "oai_responses"))


# --------------------------------------------------------------------------- headers

def listing_pages(responses: DataFrame) -> DataFrame:
    """Answered ListIdentifiers pages with their outcome, token, cursor and headers."""
    facts = facts_of(responses, "ListIdentifiers")
    return answered(facts, "cursor", "list_size", "has_token", "token", "last_page", "headers", "n_headers")


def header_rows(pages: DataFrame) -> DataFrame:
    """One row per header of usable pages (status 200, OAI XML, no error)."""
    return (pages.where(F.col("outcome") == "ok")
            .select("run_id", "resp_id", "cursor", "fetched_at", F.explode(F.coalesce("headers", F.array())).alias("x"))
            .select("run_id", "resp_id", "cursor", "fetched_at", "x.doc_pos", "x.h.*")
            .where(F.col("identifier").isNotNull()))


def item_id(request_url: Column, identifier: Column) -> Column:
    """Stable item id: the same (endpoint URL, OAI identifier) gives the same id in every run."""
    return F.sha2(F.concat_ws("\u0000", request_url, identifier), 256).substr(1, 32)


def item_headers(responses: DataFrame, runs: DataFrame) -> DataFrame:
    headers = header_rows(listing_pages(responses))
    best = F.max_by(F.struct("datestamp", "set_specs", "deleted"), F.struct("datestamp", "cursor", "doc_pos"))
    per_item = headers.groupBy("run_id", "identifier").agg(best.alias("b"))
    return (per_item.join(runs.select("run_id", "request_url"), "run_id", "left")
            .select("run_id", "identifier", "b.datestamp", "b.set_specs", "b.deleted",
                    item_id(F.col("request_url"), F.col("identifier")).alias("item_id")))


def item_headers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed header of each run, once per identifier, with a stable item id."""
    return item_headers(table(spark, folder, "oai_responses"), table(spark, folder, "harvest_runs"))


def listed_items(responses: DataFrame) -> DataFrame:
    """Distinct (run_id, identifier) listed by a run's answered pages with status 200."""
    return header_rows(listing_pages(responses)).select("run_id", "identifier").distinct()


def resumption_chain_check(responses: DataFrame) -> DataFrame:
    pages = listing_pages(responses).where(F.col("outcome") == "ok")
    w = Window.partitionBy("run_id").orderBy("cursor", "resp_id")
    steps = (pages.select("run_id", "resp_id", "cursor", "n_headers", "list_size", "last_page")
             .withColumn("next_cursor", F.lead("cursor").over(w))
             .withColumn("dup", F.col("cursor") == F.lag("cursor").over(w))
             .withColumn("step_ok", F.col("next_cursor").isNull() | (F.col("cursor") + F.col("n_headers") == F.col("next_cursor")))
             .withColumn("is_last", F.col("next_cursor").isNull()))
    agg = steps.groupBy("run_id").agg(
        F.count("*").alias("n_pages"),
        F.sum("n_headers").cast("bigint").alias("n_headers"),
        F.bool_or("last_page").alias("complete"),
        F.max_by("list_size", F.struct("cursor", "resp_id")).alias("list_size"),
        F.bool_and(F.col("step_ok") & ~F.coalesce(F.col("dup"), F.lit(False))).alias("chain_ok"),
        F.max_by(F.col("cursor") + F.col("n_headers"), F.struct("cursor", "resp_id")).alias("end"))
    consistent = F.col("chain_ok") & (~F.col("complete") | F.col("list_size").isNull() | (F.col("end") == F.col("list_size")))
    return agg.select("run_id", "n_pages", "n_headers", "complete", "list_size", consistent.alias("consistent"))


def resumption_chain_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each run's ListIdentifiers pages form a complete, consistent token chain."""
    return resumption_chain_check(table(spark, folder, "oai_responses"))


def set_item_counts(responses: DataFrame) -> DataFrame:
    headers = (header_rows(listing_pages(responses))
               .select("run_id", "identifier", "deleted", F.explode("set_specs").alias("set_spec")))
    counts = headers.groupBy("run_id", "set_spec").agg(
        F.count_distinct("identifier").alias("n_items"),
        F.count_distinct(F.when(F.col("deleted"), F.col("identifier"))).alias("n_deleted"))
    names = set_list(responses)
    return (counts.join(names, ["run_id", "set_spec"], "full")
            .select("run_id", "set_spec", "set_name",
                    F.coalesce("n_items", F.lit(0)).alias("n_items"),
                    F.coalesce("n_deleted", F.lit(0)).alias("n_deleted")))


def set_item_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Items listed in each set of each run, with the set's name."""
    return set_item_counts(table(spark, folder, "oai_responses"))


# --------------------------------------------------------------------------- listings over time

def complete_listings(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Headers of complete listings of first (not resumed) runs: one per identifier,
    the greatest datestamp winning."""
    pages = listing_pages(responses)
    complete_runs = (pages.where(F.col("outcome") == "ok").groupBy("run_id")
                     .agg(F.bool_or("last_page").alias("complete")).where("complete").select("run_id"))
    first_runs = runs.where(F.col("resume_of").isNull()).select("run_id", "repo_id", "started_at")
    best = F.max_by(F.struct("datestamp", "deleted"), F.struct("datestamp", "cursor", "doc_pos"))
    headers = (header_rows(pages).groupBy("run_id", "identifier").agg(best.alias("b"))
               .select("run_id", "identifier", "b.datestamp", "b.deleted"))
    listing_runs = first_runs.join(complete_runs, "run_id")
    return listing_runs, headers.join(listing_runs.select("run_id"), "run_id", "left_semi")


def harvest_change_detection(responses: DataFrame, runs: DataFrame) -> DataFrame:
    listing_runs, headers = complete_listings(responses, runs)
    order = Window.partitionBy("repo_id").orderBy("started_at", "run_id")
    pairs = (listing_runs.withColumn("prev_run_id", F.lag("run_id").over(order))
             .where(F.col("prev_run_id").isNotNull()).select("repo_id", "run_id", "prev_run_id"))
    later = pairs.join(headers, "run_id")
    earlier = (pairs.join(headers.withColumnRenamed("run_id", "prev_run_id"), "prev_run_id")
               .withColumnRenamed("datestamp", "prev_datestamp").withColumnRenamed("deleted", "prev_deleted"))
    both = later.join(earlier, ["repo_id", "run_id", "prev_run_id", "identifier"], "full")
    change = (F.when(F.col("prev_datestamp").isNull() & F.col("prev_deleted").isNull(), "new")
              .when(F.col("datestamp").isNull() & F.col("deleted").isNull(), "removed")
              .when(F.col("deleted") & ~F.col("prev_deleted"), "deleted")
              .when(~F.col("datestamp").eqNullSafe(F.col("prev_datestamp")), "changed")
              .otherwise("unchanged"))
    return both.select("repo_id", "run_id", "prev_run_id", "identifier", change.alias("change"))


def harvest_change_detection_job(spark: SparkSession, folder: str) -> DataFrame:
    """Items new, removed, deleted, changed or unchanged between consecutive listings."""
    return harvest_change_detection(table(spark, folder, "oai_responses"), table(spark, folder, "harvest_runs"))
