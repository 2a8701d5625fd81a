"""Controlled vocabularies: the label index and linking of harvested values to terms.

The index (one row per kind and normalised label) is bounded by the size of the
target repository's vocabularies, not by the harvest; Spark broadcasts it to the
linking joins while it is small. A label naming several terms is ambiguous and never linked, so a
join never multiplies values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestkit.functions import dc as dcf
from harvestkit.functions.text import normalise_label
from harvestkit.operators.files import table_location
from harvestkit.operators.records import current_items, usable_records
from harvestkit.sources.tables import table

# Vocabulary kind used for each linked Dublin Core element.
KIND_OF_ELEMENT = {"creator": "names", "subject": "subjects", "publisher": "affiliations", "type": "resourcetypes"}


def term_labels(vocab: DataFrame) -> DataFrame:
    """(kind, normalised label, term_id, scheme) for every label and alt label."""
    labels = vocab.select("kind", "term_id", "scheme",
                          F.explode(F.array_union(F.array("label"), F.coalesce("alt_labels", F.array()))).alias("raw"))
    return (labels.select("kind", "term_id", "scheme", normalise_label(F.col("raw")).alias("label"))
            .where(F.col("label").isNotNull() & (F.col("label") != ""))
            .distinct())


def vocabulary_index(vocab: DataFrame) -> DataFrame:
    """One row per kind and normalised label: its term, or null when ambiguous."""
    return (term_labels(vocab).groupBy("kind", "label")
            .agg(F.count_distinct("term_id").alias("n_terms"),
                 F.min("term_id").alias("any_term"), F.min("scheme").alias("any_scheme"),
                 F.array_sort(F.collect_set("term_id")).alias("term_ids"))
            .select("kind", "label", "n_terms",
                    F.when(F.col("n_terms") == 1, F.col("any_term")).alias("term_id"),
                    F.when(F.col("n_terms") == 1, F.col("any_scheme")).alias("scheme"),
                    "term_ids"))


def vocabulary_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the label lookup used by the linking jobs, then read it back."""
    path = table_location(spark, "vocabulary_index", folder)
    vocabulary_index(table(spark, folder, "vocab_terms")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("kind", "label", "n_terms", "term_id")


def ambiguous_vocabulary_labels(vocab: DataFrame) -> DataFrame:
    return vocabulary_index(vocab).where(F.col("n_terms") >= 2).select("kind", "label", "n_terms", "term_ids")


def ambiguous_vocabulary_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Labels shared by several terms of one kind, which linking leaves unresolved."""
    return ambiguous_vocabulary_labels(table(spark, folder, "vocab_terms"))


def link_values(values: DataFrame, index: DataFrame, kind: str, value_col: str = "value") -> DataFrame:
    """Attach ``term_id``, ``scheme`` and ``ambiguous`` to each value of ``kind``."""
    idx = index.where(F.col("kind") == kind).select(
        F.col("label").alias("_label"), F.col("term_id").alias("_term"), F.col("scheme").alias("_scheme"),
        F.col("n_terms").alias("_n"))
    return (values.withColumn("_label", normalise_label(F.col(value_col)))
            .join(idx, "_label", "left")
            .withColumn("term_id", F.col("_term"))
            .withColumn("scheme", F.col("_scheme"))
            .withColumn("ambiguous", F.coalesce(F.col("_n") > 1, F.lit(False)))
            .drop("_label", "_term", "_scheme", "_n"))


def item_values(records: DataFrame, element: str) -> DataFrame:
    """Non-empty texts of ``element`` of each current item, numbered from 0."""
    items = current_items(usable_records(records), dcf.texts(F.col("dc"), element).alias("vals"))
    return items.select("repo_id", "identifier", F.posexplode("vals").alias("pos", "value"))


def _link_job(element: str, id_col: str, with_scheme: bool = False):
    kind = KIND_OF_ELEMENT[element]

    def run(spark: SparkSession, folder: str) -> DataFrame:
        values = item_values(table(spark, folder, "oai_records"), element)
        linked = link_values(values, vocabulary_index(table(spark, folder, "vocab_terms")), kind)
        cols = ["repo_id", "identifier", "pos", "value", F.col("term_id").alias(id_col)]
        if with_scheme:
            cols.append("scheme")
        return linked.select(*cols, "ambiguous")

    return run


link_names_job = _link_job("creator", "person_id")
link_names_job.__doc__ = "Creators of each current item resolved to person ids."
link_subjects_job = _link_job("subject", "subject_id")
link_subjects_job.__doc__ = "Subjects of each current item resolved to subject ids; the rest stay free text."
link_affiliations_job = _link_job("publisher", "affiliation_id", with_scheme=True)
link_affiliations_job.__doc__ = "Publishers of each current item resolved to organisation ids."


def link_resource_types(records: DataFrame, vocab: DataFrame) -> DataFrame:
    items = current_items(usable_records(records), dcf.first_text(F.col("dc"), "type").alias("value"))
    linked = link_values(items.select("repo_id", "identifier", "value"), vocabulary_index(vocab), "resourcetypes")
    return linked.select("repo_id", "identifier", "value",
                         F.when(~F.col("ambiguous"), F.col("term_id")).alias("resource_type_id"))


def link_resource_types_job(spark: SparkSession, folder: str) -> DataFrame:
    """The Dublin Core type of each current item resolved to a resource-type id."""
    return link_resource_types(table(spark, folder, "oai_records"), table(spark, folder, "vocab_terms"))


def vocabulary_coverage(records: DataFrame, vocab: DataFrame) -> DataFrame:
    items = current_items(usable_records(records),
                          dcf.texts(F.col("dc"), "creator").alias("creator"),
                          dcf.texts(F.col("dc"), "subject").alias("subject"),
                          dcf.texts(F.col("dc"), "publisher").alias("publisher"),
                          dcf.first_text(F.col("dc"), "type").alias("type"))
    per_kind = F.array(
        F.struct(F.lit("names").alias("kind"), F.col("creator").alias("vals")),
        F.struct(F.lit("subjects").alias("kind"), F.col("subject").alias("vals")),
        F.struct(F.lit("affiliations").alias("kind"), F.col("publisher").alias("vals")),
        F.struct(F.lit("resourcetypes").alias("kind"),
                 F.when(F.col("type").isNotNull(), F.array("type")).otherwise(F.array()).alias("vals")))
    values = (items.select("repo_id", F.inline(per_kind))
              .select("repo_id", "kind", F.explode("vals").alias("value"))
              .withColumn("label", normalise_label(F.col("value"))))
    index = vocabulary_index(vocab).select("kind", "label", "n_terms")
    return (values.join(index, ["kind", "label"], "left")
            .groupBy("repo_id", "kind")
            .agg(F.count("*").alias("n_values"),
                 F.count_if(F.col("n_terms") == 1).alias("n_linked"),
                 F.count_if(F.col("n_terms") > 1).alias("n_ambiguous")))


def vocabulary_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of harvested values per repository and vocabulary that link to a term."""
    return vocabulary_coverage(table(spark, folder, "oai_records"), table(spark, folder, "vocab_terms"))


# --------------------------------------------------------------------------- fuzzy linking

def deletion_variants(s: Column, max_deletions: int = 2) -> Column:
    """The string and every string obtained by deleting up to ``max_deletions`` characters.

    Two strings within Levenshtein distance k share such a variant (k deletions from
    each side at most), so joining on variants finds every pair within k exactly,
    without comparing all pairs.
    """
    def one_deletion(v: Column) -> Column:
        n = F.length(v)
        return F.when(n >= 1, F.transform(F.sequence(F.lit(1), n),
                                          lambda i: F.concat(F.substr(v, F.lit(1), i - 1), F.substr(v, i + 1, n))
                                          )).otherwise(F.array().cast("array<string>"))

    level = F.array(s)
    out = level
    for _ in range(max_deletions):
        level = F.array_distinct(F.flatten(F.transform(level, one_deletion)))
        out = F.concat(out, level)
    return F.array_distinct(out)


def fuzzy_name_linking(records: DataFrame, vocab: DataFrame, max_distance: int = 2) -> DataFrame:
    names_labels = term_labels(vocab).where(F.col("kind") == "names").select("label", "term_id")
    creators = (current_items(usable_records(records), dcf.texts(F.col("dc"), "creator").alias("vals"))
                .select(F.explode("vals").alias("raw"))
                .select(normalise_label(F.col("raw")).alias("name"))
                .where(F.col("name") != "").distinct())
    candidates = creators.join(names_labels.select(F.col("label").alias("name")), "name", "left_anti")
    cand_keys = candidates.select("name", F.explode(deletion_variants(F.col("name"), max_distance)).alias("key"))
    label_keys = (names_labels.select("label").distinct()
                  .select("label", F.explode(deletion_variants(F.col("label"), max_distance)).alias("key")))
    pairs = (cand_keys.join(label_keys, "key").select("name", "label").distinct()
             .withColumn("distance", F.levenshtein("name", "label"))
             .where(F.col("distance").between(1, max_distance))
             .join(names_labels, "label"))
    best = pairs.groupBy("name").agg(F.min("distance").alias("distance"))
    winners = (pairs.join(best, ["name", "distance"])
               .groupBy("name", "distance")
               .agg(F.count_distinct("term_id").alias("n"), F.min("term_id").alias("person_id")))
    return winners.where(F.col("n") == 1).select("name", "person_id", F.col("distance").cast("int"))


def fuzzy_name_linking_job(spark: SparkSession, folder: str) -> DataFrame:
    """Creator names without an exact label linked to the single closest label within two edits."""
    return fuzzy_name_linking(table(spark, folder, "oai_records"), table(spark, folder, "vocab_terms"))


# --------------------------------------------------------------------------- reference SQL
# The same answers stated in SQL over the vocabulary table, used as test oracles.

_NORMALISED_LABELS_SQL = """
WITH raw AS (
    SELECT kind, term_id, unnest(list_prepend(label, coalesce(alt_labels, []))) AS raw FROM vocab_terms
), l AS (
    SELECT kind, term_id,
           lower(regexp_replace(regexp_replace(nfc_normalize(raw), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS label
    FROM raw
)
"""

VOCABULARY_INDEX_SQL = _NORMALISED_LABELS_SQL + """
SELECT kind, label, count(DISTINCT term_id) AS n_terms,
       CASE WHEN count(DISTINCT term_id) = 1 THEN min(term_id) END AS term_id
FROM l WHERE label <> '' GROUP BY kind, label
"""

AMBIGUOUS_VOCABULARY_LABELS_SQL = _NORMALISED_LABELS_SQL + """
SELECT kind, label, count(DISTINCT term_id) AS n_terms, list_sort(list_distinct(list(term_id))) AS term_ids
FROM l WHERE label <> '' GROUP BY kind, label HAVING count(DISTINCT term_id) >= 2
"""


# --------------------------------------------------------------------------- terms to add

def missing_vocabulary_terms(records: DataFrame, vocab: DataFrame) -> DataFrame:
    """Harvested labels that no term of their kind has, with their use and usual spelling."""
    fields = {"names": ("creator", "contributor"), "subjects": ("subject",), "affiliations": ("publisher",)}
    items = current_items(usable_records(records), *[
        F.concat(*[dcf.texts(F.col("dc"), e) for e in elements]).alias(kind) for kind, elements in fields.items()])
    values = (items.select("repo_id", "identifier", F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("texts")) for kind in fields])))
        .select("repo_id", "identifier", "kind", F.explode("texts").alias("spelling"))
        .withColumn("label", normalise_label(F.col("spelling"))).where("label != ''").distinct())
    missing = values.join(term_labels(vocab).select("kind", "label").distinct(), ["kind", "label"], "left_anti")
    spellings = (missing.groupBy("kind", "label", "spelling").agg(F.count("*").alias("n"))
                 .groupBy("kind", "label").agg(F.min_by("spelling", F.struct(-F.col("n"), "spelling")).alias("spelling")))
    use = (missing.groupBy("kind", "label", "repo_id", "identifier").agg(F.lit(1).alias("n"))
           .groupBy("kind", "label", "repo_id").agg(F.count("*").alias("n"))
           .groupBy("kind", "label").agg(F.sum("n").alias("n_items"), F.count("*").alias("n_repositories")))
    return spellings.join(use, ["kind", "label"])


def missing_vocabulary_terms_job(spark: SparkSession, folder: str) -> DataFrame:
    """Names, subjects and organisations that curators may add to the vocabularies."""
    return missing_vocabulary_terms(table(spark, folder, "oai_records"), table(spark, folder, "vocab_terms"))
