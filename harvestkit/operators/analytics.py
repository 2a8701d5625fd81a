"""Quality analytics over the current items: duplicates, subjects, creators, samples.

Skew rule used throughout: one repository, subject or name may hold a third of all
rows. Per-group rankings run in two phases over salted sub-groups; counts use
partial aggregation; pairs are only formed inside one item or through selective
blocking keys, never across a whole group.
"""

from __future__ import annotations

import itertools
import unicodedata
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestkit.functions import dc as dcf
from harvestkit.functions.text import normalise_label
from harvestkit.operators.dublin_core import normalise_doi
from harvestkit.operators.records import current_items, usable_records
from harvestkit.session import shared_dir
from harvestkit.sources.tables import table



def _item_ref() -> Column:
    return F.concat_ws(":", F.col("repo_id").cast("string"), F.col("identifier"))


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, salt_buckets: int = 16,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group by ``order``, numbered 1..k.

    Phase one ranks inside (group, salt) sub-groups so a huge group is spread over
    many tasks; phase two ranks the at most ``k * salt_buckets`` survivors per group.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(salt_buckets)))
    first = (salted.withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order)))
             .where(F.col("_r") <= k).drop("_r", "_salt"))
    return (first.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
            .where(F.col(rank_col) <= k))


# --------------------------------------------------------------------------- duplicates

def doi_duplicates(records: DataFrame) -> DataFrame:
    items = current_items(usable_records(records), dcf.texts(F.col("dc"), "identifier").alias("ids"))
    dois = (items.select("repo_id", "identifier", F.explode("ids").alias("v"))
            .select("repo_id", "identifier", normalise_doi(F.col("v"), r"^(?i)(https://doi\.org/|http://doi\.org/|doi:)").alias("doi"))
            .where(F.col("doi").isNotNull())
            .select("doi", "repo_id", _item_ref().alias("item")).distinct())
    # Only DOIs carried by two or more items have their item lists collected.
    shared = dois.groupBy("doi").count().where(F.col("count") >= 2).select("doi")
    return (dois.join(shared, "doi", "left_semi").groupBy("doi")
            .agg(F.count("*").alias("n_items"), F.count_distinct("repo_id").alias("n_repositories"),
                 F.array_sort(F.collect_list("item")).alias("items")))


def doi_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """DOIs carried by more than one current item."""
    return doi_duplicates(table(spark, folder, "oai_records"))


def cross_repository_duplicates(records: DataFrame) -> DataFrame:
    items = current_items(usable_records(records),
                          dcf.first_text(F.col("dc"), "title").alias("t"),
                          dcf.first_text(F.col("dc"), "creator").alias("c"))
    keyed = (items.select("repo_id", "identifier", normalise_label(F.col("t")).alias("title"),
                          normalise_label(F.col("c")).alias("creator"))
             .where(F.col("title").isNotNull() & (F.col("title") != "")
                    & F.col("creator").isNotNull() & (F.col("creator") != "")))
    # Count repositories per key first (a partial aggregate) and collect item lists only
    # for keys held by two or more repositories, which are the output itself.
    shared = (keyed.groupBy("title", "creator").agg(F.count_distinct("repo_id").alias("n_repositories"))
              .where(F.col("n_repositories") >= 2))
    return (keyed.join(shared, ["title", "creator"], "left_semi")
            .groupBy("title", "creator")
            .agg(F.count_distinct("repo_id").alias("n_repositories"),
                 F.array_sort(F.collect_list(_item_ref())).alias("items")))


def cross_repository_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Works deposited in several repositories, by normalised title and first creator."""
    return cross_repository_duplicates(table(spark, folder, "oai_records"))


def close_candidates(signatures: DataFrame, threshold: float) -> DataFrame:
    """(sig_a, sig_b) of word sets that may reach Jaccard ``threshold``; none that does is missing.

    If the larger of two such sets has n words, at most d = 2n(1 - t) / (1 + t) words are in one
    of them only. Words are hashed to d + 2 parts, so at least two parts are equal in both sets,
    and each pair of parts is a key. Such a key holds many words at once: sets that share only a
    few common words do not meet. Those that meet are compared by a sketch, in which each word
    flips one of 64 bits, before any pair is kept. The sets are given as ``sig`` and ``words``.
    """
    def differing(n: Column) -> Column:
        return F.floor(n * (2 * (1 - threshold) / (1 + threshold)) + 1e-9).cast("int")

    n = F.size("words")
    # A set also takes part as the smaller one, under the numbers of all sizes it can be close to.
    keys = (signatures.withColumns({"least": F.greatest(differing(n), F.lit(1)), "most": differing(F.floor(n / threshold + 1e-9))})
            .where("most >= least").withColumn("d", F.explode(F.sequence("least", "most")))
            .withColumn("sketch", F.expr("aggregate(words, 0L, (bits, w) -> bits ^ shiftleft(1L, pmod(hash(w), 64)))"))
            .withColumn("parts", F.expr("transform(sequence(0, d + 1), p -> xxhash64(filter(words, w -> pmod(xxhash64(w), d + 2) = p)))"))
            .select("sig", "d", "sketch", F.explode(F.expr(
                "flatten(transform(parts, (x, i) -> transform(slice(parts, i + 2, d + 2), (y, j) -> xxhash64(d, i, j, x, y))))")).alias("key")))
    return (keys.alias("a").join(keys.alias("b"), ["key", "d"])
            .where("a.sig < b.sig and bit_count(a.sketch ^ b.sketch) <= d")
            .select(F.col("a.sig").alias("sig_a"), F.col("b.sig").alias("sig_b")).distinct())


def near_duplicate_titles(records: DataFrame, threshold: float = 0.9, min_words: int = 3) -> DataFrame:
    """Pairs of items in different repositories with title word-set Jaccard >= threshold.

    Items with the same word set share a signature, and candidates are searched
    between distinct signatures (``close_candidates``), so a title repeated by many
    items costs one candidate, not one per pair of items. Signature pairs then expand
    to item pairs of different repositories; a signature held by one repository only
    adds nothing.
    """
    items = current_items(usable_records(records), dcf.first_text(F.col("dc"), "title").alias("t"))
    sets = (items.select("repo_id", "identifier",
                         F.array_sort(F.array_distinct(F.split(normalise_label(F.col("t")), " "))).alias("words"))
            .where(F.size("words") >= min_words)
            .withColumn("sig", F.sha2(F.array_join("words", " "), 256)))
    # Read several times below: written once to the shared folder instead of parsed each time.
    shared_dir(records.sparkSession)
    sets = sets.checkpoint()
    signatures = sets.groupBy("sig").agg(F.first("words").alias("words"))
    sim = (F.size(F.array_intersect("words_a", "words_b")).cast("double")
           / F.size(F.array_union("words_a", "words_b")).cast("double"))
    sig_pairs = (close_candidates(signatures, threshold)
                 .join(signatures.select(F.col("sig").alias("sig_a"), F.col("words").alias("words_a")), "sig_a")
                 .join(signatures.select(F.col("sig").alias("sig_b"), F.col("words").alias("words_b")), "sig_b")
                 .withColumn("similarity", sim).where(F.col("similarity") >= threshold)
                 .select("sig_a", "sig_b", "similarity"))
    # Identical word sets pair with themselves; only signatures held by two or more
    # repositories can give such a pair.
    shared = (sets.groupBy("sig").agg(F.count_distinct("repo_id").alias("n_repos")).where(F.col("n_repos") >= 2)
              .select(F.col("sig").alias("sig_a"), F.col("sig").alias("sig_b"), F.lit(1.0).alias("similarity")))
    # Expand through (signature, repository) pairs first, so only pairs of items in
    # different repositories are ever formed.
    members = sets.select("sig", "repo_id", "identifier")
    sig_repos = members.select("sig", "repo_id").distinct()
    repo_pairs = (sig_pairs.unionByName(shared)
                  .join(sig_repos.select(F.col("sig").alias("sig_a"), F.col("repo_id").alias("ra")), "sig_a")
                  .join(sig_repos.select(F.col("sig").alias("sig_b"), F.col("repo_id").alias("rb")), "sig_b")
                  .where((F.col("ra") != F.col("rb")) & ((F.col("sig_a") != F.col("sig_b")) | (F.col("ra") < F.col("rb")))))
    ma = members.select(F.col("sig").alias("sig_a"), F.col("repo_id").alias("ra"), F.col("identifier").alias("ia"))
    mb = members.select(F.col("sig").alias("sig_b"), F.col("repo_id").alias("rb"), F.col("identifier").alias("ib"))
    expanded = repo_pairs.join(ma, ["sig_a", "ra"]).join(mb, ["sig_b", "rb"])
    first_is_a = F.struct("ra", "ia") < F.struct("rb", "ib")
    return expanded.select(
        F.when(first_is_a, F.col("ra")).otherwise(F.col("rb")).alias("repo_a"),
        F.when(first_is_a, F.col("ia")).otherwise(F.col("ib")).alias("identifier_a"),
        F.when(first_is_a, F.col("rb")).otherwise(F.col("ra")).alias("repo_b"),
        F.when(first_is_a, F.col("ib")).otherwise(F.col("ia")).alias("identifier_b"),
        "similarity")


def near_duplicate_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Items of different repositories whose titles are near-identical word sets."""
    return near_duplicate_titles(table(spark, folder, "oai_records"))


# --------------------------------------------------------------------------- subjects

def _item_subjects(records: DataFrame) -> DataFrame:
    items = current_items(usable_records(records), dcf.texts(F.col("dc"), "subject").alias("vals"))
    return (items.select("repo_id", "identifier", F.explode("vals").alias("raw"))
            .select("repo_id", "identifier", normalise_label(F.col("raw")).alias("subject"))
            .where(F.col("subject") != "").distinct())


def top_subjects_per_repository(records: DataFrame, k: int = 10) -> DataFrame:
    counts = _item_subjects(records).groupBy("repo_id", "subject").agg(F.count("*").alias("n_items"))
    ranked = top_k(counts, ["repo_id"], [F.col("n_items").desc(), F.col("subject")], k)
    return ranked.select("repo_id", F.col("rank").cast("int"), "subject", "n_items")


def top_subjects_per_repository_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each repository's ten most used subjects by number of items."""
    return top_subjects_per_repository(table(spark, folder, "oai_records"))


def subject_cooccurrence(records: DataFrame, min_items: int = 5) -> DataFrame:
    """Subject pairs co-occurring on at least ``min_items`` items.

    Pairs are formed within one item's own subject set only.
    """
    per_item = (_item_subjects(records).groupBy("repo_id", "identifier")
                .agg(F.array_sort(F.collect_list("subject")).alias("s")))
    pairs = per_item.select(F.explode(F.flatten(F.transform(
        F.col("s"), lambda a, i: F.transform(F.slice(F.col("s"), i + 2, F.size("s")),
                                             lambda b: F.struct(a.alias("subject_a"), b.alias("subject_b")))))).alias("p"))
    return (pairs.groupBy("p.subject_a", "p.subject_b").agg(F.count("*").alias("n_items"))
            .where(F.col("n_items") >= min_items))


def subject_cooccurrence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Subject pairs that appear together on at least five items."""
    return subject_cooccurrence(table(spark, folder, "oai_records"))


# --------------------------------------------------------------------------- creators

def approx_distinct_creators(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct normalised creator names per repository."""
    names = (usable_records(records).where(~F.col("deleted"))
             .select("repo_id", F.explode(dcf.texts(F.col("dc"), "creator")).alias("raw"))
             .select("repo_id", normalise_label(F.col("raw")).alias("name"))
             .where(F.col("name") != ""))
    return names.groupBy("repo_id").agg(F.approx_count_distinct("name", rsd).alias("n_creators"))


def approx_distinct_creators_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct creator names per repository."""
    return approx_distinct_creators(table(spark, folder, "oai_records"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Least-label components of an undirected graph given as (src, dst) string pairs.

    Each round takes the least label among a node's neighbours, then shortcuts it
    (a node adopts its label's own label), which halves the remaining distance to
    the component's least node; the loop stops when no label changes. Every round's
    labels are written to the shared folder and read back, so each round plans from
    a plain file scan and a lost executor recomputes one round, not the whole loop.
    """
    spark = edges.sparkSession
    work = f"{shared_dir(spark)}/harvestkit/components/{uuid.uuid4().hex}"
    fs, _ = _hadoop_path(spark, work)

    def materialise(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    both = materialise(edges.select("src", "dst")
                       .union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                       .distinct(), "edges")
    labels = materialise(both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("label"))
                         .withColumnRenamed("src", "node"), "round=0")
    for round_no in itertools.count(1):
        proposals = (both.join(labels.withColumnRenamed("node", "src"), "src")
                     .groupBy("dst").agg(F.min("label").alias("proposal")).withColumnRenamed("dst", "node"))
        spread_labels = (labels.join(proposals, "node", "left")
                         .select("node", "label", F.least("label", F.coalesce("proposal", "label")).alias("next")))
        jumps = spread_labels.select(F.col("node").alias("next"), F.col("next").alias("jump"))
        updated = materialise(
            spread_labels.join(jumps, "next", "left")
            .select("node", F.least("next", F.coalesce("jump", "next")).alias("next"), "label")
            .select("node", F.col("next").alias("label"), (F.col("next") < F.col("label")).alias("changed")),
            f"round={round_no}")
        fs.delete(_hadoop_path(spark, f"{work}/round={round_no - 1}")[1], True)
        labels = updated.select("node", "label")
        if updated.where("changed").limit(1).count() == 0:
            return labels


def _hadoop_path(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def creator_coauthor_components(records: DataFrame) -> DataFrame:
    items = current_items(usable_records(records), dcf.texts(F.col("dc"), "creator").alias("vals"))
    names = (items.select("repo_id", "identifier", F.explode("vals").alias("raw"))
             .select("repo_id", "identifier", normalise_label(F.col("raw")).alias("name"))
             .where(F.col("name") != "").distinct())
    anchors = names.groupBy("repo_id", "identifier").agg(F.min("name").alias("anchor"))
    # Star edges: every creator of an item is joined to the item's least name, which
    # connects the same names as all co-author pairs with one edge per creator.
    edges = names.join(anchors, ["repo_id", "identifier"]).select(F.col("anchor").alias("src"), F.col("name").alias("dst"))
    comp = connected_components(edges)
    sizes = comp.groupBy("label").agg(F.count("*").alias("size"))
    return comp.join(sizes, "label").select(F.col("node").alias("name"), F.col("label").alias("component"), "size")


def creator_coauthor_components_job(spark: SparkSession, folder: str) -> DataFrame:
    """Creator names grouped into connected co-authorship components."""
    return creator_coauthor_components(table(spark, folder, "oai_records"))


# --------------------------------------------------------------------------- sampling

def stratified_record_sample(records: DataFrame, per_group: int = 20, seed: int = 42) -> DataFrame:
    """A uniform sample of ``per_group`` current items per repository (all when fewer).

    Each item gets a seeded hash as its random key; the smallest keys win, which is a
    uniform draw without replacement and the same on every run.
    """
    items = current_items(usable_records(records)).select("repo_id", "identifier", "rec_id")
    keyed = items.withColumn("_key", F.xxhash64(F.lit(seed), "repo_id", "identifier"))
    return top_k(keyed, ["repo_id"], [F.col("_key"), F.col("identifier")], per_group).select("repo_id", "identifier", "rec_id")


def stratified_record_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty current items per repository for manual review of the migration."""
    return stratified_record_sample(table(spark, folder, "oai_records"))


# --------------------------------------------------------------------------- name clustering

def _plain_words(value: str) -> list[str]:
    decomposed = unicodedata.normalize("NFKD", value)
    letters = "".join(c for c in decomposed if not unicodedata.combining(c)).lower()
    return "".join(c if c.isalnum() else " " for c in letters).split()


def name_key_text(value: str | None) -> str | None:
    """Spelling-insensitive key of a personal name: accents, case, punctuation and
    word order removed ('García, J.' and 'J GARCIA' give the same key)."""
    if value is None:
        return None
    return " ".join(sorted(_plain_words(value))) or None


def name_parts_text(value: str | None) -> tuple[str | None, str | None, bool]:
    """(surname, initial of the given names, given names are only initials) of a
    'Surname, Given' name, on plain words; (None, None, False) without a comma."""
    if value is None or "," not in value:
        return None, None, False
    surname, _, given = value.partition(",")
    surname_words, given_words = _plain_words(surname), _plain_words(given)
    if not surname_words or not given_words:
        return None, None, False
    return " ".join(surname_words), given_words[0][0], all(len(w) == 1 for w in given_words)


NAME_PARTS = T.StructType([T.StructField("key", T.StringType()), T.StructField("surname", T.StringType()),
                          T.StructField("initial", T.StringType()), T.StructField("abbreviated", T.BooleanType())])


@F.pandas_udf(NAME_PARTS)
def _name_parts(values: pd.Series) -> pd.DataFrame:
    rows = [(name_key_text(v), *name_parts_text(v)) if isinstance(v, str) else (None, None, None, False)
            for v in values]
    return pd.DataFrame(rows, columns=["key", "surname", "initial", "abbreviated"])


def author_name_clustering(records: DataFrame) -> DataFrame:
    """Clusters of creator spellings, each meant to denote one person.

    Spellings sharing a key (accents, case, punctuation and word order ignored) form
    one cluster. A spelling whose given names are only initials ('Pérez, A.') joins
    the cluster of the full spellings with the same surname and first initial when
    exactly one such cluster exists; otherwise it stays on its own key.
    """
    names = (usable_records(records).where(~F.col("deleted"))
             .select("rec_id", F.explode(dcf.texts(F.col("dc"), "creator")).alias("name"))
             .dropDuplicates(["rec_id", "name"]))
    spellings = names.groupBy("name").agg(F.count("*").alias("n_records"))
    # Read twice below: written once to the shared folder instead of computed twice.
    shared_dir(records.sparkSession)
    parts = (spellings.withColumn("p", _name_parts(F.col("name"))).select("name", "n_records", "p.*")
             .where(F.col("key").isNotNull()).checkpoint())
    full = (parts.where(F.col("surname").isNotNull() & ~F.col("abbreviated"))
            .groupBy("surname", "initial").agg(F.count_distinct("key").alias("n_keys"), F.min("key").alias("full_key")))
    attached = (parts.join(full, ["surname", "initial"], "left")
                .withColumn("cluster", F.when(F.col("abbreviated") & (F.col("n_keys") == 1), F.col("full_key"))
                            .otherwise(F.col("key"))))
    w = Window.partitionBy("cluster")
    return attached.select("cluster", "name", "n_records",
                           F.count("*").over(w).alias("n_spellings"),
                           F.sum("n_records").over(w).alias("cluster_records"))


def author_name_clustering_job(spark: SparkSession, folder: str) -> DataFrame:
    """Variant spellings of creator names grouped into one cluster per person."""
    return author_name_clustering(table(spark, folder, "oai_records"))
