"""The corpus pipeline: from raw documents to packed training sequences.

Each stage reads what the one before it kept, written as Parquet, so a run can go on after
any of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestkit.llm.decontamination import without_benchmark
from harvestkit.llm.packing import packing_report
from harvestkit.llm.personal_data import redact
from harvestkit.llm.quality import judge
from harvestkit.llm.simhash import near_duplicates
from harvestkit.llm.storage import new_folder, written
from harvestkit.sources.tables import table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return judge(docs, docs.columns).where("kept").select("doc.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group. Rows are numbered first, so that copies
    with the same id, or without one, are told apart."""
    numbered = written(docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*docs.columns).alias("doc")), "numbered-documents")
    groups = near_duplicates(numbered.select(F.col("number").alias("doc_id"), "doc.text"), shingle_words=3, distance=2)
    surplus = written(groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("number")), "surplus-copies")
    return numbered.join(surplus, "number", "left_anti").select("doc.*")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark passage."""
    return without_benchmark(docs, table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return redact(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 1024."""
    return packing_report(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality_rules),
    ("near-duplicates", one_of_each_group),
    ("decontamination", decontaminate),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents in ``sf_dir``."""
    docs, folder = table(spark, sf_dir, "documents"), new_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage={number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
