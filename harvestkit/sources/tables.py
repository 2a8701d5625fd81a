"""Readers for the capture tables a harvest produces.

Every reader takes the folder holding the tables; nothing here names a fixed location.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestkit.llm.storage import written
from harvestkit.session import ship_package

# Raw captures of the harvest, in the order a harvest produces them.
CAPTURE_TABLES = (
    "repositories", "harvest_runs", "oai_responses", "oai_records",
    "landing_pages", "file_fetches", "vocab_terms", "target_records",
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``.

    Also makes sure the Python workers of this session can import the package, so
    jobs run from any working directory.
    """
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def one_per_key(df: DataFrame, keys: list[str], salt_buckets: int = 1024) -> DataFrame:
    """Keep one row per key, for tables whose copies of a key are identical.

    ``dropDuplicates`` removes copies inside each task first, but then sends one copy
    per task to the single task owning the key: if a third of a large table were
    copies of one key, that task would receive one large row from every task. Here
    copies are first reduced within (key, salt) groups, the salt being the source
    task, and only the survivors (at most ``salt_buckets`` per key) meet.
    """
    salted = df.withColumn("_salt", F.pmod(F.spark_partition_id(), F.lit(salt_buckets)))
    return salted.dropDuplicates([*keys, "_salt"]).drop("_salt").dropDuplicates(keys)


def without_copies(df: DataFrame, keys: list[str]) -> DataFrame:
    """Like ``one_per_key``, for a stored table, whose keys can be read alone first.

    Few keys of a capture table repeat. Those are found and written down with the place, file and
    row, of their first copy. The table is then read once more, and rows elsewhere under such a key
    are left out: no row is shuffled, however many copies it has. Rows that are not read
    from Parquet files have no place and are stored first.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    try:
        placed = df.withColumn("_place", place)
    except AnalysisException:
        df = written(df, "rows")
        placed = df.withColumn("_place", place)
    repeated = written(placed.groupBy(*keys).agg(F.min("_place").alias("_first"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-keys")
    if repeated.isEmpty():
        return df
    same = [F.col(f"row.{key}").eqNullSafe(F.col(f"repeated.{key}")) for key in keys]
    return (placed.alias("row").join(repeated.alias("repeated"), same, "left")
            .where("_first is null or _place = _first").select("row.*").drop("_place"))
