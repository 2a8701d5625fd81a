"""Files and tables in the folder that all executors share.

Tasks write files under fresh names and report them in their rows, so a task that ran twice
leaves an unlisted file behind but never a wrong result.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestkit.session import shared_dir, ship_package


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder name that no other run uses, below ``spark.checkpoint.dir``."""
    ship_package(spark)
    return f"{shared_dir(spark)}/harvestkit/{purpose}/{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: later steps neither compute
    it again nor depend on the executors that did."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drawn(share: Column | float, *keys: str) -> Column:
    """Whether a row belongs to a sample of about ``share`` of all rows, by a hash of ``keys``."""
    steps = 1 << 53
    return F.xxhash64(*keys).bitwiseAND(F.lit(steps - 1)) < F.lit(share) * steps


def create_file(folder: str, suffix: str):
    """Open a new file in ``folder`` for writing; gives its URI and the stream."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", system.open_output_stream(f"{path}/{name}", compression=None)


def open_file(uri: str):
    """Open a file for reading at any position."""
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)
