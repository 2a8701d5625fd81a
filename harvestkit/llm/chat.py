"""Chat logs as training texts, without the snapshots that longer logs contain.

Clients log a conversation anew after every turn, so most logs are the beginning of a longer
one. A hash of all turns up to each point finds them: a conversation whose whole hash occurs
inside another one is dropped before anything is rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestkit.llm.storage import written
from harvestkit.sources.tables import table

_KEY = ["turn", "low", "high"]


def maximal_conversations(turns: DataFrame, chunk_turns: int = 1000) -> DataFrame:
    """Ids of the conversations that are no beginning of another one; of equal ones, the smallest.

    A prefix hash is the sum of the hashes of its turns, kept in two halves so that it cannot
    overflow. Sums are taken by chunks of ``chunk_turns`` turns and then over the chunks, so
    a conversation of any length is spread over many tasks.
    """
    mixed = F.xxhash64("turn", "role", "text")
    sums = (turns.select("conv_id", "turn", mixed.bitwiseAND(F.lit(0xFFFFFFFF)).alias("low"), F.shiftrightunsigned(mixed, 32).alias("high"))
            .groupBy("conv_id", "turn").agg(F.sum("low").alias("low"), F.sum("high").alias("high"))
            .withColumn("chunk", F.floor(F.col("turn") / chunk_turns)))
    sums = written(sums, "turn-hashes")
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = (sums.groupBy("conv_id", "chunk").agg(*[F.sum(c).alias(c) for c in ("low", "high")], F.max("turn").alias("last"))
              .select("conv_id", "chunk", F.max("last").over(whole).alias("last"),
                      *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("low", "high")]))
    so_far = Window.partitionBy("conv_id", "chunk").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    inside = sums.select("conv_id", "chunk", "turn", *[F.sum(c).over(so_far).alias(c) for c in ("low", "high")])
    prefixes = written(inside.join(before, ["conv_id", "chunk"]).select(
        "conv_id", "turn", (F.col("low") + F.col("low_before")).alias("low"), (F.col("high") + F.col("high_before")).alias("high"),
        (F.col("turn") == F.col("last")).alias("complete")), "prefix-hashes")
    logged = prefixes.where("complete").groupBy(*_KEY).agg(F.min("conv_id").alias("conv_id"))
    return logged.join(prefixes.where("not complete").select(*_KEY).distinct(), _KEY, "left_anti").select("conv_id")


def render_conversations(conversations: DataFrame, part_turns: int = 1000) -> DataFrame:
    """Render every maximal conversation as one training text.

    ``conversations`` has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Rows
    without a ``conv_id`` belong to no conversation and are left out, repeated rows count
    once, turns without a number come first, and null roles and texts are empty. Markers of
    the chat format inside a text are defused. Gives ``conv_id``, ``part``, ``n_turns`` and
    ``text``; conversations above ``part_turns`` turns have several parts.
    """
    turns = written(conversations.where("conv_id is not null").select(
        "conv_id", F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"),
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]).distinct(), "chat-turns")
    kept = written(maximal_conversations(turns), "maximal-conversations")
    plain = lambda c: F.replace(F.col(c), F.lit("<|im_"), F.lit("<im_"))
    line = F.concat(F.lit("<|im_start|>"), plain("role"), F.lit("\n"), plain("text"), F.lit("<|im_end|>\n"))
    return (turns.join(kept, "conv_id", "left_semi")
            .groupBy("conv_id", F.greatest(F.floor(F.col("turn") / part_turns), F.lit(0)).alias("part"))
            .agg(F.count("*").alias("n_turns"), F.sort_array(F.collect_list(F.struct("turn", "role", line.alias("line")))).alias("lines"))
            .select("conv_id", "part", "n_turns", F.array_join("lines.line", "").alias("text")))


def chat_job(spark: SparkSession, folder: str) -> DataFrame:
    """Render the logged conversations, each once and at its full length."""
    return render_conversations(table(spark, folder, "conversations"))
