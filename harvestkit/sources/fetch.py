"""Fetching a table of requests as a Spark job.

A host's requests all go to one lane, a task that pauses between them. Hosts are dealt to lanes
by their number of requests, since the slowest lane decides how long a fetch takes. Protocol
requests are repeated while the server is busy. A bad server gives rows without a status, never
a failed task. The web is a parameter: ``Network`` is the live one, ``RecordedReplies`` answers
from a table, so that a harvest can be rehearsed without a network.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from heapq import heapreplace
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql import types as T

from harvestkit.functions.text import url_host
from harvestkit.session import shared_dir
from harvestkit.sources.tables import table

BUSY = 503
ANSWER_TYPE = "attempts int, status int, headers map<string,string>, body binary, error string, fetched_at timestamp"
# Fetched rows are handed on when they hold this many bytes.
BATCH_BYTES = 8 << 20
# Hosts with less than this part of an average lane are placed together.
LANE_PARTS = 16

# (status, headers, body, error); all but the error are None without an answer.
Answer = tuple[int | None, dict | None, bytes | None, str | None]


class Network:
    """The live web."""

    now = staticmethod(time.time)
    sleep = staticmethod(time.sleep)

    def get(self, url: str, attempt: int, timeout: float) -> Answer:
        """GET with certificate verification. HTTP errors are answers and keep their body."""
        try:
            try:
                reply = urllib.request.urlopen(quote(url, safe="%/:=&?~#+!$,;'@()*[]"), timeout=timeout)
            except urllib.error.HTTPError as error:
                reply = error
            with reply:
                return reply.status, dict(reply.headers.items()), reply.read(), None
        except Exception as error:  # whatever a server or an address can provoke
            return None, None, None, f"{type(error).__name__}: {error}"


class RecordedReplies:
    """A table of replies in place of the web, with a clock that runs ahead instead of waiting.

    The n-th attempt at a URL gets its n-th reply, later ones the last. A URL without replies
    gets no answer, nor does a reply that took longer than the timeout.
    """

    def __init__(self, path: str):
        self.path, self.replies, self.ahead = path, None, 0.0

    @classmethod
    def of(cls, replies: DataFrame) -> RecordedReplies:
        """Store ``replies`` (reply_id, url, status, headers, body, error, seconds) sorted by URL
        in small row groups, so that looking up one URL reads little. Repeated rows count once."""
        path = _new_folder(replies.sparkSession, "replies")
        (replies.where(F.col("url").isNotNull() & F.col("reply_id").isNotNull()).dropDuplicates(["url", "reply_id"])
         .repartitionByRange("url").sortWithinPartitions("url", "reply_id")
         .write.option("parquet.block.size", 1 << 20).parquet(path))
        return cls(path)

    def now(self) -> float:
        return time.time() + self.ahead

    def sleep(self, seconds: float) -> None:
        self.ahead += seconds

    def get(self, url: str, attempt: int, timeout: float) -> Answer:
        if self.replies is None:
            system, path = fs.FileSystem.from_uri(self.path if ":" in self.path else f"file://{self.path}")
            self.replies = ds.dataset(path, filesystem=system, format="parquet")
        found = sorted(self.replies.to_table(filter=ds.field("url") == url).to_pylist(), key=lambda r: r["reply_id"])
        if not found:
            return None, None, None, "unreachable"
        reply = found[min(attempt, len(found)) - 1]
        self.sleep(min(reply["seconds"] or 0, timeout))
        if (reply["seconds"] or 0) > timeout:
            return None, None, None, "timed out"
        if reply["status"] is None:
            return None, None, None, reply["error"] or "no answer"
        return reply["status"], dict(reply["headers"] or {}), reply["body"], None


def _new_folder(spark: SparkSession, purpose: str) -> str:
    return f"{shared_dir(spark)}/harvestkit/{purpose}/{uuid.uuid4().hex}"


def stored_requests(requests: DataFrame) -> DataFrame:
    """``requests`` written to the shared folder and read back."""
    path = _new_folder(requests.sparkSession, "requests")
    requests.write.parquet(path)
    return requests.sparkSession.read.schema(requests.schema).parquet(path)


def fetch_in_turn(requests: Iterable[dict], web, timeout: float = 30.0, retries: int = 3, pause: float = 3.0,
                  ) -> Iterator[tuple[dict, tuple]]:
    """Each request with (attempts, status, headers, body, error, fetched_at).

    Requests with ``protocol`` set are repeated after a 503, up to ``retries`` times. Two calls
    to a host are ``pause`` seconds apart; the first waits too, as an earlier task may just have
    called the host.
    """
    started, last = web.now(), {}
    for request in requests:
        host, answer, attempts = urlsplit_host(request["url"]), None, 0
        while attempts == 0 or (answer[0] == BUSY and request["protocol"] and attempts <= retries):
            wait = last.get(host, started) + pause - web.now()
            if wait > 0:
                web.sleep(wait)
            attempts += 1
            reply = web.get(request["url"], attempts, timeout)
            last[host] = web.now()
            if reply[0] is None and answer is not None:
                break  # the busy reply stays the last answer
            answer = reply
        yield request, (attempts, *answer, last[host])


def urlsplit_host(url: str) -> str:
    """The host of a URL, '' where the address cannot be split."""
    try:
        return urlsplit(url).hostname or ""
    except ValueError:
        return ""


def deal(loads: list[int], portions: int, portion: float, lanes: int) -> tuple[list[int], list[int]]:
    """Lanes for ``loads``, given largest first, and then for equal ``portions`` of what is left:
    each goes to the lane that has least."""
    held = [(0.0, lane) for lane in range(lanes)]

    def least(load: float) -> int:
        total, lane = held[0]
        heapreplace(held, (total + load, lane))
        return lane

    return [least(load) for load in loads], [least(portion) for _ in range(portions)]


def in_lanes(requests: DataFrame, lanes: int) -> DataFrame:
    """``requests`` with one partition per lane, each host in one of them and loads even.

    Hosts with many requests are dealt one by one. They are at most ``LANE_PARTS`` a lane at any
    table size; the others fill the room left, by a hash of their name.
    """
    spark, portions = requests.sparkSession, lanes * LANE_PARTS
    hosted = requests.withColumn("_host", F.coalesce(url_host(F.col("url")), F.lit("")))
    total = requests.count()
    large = (hosted.groupBy("_host").agg(F.count("*").alias("load")).where(F.col("load") * portions >= total)
             .orderBy(F.desc("load"), "_host").collect())
    left = total - sum(host.load for host in large)
    own, shared = deal([host.load for host in large], portions, left / portions, lanes)
    of_host = spark.createDataFrame([(host._host, lane) for host, lane in zip(large, own)], "_host string, _own int")
    of_portion = spark.createDataFrame(list(enumerate(shared)), "_portion int, _shared int")
    # Both tables have at most ``portions`` rows.
    return (hosted.withColumn("_portion", F.pmod(F.xxhash64("_host"), F.lit(portions)).cast("int"))
            .join(F.broadcast(of_host), "_host", "left").join(F.broadcast(of_portion), "_portion")
            .repartitionById(lanes, F.coalesce("_own", "_shared")).select(*requests.columns))


def fetch_table(requests: DataFrame, web, read: Callable[[dict, tuple], tuple[tuple, list[dict]]] | None = None,
                read_type: str = "", limit: int | None = None, **manners) -> DataFrame:
    """Fetch ``requests`` (``url``, ``protocol`` and any other columns), adding the answer.

    ``read(request, answer)`` gives the values of the columns ``read_type`` and the requests on
    the same host that follow from the answer, which the lane fetches as well. A lane stops
    after ``limit`` requests and leaves the rest for another call. ``requests`` is read three
    times, so it should be a stored table.
    """
    names = requests.columns
    fields = ", ".join(filter(None, [ANSWER_TYPE, read_type]))
    schema = T.StructType(requests.schema.fields + T.StructType.fromDDL(fields).fields)
    arrow = to_arrow_schema(schema)

    def lane(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        following: deque[dict] = deque()

        def waiting() -> Iterator[dict]:
            for batch in batches:
                yield from batch.to_pylist()
            while following:
                yield following.popleft()

        rows, size, done = [], 0, 0
        for request, answer in fetch_in_turn(waiting(), web, **manners):
            more, follow = read(request, answer) if read else ((), [])
            following.extend(follow)
            *reply, at = answer
            rows.append((*[request[n] for n in names], *reply, int(at * 1e6), *more))
            size, done = size + len(answer[3] or b""), done + 1
            if size >= BATCH_BYTES:
                yield _batch(rows, arrow)
                rows, size = [], 0
            if done == limit:
                break
        for _ in batches:
            pass  # left for another call
        if rows:
            yield _batch(rows, arrow)

    lanes = requests.sparkSession.sparkContext.defaultParallelism
    # In hashed order the hosts of a lane alternate, so that their pauses overlap.
    return in_lanes(requests, lanes).sortWithinPartitions(F.xxhash64("url")).mapInArrow(lane, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [[list(v.items()) if isinstance(v, dict) else v for v in column] for column in zip(*rows)]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def fetch_responses(requests: DataFrame, web=None, **manners) -> DataFrame:
    """Fetch every URL of ``requests`` (request_id, kind, url) once, under its smallest
    ``request_id``; kind 'oai' is a protocol request. Null URLs are left out.

    The answers are written to the shared folder first, so reading the result again does not
    fetch again.
    """
    wanted = (requests.where(F.col("url").isNotNull()).groupBy("url")
              .agg(F.min_by("kind", "request_id").alias("kind"), F.min("request_id").alias("request_id"))
              .select("request_id", "kind", "url", F.coalesce(F.col("kind") == "oai", F.lit(False)).alias("protocol")))
    path = _new_folder(requests.sparkSession, "responses")
    fetched = fetch_table(stored_requests(wanted), web or Network(), **manners).drop("protocol")
    fetched.write.parquet(path)
    return requests.sparkSession.read.schema(fetched.schema).parquet(path)


def fetch_responses_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every URL of ``fetch_requests`` fetched from the recorded web, ``web_replies``."""
    return fetch_responses(table(spark, folder, "fetch_requests"),
                           RecordedReplies.of(table(spark, folder, "web_replies"))).drop("fetched_at")
