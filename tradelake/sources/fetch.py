"""Fetching planned requests over HTTP on the executors.

A request table (one url per row) is spread over ``partitions`` tasks and each
task fetches its urls one after another with a per-request timeout, so the
number of partitions bounds how many requests hit a service at once.  The
transport is a small picklable callable ``url -> (status, body, error)``:
:class:`HttpTransport` talks to the live service, :class:`RecordedTransport`
and :class:`ReplayTransport` serve responses saved earlier.  Credentials (such as a Census API key) are
added by the transport at request time and never stored in the request or
result tables.

Save the payloads of :func:`fetch_payloads` before decoding them: Spark plans
are lazy, and decoding straight from its result would fetch again for every
action.  :func:`fetch_in_rounds` does that, asks again for what failed, and
spares hosts that serve only so many requests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.sources.fetchlog import redact

RESULT_FIELDS = [
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
]


#: Responses that a task holds at a time.
GROUP = 16


class HttpTransport:
    """GET over HTTP(S) with a timeout; ``params`` (e.g. an API key) are
    appended to every url at request time only."""

    def __init__(self, timeout: float = 60.0, params: dict[str, str] | None = None,
                 headers: dict[str, str] | None = None):
        self.timeout = timeout
        self.params = dict(params or {})
        self.headers = dict(headers or {})

    def __call__(self, url: str) -> tuple[int | None, str | None, str | None]:
        if self.params:
            url += ("&" if "?" in url else "?") + urllib.parse.urlencode(self.params)
        request = urllib.request.Request(url, headers=self.headers)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as e:
            return e.code, None, f"HTTP {e.code} {e.reason}"
        except Exception as e:  # network errors become failed requests, not task failures
            return None, None, f"{type(e).__name__}: {e}"


def replay_key(url: str) -> str:
    return hashlib.sha256(url.encode("utf-8")).hexdigest()


class ReplayTransport:
    """Serve responses saved as ``<folder>/<sha256(url)>.json`` files holding
    ``{"status": ..., "body": ..., "error": ...}``; an unknown url is a 404."""

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, url: str) -> tuple[int | None, str | None, str | None]:
        path = os.path.join(self.folder, replay_key(url) + ".json")
        if not os.path.exists(path):
            return 404, None, "not recorded"
        with open(path, encoding="utf-8") as f:
            saved = json.load(f)
        return saved.get("status"), saved.get("body"), saved.get("error")


class RecordedTransport:
    """Answer with responses that the request rows carry themselves.

    ``recorded`` holds a url's responses (``status``, ``body``, ``error``) in
    the order in which they were given, ``attempt`` counts from 1; after the
    last response it is repeated, and a url without any is a 404.
    """

    columns = ("recorded", "attempt")

    def __call__(self, url: str, recorded, attempt: int) -> tuple[int | None, str | None, str | None]:
        if recorded is None or not len(recorded):
            return 404, None, "not recorded"
        answer = recorded[min(attempt, len(recorded)) - 1]
        return answer["status"], answer["body"], answer["error"]


def fetch_payloads(requests: DataFrame, transport, partitions: int = 8, url_col: str = "url") -> DataFrame:
    """Fetch every request's url on the executors: the request columns plus
    ``status``, ``body``, ``error`` and ``fetched_at``."""
    return fetch_where_they_are(requests.repartition(partitions), transport, url_col)


def fetch_where_they_are(requests: DataFrame, transport, url_col: str = "url") -> DataFrame:
    """:func:`fetch_payloads` with one task for each of the requests' present partitions.

    A transport that names further ``columns`` gets their values after the url.
    """
    schema = T.StructType(requests.schema.fields + RESULT_FIELDS)
    wanted = [url_col, *getattr(transport, "columns", ())]

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (whole.iloc[i : i + GROUP] for whole in batches for i in range(0, len(whole), GROUP)):
            results = [transport(*values) for values in zip(*(batch[c] for c in wanted), strict=True)]
            out = batch.copy()
            out["status"] = pd.array([r[0] for r in results], dtype="Int32")
            out["body"] = [r[1] for r in results]
            out["error"] = [r[2] for r in results]
            out["fetched_at"] = pd.Timestamp(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
            yield out

    return requests.mapInPandas(fetch, schema)


def worth_a_retry(status: Column) -> Column:
    """True for outcomes that another attempt may change: no answer, a timeout, too many requests, a server error."""
    return status.isNull() | status.isin(408, 429) | (status >= 500)


def fetch_in_rounds(requests: DataFrame, transport, log_path: str, rounds: int = 3, per_host: int = 4,
                    budget: int | None = None) -> DataFrame:
    """Fetch every ``url`` of ``requests`` and ask again for those that failed; the last outcome of each url asked for.

    Every attempt is appended to the attempts log at ``log_path``, a round at a
    time: ``url`` (without credentials), ``attempt``, ``status``, ``body``,
    ``error`` and ``fetched_at``.  A round asks only for urls that the log has
    no lasting outcome of, so a run after a stop, or on another day, goes on
    where the last one ended.  ``per_host`` is how many tasks ask one host at a
    time, ``budget`` how many requests one host gets in a round at most; those
    beyond it wait for the next round or run, the least tried ones going first.
    Repeated urls are fetched once.
    """
    spark = requests.sparkSession
    schema = T.StructType([T.StructField("url", T.StringType()), T.StructField("attempt", T.IntegerType()), *RESULT_FIELDS])
    spark.createDataFrame([], schema).write.mode("append").parquet(log_path)  # the first round reads it as well
    wanted = requests.dropDuplicates(["url"]).withColumn("_key", redact("url"))
    host = F.regexp_extract("url", r"^[a-z]+://([^/?#]+)", 1)
    for _ in range(rounds):
        tried = spark.read.schema(schema).parquet(log_path).groupBy(F.col("url").alias("_key")).agg(
            F.max("attempt").alias("_tried"), F.max_by("status", "attempt").alias("_status"))
        left = wanted.join(tried, "_key", "left").where(F.col("_tried").isNull() | worth_a_retry(F.col("_status")))
        left = left.withColumns({"attempt": F.coalesce("_tried", F.lit(0)) + 1, "_host": host})
        if budget is not None:
            turn = F.row_number().over(Window.partitionBy("_host").orderBy("attempt", "url"))
            left = left.withColumn("_turn", turn).where(F.col("_turn") <= budget).drop("_turn")
        if left.isEmpty():
            break
        # A host's requests go to per_host tasks at most.
        lanes = left.repartition("_host", F.pmod(F.xxhash64("url"), F.lit(per_host))).drop("_host", "_tried", "_status")
        fetched = fetch_where_they_are(lanes, transport)
        fetched.select(F.col("_key").alias("url"), *schema.names[1:]).write.mode("append").parquet(log_path)
    log = spark.read.schema(schema).parquet(log_path)
    last = log.join(wanted.select(F.col("_key").alias("url")), "url", "left_semi").groupBy("url").agg(F.max("attempt").alias("attempt"))
    return log.join(last, ["url", "attempt"], "left_semi")


def replay_payloads(requests: DataFrame, recorded: DataFrame) -> DataFrame:
    """The request columns with the response recorded for each url; one that isn't is a 404.

    ``recorded`` has one row per ``url`` with ``status``, ``body`` and ``error``.
    """
    answers = recorded.select("url", "status", "body", "error", F.lit(True).alias("_recorded"))
    joined = requests.join(answers, "url", "left")
    return joined.withColumns({
        "status": F.when(F.col("_recorded"), F.col("status")).otherwise(404),
        "error": F.when(F.col("_recorded"), F.col("error")).otherwise("not recorded"),
    }).drop("_recorded")


def read_payload_files(spark: SparkSession, path: str) -> DataFrame:
    """Payloads saved one per file (a folder or a glob) as ``(file, body)`` rows.

    Each file is read whole, so a JSON matrix or an XML message spanning many
    lines stays one body; files are split across tasks, never across bodies.
    """
    return (spark.read.format("text").option("wholetext", True).load(path)
            .select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("body")))


def keep_successful(fetched: DataFrame, fatal: F.Column | None = None) -> DataFrame:
    """Successful fetches only: failed data requests are skipped, while a
    failed request matching ``fatal`` (e.g. a code list) fails the job."""
    ok = F.col("status") == 200
    if fatal is not None:
        fetched = fetched.withColumn(
            "_check", F.when(fatal & ~F.coalesce(ok, F.lit(False)),
                             F.raise_error(F.concat(F.lit("required request failed: "), F.col("url")))))
        return fetched.where(F.col("_check").isNull() & ok).drop("_check")
    return fetched.where(ok)
