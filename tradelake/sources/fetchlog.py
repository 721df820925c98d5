"""The fetch log: one row per HTTP fetch of a planned request.

A request may be fetched more than once (retries); its outcome is its latest
fetch, by ``fetched_at`` then ``request_id``.  :func:`latest_fetch` finds it
with a partial (map-side) aggregation keyed by url, so retried urls never
pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def latest_fetch(fetches: DataFrame) -> DataFrame:
    """One row per url: its latest fetch (by fetched_at, then request_id).

    Only the small key columns are aggregated (url, fetched_at, request_id);
    the winning request ids are then semi-joined back to the log, so the
    response bodies never pass through the aggregation's shuffle, and when
    the id list is small Spark broadcasts it and the bodies stay in place.
    Request ids identify fetches (one id per fetch).
    """
    winners = (
        fetches.groupBy("url")
        .agg(F.max(F.struct("fetched_at", "request_id")).alias("_k"))
        .select(F.col("_k.request_id").alias("request_id"))
    )
    return fetches.join(winners, "request_id", "left_semi").select(*fetches.columns)


def last_segment(url: Column | str) -> Column:
    """The last path segment of a url, without its query string."""
    url = F.col(url) if isinstance(url, str) else url
    return F.regexp_extract(url, r"/([^/?#]+)(\?[^#]*)?(#.*)?$", 1)


def query_param(url: Column | str, name: str) -> Column:
    """The value of query parameter ``name``; NULL when absent."""
    url = F.col(url) if isinstance(url, str) else url
    return F.nullif(F.regexp_extract(url, rf"[?&]{name}=([^&#]*)", 1), F.lit(""))


def redact(url: Column | str, secret_params: tuple[str, ...] = ("key", "api_key", "token")) -> Column:
    """The url with credential query parameters removed, safe to store."""
    url = F.col(url) if isinstance(url, str) else url
    names = "|".join(secret_params)
    stripped = F.regexp_replace(url, rf"([?&])({names})=[^&#]*&?", "$1")
    return F.regexp_replace(stripped, r"[?&]$", "")


def is_empty(body: Column | str) -> Column:
    body = F.col(body) if isinstance(body, str) else body
    return body.isNull() | (F.length(body) == 0)
