import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tradelake.sources.fetch import (
    HttpTransport,
    RecordedTransport,
    ReplayTransport,
    fetch_in_rounds,
    fetch_payloads,
    keep_successful,
    replay_key,
)


@pytest.fixture()
def replay_dir():
    folder = tempfile.mkdtemp(prefix="replay-")
    # Made-up recorded responses.
    saved = {
        "https://x.invalid/codelist/CL_A": {"status": 200, "body": "<Structure/>", "error": None},
        "https://x.invalid/data/D/A.1": {"status": 503, "body": None, "error": "HTTP 503"},
        "https://x.invalid/data/D/A.2": {"status": 200, "body": "<GenericData/>", "error": None},
    }
    for url, resp in saved.items():
        with open(os.path.join(folder, replay_key(url) + ".json"), "w", encoding="utf-8") as f:
            json.dump(resp, f)
    return folder


def test_fetch_on_executors(spark, replay_dir):
    urls = ["https://x.invalid/codelist/CL_A", "https://x.invalid/data/D/A.1", "https://x.invalid/data/D/A.2",
            "https://x.invalid/data/D/never"]
    requests = spark.createDataFrame([(u, "codelist" if "codelist" in u else "wits") for u in urls], "url string, source string")
    fetched = fetch_payloads(requests, ReplayTransport(replay_dir), partitions=3)
    got = {r.url: (r.status, r.body) for r in fetched.collect()}
    assert got == {urls[0]: (200, "<Structure/>"), urls[1]: (503, None), urls[2]: (200, "<GenericData/>"),
                   urls[3]: (404, None)}
    ok = keep_successful(fetched, fatal=F.col("source") == "codelist")
    assert sorted(r.url for r in ok.collect()) == [urls[0], urls[2]]


def test_failed_code_list_is_fatal(spark, replay_dir):
    requests = spark.createDataFrame([("https://x.invalid/codelist/CL_MISSING", "codelist")], "url string, source string")
    fetched = fetch_payloads(requests, ReplayTransport(replay_dir), partitions=1)
    with pytest.raises(Exception, match="required request failed"):
        keep_successful(fetched, fatal=F.col("source") == "codelist").collect()


def test_http_transport_reports_errors_instead_of_raising():
    status, body, error = HttpTransport(timeout=2.0, params={"key": "made-up"})("http://host.invalid/path")
    assert status is None and body is None and error


def test_read_payload_files(spark):
    from tradelake.sources.fetch import read_payload_files
    folder = tempfile.mkdtemp(prefix="payloads-")
    # Made-up payloads, one spanning several lines.
    bodies = {"a.json": '[["A","B"],\n["1","2"]]', "b.xml": "<Structure>\n  <Structures/>\n</Structure>"}
    for name, body in bodies.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(body)
    got = {os.path.basename(r.file): r.body for r in read_payload_files(spark, folder).collect()}
    assert got == bodies


# Made-up hosts and responses; each request row carries the answers to its attempts.
ANSWER = "url string, recorded array<struct<status: int, body: string, error: string>>"
OK, DOWN, BUSY, GONE = (200, "body", None), (503, None, "HTTP 503"), (429, None, "HTTP 429"), (404, None, "HTTP 404")


def attempts(spark, path):
    return sorted((r.url, r.attempt, r.status) for r in spark.read.parquet(path).collect())


def test_rounds_ask_again_only_for_what_failed(spark):
    path = tempfile.mkdtemp(prefix="attempts-") + "/log"
    rows = [("https://a.invalid/1", [OK]), ("https://a.invalid/2", [DOWN, OK]), ("https://a.invalid/3", [BUSY, DOWN, DOWN, OK]),
            ("https://b.invalid/4", [GONE, OK]), ("https://b.invalid/5", []), ("https://a.invalid/1", [OK])]
    requests = spark.createDataFrame(rows, ANSWER)
    first = fetch_in_rounds(requests, RecordedTransport(), path, rounds=3)
    done = {("https://a.invalid/1", 1, 200), ("https://a.invalid/2", 2, 200), ("https://b.invalid/4", 1, 404), ("https://b.invalid/5", 1, 404)}
    assert {(r.url, r.attempt, r.status) for r in first.collect()} == done | {("https://a.invalid/3", 3, 503)}
    before = attempts(spark, path)
    assert len(before) == 1 + 2 + 3 + 1 + 1
    second = fetch_in_rounds(requests, RecordedTransport(), path, rounds=3)
    assert {(r.url, r.attempt, r.status) for r in second.collect()} == done | {("https://a.invalid/3", 4, 200)}
    assert attempts(spark, path) == sorted([*before, ("https://a.invalid/3", 4, 200)])


def test_a_host_gets_no_more_requests_than_its_budget(spark):
    path = tempfile.mkdtemp(prefix="attempts-") + "/log"
    rows = [(f"https://{host}.invalid/{i}?key=SECRET", [OK]) for host, n in (("a", 25), ("b", 3)) for i in range(n)]
    requests = spark.createDataFrame(rows, ANSWER)
    for run, of_a in enumerate((20, 25, 25)):
        fetch_in_rounds(requests, RecordedTransport(), path, rounds=2, budget=10)
        urls = [url for url, *_ in attempts(spark, path)]
        assert sum("//a." in url for url in urls) == of_a and sum("//b." in url for url in urls) == 3, run
    assert not any("SECRET" in url for url in urls)
