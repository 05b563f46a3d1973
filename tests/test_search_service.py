"""Tests for sending documents to a search service, using a fake transport with no network I/O."""

from __future__ import annotations

import io
import json
import uuid
from urllib.error import HTTPError

import pytest
from pyspark.errors import PythonException

from specimill.plans import sending
from specimill.sources.pairs import read_pairs, write_pairs
from specimill.sources.search_service import SearchService, post, send_documents
from specimill.sources.stores import SearchIndex
from tests.brute_force.basics import to_single_line, read_document
from tests.helpers import as_dict

# Placeholder hosts used only in tests.
NODES = ["http://down.example:9200", "http://up.example:9200/"]


def make_fake_service(folder, **settings):
    """Build a fake that saves each request to a file, rejects "bad" and throttles "busy" once."""

    def fake_transport(url, body):
        if url.startswith("http://down."):
            raise ConnectionRefusedError
        if url != "http://up.example:9200/specimens/_bulk":
            raise HTTPError(url, 404, "no such index", None, None)
        already_throttled = any(
            b'"busy"' in path.read_bytes() for path in folder.iterdir()
        )
        (folder / uuid.uuid4().hex).write_bytes(body)
        responses = {"bad": {"status": 400, "error": {"type": "mapping"}}}
        if not already_throttled:
            responses["busy"] = {"status": 429, "error": {}}
        ids = [json.loads(line)["index"]["_id"] for line in body.splitlines()[::2]]
        return {
            "items": [
                {"index": responses.get(doc_id, {"status": 201})} for doc_id in ids
            ]
        }

    defaults = {"nodes": NODES, "index": "specimens", "first_pause_seconds": 0}
    return SearchService(**defaults | settings, transport=fake_transport)


def documents(spark, *ids):
    return spark.createDataFrame(
        [(id_, "{}") for id_ in ids], ["doc_id", "doc_json"]
    ).coalesce(1)


def test_post_sends_ndjson(monkeypatch):
    def fake_urlopen(request, timeout):
        captured = [
            request.get_method(),
            request.full_url,
            request.get_header("Content-type"),
        ]
        return io.BytesIO(
            json.dumps({"seen": [*captured, request.data.decode()]}).encode()
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    url = "http://up.example/specimens/_bulk"
    assert post(url, b"{}\n") == {"seen": ["POST", url, "application/x-ndjson", "{}\n"]}


def test_latest_document_per_id_is_sent_once_within_request_size_limit(
    work, odd, tmp_path
):
    service = make_fake_service(tmp_path, request_bytes=6000)
    sending.send_latest(work.pairs(), service, work.quarantine, writers=3)

    received = []
    for path in tmp_path.iterdir():
        *lines, trailing_bytes = path.read_bytes().split(b"\n")
        assert trailing_bytes == b"" and (
            len(lines) == 2 or path.stat().st_size <= 6000
        )
        ids = [json.loads(line)["index"]["_id"] for line in lines[::2]]
        received += zip(ids, (line.decode() for line in lines[1::2]))
    latest = {
        doc["id"][0]: to_single_line(p.es)
        for p in odd.pairs
        if (doc := read_document(p.es))
    }
    assert sorted(received) == sorted(latest.items())


def test_retries_only_throttled_documents_and_reports_rejections(spark, tmp_path):
    result_df = send_documents(
        documents(spark, "good", "busy", "bad"), make_fake_service(tmp_path)
    )
    assert result_df.drop("doc_json", "error_reason").collect() == [
        ("good", 2, "accepted", 201, None),
        ("busy", 4, "accepted", 201, None),
        ("bad", 2, "refused", 400, "mapping"),
    ]
    assert sorted(path.read_bytes().count(b"_id") for path in tmp_path.iterdir()) == [
        1,
        3,
    ]


def staged(work, *ids):
    pairs = [
        ("{}", json.dumps({"id": [doc_id], "copy": [str(i)]}))
        for i, doc_id in enumerate(ids)
    ]
    write_pairs(
        work.spark.createDataFrame(pairs, ["co", "es"]).coalesce(1), work.path("pairs")
    )
    return read_pairs(work.spark, work.path("pairs"))


@pytest.mark.parametrize(
    ("settings", "message"),
    [
        ({"nodes": NODES[:1]}, "did not take 1 documents"),
        ({"index": "other"}, "no such index"),
    ],
)
def test_job_fails_if_documents_cannot_be_delivered(work, tmp_path, settings, message):
    with pytest.raises((ConnectionError, PythonException), match=message):
        sending.send_latest(
            staged(work, "good"),
            make_fake_service(tmp_path, **settings),
            work.quarantine,
        )


def test_send_all_keeps_latest_version_and_deferred_pairs_can_be_retried(
    spark, work, tmp_path
):
    service = make_fake_service(tmp_path, nodes=["up.example"], tries=1)
    mirror = SearchIndex.create(spark, work.path("mirror"))

    def send(pairs, run_name):
        outcomes = sending.send_all(
            pairs, service, mirror, work.path(run_name), work.quarantine, 1
        )
        return sorted(outcomes.select("doc_id", "outcome").collect())

    first_outcomes = send(staged(work, "a", "busy", "bad", "a"), "first")
    assert first_outcomes == [
        *[("a", "accepted")] * 2,
        ("bad", "refused"),
        ("busy", "postponed"),
    ]
    last_request = max(
        tmp_path.iterdir(), key=lambda path: path.stat().st_mtime_ns
    ).read_text()
    assert as_dict(mirror.read()) == {"a": '{"id": ["a"], "copy": ["3"]}'}
    assert last_request.splitlines()[1:] == ['{"id": ["a"], "copy": ["3"]}']
    rejected_df = spark.read.parquet(work.path("first/refused"))
    assert as_dict(rejected_df.select("doc_id", "error_type")) == {"bad": "mapping"}

    assert send(read_pairs(spark, work.path("first/postponed")), "later") == [
        ("busy", "accepted")
    ]
    assert as_dict(mirror.read()).keys() == {"a", "busy"}
