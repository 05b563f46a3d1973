"""Streams reach the same final state regardless of batching, ordering, restarts and replays."""

from __future__ import annotations

import itertools
import json
import os
import random
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from specimill.queries.workspace import LATER_LOAD_STAMP, Workspace
from specimill.sources.keyed_table import KeyedTable
from specimill.sources.pairs import read_pairs
from specimill.sources.stores import ObjectStore, SearchIndex
from specimill.streaming import documents, requests, specimens
from specimill.streaming.runner import StreamConfig
from tests.brute_force import answers
from tests.brute_force.basics import (
    Tables,
    canonical,
    build_document,
    key_of,
    read_document,
    read_object,
)
from tests.brute_force.compare import assert_same_rows
from tests.helpers import as_dict
from tests.odd_tables import write_rows, write_tables


@dataclass(frozen=True)
class ReplayingFeed(StreamConfig):
    """Processes each micro-batch twice to simulate a failure just before the checkpoint commit."""

    def start(self, stream_df, batch_handler):
        def process_twice(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            batch_handler(batch_df, batch_id)

        return super().start(stream_df, process_twice)


@pytest.fixture
def feed(tmp_path):
    directories = str(tmp_path / "arriving"), str(tmp_path / "state")
    return ReplayingFeed(*directories, files_per_batch=1, compact_every=2)


@pytest.fixture
def deliver(tmp_path, odd):
    """Stream a shuffled table as three files with decreasing mtimes, restarting after the first."""

    def deliver(table, start_stream):
        rows = [vars(row) for row in getattr(odd, table)]
        random.Random(2).shuffle(rows)
        for file_indices in ([0], [1, 2]):
            for file_index in file_indices:
                path = tmp_path / "arriving" / f"{file_index}.parquet"
                write_rows(path, table, rows[file_index::3])
                mtime = datetime(2022 - file_index, 1, 1).timestamp()
                os.utime(path, (mtime, mtime))
            start_stream().awaitTermination()

    return deliver


def versions(json_strings):
    return [
        (obj["id"], obj["metadata"]["txnId"]) for obj in map(json.loads, json_strings)
    ]


def test_each_version_is_staged_exactly_once(spark, work, odd, feed, deliver):
    target = work.path("pairs")
    deliver(
        "occurrences",
        lambda: specimens.stream_pairs(spark, feed, target, work.quarantine),
    )
    staged = versions(pair.co for pair in read_pairs(spark, target).collect())
    assert_same_rows(staged, (row[:2] for row in answers.stream_object_pairs(odd)))
    null_key_count = sum(row.recordid is None for row in odd.specimen_rows)
    assert work.quarantine.read(spark, "specimens").count() == null_key_count


def test_store_converges_to_current_specimens(spark, work, odd, feed, deliver):
    path = ObjectStore.create(spark, work.path("new_store")).path
    deliver("occurrences", lambda: specimens.stream_to_store(spark, feed, path))
    stored = versions(as_dict(ObjectStore(spark, path).read()).values())
    assert_same_rows(
        stored, ((row[1], row[3]) for row in answers.stream_specimens_to_store(odd))
    )


def test_index_converges_to_latest_documents(spark, work, odd, feed, deliver):
    path = work.index.path
    deliver(
        "object_pairs",
        lambda: documents.stream_to_index(spark, feed, path, work.quarantine),
    )
    expected = {doc_id: text for doc_id, _, text in answers.stream_index_documents(odd)}
    assert as_dict(work.index.read()) == expected
    malformed_count = sum(not read_document(pair.es) for pair in odd.pairs)
    assert work.quarantine.read(spark, "pairs").count() == malformed_count


def test_each_request_is_counted_once(spark, work, odd, feed, deliver):
    deliver(
        "store_requests",
        lambda: requests.stream_rates(spark, feed, work.path("rates"), 3),
    )
    rates_df = KeyedTable(spark, work.path("rates")).read().drop("last_batch")
    assert_same_rows(rates_df.collect(), answers.stream_request_rates(odd))


def start_request_stream(work, config):
    store_path = work.store.path
    index_path = work.index.path
    return requests.stream_requests(
        work.spark,
        config,
        store_path,
        index_path,
        work.quarantine,
        LATER_LOAD_STAMP.time_ms,
    )


def assert_requests_applied_in_order(work, tables):
    expected_store = answers.serve(tables).store
    expected_index = dict(tables.index)
    for object_id, *_ in answers.stream_store_requests(tables):
        expected_index.pop(object_id, None)
        if obj := read_object(expected_store.get(key_of(object_id))):
            expected_index[object_id] = canonical(
                build_document(obj, LATER_LOAD_STAMP.time_ms)
            )
    for table, expected in ((work.store, expected_store), (work.index, expected_index)):
        assert_same_rows(
            (
                (key, answers.canonicalize_json(text))
                for key, text in table.read().collect()
            ),
            ((key, answers.canonicalize_json(text)) for key, text in expected.items()),
        )


def test_late_request_is_applied_in_order_for_all_short_sequences(spark, tmp_path):
    scenarios = itertools.product([False, True], *[["create", "update", "delete"]] * 4)
    request_log, initial_rows = [], []
    for scenario_id, (initially_exists, *verbs) in enumerate(scenarios):
        object_id = f"id{scenario_id}"
        initial_rows += [
            {"row_key": key_of(object_id), "object_json": "{}"}
        ] * initially_exists
        for step, verb in enumerate(verbs):
            body = json.dumps({"id": object_id, "content": {"turn": step}})
            request = {"verb": verb, "object_id": object_id, "body": body}
            request_log.append(request | {"request_id": 1000 * step + scenario_id})
    tables = Tables(
        write_tables(
            tmp_path / "tables", store_requests=request_log, object_store=initial_rows
        )
    )
    work = Workspace(spark, tables.folder)

    config = StreamConfig(str(tmp_path / "arriving"), str(tmp_path / "state"))
    for is_late in (False, True):
        batch = [
            request
            for request in request_log
            if (request["request_id"] // 1000 == 1) == is_late
        ]
        write_rows(
            tmp_path / "arriving" / f"{is_late}.parquet", "store_requests", batch
        )
        start_request_stream(work, config).awaitTermination()
    assert_requests_applied_in_order(work, tables)


def test_stream_recovers_from_failure_between_store_and_index_writes(
    work, odd, monkeypatch
):
    config = StreamConfig(work.table_path("store_requests"), work.path("state"))
    with monkeypatch.context() as patch, suppress(StreamingQueryException):
        patch.setattr(SearchIndex, "merge", None)
        start_request_stream(work, config).awaitTermination()
    assert as_dict(work.store.read()) != odd.store
    assert as_dict(work.index.read()) == odd.index

    start_request_stream(work, config).awaitTermination()
    assert_requests_applied_in_order(work, odd)


def test_only_the_first_batch_reads_store_or_index(
    spark, work, odd, tmp_path, monkeypatch
):
    other_work = Workspace(spark, odd.folder)
    stream_factories = {
        "store_requests": lambda config: start_request_stream(work, config),
        "object_pairs": lambda config: documents.stream_to_index(
            spark, config, index_path, other_work.quarantine
        ),
    }
    index_path = other_work.index.path
    for batch_id in range(2):
        for table, start_stream in stream_factories.items():
            rows = [vars(row) for row in getattr(odd, table)][batch_id::2]
            write_rows(tmp_path / table / f"{batch_id}.parquet", table, rows)
            start_stream(
                StreamConfig(str(tmp_path / table), str(tmp_path / "state" / table))
            ).awaitTermination()
        for table_cls in (ObjectStore, SearchIndex):
            monkeypatch.setattr(table_cls, "_base", None)


def test_timestamp_ties_without_sequence_numbers_ignore_arrival_order(
    spark, work, tmp_path
):
    def make_pair(txn_id, name):
        document = {"id": ["a"], "metadata/modifiedOn": ["1"], "/name": [name]}
        obj = {"id": "a", "metadata": {"txnId": txn_id}}
        return {"co": json.dumps(obj), "es": json.dumps(document)}

    pairs = [
        make_pair(1001, "early"),
        make_pair(1002, "late"),
        make_pair(1002, "as late"),
    ]
    final_docs = set()
    for order, ordered_pairs in (("forward", pairs), ("backward", pairs[::-1])):
        index_path = SearchIndex.create(spark, str(tmp_path / order / "index")).path
        config = StreamConfig(
            str(tmp_path / order / "arriving"), str(tmp_path / order / "state")
        )
        for batch_id, batch in enumerate([ordered_pairs[:2], ordered_pairs[2:]]):
            write_rows(
                tmp_path / order / "arriving" / f"{batch_id}.parquet",
                "object_pairs",
                batch,
            )
            documents.stream_to_index(
                spark, config, index_path, work.quarantine
            ).awaitTermination()
        final_docs.add(as_dict(SearchIndex(spark, index_path).read())["a"])
    (final_doc,) = final_docs
    assert "late" in final_doc
