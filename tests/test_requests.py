"""Tests for applying batches of store requests."""

from __future__ import annotations

import json
import random

import pytest

from specimill.plans import requests
from specimill.queries import store as store_queries
from specimill.sources.bulk_actions import read_bulk_actions
from specimill.sources.quarantine import RejectedRowsError
from tests.brute_force import answers
from tests.brute_force.basics import Tables, key_of
from tests.brute_force.compare import assert_same_rows
from tests.helpers import as_dict
from tests.odd_tables import write_tables


def canonicalize_store(store):
    return {key: answers.canonicalize_json(text) for key, text in store.items()}


@pytest.mark.parametrize("verb", ["create", "update", "delete"])
def test_batch_updates_store_and_quarantines_rejected_requests(spark, work, odd, verb):
    requests_df = work.table("store_requests")
    requests.apply_requests(
        requests_df.where(requests_df.verb == verb), work.store, work.quarantine
    )

    expected = answers.serve(odd, verb)
    assert canonicalize_store(as_dict(work.store.read())) == canonicalize_store(
        expected.store
    )
    reasons = as_dict(
        work.quarantine.read(spark, "requests").select("request_id", "reason")
    )
    assert reasons == {
        step.request_id: step.message
        or ("no_id" if step.object_id is None else "bad_body")
        for step in expected.steps
        if step.message or step.outcome == "invalid"
    }


def test_strict_batch_with_rejected_request_leaves_store_unchanged(work, odd, strict):
    with pytest.raises(RejectedRowsError):
        requests.apply_requests(work.table("store_requests"), work.store, strict)
    assert as_dict(work.store.read()) == odd.store


def test_created_object_is_found_until_it_is_deleted(spark, work, strict):
    def apply_and_get(verb):
        request = (1, verb, "new:𝒜", '{"id":"new:𝒜"}')
        batch_df = spark.createDataFrame(
            [request], ["request_id", "verb", "object_id", "body"]
        )
        requests.apply_requests(batch_df, work.store, strict)
        return as_dict(work.store.get("new:𝒜"))

    assert apply_and_get("create") == {key_of("new:𝒜"): '{"id":"new:𝒜"}'}
    assert apply_and_get("delete") == {}


def test_upsert_is_idempotent(work, odd):
    expected = odd.store | {row[-2]: row[-1] for row in answers.upsert_objects(odd)}
    for _ in range(2):
        requests.upsert(work.table("store_requests"), work.store)
        assert as_dict(work.store.read()) == expected


def test_apply_and_index_syncs_index_and_writes_bulk_actions(spark, work, odd):
    df = work.table("store_requests")
    bulk_path = work.path("bulk")
    requests.apply_and_index(
        df, work.store, work.index, work.quarantine, 0, bulk_folder=bulk_path
    )
    assert canonicalize_store(as_dict(work.store.read())) == canonicalize_store(
        answers.serve(odd).store
    )

    exists_by_id = {row[0]: row[3] for row in answers.stream_store_requests(odd)}
    actions = as_dict(read_bulk_actions(spark, bulk_path).drop("action_line"))
    assert (
        actions.keys()
        == set(filter(exists_by_id.get, exists_by_id))
        != exists_by_id.keys()
    )
    unchanged = {
        doc_id: text for doc_id, text in odd.index.items() if doc_id not in exists_by_id
    }
    assert as_dict(work.index.read()) == unchanged | actions


@pytest.mark.parametrize("stored_at_first", [False, True])
def test_hot_key_requests_apply_in_order_across_tasks(
    scattered_spark, tmp_path, stored_at_first
):
    # Keep creates and deletes rare so some tasks see none and depend on state from earlier tasks.
    verbs = random.Random(3).choices(
        ["create", "delete", "update", "get"], [1, 1, 150, 150], k=900
    )
    request_rows = [
        {"request_id": request_id, "verb": verb, "object_id": "a"}
        | {"body": json.dumps({"id": "a", "metadata": {"txnId": request_id}})}
        for request_id, verb in enumerate(verbs)
    ]
    store_rows = [
        {"row_key": key_of("a"), "object_json": '{"id":"a"}'}
    ] * stored_at_first
    tables = Tables(
        write_tables(tmp_path, store_requests=request_rows, object_store=store_rows)
    )
    for name in ("store_request_outcomes", "object_version_history"):
        result_df = getattr(store_queries, name)(scattered_spark, tables.folder)
        assert_same_rows(result_df.collect(), getattr(answers, name)(tables))
