"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from specimill.functions import objects
from specimill.operators import (
    comparison,
    grouping,
    indexing,
    lookups,
    profiles,
    repairs,
    search,
    specimens,
    staged,
    validation,
)
from specimill.operators.parsing import select_document_details, select_object_details
from specimill.plans import loading
from specimill.queries.workspace import INITIAL_LOAD_STAMP, Workspace


@pytest.fixture
def large(scattered_spark, odd):
    return Workspace(scattered_spark, odd.folder)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count(plan, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_staging_is_a_single_scan_with_filter_pushdown_and_column_pruning(
    large, plan_of
):
    specimens_df = specimens.specimen_rows(large.table("occurrences"))
    plan = plan_of(specimens.specimen_pairs(specimens_df, INITIAL_LOAD_STAMP))
    assert count(plan, "Exchange") == 0 and "Python" not in plan
    assert re.search(r"PushedFilters: .*basisofrecord,PRESERVED_SPECIMEN", plan)
    assert re.search(r"ReadSchema: (.*)", plan)[1].count(":") == 44


def test_list_handles_reads_only_row_keys(large, plan_of):
    plan = plan_of(lookups.list_handles(large.store.read()))
    assert "ReadSchema: struct<row_key:string>" in plan


def test_point_lookup_pushes_down_key_filter_and_prunes_partitions(large, plan_of):
    large.store.compact()
    plan = plan_of(large.store.get("a"))
    assert re.search(r"PushedFilters: .*EqualTo\(row_key,1:a\)", plan)
    assert re.search(r"PartitionFilters: .*\(region#\d+ = 1\)", plan)


def test_to_cells_prunes_document_column_and_parses_json_once(large, plan_of):
    parsed_df = staged.with_object_id(large.pairs())
    plan = plan_of(
        staged.to_cells(parsed_df.select("id", "co", "write_order"), regions=3)
    )
    assert "ReadSchema: struct<pair_seq:bigint,co:string>" in plan
    single_parse_plan = plan_of(
        large.pairs().select(objects.object_id(F.col("co")).alias("id"))
    )
    assert plan.count("from_json") == single_parse_plan.count("from_json") > 0


def test_split_pairs_are_not_parsed_again(large, plan_of):
    assert not any(
        "from_json" in plan_of(df) for df in staged.split_objects(large.pairs())
    )


def test_documents_are_shuffled_once_into_writer_partitions(large, plan_of):
    plan = plan_of(
        loading.prepare_latest_documents(large.pairs(), large.quarantine, writers=7)
    )
    assert count(plan, "Exchange") == 1 and re.search(
        r"hashpartitioning\(doc_id#\d+, 7\)", plan
    )


def test_versions_are_partially_deduplicated_before_shuffle_reused_by_joins(
    large, plan_of
):
    tables = [
        large.table(name) for name in ("occurrences", "object_store", "search_index")
    ]
    plan = plan_of(comparison.load_coverage(*tables, modulus=3))
    assert "row_number(), 1, Partial" in plan
    assert count(plan, "Exchange") == len(tables) + 1


def test_store_comparison_shuffles_source_once(large, plan_of):
    tables = large.table("occurrences"), large.table("object_store")
    assert (
        count(
            plan_of(comparison.source_changes(*tables, 3, INITIAL_LOAD_STAMP)),
            "Exchange",
        )
        == 2
    )
    assert count(plan_of(comparison.field_changes(*tables, 3)), "Exchange") == 2


def test_reports_do_not_shuffle_json_on_uncompacted_tables(large, plan_of):
    store = large.store
    index = large.index
    source = large.table("occurrences")
    for table in (store, index) * 2:
        table.put(table.read().limit(3))
    for report in (
        select_object_details(store, "txn_id"),
        select_document_details(index, "indexed_name"),
        indexing.reconcile(store, index, 3),
        comparison.source_changes(source, store, 3, INITIAL_LOAD_STAMP),
        comparison.load_effects(large.pairs(), store, 3),
        profiles.build_region_report(store, 3),
        repairs.get_latest_copies(store, 3),
        repairs.plan_migration(store, 3, ["test"], "new"),
        repairs.find_withdrawn_entries(source, store, index),
        search.facet_counts(large.table("saved_searches"), index),
        validation.dangling_links(store, 3),
        validation.find_schema_violations(store, large.table("type_schemas")),
    ):
        assert_no_json_shuffle(plan_of(report))


def assert_no_json_shuffle(plan):
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert shuffle_inputs and not re.search(
        r"\b(body|object_json|doc_json)#", " ".join(shuffle_inputs)
    )
    assert "SinglePartition" not in plan


def test_top_n_applies_partial_limit_before_shuffle(large, plan_of):
    plan = plan_of(
        grouping.top_n_candidates(large.table("store_requests"), "verb", "request_id")
    )
    assert f"row_number(), {grouping.LEADING_ROWS}, Partial" in plan


def test_lookup_table_is_broadcast_only_within_size_threshold(
    large, plan_of, monkeypatch
):
    tables = large.table("object_store"), large.table("type_schemas")
    assert (
        count(plan_of(validation.find_flat_violations(*tables)), "BroadcastExchange")
        == 1
    )
    monkeypatch.setattr(grouping, "_MAX_BROADCAST_BYTES", 10)
    assert (
        count(plan_of(validation.find_flat_violations(*tables)), "BroadcastExchange")
        == 0
    )
