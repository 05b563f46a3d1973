"""Tests for searches with more hits, deeper pagination and more fields than the edge-case data."""

from __future__ import annotations

import json

import pytest

from specimill.operators import search
from specimill.sources.tables import read_table
from tests.brute_force import answers
from tests.brute_force.basics import Tables
from tests.brute_force.compare import assert_same_rows
from tests.odd_tables import write_tables


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    def make_document(doc_id):
        fields = {"id": [str(doc_id)], "type": ["T"], f"/field{doc_id % 150}": ["x"]}
        return json.dumps(
            fields | {"sort_/n": [str(doc_id % 700)] if doc_id % 9 else []}
        )

    match_all = {
        "field_name": "type",
        "search_text": "T",
        "sort_field": "/n",
        "page_size": 250,
    }
    searches = [
        match_all
        | {"page_num": page, "sort_desc": descending, "facet_field": "sort_/n"}
        for page in (0, 3, 4, 19, 20)
        for descending in (False, True)
    ]
    searches += [
        {"field_name": f"/field{i}", "search_text": "x", "facet_field": "type"}
        for i in range(150)
    ]
    return Tables(
        write_tables(
            tmp_path_factory.mktemp("search"),
            search_index=[
                {"doc_id": str(i), "doc_json": make_document(i)} for i in range(5000)
            ],
            saved_searches=[
                query | {"search_id": i} for i, query in enumerate(searches)
            ],
        )
    )


@pytest.mark.parametrize(
    ("run", "expected"),
    [
        (search.field_pages, answers.search_field_pages),
        (search.facet_counts, answers.search_facet_counts),
    ],
)
def test_results_are_independent_of_partitioning(
    scattered_spark, tables, run, expected
):
    searches_df = read_table(scattered_spark, tables.folder, "saved_searches")
    index_df = read_table(scattered_spark, tables.folder, "search_index").repartition(3)
    assert_same_rows(run(searches_df, index_df).collect(), expected(tables))
