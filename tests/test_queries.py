"""Check every query against the brute-force reference on edge-case, empty and generated tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from specimill.queries import curation, sql
from tests.brute_force.basics import Tables
from tests.brute_force.compare import assert_query_result, assert_same_rows
from tests.duck import run_sql
from tests.helpers import all_queries
from tests.odd_tables import write_tables

QUERIES = all_queries()


@pytest.fixture(scope="module", params=["sf0.001", "odd", "empty"])
def tables(request, odd, data_root, tmp_path_factory):
    if request.param == "empty":
        return Tables(write_tables(tmp_path_factory.mktemp("empty")))
    return odd if request.param == "odd" else Tables(str(data_root / request.param))


@pytest.fixture(scope="module")
def results(request, spark, scattered_spark, odd, tables):
    """Map selected queries to (columns, rows) futures. They are small, so they run concurrently."""

    def run_query(name):
        result_df = QUERIES[name](
            scattered_spark if tables is odd else spark, tables.folder
        )
        return result_df.columns, result_df.collect()

    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        query_names = dict.fromkeys(
            item.callspec.params["name"] for item in selected_tests
        )
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_brute_force(name, tables, results):
    assert_query_result(name, *results[name].result(), tables)


@pytest.mark.parametrize("tables", ["sf0.001"], indirect=True)
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if hasattr(sql, name.upper())]
)
def test_query_matches_equivalent_sql(name, tables, results):
    columns, rows = results[name].result()
    sql_columns, sql_rows = run_sql(getattr(sql, name.upper()), tables.folder)
    assert columns == sql_columns
    assert_same_rows(rows, sql_rows)


def test_kingdom_model_beats_baseline_on_held_out_names(spark, data_root):
    tables = Tables(str(data_root / "sf0.1"))
    predictions = curation.learn_kingdom_from_name(spark, tables.folder)
    rows = predictions.collect()
    assert sum(row.name_set == "train" for row in rows) >= 1000
    assert_query_result("learn_kingdom_from_name", predictions.columns, rows, tables)
