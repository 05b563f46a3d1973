"""Assertions that compare query results with the brute-force reference."""

from __future__ import annotations

from collections import Counter

from tests.brute_force import answers, bounds


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing doubles to ten significant digits."""

    def to_multiset(rows):
        return Counter(
            tuple(f"{cell:.9e}" if isinstance(cell, float) else cell for cell in row)
            for row in rows
        )

    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra, missing = (
        sorted(diff.elements(), key=repr)
        for diff in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus, like {extra[:2]}; {len(missing)} missing, like {missing[:2]}"


def assert_query_result(query_name, columns, rows, tables):
    """Assert that ``rows`` match the expected result of ``query_name`` on ``tables``."""
    if hasattr(bounds, query_name):
        getattr(bounds, query_name)(tables, rows)
        return
    json_mask = [
        column in answers.JSON_COLUMNS.get(query_name, ()) for column in columns
    ]
    actual = (
        [
            answers.canonicalize_json(cell) if is_json else cell
            for cell, is_json in zip(row, json_mask)
        ]
        for row in rows
    )
    assert_same_rows(actual, getattr(answers, query_name)(tables))
