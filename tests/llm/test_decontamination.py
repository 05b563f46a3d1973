"""Test pigeonhole matching against a full edit-distance matrix."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from specimill.llm import queries
from specimill.llm.decontamination import (
    best_match,
    drop_contaminated,
    find_benchmark_items,
)
from tests.llm.samples import (
    documents,
    apply_random_edits,
    make_dataframe,
    read_table_rows,
    normalize_row_order,
    words,
)

ITEMS_SCHEMA = pa.schema([("item_id", pa.int64()), ("text", pa.string())])


def edit_distances(pattern, text, anywhere=True):
    """Return the pattern's edit distance at each end position in the text.

    Compare with the best substring ending there, or the whole prefix if ``anywhere`` is false.
    """
    row = [0 if anywhere else end for end in range(len(text) + 1)]
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (word != pattern_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=90))
def test_bit_parallel_distance(pattern, text):
    distances = edit_distances(pattern, text)
    assert best_match(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


@pytest.mark.parametrize("block_chars", [2**22, 150])
def test_matches_agree_with_brute_force(spark, block_chars):
    rng = random.Random(3)
    items = [
        words(seed, size, 6) for seed, size in enumerate([4, 9, 10, 15, 23, 40, 70])
    ]
    texts = []
    for seed in range(120):
        item = rng.choice(items[1:])
        passage = apply_random_edits(
            seed, item, rng.randrange(len(item) // 2), vocabulary=6
        )
        texts.append(
            words(f"a{seed}", seed % 9, 6) + passage + words(f"b{seed}", seed % 7, 6)
        )

    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = make_dataframe(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    actual = find_benchmark_items(
        docs_df, benchmark_df, block_chars=block_chars
    ).collect()
    assert 30 < sum(bool(row.matches) for row in actual) < len(actual) == len(texts)
    for doc_id, matches in actual:
        distances = [
            (min(edit_distances(item, texts[doc_id])), i)
            for i, item in enumerate(items)
        ]
        expected = sorted(
            pair for pair in distances if pair[0] <= len(items[pair[1]]) // 5
        )
        assert [(match.edits, match.item_id) for match in matches] == expected
        for match in matches:
            passage = texts[doc_id][match.first_word : match.end_word]
            assert (
                edit_distances(items[match.item_id], passage, anywhere=False)[-1]
                == match.edits
            )


def test_edge_case_rows(spark):
    question = "Which river flows through the old town of Prague?"
    items = [
        (1, question),
        (1, question),
        (2, None),
        (3, "?!"),
        (None, "北京是中国的首都"),
    ]
    reworded = "Quiz: WHICH river runs through\nthe old town of Prague - answer below"
    rows = [
        (1, None),
        (2, ""),
        (3, "which river flows " * 50_000 + question),
        (4, reworded),
    ]
    rows += [
        (4, reworded),
        (None, "他说北京是中华的首都。"),
        (5, "the old town of Prague"),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = make_dataframe(spark, items, ITEMS_SCHEMA)
    actual = find_benchmark_items(docs_df, benchmark_df).collect()
    assert normalize_row_order(
        (row.doc_id, [tuple(match) for match in row.matches]) for row in actual
    ) == normalize_row_order(
        [(1, []), (2, []), (3, [(0, 1, 9, 150_000, 150_009)]), (5, [])]
        + [(4, [(1, 1, 9, 1, 10)])] * 2
        + [(None, [(1, None, 8, 2, 10)])]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 2, 5]


def test_empty_tables(spark):
    rows = [(1, "some words")]
    no_items_df = find_benchmark_items(
        documents(spark, rows), make_dataframe(spark, [], ITEMS_SCHEMA)
    )
    assert no_items_df.collect() == [(1, [])]
    assert (
        find_benchmark_items(
            documents(spark, []), make_dataframe(spark, rows, ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_query_flags_documents_containing_benchmark_items(spark, corpus):
    items = [text for (text,) in read_table_rows(corpus, "benchmark", "text")]
    docs = read_table_rows(corpus, "documents", "doc_id", "text")
    expected = {doc_id: any(item in text for item in items) for doc_id, text in docs}
    actual = queries.benchmark_leaks(spark, corpus).collect()
    assert any(expected.values())
    assert {row.doc_id: row.contaminated for row in actual} == expected
