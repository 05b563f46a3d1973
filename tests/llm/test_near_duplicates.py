"""Test the Jaccard similarity join against brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from specimill.llm import near_duplicates, queries, set_blocks, sql
from specimill.llm.near_duplicates import deduplicate_by_group, near_duplicate_groups
from specimill.llm.prefixes import PrefixScheme
from tests.llm.samples import documents, apply_random_edits, normalize_row_order, words


def build_shingle_sets(rows, width=5):
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    sets = [
        set(zip(*(tokens[i:] for i in range(width)))) or {tuple(tokens)}
        for tokens in tokenized
    ]
    return [shingles - {()} for shingles in sets]


def brute_force_clusters(rows, width=5, threshold_pct=75):
    sets = build_shingle_sets(rows, width)
    labels = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if (
            left
            and labels[i] != labels[j]
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    members = [
        [doc_id for (doc_id, _), label in zip(rows, labels) if label == cluster]
        for cluster in labels
    ]
    return [
        (
            doc_id,
            len(shingles),
            min((member for member in ids if member is not None), default=None),
            len(ids),
        )
        for (doc_id, _), shingles, ids in zip(rows, sets, members)
    ]


def make_near_duplicate_rows():
    """Build star, chain and shared-passage clusters, with many pairs straddling the threshold."""
    rng = random.Random(1)
    passage = words("passage", 60)
    texts = [
        apply_random_edits(seed, words("star", 120), rng.randrange(7), 9)
        for seed in range(120)
    ]
    texts += [passage + words(seed, rng.randrange(25)) for seed in range(80)]
    texts += [words(seed, rng.randrange(1, 14), vocabulary=2) for seed in range(120)]
    texts.append(words("chain", 90))
    for seed in range(40):
        texts.append(apply_random_edits(seed, texts[-1], 2))
    rng.shuffle(texts)
    return [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]


@pytest.mark.parametrize(
    "width, scheme",
    [(5, PrefixScheme()), (3, PrefixScheme(60, rare_limit=2, combination_size=3))],
)
def test_groups_agree_with_brute_force(scattered_spark, width, scheme):
    rows = make_near_duplicate_rows()
    actual = near_duplicate_groups(
        documents(scattered_spark, rows), width, scheme
    ).collect()
    assert normalize_row_order(actual) == normalize_row_order(
        brute_force_clusters(rows, width, scheme.percent)
    )


def test_cross_component_search_finds_links_missed_by_centres(spark, monkeypatch):
    def empty_pairs(sets_df):
        return sets_df.selectExpr("set_id AS left", "set_id AS right").limit(0)

    monkeypatch.setattr(near_duplicates, "_pairs_with_centres", empty_pairs)
    rows = make_near_duplicate_rows()
    actual = near_duplicate_groups(documents(spark, rows)).collect()
    assert normalize_row_order(actual) == normalize_row_order(
        brute_force_clusters(rows)
    )


def test_link_counts_agree_with_brute_force(scattered_spark):
    rows = make_near_duplicate_rows()
    rows += [
        *rows[:30],
        *rows[:10],
        (None, rows[0][1]),
        (900, None),
        (901, ""),
        (902, ""),
    ]
    rows += [
        (903, "only copies"),
        (904, "only copies"),
        (905, "Only  COPIES"),
        (906, "alone"),
    ]
    sets = build_shingle_sets(rows)
    match_counts = [
        sum(4 * len(left & right) >= 3 * len(left | right) for right in sets)
        for left in sets
    ]
    link_counts = [
        count - 1 if shingles else 0 for shingles, count in zip(sets, match_counts)
    ]
    actual_df = near_duplicate_groups(
        documents(scattered_spark, rows), count_links=True
    )
    actual_df = actual_df.select(
        "doc_id", "n_shingles", "component_id", "component_size", "n_links"
    )
    expected = [
        (*row, count) for row, count in zip(brute_force_clusters(rows), link_counts)
    ]
    assert normalize_row_order(actual_df.collect()) == normalize_row_order(expected)


def test_edge_case_rows(spark):
    long_doc = words("long", 60_000)
    texts = [
        None,
        None,
        "",
        "",
        " \t\n",
        "One two",
        "one\x0bTWO ",
        "Été",
        "été",
        "a\xa0b",
        "a b",
    ]
    texts += ["a b c d e f g", "a b c d e f g h", "x " * 50, "x " * 5]
    texts += [
        " ".join(long_doc),
        " ".join(apply_random_edits(0, long_doc, 900)),
        " ".join(long_doc[:40_000]),
    ]
    rows = [
        *enumerate(texts),
        (5, "One two"),
        (5, "other"),
        (None, "a b"),
        (None, "alone"),
    ]
    actual = near_duplicate_groups(documents(spark, rows)).collect()
    assert normalize_row_order(actual) == normalize_row_order(
        brute_force_clusters(rows)
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_no_documents(spark, count_links):
    assert (
        near_duplicate_groups(documents(spark, []), count_links=count_links).collect()
        == []
    )


@pytest.fixture
def verified(monkeypatch):
    """Record the number of distinct candidate pairs in each pairwise verification call."""
    original_verify = near_duplicates._verified
    counts = []

    def verify_spy(pairs_df, *args):
        counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    return counts


def test_deduplicates_large_group_without_enumerating_all_pairs(spark, verified):
    rows = [
        (seed, " ".join(apply_random_edits(seed, words("base", 150), 2)))
        for seed in range(3000)
    ]
    docs_df = documents(spark, [*rows, (3000, "something else")])
    deduplicated_df = deduplicate_by_group(docs_df, near_duplicate_groups(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 3000]
    assert sum(verified) < 20 * len(rows)


def test_many_near_threshold_texts_are_verified_in_blocks(
    scattered_spark, verified, monkeypatch
):
    monkeypatch.setattr(set_blocks, "_TOKENS_PER_BLOCK", 60_000)
    original, rows = words("base", 150), []
    for seed in range(600):
        edit_positions = random.Random(seed).sample(range(len(original)), 4)
        variant = [
            f"new{seed}" if i in edit_positions else word
            for i, word in enumerate(original)
        ]
        rows.append((seed, " ".join(variant)))
    actual = near_duplicate_groups(documents(scattered_spark, rows)).collect()
    assert normalize_row_order(actual) == normalize_row_order(
        brute_force_clusters(rows)
    )
    assert 1 < len({row.component_id for row in actual}) < len(rows)
    assert sum(verified) < 20 * len(rows)


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(
    st.builds(PrefixScheme, st.integers(10, 100), st.integers(1, 6), st.integers(1, 3)),
    st.lists(st.sampled_from(["ab"] * 7 + ["a", "b"]), min_size=1, max_size=200),
    st.booleans(),
    st.integers(0, 2**32),
)
def test_similar_sets_share_signature_within_size_bound(
    scheme, memberships, differences_first, seed
):
    memberships = sorted(memberships, key=len) if differences_first else memberships
    if 100 * Counter(memberships)["ab"] < scheme.percent * len(memberships):
        return
    rng = np.random.default_rng(seed)
    tokens = rng.integers(0, 2**64, len(memberships), np.uint64)
    frequencies = np.sort(rng.integers(2, 9, len(memberships)))
    masks = [
        np.array([name in membership for membership in memberships]) for name in "ab"
    ]
    eligible_signatures = []
    for mask, other_mask in (masks, masks[::-1]):
        signatures, max_sizes = scheme.signatures(
            int(mask.sum()), tokens[mask], frequencies[mask]
        )
        eligible_signatures.append(set(signatures[max_sizes >= other_mask.sum()]))
    assert eligible_signatures[0] & eligible_signatures[1]


def test_query_counts_direct_links_per_document(spark, tmp_path):
    chain = [
        " ".join(words("base", 120)[start : start + 100]) for start in (0, 10, 20, 20)
    ]
    docs_df = documents(spark, enumerate([*chain, "something else", None]))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    actual = sorted(queries.near_duplicate_components(spark, str(tmp_path)).collect())
    assert [row.component_size for row in actual] == [4, 4, 4, 4, 1, 1]
    assert [row.n_links for row in actual] == [1, 3, 2, 2, 0, 0]


def test_query_agrees_with_reference_sql(spark, corpus):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus}/documents.parquet'"
        )
        expected = connection.sql(sql.NEAR_DUPLICATE_COMPONENTS)
        actual_df = queries.near_duplicate_components(spark, corpus)
        assert actual_df.columns == expected.columns
        assert normalize_row_order(actual_df.collect()) == normalize_row_order(
            expected.fetchall()
        )
