"""Test mix targets against a reference allocation, and check systematic sampling guarantees."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from specimill.llm import queries
from specimill.llm.mixing import MixConfig, apply_mix, plan_mix, weights_by_name
from specimill.llm.queries import STANDARD_MIX
from tests.llm.samples import (
    documents,
    read_table_rows,
    normalize_row_order,
    uses_python_workers,
)


def expected_standard_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    uncapped_weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        over_cap = [name for name, share in shares.items() if share > 3 * sizes[name]]
        if not over_cap:
            return targets | shares
        for name in over_cap:
            targets[name] = 3 * sizes[name]
            del uncapped_weights[name]


def assert_standard_mix(plan, rows):
    doc_sizes = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, _, source in rows
    ]
    assert normalize_row_order(
        (row.doc_id, row.source, row.size) for row in plan
    ) == normalize_row_order(doc_sizes)
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    for source, target in expected_standard_targets(sizes).items():
        group, rate = by_source[source], target / max(1, sizes[source])
        assert {doc.source_size for doc in group} == {sizes[source]}
        assert all(doc.target == pytest.approx(target) for doc in group)
        assert {doc.copies for doc in group if doc.size} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert not any(doc.copies for doc in group if not doc.size)
        assert abs(sum(doc.size * doc.copies for doc in group) - target) <= max(
            doc.size for doc in group
        )


def edge_case_rows():
    rng = random.Random(2)
    sources = (
        ["hot"] * 40 + ["Z"] * 9 + [None] * 9 + ["😀"] * 5 + ["\uff5e"] * 5 + ["", "a"]
    )
    rows = [
        (i, "w " * rng.randrange(1, 90), None, rng.choice(sources)) for i in range(900)
    ]
    rows += [
        (900, None, None, "blank"),
        (901, " \n", None, "blank"),
        (902, "", None, "hot"),
    ]
    rows += [(903, "a\xa0b\x0cc " * 20_000, None, "hot"), (None, "no id", None, "Z")]
    return rows + [(904, "twice", None, "a")] * 2


def test_plan_meets_targets_regardless_of_partitioning(spark, scattered_spark):
    rows = edge_case_rows()
    plan_df = plan_mix(documents(scattered_spark, rows), STANDARD_MIX)
    assert_standard_mix(plan_df.collect(), rows)
    assert not uses_python_workers(plan_df)
    reversed_plan_df = plan_mix(documents(spark, rows[::-1]), STANDARD_MIX)
    assert normalize_row_order(reversed_plan_df.collect()) == normalize_row_order(
        plan_df.collect()
    )


def test_row_counts_match_planned_copies(spark):
    docs_df = documents(spark, edge_case_rows())
    planned_copies = Counter()
    for row in plan_mix(docs_df, STANDARD_MIX).collect():
        planned_copies[row.doc_id] += row.copies
    mixed_df = apply_mix(docs_df, STANDARD_MIX)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_copies


def test_named_weights_with_different_seeds(spark):
    docs_df = documents(spark, [(i, "one two", None, "abc"[i % 3]) for i in range(300)])
    weighting = weights_by_name({"a": 4, "b": 1})
    samples = [
        apply_mix(docs_df, MixConfig(weighting, share=0.5, seed=seed)).collect()
        for seed in (1, 2)
    ]
    assert all(
        Counter(row.source for row in sample) == {"a": 120, "b": 30}
        for sample in samples
    )
    assert normalize_row_order(samples[0]) != normalize_row_order(samples[1])


@pytest.mark.parametrize("rows", [[], [(1, None, None, None), (2, "", None, "a")]])
def test_empty_input_or_blank_documents(spark, rows):
    assert_standard_mix(plan_mix(documents(spark, rows), STANDARD_MIX).collect(), rows)


def test_source_mix_query(spark, corpus):
    plan = queries.source_mix(spark, corpus).collect()
    assert_standard_mix(
        plan, read_table_rows(corpus, "documents", "doc_id", "text", "lang", "source")
    )
    assert all(row.taken == row.size * row.copies <= 3 * row.size for row in plan)
