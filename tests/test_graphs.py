"""Test graph traversal and ranking on worst cases for naive algorithms: chains, stars and cycles."""

from __future__ import annotations

import random

from specimill.operators import graphs
from specimill.operators.grouping import rank_within_group
from tests.brute_force.basics import group_by


def test_connected_components_converge_quickly_on_long_chain_and_large_star(
    spark, monkeypatch
):
    chain, star = range(3000), range(5000, 8000)
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], node) for node in star),
        (-1, -2),
        (-2, -1),
    ]
    contract_calls = []
    original_contract = graphs._contract
    monkeypatch.setattr(
        graphs,
        "_contract",
        lambda *args: contract_calls.append(1) or original_contract(*args),
    )

    results = graphs.connected_components(
        spark.createDataFrame(edges, ["left", "right"])
    ).collect()
    components = group_by(results, lambda row: row.component).values()
    members = sorted(sorted(row.node for row in component) for component in components)
    assert members == [[-2, -1], [*chain], [*star]]
    assert len(contract_calls) <= 25


def test_resolves_pointer_chains_and_detects_cycles(spark):
    pointers = {node: node + 1 for node in range(300)}
    pointers |= {1000 + step: 1001 + step for step in range(40)} | {
        1040: 1033,
        -1: -1,
        -2: None,
    }
    pointers_df = spark.createDataFrame(
        list(pointers.items()), "node bigint, target bigint"
    )
    resolved = {
        row.node: (row.final, row.hops)
        for row in graphs.resolve_pointer_chains(pointers_df).collect()
    }
    assert resolved == {
        **{node: (300, 300 - node) for node in range(300)},
        **dict.fromkeys(range(1000, 1041), (None, None)),
        -1: (-1, 0),
        -2: (-2, 0),
    }


def test_ranks_skewed_groups_across_partitions(scattered_spark):
    groups = random.Random(1).choices(["hot", "a", "z", None], [20, 1, 1, 6], k=1000)
    df = scattered_spark.createDataFrame(
        list(enumerate(groups)), "number bigint, group string"
    )
    rows_by_group = group_by(
        rank_within_group(df, "group", "number").collect(), lambda row: row.group
    )
    for group, group_rows in rows_by_group.items():
        sorted_rows = sorted(group_rows, key=lambda row: row.number)
        assert [row.rank for row in sorted_rows] == list(
            range(1, groups.count(group) + 1)
        )
        assert {row.group_size for row in group_rows} == {len(group_rows)}
    assert rows_by_group.keys() == set(groups)
