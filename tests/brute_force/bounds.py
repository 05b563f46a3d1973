"""Error-bound checks for approximate results. Each check is named after its query."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter

from tests.brute_force.basics import PREFIX, fields, group_by, key_of, salt


def approx_key_split_points(tables, rows):
    keys = group_by(
        sorted(map(key_of, tables.current_objects)), lambda key: int(key[0])
    )
    assert sorted(row[:2] for row in rows) == [
        (bucket, n) for bucket in sorted(keys) for n in range(1, 16)
    ]
    for bucket, splits in group_by(sorted(rows), lambda row: row.salt).items():
        ranks = [keys[bucket].index(row.split_key) + 1 for row in splits]
        count = len(keys[bucket])
        assert ranks == sorted(ranks)
        for row, rank in zip(splits, ranks):
            assert row.salt_keys == count
            assert abs(rank - row.split_no * count / 16) <= 0.01 * count + 1


def approx_object_size_quantiles(tables, rows):
    for column in ("co", "es"):
        texts = [getattr(pair, column) for pair in tables.pairs]
        sizes = sorted(len(text.encode()) for text in texts if text is not None)
        quantile_rows = sorted(row for row in rows if row.pair_column == column)
        assert [row.pct for row in quantile_rows] == (
            [50, 90, 99, 100] if sizes else []
        )
        for row in quantile_rows:
            target_rank = row.pct * len(sizes) / 100
            tolerance = 0.001 * len(sizes) + 1
            min_rank = bisect_left(sizes, row.size_bytes) + 1
            max_rank = bisect_right(sizes, row.size_bytes)
            assert row.value_count == len(sizes)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= target_rank <= max_rank + tolerance
            )
            assert row.pct < 100 or row.size_bytes == sizes[-1]


def approx_field_cardinality(tables, rows):
    entries = [
        field
        for obj in tables.current_objects.values()
        for field in fields(obj).items()
    ]
    by_name = group_by(entries, lambda entry: entry[0])
    assert sorted(row[:2] for row in rows) == sorted(
        (name, len(group)) for name, group in by_name.items()
    )
    for row in rows:
        exact_count = len(set(by_name[row.field]))
        assert row.distinct_values >= 1
        assert abs(row.distinct_values - exact_count) <= 0.05 * exact_count + 2


def approx_hot_objects(tables, rows):
    counts = Counter(
        req.object_id for req in tables.store_requests if req.object_id is not None
    )
    expected = [
        (obj_id, salt(obj_id), count)
        for obj_id, count in counts.items()
        if count * 200 >= counts.total()
    ]
    assert sorted(map(tuple, rows)) == sorted(expected)


def approx_id_prefilter(tables, rows):
    requested_ids = {request.object_id for request in tables.requests} - {None}
    assert sorted(row.object_id for row in rows) == sorted(requested_ids)
    assert all(
        row.maybe_present for row in rows if tables.held(row.object_id) is not None
    )
    false_positive_flags = [
        row.maybe_present for row in rows if tables.held(row.object_id) is None
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def sample_trial_load(tables, rows):
    datasets = group_by(tables.current_specimens, lambda row: row.datasetkey)
    ids_by_dataset = {
        key: sorted(row.recordid for row in group) for key, group in datasets.items()
    }
    expected_counts = {
        key: math.ceil(len(ids) / 20) for key, ids in ids_by_dataset.items()
    }
    assert Counter(row.datasetkey for row in rows) == expected_counts
    assert len({row.recordid for row in rows}) == len(rows)
    offsets = []
    for row in rows:
        ids = ids_by_dataset[row.datasetkey]
        assert (row.id, row.dataset_specimens) == (f"{PREFIX}{row.recordid}", len(ids))
        offsets.append((ids.index(row.recordid) + 0.5) / len(ids) - 0.5)
    assert abs(sum(offsets)) <= 1.5 * math.sqrt(len(rows))


def learn_kingdom_from_name(tables, rows):
    expected = {}
    named_rows = [row for row in tables.current_rows if row.scientificname]
    for name, group in group_by(named_rows, lambda row: row.scientificname).items():
        votes = Counter(row.kingdom for row in group if row.kingdom is not None)
        name_set = (
            "unlabelled" if not votes else "test" if salt(name, 5) == 0 else "train"
        )
        expected[name] = name, max(sorted(votes), key=votes.get, default=None), name_set
    assert Counter(row[:3] for row in rows) == Counter(expected.values())

    train_counts = Counter(row.kingdom for row in rows if row.name_set == "train")
    assert {row.predicted_kingdom for row in rows} <= (train_counts.keys() or {None})
    if train_counts.total() >= 1000:
        test_rows = [row for row in rows if row.name_set == "test"]
        model_correct = sum(row.predicted_kingdom == row.kingdom for row in test_rows)
        baseline_correct = sum(
            row.kingdom == train_counts.most_common(1)[0][0] for row in test_rows
        )
        assert model_correct - baseline_correct >= 0.25 * len(test_rows)
