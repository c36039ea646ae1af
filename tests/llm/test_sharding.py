import math
import zlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from chunkwell.llm import sharding
from chunkwell.llm.sharding import assign_shards, balanced_shards, write_shards
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    create_test_df,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.models import best_fit_decreasing
from tests.support import group_rows, get_executed_plan, rows_of

SIZES = st.lists(st.integers(1, 60), max_size=120)


def runs_to_bins(runs: list[sharding.ShardRun]) -> list[list[int]]:
    bins = group_rows(runs, lambda run: run.shard)
    return [
        [r.size for r in bins[n] for _ in range(r.first, r.last + 1)]
        for n in range(len(bins))
    ]


def assert_valid_shard_layout(rows: list[dict]) -> None:
    assert all(row["size"] == len((row["text"] or "").encode()) + 1 for row in rows)
    for shard_rows in group_rows(rows, "shard").values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
    for duplicates in group_rows(rows, lambda row: row["text"] or "").values():
        assert len(group_rows(duplicates, "shard")) == 1


@given(SIZES, st.integers(1, 150))
def test_run_packing_matches_per_item_best_fit(sizes, capacity):
    runs = sharding.pack_best_fit(list(Counter(sizes).items()), capacity)
    assert runs_to_bins(runs) == best_fit_decreasing(sizes, capacity)


@given(SIZES, st.integers(1, 9))
def test_even_packing_respects_bin_count_and_load_bound(sizes, num_bins):
    loads = list(
        map(
            sum,
            runs_to_bins(sharding.pack_evenly(list(Counter(sizes).items()), num_bins)),
        )
    )
    assert len(loads) <= num_bins and sum(loads) == sum(sizes)
    assert all(load <= sum(sizes) / num_bins + max(sizes) for load in loads)


@pytest.mark.parametrize("groups", [8, 17, 49, 1003])
def test_equal_sized_groups_are_balanced_across_shards(groups):
    counts = list(map(len, runs_to_bins(sharding.pack_evenly([(10, groups)], 8))))
    assert len(counts) == 8 and max(counts) - min(counts) <= 1


def test_tree_stays_balanced_after_inserts_and_deletes():
    tree = None
    for free_space in range(2000):
        tree = sharding._insert(tree, (free_space, free_space))
    for free_space in range(500, 1500):
        tree, best_fit = sharding._pop_best_fit(tree, 500)
        assert best_fit == (free_space, free_space)
    assert tree.height <= 1.45 * math.log2(1000)


def test_fixed_capacity_with_edge_case_rows_and_skewed_group(
    spark, no_broadcast, tmp_path
):
    texts = (
        [f"{n:04d}" for n in range(1500)]
        + [generate_text(n, n) for n in range(60)]
        + ["hot"] * 800
    )
    input_rows = documents(texts) + make_edge_case_documents()
    write_shards(
        assign_shards(create_test_df(spark, input_rows), capacity=2000),
        str(tmp_path / "shards"),
    )
    rows = rows_of(spark.read.parquet(str(tmp_path / "shards")))
    assert Counter(row["doc_id"] for row in rows) == Counter(
        row["doc_id"] for row in input_rows
    )
    assert_valid_shard_layout(rows)
    assert_extra_columns_preserved(rows, "size", "shard", "slot")

    def sum_sizes_by(key) -> list[int]:
        return [
            sum(row["size"] for row in group)
            for _, group in sorted(group_rows(rows, key).items())
        ]

    expected = best_fit_decreasing(sum_sizes_by(lambda row: row["text"] or ""), 2000)
    assert sum_sizes_by("shard") == list(map(sum, expected))


def test_custom_group_column_empty_input_and_missing_sizing_option(spark):
    rows = [
        row | {"source": [None, "a", "b"][row["doc_id"] % 3]}
        for row in documents("abcdefghi")
    ]
    sharded_df = assign_shards(
        create_test_df(spark, rows), shards=8, group="source"
    ).select("source", "shard")
    assert sorted(row.shard for row in sharded_df.distinct().collect()) == [0, 1, 2]
    assert rows_of(assign_shards(create_test_df(spark, []), shards=8)) == []
    with pytest.raises(ValueError, match="either"):
        assign_shards(create_test_df(spark, []))


def test_query_balances_eight_shards_without_shuffling_text(
    spark, sample, no_broadcast
):
    result_df = balanced_shards(spark, sample.path)
    assert "struct(doc_id" not in get_executed_plan(result_df)
    texts = {row["doc_id"]: row["text"] for row in sample.documents}
    rows = [row | {"text": texts.pop(row["doc_id"])} for row in rows_of(result_df)]
    assert not texts
    assert_valid_shard_layout(rows)
    assert all(row["text_crc32"] == zlib.crc32(row["text"].encode()) for row in rows)
    loads = [
        sum(row["size"] for row in group_rows(rows, "shard")[shard])
        for shard in range(8)
    ]
    assert max(loads) <= 1.005 * min(loads)
