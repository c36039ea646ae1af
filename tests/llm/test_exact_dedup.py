import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, floor, when

from chunkwell.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_exact_duplicates,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    create_test_df,
    make_edge_case_documents,
    split_words,
)
from tests.support import group_rows, get_executed_plan, rows_of

HOT_KEY_ROWS = documents(["a b" + " " * (n % 3) for n in range(150)], 1000)
ROWS = [
    *documents([f"text {n // 2}" for n in range(250)] + ["te xt\t0", "a\xa0b", "A b"]),
    *HOT_KEY_ROWS,
    HOT_KEY_ROWS[2],
    HOT_KEY_ROWS[2] | {"doc_id": None},
    *make_edge_case_documents(),
]


def get_ranked_duplicate_groups() -> dict[str, list[dict]]:
    rows = sorted(
        ROWS, key=lambda r: (-len(r["text"] or ""), r["doc_id"] is None, r["doc_id"])
    )
    return group_rows(rows, lambda row: "".join(split_words(row["text"])))


@pytest.mark.parametrize("counters", [1, 8, 1024])
def test_duplicate_marking_is_independent_of_heavy_hitter_threshold(
    spark, no_broadcast, counters
):
    expected = Counter(
        (
            row["doc_id"],
            rows[0]["doc_id"],
            len(rows),
            not rank,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, rows in get_ranked_duplicate_groups().items()
        for rank, row in enumerate(rows)
    )
    assert (
        Counter(mark_exact_duplicates(create_test_df(spark, ROWS), counters).collect())
        == expected
    )


def test_keeps_one_row_per_text_and_drops_hot_key_duplicates_before_shuffle(
    spark, no_broadcast
):
    deduped_df = drop_exact_duplicates(create_test_df(spark, ROWS), counters=8)
    plan = get_executed_plan(deduped_df)
    assert plan.index("hashpartitioning(digest") < plan.index("BroadcastHashJoin")
    assert "Python" not in plan and "Arrow" not in plan
    rows = rows_of(deduped_df)
    assert_extra_columns_preserved(rows)
    expected = Counter(
        (group[0]["doc_id"], group[0]["text"])
        for group in get_ranked_duplicate_groups().values()
    )
    assert Counter((row["doc_id"], row["text"]) for row in rows) == expected


def test_find_heavy_hitters_returns_exactly_the_frequent_digests(spark):
    id_col = col("id")
    key_col = when(id_col % 3 == 0, "third").when(id_col > 2400, "late")
    key_col = key_col.otherwise(floor(id_col / 2).cast("string"))
    digests_df = spark.range(0, 3000, 1, 5).select(
        key_col.cast("binary").alias("digest"), col("id").alias("claim")
    )
    heavy_hitters = sorted(map(tuple, find_heavy_hitters(digests_df, 10).collect()))
    assert heavy_hitters == [(b"late", 2401, 400), (b"third", 0, 1000)]


def test_empty_input(spark):
    empty_df = create_test_df(spark, [])
    assert (
        rows_of(mark_exact_duplicates(empty_df))
        == rows_of(drop_exact_duplicates(empty_df))
        == []
    )


def test_skewed_identical_rows_are_partially_deduplicated_before_shuffle(spark):
    docs = create_test_df(
        spark, documents(map(str, range(200))) + documents(["again"], 500) * 100
    )
    marked = [
        row for row in rows_of(mark_exact_duplicates(docs, 8)) if row["doc_id"] == 500
    ]
    assert sorted(row["kept"] for row in marked) == [False] * 99 + [True]
    assert {(row["keep_id"], row["group_size"]) for row in marked} == {(500, 100)}

    deduped_df = drop_exact_duplicates(docs, 8)
    assert "row_number(), 1, Partial" in get_executed_plan(deduped_df)
    assert sorted(row["doc_id"] for row in rows_of(deduped_df)) == [*range(200), 500]


@pytest.mark.parametrize("bound", [10, 1000])
def test_text_is_not_shuffled_when_duplicates_fit_broadcast_limit(
    spark, no_broadcast, monkeypatch, bound
):
    monkeypatch.setattr("chunkwell.llm.exact_dedup.MAX_BROADCAST_LOSERS", bound)
    deduped_df = drop_exact_duplicates(
        create_test_df(spark, ROWS[:250] + HOT_KEY_ROWS + documents(["", None], 500)), 8
    )
    assert ("hashpartitioning" in get_executed_plan(deduped_df)) == (bound == 10)
    assert sorted(row["doc_id"] for row in rows_of(deduped_df)) == [
        *range(0, 250, 2),
        500,
        1002,
    ]
