import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chunkwell.llm import near_dedup
from chunkwell.llm.near_dedup import (
    SimilarityConfig,
    Tile,
    connected_components,
    drop_near_duplicates,
    mark_near_duplicates,
    near_duplicates,
)
from tests.llm import models
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    replace_random_words,
    create_test_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import rows_of

SETS = st.sets(st.integers(0, 30), min_size=1)


def make_numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{n}" for n in range(start, start + count))


def make_edge_case_texts() -> list[str]:
    base = generate_text(10, 150)
    passage = generate_text(11, 80)
    return [
        *(replace_random_words(base, n % 9, n) for n in range(120)),
        *(f"{passage} {generate_text(100 + n, 2 + n)}" for n in range(50)),
        *(make_numbered_words(1000 + 10 * n, 100) for n in range(25)),
        *(make_numbered_words(5000, count) for count in (304, 404)),
        *(make_numbered_words(6000, count) for count in (303, 404)),
        *(make_numbered_words(7000, count) for count in (3, 4, 5, 7, 8)),
        *["Short ONE", "short\tone", "É", "é", "ha " * 50, "ha " * 6],
    ]


@given(SETS, SETS)
def test_tile_estimates_from_union_sketch_and_verifies_on_full_sets(left, right):
    tile = Tile([np.array(sorted(values)) for values in (left, right)], 8)
    tile.focus(0)
    sketch = set(sorted(left | right)[:8])
    assert tile.estimates(np.array([1])) == len(sketch & left & right) / len(sketch)
    assert tile.shared_counts().tolist() == [len(left), len(left & right)]
    assert tile.overlaps(np.array([1])) == (len(left & right), len(left | right))


def test_config_rejects_undersized_sketch():
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(sketch_size=8)


def test_connected_components_of_path_and_star_graphs(spark, no_broadcast, tmp_path):
    nodes = random.Random(0).sample(range(400), 400)
    edges = [*zip(nodes[:20], nodes[1:21]), *((nodes[30], leaf) for leaf in nodes[31:])]
    table = pa.table(list(zip(*edges)), ["node", "root"])
    roots = dict(
        connected_components(spark.createDataFrame(table), str(tmp_path)).collect()
    )
    assert models.find_connected_components(
        400, list(roots.items())
    ) == models.find_connected_components(400, edges)
    assert not roots.keys() & roots.values()


@pytest.mark.parametrize("block_texts", [7, near_dedup.TEXTS_PER_BLOCK])
def test_components_match_all_pairs_reference(request, spark, monkeypatch, block_texts):
    if block_texts == 7:
        request.getfixturevalue("no_broadcast")
        monkeypatch.setattr(near_dedup, "MAX_BROADCAST_KEYS", 0)
    rows = (
        documents(
            random.Random(1).sample(make_edge_case_texts(), len(make_edge_case_texts()))
        )
        + make_edge_case_documents()
    )
    marked_df = mark_near_duplicates(
        create_test_df(spark, rows), block_texts=block_texts
    )
    assert Counter(marked_df.collect()) == models.near_duplicates(rows)


def test_skewed_groups_avoid_all_pairs_comparison(spark, monkeypatch):
    """Near-duplicates and texts that only share a long passage are each sent to about one tile."""
    base = generate_text(20, 300)
    passage = generate_text(21, 160)
    row_counts = []
    original_compare = near_dedup._compare
    monkeypatch.setattr(
        near_dedup,
        "_compare",
        lambda df, *args: row_counts.append(df.count()) or original_compare(df, *args),
    )
    texts = [replace_random_words(base, 1, n) for n in range(400)] + [base] * 400
    texts += [f"{passage} {make_numbered_words(100 * n, 40)}" for n in range(400)]
    deduplicated_rows = rows_of(
        drop_near_duplicates(create_test_df(spark, documents(texts)), block_texts=20)
    )
    assert sorted(row["doc_id"] for row in deduplicated_rows) == [0, *range(800, 1200)]
    assert sum(row_counts) < 1000


@pytest.mark.parametrize("count", [1000, 4000])
def test_sketches_prune_candidates_with_shared_passages(spark, monkeypatch, count):
    """Each text shares a passage with a quarter of the others, and twenty have a close variant."""
    rng = random.Random(count)
    passages = [make_numbered_words(100 * n, 25) for n in range(200)]
    passage_ids = [rng.sample(range(200), 8) for _ in range(count)]
    passage_ids += [
        passage_ids[n][::-1] if n % 2 else [*passage_ids[n][:7], n] for n in range(20)
    ]
    texts = [" ".join(passages[n] for n in ids) for ids in passage_ids]
    row_counts = []
    verified_pairs = spark.sparkContext.accumulator(0)
    original_compare = near_dedup._compare
    original_overlaps = Tile.overlaps

    class CountingTile(Tile):
        def overlaps(self, candidates):
            verified_pairs.add(len(candidates))
            return original_overlaps(self, candidates)

    def compare_spy(df, *args):
        row_counts.append(df.count())
        return original_compare(df, *args)

    monkeypatch.setattr(near_dedup, "_compare", compare_spy)
    monkeypatch.setattr(near_dedup, "Tile", CountingTile)
    marked_rows = (
        mark_near_duplicates(create_test_df(spark, documents(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert sum(row_counts) < count / 4 and verified_pairs.value < count / 4

    incidence = np.eye(200)[passage_ids].sum(axis=1)
    shingles = list(map(models.shingles, texts))
    candidate_pairs = np.argwhere(np.triu(incidence @ incidence.T, 1) >= 3).tolist()
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b])
    ]
    assert len(edges) >= 8
    assert [row.component_id for row in marked_rows] == [
        *map(min, models.find_connected_components(len(texts), edges))
    ]


def test_keeps_one_row_per_component_for_edge_cases(spark):
    deduplicated_rows = rows_of(
        drop_near_duplicates(create_test_df(spark, make_edge_case_documents()))
    )
    assert_extra_columns_preserved(deduplicated_rows)
    assert Counter(row["doc_id"] for row in deduplicated_rows) == Counter(
        [*range(9000, 9011), 9008, None, -3]
    )


def test_handles_empty_input(spark):
    assert rows_of(mark_near_duplicates(create_test_df(spark, []))) == []


def test_query_matches_reference(spark, sample):
    marked_df = near_duplicates(spark, sample.path)
    assert Counter(marked_df.collect()) == models.near_duplicates(sample.documents)
