from collections import Counter
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chunkwell.llm.mixing import (
    Schedule,
    compute_capped_targets,
    mix_sources,
    permute,
    repeating_weights,
    source_mix,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    create_test_df,
    make_edge_case_documents,
    split_words,
)
from tests.llm.models import reshared_targets
from tests.support import group_rows, rows_of


def assert_meets_targets(usage: list[dict], rows: list[dict]) -> None:
    sizes = Counter(
        (row["doc_id"], row["source"], len(split_words(row["text"]))) for row in rows
    )
    assert (
        Counter((row["doc_id"], row["source"], row["size"]) for row in usage) == sizes
    )
    by_source = group_rows(usage, "source")
    sources = [
        by_source[name]
        for name in sorted(by_source, key=lambda name: (name is None, name))
    ]
    totals = [sum(row["size"] for row in source_rows) for source_rows in sources]
    weights = [(5, 2, 1)[i % 3] for i in range(len(sources))]
    for source_rows, total, target in zip(
        sources, totals, reshared_targets(totals, weights)
    ):
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            target, abs=0.5
        )
        for row in source_rows:
            assert (row["source_size"], row["target"]) == (total, pytest.approx(target))
            assert 0 <= row["taken"] <= 2 * row["size"]


@given(
    st.lists(
        st.tuples(st.integers(0, 10**6), st.integers(1, 9)), min_size=1, max_size=9
    )
)
def test_capped_targets_match_iterative_redistribution(sources):
    sizes, weights = map(list, zip(*sources))
    assert compute_capped_targets(sizes, weights, 1.5, 2) == pytest.approx(
        reshared_targets(sizes, weights)
    )


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_different_keys_produce_different_permutations(size):
    first, second = (
        permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or sorted(first) != first != second


def test_shard_counts_have_multinomial_variance_and_meet_quotas():
    quotas = np.array([50_000, 20_000, 0, 10_030])
    schedule = Schedule(quotas, quotas, block_words=1, shard_blocks=100, seed=3)
    offsets, counts = map(np.array, zip(*map(schedule.counts, range(schedule.shards))))
    assert counts.sum(axis=0).tolist() == quotas.tolist()
    assert counts.sum(axis=1).tolist() == [100] * 800 + [30]
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert 0.85 < counts[:-1, 0].var() / (100 * 5 / 8 * 3 / 8) < 1.15

    large_schedule = Schedule(
        quotas * 10**6, quotas * 10**6, block_words=1, shard_blocks=100, seed=3
    )
    assert [part.sum() for part in large_schedule.counts(123_456_789)] == [
        12_345_678_900,
        100,
    ]


def test_blocks_and_documents_contain_exactly_the_sampled_words(spark, no_broadcast):
    texts = [
        "\n ".join(f"{n}:{position}" for position in range(n * 7 % 40))
        for n in range(60)
    ]
    rows = [row | {"source": "aab"[row["doc_id"] % 3]} for row in documents(texts)]
    rows += documents(["left out"], 99, source="unweighted")
    mix = mix_sources(
        create_test_df(spark, rows),
        {"a": 1, "b": 1},
        1.1,
        2,
        block_words=16,
        shard_blocks=8,
    )
    sampled_counts = +Counter(
        {row["doc_id"]: row["taken"] for row in rows_of(mix.usage())}
    )
    blocks = rows_of(mix.blocks())
    mixed_docs = rows_of(mix.documents())

    block_word_counts = Counter(
        word for block in blocks for word in " ".join(block["texts"]).split()
    )
    assert block_word_counts == Counter(
        word for row in mixed_docs for word in row["text"].split()
    )
    assert sampled_counts == Counter(
        int(word.split(":")[0]) for word in block_word_counts.elements()
    )
    assert set(block_word_counts.values()) == {1, 2}
    assert sorted((b["shard"], b["slot"]) for b in blocks) == [
        divmod(n, 8) for n in range(len(blocks))
    ]
    assert sum(len(" ".join(block["texts"]).split()) != 16 for block in blocks) <= 3
    assert_extra_columns_preserved(mixed_docs)


def test_runs_match_word_by_word_schedule_replay(spark):
    texts = [
        " ".join(f"{n}:{position}" for position in range(n * 11 % 90))
        for n in range(40)
    ]
    mix = mix_sources(
        create_test_df(spark, documents(texts)), {"web": 1}, 1.4, 2, 8, 16
    )
    layout = sorted(mix.layout.collect(), key=lambda row: row.offset)
    stream = [word for row in layout for word in texts[row.key.doc_id].split()]
    schedule = Schedule(
        np.array([len(stream)]), np.array([round(1.4 * len(stream))]), 8, 16, 0
    )
    placements = {
        (slot["epoch"], word): (slot["shard"], slot["slot"])
        for slots in schedule.slots([pa.record_batch({"id": range(schedule.shards)})])
        for slot in slots.to_pylist()
        for word in stream[8 * slot["block"] :][: slot["words"]]
    }
    expected = []
    for epoch, text in product((0, 1), texts):
        for is_sampled, run in groupby(
            text.split(), lambda word: (epoch, word) in placements
        ):
            if is_sampled and (words := list(run)):
                expected.append((" ".join(words), epoch, *placements[epoch, words[0]]))

    runs = mix.documents(placed=True).collect()
    assert sorted((r.text.rstrip(), r.epoch, r.shard, r.slot) for r in runs) == sorted(
        expected
    )
    assert all(run.text in texts[run.doc_id] for run in runs) and len(runs) > 2 * len(
        texts
    )
    sampled_counts = Counter(int(word.split(":")[0]) for _, word in placements)
    assert (
        +Counter({row.doc_id: row.taken for row in mix.usage().collect()})
        == sampled_counts
    )


def test_blocks_can_be_rebuilt_from_placement(spark):
    texts = [
        " ".join(f"{n}:{position}" for position in range(n * 7 % 30)) for n in range(30)
    ]
    mix = mix_sources(
        create_test_df(spark, documents(texts)), {"web": 1}, 1.6, 2, 16, 4
    )
    rebuilt = {}
    for row in sorted(mix.placement().collect()):
        block = rebuilt.setdefault((row.shard, row.slot, row.source), [])
        assert row.position == len(block)
        block += texts[row.doc_id].split()[row.first_word :][: row.n_words]
    assert rebuilt == {
        row[:3]: " ".join(row.texts).split() for row in mix.blocks().collect()
    }


def test_mixing_edge_case_rows_is_independent_of_partitioning(spark, no_broadcast):
    rows = make_edge_case_documents() + documents([" "], source="wordless")
    docs = create_test_df(spark, rows)
    weights = repeating_weights(5, 2, 1)
    mix, coalesced_mix = (
        mix_sources(df, weights, 1.5, 2, 64) for df in (docs, docs.coalesce(1))
    )
    usage = rows_of(mix.usage())
    assert_meets_targets(usage, rows)
    assert Counter(tuple(row.values()) for row in usage) == Counter(
        coalesced_mix.usage().collect()
    )
    num_words = sum(len(split_words(row["text"])) for row in rows_of(mix.documents()))
    assert num_words == sum(row["taken"] for row in usage)


def test_empty_input_produces_empty_mix(spark):
    mix = mix_sources(create_test_df(spark, []), repeating_weights(5, 2, 1), 1.5, 2)
    assert (
        rows_of(mix.usage()) == rows_of(mix.blocks()) == rows_of(mix.documents()) == []
    )


def test_query(spark, sample):
    assert_meets_targets(rows_of(source_mix(spark, sample.path)), sample.documents)
