"""Tests for scaling properties that small results do not show: scans, shuffles, writes, cleanup."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from chunkwell.jobs.ingest import ingest_texts
from chunkwell.jobs.retrieval import retrieve
from chunkwell.operators import joins
from chunkwell.operators.joins import prune_by_keys, salted_join
from chunkwell.operators.neighbours import MatchSpec, nearest_chunks
from chunkwell.plans import audits, indexing, search
from chunkwell.session import new_scratch_path, scratch_folder, get_checkpoint_dir
from chunkwell.store import ID, Store, Table, required
from tests.support import assert_rows, get_executed_plan, rows_of


@pytest.fixture
def hot(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and some have a null key."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 50)
    return spark.range(60_000).withColumn("key", when(key != 7, key))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, hot, no_broadcast, how):
    parents = spark.range(60).select(
        (col("id") % 40).alias("key"), col("id").alias("value")
    )
    salted = salted_join(hot, parents, ["key"], ["id"], how)
    assert salted.exceptAll(hot.join(parents, "key", how)).isEmpty()
    assert salted.count() == hot.join(parents, "key", how).count()


def test_salted_join_spreads_hot_key_across_partitions(spark, hot, no_broadcast):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = salted_join(hot, spark.range(50).toDF("key"), ["key"], ["id"])
        counts = (
            joined.withColumn("task", spark_partition_id())
            .groupBy("task")
            .count()
            .collect()
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(row["count"] for row in counts) < 1.2 * 60_000 / 8


def test_small_parent_table_is_broadcast_without_salting(spark, hot):
    plan = get_executed_plan(
        salted_join(hot, spark.range(50).toDF("key"), ["key"], ["id"])
    )
    assert "BroadcastHashJoin" in plan and "salt" not in plan


def test_prune_by_keys_skips_files_for_small_key_sets(
    spark, store, no_broadcast, monkeypatch
):
    def make_ids(count):
        return spark.range(count).select(xxhash64("id").alias("id"))

    table = Table("ids", "", ("id",), (required("id", ID, ""),), lookup_keys=("id",))
    with store.transaction() as txn:
        df = txn.replace(table, make_ids(20_000).repartition(20))
    pruned = prune_by_keys(df, "id", make_ids(2))
    assert len(pruned.collect()) == 2
    scan = pruned._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 2000

    monkeypatch.setattr(joins, "MAX_PUSHED_KEYS", 1)
    assert prune_by_keys(df, "id", make_ids(2)) is df


def test_exact_search_shuffles_only_top_k_hits(spark, sample):
    after_shuffle, before_shuffle = get_executed_plan(
        search.topk_exact(spark, sample.path)
    ).split("Exchange")
    assert "embedding" not in after_shuffle
    assert before_shuffle.index("WindowGroupLimit") < before_shuffle.index("MapInArrow")
    assert (
        "ReadSchema: struct<chunk_id:bigint,embedding:array<float>>" in before_shuffle
    )


@pytest.mark.parametrize(
    ("match", "expected"),
    [
        (MatchSpec(), [200, 201]),
        (MatchSpec(one_per="owner"), [200, 400]),
        (MatchSpec(tie_break=("backwards",)), [499, 498]),
    ],
)
def test_nearest_chunks_is_exact_when_overfetched_hits_are_exhausted(
    spark, match, expected
):
    queries = spark.createDataFrame(
        [(1, [1.0, 0.0])], "query_id int, embedding array<float>"
    )
    id_col = col("id")
    embedding = lit([1.0, 1.0]).cast("array<float>")
    vectors = spark.range(500).select(
        id_col.alias("chunk_id"), embedding.alias("embedding")
    )
    columns = {"owner": floor(id_col / 200), "backwards": -id_col}
    chunks = spark.range(200, 500).withColumns(columns)
    hits = nearest_chunks(queries, vectors, chunks, 2, match, dimension=2)
    assert [hit.chunk_id for hit in hits.orderBy("rank").collect()] == expected


def test_small_load_writes_only_changed_rows_and_adds_no_shuffle_on_read(spark, store):
    def count_rows_on_disk():
        return (
            spark.read.option("recursiveFileLookup", True)
            .parquet(f"{store.path}/chunks")
            .count()
        )

    name = col("id").cast("string")
    texts = (
        spark.range(500)
        .select(name, concat(lit("text "), name))
        .toDF("filepath", "text")
    )
    ingest_texts(store, texts, loaded_at=datetime(2025, 1, 1))
    ingest_texts(store, spark.createDataFrame([("7", "changed")], ["filepath", "text"]))
    assert count_rows_on_disk() == 501
    reader_session = spark.newSession()
    reader_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    assert "hashpartitioning" not in get_executed_plan(
        Store(reader_session, store.path).snapshot().embeddings
    )
    assert retrieve(store, "changed", 1).first().similarity == 1


def test_scratch_tables_use_checkpoint_dir_and_are_removed_on_scope_exit(spark):
    with scratch_folder(spark):
        scoped_path = Path(new_scratch_path(spark, "a"))
        spark.range(3).write.parquet(str(scoped_path))
    unscoped_path = Path(new_scratch_path(spark, "b"))
    spark.range(3).write.parquet(str(unscoped_path))
    assert all(
        path.is_relative_to(get_checkpoint_dir(spark))
        for path in (scoped_path, unscoped_path)
    )
    assert not scoped_path.exists() and unscoped_path.exists()


def test_adjacent_vectors_are_scanned_once_and_never_broadcast(spark, sample):
    plan = get_executed_plan(search.cosine_similarity(spark, sample.path))
    assert "Broadcast" not in plan
    assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 3)


def test_check_constraints_scans_each_table_once(spark, sample, no_broadcast):
    plan = get_executed_plan(audits.check_constraints(spark, sample.path))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (4, 3)


def test_ivf_search_passes_vectors_to_python_once(spark, sample, no_broadcast):
    plan = get_executed_plan(indexing.topk_ivf(spark, sample.path))
    assert (plan.count("Arrow"), plan.count("Exchange")) == (1, 1)


def test_filtered_search_joins_vectors_once(spark, sample, request):
    assert (
        get_executed_plan(search.search_filtered(spark, sample.path)).count(
            "Exchange hash"
        )
        == 1
    )
    request.getfixturevalue("no_broadcast")
    assert (
        get_executed_plan(search.search_filtered(spark, sample.path)).count(
            "Exchange hash"
        )
        == 3
    )


def test_results_do_not_depend_on_query_block_size(spark, odd, monkeypatch):
    searches = (indexing.topk_ivf, search.search_hybrid)
    expected = [rows_of(query(spark, odd.path)) for query in searches]
    monkeypatch.setattr("chunkwell.operators.neighbours.QUERY_BLOCK_BYTES", 20_000)
    for query, rows in zip(searches, expected):
        assert_rows(query(spark, odd.path), rows, "query_id", "rank")


def test_filtered_search_handles_key_bucket_collisions(spark, odd, monkeypatch):
    expected = sorted(search.search_filtered(spark, odd.path).collect())
    monkeypatch.setattr(search, "KEY_BUCKETS", 1)
    assert sorted(search.search_filtered(spark, odd.path).collect()) == expected != []
