"""Tests for streaming jobs with late data, duplicate rows, restarts and retried micro-batches."""

from collections import Counter
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from chunkwell.embedders import HashingEmbedder
from chunkwell.jobs.maintenance import reembed_store
from chunkwell.plans import streams, streams_sql
from chunkwell.store import MAX_FOLDERS, Store
from chunkwell.streaming import (
    ACTIVITY,
    ANSWERS,
    MATCHES,
    replay,
    stream_activity,
    stream_answers,
    stream_deliveries,
    stream_matches,
)
from tests import models
from tests.support import assert_rows, create_store_from_export, group_rows, rows_of


class CrashesAfterCommit(Store):
    """Store that fails between its own commit and Spark's, forcing Spark to retry the batch."""

    @contextmanager
    def transaction(self):
        with super().transaction() as txn:
            yield txn
        raise RuntimeError("lost after the commit")


def replay_reversed_with_crashes(spark, log_df, time_col, job, store):
    """Stream the latest rows first, then all rows, simulating one crash per micro-batch."""
    input_dir = f"{store.path}-inbox"
    checkpoint = f"{store.path}-checkpoint"

    def run_stream(target_store):
        writer = job(
            target_store, spark.readStream.schema(log_df.schema).parquet(input_dir)
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint
        ).awaitTermination()

    for batch_df in (log_df.orderBy(time_col, ascending=False).limit(25), log_df):
        batch_df.write.mode("append").parquet(input_dir)
        with pytest.raises(Exception, match="lost after the commit"):
            run_stream(CrashesAfterCommit(spark, store.path))
        run_stream(store)
    assert store.snapshot().version == 4


def compute_expected_hourly_activity(tables):
    def get_hour_start(row):
        return row["added_at"].replace(minute=0, second=0, microsecond=0)

    expected = []
    for hour_start, rows in group_rows(
        models.get_deliveries(tables), get_hour_start
    ).items():
        counts = Counter(row["status"] for row in rows)
        expected.append(
            {
                "hour_start": hour_start,
                "n_deliveries": len(rows),
                "n_paths": len(group_rows(rows, "filepath")),
                "n_bytes": sum(len(row["content"] or b"") for row in rows),
                "n_ok": counts["ok"],
                "n_blank": counts["blank"],
                "n_failed": len(rows) - counts["ok"] - counts["blank"],
            }
        )
    return expected


def test_stream_ingest_files(spark, tables, store):
    expected = (
        models.InMemoryStore().load(*models.get_loadable_deliveries(tables)).rows()
    )
    assert_rows(
        streams.stream_ingest_files(spark, tables.path, store.path),
        expected,
        "filepath",
        "chunk_index",
    )
    assert store.snapshot().version == 3


def test_stream_ingest_activity(spark, tables):
    assert_rows(
        streams.stream_ingest_activity(spark, tables.path),
        compute_expected_hourly_activity(tables),
        "hour_start",
    )


def test_late_files_never_overwrite_newer_ones(spark, odd, store):
    log_df = spark.read.parquet(f"{odd.path}/source_files.parquet")
    replay_reversed_with_crashes(spark, log_df, "added_at", stream_deliveries, store)
    model_store = models.InMemoryStore().load(*models.get_loadable_deliveries(odd))
    chunks_df = (
        store.snapshot()
        .contents()
        .select("filepath", "chunk_index", "chunk_text", "embedding", "created_at")
    )
    assert_rows(chunks_df, model_store.rows(), "filepath", "chunk_index")
    assert_rows(
        store.snapshot().documents.drop("id"),
        model_store.documents.values(),
        "filepath",
    )
    rejected = [row for row in models.get_deliveries(odd) if row["status"] != "ok"]
    assert_rows(
        store.snapshot().report("refused_deliveries").drop("n_bytes"),
        rejected,
        "delivery_id",
    )


def test_activity_does_not_double_count_replayed_rows(spark, odd, store):
    log_df = spark.read.parquet(f"{odd.path}/source_files.parquet")
    replay_reversed_with_crashes(spark, log_df, "added_at", stream_activity, store)
    assert_rows(
        store.snapshot().read(ACTIVITY),
        compute_expected_hourly_activity(odd),
        "hour_start",
    )
    assert "RocksDB" in Path(f"{store.path}-checkpoint/offsets/0").read_text()


def test_active_folder_count_stays_bounded_across_micro_batches(
    spark, odd, store, tmp_path
):
    log_df = spark.read.parquet(f"{odd.path}/source_files.parquet")
    n_batches = MAX_FOLDERS + 4
    log_df.coalesce(1).repartition(n_batches).write.parquet(f"{tmp_path}/inbox")
    reader = spark.readStream.schema(log_df.schema).option("maxFilesPerTrigger", 1)
    writer = stream_activity(store, reader.parquet(f"{tmp_path}/inbox")).trigger(
        availableNow=True
    )
    writer.start(checkpointLocation=f"{tmp_path}/checkpoint").awaitTermination()

    activity_df = store.snapshot().read(ACTIVITY)
    assert store.snapshot().version == n_batches
    assert (
        len({file.rpartition("/")[0] for file in activity_df.inputFiles()})
        <= MAX_FOLDERS + 1
    )
    assert_rows(activity_df, compute_expected_hourly_activity(odd), "hour_start")


def test_each_request_is_answered_exactly_once(spark, odd, store, tmp_path):
    search_store = create_store_from_export(spark, odd.path, tmp_path / "searched")
    reembed_store(search_store, HashingEmbedder())
    log_df = spark.read.parquet(f"{odd.path}/search_requests.parquet")
    replay_reversed_with_crashes(
        spark, log_df, "requested_at", partial(stream_answers, search_store), store
    )
    expected = odd.sql(streams_sql.TIMESTAMPED_ANSWERS_SQL).to_pylist()
    assert_rows(store.snapshot().read(ANSWERS), expected, "request_id", "rank")


def test_matches_are_deduplicated_across_batches_despite_score_rounding(
    spark, store, tmp_path
):
    queries_df = spark.createDataFrame(
        [(1, [1.0, 0.0])], "query_id long, embedding array<float>"
    )
    staged_df = spark.createDataFrame(
        [(7, 3, 0, [1.0, 2.0])],
        "stage_id long, doc_id long, chunk_index int, embedding array<float>",
    )
    job = partial(stream_matches, store, queries_df, dimension=2)
    replay(staged_df, job, f"{tmp_path}/first")
    with store.transaction() as txn:
        perturbed_df = txn.read(MATCHES).withColumn(
            "similarity", col("similarity") + 1e-9
        )
        txn.replace(MATCHES, perturbed_df)
    replay(staged_df, job, f"{tmp_path}/again")
    matches = rows_of(store.snapshot().read(MATCHES))
    assert [(match["rank"], match["stage_id"]) for match in matches] == [(1, 7)]


def test_duplicate_rows_are_ranked_once(spark, odd, store):
    def build_writer(results_store, stream_df):
        return stream_matches(
            results_store,
            spark.read.parquet(f"{odd.path}/saved_queries.parquet"),
            stream_df,
        )

    replay_reversed_with_crashes(
        spark,
        spark.read.parquet(f"{odd.path}/staged_chunks.parquet"),
        "staged_at",
        build_writer,
        store,
    )
    expected = odd.sql(streams_sql.STANDING_QUERY_MATCHES_SQL).to_pylist()
    assert_rows(store.snapshot().read(MATCHES), expected, "query_id", "rank")
