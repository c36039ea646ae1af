"""Tests that Python worker memory usage stays bounded regardless of table size."""

import pyarrow as pa
from pyspark.sql.functions import col, lit, lpad

from chunkwell import prepare_session
from chunkwell.operators import neighbours
from chunkwell.operators.chunking import chunk_documents
from chunkwell.plans import embedding, retrieval
from chunkwell.session import ARROW_MAX_BATCH_BYTES_CONF
from chunkwell.sources import files
from chunkwell.sources.listing import FileSystemRegistry


def make_long_texts_df(spark):
    return spark.range(400, numPartitions=1).select(
        lpad(col("id").cast("string"), 50_000, "a").alias("text"),
        lit(300).alias("chunk_size"),
        lit(0).alias("chunk_overlap"),
    )


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    assert (
        max(
            make_long_texts_df(spark)
            .mapInArrow(get_batch_sizes, "bytes long")
            .collect()
        ).bytes
        < 5 << 20
    )


def test_prepare_session_preserves_custom_batch_size(spark):
    session = spark.newSession()
    session.conf.set(ARROW_MAX_BATCH_BYTES_CONF, "32m")
    prepare_session(session)
    assert session.conf.get(ARROW_MAX_BATCH_BYTES_CONF) == "32m"


def test_chunker_decodes_large_batch_in_slices(spark, monkeypatch):
    texts_df = make_long_texts_df(spark)
    (input_batch,) = texts_df.toArrow().combine_chunks().to_batches()
    monkeypatch.setattr(
        type(texts_df), "mapInArrow", lambda df, func, schema: list(func([input_batch]))
    )
    batches = chunk_documents(texts_df, [])
    assert max(batch.nbytes for batch in batches) < 2 << 20
    assert pa.concat_batches(batches)["chunk_text"] == input_batch["text"]


def record_search_python_steps(monkeypatch):
    """Return a list that records the number of Python operators in each search's scan plan."""
    operator_counts = []
    original_block_hits = neighbours._block_hits

    def block_hits_spy(*args):
        hits_df, depth = original_block_hits(*args)
        plan = hits_df._jdf.queryExecution().executedPlan().toString()
        operator_counts.append(plan.count("MapInArrow") + plan.count("ArrowEvalPython"))
        return hits_df, depth

    monkeypatch.setattr(neighbours, "_block_hits", block_hits_spy)
    return operator_counts


def test_text_search_uses_one_python_worker_per_task(spark, odd, monkeypatch):
    operator_counts = record_search_python_steps(monkeypatch)
    retrieval.retrieve(spark, odd.path)
    assert operator_counts == [1]


def test_evaluate_retrieval_uses_one_python_worker_per_task(spark, odd, monkeypatch):
    operator_counts = record_search_python_steps(monkeypatch)
    embedding.evaluate_retrieval(spark, odd.path)
    assert operator_counts == [1, 1, 1]


def test_reads_whole_files_in_bounded_batches(tmp_path):
    paths = [tmp_path / f"{number}.txt" for number in range(100)]
    content = b"a" * 100_000
    for path in paths:
        path.write_bytes(content)
    listing_batch = pa.record_batch(
        {"location": list(map(str, paths)), "size": [len(content)] * 100}
    )
    batches = list(files._read(FileSystemRegistry(), iter([listing_batch])))
    assert max(batch.nbytes for batch in batches) < 5 << 20
    assert pa.Table.from_batches(batches)["content"].to_pylist() == [content] * 100
