from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    replace_random_words,
    create_test_df,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import rows_of

LABEL_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)


def write_tables(folder: Path, rows: list[dict]) -> str:
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA), folder / "documents.parquet"
    )
    pq.write_table(LABEL_SCHEMA.empty_table(), folder / "labels.parquet")
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    text = generate_text(30, 200)
    texts = [
        text,
        f"{text} ",
        replace_random_words(text, 1, 0),
        text.replace(" ", "### "),
        generate_text(31, 100),
    ]
    docs_df = create_test_df(spark, documents(texts) + make_edge_case_documents())
    folder = write_tables(tmp_path, [])
    input_columns, results = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        results[name] = rows_of(docs_df)

    id_counts = {
        name: Counter(row["doc_id"] for row in rows) for name, rows in results.items()
    }
    assert id_counts["quality"] == Counter(
        [0, 1, 2, 4, 9007, 9008, 9008, 9008, 9009, None, None, -3]
    )
    assert id_counts["quality"] - id_counts["exact_dedup"] == Counter([0, 9008, None])
    assert id_counts["exact_dedup"] - id_counts["near_dedup"] == Counter([2])
    words_before_mix, words_after_mix = (
        sum(len(split_words(r["text"])) for r in results[n])
        for n in ("near_dedup", "mix")
    )
    assert abs(words_after_mix - 1.5 * words_before_mix) <= 1
    assert all(row["n_chars"] == len(row["text"]) for row in results["mix"])
    assert id_counts["tokenize"] == id_counts["mix"] and id_counts["mix"][-3] == 2
    assert all(
        row["n_tokens"] == len(row["token_ids"]) > 0 for row in results["tokenize"]
    )


def test_placement_table_is_written_alongside_output(spark, tmp_path):
    folder = write_tables(tmp_path, documents(generate_text(n, 200) for n in range(40)))
    result_df = corpus_pipeline.run(spark, folder)
    output_root = result_df.inputFiles()[0].rsplit("/", 2)[0]
    placement = rows_of(spark.read.parquet(f"{output_root}/placement"))
    assert {row["doc_id"] for row in placement} == {
        row["doc_id"] for row in rows_of(result_df)
    }
    assert sum(row["n_words"] for row in placement) == 1.5 * 40 * 200


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert rows_of(corpus_pipeline.run(spark, write_tables(tmp_path, []))) == []
