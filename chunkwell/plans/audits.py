"""Read-only checks and reports on a store's exported tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    percentile_approx,
    struct,
    try_variant_get,
    when,
)

from chunkwell.defaults import DIMENSION
from chunkwell.expressions import (
    cosine,
    is_finite,
    is_nonzero,
    json_int,
    with_parsed_json,
)
from chunkwell.jobs.writes import CHUNK_KEY
from chunkwell.operators.chunking import explode_metadata
from chunkwell.operators.consistency import (
    get_path_aliases,
    find_provenance_errors,
    get_stale_chunks,
)
from chunkwell.operators.validation import validate_staged
from chunkwell.session import prepare_session
from chunkwell.sources.tables import (
    STAGED_CHUNKS_SCHEMA,
    STORE_CHUNKS_SCHEMA,
    STORE_DOCUMENTS_SCHEMA,
    STORE_VECTORS_SCHEMA,
)

UNIQUE_RULES = [
    "document_id_unique",
    "filepath_unique",
    "chunk_id_unique",
    "chunk_position_unique",
    "vector_id_unique",
]
REFERENCE_RULES = ["chunk_has_document", "vector_has_chunk"]
ROW_RULES = [
    "document_not_null",
    "chunk_not_null",
    "vector_not_null",
    "vector_dimension",
    "vector_finite",
]
QUANTILE_ACCURACY = 2000
SKETCH_BITS = 14


def check_constraints(
    spark: SparkSession, data_dir: str, dimension: int = DIMENSION
) -> DataFrame:
    """Count the rows that violate each of the store's twelve constraints.

    ``in_store`` is the current count. ``with_staged`` is the count if every distinct staged row
    were appended without validation, as a chunk with a new id and a vector. New ids cannot be
    duplicated or orphaned, so only the staged content is checked.

    Each table is scanned once and reduced to narrow check records, each representing a key, a
    foreign key reference or a row-level violation. One aggregation by rule and key then evaluates
    all constraints.
    """
    documents = spark.read.schema(STORE_DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/store_documents.parquet"
    )
    chunks = spark.read.schema(STORE_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/store_chunks.parquet"
    )
    vectors = spark.read.schema(STORE_VECTORS_SCHEMA).parquet(
        f"{data_dir}/store_vectors.parquet"
    )
    staged = spark.read.schema(STAGED_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/staged_chunks.parquet"
    )

    def check_key(rule: str, *columns: str, is_parent: bool = False) -> Column:
        key = concat(*(concat(col(name).cast("string"), lit(" ")) for name in columns))
        return when(key.isNotNull(), struct(lit(rule), key, lit(is_parent)))

    def check_row(rule: str, *violations: Column) -> Column:
        return when(
            array_max(array(*violations)), struct(lit(rule), lit(""), lit(False))
        )

    def explode_checks(df: DataFrame, *checks: Column) -> DataFrame:
        exploded = df.select(inline(array(*checks)), lit(True))
        return exploded.toDF("rule", "key", "parent", "stored").where(isnotnull("rule"))

    embedding_check_exprs = [
        check_row("vector_dimension", array_size("embedding") != dimension),
        check_row("vector_finite", isnotnull("embedding") & ~is_finite("embedding")),
    ]
    document_checks = explode_checks(
        documents,
        check_key("document_id_unique", "id"),
        check_key("filepath_unique", "filepath"),
        check_key("chunk_has_document", "id", is_parent=True),
        check_row("document_not_null", *map(isnull, ["id", "filepath", "filename"])),
    )
    chunk_checks = explode_checks(
        chunks,
        check_key("chunk_id_unique", "id"),
        check_key("chunk_position_unique", "document_id", "chunk_index"),
        check_key("chunk_has_document", "document_id"),
        check_key("vector_has_chunk", "id", is_parent=True),
        check_row("chunk_not_null", *map(isnull, ["id", "chunk_text", *CHUNK_KEY])),
    )
    vector_checks = explode_checks(
        vectors,
        check_key("vector_id_unique", "chunk_id"),
        check_key("vector_has_chunk", "chunk_id"),
        check_row("vector_not_null", isnull("chunk_id"), isnull("embedding")),
        *embedding_check_exprs,
    )
    staged_check_exprs = [
        check_key("chunk_position_unique", "doc_id", "chunk_index"),
        check_key("chunk_has_document", "doc_id"),
        check_row(
            "chunk_not_null", *map(isnull, ["doc_id", "page_content", "chunk_index"])
        ),
        check_row("vector_not_null", isnull("embedding")),
        *embedding_check_exprs,
    ]
    staged_checks = (
        staged.select("stage_id", array(*staged_check_exprs).alias("facts"))
        .distinct()
        .select(inline("facts"), lit(False))
        .dropna()
    )
    # Add a null-key placeholder per rule so that rules with no check records still appear in the
    # output. Placeholders never count as violations.
    all_rules = explode(lit(UNIQUE_RULES + REFERENCE_RULES + ROW_RULES))
    placeholders = spark.range(0, 1, 1, 1).select(
        all_rules, lit(None), lit(True), lit(True)
    )

    def count_violations(count_col: str) -> Column:
        num_duplicates = greatest(col(count_col) - 1, lit(0))
        key_violations = when(col("rule").isin(UNIQUE_RULES), num_duplicates).when(
            col("has_parent"), 0
        )
        return F.sum(key_violations.otherwise(col(count_col)))

    return (
        reduce(
            DataFrame.union,
            [document_checks, chunk_checks, vector_checks, staged_checks, placeholders],
        )
        .groupBy("rule", "key")
        .agg(
            count_if("stored").alias("n_stored"),
            count("*").alias("n_all"),
            bool_or("parent").alias("has_parent"),
        )
        .groupBy("rule")
        .agg(
            count_violations("n_stored").alias("in_store"),
            count_violations("n_all").alias("with_staged"),
        )
    )


def audit_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per chunk and metadata key that is ``absent`` or ``differs`` from the columns.

    The metadata is the only provenance included in a search result.
    """
    prepare_session(spark)
    documents = spark.read.schema(STORE_DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/store_documents.parquet"
    )
    chunks = spark.read.schema(STORE_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/store_chunks.parquet"
    )
    return find_provenance_errors(chunks, documents)


def find_stale_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chunks left over from an older, longer version of their file.

    They were loaded before their document's chunk 0, which every load rewrites.
    """
    prepare_session(spark)
    chunks = spark.read.schema(STORE_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/store_chunks.parquet"
    )
    vectors = spark.read.schema(STORE_VECTORS_SCHEMA).parquet(
        f"{data_dir}/store_vectors.parquet"
    )

    stale = get_stale_chunks(chunks)
    embedded = vectors.select("chunk_id", lit(True).alias("found"))
    return stale.join(embedded, "chunk_id", "left").select(
        *stale.columns, isnotnull("found").alias("searchable")
    )


def find_path_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that share a canonical path, flagging the latest as ``newest``."""
    documents = spark.read.schema(STORE_DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/store_documents.parquet"
    )
    chunks = spark.read.schema(STORE_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/store_chunks.parquet"
    )

    chunk_counts = chunks.groupBy("document_id").agg(count("*").alias("n_chunks"))
    aliases = (
        get_path_aliases(documents)
        .join(chunk_counts, "document_id", "left")
        .fillna(0, "n_chunks")
    )
    return aliases.select(
        "document_id", "filepath", "canonical_path", "n_chunks", "newest"
    )


def preview_staged_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the change that the latest valid staged row at each position would make.

    ``similarity`` is the cosine similarity between the staged and stored vectors.
    """
    prepare_session(spark)
    staged = spark.read.schema(STAGED_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/staged_chunks.parquet"
    )
    documents = spark.read.schema(STORE_DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/store_documents.parquet"
    )
    chunks = spark.read.schema(STORE_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/store_chunks.parquet"
    )
    vectors = spark.read.schema(STORE_VECTORS_SCHEMA).parquet(
        f"{data_dir}/store_vectors.parquet"
    )

    position_cols = ["doc_id", "chunk_index"]
    content = struct("stage_id", "page_content", "embedding")
    latest = (
        validate_staged(staged, documents)
        .where(col("status") == "ok")
        .groupBy(*position_cols)
        .agg(
            count("*").alias("n_versions"),
            max_by(content, struct("staged_at", "stage_id")).alias("new"),
        )
    )
    stored = (
        chunks.withColumnsRenamed({"id": "chunk_id", "document_id": "doc_id"})
        .join(staged.select(*position_cols).distinct(), position_cols, "left_semi")
        .join(vectors.select("chunk_id", "embedding").hint("merge"), "chunk_id", "left")
    )
    action = (
        when(isnull("chunk_id"), "insert")
        .when(col("new.page_content") != col("chunk_text"), "new_text")
        .when(~col("new.embedding").eqNullSafe(col("embedding")), "new_vector")
        .otherwise("same")
    )
    return latest.join(stored, position_cols, "left").select(
        *position_cols,
        "new.stage_id",
        "n_versions",
        action.alias("action"),
        cosine("new.embedding", "embedding").alias("similarity"),
    )


def store_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's size and its counts of missing chunk indexes and searchable chunks."""
    documents = spark.read.schema(STORE_DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/store_documents.parquet"
    )
    chunks = spark.read.schema(STORE_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/store_chunks.parquet"
    )
    vectors = spark.read.schema(STORE_VECTORS_SCHEMA).parquet(
        f"{data_dir}/store_vectors.parquet"
    )

    searchable_ids = vectors.where(is_nonzero("embedding")).select("chunk_id")
    index = col("chunk_index").cast("long")
    chunk_stats = (
        chunks.select(
            "id", "document_id", "chunk_index", F.length("chunk_text").alias("n_chars")
        )
        .join(searchable_ids, col("id") == col("chunk_id"), "left")
        .groupBy("document_id")
        .agg(
            count("*").alias("n_chunks"),
            count("chunk_id").alias("n_searchable"),
            F.sum("n_chars").alias("n_chars"),
            F.max("n_chars").cast("long").alias("max_chars"),
            (greatest(F.max(index) + 1, lit(0)) - count_if(index >= 0)).alias("n_gaps"),
        )
    )
    return (
        documents.select(col("id").alias("document_id"), "filepath")
        .join(chunk_stats, "document_id", "left")
        .fillna(0, ["n_chunks", "n_searchable", "n_chars", "n_gaps"])
    )


def metadata_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the types and coverage of the metadata keys that searches can filter on."""
    prepare_session(spark)
    chunks = spark.read.schema(STORE_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/store_chunks.parquet"
    )
    return (
        explode_metadata(chunks, ["document_id"])
        .groupBy("meta_key", "value_type")
        .agg(
            count("*").alias("n_chunks"),
            count_distinct("document_id").alias("n_documents"),
        )
        .withColumn("coverage", col("n_chunks") / chunks.agg(count("*")).scalar())
    )


def chunk_length_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the chunk length distribution per ``chunk_size``, which is not a hard limit.

    An unknown size is reported as 0. Quantiles and distinct document counts are approximated with
    mergeable sketches.
    """
    prepare_session(spark)
    chunks = spark.read.schema(STORE_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/store_chunks.parquet"
    )

    configured_size = json_int(try_variant_get("parsed", "$.chunk_size", "variant"))
    size = col("chunk_size")
    length = col("n_chars")
    quantiles = percentile_approx(length, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    sketch = hll_sketch_agg("document_id", SKETCH_BITS)
    return (
        with_parsed_json(chunks)
        .withColumn("chunk_size", greatest(configured_size, lit(0)))
        .withColumn("n_chars", F.length("chunk_text").cast("long"))
        .groupBy("chunk_size")
        .agg(
            count("*").alias("n_chunks"),
            F.max(length).alias("max_chars"),
            when(size > 0, count_if(length > size)).alias("n_oversize"),
            quantiles[0].alias("p50_chars"),
            quantiles[1].alias("p90_chars"),
            quantiles[2].alias("p99_chars"),
            hll_sketch_estimate(sketch).alias("n_documents"),
        )
    )
