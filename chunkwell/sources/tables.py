"""Explicit schemas for the input tables, so that reads do not trigger a schema inference job."""

# The three core store tables in their export format, and the vector index centroids.
STORE_DOCUMENTS_SCHEMA = (
    "id bigint, filepath string, filename string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz"
)
STORE_CHUNKS_SCHEMA = (
    "id bigint, document_id bigint, chunk_text string, chunk_index int, "
    "start_char int, end_char int, metadata string, created_at timestamp_ntz"
)
STORE_VECTORS_SCHEMA = (
    "chunk_id bigint, embedding array<float>, created_at timestamp_ntz"
)
INDEX_CENTROIDS_SCHEMA = "list_id bigint, centroid array<double>"

# Ingestion event logs. These may contain late-arriving and duplicate rows.
SOURCE_FILES_SCHEMA = (
    "delivery_id bigint, filepath string, content binary, chunk_size int, "
    "chunk_overlap int, metadata string, added_at timestamp_ntz"
)
CHUNK_FEED_SCHEMA = (
    "record_id bigint, batch_id bigint, chunk_text string, metadata string, "
    "received_at timestamp_ntz"
)
STAGED_CHUNKS_SCHEMA = (
    "stage_id bigint, load_id bigint, doc_id bigint, page_content string, chunk_index int, "
    "start_char int, end_char int, metadata_json string, embedding array<float>, "
    "staged_at timestamp_ntz"
)
DELETE_REQUESTS_SCHEMA = (
    "delete_id bigint, filepath string, chunk_index int, requested_at timestamp_ntz"
)

# Search queries, relevance judgements for their results, and pretrained model weights.
SEARCH_REQUESTS_SCHEMA = (
    "request_id bigint, query_text string, top_k int, requested_at timestamp_ntz"
)
SAVED_QUERIES_SCHEMA = (
    "query_id bigint, query_text string, embedding array<float>, "
    "filter_key string, filter_value string"
)
RELEVANCE_LABELS_SCHEMA = (
    "label_id bigint, request_id bigint, chunk_id bigint, grade int"
)
MODEL_TOKENS_SCHEMA = "token_id bigint, token string, embedding array<float>"

# Tables that are independent of the store: ``documents``, ``benchmark`` and ``embeddings``.
CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_SCHEMA = "item_id bigint, text string"
LABELLED_VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, label int"
