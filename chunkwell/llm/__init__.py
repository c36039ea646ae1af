"""Jobs that turn a raw corpus into LLM training data, with one main module per job.

Each main module starts with a query function that takes ``(spark, data_dir)`` and applies the job's
operator, with production settings, to a full Parquet table. Queries return one row per input row,
with digests in place of texts, so that two runs can be compared cheaply.

Operators take a DataFrame with ``doc_id`` and ``text`` columns and process each text in full. Null
text is treated as an empty string. Operators that add columns to their input overwrite any existing
column of the same name and pass all other columns through.

Nothing else in the library imports this package.
"""
