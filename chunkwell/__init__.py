"""Document ingestion and vector retrieval on Spark."""

import sys

from pyspark import cloudpickle

from chunkwell.embedders import (
    Embedder,
    HashingEmbedder,
    HostedEmbedder,
    LatentEmbedder,
    PretrainedEmbedder,
)
from chunkwell.jobs.ingest import add_chunks, ingest_files, ingest_texts
from chunkwell.jobs.maintenance import build_index, compact, delete_documents
from chunkwell.jobs.repair import repair_store
from chunkwell.jobs.retrieval import retrieve
from chunkwell.operators.chunking import Chunker
from chunkwell.session import SETTINGS, prepare_session
from chunkwell.store import Store

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "SETTINGS",
    "Chunker",
    "Embedder",
    "HashingEmbedder",
    "HostedEmbedder",
    "LatentEmbedder",
    "PretrainedEmbedder",
    "Store",
    "add_chunks",
    "build_index",
    "compact",
    "delete_documents",
    "ingest_files",
    "ingest_texts",
    "prepare_session",
    "repair_store",
    "retrieve",
]
