"""The everyday jobs from the command line: ``python -m chunkwell STORE COMMAND ...``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from chunkwell import defaults
from chunkwell.embedders import (
    Embedder,
    HashingEmbedder,
    HostedEmbedder,
    LatentEmbedder,
)
from chunkwell.jobs.ingest import ingest_files
from chunkwell.jobs.maintenance import build_index, compact, delete_documents
from chunkwell.jobs.repair import repair_store
from chunkwell.jobs.retrieval import retrieve
from chunkwell.session import SETTINGS
from chunkwell.store import Store


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exceptions propagate, so the process exits non-zero on failure."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("chunkwell").config(map=SETTINGS).getOrCreate()
    args.run(Store(spark, args.store), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chunkwell", description=__doc__)
    parser.add_argument("store", help="folder of the store; a load creates it")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    model_parser = argparse.ArgumentParser(add_help=False)
    model_parser.add_argument(
        "--embedder",
        default="hashing",
        help="'hashing', 'hosted' or the folder of a fitted model",
    )
    model_parser.add_argument("--dimension", type=int, default=defaults.DIMENSION)

    add_parser = subparsers.add_parser(
        "add", parents=[model_parser], help="load text files and folders"
    )
    add_parser.add_argument("paths", nargs="+")
    add_parser.add_argument("--chunk-size", type=int, default=defaults.CHUNK_SIZE)
    add_parser.add_argument("--chunk-overlap", type=int, default=defaults.CHUNK_OVERLAP)
    add_parser.add_argument(
        "--prune-stale", action="store_true", help="drop chunks of longer versions"
    )
    add_parser.add_argument(
        "--reuse-vectors", action="store_true", help="embed only changed chunks"
    )
    add_parser.set_defaults(run=_run_add)

    query_parser = subparsers.add_parser(
        "query", parents=[model_parser], help="show the chunks nearest to a text"
    )
    query_parser.add_argument("text")
    query_parser.add_argument("--top-k", type=int, default=defaults.TOP_K)
    query_parser.add_argument(
        "--probes", type=int, help="look only in this many lists of the index"
    )
    query_parser.set_defaults(run=_run_query)

    delete_parser = subparsers.add_parser(
        "delete", help="delete documents by their stored path"
    )
    delete_parser.add_argument("paths", nargs="+")
    delete_parser.set_defaults(run=_run_delete)

    index_parser = subparsers.add_parser("index", help="train the vector index")
    index_parser.add_argument("--lists", type=int, default=defaults.NUM_LISTS)
    index_parser.add_argument(
        "--regions", type=int, help="group the lists into this many regions"
    )
    index_parser.set_defaults(
        run=lambda store, args: build_index(store, args.lists, args.regions)
    )

    repair_parser = subparsers.add_parser(
        "repair", parents=[model_parser], help="act on all audits of the store"
    )
    repair_parser.set_defaults(run=_run_repair)

    compact_parser = subparsers.add_parser(
        "compact", help="fold all changes into the tables"
    )
    compact_parser.set_defaults(run=lambda store, _args: compact(store))
    return parser


def _resolve_embedder(store: Store, args: argparse.Namespace) -> Embedder:
    if args.embedder == "hashing":
        return HashingEmbedder(args.dimension)
    if args.embedder == "hosted":
        return HostedEmbedder.from_environment(dimension=args.dimension)
    return LatentEmbedder.load(store.spark, args.embedder)


def _run_add(store: Store, args: argparse.Namespace) -> None:
    result = ingest_files(
        store,
        args.paths,
        args.chunk_size,
        args.chunk_overlap,
        embedder=_resolve_embedder(store, args),
        prune_stale=args.prune_stale,
        reuse_vectors=args.reuse_vectors,
    )
    print(
        f"{result.files_processed} file(s) read, {result.undecodable.count()} not UTF-8, "
        f"{result.changes.chunks.count()} chunk(s) stored"
    )


def _run_query(store: Store, args: argparse.Namespace) -> None:
    hits = retrieve(
        store,
        args.text,
        args.top_k,
        embedder=_resolve_embedder(store, args),
        probes=args.probes,
        decode_metadata=True,
    )
    for hit in sorted(hits.collect(), key=lambda hit: hit.rank):
        score = (
            "none"
            if hit.similarity is None
            else f"{hit.similarity:.{defaults.SCORE_DECIMALS}f}"
        )
        print(f"#{hit.rank}  similarity {score}\n{hit.chunk_text}")
        for key, value in sorted((hit.metadata or {}).items()):
            print(f"  {key}: {value.toPython()}")
        print()


def _run_repair(store: Store, args: argparse.Namespace) -> None:
    result = repair_store(store, _resolve_embedder(store, args))
    print(
        f"{result.removed.count()} row(s) removed, {result.mended.count()} chunk(s) mended, "
        f"{result.embedded.count()} embedded"
    )


def _run_delete(store: Store, args: argparse.Namespace) -> None:
    rows = [(path, None) for path in args.paths]
    requests = store.spark.createDataFrame(rows, "filepath string, chunk_index int")
    for request in delete_documents(store, requests).collect():
        print(f"not stored: {request.filepath}")
