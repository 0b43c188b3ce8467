"""Store a corpus as compressed token id files with random access to individual documents.

A folder contains size-bounded seekable files, each covering a ``doc_id`` range, and a Parquet
manifest. Each task attempt writes to unique file names, and only the attempt that Spark commits
is recorded in the manifest, so readers never see partial output from a lost executor. The
folder can be on any file system that PyArrow can access from the executors.
"""

import itertools
import os
import uuid
from collections.abc import Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from battedball.llm import tasks
from battedball.llm.seekable import TokenFileReader, TokenFileWriter
from battedball.llm.text_arrays import lengths_to_offsets, run_offsets, to_binary
from battedball.llm.tokenizing import (
    ENCODING_SLICE_BYTES,
    TOKEN_ID_DTYPE,
    broadcast_vocabulary,
    library_encoder,
)
from battedball.sources.files import Location

TOKENS_PER_FRAME = 2**15
TOKENS_PER_FILE = 2**28
_MAX_DOCUMENTS_PER_FILE = 2**20
_TOKENS_PER_BATCH = 2**20
_MANIFEST_SCHEMA = (
    "range_no INT, part_no INT, file_name STRING, first_doc_id BIGINT, last_doc_id BIGINT, "
    "n_docs BIGINT, n_tokens BIGINT"
)
_DOCUMENT_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    frame_tokens: int = TOKENS_PER_FRAME,
    file_tokens: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Write each text's token ids and ``end_id`` in ascending ``doc_id`` order; return the manifest.

    Token ids use two bytes if the vocabulary fits, otherwise four. Null or empty text is written
    as just ``end_id``. Null ``doc_id`` values sort first; duplicates are all written, ordered by
    text. Empty input produces an empty manifest. Fails if the folder already has a manifest.

    Files roll over at a document boundary soon after reaching ``file_tokens`` tokens or a million
    documents. This bounds the index and seek table, which writers and readers hold in memory.
    """
    spark = docs.sparkSession
    folder = Location(spark, folder).absolute().uri
    vocab_broadcast = broadcast_vocabulary(spark, tokenizer_path)
    max_token_id = max(
        end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()
    )
    bytes_per_id = 2 if max_token_id < 2**16 else 4

    def write_file(file_name: str, batches: tasks.Batches) -> tuple:
        """Write batches until the file is full or the input ends; return its manifest fields."""
        file_system, path = _resolve_filesystem(f"{folder}/{file_name}")
        file_system.create_dir(os.path.dirname(path))
        n_docs = n_tokens = 0
        with file_system.open_output_stream(path, compression=None) as stream:
            writer = TokenFileWriter(stream, bytes_per_id, frame_tokens)
            for batch in batches:
                token_ids, offsets = library_encoder(vocab_broadcast.value).encode(
                    batch["text"], end_id
                )
                writer.add(batch["doc_id"], token_ids, offsets)
                n_docs, n_tokens = n_docs + len(batch), n_tokens + len(token_ids)
                if n_tokens >= file_tokens or n_docs >= _MAX_DOCUMENTS_PER_FILE:
                    break
            first_doc_id, last_doc_id = (
                pc.min_max(writer.finish()["doc_id"]).as_py().values()
            )
        return file_name, first_doc_id, last_doc_id, n_docs, n_tokens

    def write_partition(batches: tasks.Batches) -> Iterator[list]:
        slices = tasks.slice_batches(batches, "text", ENCODING_SLICE_BYTES)
        for range_no, range_batches in itertools.groupby(
            slices, lambda batch: batch["range_no"][0].as_py()
        ):
            for part_no, first_batch in enumerate(range_batches):
                file_name = (
                    f"tokens-{range_no:06}-{part_no:04}-{uuid.uuid4().hex[:12]}.zst"
                )
                entry = (
                    range_no,
                    part_no,
                    *write_file(
                        file_name, itertools.chain([first_batch], range_batches)
                    ),
                )
                yield [[value] for value in entry]

    sorted_df = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .select(
            "doc_id",
            tasks.sanitize_text().alias("text"),
            F.spark_partition_id().alias("range_no"),
        )
    )
    tasks.map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file, adding its ``file_no`` and global token offset ``start``."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    window = Window.orderBy("range_no", "part_no")
    start = F.sum("n_tokens").over(window) - F.col("n_tokens")
    return manifest.withColumns(
        {"file_no": F.row_number().over(window) - 1, "start": start}
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` for all documents, or only those in ``doc_ids_df``.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian uint32 values.
    Only frames containing a requested document are decompressed, and each frame's checksum is
    verified. Null or unknown requested ids are ignored, and repeated ids are deduplicated.
    """
    folder = Location(spark, folder).absolute().uri
    manifest = read_manifest(spark, folder)
    if doc_ids_df is None:
        manifest = manifest.withColumn("wanted", F.lit(None).cast("array<bigint>"))
    else:
        manifest = manifest.join(_group_ids_by_file(doc_ids_df, manifest), "file_no")

    def read_partition(batches: tasks.Batches) -> Iterator[list]:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            file_system, path = _resolve_filesystem(f"{folder}/{entry['file_name']}")
            with file_system.open_input_file(path) as stream:
                yield from _iter_document_batches(
                    TokenFileReader(stream), entry["start"], entry["wanted"]
                )

    partitioned_df = manifest.repartitionById(
        tasks.get_shuffle_partitions(spark), "file_no"
    )
    return tasks.map_batches(partitioned_df, read_partition, _DOCUMENT_SCHEMA)


def _iter_document_batches(
    reader: TokenFileReader, start: int, requested_ids: list[int] | None
) -> Iterator[list]:
    positions = np.arange(len(reader.index))
    if requested_ids is not None:
        positions = np.flatnonzero(
            pc.is_in(reader.index["doc_id"], pa.array(requested_ids, pa.int64()))
        )
    batch_offsets = run_offsets(reader.offsets[positions] // _TOKENS_PER_BATCH)
    for batch_start, batch_end in itertools.pairwise(batch_offsets):
        batch_positions = positions[batch_start:batch_end]
        doc_ids, token_counts = reader.index.take(batch_positions).columns
        token_ids = np.concatenate(
            [reader.document(position) for position in batch_positions],
            dtype=TOKEN_ID_DTYPE,
        )
        starts = start + reader.offsets[batch_positions]
        yield [
            doc_ids,
            starts,
            token_counts,
            to_binary(token_ids, lengths_to_offsets(token_counts.to_numpy())),
        ]


def _group_ids_by_file(doc_ids_df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Group ids into bounded lists by ``file_no``, using binary search on each file's id range."""
    ranges_df = (
        manifest.select("file_no", "first_doc_id", "last_doc_id")
        .dropna()
        .orderBy("file_no")
    )
    file_nos, first_ids, last_ids = (
        column.to_numpy() for column in ranges_df.toArrow().columns
    )

    def assign_to_files(batches: tasks.Batches) -> Iterator[list]:
        for batch in batches:
            doc_ids = np.sort(batch["doc_id"].to_numpy())
            starts, ends = doc_ids.searchsorted(first_ids), doc_ids.searchsorted(
                last_ids, "right"
            )
            matched_files = np.flatnonzero(ends > starts)
            yield [
                file_nos[matched_files],
                [doc_ids[starts[i] : ends[i]] for i in matched_files],
            ]

    distinct_ids_df = (
        doc_ids_df.select(F.col("doc_id").cast("long"))
        .dropna()
        .distinct()
        .orderBy("doc_id")
    )
    return tasks.map_batches(
        distinct_ids_df, assign_to_files, "file_no INT, wanted ARRAY<BIGINT>"
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    if urlparse(uri).scheme == "file":
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
