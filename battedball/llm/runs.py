"""Shuffle billions of small integer records as compressed runs instead of individual rows.

A run packs a few int64 columns into one binary value tagged with its target shard. Each record
then takes two or three bytes, compared with twenty as a separate row.
"""

import itertools
import math
import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession

from battedball.llm import tasks
from battedball.llm.text_arrays import splitmix64, run_offsets

Columns = list[np.ndarray]

RUNS_SCHEMA = "shard INT, kind INT, run BINARY"
RECORDS_PER_SHARD = 2**22
_HEADER = struct.Struct("<IB")
_RECORDS_PER_MERGE = 2**18
_KEY_BLOCK_SIZE = 256
# Use long matches only: on skewed byte distributions, short matches cost more than entropy coding.
_ZSTD_PARAMS = zstandard.ZstdCompressionParameters.from_level(
    1, min_match=7, hash_log=10, window_log=17
)


def pack(columns: Columns) -> bytes:
    """Compress each byte plane of each column separately, delta-encoding the first column."""
    table = np.stack([np.diff(columns[0], prepend=0), *columns[1:]]).astype(
        "<i8", copy=False
    )
    plane_mask = np.bitwise_or.reduce(table, axis=1).view(np.uint8) > 0
    byte_view = table.view(np.uint8).reshape(*table.shape, 8)
    compressor = zstandard.ZstdCompressor(compression_params=_ZSTD_PARAMS).compressobj()
    chunks = [
        _HEADER.pack(table.shape[1], len(table)),
        np.packbits(plane_mask).tobytes(),
    ]
    for plane in np.flatnonzero(plane_mask):
        chunks.append(
            compressor.compress(byte_view[plane // 8, :, plane % 8].tobytes())
        )
        chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack(run: bytes) -> Columns:
    n_rows, n_cols = _HEADER.unpack_from(run)
    plane_ids = np.flatnonzero(
        np.unpackbits(np.frombuffer(run, np.uint8, n_cols, _HEADER.size))
    )
    payload = (
        zstandard.ZstdDecompressor()
        .decompressobj()
        .decompress(run[_HEADER.size + n_cols :])
    )
    byte_view = np.zeros((n_cols, n_rows, 8), np.uint8)
    for i, plane in enumerate(plane_ids):
        byte_view[plane // 8, :, plane % 8] = np.frombuffer(
            payload, np.uint8, n_rows, i * n_rows
        )
    deltas, *value_columns = byte_view.view("<i8").reshape(n_cols, n_rows)
    return [deltas.cumsum(), *value_columns]


def partition_into_runs(
    shard_ids: np.ndarray,
    columns: Columns,
    kind: int = 0,
    pack: Callable[[Columns], bytes] = pack,
) -> list:
    """Pack records into one run per shard, in input order, and return ``RUNS_SCHEMA`` columns."""
    order = shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))).argsort(
        kind="stable"
    )
    shard_ids, columns = shard_ids[order], [
        column.take(order, axis=0) for column in columns
    ]
    offsets = run_offsets(shard_ids)
    packed = [
        pack([column[start:end] for column in columns])
        for start, end in itertools.pairwise(offsets)
    ]
    return [shard_ids[offsets[:-1]], [kind] * len(packed), packed]


def estimate_num_shards(spark: SparkSession, n_records: float) -> int:
    """Return a shard count high enough to use the whole cluster and fit each shard in memory."""
    return max(
        tasks.get_shuffle_partitions(spark), math.ceil(n_records / RECORDS_PER_SHARD)
    )


def hash_to_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Hash-partition keys evenly, co-locating nearby keys to keep their deltas small."""
    return (splitmix64(keys // _KEY_BLOCK_SIZE) % np.uint64(n_shards)).astype(np.int64)


def map_shards(
    runs: DataFrame,
    n_shards: int,
    func: Callable[[Iterator[tuple[int, Columns]]], Iterable[list]],
    schema: str,
    unpack: Callable[[bytes], Columns] = unpack,
) -> DataFrame:
    """Call ``func`` once per shard with an iterator of ``(kind, columns)`` runs, sorted by kind."""

    def process_partition(batches: tasks.Batches) -> Iterator[list]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for _, shard_rows in itertools.groupby(rows, key=lambda row: row[0].as_py()):
            yield from func(
                (kind.as_py(), unpack(packed.as_py())) for _, kind, packed in shard_rows
            )

    partitioned_df = runs.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", "kind"
    )
    return tasks.map_batches(partitioned_df, process_partition, schema)


def merge_sums(chunks: Iterable[Columns]) -> Columns:
    """Group by the first column and sum the others, returning keys in ascending order.

    Chunks are merged incrementally, so memory use scales with the output rather than the input.
    """
    pending: list[Columns] = []
    n_unmerged = 0
    for chunk in chunks:
        pending.append(chunk)
        n_unmerged += len(chunk[0])
        if n_unmerged > max(_RECORDS_PER_MERGE, len(pending[0][0])):
            pending, n_unmerged = [_merge(pending)], 0
    return _merge(pending) if pending else []


def iter_partial_sums(chunks: Iterable[Columns]) -> Iterator[Columns]:
    """Yield partial ``merge_sums`` results, for inputs with too many keys to hold in one task."""
    pending: list[Columns] = []
    n_pending = 0
    for chunk in chunks:
        pending.append(chunk)
        n_pending += len(chunk[0])
        if n_pending >= _RECORDS_PER_MERGE:
            yield _merge(pending)
            pending, n_pending = [], 0
    if pending:
        yield _merge(pending)


def sum_by_key(runs: DataFrame, n_shards: int, schema: str) -> DataFrame:
    """Unpack and aggregate runs into one row per key, summing each value column."""
    return map_shards(
        runs,
        n_shards,
        lambda shard_runs: [merge_sums(columns for _, columns in shard_runs)],
        schema,
    )


def _merge(chunks: list[Columns]) -> Columns:
    keys, *values = map(np.concatenate, zip(*chunks))
    order = keys.argsort(kind="stable")
    starts = run_offsets(keys[order])[:-1]
    return [
        keys[order[starts]],
        *(np.add.reduceat(column[order], starts) for column in values),
    ]
