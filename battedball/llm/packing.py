"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

``chunk_documents`` splits documents into pieces, ``pack_pieces`` assigns each a sequence and
offset, and ``assemble_sequences`` concatenates them. Packing is global rather than per partition:
the plan is computed from the length histogram, and each piece is assigned by its rank among pieces
of the same length. Token ids are stored as binary values of little-endian unsigned 32-bit integers.
"""

import itertools
import math
from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from battedball.llm import tasks
from battedball.llm.best_fit import Placement, best_fit_decreasing
from battedball.llm.text_arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    positions_in_segments,
    to_binary,
)
from battedball.llm.tokenizing import (
    ENCODING_SLICE_BYTES,
    TOKEN_ID_DTYPE,
    broadcast_vocabulary,
    library_encoder,
)
from battedball.sources.tables import create_local_dataframe

CONTEXT_WINDOW = 1024
_GROUPS_PER_PARTITION = 4
_PIECES_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
)


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the ids into full windows and a remainder.

    Returns ``doc_id, start, length, doc_tokens, ids`` per piece. A null or empty text produces one
    piece containing only ``eos_id``. Every row is chunked, even if its id is duplicated or null.
    """
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def chunk_partition(batches: tasks.Batches) -> Iterator[list]:
        for batch in tasks.slice_batches(batches, "text", ENCODING_SLICE_BYTES):
            token_ids, doc_offsets = library_encoder(vocab_broadcast.value).encode(
                batch["text"], eos_id
            )
            doc_lengths = np.diff(doc_offsets)
            piece_offsets = lengths_to_offsets(-(-doc_lengths // window))
            doc_indices = offsets_to_segment_ids(piece_offsets)
            starts = positions_in_segments(piece_offsets) * window
            boundaries = np.append(doc_offsets[doc_indices] + starts, len(token_ids))
            doc_ids = batch["doc_id"].take(doc_indices)
            yield [
                doc_ids,
                starts,
                np.diff(boundaries),
                doc_lengths[doc_indices],
                to_binary(token_ids, boundaries),
            ]

    return tasks.map_batches(
        docs.select("doc_id", tasks.sanitize_text().alias("text")),
        chunk_partition,
        _PIECES_SCHEMA,
    )


def pack_pieces(pieces: DataFrame, window: int = CONTEXT_WINDOW) -> DataFrame:
    """Add ``sequence_id`` (contiguous from 0) and ``offset`` to rows with a ``length`` column.

    All other columns are passed through, so drop unneeded ones first. Pieces of equal length are
    ordered by row hash, which mixes sources and is independent of partitioning. Duplicate rows are
    each packed separately. Raises ``ValueError`` if a length is null or outside 1 to ``window``.
    """
    payload = pieces.drop("sequence_id", "offset")
    hashed = payload.select(
        "length", F.xxhash64("*").alias("order"), F.struct("*").alias("piece")
    )
    hashed = tasks.materialize(hashed, "pieces")
    valid_length = F.when(F.col("length").between(1, window), F.col("length"))
    length_counts = dict(hashed.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces do not have a length from 1 to {window}"
        )

    plan = create_local_dataframe(
        pieces.sparkSession,
        (
            placement._asdict()
            for placement in best_fit_decreasing(length_counts, window)
        ),
        ", ".join(f"{name} BIGINT" for name in Placement._fields),
    )
    joined = _rank_by_length(hashed, length_counts).join(F.broadcast(plan), "length")
    return joined.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Return ``sequence_id, n_tokens, pieces, ids`` per sequence, padding ``ids`` to ``window``."""
    piece = F.struct("offset", "doc_id", "start", "length", "ids")
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.transform("pieces", lambda x: x.dropFields("ids")).alias("pieces"),
        F.rpad(token_ids, window * TOKEN_ID_DTYPE.itemsize, padding).alias("ids"),
    )


def _rank_by_length(df: DataFrame, length_counts: Mapping[int, int]) -> DataFrame:
    """Rank rows from 0 within each length, splitting skewed lengths into ranges of ``order``.

    The number of ranges is at most the number of distinct lengths plus a few per shuffle partition.
    """
    spark = df.sparkSession
    rows_per_range = sum(length_counts.values()) / (
        _GROUPS_PER_PARTITION * tasks.get_shuffle_partitions(spark)
    )
    splits = (
        {"length": length, "ranges": math.ceil(count / rows_per_range)}
        for length, count in length_counts.items()
    )
    splits = create_local_dataframe(spark, splits, "length BIGINT, ranges BIGINT")
    range_id_expr = F.shiftright(
        F.shiftrightunsigned("order", 32) * F.col("ranges"), 32
    )
    df = df.join(F.broadcast(splits), "length").withColumn("range", range_id_expr)

    rank_offsets = []
    range_sizes = sorted(df.groupBy("length", "range").count().collect())
    for length, ranges in itertools.groupby(range_sizes, key=lambda row: row.length):
        cumulative_count = 0
        for _, range_id, count in ranges:
            rank_offsets.append(
                {"length": length, "range": range_id, "before": cumulative_count}
            )
            cumulative_count += count
    rank_offsets = create_local_dataframe(
        spark, rank_offsets, "length BIGINT, range BIGINT, before BIGINT"
    )
    rank_in_range = F.row_number().over(
        Window.partitionBy("length", "range").orderBy("order")
    )
    ranked = df.join(F.broadcast(rank_offsets), ["length", "range"])
    return ranked.withColumn("rank", F.col("before") + rank_in_range - 1)
