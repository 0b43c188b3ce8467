"""Byte-level BPE for DataFrames, encoding with a transducer and decoding with a stream decoder.

Vocabularies are ``.tiktoken`` rank files. There are no special tokens. No shuffle is needed, and
every input row, including duplicates, produces one output row.
"""

import itertools
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from battedball.llm import tasks
from battedball.llm.bpe_machines import (
    StreamDecoder,
    Transducer,
    parse_ranks,
    build_decode_table,
)
from battedball.llm.tokenizing import (
    ENCODING_SLICE_BYTES,
    WordEncoder,
    broadcast_vocabulary,
)

# Pre-tokenization: contractions, words, numbers, symbols and whitespace are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_DECODE_CHUNK_SIZE = 4096


class BpeCodec:
    """BPE encoder and decoder for one vocabulary, operating on Arrow arrays."""

    def __init__(self, vocab_text: str):
        ranks = parse_ranks(vocab_text)
        self._transducer = Transducer(ranks)
        self._spellings = build_decode_table(ranks)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._words = WordEncoder(
            lambda words: [self._encode_word(word) for word in words]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = self._words.encode(texts)
        return pa.ListArray.from_arrays(offsets, ids.view(np.int32))

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.values.fill_null(-1).to_numpy()
        decoder = StreamDecoder(self._spellings)
        texts = []
        for start, end in itertools.pairwise(id_lists.offsets.to_pylist()):
            chunk_offsets = range(start, end, _DECODE_CHUNK_SIZE)
            parts = [
                decoder.feed(ids[offset : min(offset + _DECODE_CHUNK_SIZE, end)])
                for offset in chunk_offsets
            ]
            texts.append("".join(parts) + decoder.finish())
        return texts

    def _encode_word(self, word: str) -> list[int]:
        encode = self._transducer.encode
        return [
            token for piece in self._split(word) for token in encode(piece.encode())
        ]


@lru_cache(maxsize=1)
def worker_codec(vocab_text: str) -> BpeCodec:
    """Return this Python worker's codec, reusing its transducer and word cache across tasks."""
    return BpeCodec(vocab_text)


def encode_texts(
    docs_df: DataFrame, ranks_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode each row's full ``text`` as ``token_ids``; null or empty text produces no tokens."""
    vocab_broadcast = broadcast_vocabulary(docs_df.sparkSession, ranks_path)

    def encode(texts: pa.Array) -> list:
        return [worker_codec(vocab_broadcast.value).encode(texts)]

    output_schema = "token_ids ARRAY<INT>"
    return tasks.map_rows(
        docs_df,
        [tasks.sanitize_text()],
        encode,
        output_schema,
        keep,
        ENCODING_SLICE_BYTES,
    )


def decode_ids(
    tokens_df: DataFrame, ranks_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``token_ids`` into ``decoded``; a null array decodes to an empty string.

    Null IDs, unknown IDs and invalid UTF-8 bytes are each replaced with U+FFFD.
    """
    vocab_broadcast = broadcast_vocabulary(tokens_df.sparkSession, ranks_path)

    def decode(id_lists: pa.ListArray) -> list:
        return [worker_codec(vocab_broadcast.value).decode(id_lists)]

    token_ids_col = F.coalesce(F.col("token_ids").cast("array<int>"), F.array())
    return tasks.map_rows(tokens_df, [token_ids_col], decode, "decoded STRING", keep)


def round_trip_texts(
    docs_df: DataFrame, ranks_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode and decode each text in one Python worker, for checking that encoding is lossless."""
    vocab_broadcast = broadcast_vocabulary(docs_df.sparkSession, ranks_path)

    def encode_and_decode(texts: pa.Array) -> list:
        codec = worker_codec(vocab_broadcast.value)
        id_lists = codec.encode(texts)
        return [id_lists, codec.decode(id_lists)]

    output_schema = "token_ids ARRAY<INT>, decoded STRING"
    input_cols = [tasks.sanitize_text()]
    return tasks.map_rows(
        docs_df,
        input_cols,
        encode_and_decode,
        output_schema,
        keep,
        ENCODING_SLICE_BYTES,
    )
