"""Tokenize texts with a per-worker cache that avoids re-encoding repeated words."""

import itertools
import os
from collections.abc import Callable, Sequence
from functools import cache, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from battedball.llm.text_arrays import lengths_to_offsets, to_binary, to_bytes

BatchEncodeFn = Callable[[list[str]], Sequence[Sequence[int]]]

TOKEN_ID_DTYPE = np.dtype("<u4")
ENCODING_SLICE_BYTES = 4 * 2**20
MAX_CACHE_BYTES = 48 * 2**20
_WORDS_PER_CALL = 4096
_PROBE_TEXT = "It's a  test,\n\n of 12 words... ÉTÉ x.y\t(naïve!) 漢字 \u00a0 e\u0301 don't \r\n end. "


def vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file's contents so that executors do not need access to the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class WordEncoder:
    """Splits texts at boundaries that no token can span and caches each word's token ids.

    Texts are split before whitespace that ends a word, and between a letter and a punctuation mark.
    If splitting changes the encoding of a probe text, whole texts are encoded instead.
    """

    def __init__(self, encode_batch: BatchEncodeFn):
        self._encode_all = encode_batch
        self._words = self._ids = pa.array([], pa.large_binary())
        data, offsets = to_bytes(pa.array([_PROBE_TEXT]))
        split_ids = self._encode(to_binary(data, _word_offsets(data, offsets)))
        unsplit_ids = self._encode(to_binary(data, offsets))
        self._may_cut = np.array_equal(to_bytes(split_ids)[0], to_bytes(unsplit_ids)[0])

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending ``end_id`` to each text if given."""
        data, offsets = to_bytes(texts)
        boundaries = (
            _word_offsets(data, offsets) if self._may_cut else np.unique(offsets)
        )
        words = to_binary(data, boundaries).dictionary_encode()
        id_bytes, word_offsets = to_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        token_ids = id_bytes.view(TOKEN_ID_DTYPE)
        token_offsets = (
            word_offsets[np.searchsorted(boundaries, offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        if end_id is None:
            return token_ids, token_offsets
        return np.insert(
            token_ids, token_offsets[1:], end_id
        ), token_offsets + np.arange(len(token_offsets))

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._words = self._ids = pa.array([], pa.large_binary())
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        self._ids = pa.concat_arrays([self._ids, self._encode(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)

    def _encode(self, words: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.large_binary())]
        for start in range(0, len(words), _WORDS_PER_CALL):
            strings = (
                words.slice(start, _WORDS_PER_CALL).cast(pa.large_string()).to_pylist()
            )
            encoded = self._encode_all(strings)
            token_ids = np.fromiter(
                itertools.chain.from_iterable(encoded), TOKEN_ID_DTYPE
            )
            chunks.append(
                to_binary(
                    token_ids,
                    lengths_to_offsets(np.fromiter(map(len, encoded), np.int64)),
                )
            )
        return pa.concat_arrays(chunks)


@lru_cache(maxsize=1)
def library_encoder(tokenizer_json: str) -> WordEncoder:
    """Return this worker's cached encoder for a ``tokenizers`` JSON definition.

    No special tokens are added, and special-token strings in the input are encoded as plain text.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def encode_batch(strings: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]

    return WordEncoder(encode_batch)


@cache
def _build_boundary_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the boundary strength and threshold lookup tables used to split words.

    Strengths are indexed by the two preceding bytes (``256 * first + second``) and thresholds by
    the following byte. A split is safe where the strength is at least the threshold.
    """
    ambiguous, non_space, letter, never_split = range(4)
    strengths = np.full((256, 256), non_space, np.uint8)
    for character in map(chr, range(ord("\u3000") + 1)):
        if character.isspace() or character.lower().isalpha() and character < "\u0800":
            *prefix, last_byte = character.encode()[-2:]
            strengths[prefix or slice(None), last_byte] = (
                ambiguous if character.isspace() else letter
            )
    thresholds = np.full(256, never_split, np.uint8)
    thresholds[list(b" \t\r\n")] = non_space
    thresholds[list(b'!"#$%&()*,./:;?@[]{|}')] = letter
    return strengths.ravel(), thresholds


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    strengths, thresholds = _build_boundary_tables()
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = strengths.take(
        data[:-2].astype(np.uint16) << 8 | data[1:-1]
    ) >= thresholds.take(data[2:])
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
