"""Ragged-array helpers for text batches: one flat values array plus each text's start offset."""

import sys
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Words(NamedTuple):
    """Dictionary-encoded words; text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment; empty segments sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def positions_in_segments(offsets: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array that has no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the buffer of ``values`` as an Arrow binary array with one element per segment."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, _ = to_bytes(texts)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


@cache
def all_characters() -> np.ndarray:
    """Return all Unicode characters indexed by code point, for building lookup tables."""
    return np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")


def split_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word is processed once."""
    parts = pc.ascii_split_whitespace(texts)
    non_empty = pc.greater(pc.binary_length(parts.values), 0)
    encoded = parts.values.filter(non_empty).dictionary_encode()
    word_counts = segment_sums(
        non_empty.to_numpy(zero_copy_only=False), parts.offsets.to_numpy()
    )
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy().astype(np.intp),
        lengths_to_offsets(word_counts),
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string to 64 bits by summing the hashes of its (position, byte) pairs."""
    data, offsets = to_bytes(strings)
    return splitmix64(
        segment_sums(
            splitmix64(positions_in_segments(offsets) << 8 | data).view(np.int64),
            offsets,
        )
    )
