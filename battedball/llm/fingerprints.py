"""Document fingerprints based on closed syncmers (Edgar, 2021).

A k-mer (``k`` consecutive characters) is an anchor if its minimum-hash s-mer is its first or last.
Selection depends only on the k-mer itself, so a passage has the same anchors wherever it occurs,
and consecutive anchors are at most ``k - s`` characters apart. A fingerprint is the base64 encoding
of each anchor's delta-encoded position and hash.

Short texts can be very similar without sharing an anchor. Their fingerprints therefore also include
fine-grained, three-character anchors after a dot, which are used when both texts are short.
"""

import base64
import itertools
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from battedball.llm import tasks
from battedball.llm.text_arrays import (
    hash_strings,
    lengths_to_offsets,
    offsets_to_segment_ids,
    positions_in_segments,
    run_offsets,
    to_code_points,
)

_RECORD_DTYPE = np.dtype([("gap", "u1"), ("hash", "<u4")])
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_BYTES = 2**18
_FINE_K = 3


@dataclass(frozen=True)
class Anchors:
    """Anchors for a batch of texts: code point positions, hashes and per-text offsets."""

    positions: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray
    fine: "Anchors | None" = None

    @classmethod
    def parse(cls, fingerprints: Sequence[str]) -> "Anchors":
        parts = [
            fp.partition("." if isinstance(fp, str) else b".") for fp in fingerprints
        ]
        coarse, fine = (cls._decode([fields[i] for fields in parts]) for i in (0, 2))
        return replace(coarse, fine=fine)

    def fingerprints(self) -> list[bytes]:
        encoded_pairs = itertools.zip_longest(
            self._encode(), self.fine._encode() if self.fine else []
        )
        return [
            coarse + b"." + fine if fine else coarse for coarse, fine in encoded_pairs
        ]

    def comparable_to(self, other: "Anchors") -> "Anchors":
        """Select fine anchors for rows where both sides have them, and coarse anchors otherwise."""
        if not (self.fine and other.fine):
            return self
        use_fine = (np.diff(self.fine.offsets) > 0) & (np.diff(other.fine.offsets) > 0)
        if not use_fine.any():
            return self
        starts = np.where(
            use_fine, self.fine.offsets[:-1] + len(self.hashes), self.offsets[:-1]
        )
        offsets = lengths_to_offsets(
            np.where(use_fine, np.diff(self.fine.offsets), np.diff(self.offsets))
        )
        indices = starts[offsets_to_segment_ids(offsets)] + positions_in_segments(
            offsets
        )
        positions = np.append(self.positions, self.fine.positions)[indices]
        return Anchors(
            positions, np.append(self.hashes, self.fine.hashes)[indices], offsets
        )

    @classmethod
    def _decode(cls, fingerprints: Sequence[str]) -> "Anchors":
        packed = [base64.b64decode(fingerprint) for fingerprint in fingerprints]
        offsets = lengths_to_offsets(
            [len(blob) // _RECORD_DTYPE.itemsize for blob in packed]
        )
        records = np.frombuffer(b"".join(packed), _RECORD_DTYPE)
        gap_cumsum = lengths_to_offsets(records["gap"])
        return cls(
            gap_cumsum[1:] - gap_cumsum[offsets[offsets_to_segment_ids(offsets)]],
            records["hash"],
            offsets,
        )

    def _encode(self) -> list[bytes]:
        gaps = np.diff(self.positions, prepend=0)
        first_indices = self.offsets[:-1][np.diff(self.offsets) > 0]
        gaps[first_indices] = self.positions[first_indices]
        records = np.empty(len(gaps), _RECORD_DTYPE)
        records["gap"], records["hash"] = gaps, self.hashes
        packed = records.tobytes()
        byte_offsets = (self.offsets * _RECORD_DTYPE.itemsize).tolist()
        return [
            base64.b64encode(packed[start:end])
            for start, end in itertools.pairwise(byte_offsets)
        ]

    def matches(self, other: "Anchors") -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching anchors in ``self`` and ``other``, compared row by row.

        The n-th occurrence of a hash is paired with the n-th in the other text. A pair is kept if
        its position shift is zero or equals that of an adjacent pair, which filters out isolated
        phrase matches.
        """
        (keys, order), (other_keys, other_order) = self._by_hash, other._by_hash
        candidates = other_keys.searchsorted(keys) + positions_in_segments(
            run_offsets(keys)
        )
        is_match = (
            np.append(other_keys, -1)[np.minimum(candidates, len(other_keys))] == keys
        )
        other_indices = np.full(len(keys), -1)
        other_indices[order[is_match]] = other_order[candidates[is_match]]
        indices = np.flatnonzero(other_indices >= 0)
        shifts = other.positions[other_indices[indices]] - self.positions[indices]
        same_shift = (np.diff(shifts) == 0) & (np.diff(self._owners[indices]) == 0)
        is_aligned = shifts == 0
        is_aligned[1:] |= same_shift
        is_aligned[:-1] |= same_shift
        return indices[is_aligned], other_indices[indices[is_aligned]]

    def likeness(self, other: "Anchors") -> np.ndarray:
        """Return each text pair's similarity: the fraction of comparable anchors that match."""
        anchors = self.comparable_to(other)
        other = other.comparable_to(self)
        anchor_counts = np.diff(anchors.offsets) + np.diff(other.offsets)
        match_counts = np.bincount(
            anchors._owners[anchors.matches(other)[0]], minlength=len(anchor_counts)
        )
        return 2 * match_counts / np.maximum(anchor_counts, 1)

    @cached_property
    def _owners(self) -> np.ndarray:
        return offsets_to_segment_ids(self.offsets)

    @cached_property
    def _by_hash(self) -> tuple[np.ndarray, np.ndarray]:
        keys = self._owners << 32 | self.hashes
        order = keys.argsort(kind="stable")
        return keys[order], order


@dataclass(frozen=True)
class SyncmerFingerprinter:
    """Selects closed syncmers as anchors, at about one in every ``(k - s + 1) / 2`` positions."""

    k: int = 24
    s: int = 4

    def __post_init__(self) -> None:
        if not (self.s > 0 and 0 < self.k - self.s <= 255):
            raise ValueError("s must be positive and from 1 to 255 less than k")

    def anchors(self, texts: pa.Array) -> Anchors:
        """Compute each text's anchors, adding fine ones if half of it is too short to guarantee one."""
        guarantee_length = 2 * self.k - self.s - 1
        short_indices = np.flatnonzero(
            pc.utf8_length(texts).to_numpy() < 2 * guarantee_length
        )
        k = min(self.k, _FINE_K)
        fine = SyncmerFingerprinter(k, k - 1)._closed(texts.take(short_indices))
        offsets = fine.offsets[short_indices.searchsorted(np.arange(len(texts) + 1))]
        return replace(self._closed(texts), fine=replace(fine, offsets=offsets))

    def _closed(self, texts: pa.Array) -> Anchors:
        """Find each text's closed syncmers, falling back to a whole-text hash if it has none."""
        code_points, text_offsets = to_code_points(texts)
        size = len(code_points)
        last_smer = self.k - self.s
        padded = np.append(code_points, np.zeros(self.k, np.uint32))
        smer_hashes = _hash_columns(
            [padded[i : i + size + last_smer] for i in range(self.s)]
        )
        min_hashes = _sliding_minimum(smer_hashes, last_smer + 1)
        positions = np.flatnonzero(
            (min_hashes == smer_hashes[:size]) | (min_hashes == smer_hashes[last_smer:])
        )
        text_ids = offsets_to_segment_ids(positions.searchsorted(text_offsets))
        in_bounds = positions + self.k <= text_offsets[text_ids + 1]
        positions, text_ids = positions[in_bounds], text_ids[in_bounds]
        hashes = _hash_columns(
            [
                smer_hashes[positions + i]
                for i in [*range(0, last_smer, self.s), last_smer]
            ]
        )

        counts = np.bincount(text_ids, minlength=len(texts))
        unanchored_ids = np.flatnonzero(counts == 0)
        insert_indices = lengths_to_offsets(counts)[unanchored_ids]
        return Anchors(
            np.insert(positions - text_offsets[text_ids], insert_indices, 0),
            np.insert(
                hashes,
                insert_indices,
                hash_strings(texts.take(unanchored_ids)).astype(np.uint32),
            ),
            lengths_to_offsets(np.maximum(counts, 1)),
        )


def fingerprint_documents(
    docs: DataFrame,
    compare_with: Sequence[str] = (),
    syncmers: SyncmerFingerprinter = SyncmerFingerprinter(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute a ``fingerprint`` of each row's full ``text``, treating null as empty.

    Each text column ``x`` in ``compare_with`` adds ``x_fingerprint`` and ``near_x``, its similarity
    to ``text`` from 0 to 1. Equal texts, even empty ones, have equal fingerprints and similarity 1.
    """

    def fingerprint_batch(texts: pa.Array, *other_texts: pa.Array) -> list:
        anchors = syncmers.anchors(texts)
        columns = [anchors.fingerprints()]
        for other_anchors in map(syncmers.anchors, other_texts):
            columns += [other_anchors.fingerprints(), anchors.likeness(other_anchors)]
        return columns

    comparison_fields = [
        f"`{name}_fingerprint` STRING, `near_{name}` DOUBLE" for name in compare_with
    ]
    result_schema = ", ".join(["fingerprint STRING", *comparison_fields])
    text_cols = [tasks.sanitize_text(name) for name in ("text", *compare_with)]
    return tasks.map_rows(
        docs, text_cols, fingerprint_batch, result_schema, keep, _SLICE_BYTES
    )


def match_fingerprints(
    pairs: DataFrame, left_col: str, right_col: str, keep: Sequence[str]
) -> DataFrame:
    """Compare two columns of stored fingerprints without reading the original texts.

    Adds the similarity score ``likeness``, plus ``left_positions`` and ``right_positions``, the
    start positions of the matching anchors in each text. A null fingerprint matches nothing.
    """

    def match_batch(*columns: pa.Array) -> list:
        left, right = (Anchors.parse(column.to_pylist()) for column in columns)
        left, right = left.comparable_to(right), right.comparable_to(left)
        left_indices, right_indices = left.matches(right)
        offsets = left_indices.searchsorted(left.offsets)
        positions = (left.positions[left_indices], right.positions[right_indices])
        return [
            left.likeness(right),
            *(pa.ListArray.from_arrays(offsets, values) for values in positions),
        ]

    result_schema = (
        "likeness DOUBLE, left_positions ARRAY<BIGINT>, right_positions ARRAY<BIGINT>"
    )
    return tasks.map_rows(
        pairs,
        [tasks.sanitize_text(left_col), tasks.sanitize_text(right_col)],
        match_batch,
        result_schema,
        keep,
    )


def _hash_columns(columns: Sequence[np.ndarray]) -> np.ndarray:
    hashes = np.ones(len(columns[0]), np.uint32)
    for column in columns:
        hashes += column
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 15
    return hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
