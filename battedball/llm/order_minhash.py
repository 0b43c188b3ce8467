"""Order MinHash (Marçais et al., 2019) over word shingles.

Each shingle is labeled with its occurrence index, so repeated shingles count separately. Each hash
function selects the k shingles with the smallest hashes and combines them in text order to form a
signature. Two texts share a signature only if they contain those shingles in the same order.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from battedball.llm.text_arrays import (
    hash_strings,
    splitmix64,
    positions_in_segments,
    run_offsets,
    split_words,
)

WORD_HASH_DTYPE = np.dtype("<u4")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_MATRIX_ELEMENTS = 2**22


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return an array of lowercased word hashes for each text."""
    words = split_words(texts)
    hashes = hash_strings(pc.utf8_lower(words.distinct)).astype(WORD_HASH_DTYPE)
    return np.split(hashes[words.codes], words.offsets[1:-1])


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Make a text's shingles unique by rehashing each repeat with its occurrence index."""
    offsets = run_offsets(np.sort(shingles))
    if len(offsets) > len(shingles):
        return shingles
    occurrence_idx = np.empty(len(shingles), np.uint64)
    occurrence_idx[shingles.argsort(kind="stable")] = positions_in_segments(offsets)
    return np.where(occurrence_idx > 0, splitmix64(shingles + occurrence_idx), shingles)


@dataclass(frozen=True)
class OrderMinHash:
    """Computes signatures that collide with probability about ``s ** picks`` at similarity ``s``.

    With the defaults, the false negative rate at similarity 0.8 is about 3 in 100,000.
    """

    shingle_words: int = 5
    picks: int = 4
    signatures: int = 20

    def shingles(self, word_hashes: np.ndarray) -> np.ndarray:
        """Hash each word n-gram in order. A shorter or empty text produces a single shingle."""
        hashes = np.zeros(max(len(word_hashes) - self.shingle_words + 1, 1), np.uint64)
        for offset in range(min(self.shingle_words, len(word_hashes))):
            hashes += word_hashes[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return splitmix64(hashes)

    def sign(self, shingles: np.ndarray) -> np.ndarray:
        labeled = label_occurrences(shingles)
        k = min(self.picks, len(labeled))
        batch_size = max(_MAX_MATRIX_ELEMENTS // len(labeled), 1)
        positions = np.empty((self.signatures, k), np.intp)
        for start in range(0, self.signatures, batch_size):
            hashes = np.outer(self._multipliers[start : start + batch_size], labeled)
            positions[start : start + batch_size] = hashes.argpartition(k - 1, axis=1)[
                :, :k
            ]
        signatures = self._multipliers
        for selected in labeled[np.sort(positions, axis=1)].T:
            signatures = signatures * _HASH_MULTIPLIER + selected
        return signatures.view(np.int64)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return splitmix64(np.arange(self.signatures)) | np.uint64(1)
