"""Near-duplicate verification by aligning shingle sequences.

The similarity of two texts is the fraction of alignment columns that are matches, where each
unmatched shingle occupies its own column. This equals the Jaccard similarity of the shingles when
shared passages appear in the same order; reordered passages lower the score.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np

from battedball.llm.order_minhash import label_occurrences

TOLERANCE = 1e-9
_INITIAL_BAND_WIDTH = 16
_MATMUL_BLOCK_COLUMNS = 8192


def count_banded_matches(left: np.ndarray, right: np.ndarray, max_skips: int) -> int:
    """Return the longest common subsequence (LCS) length within a diagonal band.

    The band covers every alignment that skips at most ``max_skips`` items of the shorter sequence.
    Only that band of the dynamic programming table is computed.
    """
    shorter, longer = sorted((left, right), key=len)
    upper_bandwidth = max_skips + len(longer) - len(shorter)
    lcs_lengths = np.zeros(len(longer) + 1, np.int32)
    for row, item in enumerate(shorter):
        start = max(row - max_skips, 0)
        end = min(row + upper_bandwidth + 1, len(longer))
        band = lcs_lengths[start + 1 : end + 1]
        np.maximum(band, lcs_lengths[start:end] + (longer[start:end] == item), out=band)
        np.maximum.accumulate(band, out=band)
    return int(lcs_lengths[-1])


def is_similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Return whether the best alignment reaches ``threshold``, widening the band only as needed."""
    min_matches = math.ceil(
        threshold * (len(left) + len(right)) / (1 + threshold) - TOLERANCE
    )
    # Drop shingles missing from the other text, which never match, then strip the common prefix
    # and suffix, which always match.
    left, right = left[_isin_sorted(right, left)], right[_isin_sorted(left, right)]
    for _ in range(2):
        min_len = min(len(left), len(right))
        prefix_len = int(np.append(left[:min_len] == right[:min_len], False).argmin())
        left = left[prefix_len:][::-1]
        right = right[prefix_len:][::-1]
        min_matches = min_matches - prefix_len

    max_skips = min(len(left), len(right)) - min_matches
    band_width = _INITIAL_BAND_WIDTH
    if max_skips < 0 or min_matches <= 0:
        return min_matches <= 0
    while count_banded_matches(left, right, min(band_width, max_skips)) < min_matches:
        if band_width >= max_skips:
            return False
        band_width *= 4
    return True


def find_spanning_edges(
    texts: Sequence[np.ndarray], component_ids: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield edges between ``component_ids`` that connect similar texts, directly or transitively.

    Two texts are aligned only if they share enough shingles and are not already connected.
    """
    sizes = np.array([len(text) for text in texts])
    shared_counts = _count_shared_shingles(texts, sizes)
    is_candidate = (
        shared_counts * (1 + threshold)
        >= threshold * np.add.outer(sizes, sizes) - TOLERANCE
    )
    component_ids = component_ids.copy()
    for row, text in enumerate(texts):
        unchecked = is_candidate[row, :row]
        while (
            unchecked := unchecked & (component_ids[:row] != component_ids[row])
        ).any():
            candidate = unchecked.argmax()
            unchecked[candidate] = False
            if is_similar(text, texts[candidate], threshold):
                yield component_ids[row], component_ids[candidate]
                component_ids[component_ids == component_ids[row]] = component_ids[
                    candidate
                ]


def _isin_sorted(lookup_values: np.ndarray, items: np.ndarray) -> np.ndarray:
    lookup_values = np.sort(lookup_values)
    return lookup_values.take(lookup_values.searchsorted(items), mode="clip") == items


def _count_shared_shingles(
    texts: Sequence[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Count shared shingles per pair of texts, ignoring order; an upper bound on their matches."""
    labelled_shingles = np.concatenate([label_occurrences(text) for text in texts])
    _, shingle_ids, counts = np.unique(
        labelled_shingles, return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    rows = np.repeat(np.arange(len(texts)), sizes)[is_shared]
    block_ids, columns = np.divmod(
        np.cumsum(counts > 1)[shingle_ids[is_shared]], _MATMUL_BLOCK_COLUMNS
    )
    shared_counts = np.zeros((len(texts), len(texts)))
    for block_id in range(block_ids.max(initial=-1) + 1):
        in_block = block_ids == block_id
        incidence = np.zeros((len(texts), columns[in_block].max() + 1), np.float32)
        incidence[rows[in_block], columns[in_block]] = 1
        shared_counts += incidence @ incidence.T
    return shared_counts
