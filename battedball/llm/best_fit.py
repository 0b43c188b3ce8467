"""Best-fit decreasing bin packing over a histogram of chunk lengths.

Chunks of equal length are interchangeable, as are open sequences with equal free space. Placing
them in bulk gives the same packing as placing them one at a time, with time and memory that depend
only on the context window size.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assignment of equal-length chunks with ranks in ``[first_rank, end_rank)`` to sequences.

    Consecutive sequences starting at ``first_sequence`` each receive ``per_sequence`` chunks,
    beginning at offset ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class FreeSpaceIndex:
    """Ranges of sequence IDs keyed by free space, with a segment tree for best-fit lookups."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, sequences: range) -> None:
        if free_space and sequences:
            self._by_room[free_space].append(sequences)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best fit for ``length`` as ``(free_space, sequences)``; None if nothing fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        sequences = self._by_room[free_space].pop()
        self._update(free_space)
        return free_space, sequences

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._by_room[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def best_fit_decreasing(counts: Mapping[int, int], window: int) -> Iterator[Placement]:
    """Pack ``counts[length]`` chunks of each length, longest first, into best-fitting sequences.

    Each length adds at most three ranges of sequences, and a sequence holds fewer than
    ``sqrt(2 * window)`` distinct lengths, so there are fewer than ``5 * window ** 1.5`` placements.
    """
    index, num_sequences = FreeSpaceIndex(window), 0
    for length, count in sorted(counts.items(), reverse=True):
        num_placed = 0
        while remaining := count - num_placed:
            if best_fit := index.take_tightest(length):
                free_space, sequences = best_fit
            else:
                free_space = window
                sequences = range(
                    num_sequences,
                    num_sequences + max(1, remaining // (window // length)),
                )
                num_sequences = sequences.stop
            per_sequence = min(free_space // length, remaining)
            filled = sequences[: remaining // per_sequence]
            end_rank = num_placed + per_sequence * len(filled)
            yield Placement(
                length,
                num_placed,
                end_rank,
                filled.start,
                per_sequence,
                window - free_space,
            )
            index.add(free_space, sequences[len(filled) :])
            index.add(free_space - per_sequence * length, filled)
            num_placed = end_rank
