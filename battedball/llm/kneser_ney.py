"""Numerical routines for an interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998).

A token is represented by a 16-bit ID (its code) and a tail. The most frequent tokens have dedicated
IDs and need no tail, which keeps most records small. For any other token, the ID and tail together
encode its 64-bit hash, so the vocabulary size is unbounded.

The key of a trigram ``u v w`` packs the IDs of ``v, u, w`` from high to low bits. The bigram
``v w`` is packed as ``v, 0, w`` and the unigram ``v`` as ``v, 0, 0``. This sorts each context next
to its backoff context, so each key range can be scored independently. Every key has a row of three
tails in the same order.
"""

import string
import struct
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from battedball.llm import runs
from battedball.llm.text_arrays import (
    hash_strings,
    splitmix64,
    run_offsets,
    segment_sums,
    to_binary,
    to_bytes,
)

TOKEN_BITS = 16
NUM_TOKEN_IDS = 1 << TOKEN_BITS
NUM_COMMON_TOKEN_IDS = 3 * NUM_TOKEN_IDS // 4
TOKEN_MASK = NUM_TOKEN_IDS - 1
BOUNDARY_TOKEN_ID = 0
# Masks over a trigram's ``v, u, w`` that select the tokens of each component.
UNIGRAM = (1, 0, 0)
BIGRAM = (1, 0, 1)
CONTEXT = (1, 1, 0)
TRIGRAM = (1, 1, 1)
# Discounts for counts of 0, 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

_TOKEN_SHIFTS = (2 * TOKEN_BITS, TOKEN_BITS, 0)
_TAIL_HASH_MULTIPLIERS = splitmix64(np.arange(3)).view(np.int64) | 1
_HEADER = struct.Struct("<IB")
# The longest token that can be packed into one 64-bit integer together with its length.
_MAX_SHORT_TOKEN_BYTES = 7
_SLOT_BITS = 18
_SLOT_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SPARE_KEY_BITS = 63 - 3 * TOKEN_BITS
_SPACE, _WORD, _MARK = range(3)
_BYTE_CLASSES = np.full(256, _WORD, np.uint8)
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE
_BYTE_CLASSES[list(string.punctuation.encode())] = _MARK


@dataclass(frozen=True)
class Tokens:
    """Case-sensitive tokens (words and runs of ASCII punctuation) with per-text offsets.

    ``cuts`` holds the segment boundaries in ``data``, and ``solid`` indexes the non-whitespace
    segments, which are the tokens.
    """

    data: np.ndarray
    cuts: np.ndarray
    solid: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        data, text_offsets = to_bytes(texts)
        classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        token_segments = np.flatnonzero(classes[boundaries[:-1]] != _SPACE)
        return cls(
            data,
            boundaries,
            token_segments,
            token_segments.searchsorted(boundaries.searchsorted(text_offsets)),
        )

    def spelled(self, indices: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the bytes of the tokens at the given indices."""
        return to_binary(self.data, self.cuts).take(self.solid[indices])

    def as_numbers(self) -> np.ndarray:
        """Pack each short token's bytes and length into a unique integer; long tokens map to 0."""
        starts = self.cuts[self.solid]
        lengths = np.minimum(
            self.cuts[1:][self.solid] - starts, _MAX_SHORT_TOKEN_BYTES + 1
        ).astype(np.uint8)
        packed = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=1
        )[starts]
        packed <<= 64 - 8 * lengths
        packed |= lengths
        packed *= lengths <= _MAX_SHORT_TOKEN_BYTES
        return packed


@dataclass(frozen=True)
class CommonTokenVocabulary:
    """The distinct tokens that have dedicated IDs."""

    spellings: pa.Array

    def codes(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return IDs and tails: a common token's 1-based index, or a rare token's split hash."""
        packed_vocab, slots = self._short
        packed = tokens.as_numbers()
        token_ids = slots[_hash_to_slots(packed)]
        token_ids *= packed_vocab[token_ids] == packed
        overflow_tokens, overflow_ids = self._others
        miss_indices = np.flatnonzero(token_ids == 0)
        missed_tokens = tokens.spelled(miss_indices)
        token_ids[miss_indices] = resolved_ids = overflow_ids[
            pc.index_in(missed_tokens, overflow_tokens).fill_null(-1).to_numpy()
        ]
        unresolved = np.flatnonzero(resolved_ids == 0)
        tails = np.zeros(len(token_ids), np.int64)
        rare_indices = miss_indices[unresolved]
        hashes = hash_strings(missed_tokens.take(unresolved))
        tails[rare_indices], remainders = np.divmod(
            hashes, np.uint64(NUM_TOKEN_IDS - NUM_COMMON_TOKEN_IDS)
        )
        token_ids[rare_indices] = NUM_COMMON_TOKEN_IDS + remainders
        return token_ids, tails

    @cached_property
    def _short(self) -> tuple[np.ndarray, np.ndarray]:
        """The packed token for each ID, and a hash table holding the first ID for each slot."""
        packed = np.insert(Tokens.of(self.spellings).as_numbers(), 0, 0)
        occupied_slots, token_ids = np.unique(_hash_to_slots(packed), return_index=True)
        slots = np.zeros(1 << _SLOT_BITS, np.uint16)
        slots[occupied_slots] = token_ids
        return packed, slots

    @cached_property
    def _others(self) -> tuple[pa.Array, np.ndarray]:
        """Overflow tokens (too long or in a hash collision), and their IDs plus a 0 sentinel."""
        token_ids = np.setdiff1d(np.arange(1, len(self.spellings) + 1), self._short[1])
        return self.spellings.take(token_ids - 1), np.append(token_ids, 0).astype(
            np.uint16
        )


@dataclass(frozen=True)
class CodedTexts:
    """IDs and tails for every token and end-of-text marker, with per-text offsets.

    Each position ends one trigram, which is assembled on demand.
    """

    codes: np.ndarray
    tails: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocab: CommonTokenVocabulary) -> "CodedTexts":
        tokens = Tokens.of(texts)
        terminated = (
            np.insert(values, tokens.offsets[1:], BOUNDARY_TOKEN_ID)
            for values in vocab.codes(tokens)
        )
        return cls(*terminated, tokens.offsets + np.arange(len(tokens.offsets)))

    def places_after(self, id_mask: np.ndarray) -> np.ndarray:
        """Return the positions of trigrams ``u v w`` where ``id_mask`` selects the ID of ``v``."""
        return np.flatnonzero(np.roll(id_mask[self.codes], 1))

    def keys_at(self, positions: np.ndarray) -> np.ndarray:
        v_ids, u_ids, w_ids = self._in_threes(self.codes, positions)
        return (v_ids.astype(np.int64) << TOKEN_BITS | u_ids) << TOKEN_BITS | w_ids

    def tails_at(self, positions: np.ndarray) -> np.ndarray:
        return np.stack(self._in_threes(self.tails, positions), axis=1)

    def _in_threes(self, values: np.ndarray, positions: np.ndarray) -> list[np.ndarray]:
        v_positions = positions - 1
        u_values = values.take(v_positions - 1, mode="wrap") * (
            self.codes[v_positions] != BOUNDARY_TOKEN_ID
        )
        return [values[v_positions], u_values, values[positions]]


def extract_trigrams(
    texts: pa.Array, vocab: CommonTokenVocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return trigram keys and tails for every token and end-of-text marker, and per-text offsets."""
    encoded = CodedTexts.of(texts, vocab)
    positions = np.arange(len(encoded.codes))
    return encoded.keys_at(positions), encoded.tails_at(positions), encoded.offsets


def bigrams(keys: np.ndarray, tails: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return keys & _build_key_mask(BIGRAM), tails * BIGRAM


def extract_last_tokens(
    keys: np.ndarray, tails: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the last token of each n-gram as a unigram."""
    return (keys & TOKEN_MASK) << 2 * TOKEN_BITS, tails[:, ::-1] * UNIGRAM


def hash_ngrams(
    keys: np.ndarray, tails: np.ndarray, component: tuple = TRIGRAM
) -> np.ndarray:
    """Return a 64-bit hash of each n-gram, or of the given component of it."""
    return splitmix64(keys & _build_key_mask(component)).view(np.int64) + tails @ (
        _TAIL_HASH_MULTIPLIERS * component
    )


def aggregate_ngram_counts(
    keys: np.ndarray, counts: np.ndarray, tails: np.ndarray
) -> runs.Columns:
    """Return the keys, summed counts and tails of the distinct n-grams, sorted by key."""
    hashes = hash_ngrams(keys, tails)
    # Sort once by the key plus as many hash bits as fit; a stable sort merges sorted runs quickly.
    sort_keys = (keys << _SPARE_KEY_BITS) + (hashes >> 64 - _SPARE_KEY_BITS)
    order = sort_keys.argsort(kind="stable")
    sort_keys = sort_keys[order]
    hashes = hashes[order]
    colliding_keys = sort_keys[1:][
        (sort_keys[1:] == sort_keys[:-1]) & (hashes[1:] != hashes[:-1])
    ]
    ties = np.flatnonzero(pd.Index(sort_keys).isin(colliding_keys))
    sorted_ties = ties[np.lexsort((hashes[ties], sort_keys[ties]))]
    order[ties], hashes[ties] = order[sorted_ties], hashes[sorted_ties]
    offsets = run_offsets(hashes)
    distinct_indices = order[offsets[:-1]]
    return [
        keys[distinct_indices],
        segment_sums(counts[order], offsets),
        tails.take(distinct_indices, axis=0),
    ]


def pack(columns: runs.Columns, keys_at: int = 0) -> bytes:
    """Serialize a run whose last column is the tails, storing only the tails of rare tokens."""
    *base_columns, tails = columns
    packed_base = runs.pack(base_columns)
    rare_tails = tails.take(_find_tail_positions(base_columns[keys_at]))
    # The first column is delta-encoded, which would inflate hashes, so put zeros there instead.
    return (
        _HEADER.pack(len(packed_base), keys_at)
        + packed_base
        + runs.pack([np.zeros_like(rare_tails), rare_tails])
    )


def unpack(run: bytes) -> runs.Columns:
    size, keys_at = _HEADER.unpack_from(run)
    base_columns = runs.unpack(run[_HEADER.size : _HEADER.size + size])
    tails = np.zeros((len(base_columns[0]), 3), np.int64)
    tails.put(
        _find_tail_positions(base_columns[keys_at]),
        runs.unpack(run[_HEADER.size + size :])[1],
    )
    return [*base_columns, tails]


def summary(counts: np.ndarray) -> np.ndarray:
    """Return the count-of-counts for 1 to 4, followed by the number of counts and their sum."""
    count_of_counts = np.bincount(np.minimum(counts, 5), minlength=5)[1:5]
    return np.append(count_of_counts, [len(counts), counts.sum()])


def estimate_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the count-of-counts for 1 to 4."""
    if np.all(count_of_counts > 0):
        count = np.arange(1, 4)
        scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
        discounts = (
            count - (count + 1) * scale * count_of_counts[1:] / count_of_counts[:-1]
        )
        if np.all(discounts > 0):
            return np.append(0.0, discounts)
    return np.array(FALLBACK_DISCOUNTS)


@dataclass(frozen=True)
class Order:
    """Discounted probabilities (``kept``) and backoff weights (``passed_on``) for one n-gram order.

    The last entry of each array is the default for unseen n-grams or contexts.
    """

    ngrams: pd.Index
    kept: np.ndarray
    contexts: pd.Index
    passed_on: np.ndarray

    @classmethod
    def of(
        cls,
        contexts: np.ndarray,
        ngrams: np.ndarray,
        counts: np.ndarray,
        discounts: np.ndarray,
    ) -> "Order":
        """Build from distinct n-gram hashes, which must include every n-gram of each context."""
        context_ids, distinct_contexts = pd.factorize(contexts)
        ngram_discounts = discounts[np.minimum(counts, 3)]
        context_totals = np.bincount(context_ids, counts)
        return cls(
            pd.Index(ngrams),
            np.append((counts - ngram_discounts) / context_totals[context_ids], 0.0),
            pd.Index(distinct_contexts),
            np.append(np.bincount(context_ids, ngram_discounts) / context_totals, 1.0),
        )

    def interpolate(
        self, contexts: np.ndarray, ngrams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Return each n-gram's conditional probability, interpolated with the lower order."""
        backoff_weights = self.passed_on[self.contexts.get_indexer(contexts)]
        return (
            self.kept[self.ngrams.get_indexer(ngrams)]
            + backoff_weights * lower_order_probs
        )


def unigram_probabilities(counts: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Compute unigram probabilities from continuation counts, which are 0 for unseen tokens.

    ``whole`` is the ``summary`` of all unigrams. The discounted mass is spread uniformly over the
    known tokens plus one unknown token, or over ``NUM_TOKEN_IDS`` if that is larger, so that
    out-of-vocabulary words get a low probability even in a small model.
    """
    singletons, doubletons, _, _, vocab_size, total = whole
    uniform_prob = 1 / max(vocab_size + 1, NUM_TOKEN_IDS)
    if not total:
        return np.full(len(counts), uniform_prob)
    discounts = estimate_discounts(whole[:4])
    discounted_mass = discounts[1:] @ [
        singletons,
        doubletons,
        vocab_size - singletons - doubletons,
    ]
    return (
        counts - discounts[np.minimum(counts, 3)] + discounted_mass * uniform_prob
    ) / total


def _build_key_mask(component: tuple) -> int:
    return sum(
        TOKEN_MASK << shift for shift, used in zip(_TOKEN_SHIFTS, component) if used
    )


def _find_tail_positions(keys: np.ndarray) -> np.ndarray:
    has_tail = [
        keys >> shift & TOKEN_MASK >= NUM_COMMON_TOKEN_IDS for shift in _TOKEN_SHIFTS
    ]
    return np.flatnonzero(np.stack(has_tail, axis=1))


def _hash_to_slots(numbers: np.ndarray) -> np.ndarray:
    slots = numbers.byteswap()
    slots *= _SLOT_FACTOR
    slots >>= 64 - _SLOT_BITS
    return slots.view(np.int64)
