"""State machines for byte-level BPE: encoding bytes to tokens and decoding tokens to text.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair re-encodes to
itself (Berglund, Martens and van der Merwe, 2024). A transducer can therefore guess token
boundaries and validate adjacent pairs. Once determinised, its state is the set of viable candidate
tokenizations, and it emits their common prefix. A fixed merge list bounds the lookahead needed.
"""

import base64
import os
from collections.abc import Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa

from battedball.llm.text_arrays import to_bytes

Tokens = tuple[int, ...]
# A candidate tokenization: completed tokens not yet emitted, and the bytes of the partial token.
Guess = tuple[Tokens, bytes]

MAX_TRANSITIONS = 150_000
_START_STATE = 0


def parse_ranks(contents: str) -> dict[bytes, int]:
    """Parse a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    pairs = (line.split() for line in contents.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    return ranks


class Transducer:
    """Single-pass BPE encoder that builds and caches its states and transitions lazily.

    The cache is cleared between inputs once it exceeds ``max_transitions``.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ):
        self._ranks = ranks
        self._spellings = {rank: token for token, rank in ranks.items()}
        self._unfinished = {
            token[:end] for token in ranks for end in range(1, len(token))
        }
        self._stay_apart = lru_cache(maxsize=max_transitions)(self._merges_give)
        self._max_transitions = max_transitions
        self._forget()

    def encode(self, piece: bytes) -> list[int]:
        """Encode one piece as token IDs. A piece in the vocabulary maps directly to its ID."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        if len(self._transitions) > self._max_transitions:
            self._forget()
        state = _START_STATE
        tokens = []
        get_transition = self._transitions.get
        for byte in piece:
            state, emitted = get_transition(state << 8 | byte) or self.step(state, byte)
            tokens += emitted
        tokens += self.held_back(state)
        return tokens

    def step(self, state: int, byte: int) -> tuple[int, Tokens]:
        """Build and cache the transition on ``byte``; return the next state and tokens to emit."""
        next_byte = bytes([byte])
        extended = [
            (tokens, partial + next_byte) for tokens, partial in self._guesses[state]
        ]
        viable = [
            candidate for candidate in extended if candidate[1] in self._unfinished
        ]
        viable.append(next(filter(None, map(self._end_token, extended))))
        emitted = os.path.commonprefix([tokens for tokens, _ in viable])
        candidates = tuple(
            (tokens[len(emitted) :], partial) for tokens, partial in viable
        )
        next_state = self._states.setdefault(candidates, len(self._guesses))
        if next_state == len(self._guesses):
            self._guesses.append(candidates)
        transition = self._transitions[state << 8 | byte] = (next_state, emitted)
        return transition

    def held_back(self, state: int) -> Tokens:
        """Return the pending tokens to emit if the input ends in ``state``."""
        return self._guesses[state][-1][0]

    def _end_token(self, candidate: Guess) -> Guess | None:
        """Complete the partial token if the merges allow it, as they do for exactly one candidate."""
        tokens, partial = candidate
        rank = self._ranks.get(partial)
        if rank is not None and self._stay_apart(*tokens[-1:], rank):
            return (*tokens, rank), b""
        return None

    def _merges_give(self, *tokens: int) -> bool:
        """Check that one or two tokens re-encode to themselves when merged lowest rank first."""
        token_bytes = [self._spellings[token] for token in tokens]
        parts = [bytes([byte]) for byte in b"".join(token_bytes)]
        while True:
            ranks = (
                self._ranks.get(left + right) for left, right in zip(parts, parts[1:])
            )
            merges = [(rank, i) for i, rank in enumerate(ranks) if rank is not None]
            if not merges:
                return parts == token_bytes
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _forget(self) -> None:
        self._guesses: list[tuple[Guess, ...]] = [(((), b""),)]
        self._states = {self._guesses[_START_STATE]: _START_STATE}
        self._transitions: dict[int, tuple[int, Tokens]] = {}


_WHOLE, _NEED_1, _NEED_2, _NEED_3, _AFTER_E0, _AFTER_ED, _AFTER_F0, _AFTER_F4 = range(8)
# Well-formed UTF-8 per the Unicode standard, as (state, min byte, max byte, next state).
_UTF8_TRANSITION_RANGES = (
    (_WHOLE, 0xC2, 0xDF, _NEED_1),
    (_WHOLE, 0xE0, 0xE0, _AFTER_E0),
    (_WHOLE, 0xE1, 0xEC, _NEED_2),
    (_WHOLE, 0xED, 0xED, _AFTER_ED),
    (_WHOLE, 0xEE, 0xEF, _NEED_2),
    (_WHOLE, 0xF0, 0xF0, _AFTER_F0),
    (_WHOLE, 0xF1, 0xF3, _NEED_3),
    (_WHOLE, 0xF4, 0xF4, _AFTER_F4),
    (_NEED_1, 0x80, 0xBF, _WHOLE),
    (_NEED_2, 0x80, 0xBF, _NEED_1),
    (_NEED_3, 0x80, 0xBF, _NEED_2),
    (_AFTER_E0, 0xA0, 0xBF, _NEED_1),
    (_AFTER_ED, 0x80, 0x9F, _NEED_1),
    (_AFTER_F0, 0x90, 0xBF, _NEED_2),
    (_AFTER_F4, 0x80, 0x8F, _NEED_2),
)
_UTF8_TRANSITIONS = {
    (state, byte): next_state
    for state, min_byte, max_byte, next_state in _UTF8_TRANSITION_RANGES
    for byte in range(min_byte, max_byte + 1)
}


def build_decode_table(ranks: Mapping[bytes, int]) -> pa.Array:
    """Build the ID-to-bytes lookup table. Unused IDs and one extra last entry map to U+FFFD."""
    token_bytes = ["\ufffd".encode()] * (max(ranks.values()) + 2)
    for token, rank in ranks.items():
        token_bytes[rank] = token
    return pa.array(token_bytes, pa.large_binary())


class StreamDecoder:
    """Incrementally decodes token IDs to text, buffering incomplete UTF-8 sequences.

    Invalid bytes are replaced with U+FFFD immediately.
    """

    def __init__(self, decode_table: pa.Array):
        self._spellings = decode_table
        self._held = b""

    def feed(self, ids: np.ndarray) -> str:
        unknown_id = len(self._spellings) - 1
        valid_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        data = self._held + to_bytes(self._spellings.take(valid_ids))[0].tobytes()
        # UTF-8 is self-synchronising, so the state depends only on the last three bytes.
        state, char_start = _WHOLE, 0
        for i in range(max(len(data) - 3, 0), len(data)):
            if state == _WHOLE or (state, data[i]) not in _UTF8_TRANSITIONS:
                state, char_start = _WHOLE, i
            state = _UTF8_TRANSITIONS.get((state, data[i]), _WHOLE)
        complete_end = len(data) if state == _WHOLE else char_start
        self._held = data[complete_end:]
        return data[:complete_end].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer at the end of the stream; a truncated character becomes U+FFFD."""
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")
