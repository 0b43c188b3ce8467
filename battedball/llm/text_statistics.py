"""Exact word, line and character counts per text, vectorized over a batch."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from battedball.llm.text_arrays import (
    Words,
    all_characters,
    offsets_to_segment_ids,
    split_words,
    segment_sums,
    to_code_points,
)

SYMBOLS = "#*$%&|<>"
COUNT_DESCRIPTIONS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": f"characters among {SYMBOLS}",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in windows of three words that occur more than once",
    "n_lines": "lines with a word",
    "n_closed_lines": "lines that end as a sentence does",
    "n_letters": "letters",
    "n_capitals": "upper-case letters",
    "n_digits": "digits",
    "n_lettered_words": "words with a letter",
    "n_distinct_words": "different words",
    "n_stutters": "words that equal the word before",
}


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute every count in ``COUNT_DESCRIPTIONS`` for each text."""
    words = split_words(texts)
    counts = _character_counts(words) | _repetition_counts(words) | _line_counts(texts)
    return {name: counts[name] for name in COUNT_DESCRIPTIONS}


def _character_counts(words: Words) -> dict[str, np.ndarray]:
    code_points, offsets = to_code_points(words.distinct)
    per_word = {
        name: segment_sums(lookup[code_points], offsets)
        for name, lookup in _character_classes().items()
    }
    per_word |= {
        "word_chars": np.diff(offsets),
        "n_lettered_words": per_word["n_letters"] > 0,
    }
    return {
        name: segment_sums(values[words.codes], words.offsets)
        for name, values in per_word.items()
    }


def _repetition_counts(words: Words) -> dict[str, np.ndarray]:
    text_ids = offsets_to_segment_ids(words.offsets)
    n_words = len(words.codes)
    # Give each text its own word codes so a trigram spanning two texts never counts as a repeat.
    codes = _factorize(text_ids * n_words + words.codes)
    trigrams = _factorize(
        _factorize(codes[:-2] * n_words + codes[1:-1]) * n_words + codes[2:]
    )
    repeat_starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    in_repeated_trigram = np.zeros(n_words, bool)
    for shift in range(3):
        in_repeated_trigram[repeat_starts + shift] = True
    return {
        "n_words": np.diff(words.offsets),
        "n_repeat_words": segment_sums(in_repeated_trigram, words.offsets),
        "n_distinct_words": segment_sums(_is_first_occurrence(codes), words.offsets),
        "n_stutters": segment_sums(np.diff(codes, prepend=-1) == 0, words.offsets),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    offsets = lines.offsets.to_numpy()
    trimmed = pc.ascii_rtrim_whitespace(lines.values)
    lengths = pc.binary_length(trimmed).to_numpy()
    has_terminal_punct = (
        pc.binary_length(pc.utf8_rtrim(trimmed, '.!?"”。')).to_numpy() < lengths
    )
    codes = _factorize(
        offsets_to_segment_ids(offsets) * len(lengths) + _factorize(lines.values)
    )
    return {
        "n_lines": segment_sums(lengths > 0, offsets),
        "n_dup_lines": segment_sums(
            (lengths > 0) & ~_is_first_occurrence(codes), offsets
        ),
        "n_closed_lines": segment_sums(has_terminal_punct, offsets),
    }


def _factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes in order of first occurrence."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


@cache
def _character_classes() -> dict[str, np.ndarray]:
    characters = all_characters()
    return {
        "n_symbols": np.isin(characters, list(SYMBOLS)),
        "n_letters": np.char.isalpha(characters),
        "n_capitals": np.char.isupper(characters),
        "n_digits": np.char.isdigit(characters),
    }
