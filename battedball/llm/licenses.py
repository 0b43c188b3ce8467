"""License notice detection using conditional compression.

The text around license keywords is compressed once without a dictionary and once with each template
as a raw Zstandard dictionary. The more of a template the text contains, the more bytes it saves.
Candidates are then aligned word by word, in rank order until one is confirmed, because a single
word can change which license applies or negate it.
"""

import itertools
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from battedball.llm import tasks
from battedball.llm.license_templates import (
    CUE_PATTERN,
    SIGNIFICANT_WORDS,
    LICENSE_NAME_WORDS,
    NEGATIONS,
    TEMPLATES,
    LicenseTemplate,
)

MAX_DIFFERENCE = 0.25
_MAX_CANDIDATES_PER_STEP = 16
_MIN_COVERAGE = 0.3
_MARGIN_CHARS = 160
_SHORT_TEMPLATE_WORDS = 12
_BLOCK_CACHE_SIZE = 1024
# Use match finding only: entropy coding tables would add noise to the size of a short block.
_ZSTD_PARAMS = zstandard.ZstdCompressionParameters.from_level(-1, min_match=5)
# Zstandard skips matches in the last input bytes and leaves a block raw if the gain is small.
_PADDING = bytes(64)
_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+(?:\.\d+)*")
_STOP_WORDS = frozenset({"a", "an", "the", "v", "version"})
_NOTICES_SCHEMA = (
    "notices ARRAY<STRUCT<license STRING, terms STRING, start BIGINT, end BIGINT, "
    "saved_bytes INT, confirmed BOOLEAN, differences ARRAY<STRING>>>"
)


class Word(NamedTuple):
    text: str
    start: int
    end: int


class LicenseNotice(NamedTuple):
    license: str
    terms: str
    start: int
    end: int
    saved_bytes: int
    confirmed: bool
    differences: list[str]


class LicenseMatcher:
    def __init__(self, templates: Sequence[LicenseTemplate], cues: str):
        self._templates = templates
        self._cues = re.compile(cues, re.IGNORECASE)
        self._wordings = [
            tuple(word.text for word in tokenize_words(template.text))
            for template in templates
        ]
        self._alone = zstandard.ZstdCompressor(compression_params=_ZSTD_PARAMS)
        self._given = [
            _build_dict_compressor(template_words) for template_words in self._wordings
        ]
        self._full_savings = np.array(
            [
                self._savings(words, [compressor])[0]
                for words, compressor in zip(self._wordings, self._given)
            ]
        )
        self._stride = 2 * max(map(len, self._wordings))
        # Cache results because a corpus repeats the same few license texts verbatim.
        self._rank = lru_cache(_BLOCK_CACHE_SIZE)(self.rank)
        self._align = lru_cache(_BLOCK_CACHE_SIZE)(align)

    def notices_in(self, text: str) -> list[LicenseNotice]:
        """Return notices sorted by position, keeping the better match when two overlap."""
        matches = [
            match for block in self._blocks(text) for match in self._matches(block)
        ]
        covered, notices = np.zeros(len(text), bool), []
        for _, notice in sorted(matches, reverse=True):
            if not covered[notice.start : notice.end].any():
                covered[notice.start : notice.end] = True
                notices.append(notice)
        return sorted(notices, key=lambda notice: notice.start)

    def rank(self, words: Sequence[str]) -> list[tuple[int, int]]:
        """Return ``(template index, saved bytes)`` for each candidate template, best first.

        Savings are weighted by coverage, the fraction of the template's maximum savings achieved.
        Otherwise a long template would outrank any short one that it quotes. Long legal texts are
        repetitive and leave little for a short template to save, so short windows are scored too.
        """
        starts = range(0, len(words) - _SHORT_TEMPLATE_WORDS, _SHORT_TEMPLATE_WORDS)
        windows = (words[start : start + 2 * _SHORT_TEMPLATE_WORDS] for start in starts)
        cue_windows = [
            window for window in windows if self._cues.search(" ".join(window))
        ]
        savings = np.max(
            [self._savings(segment, self._given) for segment in (words, *cue_windows)],
            axis=0,
        )
        coverage = np.minimum(savings / np.maximum(self._full_savings, 1), 1)
        scores = np.where(coverage >= _MIN_COVERAGE, savings * coverage, 0)
        ranked_indices = np.argsort(-scores, kind="stable")[: np.count_nonzero(scores)]
        return [
            (template_idx, int(savings[template_idx]))
            for template_idx in ranked_indices
        ]

    def _blocks(self, text: str) -> Iterator[list[Word]]:
        """Yield the words around each cluster of cues, using overlapping windows for long spans."""
        spans: list[list[int]] = []
        for cue in self._cues.finditer(text):
            if not spans or cue.start() - _MARGIN_CHARS > spans[-1][1]:
                spans.append([max(cue.start() - _MARGIN_CHARS, 0), 0])
            spans[-1][1] = cue.end() + _MARGIN_CHARS
        for start, end in spans:
            words = tokenize_words(text, start, end)
            for offset in range(0, max(len(words) - self._stride, 1), self._stride):
                yield words[offset : offset + 2 * self._stride]

    def _matches(self, block: list[Word]) -> Iterator[tuple[tuple, LicenseNotice]]:
        """Yield the block's best ``(score, notice)``, then recurse on the words on either side."""
        words = tuple(word.text for word in block)
        word_set = set(words)
        ranked = [
            entry
            for entry in self._rank(words)
            if _may_match_template(word_set, self._wordings[entry[0]])
        ]
        matches: list[tuple[tuple, LicenseNotice]] = []
        while ranked and not any(notice.confirmed for _, notice in matches):
            candidates, ranked = (
                ranked[:_MAX_CANDIDATES_PER_STEP],
                ranked[_MAX_CANDIDATES_PER_STEP:],
            )
            matches += filter(
                None, (self._compare(block, *candidate) for candidate in candidates)
            )
        if matches:
            score, notice = max(matches)
            yield score, notice
            before = [word for word in block if word.end <= notice.start]
            after = [word for word in block if word.start >= notice.end]
            for remaining in (before, after):
                if self._cues.search(" ".join(word.text for word in remaining)):
                    yield from self._matches(remaining)

    def _compare(
        self, block: list[Word], template_idx: int, saved_bytes: int
    ) -> tuple[tuple, LicenseNotice] | None:
        template_words = self._wordings[template_idx]
        words = tuple(word.text for word in block)
        start, end, edits, differences = self._align(template_words, words)
        if edits > MAX_DIFFERENCE * len(template_words) or not _may_match_template(
            set(words[start:end]), template_words
        ):
            return None
        preceding_pairs = itertools.pairwise(block[max(start - 2, 0) : start + 1])
        adjacent_words = (
            word.text
            for word, next_word in preceding_pairs
            if next_word.start == word.end + 1
        )
        differences = [
            f"+{word}" for word in adjacent_words if word in NEGATIONS
        ] + differences
        missing_label = template_words[0] == "license" != words[start]
        confirmed = not (
            missing_label or any(map(_is_significant_difference, differences))
        )
        name, terms, _ = self._templates[template_idx]
        span = block[start].start, block[end - 1].end
        notice = LicenseNotice(name, terms, *span, saved_bytes, confirmed, differences)
        return (len(template_words) - 3 * edits, confirmed), notice

    def _savings(self, words: Sequence[str], compressors: Sequence) -> np.ndarray:
        encoded = _encode_words(words)
        compressed_sizes = [
            len(compressor.compress(encoded)) for compressor in compressors
        ]
        return len(self._alone.compress(encoded)) - np.array(compressed_sizes)


def scan_licenses(
    docs: DataFrame,
    templates: tuple[LicenseTemplate, ...] = TEMPLATES,
    cues: str = CUE_PATTERN,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the license ``notices`` in each row's full ``text``; null or empty text has none.

    Each notice contains the ``license``, the type of ``terms``, ``start`` and ``end`` offsets in
    code points, ``saved_bytes``, and the ``differences`` from the template (``-word`` is missing,
    ``+word`` is extra). Case, punctuation, line breaks and articles are ignored. A notice is
    ``confirmed`` unless a negation, name or version differs, or the license is mentioned but not
    granted. Passages that omit the license name, such as "under this License", are not reported.
    Ties go to the license whose name sorts last. Only text near a ``cues`` regex match is scanned.
    """

    def scan_batch(texts: pa.Array) -> list:
        notices: list[list[LicenseNotice]] = [[]] * len(texts)
        for row_idx in np.flatnonzero(
            pc.match_substring_regex(texts, cues, ignore_case=True)
        ):
            notices[row_idx] = _get_cached_matcher(templates, cues).notices_in(
                texts[row_idx].as_py()
            )
        return [notices]

    return tasks.map_rows(
        docs, [tasks.sanitize_text()], scan_batch, _NOTICES_SCHEMA, keep
    )


def tokenize_words(text: str, start: int = 0, end: int | None = None) -> list[Word]:
    """Return normalized words without stop words, e.g. ``Licence v2.0`` becomes ``license 2``."""
    words = []
    for match in _WORD_PATTERN.finditer(text, start, len(text) if end is None else end):
        word = re.sub(r"^v(?=\d)|\.0$", "", match[0].lower()).replace(
            "licence", "license"
        )
        if word not in _STOP_WORDS:
            words.append(Word(word, *match.span()))
    return words


def align(
    template_words: Sequence[str], words: Sequence[str]
) -> tuple[int, int, int, list[str]]:
    """Return the start, end, edit distance and differences of the closest span of ``words``."""
    mismatches = np.array(template_words, object)[:, None] != np.array(words, object)
    insertion_costs = np.arange(len(words) + 1)
    costs = np.zeros((len(template_words) + 1, len(words) + 1), int)
    for row, prev_costs in enumerate(costs[:-1]):
        row_costs = np.append(
            row + 1, np.minimum(prev_costs[:-1] + mismatches[row], prev_costs[1:] + 1)
        )
        costs[row + 1] = (
            np.minimum.accumulate(row_costs - insertion_costs) + insertion_costs
        )

    row, differences = len(template_words), []
    column = end = len(words) - int(costs[-1, ::-1].argmin())
    while row:
        cost = costs[row, column]
        if (
            column
            and cost == costs[row - 1, column - 1] + mismatches[row - 1, column - 1]
        ):
            row, column = row - 1, column - 1
            if mismatches[row, column]:
                differences += [f"+{words[column]}", f"-{template_words[row]}"]
        elif cost == costs[row - 1, column] + 1:
            row -= 1
            differences.append(f"-{template_words[row]}")
        else:
            column -= 1
            differences.append(f"+{words[column]}")
    return column, end, int(costs[-1, end]), differences[::-1]


def _may_match_template(word_set: set[str], template_words: Sequence[str]) -> bool:
    """Check that ``word_set`` names the license and contains enough of the template's words."""
    name_words = LICENSE_NAME_WORDS.intersection(template_words)
    if name_words and name_words.isdisjoint(word_set):
        return False
    return sum(word not in word_set for word in template_words) <= MAX_DIFFERENCE * len(
        template_words
    )


def _is_significant_difference(difference: str) -> bool:
    """Check whether a difference involves a significant word or a missing number.

    An extra number may just be a clause number, but a missing one is a license version.
    """
    return (
        difference[1:] in SIGNIFICANT_WORDS
        or difference[0] == "-"
        and difference[1].isdigit()
    )


def _encode_words(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode() + _PADDING


def _build_dict_compressor(template_words: Sequence[str]) -> zstandard.ZstdCompressor:
    raw_dict = zstandard.ZstdCompressionDict(
        _encode_words(template_words), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=_ZSTD_PARAMS)


@lru_cache(maxsize=1)
def _get_cached_matcher(
    templates: tuple[LicenseTemplate, ...], cues: str
) -> LicenseMatcher:
    return LicenseMatcher(templates, cues)
