"""Detect and redact personally identifiable information (PII) using weak supervision.

Valid email addresses, IPv4 addresses, card numbers and international phone numbers are always
reported. All other candidate spans are voted on by labeling functions. Their reliabilities are
estimated from the votes across the whole corpus, and a classifier trained on the weighted votes
makes the final prediction.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from battedball.llm import tasks
from battedball.llm.pii_labelers import LABELERS, Mention
from battedball.llm.pii_spans import Span, find_base_spans, find_candidate_spans
from battedball.llm.weak_supervision import (
    FEATURE_BUCKETS,
    VoteClassifier,
    estimate_reliabilities,
    fit_classifier,
)

MAX_TRAINING_SPANS = 50_000
MIN_PROBABILITY = 0.6
_NUM_FEATURES = 4
_SPANS_SCHEMA = "ARRAY<STRUCT<kind STRING, start BIGINT, end BIGINT, base BOOLEAN, probability DOUBLE>>"


class PiiFinding(NamedTuple):
    kind: str
    start: int
    end: int
    base: bool
    probability: float


def train_span_classifier(
    docs: DataFrame, max_spans: int = MAX_TRAINING_SPANS
) -> VoteClassifier:
    """Train a span classifier on the ``text`` column of ``docs``. No labels are required.

    Labeler reliabilities are estimated from all spans, grouped by vote pattern. The classifier is
    fitted on at most ``max_spans`` distinct examples, sampled by hash. If there are no spans, it
    falls back to an unweighted vote.
    """

    def featurize_spans(batches: tasks.Batches) -> Iterator[list]:
        for batch in tasks.slice_batches(batches, "text"):
            mentions = [
                Mention.of(text, span)
                for text in batch["text"].to_pylist()
                for span in {*find_base_spans(text), *find_candidate_spans(text)}
            ]
            yield [
                list(map(_apply_labelers, mentions)),
                list(map(_extract_features, mentions)),
            ]

    texts = docs.select(tasks.sanitize_text().alias("text"))
    span_features = tasks.map_batches(
        texts, featurize_spans, "votes ARRAY<TINYINT>, features ARRAY<INT>"
    )
    examples = tasks.materialize(
        span_features.groupBy("votes", "features").count(), "span-votes"
    )
    vote_patterns = (
        examples.groupBy("votes")
        .agg(F.sum("count").alias("count"))
        .sort("votes")
        .toArrow()
    )
    reliabilities = estimate_reliabilities(
        _lists_to_matrix(vote_patterns["votes"], len(LABELERS)),
        vote_patterns["count"].to_numpy(),
    )
    sample = (
        examples.orderBy(F.xxhash64("votes", "features")).limit(max_spans).toArrow()
    )
    votes = _lists_to_matrix(sample["votes"], len(LABELERS))
    return fit_classifier(
        votes, _lists_to_matrix(sample["features"], _NUM_FEATURES), reliabilities
    )


def detect_pii(
    docs: DataFrame,
    classifier: VoteClassifier,
    min_probability: float = MIN_PROBABILITY,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the PII ``spans`` in each row's full ``text``. Null and empty texts have none.

    Each span has ``kind, start, end, base, probability``; offsets are in code points and ``end`` is
    exclusive. Base spans come first, ordered by kind and start, and may overlap across kinds. A
    span added by the classifier may contain base spans, but has no other overlaps.
    """
    broadcast_classifier = docs.sparkSession.sparkContext.broadcast(classifier)

    def detect_batch(texts: pa.Array) -> list:
        return [
            [
                detect_pii_in_text(text, broadcast_classifier.value, min_probability)
                for text in texts.to_pylist()
            ]
        ]

    return tasks.map_rows(
        docs, [tasks.sanitize_text()], detect_batch, f"spans {_SPANS_SCHEMA}", keep
    )


def redact_pii(
    docs: DataFrame,
    classifier: VoteClassifier,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return ``docs`` with each PII span in ``text`` replaced by a tag such as ``[EMAIL]``.

    Overlapping spans are merged under the first one's tag. Null texts and all other columns are
    unchanged.
    """
    broadcast_classifier = docs.sparkSession.sparkContext.broadcast(classifier)

    def redact_text(text: str | None) -> str | None:
        return text and _redact(
            text, detect_pii_in_text(text, broadcast_classifier.value, min_probability)
        )

    def redact_batch(texts: pa.Array) -> list:
        return [list(map(redact_text, texts.to_pylist()))]

    redacted_docs = tasks.map_rows(
        docs, [F.make_valid_utf8("text")], redact_batch, "text STRING", docs.columns
    )
    return redacted_docs.select(*map(tasks.column, docs.columns))


def detect_pii_in_text(
    text: str, classifier: VoteClassifier, min_probability: float
) -> list[PiiFinding]:
    """Return the base spans followed by the accepted candidate spans.

    When two candidates overlap, the one with the higher probability is kept.
    """
    findings = [PiiFinding(*span, True, 1.0) for span in find_base_spans(text)]
    candidates = find_candidate_spans(text)
    if not candidates:
        return findings
    mentions = [Mention.of(text, span) for span in candidates]
    votes, features = (
        np.array(list(map(extractor, mentions)))
        for extractor in (_apply_labelers, _extract_features)
    )
    probabilities = classifier.probability(votes, features)
    base_mask, accepted_mask = np.zeros((2, len(text)), bool)
    for finding in findings:
        base_mask[finding.start : finding.end] = True
    accepted: dict[Span, float] = {}
    for i in np.argsort(-probabilities, kind="stable"):
        _, start, end = candidates[i]
        is_eligible = not (
            base_mask[start] or base_mask[end - 1] or accepted_mask[start:end].any()
        )
        if is_eligible and probabilities[i] >= min_probability:
            accepted_mask[start:end] = True
            accepted[candidates[i]] = float(probabilities[i])
    return findings + [
        PiiFinding(*span, False, accepted[span]) for span in sorted(accepted)
    ]


def _redact(text: str, findings: list[PiiFinding]) -> str:
    parts, cursor = [], 0
    for finding in sorted(findings, key=lambda finding: finding.start):
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], f"[{finding.kind.upper()}]"]
        cursor = max(cursor, finding.end)
    return "".join(parts) + text[cursor:]


def _apply_labelers(mention: Mention) -> list[int]:
    return [labeler(mention) for labeler in LABELERS]


def _extract_features(mention: Mention) -> list[int]:
    """Hash the span's shape, prefix, previous word and next word, each crossed with its kind."""
    shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d", "0", mention.value))
    features = (shape, mention.value[:4], mention.before[-1:], mention.after[:1])
    feature_keys = (
        f"{mention.kind} {i} {feature}" for i, feature in enumerate(features)
    )
    return [zlib.crc32(key.encode()) % FEATURE_BUCKETS for key in feature_keys]


def _lists_to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return (
        lists.combine_chunks().flatten().to_numpy().astype(np.intp).reshape(-1, width)
    )
