"""Score document quality from text statistics, using two fixed rules followed by boosted trees.

The trees have monotonic constraints on features whose direction is unambiguous. More symbols or
more repetition can never raise a document's score, however sparse or noisy the labels are.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from battedball.llm import tasks
from battedball.llm.monotone_trees import BoostingParams, TreeEnsemble, fit_trees
from battedball.llm.text_statistics import COUNT_DESCRIPTIONS, compute_text_counts

MAX_TRAINING_ROWS = 50_000
# Each feature is (numerator count, denominator count or None, monotonic constraint on quality).
FEATURES = (
    ("n_words", None, 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_distinct_words", "n_words", 0),
    ("n_digits", "word_chars", 0),
    ("n_letters", "word_chars", 1),
    ("n_lettered_words", "n_words", 1),
    ("n_closed_lines", "n_lines", 1),
    ("n_symbols", "n_words", -1),
    ("n_capitals", "n_letters", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_stutters", "n_words", -1),
)
_COUNTS_SCHEMA = ", ".join(f"{name} BIGINT" for name in COUNT_DESCRIPTIONS)


def compute_document_statistics(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute the counts listed in ``COUNT_DESCRIPTIONS`` over each row's full ``text``.

    All counts are 0 for a null or empty text.
    """

    def count_batch(texts: pa.Array) -> list:
        return list(compute_text_counts(texts).values())

    return tasks.map_rows(
        docs, [tasks.sanitize_text()], count_batch, _COUNTS_SCHEMA, keep
    )


def train_quality_trees(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting_params: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Fit the trees to ``labels`` (``doc_id``, ``quality`` 0 or 1; other rows are ignored).

    At most ``max_rows`` labeled documents are used, sampled by a hash of their id. A document with
    conflicting labels is treated as low quality. With no labels, the trees accept every document.
    """
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    valid_labels = labels.select("doc_id", "quality").filter(
        F.col("quality").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sampled_labels = (
        doc_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(sample_order)
        .limit(max_rows)
    )
    labeled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    doc_stats = compute_document_statistics(labeled_docs, keep=("doc_id", "quality"))
    training_table = (
        doc_stats.orderBy(*sample_order, *COUNT_DESCRIPTIONS).limit(max_rows).toArrow()
    )
    features = _build_feature_matrix(
        {name: training_table[name].to_numpy() for name in COUNT_DESCRIPTIONS}
    )
    monotone_constraints = [constraint for _, _, constraint in FEATURES]
    return fit_trees(
        features,
        training_table["quality"].to_numpy(),
        monotone_constraints,
        boosting_params,
    )


def score_document_quality(
    docs: DataFrame,
    trees: TreeEnsemble,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's text counts, ``base_failed``, the trees' ``score`` and a ``kept`` flag.

    ``base_failed`` is true if the text has too few words or too many repeated words, which includes
    null and empty texts. Any other row is kept if it scores at least ``min_score``. Identical texts
    get identical results.
    """

    def score_batch(texts: pa.Array) -> list:
        counts = compute_text_counts(texts)
        num_words = counts["n_words"]
        num_repeated = counts["n_repeat_words"]
        base_failed = (num_words < min_words) | (
            100 * num_repeated > max_repeat_percent * num_words
        )
        scores = trees.probability(_build_feature_matrix(counts))
        return [
            *counts.values(),
            base_failed,
            scores,
            ~base_failed & (scores >= min_score),
        ]

    output_schema = f"{_COUNTS_SCHEMA}, base_failed BOOLEAN, score DOUBLE, kept BOOLEAN"
    return tasks.map_rows(
        docs, [tasks.sanitize_text()], score_batch, output_schema, keep
    )


def _build_feature_matrix(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    columns = [
        counts[numerator] / np.maximum(counts.get(denominator, 1), 1)
        for numerator, denominator, _ in FEATURES
    ]
    return np.stack(columns, axis=1)
