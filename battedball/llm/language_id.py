"""Language identification by multinomial naive Bayes over hashed character n-grams.

N-grams are extracted from each run of letters, lowercased and padded with a space on either side.
Training counts them over all labelled texts. The model is one matrix of log-probabilities, with a
row per language and a column per hash bucket, so its size does not depend on the corpus.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from battedball.llm import tasks
from battedball.llm.text_arrays import (
    all_characters,
    split_words,
    segment_sums,
    to_code_points,
)
from battedball.session import checkpoint

UNDETERMINED_LANGUAGE = "und"
MAX_MATRIX_CELLS = 2**26
_SLICE_BYTES = 4 * 2**20
_LANGUAGES_PER_FLUSH = 32
_SPACE_CODE_POINT = np.uint32(ord(" "))
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Bucket 0 is reserved: it marks positions without an n-gram and stores the document count.
_NO_NGRAM_BUCKET = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest_ngram: int

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its score.

        The batch is factored into two sparse matrices, texts by distinct words and distinct words
        by buckets, so each word's n-grams are looked up only once.
        """
        if not self.languages:
            return np.full(len(texts), UNDETERMINED_LANGUAGE), np.zeros(len(texts))
        words = split_words(texts)
        num_buckets = self.log_probabilities.shape[1]
        buckets, offsets = _hash_ngrams_to_buckets(
            words.distinct, self.longest_ngram, num_buckets
        )

        def sum_per_text(bucket_values: np.ndarray) -> np.ndarray:
            word_sums = segment_sums(bucket_values[buckets].sum(axis=0), offsets)
            return segment_sums(word_sums[words.codes], words.offsets)

        log_joint = (
            np.stack([sum_per_text(row) for row in self.log_probabilities], 1)
            + self.log_priors
        )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        ngram_counts = sum_per_text(np.arange(num_buckets) != _NO_NGRAM_BUCKET)
        seen_counts = sum_per_text(self.log_probabilities[0] < 0)
        predictions = np.array(self.languages, object)[log_joint.argmax(axis=1)]
        return np.where(
            ngram_counts > 0, predictions, UNDETERMINED_LANGUAGE
        ), posterior * seen_counts / np.maximum(ngram_counts, 1)


def train_language_model(
    docs: DataFrame,
    max_ngram_length: int = 4,
    buckets: int = 2**18,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a model from the n-gram counts of ``text``, grouped by ``lang``.

    Rows without a language or text are ignored, and duplicate rows are counted each time. If there
    are no labelled rows, the model has no languages.
    """

    def count_partition(batches: tasks.Batches) -> Iterator[list]:
        totals: dict[str, np.ndarray] = {}
        for batch in tasks.slice_batches(batches, "text", _SLICE_BYTES):
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                totals[language] = totals.get(language, 0) + _count_ngrams(
                    texts, max_ngram_length, buckets
                )
                if len(totals) > _LANGUAGES_PER_FLUSH:
                    yield from _flush_counts(totals)
        yield from _flush_counts(totals)

    labelled = docs.select(
        F.col("lang").cast("string"), tasks.sanitize_text().alias("text")
    )
    labelled = labelled.filter("lang IS NOT NULL AND text != ''")
    partial_counts = tasks.map_batches(
        labelled, count_partition, "lang STRING, bucket INT, n BIGINT"
    )
    bucket_counts = checkpoint(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    )
    language_rows = bucket_counts.filter(F.col("bucket") == _NO_NGRAM_BUCKET).limit(
        MAX_MATRIX_CELLS // buckets + 1
    )
    languages = sorted(row.lang for row in language_rows.collect())
    if len(languages) * buckets > MAX_MATRIX_CELLS:
        raise ValueError(
            f"too many languages to broadcast {buckets} buckets each; use fewer"
        )

    table = bucket_counts.toArrow()
    counts = np.zeros((len(languages), buckets))
    row_indices = pc.index_in(table["lang"], pa.array(languages, pa.string()))
    counts[row_indices.to_numpy(), table["bucket"].to_numpy()] = table["n"].to_numpy()
    doc_counts = counts[:, _NO_NGRAM_BUCKET]
    seen = counts.any(axis=0) & (np.arange(buckets) != _NO_NGRAM_BUCKET)
    smoothed = counts[:, seen] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, seen] = np.log(
        smoothed / (smoothed.sum(axis=1, keepdims=True) + smoothing)
    )
    log_priors = np.log(doc_counts / doc_counts.sum())
    return LanguageModel(
        tuple(languages), log_priors, log_probabilities, max_ngram_length
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict ``lang_pred`` and ``score`` for each row, using only its full ``text``.

    The score is the language's posterior probability times the fraction of the text's n-grams seen
    in training, so an unknown script scores low. The result is ``und`` with score 0 if the text is
    null or has no letters, or if the model has no languages. Ties are broken by language name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    result_schema = "lang_pred STRING, score DOUBLE"

    def predict_batch(texts: pa.Array) -> tuple:
        return broadcast_model.value.predict(texts)

    return tasks.map_rows(
        docs, [tasks.sanitize_text()], predict_batch, result_schema, keep, _SLICE_BYTES
    )


def _count_ngrams(texts: pa.Array, max_ngram_length: int, width: int) -> np.ndarray:
    words = split_words(texts)
    buckets, offsets = _hash_ngrams_to_buckets(words.distinct, max_ngram_length, width)
    weights = np.repeat(np.bincount(words.codes).astype(float), np.diff(offsets))
    counts = sum(np.bincount(row, weights, width) for row in buckets).astype(np.int64)
    counts[_NO_NGRAM_BUCKET] = len(texts)
    return counts


def _flush_counts(totals: dict[str, np.ndarray]) -> Iterator[list]:
    while totals:
        language, counts = totals.popitem()
        nonzero_buckets = np.flatnonzero(counts)
        yield [
            pa.repeat(language, len(nonzero_buckets)),
            nonzero_buckets,
            counts[nonzero_buckets],
        ]


def _hash_ngrams_to_buckets(
    words: pa.Array, max_ngram_length: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram bucket at each padded-word position (one row per n), and word offsets."""
    space = pa.scalar(" ", words.type)
    separator = pa.scalar("", words.type)
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise(space, words, space, separator)
    )
    size = len(code_points)
    folded = np.append(
        _build_case_fold_table()[code_points],
        np.full(max_ngram_length, _SPACE_CODE_POINT),
    )
    is_letter = folded != _SPACE_CODE_POINT
    buckets = np.empty((max_ngram_length, size), np.intp)
    hashes = np.zeros(size, np.uint32)
    has_letter = np.zeros(size, bool)
    within_word = np.ones(size, bool)
    for i in range(max_ngram_length):
        hashes = (hashes + folded[i : i + size]) * _HASH_MULTIPLIER
        hashes ^= hashes >> 15
        has_letter |= is_letter[i : i + size]
        buckets[i] = (hashes % np.uint32(width - 1) + 1) * (has_letter & within_word)
        if i:
            within_word &= is_letter[i : i + size]
    return buckets, offsets


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and maps the rest to a space."""
    characters = all_characters()
    is_letter = np.char.isalpha(characters)
    folded = np.where(is_letter, characters.view(np.uint32), _SPACE_CODE_POINT)
    for code_point in np.flatnonzero(is_letter & np.char.isupper(characters)):
        folded[code_point] = ord(chr(code_point).lower()[0])
    return folded
