"""Train a sharded Kneser-Ney trigram model and score a corpus by joining it to the n-gram counts.

The counts of all three orders grow with the training data, so they stay distributed in Spark. Both
the counts and the trigrams to score are range-partitioned by context (Allauzen, Riley and Roark,
2016). A hot context is salted across several shards, and its counts are replicated to each. Only
the common-token vocabulary is broadcast, and scores do not depend on which tokens it contains.
"""

import functools
import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from battedball.llm import kneser_ney, runs, tasks
from battedball.llm.kneser_ney import (
    BIGRAM,
    CONTEXT,
    TOKEN_MASK,
    TOKEN_BITS,
    NUM_TOKEN_IDS,
    UNIGRAM,
    CodedTexts,
    CommonTokenVocabulary,
    Order,
    hash_ngrams,
)
from battedball.llm.text_arrays import offsets_to_segment_ids, run_offsets, segment_sums

NUM_PASSES = 2
# Cap each pass's shuffle at about this fraction of the text size, unless it is small anyway.
_DISK_SHARE = 0.5
_SMALL_SHUFFLE_BYTES = 32 * 2**20
_ANSWERS, _UNIGRAMS, _BIGRAMS, _TRIGRAMS, _REQUESTS = range(5)
_SLICE_BYTES = 2 * 2**20
# Memory footprint of one n-gram including its tails, measured in (key, count) records.
_RECORDS_PER_NGRAM = 2.5
_LAYOUT_SHARE, _LAYOUT_STRIDE = 0.02, 7
_SALT_STEP = 40503
# Sum surprisal in fixed point so that totals do not depend on summation order.
_FIXED_POINT_SCALE = 1024
_COUNTS_SCHEMA = f"{runs.RUNS_SCHEMA}, summary ARRAY<BIGINT>"

ShardRuns = Iterator[tuple[int, runs.Columns]]


@dataclass(frozen=True)
class NgramModel:
    """A trigram model whose counts are range-partitioned by ``bounds``.

    ``counts`` holds one run of keys, counts and tails per n-gram order and key range. Each bigram's
    count is followed by the count of its last token, because that unigram is in another range.
    """

    common: Broadcast
    counts: DataFrame
    summaries: dict[int, np.ndarray]
    bounds: np.ndarray


def train_ngram_model(docs: DataFrame) -> NgramModel:
    """Train a model by counting every trigram in the ``text`` column, without pruning.

    The vocabulary is unbounded: tokens are counted separately, barring 64-bit hash collisions. The
    shard count scales with the input so that each shard has at most a few million trigrams. Null
    texts are treated as empty and rows are not deduplicated. Empty input yields a uniform model.
    """
    spark = docs.sparkSession
    texts = docs.select(tasks.sanitize_text().alias("text"))
    with tasks.prompt_shuffle_cleanup(spark):
        vocabulary = spark.sparkContext.broadcast(_build_common_vocabulary(texts))
        sampled_keys = tasks.materialize(
            _sample_salted_keys(texts, vocabulary), "trigram-sample"
        )
        estimated_tokens = sampled_keys.count() * _LAYOUT_STRIDE / _LAYOUT_SHARE
        bounds = _compute_range_bounds(
            sampled_keys,
            runs.estimate_num_shards(spark, estimated_tokens * _RECORDS_PER_NGRAM),
        )

        def count_trigrams(batches: tasks.Batches) -> Iterator[list]:
            for batch in tasks.slice_batches(batches, "text", _SLICE_BYTES):
                keys, tails, _ = kneser_ney.extract_trigrams(
                    batch["text"], vocabulary.value
                )
                yield _partition_by_range(_count_occurrences(keys, tails), bounds)

        def count_bigrams(batches: tasks.Batches) -> Iterator[list]:
            for _, (keys, _, tails) in _unpack_count_runs(batches):
                yield _partition_by_range(
                    _count_occurrences(*kneser_ney.bigrams(keys, tails)), bounds
                )

        trigrams = _merge_partial_counts(
            tasks.map_batches(texts, count_trigrams, runs.RUNS_SCHEMA),
            _TRIGRAMS,
            bounds,
        )
        trigrams = tasks.materialize(trigrams, "ngram-counts")
        bigrams = _merge_partial_counts(
            tasks.map_batches(trigrams, count_bigrams, runs.RUNS_SCHEMA),
            _BIGRAMS,
            bounds,
        )
        with tasks.stored_briefly(bigrams, "bigrams") as bigrams:
            counts = trigrams.union(_add_unigram_counts(bigrams, bounds))
    return NgramModel(vocabulary, counts, _collect_summaries(counts), bounds)


def score_perplexity(
    docs: DataFrame, model: NgramModel, num_passes: int | None = None
) -> DataFrame:
    """Return ``doc_id, n_tokens, perplexity`` per distinct ``doc_id``, scoring its full ``text``.

    End-of-text counts as a token, so a null or empty text has exactly one. Rows with the same id
    are scored together, and null ids fall back to ``tasks.document_key``. The shards are joined in
    ``num_passes`` passes; each rereads the texts but needs only its fraction of the disk space.
    The default is enough passes to keep each within half the text size, with a minimum of two.
    """
    spark = docs.sparkSession
    texts = docs.select(
        tasks.document_key().alias("doc_id"), tasks.sanitize_text().alias("text")
    )
    # The model's bounds cap the counts per shard; the corpus's bounds cap the requests per shard.
    sampled_keys = _sample_salted_keys(texts, model.common)
    bounds = np.union1d(
        model.bounds,
        _compute_range_bounds(sampled_keys, tasks.get_shuffle_partitions(spark)),
    )
    doc_count, text_bytes = texts.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    num_passes = num_passes or _estimate_num_passes(texts, text_bytes or 0, model)
    shards_by_pass = [
        range(pass_index, len(bounds) + 1, num_passes)
        for pass_index in range(num_passes)
    ]
    num_doc_shards = runs.estimate_num_shards(spark, doc_count)
    with tasks.prompt_shuffle_cleanup(spark):
        partial_scores = [
            _score_shards(texts, model, bounds, shard_ids, num_doc_shards)
            for shard_ids in shards_by_pass
            if shard_ids
        ]
    scores_by_doc = functools.reduce(DataFrame.union, partial_scores).groupBy("doc_id")
    num_tokens = F.sum("n_tokens")
    perplexity = F.exp(F.sum("surprisal") / num_tokens / _FIXED_POINT_SCALE)
    return scores_by_doc.agg(
        num_tokens.alias("n_tokens"), perplexity.alias("perplexity")
    )


def _estimate_num_passes(texts: DataFrame, text_bytes: int, model: NgramModel) -> int:
    """Estimate the passes needed to shuffle the counts and requests within the disk budget.

    Request size depends on how rare the tokens are. If the model is larger than the texts, its
    size sets the budget instead, since it is already on disk.
    """
    vocabulary = model.common

    def measure_request_bytes(batches: tasks.Batches) -> Iterator[list]:
        for batch in tasks.slice_batches(batches, "text"):
            keys, tails, _ = kneser_ney.extract_trigrams(
                batch["text"], vocabulary.value
            )
            yield [
                [len(kneser_ney.pack([np.zeros_like(keys), keys, tails], keys_at=1))]
            ]

    sampled_sizes = tasks.map_batches(
        texts.sample(_LAYOUT_SHARE, seed=0), measure_request_bytes, "size BIGINT"
    )
    request_bytes = (sampled_sizes.agg(F.sum("size")).first()[0] or 0) / _LAYOUT_SHARE
    model_bytes = model.counts.agg(F.sum(F.octet_length("run"))).first()[0] or 0
    max_bytes_per_pass = max(
        _DISK_SHARE * max(text_bytes, model_bytes), _SMALL_SHUFFLE_BYTES
    )
    return max(
        NUM_PASSES, math.ceil((request_bytes + model_bytes) / max_bytes_per_pass)
    )


def _score_shards(
    texts: DataFrame,
    model: NgramModel,
    bounds: np.ndarray,
    shard_ids: range,
    num_doc_shards: int,
) -> DataFrame:
    """Return each document's surprisal and token count within the given shards.

    A shard of frequent contexts receives requests from nearly every document, so it emits partial
    sums incrementally. These are then aggregated in ``num_doc_shards`` shards.
    """
    vocabulary = model.common
    summaries = model.summaries
    pack_requests = functools.partial(kneser_ney.pack, keys_at=1)

    def build_requests(batches: tasks.Batches) -> Iterator[list]:
        shard_to_partition = np.full(len(bounds) + 1, -1, np.int32)
        shard_to_partition[shard_ids] = range(len(shard_ids))
        token_mask = _token_mask_for_shards(bounds, shard_to_partition >= 0)
        for batch in tasks.slice_batches(batches, "text", _SLICE_BYTES):
            batch = batch.sort_by("doc_id")
            encoded = CodedTexts.of(batch["text"], vocabulary.value)
            positions = encoded.places_after(token_mask)
            doc_indices = offsets_to_segment_ids(
                positions.searchsorted(encoded.offsets)
            )
            keys = encoded.keys_at(positions)
            doc_ids = batch["doc_id"].to_numpy()
            # Salt by document id and token position, which are stable across passes and retries.
            salted_keys = _salt_keys(
                keys, (doc_ids - encoded.offsets[:-1])[doc_indices] + positions
            )
            partition_ids = shard_to_partition[bounds.searchsorted(salted_keys)]
            selected = np.flatnonzero(partition_ids >= 0)
            columns = [
                doc_ids[doc_indices[selected]],
                keys[selected],
                encoded.tails_at(positions[selected]),
            ]
            yield runs.partition_into_runs(
                partition_ids[selected], columns, _REQUESTS, pack_requests
            )

    def replicate_counts(batches: tasks.Batches) -> Iterator[list]:
        min_keys = np.append(0, bounds + 1)[shard_ids]
        max_keys = np.append(bounds, 1 << 3 * TOKEN_BITS)[shard_ids]
        for kind, columns in _unpack_count_runs(batches):
            suffix_mask = (1 << TOKEN_BITS * (1 if kind == _TRIGRAMS else 2)) - 1
            starts = columns[0].searchsorted(min_keys & ~suffix_mask)
            ends = columns[0].searchsorted(max_keys | suffix_mask, "right")
            for partition_id in np.flatnonzero(ends > starts):
                shard_columns = [
                    column[starts[partition_id] : ends[partition_id]]
                    for column in columns
                ]
                yield [[partition_id], [kind], [kneser_ney.pack(shard_columns)]]

    def score_requests(shard_runs: ShardRuns) -> Iterator[list]:
        shard = _ModelShard(summaries)
        for kind, group in itertools.groupby(shard_runs, key=lambda run: run[0]):
            chunks = (columns for _, columns in group)
            if kind != _REQUESTS:
                shard.load(kind, chunks)
            else:
                for totals in runs.iter_partial_sums(
                    shard.surprisal(*chunk) for chunk in chunks
                ):
                    yield runs.partition_into_runs(
                        runs.hash_to_shards(totals[0], num_doc_shards), totals
                    )

    replicated_counts = tasks.map_batches(
        model.counts, replicate_counts, runs.RUNS_SCHEMA
    )
    requests = tasks.map_batches(texts, build_requests, runs.RUNS_SCHEMA)
    partial_sums = runs.map_shards(
        requests.union(replicated_counts),
        len(shard_ids),
        score_requests,
        runs.RUNS_SCHEMA,
        kneser_ney.unpack,
    )
    output_schema = "doc_id BIGINT, surprisal BIGINT, n_tokens BIGINT"
    return tasks.materialize(
        runs.sum_by_key(partial_sums, num_doc_shards, output_schema), "surprisal"
    )


def _token_mask_for_shards(bounds: np.ndarray, is_selected: np.ndarray) -> np.ndarray:
    """Return, for each token id, whether a key starting with it can fall in a selected shard."""
    min_keys = np.arange(NUM_TOKEN_IDS + 1) << 2 * TOKEN_BITS
    first_shard = bounds.searchsorted(min_keys[:-1])
    last_shard = bounds.searchsorted(min_keys[1:] - 1)
    num_selected_before = np.append(0, is_selected.cumsum())
    return num_selected_before[last_shard + 1] > num_selected_before[first_shard]


class _ModelShard:
    """The in-memory part of a model that scores one key range."""

    def __init__(self, summaries: dict[int, np.ndarray]) -> None:
        empty = np.empty(0, np.int64)
        self.summaries = summaries
        self.tokens = pd.Index(empty)
        self.orders = dict.fromkeys((_BIGRAMS, _TRIGRAMS), Order.of(*[empty] * 4))
        self.of_token = self.of_last_token = self._unigram_probabilities(empty)

    def load(self, kind: int, chunks: Iterable[runs.Columns]) -> None:
        context = CONTEXT if kind == _TRIGRAMS else UNIGRAM
        hashed_chunks = {
            keys[0]: [
                hash_ngrams(keys, tails, context),
                hash_ngrams(keys, tails),
                *counts,
            ]
            for keys, *counts, tails in chunks
        }
        contexts, ngrams, *counts = map(
            np.concatenate, zip(*map(hashed_chunks.pop, sorted(hashed_chunks)))
        )
        if kind == _UNIGRAMS:
            self.tokens, self.of_token = pd.Index(ngrams), self._unigram_probabilities(
                counts[0]
            )
            return
        discounts = kneser_ney.estimate_discounts(self.summaries[kind][:4])
        self.orders[kind] = Order.of(contexts, ngrams, counts[0], discounts)
        if kind == _BIGRAMS:
            self.of_last_token = self._unigram_probabilities(counts[1])

    def surprisal(
        self, doc_ids: np.ndarray, keys: np.ndarray, tails: np.ndarray
    ) -> runs.Columns:
        """Return the trigrams' contribution to each document's surprisal and token count.

        The unigram of ``w`` is in another shard, so ``u v w`` is scored as ``P(w|u v) P(v) / P(w)``.
        The unigram terms cancel over a full text, as each token appears once as ``v`` and once as
        ``w``. If the bigram ``v w`` is unseen, ``P(w|u v)`` is proportional to ``P(w)``, so the
        value used for ``P(w)`` does not matter.
        """
        token = hash_ngrams(keys, tails, UNIGRAM)
        bigram = hash_ngrams(keys, tails, BIGRAM)
        context = hash_ngrams(keys, tails, CONTEXT)
        trigram = hash_ngrams(keys, tails)
        last_token_probs = self.of_last_token[
            self.orders[_BIGRAMS].ngrams.get_indexer(bigram)
        ]
        bigram_probs = self.orders[_BIGRAMS].interpolate(
            token, bigram, last_token_probs
        )
        factors = (
            self.orders[_TRIGRAMS].interpolate(context, trigram, bigram_probs)
            / last_token_probs
        )
        factors *= self.of_token[self.tokens.get_indexer(token)]
        scaled_surprisal = np.rint(-_FIXED_POINT_SCALE * np.log(factors)).astype(
            np.int64
        )
        offsets = run_offsets(doc_ids)
        return [
            doc_ids[offsets[:-1]],
            segment_sums(scaled_surprisal, offsets),
            np.diff(offsets),
        ]

    def _unigram_probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities, with an extra final entry for unseen tokens."""
        return kneser_ney.unigram_probabilities(
            np.append(counts, 0), self.summaries[_UNIGRAMS]
        )


def _build_common_vocabulary(texts: DataFrame) -> CommonTokenVocabulary:
    """Collect the most frequent tokens, which are shuffled as compact ids instead of hashes."""

    def count_tokens(batches: tasks.Batches) -> Iterator[list]:
        for batch in tasks.slice_batches(batches, "text", _SLICE_BYTES):
            yield kneser_ney.Tokens.of(batch["text"]).spelled().value_counts().flatten()

    partial_counts = tasks.map_batches(texts, count_tokens, "token BINARY, n BIGINT")
    token_counts = partial_counts.groupBy("token").agg(F.sum("n").alias("n"))
    top_tokens = token_counts.orderBy(F.desc("n"), "token").limit(
        kneser_ney.NUM_COMMON_TOKEN_IDS - 1
    )
    return CommonTokenVocabulary(
        top_tokens.toArrow()["token"].combine_chunks().cast(pa.large_binary())
    )


def _salt_keys(keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Replace each key's last token with a uniform salt so a range bound can split a context."""
    return keys & ~TOKEN_MASK | positions * _SALT_STEP & TOKEN_MASK


def _sample_salted_keys(texts: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Sample salted trigram keys for choosing shard bounds. The sample does not affect results."""

    def sample_keys(batches: tasks.Batches) -> Iterator[list]:
        for batch in tasks.slice_batches(batches, "text"):
            keys = kneser_ney.extract_trigrams(batch["text"], vocabulary.value)[0][
                ::_LAYOUT_STRIDE
            ]
            yield [_salt_keys(keys, np.arange(len(keys)))]

    return tasks.map_batches(
        texts.sample(_LAYOUT_SHARE, seed=0), sample_keys, "key BIGINT"
    )


def _compute_range_bounds(keys: DataFrame, num_shards: int) -> np.ndarray:
    """Return the bounds that split the keys into ``num_shards`` ranges of about equal size."""
    quantiles = F.percentile_approx(
        "key", [i / num_shards for i in range(num_shards)], 20 * num_shards
    )
    return np.unique(np.array((keys.agg(quantiles).first()[0] or [])[1:], np.int64))


def _count_occurrences(keys: np.ndarray, tails: np.ndarray) -> runs.Columns:
    return kneser_ney.aggregate_ngram_counts(keys, np.ones_like(keys), tails)


def _partition_by_range(columns: runs.Columns, bounds: np.ndarray) -> list:
    return runs.partition_into_runs(
        bounds.searchsorted(columns[0]), columns, pack=kneser_ney.pack
    )


def _concat_columns(chunks: Iterable[runs.Columns]) -> runs.Columns:
    return [np.concatenate(columns) for columns in zip(*chunks)]


def _build_counts_row(kind: int, columns: runs.Columns, bounds: np.ndarray) -> list:
    shard_id = bounds.searchsorted(columns[0][:1])
    return [
        shard_id,
        [kind],
        [kneser_ney.pack(columns)],
        [kneser_ney.summary(columns[1])],
    ]


def _merge_partial_counts(
    partial_counts: DataFrame, kind: int, bounds: np.ndarray
) -> DataFrame:
    def merge_shard(shard_runs: ShardRuns) -> Iterator[list]:
        # Merge incrementally so that memory scales with the output rather than the input.
        buffer, num_unmerged = [], 0
        for _, columns in shard_runs:
            buffer.append(columns)
            num_unmerged += len(columns[0])
            if num_unmerged > len(buffer[0][0]):
                buffer = [kneser_ney.aggregate_ngram_counts(*_concat_columns(buffer))]
                num_unmerged = 0
        yield _build_counts_row(
            kind, kneser_ney.aggregate_ngram_counts(*_concat_columns(buffer)), bounds
        )

    return _map_count_shards(partial_counts, merge_shard, bounds)


def _add_unigram_counts(bigrams: DataFrame, bounds: np.ndarray) -> DataFrame:
    """Return the unigram counts, plus the bigrams joined with the count of their last token.

    Each shard counts its bigrams by last token and sends these partial counts to the token's
    shard, which responds with the total.
    """

    def request_totals(batches: tasks.Batches) -> Iterator[list]:
        for _, (keys, _, tails) in _unpack_count_runs(batches):
            tokens, counts, tails = _count_occurrences(
                *kneser_ney.extract_last_tokens(keys, tails)
            )
            source_shards = np.full_like(tokens, bounds.searchsorted(keys[0]))
            yield _partition_by_range([tokens, counts, source_shards, tails], bounds)

    def aggregate_and_respond(shard_runs: ShardRuns) -> Iterator[list]:
        keys, counts, source_shards, tails = _concat_columns(
            columns for _, columns in shard_runs
        )
        unigrams = kneser_ney.aggregate_ngram_counts(keys, counts, tails)
        yield _build_counts_row(_UNIGRAMS, unigrams, bounds)
        totals = [keys, _lookup_counts(keys, tails, unigrams), tails]
        responses = runs.partition_into_runs(
            source_shards, totals, _ANSWERS, kneser_ney.pack
        )
        yield [*responses, [None] * len(responses[0])]

    def join_last_token_counts(shard_runs: ShardRuns) -> Iterator[list]:
        *responses, (keys, counts, tails) = (columns for _, columns in shard_runs)
        last_token_counts = _lookup_counts(
            *kneser_ney.extract_last_tokens(keys, tails), _concat_columns(responses)
        )
        yield _build_counts_row(
            _BIGRAMS, [keys, counts, last_token_counts, tails], bounds
        )

    aggregated = _map_count_shards(
        tasks.map_batches(bigrams, request_totals, runs.RUNS_SCHEMA),
        aggregate_and_respond,
        bounds,
    )
    is_response = F.col("kind") == _ANSWERS
    with tasks.stored_briefly(aggregated, "unigrams") as aggregated:
        joined_bigrams = _map_count_shards(
            aggregated.where(is_response).union(bigrams), join_last_token_counts, bounds
        )
        return tasks.materialize(
            joined_bigrams.union(aggregated.where(~is_response)), "ngram-counts"
        )


def _lookup_counts(
    keys: np.ndarray, tails: np.ndarray, lookup_table: runs.Columns
) -> np.ndarray:
    lookup_keys, counts, lookup_tails = lookup_table
    index = pd.Index(hash_ngrams(lookup_keys, lookup_tails))
    return counts[index.get_indexer(hash_ngrams(keys, tails))]


def _map_count_shards(
    runs_df: DataFrame,
    shard_func: Callable[[ShardRuns], Iterator[list]],
    bounds: np.ndarray,
) -> DataFrame:
    num_shards = len(bounds) + 1
    return runs.map_shards(
        runs_df.drop("summary"),
        num_shards,
        shard_func,
        _COUNTS_SCHEMA,
        kneser_ney.unpack,
    )


def _unpack_count_runs(batches: tasks.Batches) -> ShardRuns:
    for batch in batches:
        for kind, run in zip(batch["kind"], batch["run"]):
            yield kind.as_py(), kneser_ney.unpack(run.as_py())


def _collect_summaries(counts: DataFrame) -> dict[int, np.ndarray]:
    empty_summary = kneser_ney.summary(np.empty(0, np.int64))
    totals = F.array(*(F.sum(F.col("summary")[i]) for i in range(len(empty_summary))))
    totals_by_kind = dict(counts.groupBy("kind").agg(totals).collect())
    return {
        kind: np.array(totals_by_kind.get(kind, empty_summary))
        for kind in (_UNIGRAMS, _BIGRAMS, _TRIGRAMS)
    }
