import functools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from battedball.llm import kneser_ney, perplexity, quality_classifier, queries, runs
from battedball.llm.perplexity import score_perplexity, train_ngram_model
from battedball.llm.quality_classifier import classify_by_perplexity, trusted_ids
from battedball.llm.text_arrays import hash_strings
from battedball.session import shared_folder
from battedball.sources.files import Location
from tests.builders import collect_sorted_rows, collect_sorted_values
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, generate_prose, rows


def trigrams(text):
    tokens = [None, None, *re.findall(r"\w+|[^\w\s]+", text or ""), None]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceKneserNeyModel:
    """Textbook, dictionary-based implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts):
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in trigrams(text))
        for context_size in (2, 1, 0):
            for (*context, token), count in counts.items():
                self.followers[tuple(context)][token] = count
            n = Counter(counts.values())
            y = n[1] / max(n[1] + 2 * n[2], 1)
            estimates = [k - (k + 1) * y * n[k + 1] / max(n[k], 1) for k in (1, 2, 3)]
            is_valid = min(estimates) > 0 and all(n[k] for k in (1, 2, 3, 4))
            self.discounts[context_size] = (
                [0, *estimates] if is_valid else [0, 0.5, 1, 1.5]
            )
            counts = Counter(ngram[1:] for ngram in counts)

    @functools.cache
    def mass(self, context):
        counts = self.followers[context].values()
        discounts = self.discounts[len(context)]
        return sum(discounts[min(n, 3)] for n in counts), sum(counts)

    def probability(self, context, token):
        uniform_prob = 1 / max(len(self.followers[()]) + 1, 2**16)
        lower_order_prob = (
            self.probability(context[1:], token) if context else uniform_prob
        )
        counts = self.followers.get(context)
        discounts = self.discounts[len(context)]
        if not counts:
            return lower_order_prob
        (backoff_mass, total), count = self.mass(context), counts.get(token, 0)
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / total

    def perplexity(self, text):
        log_probs = [
            math.log(self.probability(ngram[:2], ngram[2])) for ngram in trigrams(text)
        ]
        return math.exp(-sum(log_probs) / len(log_probs))


@settings(deadline=None)
@given(
    strategies.lists(strategies.tuples(*[strategies.integers(-(2**63), 2**63 - 1)] * 2))
)
def test_run_pack_unpack_round_trip(records):
    columns = list(np.array(records, np.int64).reshape(-1, 2).T)
    assert np.array_equal(runs.unpack(runs.pack(columns)), columns)


def test_sums_are_correct_with_frequent_merges(monkeypatch):
    monkeypatch.setattr(runs, "_RECORDS_PER_MERGE", 10)
    keys = np.random.default_rng(0).integers(-20, 20, (30, 7))
    totals = runs.merge_sums([batch, np.ones(7, int)] for batch in keys)
    assert np.array_equal(totals, np.unique(keys, return_counts=True))


def test_partial_sums_are_bounded_in_size_and_preserve_totals(monkeypatch):
    monkeypatch.setattr(runs, "_RECORDS_PER_MERGE", 10)
    keys = np.arange(210).reshape(30, 7) // 2
    partial_sums = list(
        runs.iter_partial_sums([batch, np.ones(7, int)] for batch in keys)
    )

    assert max(len(partial[0]) for partial in partial_sums) < 10 + 7
    assert np.array_equal(
        runs.merge_sums(partial_sums), np.unique(keys, return_counts=True)
    )


@pytest.mark.parametrize("known, possible", [(7, 2**16), (70_000, 70_001)])
def test_probabilities_sum_to_one_in_seen_and_unseen_contexts(known, possible):
    ids = np.arange(possible)
    counts = np.resize([1, 1, 1, 2, 2, 3, 4], known)
    padded_counts = np.pad(counts, (0, possible - known))
    unigrams = kneser_ney.unigram_probabilities(
        padded_counts, kneser_ney.summary(counts)
    )
    discounts = np.array([0, 0.6, 1, 1.4])
    order = kneser_ney.Order.of(
        np.full(3, 5), 5 << 32 | ids[3:6], np.array([1, 2, 9]), discounts
    )
    for context in (5, 6):
        probabilities = order.interpolate(
            np.full(possible, context), context << 32 | ids, unigrams
        )
        assert probabilities.sum() == pytest.approx(1)


def test_scores_match_reference_when_vocabulary_exceeds_16_bits(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "_LAYOUT_SHARE", 1.0)
    rng = random.Random(0)
    words = [f"w{i}" for i in range(90_000)]
    phrases = [" ".join(words[i : i + 3]) for i in range(0, len(words), 3)]
    phrases += rng.choices(phrases, k=30_000)
    train_texts = [" ".join(phrases[i : i + 100]) for i in range(0, len(phrases), 100)]
    eval_texts = [
        *train_texts[::40],
        *(" ".join(rng.sample(words, 20)) for _ in range(10)),
    ]
    eval_texts += [*phrases[:20], "never seen", "w1 w2 new w89998 w89999", ""]
    model = train_ngram_model(make_documents_df(spark, train_texts))
    reference = ReferenceKneserNeyModel(train_texts)

    assert collect_sorted_rows(
        score_perplexity(make_documents_df(spark, eval_texts), model)
    ) == [
        (
            doc_id,
            len(trigrams(text)),
            pytest.approx(reference.perplexity(text), rel=1e-3),
        )
        for doc_id, text in enumerate(eval_texts)
    ]


def test_sharded_scores_match_reference_with_skewed_context(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "_LAYOUT_SHARE", 1.0)
    skewed_text = " ".join(
        f"ha ha ha ha ha {word}" for word in generate_prose(1500, 50).split()
    )
    train_texts = [
        skewed_text,
        None,
        *(generate_prose(300, seed) for seed in range(10)),
    ]
    eval_texts = [
        skewed_text,
        None,
        "",
        "never seen",
        train_texts[2],
        *(generate_prose(99, n) for n in range(20, 25)),
    ]
    model = train_ngram_model(make_documents_df(spark, train_texts))
    reference = ReferenceKneserNeyModel(train_texts)
    nondeterministic_key = F.expr("reflect('java.lang.Math', 'random')")
    unordered_df = make_documents_df(spark, eval_texts).sortWithinPartitions(
        nondeterministic_key
    )
    results = [
        collect_sorted_rows(score_perplexity(unordered_df, model, num_passes))
        for num_passes in (1, 2)
    ]

    assert len(model.bounds) == 2 and results[0] == results[1]
    assert results[0] == [
        (
            doc_id,
            len(trigrams(text)),
            pytest.approx(reference.perplexity(text), rel=1e-3),
        )
        for doc_id, text in enumerate(eval_texts)
    ]


def test_shard_count_scales_with_input_without_changing_scores(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "_LAYOUT_SHARE", 1.0)
    docs = make_documents_df(spark, [generate_prose(300, seed) for seed in range(10)])
    default_model = train_ngram_model(docs)
    expected = collect_sorted_rows(score_perplexity(docs, default_model))
    monkeypatch.setattr(runs, "RECORDS_PER_SHARD", 500)
    small_shard_model = train_ngram_model(docs)
    monkeypatch.setattr(runs, "RECORDS_PER_SHARD", 2)

    assert len(small_shard_model.bounds) >= 5 > len(default_model.bounds)
    assert collect_sorted_rows(score_perplexity(docs, small_shard_model)) == expected


def test_per_language_thresholds_reject_junk_and_keep_prose(spark):
    """The second language has less training text, so all its documents have higher perplexity."""
    languages = ["north"] * 200 + ["south"] * 100
    texts = [
        generate_prose(150, seed, language) for seed, language in enumerate(languages)
    ]
    junk_ids = [190, 191, 192, 290, 291]
    for doc_id in junk_ids:
        texts[doc_id] = " ".join(random.Random(0).sample(texts[doc_id].split(), 150))
    trusted_df = spark.range(150).union(spark.range(200, 240)).toDF("doc_id")
    predictions = classify_by_perplexity(
        make_documents_df(spark, texts, languages), trusted_df
    ).toPandas()
    rejected_ids = set(predictions.doc_id[~predictions.kept])
    thresholds = predictions.groupby("lang").threshold.max()

    assert rejected_ids >= set(junk_ids) and len(rejected_ids) <= 30
    assert thresholds["north"] < thresholds["south"]


def make_shuffled_text(seed):
    """Generate synthetic junk text by shuffling the words of generated prose."""
    return " ".join(random.Random(seed).sample(generate_prose(150, seed).split(), 150))


def test_rejects_junk_when_one_text_and_one_source_each_make_up_a_third_of_rows(spark):
    clean = [generate_prose(150, seed) for seed in range(190)]
    clean += [generate_prose(12, seed) for seed in range(190, 200)]
    junk = [make_shuffled_text(200)] * 200 + [
        make_shuffled_text(seed) for seed in range(201, 401)
    ]
    trusted_df = spark.range(150).toDF("doc_id")
    baseline, contaminated = (
        classify_by_perplexity(make_documents_df(spark, texts), trusted_df).toPandas()
        for texts in (clean, clean + junk)
    )

    assert sorted(contaminated.doc_id[contaminated.kept]) == list(range(200))
    assert set(contaminated.threshold) == set(baseline.threshold)


def test_language_without_trusted_text_falls_back_to_its_distinct_texts(spark):
    clean = [generate_prose(150, seed) for seed in range(160)]
    junk = [make_shuffled_text(200)] * 100 + [
        make_shuffled_text(seed) for seed in range(201, 231)
    ]
    docs = make_documents_df(spark, clean + junk, ["north"] * 100 + [None] * 190)
    predictions = classify_by_perplexity(docs, spark.range(100).toDF("doc_id"))
    assert collect_sorted_values(predictions.where("kept"), "doc_id") == list(
        range(160)
    )


def test_language_with_few_trusted_texts_still_gets_a_holdout_set(spark):
    sizes = {"north": 30, "south": 4, None: 1}
    records = [
        (lang, 1000 * n + 10 * i + 1) for lang, n in sizes.items() for i in range(n)
    ]
    examples = spark.createDataFrame(records * 2, "lang STRING, digest BIGINT")
    held_out = (
        quality_classifier._add_holdout_flag(examples).where("held_out").collect()
    )
    assert Counter(row.lang for row in held_out) == {
        "north": 2 * 5,
        "south": 2 * 2,
        None: 2 * 1,
    }


def test_keeps_all_edge_case_documents_without_trusted_text(spark):
    docs = rows(
        spark, *enumerate(EDGE_CASE_TEXTS), (3, "word", "north"), (None, "no id")
    )
    predictions = classify_by_perplexity(docs, docs.limit(0)).collect()

    assert len(predictions) == len(EDGE_CASE_TEXTS) + 1 and all(
        row.kept for row in predictions
    )
    assert [(row.lang, row.n_tokens) for row in predictions if row.doc_id == 3] == [
        ("north", 4)
    ]


def test_trusted_ids_require_consistent_good_labels(spark):
    labels = [
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, 0, 0),
        (5, None, 0),
        (6, 1, 0),
        (6, 0, 0),
    ]
    trusted_df = trusted_ids(
        spark.createDataFrame(labels, "doc_id INT, quality INT, toxic INT")
    )
    assert collect_sorted_values(trusted_df, "doc_id") == [1, 2]


def test_rejects_corpus_junk_and_keeps_unlabelled_prose(spark, data_dir, corpus):
    predictions = (
        queries.perplexity_predictions(spark, data_dir).drop("lang").toPandas()
    )
    predictions = predictions.join(corpus, "doc_id")
    is_junk = predictions.text.str.contains(r"!!|&&&|###|\|")
    has_repeated_words = predictions.text.map(
        lambda text: bool(re.search(r"(\S+ )\1{3}", text))
    )

    assert len(predictions) == len(corpus)
    assert (
        predictions.kept[
            predictions.quality.isna() & ~is_junk & ~has_repeated_words
        ].mean()
        > 0.98
    )
    assert predictions.kept[is_junk].mean() < 0.3


def test_intermediate_data_is_deleted_before_scoring(spark, monkeypatch):
    shared_dir = Location(spark, shared_folder(spark))
    preexisting = set(shared_dir.children())
    present_at_scoring = set()

    def score_spy(*args):
        present_at_scoring.update(
            name.rpartition("-")[0] for name in set(shared_dir.children()) - preexisting
        )
        return score_perplexity(*args)

    monkeypatch.setattr(quality_classifier, "score_perplexity", score_spy)
    docs = make_documents_df(spark, [generate_prose(40, seed) for seed in range(20)])

    assert classify_by_perplexity(docs, spark.range(15).toDF("doc_id")).count() == 20
    assert "ngram-counts" in present_at_scoring and present_at_scoring.isdisjoint(
        {"trusted-texts", "bigrams", "unigrams"}
    )


def test_rare_tokens_increase_the_number_of_scoring_passes(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "_LAYOUT_SHARE", 1.0)
    monkeypatch.setattr(perplexity, "_SMALL_SHUFFLE_BYTES", 1)
    common_text = "abcd " * 5000
    rare_text = "".join(f"{i:04} " for i in range(5000))
    model = train_ngram_model(make_documents_df(spark, [common_text]))
    common_passes, rare_passes = (
        perplexity._estimate_num_passes(
            make_documents_df(spark, [text]), len(text), model
        )
        for text in (common_text, rare_text)
    )

    assert common_passes == perplexity.NUM_PASSES < rare_passes


@pytest.mark.parametrize("slot_bits", [2, 18])
def test_token_codes_are_correct_for_any_length_and_hash_slot(monkeypatch, slot_bits):
    monkeypatch.setattr(kneser_ney, "_SLOT_BITS", slot_bits)
    stems = [letter * size for letter in "a\0ü" for size in (1, 2, 3, 6, 7, 8, 9, 257)]
    words = [variant for stem in stems for variant in (stem, f"b{stem}", f"{stem}b")]
    vocabulary = kneser_ney.CommonTokenVocabulary(
        pa.array(words[::2], pa.large_binary())
    )
    codes, tails = vocabulary.codes(kneser_ney.Tokens.of(pa.array([" ".join(words)])))

    assert (
        codes[::2].tolist() == list(range(1, len(words) // 2 + 1))
        and not tails[::2].any()
    )
    assert [
        int(tail) * (kneser_ney.NUM_TOKEN_IDS - kneser_ney.NUM_COMMON_TOKEN_IDS)
        + int(code)
        - kneser_ney.NUM_COMMON_TOKEN_IDS
        for code, tail in zip(codes[1::2], tails[1::2])
    ] == hash_strings(pa.array(words[1::2])).tolist()


def test_rare_tokens_with_colliding_keys_are_counted_separately():
    samples = np.random.default_rng(0).integers(0, [2, 3000], (20_000, 2))
    keys = kneser_ney.NUM_COMMON_TOKEN_IDS + samples[:, 0]
    tails = samples[:, 1:] * (0, 0, 1)
    keys, counts, tails = kneser_ney.aggregate_ngram_counts(
        keys, np.ones_like(keys), tails
    )

    actual = zip(zip(keys - kneser_ney.NUM_COMMON_TOKEN_IDS, tails[:, 2]), counts)
    assert sorted(actual) == sorted(Counter(map(tuple, samples)).items())
    assert keys.tolist() == sorted(keys)


def test_scoring_pass_builds_only_candidate_trigrams_for_its_shards():
    vocabulary = kneser_ney.CommonTokenVocabulary(
        pa.array(list("abcd"), pa.large_binary())
    )
    texts = pa.array(["a b c d", "", "c c b", "d"])
    encoded = kneser_ney.CodedTexts.of(texts, vocabulary)
    keys = kneser_ney.extract_trigrams(texts, vocabulary)[0]
    bounds = np.array([(2 << 32) - 1, (3 << 32) + 5])
    positions = encoded.places_after(
        perplexity._token_mask_for_shards(bounds, np.array([False, True, False]))
    )

    assert encoded.keys_at(positions).tolist() == [
        key for key in keys if key >> 32 in (2, 3)
    ]
