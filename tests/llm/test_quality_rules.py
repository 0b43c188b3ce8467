import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from battedball.llm import queries
from battedball.llm.monotone_trees import BoostingParams, fit_trees
from battedball.llm.quality_rules import score_document_quality, train_quality_trees
from battedball.llm.text_statistics import compute_text_counts
from tests.builders import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    edge_case_text_strategy,
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"
WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_letters": sum(map(str.isalpha, text)),
        "n_distinct_words": len(set(words)),
        "n_stutters": sum(left == right for left, right in zip(words, words[1:])),
    }


@settings(deadline=None, max_examples=300)
@given(
    strategies.lists(
        edge_case_text_strategy | strategies.text("ab \n"), min_size=1, max_size=5
    )
)
def test_batch_counts_match_per_text_reference(texts):
    counts = compute_text_counts(pa.array(["skipped", *texts])[1:])
    for i, text in enumerate(texts):
        expected = reference_counts(text)
        assert {name: counts[name][i] for name in expected} == expected


def test_trees_respect_monotonic_constraints():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    effects = np.sin(9 * features) + features * [3, -3, 0]
    labels = effects.sum(axis=1) > np.median(effects.sum(axis=1))
    trees = fit_trees(features[:2000], labels[:2000], [1, -1, 0], BoostingParams())

    def probability_deltas(feature_index):
        sweeps = np.repeat(features[:50, None], 40, axis=1)
        sweeps[:, :, feature_index] = np.linspace(-0.5, 1.5, 40)
        return np.diff(trees.probability(sweeps.reshape(-1, 3)).reshape(50, 40))

    assert probability_deltas(0).min() >= 0 and probability_deltas(1).max() <= 0
    assert probability_deltas(2).min() < 0 < probability_deltas(2).max()
    assert ((trees.probability(features[2000:]) > 0.5) == labels[2000:]).mean() > 0.8


def test_trees_reject_junk_that_passes_base_rules(spark):
    texts = [generate_prose(80, seed) for seed in range(120)]
    texts[1::2] = [text.replace(" ", "$$ ") for text in texts[1::2]]
    valid_labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(100)]
    edge_case_labels = [(1, 1), (0, None), (None, 1), (2, 7), (999, 0)]
    docs = make_documents_df(spark, texts)
    labels = spark.createDataFrame(valid_labels + edge_case_labels, LABELS_SCHEMA)
    predictions = score_document_quality(
        docs, train_quality_trees(docs, labels, max_rows=60)
    )

    assert collect_sorted_rows(predictions, "doc_id", "base_failed", "kept") == [
        (doc_id, False, doc_id % 2 == 0) for doc_id in range(120)
    ]


def test_only_base_rules_apply_without_labels(spark):
    unique_words = [f"w{i}" for i in range(100)]
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:75] + unique_words[:25],
        unique_words[:74] + unique_words[:26],
    ]
    docs = make_documents_df(spark, [*map(" ".join, boundary_cases), *EDGE_CASE_TEXTS])
    trees = train_quality_trees(docs, spark.createDataFrame([], LABELS_SCHEMA))
    kept_by_doc_id = collect_by_doc_id(score_document_quality(docs, trees), "kept")

    assert kept_by_doc_id == {
        doc_id: doc_id in (1, 2) for doc_id in range(4 + len(EDGE_CASE_TEXTS))
    }


@pytest.fixture(scope="module")
def verdicts(spark, data_dir):
    return (
        queries.quality_predictions(spark, data_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )


def test_corpus_counts_match_reference_sql(verdicts, corpus):
    with duckdb.connect() as connection:
        connection.register("documents", corpus.reset_index())
        expected = (
            connection.sql(queries.BASE_COUNTS_SQL)
            .df()
            .set_index("doc_id")
            .sort_index()
        )
    assert verdicts[expected.columns].to_dict() == expected.to_dict()


def test_keeps_high_quality_and_rejects_low_quality_documents(verdicts, corpus):
    assert verdicts.kept[(corpus.quality == 1) & ~verdicts.base_failed].mean() > 0.98
    assert verdicts.kept[corpus.quality == 0].mean() < 0.05
