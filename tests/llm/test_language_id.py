import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from battedball.llm import language_id, queries
from battedball.llm.language_id import identify_languages, train_language_model
from tests.builders import collect_sorted_rows
from tests.llm.texts import SYLLABLES, make_documents_df, generate_prose


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_prose(300, language=language) for language in SYLLABLES]
    return train_language_model(
        make_documents_df(spark, [*texts, None, "zzz"], [*SYLLABLES, "west", None])
    )


def ngrams(text):
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    grams = (
        w[i : i + n]
        for w in padded_words
        for n in (1, 2, 3, 4)
        for i in range(len(w) - n + 1)
    )
    return [gram for gram in grams if gram != " "]


def test_scores_match_reference_naive_bayes(spark):
    examples = [("Abc, ab-cd", "one"), ("bca dé", "one"), ("ab DÉ dc9b", "two")]
    counts = {lang: Counter() for _, lang in examples}
    for text, lang in examples:
        counts[lang].update(ngrams(text))
    vocabulary = set(counts["one"] + counts["two"])
    query_text = "AB cb q"
    known_ngrams = [gram for gram in ngrams(query_text) if gram in vocabulary]
    posteriors = {
        lang: prior
        * math.prod(
            (lang_counts[gram] + 0.1)
            / (lang_counts.total() + 0.1 * (len(vocabulary) + 1))
            for gram in known_ngrams
        )
        for (lang, lang_counts), prior in zip(counts.items(), (2, 1))
    }
    expected_lang = max(posteriors, key=posteriors.get)
    expected_score = (
        posteriors[expected_lang]
        / sum(posteriors.values())
        * len(known_ngrams)
        / len(ngrams(query_text))
    )

    trained_model = train_language_model(make_documents_df(spark, *zip(*examples)))
    assert [
        list(column) for column in trained_model.predict(pa.array([query_text]))
    ] == [
        [expected_lang],
        [pytest.approx(expected_score, rel=1e-4)],
    ]


def test_prediction_uses_full_text(spark, model):
    mixed_text = (
        generate_prose(2000, 1, "north") + " " + generate_prose(200_000, 1, "east")
    )
    predictions_df = identify_languages(
        make_documents_df(spark, [mixed_text, generate_prose(5, 2, "south").upper()]),
        model,
    )

    assert model.languages == ("east", "north", "south")
    assert collect_sorted_rows(
        predictions_df.where("score > 0.9"), "doc_id", "lang_pred"
    ) == [(0, "east"), (1, "south")]


def test_text_without_letters_is_undetermined_and_unseen_script_scores_zero(
    spark, model
):
    predictions_df = identify_languages(
        make_documents_df(spark, [None, "", " \n", "12 ½ 😀", "漢字"]), model
    )
    assert collect_sorted_rows(predictions_df) == [
        *((doc_id, "und", 0) for doc_id in range(4)),
        (4, "east", 0),
    ]


def test_all_texts_are_undetermined_without_labels(spark):
    docs = make_documents_df(spark, ["some words"], [None])
    assert collect_sorted_rows(
        identify_languages(docs, train_language_model(docs))
    ) == [(0, "und", 0)]


def test_rejects_matrix_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_MATRIX_CELLS", 100)
    with pytest.raises(ValueError, match="too many languages"):
        train_language_model(
            make_documents_df(spark, ["a", "b"], ["one", "two"]), buckets=64
        )


def test_classifies_held_out_documents_accurately(spark, data_dir, corpus):
    predictions = (
        queries.predicted_languages(spark, data_dir).toPandas().join(corpus, "doc_id")
    )

    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in predictions.doc_id
    ]
    assert len(predictions) == len(corpus) and predictions.score.between(0, 1).all()
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.98
