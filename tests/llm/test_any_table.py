"""Edge cases every operator must handle: empty input, null rows and column name collisions."""

import pytest
from pyspark.sql import functions as F

from battedball.llm import (
    bpe,
    language_id,
    packing,
    pii,
    quality_rules,
    tables,
    tasks,
    token_files,
)
from battedball.llm.fingerprints import fingerprint_documents
from battedball.llm.licenses import scan_licenses
from battedball.llm.near_duplicates import near_duplicate_classes
from battedball.llm.quality_classifier import classify_by_perplexity
from battedball.llm.tokenizing import vocabulary_path
from battedball.session import new_scratch_folder
from tests.builders import collect_sorted_rows
from tests.llm.texts import generate_prose, rows

CONFLICTING_COLUMNS = """
    class_id column_0 content file_no fingerprint held_out ids kept key lang_pred length n_tokens
    node notices offset order piece quality root score sequence_id size spans start token_ids
""".split()


def pack(docs):
    vocab_path = vocabulary_path(tables.PACKING_VOCABULARY)
    return packing.pack_pieces(packing.chunk_documents(docs, vocab_path, 0))


def find_personal_data(docs):
    return pii.detect_pii(docs, pii.train_span_classifier(docs))


def judge(docs):
    model = quality_rules.train_quality_trees(
        docs, docs.selectExpr("doc_id", "1 AS quality")
    )
    return quality_rules.score_document_quality(docs, model)


def encode_and_decode(docs):
    return bpe.round_trip_texts(docs, vocabulary_path(tables.BPE_RANKS_FILENAME))


def identify_languages(docs):
    return language_id.identify_languages(docs, language_id.train_language_model(docs))


def classify(docs):
    return classify_by_perplexity(docs, docs)


def write_and_read(docs):
    output_dir = new_scratch_folder(docs.sparkSession, "tokens")
    token_files.write_token_files(
        docs, output_dir, vocabulary_path(tables.FILE_VOCABULARY), 2
    )
    return token_files.read_token_files(docs.sparkSession, output_dir)


ID_BASED_OPERATORS = [near_duplicate_classes, classify]
OPERATORS = [
    *ID_BASED_OPERATORS,
    pack,
    find_personal_data,
    judge,
    fingerprint_documents,
    encode_and_decode,
    identify_languages,
    write_and_read,
    scan_licenses,
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_input_returns_empty_output(spark, operator):
    assert operator(rows(spark)).collect() == []


@pytest.mark.parametrize("operator", OPERATORS)
def test_handles_nulls_duplicates_and_conflicting_columns(spark, operator):
    duplicate_row = (1, generate_prose(60), "north")
    docs = rows(
        spark,
        duplicate_row,
        duplicate_row,
        (2, None, None),
        (None, "no id"),
        (None, None, None),
    )
    baseline = collect_sorted_rows(operator(docs))

    assert len(baseline) == (4 if operator in ID_BASED_OPERATORS else 5)
    assert (
        collect_sorted_rows(
            operator(docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("x"))))
        )
        == baseline
    )


def test_output_column_replaces_passthrough_column_with_same_name(spark):
    docs = rows(spark, (1, "abc")).selectExpr(
        "doc_id", "text", "'old' AS Size", "7 AS `a.b`"
    )
    result_df = tasks.map_rows(
        docs,
        [tasks.sanitize_text()],
        lambda texts: [[len(texts[0].as_py())]],
        "size INT",
        docs.columns,
    )
    assert result_df.first().asDict() == {
        "doc_id": 1,
        "text": "abc",
        "a.b": 7,
        "size": 3,
    }
