"""Tests for the corpus pipeline. The email address used here is synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from battedball.llm import tasks
from battedball.llm.tables import DOCUMENTS_SCHEMA, PACKING_VOCABULARY
from tests.llm.test_tokenizing import encode_whole_text
from tests.llm.texts import collect_by_doc_id, generate_prose, rows

NO_LETTERS, FOREIGN, JUNK, COPY, NEAR_COPY, PERSONAL, UNLABELLED = range(101, 108)
CLEAN_DOCS = [(seed, generate_prose(120, seed), "north") for seed in range(60)]
PLANTED_DOCS = [
    (100, None, "north"),
    (NO_LETTERS, "123 456", "north"),
    (FOREIGN, generate_prose(50, language="east"), None),
    (JUNK, generate_prose(120, 70).upper().replace(" ", "!! "), "north"),
    (COPY, CLEAN_DOCS[0][1], "north"),
    (NEAR_COPY, CLEAN_DOCS[1][1] + " skorvi", "north"),
    (PERSONAL, generate_prose(120, 71) + " sk@or.example", "north"),
    (UNLABELLED, generate_prose(120, 72), None),
    CLEAN_DOCS[2],
]


@pytest.fixture
def tables_in(spark, folder):
    def write_tables(docs):
        docs.write.parquet((folder / "documents.parquet").uri)
        labels = docs.filter(f"doc_id != {JUNK}").selectExpr(
            "doc_id", "1 AS quality", "0 AS toxic"
        )
        labels.write.parquet((folder / "labels.parquet").uri)
        return folder.uri

    return write_tables


def test_each_stage_processes_the_previous_stage_output(spark, tables_in):
    docs = rows(spark, *CLEAN_DOCS, *PLANTED_DOCS)
    data_dir = tables_in(docs)
    input_dtypes = docs.dtypes
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        conflicting_columns_df = docs.selectExpr(
            "*", "0 AS score", "false AS kept", "'x' AS key", "0 AS length"
        )
        docs = tasks.materialize(stage(spark, conflicting_columns_df, data_dir), name)
        stage_outputs[name] = collect_by_doc_id(docs)
    language_filtered, quality_filtered, deduplicated, redacted, packed = (
        stage_outputs.values()
    )

    assert {record[0] for record in CLEAN_DOCS + PLANTED_DOCS} - set(
        language_filtered
    ) == {100, NO_LETTERS, FOREIGN}
    assert language_filtered[UNLABELLED].lang == "north"
    assert set(language_filtered) - set(quality_filtered) == {JUNK}
    assert set(quality_filtered) - set(deduplicated) == {COPY, NEAR_COPY}
    assert [
        doc_id
        for doc_id in deduplicated
        if redacted[doc_id].text != deduplicated[doc_id].text
    ] == [PERSONAL]
    assert redacted[PERSONAL].text.endswith(" [EMAIL]")
    assert all(row.n_chars == len(row.text) for row in redacted.values())
    assert docs.count() == len(redacted)
    for doc_id, row in redacted.items():
        ids = np.frombuffer(packed[doc_id].ids, "<u4").tolist()
        assert ids == [*encode_whole_text(PACKING_VOCABULARY, row.text), 0]


def test_pipeline_handles_empty_input(spark, folder, tables_in, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    corpus_pipeline.main(
        [tables_in(spark.createDataFrame([], DOCUMENTS_SCHEMA)), (folder / "out").uri]
    )
    sequences = spark.read.parquet((folder / "out").uri)
    assert sequences.isEmpty() and sequences.columns == [
        "sequence_id",
        "n_tokens",
        "pieces",
        "ids",
    ]
