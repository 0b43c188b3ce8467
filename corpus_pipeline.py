"""Five-stage pipeline that turns raw documents into packed training data.

Each stage takes the Spark session, the previous stage's output and the input data directory. All
stages but the last return exactly the columns of ``documents``. Every stage accepts empty input,
and handles nulls and duplicate rows as documented by its operator.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from battedball.llm import language_id, packing, pii, quality_classifier, tables, tasks
from battedball.llm.near_duplicates import drop_near_duplicates
from battedball.llm.tables import DOCUMENT_COLUMNS
from battedball.llm.tokenizing import vocabulary_path
from battedball.session import build_session

MIN_LANGUAGE_SCORE = 0.65


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on ``lang`` and keep the confidently classified documents.

    ``lang`` is overwritten with the prediction. Null texts and texts with no letters are dropped.
    If no row has a language label, all rows are dropped.
    """
    model = language_id.train_language_model(docs)
    scored_df = language_id.identify_languages(docs, model, keep=DOCUMENT_COLUMNS)
    confident_df = scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return confident_df.withColumn("lang", F.col("lang_pred")).select(*DOCUMENT_COLUMNS)


def keep_fluent_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop high-perplexity documents, using a model trained on those marked good in ``labels``."""
    trusted_ids_df = quality_classifier.trusted_ids(tables.read_labels(spark, sf_dir))
    classified_df = quality_classifier.classify_by_perplexity(docs, trusted_ids_df)
    return tasks.drop_rejected_documents(docs.select(*DOCUMENT_COLUMNS), classified_df)


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. No rows are dropped."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    redacted_df = pii.redact_pii(docs, pii.train_span_classifier(docs))
    return redacted_df.withColumn("n_chars", F.char_length("text").cast("long"))


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then pack the chunks into 1,024-token sequences."""
    vocab_path = vocabulary_path(tables.PACKING_VOCABULARY)
    return packing.pack_pieces(
        packing.chunk_documents(docs, vocab_path, tables.PACKING_END_ID)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_fluent_text),
    ("near_dedup", keep_one_of_each_copy),
    ("pii", redact_personal_data),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = tables.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = tasks.materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the padded sequences as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args(argv)
    chunks_df = run(build_session(), args.data_dir)
    packing.assemble_sequences(chunks_df, tables.PACKING_END_ID).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
