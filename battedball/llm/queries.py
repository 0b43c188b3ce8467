"""Queries that apply each operator to the ``documents`` table, hashing large outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from battedball.llm import (
    bpe,
    language_id,
    packing,
    pii,
    quality_rules,
    tables,
    token_files,
)
from battedball.llm.licenses import scan_licenses
from battedball.llm.near_duplicates import near_duplicate_classes
from battedball.llm.pii_spans import BASE_KINDS
from battedball.llm.quality_classifier import classify_by_perplexity, trusted_ids
from battedball.llm.tables import read_documents, read_labels
from battedball.llm.tokenizing import vocabulary_path
from battedball.session import new_scratch_folder

# Independent DuckDB SQL implementation of the counts and base rules in ``quality_predictions``.
BASE_COUNTS_SQL = r"""
WITH split AS (
    SELECT
        doc_id,
        regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        list_filter(
            string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^ \t-\r]')
        ) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id, three_words) AS uses
    FROM (
        SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w
        FROM (SELECT doc_id, unnest(words) word, generate_subscripts(words, 1) place FROM split)
        WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    ) AS runs(doc_id, place, three_words)
    WHERE three_words IS NOT NULL
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS covered FROM windows WHERE uses > 1)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk within the packed 1,024-token sequences."""
    vocab_path = vocabulary_path(tables.PACKING_VOCABULARY)
    docs = read_documents(spark, data_dir)
    chunks = packing.chunk_documents(docs, vocab_path, tables.PACKING_END_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def pii_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of the base spans."""
    docs = read_documents(spark, data_dir)
    detections = pii.detect_pii(docs, pii.train_span_classifier(docs))
    detections = detections.withColumn(
        "base", F.filter("spans", lambda span: span.base)
    )

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span.kind == kind)).cast("long")

    return detections.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(_format_spans("base"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
        (F.size("spans") - F.size("base")).cast("long").alias("n_added"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether to keep it."""
    return near_duplicate_classes(read_documents(spark, data_dir))


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and boosted trees."""
    docs = read_documents(spark, data_dir)
    model = quality_rules.train_quality_trees(docs, read_labels(spark, data_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored_df = quality_rules.score_document_quality(docs, model)
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "score")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    encoded_df = bpe.round_trip_texts(
        read_documents(spark, data_dir), vocabulary_path(tables.BPE_RANKS_FILENAME)
    )
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", held_out.eqNullSafe(True)
    )
    model = language_id.train_language_model(docs.filter(~F.col("held_out")))
    return language_id.identify_languages(docs, model, keep=("doc_id", "held_out"))


def perplexity_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and keep flag from a model trained on trusted documents."""
    trusted_doc_ids = trusted_ids(read_labels(spark, data_dir))
    return classify_by_perplexity(read_documents(spark, data_dir), trusted_doc_ids)


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each document's offset and checksum."""
    folder = new_scratch_folder(spark, "tokens")
    vocab_path = vocabulary_path(tables.FILE_VOCABULARY)
    docs = read_documents(spark, data_dir)
    token_files.write_token_files(docs, folder, vocab_path, tables.FILE_END_ID)
    tokens_df = token_files.read_token_files(spark, folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licenses, restricted-use flag and all notices as JSON."""
    scanned_df = scan_licenses(read_documents(spark, data_dir))
    confirmed = F.filter("notices", lambda notice: notice.confirmed)
    return scanned_df.select(
        "doc_id",
        F.size("notices").cast("long").alias("n_notices"),
        F.array_join(F.sort_array(F.array_distinct(confirmed.license)), ",").alias(
            "licenses"
        ),
        F.array_contains(confirmed.terms, "restricted").alias("restricted"),
        F.to_json("notices").alias("notices"),
    )


def _format_spans(spans_col: str) -> Column:
    """Join spans as comma-separated ``kind:start:end``, sorted by kind (base first) and start."""

    def sort_key(span: Column) -> Column:
        kind_rank = F.array_position(
            F.array(*map(F.lit, BASE_KINDS), span.kind), span.kind
        )
        return F.struct(
            kind_rank, *(span[field].alias(field) for field in ("kind", "start", "end"))
        )

    sorted_spans = F.sort_array(F.transform(spans_col, sort_key))
    formatted = F.transform(
        sorted_spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")
