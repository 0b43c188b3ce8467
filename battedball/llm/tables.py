"""Input tables and tokenizer vocabularies used by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from battedball.sources.tables import get_table_path

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

PACKING_VOCABULARY = "byte_bpe_50k.json"
PACKING_END_ID = 0
FILE_VOCABULARY = "word_bpe_49k.json"
FILE_END_ID = 2
BPE_RANKS_FILENAME = "byte_bpe_50k.tiktoken"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        get_table_path(data_dir, "documents")
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 0/1 ``quality`` and ``toxic`` labels, which cover a subset of the documents."""
    schema = "doc_id BIGINT, quality BIGINT, toxic BIGINT"
    return spark.read.schema(schema).parquet(get_table_path(data_dir, "labels"))
