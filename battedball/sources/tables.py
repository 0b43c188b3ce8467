"""Declared schemas for the input tables, and helpers for reading and writing Parquet."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from battedball.domain import (
    RAW_COLUMNS,
    FLAG_COLUMNS,
    MEASUREMENT_COLUMNS,
    NUMERIC_FEATURES,
    PROCESSED_COLUMNS,
)
from battedball.sources.files import Location

CELL_COLUMNS = ", ".join(f"{name} STRING" for name in RAW_COLUMNS)
_MEASUREMENT_COLUMNS = ", ".join(f"{name} DOUBLE" for name in MEASUREMENT_COLUMNS)
_PROCESSED_TYPES = dict.fromkeys(NUMERIC_FEATURES, "DOUBLE") | dict.fromkeys(
    FLAG_COLUMNS, "BOOLEAN"
)
PROCESSED_SCHEMA = ", ".join(
    f"{name} {_PROCESSED_TYPES.get(name, 'STRING')}" for name in PROCESSED_COLUMNS
)

SCHEMAS = {
    "balls_in_play": f"ball_id BIGINT, season BIGINT, landed_at TIMESTAMP_NTZ, {CELL_COLUMNS}",
    "result_pages": (
        "page_id BIGINT, snapshot_date DATE, season BIGINT, page_no INT, "
        "fetched_at TIMESTAMP_NTZ, status INT, html STRING"
    ),
    "csv_files": "file_id BIGINT, export_name STRING, modified_at TIMESTAMP_NTZ, csv_text STRING",
    "swing_requests": (
        f"request_id BIGINT, requested_at TIMESTAMP_NTZ, {_MEASUREMENT_COLUMNS}, pitch_type STRING"
    ),
    "model_runs": (
        "run_id BIGINT, experiment_id BIGINT, stage STRING, candidate_no INT, model_name STRING, "
        "run_status STRING, updated_at TIMESTAMP_NTZ, accuracy DOUBLE, params_json STRING, "
        "class_names ARRAY<STRING>"
    ),
    "tracking_calls": (
        "call_id BIGINT, run_id BIGINT, logged_at TIMESTAMP_NTZ, field_name STRING, "
        "field_value STRING"
    ),
    "prediction_log": (
        "prediction_id BIGINT, run_id BIGINT, scored_at TIMESTAMP_NTZ, true_code INT, "
        "predicted_code INT, probabilities ARRAY<DOUBLE>"
    ),
    "importance_reports": "run_id BIGINT, kind STRING, feature STRING, importance DOUBLE",
    "artifact_files": (
        "artifact_id BIGINT, workspace_id BIGINT, file_name STRING, modified_at TIMESTAMP_NTZ, "
        "json_text STRING"
    ),
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``SCHEMAS``. The explicit schema avoids scanning Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame that is held in the JVM and needs no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)


def read_parquet_or_empty(location: Location, schema: str) -> DataFrame:
    """Read a Parquet table in schema column order, or return an empty DataFrame if it is absent."""
    if not location.exists():
        return create_local_dataframe(location.spark, [], schema)
    spark_schema = StructType.fromDDL(schema)
    return (
        location.spark.read.schema(spark_schema)
        .parquet(location.uri)
        .selectExpr(*spark_schema.names)
    )


def write_and_read_back(
    df: DataFrame, location: Location, *partition_by: str
) -> DataFrame:
    """Write ``df`` as a new Parquet table and return a DataFrame that reads from it."""
    df.write.partitionBy(*partition_by).parquet(location.uri)
    return location.spark.read.schema(df.schema).parquet(location.uri)


def overwrite_partitions(df: DataFrame, location: Location, *partition_by: str) -> None:
    """Overwrite the Parquet partitions present in ``df``, leaving all others unchanged."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(location.uri)
