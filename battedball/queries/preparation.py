"""Queries for data cleaning and feature engineering."""

from pyspark.sql import DataFrame, SparkSession

from battedball.domain import FEATURES, MEASUREMENT_COLUMNS, PROCESSED_COLUMNS
from battedball.operators import cleaning, features, profiles, requests
from battedball.queries.inputs import (
    load_request_features,
    load_processed_balls,
    load_raw_balls,
)
from battedball.sources.tables import read_table


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw table of blanks, empty rows, movement columns and per-season sparse columns."""
    return cleaning.clean(load_raw_balls(spark, data_dir))


def sparse_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw column's blank rate per season and the cleaning action applied to it."""
    return cleaning.column_report(
        cleaning.profile_blanks(load_raw_balls(spark, data_dir), ["season"])
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows removed by each cleaning rule and the rows left for training."""
    return cleaning.audit_cleaning(load_raw_balls(spark, data_dir))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ball's measurements as numbers and count the values that fail to parse."""
    measurements_df = load_raw_balls(spark, data_dir).select(
        "ball_id", *MEASUREMENT_COLUMNS
    )
    return features.parse_and_count_bad_cells(measurements_df)


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed table: typed measurements, derived features and a grouped outcome."""
    return load_processed_balls(spark, data_dir)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each processed column's type and missing count, showing how much will be imputed."""
    return profiles.missing_profile(
        load_processed_balls(spark, data_dir), PROCESSED_COLUMNS
    )


def derive_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model features for each distinct scoring request."""
    return load_request_features(spark, data_dir).select("request_id", *FEATURES)


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bulk request inputs that fail the entry form's validation rules."""
    return requests.validate_requests(read_table(spark, data_dir, "swing_requests"))
