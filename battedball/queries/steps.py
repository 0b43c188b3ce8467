"""Queries that run individual pipeline steps, to inspect each transformation in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from battedball.domain import CATEGORICAL_FEATURES, FLAG_COLUMNS
from battedball.functions.display import slug
from battedball.operators import cleaning, features, metrics, prediction_log
from battedball.operators.preprocessing import category
from battedball.operators.seasons import in_own_refresh
from battedball.queries.inputs import (
    load_trainable_balls,
    load_page_tables,
    load_processed_balls,
    load_raw_balls,
)
from battedball.sources.html_pages import header_report
from battedball.sources.tables import read_table


def season_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages each refresh reads, covering the refresh year and the previous two."""
    pages_df = in_own_refresh(read_table(spark, data_dir, "result_pages"))
    return pages_df.select("page_id", "snapshot_date", "season").distinct()


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each page header to its column name, or to null if the header is ignored."""
    return header_report(load_page_tables(spark, data_dir))


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace blank values in the raw table with null."""
    return cleaning.blanks_to_null(load_raw_balls(spark, data_dir))


def drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw rows that have no values."""
    return cleaning.drop_empty_rows(load_raw_balls(spark, data_dir))


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw columns that are blank in every row."""
    return cleaning.drop_empty_columns(load_raw_balls(spark, data_dir))


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each raw column to null in the seasons where it is almost entirely blank."""
    raw_df = load_raw_balls(spark, data_dir)
    return cleaning.nullify_sparse_columns(
        raw_df, cleaning.profile_blanks(raw_df, ["season"])
    )


def drop_named_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the movement and identifier columns from the raw table."""
    return features.drop_identifiers(
        cleaning.drop_movement_columns(load_raw_balls(spark, data_dir))
    )


def drop_sentinel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw rows where a relevant column holds the sentinel value for untracked data."""
    return features.drop_untracked_rows(load_raw_balls(spark, data_dir))


def drop_missing_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw rows that have no result label."""
    return features.drop_unlabelled_rows(load_raw_balls(spark, data_dir))


def drop_leakage_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the post-contact columns from the raw table to prevent target leakage."""
    return features.drop_post_contact_columns(load_raw_balls(spark, data_dir))


def location_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inside, high and low pitch location flags for each processed ball."""
    return load_processed_balls(spark, data_dir).select(
        "ball_id", "px", "pz", *FLAG_COLUMNS
    )


def pitch_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pitch type and its category for each processed ball."""
    return load_processed_balls(spark, data_dir).select(
        "ball_id", "pitch_type", "pitch_category"
    )


def swing_efficiency_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bat speed per foot of swing length for each processed ball."""
    columns = ("ball_id", "bat_speed", "swing_length", "swing_efficiency_ratio")
    return load_processed_balls(spark, data_dir).select(*columns)


def speed_differential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bat speed minus pitch velocity for each processed ball."""
    columns = ("ball_id", "bat_speed", "pitch_velocity", "speed_differential")
    return load_processed_balls(spark, data_dir).select(*columns)


def outcome_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original result and its outcome class for each processed ball."""
    return load_processed_balls(spark, data_dir).select(
        "ball_id", "result_original", "result"
    )


def rare_class_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed balls whose outcome class is frequent enough to train on."""
    return load_trainable_balls(spark, data_dir).select("ball_id", "season", "result")


def constant_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast categorical features to strings and impute missing values with a dedicated category."""
    processed_df = load_processed_balls(spark, data_dir)
    imputed_cols = (
        category(processed_df, name).alias(name) for name in CATEGORICAL_FEATURES
    )
    return processed_df.select("ball_id", *imputed_cols)


def format_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the most likely outcome of each logged prediction for display."""
    log_df, runs_df = (
        read_table(spark, data_dir, name) for name in ("prediction_log", "model_runs")
    )
    ranked_df = prediction_log.rank_probabilities(
        prediction_log.check_probabilities(log_df, runs_df)
    )
    return ranked_df.filter("outcome_rank = 1").select(
        "prediction_id",
        "outcome",
        slug(F.col("outcome")).alias("outcome_slug"),
        "percent_text",
    )


def _scores_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    confusion_df = prediction_log.confusion_counts(
        read_table(spark, data_dir, "prediction_log")
    )
    return metrics.summary_scores(confusion_df, ["run_id"])


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accuracy of each run in the prediction log, whether or not the run is stored."""
    return _scores_by_run(spark, data_dir).select(
        "run_id", "prediction_count", "accuracy"
    )


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return support-weighted precision, recall and F1 for each run in the prediction log."""
    return _scores_by_run(spark, data_dir).select("run_id", *metrics.WEIGHTED_SCORES)
