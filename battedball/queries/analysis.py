"""Exploratory analysis of how swing and pitch features relate to outcomes."""

from pyspark.sql import DataFrame, SparkSession

from battedball.domain import NUMERIC_FEATURES
from battedball.operators import profiles, statistics
from battedball.plans.workspace import Workspace
from battedball.queries.inputs import (
    load_processed_balls,
    load_repartitioned_balls,
    load_raw_balls,
)
from battedball.session import materialize


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count balls per raw result label and per grouped outcome, ranked by count."""
    return profiles.class_distribution(load_raw_balls(spark, data_dir))


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct result labels with their outcomes, exposing any unmapped labels."""
    return profiles.distinct_labels(load_raw_balls(spark, data_dir))


def outcome_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each feature per outcome and also write them as a report."""
    profile = materialize(
        profiles.outcome_profile(load_repartitioned_balls(spark, data_dir))
    )
    Workspace.scratch(spark).report("outcome_profile", profile)
    return profile


def outcome_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each feature's median per outcome in a single pass, within 1% rank error."""
    balls = load_repartitioned_balls(spark, data_dir).withColumnRenamed(
        "result", "outcome"
    )
    return statistics.estimate_medians(
        balls, NUMERIC_FEATURES, ["outcome"], rank_error=0.01
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of numeric features over rows where both are non-null."""
    return statistics.correlations(
        load_repartitioned_balls(spark, data_dir), NUMERIC_FEATURES
    )


def outcome_rates_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome rates by pitch category and location."""
    return profiles.outcome_rates(load_processed_balls(spark, data_dir))


def player_outcome_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's swing metrics per outcome with the baseline for all players."""
    return profiles.player_profile(load_repartitioned_balls(spark, data_dir))
