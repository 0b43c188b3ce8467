"""Queries that build model inputs from the processed table: labels, splits and encoded features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from battedball.domain import (
    CATEGORICAL_FEATURES,
    EXPLANATION_SAMPLE_SIZE,
    FEATURES,
    NUMERIC_FEATURES,
)
from battedball.operators import sampling
from battedball.operators.artifacts import newest_workspace
from battedball.operators.labels import ClassSummary, drop_rare_classes
from battedball.operators.long_form import FeatureMatrix, Indicators
from battedball.operators.preprocessing import Preprocessor, estimate_imputed_values
from battedball.plans.final import write_selected_table
from battedball.plans.stored_balls import BALL_KEY
from battedball.plans.workspace import Workspace
from battedball.queries.inputs import (
    load_request_features,
    load_trainable_balls,
    load_processed_balls,
    load_repartitioned_balls,
)
from battedball.sources.tables import read_table, write_and_read_back

FIRST_UNSEEN_SEASON = 2025


def _save_label_dictionary(classes: ClassSummary, workspace: Workspace) -> DataFrame:
    return write_and_read_back(
        classes.dictionary(), workspace.root / "label_dictionary"
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the label dictionary in alphabetical order; rare outcomes get no index."""
    return _save_label_dictionary(
        ClassSummary.of(load_processed_balls(spark, data_dir)), Workspace.scratch(spark)
    )


def features_and_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table of features and encoded labels; drop and report rare outcomes."""
    workspace = Workspace.scratch(spark)
    processed_df = load_processed_balls(spark, data_dir).drop("season")
    classes = ClassSummary.of(processed_df)
    workspace.report("rare_outcomes", classes.rare())
    _save_label_dictionary(classes, workspace)
    return classes.features_and_target(processed_df)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a random 80/20 train/test split, stratified by outcome with exact counts."""
    labels = load_processed_balls(spark, data_dir).select("ball_id", "result")
    return sampling.stratified_split(
        labels, BALL_KEY, ClassSummary.of(labels)
    ).selectExpr(
        "ball_id",
        "result AS outcome",
        "group_rows AS outcome_rows",
        "test_rows AS outcome_test_rows",
        "is_test",
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each trainable row so that every outcome class has the same total weight."""
    labels = load_processed_balls(spark, data_dir).select("ball_id", "result")
    weighted_df = ClassSummary.of(labels).with_balanced_weights(labels)
    return weighted_df.selectExpr("ball_id", "result AS outcome", "weight")


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the uniform sample of trainable rows used to compute model explanations."""
    trainable_df = load_trainable_balls(spark, data_dir)
    sample_df = sampling.sample(
        trainable_df, BALL_KEY, EXPLANATION_SAMPLE_SIZE, trainable_df.count()
    )
    return sample_df.selectExpr("ball_id", "season", *FEATURES, "result AS outcome")


def _fit_numeric(spark: SparkSession, data_dir: str) -> tuple[Preprocessor, DataFrame]:
    """Fit a numeric preprocessor on the balls and return it with the request features.

    Features dropped by the preprocessor are set to null in the requests.
    """
    train_df = drop_rare_classes(load_repartitioned_balls(spark, data_dir))
    preprocessor = Preprocessor.fit(train_df, NUMERIC_FEATURES)
    requests = load_request_features(spark, data_dir).selectExpr(
        "request_id", *NUMERIC_FEATURES
    )
    dropped_features = set(NUMERIC_FEATURES) - set(preprocessor.scales)
    return preprocessor, requests.withColumns(
        dict.fromkeys(dropped_features, F.lit(None).cast("double"))
    )


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the requests' missing numeric values with the exact medians of the trainable rows."""
    preprocessor, requests = _fit_numeric(spark, data_dir)
    null_count = sum(
        (F.isnull(name).cast("int") for name in preprocessor.scales), F.lit(0)
    )
    return preprocessor.impute(requests.withColumn("filled_count", null_count))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardize the requests' numeric features using the trainable rows' statistics."""
    preprocessor, requests = _fit_numeric(spark, data_dir)
    return preprocessor.scale(requests)


def median_impute_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each missing numeric value in the trainable rows with an approximate median to impute."""
    trainable_df = drop_rare_classes(load_repartitioned_balls(spark, data_dir))
    return estimate_imputed_values(trainable_df, BALL_KEY, NUMERIC_FEATURES)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the requests' categorical features; unseen categories set no indicator."""
    encoder = Indicators.fit(
        load_trainable_balls(spark, data_dir), CATEGORICAL_FEATURES
    )
    return encoder.encode(load_request_features(spark, data_dir), ["request_id"])


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save preprocessing on earlier seasons, then encode all seasons' trainable rows."""
    output_dir = Workspace.scratch(spark).root
    processed_df = load_repartitioned_balls(spark, data_dir).drop(
        "player", "result_original"
    )
    trainable_df = drop_rare_classes(
        write_and_read_back(processed_df, output_dir / "processed")
    )
    train_df = trainable_df.filter(F.col("season") < FIRST_UNSEEN_SEASON)
    preprocessing_path = output_dir / "preprocessing"
    FeatureMatrix.fit(train_df, NUMERIC_FEATURES, CATEGORICAL_FEATURES).save(
        preprocessing_path
    )
    return FeatureMatrix.load(preprocessing_path).entries(trainable_df, BALL_KEY)


def project_selected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed table projected to the latest feature selection.

    Dropped features are null in the returned DataFrame.
    """
    processed_df = load_processed_balls(spark, data_dir).selectExpr(
        "ball_id", *FEATURES, "result"
    )
    artifact_files = newest_workspace(read_table(spark, data_dir, "artifact_files"))
    projected_df = write_selected_table(
        processed_df, BALL_KEY, artifact_files, Workspace.scratch(spark)
    )
    selected_features = set(projected_df.columns) & set(FEATURES)
    full_schema_df = processed_df.filter("false").unionByName(
        projected_df, allowMissingColumns=True
    )
    return full_schema_df.withColumn("feature_count", F.lit(len(selected_features)))
