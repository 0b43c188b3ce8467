"""Queries over past training runs, their artifacts and their logged predictions."""

from pyspark.sql import DataFrame, SparkSession

from battedball.operators import artifacts, prediction_log, runs
from battedball.plans import run_history
from battedball.plans.workspace import Workspace
from battedball.session import checkpoint
from battedball.sources.tables import read_table


def _read_log_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "prediction_log"), read_table(
        spark, data_dir, "model_runs"
    )


def run_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the table of training runs, merge the tracking calls into it and read it back."""
    workspace = Workspace.scratch(spark)
    run_history.start_history(read_table(spark, data_dir, "model_runs"), workspace)
    run_history.merge_tracking_calls(
        read_table(spark, data_dir, "tracking_calls"), workspace
    )
    return run_history.read_runs(workspace)


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best run of each model comparison or hyperparameter search."""
    return runs.best_runs(read_table(spark, data_dir, "model_runs"))


def report_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the best runs as a dated JSON report and read back the latest version."""
    workspace = Workspace.scratch(spark)
    best_runs_df = best_model(spark, data_dir)
    workspace.reports.write_json("best_runs", best_runs_df, workspace.day)
    return workspace.reports.read_newest("best_runs", best_runs_df.schema)


def resolve_hyperparameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each workspace's final model family and hyperparameters, reporting invalid files."""
    settings_df = checkpoint(
        artifacts.resolve_settings(read_table(spark, data_dir, "artifact_files"))
    )
    Workspace.scratch(spark).report(
        "settings_problems", artifacts.settings_problems(settings_df)
    )
    return settings_df.drop("params_json", "problem", "problem_artifact_id")


def latest_selected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features in each workspace's latest saved feature selection."""
    artifact_files = read_table(spark, data_dir, "artifact_files")
    return artifacts.selected_features(artifacts.newest_selections(artifact_files))


def label_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode logged class indices to outcome names using each run's label dictionary."""
    return prediction_log.decode(*_read_log_and_runs(spark, data_dir))


def rank_outcome_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each logged prediction's outcomes by descending probability; report invalid ones."""
    validated_df = checkpoint(
        prediction_log.check_probabilities(*_read_log_and_runs(spark, data_dir))
    )
    Workspace.scratch(spark).report(
        "unfit_predictions", prediction_log.unfit_predictions(validated_df)
    )
    return prediction_log.rank_probabilities(validated_df)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run, including zero-count cells."""
    return prediction_log.confusion_matrices(*_read_log_and_runs(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per run and class, and write them as a report."""
    report = checkpoint(
        prediction_log.classification_reports(*_read_log_and_runs(spark, data_dir))
    )
    Workspace.scratch(spark).report("classification", report)
    return report


def model_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report comparing all runs on their logged predictions and read back the latest."""
    report = prediction_log.compare_runs(*_read_log_and_runs(spark, data_dir))
    workspace = Workspace.scratch(spark)
    workspace.report("run_comparison", report)
    return workspace.reports.read_newest("run_comparison", report.schema)
