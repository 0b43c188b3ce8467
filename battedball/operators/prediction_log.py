"""Reports on the predictions served by earlier runs. Class codes are specific to each run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from battedball.functions.display import class_name, percent_text, slug
from battedball.functions.probabilities import explode_ranked_classes
from battedball.operators import metrics
from battedball.operators.joins import skew_safe_join
from battedball.operators.runs import mark_best
from battedball.session import checkpoint


def deduplicate_predictions(log_df: DataFrame, *columns: str) -> DataFrame:
    """Return distinct predictions with their IDs and ``columns``, merging duplicates map-side first."""
    return log_df.select("prediction_id", "run_id", *columns).distinct()


def _join_class_names(df: DataFrame, runs_df: DataFrame) -> DataFrame:
    return skew_safe_join(
        df, runs_df.select("run_id", "class_names"), ["run_id"], "left"
    )


def confusion_counts(log_df: DataFrame) -> DataFrame:
    """Count each run's distinct predictions by true and predicted code."""
    predictions = deduplicate_predictions(log_df, "true_code", "predicted_code")
    return metrics.confusion_counts(predictions, ["run_id"])


def decode(log_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Map each prediction's codes to class names using its run's label dictionary."""
    predictions = deduplicate_predictions(log_df, "true_code", "predicted_code")
    decoded_df = metrics.with_class_names(
        _join_class_names(predictions, runs_df), F.col("class_names")
    )
    return decoded_df.select(
        "prediction_id",
        "run_id",
        "predicted_name",
        "true_name",
        slug(F.col("predicted_name")).alias("predicted_slug"),
    )


def check_probabilities(log_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Validate each prediction's probabilities, adding its run's ``class_names`` and any ``problem``."""
    class_names = F.col("class_names")
    probabilities = F.col("probabilities")
    problem = (
        F.when(class_names.isNull(), "no_dictionary")
        .when(probabilities.isNull(), "no_probabilities")
        .when(
            F.array_size(class_names) != F.array_size(probabilities), "length_mismatch"
        )
        .when(F.exists(class_names, lambda name: name.isNull()), "unnamed_class")
        .when(
            F.exists(probabilities, lambda p: p.isNull() | ~p.between(0, 1)),
            "no_probability",
        )
    )
    predictions = deduplicate_predictions(log_df, "probabilities")
    return _join_class_names(predictions, runs_df).withColumn("problem", problem)


def unfit_predictions(checked_df: DataFrame) -> DataFrame:
    """Return the predictions that failed ``check_probabilities``."""
    return checked_df.filter(F.col("problem").isNotNull()).select(
        "prediction_id", "run_id", "problem"
    )


def rank_probabilities(checked_df: DataFrame) -> DataFrame:
    """Rank each valid prediction's outcomes by descending probability, sorting within the row."""
    ranked_df = checked_df.filter(F.col("problem").isNull()).select(
        "prediction_id", "class_names", explode_ranked_classes(F.col("probabilities"))
    )
    return ranked_df.select(
        "prediction_id",
        "class_code",
        F.get("class_names", "class_code").alias("outcome"),
        "probability",
        "outcome_rank",
        percent_text(F.col("probability"), decimals=2).alias("percent_text"),
    )


def confusion_matrices(log_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Build the dense confusion matrix for each run, with class names."""
    matrix_df = metrics.confusion_matrix(
        checkpoint(confusion_counts(log_df)), ["run_id"]
    )
    decoded_df = metrics.with_class_names(
        _join_class_names(matrix_df, runs_df), F.col("class_names")
    )
    return decoded_df.select(
        "run_id",
        "true_code",
        "predicted_code",
        "true_name",
        "predicted_name",
        "cell_count",
    )


def classification_reports(log_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Build each run's report. By convention, the accuracy row repeats its value as its support."""
    report = metrics.classification_report(
        checkpoint(confusion_counts(log_df)), ["run_id"]
    )
    is_accuracy = F.col("row_name") == "accuracy"
    return _join_class_names(report, runs_df).select(
        "run_id",
        "row_name",
        class_name(F.col("code"), F.col("class_names")).alias("class_name"),
        "precision_score",
        "recall_score",
        "f1_score",
        F.when(is_accuracy, F.col("f1_score"))
        .otherwise(F.col("support"))
        .alias("support"),
    )


def compare_runs(log_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Compute accuracy and weighted scores for each known run, flagging the best per experiment."""
    scores = metrics.summary_scores(confusion_counts(log_df), ["run_id"])
    run_metadata = runs_df.select(
        "run_id", "experiment_id", "model_name", "candidate_no"
    )
    return mark_best(checkpoint(run_metadata.join(scores, "run_id"))).select(
        "run_id",
        "experiment_id",
        "model_name",
        "prediction_count",
        "accuracy",
        *metrics.WEIGHTED_SCORES,
        "is_best",
    )
