"""Training run history: upsert tracking calls and select the best run of each experiment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from battedball.functions.cells import finite_or_null, parse_number

# Map tracked field names to their columns in the runs table.
TEXT_FIELDS = {"model_name": "model_name", "run_status": "run_status"}
METRIC_FIELDS = {
    "accuracy": "accuracy",
    "precision": "precision_score",
    "recall": "recall_score",
    "f1": "f1_score",
}
_FIELDS = TEXT_FIELDS | METRIC_FIELDS


def _top_runs(runs_df: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` runs per experiment. Spark also applies the limit before the shuffle."""
    experiment_window = Window.partitionBy("experiment_id")
    rank_window = experiment_window.orderBy(
        F.desc("accuracy"), "candidate_no", "run_id"
    )
    return runs_df.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= n
    )


def mark_best(runs_df: DataFrame) -> DataFrame:
    """Flag each experiment's most accurate run as ``is_best``; ties go to the earlier candidate."""
    best_df = _top_runs(runs_df, 1).select("run_id", F.lit(True).alias("is_best"))
    return runs_df.join(best_df, "run_id", "left").fillna({"is_best": False})


def best_runs(runs_df: DataFrame) -> DataFrame:
    """Return the best run of each experiment among its finished runs with a finite accuracy."""
    is_eligible = (F.col("run_status") == "finished") & finite_or_null(
        "accuracy"
    ).isNotNull()
    counts_df = runs_df.groupBy("experiment_id").agg(
        F.count_if(is_eligible).alias("candidate_count"),
        (F.count("*") - F.count_if(is_eligible)).alias("skipped_count"),
    )
    runner_up = F.lead("accuracy").over(
        Window.partitionBy("experiment_id").orderBy("place")
    )
    top_two_df = _top_runs(runs_df.filter(is_eligible), 2).withColumn(
        "runner_up_accuracy", runner_up
    )
    return (
        top_two_df.filter(F.col("place") == 1)
        .join(counts_df, "experiment_id")
        .select(
            "experiment_id",
            "run_id",
            "stage",
            "model_name",
            "accuracy",
            "params_json",
            "candidate_count",
            "skipped_count",
            "runner_up_accuracy",
        )
    )


def _tracking_call_struct() -> Column:
    """Return a tracking call as a struct that sorts by ``logged_at``, then ``call_id``."""
    return F.struct("logged_at", "call_id", "field_value")


def start_history(runs_df: DataFrame) -> DataFrame:
    """Initialise a history from the stored runs, with no tracking calls applied.

    Besides the stored values, the history keeps the latest call for each field, which makes the
    upsert independent of the order in which calls arrive.
    """
    null_call = F.lit(None).cast(
        "struct<logged_at:timestamp_ntz,call_id:bigint,field_value:string>"
    )
    return runs_df.select(
        "run_id",
        "experiment_id",
        *TEXT_FIELDS.values(),
        finite_or_null("accuracy").alias("accuracy"),
        F.col("updated_at").alias("stored_at"),
        F.lit(None).cast("timestamp_ntz").alias("last_call_at"),
        *(null_call.alias(f"{field}_call") for field in _FIELDS),
    )


def upsert_tracking_calls(history_df: DataFrame, calls_df: DataFrame) -> DataFrame:
    """Upsert tracking calls into the history. Idempotent and independent of arrival order."""
    latest_by_field = {
        f"{field}_call": F.max(
            F.when(F.col("field_name") == field, _tracking_call_struct())
        )
        for field in _FIELDS
    }
    latest_df = calls_df.groupBy("run_id").agg(
        F.max("logged_at").alias("new_last_call_at"),
        *(call.alias(f"new_{name}") for name, call in latest_by_field.items()),
    )

    def merge_column(name: str, logged_at_col: str) -> Column:
        is_newer = F.col("stored_at").isNull() | (
            F.col(logged_at_col) > F.col("stored_at")
        )
        return F.greatest(name, F.when(is_newer, F.col(f"new_{name}")))

    updates = {
        name: merge_column(name, f"new_{name}.logged_at") for name in latest_by_field
    }
    updates["last_call_at"] = merge_column("last_call_at", "new_last_call_at")
    return (
        history_df.join(latest_df, "run_id", "full")
        .withColumns(updates)
        .select(*history_df.columns)
    )


def current_runs(history_df: DataFrame) -> DataFrame:
    """Return one row per run in the history, with its current values and ``merge_action``."""
    logged_df = history_df.withColumns(
        {f"{field}_text": F.col(f"{field}_call.field_value") for field in _FIELDS}
    )

    def resolve_value(field: str, column: str) -> Column:
        text_col = f"{field}_text"
        value = parse_number(text_col) if field in METRIC_FIELDS else F.col(text_col)
        stored = F.col(column) if column in history_df.columns else None
        return (
            F.when(F.col(f"{field}_call").isNotNull(), value)
            .otherwise(stored)
            .alias(column)
        )

    merge_action = (
        F.when(F.col("stored_at").isNull(), "inserted")
        .when(F.col("last_call_at").isNotNull(), "updated")
        .otherwise("unchanged")
    )
    return logged_df.select(
        "run_id",
        "experiment_id",
        *(resolve_value(field, column) for field, column in _FIELDS.items()),
        F.greatest("stored_at", "last_call_at").alias("updated_at"),
        merge_action.alias("merge_action"),
    )
