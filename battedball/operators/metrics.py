"""Classification metrics for any number of runs at once.

Predictions are read once and aggregated into counts per true and predicted code; every metric is
computed from those counts. ``group_cols`` lists the columns that identify a run and may be empty.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from battedball.functions.display import class_name

SCORES = ("precision", "recall", "f1")
WEIGHTED_SCORES = tuple(f"weighted_{score}" for score in SCORES)


def confusion_counts(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``cell_count`` per ``true_code`` and ``predicted_code``, where neither is null."""
    code_cols = ["true_code", "predicted_code"]
    valid_df = predictions.dropna(subset=code_cols)
    return valid_df.groupBy(*group_cols, *code_cols).agg(
        F.count("*").alias("cell_count")
    )


def confusion_matrix(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Expand ``confusion_counts`` to a dense matrix per run, filling missing class pairs with zero.

    Only a run's class codes are collected into an array; each matrix row is filled independently.
    """
    classes = (
        counts.select(
            *group_cols, F.explode(F.array("true_code", "predicted_code")).alias("code")
        )
        .groupBy(*group_cols)
        .agg(F.collect_set("code").alias("codes"))
    )
    matrix_rows = classes.withColumn("true_code", F.explode("codes")).repartition(
        *group_cols, "true_code"
    )
    zeros = matrix_rows.select(
        *group_cols,
        "true_code",
        F.explode("codes").alias("predicted_code"),
        F.lit(0).alias("cell_count"),
    )
    cells = counts.unionByName(zeros).groupBy(
        *group_cols, "true_code", "predicted_code"
    )
    return cells.agg(F.sum("cell_count").alias("cell_count"))


def with_class_names(df: DataFrame, class_names: Column) -> DataFrame:
    """Add ``true_name`` and ``predicted_name`` from a label dictionary."""
    prefixes = ("true", "predicted")
    return df.withColumns(
        {
            f"{prefix}_name": class_name(F.col(f"{prefix}_code"), class_names)
            for prefix in prefixes
        }
    )


def _divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def class_scores(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``support``, ``correct``, precision, recall and F1 per ``code``, treating 0/0 as 0."""
    unpivoted_counts = F.expr("""stack(2,
            true_code, cell_count, 0L, if(true_code = predicted_code, cell_count, 0L),
            predicted_code, 0L, cell_count, 0L
        ) AS (code, as_true, as_predicted, as_both)""")
    support = F.sum("as_true")
    predicted = F.sum("as_predicted")
    correct = F.sum("as_both")
    return (
        counts.select(*group_cols, unpivoted_counts)
        .groupBy(*group_cols, "code")
        .agg(
            support.alias("support"),
            correct.alias("correct"),
            _divide_or_zero(correct, predicted).alias("precision_score"),
            _divide_or_zero(correct, support).alias("recall_score"),
            _divide_or_zero(2 * correct, support + predicted).alias("f1_score"),
        )
    )


def summary_scores(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``prediction_count``, ``accuracy``, and macro and weighted average scores per run."""
    total_support = F.sum("support")

    def weighted_mean(score: str) -> Column:
        return F.sum(F.col(score) * F.col("support")) / total_support

    return (
        class_scores(counts, group_cols)
        .groupBy(*group_cols)
        .agg(
            total_support.alias("prediction_count"),
            (F.sum("correct") / total_support).alias("accuracy"),
            *(F.avg(f"{score}_score").alias(f"macro_{score}") for score in SCORES),
            *(
                weighted_mean(f"{score}_score").alias(f"weighted_{score}")
                for score in SCORES
            ),
        )
        .filter(F.col("prediction_count") > 0)
        # Weighted recall equals accuracy; copy it to avoid floating-point differences.
        .withColumn("weighted_recall", F.col("accuracy"))
    )


def classification_report(
    counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per class, plus ``accuracy``, ``macro avg`` and ``weighted avg`` rows.

    The three summary rows have a null ``code`` and the number of predictions as their ``support``.
    """
    per_class_df = class_scores(counts, group_cols).withColumn(
        "row_name", F.col("code").cast("string")
    )
    summary_df = summary_scores(counts, group_cols).selectExpr(
        *group_cols,
        "prediction_count AS support",
        """stack(3,
            'accuracy', accuracy, accuracy, accuracy,
            'macro avg', macro_precision, macro_recall, macro_f1,
            'weighted avg', weighted_precision, weighted_recall, weighted_f1
        ) AS (row_name, precision_score, recall_score, f1_score)""",
    )
    return per_class_df.drop("correct").unionByName(
        summary_df, allowMissingColumns=True
    )
