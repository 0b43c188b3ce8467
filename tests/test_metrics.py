import math

import pytest
from battedball.operators import metrics, prediction_log
from battedball.sources.tables import create_local_dataframe
from tests.builders import collect_sorted_rows, table

RUNS = [
    {"run_id": 1, "class_names": ["Home Run", "Out"]},
    {"run_id": 2, "class_names": [None, "Single"]},
]


def make_confusion_counts_df(spark, matrix):
    cells = [
        {"true_code": true_code, "predicted_code": predicted_code, "cell_count": count}
        for true_code, row in enumerate(matrix)
        for predicted_code, count in enumerate(row)
        if count
    ]
    return create_local_dataframe(
        spark, cells, "true_code INT, predicted_code INT, cell_count BIGINT"
    )


def make_prediction_log_and_runs(spark, *predictions):
    """Return the prediction log and model runs, with each prediction duplicated to simulate redelivery."""
    records = [
        {"prediction_id": n, "run_id": 1, **overrides}
        for n, overrides in enumerate(predictions, 1)
    ]
    return table(spark, "prediction_log", records * 2), table(spark, "model_runs", RUNS)


def test_classification_report_for_known_confusion_matrix(spark):
    matrix = [
        [2, 291, 400, 600],
        [1, 457, 408, 500],
        [1, 211, 616, 1583],
        [1, 289, 444, 2281],
    ]
    report_df = metrics.classification_report(make_confusion_counts_df(spark, matrix))
    columns = ("row_name", "precision_score", "recall_score", "f1_score", "support")
    scores_by_name = {
        name: scores for name, *scores in collect_sorted_rows(report_df, *columns)
    }

    assert scores_by_name["0"] == pytest.approx([0.4, 0.0015, 0.0031, 1293], abs=1e-4)
    assert scores_by_name["accuracy"] == pytest.approx(
        [0.4151, 0.4151, 0.4151, 8085], abs=1e-4
    )
    assert scores_by_name["macro avg"] == pytest.approx(
        [0.3889, 0.3370, 0.3031, 8085], abs=1e-4
    )
    assert scores_by_name["weighted avg"] == pytest.approx(
        [0.3955, 0.4151, 0.3586, 8085], abs=1e-4
    )


def test_classes_without_support_or_predictions_score_zero(spark):
    counts_df = make_confusion_counts_df(spark, [[0, 3], [0, 0]])
    scores_df = metrics.class_scores(counts_df)

    assert (
        collect_sorted_rows(scores_df, "precision_score", "recall_score", "f1_score")
        == [(0, 0, 0)] * 2
    )
    assert collect_sorted_rows(metrics.confusion_matrix(counts_df)) == [
        (0, 0, 0),
        (0, 1, 3),
        (1, 0, 0),
        (1, 1, 0),
    ]


def test_label_codes_are_decoded_per_run(spark):
    inputs = make_prediction_log_and_runs(
        spark,
        {"predicted_code": 0, "true_code": -1},
        {"predicted_code": 9},
        {"predicted_code": 0, "true_code": 1, "run_id": 2},
        {"true_code": 1, "run_id": 3},
    )
    assert collect_sorted_rows(prediction_log.decode(*inputs).drop("run_id")) == [
        (1, "Home Run", "Unknown Outcome (Class -1)", "home-run"),
        (2, "Unknown Outcome (Class 9)", None, "unknown-outcome-(class-9)"),
        (3, "Unknown Outcome (Class 0)", "Single", "unknown-outcome-(class-0)"),
        (4, None, "Unknown Outcome (Class 1)", None),
    ]


def test_only_valid_probabilities_are_ranked(spark):
    inputs = make_prediction_log_and_runs(
        spark,
        {"probabilities": [0.075, 0.075]},
        {"probabilities": [1.0]},
        {"probabilities": [0.5, math.nan]},
        {"probabilities": [None, 0.5]},
        {},
        {"probabilities": [0.5, 0.5], "run_id": 2},
        {"probabilities": [0.5, 0.5], "run_id": 3},
    )
    checked_df = prediction_log.check_probabilities(*inputs)

    assert collect_sorted_rows(prediction_log.rank_probabilities(checked_df)) == [
        (1, 0, "Home Run", 0.075, 1, "7.50%"),
        (1, 1, "Out", 0.075, 2, "7.50%"),
    ]
    assert [
        row[-1]
        for row in collect_sorted_rows(prediction_log.unfit_predictions(checked_df))
    ] == [
        "length_mismatch",
        "no_probability",
        "no_probability",
        "no_probabilities",
        "unnamed_class",
        "no_dictionary",
    ]
