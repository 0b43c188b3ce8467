"""Tests for queries that depend on a trained model, checking invariants that any good fit must satisfy."""

import os

import pandas as pd
import pytest

from battedball.models.families import BOOSTED_LEAF_LIMITED
from battedball.queries.index import all_queries
from battedball.queries.modelling import FIT_BUDGET, SEARCH_BUDGET
from tests.builders import TINY_BUDGET, collect_sorted_values


@pytest.fixture(scope="module")
def run(spark, data_dir):
    return lambda name, tables_dir=data_dir: all_queries()[name](
        spark, tables_dir
    ).toPandas()


@pytest.fixture(scope="module")
def large_data_dir():
    """Return the sf0.1 directory, the only dataset whose pages contain enough rows to train on."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="module")
def model_rows(processed):
    return processed.toPandas().groupby("result").filter(lambda group: len(group) >= 5)


@pytest.fixture(scope="module")
def to_beat(model_rows):
    return model_rows.result.value_counts(normalize=True).max()


@pytest.fixture(scope="module")
def requests(data_dir):
    return pd.read_parquet(f"{data_dir}/swing_requests.parquet").drop_duplicates(
        "request_id"
    )


@pytest.mark.parametrize(
    "name",
    [
        "train_random_forest",
        "train_boosted_depthwise",
        "train_boosted_leaf_limited",
        "train_boosted_bootstrap",
    ],
)
def test_training_predicts_every_model_row(run, model_rows, to_beat, name):
    predictions_pdf = run(name)
    test_pdf = predictions_pdf[predictions_pdf.is_test]

    assert sorted(predictions_pdf.ball_id) == sorted(model_rows.ball_id)
    assert len(test_pdf) == -(-len(predictions_pdf) // 5)
    assert (test_pdf.predicted == test_pdf.outcome).mean() > to_beat


@pytest.mark.parametrize(
    ("name", "row_count"),
    [
        ("compare_models_job", 4),
        ("tune_models_job", 40),
        ("guided_parameter_search", 15),
    ],
)
def test_most_accurate_candidate_is_flagged_as_best(run, to_beat, name, row_count):
    candidates_pdf = run(name)

    assert candidates_pdf.accuracy.count() == row_count
    assert list(candidates_pdf.accuracy[candidates_pdf.is_best]) == [
        candidates_pdf.accuracy.max()
    ]
    assert candidates_pdf.accuracy.max() > to_beat


def test_final_report_is_consistent(run, to_beat):
    report_pdf = run("final_model_job").set_index("row_name")
    classes_pdf = report_pdf[report_pdf.row_kind == "class"]
    accuracy = (
        classes_pdf.recall_score * classes_pdf.test_rows
    ).sum() / classes_pdf.test_rows.sum()

    assert (
        report_pdf.f1_score["accuracy"] == pytest.approx(accuracy)
        and accuracy > to_beat
    )
    assert report_pdf.f1_score["macro avg"] == pytest.approx(
        classes_pdf.f1_score.mean()
    )


def test_workflow_summary(spark, large_data_dir):
    queries = all_queries()
    [summary] = queries["pages_to_model_job"](
        spark, large_data_dir, TINY_BUDGET, trials=2
    ).collect()
    latest_df = queries["weekly_refresh_job"](spark, large_data_dir).where("is_latest")
    majority_class_count = max(
        collect_sorted_values(latest_df.groupBy("result").count(), "count")
    )

    assert (
        summary.train_rows + summary.test_rows
        <= summary.rows_processed
        <= summary.rows_scraped
    )
    assert summary.accuracy > majority_class_count / (
        summary.train_rows + summary.test_rows
    )


def test_feature_selection_keeps_bat_speed_and_beats_baseline(run, to_beat):
    variants_pdf = run("selected_features_retrain").set_index("variant")

    assert "bat_speed" in variants_pdf.features["selected"].split(",")
    assert (
        variants_pdf.feature_count["selected"] < variants_pdf.feature_count["all"] == 18
    )
    assert variants_pdf.accuracy.min() > to_beat


def test_per_player_models_predict_only_outcomes_seen_in_training(run, to_beat):
    predictions_pdf = run("per_player_models")
    test_pdf = predictions_pdf[predictions_pdf.is_test]
    train_pdf = predictions_pdf[~predictions_pdf.is_test]

    assert set(zip(predictions_pdf.player, predictions_pdf.predicted)) <= set(
        zip(train_pdf.player, train_pdf.outcome)
    )
    assert (test_pdf.predicted == test_pdf.outcome).mean() > to_beat


def test_fast_swings_have_higher_home_run_probability(run, requests):
    predictions_pdf = run("predict_requests_job")
    home_runs_pdf = predictions_pdf[predictions_pdf.outcome == "Home Run"].merge(
        requests, on="request_id"
    )
    fast_pdf = home_runs_pdf.query("bat_speed > 80")
    slow_pdf = home_runs_pdf.query("bat_speed < 70")

    assert list(
        predictions_pdf.groupby("request_id").probability.sum()
    ) == pytest.approx([1] * len(requests))
    assert fast_pdf.probability.mean() > slow_pdf.probability.mean()


def test_default_budgets_allow_num_leaves_to_limit_tree_size():
    family = BOOSTED_LEAF_LIMITED
    search_space = SEARCH_BUDGET.spaces()[family.name]

    assert (
        FIT_BUDGET.limit(family.settings())
        .notes["max_depth"]
        .endswith("within num_leaves")
    )
    assert 2 ** search_space["max_depth"].high > search_space["num_leaves"].high


def test_loaded_models_reproduce_recorded_accuracy(
    spark, data_dir, model_rows, to_beat
):
    scored_pdf = all_queries()["score_compared_models_job"](
        spark, data_dir, TINY_BUDGET
    ).toPandas()
    test_pdf = scored_pdf[scored_pdf.is_test]
    accuracy_by_model = (
        (test_pdf.predicted == test_pdf.outcome).groupby(test_pdf.model_name).mean()
    )
    agreement_counts = scored_pdf.groupby(
        ["ball_id", "predicted"]
    ).model_name.transform("size")

    assert len(scored_pdf) == 4 * len(model_rows) and list(
        scored_pdf.agreeing_models
    ) == list(agreement_counts)
    assert dict(accuracy_by_model) == pytest.approx(
        dict(zip(scored_pdf.model_name, scored_pdf.recorded_accuracy))
    )
    assert set(scored_pdf.recorded_accuracy[scored_pdf.is_best]) == {
        accuracy_by_model.max()
    }
    assert accuracy_by_model.max() > to_beat


def test_only_best_validation_trial_is_evaluated_on_test_set(
    spark, data_dir, model_rows, to_beat
):
    trials_pdf = all_queries()["tune_on_validation"](
        spark, data_dir, TINY_BUDGET, trials=2
    ).toPandas()
    [best_trial] = trials_pdf.dropna(subset="test_accuracy").itertuples()

    assert (
        best_trial.validation_accuracy == trials_pdf.validation_accuracy.max()
        and len(trials_pdf) == 8
    )
    assert (
        best_trial.fit_rows + best_trial.validation_rows + best_trial.test_rows
        == len(model_rows)
    )
    assert best_trial.test_accuracy > to_beat


def test_higher_bat_speed_shifts_probability_from_singles_to_home_runs(run, requests):
    sweep_pdf = run("what_if_sweep_job")
    step_groups = sweep_pdf.groupby(["input_name", "step_no"])
    bat_speed_pdf = sweep_pdf.query("input_name == 'bat_speed'")
    probabilities = bat_speed_pdf.set_index(["outcome", "input_value"]).mean_probability

    assert list(step_groups.mean_probability.sum()) == pytest.approx(
        [1] * (11 * 11 + 9)
    )
    assert (
        set(step_groups.predicted_count.sum())
        == set(sweep_pdf.request_count)
        == {len(requests)}
    )
    assert probabilities["Home Run", 67] < probabilities["Home Run", 81]
    assert probabilities["Single", 67] > probabilities["Single", 81]
