"""Tests for the reports that queries and jobs write alongside their results."""

import pytest

from battedball.models.families import BOOSTED_DEPTHWISE
from battedball.plans import final, train
from battedball.plans.stored_balls import publish_processed
from battedball.plans.workspace import Workspace
from battedball.queries import history, model_inputs
from tests.builders import (
    TINY_BUDGET,
    make_balls_df,
    make_learnable_cells,
    collect_sorted_rows,
    collect_sorted_values,
)


@pytest.fixture
def filed(workspace, monkeypatch):
    monkeypatch.setattr(Workspace, "scratch", lambda _spark: workspace)
    return workspace.reports.read_newest


def test_rare_outcomes_report_accounts_for_dropped_rows(
    spark, data_dir, processed, filed
):
    retained_count = model_inputs.features_and_target(spark, data_dir).count()
    removed_counts = collect_sorted_values(filed("rare_outcomes"), "rows_removed")
    assert (
        max(removed_counts) < 5
        and retained_count + sum(removed_counts) == processed.count()
    )


def test_unreadable_settings_file_is_reported_and_falls_back_to_defaults(
    spark, data_dir, filed
):
    resolved_df = history.resolve_hyperparameters(spark, data_dir)
    unreadable_df = filed("settings_problems").filter("problem = 'unreadable'")
    assert set(
        collect_sorted_values(resolved_df.join(unreadable_df, "workspace_id"), "origin")
    ) == {"default"}


def test_invalid_predictions_are_reported_and_not_ranked(spark, data_dir, filed):
    ranked_df = history.rank_outcome_probabilities(spark, data_dir)
    invalid_ids = set(
        collect_sorted_values(filed("unfit_predictions"), "prediction_id")
    )
    assert invalid_ids and invalid_ids.isdisjoint(
        collect_sorted_values(ranked_df, "prediction_id")
    )


def test_unmatched_selected_features_are_reported(workspace, filed):
    selection = {"selected_features": ["num__px", "num__colour"]}
    (workspace.artifacts / "selected_features_a.json").write_json(selection)

    assert final.load_selected_features(workspace.artifact_files(), workspace) == ["px"]
    assert collect_sorted_values(filed("unmatched_features"), "name") == ["num__colour"]


def test_unsupported_or_capped_settings_are_reported(spark, workspace, filed):
    publish_processed(make_balls_df(spark, *make_learnable_cells(60)), workspace)
    train.fit_and_predict(workspace, TINY_BUDGET.limit(BOOSTED_DEPTHWISE.settings()))
    notes = dict(collect_sorted_rows(filed("unhonoured_boosted_depthwise")))

    assert (
        "no effect" in notes["reg_alpha"] and "from 200 to 2" in notes["n_estimators"]
    )
