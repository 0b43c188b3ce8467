"""Tests for stored artifacts. The files are synthetic, and some are deliberately corrupted."""

import json
from datetime import timedelta

import pytest
from battedball.models.families import RANDOM_FOREST
from battedball.plans import final
from tests.builders import NOON, table

DEFAULTS = ("default", None, "boosted_depthwise", 200, 10, 0.1)
FOREST_MODEL_INFO_FILE = ("model_info.json", '{"model_name": "random_forest"}')


def make_workspace_files_df(spark, *files):
    """Create one workspace's artifact files DataFrame from (name, text) pairs, oldest first."""
    records = (
        {
            "artifact_id": artifact_id,
            "workspace_id": 1,
            "file_name": name,
            "modified_at": NOON + timedelta(days=artifact_id // 2),
            "json_text": text,
        }
        for artifact_id, (name, text) in enumerate(files, 1)
    )
    return table(spark, "artifact_files", records)


def settings(family, **params):
    return f"hyperparams/{family}_2025.json", json.dumps(
        {"model_name": family, "params": params}
    )


def make_selected_features_file(feature_names):
    return "selected_features_2025.json", json.dumps(
        {"selected_features": feature_names}
    )


def test_invalid_stored_hyperparameters_fall_back_to_defaults(spark):
    settings_file = settings(
        "boosted_depthwise", n_estimators=30.0, depth=4, subsample=7, gamma=0.5
    )
    loaded = final.load_settings(make_workspace_files_df(spark, settings_file))

    assert (loaded.trees, loaded.max_depth) == (200, 4)
    assert (loaded.params["subsample"], loaded.params["gamma"]) == (0.8, 0.5)
    assert "subsample" in loaded.notes


@pytest.mark.parametrize(
    "params", ['"none"', '"{\\"max_depth\\": 3}"', "[1]", "7", "null"]
)
def test_non_object_params_fall_back_to_model_family_defaults(spark, params):
    settings_file = (
        "hyperparams/a.json",
        f'{{"model_name": "random_forest", "params": {params}}}',
    )
    assert (
        final.load_settings(make_workspace_files_df(spark, settings_file))
        == RANDOM_FOREST.settings()
    )
