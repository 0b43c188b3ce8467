"""Check explanations of a small trained model against brute force over all background rows and feature orders."""

import re

import numpy as np
import pytest
from battedball.models.families import BOOSTED_DEPTHWISE, RANDOM_FOREST
from battedball.models.training import Split
from battedball.sources.tables import create_local_dataframe
from tests.builders import collect_sorted_rows

KEY_COLUMNS = ["id"]
USED_FEATURES = ["bat_speed", "px"]
LEVELS = 4
SETTINGS = [
    RANDOM_FOREST.settings({"n_estimators": 3, "max_depth": 3, "max_features": None}),
    BOOSTED_DEPTHWISE.settings(
        {"n_estimators": 2, "max_depth": 2, "colsample_bytree": 1}
    ),
]


@pytest.fixture(scope="module")
def rows(spark):
    """Return a dataset with two features that jointly determine the label and one constant feature."""
    return (
        spark.range(800)
        .selectExpr(
            "id",
            *(f"double(pmod(hash(id, '{n}'), {LEVELS})) AS {n}" for n in USED_FEATURES),
        )
        .selectExpr(
            "*",
            "1D AS pz",
            "if(bat_speed < 2, 'Out', if(px < 1, 'Home Run', 'Single')) AS result",
        )
    )


@pytest.fixture(
    scope="module", params=SETTINGS, ids=lambda settings: settings.model_name
)
def model(request, rows):
    with Split.of(rows, KEY_COLUMNS).encoded() as data:
        return data.fit(request.param)


@pytest.fixture(scope="module")
def answers(spark, model):
    """Return predicted probabilities for the full feature grid, indexed by bat_speed and px."""
    grid = [{"bat_speed": a, "px": b, "pz": 1.0} for a, b in np.ndindex(LEVELS, LEVELS)]
    scored_df = model.score(
        create_local_dataframe(spark, grid, "bat_speed DOUBLE, px DOUBLE, pz DOUBLE")
    )
    probabilities = [
        row[-1]
        for row in collect_sorted_rows(scored_df, *USED_FEATURES, "probabilities")
    ]
    return np.reshape(probabilities, (LEVELS, LEVELS, -1))


def test_thresholds_match_tree_debug_string(model):
    spark_models = getattr(model.ensemble, "models", None) or [model.ensemble.model]
    debug_string = "".join(spark_model.toDebugString for spark_model in spark_models)
    splits = re.findall(r"If \(feature (\d+) <= (\S+)\)", debug_string)
    expected = {(int(index), float(threshold)) for index, threshold in splits}
    assert [
        (index, x)
        for index, thresholds in enumerate(model.thresholds)
        for x in thresholds
    ] == sorted(expected)
