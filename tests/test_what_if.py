import pytest

from battedball.models.families import RANDOM_FOREST
from battedball.models.training import Split
from battedball.operators.features import derive_features
from battedball.plans import what_if
from tests.builders import assert_same_rows, make_request, collect_sorted_rows, table


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on outcomes determined by pitch side, pitch type and speed differential."""
    df = spark.range(600).selectExpr(
        "id",
        "pmod(hash(id, 1), 3) - 1D AS px",
        "60D + pmod(hash(id, 2), 30) AS bat_speed",
        "70D + pmod(hash(id, 3), 30) AS pitch_velocity",
        "if(id % 3 = 0, 'Slider', 'Cutter') AS pitch_type",
    )
    hit_expr = "if(speed_differential > -10, 'Home Run', 'Single')"
    result_expr = f"if(px < 0 OR pitch_type = 'Slider', 'Out', {hit_expr}) AS result"
    settings = RANDOM_FOREST.settings(
        {"n_estimators": 2, "max_depth": 3, "max_features": None}
    )
    with Split.of(
        derive_features(df).selectExpr("*", result_expr), ["id"]
    ).encoded() as encoded:
        return encoded.fit(settings)


def test_sweep_reuses_scores_for_equivalent_steps(spark, model, monkeypatch):
    swings = (
        make_request(
            n,
            px=n % 3 - 1.0,
            bat_speed=60.0 + 3 * n,
            pitch_velocity=85.0,
            pitch_type="Cutter",
        )
        for n in range(9)
    )
    requests_df = table(spark, "swing_requests", [*swings, make_request(9)])
    step_groups = what_if._alike_steps(spark, model, what_if.INPUTS)
    scored_inputs = [group[0]["input_name"] for group in step_groups]
    grouped_sweep_rows = collect_sorted_rows(what_if.sweep(requests_df, model))
    singleton_groups = [
        [step] for name in what_if.INPUTS for step in what_if._iter_steps(name)
    ]
    monkeypatch.setattr(what_if, "_alike_steps", lambda *_: singleton_groups)

    assert (scored_inputs.count("spin_rate"), scored_inputs.count("bat_speed")) == (
        1,
        what_if.NUM_STEPS,
    )
    assert_same_rows(
        grouped_sweep_rows, collect_sorted_rows(what_if.sweep(requests_df, model))
    )
