import numpy as np
import pytest

from battedball.models.families import FAMILIES, UNLIMITED, Budget
from battedball.models.search import (
    Choice,
    FloatRange,
    IntRange,
    suggest_next_point,
    decode_params,
    override_ranges,
)

SEARCH_SPACE = {
    "depth": IntRange(1, 20),
    "rate": FloatRange(0.001, 1.0, log=True),
    "kind": Choice(("a", "b", "c")),
}


def score(point):
    params = decode_params(SEARCH_SPACE, point)
    distance = ((params["depth"] - 14) / 20) ** 2 + (
        (np.log10(params["rate"]) + 1) / 3
    ) ** 2
    return 0.2 * (params["kind"] == "b") - distance


def test_dimensions_cover_their_ranges():
    assert decode_params(SEARCH_SPACE, np.zeros(3)) == {
        "depth": 1,
        "rate": 0.001,
        "kind": "a",
    }
    assert decode_params(SEARCH_SPACE, np.ones(3)) == {
        "depth": 20,
        "rate": 1.0,
        "kind": "c",
    }
    assert SEARCH_SPACE["rate"].at(2 / 3) == pytest.approx(0.1)


def test_guided_search_outperforms_random_search():
    wins = 0
    for seed in range(10):
        rng = np.random.default_rng(seed)
        points = list(rng.random((10, 3)))
        random_points = [*points, *rng.random((10, 3))]
        for _ in range(10):
            points.append(
                suggest_next_point(
                    SEARCH_SPACE, np.array(points), list(map(score, points)), rng
                )
            )
        wins += max(map(score, points)) > max(map(score, random_points))
    assert wins >= 8


def test_suggests_finite_point_when_all_scores_are_equal():
    rng = np.random.default_rng(0)
    assert np.isfinite(
        suggest_next_point(SEARCH_SPACE, rng.random((10, 3)), [0.5] * 10, rng)
    ).all()


def test_suggests_untried_params_before_repeating():
    space = {"depth": IntRange(1, 3)}
    tried_points = np.array([[0.5], [0.9]])
    point = suggest_next_point(
        space, tried_points, [0.1, 0.9], np.random.default_rng(0)
    )
    assert decode_params(space, point) == {"depth": 1}


def test_budget_narrows_only_model_size_ranges():
    narrowed_spaces = Budget(100, 4, 8, 30).spaces()

    assert UNLIMITED.spaces() == {
        name: family.space for name, family in FAMILIES.items()
    }
    assert narrowed_spaces["random_forest"]["n_estimators"] == IntRange(50, 100)
    assert narrowed_spaces["random_forest"]["max_depth"] == IntRange(2, 4)
    assert narrowed_spaces["boosted_bootstrap"]["max_depth"] == IntRange(3, 10)


def test_ranges_can_be_overridden_by_name():
    updated_space = override_ranges(
        {"family": SEARCH_SPACE}, {"rate": [0.1, 0.2], "kind": ["b"]}
    )["family"]

    assert updated_space == SEARCH_SPACE | {
        "rate": FloatRange(0.1, 0.2, log=True),
        "kind": Choice(("b",)),
    }
    with pytest.raises(ValueError, match="colour"):
        override_ranges({"family": SEARCH_SPACE}, {"colour": [1, 2]})
