import math
import random
import statistics

import numpy as np
import pytest

from battedball.domain import NUMERIC_FEATURES
from battedball.operators.statistics import correlations, describe
from battedball.queries import analysis, model_inputs
from battedball.sources.tables import create_local_dataframe
from tests.builders import assert_same_rows, collect_sorted_rows


def make_grouped_df(spark, groups):
    records = [
        {"g": name, "x": value} for name, values in groups.items() for value in values
    ]
    return create_local_dataframe(spark, records, "g STRING, x DOUBLE").repartition(5)


def assert_near_median(estimate, values, rank_error):
    max_count_per_side = math.ceil(len(values) * (0.5 + rank_error))
    assert (values < estimate).sum() <= max_count_per_side
    assert (values > estimate).sum() <= max_count_per_side


def test_describe_matches_standard_library(spark):
    rng = random.Random(5)
    groups = {
        str(size): [float(rng.randint(-5, 5)) for _ in range(size)]
        for size in range(2, 40)
    }
    groups["far from zero"] = [1e9 + rng.random() for _ in range(100)]
    expected_rows = [
        (
            name,
            "x",
            len(v),
            0,
            statistics.mean(v),
            statistics.median(v),
            statistics.stdev(v),
        )
        for name, v in groups.items()
    ]
    actual_df = describe(make_grouped_df(spark, groups), ["x"], ["g"]).drop(
        "min_value", "max_value"
    )
    assert_same_rows(actual_df.collect(), expected_rows)


def test_describe_handles_constant_all_null_and_single_value_groups(spark):
    groups = {"constant": [0.1] * 7, "none": [None, None], "one": [None, 3.0]}
    assert collect_sorted_rows(
        describe(make_grouped_df(spark, groups), ["x"], ["g"]).drop("feature")
    ) == [
        ("constant", 7, 0, 0.1, 0.1, 0.0, 0.1, 0.1),
        ("none", 0, 2, None, None, None, None, None),
        ("one", 1, 1, 3.0, 3.0, None, 3.0, 3.0),
    ]


def test_correlation_uses_pairwise_complete_rows(spark):
    points = [(1.0, 1.0), (2.0, None), (3.0, 2.0), (7.0, 3.0), (None, 9.0)]
    records = [{"a": a, "b": b, "flat": 0.1} for a, b in points]
    df = create_local_dataframe(
        spark, records, "a DOUBLE, b DOUBLE, flat DOUBLE, none DOUBLE"
    )
    stats_by_pair = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(correlations(df.repartition(3), df.columns))
    }

    assert len(stats_by_pair) == 6
    assert stats_by_pair["b", "a"] == (3, pytest.approx(0.981981))
    assert stats_by_pair["flat", "a"] == (4, None)
    assert stats_by_pair["none", "a"] == (0, None)


def test_approximate_medians_are_within_rank_error(spark, data_dir, processed):
    balls_pdf = processed.toPandas()
    estimates = analysis.outcome_medians_approx(spark, data_dir).collect()

    assert len(estimates) == balls_pdf.result.nunique() * len(NUMERIC_FEATURES)
    for row in estimates:
        values = balls_pdf.loc[balls_pdf.result == row.outcome, row.feature].dropna()
        assert row.value_count == len(values)
        if len(values):
            assert (row.min_value, row.max_value) == (values.min(), values.max())
            assert_near_median(row.median_estimate, values, 0.01)


def test_each_null_is_imputed_once_with_approximate_median(spark, data_dir, processed):
    balls_pdf = (
        processed.toPandas().groupby("result").filter(lambda group: len(group) >= 5)
    )
    imputed_pdf = model_inputs.median_impute_approx(spark, data_dir).toPandas()

    assert len(imputed_pdf) == balls_pdf[list(NUMERIC_FEATURES)].isna().sum().sum()
    for feature, feature_pdf in imputed_pdf.groupby("feature"):
        [fill_value] = np.unique(feature_pdf.fill_value)
        assert set(feature_pdf.ball_id) == set(
            balls_pdf.ball_id[balls_pdf[feature].isna()]
        )
        assert_near_median(fill_value, balls_pdf[feature].dropna(), 0.001)
