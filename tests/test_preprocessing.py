import json

import pytest

from battedball.operators.long_form import FeatureMatrix, Indicators
from battedball.operators.preprocessing import Preprocessor, NumericFeatureStats
from battedball.sources.tables import create_local_dataframe
from tests.builders import collect_sorted_rows

SCHEMA = "id INT, x DOUBLE, flat DOUBLE, none DOUBLE, kind STRING, flag BOOLEAN"
NUMERIC_COLUMNS = ["x", "flat", "none"]
CATEGORICAL_COLUMNS = ["kind", "flag"]


def rows(spark, *records):
    return create_local_dataframe(
        spark, [{"id": i, **record} for i, record in enumerate(records)], SCHEMA
    )


@pytest.fixture(scope="module")
def training(spark):
    pairs = zip([1.0, 2.0, 3.0, 4.0, None], ["b", "a", "B", "it's", None], strict=True)
    return rows(
        spark,
        *({"x": x, "flat": 0.1, "kind": kind, "flag": x == 1} for x, kind in pairs),
    )


@pytest.fixture(scope="module")
def fitted(training):
    return Preprocessor.fit(training, NUMERIC_COLUMNS + CATEGORICAL_COLUMNS)


def test_statistics_are_computed_after_imputation(fitted):
    assert fitted.scales == {
        "x": NumericFeatureStats(2.5, 2.5, pytest.approx(1.0)),
        "flat": NumericFeatureStats(0.1, 0.1, 1.0),
    }


def test_input_names_list_numeric_features_then_sorted_categories(fitted):
    assert fitted.input_names == [
        "num__x",
        "num__flat",
        *(f"cat__kind_{value}" for value in ("B", "a", "b", "it's", "missing")),
        "cat__flag_False",
        "cat__flag_True",
    ]


def test_imputes_nulls_and_encodes_unseen_categories_as_zeros(spark, fitted):
    new_df = rows(
        spark, {"x": 5.5, "flat": 2.1, "kind": "z", "flag": True}, {"flag": False}
    )
    (_, unseen_inputs), (_, imputed_inputs) = collect_sorted_rows(
        fitted.with_inputs(new_df), "id", "inputs"
    )

    assert unseen_inputs == pytest.approx([3, 2, 0, 0, 0, 0, 0, 0, 1])
    assert imputed_inputs == [0, 0, 0, 0, 0, 0, 1, 1, 0]


def test_saved_long_form_matrix_matches_dense_inputs(spark, training, fitted, folder):
    FeatureMatrix.fit(training, NUMERIC_COLUMNS, CATEGORICAL_COLUMNS).save(folder)
    new_df = rows(spark, {"x": 1.0, "kind": "it's", "flag": True})
    dense_inputs = fitted.with_inputs(new_df).first().inputs
    expected_rows = [
        (0, index, fitted.input_names[index], value)
        for index, value in enumerate(dense_inputs)
        if value or index < len(fitted.scales)
    ]
    assert (
        collect_sorted_rows(FeatureMatrix.load(folder).entries(new_df, ["id"]))
        == expected_rows
    )


def test_preprocessor_round_trips_through_json(fitted):
    assert Preprocessor.from_dict(json.loads(json.dumps(fitted.to_dict()))) == fitted


def test_empty_training_set_produces_no_features(spark):
    matrix = FeatureMatrix.fit(rows(spark), NUMERIC_COLUMNS, CATEGORICAL_COLUMNS)
    new_df = rows(spark, {"x": 1.0, "kind": "a", "flag": True})

    assert matrix.entries(new_df, ["id"]).isEmpty()
    assert collect_sorted_rows(matrix.indicators.encode(new_df, ["id"])) == [
        (0, "flag", "True", None, None, 0),
        (0, "kind", "a", None, None, 0),
    ]


def test_high_cardinality_text_keeps_all_categories_in_vector_and_long_form(spark):
    count = 10_001
    notes_df = spark.range(count).selectExpr("id", "format_string('%06d', id) AS note")
    vector_rows = Preprocessor.fit(notes_df, ["note"]).with_vector(notes_df).collect()
    assert all(list(row.vector.indices) == [row.id] for row in vector_rows)

    encoded_df = Indicators.fit(notes_df, ["note"]).encode(notes_df, ["id"])
    assert (
        encoded_df.filter(f"indicator_index = id AND indicator_count = {count}").count()
        == count
    )
