import math

import pytest

from battedball.domain import FEATURES, MEASUREMENT_COLUMNS, PROCESSED_COLUMNS
from battedball.operators import features, requests
from battedball.sources.headers import from_display_headers
from battedball.sources.tables import create_local_dataframe
from tests.builders import (
    make_balls_df,
    get_physical_plan,
    make_request,
    collect_sorted_rows,
    table,
    collect_sorted_values,
)

# Synthetic numeric strings, most of them intentionally invalid.
VALID_NUMBERS = {" 1.5\t": 1.5, "1e3": 1000.0, "+.5": 0.5, "-7.": -7.0, "1e-999": 0.0}
INVALID_NUMBERS = [
    "1,234",
    "45°",
    "1.5d",
    "1_0",
    "0x1p3",
    "−1",
    "NaN",
    "Infinity",
    "1e999",
    "1\n",
    "٣",
]


def prepare_features(spark, *records):
    return features.build_processed_table(
        make_balls_df(spark, *({"result": "Single", **record} for record in records))
    )


def collect_ordered_by_ball_id(df, *columns):
    return [row[1:] for row in collect_sorted_rows(df, "ball_id", *columns)]


def test_only_finite_decimal_strings_parse_as_numbers(spark):
    raw_values = [*VALID_NUMBERS, *INVALID_NUMBERS, "--", " ", None]
    parsed_df = features.parse_and_count_bad_cells(
        make_balls_df(spark, *({"px": text} for text in raw_values))
    )
    assert collect_ordered_by_ball_id(parsed_df, "px", "bad_cells") == [
        *((value, 0) for value in VALID_NUMBERS.values()),
        *[(None, 1)] * len(INVALID_NUMBERS),
        *[(None, 0)] * 3,
    ]


def test_untracked_marker_drops_row_only_in_tracked_columns(spark):
    processed_df = prepare_features(
        spark,
        {"player": "--", "move_down": "--", "notes": "--"},
        {"ev": "--"},
        {"ev": "---"},
        {"pitch_type": "--"},
        {"result": "\xa0"},
    )
    assert collect_sorted_values(processed_df, "ball_id") == [1, 3]
    assert processed_df.columns == [
        "ball_id",
        "season",
        "landed_at",
        *PROCESSED_COLUMNS,
    ]


def test_location_flags_use_strict_bounds_and_default_to_false(spark):
    processed_df = prepare_features(
        spark,
        {"px": "0", "pz": "3.2"},
        {"px": "-0.0", "pz": "2.0"},
        {"px": "NaN"},
        {"px": "-0.01", "pz": "3.21"},
        {"pz": "1.99"},
    )
    assert collect_ordered_by_ball_id(
        processed_df, "inside_pitch", "high_pitch", "low_pitch"
    ) == [
        *[(False, False, False)] * 3,
        (True, True, False),
        (False, False, True),
    ]


def test_category_mappings_require_exact_match(spark):
    processed_df = prepare_features(
        spark,
        {"pitch_type": "Fastball", "result": "Field Error"},
        {"pitch_type": "slider", "result": "Triple"},
        {"pitch_type": " ", "result": "Home Run "},
    )
    assert collect_ordered_by_ball_id(
        processed_df, "pitch_type", "pitch_category", "result", "result_original"
    ) == [
        ("Fastball", "Fastball", "Out", "Field Error"),
        ("slider", "Other", "Extra-Base Hit", "Triple"),
        (None, "Other", "Home Run ", "Home Run "),
    ]


def test_derived_features_are_finite_or_null(spark):
    processed_df = prepare_features(
        spark,
        {"bat_speed": "50.1", "swing_length": "7.2", "pitch_velocity": "94.2"},
        {"bat_speed": "70", "swing_length": "0"},
        {"bat_speed": "1e308", "swing_length": "1e-9", "pitch_velocity": "-1e308"},
    )
    first, *others = collect_ordered_by_ball_id(
        processed_df, "swing_efficiency_ratio", "speed_differential"
    )
    assert first == pytest.approx((6.958333, -44.1))
    assert others == [(None, None)] * 2


def test_steps_with_missing_input_columns_are_skipped(spark, caplog):
    schema = "`Rk.` STRING, `Bat\xa0Speed` DOUBLE, `PX (ft)` STRING, `Temp. (F)` INT"
    record = {"Rk.": "1", "Bat\xa0Speed": 70.5, "PX (ft)": "-1", "Temp. (F)": 60}
    processed_df = features.build_processed_table(
        from_display_headers(create_local_dataframe(spark, [record], schema))
    )

    expected = {"Temp. (F)": 60, "px": -1.0, "bat_speed": 70.5, "inside_pitch": True}
    assert processed_df.first().asDict() == expected
    assert "no result column" in caplog.text


def test_feature_plan_has_no_shuffle_or_python_udf(spark, data_dir):
    plan = get_physical_plan(
        features.build_processed_table(
            spark.read.parquet(f"{data_dir}/balls_in_play.parquet")
        )
    )
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_request_features_match_training_features(spark):
    inputs = {name: 3.5 - position for position, name in enumerate(MEASUREMENT_COLUMNS)}
    inputs |= {"spin_rate": math.nan, "extension": math.inf, "pitch_type": "Sweeper"}
    request_df = requests.derive_request_features(
        table(spark, "swing_requests", [make_request(1, **inputs)])
    )
    training_df = prepare_features(
        spark, {name: str(value) for name, value in inputs.items()}
    )
    assert collect_sorted_rows(request_df, *FEATURES) == collect_sorted_rows(
        training_df, *FEATURES
    )


def test_validation_range_bounds_are_inclusive(spark):
    inputs = {name: float(low) for name, (low, _) in requests.REQUEST_RANGES.items()}
    invalid = inputs | {
        "px": -2.01,
        "pz": math.inf,
        "bat_speed": 96.0,
        "pitch_type": "Eephus",
    }
    records = [
        make_request(1, **inputs, pitch_type="Cutter"),
        make_request(2, **invalid),
        make_request(2, **invalid),
    ]
    assert collect_sorted_rows(
        requests.validate_requests(table(spark, "swing_requests", records))
    ) == [
        (2, "bat_speed", "above_range", 96.0),
        (2, "pitch_type", "not_offered", None),
        (2, "px", "below_range", -2.01),
        (2, "pz", "missing", None),
    ]
