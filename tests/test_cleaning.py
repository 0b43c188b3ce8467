from battedball.domain import CLEAN_SOURCE_COLUMNS
from battedball.operators import cleaning
from battedball.operators.features import build_processed_table
from tests.builders import make_balls_df, collect_sorted_rows, collect_sorted_values

SINGLE = {"result": "Single"}


def make_season_with_arm_angles(season, num_populated, num_rows, arm_angle="40"):
    return [
        {
            **SINGLE,
            "season": season,
            "arm_angle": arm_angle if i < num_populated else " ",
        }
        for i in range(num_rows)
    ]


def test_only_empty_or_whitespace_values_become_null(spark):
    texts = ["", "\t", "\xa0 \N{EM SPACE}\n", None, " a ", "--", "\N{ZERO WIDTH SPACE}"]
    raw_df = make_balls_df(spark, *({"notes": text} for text in texts))
    actual = [
        notes
        for _, notes in collect_sorted_rows(
            cleaning.blanks_to_null(raw_df), "ball_id", "notes"
        )
    ]
    assert actual == [None, None, None, None, *texts[4:]]


def test_row_with_only_a_movement_value_is_not_empty(spark):
    cleaned_df = cleaning.clean(
        make_balls_df(spark, {"rk": " "}, {"move_down": "3"}, SINGLE)
    )
    assert collect_sorted_values(cleaned_df, "ball_id") == [2, 3]
    assert cleaned_df.columns == [
        "ball_id",
        "season",
        "landed_at",
        *CLEAN_SOURCE_COLUMNS,
    ]


def test_column_is_sparse_only_above_95_percent_blank_per_season(spark):
    empty_rows = [{"season": 2024}] * 10
    at_threshold = make_season_with_arm_angles(2024, 1, 20)
    above_threshold = make_season_with_arm_angles(2025, 1, 21)
    raw_df = make_balls_df(spark, *at_threshold, *empty_rows, *above_threshold)
    non_null_df = cleaning.clean(raw_df).filter("arm_angle IS NOT NULL")
    report_df = cleaning.column_report(cleaning.profile_blanks(raw_df, ["season"]))

    assert collect_sorted_values(non_null_df, "season") == [2024]
    assert collect_sorted_rows(
        report_df.filter("column_name = 'arm_angle'"), "season", "row_count", "verdict"
    ) == [
        (2024, 20, "kept"),
        (2025, 21, "sparse"),
    ]


def test_drops_entirely_blank_columns(spark):
    raw_df = make_balls_df(spark, {**SINGLE, "notes": " "}, {"team": "--"})
    assert cleaning.drop_empty_columns(raw_df).columns[3:] == ["team", "result"]


def test_audit_counts_each_row_under_first_matching_rule(spark):
    raw_df = make_balls_df(
        spark,
        {},
        {**SINGLE, "ev": "--", "px": "--"},
        {"result": " ", "ev": "--"},
        {"result": " ", "team": "--"},
        *[{"result": "Sac Bunt"}] * 4,
        *[{"result": "Double"}] * 3,
        *[{"result": "Triple", "season": 2024}] * 2,
    )
    assert collect_sorted_rows(cleaning.audit_cleaning(raw_df)) == [
        (2024, "kept", "", 2),
        (2025, "empty_row", "", 1),
        (2025, "kept", "", 3),
        (2025, "missing_result", "", 1),
        (2025, "rare_outcome", "", 4),
        (2025, "untracked", "ev", 1),
        (2025, "untracked", "px", 1),
    ]


def test_empty_input_returns_empty_output(spark):
    assert cleaning.clean(make_balls_df(spark)).isEmpty()
    assert cleaning.audit_cleaning(make_balls_df(spark)).isEmpty()
