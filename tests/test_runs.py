import math
from datetime import timedelta

from battedball.operators import runs
from tests.builders import NOON, get_physical_plan, collect_sorted_rows, table


def run(run_id, accuracy, **overrides):
    return {
        "run_id": run_id,
        "experiment_id": 1,
        "candidate_no": run_id,
        "model_name": "random_forest",
        "run_status": "finished",
        "updated_at": NOON,
        "accuracy": accuracy,
        **overrides,
    }


def make_log_call(call_id, run_id, offset_minutes, field_name, field_value):
    return {
        "call_id": call_id,
        "run_id": run_id,
        "logged_at": NOON + timedelta(minutes=offset_minutes),
        "field_name": field_name,
        "field_value": field_value,
    }


STORED_RUNS = [run(1, 0.4), run(2, math.nan), run(3, 0.5)]
LOG_CALLS = [
    make_log_call(1, 1, 5, "accuracy", "0.6"),
    make_log_call(2, 1, 5, "accuracy", "0.7"),
    make_log_call(3, 1, 2, "accuracy", "0.1"),
    make_log_call(4, 1, 1, "model_name", None),
    make_log_call(5, 2, 0, "accuracy", "0.9"),
    make_log_call(6, 3, 9, "param.depth", "4"),
    make_log_call(7, 4, -60, "f1", "high"),
    make_log_call(8, 4, -70, "recall", " .25"),
]
EXPECTED_MERGED_RUNS = [
    (
        1,
        1,
        None,
        "finished",
        0.7,
        None,
        None,
        None,
        NOON + timedelta(minutes=5),
        "updated",
    ),
    (2, 1, "random_forest", "finished", None, None, None, None, NOON, "unchanged"),
    (
        3,
        1,
        "random_forest",
        "finished",
        0.5,
        *[None] * 3,
        NOON + timedelta(minutes=9),
        "updated",
    ),
    (
        4,
        None,
        None,
        None,
        None,
        None,
        0.25,
        None,
        NOON - timedelta(minutes=60),
        "inserted",
    ),
]


def test_upsert_sets_each_field_from_latest_applicable_call(spark):
    history = runs.start_history(table(spark, "model_runs", STORED_RUNS))
    merged = runs.upsert_tracking_calls(
        history, table(spark, "tracking_calls", LOG_CALLS * 2)
    )
    assert collect_sorted_rows(runs.current_runs(merged)) == EXPECTED_MERGED_RUNS


def test_best_runs_breaks_ties_by_earliest_finished_candidate(spark):
    stored_runs = [
        run(1, 0.99, run_status="running"),
        run(2, math.inf),
        run(3, 0.5, candidate_no=9),
        run(4, 0.5),
        run(5, 0.1),
        run(6, None, experiment_id=2),
        run(7, 0.3, experiment_id=3),
    ]
    best_df = runs.best_runs(table(spark, "model_runs", stored_runs))

    assert collect_sorted_rows(
        best_df, "run_id", "candidate_count", "skipped_count", "runner_up_accuracy"
    ) == [
        (4, 3, 2, 0.5),
        (7, 1, 0, None),
    ]
    assert "row_number(), 2, Partial" in get_physical_plan(best_df)
