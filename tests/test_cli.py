import json

import pytest
from pyspark.sql.streaming import StreamingQuery

from battedball import cli
from battedball.sources.tables import read_table
from tests.builders import (
    SNAPSHOT_DATE,
    make_balls_df,
    make_learnable_cells,
    make_learnable_html,
    make_page,
    make_pages_df,
    make_request,
    table,
)

SMALL_BUDGET_ARGS = ("--max-trees", 2, "--max-depth", 2)


@pytest.fixture
def run(spark, workspace, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_job(*args):
        exit_code = cli.main(
            [*map(str, args), f"--workspace={workspace.root}", f"--day={SNAPSHOT_DATE}"]
        )
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_job


def write_table(df, location):
    df.write.parquet(location.uri)
    return location


def test_pipeline_from_csv_export_to_predictions(spark, folder, workspace, run):
    balls_path = write_table(
        make_balls_df(spark, *make_learnable_cells(200)), folder / "balls"
    )
    requests_path = write_table(
        table(spark, "swing_requests", [make_request(1, bat_speed=88.0)]),
        folder / "asked",
    )

    assert run("export", "--balls", balls_path)[0] == 0
    _, [process_output] = run(
        "process", "--loose-files", "--exports", workspace.root / "exports"
    )
    assert (process_output["export_date"], process_output["rows_out"]) == (
        str(SNAPSHOT_DATE),
        200,
    )

    ranges_arg = '--ranges={"min_samples_leaf": [3, 3]}'
    _, trials = run(
        "tune",
        "--families",
        "random_forest",
        "--trials",
        2,
        ranges_arg,
        *SMALL_BUDGET_ARGS,
    )
    assert [
        json.loads(trial["params_json"])["min_samples_leaf"] for trial in trials
    ] == [3, 3]

    _, report = run("final")
    assert {row["model_name"] for row in report} == {"random_forest"}

    _, [predict_output] = run("predict", "--requests", requests_path)
    assert spark.read.parquet(predict_output["location"]).count() == 3

    _, [stream_output] = run("stream-score", "--landing", requests_path)
    prediction = spark.read.parquet(f"{stream_output['location']}/answers").first()
    assert prediction.answered_by == "random_forest"


@pytest.mark.parametrize(
    ("job", "inputs"),
    [
        ("scrape", {"--pages": "result_pages"}),
        ("process", {"--exports": "csv_files"}),
        ("snapshot", {"--balls": "balls_in_play"}),
        ("merge-fetch", {"--balls": "balls_in_play", "--pages": "result_pages"}),
        ("merge-calls", {"--runs": "model_runs", "--calls": "tracking_calls"}),
        ("stream-csv", {"--landing": "csv_files"}),
        ("stream-outcomes", {"--landing": "balls_in_play"}),
        ("stream-accuracy", {"--landing": "prediction_log"}),
    ],
)
def test_data_jobs_run_on_stored_tables(spark, data_dir, folder, run, job, inputs):
    for name in inputs.values():
        write_table(read_table(spark, data_dir, name), folder / name)
    exit_code, outputs = run(
        job, *(f"{flag}={folder / name}" for flag, name in inputs.items())
    )
    assert exit_code == 0 and outputs


def test_job_with_error_status_exits_with_1(spark, folder, run):
    exit_code, [output] = run(
        "refresh",
        "--pages",
        write_table(make_pages_df(spark, make_page(1, None)), folder / "p"),
    )
    assert (exit_code, output["status"], output["pages_rejected"]) == (1, "error", 1)


@pytest.mark.parametrize("job", ["compare", "analyse", "score-compared"])
def test_job_reports_error_when_upstream_stage_is_missing(run, job):
    exit_code, [output] = run(job)
    assert (exit_code, output["status"]) == (1, "error")


def test_query_result_is_written_as_parquet(spark, data_dir, run):
    _, [output] = run("query", "distinct_labels", "--data-dir", data_dir)
    assert spark.read.parquet(output["location"]).columns == [
        "result",
        "outcome",
        "is_listed",
    ]


def test_pipeline_from_published_csv_to_what_if_sweep(spark, folder, workspace, run):
    balls_path = write_table(
        make_balls_df(spark, *make_learnable_cells(200)), folder / "balls"
    )
    requests_path = write_table(
        table(spark, "swing_requests", [make_request(1)] * 2), folder / "asked"
    )

    _, [publish_output] = run("publish-csv", "--balls", balls_path)
    assert publish_output["clean"]["rows"] == publish_output["processed"]["rows"] == 200
    assert (
        run("train", "--table", workspace.root / "csv", "--min-class-rows", 500)[0] == 1
    )
    assert run("train", "--table", workspace.root / "csv", *SMALL_BUDGET_ARGS)[0] == 0

    _, sweep_rows = run("what-if", "--requests", requests_path, "--inputs", "bat_speed")
    outcome_by_speed = {
        row["input_value"]: row["outcome"]
        for row in sweep_rows
        if row["predicted_count"] == 1
    }
    assert (len(outcome_by_speed), outcome_by_speed[60], outcome_by_speed[95]) == (
        11,
        "Out",
        "Home Run",
    )


def test_failed_retraining_exits_with_1(spark, folder, run):
    landing_path = write_table(
        make_pages_df(spark, make_page(1, make_learnable_html(3))), folder / "landed"
    )
    exit_code, [output] = run(
        "stream-retrain", "--landing", landing_path, *SMALL_BUDGET_ARGS
    )
    assert exit_code == 1 and "no outcome has enough rows" in output["message"]


def test_stream_with_trigger_interval_stays_active(spark, folder, run, monkeypatch):
    def process_available_and_stop(query):
        query.processAllAvailable()
        assert query.isActive
        query.stop()

    monkeypatch.setattr(StreamingQuery, "awaitTermination", process_available_and_stop)
    landing_path = write_table(
        make_balls_df(spark, {"result": "Single"}), folder / "landed"
    )
    _, [output] = run(
        "stream-outcomes", "--landing", landing_path, "--every", "1 second"
    )
    assert spark.read.parquet(f"{output['location']}/counts").first().row_count == 1
