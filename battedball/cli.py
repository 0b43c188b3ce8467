"""Run a job, print its result as JSON, and exit with status 1 if it reports an error."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame

from battedball.domain import IMPORTANCE_THRESHOLD, MIN_CLASS_ROWS
from battedball.models.explain import WALKS_PER_ROW
from battedball.models.families import (
    DEFAULT_FAMILY,
    FAMILIES,
    UNLIMITED,
    Budget,
    Settings,
)
from battedball.models.outcome_model import ModelUnavailableError
from battedball.models.search import override_ranges
from battedball.models.training import InsufficientTrainingDataError
from battedball.models.tuning import OPENING_TRIALS
from battedball.operators.importance import KINDS
from battedball.operators.seasons import recent_seasons
from battedball.plans import (
    analyse,
    compare,
    final,
    predict,
    run_history,
    stored_balls,
    tune,
    what_if,
)
from battedball.plans.csv_tables import InvalidTableError, import_processed, publish_csv
from battedball.plans.page_load import NO_GOOD_PAGE
from battedball.plans.process_export import process_latest_export
from battedball.plans.refresh import refresh
from battedball.plans.scrape import scrape_and_clean
from battedball.plans.train import train_from_table
from battedball.plans.workflow import run_workflow
from battedball.plans.workspace import ERROR, SUCCESS, Workspace
from battedball.queries.index import all_queries
from battedball.session import build_session
from battedball.sources.catalog import new_version_location, today
from battedball.sources.csv_files import read_csv_folder
from battedball.sources.files import Location
from battedball.sources.html_pages import read_page_folder
from battedball.sources.tables import SCHEMAS
from battedball.streaming.csv_exports import ProcessedRecords
from battedball.streaming.landing import FILES_PER_BATCH, read_landing
from battedball.streaming.monitors import OutcomeCounts, WeeklyAccuracy
from battedball.streaming.pages import CurrentTable
from battedball.streaming.retraining import Retrainer, RetrainingError
from battedball.streaming.scoring import (
    PredictionTable,
    create_scorer_with_rule_fallback,
)

Options = argparse.Namespace
Job = Callable[[Workspace, Options], list[dict]]

_OPTIONS = {
    "--pages": {"required": True, "help": "Parquet table of fetched result pages"},
    "--balls": {"required": True, "help": "Parquet table of stored raw balls"},
    "--requests": {"required": True, "help": "Parquet table of swing requests"},
    "--runs": {
        "required": True,
        "help": "Parquet table of runs to start the history with",
    },
    "--calls": {"required": True, "help": "Parquet table of tracking calls"},
    "--exports": {"required": True, "help": "Parquet table of raw CSV files"},
    "--loose-files": {
        "action": "store_true",
        "help": "the input is a folder of CSV exports or of <date>/<season>/*.html, not Parquet",
    },
    "--data-dir": {"required": True, "help": "folder of all input tables"},
    "--landing": {"required": True, "help": "folder in which new Parquet files land"},
    "--seasons": {"type": int, "nargs": "+", "help": "default: the three up to --day"},
    "--dates": {"type": date.fromisoformat, "nargs": "+", "help": "default: --day"},
    "--max-trees": {
        "type": int,
        "default": UNLIMITED.forest_trees,
        "help": "limit on tree count",
    },
    "--max-depth": {
        "type": int,
        "default": UNLIMITED.forest_depth,
        "help": "limit on tree depth",
    },
    "--trials": {"type": int, "default": OPENING_TRIALS, "help": "trials per family"},
    "--families": {"choices": FAMILIES, "nargs": "+", "default": list(FAMILIES)},
    "--family": {"choices": FAMILIES, "default": DEFAULT_FAMILY.name},
    "--ranges": {
        "type": json.loads,
        "default": {},
        "help": 'such as {"max_depth": [3, 6]}',
    },
    "--spare-test-rows": {
        "action": "store_true",
        "help": "score trials on validation rows",
    },
    "--snapshot": {
        "type": date.fromisoformat,
        "help": "date of the table to use; default: latest",
    },
    "--min-class-rows": {
        "type": int,
        "default": MIN_CLASS_ROWS,
        "help": "least rows per outcome",
    },
    "--table": {
        "required": True,
        "help": "processed table as CSV or Parquet, or a folder of them",
    },
    "--experiment": {"type": int, "help": "id of the comparison; default: the newest"},
    "--inputs": {"choices": what_if.INPUTS, "nargs": "+", "default": what_if.INPUTS},
    "--measure": {
        "choices": KINDS,
        "default": KINDS[0],
        "help": "importance to select by",
    },
    "--walks": {
        "type": int,
        "default": WALKS_PER_ROW,
        "help": "effort per row of Shapley values",
    },
    "--threshold": {
        "type": float,
        "default": IMPORTANCE_THRESHOLD,
        "help": "share to select",
    },
    "--model": {
        "nargs": "+",
        "help": "model folders to try in turn; default: the final model",
    },
    "--every": {
        "help": 'keep running, such as every "5 minutes"; default: catch up and end'
    },
    "--files-per-batch": {"type": int, "default": FILES_PER_BATCH},
    "name": {"choices": all_queries(), "metavar": "NAME"},
}
_INPUT_TABLE_OPTIONS = {
    "result_pages": "pages",
    "csv_files": "exports",
    "balls_in_play": "balls",
    "swing_requests": "requests",
    "model_runs": "runs",
    "tracking_calls": "calls",
}
_FOLDER_READERS = {"result_pages": read_page_folder, "csv_files": read_csv_folder}
_PAGE_FLAGS = ("--pages", "--loose-files")
_MODEL_SIZE_FLAGS = ("--max-trees", "--max-depth")
_TRAINING_DATA_FLAGS = ("--snapshot", "--min-class-rows")
_STREAM_FLAGS = ("--landing", "--every", "--files-per-batch")
_REPORTED_ERRORS = (
    FileNotFoundError,
    ModelUnavailableError,
    InsufficientTrainingDataError,
    RetrainingError,
    InvalidTableError,
)
_COMMANDS: dict[str, tuple[Job, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the command-line arguments, run the selected job and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("battedball").setLevel(logging.INFO)
    root = Location(build_session(), options.workspace).absolute()
    workspace = Workspace(root, options.day, options.snapshot, options.min_class_rows)
    try:
        records = options.job(workspace, options)
    except _REPORTED_ERRORS as error:
        records = [{"status": ERROR, "message": error}]
    for record in records:
        print(json.dumps(record, default=str))
    return int(any(record.get("status") == ERROR for record in records))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("battedball", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, flags) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(
            job=job, snapshot=None, loose_files=False, min_class_rows=MIN_CLASS_ROWS
        )
        subparser.add_argument(
            "--workspace", required=True, help="output folder, a path or URI"
        )
        subparser.add_argument(
            "--day",
            type=date.fromisoformat,
            default=today(),
            help="date to file outputs under",
        )
        for flag in flags:
            subparser.add_argument(flag, **_OPTIONS[flag])
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    descriptions = (
        f"{name}\n  {query.__doc__}" for name, query in all_queries().items()
    )
    query_parser.epilog = "\n".join(descriptions)
    return parser


def _register_command(name: str, *flags: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _COMMANDS[name] = (job, flags)
        return job

    return register


def _read_input_table(workspace: Workspace, options: Options, name: str) -> DataFrame:
    path = getattr(options, _INPUT_TABLE_OPTIONS[name])
    if options.loose_files and name in _FOLDER_READERS:
        return _FOLDER_READERS[name](Location(workspace.spark, path))
    return workspace.spark.read.schema(SCHEMAS[name]).parquet(path)


def _read_landing_stream(
    workspace: Workspace, options: Options, name: str
) -> DataFrame:
    landing_dir = Location(workspace.spark, options.landing)
    if options.loose_files:
        return _FOLDER_READERS[name](landing_dir, options.files_per_batch)
    return read_landing(landing_dir, name, options.files_per_batch)


def _build_budget(options: Options) -> Budget:
    return Budget(
        options.max_trees, options.max_depth, options.max_trees, options.max_depth
    )


def _build_model_settings(options: Options) -> Settings:
    return _build_budget(options).limit(FAMILIES[options.family].settings())


def _resolve_model_locations(workspace: Workspace, options: Options) -> list[Location]:
    locations = [Location(workspace.spark, path) for path in options.model or ()]
    return locations or [workspace.models(final.STAGE).root]


def _collect_report(report: DataFrame) -> list[dict]:
    """Collect a small report (one row per family, trial, feature or outcome) to the driver."""
    return [row.asDict() for row in report.collect()]


def _build_success_report(location: Location) -> list[dict]:
    return [{"status": SUCCESS, "location": location}]


@_register_command("scrape", *_PAGE_FLAGS, "--seasons")
def _scrape(workspace: Workspace, options: Options) -> list[dict]:
    """Publish raw and clean tables from the latest fetch of result pages."""
    pages_df = _read_input_table(workspace, options, "result_pages")
    seasons = options.seasons or recent_seasons(options.day)
    return [asdict(scrape_and_clean(pages_df, seasons, workspace))]


@_register_command("refresh", *_PAGE_FLAGS, "--dates")
def _refresh(workspace: Workspace, options: Options) -> list[dict]:
    """Publish raw and processed tables from the pages fetched on the given dates."""
    pages_df = _read_input_table(workspace, options, "result_pages")
    return [
        asdict(status)
        for status in refresh(pages_df, options.dates or [options.day], workspace)
    ]


@_register_command("process", "--exports", "--loose-files")
def _process(workspace: Workspace, options: Options) -> list[dict]:
    """Publish the processed table from the latest raw CSV export."""
    files_df = _read_input_table(workspace, options, "csv_files")
    return [asdict(process_latest_export(files_df, workspace))]


@_register_command("snapshot", "--balls")
def _snapshot(workspace: Workspace, options: Options) -> list[dict]:
    """Publish a snapshot of the stored raw table's recent seasons as of --day."""
    balls_df = _read_input_table(workspace, options, "balls_in_play")
    stored_balls.publish_snapshot(balls_df, options.day, workspace)
    return _build_success_report(workspace.snapshots.catalog.root)


@_register_command("export", "--balls")
def _export(workspace: Workspace, options: Options) -> list[dict]:
    """Export the stored raw table as CSV with display headers."""
    balls_df = _read_input_table(workspace, options, "balls_in_play")
    name = f"plays_{options.day}"
    return _build_success_report(
        stored_balls.export_csv(balls_df, workspace.root / "exports", name)
    )


@_register_command("publish-csv", "--balls")
def _publish_csv_tables(workspace: Workspace, options: Options) -> list[dict]:
    """Publish dated and latest CSV copies of the clean and processed tables as of --day."""
    balls_df = _read_input_table(workspace, options, "balls_in_play")
    return [
        {
            "status": SUCCESS,
            **publish_csv(balls_df, options.day, workspace.root / "csv"),
        }
    ]


@_register_command("import", "--table")
def _import_processed_table(workspace: Workspace, options: Options) -> list[dict]:
    """Import an external processed table as the training data for the model jobs."""
    source_name = import_processed(Location(workspace.spark, options.table), workspace)
    return [{"status": SUCCESS, "source_name": source_name}]


@_register_command("merge-fetch", "--balls", *_PAGE_FLAGS)
def _merge_refetched_seasons(workspace: Workspace, options: Options) -> list[dict]:
    """Replace the refetched seasons in the workspace's raw table, initialized from --balls."""
    stored_balls.init_merged_table(
        _read_input_table(workspace, options, "balls_in_play"), workspace
    )
    stored_balls.merge_latest_fetch(
        _read_input_table(workspace, options, "result_pages"), workspace
    )
    return _build_success_report(workspace.merged_balls)


@_register_command("merge-calls", "--runs", "--calls")
def _upsert_tracking_calls(workspace: Workspace, options: Options) -> list[dict]:
    """Upsert tracking calls into the workspace's run history."""
    run_history.start_history(
        _read_input_table(workspace, options, "model_runs"), workspace
    )
    run_history.merge_tracking_calls(
        _read_input_table(workspace, options, "tracking_calls"), workspace
    )
    return _collect_report(
        run_history.read_runs(workspace).groupBy("merge_action").count()
    )


@_register_command(
    "train", "--table", "--min-class-rows", "--family", *_MODEL_SIZE_FLAGS
)
def _train(workspace: Workspace, options: Options) -> list[dict]:
    """Train one model on an external processed table and publish it as the final model."""
    source = Location(workspace.spark, options.table)
    report_df = train_from_table(source, workspace, _build_model_settings(options))
    outcomes = _collect_report(report_df.filter("NOT is_rare"))
    return outcomes or [
        {"status": ERROR, "message": "no outcome has enough rows to train on"}
    ]


@_register_command("compare", *_TRAINING_DATA_FLAGS, *_MODEL_SIZE_FLAGS)
def _compare(workspace: Workspace, options: Options) -> list[dict]:
    """Train the four model families and publish the best model."""
    return _collect_report(compare.run(workspace, _build_budget(options)))


@_register_command("score-compared", *_TRAINING_DATA_FLAGS, "--experiment")
def _score_compared_models(workspace: Workspace, options: Options) -> list[dict]:
    """Write the predictions of all models in a comparison side by side."""
    target = new_version_location(workspace.root / "compared_predictions")
    compare.side_by_side(workspace, options.experiment).write.parquet(target.uri)
    return _build_success_report(target)


@_register_command(
    "tune",
    *_TRAINING_DATA_FLAGS,
    "--families",
    "--ranges",
    "--trials",
    "--spare-test-rows",
    *_MODEL_SIZE_FLAGS,
)
def _tune(workspace: Workspace, options: Options) -> list[dict]:
    """Tune each model family's hyperparameters and publish the best model."""
    default_spaces = _build_budget(options).spaces()
    search_spaces = override_ranges(
        {name: default_spaces[name] for name in options.families}, options.ranges
    )
    run_search = tune.run_on_validation if options.spare_test_rows else tune.run
    return _collect_report(run_search(workspace, search_spaces, options.trials))


@_register_command("analyse", "--snapshot", "--threshold", "--measure", "--walks")
def _analyse(workspace: Workspace, options: Options) -> list[dict]:
    """Compute feature importances for the best model and select the top features."""
    return _collect_report(
        analyse.run(workspace, options.threshold, options.measure, options.walks)
    )


@_register_command("final", *_TRAINING_DATA_FLAGS, *_MODEL_SIZE_FLAGS)
def _train_final_model(workspace: Workspace, options: Options) -> list[dict]:
    """Train and publish the final model using the stored hyperparameters and selected features."""
    return _collect_report(final.run(workspace, budget=_build_budget(options)))


@_register_command("predict", "--requests", "--model")
def _predict(workspace: Workspace, options: Options) -> list[dict]:
    """Publish ranked outcome probabilities for swing requests."""
    requests_df = _read_input_table(workspace, options, "swing_requests")
    predict.run(requests_df, _resolve_model_locations(workspace, options), workspace)
    return [workspace.predictions.find(options.day)]


@_register_command("what-if", "--requests", "--model", "--inputs")
def _run_sensitivity_analysis(workspace: Workspace, options: Options) -> list[dict]:
    """Report how predictions change as each input is varied across its range."""
    requests_df = _read_input_table(workspace, options, "swing_requests")
    return _collect_report(
        what_if.run(
            requests_df,
            _resolve_model_locations(workspace, options),
            workspace,
            options.inputs,
        )
    )


@_register_command(
    "workflow", *_PAGE_FLAGS, "--trials", "--min-class-rows", *_MODEL_SIZE_FLAGS
)
def _run_workflow(workspace: Workspace, options: Options) -> list[dict]:
    """Run the pipeline from fetched pages to a published final model, resuming if interrupted."""
    pages_df = _read_input_table(workspace, options, "result_pages")
    summary = run_workflow(pages_df, workspace, _build_budget(options), options.trials)
    return [summary or {"status": ERROR, "message": NO_GOOD_PAGE}]


@_register_command("stream-pages", *_STREAM_FLAGS, "--loose-files")
def _stream_pages(workspace: Workspace, options: Options) -> list[dict]:
    """Update the processed table as result pages arrive."""
    table = CurrentTable(workspace.stream("pages"))
    table.start(
        _read_landing_stream(workspace, options, "result_pages"), options.every
    ).awaitTermination()
    return _build_success_report(table.folder)


@_register_command(
    "stream-retrain",
    *_STREAM_FLAGS,
    "--loose-files",
    "--min-class-rows",
    "--family",
    *_MODEL_SIZE_FLAGS,
)
def _stream_retrain(workspace: Workspace, options: Options) -> list[dict]:
    """Run stream-pages and retrain the final model whenever the table changes."""
    table = CurrentTable(workspace.stream("pages"))
    model_store = workspace.models(final.STAGE)
    pages_df = _read_landing_stream(workspace, options, "result_pages")
    Retrainer(
        table, model_store, _build_model_settings(options), options.min_class_rows
    ).run(pages_df, options.every)
    return _build_success_report(model_store.root)


@_register_command("stream-csv", *_STREAM_FLAGS, "--loose-files")
def _stream_csv(workspace: Workspace, options: Options) -> list[dict]:
    """Transform raw CSV files into processed rows as they arrive."""
    table = ProcessedRecords(workspace.stream("csv"))
    table.start(
        _read_landing_stream(workspace, options, "csv_files"), options.every
    ).awaitTermination()
    return _build_success_report(table.folder)


@_register_command("stream-score", *_STREAM_FLAGS, "--model")
def _stream_score(workspace: Workspace, options: Options) -> list[dict]:
    """Score incoming requests, using the rule-based fallback until a model is available."""
    table = PredictionTable(workspace.stream("answers"))
    scorer = create_scorer_with_rule_fallback(
        *_resolve_model_locations(workspace, options)
    )
    requests_df = _read_landing_stream(workspace, options, "swing_requests")
    table.start(requests_df, scorer, options.every).awaitTermination()
    return _build_success_report(table.folder)


@_register_command("stream-outcomes", *_STREAM_FLAGS)
def _stream_outcomes(workspace: Workspace, options: Options) -> list[dict]:
    """Update per-season outcome counts as raw rows arrive."""
    monitor = OutcomeCounts(workspace.stream("outcomes"))
    monitor.start(
        _read_landing_stream(workspace, options, "balls_in_play"), options.every
    ).awaitTermination()
    return _build_success_report(monitor.folder)


@_register_command("stream-accuracy", *_STREAM_FLAGS)
def _stream_accuracy(workspace: Workspace, options: Options) -> list[dict]:
    """Update each served model's weekly accuracy as predictions are logged."""
    monitor = WeeklyAccuracy(workspace.stream("accuracy"))
    monitor.start(
        _read_landing_stream(workspace, options, "prediction_log"), options.every
    ).awaitTermination()
    return _build_success_report(monitor.folder)


@_register_command("query", "name", "--data-dir")
def _run_query(workspace: Workspace, options: Options) -> list[dict]:
    """Run a predefined query and write its result as Parquet."""
    target = new_version_location(workspace.root / "queries" / options.name)
    all_queries()[options.name](workspace.spark, options.data_dir).write.parquet(
        target.uri
    )
    return _build_success_report(target)
