"""Resumable end-to-end pipeline from fetched pages to a published final model."""

import logging
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import asdict, replace
from datetime import date
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from battedball.models.families import UNLIMITED, Budget
from battedball.models.training import TrainingData
from battedball.models.tuning import OPENING_TRIALS
from battedball.operators.seasons import snapshot_dates
from battedball.plans import analyse, compare, final, tune
from battedball.plans.page_load import NO_GOOD_PAGE
from battedball.plans.refresh import refresh
from battedball.plans.workspace import SUCCESS, Workspace
from battedball.sources.catalog import new_version_location
from battedball.sources.files import Location

log = logging.getLogger(__name__)


def run_workflow(
    pages: DataFrame,
    workspace: Workspace,
    budget: Budget = UNLIMITED,
    trial_count: int = OPENING_TRIALS,
) -> dict | None:
    """Refresh, compare, tune, analyse and train the final model on the latest non-empty fetch.

    Returns the refresh status merged with the final model's metadata, or None if no page has
    rows. An interrupted run resumes after its last completed stage if the pages and settings
    are unchanged. Otherwise the workflow starts from the beginning.
    """
    marker_dir = _resolve_marker_folder(
        workspace, f"{_fingerprint(pages)} {budget} {trial_count} trials"
    )
    refresh_status = _run_stage_once(
        marker_dir / "refresh.json", lambda: _refresh_latest(pages, workspace)
    )
    if not refresh_status:
        return None

    workspace = replace(
        workspace, snapshot=date.fromisoformat(refresh_status["snapshot_date"])
    )
    with ExitStack() as stack:

        @cache
        def get_training_data() -> TrainingData:
            """Encode the training data lazily and reuse it for the compare and tune stages."""
            return stack.enter_context(workspace.split().encoded())

        _run_stage_once(
            marker_dir / "compare.json",
            lambda: compare.compare_families(get_training_data(), workspace, budget),
        )
        _run_stage_once(
            marker_dir / "tune.json",
            lambda: tune.tune_families(
                get_training_data(), workspace, budget.spaces(), trial_count
            ),
        )
    _run_stage_once(marker_dir / "analyse.json", lambda: analyse.run(workspace))
    return refresh_status | _run_stage_once(
        marker_dir / "final.json", lambda: _train_final(workspace, budget)
    )


def _fingerprint(pages: DataFrame) -> str:
    """Compute a checksum over all columns of ``pages`` that is independent of row order."""
    return str(pages.agg(F.sum(F.xxhash64("*").cast("decimal(28, 0)"))).first()[0])


def _resolve_marker_folder(workspace: Workspace, run_key: str) -> Location:
    """Return the directory for stage completion markers, reusing the last run's if resumable."""
    run_key = f"{run_key}, classes from {workspace.min_class_rows} rows"
    last_run_file = workspace.root / "workflow" / "last_run.json"
    if (
        last_run_file.exists()
        and (last_run := last_run_file.read_json())["task"] == run_key
    ):
        marker_dir = Location(workspace.spark, last_run["markers"])
        if not (marker_dir / "final.json").exists():
            return marker_dir
    marker_dir = new_version_location(workspace.root / "workflow")
    last_run_file.write_json({"task": run_key, "markers": marker_dir.uri})
    return marker_dir


def _run_stage_once(marker: Location, stage_fn: Callable[[], object]) -> dict:
    """Run a stage unless its marker exists; return its saved result, or ``{}`` if not a dict."""
    if marker.exists():
        log.info("skipping a finished stage: %s", marker)
    else:
        result = stage_fn()
        marker.write_json(result if isinstance(result, dict) else {})
    return marker.read_json()


def _train_final(workspace: Workspace, budget: Budget) -> dict:
    final.run(workspace, budget=budget)
    return workspace.models(final.STAGE).get(workspace.day)


def _refresh_latest(pages: DataFrame, workspace: Workspace) -> dict:
    for snapshot_date in reversed(snapshot_dates(pages)):
        [status] = refresh(pages, [snapshot_date], workspace)
        if status.status == SUCCESS:
            return asdict(status)
        if status.message != NO_GOOD_PAGE:
            raise RuntimeError(
                f"the refresh of {snapshot_date} failed: {status.message}"
            )
    return {}
