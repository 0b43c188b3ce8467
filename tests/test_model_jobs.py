import json

import pytest
from pyspark.errors import PySparkRuntimeError
from battedball.models.families import RANDOM_FOREST
from battedball.models.training import Split
from battedball.operators.runs import best_runs
from battedball.plans import final, predict, workflow
from battedball.plans.stored_balls import publish_processed
from battedball.plans.workflow import run_workflow
from tests.builders import (
    TINY_BUDGET,
    make_balls_df,
    make_learnable_cells,
    make_learnable_html,
    make_page,
    make_pages_df,
    collect_sorted_rows,
    table,
)


def raise_spark_error(*_args):
    raise PySparkRuntimeError("the cluster is gone")


@pytest.fixture
def stocked(spark, workspace):
    publish_processed(
        make_balls_df(spark, *make_learnable_cells(400), {"result": "Sac Bunt"}),
        workspace,
    )
    return workspace


def test_final_training_without_upstream_artifacts_uses_defaults_and_all_features(
    stocked,
):
    report_df = final.run(stocked, budget=TINY_BUDGET)
    assert set(collect_sorted_rows(report_df, "model_name", "feature_count")) == {
        ("boosted_depthwise", 18)
    }


def test_resumes_only_unfinished_run_with_same_pages_and_settings(spark, workspace):
    def get_marker_folder(html, trials=1):
        task_key = f"{workflow._fingerprint(make_pages_df(spark, make_page(1, html)))} {trials}"
        return workflow._resolve_marker_folder(workspace, task_key)

    first_folder = get_marker_folder("old")
    assert get_marker_folder("old") == first_folder
    later_folders = [
        get_marker_folder("corrected"),
        get_marker_folder("corrected", trials=2),
    ]
    (later_folders[-1] / "final.json").write_json({})
    assert (
        len({first_folder, *later_folders, get_marker_folder("corrected", trials=2)})
        == 4
    )


def test_workflow_reloads_corrected_pages(spark, workspace, monkeypatch):
    monkeypatch.setattr(Split, "of", lambda *_args, **_kwargs: raise_spark_error())
    for row_count in (20, 40):
        with pytest.raises(PySparkRuntimeError):
            run_workflow(
                make_pages_df(spark, make_page(1, make_learnable_html(row_count))),
                workspace,
                TINY_BUDGET,
            )
        assert workspace.processed()[0].count() == row_count


def test_workflow_returns_none_without_valid_pages(spark, workspace):
    assert run_workflow(make_pages_df(spark, make_page(1, None)), workspace) is None
