"""Tests for physical plan properties that determine performance on large tables."""

import re

import pytest
from battedball.queries.index import all_queries
from tests.builders import get_physical_plan, table

# The JVM does not JIT-compile methods above this size, and a stage with one runs at half speed.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def without_adaptive_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", False)
    yield
    spark.conf.set("spark.sql.adaptive.enabled", True)


@pytest.mark.parametrize(
    "name",
    [
        "clean_table",
        "coerce_numeric",
        "csv_scan",
        "feature_matrix",
        "features_and_target",
        "prepare_features",
        "sparse_column_report",
        "union_seasons",
    ],
)
def test_codegen_methods_stay_under_jit_limit(
    spark, data_dir, without_adaptive_plans, capsys, name
):
    all_queries()[name](spark, data_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


@pytest.mark.parametrize(
    "name", ["clean_table", "coerce_numeric", "balanced_class_weights"]
)
def test_large_table_is_not_shuffled(spark, data_dir, name):
    assert "hashpartitioning" not in get_physical_plan(
        all_queries()[name](spark, data_dir)
    )


def test_scan_prunes_unused_columns(spark, data_dir):
    plan = get_physical_plan(all_queries()["season_window"](spark, data_dir))
    assert "ReadSchema: struct<page_id:bigint,snapshot_date:date,season:bigint>" in plan


def test_feature_matrix_does_not_rescan_source_table(spark, data_dir):
    assert "balls_in_play" not in get_physical_plan(
        all_queries()["feature_matrix"](spark, data_dir)
    )


def test_requests_are_deduplicated_without_sorting(spark, data_dir):
    assert "Sort" not in get_physical_plan(
        all_queries()["derive_request_features"](spark, data_dir)
    )
