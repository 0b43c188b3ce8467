"""Tests for code paths used only on very large inputs, triggered by lowering size thresholds."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from battedball import session
from battedball.operators import joins, ordering
from battedball.queries import expected
from battedball.queries.index import all_queries
from tests.builders import assert_same_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture
def low_bounds(monkeypatch):
    monkeypatch.setattr(session, "MAX_LOCAL_ROWS", 2)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", 3)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and some have a null key."""
    return spark.range(3000, numPartitions=5).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 > 1 THEN id % 40 END AS key",
        "if(id % 7 = 0, NULL, hash(id) % 100) AS amount",
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, skewed, low_bounds, how):
    lookup_df = spark.range(30).selectExpr("id AS key", "concat('name ', id) AS name")
    joined_df = joins.skew_safe_join(skewed, lookup_df, ["key"], how)

    assert "_salt" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("key", ["0", "NULL"])
def test_salting_distributes_hot_or_null_key_even_with_map_column(
    spark, low_bounds, key
):
    df = spark.range(3000).selectExpr(f"bigint({key}) AS key", "map('id', id) AS tags")
    lookup_df = spark.range(30).selectExpr("id AS key", "id AS name")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        joined_df = joins.skew_safe_join(df, lookup_df, ["key"], "left")
        joined_rows = joined_df.select(
            F.spark_partition_id().alias("task"), "name"
        ).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        len(joined_rows) == 3000
        and max(Counter(row.task for row in joined_rows).values()) < 1000
    )


def test_small_table_is_joined_without_shuffle(spark, skewed):
    key_counts_df = session.materialize(skewed.groupBy("key").count())
    assert "hashpartitioning" not in get_physical_plan(
        joins.skew_safe_join(skewed, key_counts_df, ["key"])
    )


def test_uses_salted_join_when_wide_rows_exceed_broadcast_limit(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    wide_df = spark.range(2).selectExpr("id AS key", "repeat('x', 1000) AS text")
    assert "_salt" in get_physical_plan(joins.skew_safe_join(skewed, wide_df, ["key"]))


@pytest.mark.parametrize("by", [["key"], []])
def test_running_totals_across_ranges_match_python_reference(skewed, low_bounds, by):
    amounts = {"rank": F.lit(1), "amount": F.col("amount")}
    totals_df = ordering.running_totals(skewed, by, [F.desc("id")], amounts)

    groups = {}
    for row in sorted(skewed.collect(), reverse=True):
        groups.setdefault(row.key if by else None, []).append(row)
    expected_rows = []
    for group in groups.values():
        running_total = None
        for rank, row in enumerate(group, 1):
            running_total = (
                running_total
                if row.amount is None
                else (running_total or 0) + row.amount
            )
            expected_rows.append((row.id, rank, len(group), running_total))
    assert collect_sorted_rows(
        totals_df, "id", "running_rank", "total_rank", "running_amount"
    ) == sorted(expected_rows)


@pytest.mark.parametrize(
    "name",
    [
        "balanced_class_weights",
        "class_distribution",
        "classification_report",
        "clean_table",
        "features_and_target",
        "label_decode",
        "model_comparison_report",
        "outcome_feature_profile",
        "player_outcome_profile",
        "resolve_hyperparameters",
    ],
)
def test_large_input_code_paths_match_reference_sql(
    spark, data_dir, duck, low_bounds, name
):
    actual_df = all_queries()[name](spark, data_dir)
    assert_same_rows(
        actual_df.collect(), duck.sql(expected.build_query_sql(name)).fetchall()
    )
