"""Clean the raw table and audit what cleaning removes.

Each function operates on the known raw columns that are present in its input and leaves other
columns, such as IDs and the season, unchanged.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from battedball.domain import (
    RAW_COLUMNS,
    MAX_BLANK_PERCENT,
    MIN_CLASS_ROWS,
    MOVEMENT_COLUMNS,
    TRACKED_COLUMNS,
)
from battedball.functions.baseball import outcome_group
from battedball.functions.cells import (
    any_non_blank,
    blank_counts,
    blank_to_null,
    is_untracked,
    quoted,
)
from battedball.operators.joins import skew_safe_join
from battedball.session import materialize


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that are columns of ``df``."""
    columns = set(df.columns)
    return [name for name in names if name in columns]


def blanks_to_null(raw_df: DataFrame) -> DataFrame:
    """Replace empty and whitespace-only values with null."""
    return raw_df.withColumns(
        {name: blank_to_null(name) for name in existing_columns(raw_df, RAW_COLUMNS)}
    )


def drop_empty_rows(raw_df: DataFrame) -> DataFrame:
    """Drop rows in which every raw column is blank."""
    return raw_df.filter(any_non_blank(existing_columns(raw_df, RAW_COLUMNS)))


def drop_movement_columns(raw_df: DataFrame) -> DataFrame:
    """Drop the pitch movement columns, which no model uses."""
    return raw_df.drop(*MOVEMENT_COLUMNS)


def profile_blanks(raw_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` and a per-column ``blank_counts`` map over each group's non-empty rows."""
    blanks = blank_counts(existing_columns(raw_df, RAW_COLUMNS)).alias("blank_counts")
    return (
        drop_empty_rows(raw_df)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("row_count"), blanks)
    )


def is_sparse(blank_count: Column | int, row_count: Column | int) -> Column | bool:
    """Return whether strictly more than ``MAX_BLANK_PERCENT`` of the rows are blank."""
    return blank_count * 100 > row_count * MAX_BLANK_PERCENT


def column_report(profile: DataFrame) -> DataFrame:
    """Explode ``profile_blanks`` output to one row per group and column, with a cleaning ``verdict``."""
    group_cols = profile.drop("row_count", "blank_counts").columns
    exploded_df = profile.select(
        "*", F.explode("blank_counts").alias("column_name", "blank_count")
    )
    blank_count = F.col("blank_count")
    verdict = (
        F.when(blank_count == F.col("row_count"), "empty")
        .when(F.col("column_name").isin(*MOVEMENT_COLUMNS), "unwanted")
        .when(is_sparse(blank_count, F.col("row_count")), "sparse")
        .otherwise("kept")
    )
    return exploded_df.select(
        *group_cols,
        "column_name",
        "row_count",
        "blank_count",
        F.try_divide(blank_count, "row_count").alias("blank_share"),
        verdict.alias("verdict"),
    )


def nullify_sparse_columns(df: DataFrame, profile: DataFrame) -> DataFrame:
    """Set a column to null in every group where ``profile`` shows it to be sparse."""
    group_cols = profile.drop("row_count", "blank_counts").columns
    sparse_counts = F.map_filter(
        "blank_counts", lambda _, count: is_sparse(count, F.col("row_count"))
    )
    groups_df = materialize(
        profile.select(*group_cols, F.map_keys(sparse_counts).alias("cells"))
    )
    # Only the few columns that are sparse in at least one group need a conditional expression.
    sparse_cols = (
        groups_df.select(F.explode("cells").alias("cell")).distinct().collect()
    )
    flag_cols = {
        name: f"_sparse_{name}"
        for name in existing_columns(df, (row.cell for row in sparse_cols))
    }
    if not flag_cols:
        return df
    flags_df = groups_df.select(
        *group_cols,
        *(
            F.array_contains("cells", name).alias(flag)
            for name, flag in flag_cols.items()
        ),
    )
    nullify_exprs = {
        name: F.expr(f"if({flag}, NULL, {name})") for name, flag in flag_cols.items()
    }
    nullified_df = skew_safe_join(df, flags_df, group_cols, "left").withColumns(
        nullify_exprs
    )
    return nullified_df.selectExpr(*map(quoted, df.columns))


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns that are blank in every row. Scans the data once to determine the schema."""
    profile = profile_blanks(df, []).first()
    return df.drop(
        *(
            name
            for name, count in profile.blank_counts.items()
            if count == profile.row_count
        )
    )


def clean(raw_df: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """Convert blanks to null, drop empty rows and movement columns, and nullify sparse columns.

    Sparsity is evaluated per season, or per group of a precomputed ``profile_blanks`` result.
    """
    if profile is None:
        profile = profile_blanks(raw_df, ["season"])
    df = blanks_to_null(drop_movement_columns(drop_empty_rows(raw_df)))
    return nullify_sparse_columns(df, profile)


def audit_cleaning(raw_df: DataFrame) -> DataFrame:
    """Count raw rows by the first rule that drops them, or as kept for training."""
    flagged_df = raw_df.withColumn("is_empty", ~any_non_blank(RAW_COLUMNS))
    projected_df = blanks_to_null(
        flagged_df.select("season", "is_empty", *TRACKED_COLUMNS)
    )
    cleaned_df = nullify_sparse_columns(
        projected_df, profile_blanks(raw_df, ["season"])
    )
    first_untracked = F.coalesce(
        *(F.when(is_untracked(name), name) for name in TRACKED_COLUMNS)
    )
    drop_reason = (
        F.when(F.col("is_empty"), "empty_row")
        .when(F.col("column_name").isNotNull(), "untracked")
        .when(F.col("result").isNull(), "missing_result")
    )
    retained_outcome = F.when(F.col("fate").isNull(), outcome_group(F.col("result")))
    counts = materialize(
        cleaned_df.withColumn("column_name", first_untracked)
        .withColumn("fate", drop_reason)
        .groupBy("season", "fate", "column_name", retained_outcome.alias("outcome"))
        .count()
    )
    class_sizes = counts.groupBy("outcome").agg(F.sum("count").alias("class_rows"))
    class_status = F.when(
        F.col("class_rows") < MIN_CLASS_ROWS, "rare_outcome"
    ).otherwise("kept")
    return (
        counts.join(class_sizes, "outcome", "left")
        .fillna({"column_name": ""})
        .groupBy(
            "season", F.coalesce("fate", class_status).alias("fate"), "column_name"
        )
        .agg(F.sum("count").alias("row_count"))
    )
