"""Feature engineering: transform raw string rows into the processed table.

Rows are processed independently, so the whole transformation is one filter and one projection,
in batch or streaming mode. A step is skipped if its input columns are missing.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from battedball import domain
from battedball.functions import baseball
from battedball.functions.cells import (
    any_untracked,
    blank_to_null,
    parse_decimal,
    finite_or_null,
    has_content,
    is_blank,
    quoted,
)
from battedball.operators.cleaning import drop_movement_columns, existing_columns

log = logging.getLogger(__name__)

# Maps each derived feature to its formula and input columns.
_DERIVED_FEATURES = {
    "swing_efficiency_ratio": (
        baseball.swing_efficiency_ratio,
        ["bat_speed", "swing_length"],
    ),
    "speed_differential": (
        baseball.speed_differential,
        ["bat_speed", "pitch_velocity"],
    ),
    "inside_pitch": (baseball.inside_pitch, ["px"]),
    "high_pitch": (baseball.high_pitch, ["pz"]),
    "low_pitch": (baseball.low_pitch, ["pz"]),
    "pitch_category": (baseball.pitch_category, ["pitch_type"]),
}
# Columns that interact with another column in a derived feature.
COMBINED_COLUMNS = {
    name
    for _, inputs in _DERIVED_FEATURES.values()
    if len(inputs) > 1
    for name in inputs
}


def drop_untracked_rows(raw_df: DataFrame) -> DataFrame:
    """Drop batted balls for which the tracking system missed the result or any measurement."""
    return raw_df.filter(
        ~any_untracked(existing_columns(raw_df, domain.TRACKED_COLUMNS))
    )


def drop_unlabelled_rows(raw_df: DataFrame) -> DataFrame:
    """Drop rows with a blank result."""
    if "result" not in raw_df.columns:
        log.warning(
            "the table has no result column, so its rows cannot be used for training"
        )
        return raw_df
    return raw_df.filter(~is_blank("result"))


def drop_identifiers(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Drop the identifier columns, except those in ``keep``."""
    return df.drop(*(name for name in domain.IDENTIFIER_COLUMNS if name not in keep))


def drop_post_contact_columns(df: DataFrame) -> DataFrame:
    """Drop the post-contact columns to prevent target leakage."""
    return df.drop(*domain.POST_CONTACT_COLUMNS)


def parse_measurements(raw_df: DataFrame) -> DataFrame:
    """Parse the measurements as numbers; invalid values become null and their rows are kept."""
    measurement_cols = existing_columns(raw_df, domain.MEASUREMENT_COLUMNS)
    # Use two projections so that each string is parsed only once.
    parsed_df = raw_df.withColumns(
        {name: parse_decimal(name) for name in measurement_cols}
    )
    return parsed_df.withColumns(
        {name: finite_or_null(name) for name in measurement_cols}
    )


def parse_and_count_bad_cells(raw_df: DataFrame) -> DataFrame:
    """Apply ``parse_measurements`` and add ``bad_cells``, each row's count of invalid values."""
    measurement_cols = existing_columns(raw_df, domain.MEASUREMENT_COLUMNS)
    populated_count = sum(
        (has_content(name).cast("int") for name in measurement_cols), F.lit(0)
    )
    parsed_count = sum(
        (F.isnotnull(name).cast("int") for name in measurement_cols), F.lit(0)
    )
    parsed_df = parse_measurements(raw_df.withColumn("bad_cells", populated_count))
    return parsed_df.withColumn("bad_cells", F.col("bad_cells") - parsed_count)


def derive_features(df: DataFrame) -> DataFrame:
    """Add the derived features. Measurements must already be finite numbers or null."""
    derived_exprs = {
        name: formula(*map(F.col, inputs))
        for name, (formula, inputs) in _DERIVED_FEATURES.items()
        if existing_columns(df, inputs) == inputs
    }
    cleanup_exprs = {
        name: finite_or_null(name)
        for name in derived_exprs
        if name in domain.NUMERIC_FEATURES
    }
    cleanup_exprs |= {
        name: blank_to_null(name) for name in existing_columns(df, ["pitch_type"])
    }
    return df.withColumns(derived_exprs).withColumns(cleanup_exprs)


def group_results(df: DataFrame) -> DataFrame:
    """Replace ``result`` with its outcome group and keep the old value as ``result_original``."""
    if "result" not in df.columns:
        return df
    result = F.col("result")
    return df.withColumns(
        {"result": baseball.outcome_group(result), "result_original": result}
    )


def build_processed_table(raw_df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Build the processed table: valid rows with typed features and a grouped result.

    Other raw columns are dropped, except identifiers in ``keep``; unknown columns pass through.
    """
    valid_df = drop_unlabelled_rows(drop_untracked_rows(drop_identifiers(raw_df, keep)))
    inputs_df = drop_post_contact_columns(drop_movement_columns(valid_df)).drop("notes")
    df = group_results(derive_features(parse_measurements(inputs_df)))
    passthrough_cols = [
        quoted(name) for name in df.columns if name not in domain.PROCESSED_COLUMNS
    ]
    return df.selectExpr(
        *passthrough_cols, *existing_columns(df, domain.PROCESSED_COLUMNS)
    )
