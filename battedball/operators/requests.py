"""Deduplicate, featurise and validate scoring requests.

A request has eleven measurements and a pitch type, but no result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from battedball.domain import MEASUREMENT_COLUMNS, SUPPORTED_PITCH_TYPES, REQUEST_RANGES
from battedball.functions.cells import finite_or_null, is_blank
from battedball.operators.features import derive_features


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Drop duplicate deliveries of a request, which are identical in all columns."""
    return requests_df.distinct()


def derive_request_features(requests_df: DataFrame) -> DataFrame:
    """Derive the model's features with the same logic as in training. No request is rejected."""
    return derive_features(
        requests_df.withColumns(
            {name: finite_or_null(name) for name in MEASUREMENT_COLUMNS}
        )
    )


def _violation(name: str, problem: Column, value: Column) -> Column:
    return F.struct(
        F.lit(name).alias("input_name"),
        problem.alias("problem"),
        value.alias("bad_value"),
    )


def _range_violation(name: str, min_value: float, max_value: float) -> Column:
    value = finite_or_null(name)
    problem = (
        F.when(value.isNull(), "missing")
        .when(value < min_value, "below_range")
        .when(value > max_value, "above_range")
    )
    return _violation(name, problem, value)


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Return one row per request and input that violates the entry form's constraints."""
    pitch_problem = F.when(is_blank("pitch_type"), "missing").when(
        ~F.col("pitch_type").isin(*SUPPORTED_PITCH_TYPES), "not_offered"
    )
    checks = F.array(
        *(_range_violation(name, *bounds) for name, bounds in REQUEST_RANGES.items()),
        _violation("pitch_type", pitch_problem, F.lit(None).cast("double")),
    )
    # Deduplicate last, so that only the violations are shuffled.
    violations_df = requests_df.select("request_id", F.inline(checks)).filter(
        F.col("problem").isNotNull()
    )
    return violations_df.distinct()
