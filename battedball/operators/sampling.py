"""Exact-size random samples and splits, without sorting or shuffling the full table.

Each row gets a uniform random value derived from its key, and the rows with the smallest values
are selected. The cutoff is known in advance to within a narrow band, so only the rows inside that
band, about 9 * sqrt(n) of n, are ever ranked (Meng, "Scalable Simple Random Sampling and
Stratified Sampling", 2013). Keys must be unique.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from battedball.domain import SEED, TEST_PERCENT
from battedball.functions.randomness import seeded_uniform
from battedball.operators.joins import skew_safe_join
from battedball.operators.labels import ClassSummary
from battedball.operators.ordering import running_totals
from battedball.session import materialize

# The cutoff falls outside its band with a probability of at most 2 * exp(-_TAIL_BOUND_EXPONENT).
_TAIL_BOUND_EXPONENT = 40


def sample(
    rows: DataFrame, key: Sequence[str], size: int, row_count: int, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` of the ``row_count`` rows, or return all if there are fewer."""
    rand = seeded_uniform(key, "sample", seed)
    oversample_size = (
        size
        + _TAIL_BOUND_EXPONENT
        + math.sqrt(_TAIL_BOUND_EXPONENT**2 + 2 * _TAIL_BOUND_EXPONENT * size)
    )
    return (
        rows.filter(rand * row_count <= oversample_size).orderBy(rand, *key).limit(size)
    )


def holdout_size(row_count: Column, percent: int = TEST_PERCENT) -> Column:
    """Return ``percent`` percent of a row count, rounded up using integer arithmetic."""
    return F.call_function("div", row_count * percent + 99, F.lit(100))


def mark_holdout(
    rows: DataFrame, key: Sequence[str], quotas_df: DataFrame, by: str, seed: int = SEED
) -> DataFrame:
    """Flag exactly ``test_rows`` random rows of each group as ``is_test``.

    ``quotas_df`` has one row per value of ``by`` with its ``group_rows`` and ``test_rows``. Its
    columns are joined onto the rows, and groups without a quota are dropped.
    """
    rand = seeded_uniform(key, "hold-out", seed)
    sort_key = F.struct(rand.alias("draw"), *key)
    expected_cutoff = F.col("test_rows") / F.col("group_rows")
    margin = F.sqrt(_TAIL_BOUND_EXPONENT / 2 / F.col("group_rows"))
    # Rows below the band are only counted: they share a null sort key, which sorts first.
    candidates_df = (
        skew_safe_join(rows.select(by, *key), quotas_df, [by])
        .filter(rand <= expected_cutoff + margin)
        .groupBy(
            *quotas_df.columns,
            F.when(rand >= expected_cutoff - margin, sort_key).alias("_cut")
        )
        .count()
    )
    window = Window.partitionBy(by).orderBy("_cut")
    is_cutoff = F.col("taken") == F.col("test_rows")
    cutoffs_df = (
        candidates_df.withColumn("taken", F.sum("count").over(window))
        .groupBy(*quotas_df.columns)
        .agg(F.max(F.when(is_cutoff, F.col("_cut"))).alias("_cut"))
    )
    is_test = (sort_key <= F.col("_cut")).eqNullSafe(True)
    return (
        skew_safe_join(rows, materialize(cutoffs_df), [by])
        .withColumn("is_test", is_test)
        .drop("_cut")
    )


def allocate_class_quotas(
    classes: ClassSummary, percent: int = TEST_PERCENT
) -> DataFrame:
    """Allocate the test rows across classes using the largest remainder method."""
    total_rows = F.col("model_rows")
    test_size = holdout_size(total_rows, percent)
    # The product of two row counts can overflow a BIGINT.
    numerator = test_size.cast("decimal(19, 0)") * F.col("class_rows").cast(
        "decimal(18, 0)"
    )
    shares_df = materialize(
        classes.kept.withColumns(
            {
                "whole": F.call_function("div", numerator, total_rows),
                "remainder": (numerator % total_rows).cast("bigint"),
            }
        )
    )
    order = [F.desc("remainder"), classes.target]
    ranked_df = running_totals(
        shares_df, ["is_rare"], order, {"rank": F.lit(1), "whole": F.col("whole")}
    )
    rounds_up = F.col("running_rank") <= test_size - F.col("total_whole")
    test_rows = (F.col("whole") + rounds_up.cast("int")).alias("test_rows")
    group_rows = F.col("class_rows").alias("group_rows")
    return materialize(
        ranked_df.select(classes.target, "label_code", group_rows, test_rows)
    )


def stratified_split(
    rows: DataFrame,
    key: Sequence[str],
    classes: ClassSummary,
    percent: int = TEST_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Return the modelling rows with ``label_code`` and an ``is_test`` flag stratified by class.

    ``group_rows`` and ``test_rows`` hold the total and test row counts of the row's class.
    """
    return mark_holdout(
        rows, key, allocate_class_quotas(classes, percent), classes.target, seed
    )
