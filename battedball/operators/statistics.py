"""Descriptive statistics of numeric columns, in long format: one row per group and feature."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from battedball.functions.cells import quoted
from battedball.operators.ordering import running_totals
from battedball.session import checkpoint


def _as_doubles(features: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(f'double({quoted(name)})' for name in features)})")


def _unpivot_features(
    df: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per value. Features are identified by index to keep shuffle keys small."""
    return df.select(*by, F.posexplode(_as_doubles(features)).alias("feature", "value"))


def _feature_name_at(features: Sequence[str], index_col: str) -> Column:
    return F.lit(list(features))[F.col(index_col)]


def describe(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each feature's count, mean, exact median, sample stddev, min and max, ignoring nulls.

    Spark's ``median`` holds a whole group in one task's memory. Here the data is scanned once and
    aggregated to counts per distinct value; all statistics are derived from their running totals.
    """
    value = F.col("value")
    frequency = F.col("repeats")
    counts_df = checkpoint(
        _unpivot_features(df, features, by)
        .groupBy(*by, "feature", "value")
        .agg(
            F.count("value").alias("repeats"), F.count_if(value.isNull()).alias("nulls")
        )
    )
    cumulative_df = running_totals(
        counts_df,
        [*by, "feature"],
        ["value"],
        {"count": frequency, "sum": value * frequency},
    )
    running_count = F.col("running_count")
    total_count = F.col("total_count")
    mean = F.try_divide("total_sum", total_count)
    summary_df = cumulative_df.groupBy(*by, "feature").agg(
        F.max(total_count).alias("value_count"),
        F.sum("nulls").alias("null_count"),
        F.max(mean).alias("mean"),
        F.min(F.when(2 * running_count >= total_count, value)).alias("lower_middle"),
        F.min(F.when(2 * running_count > total_count, value)).alias("upper_middle"),
        F.sum(frequency * (value - mean) * (value - mean)).alias("squares"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    is_constant = F.col("min_value") == F.col("max_value")
    stddev = F.sqrt(F.try_divide("squares", F.col("value_count") - 1))
    return summary_df.select(
        *by,
        _feature_name_at(features, "feature").alias("feature"),
        "value_count",
        "null_count",
        F.when(is_constant, F.col("min_value"))
        .otherwise(F.col("mean"))
        .alias("mean_value"),
        (F.col("lower_middle") / 2 + F.col("upper_middle") / 2).alias("median_value"),
        F.when(is_constant & stddev.isNotNull(), 0.0)
        .otherwise(stddev)
        .alias("std_value"),
        "min_value",
        "max_value",
    )


def estimate_medians(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute the exact count, min and max, and a median with at most ``rank_error`` rank error.

    Runs in one pass, with a mergeable quantile sketch of bounded size per group and feature.
    """
    # Reserve half the error budget as a margin for merging the sketches of many tasks.
    accuracy = int(2 / rank_error)

    def summarize(name: str) -> Column:
        value = F.col(quoted(name)).cast("double")
        return F.struct(
            F.lit(name).alias("feature"),
            F.count(value).alias("value_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.percentile_approx(value, 0.5, accuracy).alias("median_estimate"),
        )

    # Build the sketches in wide format: above 128 keys, Spark falls back to sort-based aggregation.
    wide_df = df.groupBy(*by).agg(F.array(*map(summarize, features)).alias("summaries"))
    return wide_df.select(*by, F.inline("summaries"))


def correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each feature with each earlier one, where both are set.

    The correlation is null for fewer than two such rows, or if either feature is constant on them.
    """
    num_features = len(features)
    lower_triangle = ", ".join(
        str(a * num_features + b) for a in range(num_features) for b in range(a)
    )
    cell = F.explode(F.expr(f"array({lower_triangle})")).alias("cell")
    indices = {
        "a": F.expr(f"int(cell div {num_features})"),
        "b": F.col("cell") % num_features,
    }
    x = F.col("values")[F.col("a")]
    y = F.col("values")[F.col("b")]
    denominator = F.sqrt(F.regr_sxx("y", "x")) * F.sqrt(F.regr_syy("y", "x"))
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pair_stats_df = (
        df.select(_as_doubles(features).alias("values"))
        .select("values", cell)
        .withColumns(indices)
        .select("cell", x.alias("x"), y.alias("y"))
        .dropna()
        .groupBy("cell")
        .agg(
            F.count("*").alias("pair_count"),
            F.when(both_vary, F.try_divide(F.regr_sxy("y", "x"), denominator)).alias(
                "r"
            ),
        )
    )
    all_pairs_df = (
        df.sparkSession.range(1, numPartitions=1).select(cell).withColumns(indices)
    )
    r = F.nanvl("r", F.lit(None))
    return all_pairs_df.join(pair_stats_df, "cell", "left").select(
        _feature_name_at(features, "a").alias("feature_a"),
        _feature_name_at(features, "b").alias("feature_b"),
        F.coalesce("pair_count", F.lit(0)).alias("pair_count"),
        F.when(F.abs(r) > 1, F.signum(r)).otherwise(r).alias("correlation"),
    )
