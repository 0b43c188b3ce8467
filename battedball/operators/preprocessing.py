"""Fitted preprocessing: impute nulls, standardise numeric features and one-hot encode categories.

MLlib's ``Imputer`` takes the lower of two middle values and its ``StandardScaler`` uses the sample
standard deviation. This module uses the exact median and the population standard deviation, and
applies them as plain column expressions. Categories are encoded as sparse vectors by hash lookup,
so the per-row cost does not grow with cardinality.
"""

import math
from collections.abc import Container, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from battedball.functions.cells import quoted
from battedball.functions.feature_names import indicator_name, scaled_name
from battedball.operators.joins import skew_safe_join
from battedball.operators.statistics import describe, estimate_medians
from battedball.session import materialize, run_concurrently

MISSING_CATEGORY = "missing"
# Up to this cardinality, comparing a value with each category is cheaper than a hash lookup.
_MAX_COMPARED_CATEGORIES = 4
# Up to this many inputs, a dense vector takes at most a kilobyte.
_MAX_DENSE_INPUTS = 128
# Similarity sort: the number of features to sort by, and the bucket width in standard deviations.
_ALIKE_FEATURES, _ALIKE_STEP = 6, 0.5


@dataclass(frozen=True)
class NumericFeatureStats:
    """Training statistics of a numeric feature. Mean and standard deviation are post-imputation."""

    median: float
    mean: float
    deviation: float


@dataclass(frozen=True)
class Preprocessor:
    """Transforms features into model inputs: scaled numeric features, then one-hot indicators."""

    scales: Mapping[str, NumericFeatureStats] = field(default_factory=dict)
    categories: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> "Preprocessor":
        """Fit on the training set. Numeric features are scaled; strings and booleans are encoded.

        All-null numeric features are dropped.
        """
        types = {name: train_df.schema[name].dataType for name in features}
        numeric = [name for name in features if isinstance(types[name], NumericType)]
        categorical = [
            name
            for name in features
            if isinstance(types[name], StringType | BooleanType)
        ]
        if unsupported := set(features) - {*numeric, *categorical}:
            raise TypeError(
                f"features must be numbers, text or booleans: {sorted(unsupported)}"
            )
        scales, categories = run_concurrently(
            train_df.sparkSession,
            lambda: _fit_numeric_stats(train_df, numeric) if numeric else {},
            lambda: _fit_categories(train_df, categorical) if categorical else {},
        )
        return cls(scales, categories)

    def to_dict(self) -> dict:
        """Return the fitted state as a JSON-serialisable dict."""
        return asdict(self)

    @classmethod
    def from_dict(cls, state: Mapping) -> "Preprocessor":
        scales = {
            name: NumericFeatureStats(**stats)
            for name, stats in state["scales"].items()
        }
        return cls(scales, state["categories"])

    def only(self, features: Container[str]) -> "Preprocessor":
        """Return a preprocessor restricted to the given features."""
        return Preprocessor(
            {name: stats for name, stats in self.scales.items() if name in features},
            {
                name: levels
                for name, levels in self.categories.items()
                if name in features
            },
        )

    @property
    def features(self) -> list[str]:
        return [*self.scales, *self.categories]

    @cached_property
    def sources(self) -> dict[str, str]:
        """Mapping from each encoded input name to its source feature, in input order."""
        numeric_sources = {scaled_name(name): name for name in self.scales}
        return numeric_sources | {
            indicator_name(name, level): name
            for name, levels in self.categories.items()
            for level in levels
        }

    @property
    def input_names(self) -> list[str]:
        return list(self.sources)

    def impute(self, df: DataFrame) -> DataFrame:
        """Replace nulls in the numeric features with their training medians."""
        return df.withColumns(
            {name: F.expr(self._filled(name)) for name in self.scales}
        )

    def scale(self, df: DataFrame) -> DataFrame:
        """Impute and standardise the numeric features."""
        return df.withColumns(
            {name: F.expr(self._scaled(name)) for name in self.scales}
        )

    def alike_together(self, df: DataFrame, importances: Sequence[float]) -> DataFrame:
        """Sort each partition by the bucketed numeric inputs with the highest ``importances``."""
        ranked = sorted(zip(importances, self.scales, strict=False), reverse=True)
        buckets = [
            F.rint(F.expr(self._scaled(name)) / _ALIKE_STEP) for _, name in ranked
        ]
        return df.sortWithinPartitions(*buckets[:_ALIKE_FEATURES]) if buckets else df

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add the feature ``vector`` column, assembled in the order of ``input_names``."""
        exprs, encoded_df = [F.expr(self._scaled(name)) for name in self.scales], df
        for name, levels in self.categories.items():
            value = category(df, name)
            if len(levels) <= _MAX_COMPARED_CATEGORIES:
                exprs += [(value == level).cast("double") for level in levels]
            else:
                encoded_df = _with_one_hot(
                    encoded_df, value, levels, f"_hot_{len(exprs)}"
                )
                exprs.append(F.col(f"_hot_{len(exprs)}"))
        inputs = {f"_part_{i}": expr for i, expr in enumerate(exprs)}
        assembler = VectorAssembler(
            inputCols=[*inputs], outputCol="vector", handleInvalid="keep"
        )
        assembled_df = assembler.transform(encoded_df.withColumns(inputs))
        # Without per-attribute metadata, trees treat every input as continuous and use thresholds.
        size_metadata = {"ml_attr": {"num_attrs": len(self.input_names)}}
        temp_cols = set(assembled_df.columns) - {*df.columns, "vector"}
        return assembled_df.drop(*temp_cols).withMetadata("vector", size_metadata)

    def with_scoring_vector(self, df: DataFrame) -> DataFrame:
        """Add the ``vector`` column for tree scoring, made dense unless there are too many inputs.

        A tree reads one input at every node, and each read of a sparse vector requires a search.
        """
        encoded_df = self.with_vector(df)
        if len(self.input_names) > _MAX_DENSE_INPUTS:
            return encoded_df
        return encoded_df.withColumn(
            "vector", array_to_vector(vector_to_array("vector"))
        )

    def with_inputs(self, df: DataFrame) -> DataFrame:
        """Add ``inputs``, the feature vector as a dense array."""
        return (
            self.with_vector(df)
            .withColumn("inputs", vector_to_array("vector"))
            .drop("vector")
        )

    def _filled(self, name: str) -> str:
        return f"coalesce({quoted(name)}, double('{self.scales[name].median!r}'))"

    def _scaled(self, name: str) -> str:
        stats = self.scales[name]
        return f"({self._filled(name)} - double('{stats.mean!r}')) / double('{stats.deviation!r}')"


def _with_one_hot(
    df: DataFrame, value: Column, levels: Sequence[str], output_col: str
) -> DataFrame:
    """One-hot encode ``value`` as a sparse vector over ``levels``; unseen values are all zeros."""
    text_col = f"{output_col}_text"
    index_col = f"{output_col}_index"
    indexer = StringIndexerModel.from_labels(
        list(levels), text_col, index_col, handleInvalid="keep"
    )
    indexed_df = indexer.transform(df.withColumn(text_col, value))
    # The vector size comes from the indexer's metadata, so this fit does not scan the data.
    encoder = OneHotEncoder(
        inputCol=index_col, outputCol=output_col, dropLast=True
    ).fit(indexed_df)
    return encoder.transform(indexed_df)


def category(df: DataFrame, feature: str) -> Column:
    """Return a feature as a string: booleans as True or False, nulls as ``MISSING_CATEGORY``."""
    sql_expr = quoted(feature)
    if isinstance(df.schema[feature].dataType, BooleanType):
        sql_expr = f"CASE {sql_expr} WHEN true THEN 'True' WHEN false THEN 'False' END"
    return F.expr(f"coalesce({sql_expr}, '{MISSING_CATEGORY}')")


def unpivot_categories(
    df: DataFrame, features: Sequence[str], key: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features to long format: the key, the feature's ``position`` and its ``category``."""
    categories = F.array(*(category(df, name) for name in features)).cast(
        "array<string>"
    )
    return df.select(*key, F.posexplode(categories).alias("position", "category"))


def _fit_categories(
    train_df: DataFrame, features: Sequence[str]
) -> dict[str, list[str]]:
    distinct_rows = unpivot_categories(train_df, features).distinct().collect()
    return {
        name: sorted(row.category for row in distinct_rows if row.position == position)
        for position, name in enumerate(features)
    }


def _fit_numeric_stats(
    train_df: DataFrame, features: Sequence[str]
) -> dict[str, NumericFeatureStats]:
    summaries = {row.feature: row for row in describe(train_df, features).collect()}
    return {
        name: _stats_after_imputation(summaries[name])
        for name in features
        if name in summaries and summaries[name].value_count
    }


def _stats_after_imputation(summary: Row) -> NumericFeatureStats:
    """Adjust the mean and standard deviation for median imputation, avoiding a second pass."""
    row_count = summary.value_count + summary.null_count
    delta = summary.median_value - summary.mean_value
    within_std = (summary.std_value or 0.0) * math.sqrt(
        (summary.value_count - 1) / row_count
    )
    between_std = (
        delta * math.sqrt(summary.value_count * summary.null_count) / row_count
    )
    mean = summary.mean_value + delta * summary.null_count / row_count
    return NumericFeatureStats(
        summary.median_value, mean, math.hypot(within_std, between_std) or 1.0
    )


def estimate_imputed_values(
    df: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return one row per null with an approximate median to impute; only sketches are shuffled."""
    medians_df = estimate_medians(df, features, rank_error=rank_error).filter(
        "value_count > 0"
    )
    fill_df = medians_df.select(
        "feature", "value_count", F.col("median_estimate").alias("fill_value")
    )
    long_df = df.unpivot(list(key), list(features), "feature", "value")
    nulls_df = long_df.filter(F.col("value").isNull()).drop("value")
    return skew_safe_join(nulls_df, materialize(fill_df), ["feature"]).select(
        *key, *fill_df.columns
    )
