"""Encoded features in long format: rows instead of vectors.

Feature names, indices and values match those of ``Preprocessor``. Categories are stored in a
lookup table and applied with a join, so there is no limit on their cardinality.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from battedball.functions.cells import quoted
from battedball.functions.feature_names import indicator_name
from battedball.operators.joins import skew_safe_join
from battedball.operators.ordering import running_totals
from battedball.operators.preprocessing import (
    Preprocessor,
    category,
    unpivot_categories,
)
from battedball.session import materialize, run_concurrently
from battedball.sources.files import Location
from battedball.sources.tables import read_parquet_or_empty

_INDICATOR_KEY = ["position", "category"]
_INDICATOR_SCHEMA = (
    "position INT, category STRING, indicator_index INT, indicator_name STRING"
)


def _at_position(values: Sequence[str], position: Column | str = "position") -> Column:
    return F.get(F.lit(list(values)).cast("array<string>"), position)


@dataclass(frozen=True)
class Indicators:
    """One-hot indicators, one per categorical feature value seen in training."""

    features: Sequence[str]
    table: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> Self:
        """Assign indicator indices, ordered by feature and then by value."""
        categories_df = materialize(unpivot_categories(train_df, features).distinct())
        prefix = _at_position([indicator_name(name, "") for name in features])
        table = running_totals(
            categories_df, [], _INDICATOR_KEY, {"rank": F.lit(1)}
        ).select(
            *_INDICATOR_KEY,
            (F.col("running_rank") - 1).cast("int").alias("indicator_index"),
            F.concat(prefix, "category").alias("indicator_name"),
        )
        return cls(features, materialize(table))

    def encode(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return one row per key and feature with its active indicator, null for an unseen value."""
        return skew_safe_join(
            unpivot_categories(df, self.features, key),
            self.table,
            _INDICATOR_KEY,
            "left",
        ).select(
            *key,
            _at_position(self.features).alias("feature"),
            "category",
            "indicator_index",
            "indicator_name",
            F.lit(self.table.count()).alias("indicator_count"),
        )


@dataclass(frozen=True)
class FeatureMatrix:
    """Scaled numeric features followed by one-hot indicators."""

    numbers: Preprocessor
    indicators: Indicators

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
    ) -> Self:
        """Fit the numeric scaling and the category indicators on the training set."""
        preprocessor, indicators = run_concurrently(
            train_df.sparkSession,
            lambda: Preprocessor.fit(train_df, numeric_cols),
            lambda: Indicators.fit(train_df, categorical_cols),
        )
        return cls(preprocessor, indicators)

    def save(self, folder: Location) -> None:
        """Save the fitted state to a new folder so that other data can be encoded consistently."""
        self.indicators.table.hint("rebalance").write.parquet(
            (folder / "indicators").uri
        )
        metadata = {
            "numbers": self.numbers.to_dict(),
            "categorical": self.indicators.features,
        }
        (folder / "features.json").write_json(metadata)

    @classmethod
    def load(cls, folder: Location) -> Self:
        metadata = (folder / "features.json").read_json()
        table = read_parquet_or_empty(folder / "indicators", _INDICATOR_SCHEMA)
        indicators = Indicators(metadata["categorical"], table)
        return cls(Preprocessor.from_dict(metadata["numbers"]), indicators)

    def entries(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return, for each key, one row per scaled numeric feature and one per active indicator."""
        num_numeric = len(self.numbers.scales)
        input_index = F.col("at")
        categories = (category(df, name) for name in self.indicators.features)
        arrays_df = self.numbers.scale(df).select(
            *key,
            F.array(*map(quoted, self.numbers.scales))
            .cast("array<double>")
            .alias("numbers"),
            F.array(*categories).cast("array<string>").alias("categories"),
        )
        input_indices = F.lit(list(range(num_numeric + len(self.indicators.features))))
        exploded_df = (
            arrays_df.withColumn("at", F.explode(input_indices))
            .withColumn("position", input_index - num_numeric)
            .withColumn(
                "category", F.coalesce(F.get("categories", "position"), F.lit(""))
            )
        )
        name = F.coalesce(
            "indicator_name", _at_position(self.numbers.input_names, input_index)
        )
        index = F.when(input_index < num_numeric, input_index).otherwise(
            F.col("indicator_index") + num_numeric
        )
        encoded_df = skew_safe_join(
            exploded_df, self.indicators.table, _INDICATOR_KEY, "left"
        ).filter(index.isNotNull())
        return encoded_df.select(
            *key,
            index.alias("feature_index"),
            name.alias("feature"),
            F.coalesce(F.get("numbers", input_index), F.lit(1.0)).alias(
                "feature_value"
            ),
        )
