"""Class counts, label encoding and class weights for a labelled table."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from battedball.domain import MIN_CLASS_ROWS
from battedball.operators.joins import skew_safe_join
from battedball.operators.ordering import running_totals
from battedball.session import materialize


def drop_rare_classes(
    df: DataFrame, target: str = "result", min_rows: int = MIN_CLASS_ROWS
) -> DataFrame:
    """Keep the rows whose class has at least ``min_rows`` rows, enough for a train/test split."""
    frequent_classes = df.groupBy(target).count().filter(F.col("count") >= min_rows)
    return skew_safe_join(df, materialize(frequent_classes.select(target)), [target])


@dataclass(frozen=True)
class ClassSummary:
    """The class distribution of a table, computed in one pass.

    ``table`` has one row per value of ``target`` with ``class_rows`` and ``is_rare``. Non-rare
    classes have a ``label_code``, and their totals in ``model_rows`` and ``class_count``.
    """

    table: DataFrame
    target: str

    @classmethod
    def of(
        cls, df: DataFrame, target: str = "result", min_rows: int = MIN_CLASS_ROWS
    ) -> Self:
        """Count rows per class and index the classes with at least ``min_rows`` rows in name order."""
        if target not in df.columns:
            raise ValueError(f"the table has no target column {target!r}")
        labelled_df = df.filter(F.col(target).isNotNull())
        counts = materialize(
            labelled_df.groupBy(target).agg(
                F.count("*").alias("class_rows"),
                (F.count("*") < min_rows).alias("is_rare"),
            )
        )
        measures = {"classes": F.lit(1), "rows": F.col("class_rows")}
        table = running_totals(counts, ["is_rare"], [target], measures).select(
            target,
            "class_rows",
            "is_rare",
            F.when(~F.col("is_rare"), F.col("running_classes") - 1)
            .cast("int")
            .alias("label_code"),
            F.col("total_rows").alias("model_rows"),
            F.col("total_classes").alias("class_count"),
        )
        return cls(table, target)

    @property
    def kept(self) -> DataFrame:
        return self.table.filter(~F.col("is_rare"))

    def dictionary(self) -> DataFrame:
        """Return the label dictionary for decoding predictions, with excluded rare classes flagged."""
        return self.table.select(
            F.col(self.target).alias("outcome"),
            F.col("class_rows").alias("row_count"),
            "is_rare",
            "label_code",
        )

    def rare(self) -> DataFrame:
        """Return the classes that are too small to train on, with ``rows_removed`` for each."""
        rows_removed = F.col("class_rows").alias("rows_removed")
        return self.table.filter("is_rare").select(self.target, rows_removed)

    def encode(self, df: DataFrame) -> DataFrame:
        """Return the rows of non-rare classes with their ``label_code``."""
        return skew_safe_join(
            df, self.kept.select(self.target, "label_code"), [self.target]
        )

    def features_and_target(self, df: DataFrame) -> DataFrame:
        """Return the rows of non-rare classes with ``label_code`` as the only target column.

        A numeric target is used as the label code directly.
        """
        encoded_df = self.encode(df)
        if isinstance(df.schema[self.target].dataType, NumericType):
            encoded_df = encoded_df.withColumn("label_code", F.col(self.target))
        return encoded_df.drop(self.target, "result_original")

    def with_balanced_weights(self, df: DataFrame) -> DataFrame:
        """Return the rows of non-rare classes with a ``weight`` that balances the classes."""
        weight = F.col("model_rows") / (
            F.col("class_count") * F.col("class_rows").cast("double")
        )
        return skew_safe_join(
            df, self.kept.select(self.target, weight.alias("weight")), [self.target]
        )
