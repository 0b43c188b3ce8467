"""A common interface for MLlib tree ensembles, and the hyperparameters that each one supports."""

import heapq
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from threading import Lock
from typing import Protocol, Self

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from battedball.domain import SEED
from battedball.functions.probabilities import argmax_class
from battedball.functions.randomness import seeded_uniform
from battedball.models.families import Settings
from battedball.session import parallel_map
from battedball.sources.files import Location

# Upper bound on one row's contribution to a node's weight (its Hessian) under logistic loss.
_MAX_ROW_WEIGHT = 0.25
_SAMPLED_BOOTSTRAPS = ("Bernoulli", "MVS")
_BOOTSTRAP_FRACTION = 0.8
# Above this depth, caching node IDs is cheaper than traversing each tree from its root per level.
_DEEPEST_WALKED = 7
# Checkpoint cached node IDs to shared storage only when their lineage exceeds this many levels.
_MAX_LEVELS_WITHOUT_CHECKPOINT = 10
_MIN_VALIDATION_ROWS = 20
_VALIDATION_TOLERANCE = 1e-4
_ROWS_IN_FIRST_PARTITION = 12_000
_MAX_ROWS_PER_PARTITION = 500_000
# MLlib caches a few hundred bytes per row when boosting, so this stays under 1 GB per core.
_MAX_BOOSTED_ROWS_PER_CORE = 2_000_000
_MAX_CONCURRENT_DICHOTOMIES = 8

_FOREST_SUPPORTED_PARAMS = {"min_samples_leaf", "max_features", "class_weight"}
_BOOSTING_SUPPORTED_PARAMS = {"learning_rate", "subsample", "validation_fraction"}
_COMMON_SUPPORTED_PARAMS = {"n_estimators", "max_depth", "num_leaves"}
_SUPPORTED_PARAM_VALUES = (
    ("bootstrap_type", "Bernoulli"),
    ("grow_policy", "Depthwise"),
)
_UNSUPPORTED_PARAM_FALLBACKS = {
    "min_samples_split": "a node is split whenever both children reach min_samples_leaf",
    "min_child_weight": "applied as the fewest rows that can reach this weight",
    "colsample_bytree": "features are sampled per split, not per tree",
    "bootstrap_type": "Bayesian weights are drawn once per fit; MVS samples rows uniformly",
    "grow_policy": "trees grow level by level, and each node picks its own split",
}


def with_vector(rows: DataFrame, inputs: Column | str = "inputs") -> DataFrame:
    """Convert the ``inputs`` array into the ``vector`` feature column that ensembles read."""
    return rows.withColumn("vector", array_to_vector(inputs))


def choose_partition_count(row_count: int) -> int:
    """Return the number of partitions to use when training on ``row_count`` rows.

    Training makes hundreds of short passes, so the partition count grows with the square root of
    the row count until partitions reach ``_MAX_ROWS_PER_PARTITION``.
    """
    sqrt_partitions = math.sqrt(row_count / _ROWS_IN_FIRST_PARTITION)
    return math.ceil(max(1, sqrt_partitions, row_count / _MAX_ROWS_PER_PARTITION))


def repartition_deterministically(rows: DataFrame, row_count: int) -> DataFrame:
    """Repartition and sort training rows so that their layout depends only on the data.

    MLlib samples rows by position. A deterministic layout gives the same model regardless of the
    cluster or the number of concurrent fits, and a lost partition is recomputed with the same
    sample. Sorting by class also lets a fit on a subset of classes skip the other cached batches.
    """
    partitioned_df = rows.repartition(choose_partition_count(row_count), "draw")
    return partitioned_df.sortWithinPartitions("label_code", "draw")


class TrainingRows:
    """Deterministically partitioned training data shared by fits, with row counts by label code."""

    def __init__(self, whole: DataFrame, class_rows: Sequence[int]) -> None:
        self.whole, self.class_rows = whole, class_rows
        self._parts: dict[tuple[int, ...], DataFrame] = {}
        self._lock = Lock()

    def count(self, codes: Sequence[int]) -> int:
        return sum(self.class_rows[code] for code in codes)

    def of_classes(self, codes: tuple[int, ...]) -> DataFrame:
        """Return the rows with these label codes, repartitioned once and persisted until ``close``.

        Subsets are persisted to disk only, leaving memory for the copies that MLlib iterates over.
        """
        if len(codes) == len(self.class_rows):
            return self.whole
        with self._lock:
            if codes not in self._parts:
                subset_df = self.whole.filter(F.col("label_code").isin(*codes))
                subset_df = repartition_deterministically(subset_df, self.count(codes))
                self._parts[codes] = subset_df.persist(StorageLevel.DISK_ONLY)
            return self._parts[codes]

    def close(self) -> None:
        for subset_df in self._parts.values():
            subset_df.unpersist()


def unhonoured(settings: Settings) -> dict[str, str]:
    """Map each unsupported or adjusted hyperparameter to a note on what training does instead."""
    supported = _COMMON_SUPPORTED_PARAMS | (
        _BOOSTING_SUPPORTED_PARAMS if settings.is_boosted else _FOREST_SUPPORTED_PARAMS
    )
    fallbacks = {
        name: _UNSUPPORTED_PARAM_FALLBACKS.get(
            name, "MLlib has no such setting, so it has no effect"
        )
        for name, value in settings.params.items()
        if name not in supported and (name, value) not in _SUPPORTED_PARAM_VALUES
    }
    return fallbacks | dict(settings.notes)


class Ensemble(Protocol):
    """A tree ensemble that predicts class probabilities from the ``vector`` column."""

    @classmethod
    def fit(cls, train_data: TrainingRows, settings: Settings) -> Self:
        """Train on ``vector``, ``label_code``, ``class_weight`` and a uniform ``draw`` per row."""

    def with_probabilities(self, rows: DataFrame) -> DataFrame:
        """Add ``probabilities``, an array indexed by label code."""

    def with_predicted_code(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_code``, the label code with the highest probability."""

    def importances(self, width: int) -> np.ndarray:
        """Return the normalised impurity-based importance of each of the ``width`` features."""

    def save(self, path: Location) -> None:
        """Save the ensemble under ``path`` in MLlib's native format."""

    @classmethod
    def load(cls, path: Location, class_rows: Sequence[int]) -> Self:
        """Load a saved ensemble, whose number of classes must match ``class_rows``."""


@dataclass(frozen=True)
class Forest:
    """Wrapper around MLlib's random forest classifier."""

    model: RandomForestClassificationModel

    @classmethod
    def fit(cls, train_data: TrainingRows, settings: Settings) -> Self:
        params = settings.params
        # Declare the class count in the label metadata so MLlib skips a pass to infer it.
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": len(train_data.class_rows)}
        }
        estimator = RandomForestClassifier(
            featuresCol="vector",
            labelCol="label_code",
            weightCol="class_weight" if params["class_weight"] else "",
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            minInstancesPerNode=params["min_samples_leaf"],
            featureSubsetStrategy=params["max_features"] or "all",
            cacheNodeIds=settings.max_depth > _DEEPEST_WALKED,
            checkpointInterval=_MAX_LEVELS_WITHOUT_CHECKPOINT + 1,
            seed=SEED,
        )
        return cls(
            estimator.fit(train_data.whole.withMetadata("label_code", label_metadata))
        )

    def with_probabilities(self, rows: DataFrame) -> DataFrame:
        scored_df = _transform(self.model, rows, probability="probabilities")
        return scored_df.withColumn(
            "probabilities", _dense_vector_values(F.col("probabilities"))
        )

    def with_predicted_code(self, rows: DataFrame) -> DataFrame:
        scored_df = _transform(self.model, rows, prediction="predicted_code")
        return scored_df.withColumn(
            "predicted_code", F.col("predicted_code").cast("int")
        )

    def importances(self, width: int) -> np.ndarray:
        return self.model.featureImportances.toArray().reshape(width)

    def save(self, path: Location) -> None:
        self.model.save((path / "forest").uri)

    @classmethod
    def load(cls, path: Location, class_rows: Sequence[int]) -> Self:
        model = RandomForestClassificationModel.load((path / "forest").uri)
        if model.numClasses != len(class_rows):
            raise ValueError(
                f"{model.numClasses} probabilities for {len(class_rows)} labels"
            )
        return cls(model)


@dataclass(frozen=True)
class Dichotomy:
    """A binary split of label codes into a negative (``no``) and a positive (``yes``) group."""

    no: tuple[int, ...]
    yes: tuple[int, ...]
    impurity: float


def build_dichotomies(class_rows: Sequence[int]) -> list[Dichotomy]:
    """Build nested dichotomies as a Huffman tree, with frequent classes closest to the root."""
    heap = sorted((count, (code,)) for code, count in enumerate(class_rows))
    dichotomies = []
    while len(heap) > 1:
        (pos_count, pos_codes), (neg_count, neg_codes) = heapq.heappop(
            heap
        ), heapq.heappop(heap)
        dichotomies.append(
            Dichotomy(
                neg_codes, pos_codes, neg_count * pos_count / (neg_count + pos_count)
            )
        )
        heapq.heappush(heap, (neg_count + pos_count, neg_codes + pos_codes))
    return dichotomies[::-1]


def max_concurrent_fits(row_counts: Sequence[int], num_cores: int) -> int:
    """Return how many dichotomies with these row counts can be fitted concurrently.

    Each fit caches its own copy of its rows. If the copies together exceed the available memory,
    they evict each other and are re-read from disk for every level of every tree.
    """
    largest_counts = heapq.nlargest(_MAX_CONCURRENT_DICHOTOMIES, row_counts)
    row_capacity = num_cores * _MAX_BOOSTED_ROWS_PER_CORE
    return max(sum(total <= row_capacity for total in accumulate(largest_counts)), 1)


@dataclass(frozen=True)
class BoostedTrees:
    """Multiclass gradient boosting built from MLlib's binary GBTs using nested dichotomies.

    A class's probability is the product of the binary probabilities along its path, so the models
    jointly minimise the multiclass logistic loss (Frank and Kramer, "Ensembles of nested
    dichotomies for multi-class problems", 2004). With K classes, each row is used in about log2(K)
    fits, compared with K for one-vs-rest.

    Setting ``validation_fraction`` enables early stopping: each fit holds out that fraction of its
    rows, provided it amounts to at least twenty, and stops when validation loss stops improving.
    """

    questions: Sequence[Dichotomy]
    models: Sequence[GBTClassificationModel]

    @classmethod
    def fit(cls, train_data: TrainingRows, settings: Settings) -> Self:
        params = settings.params
        bootstrap_type = params.get("bootstrap_type")
        default_subsample = (
            _BOOTSTRAP_FRACTION if bootstrap_type in _SAMPLED_BOOTSTRAPS else 1.0
        )
        min_node_rows = math.ceil(params.get("min_child_weight", 0) / _MAX_ROW_WEIGHT)
        validation_fraction = params.get("validation_fraction", 0)
        weight = -F.log("draw") if bootstrap_type == "Bayesian" else F.lit(1.0)

        def fit_dichotomy(dichotomy: Dichotomy) -> GBTClassificationModel:
            estimator = GBTClassifier(
                featuresCol="vector",
                weightCol="weight",
                maxIter=settings.trees,
                maxDepth=settings.max_depth,
                stepSize=settings.learning_rate,
                minInstancesPerNode=max(min_node_rows, 1),
                subsamplingRate=params.get("subsample", default_subsample),
                featureSubsetStrategy=str(float(params.get("colsample_bytree", 1))),
                seed=SEED,
            )
            codes = dichotomy.no + dichotomy.yes
            subset_df = train_data.of_classes(codes)
            if train_data.count(codes) * validation_fraction >= _MIN_VALIDATION_ROWS:
                estimator.setParams(
                    validationIndicatorCol="aside", validationTol=_VALIDATION_TOLERANCE
                )
                is_validation = (
                    seeded_uniform(["draw"], "validation", SEED) < validation_fraction
                )
                subset_df = subset_df.withColumn("aside", is_validation)
            label = F.col("label_code").isin(*dichotomy.yes).cast("double")
            return estimator.fit(
                subset_df.withColumns({"label": label, "weight": weight})
            )

        spark = train_data.whole.sparkSession
        dichotomies = build_dichotomies(train_data.class_rows)
        row_counts = [
            train_data.count(dichotomy.no + dichotomy.yes) for dichotomy in dichotomies
        ]
        parallelism = max_concurrent_fits(
            row_counts, spark.sparkContext.defaultParallelism
        )
        return cls(
            dichotomies, parallel_map(spark, fit_dichotomy, dichotomies, parallelism)
        )

    def with_probabilities(self, rows: DataFrame) -> DataFrame:
        prob_cols = [f"_answer_{index}" for index in range(len(self.models))]
        for prob_col, model in zip(prob_cols, self.models, strict=True):
            rows = _transform(model, rows, probability=prob_col)
        if prob_cols:
            # F.transform runs as a loop, keeping generated code small for any number of classes.
            rows = rows.withColumn(
                "_chances", F.transform(F.array(*prob_cols), _dense_vector_values)
            )
        class_factors = [["1D"] for _ in range(len(self.models) + 1)]
        for index, dichotomy in enumerate(self.questions):
            for code in (*dichotomy.no, *dichotomy.yes):
                class_factors[code].append(
                    f"_chances[{index}][{int(code in dichotomy.yes)}]"
                )
        class_probs = F.expr(
            f"array({', '.join(' * '.join(factors) for factors in class_factors)})"
        )
        return rows.withColumn("probabilities", class_probs).drop(
            "_chances", *prob_cols
        )

    def with_predicted_code(self, rows: DataFrame) -> DataFrame:
        scored_df = self.with_probabilities(rows)
        code = argmax_class(F.col("probabilities"))
        return scored_df.withColumn("predicted_code", code).drop("probabilities")

    def importances(self, width: int) -> np.ndarray:
        """Average the binary models' feature importances, weighted by each dichotomy's impurity."""
        weighted_sum = np.zeros(width)
        for dichotomy, model in zip(self.questions, self.models, strict=True):
            weighted_sum += dichotomy.impurity * model.featureImportances.toArray()
        return weighted_sum / (weighted_sum.sum() or 1.0)

    def save(self, path: Location) -> None:
        parallel_map(
            path.spark,
            lambda index: self.models[index].save((path / f"dichotomy-{index}").uri),
            range(len(self.models)),
        )

    @classmethod
    def load(cls, path: Location, class_rows: Sequence[int]) -> Self:
        dichotomies = build_dichotomies(class_rows)
        num_saved = sum(name.startswith("dichotomy-") for name in path.children())
        if num_saved != len(dichotomies):
            raise ValueError(
                f"{num_saved + 1} probabilities for {len(class_rows)} labels"
            )
        model_uris = [(path / f"dichotomy-{index}").uri for index in range(num_saved)]
        return cls(
            dichotomies,
            parallel_map(path.spark, GBTClassificationModel.load, model_uris),
        )


def get_ensemble_class(settings: Settings) -> type[Ensemble]:
    """Return the ensemble implementation for the model family of ``settings``."""
    return BoostedTrees if settings.is_boosted else Forest


def read_split_thresholds(model_path: Location, width: int) -> list[list[float]]:
    """Return the sorted, distinct split thresholds of each feature in a saved ensemble.

    Spark reads them from the saved node tables. The result is small enough to collect, as each fit
    has only a few dozen candidate thresholds per feature regardless of the number of nodes.
    """
    data_paths = [
        model_path / name / "data" for name in model_path.children() if "." not in name
    ]
    thresholds = [[] for _ in range(width)]
    if data_paths:
        nodes_df = model_path.spark.read.parquet(*map(str, data_paths)).select(
            "nodeData.split.*"
        )
        splits_df = nodes_df.filter("featureIndex >= 0")
        distinct_df = splits_df.selectExpr(
            "featureIndex", "leftCategoriesOrThreshold[0]"
        ).distinct()
        for feature_index, threshold in sorted(distinct_df.collect()):
            thresholds[feature_index].append(threshold)
    return thresholds


def _dense_vector_values(dense_vector: Column) -> Column:
    return F.unwrap_udt(dense_vector)["values"]


def _transform(
    model: RandomForestClassificationModel | GBTClassificationModel,
    rows: DataFrame,
    probability: str = "",
    prediction: str = "",
) -> DataFrame:
    """Apply an MLlib model, adding only the requested output columns."""
    output_cols = {
        model.rawPredictionCol: "",
        model.probabilityCol: probability,
        model.predictionCol: prediction,
    }
    return model.transform(rows, output_cols)
