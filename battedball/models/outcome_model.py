"""A trained model whose preprocessor, ensemble and labels are saved and loaded as one artifact."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import cached_property

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from battedball.functions.probabilities import argmax_class
from battedball.models.ensembles import (
    Ensemble,
    get_ensemble_class,
    choose_partition_count,
    read_split_thresholds,
)
from battedball.models.families import Settings
from battedball.operators.preprocessing import Preprocessor
from battedball.session import new_scratch_folder
from battedball.sources.catalog import LATEST, Catalog, new_version_location
from battedball.sources.files import Location
from battedball.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

METADATA_FILE = "model.json"


class ModelUnavailableError(Exception):
    """Raised when none of the given locations contains a complete model."""


@dataclass(frozen=True)
class OutcomeModel:
    """Predicts outcomes from features. ``class_rows`` holds the training row count per outcome."""

    settings: Settings
    class_rows: Mapping[str, int]
    preprocessor: Preprocessor
    ensemble: Ensemble
    loaded_from: Location | None = field(default=None, compare=False)

    @property
    def labels(self) -> list[str]:
        """Outcome labels, ordered by label code."""
        return list(self.class_rows)

    @cached_property
    def input_importances(self) -> np.ndarray:
        """Normalised impurity-based importance of each encoded feature; 0 if no tree uses it."""
        return self.ensemble.importances(len(self.preprocessor.input_names))

    @cached_property
    def thresholds(self) -> list[list[float]]:
        """Sorted split thresholds of each encoded feature, across all trees."""
        model_path = self.loaded_from
        if model_path is None:
            spark = SparkSession.active()
            self.ensemble.save(
                model_path := Location(spark, new_scratch_folder(spark, "trees"))
            )
        return read_split_thresholds(model_path, len(self.preprocessor.input_names))

    def label_of(self, code: Column) -> Column:
        """Decode a label code into its outcome label."""
        return F.lit(self.labels)[code]

    def known_outcomes(self, processed_df: DataFrame) -> DataFrame:
        """Filter to rows whose outcome is one of the model's labels."""
        return processed_df.filter(F.col("result").isin(self.labels))

    def score(self, df: DataFrame) -> DataFrame:
        """Add the per-label ``probabilities``, ``predicted`` and ``confidence`` columns.

        Uses no shuffle or Python UDF, so it also works on streaming DataFrames.
        """
        return self.score_vectors(self.preprocessor.with_vector(df)).drop("vector")

    def score_vectors(self, df: DataFrame) -> DataFrame:
        """Like ``score``, for a DataFrame that already has this model's ``vector`` column."""
        probabilities = F.col("probabilities")
        return self.ensemble.with_probabilities(df).withColumns(
            {
                "predicted": self.label_of(argmax_class(probabilities)),
                "confidence": F.array_max(probabilities),
            }
        )

    def importances(self) -> DataFrame:
        """Return the encoded features ranked by impurity-based importance."""
        return self.rank_inputs(self.input_importances)

    def rank_inputs(self, importances: Sequence[float]) -> DataFrame:
        """Return one ranked row per encoded feature, given any importance scores in input order."""
        sources = self.preprocessor.sources
        scores = dict(zip(sources, importances, strict=True))
        records = (
            {
                "feature": name,
                "source_feature": sources[name],
                "importance": scores[name],
                "importance_rank": rank,
            }
            for rank, name in enumerate(
                sorted(scores, key=lambda n: (-scores[n], n)), start=1
            )
        )
        schema = "feature STRING, source_feature STRING, importance DOUBLE, importance_rank INT"
        return create_local_dataframe(SparkSession.active(), records, schema)

    def save(self, path: Location) -> None:
        """Save to a new directory. The metadata file is written last as the commit marker."""
        self.ensemble.save(path)
        (path / METADATA_FILE).write_json(
            {
                "settings": asdict(self.settings),
                "class_rows": self.class_rows,
                "training_partitions": choose_partition_count(
                    sum(self.class_rows.values())
                ),
                "preprocessor": self.preprocessor.to_dict(),
            }
        )

    @classmethod
    def load(cls, *locations: Location) -> "OutcomeModel":
        """Load the model from the first location that contains a complete one.

        Each location is a model directory or a model catalog, which resolves to its latest version.
        """
        for location in locations:
            try:
                return cls._load_from(_resolve_model_folder(location))
            except (
                OSError,
                ValueError,
                KeyError,
                Py4JJavaError,
                PySparkException,
            ) as error:
                log.warning("no complete model in %s: %.200s", location, error)
        raise ModelUnavailableError(
            f"no complete model in {', '.join(map(str, locations))}"
        )

    @classmethod
    def _load_from(cls, path: Location) -> "OutcomeModel":
        metadata = (path / METADATA_FILE).read_json()
        settings = Settings(**metadata["settings"])
        class_counts = metadata["class_rows"]
        ensemble = get_ensemble_class(settings).load(path, list(class_counts.values()))
        preprocessor = Preprocessor.from_dict(metadata["preprocessor"])
        return cls(settings, class_counts, preprocessor, ensemble, path)


def prepare_scoring_vectors(df: DataFrame, models: Sequence[OutcomeModel]) -> DataFrame:
    """Prepare a batch DataFrame for ``score_vectors`` of models that share a preprocessor.

    Tree traversal dominates scoring time. Similar rows follow the same paths, so they are sorted
    together within partitions, without a shuffle. Streams cannot be sorted; use ``score`` instead.
    """
    preprocessor = models[0].preprocessor
    importances = sum(model.input_importances for model in models)
    return preprocessor.with_scoring_vector(
        preprocessor.alike_together(df, importances)
    )


def _resolve_model_folder(location: Location) -> Location:
    if (location / METADATA_FILE).exists():
        return location
    return Location(location.spark, Catalog(location).get()["location"])


def publish_model(
    model: OutcomeModel, catalog: Catalog, day: date, **metadata: object
) -> Location:
    """Publish a model with ``metadata`` under ``day`` and as latest, and return its dated path."""
    model_path = new_version_location(catalog.root / day)
    model.save(model_path)
    publish_saved_model(
        model_path, catalog, day, model_name=model.settings.model_name, **metadata
    )
    return model_path


def publish_saved_model(
    model_path: Location, catalog: Catalog, day: date, **metadata: object
) -> None:
    """Publish a saved model. Latest is a separate copy that survives deletion of the dated one."""
    latest_path = new_version_location(catalog.root / LATEST)
    model_path.copy_to(latest_path)
    catalog.publish(
        day,
        {**metadata, "location": model_path.uri},
        {**metadata, "location": latest_path.uri},
    )
