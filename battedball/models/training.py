"""Train/test splitting, model training and evaluation on the processed table."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, closing, contextmanager
from dataclasses import dataclass
from threading import Semaphore

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from battedball.domain import FEATURES, MIN_CLASS_ROWS, SEED
from battedball.functions.randomness import seeded_uniform
from battedball.models.ensembles import (
    TrainingRows,
    get_ensemble_class,
    repartition_deterministically,
    unhonoured,
)
from battedball.models.families import Settings
from battedball.models.outcome_model import OutcomeModel
from battedball.operators import metrics
from battedball.operators.cleaning import existing_columns
from battedball.operators.labels import ClassSummary
from battedball.operators.preprocessing import Preprocessor
from battedball.operators.sampling import allocate_class_quotas, mark_holdout
from battedball.session import cached, shared_folder

log = logging.getLogger(__name__)

# Each fit caches its own copy of the rows, so fits run concurrently only if those copies are small.
MAX_ROWS_IN_FITS_PER_CORE = 300_000
OUTCOME_REPORT_SCHEMA = (
    "outcome STRING, train_rows BIGINT, test_rows BIGINT, correct_rows BIGINT"
)


class InsufficientTrainingDataError(ValueError):
    """The table has no result, no feature, or no class that is large enough to train on."""


@dataclass(frozen=True)
class Split:
    """A train/test split: rows with ``label_code`` and ``is_test``, and each set's class counts."""

    rows: DataFrame
    key: tuple[str, ...]
    labels: tuple[str, ...]
    train_counts: tuple[int, ...]
    test_counts: tuple[int, ...]

    @classmethod
    def of(
        cls,
        processed_df: DataFrame,
        key: Sequence[str],
        seed: int = SEED,
        min_class_rows: int = MIN_CLASS_ROWS,
    ) -> "Split":
        """Drop outcomes with fewer than ``min_class_rows`` rows and hold out 20% of the rest.

        Every remaining outcome becomes a model label, so raise the threshold on tables large
        enough for misspellings to repeat. The input is read repeatedly, so pass a stored table.
        """
        quotas = allocate_class_quotas(
            ClassSummary.of(processed_df, min_rows=min_class_rows)
        )
        classes = sorted(quotas.collect(), key=lambda row: row.label_code)
        if all(row.group_rows == row.test_rows for row in classes):
            raise InsufficientTrainingDataError(
                "no outcome has enough rows to train on"
            )
        return cls(
            mark_holdout(processed_df, key, quotas, "result", seed),
            tuple(key),
            tuple(row.result for row in classes),
            tuple(row.group_rows - row.test_rows for row in classes),
            tuple(row.test_rows for row in classes),
        )

    @property
    def train_rows(self) -> int:
        return sum(self.train_counts)

    @property
    def test_rows(self) -> int:
        return sum(self.test_counts)

    @property
    def features(self) -> list[str]:
        return existing_columns(self.rows, FEATURES)

    def for_validation(self) -> "Split":
        """Split the training set again, to tune hyperparameters without using the test set."""
        train_df = self.rows.filter("NOT is_test").select(
            *self.key, *self.features, "result"
        )
        return Split.of(train_df, self.key, SEED + 1, min_class_rows=1)

    def encoded(
        self, features: Sequence[str] = FEATURES
    ) -> AbstractContextManager["TrainingData"]:
        """Fit the preprocessor on the training set and cache both sets for reuse across fits."""
        train_df = self.rows.filter("NOT is_test")
        return self.encoded_by(
            Preprocessor.fit(train_df, existing_columns(train_df, features))
        )

    @contextmanager
    def encoded_by(self, preprocessor: Preprocessor) -> Iterator["TrainingData"]:
        """Like ``encoded``, but with an already fitted preprocessor."""
        if not preprocessor.input_names:
            raise InsufficientTrainingDataError("no feature has any value to train on")
        # MLlib only checkpoints the lineage of long fits if the session has a checkpoint directory.
        shared_folder(self.rows.sparkSession)
        class_weights = [
            self.train_rows / len(self.labels) / max(n, 1) for n in self.train_counts
        ]
        train_df = preprocessor.with_vector(self.rows.filter("NOT is_test")).select(
            "vector",
            "label_code",
            F.lit(class_weights)[F.col("label_code")].alias("class_weight"),
            seeded_uniform(self.key, "training", SEED).alias("draw"),
        )
        holdout_df = self.rows.filter("is_test")
        test_df = preprocessor.with_scoring_vector(holdout_df).select(
            "vector", "label_code"
        )
        num_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        slots = Semaphore(
            max(num_cores * MAX_ROWS_IN_FITS_PER_CORE // self.train_rows, 1)
        )
        with (
            cached(
                repartition_deterministically(train_df, self.train_rows)
            ) as train_df,
            cached(test_df),
            closing(TrainingRows(train_df, self.train_counts)) as training_rows,
        ):
            yield TrainingData(self, preprocessor, training_rows, test_df, slots)


@dataclass(frozen=True)
class TrainingData:
    """Cached training and test vectors of a split. ``slots`` limits the number of concurrent fits."""

    split: Split
    preprocessor: Preprocessor
    training_rows: TrainingRows
    test: DataFrame
    slots: Semaphore

    @property
    def training(self) -> DataFrame:
        return self.training_rows.whole

    @property
    def spark(self) -> SparkSession:
        return self.training.sparkSession

    def fit(self, settings: Settings) -> OutcomeModel:
        """Train a model with the given settings, logging any that MLlib cannot apply as given."""
        if deviations := unhonoured(settings):
            log.warning(
                "%s settings not honoured as given: %s", settings.model_name, deviations
            )
        with self.slots:
            ensemble = get_ensemble_class(settings).fit(self.training_rows, settings)
        class_counts = dict(
            zip(self.split.labels, self.split.train_counts, strict=True)
        )
        return OutcomeModel(settings, class_counts, self.preprocessor, ensemble)

    def scores(self, model: OutcomeModel) -> dict[str, float]:
        """Return the model's ``accuracy`` and weighted precision, recall and F1 on the test set."""
        return compute_scores(self._judged(model))

    def accuracy(self, model: OutcomeModel) -> float:
        """Return the model's accuracy on the test set."""
        return self.scores(model)["accuracy"]

    def confusion(self, model: OutcomeModel) -> DataFrame:
        """Return the model's confusion counts on the test set, at most one row per class pair."""
        return metrics.confusion_counts(self._judged(model))

    def outcome_report(self, model: OutcomeModel) -> list[dict]:
        """Return the training, test and correctly predicted test row counts for each outcome."""
        class_scores_df = metrics.class_scores(self._judged(model))
        correct_by_code = dict(class_scores_df.select("code", "correct").collect())
        return [
            {
                "outcome": outcome,
                "train_rows": self.split.train_counts[code],
                "test_rows": self.split.test_counts[code],
                "correct_rows": correct_by_code.get(code, 0),
            }
            for code, outcome in enumerate(self.split.labels)
        ]

    def _judged(self, model: OutcomeModel) -> DataFrame:
        predictions = model.ensemble.with_predicted_code(self.test)
        return predictions.selectExpr(
            "label_code AS true_code", "predicted_code", "1L AS cell_count"
        )


def compute_scores(counts: DataFrame) -> dict[str, float]:
    """Compute ``accuracy`` and weighted precision, recall and F1 from a model's confusion counts."""
    summary = metrics.summary_scores(counts)
    return summary.select("accuracy", *metrics.WEIGHTED_SCORES).first().asDict()


def compute_report_accuracy(report: Sequence[dict]) -> float:
    """Compute the overall test accuracy from an ``outcome_report``."""
    return sum(row["correct_rows"] for row in report) / sum(
        row["test_rows"] for row in report
    )
