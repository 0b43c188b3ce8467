"""Retrain the served model whenever newly ingested pages change the processed table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from battedball.domain import MIN_CLASS_ROWS
from battedball.models.families import Settings
from battedball.models.outcome_model import publish_model
from battedball.models.training import (
    OUTCOME_REPORT_SCHEMA,
    Split,
    compute_report_accuracy,
)
from battedball.plans.page_load import PAGE_KEY
from battedball.sources.catalog import LATEST, Catalog, today
from battedball.sources.tables import create_local_dataframe
from battedball.streaming.pages import CurrentTable

log = logging.getLogger(__name__)


class RetrainingError(RuntimeError):
    """Raised when training fails, leaving the latest model behind the current table version."""


@dataclass(frozen=True)
class Retrainer:
    """Trains and publishes models tagged with the table version they were trained on.

    Retraining is due whenever the latest model's table version differs from the current one, so a
    run interrupted by a shutdown or failure is retried at the next opportunity.
    """

    table: CurrentTable
    models: Catalog
    settings: Settings
    min_class_rows: int = MIN_CLASS_ROWS

    def run(self, pages_df: DataFrame, trigger_interval: str | None = None) -> None:
        """Ingest all available pages and retrain once for the whole backlog.

        Without ``trigger_interval``, a training failure is raised. With it, the job keeps running
        and retrains after each micro-batch that changes the table; failures are logged and retried
        after the next batch.
        """
        self.table.start(pages_df).awaitTermination()
        if not trigger_interval:
            self.retrain_if_due()
            return
        self.try_retraining()
        self.table.start(
            pages_df, trigger_interval, after_batch=self.try_retraining
        ).awaitTermination()

    def retrain_if_due(self) -> bool:
        """Retrain if the table version changed, and return whether a new model was published.

        A failure leaves the latest model in place.
        """
        version = self.table.version()
        if version is None or version == self._latest().get("table_version"):
            return False
        try:
            self._retrain(version)
        except Exception as error:
            raise RetrainingError(
                f"training on table version {version} failed: {error}"
            ) from error
        return True

    def try_retraining(self) -> None:
        try:
            self.retrain_if_due()
        except RetrainingError as error:
            log.error("%s", error)

    def latest_report(self) -> DataFrame:
        """Return the per-outcome test metrics stored with the latest model."""
        metadata = self._latest()
        outcome_metrics = metadata.get("report", [])
        report_df = create_local_dataframe(
            self.models.root.spark, outcome_metrics, OUTCOME_REPORT_SCHEMA
        )
        return report_df.withColumn(
            "accuracy", F.lit(metadata.get("accuracy")).cast("double")
        )

    def _latest(self) -> dict:
        return self.models.find(LATEST) or {}

    def _retrain(self, version: int) -> None:
        split = Split.of(
            self.table.read(), PAGE_KEY, min_class_rows=self.min_class_rows
        )
        with split.encoded() as encoded_split:
            model = encoded_split.fit(self.settings)
            report = encoded_split.outcome_report(model)
        accuracy = compute_report_accuracy(report)
        publish_model(
            model,
            self.models,
            today(),
            table_version=version,
            accuracy=accuracy,
            report=report,
        )
