"""Exactly-once streaming scoring of swing requests."""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from battedball.functions.display import slug
from battedball.models import rule
from battedball.models.outcome_model import ModelUnavailableError, OutcomeModel
from battedball.operators.requests import deduplicate_requests, derive_request_features
from battedball.sources.files import Location
from battedball.streaming.batch_log import BatchLog
from battedball.streaming.landing import for_each_batch

RULE_NAME = "rule"
_SCHEMA = (
    "request_id BIGINT, requested_at TIMESTAMP_NTZ, predicted STRING, confidence DOUBLE, "
    "outcome_slug STRING, answered_by STRING, period DATE"
)

Scorer = Callable[[DataFrame], DataFrame]


def create_model_scorer(model: OutcomeModel) -> Scorer:
    """Return a scorer that predicts with a trained model."""
    model_name = F.lit(model.settings.model_name)
    return lambda rows: model.score(rows).withColumn("answered_by", model_name)


def rule_scorer(rows: DataFrame) -> DataFrame:
    """Score rows with the fixed rule."""
    return rows.withColumns(
        {
            "predicted": rule.prediction(),
            "confidence": F.lit(rule.CONFIDENCE),
            "answered_by": F.lit(RULE_NAME),
        }
    )


def create_scorer_with_rule_fallback(*model_locations: Location) -> Scorer:
    """Return a scorer that falls back to the rule until a model loads, retrying on each batch."""
    active_scorer = rule_scorer

    def score(rows: DataFrame) -> DataFrame:
        nonlocal active_scorer
        if active_scorer is rule_scorer:
            with suppress(ModelUnavailableError):
                active_scorer = create_model_scorer(OutcomeModel.load(*model_locations))
        return active_scorer(rows)

    return score


@dataclass(frozen=True)
class PredictionTable:
    """One prediction per request, partitioned by ``period``: ``day``, ``week`` or ``month``.

    Requests are deduplicated within a partition, so ``period`` must not change for the lifetime of
    the table.
    """

    folder: Location
    period: str = "month"

    def start(
        self,
        requests_df: DataFrame,
        scorer: Scorer,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Score a stream of requests every ``trigger_interval``, or until caught up if unset."""

        def score_batch(batch_df: DataFrame, batch_id: int) -> None:
            unseen_df, periods = self._log.unseen(batch_df, "request_id", batch_id)
            scored_df = scorer(derive_request_features(deduplicate_requests(unseen_df)))
            predictions_df = scored_df.withColumn(
                "outcome_slug", slug(F.col("predicted"))
            )
            self._log.append(predictions_df, batch_id, periods)

        period = F.col("requested_at").cast("date")
        if self.period != "day":
            period = F.trunc(period, self.period)
        return for_each_batch(
            requests_df.withColumn("period", period),
            score_batch,
            self.folder,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        return self._log.read().drop("period", "batch_id")

    @property
    def _log(self) -> BatchLog:
        return BatchLog(self.folder / "answers", _SCHEMA, ("period",))
