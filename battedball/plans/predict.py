"""Predict ranked outcome probabilities for each swing request."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from battedball.functions.display import percent_text, slug
from battedball.functions.probabilities import explode_ranked_classes
from battedball.models.outcome_model import OutcomeModel
from battedball.operators.requests import deduplicate_requests, derive_request_features
from battedball.plans.workspace import Workspace
from battedball.sources.catalog import new_version_location
from battedball.sources.files import Location
from battedball.sources.tables import write_and_read_back

AGREEMENT_TOLERANCE = 1e-9


def predict_ranked_outcomes(requests_df: DataFrame, model: OutcomeModel) -> DataFrame:
    """Return one row per distinct request and outcome, ranked by descending probability."""
    scored_df = model.score(derive_request_features(deduplicate_requests(requests_df)))
    outcome = model.label_of(F.col("class_code"))
    return scored_df.select(
        "request_id", explode_ranked_classes(F.col("probabilities"))
    ).select(
        "request_id",
        outcome.alias("outcome"),
        slug(outcome).alias("outcome_slug"),
        "probability",
        "outcome_rank",
        percent_text(F.col("probability"), decimals=1).alias("percent_text"),
    )


def compare_predictions(
    features_df: DataFrame, models: Mapping[str, OutcomeModel]
) -> DataFrame:
    """Score requests with each model and flag whether all probabilities match the first model's."""
    scored_df = features_df
    for name, model in models.items():
        scored_df = model.score(scored_df).withColumnsRenamed(
            {"predicted": f"predicted_{name}", "probabilities": f"probabilities_{name}"}
        )
    baseline_col, *other_cols = (f"probabilities_{name}" for name in models)
    abs_diffs = (
        F.zip_with(baseline_col, other, lambda a, b: F.abs(a - b))
        for other in other_cols
    )
    return scored_df.select(
        "request_id",
        *(f"predicted_{name}" for name in models),
        F.array_max(F.concat(*abs_diffs)).alias("probability_gap"),
    ).withColumn("agrees", F.col("probability_gap") <= AGREEMENT_TOLERANCE)


def run(
    requests_df: DataFrame, model_locations: Sequence[Location], workspace: Workspace
) -> DataFrame:
    """Score with the first loadable model in ``model_locations``; publish and return predictions.

    A model fails to load if its number of probabilities differs from its number of labels.
    """
    model = OutcomeModel.load(*model_locations)
    version_dir = new_version_location(workspace.predictions.root / workspace.day)
    predictions_df = write_and_read_back(
        predict_ranked_outcomes(requests_df, model), version_dir
    )
    entry = {"location": version_dir.uri, "model_name": model.settings.model_name}
    workspace.predictions.publish(workspace.day, entry)
    return predictions_df
