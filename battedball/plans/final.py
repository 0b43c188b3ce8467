"""Train the final model from stored settings and selected features, and publish it."""

import json
import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from battedball.domain import FEATURES
from battedball.models.ensembles import unhonoured
from battedball.models.families import (
    DEFAULT_FAMILY,
    FAMILIES,
    UNLIMITED,
    Budget,
    Settings,
)
from battedball.models.outcome_model import publish_model
from battedball.operators import artifacts, metrics
from battedball.operators.cleaning import existing_columns
from battedball.plans.workspace import Workspace
from battedball.session import materialize, run_concurrently
from battedball.sources.catalog import new_version_location
from battedball.sources.tables import write_and_read_back

log = logging.getLogger(__name__)

STAGE = "final"


def load_settings(artifacts_df: DataFrame) -> Settings:
    """Load the model settings from one analyst's artifact files, falling back to the defaults."""
    resolved = artifacts.resolve_settings(artifacts_df).first()
    if resolved is None:
        return DEFAULT_FAMILY.settings()
    if resolved.problem:
        log.warning(
            "settings file %d: %s", resolved.problem_artifact_id, resolved.problem
        )
    return FAMILIES[resolved.model_name].settings(
        json.loads(resolved.params_json or "{}")
    )


def load_selected_features(artifacts_df: DataFrame, workspace: Workspace) -> list[str]:
    """Load the features in one analyst's latest selection, or all features if it matches none.

    Selected names that match no feature are written to the ``unmatched_features`` report.
    """
    selections_df = materialize(artifacts.newest_selections(artifacts_df))
    selected, _ = run_concurrently(
        workspace.spark,
        lambda: {
            row.feature for row in artifacts.selected_features(selections_df).collect()
        },
        lambda: workspace.report(
            "unmatched_features", artifacts.unmatched_names(selections_df)
        ),
    )
    return [feature for feature in FEATURES if feature in selected or not selected]


def write_selected_table(
    processed_df: DataFrame,
    key: list[str],
    artifacts_df: DataFrame,
    workspace: Workspace,
) -> DataFrame:
    """Write and return a table with only the key, the selected features and ``result``."""
    features = existing_columns(
        processed_df, load_selected_features(artifacts_df, workspace)
    )
    selected_df = processed_df.select(*key, *features, "result")
    return write_and_read_back(
        selected_df, new_version_location(workspace.root / "selected")
    )


def run(
    workspace: Workspace,
    artifacts_df: DataFrame | None = None,
    budget: Budget = UNLIMITED,
) -> DataFrame:
    """Train on the workspace's processed table and return the test set classification report.

    Settings and features come from ``artifacts_df``, which defaults to the workspace's artifact
    files. The model's catalog entry holds its metadata and published location.
    """
    files_df = workspace.artifact_files() if artifacts_df is None else artifacts_df
    settings, features, split = run_concurrently(
        workspace.spark,
        lambda: budget.limit(load_settings(files_df)),
        lambda: load_selected_features(files_df, workspace),
        workspace.split,
    )
    features = existing_columns(split.rows, features) or split.features
    with split.encoded(features) as encoded_split:
        model = encoded_split.fit(settings)
        confusion_df = materialize(encoded_split.confusion(model))

    labels = F.lit(model.labels)
    report_df = materialize(
        metrics.classification_report(confusion_df).select(
            F.when(F.isnull("code"), "summary").otherwise("class").alias("row_kind"),
            F.coalesce(labels[F.col("code")], "row_name").alias("row_name"),
            *(f"{score}_score" for score in metrics.SCORES),
            F.col("support").alias("test_rows"),
            F.lit(split.train_rows).cast("bigint").alias("train_rows"),
            F.lit(settings.model_name).alias("model_name"),
            F.lit(len(features)).alias("feature_count"),
        )
    )
    matrix_df = metrics.with_class_names(metrics.confusion_matrix(confusion_df), labels)
    metadata = {
        "accuracy": report_df.filter("row_kind = 'summary' AND row_name = 'accuracy'")
        .first()
        .f1_score,
        "trained_at": datetime.now(UTC).isoformat(timespec="seconds"),
        "train_rows": split.train_rows,
        "test_rows": split.test_rows,
        "class_count": len(model.labels),
        "feature_count": len(features),
        "input_count": len(model.preprocessor.input_names),
        "params": model.settings.params,
        "unhonoured": unhonoured(model.settings),
        "features": features,
    }
    run_concurrently(
        workspace.spark,
        lambda: workspace.report("final_model", report_df),
        lambda: workspace.report("final_confusion_matrix", matrix_df),
        lambda: publish_model(
            model, workspace.models(STAGE), workspace.day, **metadata
        ),
    )
    return report_df
