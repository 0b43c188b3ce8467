"""Train a single model with given settings, on the workspace's table or a user-supplied one."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from battedball.models.ensembles import unhonoured
from battedball.models.families import Settings
from battedball.models.outcome_model import publish_model, prepare_scoring_vectors
from battedball.models.training import OUTCOME_REPORT_SCHEMA, compute_report_accuracy
from battedball.operators.labels import ClassSummary
from battedball.plans import final
from battedball.plans.csv_tables import import_processed
from battedball.plans.workspace import Workspace
from battedball.sources.files import Location
from battedball.sources.tables import create_local_dataframe


def fit_and_predict(workspace: Workspace, settings: Settings) -> DataFrame:
    """Fit a model and return the actual and predicted outcome of each train and test row.

    Settings that could not be applied are written to a report.
    """
    split = workspace.split()
    with split.encoded() as training_data:
        model = training_data.fit(settings)
    notes = (
        {"setting": name, "note": note}
        for name, note in unhonoured(model.settings).items()
    )
    report = create_local_dataframe(
        workspace.spark, notes, "setting STRING, note STRING"
    )
    workspace.report(f"unhonoured_{settings.model_name}", report)
    return model.score_vectors(prepare_scoring_vectors(split.rows, [model])).select(
        *split.key,
        F.col("result").alias("outcome"),
        "is_test",
        "predicted",
        "confidence",
        F.lit(model.settings.trees).alias("trees"),
        F.lit(model.settings.max_depth).alias("max_depth"),
    )


def train_from_table(
    source: Location, workspace: Workspace, settings: Settings
) -> DataFrame:
    """Import a processed table, train on its available features and publish the final model.

    Returns one row per outcome with its train, test and correctly predicted row counts. Outcomes
    with fewer than ``workspace.min_class_rows`` rows are excluded from training and also reported.
    """
    source_name = import_processed(source, workspace)
    workspace = replace(workspace, snapshot=workspace.day)
    classes = ClassSummary.of(
        workspace.processed()[0], min_rows=workspace.min_class_rows
    )
    workspace.report("rare_outcomes", classes.rare())
    outcome_counts = []
    if not classes.kept.isEmpty():
        with workspace.split().encoded() as training_data:
            model = training_data.fit(settings)
            outcome_counts = training_data.outcome_report(model)
        metadata = {
            "accuracy": compute_report_accuracy(outcome_counts),
            "source_name": source_name,
        }
        publish_model(model, workspace.models(final.STAGE), workspace.day, **metadata)
    counts_df = create_local_dataframe(
        workspace.spark, outcome_counts, OUTCOME_REPORT_SCHEMA
    )
    report = classes.dictionary().join(counts_df, "outcome", "left").fillna(0)
    return report.select(
        F.lit(workspace.min_class_rows).alias("min_class_rows"),
        "outcome",
        F.lit(source_name).alias("source_name"),
        *("row_count", "is_rare", "train_rows", "test_rows", "correct_rows"),
    )
