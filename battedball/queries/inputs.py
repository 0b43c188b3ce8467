"""Input loaders and setup helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from battedball.models.families import RANDOM_FOREST, Settings
from battedball.models.outcome_model import OutcomeModel, publish_model
from battedball.operators.features import build_processed_table
from battedball.operators.labels import drop_rare_classes
from battedball.operators.requests import deduplicate_requests, derive_request_features
from battedball.plans.stored_balls import publish_processed
from battedball.plans.workspace import Workspace
from battedball.session import repartition_small_input
from battedball.sources.html_pages import extract_tables
from battedball.sources.tables import read_table

# Default model settings for queries that focus on using a model rather than training one.
QUICK_MODEL_SETTINGS = RANDOM_FOREST.settings(
    {"n_estimators": 10, "max_depth": 6, "max_features": None, "class_weight": None}
)


def load_raw_balls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored balls with their ID, season and raw string columns."""
    return read_table(spark, data_dir, "balls_in_play").drop("landed_at")


def load_processed_balls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid balls with their features and outcome."""
    return build_processed_table(load_raw_balls(spark, data_dir))


def load_repartitioned_balls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``load_processed_balls``, but with ``player`` and repartitioned for heavy per-row work."""
    return build_processed_table(
        repartition_small_input(load_raw_balls(spark, data_dir), "ball_id"),
        keep=("player",),
    )


def load_trainable_balls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid balls, excluding outcome classes too rare to train on."""
    return drop_rare_classes(load_processed_balls(spark, data_dir))


def load_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate the requests, then derive their features."""
    requests = read_table(spark, data_dir, "swing_requests").drop("requested_at")
    return derive_request_features(deduplicate_requests(requests))


def load_page_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each distinct page with the headers and rows of its results table."""
    return extract_tables(
        repartition_small_input(read_table(spark, data_dir, "result_pages"), "page_id")
    )


def create_workspace_with_balls(
    spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()
) -> Workspace:
    """Create a scratch workspace and publish the processed table of the stored balls to it."""
    workspace = Workspace.scratch(spark)
    publish_processed(load_raw_balls(spark, data_dir), workspace, keep)
    return workspace


def train_model(workspace: Workspace, settings: Settings) -> OutcomeModel:
    """Fit a model on the training split of the workspace's processed table."""
    with workspace.split().encoded() as training_data:
        return training_data.fit(settings)


def create_workspace_with_model(
    spark: SparkSession, data_dir: str, settings: Settings, stage: str
) -> Workspace:
    """Call ``create_workspace_with_balls``, then train and publish a model for ``stage``."""
    workspace = create_workspace_with_balls(spark, data_dir)
    publish_model(
        train_model(workspace, settings), workspace.models(stage), workspace.day
    )
    return workspace
