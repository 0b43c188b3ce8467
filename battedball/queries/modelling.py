"""Queries for training, tuning, saving and scoring models.

Each query takes the model size as a keyword argument, which defaults to a few trees for speed.
Pass ``families.UNLIMITED`` to train at full size, as the jobs in ``battedball.plans`` do.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from battedball.models import families, per_player, rule, tuning
from battedball.models.families import Budget, ModelFamily, Settings
from battedball.models.outcome_model import OutcomeModel, publish_model
from battedball.models.tuning import OPENING_TRIALS
from battedball.operators.artifacts import newest_workspace
from battedball.operators.labels import drop_rare_classes
from battedball.plans import analyse, compare, final, predict, train, tune, what_if
from battedball.plans.workflow import run_workflow
from battedball.plans.workspace import Workspace
from battedball.queries.inputs import (
    QUICK_MODEL_SETTINGS,
    load_request_features,
    load_processed_balls,
    train_model,
    create_workspace_with_balls,
    create_workspace_with_model,
)
from battedball.session import parallel_map
from battedball.sources.tables import read_table, create_local_dataframe

# Deep enough that the leaf-limited family is constrained by its leaf count rather than by depth.
FIT_BUDGET = Budget(forest_trees=30, forest_depth=10, boosted_trees=10, boosted_depth=6)
SEARCH_BUDGET = Budget(
    forest_trees=12, forest_depth=10, boosted_trees=4, boosted_depth=8
)
GUIDED_TRIALS = 5


def _train_and_predict(
    spark: SparkSession, data_dir: str, family: ModelFamily, budget: Budget
) -> DataFrame:
    settings = budget.limit(family.settings())
    return train.fit_and_predict(create_workspace_with_balls(spark, data_dir), settings)


def train_random_forest(
    spark: SparkSession, data_dir: str, budget: Budget = FIT_BUDGET
) -> DataFrame:
    """Train a class-balanced random forest and predict the outcome of every model input row."""
    return _train_and_predict(spark, data_dir, families.RANDOM_FOREST, budget)


def train_boosted_depthwise(
    spark: SparkSession, data_dir: str, budget: Budget = FIT_BUDGET
) -> DataFrame:
    """Train depth-wise boosted trees and predict the outcome of every model input row."""
    return _train_and_predict(spark, data_dir, families.BOOSTED_DEPTHWISE, budget)


def train_boosted_leaf_limited(
    spark: SparkSession, data_dir: str, budget: Budget = FIT_BUDGET
) -> DataFrame:
    """Train leaf-limited boosted trees and predict the outcome of every model input row."""
    return _train_and_predict(spark, data_dir, families.BOOSTED_LEAF_LIMITED, budget)


def train_boosted_bootstrap(
    spark: SparkSession, data_dir: str, budget: Budget = FIT_BUDGET
) -> DataFrame:
    """Train boosted trees with random row weights and predict each model input row's outcome."""
    return _train_and_predict(spark, data_dir, families.BOOSTED_BOOTSTRAP, budget)


def compare_models_job(
    spark: SparkSession, data_dir: str, budget: Budget = FIT_BUDGET
) -> DataFrame:
    """Train all four model families on one split, publish the best and return the test metrics."""
    return compare.run(create_workspace_with_balls(spark, data_dir), budget)


def score_compared_models_job(
    spark: SparkSession, data_dir: str, budget: Budget = FIT_BUDGET
) -> DataFrame:
    """Run the model comparison, load each saved model and return the predictions side by side."""
    workspace = create_workspace_with_balls(spark, data_dir)
    compare.run(workspace, budget)
    return compare.side_by_side(workspace)


def tune_models_job(
    spark: SparkSession,
    data_dir: str,
    budget: Budget = SEARCH_BUDGET,
    trials: int = OPENING_TRIALS,
) -> DataFrame:
    """Run ten random search trials per family, publish the best model and return all trials."""
    workspace = create_workspace_with_balls(spark, data_dir)
    return tune.run(workspace, budget.spaces(), trials).drop("is_guided")


def tune_on_validation(
    spark: SparkSession,
    data_dir: str,
    budget: Budget = SEARCH_BUDGET,
    trials: int = OPENING_TRIALS,
) -> DataFrame:
    """Tune on a 20% validation split and evaluate only the refitted best model on the test set."""
    return tune.run_on_validation(
        create_workspace_with_balls(spark, data_dir), budget.spaces(), trials
    )


def guided_parameter_search(
    spark: SparkSession, data_dir: str, budget: Budget = SEARCH_BUDGET
) -> DataFrame:
    """Tune the random forest with initial random trials, then trials guided by earlier scores."""
    family = families.RANDOM_FOREST
    split = create_workspace_with_balls(spark, data_dir).split()
    with split.encoded() as encoded_data:
        search_space = budget.spaces()[family.name]
        trials = tuning.search(
            encoded_data, family, search_space, OPENING_TRIALS + GUIDED_TRIALS
        )
    return tuning.trials_table(spark, trials, split.test_rows).drop("is_family_best")


def selected_features_retrain(
    spark: SparkSession, data_dir: str, settings: Settings = QUICK_MODEL_SETTINGS
) -> DataFrame:
    """Compare test accuracy using all features against using only the selected features."""
    return analyse.cost_of_selection(
        create_workspace_with_balls(spark, data_dir).split(), settings
    )


def final_model_job(
    spark: SparkSession, data_dir: str, budget: Budget = FIT_BUDGET
) -> DataFrame:
    """Train and publish the model specified by the most recently active analyst's artifacts."""
    artifacts_df = newest_workspace(read_table(spark, data_dir, "artifact_files"))
    return final.run(create_workspace_with_balls(spark, data_dir), artifacts_df, budget)


def pages_to_model_job(
    spark: SparkSession,
    data_dir: str,
    budget: Budget = SEARCH_BUDGET,
    trials: int = OPENING_TRIALS,
) -> DataFrame:
    """Run the end-to-end workflow from fetched pages to published model and return a summary."""
    pages_df = read_table(spark, data_dir, "result_pages")
    summary = run_workflow(pages_df, Workspace.scratch(spark), budget, trials)
    schema = (
        "snapshot_date STRING, rows_scraped BIGINT, rows_processed BIGINT, class_count INT, "
        "train_rows BIGINT, test_rows BIGINT, model_name STRING, feature_count INT, accuracy DOUBLE"
    )
    summary_df = create_local_dataframe(spark, [summary] if summary else [], schema)
    return summary_df.withColumn("snapshot_date", F.to_date("snapshot_date"))


def predict_requests_job(
    spark: SparkSession, data_dir: str, settings: Settings = QUICK_MODEL_SETTINGS
) -> DataFrame:
    """Publish and reload a model, then return ranked outcome probabilities for each request."""
    workspace = create_workspace_with_model(spark, data_dir, settings, final.STAGE)
    requests_df = read_table(spark, data_dir, "swing_requests")
    return predict.run(requests_df, [workspace.models(final.STAGE).root], workspace)


def what_if_sweep_job(
    spark: SparkSession, data_dir: str, settings: Settings = QUICK_MODEL_SETTINGS
) -> DataFrame:
    """Sweep each input across its range and report how predictions for all requests change."""
    workspace = create_workspace_with_model(spark, data_dir, settings, final.STAGE)
    requests_df = read_table(spark, data_dir, "swing_requests")
    return what_if.run(requests_df, [workspace.models(final.STAGE).root], workspace)


def model_save_load(
    spark: SparkSession, data_dir: str, settings: Settings = QUICK_MODEL_SETTINGS
) -> DataFrame:
    """Compare each request's predictions from a model and its reloaded dated and latest copies."""
    workspace = create_workspace_with_balls(spark, data_dir)
    model_catalog = workspace.models(final.STAGE)
    original = train_model(workspace, settings)
    locations = [
        publish_model(original, model_catalog, workspace.day),
        model_catalog.root,
    ]
    dated, latest = parallel_map(spark, OutcomeModel.load, locations)
    return predict.compare_predictions(
        load_request_features(spark, data_dir),
        {"original": original, "dated": dated, "latest": latest},
    )


def per_player_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a tree for each player with enough batted balls, then score those balls."""
    workspace = create_workspace_with_balls(spark, data_dir, keep=("player",))
    processed_df, key = workspace.processed()
    split_df = per_player.split_by_player(drop_rare_classes(processed_df), key)
    models_path = workspace.root / "models" / "per_player"
    per_player.save(per_player.fit(split_df.filter("NOT is_test")), models_path)
    return per_player.score(split_df, per_player.load(models_path)).selectExpr(
        "ball_id", "player", "result AS outcome", "is_test", "predicted", "confidence"
    )


def rule_baseline_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the rule-based fallback used when no model is available."""
    return rule.score(load_request_features(spark, data_dir)).select(
        "request_id", "predicted", "p_home_run", "p_extra_base_hit", "p_single", "p_out"
    )


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-season baseline accuracies that a trained model must beat."""
    return rule.baselines(load_processed_balls(spark, data_dir))
