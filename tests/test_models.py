import math
import time
from contextlib import closing
from datetime import timedelta

import pytest
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import DenseVector, SparseVector

from battedball.models import ensembles, families, training
from battedball.models.ensembles import build_dichotomies, unhonoured
from battedball.models.families import FAMILIES, Budget
from battedball.models.outcome_model import (
    ModelUnavailableError,
    OutcomeModel,
    publish_model,
)
from battedball.models.training import InsufficientTrainingDataError, Split
from battedball.operators.features import build_processed_table
from battedball.session import parallel_map
from battedball.sources.catalog import LATEST, Catalog
from tests.builders import (
    SNAPSHOT_DATE,
    TINY_BUDGET,
    make_balls_df,
    get_physical_plan,
    collect_sorted_rows,
    collect_sorted_values,
)

SMALL_BUDGET = Budget(forest_trees=10, forest_depth=6, boosted_trees=3, boosted_depth=3)
KEY_COLUMNS = ["ball_id"]


@pytest.fixture(scope="module")
def data(processed):
    with Split.of(processed, KEY_COLUMNS).encoded() as encoded:
        yield encoded


@pytest.fixture(scope="module", params=FAMILIES)
def model(request, data):
    return data.fit(SMALL_BUDGET.limit(FAMILIES[request.param].settings()))


def test_beats_majority_class_baseline_on_test_set(data, model):
    assert (
        data.accuracy(model) > max(data.split.test_counts) / data.split.test_rows + 0.1
    )


def test_predicts_class_with_highest_probability(data, model):
    scored_df = model.score(data.split.rows.where("is_test"))

    assert "Python" not in get_physical_plan(scored_df)
    for probabilities, predicted, confidence in collect_sorted_rows(
        scored_df, "probabilities", "predicted", "confidence"
    ):
        assert min(probabilities) >= 0 and math.isclose(sum(probabilities), 1)
        assert (
            confidence
            == max(probabilities)
            == probabilities[model.labels.index(predicted)]
        )


def test_importances_sum_to_one_with_bat_speed_in_top_five(model):
    ranked = collect_sorted_rows(
        model.importances(), "importance_rank", "feature", "importance"
    )

    assert sum(importance for *_, importance in ranked) == pytest.approx(1)
    assert "num__bat_speed" in [name for _, name, _ in ranked[:5]]


def test_save_and_load_preserves_settings_and_scores(data, model, folder):
    model.save(folder / "model")
    loaded = OutcomeModel.load(folder / "absent", folder / "model")
    test_df = data.split.rows.where("is_test")

    assert loaded.settings == model.settings
    assert collect_sorted_rows(loaded.score(test_df)) == collect_sorted_rows(
        model.score(test_df)
    )


def test_fit_is_independent_of_input_partitioning(processed, model):
    with Split.of(processed.repartition(5), KEY_COLUMNS).encoded() as repartitioned:
        refitted = repartitioned.fit(model.settings)
    assert list(refitted.input_importances) == pytest.approx(
        list(model.input_importances)
    )


def test_load_rejects_incomplete_or_inconsistent_model(model, folder):
    model.ensemble.save(folder / "trees only")
    model.save(folder / "extra label")
    metadata = (folder / "extra label" / "model.json").read_json()
    (folder / "description only" / "model.json").write_json(metadata)
    metadata["class_rows"]["Walk"] = 5
    (folder / "extra label" / "model.json").write_json(metadata)

    with pytest.raises(ModelUnavailableError):
        OutcomeModel.load(*(folder / name for name in folder.children()))


def test_latest_model_tracks_most_recent_date(data, folder):
    catalog = Catalog(folder)
    for num_trees, day_offset in [(1, 0), (2, 7), (3, -7)]:
        settings = families.RANDOM_FOREST.settings(
            {"n_estimators": num_trees, "max_depth": 1}
        )
        publish_model(
            data.fit(settings), catalog, SNAPSHOT_DATE + timedelta(day_offset)
        )

    assert OutcomeModel.load(folder).settings.trees == 2
    assert (
        len({catalog.find(name)["location"] for name in (*catalog.dates(), LATEST)})
        == 4
    )


def test_preprocessor_is_fitted_on_training_rows_only(data):
    speeds = data.split.rows.where("NOT is_test").toPandas().bat_speed
    imputed = speeds.fillna(speeds.median())
    stats = data.preprocessor.scales["bat_speed"]
    assert (stats.mean, stats.deviation) == pytest.approx(
        (imputed.mean(), imputed.std(ddof=0))
    )


def test_validation_set_is_one_fifth_of_training_set(data):
    validation_split = data.split.for_validation()

    assert validation_split.rows.where("is_test").count() == -(
        -data.split.train_rows // 5
    )
    assert validation_split.rows.join(
        data.split.rows.where("is_test"), KEY_COLUMNS, "left_semi"
    ).isEmpty()


def test_fits_run_sequentially_on_large_table(data, monkeypatch):
    monkeypatch.setattr(training, "MAX_ROWS_IN_FITS_PER_CORE", 1)
    with data.split.encoded_by(data.preprocessor) as encoded, encoded.slots:
        assert not encoded.slots.acquire(blocking=False)


def test_boosted_fits_share_cached_dichotomy_rows_until_context_exit(
    spark, monkeypatch
):
    plans, original_fit = [], GBTClassifier.fit

    def spy_fit(estimator, df):
        plans.append(get_physical_plan(df))
        return original_fit(estimator, df)

    monkeypatch.setattr(GBTClassifier, "fit", spy_fit)
    three_class_df = spark.range(90).selectExpr(
        "id ball_id", "id / 1 px", "string(id div 30) result"
    )
    stump_settings = families.BOOSTED_DEPTHWISE.settings(
        {"n_estimators": 1, "max_depth": 1}
    )
    with Split.of(three_class_df, KEY_COLUMNS).encoded() as encoded:
        parallel_map(spark, encoded.fit, [stump_settings] * 2)
        assert len(plans) == 4
        assert not any(
            "Exchange" in plan[: plan.index("InMemoryTableScan")] for plan in plans
        )
        last_dichotomy = build_dichotomies(encoded.split.train_counts)[-1]
        cached_df = encoded.training_rows.of_classes(
            last_dichotomy.no + last_dichotomy.yes
        )
        assert cached_df.storageLevel.useDisk and cached_df.count() == 48

    assert not cached_df.storageLevel.useDisk


def test_dichotomies_are_fitted_sequentially_on_large_table(data, monkeypatch):
    active_fits, concurrency_levels = set(), []

    def slow_fit(estimator, _):
        active_fits.add(estimator.uid)
        concurrency_levels.append(len(active_fits))
        time.sleep(1)
        active_fits.remove(estimator.uid)

    monkeypatch.setattr(GBTClassifier, "fit", slow_fit)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    with closing(
        ensembles.TrainingRows(data.training, [2_000_000] * 3)
    ) as training_rows:
        ensembles.BoostedTrees.fit(training_rows, families.BOOSTED_DEPTHWISE.settings())
    assert concurrency_levels == [1, 1]


@pytest.mark.parametrize(
    ("cores", "at_once"), [(1, 1), (7, 1), (8, 2), (10, 3), (100, 4)]
)
def test_max_concurrent_fits_is_limited_by_largest_dichotomies(cores, at_once):
    row_counts = [10_000_000, 3_000_000, 6_000_000, 2_000_000]
    assert ensembles.max_concurrent_fits(row_counts, cores) == at_once


def test_sequential_and_concurrent_dichotomy_fits_give_same_model(data, monkeypatch):
    settings = families.BOOSTED_DEPTHWISE.settings({"n_estimators": 2, "max_depth": 2})
    concurrent_model = data.fit(settings)
    monkeypatch.setattr(ensembles, "_MAX_BOOSTED_ROWS_PER_CORE", 1)
    sequential_model = data.fit(settings)

    test_df = data.split.rows.where("is_test")
    assert collect_sorted_rows(sequential_model.score(test_df)) == collect_sorted_rows(
        concurrent_model.score(test_df)
    )


def test_deep_forest_caches_node_ids_without_changing_trees(data, monkeypatch):
    settings = families.RANDOM_FOREST.settings({"n_estimators": 2, "max_depth": 8})
    cached_forest = data.fit(settings).ensemble.model
    assert cached_forest.getCacheNodeIds()

    monkeypatch.setattr(ensembles, "_DEEPEST_WALKED", 8)
    uncached_forest = data.fit(settings).ensemble.model
    assert not uncached_forest.getCacheNodeIds()
    assert (
        cached_forest.toDebugString.splitlines()[1:]
        == uncached_forest.toDebugString.splitlines()[1:]
    )


def test_boosting_supports_early_stopping(spark):
    noise_df = spark.range(400).selectExpr(
        "id ball_id", "hash(id) / 1 px", "string(id % 2) result"
    )
    settings = families.BOOSTED_DEPTHWISE.settings(
        {"max_depth": 2, "validation_fraction": 0.2}
    )
    with Split.of(noise_df, KEY_COLUMNS).encoded() as encoded:
        [gbt_model] = encoded.fit(settings).ensemble.models
    assert gbt_model.getNumTrees < 50 and "validation_fraction" not in unhonoured(
        settings
    )


def test_trees_respect_num_leaves_limit(data):
    settings = families.BOOSTED_LEAF_LIMITED.settings(
        {"n_estimators": 2, "num_leaves": 11}
    )
    trees = [
        tree
        for gbt_model in data.fit(settings).ensemble.models
        for tree in gbt_model.trees
    ]
    assert 4 < max((tree.numNodes + 1) // 2 for tree in trees) <= 11


def test_large_fit_keeps_settings_and_is_independent_of_cores_and_concurrency(
    spark, folder, monkeypatch
):
    df = spark.range(170_000).selectExpr(
        "id AS ball_id",
        "double(hash(id) % 50) AS px",
        "if(hash(id, 1) % 200 > hash(id) % 50, 'Out', 'Single') AS result",
    )
    requested_settings = [
        families.RANDOM_FOREST.settings({"n_estimators": 2}),
        families.BOOSTED_DEPTHWISE.settings({"n_estimators": 1, "max_depth": 17}),
    ]
    with Split.of(df, KEY_COLUMNS).encoded() as encoded:
        sequential_models = [encoded.fit(settings) for settings in requested_settings]
        num_partitions = encoded.training.rdd.getNumPartitions()
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    with Split.of(df.repartition(3), KEY_COLUMNS).encoded() as repartitioned:
        concurrent_models = parallel_map(
            spark, repartitioned.fit, requested_settings * 2
        )

    sample_df = df.where("ball_id < 500")
    assert [model.settings for model in sequential_models] == requested_settings
    assert [collect_sorted_rows(m.score(sample_df)) for m in sequential_models * 2] == [
        collect_sorted_rows(m.score(sample_df)) for m in concurrent_models
    ]
    sequential_models[0].save(folder)
    assert (
        (folder / "model.json").read_json()["training_partitions"] == num_partitions > 1
    )


def test_trains_on_high_cardinality_pitch_types_as_sparse_vectors(spark):
    df = spark.range(26_000).selectExpr(
        "id AS ball_id",
        "if(id % 2 = 0, 'Slider', string(id)) AS pitch_type",
        "if(id % 2 = 0, 'Out', 'Single') AS result",
    )
    stump_params = {"n_estimators": 1, "max_depth": 1, "max_features": None}
    with Split.of(df, KEY_COLUMNS).encoded() as encoded:
        vector = encoded.training.first().vector
        assert vector.size > 10_000 and len(vector.indices) == 1
        assert (
            encoded.accuracy(encoded.fit(families.RANDOM_FOREST.settings(stump_params)))
            == 1
        )


@pytest.mark.parametrize(
    ("pitch_types", "kind"), [(20, DenseVector), (200, SparseVector)]
)
def test_held_out_vectors_are_dense_unless_high_dimensional(spark, pitch_types, kind):
    df = spark.range(1000).selectExpr(
        "id ball_id", f"string(id % {pitch_types}) pitch_type", "string(id % 2) result"
    )
    with Split.of(df, KEY_COLUMNS).encoded() as encoded:
        test_vectors = [row.vector for row in encoded.test.collect()]
        expected_rows = encoded.preprocessor.with_vector(
            encoded.split.rows.where("is_test")
        ).collect()

    assert {type(vector) for vector in test_vectors} == {kind}
    assert sorted(list(vector.toArray()) for vector in test_vectors) == sorted(
        list(row.vector.toArray()) for row in expected_rows
    )


def test_label_count_is_limited_only_by_min_class_rows(spark):
    df = spark.range(5600).selectExpr(
        "id AS ball_id", "string(least(id div 5, 1100)) AS result"
    )

    assert len(Split.of(df, KEY_COLUMNS).labels) == 1101
    assert Split.of(df, KEY_COLUMNS, min_class_rows=6).labels == ("1100",)


def test_search_space_excludes_no_op_hyperparameters():
    for family in FAMILIES.values():
        notes = unhonoured(family.settings())
        no_op_params = [name for name, note in notes.items() if "no effect" in note]
        assert {*no_op_params, "min_samples_split", "grow_policy"}.isdisjoint(
            family.space
        )


def test_reports_unsupported_or_capped_settings():
    params = {
        "iterations": 300,
        "learning_rate": 7,
        "bootstrap_type": "Bernoulli",
        "colour": "red",
    }
    report = unhonoured(SMALL_BUDGET.limit(families.BOOSTED_BOOTSTRAP.settings(params)))

    assert report["n_estimators"] == "lowered from 300 to 3 by the size budget"
    assert set(report) == {
        "n_estimators",
        "max_depth",
        "learning_rate",
        "l2_leaf_reg",
        "grow_policy",
        "colour",
    }


def test_dichotomies_isolate_every_class_most_frequent_first():
    dichotomies = build_dichotomies([10, 900, 50, 40])
    assert [
        (sorted(dichotomy.no), sorted(dichotomy.yes)) for dichotomy in dichotomies
    ] == [
        ([1], [0, 2, 3]),
        ([0, 3], [2]),
        ([3], [0]),
    ]


@pytest.mark.parametrize("family", [families.RANDOM_FOREST, families.BOOSTED_DEPTHWISE])
def test_single_class_model_always_predicts_that_class(spark, family):
    df = build_processed_table(make_balls_df(spark, *[{"result": "Single"}] * 6))
    with Split.of(df, KEY_COLUMNS).encoded() as encoded:
        model = encoded.fit(TINY_BUDGET.limit(family.settings()))
    assert collect_sorted_values(model.score(df), "predicted") == ["Single"] * 6


def test_boosting_separates_two_minority_classes(spark):
    df = spark.range(1000).selectExpr(
        "id AS ball_id",
        "double(least(id div 20, 2)) AS px",
        "array('Double', 'Triple', 'Out')[int(least(id div 20, 2))] AS result",
    )
    settings = families.BOOSTED_BOOTSTRAP.settings({"n_estimators": 1, "max_depth": 2})
    with Split.of(df, KEY_COLUMNS).encoded() as imbalanced:
        assert imbalanced.accuracy(imbalanced.fit(settings)) == 1


def test_split_raises_when_all_classes_are_rare(spark):
    with pytest.raises(InsufficientTrainingDataError):
        Split.of(
            build_processed_table(make_balls_df(spark, {"result": "Single"})),
            KEY_COLUMNS,
        )
