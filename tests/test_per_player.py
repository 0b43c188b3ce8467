import pytest
from pyspark.sql import functions as F

from battedball.models import per_player
from battedball.operators import joins
from battedball.operators.features import build_processed_table
from tests.builders import (
    make_balls_df,
    make_learnable_cells,
    collect_sorted_rows,
    collect_sorted_values,
)

SWAPPED_RESULTS = {"Home Run": "Field Out", "Field Out": "Home Run", "Single": "Single"}


@pytest.fixture(scope="module")
def rows(spark):
    """Return a train/test split of three players with different labelling rules.

    The input also includes players who are ineligible for a model.
    """
    cells = list(make_learnable_cells(301))
    labelled_by_pitch = [
        c | {"result": "Single" if c["pitch_type"] else "Double"} for c in cells[:100]
    ]
    records_by_player = {
        "Ames": cells,
        "Bloom": [c | {"result": SWAPPED_RESULTS[c["result"]]} for c in cells],
        "Cruz": labelled_by_pitch,
        "Too Few": cells[:99],
        "--": cells,
        " ": cells,
    }
    raw_df = make_balls_df(
        spark,
        *(
            c | {"player": name}
            for name, records in records_by_player.items()
            for c in records
        )
    )
    return per_player.split_by_player(
        build_processed_table(raw_df, keep=("player",)), ["ball_id"]
    )


@pytest.fixture(scope="module")
def models(rows):
    return per_player.fit(rows.filter("NOT is_test"))


def compute_test_accuracy_by_player(split_df, models_df):
    scored_df = per_player.score(split_df.filter("is_test"), models_df)
    return dict(
        collect_sorted_rows(
            scored_df.groupBy("player").agg(F.expr("avg(int(predicted = result))"))
        )
    )


def test_holds_out_one_fifth_of_rows_per_player(rows):
    test_counts_df = rows.filter("is_test").groupBy("player").count()
    assert collect_sorted_rows(test_counts_df) == [
        ("Ames", 61),
        ("Bloom", 61),
        ("Cruz", 20),
    ]


def test_models_learn_player_specific_rules(rows, models):
    accuracy = compute_test_accuracy_by_player(rows, models)
    assert min(accuracy["Ames"], accuracy["Bloom"]) > 0.8
    assert accuracy["Cruz"] == 1


def test_node_counts_equal_sum_of_child_counts(models):
    for model in models.collect():
        for node_id, node in model.nodes.items():
            if node.feature is not None:
                left, right = (
                    model.nodes[2 * node_id].counts,
                    model.nodes[2 * node_id + 1].counts,
                )
                assert node.counts == [a + b for a, b in zip(left, right, strict=True)]


def test_loads_saved_model_by_player(rows, models, folder):
    per_player.save(models, folder / "models")
    scored_df = per_player.score(rows, per_player.load(folder / "models", "Cruz"))
    assert set(collect_sorted_values(scored_df, "predicted")) == {
        "Single",
        "Extra-Base Hit",
    }


def test_scoring_stays_accurate_when_models_exceed_broadcast_limit(rows, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    accuracy = compute_test_accuracy_by_player(
        rows, per_player.fit(rows.filter("NOT is_test"))
    )
    assert len(accuracy) == 3 and min(accuracy.values()) > 0.8


def test_empty_training_set_produces_no_models(rows):
    assert per_player.score(rows, per_player.fit(rows.limit(0))).isEmpty()


def test_binned_rows_are_partitioned_by_player(rows, models):
    binned_df = per_player._bin_features(rows.repartition(5), models)
    player_partitions_df = binned_df.select("player", F.spark_partition_id()).distinct()

    assert collect_sorted_values(player_partitions_df, "player") == [
        "Ames",
        "Bloom",
        "Cruz",
    ]
    assert binned_df.count() == rows.count()
