"""Train one shallow decision tree per player, all at once, using histogram aggregations.

One task per player would fail on skewed data, and one MLlib fit per player would not scale to many
players. Instead, each level of all trees takes a single pass: rows are counted by player, node,
feature value and outcome, and each node's best split is chosen from those counts. Rows are binned
and partitioned by player once, so that partial aggregation reduces them to counts before any
further shuffle. The models are stored as a table with one row per player.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from battedball.domain import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from battedball.functions.probabilities import argmax_class
from battedball.operators.joins import ROWS_PER_SALT, skew_safe_join
from battedball.operators.preprocessing import category
from battedball.operators.profiles import named_players
from battedball.operators.sampling import holdout_size, mark_holdout
from battedball.session import cached, checkpoint
from battedball.sources.files import Location

MIN_PLAYER_ROWS = 100
# Numeric features are split at these per-player quantiles; nulls are imputed with the median.
_QUANTILES = [step / 8 for step in range(1, 8)]
_MEDIAN_INDEX = _QUANTILES.index(0.5)
_SKETCH_SIZE = 200
_ROOT_NODE_ID = 1
_NODE_TYPE = "struct<counts:array<bigint>,feature:int,upper:double,category:string>"


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters of the per-player trees.

    A split must leave at least ``min_leaf_rows`` in each child and reduce the row-weighted Gini
    impurity by at least ``min_gain``.
    """

    depth: int = 3
    min_leaf_rows: int = 10
    min_gain: float = 3.0


def split_by_player(
    df: DataFrame, key_cols: Sequence[str], min_rows: int = MIN_PLAYER_ROWS
) -> DataFrame:
    """Keep players with at least ``min_rows`` rows and flag 20% of each one's as ``is_test``."""
    players_df = named_players(df)
    quotas_df = (
        players_df.groupBy("player")
        .agg(F.count("*").alias("group_rows"))
        .filter(F.col("group_rows") >= min_rows)
        .withColumn("test_rows", holdout_size(F.col("group_rows")))
    )
    return mark_holdout(players_df, key_cols, checkpoint(quotas_df), "player").drop(
        "group_rows", "test_rows"
    )


def fit(train_df: DataFrame, params: TreeParams | None = None) -> DataFrame:
    """Fit one decision tree per player, using only that player's rows.

    Each model row holds its ``labels``, the ``quantiles`` of each numeric feature and a ``nodes``
    map keyed by node ID, where node n has children 2n and 2n + 1. A row goes to the left child if
    its value for the node's ``feature`` is at most ``upper`` or equals ``category``.
    """
    params = params or TreeParams()
    labels = sorted(
        row.result for row in train_df.select("result").distinct().collect()
    )
    root_counts = F.array(*(F.count_if(F.col("result") == label) for label in labels))
    quantiles = (
        F.percentile_approx(name, _QUANTILES, _SKETCH_SIZE) for name in NUMERIC_FEATURES
    )
    models_df = checkpoint(
        train_df.groupBy("player").agg(
            F.lit(labels).cast("array<string>").alias("labels"),
            F.array(*quantiles).alias("quantiles"),
            F.create_map(F.lit(_ROOT_NODE_ID), _make_node(root_counts)).alias("nodes"),
        )
    )
    with cached(_bin_features(train_df, models_df)) as binned_df:
        class_counts = F.array(
            *(F.count_if(F.col("code") == code) for code in range(len(labels)))
        )
        for level in range(params.depth if len(labels) > 1 else 0):
            level_df = (
                skew_safe_join(
                    binned_df, models_df.select("player", "nodes"), ["player"]
                )
                if level
                else binned_df
            )
            histogram_df = (
                _explode_features(_route_to_nodes(level_df, level), level)
                .groupBy("player", "node", "feature", "upper", "category")
                .agg(class_counts.alias("counts"))
            )
            models_df = checkpoint(
                _apply_splits(
                    models_df, _find_best_splits(histogram_df, len(labels), params)
                )
            )
    return models_df


def score(df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Return the rows of players that have a model, with ``predicted`` and ``confidence``."""
    max_node_id = (
        models_df.agg(F.max(F.array_max(F.map_keys("nodes")))).first()[0]
        or _ROOT_NODE_ID
    )
    routed_df = _route_to_nodes(
        _with_feature_values(df, models_df), max_node_id.bit_length() - 1
    )
    counts = F.col("counts")
    return routed_df.withColumn(
        "counts", F.col("nodes")[F.col("node")]["counts"]
    ).select(
        *(name for name in df.columns if name not in FEATURES),
        F.col("labels")[argmax_class(counts)].alias("predicted"),
        (F.array_max(counts) / _total_count("counts")).alias("confidence"),
    )


def save(models_df: DataFrame, path: Location) -> None:
    """Write the models sorted by player, so that a filter on one player skips nearly every file."""
    models_df.orderBy("player").write.parquet(path.uri)


def load(path: Location, *players: str) -> DataFrame:
    """Load the saved models of the given players, or of all players if none are given."""
    models_df = path.spark.read.parquet(path.uri)
    return models_df.filter(F.col("player").isin(*players)) if players else models_df


def _make_node(counts: Column, *split_fields: Column) -> Column:
    """Build a node struct from class counts and, for non-leaves, feature, bound and category."""
    return F.struct(counts, *(split_fields or [F.lit(None)] * 3)).cast(_NODE_TYPE)


def _with_feature_values(df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Join each row to its player's model; add imputed ``numbers`` and categorical ``texts``."""
    numeric_values = (
        F.coalesce(name, F.col("quantiles")[index][_MEDIAN_INDEX])
        for index, name in enumerate(NUMERIC_FEATURES)
    )
    categorical_values = (category(df, name) for name in CATEGORICAL_FEATURES)
    feature_cols = {
        "numbers": F.array(*numeric_values),
        "texts": F.array(*categorical_values),
    }
    return skew_safe_join(df, models_df, ["player"]).withColumns(feature_cols)


def _bin_features(train_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Bin numeric features by quantile, encode the label as ``code`` and partition by player.

    Each value is replaced by its bin's upper bound. Split thresholds are quantiles, so binned and
    raw values are routed identically. Salting spreads skewed players over several tasks.
    """

    def bin_upper_bound(value: Column, quantiles: Column) -> Column:
        upper_bounds = (
            F.when(value <= quantiles[i], quantiles[i]) for i in range(len(_QUANTILES))
        )
        return F.coalesce(*upper_bounds, F.when(value.isNotNull(), math.inf))

    num_salts = F.ceil(_total_count("counts") / ROWS_PER_SALT)
    features_df = _with_feature_values(train_df, models_df).withColumn(
        "counts", F.col("nodes")[_ROOT_NODE_ID]["counts"]
    )
    binned_df = features_df.select(
        "player",
        (F.array_position("labels", F.col("result")) - 1).alias("code"),
        F.zip_with("numbers", "quantiles", bin_upper_bound).alias("numbers"),
        "texts",
        F.pmod(F.xxhash64("numbers", "texts"), num_salts).alias("salt"),
    )
    return (
        binned_df.repartition("player", "salt")
        .sortWithinPartitions("player")
        .drop("salt")
    )


def _route_to_nodes(df: DataFrame, depth: int) -> DataFrame:
    """Add ``node``, the ID that each row reaches after descending at most ``depth`` levels."""
    node_id, split = F.col("node"), F.col("_split")
    numeric_value, categorical_value = _get_feature_values(split["feature"])
    goes_left = F.coalesce(
        numeric_value <= split["upper"], categorical_value == split["category"]
    )
    child_id = F.when(goes_left, 2 * node_id).otherwise(2 * node_id + 1)
    next_node_id = F.when(split["feature"].isNotNull(), child_id).otherwise(node_id)
    df = df.withColumn("node", F.lit(_ROOT_NODE_ID))
    for _ in range(depth):
        df = df.withColumn("_split", F.col("nodes")[node_id]).withColumn(
            "node", next_node_id
        )
    return df


def _get_feature_values(feature_index: Column) -> tuple[Column, Column]:
    """Return the numeric and categorical values for a ``FEATURES`` index; one of them is null."""
    return F.get("numbers", feature_index), F.get(
        "texts", feature_index - len(NUMERIC_FEATURES)
    )


def _explode_features(routed_df: DataFrame, level: int) -> DataFrame:
    """Explode rows at ``level`` into one row per feature, with its ``category`` or ``upper`` bound.

    Rows in leaves at earlier levels are dropped, as those nodes are known to have no valid split.
    """
    numeric_value, categorical_value = _get_feature_values(F.col("feature"))
    feature_indices = F.when(
        F.col("node") >= _ROOT_NODE_ID << level, F.lit(list(range(len(FEATURES))))
    )
    exploded_df = routed_df.withColumn("feature", F.explode(feature_indices))
    return exploded_df.withColumns(
        {"upper": numeric_value, "category": categorical_value}
    )


def _find_best_splits(
    histogram_df: DataFrame, num_classes: int, params: TreeParams
) -> DataFrame:
    """Return the valid ``split`` with the highest Gini gain for each player and node, if any."""
    cumulative_window = Window.partitionBy("player", "node", "feature").orderBy("upper")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_counts(window: WindowSpec) -> Column:
        return F.array(
            *(F.sum(F.col("counts")[code]).over(window) for code in range(num_classes))
        )

    left_counts = F.when(F.isnull("category"), sum_counts(cumulative_window)).otherwise(
        F.col("counts")
    )
    candidates_df = (
        histogram_df.withColumns(
            {"low": left_counts, "parent": sum_counts(full_window)}
        )
        .withColumn(
            "high", F.zip_with("parent", "low", lambda parent, left: parent - left)
        )
        .withColumn("gain", _purity("low") + _purity("high") - _purity("parent"))
        .filter(
            F.least(_total_count("low"), _total_count("high")) >= params.min_leaf_rows
        )
    )
    split_struct = F.struct(
        "gain", "feature", "upper", "category", "parent", "low", "high"
    )
    best_splits_df = candidates_df.groupBy("player", "node").agg(
        F.max(split_struct).alias("split")
    )
    return best_splits_df.filter(F.col("split.gain") >= params.min_gain)


def _total_count(counts_col: str) -> Column:
    return F.aggregate(counts_col, F.lit(0.0), lambda acc, count: acc + count)


def _purity(counts_col: str) -> Column:
    """Return a node's row-weighted purity, ``row count * (1 - Gini impurity)``."""
    sum_of_squares = F.aggregate(
        counts_col, F.lit(0.0), lambda acc, count: acc + F.pow(count, 2)
    )
    return F.try_divide(sum_of_squares, _total_count(counts_col))


def _apply_splits(models_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Upsert each split node and its two children into the player's ``nodes`` map."""
    node_id, split = F.col("node"), F.col("split")
    split_node = _make_node(
        split["parent"], split["feature"], split["upper"], split["category"]
    )
    new_nodes = F.create_map(
        node_id,
        split_node,
        2 * node_id,
        _make_node(split["low"]),
        2 * node_id + 1,
        _make_node(split["high"]),
    )
    updates_df = splits_df.groupBy("player").agg(
        F.map_from_entries(F.flatten(F.collect_list(F.map_entries(new_nodes)))).alias(
            "added"
        )
    )
    merged_nodes = F.map_zip_with(
        "nodes", "added", lambda _, old, new: F.coalesce(new, old)
    )
    sorted_nodes = F.map_from_entries(
        F.sort_array(F.map_entries(F.coalesce(merged_nodes, "nodes")))
    )
    return (
        models_df.join(updates_df, "player", "left")
        .withColumn("nodes", sorted_nodes)
        .drop("added")
    )
