"""Running sums and ranks that scale to groups too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from battedball.session import checkpoint

MAX_WINDOW_ROWS = 1_000_000


def running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` for each measure, grouped by ``group_cols``.

    The running sum includes the current row, so a measure of 1 gives a rank. ``order_cols`` must
    be unique within a group. Group sizes are computed first, so ``rows`` should be cheap to read
    twice. If any group exceeds ``MAX_WINDOW_ROWS``, rows are range partitioned and summed per range.
    """
    if rows.isLocal():
        return _running_totals_by_window(
            rows.coalesce(1), group_cols, order_cols, measures
        )
    if (
        rows.groupBy(*group_cols)
        .count()
        .filter(F.col("count") > MAX_WINDOW_ROWS)
        .isEmpty()
    ):
        return _running_totals_by_window(rows, group_cols, order_cols, measures)
    return _running_totals_by_range(rows, group_cols, order_cols, measures)


def _running_totals_by_window(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    frames = {
        "running": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return rows.withColumns(
        {
            f"{prefix}_{name}": F.sum(measure).over(frame)
            for name, measure in measures.items()
            for prefix, frame in frames.items()
        }
    )


def _running_totals_by_range(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Sum within evenly sized range partitions, then add the totals of the group's preceding ranges."""
    # Range bounds are sampled; checkpoint to keep them stable for both consumers and for retries.
    partitioned_df = checkpoint(
        rows.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", F.struct(*group_cols, F.spark_partition_id().alias("_number"))
        )
    )
    range_sums = partitioned_df.groupBy("_range").agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    window = Window.partitionBy(*(F.col("_range")[key] for key in group_cols)).orderBy(
        "_range._number"
    )
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = range_sums.select(
        "_range",
        F.struct(
            *(F.sum(name).over(preceding_frame).alias(name) for name in measures)
        ).alias("_earlier"),
        F.struct(
            *(F.sum(name).over(full_frame).alias(name) for name in measures)
        ).alias("_whole"),
    )
    partial_df = _running_totals_by_window(
        partitioned_df.join(offsets, "_range"), ["_range"], order_cols, measures
    )
    adjusted_sums = {}
    for name in measures:
        partial_sum = F.col(f"running_{name}")
        offset = F.col("_earlier")[name]
        adjusted_sums[f"running_{name}"] = F.coalesce(
            offset + partial_sum, offset, partial_sum
        )
        adjusted_sums[f"total_{name}"] = F.col("_whole")[name]
    return partial_df.withColumns(adjusted_sums).drop("_range", "_earlier", "_whole")
