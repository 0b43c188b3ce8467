"""Streaming aggregations that monitor incoming batted balls and served predictions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from battedball.operators.features import build_processed_table
from battedball.session import checkpoint, run_concurrently
from battedball.sources.files import Location
from battedball.sources.tables import read_parquet_or_empty, overwrite_partitions
from battedball.streaming.batch_log import BatchLog
from battedball.streaming.landing import for_each_batch

_COUNTS_SCHEMA = (
    "season BIGINT, outcome STRING, row_count BIGINT, mean_bat_speed DOUBLE, "
    "mean_swing_length DOUBLE, last_landed_at TIMESTAMP_NTZ"
)
_COUNT_COLUMNS = ("prediction_count", "judged_count", "correct_count")
_WEEK_SCHEMA = f"run_id BIGINT, week_start DATE, {', '.join(f'{n} BIGINT' for n in _COUNT_COLUMNS)}"


@dataclass(frozen=True)
class OutcomeCounts:
    """Row counts and mean swing metrics per season and outcome. No other state is stored."""

    folder: Location

    def start(
        self, balls_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Aggregate raw batted balls every ``trigger_interval``, or until caught up if unset."""
        counts_df = (
            build_processed_table(balls_df)
            .groupBy("season", F.col("result").alias("outcome"))
            .agg(
                F.count("*").alias("row_count"),
                F.avg("bat_speed").alias("mean_bat_speed"),
                F.avg("swing_length").alias("mean_swing_length"),
                F.max("landed_at").alias("last_landed_at"),
            )
        )

        def write_counts(all_counts_df: DataFrame, _batch_id: int) -> None:
            overwrite_partitions(all_counts_df, self.folder / "counts", "season")

        return for_each_batch(
            counts_df,
            write_counts,
            self.folder,
            trigger_interval,
            output_mode="complete",
        )

    def read(self) -> DataFrame:
        return read_parquet_or_empty(self.folder / "counts", _COUNTS_SCHEMA)


@dataclass(frozen=True)
class WeeklyAccuracy:
    """Weekly accuracy per run. Late predictions update their week, no matter how late they are.

    Each micro-batch logs its new IDs and partial counts. Weeks are partitioned by the month they
    start in, and the partitions a batch affects are re-aggregated from the partial counts.
    """

    folder: Location

    def start(
        self, log_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Aggregate logged predictions every ``trigger_interval``, or until caught up if unset."""
        week_start = F.trunc(F.col("scored_at").cast("date"), "week")
        predictions_df = log_df.select(
            "prediction_id",
            "run_id",
            week_start.alias("week_start"),
            (F.col("true_code") == F.col("predicted_code")).alias("is_correct"),
            F.trunc(week_start, "month").alias("month"),
        )
        return for_each_batch(
            predictions_df, self._update, self.folder, trigger_interval
        )

    def read(self) -> DataFrame:
        return read_parquet_or_empty(
            self.folder / "accuracy", f"{_WEEK_SCHEMA}, accuracy DOUBLE"
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        id_log = BatchLog(
            self.folder / "ids", "prediction_id BIGINT, month DATE", ("month",)
        )
        counts_log = BatchLog(
            self.folder / "tallies", f"{_WEEK_SCHEMA}, month DATE", ("month",)
        )
        group_keys = ("run_id", "week_start", "month")
        unseen_df, months = id_log.unseen(batch_df, "prediction_id", batch_id)
        new_df = checkpoint(unseen_df.distinct())
        batch_counts_df = new_df.groupBy(*group_keys).agg(
            F.count("*").alias("prediction_count"),
            F.count("is_correct").alias("judged_count"),
            F.count_if("is_correct").alias("correct_count"),
        )
        _, changed_months = run_concurrently(
            self.folder.spark,
            lambda: id_log.append(new_df, batch_id, months),
            lambda: counts_log.append(batch_counts_df, batch_id, months),
        )
        weekly_df = (
            counts_log.read(changed_months)
            .groupBy(*group_keys)
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
            .withColumn("accuracy", F.try_divide("correct_count", "judged_count"))
        )
        overwrite_partitions(weekly_df, self.folder / "accuracy", "month")
