"""Jobs on the stored raw table: snapshots, CSV export/import and merging newly fetched data."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from battedball.domain import RAW_COLUMNS, DISPLAY_HEADERS, SEASON_HEADER
from battedball.functions.cells import quoted
from battedball.operators.features import build_processed_table
from battedball.operators.seasons import (
    in_seasons,
    newest_snapshot_date,
    recent_seasons,
    season_range,
)
from battedball.plans.workspace import Workspace
from battedball.session import repartition_small_input, run_concurrently
from battedball.sources.catalog import LATEST
from battedball.sources.exchange import read_csv, write_csv
from battedball.sources.files import Location
from battedball.sources.headers import from_display_headers, to_display_headers
from battedball.sources.html_pages import extract_tables, raw_rows
from battedball.sources.tables import (
    CELL_COLUMNS,
    read_parquet_or_empty,
    overwrite_partitions,
)

BALL_KEY = ["ball_id"]
_EXPORT_SCHEMA = ", ".join(
    [
        "ball_id BIGINT",
        *(f"{quoted(header)} STRING" for header in DISPLAY_HEADERS.values()),
        f"{SEASON_HEADER} BIGINT",
    ]
)
_MERGED_SCHEMA = (
    f"origin STRING, source_id BIGINT, row_no INT, season BIGINT, {CELL_COLUMNS}"
)


def filter_as_of(balls: DataFrame, as_of_date: date) -> DataFrame:
    """Filter to balls from recent seasons with ``landed_at`` on or before ``as_of_date``."""
    next_midnight = F.lit(as_of_date + timedelta(days=1)).cast("timestamp_ntz")
    return in_seasons(balls, recent_seasons(as_of_date)).filter(
        F.col("landed_at") < next_midnight
    )


def publish_snapshot(
    balls: DataFrame, snapshot_date: date, workspace: Workspace
) -> None:
    """Publish raw and processed snapshots of recent seasons as of the end of ``snapshot_date``."""
    raw_df = repartition_small_input(
        filter_as_of(balls, snapshot_date), "ball_id"
    ).withColumn("snapshot_date", F.lit(snapshot_date))
    snapshots = workspace.snapshots
    season_label = season_range(recent_seasons(snapshot_date))
    staged_tables = run_concurrently(
        workspace.spark,
        lambda: snapshots.stage("raw", raw_df, season_label),
        lambda: snapshots.stage("processed", build_processed_table(raw_df)),
    )
    snapshots.publish(
        snapshot_date, *staged_tables, season_range=season_label, key=BALL_KEY
    )


def publish_processed(
    balls: DataFrame, workspace: Workspace, keep: tuple[str, ...] = ()
) -> None:
    """Publish the processed table of all seasons for training, dated ``workspace.day``."""
    processed_df = build_processed_table(
        repartition_small_input(balls.drop("landed_at"), "ball_id"), keep
    )
    snapshot_df = processed_df.withColumn("snapshot_date", F.lit(workspace.day))
    staged_table = workspace.snapshots.stage("processed", snapshot_df)
    workspace.snapshots.publish(workspace.day, staged_table, key=BALL_KEY)


def snapshot_inventory(workspace: Workspace) -> DataFrame:
    """Return row counts and ID ranges of the stored table's snapshots, per dataset and season."""
    snapshots = workspace.snapshots
    snapshot_names = [*map(str, snapshots.catalog.dates()), LATEST]
    entries = {
        name: entry
        for name in snapshot_names
        if (entry := snapshots.catalog.find(name))
    }
    snapshot_dfs = [
        snapshots.read_entry(dataset, entry).select(
            F.lit(dataset).alias("dataset"),
            F.lit(name).alias("snapshot_name"),
            "season",
            F.lit(entry.get("season_range")).alias("season_range"),
            "ball_id",
        )
        for name, entry in entries.items()
        if entry["key"] == BALL_KEY
        for dataset in entry["tables"]
    ]
    if not snapshot_dfs:
        raise FileNotFoundError(f"nothing is published in {snapshots.catalog.root}")
    return (
        reduce(DataFrame.unionByName, snapshot_dfs)
        .groupBy("dataset", "snapshot_name", "season", "season_range")
        .agg(
            F.count("*").alias("row_count"),
            F.min("ball_id").alias("min_ball_id"),
            F.max("ball_id").alias("max_ball_id"),
        )
    )


def export_csv(balls: DataFrame, output_dir: Location, name: str = "plays") -> Location:
    """Write the balls to CSV with display headers, overwriting any export of the same name."""
    df = repartition_small_input(balls, "ball_id").selectExpr(
        "ball_id", *RAW_COLUMNS, "season"
    )
    return write_csv(to_display_headers(df), output_dir, name)


def read_export(export_path: Location) -> DataFrame:
    """Read the output of ``export_csv``. Strings round-trip, except that empty ones become null."""
    df = from_display_headers(read_csv(export_path, _EXPORT_SCHEMA))
    return df.selectExpr("ball_id", "season", *RAW_COLUMNS)


def init_merged_table(balls: DataFrame, workspace: Workspace) -> None:
    """Initialize the merge target from ``balls``, partitioned by season, unless already done."""
    init_marker = workspace.merged_balls / "_started.json"
    if not init_marker.exists():
        key_exprs = ["'stored' AS origin", "ball_id AS source_id", "0 AS row_no"]
        df = repartition_small_input(balls, "ball_id").selectExpr(
            *key_exprs, "season", *RAW_COLUMNS
        )
        overwrite_partitions(df, workspace.merged_balls, "season")
        init_marker.write_json({"date": workspace.day})


def merge_latest_fetch(pages: DataFrame, workspace: Workspace) -> None:
    """Overwrite season partitions that have rows in the latest fetch, without reading the rest."""
    latest_pages = pages.filter(
        F.col("snapshot_date") == F.lit(newest_snapshot_date(pages))
    )
    key_exprs = ["'page' AS origin", "page_id AS source_id", "row_no"]
    page_tables = extract_tables(repartition_small_input(latest_pages, "page_id"))
    df = raw_rows(page_tables).selectExpr(*key_exprs, "season", *RAW_COLUMNS)
    overwrite_partitions(df, workspace.merged_balls, "season")


def read_merged_table(workspace: Workspace) -> DataFrame:
    """Read the merged table, where ``origin`` distinguishes stored rows from fetched rows."""
    return read_parquet_or_empty(workspace.merged_balls, _MERGED_SCHEMA)
