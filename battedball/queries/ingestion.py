"""Ingestion and export queries: result pages, CSV files, snapshots and their publishing jobs."""

from dataclasses import asdict
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from battedball.domain import RAW_COLUMNS, CLEAN_SOURCE_COLUMNS
from battedball.operators.seasons import snapshot_dates
from battedball.plans import stored_balls
from battedball.plans.csv_tables import publish_csv, read_published_csv
from battedball.plans.page_load import load_pages, quarantined_pages
from battedball.plans.process_export import process_latest_export
from battedball.plans.refresh import STATUS_SCHEMA, refresh
from battedball.plans.scrape import scrape_and_clean
from battedball.plans.workspace import SUCCESS, Workspace
from battedball.queries.inputs import load_page_tables, load_raw_balls
from battedball.session import parallel_map
from battedball.sources import csv_files, html_pages
from battedball.sources.catalog import LATEST
from battedball.sources.tables import (
    PROCESSED_SCHEMA,
    read_table,
    create_local_dataframe,
)

SCRAPED_SEASONS = (2023, 2024, 2025)
# End-of-season refresh dates for two seasons; the second repeats to simulate a corrected republish.
SNAPSHOT_DAYS = (date(2024, 10, 2), date(2025, 10, 1), date(2025, 10, 1))


def _union_tables(
    spark: SparkSession, tables: list[DataFrame], schema: str
) -> DataFrame:
    """Union ``tables`` on the columns in ``schema``; an empty list gives an empty DataFrame."""
    empty_df = create_local_dataframe(spark, [], schema)
    return reduce(
        DataFrame.union,
        (table.selectExpr(*empty_df.columns) for table in tables),
        empty_df,
    )


def html_table_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the headers and cell text from the results table of each fetched page."""
    df = html_pages.table_rows(load_page_tables(spark, data_dir))
    return df.select("page_id", "row_no", "headers", "cells")


def table_row_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each extracted row with its page's headers and return the repair status."""
    df = html_pages.repair_rows(load_page_tables(spark, data_dir))
    return df.select(
        "page_id", "row_no", "header_count", "cell_count", "verdict", "cells"
    )


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pages and return the quarantined ones with their rejection reason."""
    workspace = Workspace.scratch(spark)
    load_pages(
        read_table(spark, data_dir, "result_pages"), workspace.scrapes
    ).publish_rejects()
    return quarantined_pages(workspace.scrapes)


def union_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the tables of all pages and seasons into one raw table, matching columns by header."""
    return html_pages.raw_rows(load_page_tables(spark, data_dir))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all CSV files into a common schema, using each file's own header."""
    files = read_table(spark, data_dir, "csv_files")
    return csv_files.read_records(files.select("file_id", "csv_text")).drop("record")


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per export, exposing numeric columns that contain non-numeric values."""
    files = read_table(spark, data_dir, "csv_files")
    return csv_files.infer_types(
        csv_files.filter_well_formed(csv_files.read_records(files))
    )


def latest_snapshot_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw exports with their dates and flag the latest."""
    return csv_files.rank_exports(read_table(spark, data_dir, "csv_files"))


def latest_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the well-formed records of the latest raw export without parsing any other export."""
    _, latest_export = csv_files.find_latest_export(
        read_table(spark, data_dir, "csv_files")
    )
    records = csv_files.filter_well_formed(csv_files.read_records(latest_export))
    return records.selectExpr(
        "file_id", "row_no", "export_name", "season", *RAW_COLUMNS
    )


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw table as CSV with display headers and read it back."""
    export_path = stored_balls.export_csv(
        load_raw_balls(spark, data_dir), Workspace.scratch(spark).root
    )
    return stored_balls.read_export(export_path)


def snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish snapshots for ``SNAPSHOT_DAYS`` and summarize each date and ``LATEST``."""
    workspace = Workspace.scratch(spark)
    balls = read_table(spark, data_dir, "balls_in_play")
    for snapshot_date in SNAPSHOT_DAYS:
        stored_balls.publish_snapshot(balls, snapshot_date, workspace)
    return stored_balls.snapshot_inventory(workspace)


def publish_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish clean and processed CSV for ``SNAPSHOT_DAYS``; read back each date and ``LATEST``."""
    output_dir = Workspace.scratch(spark).root
    balls = read_table(spark, data_dir, "balls_in_play")
    for snapshot_date in SNAPSHOT_DAYS:
        publish_csv(balls, snapshot_date, output_dir)

    def read_snapshot(name: str) -> DataFrame:
        clean_count = F.lit(read_published_csv(output_dir, "clean", name).count()).cast(
            "bigint"
        )
        processed_df = read_published_csv(output_dir, "processed", name)
        return processed_df.select(
            F.lit(name).alias("snapshot_name"), "*", clean_count.alias("clean_rows")
        )

    snapshot_names = [*map(str, sorted(set(SNAPSHOT_DAYS))), LATEST]
    return reduce(DataFrame.union, parallel_map(spark, read_snapshot, snapshot_names))


def season_replace_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored raw table after overwriting the season partitions in the latest fetch."""
    workspace = Workspace.scratch(spark)
    stored_balls.init_merged_table(load_raw_balls(spark, data_dir), workspace)
    stored_balls.merge_latest_fetch(
        read_table(spark, data_dir, "result_pages"), workspace
    )
    return stored_balls.read_merged_table(workspace)


def scrape_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish raw and clean tables from the latest fetch and return the clean one."""
    workspace = Workspace.scratch(spark)
    pages = read_table(spark, data_dir, "result_pages")
    result = scrape_and_clean(pages, SCRAPED_SEASONS, workspace)
    published_dfs = (
        [workspace.scrapes.read("clean", LATEST)] if result.status == SUCCESS else []
    )
    cell_schema = ", ".join(f"{col_name} STRING" for col_name in CLEAN_SOURCE_COLUMNS)
    return _union_tables(
        spark,
        published_dfs,
        f"page_id BIGINT, row_no INT, season BIGINT, {cell_schema}",
    )


def process_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the processed table of the latest CSV export and return it."""
    workspace = Workspace.scratch(spark)
    result = process_latest_export(read_table(spark, data_dir, "csv_files"), workspace)
    published_dfs = (
        [workspace.imports.read("processed", LATEST)]
        if result.status == SUCCESS
        else []
    )
    schema = f"file_id BIGINT, row_no INT, snapshot_date DATE, {PROCESSED_SCHEMA}"
    return _union_tables(spark, published_dfs, schema).withColumnRenamed(
        "snapshot_date", "export_date"
    )


def weekly_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh for every snapshot date and return all published processed tables."""
    workspace = Workspace.scratch(spark)
    pages = read_table(spark, data_dir, "result_pages")
    refresh(pages, snapshot_dates(pages), workspace)
    snapshots = workspace.snapshots
    latest_entry = snapshots.catalog.find(LATEST)
    published_dfs = [
        snapshots.read_entry("processed", entry).withColumn(
            "is_latest", F.lit(entry == latest_entry)
        )
        for entry in map(snapshots.catalog.find, snapshots.catalog.dates())
    ]
    key_schema = "page_id BIGINT, row_no INT, snapshot_date DATE, season BIGINT"
    return _union_tables(
        spark, published_dfs, f"{key_schema}, {PROCESSED_SCHEMA}, is_latest BOOLEAN"
    )


def refresh_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh for every snapshot date and return the statuses reported to a scheduler."""
    pages = read_table(spark, data_dir, "result_pages")
    statuses = refresh(pages, snapshot_dates(pages), Workspace.scratch(spark))
    return create_local_dataframe(spark, map(asdict, statuses), STATUS_SCHEMA)
