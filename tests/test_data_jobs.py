from dataclasses import replace
from datetime import date

from pyspark.sql import functions as F
from battedball.plans.process_export import process_latest_export
from battedball.plans.scrape import scrape_and_clean
from tests.builders import (
    SNAPSHOT_DATE,
    make_csv_file,
    make_html,
    make_page,
    make_pages_df,
    collect_sorted_rows,
    table,
    collect_sorted_values,
)

LAST_WEEK = date(2025, 9, 24)
TWO_ROW_HTML = make_html([["Single", "70", "40"], ["Double", "--", ""]])


def make_pages_failing_on(snapshot_date, pages_df):
    """Return the pages with an html column that raises when evaluated for the given snapshot date."""
    error_expr = F.when(
        F.col("snapshot_date") == snapshot_date, F.raise_error("the disk is gone")
    )
    return pages_df.repartition(2).withColumn(
        "html", error_expr.otherwise(F.col("html"))
    )


def test_scrape_does_not_fall_back_to_older_fetch_for_failed_season(spark, workspace):
    pages_df = make_pages_df(
        spark,
        make_page(1, TWO_ROW_HTML, LAST_WEEK, season=2024),
        make_page(2, None, season=2024),
        make_page(3, TWO_ROW_HTML),
    )
    assert scrape_and_clean(pages_df, [2024], workspace).status == "error"
    assert workspace.scrapes.catalog.dates() == []

    status = scrape_and_clean(pages_df, [2024, 2025], workspace)
    clean_df = workspace.scrapes.read("clean")
    missing_values_df = workspace.reports.read_newest("missing_values")
    verdicts = dict(collect_sorted_rows(missing_values_df, "column_name", "verdict"))

    assert (
        "2024-2025" in status.clean_location
        and str(SNAPSHOT_DATE) in status.clean_location
    )
    assert collect_sorted_rows(clean_df, "page_id", "arm_angle") == [
        (3, "40"),
        (3, None),
    ]
    assert (verdicts["arm_angle"], verdicts["notes"]) == ("kept", "empty")
    assert collect_sorted_rows(workspace.reports.read_newest("result_counts")) == [
        ("Double", 1),
        ("Single", 1),
    ]


def test_only_latest_export_is_processed(spark, workspace):
    files = [
        make_csv_file(1, "Result,Bat Speed\nSingle,70\nDouble,--\nOut,1,2\n"),
        make_csv_file(2, "Bat Speed,Result\n71,Triple\n"),
        make_csv_file(3, "Result\nHome Run\n", "plays_2025-08-01.csv"),
    ]
    process_latest_export(table(spark, "csv_files", files), workspace)
    status = process_latest_export(table(spark, "csv_files", files), workspace)
    processed_df, key_columns = workspace.processed()

    assert (status.rows_in, status.rows_malformed, status.rows_out) == (4, 1, 2)
    assert workspace.imports.catalog.dates() == [date(2025, 9, 1)]
    assert collect_sorted_rows(processed_df, *key_columns, "bat_speed") == [
        (1, 1, 70.0),
        (2, 1, 71.0),
    ]
    assert collect_sorted_values(workspace.imports.read("malformed"), "row_no") == [3]


def test_reports_error_when_no_export_matches(spark, workspace):
    unmatched_df = table(
        spark, "csv_files", [make_csv_file(1, "Result\nSingle\n", "scratch.csv")]
    )

    assert process_latest_export(unmatched_df, workspace).status == "error"
    assert workspace.imports.catalog.dates() == []
