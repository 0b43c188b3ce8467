"""Build and publish the raw and clean tables from the latest snapshot of result pages."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from battedball.operators.cleaning import profile_blanks, clean, column_report
from battedball.operators.seasons import newest_snapshot_date, season_range
from battedball.plans.page_load import NO_GOOD_PAGE, load_pages
from battedball.plans.workspace import ERROR, SUCCESS, Workspace
from battedball.session import materialize, run_concurrently
from battedball.sources.html_pages import wanted_or_misfiled


@dataclass(frozen=True)
class ScrapeStatus:
    """Result of a scrape: whether it produced any rows, and where its tables were published."""

    status: str
    message: str
    snapshot_date: date | None
    raw_location: str | None = None
    clean_location: str | None = None


def scrape_and_clean(
    pages_df: DataFrame, seasons: Sequence[int], workspace: Workspace
) -> ScrapeStatus:
    """Publish the given seasons of the latest snapshot, skipping seasons with no valid page."""
    day = newest_snapshot_date(pages_df)
    season_label = season_range(seasons)
    is_requested = (F.col("snapshot_date") == F.lit(day)) & F.col("season").isin(
        *seasons
    )
    snapshot_df = wanted_or_misfiled(pages_df, is_requested, day or workspace.day)
    page_load = load_pages(snapshot_df, workspace.scrapes, season_label)
    if not page_load.has_rows:
        page_load.publish_rejects()
        return ScrapeStatus(ERROR, NO_GOOD_PAGE, day)

    profile_df = materialize(profile_blanks(page_load.raw.rows, ["season"]))
    clean_table = workspace.scrapes.stage(
        "clean", clean(page_load.raw.rows, profile_df), season_label
    )
    result_counts_df = (
        clean_table.rows.dropna(subset="result").groupBy("result").count()
    )
    run_concurrently(
        workspace.spark,
        lambda: workspace.reports.write(
            "missing_values", column_report(profile_df), day
        ),
        lambda: workspace.reports.write("result_counts", result_counts_df, day),
    )
    workspace.scrapes.publish(
        day, page_load.raw, clean_table, season_range=season_label
    )
    page_load.publish_rejects()
    locations = (table.folder_of(day).uri for table in (page_load.raw, clean_table))
    return ScrapeStatus(SUCCESS, "raw and clean tables published", day, *locations)
