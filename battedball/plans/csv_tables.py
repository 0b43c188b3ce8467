"""Export the clean and processed tables as CSV, and import processed tables for training."""

import re
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from battedball.domain import (
    CLEAN_SOURCE_COLUMNS,
    FLAG_COLUMNS,
    NUMERIC_FEATURES,
    PROCESSED_COLUMNS,
)
from battedball.functions.cells import parse_number
from battedball.operators.cleaning import clean, existing_columns
from battedball.operators.features import build_processed_table
from battedball.operators.seasons import recent_seasons, season_range
from battedball.plans.stored_balls import filter_as_of
from battedball.plans.workspace import Workspace
from battedball.session import (
    break_codegen_stage,
    repartition_small_input,
    run_concurrently,
)
from battedball.sources.catalog import LATEST, Catalog, new_version_location
from battedball.sources.exchange import read_csv, read_csv_as_text, write_counted_csv
from battedball.sources.files import Location
from battedball.sources.headers import to_display_headers
from battedball.streaming.pages import CurrentTable

ROW_KEY = ["row_id"]
# Lexicographically, "latest" sorts after every date.
_PROCESSED_NAME_PATTERN = re.compile(
    r"(processed_(?:latest|\d{4}-\d\d-\d\d))(?:\.csv)?"
)


class InvalidTableError(ValueError):
    """Raised when an imported table cannot be used for training."""


def publish_csv(balls: DataFrame, day: date, output_dir: Location) -> dict:
    """Publish the clean and processed tables as of ``day``, under that date and as latest.

    Returns the catalog entry, with each table's ``location`` and ``rows``. The processed table is
    derived from the clean one, so an untracked value in a nulled-out column does not drop its row.
    """
    season_label = season_range(recent_seasons(day))
    version_dir = new_version_location(output_dir / day)
    clean_df = clean(filter_as_of(balls, day)).select(
        "ball_id", *CLEAN_SOURCE_COLUMNS, "season"
    )
    clean_df = repartition_small_input(clean_df, "ball_id")

    def write_table(rows: DataFrame, name: str) -> dict:
        target, count = write_counted_csv(format_boolean_flags(rows), version_dir, name)
        return {
            "name": name,
            "location": target.uri,
            "rows": count,
            "schema": rows.schema.toDDL(),
        }

    tables = run_concurrently(
        output_dir.spark,
        lambda: write_table(
            to_display_headers(clean_df), f"clean_{season_label}_{day}"
        ),
        lambda: write_table(
            build_processed_table(break_codegen_stage(clean_df)).drop("season"),
            f"processed_{day}",
        ),
    )
    entry = {
        "season_range": season_label,
        **dict(zip(("clean", "processed"), tables, strict=True)),
    }
    Catalog(output_dir).publish(day, entry)
    return entry


def read_published_csv(
    catalog_dir: Location, dataset: str, name: date | str | None = None
) -> DataFrame:
    """Read a date's ``clean`` or ``processed`` table (default: latest) with its stored schema."""
    table = Catalog(catalog_dir).get(name)[dataset]
    return read_csv(Location(catalog_dir.spark, table["location"]), table["schema"])


def format_boolean_flags(rows: DataFrame) -> DataFrame:
    """Format flags as ``True`` and ``False``, which more tools parse as booleans than lowercase."""
    flags = existing_columns(rows, FLAG_COLUMNS)
    return rows.withColumns(
        {flag: F.initcap(F.col(flag).cast("string")) for flag in flags}
    )


def import_processed(source: Location, workspace: Workspace) -> str:
    """Publish an external processed table for the model jobs, and return its source name.

    ``source`` is a CSV or Parquet table, the output directory of ``stream-pages`` or
    ``publish_csv``, or a directory of CSV tables, where ``processed_latest`` takes precedence over
    the latest ``processed_<date>``. Only the ``result`` column is required. Every row is kept and
    assigned a surrogate key, even if it already has an id.
    """
    name, rows = _find_processed(source)
    if "result" not in rows.columns:
        raise InvalidTableError(f"{name} has no result column")
    string_df = rows.select(
        *(
            F.col(column).cast("string")
            for column in existing_columns(rows, PROCESSED_COLUMNS)
        )
    )
    typed_df = string_df.withColumns(
        {
            column: parse_number(column)
            for column in existing_columns(string_df, NUMERIC_FEATURES)
        }
        | {
            flag: F.col(flag).try_cast("boolean")
            for flag in existing_columns(string_df, FLAG_COLUMNS)
        }
        | {
            "row_id": F.monotonically_increasing_id(),
            "snapshot_date": F.lit(workspace.day),
        }
    )
    staged_table = workspace.imports.stage("processed", typed_df)
    workspace.imports.publish(
        workspace.day, staged_table, source_name=name, key=ROW_KEY
    )
    return name


def _find_processed(source: Location) -> tuple[str, DataFrame]:
    names = [name for name in source.children() if not name.startswith(("_", "."))]
    basename = source.uri.rstrip("/").rpartition("/")[2]
    if f"{LATEST}.json" in names:
        table = Catalog(source).get()["processed"]
        return table["name"], read_csv_as_text(
            Location(source.spark, table["location"])
        )
    if "seasons.json" in names:
        return basename, CurrentTable(source).read()
    if tables := [
        name
        for name in names
        if _PROCESSED_NAME_PATTERN.fullmatch(name) and name != basename
    ]:
        return _find_processed(source / max(tables))
    if any(name.endswith((".csv", ".csv.gz")) for name in names):
        return basename.removesuffix(".csv"), read_csv_as_text(source)
    if any(name.endswith(".parquet") or "=" in name for name in names):
        return basename, source.spark.read.parquet(source.uri)
    raise FileNotFoundError(f"no processed table in {source}")
