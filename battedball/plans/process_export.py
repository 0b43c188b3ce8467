"""Build and publish a processed table from the latest raw CSV export."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from battedball.operators.features import build_processed_table
from battedball.plans.workspace import ERROR, SUCCESS, Workspace
from battedball.session import cached, run_concurrently
from battedball.sources import csv_files

log = logging.getLogger(__name__)

RECORD_KEY = ["file_id", "row_no"]


@dataclass(frozen=True)
class ProcessStatus:
    """Result of processing an export: its name and date, row counts and output location."""

    status: str
    message: str
    export_name: str | None = None
    export_date: date | None = None
    rows_in: int = 0
    rows_malformed: int = 0
    rows_out: int = 0
    processed_location: str | None = None


def process_latest_export(files_df: DataFrame, workspace: Workspace) -> ProcessStatus:
    """Publish the latest export's processed table under the export's date and as latest.

    Malformed records are published alongside it, as the ``malformed`` table of the workspace's
    imports.
    """
    latest_export, export_df = csv_files.find_latest_export(files_df)
    if latest_export is None:
        return ProcessStatus(ERROR, csv_files.NO_EXPORT_MESSAGE)

    name = latest_export.export_name
    day = latest_export.effective_at.date()
    with cached(csv_files.read_records(export_df.drop("modified_at"))) as records_df:
        processed_df = build_processed_table(
            csv_files.filter_well_formed(records_df)
        ).withColumn("snapshot_date", F.lit(day))
        processed_table = workspace.imports.stage(
            "processed", processed_df.drop("export_name")
        )
        malformed_df = csv_files.filter_malformed(records_df).withColumn(
            "snapshot_date", F.lit(day)
        )
        (rows_in, rows_malformed), rows_out, malformed_table = run_concurrently(
            workspace.spark,
            records_df.agg(F.count("*"), F.count_if("malformed")).first,
            processed_table.rows.count,
            lambda: workspace.imports.stage("malformed", malformed_df),
        )
    workspace.imports.publish(
        day, processed_table, malformed_table, export_name=name, key=RECORD_KEY
    )
    log.info(
        "%s: %d rows in, %d malformed, %d out", name, rows_in, rows_malformed, rows_out
    )
    return ProcessStatus(
        SUCCESS,
        "processed table published",
        export_name=name,
        export_date=day,
        rows_in=rows_in,
        rows_malformed=rows_malformed,
        rows_out=rows_out,
        processed_location=processed_table.folder_of(day).uri,
    )
