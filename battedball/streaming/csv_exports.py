"""Streaming ingestion of raw CSV exports into processed rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from battedball.operators.features import build_processed_table
from battedball.session import cached
from battedball.sources import csv_files
from battedball.sources.files import Location
from battedball.sources.tables import PROCESSED_SCHEMA
from battedball.streaming.batch_log import BatchLog
from battedball.streaming.landing import for_each_batch

_RECORD_COLUMNS = "file_id BIGINT, row_no INT, export_name STRING"


@dataclass(frozen=True)
class ProcessedRecords:
    """Valid records from all exports, with malformed records quarantined in a separate table."""

    folder: Location

    def start(
        self, files_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process a stream of CSV files every ``trigger_interval``, or until caught up if unset."""
        exports_df = csv_files.filter_raw_exports(files_df).drop("modified_at")
        return for_each_batch(exports_df, self._process, self.folder, trigger_interval)

    def read(self) -> DataFrame:
        return self._processed.read().drop("batch_id")

    def read_malformed(self) -> DataFrame:
        return self._malformed.read().drop("batch_id")

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(csv_files.read_records(batch_df)) as records_df:
            self._processed.append(
                build_processed_table(csv_files.filter_well_formed(records_df)),
                batch_id,
            )
            self._malformed.append(csv_files.filter_malformed(records_df), batch_id)

    @property
    def _processed(self) -> BatchLog:
        schema = f"{_RECORD_COLUMNS}, season BIGINT, {PROCESSED_SCHEMA}"
        return BatchLog(self.folder / "processed", schema)

    @property
    def _malformed(self) -> BatchLog:
        return BatchLog(self.folder / "malformed", f"{_RECORD_COLUMNS}, record STRING")
