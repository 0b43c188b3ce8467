"""The shared output directory through which jobs pass results to downstream jobs."""

from contextlib import suppress
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from battedball.domain import MIN_CLASS_ROWS
from battedball.models.training import Split
from battedball.session import new_scratch_folder
from battedball.sources.catalog import LATEST, Catalog, today
from battedball.sources.exchange import ReportStore
from battedball.sources.files import Location, read_text_files
from battedball.sources.snapshots import Snapshots

SUCCESS = "success"
ERROR = "error"


@dataclass(frozen=True)
class Workspace:
    """An output directory and the run date (``day``) under which reports and models are saved.

    Models are trained on the latest processed table, unless ``snapshot`` pins a specific date.
    Outcomes with fewer than ``min_class_rows`` rows are excluded from training.
    """

    root: Location
    day: date = field(default_factory=today)
    snapshot: date | None = None
    min_class_rows: int = MIN_CLASS_ROWS

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the cluster's shared scratch directory."""
        return cls(Location(spark, new_scratch_folder(spark, "workspace")))

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    @property
    def snapshots(self) -> Snapshots:
        """Processed tables used for training, along with their raw source tables."""
        return Snapshots(Catalog(self.root / "snapshots"))

    @property
    def imports(self) -> Snapshots:
        """Processed tables from CSV exports or supplied by the user, also used for training."""
        return Snapshots(Catalog(self.root / "imports"))

    @property
    def scrapes(self) -> Snapshots:
        """Raw and clean tables."""
        return Snapshots(Catalog(self.root / "scrapes"))

    @property
    def merged_balls(self) -> Location:
        """The workspace's own copy of the raw table, into which new fetches are merged."""
        return self.root / "merged_balls"

    @property
    def reports(self) -> ReportStore:
        return ReportStore(self.root / "reports")

    @property
    def artifacts(self) -> Location:
        """The directory of JSON artifacts that tuning and analysis write for final training."""
        return self.root / "artifacts"

    @property
    def predictions(self) -> Catalog:
        return Catalog(self.root / "predictions")

    def stream(self, name: str) -> Location:
        """Return the directory for a streaming job's tables and checkpoints."""
        return self.root / "streams" / name

    def models(self, stage: str) -> Catalog:
        """Return the catalog of models published by a stage, such as ``tuned`` or ``final``."""
        return Catalog(self.root / "models" / stage)

    def report(self, name: str, df: DataFrame) -> Location:
        """Write a CSV report under this workspace's run date."""
        return self.reports.write(name, df, self.day)

    def processed(self) -> tuple[DataFrame, list[str]]:
        """Return the processed table to train on and its key columns.

        If both a snapshot and an import exist, use the later date, breaking ties by publish time.
        """
        entries = []
        for source in (self.snapshots, self.imports):
            with suppress(FileNotFoundError):
                entries.append(source.catalog.get(self.snapshot))
        if not entries:
            snapshot_name = self.snapshot or LATEST
            raise FileNotFoundError(
                f"no processed table is published in {self.root} as {snapshot_name}"
            )
        latest_entry = max(
            entries, key=lambda entry: (entry["date"], entry.get("published_at", ""))
        )
        return self.snapshots.read_entry("processed", latest_entry), latest_entry["key"]

    def split(self) -> Split:
        """Return the train/test split of the processed table."""
        return Split.of(*self.processed(), min_class_rows=self.min_class_rows)

    def artifact_files(self) -> DataFrame:
        """Read ``artifacts`` using the schema of the multi-workspace ``artifact_files`` table."""
        self.artifacts.make_folder()
        return read_text_files(self.artifacts, "*.json").select(
            F.col("file_id").alias("artifact_id"),
            F.lit(0).alias("workspace_id"),
            "file_name",
            "modified_at",
            F.col("text").alias("json_text"),
        )
