"""Tables published together atomically, by snapshot date and as the latest version."""

from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from battedball.sources.catalog import Catalog, new_version_location
from battedball.sources.files import Location
from battedball.sources.tables import write_and_read_back


@dataclass(frozen=True)
class StagedTable:
    """A table that has been written for one or more snapshot dates but not yet published."""

    dataset: str
    folder: Location
    rows: DataFrame

    def folder_of(self, day: date) -> Location:
        return self.folder / f"snapshot_date={day}"


@dataclass(frozen=True)
class Snapshots:
    """A store that stages tables, publishes them by date and reads them through a catalog."""

    catalog: Catalog

    @property
    def quarantine(self) -> "Snapshots":
        """The store of input rejected by each date's last load, even if it published no tables."""
        return Snapshots(Catalog(self.catalog.root / "quarantine"))

    def stage(
        self, dataset: str, df: DataFrame, label: str | None = None
    ) -> StagedTable:
        """Write ``df`` partitioned by ``snapshot_date`` and, if present, ``season`` for pruning."""
        folder = new_version_location(
            self.catalog.root / (f"{dataset}_{label}" if label else dataset)
        )
        extra_partition_cols = ["season"] if "season" in df.columns else []
        return StagedTable(
            dataset,
            folder,
            write_and_read_back(df, folder, "snapshot_date", *extra_partition_cols),
        )

    def publish(self, day: date, *tables: StagedTable, **metadata: object) -> None:
        """Atomically publish the ``day`` partition of all ``tables``, along with ``metadata``."""
        table_entries = {}
        for table in tables:
            table.folder_of(day).make_folder()
            table_entries[table.dataset] = {
                "location": table.folder_of(day).uri,
                "schema": table.rows.drop("snapshot_date").schema.toDDL(),
            }
        published_at = datetime.now(UTC).isoformat(timespec="microseconds")
        self.catalog.publish(
            day, {**metadata, "tables": table_entries, "published_at": published_at}
        )

    def read(self, dataset: str, version: date | str | None = None) -> DataFrame:
        """Read a dataset for a date or ``LATEST``. Defaults to ``LATEST``, then the newest date."""
        return self.read_entry(dataset, self.catalog.get(version))

    def read_entry(self, dataset: str, entry: dict) -> DataFrame:
        """Read a dataset from an already loaded catalog entry."""
        table_entry = entry["tables"][dataset]
        df = self.catalog.root.spark.read.schema(table_entry["schema"]).parquet(
            table_entry["location"]
        )
        return df.withColumn("snapshot_date", F.lit(date.fromisoformat(entry["date"])))
