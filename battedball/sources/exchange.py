"""CSV and JSON table exports and dated reports for users and external tools.

Each output is a directory of part files written in parallel. A write overwrites a previous
output with the same name, but fails if the target contains anything else.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from battedball.sources.files import Location

# RFC 4180 quoting without trimming. An explicit lineSep preserves line breaks inside fields.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _writer(df: DataFrame, target: Location) -> DataFrameWriter:
    if not all(name.startswith(("part-", "_", ".")) for name in target.children()):
        raise FileExistsError(
            f"{target} is not an earlier output, so it is not replaced"
        )
    return df.write.mode("overwrite")


def write_csv(df: DataFrame, folder: Location, name: str) -> Location:
    """Write ``<folder>/<name>.csv`` with a header in every part file and no index column."""
    target = folder / f"{name}.csv"
    _writer(df, target).options(**_CSV_DIALECT).csv(target.uri)
    return target


def write_counted_csv(
    df: DataFrame, folder: Location, name: str
) -> tuple[Location, int]:
    """Call ``write_csv`` and return the location and the row count observed during the write."""
    observation = Observation()
    target = write_csv(
        df.observe(observation, F.count(F.lit(1)).alias("rows")), folder, name
    )
    return target, observation.get["rows"]


def read_csv_as_text(source: Location) -> DataFrame:
    """Read CSV files that share a header as string columns. Supports LF or CRLF line endings."""
    options = {
        **_CSV_DIALECT,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    header = source.spark.read.text(source.uri, lineSep="\n").first()
    if header and header.value.endswith("\r"):
        del options["lineSep"]
    return source.spark.read.options(**options).csv(source.uri)


def read_csv(source: Location, schema: StructType | str | None = None) -> DataFrame:
    """Read CSV files that share a header. If no schema is given, infer it in an extra pass."""
    reader = source.spark.read.options(
        **_CSV_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(source.uri, schema=schema, inferSchema=schema is None)


@dataclass(frozen=True)
class ReportStore:
    """A directory of reports, stored as ``<name>/<date>.csv`` or ``<name>/<date>.json``."""

    root: Location

    def write(self, name: str, df: DataFrame, day: date) -> Location:
        """Write a CSV report, rebalanced into a single part file unless it is large."""
        return write_csv(df.hint("rebalance"), self.root / name, day.isoformat())

    def write_json(self, name: str, df: DataFrame, day: date) -> Location:
        """Write a report as JSON Lines, one document per row."""
        target = self.root / name / f"{day}.json"
        _writer(df.hint("rebalance"), target).json(target.uri, ignoreNullFields=False)
        return target

    def read_newest(
        self, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the latest report with this name that has a ``_SUCCESS`` marker."""
        for child in reversed((self.root / name).children()):
            report_path = self.root / name / child
            if not (report_path / "_SUCCESS").exists():
                continue
            if child.endswith(".json"):
                return report_path.spark.read.json(report_path.uri, schema=schema)
            return read_csv(report_path, schema)
        raise FileNotFoundError(f"no complete report {name} in {self.root}")
