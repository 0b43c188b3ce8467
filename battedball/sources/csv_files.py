"""Parsing of raw CSV exports whose files have different schemas.

Spark's CSV reader matches columns across files by position and cannot number a file's records.
Each file is therefore loaded as one row, ``file_id, export_name, modified_at, csv_text``, and
parsed against its own header with built-in functions. A file must fit in one task's memory; use
``exchange.read_csv`` for larger files that share a header.
"""

import logging

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from battedball.domain import RAW_COLUMNS
from battedball.functions.cells import parse_decimal, finite_or_null, is_integer
from battedball.session import materialize, repartition_small_input
from battedball.sources.files import Location, read_text_files
from battedball.sources.headers import FILE_HEADERS, cells_by_position, header_positions

log = logging.getLogger(__name__)

EXPORT_PREFIX = "plays_"
EXPORT_SUFFIX = ".csv"
NO_EXPORT_MESSAGE = f"no export is named {EXPORT_PREFIX}*{EXPORT_SUFFIX}"
# CSV field values that are parsed as null.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "<NA>")

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Java matches possessive quantifiers iteratively, so long fields cannot overflow the stack.
_FIELD_PATTERN = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_FILE_DATE_PATTERN = r"_((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\z"


def read_csv_folder(folder: Location, files_per_batch: int | None = None) -> DataFrame:
    """Read one row per file under ``folder``. An export is a single file or a directory of files."""
    return read_text_files(folder, files_per_batch=files_per_batch).select(
        "file_id",
        F.substring_index("file_name", "/", 1).alias("export_name"),
        "modified_at",
        F.col("text").alias("csv_text"),
    )


def _fields(record: Column) -> Column:
    """Split a record into unquoted fields, replacing missing-value markers with null."""
    null_markers = [*MISSING_MARKERS, *(f'"{marker}"' for marker in MISSING_MARKERS)]

    def parse_field(field: Column) -> Column:
        unquoted = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        is_quoted = field.startswith('"') & field.endswith('"')
        return (
            F.when(field.isin(null_markers), None)
            .when(is_quoted, unquoted)
            .otherwise(field)
        )

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.transform(raw_fields, parse_field)


def read_records(files_df: DataFrame) -> DataFrame:
    """Parse each record into file metadata, ``row_no``, ``malformed``, ``season`` and raw columns.

    A record with more fields than its header is malformed, and its season and raw columns are null.
    ``record`` holds the original text.
    """
    metadata_cols = [name for name in files_df.columns if name != "csv_text"]
    text = F.col("csv_text")
    text = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    header = _fields(F.regexp_extract(text, _RECORD_PATTERN, 0))
    with_header_df = repartition_small_input(files_df, "file_id").withColumns(
        {
            "width": F.array_size(header),
            "positions": header_positions(header, FILE_HEADERS.values()),
        }
    )
    indexed_records = F.posexplode(
        F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)
    ).alias("row_no", "record")
    records_df = (
        with_header_df.select(*metadata_cols, "width", "positions", indexed_records)
        .filter(F.col("row_no") > 0)
        # The explode blocks predicate pushdown, which would re-parse the record for each filter.
        .withColumn("found", F.explode(F.array(_fields(F.col("record")))))
        .withColumn("malformed", F.array_size("found") > F.col("width"))
        .withColumn("fields", F.when(~F.col("malformed"), F.col("found")))
    )
    record_cols = [*metadata_cols, "row_no", "record", "malformed"]
    parsed_df = records_df.select(
        *record_cols, *cells_by_position("fields", "positions", FILE_HEADERS)
    )
    season = F.when(
        F.col("season").rlike(r"\A[0-9]{4}\z"), F.col("season").cast("bigint")
    )
    return parsed_df.withColumn("season", season).selectExpr(
        *record_cols, "season", *RAW_COLUMNS
    )


def filter_well_formed(records_df: DataFrame) -> DataFrame:
    """Return the records that have no more fields than their header."""
    return records_df.filter(~F.col("malformed")).drop("record", "malformed")


def filter_malformed(records_df: DataFrame) -> DataFrame:
    """Return the records that have more fields than their header, with their original text."""
    return records_df.filter("malformed").select(
        "export_name", "file_id", "row_no", "record"
    )


def infer_types(records_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each raw column, per export."""
    unpivoted_df = records_df.select(
        "export_name", F.posexplode(F.array(*RAW_COLUMNS)).alias("position", "cell")
    )
    cell = F.col("cell")
    parsed_df = unpivoted_df.withColumn("value", parse_decimal("cell"))
    counts_df = parsed_df.groupBy("export_name", "position").agg(
        F.count("*").alias("row_count"),
        F.count_if(cell.isNull()).alias("null_count"),
        F.count_if(cell.isNotNull() & finite_or_null("value").isNull()).alias(
            "non_number_count"
        ),
        F.count_if(is_integer("cell")).alias("integer_count"),
    )
    inferred_type = (
        F.when(F.col("non_number_count") > 0, "string")
        .when(F.col("integer_count") == F.col("row_count"), "bigint")
        .otherwise("double")
    )
    return counts_df.select(
        "export_name",
        F.lit(list(RAW_COLUMNS))[F.col("position")].alias("column_name"),
        "row_count",
        "null_count",
        "non_number_count",
        inferred_type.alias("inferred_type"),
    )


def filter_raw_exports(files_df: DataFrame) -> DataFrame:
    """Keep the files that belong to a ``plays_*.csv`` export, ignoring unrelated files."""
    export_name = F.col("export_name")
    return files_df.filter(
        export_name.startswith(EXPORT_PREFIX) & export_name.endswith(EXPORT_SUFFIX)
    )


def rank_exports(files_df: DataFrame) -> DataFrame:
    """Date each export by its name, else its modification time; flag the latest as ``chosen``."""
    date_from_name = F.regexp_extract("export_name", _FILE_DATE_PATTERN, 1).try_cast(
        "date"
    )
    exports_df = materialize(
        filter_raw_exports(files_df)
        .groupBy("export_name")
        .agg(
            F.max("modified_at").alias("modified_at"), F.count("*").alias("file_count")
        )
        .withColumns(
            {
                "effective_at": F.coalesce(
                    date_from_name.cast("timestamp_ntz"), "modified_at"
                ),
                "dated_by": F.when(date_from_name.isNull(), "file_time").otherwise(
                    "name"
                ),
            }
        )
    )
    latest = exports_df.orderBy(
        "effective_at", "modified_at", "export_name", ascending=False
    ).first()
    if latest is None:
        log.error(NO_EXPORT_MESSAGE)
    is_latest = F.col("export_name") == F.lit(latest and latest.export_name)
    return exports_df.select(
        "export_name",
        "effective_at",
        "dated_by",
        "file_count",
        is_latest.alias("chosen"),
    )


def find_latest_export(files_df: DataFrame) -> tuple[Row | None, DataFrame]:
    """Return the latest export's ``rank_exports`` row (None if there is none) and its files."""
    latest = rank_exports(files_df).filter("chosen").first()
    return latest, files_df.filter(
        F.col("export_name") == F.lit(latest and latest.export_name)
    )
