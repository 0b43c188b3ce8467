"""Mapping between display headers and column names. Non-breaking spaces are treated as spaces."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from battedball.domain import DISPLAY_HEADERS, SEASON_HEADER

NO_BREAK_SPACE = "\xa0"
FILE_HEADERS = {**DISPLAY_HEADERS, "season": SEASON_HEADER}


def _normalize_spaces(header: Column) -> Column:
    return F.replace(header, F.lit(NO_BREAK_SPACE), F.lit(" "))


def header_positions(headers: Column, expected_headers: Iterable[str]) -> Column:
    """Return the first zero-based index of each expected header in ``headers``, or -1 if absent.

    Compute this once per page or file, before its rows are exploded.
    """
    # The outer single-element transform normalizes the headers once instead of once per lookup.
    return F.transform(
        F.array(F.transform(headers, _normalize_spaces)),
        lambda normalized: F.transform(
            F.lit(list(expected_headers)),
            lambda header: F.array_position(normalized, header).cast("int") - 1,
        ),
    )[0]


def cells_by_position(
    cells_col: str, positions_col: str, column_names: Iterable[str]
) -> list[Column]:
    """Extract one column per name from the array ``cells_col``, using ``header_positions``."""
    return [
        F.expr(f"get({cells_col}, {positions_col}[{index}]) AS {name}")
        for index, name in enumerate(column_names)
    ]


def header_to_column_name(header: Column) -> Column:
    """Return the column name for a display header, or null if the header is unknown."""
    name_by_header = F.map_from_arrays(
        F.lit(list(DISPLAY_HEADERS.values())), F.lit(list(DISPLAY_HEADERS))
    )
    return F.try_element_at(name_by_header, _normalize_spaces(header))


def to_display_headers(df: DataFrame) -> DataFrame:
    """Rename known columns to their display headers."""
    return df.toDF(*(FILE_HEADERS.get(name, name) for name in df.columns))


def from_display_headers(df: DataFrame) -> DataFrame:
    """Rename known display headers to their column names."""
    name_by_header = {header: name for name, header in FILE_HEADERS.items()}
    return df.toDF(
        *(
            name_by_header.get(header.replace(NO_BREAK_SPACE, " "), header)
            for header in df.columns
        )
    )
