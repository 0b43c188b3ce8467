"""Expressions for raw cell values: blank checks, untracked-marker checks and numeric parsing.

These functions take column names, which may contain dots and spaces. They are applied to dozens of
columns at a time, so each builds one short SQL expression. This needs only a single JVM call and
keeps a stage's generated code below the JVM's size limit for JIT compilation.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from battedball.domain import UNTRACKED_MARKER

_NON_WHITESPACE_PATTERN = r"\P{IsWhite_Space}"
# Stricter than Spark's cast, which also accepts 1.5d, 0x1p3, NaN and surrounding line breaks.
_DECIMAL_PATTERN = (
    r"\A[ \t]*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+[ \t]*+\z"
)
_INTEGER_PATTERN = r"\A[ \t]*+[+-]?+[0-9]{1,18}+[ \t]*+\z"


def quoted(name: str) -> str:
    """Quote a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _is_non_blank_sql(text: str) -> str:
    return f"{text} RLIKE r'{_NON_WHITESPACE_PATTERN}'"


def _is_blank_sql(name: str) -> str:
    # Fast path: nearly every value starts with a visible ASCII character, and checking for that
    # is much cheaper than running the regex.
    text = f"string({quoted(name)})"
    return f"({text} >= '!' AND {text} < '~' OR {_is_non_blank_sql(text)}) IS NOT TRUE"


def is_blank(name: str) -> Column:
    """Return whether the value is null, empty or only Unicode whitespace. Never null."""
    return F.expr(_is_blank_sql(name))


def blank_counts(names: Sequence[str]) -> Column:
    """Return an aggregate expression that maps each column name to its count of blank values."""
    counts_sql = ", ".join(
        f"count(if({_is_blank_sql(name)}, 1, NULL))" for name in names
    )
    return F.map_from_arrays(F.lit(list(names)), F.expr(f"array({counts_sql})"))


def any_non_blank(names: Sequence[str]) -> Column:
    """Return whether any column is non-blank. Most rows short-circuit on the first column."""
    concat_exprs = (
        f"concat_ws('', {', '.join(map(quoted, subset))})"
        for subset in (names[:1], names)
    )
    return F.expr(" OR ".join(map(_is_non_blank_sql, concat_exprs)))


def blank_to_null(name: str) -> Column:
    """Replace blank values with null, leaving other values untrimmed."""
    return F.expr(f"if({_is_non_blank_sql(quoted(name))}, {quoted(name)}, NULL)")


def _is_untracked_sql(name: str) -> str:
    return f"string({quoted(name)}) <=> '{UNTRACKED_MARKER}'"


def is_untracked(name: str) -> Column:
    """Return whether the value exactly matches the untracked marker. Never null."""
    return F.expr(_is_untracked_sql(name))


def any_untracked(names: Sequence[str]) -> Column:
    """Return whether any column exactly matches the untracked marker."""
    return F.expr(" OR ".join(map(_is_untracked_sql, names)) or "false")


def has_content(name: str) -> Column:
    """Return whether the value is neither blank nor the untracked marker. Never null."""
    return F.expr(
        f"({_is_non_blank_sql(quoted(name))} AND {quoted(name)} <> '{UNTRACKED_MARKER}') IS TRUE"
    )


def is_integer(name: str) -> Column:
    """Return whether the value is an integer of at most 18 digits, which always fits a BIGINT."""
    return F.expr(f"{quoted(name)} RLIKE r'{_INTEGER_PATTERN}'")


def _parse_decimal_sql(name: str) -> str:
    return f"if({quoted(name)} RLIKE r'{_DECIMAL_PATTERN}', try_cast({quoted(name)} AS DOUBLE), NULL)"


def _finite_or_null_sql(number_sql: str) -> str:
    return f"if(abs({number_sql}) < double('Infinity'), {number_sql}, NULL)"


def parse_decimal(name: str) -> Column:
    """Parse a decimal string as a double, or null if invalid. Values like 1e999 become infinite."""
    return F.expr(_parse_decimal_sql(name))


def finite_or_null(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    return F.expr(_finite_or_null_sql(f"double({quoted(name)})"))


def parse_number(name: str) -> Column:
    """Parse the value as ``parse_decimal`` does, but return null if the result is not finite."""
    return F.expr(_finite_or_null_sql(_parse_decimal_sql(name)))
