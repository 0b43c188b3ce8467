"""JSON accessors without type coercion: ``"7"`` is not a number and ``7.0`` is not an integer."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_END_SENTINEL = "end of text"


def parse_json_object(text: Column) -> Column:
    """Parse the text as a VARIANT if it is exactly one JSON object; otherwise return null.

    Duplicate keys resolve to the last value. Spark only supports this through a session-level
    config, so this function sets it on the active session.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", True)
    # The parser ignores anything after the first value. Wrap the text in an array with a sentinel
    # to detect trailing content.
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f', "{_END_SENTINEL}"]'))
    )
    is_single_value = F.try_variant_get(wrapped, "$[1]", "string") == _END_SENTINEL
    return F.when(text.rlike(r"\A\s*\{") & is_single_value, F.try_parse_json(text))


def _get_typed_value(
    document: Column, path: str, type_pattern: str, sql_type: str
) -> Column:
    actual_type = F.schema_of_variant(F.try_variant_get(document, path, "variant"))
    is_expected_type = actual_type.rlike(rf"\A(?:{type_pattern})")
    return F.when(is_expected_type, F.try_variant_get(document, path, sql_type))


def is_json_object(value: Column) -> Column:
    """Return whether a VARIANT holds an object."""
    return F.schema_of_variant(value).startswith("OBJECT")


def json_text(document: Column, path: str) -> Column:
    """Return the JSON string at ``path``, or null if it is missing or has another type."""
    return _get_typed_value(document, path, "STRING", "string")


def get_json_integer(document: Column, path: str) -> Column:
    """Return the JSON integer at ``path``, or null if it is missing or has another type."""
    return _get_typed_value(document, path, "BIGINT", "bigint")


def get_json_number(document: Column, path: str) -> Column:
    """Return the JSON number at ``path``, or null if it is missing or has another type."""
    return _get_typed_value(document, path, "BIGINT|DECIMAL|DOUBLE", "double")
