"""Join a large table to a lookup table whose size is not known in advance."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from battedball.session import checkpoint, materialize

MAX_BROADCAST_BYTES = 32 * 2**20
ROWS_PER_SALT = 1_000_000
# Any key beyond this limit holds less than 0.01% of the rows and is joined without salting.
MAX_SALTED_KEYS = 10_000


def skew_safe_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join ``rows`` to ``table``, handling skew in the join keys of ``rows``.

    The size of ``table`` is computed first, so pass one that is stored or materialized. A small
    table is broadcast, which avoids shuffling ``rows``. Otherwise the hot keys are salted.
    """
    if _fits_broadcast(table):
        return rows.join(F.broadcast(table), list(on), how)
    return _salted_join(rows, table, list(on), how)


def deduplicate_by_key(rows: DataFrame, key: Column) -> DataFrame:
    """Keep one row per ``key``, which must be non-null. Optimized for wide rows with few duplicates.

    Duplicate keys are found without reading the other columns. If they are few enough to
    broadcast, only their rows are shuffled; if there are none, the input is returned unchanged.
    """
    keyed_df = rows.select(key.alias("key"), F.struct("*").alias("row"))
    duplicate_keys = materialize(
        keyed_df.groupBy("key").count().filter("count > 1").select("key")
    )
    if duplicate_keys.isEmpty():
        return rows
    if not _fits_broadcast(duplicate_keys):
        return keyed_df.dropDuplicates(["key"]).select("row.*")
    unique_df, duplicates_df = (
        keyed_df.join(F.broadcast(duplicate_keys), "key", how)
        for how in ("anti", "semi")
    )
    return unique_df.union(duplicates_df.dropDuplicates(["key"])).select("row.*")


def _fits_broadcast(table: DataFrame) -> bool:
    return table.isLocal() or _size_in_bytes(table) <= MAX_BROADCAST_BYTES


def _size_in_bytes(table: DataFrame) -> int:
    return table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def _salted_join(
    rows: DataFrame, table: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Join with each hot key salted in proportion to its row count; other keys are not replicated.

    Rows with a null join key never match, so they are distributed across all partitions.
    """
    salt_counts = rows.groupBy(*on).agg(
        F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts")
    )
    hot_keys = (
        salt_counts.filter("_salts > 1")
        .orderBy(F.desc("_salts"), *on)
        .limit(MAX_SALTED_KEYS)
    )
    hot_keys = F.broadcast(checkpoint(hot_keys))
    num_salts = F.coalesce("_salts", F.lit(1))
    # Derive the salt from the row's content so that partitioning is deterministic on task retries.
    # JSON makes any column type hashable; only rows that need a salt incur the serialization cost.
    row_hash = F.xxhash64(F.to_json(F.struct("*")))
    has_null_key = reduce(or_, map(F.isnull, on))
    salt = (
        F.when(has_null_key, row_hash)
        .when(num_salts > 1, F.pmod(row_hash, num_salts))
        .otherwise(0)
    )
    salted_df = rows.join(hot_keys, on, "left").withColumn("_salt", salt)
    replicated_df = table.join(hot_keys, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    joined_df = salted_df.drop("_salts").join(
        replicated_df.drop("_salts"), [*on, "_salt"], how
    )
    return joined_df.drop("_salt")
