"""Helpers for running NumPy code over a DataFrame's text in size-bounded Arrow batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from battedball.operators.joins import skew_safe_join
from battedball.session import new_scratch_folder
from battedball.sources.files import Location, temporary_folder

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 2**20
SLICE_ROWS = 2**14
_CODE_ARCHIVE_NAME = "battedball-code.zip"
_CODE_UPLOAD_LOCK = threading.Lock()
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def column(name: str) -> Column:
    """Return the named column, quoted so that dots are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str = "text") -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def document_key() -> Column:
    """Return ``doc_id``, falling back to a hash of the text when it is null."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(sanitize_text()))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage as Parquet and read it back, so it is computed once."""
    return _read_materialized(df, new_scratch_folder(df.sparkSession, label))


@contextmanager
def stored_briefly(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``df`` for the duration of a ``with`` block; it must not be read afterwards."""
    with temporary_folder(df.sparkSession, label) as folder:
        yield _read_materialized(df, (folder / "rows").uri)


def _read_materialized(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as each query ends; intended for materialized results."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def drop_rejected_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop rows whose ``document_key`` matches a ``doc_id`` in ``decisions`` with ``kept`` false."""
    rejected_df = decisions.where("NOT kept").select(
        F.col("doc_id").alias("key"), "kept"
    )
    keyed_df = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    joined_df = skew_safe_join(
        keyed_df, materialize(rejected_df, "rejected"), ["key"], "left"
    )
    return joined_df.where("kept IS NULL").select("row.*")


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition; it must yield lists of columns in ``schema`` order."""
    with _CODE_UPLOAD_LOCK:
        _distribute_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(spark_schema, prefers_large_types=use_large_types)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            arrays = [
                _to_arrow_array(values, field.type)
                for values, field in zip(columns, arrow_schema)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)
        # The Python worker outlives the task and would otherwise retain its peak memory while idle.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_rows(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Sequence],
    result_ddl: str,
    keep: Sequence[str],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return one row per input row: the ``keep`` columns, then the results of ``func(*inputs)``.

    A column in ``result_ddl`` replaces any ``keep`` column with the same name.
    """
    result_schema = StructType.fromDDL(result_ddl)
    result_names = {name.lower() for name in result_schema.names}
    passthrough_cols = [
        column(name) for name in keep if name.lower() not in result_names
    ]
    n_passthrough = len(passthrough_cols)

    def process_partition(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, n_passthrough, slice_bytes):
            yield [
                *batch.columns[:n_passthrough],
                *func(*batch.columns[n_passthrough:]),
            ]

    aliased_cols = [
        col.alias(f"column_{i}") for i, col in enumerate([*passthrough_cols, *inputs])
    ]
    return map_batches(
        df.select(aliased_cols),
        process_partition,
        StructType([*df.select(passthrough_cols).schema, *result_schema]),
    )


def slice_batches(
    batches: Batches, size_col: int | str, max_size: int = SLICE_BYTES
) -> Batches:
    """Slice batches so ``size_col`` holds at most ``max_size`` bytes or items, or a single row."""
    for batch in batches:
        values = batch.column(size_col)
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        end_offsets = np.cumsum(
            length_fn(values).fill_null(0).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < len(end_offsets):
            stop = np.searchsorted(
                end_offsets,
                (end_offsets[start - 1] if start else 0) + max_size,
                "right",
            )
            n_rows = int(np.clip(stop - start, 1, SLICE_ROWS))
            yield batch.slice(start, n_rows)
            start += n_rows


def _to_arrow_array(values: Sequence, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once, unless it was already submitted as an archive."""
    package_dir = Path(__file__).resolve().parents[1]
    sc = spark.sparkContext
    if not package_dir.is_dir() or any(
        name.endswith(_CODE_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    target = Location(spark, new_scratch_folder(spark, "code")) / _CODE_ARCHIVE_NAME
    target.write_bytes(buffer.getvalue())
    sc.addPyFile(target.uri)
