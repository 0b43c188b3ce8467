"""SparkSession setup and execution helpers shared by all jobs."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_LOCAL_ROWS = 1000
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTE_UNITS = ("", "k", "m", "g")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect job results."""
    builder = SparkSession.builder.appName("battedball")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def limit_arrow_batches(spark: SparkSession, size: int) -> None:
    """Cap Arrow batches sent to Python at ``size`` bytes, unless the session's limit is lower.

    Spark reads the setting at execution time, not when the query is built, so it is not restored.
    """
    number, unit = re.search(
        r"(\d+)([kmg]?)", spark.conf.get(ARROW_BATCH_BYTES_KEY).lower()
    ).groups()
    if int(number) * 1024 ** _BYTE_UNITS.index(unit) > size:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, size)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, which all executors can reach.

    Only a local session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlparse(configured_dir).path.rstrip("/") + "/" not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="battedball-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that is expected to be tiny, such as a list of classes, for reuse.

    The result is held in driver memory, or checkpointed if it exceeds ``MAX_LOCAL_ROWS``.
    """
    arrow_table = df.limit(MAX_LOCAL_ROWS + 1).toArrow()
    if arrow_table.num_rows > MAX_LOCAL_ROWS:
        return checkpoint(df)
    return df.sparkSession.createDataFrame(arrow_table, df.schema)


def repartition_small_input(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small input by ``key`` across all cores before expensive per-row work.

    Inputs with at least half as many partitions as cores are unchanged, to avoid a large shuffle.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores, key)
        if 2 * rows.rdd.getNumPartitions() < num_cores
        else rows
    )


def break_codegen_stage(rows: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without shuffling rows or merging partitions.

    Spark fuses a stage's operators into one method, and the JVM does not JIT-compile methods larger
    than 8,000 bytes.
    """
    return rows.coalesce(2**31 - 1)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def parallel_map(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply an independent Spark action to each item concurrently and return results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap the action per item so that each thread gets its own copy of Spark's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results in order."""
    return parallel_map(spark, lambda action: action(), actions)
