"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from battedball.session import new_scratch_folder


@dataclass(frozen=True)
class Location:
    """The path or URI of a file or directory. ``location / "name"`` returns a child location."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: object) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.uri

    def absolute(self) -> "Location":
        """Return this location with a fully qualified URI, independent of the working directory."""
        return Location(
            self.spark, self._file_system.makeQualified(self._path).toString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def children(self) -> list[str]:
        """Return the sorted names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def read_json(self) -> dict:
        if not self.exists():
            raise FileNotFoundError(self.uri)
        stream = self._file_system.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, document: Mapping) -> None:
        self.write_bytes(json.dumps(document, indent=2, default=str).encode())

    def write_bytes(self, content: bytes) -> None:
        """Write to a hidden temporary file and rename it, so readers never see a partial file."""
        temp_path = self._hadoop("Path")(
            self._path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        rename_enum = self._hadoop("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop("FileContext").getFileContext(
            self._file_system.getUri(), self._conf
        )
        file_context.rename(temp_path, self._path, options)

    def copy_to(self, target: "Location") -> None:
        """Copy a small directory, such as a saved model, to a path that does not exist yet."""
        self._hadoop("FileUtil").copy(
            self._file_system,
            self._path,
            target._file_system,
            target._path,
            False,
            self._conf,
        )

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    @cached_property
    def _conf(self) -> JavaObject:
        return self.spark._jsc.hadoopConfiguration()

    @cached_property
    def _path(self) -> JavaObject:
        return self._hadoop("Path")(self.uri)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._path.getFileSystem(self._conf)


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[Location]:
    """Create a temporary directory accessible to all executors and delete it on exit."""
    folder = Location(spark, new_scratch_folder(spark, prefix))
    folder.make_folder()
    try:
        yield folder
    finally:
        folder._file_system.delete(folder._path, True)


def read_text_files(
    folder: Location, pattern: str = "*", files_per_batch: int | None = None
) -> DataFrame:
    """Read one row per file under ``folder``: ``file_id, file_name, modified_at, text``.

    ``file_name`` is relative to ``folder``. Files are only opened if the query uses ``text``.
    With ``files_per_batch``, return a streaming DataFrame that also picks up newly arriving files.
    """
    reader = folder.spark.read
    if files_per_batch:
        reader = folder.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    files_df = (
        reader.format("binaryFile")
        .schema(
            "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
        )
        .options(recursiveFileLookup=True, pathGlobFilter=pattern)
        .load(folder.uri)
    )
    relative_path = F.substr("path", F.lit(len(folder.absolute().uri) + 2))
    local_time = F.col("modificationTime").cast("timestamp_ntz")
    return files_df.select(
        F.xxhash64(relative_path).alias("file_id"),
        relative_path.alias("file_name"),
        F.convert_timezone(None, F.lit("UTC"), local_time).alias("modified_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("text"),
    )
