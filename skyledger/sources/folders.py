"""Directory operations for any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from os import PathLike
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skyledger.runtime import (
    apply_required_settings,
    get_hadoop_conf,
    get_java_class,
    no_rows,
)
from skyledger.schema import Columns, to_ddl

_CODEC_SETTING = "spark.sql.parquet.compression.codec"


class Folder:
    """A path bound to a Spark session. ``folder / "name"`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str | PathLike[str]) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @cached_property
    def _hadoop_path(self) -> Any:
        return get_java_class(self.spark, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path.getFileSystem(get_hadoop_conf(self.spark))

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> Folder:
        """Create the directory and its parents if they don't exist."""
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the absolute paths under this directory that match the glob pattern."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def names(self, pattern: str) -> list[str]:
        """Return the basenames of entries that match the glob pattern."""
        return [posixpath.basename(path) for path in self.glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last matching basename, or None if nothing matches.

        Uses a single listing and transfers only that name from the JVM.
        """
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def files(self) -> DataFrame:
        """Recursively list each data file's ``path``, ``length`` and ``modified`` time without opening it."""
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        return files_df.selectExpr("path", "length", "modificationTime AS modified")

    def _matches(self, pattern: str) -> Any:
        return self._file_system.globStatus((self / pattern)._hadoop_path) or ()

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file in this directory. The file must not already exist."""
        stream = self._file_system.create((self / name)._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> str:
        """Read a small text file from this directory."""
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read(self, schema: Columns) -> DataFrame:
        """Recursively read all Parquet files at this path with the given schema."""
        return self.spark.read.schema(to_ddl(schema)).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_if_present(self, schema: Columns) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the path doesn't exist."""
        return self.read(schema) if self.exists() else no_rows(self.spark, schema)

    def write(self, rows: DataFrame, *partition_by: str, lasting: bool = False) -> None:
        """Write rows as Parquet to this path, which must not already exist.

        Set ``lasting`` for long-lived files. Because these accumulate, they use Zstandard for its higher
        compression ratio unless the session configures a codec.
        """
        apply_required_settings(rows.sparkSession)
        codec = rows.sparkSession.conf.get(_CODEC_SETTING, "zstd") if lasting else None
        rows.write.parquet(
            self.path, partitionBy=list(partition_by) or None, compression=codec
        )

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize rows at this path, which must not already exist, and read them back."""
        self.write(rows)
        return self.spark.read.schema(rows.schema).parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        """Atomically append rows as a new subdirectory."""
        with (self / f"batch-{uuid.uuid4().hex}").creating() as staging_dir:
            staging_dir.write(rows, lasting=True)

    @contextmanager
    def creating(self) -> Iterator[Folder]:
        """Yield a hidden sibling staging directory and atomically rename it to this path on context exit.

        If concurrent writers target the same path, all but one get ``FileExistsError``. The staging
        directory is deleted if the write or commit fails.
        """
        if self.exists():
            raise FileExistsError(f"{self.path} exists already")
        staging_name = f"_draft-{uuid.uuid4().hex}"
        staging_dir = Folder(
            self.spark, posixpath.join(posixpath.dirname(self.path), staging_name)
        )
        try:
            yield staging_dir
            staging_dir.rename_to(self)
        except BaseException:
            self._file_system.delete(staging_dir._hadoop_path, True)
            raise
        # If another writer created the target first, the rename moves the staging directory inside it.
        nested_staging_dir = self / staging_name
        if nested_staging_dir.exists():
            self._file_system.delete(nested_staging_dir._hadoop_path, True)
            raise FileExistsError(f"{self.path} exists already")

    def rename_to(self, target: Folder) -> None:
        """Rename this directory within the same file system."""
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot rename {self.path} to {target.path}")
