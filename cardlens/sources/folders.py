"""Atomically published output folders on any Hadoop file system.

A job writes its tables to a hidden staging folder and renames it to the next version number once
everything is written and validated. Readers therefore see either the previous output or the new
one, never a mixture, and published versions are never overwritten or deleted. Like Spark's own
streaming checkpoints, this requires an atomic rename and a single writer per output folder.
"""

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlens.session import make_unique_path, run_concurrently, create_small_df

VERSION = "version"


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


@dataclass(frozen=True)
class Folder:
    """A folder whose subfolders are Parquet tables. It need not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._file_system().exists(self._hadoop_path())

    def make(self) -> None:
        self._file_system().mkdirs(self._hadoop_path())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        return [path.rpartition("/")[2] for path in self.paths("*")]

    def paths(self, pattern: str) -> list[str]:
        """Return the sorted paths under this folder that match a glob pattern."""
        glob_path = Folder(self.spark, literal_path(self.path)) / pattern
        matches = self._file_system().globStatus(glob_path._hadoop_path())
        return sorted(match.getPath().toString() for match in matches or [])

    def qualified_path(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports file paths."""
        return self._file_system().makeQualified(self._hadoop_path()).toString()

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(literal_path((self / name).path))

    def read_like(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Read stored tables using the names and schemas of ``tables``."""
        return {name: self.read(name, df.schema) for name, df in tables.items()}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new table and return a DataFrame that reads it back."""
        df.write.parquet((self / name).path)
        return self.read(name, df.schema)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return DataFrames that read them back."""
        written = run_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, written, strict=True))

    @contextmanager
    def publish(self, name: str) -> Iterator["Folder"]:
        """Yield a staging folder and rename it to ``name`` if the ``with`` block succeeds."""
        target = self / name
        with _temporary_folder(self / f"_draft-{uuid.uuid4().hex}") as staging:
            yield staging
            if target.exists():
                raise FileExistsError(f"{target.path} was published by another writer")
            if not self._file_system().rename(
                staging._hadoop_path(), target._hadoop_path()
            ):
                raise OSError(f"could not publish {target.path}")

    def _hadoop_path(self) -> JavaObject:
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    def _file_system(self) -> JavaObject:
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())


@contextmanager
def _temporary_folder(folder: Folder) -> Iterator[Folder]:
    """Create a new folder and delete it, if it still exists, when the ``with`` block exits."""
    if folder.exists():
        raise FileExistsError(folder.path)
    folder.make()
    try:
        yield folder
    finally:
        folder._file_system().delete(folder._hadoop_path(), True)


def scratch_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[Folder]:
    """Return a context manager for a temporary folder in shared storage, deleted on exit."""
    return _temporary_folder(Folder(spark, make_unique_path(spark, prefix)))


class VersionedOutput:
    """Job output stored in version folders named ``v00000000``, ``v00000001`` and so on.

    Snapshot tables, which each run replaces, are read from the latest version. Append-only tables
    are read from all versions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Folder(spark, path)

    def __getitem__(self, version: int) -> Folder:
        return self.root / self._name(version)

    def numbers(self, having: str | None = None) -> list[int]:
        """List published version numbers, optionally only those containing the table ``having``."""
        paths = self.root.paths(f"v*/{having}" if having else "v*")
        names = (path.split("/")[-2 if having else -1] for path in paths)
        return sorted(int(name[1:]) for name in names if re.fullmatch(r"v\d+", name))

    def latest(self) -> Folder:
        versions = self.numbers()
        if not versions:
            raise FileNotFoundError(f"nothing has been published in {self.root.path}")
        return self[versions[-1]]

    def publish(self, version: int | None = None) -> AbstractContextManager[Folder]:
        """Return a context manager that stages and publishes ``version`` (default: the next)."""
        if version is None:
            version = max(self.numbers(), default=-1) + 1
        return self.root.publish(self._name(version))

    def read_all(
        self, name: str, schema: StructType, versions: Iterable[int] | None = None
    ) -> DataFrame:
        """Read table ``name`` from the given versions, or from all versions that contain it."""
        return self.read_numbered(name, schema, versions).drop(VERSION)

    def read_numbered(
        self, name: str, schema: StructType, versions: Iterable[int] | None = None
    ) -> DataFrame:
        """Read like :meth:`read_all`, adding a ``version`` column with each row's version."""
        patterns = (
            ["v*"]
            if versions is None
            else [self._name(version) for version in versions]
        )
        paths = (
            self.root.paths("{" + ",".join(patterns) + "}/" + name) if patterns else []
        )
        if not paths:
            return create_small_df(self.spark, [], schema).withColumn(VERSION, F.lit(0))
        df = self.spark.read.schema(schema).parquet(*map(literal_path, paths))
        folder_name = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -3), "/", 1
        )
        return df.withColumn(VERSION, F.ltrim(folder_name, F.lit("v")).cast("int"))

    @staticmethod
    def _name(version: int) -> str:
        return f"v{version:08d}"
