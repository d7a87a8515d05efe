"""Parquet tables that change by writing whole new versions.

Plain Parquet has no MERGE and a path cannot be overwritten while it is being
read.  Each change therefore writes a new ``version=NNNNNN`` folder; Spark's
committer writes ``_SUCCESS`` last, and readers take the newest folder that
has it.  A job that dies half-way leaves a folder without ``_SUCCESS``, which
readers skip and the next write numbers past.  One writer per table is
assumed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^version=(\d{6,})(?:-tag=(.+))?$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


@dataclass(frozen=True)
class Version:
    number: int
    tag: str | None
    path: str
    committed: bool


class VersionedTable:
    """A table folder holding numbered, immutable versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[Version]:
        fs, root = _fs(self.spark, self.path)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            match = _VERSION.match(name)
            if not status.isDirectory() or not match:
                continue
            path = f"{self.path}/{name}"
            committed = fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))
            found.append(Version(int(match.group(1)), match.group(2), path, committed))
        return sorted(found, key=lambda v: v.number)

    def latest(self) -> Version | None:
        committed = [v for v in self.versions() if v.committed]
        return committed[-1] if committed else None

    def exists(self) -> bool:
        return self.latest() is not None

    def has_tag(self, tag: str) -> bool:
        return any(v.committed and v.tag == tag for v in self.versions())

    def read(self) -> DataFrame | None:
        latest = self.latest()
        return None if latest is None else self.spark.read.parquet(latest.path)

    def read_all(self) -> DataFrame | None:
        """The rows of all versions together, for tables whose versions only add rows."""
        paths = [v.path for v in self.versions() if v.committed]
        return self.spark.read.parquet(*paths) if paths else None

    def write(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Write ``df`` as the next version and return it read back from disk."""
        existing = self.versions()
        number = existing[-1].number + 1 if existing else 1
        name = f"version={number:06d}" + (f"-tag={tag}" if tag else "")
        target = f"{self.path}/{name}"
        df.write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target)


class Warehouse:
    """A folder of versioned tables, one sub-folder per table name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}")

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Fully replace table ``name`` with ``df``; returns the written rows."""
        return self.table(name).write(df)

    def read(self, name: str) -> DataFrame | None:
        return self.table(name).read()
