"""Tables that are published together, one version after another.

::

    <root>/version=N/<label>/<table>/part-*.parquet

All tables of a version are written to a folder that readers skip, and one rename makes them
visible at once. Readers take the newest version, or a kept one by its number; while the next
one is written, and after a stop at any point, that is the version before it. A restart
publishes under the same number. Nothing stored is ever changed, so a reader never meets
tables of different runs or a missing one.

After publishing, all but the newest ``keep`` versions go. A run removes only what it has
written itself; what earlier runs have left, unfinished versions included, is listed by
``left_over``.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

VERSION = "version="
UNFINISHED = "_unfinished-"
# An empty file of this name marks a folder that this run has written.
RUN_MARK = f"_run-{uuid.uuid4().hex}"


def file_system(spark: SparkSession, path: str):
    """Spark's own view of the path's file system, and a maker of its paths."""
    make = spark._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark._jsc.hadoopConfiguration()), make


def mark_as_own(spark: SparkSession, folder: str) -> None:
    fs, make = file_system(spark, folder)
    fs.create(make(folder, RUN_MARK)).close()


def is_own(spark: SparkSession, folder: str) -> bool:
    """Whether this run has written the folder."""
    fs, make = file_system(spark, folder)
    return fs.exists(make(folder, RUN_MARK))


def write_counted(df: DataFrame, path: str) -> int:
    """Write a table and return its number of rows, counted on the way."""
    seen = Observation("rows_written")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return int(seen.get["rows"])


@dataclass(frozen=True)
class VersionedTables:
    """The versions of one set of tables under a root URI."""

    root: str

    def _folders(self, spark: SparkSession, prefix: str) -> list[str]:
        fs, make = file_system(spark, self.root)
        return [f.getPath().getName() for f in fs.globStatus(make(f"{self.root}/{prefix}*")) or []]

    def versions(self, spark: SparkSession) -> list[int]:
        """The numbers of the stored versions, oldest first."""
        return sorted(int(name[len(VERSION):]) for name in self._folders(spark, VERSION))

    def folder(self, spark: SparkSession, version: int | None = None) -> str:
        """The folder with the tables of a version (default: the newest)."""
        stored = self.versions(spark)
        if not stored or version is not None and version not in stored:
            raise LookupError(f"no version {version or ''} in {self.root}")
        fs, make = file_system(spark, self.root)
        found, = fs.globStatus(make(f"{self.root}/{VERSION}{version or stored[-1]}/[!_]*"))
        return found.getPath().toString()

    def label(self, spark: SparkSession, version: int) -> str:
        return self.folder(spark, version).rpartition("/")[2]

    def read(self, spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
        """One table of a version. Take ``version`` from ``versions`` to read several tables of the same one."""
        return spark.read.parquet(f"{self.folder(spark, version)}/{table}")

    def publish(self, spark: SparkSession, tables: Mapping[str, DataFrame], label: str, keep: int = 2) -> dict[str, int]:
        """Store the tables as the next version, then remove superseded ones; rows written per table.

        ``label`` says what the version was made from; it is part of the path and must not start with ``_``.
        """
        if keep < 1:
            raise ValueError("the newest version is always kept")
        fs, make = file_system(spark, self.root)
        staging = f"{self.root}/{UNFINISHED}{uuid.uuid4().hex}"
        try:
            with ThreadPoolExecutor(max_workers=len(tables)) as pool:
                rows = dict(zip(tables, pool.map(lambda t: write_counted(t[1], f"{staging}/{label}/{t[0]}"), tables.items())))
            mark_as_own(spark, staging)
            number = max(self.versions(spark), default=0) + 1
            self._reveal(spark, staging, f"{self.root}/{VERSION}{number}")
        except BaseException:
            fs.delete(make(staging), True)
            raise
        for old in self.versions(spark)[:-keep]:
            if is_own(spark, f"{self.root}/{VERSION}{old}"):
                fs.delete(make(f"{self.root}/{VERSION}{old}"), True)
        return rows

    @staticmethod
    def _reveal(spark: SparkSession, staging: str, target: str) -> None:
        """Rename in one step; fails when another publisher has taken the number."""
        jvm = spark._jvm
        make = jvm.org.apache.hadoop.fs.Path
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(make(target).toUri(), spark._jsc.hadoopConfiguration())
        no_options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        context.rename(make(staging), make(target), no_options)

    def left_over(self, spark: SparkSession, keep: int = 2) -> list[str]:
        """Folders that no reader needs: superseded versions and unfinished ones. They are free to be
        removed while nothing is being published."""
        old = [f"{VERSION}{n}" for n in self.versions(spark)[:-keep]]
        return [f"{self.root}/{name}" for name in [*old, *self._folders(spark, UNFINISHED)]]
