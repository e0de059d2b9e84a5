"""The bronze / silver / gold lake layout on any Hadoop-compatible file system.

::

    <root>/bronze/<dataset>/snapshot_date=YYYY-MM-DD/part-*.parquet
    <root>/silver/<dataset>/snapshot_date=YYYY-MM-DD/part-*.parquet
    <root>/quarantine/<dataset>/snapshot_date=YYYY-MM-DD/part-*.parquet
    <root>/audit/<dataset>/snapshot_date=YYYY-MM-DD/part-*.parquet
    <root>/gold/version=N/snapshot_date=YYYY-MM-DD/<table>/part-*.parquet

A snapshot is one full copy of a dataset as landed on one day. Writing a
snapshot replaces only that day's folder, so a same-day rerun never doubles
rows and other days stay untouched. Reading a snapshot filters on the
``snapshot_date`` partition column, which Spark prunes to that one folder.
Gold tables are published together (see ``gridlake.sources.versions``). A snapshot is
replaced only when its successor is complete. What a run has written itself it also removes
once it is replaced; a snapshot of an earlier run is kept beside the new one as
``_replaced-<id>``, which readers skip (see ``replaced_copies``).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.durations import date_literal
from gridlake.sources.versions import VersionedTables, file_system, is_own, mark_as_own, write_counted

SNAPSHOT_COLUMN = "snapshot_date"


@dataclass(frozen=True)
class Lake:
    """Paths of the three layers under one root URI."""

    root: str

    def bronze(self, dataset: str) -> str:
        return f"{self.root.rstrip('/')}/bronze/{dataset}"

    def silver(self, dataset: str) -> str:
        return f"{self.root.rstrip('/')}/silver/{dataset}"

    def quarantine(self, dataset: str) -> str:
        """Rows cleaning drops, kept apart from silver with the reason."""
        return f"{self.root.rstrip('/')}/quarantine/{dataset}"

    def audit(self, dataset: str) -> str:
        """One row per cleaned day: rows read, repeats removed, invalid durations removed, rows kept."""
        return f"{self.root.rstrip('/')}/audit/{dataset}"

    @property
    def gold(self) -> VersionedTables:
        """The gold tables, which are published and read as one version."""
        return VersionedTables(f"{self.root.rstrip('/')}/gold")


def snapshot_folder(base: str, snapshot_date: date | str) -> str:
    day = snapshot_date if isinstance(snapshot_date, str) else snapshot_date.isoformat()
    return f"{base.rstrip('/')}/{SNAPSHOT_COLUMN}={day}"


def put_in_place(spark: SparkSession, complete: str, path: str) -> None:
    """Move the finished folder ``complete``, which this run has written, to ``path``.

    What stood there goes when this run has written it too; otherwise it is kept beside the
    new folder under ``_replaced-<id>``.
    """
    fs, make = file_system(spark, path)
    target, aside = make(path), None
    mark_as_own(spark, complete)
    if fs.exists(target):
        aside = make(target.getParent(), f"_replaced-{uuid.uuid4().hex[:12]}")
        fs.mkdirs(aside)
        if not fs.rename(target, make(aside, target.getName())):
            raise OSError(f"cannot move {path} aside")
    fs.mkdirs(target.getParent())
    if not fs.rename(make(complete), target):
        raise OSError(f"cannot move {complete} to {path}")
    if aside and is_own(spark, f"{aside.toString()}/{target.getName()}"):
        fs.delete(aside, True)


def replaced_copies(spark: SparkSession, base: str) -> list[str]:
    """Folders of earlier runs that later ones have replaced under ``base``; they are free to be removed."""
    fs, make = file_system(spark, base)
    return [f.getPath().toString() for f in fs.globStatus(make(f"{base.rstrip('/')}/_replaced-*")) or []]


def _staging_beside(path: str) -> str:
    parent = path.rstrip("/").rpartition("/")[0]
    return f"{parent}/_staging-{uuid.uuid4().hex[:12]}"


def write_parquet_overwrite(df: DataFrame, path: str) -> int:
    """Replace the table at ``path`` by ``df``, once all of it is written; returns the rows written."""
    staging = _staging_beside(path)
    rows = write_counted(df, staging)
    put_in_place(df.sparkSession, staging, path)
    return rows


def write_snapshot(df: DataFrame, base: str, snapshot_date: date | str) -> int:
    """Write ``df`` as the snapshot of one day, replacing only that day; returns rows written."""
    return write_parquet_overwrite(df.drop(SNAPSHOT_COLUMN), snapshot_folder(base, snapshot_date))


def write_snapshots(df: DataFrame, base: str, days: list[date]) -> None:
    """Replace the snapshots of ``days`` by the rows of ``df``, which carry ``snapshot_date``.

    Rows are brought together by day before the write, large days in several parts, so a day
    has few files. A day without rows gets an empty snapshot.
    """
    spark, staging = df.sparkSession, _staging_beside(f"{base.rstrip('/')}/day")
    df.hint("rebalance", F.col(SNAPSHOT_COLUMN)).write.partitionBy(SNAPSHOT_COLUMN).parquet(staging)
    fs, make = file_system(spark, staging)
    for day in days:
        written = snapshot_folder(staging, day)
        if not fs.exists(make(written)):
            spark.createDataFrame([], df.drop(SNAPSHOT_COLUMN).schema).write.parquet(written)
        put_in_place(spark, written, snapshot_folder(base, day))


def select_snapshot(df: DataFrame, snapshot_date: date | str) -> DataFrame:
    """Rows of one snapshot day, without the ``snapshot_date`` column."""
    return df.where(F.col(SNAPSHOT_COLUMN) == date_literal(snapshot_date)).drop(SNAPSHOT_COLUMN)


def read_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """All landed days of a dataset, with ``snapshot_date`` as a partition column."""
    return spark.read.option("basePath", base).parquet(base)


def read_snapshot(spark: SparkSession, base: str, snapshot_date: date | str) -> DataFrame:
    """One day's snapshot (partition-pruned), without the ``snapshot_date`` column."""
    return select_snapshot(read_snapshots(spark, base), snapshot_date)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
