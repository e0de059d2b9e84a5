"""Shared steps of the corpus operators: stored intermediates, running totals, Arrow helpers."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.session import new_run_folder

# Words are runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# Rows of one running-total bucket: small enough for one task, large enough to keep the bucket table short.
BUCKET_ROWS = 4096


def share_package(spark: SparkSession) -> None:
    """Let Python workers started by a local session import this package.

    On a cluster the package is installed on the executors (or sent with
    ``--py-files``); the extra entry then names a folder that need not exist.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = spark.sparkContext.environment
    paths = env.get("PYTHONPATH", os.environ.get("PYTHONPATH", "")).split(os.pathsep)
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join([root, *filter(None, paths)])


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder of the shared checkpoint root and read it back.

    The stored copy cuts the lineage: a lost executor re-reads it, and plans that
    use the result twice do not compute it twice.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_totals(df: DataFrame, group: list[str], order: list[str], size: str, start: str,
                   bucket: str) -> DataFrame:
    """Add ``start``: the sum of ``size`` over the rows before each row of its group.

    Rows are ordered by ``bucket`` and then by ``order``. Only a bucket's rows are
    sorted together; the totals of earlier buckets come from a table with one row
    per bucket, so a group that holds a third of all rows is spread over many tasks.
    Groups may be null. ``df`` is read twice and must give the same rows each time.
    """
    same = [F.coalesce(F.col(g).cast("string"), F.lit("")).alias(f"_g{i}") for i, g in enumerate(group)]
    same += [F.col(g).isNull().alias(f"_n{i}") for i, g in enumerate(group)]
    keys = [f"_g{i}" for i in range(len(group))] + [f"_n{i}" for i in range(len(group))]
    keyed = df.select("*", *same, F.col(bucket).alias("_bucket"))
    sums = keyed.groupBy(*keys, "_bucket").agg(F.sum(size).alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*keys, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        keyed.withColumn("_inside", F.coalesce(F.sum(size).over(inside), F.lit(0)))
        .join(before, [*keys, "_bucket"])
        .withColumn(start, (F.col("_before") + F.col("_inside")).cast("long"))
        .drop(*keys, "_bucket", "_before", "_inside")
    )


def buckets_for(rows: int) -> int:
    """Number of hash buckets that keeps each near ``BUCKET_ROWS`` rows."""
    return max(1, rows // BUCKET_ROWS)


def text_slices(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = 8 << 20) -> Iterator[pa.Table]:
    """The batches cut into runs of rows with about ``most_bytes`` of text, to bound working memory."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not table.num_rows:
            continue
        sizes = pc.binary_length(table[column]).fill_null(0).to_numpy()
        ends = np.cumsum(sizes)
        first = 0
        while first < len(sizes):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + most_bytes, side="right")))
            yield table.slice(first, last - first)
            first = last


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all elements of the runs (start, length), run after run."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Binary cells holding ``values[offsets[i]:offsets[i + 1]]`` as little-endian bytes."""
    width = values.dtype.itemsize
    where = (np.asarray(offsets) * width).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(where) - 1, [None, pa.py_buffer(where), pa.py_buffer(np.ascontiguousarray(values))]
    )
