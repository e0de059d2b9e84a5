"""Exact full-row de-duplication.

Rows equal in every column are one row; nulls compare equal, and NaN is read
as null first, so NaN, NaN and null are all the same value. The dedupe is a
hash aggregate keyed by every column: each map task collapses its own copies
before the shuffle, so even a group of copies holding a large share of the
input sends one row per map task, not every copy.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, FloatType

from gridlake.functions.flags import nan_as_null


# Fingerprints of rows that a task holds while it collapses repeats in a stream, 16 bytes each.
PRE_COLLAPSE_ROWS = 1 << 20


def float_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every floating-point column, keeping column order."""
    floats = set(float_columns(df))
    if not floats:
        return df
    return df.select(
        *[nan_as_null(F.col(c)).cast(df.schema[c].dataType).alias(c) if c in floats else F.col(c)
          for c in df.columns]
    )


FINGERPRINT = ("_row_a", "_row_b")


def row_fingerprint(df: DataFrame, columns: Sequence[str] | None = None) -> dict[str, Column]:
    """128 bits that stand for a row (or some of its columns), as two named columns.

    Each column's place counts and a null differs from every value, so rows have the same fingerprint
    only when they are equal; two different rows among a billion share one with a chance of about 1 in 10^21.
    """
    columns = list(columns or df.columns)
    nulls = F.concat(*[F.when(F.col(f"`{c}`").isNull(), "1").otherwise("0") for c in columns])
    values = [F.col(f"`{c}`") for c in columns]
    return {FINGERPRINT[0]: F.xxhash64(nulls, *values), FINGERPRINT[1]: F.xxhash64(*reversed(values), nulls, F.lit(1))}


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row, NaN read as null."""
    return nan_to_null(df).dropDuplicates()


def count_copies(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Each distinct row (NaN read as null) with its number of copies."""
    clean = nan_to_null(df)
    return clean.groupBy(*[F.col(c) for c in clean.columns]).agg(F.count(F.lit(1)).alias(copies))


def repeated_rows(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Distinct rows that occur two or more times, with their copy count."""
    return count_copies(df, copies).where(F.col(copies) >= 2)


def surplus_copies(df: DataFrame) -> DataFrame:
    """One row: the number of rows minus the number of distinct rows."""
    counted = count_copies(df, "_copies")
    return counted.agg(
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("duplicate_rows")
    )


def drop_repeats_within_partitions(df: DataFrame, fingerprint: Sequence[str] | None = None) -> DataFrame:
    """Collapse exact repeats inside each partition, without a shuffle.

    A stream's ``dropDuplicates`` sends every row to the state-store task of
    its key, so a row repeated millions of times would land on one task. Run
    first, this stateless step drops a row when its fingerprint is among the
    latest that its task has seen, about ``PRE_COLLAPSE_ROWS`` distinct ones.
    It never merges rows that differ, so the stateful de-duplication after it
    stays exact. Only fingerprints cross to Python, 16 bytes a row, and a task
    holds as many there however wide and many its rows are.

    ``fingerprint`` names the two columns of ``row_fingerprint`` if ``df`` has them already.
    """

    places = PRE_COLLAPSE_ROWS

    # Defined here so it is shipped to the Python workers by value and needs
    # only numpy and pyarrow there, not this package.
    def unseen(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        # Each fingerprint has one place, told by its first half. A place starts with a value of the next one.
        held_a, held_b = np.arange(1, places + 1), np.zeros(places, dtype="int64")
        for first, second in batches:
            a, b = first.to_numpy(), second.to_numpy()
            order = np.lexsort((b, a))
            repeat = np.zeros(len(a), dtype=bool)
            repeat[order[1:]] = (a[order[1:]] == a[order[:-1]]) & (b[order[1:]] == b[order[:-1]])
            place = a % places
            new = ~repeat & ((held_a[place] != a) | (held_b[place] != b))
            # Fingerprints of one batch may share a place: both halves must come from the same one.
            place, latest = np.unique(place[new], return_index=True)
            held_a[place], held_b[place] = a[new][latest], b[new][latest]
            yield pa.array(new)

    marked = df if fingerprint else df.withColumns(row_fingerprint(df))
    is_unseen = arrow_udf(unseen, "boolean").asNondeterministic()
    return marked.withColumn("_unseen", is_unseen(*(fingerprint or FINGERPRINT))).where("_unseen").select(
        *[F.col(f"`{c}`") for c in df.columns])
