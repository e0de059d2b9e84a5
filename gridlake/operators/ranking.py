"""Ranks, shares and top-n over groups.

Ranks are competition ranks: ties share a rank and leave a gap (1, 1, 3),
i.e. 1 + the number of rows with a strictly greater value. A tie-break is
never put inside the rank; orderings that need one sort on the key after.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.rounding import r3, ratio


def _window(partition: Sequence[str]) -> Window:
    return Window.partitionBy(*partition) if partition else Window.partitionBy()


def rank_desc(value: str, partition: Sequence[str] = ()) -> Column:
    """Competition rank by ``value`` descending within ``partition`` (bigint)."""
    return F.rank().over(_window(partition).orderBy(F.col(value).desc())).cast("long")


def group_total(value: str, partition: Sequence[str] = ()) -> Column:
    """Sum of ``value`` over the row's group, attached to every row."""
    return F.sum(F.col(value)).over(_window(partition))


def share_of_group(value: str, partition: Sequence[str] = ()) -> Column:
    """A row's share of its group total, rounded to 3 places; null on a zero total."""
    return r3(ratio(F.col(value), group_total(value, partition)))


def top_n_per_group(df: DataFrame, partition: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """At most ``n`` rows per group in ``order``; ties past the n-th row are cut.

    Spark plans this as a window group limit, so each task keeps only the top
    rows of each group before the final window.
    """
    rn = F.row_number().over(_window(partition).orderBy(*order))
    return df.withColumn("_rn", rn).where(F.col("_rn") <= n).drop("_rn")


def first_by_order(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The first row of ``df`` in ``order`` (no rows for empty input)."""
    return df.orderBy(*order).limit(1)
