"""Exact quantiles of 2-place durations that stay cheap on skewed groups.

Spark's exact ``percentile`` merges one value->count map per map task for each
group in a single reducer, so a company holding a third of all rows would
funnel every partial map into one task. Here the values are first counted per
(group, value) — a normal partial aggregation, spread over reducers by value
— and that histogram is cut into coarse bins:

1. one row per (group, bin) carries the bin's row count, its partial sums
   and the bin's distinct values with their counts as a sorted array, which
   holds at most ``bin_width`` entries;
2. a window over each group's bin rows gives every bin its starting offset
   in the group's sorted order, and the group's total;
3. a value at a given 0-based position is read inside the one bin that
   holds that position, by a running count over that bin's short array.

No task orders a whole group: a window sees one group's bins (at most
value range / bin width rows) and the array of one bin. Positions follow
linear interpolation between the sorted values at ``floor((n-1)q)`` and
``ceil((n-1)q)``; the median of an even count is the mean of the two middle
values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of the coarse bins, in value units: 1000 hundredths of a minute = 10 minutes.
DEFAULT_BIN_WIDTH = 1000


def value_histogram(df: DataFrame, keys: Sequence[str], value: str, count: str = "n") -> DataFrame:
    """Count rows per (keys..., value), skipping null values."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias(count))
    )


def binned_histogram(
    hist: DataFrame,
    keys: Sequence[str],
    value: str,
    count: str = "n",
    sums: Mapping[str, Column] | None = None,
    bin_width: int = DEFAULT_BIN_WIDTH,
) -> DataFrame:
    """One row per (keys, bin) with offsets: ``_bn``, ``_vals``, ``_bin_start``, ``_total`` and ``sums``.

    ``value`` must be a whole number (such as hundredths of a minute) and key
    columns must not be null. ``sums`` are further aggregates over the
    histogram rows of each bin (for example partial sums to add up per group).
    """
    bins = hist.groupBy(*keys, F.floor(F.col(value) / F.lit(bin_width)).alias("_bin")).agg(
        F.sum(F.col(count)).alias("_bn"),
        F.array_sort(F.collect_list(F.struct(F.col(value).alias("v"), F.col(count).alias("c")))).alias("_vals"),
        *[agg.alias(name) for name, agg in (sums or {}).items()],
    )
    group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    upto = group.orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return bins.withColumns({
        "_total": F.sum("_bn").over(group),
        "_bin_start": F.sum("_bn").over(upto) - F.col("_bn"),
    })


def value_at(position: Column) -> Column:
    """On a bin row: the value at a 0-based position of its group if this bin holds it, else null.

    Aggregate with ``max`` over a group's bin rows to get the value. The
    running count walks only the bin that holds the position.
    """
    offset = position - F.col("_bin_start")
    holds = (offset >= 0) & (offset < F.col("_bn"))
    start = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(None).cast("long").alias("v"))

    def step(acc, x):
        seen = acc["seen"] + x["c"]
        return F.struct(seen.alias("seen"), F.coalesce(acc["v"], F.when(offset < seen, x["v"])).alias("v"))

    return F.when(holds, F.aggregate(F.col("_vals"), start, step)["v"])


def median_of_bins(scale: float = 100.0) -> Column:
    """Aggregate over a group's bin rows: mean of the two middle values, divided by ``scale``."""
    lo = F.floor((F.col("_total") - 1) / 2)
    hi = F.floor(F.col("_total") / 2)
    return (F.max(value_at(lo)) / F.lit(scale) + F.max(value_at(hi)) / F.lit(scale)) / F.lit(2.0)


def quantile_of_bins(q: float, scale: float = 1.0) -> Column:
    """Aggregate over a group's bin rows: the linearly interpolated q-quantile, divided by ``scale``.

    The interpolation is ``a + (b-a)t`` below the midpoint and ``b - (b-a)(1-t)``
    from it, the form NumPy uses, so results agree to the last bit.
    """
    position = (F.col("_total") - 1) * F.lit(q)
    a = F.max(value_at(F.floor(position))) / F.lit(scale)
    b = F.max(value_at(F.ceil(position))) / F.lit(scale)
    t = F.max(position - F.floor(position))
    return F.when(t < 0.5, a + (b - a) * t).otherwise(b - (b - a) * (F.lit(1.0) - t))
