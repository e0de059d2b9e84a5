"""Running totals within groups of any size.

A window over a whole group sorts all its rows in one task. Here only a stretch of the group's
order is sorted at a time; what lies before a stretch comes from one row per stretch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Fold = Callable[[Column], Column]
# How the result of a fold over earlier stretches joins that within the row's own one; both skip nulls.
TOGETHER: dict[str, Callable[[Column, Column], Column]] = {
    "max": F.greatest,
    "sum": lambda a, b: F.coalesce(a + b, a, b),
}


def running(rows: DataFrame, keys: Sequence[str], order: str, stretch: Column, totals: Mapping[str, tuple[str, Column]],
            with_row: bool) -> DataFrame:
    """Add ``totals`` (name: ``max`` or ``sum``, and the column) over the rows up to each one by ``order``.

    ``keys`` must not be null and ``stretch`` must not fall along the order. With ``with_row`` the row and
    all others at its place count as well; without it only the rows before it, in any order at one place.
    ``rows`` is read twice.
    """
    fold = {"max": F.max, "sum": F.sum}
    rows = rows.withColumn("_stretch", stretch)
    before = Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*keys, "_stretch").agg(*[fold[kind](value).alias(f"_{name}") for name, (kind, value) in totals.items()])
    sums = sums.withColumns({f"_{name}": fold[kind](f"_{name}").over(before) for name, (kind, _) in totals.items()})
    inside = Window.partitionBy(*keys, "_stretch").orderBy(order)
    if not with_row:
        inside = inside.rowsBetween(Window.unboundedPreceding, -1)
    here = rows.withColumns({name: fold[kind](value).over(inside) for name, (kind, value) in totals.items()})
    return here.join(sums, [*keys, "_stretch"]).withColumns(
        {name: TOGETHER[kind](F.col(f"_{name}"), F.col(name)) for name, (kind, _) in totals.items()}
    ).drop("_stretch", *[f"_{name}" for name in totals])
