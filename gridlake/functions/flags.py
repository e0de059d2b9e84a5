"""Row-level flags and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

WORSE = "Worse than average"
BETTER = "Better than average"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_unplanned(planned_or_unplanned: Column | str) -> Column:
    """Cleaned flag: lower-cased text equals 'unplanned' (not trimmed); null is false."""
    return F.coalesce(F.lower(_col(planned_or_unplanned)) == F.lit("unplanned"), F.lit(False))


def is_unplanned_exact(planned_or_unplanned: Column | str) -> Column:
    """Raw-overview flag: text equals 'Unplanned' exactly; null is false."""
    return F.coalesce(_col(planned_or_unplanned) == F.lit("Unplanned"), F.lit(False))


def label_vs_average(gap: Column | str) -> Column:
    """'Worse than average' for a positive gap, else 'Better than average'."""
    return F.when(_col(gap) > 0, F.lit(WORSE)).otherwise(F.lit(BETTER))


def nan_as_null(col: Column | str) -> Column:
    """NaN read as a missing value."""
    return F.nanvl(_col(col), F.lit(None).cast("double"))


def is_missing(col: Column | str, data_type) -> Column:
    """Null, or NaN in a floating-point column."""
    c = _col(col)
    if isinstance(data_type, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()
