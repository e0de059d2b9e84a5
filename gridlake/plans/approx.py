"""Approximate duration quantiles and identifier counts for very large inputs.

Each uses a mergeable sketch, so map tasks summarise their rows and only
small sketches are shuffled: a Greenwald-Khanna summary for quantiles
(``percentile_approx``) and HyperLogLog++ for distinct counts. The sketch
accuracy is set well inside the rank and count error the reports promise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 1/accuracy bounds the rank error as a fraction of the group's rows:
# 0.1 %, well inside the 1 % the reports promise.
QUANTILE_ACCURACY = 1000
# Relative standard deviation of the distinct count: 1 %, so 5 % is 5 sigma.
DISTINCT_RSD = 0.01
REPORT_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_median_duration_by_company(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per company: exact count of durations and an approximate median duration."""
    return silver.where(F.col("edb").isNotNull()).groupBy("edb").agg(
        F.count("duration_minutes").cast("long").alias("events"),
        F.percentile_approx("duration_minutes", 0.5, accuracy).alias("approx_median_duration"),
    )


def approx_duration_quantiles(
    silver: DataFrame, quantiles: Sequence[float] = REPORT_QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Industry-wide approximate quantiles of cleaned durations, one row per q."""
    qs = [float(q) for q in quantiles]
    sketch = silver.agg(
        F.count("duration_minutes").alias("_n"),
        F.percentile_approx("duration_minutes", F.array(*[F.lit(q) for q in qs]), accuracy).alias("_v"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return sketch.where(F.col("_n") > 0).select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.value").alias("value")
    )


def approx_distinct_identifiers(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per company on raw rows: exact row count and approximate distinct identifiers."""
    return raw.where(F.col("edb").isNotNull()).groupBy("edb").agg(
        F.count(F.lit(1)).cast("long").alias("exact_rows"),
        F.approx_count_distinct("interruption_identifier", rsd).cast("long").alias("approx_identifiers"),
    )
