"""Exact medians and quartiles from a histogram, checked against brute force.

The values are random integers made up for the test; a tiny bin width forces
many bins, runs of equal values across bin edges and groups of one value.
"""

from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F

from gridlake.operators.quantiles import binned_histogram, median_of_bins, quantile_of_bins, value_histogram


def _numpy_style_quantile(values, q):
    xs = sorted(values)
    pos = (len(xs) - 1) * q
    lo, hi = int(pos // 1), int(-(-pos // 1))
    a, b, t = xs[lo], xs[hi], pos - lo
    return a + (b - a) * t if t < 0.5 else b - (b - a) * (1 - t)


def test_binned_quantiles_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for g in range(6):
        size = [1, 2, 3, 50, 400, 1200][g]
        rows += [(f"g{g}", rng.choice([rng.randint(0, 40), rng.randint(0, 5000)])) for _ in range(size)]
    df = spark.createDataFrame(rows, "g string, v long")
    hist = value_histogram(df, ["g"], "v")
    by_group = {}
    for g, v in rows:
        by_group.setdefault(g, []).append(v)
    for width in (3, 1000):
        bins = binned_histogram(hist, ["g"], "v", sums={"_rows": F.sum("n")}, bin_width=width)
        out = bins.groupBy("g").agg(
            F.max("_total").alias("total"),
            F.sum("_rows").alias("rows"),
            median_of_bins(scale=1.0).alias("m"),
            *[quantile_of_bins(q).alias(f"q{i}") for i, q in enumerate((0.25, 0.5, 0.75))],
        ).collect()
        assert {r.g for r in out} == set(by_group)
        for r in out:
            values = by_group[r.g]
            assert r.total == len(values) == r.rows
            assert r.m == statistics.median(values), (r.g, width)
            for i, q in enumerate((0.25, 0.5, 0.75)):
                assert r[f"q{i}"] == _numpy_style_quantile(values, q), (r.g, q, width)


def test_global_quantiles_without_keys(spark):
    rng = random.Random(11)
    values = [rng.randint(0, 30000) for _ in range(2001)] + [5] * 300
    df = spark.createDataFrame([(v,) for v in values], "v long")
    bins = binned_histogram(value_histogram(df, [], "v"), [], "v", bin_width=7)
    r = bins.agg(median_of_bins(scale=1.0).alias("m"), quantile_of_bins(0.25).alias("p25"),
                 F.max("_total").alias("n")).first()
    assert r.n == len(values)
    assert r.m == statistics.median(values)
    assert r.p25 == _numpy_style_quantile(values, 0.25)
