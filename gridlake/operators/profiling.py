"""Table-agnostic profiling operators: missing values, frequencies, shapes.

Each is a single scan with one aggregate; only schema metadata (column names
and types) is read on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.flags import is_missing


def null_profile(df: DataFrame) -> DataFrame:
    """Missing values per column (null, or NaN in a float column); only columns with any."""
    fields = df.schema.fields
    counts = df.agg(*[
        F.count_if(is_missing(F.col(f.name), f.dataType)).cast("long").alias(f"c{i}")
        for i, f in enumerate(fields)
    ])
    pairs = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"c{i}").alias("missing_count"))
        for i, f in enumerate(fields)
    ])
    return counts.select(F.explode(pairs).alias("p")).select("p.column_name", "p.missing_count").where(
        F.col("missing_count") > 0
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-null value of ``column`` (compared exactly), most frequent first."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).cast("long").alias("count"))
        .orderBy(F.col("count").desc(), F.col(column))
    )


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each table: position, Spark type, and the table's row and column counts.

    Row counts come from Parquet footers where the source allows (no column
    is read); the column list is schema metadata.
    """
    frames = []
    for name, df in tables.items():
        fields = df.schema.fields
        columns = F.array(*[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).cast("long").alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
            )
            for i, f in enumerate(fields)
        ])
        frames.append(
            df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
            .select(
                F.lit(name).alias("table_name"),
                F.explode(columns).alias("c"),
                "row_count",
                F.lit(len(fields)).cast("long").alias("column_count"),
            )
            .select("table_name", "c.column_name", "c.position", "c.data_type", "row_count", "column_count")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
