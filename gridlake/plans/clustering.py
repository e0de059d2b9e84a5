"""Silver stored so that looking up a company, a month or both reads few of its files.

Rows are laid out along a space-filling curve (Z-order) over company and start time, both measured by
the share of rows before them, so that busy companies and months get more files. Every file then holds a
few neighbouring companies and a short time. A small table of each file's bounds tells which ones to open.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.functions.durations import month_bucket, utc_instant
from gridlake.sources.lake import write_parquet_overwrite

# Each direction is cut into 2^BITS steps.
BITS = 5
LEAST_FILES = 64
ROWS_PER_FILE = 2_000_000


def along_curve(silver: DataFrame) -> DataFrame:
    """``silver`` (stored) with ``_curve``, each row's place on the curve."""
    steps = 1 << BITS
    per_company = silver.groupBy(F.coalesce("edb", F.lit("")).alias("_edb")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per company.
    before = F.sum("_n").over(Window.orderBy("_edb").rowsBetween(Window.unboundedPreceding, -1))
    companies = per_company.select(
        "_edb", F.floor(F.coalesce(before, F.lit(0)) * steps / F.sum("_n").over(Window.partitionBy())).alias("_x"))
    micros = F.unix_micros("start_datetime").cast("double")
    bounds = silver.select(micros.alias("t")).approxQuantile("t", [i / steps for i in range(1, steps)], 0.005)
    later = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<double>"), lambda b: b <= micros))
    placed = silver.join(companies, F.coalesce("edb", F.lit("")) == F.col("_edb")).withColumn("_y", later.cast("long"))
    bits = [F.shiftleft(F.shiftright(F.col(c), i).bitwiseAND(1), 2 * i + (c == "_x")) for i in range(BITS) for c in ("_x", "_y")]
    return placed.withColumn("_curve", sum(bits[1:], bits[0])).drop("_edb", "_x", "_y")


def write_clustered(silver: DataFrame, path: str, files: int | None = None) -> None:
    """Store ``silver`` (itself stored, as it is read three times) in this layout."""
    files = files or max(LEAST_FILES, silver.count() // ROWS_PER_FILE)
    ordered = along_curve(silver).repartitionByRange(files, "_curve", "edb", "start_datetime")
    write_parquet_overwrite(ordered.sortWithinPartitions("edb", "start_datetime").drop("_curve"), path)


def file_bounds(stored: DataFrame) -> DataFrame:
    """Per file of a stored table: its rows, and the smallest and largest company and start time."""
    return stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("edb").alias("first_edb"), F.max("edb").alias("last_edb"),
        F.min("start_datetime").alias("first_start"), F.max("start_datetime").alias("last_start"))


def read_company(spark: SparkSession, bounds: DataFrame, company: str, from_ts: datetime | str, to_ts: datetime | str) -> DataFrame:
    """The rows of those files that may hold starts of the company in [from, to); only their names reach the driver."""
    wanted = bounds.where((F.col("first_edb") <= company) & (F.col("last_edb") >= company)
                          & (F.col("first_start") < utc_instant(to_ts)) & (F.col("last_start") >= utc_instant(from_ts)))
    files = [r.file for r in wanted.select("file").collect()]
    if not files:  # any file has the columns
        return spark.read.parquet(*[r.file for r in bounds.select("file").take(1)]).limit(0)
    return spark.read.parquet(*files)


def lookup_costs(stored: DataFrame, bounds: DataFrame) -> DataFrame:
    """For each company, each month and each pair with rows: matching rows, and rows of the files to be read.

    Only counts per company and month meet the table of files.
    """
    pairs = stored.groupBy("edb", month_bucket("start_datetime").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(None).cast("string")
    named = pairs.where("edb is not null")
    lookups = named.select("edb", "month", "n").unionAll(named.select("edb", none, "n")).unionAll(pairs.select(none, "month", "n"))
    lookups = lookups.groupBy("edb", "month").agg(F.sum("n").alias("matching_rows"))
    begin = F.to_timestamp(F.concat("month", F.lit("-01")))
    lookups = lookups.withColumns({"begin": begin, "end": F.add_months(begin, 1).cast("timestamp")})
    may_match = (F.col("edb").isNull() | F.col("edb").between(F.col("first_edb"), F.col("last_edb"))) & (
        F.col("month").isNull() | ((F.col("first_start") < F.col("end")) & (F.col("last_start") >= F.col("begin"))))
    return lookups.join(F.broadcast(bounds), may_match).groupBy("edb", "month", "matching_rows").agg(
        F.sum("rows").alias("rows_read")).select("edb", "month", "matching_rows", "rows_read")
