"""Reading the raw tables a job starts from.

A folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a directory of part files). Schemas come from the Parquet footers;
columns the jobs do not know pass through.
"""

from __future__ import annotations

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.session import use_utc

INTERRUPTIONS = "interruptions"
DISCLOSURES = "disclosures"
BRONZE_INTERRUPTIONS = "bronze_interruptions"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table of a folder; Catalyst prunes columns and pushes filters into it."""
    use_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def read_interruptions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, INTERRUPTIONS)


def read_disclosures(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DISCLOSURES)


def read_bronze_interruptions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BRONZE_INTERRUPTIONS)


# A column in a Parquet footer that stores nanoseconds since 1970, as UTC instants (true) or wall-clock times (false).
NANOSECOND_COLUMN = re.compile(r"^  \w+ int64 (.+?) \(TIMESTAMP\(NANOS,(true|false)\)\)", re.MULTILINE)
FOOTERS_AT_ONCE = 32


def _nanosecond_columns(spark: SparkSession, file: str) -> tuple[tuple[str, str], ...]:
    """Names and kinds of the file's nanosecond columns, from its footer alone."""
    hadoop, parquet = spark._jvm.org.apache.hadoop, spark._jvm.org.apache.parquet.hadoop
    path = hadoop.fs.Path(spark._jvm.java.net.URI(file))
    reader = parquet.ParquetFileReader.open(parquet.util.HadoopInputFile.fromPath(path, spark._jsc.hadoopConfiguration()))
    try:
        return tuple(NANOSECOND_COLUMN.findall(reader.getFileMetaData().getSchema().toString()))
    finally:
        reader.close()


def from_nanoseconds(nanos: Column) -> Column:
    """The instant so many nanoseconds after 1970, cut to the microsecond towards the earlier instant."""
    # Whole numbers divide towards zero, which before 1970 is the later instant.
    below = F.pmod(nanos, F.lit(1000))
    return F.timestamp_micros(F.call_function("div", nanos, F.lit(1000)) - F.when((nanos < 0) & (below > 0), 1).otherwise(0))


def read_mixed_files(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet file or folder whose files may differ in the precision of their timestamps.

    Spark does not read nanosecond timestamps, which other tools write by default. Each file's
    footer tells which of its columns have them; files that agree are read together, and those
    columns become microsecond timestamps. Columns that some files lack are null there. Only
    footers pass through the driver, one small read per file.
    """
    files = spark.read.schema("edb string").parquet(path).inputFiles()
    with ThreadPoolExecutor(max_workers=FOOTERS_AT_ONCE) as pool:
        kinds = list(pool.map(lambda f: _nanosecond_columns(spark, f), files))
    if not any(kinds):
        return spark.read.parquet(path)
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    alike = defaultdict(list)
    for file, kind in zip(files, kinds):
        alike[kind].append(file)
    parts = []
    for kind, group in alike.items():
        reader = spark.read.option("basePath", path) if len(files) > 1 else spark.read
        parts.append(reader.parquet(*group).withColumns({
            name: from_nanoseconds(F.col(f"`{name}`")).cast("timestamp" if utc == "true" else "timestamp_ntz") for name, utc in kind}))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
