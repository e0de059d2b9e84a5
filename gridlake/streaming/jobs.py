"""Structured Streaming versions of landing, cleaning and the gold tables.

Interruption records are read as a file stream. Each job keeps its progress
in a checkpoint folder, so a stop and restart neither loses nor repeats rows:

* landing and silver append to Parquet file sinks, whose commit log makes
  every micro-batch land exactly once;
* repeats are removed across the whole stream by a stateful
  ``dropDuplicates``, with no watermark, because a repeat may arrive at any
  time; its state holds a 16-byte fingerprint of each distinct row, not the row;
* the gold tables keep compact streaming aggregates as state (per company
  and duration, per company and cause, per month and company) and, on every
  micro-batch, finish them with the same code as the batch tables and
  overwrite the stored table. The finishing step reads only the compact
  aggregate, whose size does not grow with the number of events.

The state store provider is taken from the session; RocksDB
(``spark.sql.streaming.stateStore.providerClass``) is recommended on clusters
because the de-duplication state grows with the number of distinct rows.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.durations import in_month_range
from gridlake.operators.dedupe import FINGERPRINT, drop_repeats_within_partitions, nan_to_null, row_fingerprint
from gridlake.plans import gold, silver
from gridlake.plans.jobs import SOURCE_TAG
from gridlake.session import new_run_folder, use_utc
from gridlake.sources.lake import write_parquet_overwrite

RAW_TABLE = "interruptions"


def stream_source_path(folder: str, table: str = RAW_TABLE) -> str:
    """A glob naming one table of a folder, usable as a file-stream source.

    The brace glob matches exactly ``<table>.parquet``, whether it is one
    file or a directory of part files that grows over time.
    """
    return f"{folder.rstrip('/')}/{{{table}.parquet}}"


def read_stream(spark: SparkSession, folder: str, table: str = RAW_TABLE,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The table as a stream of new files, with the schema of what is there now."""
    use_utc(spark)
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_source_path(folder, table))


def batch_time() -> Column:
    """Processing time of the current micro-batch as UTC wall-clock ``timestamp_ntz``."""
    return F.current_timestamp().cast("timestamp_ntz")


def stream_distinct_rows(raw: DataFrame) -> DataFrame:
    """Rows of a stream with repeats removed across the whole stream (NaN read as null).

    Repeats are first collapsed inside each input partition, so a hot group of
    copies reaches the state store once per partition rather than once per copy.
    The state holds fingerprints only, a few dozen bytes per distinct row however wide rows are.
    """
    rows = nan_to_null(raw)
    marked = rows.withColumns(row_fingerprint(rows))
    return drop_repeats_within_partitions(marked, FINGERPRINT).dropDuplicates([*FINGERPRINT]).drop(*FINGERPRINT)


def clean_stream(raw: DataFrame) -> DataFrame:
    """Silver rows of a stream: repeats removed across the whole stream."""
    return silver.clean_distinct(stream_distinct_rows(raw), batch_time())


def _run(query) -> None:
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


# --- landing and silver ------------------------------------------------------------------

def land_stream(raw: DataFrame, sink: str, checkpoint: str, source: str = SOURCE_TAG) -> None:
    """Append every record to the bronze table, stamped with the batch's landing time."""
    landed = raw.withColumns({"ingested_at": batch_time(), "source": F.lit(source)}).withColumn(
        "snapshot_date", F.to_date(F.col("ingested_at"))
    )
    _run(
        landed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("snapshot_date")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )


def silver_stream(raw: DataFrame, sink: str, checkpoint: str) -> None:
    """Append cleaned rows to the silver table; a repeat of any earlier row is dropped."""
    _run(
        clean_stream(raw).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )


# --- gold tables kept current ------------------------------------------------------------------

def _keep_table(aggregate: DataFrame, finish, sink: str, checkpoint: str) -> None:
    """Run ``aggregate`` in complete mode; after each batch, finish it and overwrite ``sink``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_parquet_overwrite(finish(batch, _now()), sink)

    _run(
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def company_performance_stream(raw: DataFrame, sink: str, checkpoint: str) -> None:
    hist = gold.company_histogram(clean_stream(raw), ("edb",))
    _keep_table(hist, lambda b, t: gold.finish_company_performance(b, ("edb",), (), t), sink, checkpoint)


def cause_breakdown_stream(raw: DataFrame, sink: str, checkpoint: str) -> None:
    rows = clean_stream(raw).where(F.col("is_unplanned") & F.col("edb").isNotNull())
    agg = gold.cause_aggregates(rows, ("edb", "cause_normalised"))
    _keep_table(agg, gold.finish_cause_breakdown, sink, checkpoint)


def monthly_trend_stream(
    raw: DataFrame, sink: str, checkpoint: str,
    first_month: str = gold.REPORT_FIRST_MONTH, last_month: str = gold.REPORT_LAST_MONTH,
) -> None:
    """Monthly trend; a late row updates its own month's state however late it arrives."""
    rows = clean_stream(raw).where(
        F.col("is_unplanned") & in_month_range("start_datetime", first_month, last_month)
    )
    per_company = gold.monthly_company_aggregates(rows)
    _keep_table(per_company, gold.finish_monthly_trend, sink, checkpoint)


AUDIT_COUNTS = ("rows_read", "distinct_rows", "invalid_duration_removed", "rows_kept")


def cleaning_audit_stream(raw: DataFrame, sink: str, checkpoint: str) -> None:
    """Running audit counts in one query, so that all of them cover the same files at any time.

    Every row read counts once on its own; the rows left after removing repeats
    across the stream count as distinct and as invalid or kept.
    """
    def counted(rows: DataFrame, **counts) -> DataFrame:
        return rows.select(*[counts.get(c, F.lit(0)).cast("long").alias(c) for c in AUDIT_COUNTS])

    valid = F.coalesce(silver.valid_duration(), F.lit(False))
    distinct = counted(silver.with_duration(stream_distinct_rows(raw)),
                       distinct_rows=F.lit(1), invalid_duration_removed=~valid, rows_kept=valid)
    both = counted(raw, rows_read=F.lit(1)).unionByName(distinct)
    _keep_table(both.agg(*[F.sum(c).alias(c) for c in AUDIT_COUNTS]), lambda b, t: b, sink, checkpoint)


def read_cleaning_audit(spark: SparkSession, sink: str) -> DataFrame:
    """The audit row from the stored running counts."""
    counts = spark.read.parquet(sink).select(*[F.coalesce(c, F.lit(0)).alias(c) for c in AUDIT_COUNTS])
    return counts.select(
        "rows_read",
        (F.col("rows_read") - F.col("distinct_rows")).alias("duplicates_removed"),
        "invalid_duration_removed",
        "rows_kept",
    )


# --- runnable queries over a folder ---------------------------------------------------------

def _run_folder(spark: SparkSession, label: str, run_folder: str | None) -> str:
    return run_folder or new_run_folder(spark, label)


def stream_bronze_landing(spark: SparkSession, folder: str, run_folder: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Land interruption records as they arrive; returns the landed table."""
    run = _run_folder(spark, "stream-bronze", run_folder)
    land_stream(read_stream(spark, folder, RAW_TABLE, max_files_per_trigger), f"{run}/bronze", f"{run}/_checkpoint")
    return spark.read.parquet(f"{run}/bronze")


def stream_silver_interruptions(spark: SparkSession, folder: str, run_folder: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean interruption records as they arrive; returns the appended silver table."""
    run = _run_folder(spark, "stream-silver", run_folder)
    silver_stream(read_stream(spark, folder, RAW_TABLE, max_files_per_trigger), f"{run}/silver", f"{run}/_checkpoint")
    return spark.read.parquet(f"{run}/silver")


def stream_company_performance(spark: SparkSession, folder: str, run_folder: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Company performance kept current over a stream; returns the latest table."""
    run = _run_folder(spark, "stream-performance", run_folder)
    company_performance_stream(read_stream(spark, folder, RAW_TABLE, max_files_per_trigger),
                               f"{run}/gold", f"{run}/_checkpoint")
    return spark.read.parquet(f"{run}/gold")


def stream_cause_breakdown(spark: SparkSession, folder: str, run_folder: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Cause breakdown kept current over a stream; returns the latest table."""
    run = _run_folder(spark, "stream-causes", run_folder)
    cause_breakdown_stream(read_stream(spark, folder, RAW_TABLE, max_files_per_trigger),
                           f"{run}/gold", f"{run}/_checkpoint")
    return spark.read.parquet(f"{run}/gold")


def stream_monthly_trend(spark: SparkSession, folder: str, run_folder: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly trend kept current over a stream, late rows included; returns the latest table."""
    run = _run_folder(spark, "stream-monthly", run_folder)
    monthly_trend_stream(read_stream(spark, folder, RAW_TABLE, max_files_per_trigger),
                         f"{run}/gold", f"{run}/_checkpoint")
    return spark.read.parquet(f"{run}/gold")


def stream_cleaning_audit(spark: SparkSession, folder: str, run_folder: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Running cleaning counts over a stream; returns the audit row."""
    run = _run_folder(spark, "stream-audit", run_folder)
    cleaning_audit_stream(read_stream(spark, folder, RAW_TABLE, max_files_per_trigger),
                          f"{run}/counts", f"{run}/_checkpoint")
    return read_cleaning_audit(spark, f"{run}/counts")
