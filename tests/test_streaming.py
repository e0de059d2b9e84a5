"""Streams end with the batch results, and a restart neither loses nor repeats rows.

The input folder holds ``interruptions.parquet`` as a directory of part
files written in three lots; the third lot repeats rows of the first, so
repeats arrive in a later micro-batch than their originals. The stream runs
once over the first two lots, stops, and is restarted from its checkpoint
after the third lot arrives.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gridlake import streaming
from gridlake.plans import gold, silver
from gridlake.sources.tables import table_path


def _nan_safe(v):
    return "NaN" if isinstance(v, float) and v != v else v


def _rows(df, drop=()):
    return sorted((tuple(_nan_safe(v) for v in r) for r in df.drop(*drop).collect()), key=repr)


@pytest.fixture(scope="module")
def lots(spark, data_dir):
    raw = spark.read.parquet(table_path(os.path.join(data_dir, "sf0.001"), "interruptions"))
    with_id = raw.withColumn("_i", F.monotonically_increasing_id())
    first = with_id.where(F.col("_i") % 3 == 0).drop("_i")
    second = with_id.where(F.col("_i") % 3 == 1).drop("_i")
    third = with_id.where(F.col("_i") % 3 == 2).drop("_i").unionByName(first.limit(25))
    return raw, first, second, third


def _run_in_two_parts(spark, lots, job):
    raw, first, second, third = lots
    folder = tempfile.mkdtemp(prefix="gridlake-stream-in-")
    target = f"{folder}/interruptions.parquet"
    first.write.mode("append").parquet(target)
    second.write.mode("append").parquet(target)
    run = tempfile.mkdtemp(prefix="gridlake-stream-run-")
    job(spark, folder, run_folder=run, max_files_per_trigger=1)
    third.write.mode("append").parquet(target)
    out = job(spark, folder, run_folder=run, max_files_per_trigger=1)
    every_row = first.unionByName(second).unionByName(third)
    return out, every_row


def test_landing_is_exactly_once(spark, lots):
    out, every_row = _run_in_two_parts(spark, lots, streaming.stream_bronze_landing)
    assert _rows(out, ("ingested_at", "snapshot_date", "source")) == _rows(every_row)
    assert {r.source for r in out.select("source").distinct().collect()} == {"COMCOM"}


def test_silver_removes_repeats_across_batches(spark, lots):
    out, every_row = _run_in_two_parts(spark, lots, streaming.stream_silver_interruptions)
    batch = silver.clean_interruptions(every_row, "2026-06-09 00:00:00")
    assert _rows(out, ("silver_processed_at",)) == _rows(batch, ("silver_processed_at",))


def test_company_performance_stream_matches_batch(spark, lots):
    out, every_row = _run_in_two_parts(spark, lots, streaming.stream_company_performance)
    batch = gold.company_performance(silver.clean_interruptions(every_row, "2026-06-09 00:00:00"), None)
    assert _rows(out, ("gold_processed_at",)) == _rows(batch)


def test_cause_breakdown_stream_matches_batch(spark, lots):
    out, every_row = _run_in_two_parts(spark, lots, streaming.stream_cause_breakdown)
    batch = gold.cause_breakdown(silver.clean_interruptions(every_row, "2026-06-09 00:00:00"), None)
    assert _rows(out, ("gold_processed_at",)) == _rows(batch)


def test_monthly_trend_stream_matches_batch(spark, lots):
    out, every_row = _run_in_two_parts(spark, lots, streaming.stream_monthly_trend)
    batch = gold.monthly_trend(silver.clean_interruptions(every_row, "2026-06-09 00:00:00"), None)
    assert _rows(out, ("gold_processed_at",)) == _rows(batch)


def test_cleaning_audit_stream_matches_batch(spark, lots):
    out, every_row = _run_in_two_parts(spark, lots, streaming.stream_cleaning_audit)
    assert _rows(out) == _rows(silver.cleaning_audit(every_row))
    assert out.first().duplicates_removed >= 25


def test_partition_pre_dedupe_keeps_every_distinct_row(spark, data_dir):
    from gridlake.operators.dedupe import drop_repeats_within_partitions, nan_to_null

    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(data_dir, "odd")) else os.path.join(data_dir, "odd")
    folder = odd if os.path.isdir(odd) else os.path.join(data_dir, "sf0.001")
    raw = nan_to_null(spark.read.parquet(table_path(folder, "interruptions")))
    hot = raw.limit(1).crossJoin(spark.range(5000)).drop("id")
    source = raw.unionByName(hot).repartition(4)
    pre = drop_repeats_within_partitions(source)
    assert pre.schema == source.schema
    assert pre.count() <= source.dropDuplicates().count() + 4 * 5001
    assert _rows(pre.dropDuplicates()) == _rows(source.dropDuplicates())


def test_pre_dedupe_holds_as_many_rows_however_wide(spark):
    from gridlake.operators.dedupe import drop_repeats_within_partitions

    # 180 MB of distinct rows in one partition; every hundredth row is the same one.
    rows = spark.range(0, 30_000, 1, 1).select(
        F.when(F.col("id") % 100 == 0, 0).otherwise(F.col("id")).alias("n")).withColumn("text", F.repeat(F.lpad("n", 6, "0"), 1000))
    kept = drop_repeats_within_partitions(rows).groupBy("n").count()
    assert kept.agg(F.count("*"), F.max("count")).first() == (29_701, 1)


def test_pre_dedupe_keeps_distinct_rows_when_it_holds_few(spark, monkeypatch):
    from gridlake.operators import dedupe

    monkeypatch.setattr(dedupe, "PRE_COLLAPSE_ROWS", 3)
    rows = spark.range(0, 50_000, 1, 2).select((F.col("id") % 17_000).alias("n"), F.when(F.col("id") % 2 == 0, "even").alias("kind"))
    kept = dedupe.drop_repeats_within_partitions(rows)
    assert _rows(kept.distinct()) == _rows(rows.distinct())


def test_hot_copies_in_a_stream(spark, lots):
    raw, first, second, third = lots
    folder = tempfile.mkdtemp(prefix="gridlake-stream-hot-")
    target = f"{folder}/interruptions.parquet"
    first.unionByName(first.limit(1).crossJoin(spark.range(3000)).drop("id")).write.mode("append").parquet(target)
    second.write.mode("append").parquet(target)
    out = streaming.stream_cleaning_audit(spark, folder, run_folder=tempfile.mkdtemp(prefix="gridlake-hot-run-"))
    every_row = spark.read.parquet(target)
    assert _rows(out) == _rows(silver.cleaning_audit(every_row))
