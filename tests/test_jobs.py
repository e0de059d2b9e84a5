"""Lake jobs: dated snapshots, reruns, failing datasets, pass-through columns and backfill."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from gridlake import queries as q
from gridlake.plans import jobs, reports
from gridlake.sources.lake import Lake, read_snapshot, read_snapshots, snapshot_folder
from gridlake.sources.tables import table_path

DAY1 = date(2026, 6, 8)
DAY2 = date(2026, 6, 9)
STAMP = datetime(2026, 6, 9, 2, 0, 0)


@pytest.fixture(scope="module")
def sample(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _lake() -> Lake:
    return Lake(tempfile.mkdtemp(prefix="gridlake-lake-"))


def _nan_safe(v):
    return "NaN" if isinstance(v, float) and v != v else v


def _rows(df, drop=()):
    return sorted((tuple(_nan_safe(v) for v in r) for r in df.drop(*drop).collect()), key=repr)


def test_same_day_rerun_replaces_only_that_day(spark, sample):
    lake = _lake()
    datasets = q.raw_datasets(sample)
    jobs.ingest_bronze(spark, datasets, lake, DAY1, STAMP).collect()
    jobs.ingest_bronze(spark, datasets, lake, DAY2, STAMP).collect()
    again = jobs.ingest_bronze(spark, datasets, lake, DAY1, datetime(2026, 6, 10)).collect()
    assert all(r.status == "ok" for r in again)
    base = lake.bronze(jobs.INTERRUPTIONS_DATASET)
    landed = read_snapshots(spark, base)
    counts = {r.snapshot_date: r["count"] for r in landed.groupBy("snapshot_date").count().collect()}
    raw_rows = spark.read.parquet(table_path(sample, "interruptions")).count()
    assert counts == {DAY1: raw_rows, DAY2: raw_rows}
    stamps = {r.snapshot_date: r.ingested_at for r in landed.select("snapshot_date", "ingested_at").distinct().collect()}
    assert stamps == {DAY1: datetime(2026, 6, 10), DAY2: STAMP}


def test_failing_dataset_does_not_stop_the_others(spark, sample):
    lake = _lake()
    no_edb = tempfile.mkdtemp(prefix="gridlake-noedb-")
    spark.read.parquet(table_path(sample, "disclosures")).drop("edb").write.mode("overwrite").parquet(
        f"{no_edb}/t.parquet")
    datasets = {
        "missing": f"{no_edb}/does_not_exist.parquet",
        "no_edb": f"{no_edb}/t.parquet",
        jobs.INTERRUPTIONS_DATASET: table_path(sample, "interruptions"),
    }
    rows = {r.dataset: r for r in jobs.ingest_bronze(spark, datasets, lake, DAY2, STAMP).collect()}
    assert rows["missing"].status == "failed" and rows["missing"].row_count is None
    assert rows["no_edb"].status == "failed" and "edb" in rows["no_edb"].error
    ok = rows[jobs.INTERRUPTIONS_DATASET]
    assert ok.status == "ok" and ok.error is None and ok.row_count > 0
    assert not os.path.exists(snapshot_folder(lake.bronze("no_edb"), DAY2))


def test_landing_keeps_every_row_and_column(spark, sample):
    lake = _lake()
    jobs.ingest_bronze(spark, q.raw_datasets(sample), lake, DAY2, STAMP).collect()
    landed = read_snapshot(spark, lake.bronze(jobs.FULL_DATASET), DAY2)
    original = spark.read.parquet(table_path(sample, "disclosures"))
    assert landed.columns == original.columns + ["ingested_at", "source"]
    assert _rows(landed, ("ingested_at", "source")) == _rows(original)
    assert {r.source for r in landed.select("source").distinct().collect()} == {"COMCOM"}


def test_extra_columns_reach_silver_and_other_days_never_mix(spark, sample):
    lake = _lake()
    bronze = spark.read.parquet(table_path(sample, "bronze_interruptions")).withColumn(
        "feeder_note", F.lit("made-up extra column"))
    out = jobs.refresh_silver(spark, bronze, lake, DAY1, STAMP)
    assert "feeder_note" in out.columns and "ingested_at" in out.columns
    day1_raw = bronze.where(F.col("snapshot_date") == F.lit(DAY1)).count()
    assert 0 < out.count() <= day1_raw
    # An empty day gives an empty snapshot, and leaves the other day in place.
    empty = jobs.refresh_silver(spark, bronze, lake, date(2030, 1, 1), STAMP)
    assert empty.count() == 0
    assert read_snapshot(spark, lake.silver(jobs.INTERRUPTIONS_DATASET), DAY1).count() == out.count()


def test_backfill_day_equals_single_day_refresh(spark, sample):
    bronze = spark.read.parquet(table_path(sample, "bronze_interruptions"))
    all_days = jobs.backfill_silver(spark, bronze, _lake(), STAMP)
    days = sorted(r.snapshot_date for r in all_days.select("snapshot_date").distinct().collect())
    assert len(days) == 4
    for day in (days[0], days[-1]):
        single = jobs.refresh_silver(spark, bronze, _lake(), day, STAMP)
        from_backfill = all_days.where(F.col("snapshot_date") == F.lit(day)).drop("snapshot_date")
        assert _rows(from_backfill) == _rows(single)


def test_lake_refresh_rerun_after_stop_gives_same_tables(spark, sample):
    datasets = q.raw_datasets(sample)
    clean = _lake()
    first = {(r.layer, r.table_name): r.row_count for r in jobs.lake_refresh(spark, datasets, clean, DAY2, STAMP).collect()}
    assert set(first) == {("bronze", "interruptions_2025"), ("bronze", "full_2026"), ("silver", "interruptions_2025"),
                          ("gold", "company_performance"), ("gold", "cause_breakdown"), ("gold", "monthly_trend")}
    # A run stopped after landing and cleaning, then started again from the top.
    stopped = _lake()
    jobs.ingest_bronze(spark, datasets, stopped, DAY2, STAMP).collect()
    jobs.refresh_silver(spark, read_snapshots(spark, stopped.bronze(jobs.INTERRUPTIONS_DATASET)), stopped, DAY2, STAMP)
    again = {(r.layer, r.table_name): r.row_count for r in jobs.lake_refresh(spark, datasets, stopped, DAY2, STAMP).collect()}
    assert again == first
    for table in jobs.GOLD_TABLES:
        assert _rows(clean.gold.read(spark, table)) == _rows(stopped.gold.read(spark, table))
    twice = {(r.layer, r.table_name): r.row_count for r in jobs.lake_refresh(spark, datasets, clean, DAY2, STAMP).collect()}
    assert twice == first


def test_snapshot_inventory_counts_each_day(spark, sample):
    bronze = spark.read.parquet(table_path(sample, "bronze_interruptions"))
    inv = {r.snapshot_date: r for r in jobs.snapshot_inventory(bronze).collect()}
    per_day = {r.snapshot_date: r["count"] for r in bronze.groupBy("snapshot_date").count().collect()}
    assert {d: r.rows for d, r in inv.items()} == per_day
    assert all(r.distinct_rows <= r.rows for r in inv.values())


def test_snapshot_changes_match_brute_force_counts(spark):
    from collections import Counter

    nan = float("nan")
    # Made-up rows (company, id, value) for three landed days with a gap in the calendar.
    days = {
        date(2026, 6, 1): [("A", 1, 1.0)] * 3 + [("B", 2, None), ("C", 3, 2.0)],
        date(2026, 6, 4): [("A", 1, 1.0), ("B", 2, nan), ("D", 4, 5.0), ("D", 4, 5.0)],
        date(2026, 6, 5): [("A", 1, 1.0), ("C", 3, 2.0), ("D", 4, 5.0), ("E", None, None)],
    }
    rows = [(edb, ident, value, datetime(d.year, d.month, d.day, h % 24), d)
            for d, entries in days.items() for h, (edb, ident, value) in enumerate(entries)]
    bronze = spark.createDataFrame(
        rows, "edb string, interruption_identifier long, saidi_value double, ingested_at timestamp_ntz, "
              "snapshot_date date")
    got = {r.snapshot_date: (r.rows, r.rows_added, r.rows_removed) for r in jobs.snapshot_changes(bronze).collect()}

    def counted(entries):
        return Counter((e, i, None if v is None or v != v else v) for e, i, v in entries)

    ordered = sorted(days)
    expected = {}
    for before, now in zip(ordered, ordered[1:]):
        b, n = counted(days[before]), counted(days[now])
        expected[now] = (sum(n.values()), sum((n - b).values()), sum((b - n).values()))
    assert got == expected
    # NaN and null are one value: B on the second day is not a change of B on the first.
    assert expected[date(2026, 6, 4)] == (4, 2, 3)


def test_corrected_events_match_brute_force(spark):
    nan = float("nan")
    t = datetime(2025, 1, 10, 8, 0)

    def at(minutes):
        return None if minutes is None else datetime(2025, 1, 10, 8, minutes)

    # Made-up events (company, id, saidi, end minute) on three landed days with a gap in the calendar:
    # A is corrected, B keeps its end through repeats, C gains an end, D gains a second end
    # (not a correction), E skips the middle day, F is corrected with NaN read as null.
    days = {
        date(2026, 6, 1): [("A", "a", 1.0, 30), ("B", "b", 2.0, 10), ("B", "b", 2.0, 10), ("B", "b", 2.0, 10),
                           ("C", "c", None, None), ("D", "d", 1.0, 5), ("E", "e", 1.0, 7), ("F", "f", nan, 20)],
        date(2026, 6, 3): [("A", "a", 1.0, 45), ("B", "b", 2.0, 10), ("C", "c", None, 15), ("D", "d", 1.0, 5),
                           ("D", "d", 1.0, 6), ("F", "f", None, 25)],
        date(2026, 6, 4): [("A", "a", 1.0, 40), ("B", "b", 2.0, 10), ("C", "c", None, 15), ("D", "d", 1.0, 5),
                           ("D", "d", 1.0, 6), ("E", "e", 1.0, 9), ("F", "f", None, 25)],
    }
    rows = [(edb, ident, t, at(end), saidi, datetime(d.year, d.month, d.day, 1), d)
            for d, entries in days.items() for edb, ident, saidi, end in entries]
    bronze = spark.createDataFrame(
        rows, "edb string, interruption_identifier string, start_datetime timestamp, end_datetime timestamp, "
              "saidi_value double, ingested_at timestamp_ntz, snapshot_date date")
    got = sorted(tuple(r) for r in jobs.corrected_events(bronze).collect())

    def events(entries):
        out = {}
        for edb, ident, saidi, end in entries:
            key = (edb, ident, t, None if saidi is None or saidi != saidi else saidi)
            out.setdefault(key, set()).add(at(end))
        return out

    def minutes(end):
        return None if end is None else (end - t).total_seconds() / 60

    def earliest(ends):
        known = [e for e in ends if e is not None]
        return min(known) if known else None

    expected = []
    ordered = sorted(days)
    for before_day, day in zip(ordered, ordered[1:]):
        before, now = events(days[before_day]), events(days[day])
        for key in now.keys() & before.keys():
            removed, added = before[key] - now[key], now[key] - before[key]
            if removed and added:
                old, new = earliest(removed), earliest(added)
                expected.append((day, before_day, *key, old, new, minutes(old), minutes(new), len(removed), len(added)))
    assert got == sorted(expected)
    assert {(r[0], r[2]) for r in got} == {(date(2026, 6, 3), "A"), (date(2026, 6, 3), "C"), (date(2026, 6, 3), "F"),
                                          (date(2026, 6, 4), "A")}


def _unreadable(name="broken.parquet") -> str:
    # A file that is no Parquet file, made up for the test.
    path = os.path.join(tempfile.mkdtemp(prefix="gridlake-broken-"), name)
    with open(path, "wb") as f:
        f.write(b"not a parquet file at all")
    return path


def test_refresh_stops_when_landing_fails_and_keeps_earlier_tables(spark, sample):
    lake = _lake()
    datasets = q.raw_datasets(sample)
    jobs.lake_refresh(spark, datasets, lake, DAY1, STAMP).collect()
    tables = [snapshot_folder(lake.bronze(jobs.INTERRUPTIONS_DATASET), DAY1),
              snapshot_folder(lake.silver(jobs.INTERRUPTIONS_DATASET), DAY1),
              *[f"{lake.gold.folder(spark)}/{name}" for name in jobs.GOLD_TABLES]]
    before = [_rows(spark.read.parquet(t)) for t in tables]
    broken = {**datasets, jobs.INTERRUPTIONS_DATASET: _unreadable()}
    for day in (DAY1, DAY2):
        with pytest.raises(RuntimeError, match=f"{jobs.INTERRUPTIONS_DATASET}.*\n?.*parquet"):
            jobs.lake_refresh(spark, broken, lake, day, datetime(2026, 6, 10))
        assert [_rows(spark.read.parquet(t)) for t in tables] == before


def test_backfill_empties_days_without_valid_rows_and_returns_landed_days_only(spark, sample):
    lake = _lake()
    bronze = spark.read.parquet(table_path(sample, "bronze_interruptions"))
    jobs.backfill_silver(spark, bronze, lake, STAMP).count()
    invalid = F.when(F.col("snapshot_date") == F.lit(DAY1), F.col("start_datetime")).otherwise(F.col("end_datetime"))
    later = bronze.where(F.col("snapshot_date") >= F.lit(DAY1)).withColumn("end_datetime", invalid)
    days = {r[0] for r in jobs.backfill_silver(spark, later, lake, STAMP).select("snapshot_date").distinct().collect()}
    assert days == {DAY2}
    assert read_snapshot(spark, lake.silver(jobs.INTERRUPTIONS_DATASET), DAY1).count() == 0


def test_stream_collapse_holds_distinct_rows_only(spark):
    from gridlake.operators.dedupe import drop_repeats_within_partitions

    repeated = spark.range(300_000).selectExpr("id % 3 AS a", "repeat('x', 500) AS b").coalesce(1)
    assert drop_repeats_within_partitions(repeated).count() == 3
    nested = spark.range(10).selectExpr("array(1, 2) AS a")
    assert drop_repeats_within_partitions(nested).distinct().count() == 1


def test_dashboard_reads_only_stored_gold(spark, sample):
    lake = _lake()
    found = q.dashboard_from_gold(spark, sample, lake=lake)
    perf, causes = (lake.gold.read(spark, n) for n in ("company_performance", "cause_breakdown"))
    row = found.first()
    assert found.count() == 1 and all(lake.gold.root in path for path in found.inputFiles())
    assert tuple(row)[:12] == tuple(reports.dashboard_summary(perf, causes).first())
    companies = sorted(sorted(perf.collect(), key=lambda r: r.edb, reverse=True), key=lambda r: r.total_saidi)
    assert [(c.edb, c.total_saidi) for c in row.ranking] == [(r.edb, r.total_saidi) for r in companies]
    labels = {r.edb: r.performance for r in reports.performance_ranking(perf).collect()}
    assert {c.edb: c.performance for c in row.ranking} == labels
    assert row.ranking[0].edb == row.best_edb and row.ranking[-1].edb == row.worst_edb
    worst = sorted((r for r in causes.collect() if r.edb == row.worst_edb), key=lambda r: (-r.cause_share, r.cause_normalised))
    assert [tuple(c) for c in row.worst_causes] == [(r.cause_normalised, r.cause_share, r.total_saidi) for r in worst]
    assert reports.dashboard(perf.limit(0), causes).count() == 0
    assert reports.dashboard(perf, causes.limit(0)).first().worst_causes == []
