"""Publishing tables as versions, landing files of mixed precision, and gold kept current by changes."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridlake.plans import gold_changes, jobs, silver
from gridlake.sources.lake import Lake, replaced_copies, select_snapshot, write_parquet_overwrite
from gridlake.sources.tables import read_mixed_files
from gridlake.sources.versions import RUN_MARK, VersionedTables

STAMP = datetime(2026, 6, 9)


def _folder() -> str:
    return tempfile.mkdtemp(prefix="gridlake-publish-")


def _rows(df):
    return sorted(map(str, df.collect()))


def test_readers_get_whole_versions(spark):
    store = VersionedTables(f"{_folder()}/gold")
    with pytest.raises(LookupError):
        store.read(spark, "a")
    for n in range(1, 5):
        tables = {"a": spark.range(n), "b": spark.range(10 * n)}
        assert store.publish(spark, tables, f"day={n}", keep=2) == {"a": n, "b": 10 * n}
        assert store.versions(spark) == list(range(max(1, n - 1), n + 1))
    assert store.read(spark, "a").count() == 4 and store.read(spark, "b", 3).count() == 30
    assert store.label(spark, 3) == "day=3"
    assert sorted(f for f in os.listdir(store.root) if not f.startswith(".")) == ["version=3", "version=4"]


def test_a_stop_while_publishing_leaves_the_version_before(spark, monkeypatch):
    store = VersionedTables(f"{_folder()}/gold")
    store.publish(spark, {"a": spark.range(1)}, "first")
    fails = spark.range(5).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        store.publish(spark, {"a": spark.range(2), "b": fails}, "second")
    assert store.versions(spark) == [1] and store.read(spark, "a").count() == 1 and not store.left_over(spark)
    # A run that ends before the rename leaves a folder that no reader sees.
    os.makedirs(f"{store.root}/_unfinished-x/second/a")
    store.publish(spark, {"a": spark.range(2)}, "second")
    assert store.versions(spark) == [1, 2] and store.read(spark, "a").count() == 2
    assert [p.rpartition("/")[2] for p in store.left_over(spark)] == ["_unfinished-x"]


def test_versions_of_other_runs_are_left_to_their_owner(spark):
    store = VersionedTables(f"{_folder()}/gold")
    store.publish(spark, {"a": spark.range(1)}, "first")
    os.remove(f"{store.root}/version=1/{RUN_MARK}")
    store.publish(spark, {"a": spark.range(2)}, "second", keep=1)
    assert store.versions(spark) == [1, 2] and store.read(spark, "a").count() == 2
    assert [p.rpartition("/")[2] for p in store.left_over(spark, keep=1)] == ["version=1"]


def test_a_number_is_given_once(spark, monkeypatch):
    store = VersionedTables(f"{_folder()}/gold")
    store.publish(spark, {"a": spark.range(1)}, "first")
    monkeypatch.setattr(VersionedTables, "versions", lambda self, spark: [])
    with pytest.raises(Exception, match="[Ee]xist"):
        store.publish(spark, {"a": spark.range(2)}, "late")
    monkeypatch.undo()
    assert store.versions(spark) == [1] and store.read(spark, "a").count() == 1


def test_overwriting_leaves_one_copy_of_own_tables(spark):
    base = _folder()
    for n in (3, 4, 5):
        write_parquet_overwrite(spark.range(n), f"{base}/t")
    assert spark.read.parquet(f"{base}/t").count() == 5 and [f for f in os.listdir(base) if not f.startswith(".")] == ["t"]
    os.remove(f"{base}/t/{RUN_MARK}")
    write_parquet_overwrite(spark.range(6), f"{base}/t")
    kept, = replaced_copies(spark, base)
    assert spark.read.parquet(f"{kept}/t").count() == 5


def test_files_of_mixed_precision(spark):
    folder = _folder()
    nanos = [-1, -1000, -1001, 0, 999, 1_700_000_000_123_456_789, None, -(1 << 63) + 1]

    def write(name, **columns):
        pq.write_table(pa.table(columns), f"{folder}/{name}.parquet", version="2.6")

    write("new", edb=pa.array(["n"] * 8), at=pa.array(nanos, pa.timestamp("ns", "UTC")), local=pa.array(nanos, pa.timestamp("ns")),
          size=pa.array(range(8)))
    write("old", edb=pa.array(["o"]), at=pa.array([-1], pa.timestamp("us", "UTC")), local=pa.array([5], pa.timestamp("us")))
    found = read_mixed_files(spark, folder)
    assert dict(found.dtypes)["at"] == "timestamp" and dict(found.dtypes)["size"] == "bigint"
    micros = [tuple(r) for r in found.orderBy("edb", "size").select("edb", F.unix_micros("at"), F.unix_micros(F.col("local").cast("timestamp"))).collect()]
    wanted = [None if n is None else n // 1000 for n in nanos]
    assert micros == [("n", w, w) for w in wanted] + [("o", -1, 5)]
    assert read_mixed_files(spark, f"{folder}/new.parquet").count() == 8
    result = jobs.land_dataset(spark, "mixed", folder, Lake(_folder()), date(2026, 6, 9), STAMP)
    assert (result.status, result.row_count, result.companies) == ("ok", 9, 2)


@pytest.fixture(scope="module")
def bronze(spark):
    nan, t = float("nan"), datetime(2024, 5, 1, tzinfo=timezone.utc)
    end = lambda m: datetime(2024, 5, 1, 1, m, tzinfo=timezone.utc)
    # Made-up rows: (company, id, end minute, saidi, class); company C leaves, B is corrected, A repeats, D has no company.
    kept = [("A", "1", 3, 0.1, "Unplanned")] * 3 + [("A", "2", 9, nan, "Planned"), (None, "9", 4, 1.5, "unplanned")]
    days = {
        date(2026, 6, 1): kept + [("B", "3", 5, 0.7, "Unplanned"), ("C", "4", 7, 2.25, "Unplanned")],
        date(2026, 6, 3): kept[1:] + [("B", "3", 6, 0.7, "Unplanned"), ("E", None, 7, 0.3, "Unplanned")],
        date(2026, 6, 4): [("A", "2", 9, None, "Planned"), ("B", "3", 6, 0.7, "Unplanned"), ("B", "3", None, 0.7, "Unplanned")],
    }
    rows = [(edb, identifier, t, None if m is None else end(m), kind, "Vegetation", saidi, 0.5, datetime(day.year, day.month, day.day), day)
            for day, found in days.items() for edb, identifier, m, saidi, kind in found]
    return spark.createDataFrame(
        rows, "edb string, interruption_identifier string, start_datetime timestamp, end_datetime timestamp, planned_or_unplanned string, "
              "cause string, saidi_value double, saifi_value double, ingested_at timestamp_ntz, snapshot_date date")


def test_gold_from_changes_equals_full_rebuilds(spark, bronze):
    lake = Lake(_folder())
    after = gold_changes.gold_from_changes(spark, bronze, lake, STAMP)
    days = jobs.landed_days(bronze)
    for version, day in enumerate(days, 1):
        rebuilt = jobs.build_gold_tables(silver.clean_interruptions(select_snapshot(bronze, day), STAMP), STAMP)
        for name, table in rebuilt.items():
            assert _rows(lake.gold.read(spark, name, version).select(table.columns)) == _rows(table), (day, name)
        assert _rows(after.where(F.col("snapshot_date") == F.lit(day)).drop("snapshot_date")) == _rows(rebuilt["company_performance"])
    # A day that is processed again changes nothing.
    gold_changes.bring_to_day(spark, bronze, lake, days[1], days[0], STAMP, keep_versions=9)
    for name in jobs.GOLD_TABLES:
        assert _rows(lake.gold.read(spark, name)) == _rows(lake.gold.read(spark, name, 2))
    assert gold_changes.gold_from_changes(spark, bronze.limit(0), Lake(_folder()), STAMP).count() == 0


def test_only_changed_rows_are_aggregated(bronze):
    days = jobs.landed_days(bronze)
    changes = gold_changes.changed_rows(bronze, days[1], days[0]).groupBy("edb").agg(F.sort_array(F.collect_list("change"))).collect()
    assert dict(map(tuple, changes)) == {"B": [-1, 1], "C": [-1], "E": [1]}


def test_published_versions_come_from_landed_days(spark, bronze):
    rows = jobs.publish_gold_versions(spark, bronze, Lake(_folder()), STAMP, keep_versions=2).collect()
    assert {(r.version, r.snapshot_date, r.is_current) for r in rows} == {(2, date(2026, 6, 3), False), (3, date(2026, 6, 4), True)}
    assert {r.row_count for r in rows if r.table_name == "company_performance" and r.is_current} == {2}
