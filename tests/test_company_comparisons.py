"""Incidents, restorations, names and clustered files: brute force over made-up and supplied rows."""

from __future__ import annotations

import os
import random
import tempfile
import unicodedata
from collections import Counter
from datetime import datetime, timedelta, timezone

import compare
import pytest
from pyspark.sql import functions as F

from gridlake import queries as q
from gridlake.operators.components import linked_groups
from gridlake.operators.running import running
from gridlake.plans import clustering, companies, comparisons
from gridlake.sources.lake import Lake


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample(data_dir, request):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


@pytest.mark.parametrize("name, sql", [("outage_incidents", comparisons.OUTAGE_INCIDENTS_SQL), ("recalculated_saidi", comparisons.RECALCULATED_SAIDI_SQL)])
def test_against_sql(spark, sample, name, sql):
    assert compare.diff(getattr(q, name)(spark, sample), compare.duckdb_over(sample), sql) is None


def test_running_totals_across_stretches(spark):
    rng = random.Random(1)
    rows = [(rng.choice("ab"), rng.randrange(50), rng.choice([None, 1, 5])) for _ in range(200)]
    df = spark.createDataFrame(rows, "k string, at long, v long")
    values = {"total": ("sum", F.col("v")), "most": ("max", F.col("v"))}
    for r in running(df, ["k"], "at", F.expr("at div 7"), values, with_row=True).collect():
        upto = [v for k, at, v in rows if k == r.k and at <= r["at"] and v is not None]
        assert (r.total, r.most) == ((sum(upto), max(upto)) if upto else (None, None))


def test_incident_gap_is_inclusive(spark):
    t = datetime(2024, 1, 1, tzinfo=timezone.utc)
    # Made-up starts and ends in minutes; the third starts exactly an hour after the first two have ended.
    spans = [(0, 100), (10, 20), (160, 170), (231, 240)]
    rows = [("A", "s", t + timedelta(minutes=a), t + timedelta(minutes=b), "Unknown", 1.0, 0.5, True) for a, b in spans]
    silver = spark.createDataFrame(rows, "edb string, subnetwork string, start_datetime timestamp, end_datetime timestamp, "
                                         "cause_normalised string, saidi_value double, saifi_value double, is_unplanned boolean")
    assert sorted(r.interruptions for r in comparisons.outage_incidents(silver).collect()) == [1, 3]
    assert sorted(r.interruptions for r in comparisons.outage_incidents(silver, 61).collect()) == [4]


def test_slow_restorations_leave_the_row_itself_out(spark):
    t = datetime(2024, 1, 1, tzinfo=timezone.utc)
    durations = [float(d) for d in [*range(1, 41), 7, 40, 500]]
    rows = [("A", str(i), t, d, "Wildlife", 10, True) for i, d in enumerate(durations)]
    schema = ("edb string, interruption_identifier string, start_datetime timestamp, duration_minutes double, cause_normalised string, "
              "customers_interrupted long, is_unplanned boolean")
    found = comparisons.slow_restorations(spark.createDataFrame(rows, schema)).collect()
    for r in found:
        others = sorted(durations[:int(r.interruption_identifier)] + durations[int(r.interruption_identifier) + 1:])
        assert r.limit_minutes == others[-(-9 * len(others) // 10) - 1] and r.is_slow == (r.duration_minutes > r.limit_minutes)
    alone, = comparisons.slow_restorations(spark.createDataFrame(rows[:1], schema)).collect()
    assert (alone.limit_minutes, alone.is_slow) == (None, None)
    share, = comparisons.slow_share_by_company(spark.createDataFrame(found)).collect()
    assert (share.events, share.slow_events) == (43, sum(r.is_slow for r in found))


def test_slow_restorations_hold_for_nine_in_ten(spark, data_dir):
    found = q.slow_restorations(spark, os.path.join(data_dir, "sf0.01"))
    by_hour = found.groupBy(F.hour("start_datetime")).agg(
        F.avg((F.col("duration_minutes") <= F.col("limit_minutes")).cast("int")), F.avg((F.col("duration_minutes") >= F.col("limit_minutes")).cast("int")))
    assert all(within >= 0.85 and beyond >= 0.05 for _, within, beyond in by_hour.collect())


def test_rolling_years_from_stored_summaries(spark, sample):
    cleaned = q.silver_frame(spark, sample).where("edb is not null")
    rows = cleaned.select("edb", F.date_format("start_datetime", "yyyy-MM"), "saidi_value", "duration_minutes", "interruption_identifier").collect()
    place = lambda month: int(month[:4]) * 12 + int(month[5:])
    last = max(place(r[1]) for r in rows)
    windows: dict[tuple, list] = {}
    for r in rows:
        for end in range(place(r[1]), min(last, place(r[1]) + 11) + 1):
            windows.setdefault((r[0], end), []).append(r)
    found = {(r.edb, place(r.month)): r for r in q.rolling_year_reliability(spark, sample).collect()}
    assert set(found) == set(windows)
    for key, events in windows.items():
        r, least = found[key], int(0.49 * len(events))
        durations, names = [e[3] for e in events], len({e[4] for e in events} - {None})
        assert r.events == len(events) and r.total_saidi == round(sum(e[2] or 0 for e in events), 2)
        assert r.approx_median_duration in durations and abs(r.approx_identifiers - names) <= 0.05 * names
        assert min(sum(d <= r.approx_median_duration for d in durations), sum(d >= r.approx_median_duration for d in durations)) >= least


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("most", [0, 15, 40])
def test_similar_names_miss_no_pair(spark, most):
    rng = random.Random(most)
    names = {"".join(rng.choices("abé", k=rng.randint(0, 9))) for _ in range(120)}
    names |= {n[:i] + rng.choice("xy") + n[i + rng.randint(0, 1):] for n in ["kowhai networks", "tussock power"] for i in range(0, 12, 2)}
    found = {frozenset((r.a, r.b)) for r in companies.similar_names(spark.createDataFrame([(n,) for n in names], "name string"), most).collect()}
    assert found == {frozenset((a, b)) for a in names for b in names if a < b and 100 * _distance(a, b) <= most * max(len(a), len(b))}


def test_one_name_per_company(spark):
    # Made-up company names: accents, case, spaces and typing errors, and a chain of small differences.
    filed = Counter({"Kōwhai Networks": 5, "KOWHAI  networks ": 2, "Kowhai Network": 1, "Rimu": 2, "Rima": 2, "": 1, " ": 1})
    other = Counter({"Kowhai Networks": 9, "Tussock Power": 1})
    table = lambda names: spark.createDataFrame([(n,) for n in names.elements()] + [(None,)], "edb string")
    found = {r.edb: r for r in companies.company_name_mapping(table(filed), table(other)).collect()}
    assert set(found) == set(filed) | set(other)
    assert {n: r.canonical_edb for n, r in found.items() if "etw" in n.lower()} == dict.fromkeys(
        ["Kōwhai Networks", "KOWHAI  networks ", "Kowhai Network", "Kowhai Networks"], "Kowhai Networks")
    assert found["Kōwhai Networks"].score == 1 and found["Kowhai Network"].score == pytest.approx(1 - 1 / 15)
    assert (found["Kōwhai Networks"].interruption_rows, found["Kowhai Networks"].disclosure_rows) == (5, 9)
    assert found["Rimu"].canonical_edb == "Rimu" and found[" "].canonical_edb == ""
    assert unicodedata.normalize("NFD", "ō") != "ō"


def test_linked_groups_along_a_chain(spark):
    links = [(f"{i:02d}", f"{i + 1:02d}") for i in range(20)] + [("x", "y")]
    found = {r.member: r.group for r in linked_groups(spark.createDataFrame(links, "a string, b string")).collect()}
    assert found == {**{f"{i:02d}": "00" for i in range(21)}, "x": "x", "y": "x"}
    assert linked_groups(spark.createDataFrame([], "a string, b string")).count() == 0


def test_clustered_silver(spark, sample):
    lake = Lake(tempfile.mkdtemp(prefix="gridlake-clustered-"))
    costs = q.clustered_silver(spark, sample, lake).collect()
    cleaned = q.silver_frame(spark, sample)
    stored = spark.read.parquet(lake.silver("clustered_interruptions"))
    assert sorted(map(str, stored.collect())) == sorted(map(str, cleaned.select(stored.columns).collect()))
    total = cleaned.count()
    assert sum(r.matching_rows for r in costs if r.edb is None) == total
    assert len({(r.edb, r.month) for r in costs}) == len(costs)
    for r in costs:
        assert 0 <= r.rows_read - r.matching_rows <= (0.2 if r.edb and r.month else 0.45) * total
    bounds = spark.read.parquet(lake.audit("clustered_interruptions"))
    few = clustering.read_company(spark, bounds, q.DEFAULT_COMPANY, "2024-06-01", "2024-07-01")
    assert len(few.inputFiles()) < bounds.count() / 4
    assert clustering.read_company(spark, bounds, "!", "2024-06-01", "2024-07-01").count() == 0


def test_company_events_from_few_files(spark, sample):
    assert sorted(map(str, q.clustered_company_events(spark, sample).collect())) == sorted(map(str, q.company_events(spark, sample).collect()))
