"""Planning tables on made-up interruptions with values worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from gridlake.functions.causes import CAUSE_VOCABULARY
from gridlake.plans import jobs, planning


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def test_storm_day_is_set_apart(spark):
    rows = [("Alpha", at(f"2024-05-{d:02d} 12:00"), 1.0 + d % 2, True) for d in range(1, 21)]
    rows += [("Alpha", at("2024-06-01 23:59:59"), 500.0, True), ("Alpha", at("2024-06-02 00:00"), None, True),
             ("Alpha", at("2024-06-03 00:00"), 900.0, False), (None, at("2024-06-03 00:00"), 900.0, True),
             ("Beta", at("2024-06-03 00:00"), 40.0, True), ("Gamma", at("2024-06-03 00:00"), None, True)]
    silver = spark.createDataFrame(rows, "edb string, start_datetime timestamp, saidi_value double, is_unplanned boolean")
    found = {r.edb: r for r in planning.storm_adjusted_performance(silver).collect()}
    alpha, beta, gamma = found["Alpha"], found["Beta"], found["Gamma"]
    assert (alpha.unplanned_saidi, alpha.adjusted_saidi, alpha.adjusted_rank) == (530.0, 30.0, 2)
    assert alpha.major_event_dates == [date(2024, 6, 1)]
    assert (beta.threshold, beta.major_event_dates, beta.adjusted_saidi, beta.adjusted_rank) == (None, [], 40.0, 1)
    assert (gamma.unplanned_saidi, gamma.adjusted_saidi, gamma.adjusted_rank) == (0.0, 0.0, 3)
    assert len(found) == 3


@pytest.mark.parametrize("split", [False, True])
def test_peaks_count_what_is_open(spark, split):
    long = [("2024-03-20 00:00", "2024-06-01 00:00")]
    if split:  # two interruptions that meet count as the one they make up
        long = [("2024-03-20 00:00", "2024-04-10 06:00"), ("2024-04-10 06:00", "2024-06-01 00:00")]
    rows = [("Alpha", at(a), at(b), 10) for a, b in long] + [
        ("Alpha", at("2024-04-10 05:00"), at("2024-04-10 07:00"), 5),
        ("Alpha", at("2024-04-10 07:00"), at("2024-04-10 08:00"), None),
        ("Alpha", at("2024-04-30 23:00"), at("2024-05-01 00:00"), 90),
        ("Alpha", at("2025-03-31 23:00"), at("2025-04-02 00:00"), 1),
        (None, at("2024-04-10 05:00"), at("2024-04-10 07:00"), 5)]
    silver = spark.createDataFrame(
        rows, "edb string, start_datetime timestamp, end_datetime timestamp, customers_interrupted bigint")
    found = planning.peak_concurrent_outages(silver).selectExpr(
        "edb", "month", "peak_open", "unix_seconds(peak_open_at)", "peak_customers").collect()
    assert sorted(map(tuple, found)) == [
        ("Alpha", "2024-04", 2, int(at("2024-04-10 05:00").timestamp()), 100),
        ("Alpha", "2024-05", 1, int(at("2024-05-01 00:00").timestamp()), 10),
        ("Alpha", "2025-03", 1, int(at("2025-03-31 23:00").timestamp()), 1)]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_suggestions_match_brute_force(spark):
    causes = ["vegetaton", " VEGETATON ", "Vegetation", None, "", "végétation", "something else entirely", "lightnin"]
    found = {r.cleaned_key: tuple(r)[1:] for r in planning.cause_mapping_suggestions(
        spark.createDataFrame([(c,) for c in causes], "cause string")).collect()}
    expected = {}
    for key, rows in {"vegetaton": 2, "": 1, "végétation": 1, "something else entirely": 1, "lightnin": 1}.items():
        distance, near = min((edit_distance(key, k), k) for k in CAUSE_VOCABULARY)
        expected[key] = (rows, near, CAUSE_VOCABULARY[near], distance) if distance <= 3 else (rows, None, None, distance)
    assert found == expected


def test_history_rebuilds_every_landed_day(spark):
    nan, days = float("nan"), [date(2026, 6, d) for d in (1, 2, 5, 6)]
    landed = {"same": [1, 1, 1, 1], "twice": [2, 2, 1, 1], "back": [1, 0, 1, 0], "new": [0, 0, 0, 3]}
    rows = [(name, value, day, day) for name, counts in landed.items() for day, n in zip(days, counts)
            for value in [nan if name == "same" else None] * n]
    rows += [("same", None, days[0], days[0])]  # differs from the row with NaN
    bronze = spark.createDataFrame(rows, "edb string, saidi_value double, snapshot_date date, ingested_at date")
    found = [(r.edb, str(r.saidi_value), days.index(r.first_day), days.index(r.last_day), r.copies, r.is_current)
             for r in jobs.landed_row_history(bronze).collect()]
    assert sorted(found) == [
        ("back", "None", 0, 0, 1, False), ("back", "None", 2, 2, 1, False), ("new", "None", 3, 3, 3, True),
        ("same", "None", 0, 0, 1, False), ("same", "nan", 0, 3, 1, True),
        ("twice", "None", 0, 1, 2, False), ("twice", "None", 2, 3, 1, True)]
    assert jobs.landed_row_history(bronze.limit(0)).count() == 0
