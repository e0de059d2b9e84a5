"""Hand-built interruption rows with values worked out by hand.

The companies, identifiers and measures below are made up for the tests.
They cover exact repeats, case and whitespace in causes and flags, null,
zero, negative and sub-second durations, null companies and identifiers,
all-null sums, ties in SAIDI and the bounds of the reporting months.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from gridlake.plans import gold, reports, silver

SCHEMA = (
    "edb string, disc_yr bigint, interruption_identifier string, start_datetime timestamp, "
    "end_datetime timestamp, planned_or_unplanned string, cause string, saidi_value double, "
    "saifi_value double, subnetwork string, explanation string, customers_interrupted bigint"
)
PROCESSED_AT = "2026-06-09 00:00:00"
UTC = timezone.utc


def _t(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


# identifier, edb, start, seconds, flag, cause, saidi, saifi
GOLDEN = [
    ("a1", "Alpha", "2024-04-01 00:00:00", 3600, "Unplanned", "Vegetation", 10.0, 0.5),
    ("a1", "Alpha", "2024-04-01 00:00:00", 3600, "Unplanned", "Vegetation", 10.0, 0.5),
    ("a2", "Alpha", "2024-04-15 10:00:00", 1800, "UNPLANNED", "\tTREES ", 5.0, 0.25),
    ("a3", "Alpha", "2025-03-31 23:59:59", 5400, "Unplanned", None, 2.5, 0.125),
    ("a4", "Alpha", "2025-04-01 00:00:00", 1200000, "Unplanned", "meteor", 12.5, 0.25),
    ("a5", "Alpha", "2024-06-01 00:00:00", 7200, "Planned", "Planned Outage", 10.0, None),
    ("a6", "Alpha", "2024-06-02 00:00:00", 600000, "Unplanned", "HumanError", 0.0, 0.0),
    ("b1", "Beta", "2024-03-31 23:59:59", 600, "Unplanned", "lighting", 40.0, 1.0),
    ("b1", "Beta", "2024-07-01 00:00:00", 1800, "Planned", "planned", 0.0, 0.0),
    (None, "Beta", "2024-04-20 00:00:00", 1200, "Unplanned", "Wildlife - Possum", None, None),
    ("b3", "Beta", "2024-08-01 00:00:00", 0, "Unplanned", "trees", 9.0, 1.0),
    ("b4", "Beta", "2024-08-01 00:00:00", -60, "Unplanned", "trees", 9.0, 1.0),
    ("b5", "Beta", "2024-08-01 00:00:00", None, "Unplanned", "trees", 9.0, 1.0),
    ("b6", "Beta", "2024-08-01 00:00:00", 0.2, "Unplanned", "trees", 9.0, 1.0),
    ("c1", "Gamma", "2024-05-01 00:00:00", 2700, None, "Human Error", None, None),
    ("c2", "Gamma", "2024-05-02 00:00:00", 900, "Unplanned ", "transpower", None, None),
    ("n1", None, "2024-04-10 00:00:00", 2400, "Unplanned", "other", 1.0, 0.5),
]


def golden_rows():
    rows = []
    for ident, edb, start, seconds, flag, cause, saidi, saifi in GOLDEN:
        t0 = _t(start)
        t1 = None if seconds is None else t0 + timedelta(seconds=seconds)
        rows.append((edb, 2025, ident, t0, t1, flag, cause, saidi, saifi, None, None, None))
    return rows


@pytest.fixture(scope="module")
def raw_df(spark):
    return spark.createDataFrame(golden_rows(), SCHEMA)


@pytest.fixture(scope="module")
def silver_df(raw_df):
    return silver.clean_interruptions(raw_df, PROCESSED_AT)


def _by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_cleaning_counts(raw_df, silver_df):
    audit = silver.cleaning_audit(raw_df).first().asDict()
    assert audit == {"rows_read": 17, "duplicates_removed": 1, "invalid_duration_removed": 4, "rows_kept": 12}
    assert silver_df.count() == 12


def test_cause_and_flag(silver_df):
    rows = _by(silver_df.collect(), "interruption_identifier", "edb")
    assert rows[("a2", "Alpha")]["cause_normalised"] == "Vegetation"
    assert rows[("a2", "Alpha")]["is_unplanned"] is True
    assert rows[("a3", "Alpha")]["cause_normalised"] == "Unknown"
    assert rows[("a4", "Alpha")]["cause_normalised"] == "Unknown"
    assert rows[("c1", "Gamma")]["is_unplanned"] is False
    assert rows[("c2", "Gamma")]["is_unplanned"] is False
    assert rows[("c2", "Gamma")]["cause_normalised"] == "Third Party Interference"


def test_invalid_rows_reasons(raw_df):
    reasons = sorted(r["reason"] for r in silver.invalid_duration_rows(raw_df).collect())
    assert reasons == ["missing", "negative", "rounds_to_zero", "zero"]


def test_company_performance(silver_df):
    rows = _by(gold.company_performance(silver_df, PROCESSED_AT).collect(), "edb")
    expected = {
        "Alpha": (40.0, 1.12, 6, 5, 5050.0, 105.0, 0.833, 13.33, 1),
        "Beta": (40.0, 1.0, 2, 2, 20.0, 20.0, 1.0, 13.33, 1),
        "Gamma": (0.0, 0.0, 2, 0, 30.0, 30.0, 0.0, -26.67, 3),
    }
    assert set(rows) == {(k,) for k in expected}
    for edb, values in expected.items():
        r = rows[(edb,)]
        got = (r.total_saidi, r.total_saifi, r.total_events, r.unplanned_events, r.avg_duration_minutes,
               r.median_duration_minutes, r.unplanned_rate, r.saidi_vs_avg, r.saidi_rank)
        assert got == values, edb
        assert r.industry_avg_saidi == 26.67


def test_cause_breakdown(silver_df):
    rows = _by(gold.cause_breakdown(silver_df, PROCESSED_AT).collect(), "edb", "cause_normalised")
    expected = {
        ("Alpha", "Unknown"): (2, 15.0, 10045.0, 1, 5, 0.4),
        ("Alpha", "Vegetation"): (2, 15.0, 45.0, 1, 5, 0.4),
        ("Alpha", "Human Error"): (1, 0.0, 10000.0, 3, 5, 0.2),
        ("Beta", "Adverse Weather"): (1, 40.0, 10.0, 1, 1, 1.0),
        ("Beta", "Wildlife"): (0, 0.0, 20.0, 2, 1, 0.0),
    }
    assert set(rows) == set(expected)
    for key, values in expected.items():
        r = rows[key]
        assert (r.event_count, r.total_saidi, r.avg_duration_minutes, r.cause_rank, r.total_unplanned,
                r.cause_share) == values, key


def test_monthly_trend(silver_df):
    rows = _by(gold.monthly_trend(silver_df, PROCESSED_AT).collect(), "month")
    assert {k[0]: (r.total_events, r.total_saidi, r.avg_duration_minutes, r.companies_affected)
            for k, r in rows.items()} == {
        "2024-04": (3, 16.0, 37.5, 2),
        "2024-06": (1, 0.0, 10000.0, 1),
        "2025-03": (1, 2.5, 90.0, 1),
    }


def test_duration_describe(silver_df):
    r = reports.duration_describe(silver_df).first()
    assert (r["count"], r["mean"], r["std"], r["min"], r["p25"], r["p50"], r["p75"], r["max"]) == (
        12, 2538.33, 6199.08, 10.0, 27.5, 42.5, 97.5, 20000.0)


def test_dashboard_reports(silver_df):
    perf = gold.company_performance(silver_df, PROCESSED_AT)
    breakdown = gold.cause_breakdown(silver_df, PROCESSED_AT)
    kpis = reports.industry_kpis(perf).first()
    assert (kpis.worst_edb, kpis.best_edb, kpis.companies) == ("Alpha", "Gamma", 3)
    assert (kpis.worst_gap, kpis.best_gap_abs) == (13.33, 26.67)
    dom = reports.dominant_cause(reports.worst_company_causes(perf, breakdown)).collect()
    assert [(r.edb, r.cause_normalised, r.cause_share) for r in dom] == [("Alpha", "Unknown", 0.4)]
    alert = reports.unknown_cause_alert(reports.worst_company_causes(perf, breakdown)).collect()
    assert [(r.edb, r.cause_share) for r in alert] == [("Alpha", 0.4)]
    summary = reports.dashboard_summary(perf, breakdown).first()
    assert (summary.dominant_cause, summary.unknown_alert) == ("Unknown", True)


def test_outliers(silver_df):
    rows = reports.duration_outliers(silver_df).collect()
    assert [(r.edb, r.duration_minutes) for r in rows] == [("Alpha", 20000.0)]


# --- edge cases ---------------------------------------------------------------------------

def _one(spark, **overrides):
    base = dict(edb="Delta", disc_yr=2025, interruption_identifier="d1", start_datetime=_t("2024-05-01 00:00:00"),
                end_datetime=_t("2024-05-01 01:00:00"), planned_or_unplanned="Unplanned", cause="trees",
                saidi_value=1.0, saifi_value=0.5, subnetwork=None, explanation=None, customers_interrupted=None)
    base.update(overrides)
    return base


def _frame(spark, rows):
    cols = [c.split()[0] for c in SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], SCHEMA)


def test_zero_denominators_give_null(spark):
    df = _frame(spark, [_one(spark, interruption_identifier=None)])
    s = silver.clean_interruptions(df, PROCESSED_AT)
    perf = gold.company_performance(s, PROCESSED_AT).first()
    assert (perf.total_events, perf.unplanned_events, perf.unplanned_rate) == (0, 1, None)
    cb = gold.cause_breakdown(s, PROCESSED_AT).first()
    assert (cb.event_count, cb.total_unplanned, cb.cause_share) == (0, 0, None)
    share = reports.unknown_share_by_company(gold.cause_breakdown(s, PROCESSED_AT)).first()
    assert (share.unknown_share, share.alert) == (None, False)


def test_empty_input(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert silver.cleaning_audit(df).first().asDict() == {
        "rows_read": 0, "duplicates_removed": 0, "invalid_duration_removed": 0, "rows_kept": 0}
    s = silver.clean_interruptions(df, PROCESSED_AT)
    perf = gold.company_performance(s, PROCESSED_AT)
    assert perf.count() == 0
    assert reports.industry_kpis(perf).count() == 0
    assert reports.dashboard_summary(perf, gold.cause_breakdown(s, PROCESSED_AT)).count() == 0
    d = reports.duration_describe(s).first()
    assert (d["count"], d["mean"], d["p50"]) == (0, None, None)


def test_unknown_share_of_exactly_ten_percent_raises_no_alert(spark):
    rows = [_one(spark, interruption_identifier=f"u{i}", cause="unknown" if i == 0 else "trees",
                 start_datetime=_t("2024-05-01 00:00:00") + timedelta(hours=i),
                 end_datetime=_t("2024-05-01 01:00:00") + timedelta(hours=i)) for i in range(10)]
    s = silver.clean_interruptions(_frame(spark, rows), PROCESSED_AT)
    perf = gold.company_performance(s, PROCESSED_AT)
    breakdown = gold.cause_breakdown(s, PROCESSED_AT)
    worst = reports.worst_company_causes(perf, breakdown)
    assert {r.cause_normalised: r.cause_share for r in worst.collect()}["Unknown"] == 0.1
    assert reports.unknown_cause_alert(worst).count() == 0
    assert reports.dashboard_summary(perf, breakdown).first().unknown_alert is False


def test_months_are_utc_in_any_session_zone(spark):
    # 2024-03-31 12:30 UTC is already 1 April in Auckland; it still belongs to March.
    df = _frame(spark, [_one(spark, start_datetime=_t("2024-03-31 12:30:00"), end_datetime=_t("2024-03-31 13:30:00")),
                        _one(spark, interruption_identifier="d2", start_datetime=_t("2024-04-30 12:30:00"),
                             end_datetime=_t("2024-04-30 13:30:00"))])
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        s = silver.clean_interruptions(df, PROCESSED_AT)
        months = sorted(r.month for r in reports.monthly_unplanned_all(s).collect())
        trend = [r.month for r in gold.monthly_trend(s, PROCESSED_AT).collect()]
        durations = [r.duration_minutes for r in s.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert months == ["2024-03", "2024-04"]
    assert trend == ["2024-04"]
    assert durations == [60.0, 60.0]


def test_half_way_mean_rounds_to_even(spark):
    # Two events of 54.69 and 54.70 minutes: the exact mean 54.695 rounds to 54.70.
    start = _t("2024-05-01 00:00:00")
    df = _frame(spark, [
        _one(spark, start_datetime=start, end_datetime=start + timedelta(seconds=54.69 * 60)),
        _one(spark, interruption_identifier="d2", start_datetime=start + timedelta(hours=2),
             end_datetime=start + timedelta(hours=2, seconds=54.70 * 60)),
    ])
    s = silver.clean_interruptions(df, PROCESSED_AT)
    perf = gold.company_performance(s, PROCESSED_AT).first()
    assert perf.avg_duration_minutes == 54.7


def test_results_do_not_depend_on_partitioning(raw_df):
    base = sorted(map(tuple, gold.company_performance(silver.clean_interruptions(raw_df, PROCESSED_AT),
                                                      PROCESSED_AT).collect()))
    spread = sorted(map(tuple, gold.company_performance(
        silver.clean_interruptions(raw_df.repartition(7), PROCESSED_AT), PROCESSED_AT).collect()))
    assert base == spread


def test_every_vocabulary_key_maps(spark):
    from gridlake.functions.causes import CAUSE_VOCABULARY, normalise_cause

    df = spark.createDataFrame([(f" {k.upper()}　",) for k in CAUSE_VOCABULARY], "cause string")
    got = [r[0] for r in df.select(normalise_cause("cause")).collect()]
    assert got == list(CAUSE_VOCABULARY.values())
    assert len(CAUSE_VOCABULARY) == 75
    unlisted = spark.createDataFrame([("meteor",), (None,), ("tree",)], "cause string")
    assert [r[0] for r in unlisted.select(normalise_cause("cause")).collect()] == ["Unknown"] * 3


def test_no_python_udfs_and_pushdown(spark, data_dir):
    from gridlake import queries as q

    plan = q.monthly_trend(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "GreaterThanOrEqual(start_datetime" in plan
    day = q.read_bronze_interruptions(spark, f"{data_dir}/sf0.001").where(
        F.col("snapshot_date") == F.lit("2026-06-09").cast("date"))
    assert "EqualTo(snapshot_date" in day._jdf.queryExecution().executedPlan().toString()


def test_gold_validation_passes_and_catches_breaks(spark, data_dir, raw_df, silver_df):
    from gridlake import queries as q

    for name in ("sf0.01", "sf0.001"):
        checks = {r.check_name: r for r in q.gold_validation(spark, f"{data_dir}/{name}").collect()}
        assert set(checks) == {"audit_balance", "cause_counts_sum", "cause_share_range", "rank_gaps",
                               "industry_mean_shared", "months_in_range", "unplanned_cover"}
        assert all(r.passed and r.failing_rows == 0 for r in checks.values()), name
    perf = gold.company_performance(silver_df, PROCESSED_AT)
    breakdown = gold.cause_breakdown(silver_df, PROCESSED_AT)
    broken = breakdown.withColumn("total_unplanned", F.col("total_unplanned") + 1)
    checks = {r.check_name: r for r in reports.gold_validation(
        silver.cleaning_audit(raw_df), perf, broken, gold.monthly_trend(silver_df, PROCESSED_AT)).collect()}
    assert not checks["cause_counts_sum"].passed and checks["cause_counts_sum"].failing_rows == 5
    assert checks["rank_gaps"].passed and checks["audit_balance"].passed


def test_silver_summary_is_not_rounded(silver_df):
    row = reports.silver_summary(silver_df).first().asDict()
    assert list(row) == ["total_records", "companies", "first_start_date", "last_start_date", "avg_duration_minutes",
                         "unplanned_events", "unplanned_share"]
    assert (row["total_records"], row["companies"], row["unplanned_events"]) == (12, 3, 8)
    assert (str(row["first_start_date"]), str(row["last_start_date"])) == ("2024-03-31", "2025-04-01")
    assert row["avg_duration_minutes"] == pytest.approx(30460 / 12) and row["unplanned_share"] == pytest.approx(8 / 12)


def test_disclosure_numbers_filed_as_text(spark):
    # Made-up values: (value, text, number it states, where that comes from).
    cases = [
        (2.5, "9", 2.5, "number"), (None, " 1,204\u00a0", 1204.0, "text_number"), (float("nan"), "-1,234,567.50", -1234567.5, "text_number"),
        (None, "+12", 12.0, "text_number"), (None, "1,20", None, "text"), (None, "1234,567", None, "text"), (None, "0.5%", None, "text"),
        (None, "5.", None, "text"), (None, ".5", None, "text"), (None, "1e3", None, "text"), (None, "", None, "text"), (None, None, None, "missing"),
    ]
    rows = spark.createDataFrame([(i, v, t) for i, (v, t, *_) in enumerate(cases)] * 2, "id int, value double, text_value string")
    found = silver.clean_disclosures(rows, PROCESSED_AT).orderBy("id").collect()
    assert [(r.id, r.text_value, r.numeric_value, r.value_kind) for r in found] == [(i, t, n, k) for i, (_, t, n, k) in enumerate(cases)]
