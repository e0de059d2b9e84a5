"""Approximate statistics against exact brute force, and plan properties of every query."""

from __future__ import annotations

import inspect
import math
import os

import pytest

from gridlake import queries as q
from gridlake.plans import approx, silver
from gridlake.sources.tables import read_interruptions


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def silver_rows(spark, folder):
    s = silver.clean_interruptions(read_interruptions(spark, folder), "2026-06-09 00:00:00")
    return s.select("edb", "duration_minutes").collect()


def _within_rank(values, v, q_, slack=0.01):
    n = len(values)
    at_most = sum(1 for x in values if x <= v)
    at_least = sum(1 for x in values if x >= v)
    return at_most >= math.floor((q_ - slack) * n) and at_least >= math.floor((1 - q_ - slack) * n) and v in values


def test_approx_median_per_company_within_rank_bound(spark, folder, silver_rows):
    by_company = {}
    for r in silver_rows:
        if r.edb is not None:
            by_company.setdefault(r.edb, []).append(r.duration_minutes)
    out = {r.edb: r for r in q.approx_median_duration_by_company(spark, folder).collect()}
    assert set(out) == set(by_company)
    for edb, values in by_company.items():
        assert out[edb].events == len(values)
        assert _within_rank(values, out[edb].approx_median_duration, 0.5), edb


def test_approx_quantiles_within_rank_bound(spark, folder, silver_rows):
    values = [r.duration_minutes for r in silver_rows]
    out = {r.q: r.value for r in q.approx_duration_quantiles(spark, folder).collect()}
    assert sorted(out) == list(approx.REPORT_QUANTILES)
    for q_, v in out.items():
        assert _within_rank(values, v, q_), q_


def test_approx_distinct_identifiers_within_five_percent(spark, folder):
    raw = read_interruptions(spark, folder).select("edb", "interruption_identifier").collect()
    exact = {}
    rows = {}
    for r in raw:
        if r.edb is None:
            continue
        rows[r.edb] = rows.get(r.edb, 0) + 1
        if r.interruption_identifier is not None:
            exact.setdefault(r.edb, set()).add(r.interruption_identifier)
    out = {r.edb: r for r in q.approx_distinct_identifiers(spark, folder).collect()}
    assert set(out) == set(rows)
    for edb, n in rows.items():
        true = len(exact.get(edb, ()))
        assert out[edb].exact_rows == n
        assert abs(out[edb].approx_identifiers - true) <= 0.05 * true, edb


PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_query_runs_python_per_row(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for name, fn in inspect.getmembers(q, inspect.isfunction):
        if fn.__module__ != q.__name__ or name.startswith("_") or name in ("silver_frame", "raw_datasets"):
            continue
        plan = _plan(fn(spark, folder))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_aggregates_combine_before_the_shuffle(spark, data_dir):
    plan = _plan(q.company_performance(spark, os.path.join(data_dir, "sf0.001")))
    # Partial aggregation of the (company, duration) histogram happens before
    # its exchange, and the exact median does not buffer values per company.
    assert "partial_count" in plan and "partial_sum" in plan
    assert "percentile" not in plan.lower()
    # The full-row de-duplication appears once: one scan of the raw table.
    assert plan.count("Scan parquet") == 1


def test_validity_is_tested_before_the_deduplication_shuffle(spark, data_dir):
    raw = read_interruptions(spark, os.path.join(data_dir, "sf0.001"))
    # Silver keeps valid rows and the quarantine keeps invalid ones; each
    # tests validity below its exchange, so only its own share of the rows
    # is shuffled.
    for df in (silver.clean_interruptions(raw, "2026-06-09 00:00:00"), silver.invalid_duration_rows(raw)):
        lines = _plan(df).splitlines()
        exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
        assert any("Filter" in line and "unix_micros" in line for line in lines[exchange:])


def test_snapshot_changes_shuffles_the_rows_once(spark, data_dir):
    plan = _plan(q.snapshot_changes(spark, os.path.join(data_dir, "sf0.001")))
    # Only one exchange is keyed by the row's columns; the rest carry days.
    assert plan.count("Exchange hashpartitioning(edb") == 1
    assert "SortMergeJoin" not in plan
