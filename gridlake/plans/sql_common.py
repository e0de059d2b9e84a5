"""SQL building blocks for cross-checking the Spark plans in DuckDB.

The statements run over views named after the raw tables (``interruptions``,
``disclosures``, ``bronze_interruptions``) and restate the cleaning rules in
plain SQL: NaN read as null, exact full-row DISTINCT, duration rounded half
to even, the cause vocabulary as a CASE expression and the unplanned flag.
"""

from __future__ import annotations

from gridlake.functions.causes import CAUSE_VOCABULARY, UNICODE_WHITESPACE

# Fixed stamp used by the runnable queries and their SQL statements.
PROCESSED_AT_SQL = "TIMESTAMP '2026-06-09 00:00:00'"


def _sql_string(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


WHITESPACE_SQL = " || ".join(f"chr({ord(ch)})" for ch in UNICODE_WHITESPACE)

CLEANED_KEY_SQL = f"trim(lower(cause), {WHITESPACE_SQL})"

CAUSE_CATEGORY_SQL = (
    "CASE " + CLEANED_KEY_SQL + " "
    + " ".join(f"WHEN {_sql_string(k)} THEN {_sql_string(v)}" for k, v in CAUSE_VOCABULARY.items())
    + " END"
)

DURATION_SQL = (
    "round_even((epoch_us(end_datetime) - epoch_us(start_datetime)) / 1e6 / 60 * 100, 0) / 100 + 0.0"
)


def r_sql(expr: str, places: int) -> str:
    """Round half to even by scaling, as the Spark side does; -0.0 becomes 0.0."""
    scale = 10 ** places
    return f"(round_even(({expr}) * {scale}, 0) / {scale} + 0.0)"


def silver_ctes(source: str = "interruptions", processed_at: str = PROCESSED_AT_SQL) -> str:
    """CTEs ``nan_free``, ``distinct_rows``, ``timed`` and ``silver`` over ``source``."""
    return f"""
nan_free AS (
  SELECT * REPLACE (
    CASE WHEN isnan(saidi_value) THEN NULL ELSE saidi_value END AS saidi_value,
    CASE WHEN isnan(saifi_value) THEN NULL ELSE saifi_value END AS saifi_value)
  FROM {source}
),
distinct_rows AS (SELECT DISTINCT * FROM nan_free),
timed AS (SELECT *, {DURATION_SQL} AS duration_minutes FROM distinct_rows),
silver AS (
  SELECT *,
    coalesce({CAUSE_CATEGORY_SQL}, 'Unknown') AS cause_normalised,
    coalesce(lower(planned_or_unplanned) = 'unplanned', false) AS is_unplanned,
    {processed_at} AS silver_processed_at
  FROM timed
  WHERE duration_minutes > 0
)"""


SILVER_CTES = silver_ctes()

MONTH_SQL = "strftime(start_datetime AT TIME ZONE 'UTC', '%Y-%m')"

REPORT_MONTHS_SQL = (
    "start_datetime >= TIMESTAMPTZ '2024-04-01 00:00:00+00' "
    "AND start_datetime < TIMESTAMPTZ '2025-04-01 00:00:00+00'"
)


def mean_duration_sql(minutes: str = "duration_minutes") -> str:
    """Exact mean of 2-place durations from integer hundredths, rounded half to even."""
    return (f"(round_even(sum(round_even({minutes} * 100, 0)::BIGINT)::DOUBLE / count({minutes}), 0)"
            " / 100 + 0.0)")


MEAN_DURATION_SQL = mean_duration_sql()
