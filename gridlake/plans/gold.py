"""The three gold reliability tables built from silver interruptions.

* ``company_performance``: per company SAIDI/SAIFI totals, event counts,
  mean and exact median duration, unplanned rate, gap to the industry mean
  and SAIDI rank (1 = worst).
* ``cause_breakdown``: unplanned events per company and cause category with
  rank inside the company and share of the company's events.
* ``monthly_trend``: unplanned events per UTC start month of the reporting
  year.

The company table is also built per disclosure year and per regulatory year
(April to March) of the event start, with the mean and rank taken within the
year.

Rounding happens where the definitions put it: company totals are rounded
before the industry mean, gap and rank are derived from them, and shares are
rounded before any alert compares them.

Scale notes. Every per-row aggregate is partial-aggregated map-side, so a
company holding a third of all rows costs no more shuffle than any other.
The exact median is read from a (company, duration) histogram cut into
bins (see ``gridlake.operators.quantiles``) rather than from per-group value
buffers, so no task orders all of one company's durations.
The industry mean and the SAIDI rank need every company at once: they run as
a window over the per-company table, whose size is the number of companies,
not the number of events. Duration means are taken from exact integer sums
of hundredths of a minute, so results do not move with partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.durations import (
    in_month_range,
    mean_of_hundredths_r2,
    minutes_to_hundredths,
    month_bucket,
    ntz_literal,
    utc_date,
)
from gridlake.functions.rounding import r2, r3, ratio, sum_or_zero
from gridlake.operators.quantiles import binned_histogram, median_of_bins
from gridlake.operators.ranking import rank_desc
from gridlake.plans.sql_common import (
    MEAN_DURATION_SQL,
    MONTH_SQL,
    PROCESSED_AT_SQL,
    REPORT_MONTHS_SQL,
    SILVER_CTES,
    r_sql,
)

REPORT_FIRST_MONTH = "2024-04"
REPORT_LAST_MONTH = "2025-03"

COMPANY_PERFORMANCE_COLUMNS = (
    "edb", "total_saidi", "total_saifi", "total_events", "unplanned_events",
    "avg_duration_minutes", "median_duration_minutes", "unplanned_rate",
    "industry_avg_saidi", "saidi_vs_avg", "saidi_rank",
)


def _ids(col: str = "interruption_identifier"):
    return F.count(F.col(col))


def company_histogram(silver: DataFrame, keys: Sequence[str] = ("edb",)) -> DataFrame:
    """Per (keys, duration in hundredths): rows, identifiers, unplanned rows and sums.

    Rows whose keys are null are left out. This compact table is all that
    ``finish_company_performance`` needs, and its size is bounded by the
    number of distinct durations per company.
    """
    facts = silver
    for k in keys:
        facts = facts.where(F.col(k).isNotNull())
    return facts.groupBy(*[F.col(k) for k in keys], minutes_to_hundredths("duration_minutes").alias("_k")).agg(
        F.count(F.lit(1)).alias("n"),
        _ids().alias("ids"),
        F.count_if(F.col("is_unplanned")).alias("unplanned"),
        F.sum("saidi_value").alias("saidi"),
        F.sum("saifi_value").alias("saifi"),
        F.sum(minutes_to_hundredths("duration_minutes")).alias("ksum"),
    )


def finish_company_performance(
    hist: DataFrame,
    keys: Sequence[str] = ("edb",),
    peer_keys: Sequence[str] = (),
    processed_at: datetime | str | None = None,
) -> DataFrame:
    """Company table from ``company_histogram``; ``peer_keys`` scope the mean and rank.

    The histogram is cut into 10-minute bins carrying partial sums, so the
    per-company totals and the exact median come from one pass over bin rows.
    """
    bins = binned_histogram(hist, keys, "_k", "n", sums={
        "saidi": F.sum("saidi"),
        "saifi": F.sum("saifi"),
        "ids": F.sum("ids"),
        "unplanned": F.sum("unplanned"),
        "ksum": F.sum("ksum"),
    })
    per = bins.groupBy(*keys).agg(
        r2(sum_or_zero("saidi")).alias("total_saidi"),
        r2(sum_or_zero("saifi")).alias("total_saifi"),
        F.sum("ids").cast("long").alias("total_events"),
        F.sum("unplanned").cast("long").alias("unplanned_events"),
        mean_of_hundredths_r2(F.sum("ksum"), F.sum("_bn")).alias("avg_duration_minutes"),
        r2(median_of_bins(100.0)).alias("median_duration_minutes"),
    )
    peers = Window.partitionBy(*peer_keys) if peer_keys else Window.partitionBy()
    saidi_hundredths = F.rint(F.col("total_saidi") * F.lit(100.0))
    industry = F.rint(F.avg(saidi_hundredths).over(peers)) / F.lit(100.0) + F.lit(0.0)
    out = per.withColumns({
        "unplanned_rate": r3(ratio("unplanned_events", "total_events")),
        "industry_avg_saidi": industry,
    }).withColumns({
        "saidi_vs_avg": r2(F.col("total_saidi") - F.col("industry_avg_saidi")),
        "saidi_rank": rank_desc("total_saidi", peer_keys),
    })
    columns = [*peer_keys, *COMPANY_PERFORMANCE_COLUMNS]
    columns = list(dict.fromkeys(columns))
    out = out.select(*columns)
    if processed_at is not None:
        out = out.withColumn("gold_processed_at", ntz_literal(processed_at))
    return out


def company_performance(silver: DataFrame, processed_at: datetime | str) -> DataFrame:
    """Gold table 1: one row per company over all events and months, worst first."""
    hist = company_histogram(silver, ("edb",))
    out = finish_company_performance(hist, ("edb",), (), processed_at)
    # The ranking window leaves one partition, so this sort adds no shuffle.
    return out.orderBy(F.col("saidi_rank"), F.col("edb"))


def disclosure_year_performance(silver: DataFrame) -> DataFrame:
    """Company performance computed separately for each disclosure year."""
    hist = company_histogram(silver, ("disc_yr", "edb"))
    return finish_company_performance(hist, ("disc_yr", "edb"), ("disc_yr",), None)


def regulatory_year(ts: str = "start_datetime"):
    """Regulatory year (ending 31 March, UTC) that an instant falls in."""
    day = utc_date(ts)
    return (F.year(day) + F.when(F.month(day) >= 4, F.lit(1)).otherwise(F.lit(0))).cast("long")


def regulatory_year_performance(silver: DataFrame) -> DataFrame:
    """Company performance per regulatory year of each event's start, mean and rank within the year."""
    dated = silver.withColumn("reg_year", regulatory_year("start_datetime"))
    hist = company_histogram(dated, ("reg_year", "edb"))
    return finish_company_performance(hist, ("reg_year", "edb"), ("reg_year",), None)


def cause_aggregates(unplanned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: identifiers, SAIDI sum, exact duration sum and rows (partial-aggregated)."""
    return unplanned.groupBy(*keys).agg(
        _ids().alias("event_count"),
        F.sum("saidi_value").alias("_saidi"),
        F.sum(minutes_to_hundredths("duration_minutes")).alias("_ksum"),
        F.count("duration_minutes").alias("_n"),
    )


def finish_cause_breakdown(agg: DataFrame, processed_at: datetime | str | None) -> DataFrame:
    company = Window.partitionBy("edb")
    out = agg.select(
        "edb",
        "cause_normalised",
        F.col("event_count").cast("long").alias("event_count"),
        r2(F.coalesce(F.col("_saidi"), F.lit(0.0))).alias("total_saidi"),
        mean_of_hundredths_r2("_ksum", "_n").alias("avg_duration_minutes"),
        F.rank().over(company.orderBy(F.col("event_count").desc())).cast("long").alias("cause_rank"),
        F.sum("event_count").over(company).cast("long").alias("total_unplanned"),
    ).withColumn("cause_share", r3(ratio("event_count", "total_unplanned")))
    if processed_at is not None:
        out = out.withColumn("gold_processed_at", ntz_literal(processed_at))
    return out


def cause_breakdown(silver: DataFrame, processed_at: datetime | str | None) -> DataFrame:
    """Gold table 2: unplanned events per company and cause category."""
    unplanned = silver.where(F.col("is_unplanned") & F.col("edb").isNotNull())
    return finish_cause_breakdown(cause_aggregates(unplanned, ("edb", "cause_normalised")), processed_at)


def unplanned_in_months(silver: DataFrame, first_month: str, last_month: str) -> DataFrame:
    return silver.where(F.col("is_unplanned") & in_month_range("start_datetime", first_month, last_month))


def monthly_company_aggregates(rows: DataFrame) -> DataFrame:
    """Per (UTC start month, company): identifiers, SAIDI sum, exact duration sum and rows.

    Null companies form their own group, so their events still count in the
    monthly totals while ``count(edb)`` later counts only real companies.
    """
    return rows.groupBy(month_bucket("start_datetime").alias("month"), "edb").agg(
        _ids().alias("ids"),
        F.sum("saidi_value").alias("saidi"),
        F.sum(minutes_to_hundredths("duration_minutes")).alias("ksum"),
        F.count("duration_minutes").alias("n"),
    )


def finish_monthly_trend(per_company: DataFrame, processed_at: datetime | str | None) -> DataFrame:
    out = per_company.groupBy("month").agg(
        F.sum("ids").cast("long").alias("total_events"),
        r2(sum_or_zero("saidi")).alias("total_saidi"),
        mean_of_hundredths_r2(F.sum("ksum"), F.sum("n")).alias("avg_duration_minutes"),
        F.count("edb").cast("long").alias("companies_affected"),
    )
    if processed_at is not None:
        out = out.withColumn("gold_processed_at", ntz_literal(processed_at))
    return out


def monthly_trend(
    silver: DataFrame,
    processed_at: datetime | str | None,
    first_month: str = REPORT_FIRST_MONTH,
    last_month: str = REPORT_LAST_MONTH,
) -> DataFrame:
    """Gold table 3: unplanned events per UTC start month of the reporting year.

    Aggregated first per (month, company), which is also how the distinct
    company count is made exact without buffering company names per month.
    """
    rows = unplanned_in_months(silver, first_month, last_month)
    return finish_monthly_trend(monthly_company_aggregates(rows), processed_at)


# --- the same tables stated in SQL (DuckDB), used to cross-check the plans ------------------

COMPANY_PERFORMANCE_SQL = f"""
WITH {SILVER_CTES},
per AS (
  SELECT edb,
    {r_sql("coalesce(sum(saidi_value), 0)", 2)} AS total_saidi,
    {r_sql("coalesce(sum(saifi_value), 0)", 2)} AS total_saifi,
    count(interruption_identifier) AS total_events,
    count_if(is_unplanned) AS unplanned_events,
    {MEAN_DURATION_SQL} AS avg_duration_minutes,
    {r_sql("median(duration_minutes)", 2)} AS median_duration_minutes
  FROM silver WHERE edb IS NOT NULL GROUP BY edb
),
scored AS (
  SELECT *, {r_sql("unplanned_events / nullif(total_events, 0)", 3)} AS unplanned_rate,
    (round_even(avg(round_even(total_saidi * 100, 0)) OVER (), 0) / 100 + 0.0) AS industry_avg_saidi
  FROM per
)
SELECT edb, total_saidi, total_saifi, total_events, unplanned_events, avg_duration_minutes,
  median_duration_minutes, unplanned_rate, industry_avg_saidi,
  {r_sql("total_saidi - industry_avg_saidi", 2)} AS saidi_vs_avg,
  rank() OVER (ORDER BY total_saidi DESC) AS saidi_rank,
  {PROCESSED_AT_SQL} AS gold_processed_at
FROM scored
"""

CAUSE_BREAKDOWN_SQL = f"""
WITH {SILVER_CTES},
per AS (
  SELECT edb, cause_normalised,
    count(interruption_identifier) AS event_count,
    {r_sql("coalesce(sum(saidi_value), 0)", 2)} AS total_saidi,
    {MEAN_DURATION_SQL} AS avg_duration_minutes
  FROM silver WHERE is_unplanned AND edb IS NOT NULL GROUP BY edb, cause_normalised
)
SELECT edb, cause_normalised, event_count, total_saidi, avg_duration_minutes,
  rank() OVER (PARTITION BY edb ORDER BY event_count DESC) AS cause_rank,
  sum(event_count) OVER (PARTITION BY edb) AS total_unplanned,
  {r_sql("event_count / nullif(sum(event_count) OVER (PARTITION BY edb), 0)", 3)} AS cause_share,
  {PROCESSED_AT_SQL} AS gold_processed_at
FROM per
"""

MONTHLY_TREND_SQL = f"""
WITH {SILVER_CTES}
SELECT {MONTH_SQL} AS month,
  count(interruption_identifier) AS total_events,
  {r_sql("coalesce(sum(saidi_value), 0)", 2)} AS total_saidi,
  {MEAN_DURATION_SQL} AS avg_duration_minutes,
  count(DISTINCT edb) AS companies_affected,
  {PROCESSED_AT_SQL} AS gold_processed_at
FROM silver WHERE is_unplanned AND {REPORT_MONTHS_SQL}
GROUP BY 1
"""


def year_performance_sql(year_expr: str, year_name: str) -> str:
    """Company performance per year, mean and rank within the year, over silver rows with a year."""
    return f"""
WITH {SILVER_CTES},
dated AS (SELECT *, {year_expr} AS yr FROM silver),
per AS (
  SELECT yr, edb,
    {r_sql("coalesce(sum(saidi_value), 0)", 2)} AS total_saidi,
    {r_sql("coalesce(sum(saifi_value), 0)", 2)} AS total_saifi,
    count(interruption_identifier) AS total_events,
    count_if(is_unplanned) AS unplanned_events,
    {MEAN_DURATION_SQL} AS avg_duration_minutes,
    {r_sql("median(duration_minutes)", 2)} AS median_duration_minutes
  FROM dated WHERE edb IS NOT NULL AND yr IS NOT NULL GROUP BY yr, edb
),
scored AS (
  SELECT *, {r_sql("unplanned_events / nullif(total_events, 0)", 3)} AS unplanned_rate,
    (round_even(avg(round_even(total_saidi * 100, 0)) OVER (PARTITION BY yr), 0) / 100 + 0.0) AS industry_avg_saidi
  FROM per
)
SELECT yr AS {year_name}, edb, total_saidi, total_saifi, total_events, unplanned_events, avg_duration_minutes,
  median_duration_minutes, unplanned_rate, industry_avg_saidi,
  {r_sql("total_saidi - industry_avg_saidi", 2)} AS saidi_vs_avg,
  rank() OVER (PARTITION BY yr ORDER BY total_saidi DESC) AS saidi_rank
FROM scored
"""


DISCLOSURE_YEAR_PERFORMANCE_SQL = year_performance_sql("disc_yr", "disc_yr")

REGULATORY_YEAR_PERFORMANCE_SQL = year_performance_sql(
    "year(start_datetime AT TIME ZONE 'UTC') + CASE WHEN month(start_datetime AT TIME ZONE 'UTC') >= 4 THEN 1 ELSE 0 END",
    "reg_year",
)
