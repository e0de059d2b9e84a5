"""Reports over silver and gold: rankings, drill-downs, dashboard figures, checks.

Reports that need both company performance and the cause breakdown read them
from one compact company x cause x flag x duration aggregate (the
"reliability cube"), materialised once with a reliable checkpoint, so the
full-row de-duplication of silver runs once per report instead of once per
gold table.

"Worst" and "best" companies are the first and last rows of company
performance ordered by total SAIDI descending, ties by company name
ascending. They are found with a join against a one-row frame, never by
collecting to the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.causes import UNKNOWN
from gridlake.functions.durations import (
    mean_duration_r2,
    mean_of_hundredths_r2,
    minutes_to_hundredths,
    month_bucket,
    utc_date,
    utc_instant,
)
from gridlake.functions.flags import label_vs_average
from gridlake.functions.rounding import r2, r3, ratio, sum_or_zero
from gridlake.operators.quantiles import DEFAULT_BIN_WIDTH, binned_histogram, quantile_of_bins, value_histogram
from gridlake.operators.ranking import top_n_per_group
from gridlake.plans import gold
from gridlake.plans.silver import CLEANING_AUDIT_SQL
from gridlake.plans.sql_common import MEAN_DURATION_SQL, MONTH_SQL, REPORT_MONTHS_SQL, SILVER_CTES, r_sql

OUTLIER_MINUTES = 10_000.0
UNKNOWN_ALERT_SHARE = 0.10


def _mean_duration_r2():
    return mean_duration_r2("duration_minutes")


# --- shared company x cause aggregate -------------------------------------------------

def reliability_cube(silver: DataFrame) -> DataFrame:
    """Silver rows with a company, aggregated by company, cause, flag and duration."""
    return (
        silver.where(F.col("edb").isNotNull())
        .groupBy("edb", "cause_normalised", "is_unplanned", minutes_to_hundredths("duration_minutes").alias("_k"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("interruption_identifier").alias("ids"),
            F.sum("saidi_value").alias("saidi"),
            F.sum("saifi_value").alias("saifi"),
            F.sum(minutes_to_hundredths("duration_minutes")).alias("ksum"),
        )
    )


def performance_from_cube(cube: DataFrame, processed_at: datetime | str | None) -> DataFrame:
    hist = cube.groupBy("edb", "_k").agg(
        F.sum("n").alias("n"),
        F.sum("ids").alias("ids"),
        F.sum(F.when(F.col("is_unplanned"), F.col("n")).otherwise(F.lit(0))).alias("unplanned"),
        F.sum("saidi").alias("saidi"),
        F.sum("saifi").alias("saifi"),
        F.sum("ksum").alias("ksum"),
    )
    return gold.finish_company_performance(hist, ("edb",), (), processed_at)


def breakdown_from_cube(cube: DataFrame, processed_at: datetime | str | None) -> DataFrame:
    agg = cube.where(F.col("is_unplanned")).groupBy("edb", "cause_normalised").agg(
        F.sum("ids").alias("event_count"),
        F.sum("saidi").alias("_saidi"),
        F.sum("ksum").alias("_ksum"),
        F.sum("n").alias("_n"),
    )
    return gold.finish_cause_breakdown(agg, processed_at)


# --- worst / best company --------------------------------------------------------------

def _ranking_order():
    return [F.col("total_saidi").desc(), F.col("edb").asc()]


def worst_company(performance: DataFrame) -> DataFrame:
    """One-row frame with the worst company's ``edb`` (none for an empty table)."""
    return performance.orderBy(*_ranking_order()).limit(1).select("edb")


def industry_kpis(performance: DataFrame) -> DataFrame:
    """Company count, industry mean, worst company with gap, best with absolute gap."""
    # Rows ordered by (total_saidi desc, edb asc): the worst is the smallest
    # (-total, edb) key and the best the largest, found in one aggregate.
    order_key = F.struct((-F.col("total_saidi")).alias("s"), F.col("edb").alias("e"))
    picked = F.struct("edb", "total_saidi", "saidi_vs_avg")
    worst = F.min_by(picked, order_key)
    best = F.max_by(picked, order_key)
    agg = performance.agg(
        F.count(F.lit(1)).cast("long").alias("companies"),
        F.max("industry_avg_saidi").alias("industry_avg_saidi"),
        worst.alias("w"),
        best.alias("b"),
    )
    return agg.where(F.col("companies") > 0).select(
        "companies",
        "industry_avg_saidi",
        F.col("w.edb").alias("worst_edb"),
        F.col("w.total_saidi").alias("worst_saidi"),
        F.col("w.saidi_vs_avg").alias("worst_gap"),
        F.col("b.edb").alias("best_edb"),
        F.col("b.total_saidi").alias("best_saidi"),
        F.abs(F.col("b.saidi_vs_avg")).alias("best_gap_abs"),
    )


def performance_ranking(performance: DataFrame) -> DataFrame:
    """Each company's SAIDI labelled better/worse than the industry mean, ascending."""
    return performance.select(
        "edb", "total_saidi", "industry_avg_saidi", "saidi_vs_avg",
        label_vs_average("saidi_vs_avg").alias("performance"),
    ).orderBy(F.col("total_saidi").asc(), F.col("edb").asc())


def worst_company_causes(performance: DataFrame, breakdown: DataFrame) -> DataFrame:
    """The worst company's rows of the cause breakdown, by share descending."""
    worst = worst_company(performance)
    # One row at most (a limit of 1), so broadcasting it is always safe.
    rows = breakdown.join(F.broadcast(worst), "edb", "left_semi")
    return rows.select(
        "edb", "cause_normalised", "event_count", "total_saidi", "cause_share", "cause_rank"
    ).orderBy(F.col("cause_share").desc_nulls_last(), F.col("cause_normalised").asc())


def dominant_cause(worst_causes: DataFrame) -> DataFrame:
    """The worst company's largest cause by share; ties to the smallest name."""
    return worst_causes.orderBy(
        F.col("cause_share").desc_nulls_last(), F.col("cause_normalised").asc()
    ).limit(1).select("edb", "cause_normalised", "cause_share", "total_saidi")


def unknown_cause_alert(worst_causes: DataFrame, threshold: float = UNKNOWN_ALERT_SHARE) -> DataFrame:
    """Zero or one row: the worst company's Unknown share when strictly above the threshold."""
    return worst_causes.where(
        (F.col("cause_normalised") == F.lit(UNKNOWN)) & (F.col("cause_share") > F.lit(threshold))
    ).select("edb", "cause_share")


def dashboard_summary(performance: DataFrame, breakdown: DataFrame) -> DataFrame:
    """All dashboard figures as one row (none when there are no companies)."""
    kpis = industry_kpis(performance)
    worst_causes = breakdown.join(F.broadcast(worst_company(performance)), "edb", "left_semi")
    # Largest share first (null shares last), ties to the smallest cause name.
    dominance = F.struct(F.col("cause_share").isNull(), -F.col("cause_share"), F.col("cause_normalised"))
    alert_row = (F.col("cause_normalised") == F.lit(UNKNOWN)) & (F.col("cause_share") > F.lit(UNKNOWN_ALERT_SHARE))
    insight = worst_causes.groupBy("edb").agg(
        F.min_by(F.struct("cause_normalised", "cause_share", "total_saidi"), dominance).alias("d"),
        F.max(alert_row).alias("_alert"),
    )
    # One row per side, matched on the worst company's name.
    joined = kpis.join(F.broadcast(insight), kpis["worst_edb"] == insight["edb"], "left")
    return joined.select(
        "companies", "industry_avg_saidi", "worst_edb", "worst_saidi", "worst_gap",
        "best_edb", "best_saidi", "best_gap_abs",
        F.col("d.cause_normalised").alias("dominant_cause"),
        F.col("d.cause_share").alias("dominant_share"),
        F.col("d.total_saidi").alias("dominant_saidi"),
        F.coalesce(F.col("_alert"), F.lit(False)).alias("unknown_alert"),
    )


def dashboard(performance: DataFrame, breakdown: DataFrame) -> DataFrame:
    """``dashboard_summary`` with the charts' data: every company's ``ranking`` and the ``worst_causes``.

    ``ranking`` goes from the best company to the worst, ``worst_causes`` from the largest share
    of the worst company's events to the smallest. No row when there are no companies.
    """
    by_total = lambda x, y: (
        F.when(x["total_saidi"] < y["total_saidi"], -1).when(x["total_saidi"] > y["total_saidi"], 1)
        .when(x["edb"] > y["edb"], -1).when(x["edb"] < y["edb"], 1).otherwise(0)
    )
    company = F.struct("edb", "total_saidi", label_vs_average("saidi_vs_avg").alias("performance"))
    ranking = performance.agg(F.array_sort(F.collect_list(company), by_total).alias("ranking"))
    cause = F.struct(F.col("cause_share").isNull(), -F.col("cause_share"), F.col("cause_normalised"),
                     F.struct("cause_normalised", "cause_share", "total_saidi").alias("cause"))
    causes = breakdown.join(F.broadcast(worst_company(performance)), "edb", "left_semi").groupBy("edb").agg(
        F.transform(F.sort_array(F.collect_list(cause)), lambda x: x["cause"]).alias("worst_causes"))
    # All three have one row at most; the worst company's name, last in the ranking, matches them.
    summary = dashboard_summary(performance, breakdown)
    joined = summary.join(ranking, F.try_element_at("ranking", F.lit(-1))["edb"] == F.col("worst_edb")).join(
        causes, F.col("worst_edb") == causes["edb"], "left")
    return joined.select(*summary.columns, "ranking", F.coalesce("worst_causes", F.array()).alias("worst_causes"))


def unknown_share_by_company(breakdown: DataFrame, threshold: float = UNKNOWN_ALERT_SHARE) -> DataFrame:
    """Per company: unplanned total, Unknown events and share, and the alert flag."""
    per = breakdown.groupBy("edb").agg(
        F.max("total_unplanned").alias("total_unplanned"),
        F.max(F.when(F.col("cause_normalised") == UNKNOWN, F.col("event_count"))).alias("_unknown_events"),
        F.max(F.when(F.col("cause_normalised") == UNKNOWN, F.col("cause_share"))).alias("_unknown_share"),
        F.max((F.col("cause_normalised") == UNKNOWN).cast("int")).alias("_has_unknown"),
    )
    share = (
        F.when(F.col("_has_unknown") == 1, F.col("_unknown_share"))
        .when(F.col("total_unplanned") > 0, F.lit(0.0))
        .otherwise(F.lit(None).cast("double"))
    )
    return per.select(
        "edb",
        F.col("total_unplanned").cast("long").alias("total_unplanned"),
        F.coalesce(F.col("_unknown_events"), F.lit(0)).cast("long").alias("unknown_events"),
        share.alias("unknown_share"),
    ).withColumn("alert", F.coalesce(F.col("unknown_share") > F.lit(threshold), F.lit(False)))


def company_cause_profile(breakdown: DataFrame, company: str) -> DataFrame:
    """One company's unplanned causes: events, share and SAIDI."""
    return breakdown.where(F.col("edb") == F.lit(company)).select(
        "cause_normalised", "event_count", "cause_share", "total_saidi"
    )


# --- reports straight from silver --------------------------------------------------------

def saidi_by_company(silver: DataFrame) -> DataFrame:
    """Cleaned SAIDI total per company, highest first (column keeps its input name)."""
    return (
        silver.where(F.col("edb").isNotNull())
        .groupBy("edb")
        .agg(r2(sum_or_zero("saidi_value")).alias("saidi_value"))
        .orderBy(F.col("saidi_value").desc(), F.col("edb"))
    )


def top_unplanned_causes(silver: DataFrame, n: int = 3) -> DataFrame:
    """Per company, its n most frequent unplanned cause categories by row count."""
    counts = (
        silver.where(F.col("is_unplanned") & F.col("edb").isNotNull())
        .groupBy("edb", "cause_normalised")
        .agg(F.count(F.lit(1)).cast("long").alias("count"))
    )
    return top_n_per_group(counts, ["edb"], [F.col("count").desc(), F.col("cause_normalised").asc()], n)


def monthly_unplanned_all(silver: DataFrame) -> DataFrame:
    """Unplanned events per UTC start month with no month limits."""
    return (
        silver.where(F.col("is_unplanned"))
        .groupBy(month_bucket("start_datetime").alias("month"))
        .agg(
            F.count("edb").cast("long").alias("events"),
            r2(sum_or_zero("saidi_value")).alias("total_saidi"),
            _mean_duration_r2().alias("avg_duration"),
        )
    )


def duration_outliers(silver: DataFrame, threshold: float = OUTLIER_MINUTES) -> DataFrame:
    """Events lasting more than ``threshold`` minutes, longest first; kept in gold."""
    return (
        silver.where(F.col("duration_minutes") > F.lit(threshold))
        .select("edb", "start_datetime", "end_datetime", "duration_minutes", "cause_normalised")
        .orderBy(F.col("duration_minutes").desc())
    )


def company_events(silver: DataFrame, company: str, from_ts, to_ts) -> DataFrame:
    """One company's cleaned events starting in [from_ts, to_ts), UTC."""
    return silver.where(
        (F.col("edb") == F.lit(company))
        & (F.col("start_datetime") >= utc_instant(from_ts))
        & (F.col("start_datetime") < utc_instant(to_ts))
    ).select(
        "edb", "interruption_identifier", "start_datetime", "end_datetime", "duration_minutes",
        "cause_normalised", "is_unplanned", "saidi_value", "saifi_value",
    )


def company_monthly_saidi(
    silver: DataFrame, first_month: str = gold.REPORT_FIRST_MONTH, last_month: str = gold.REPORT_LAST_MONTH
) -> DataFrame:
    """Unplanned events, SAIDI and mean duration per company and UTC start month."""
    rows = gold.unplanned_in_months(silver, first_month, last_month).where(F.col("edb").isNotNull())
    return rows.groupBy("edb", month_bucket("start_datetime").alias("month")).agg(
        F.count("interruption_identifier").cast("long").alias("total_events"),
        r2(sum_or_zero("saidi_value")).alias("total_saidi"),
        _mean_duration_r2().alias("avg_duration_minutes"),
    )


def subnetwork_reliability(silver: DataFrame) -> DataFrame:
    """SAIDI, SAIFI, events and mean duration per company and sub-network."""
    return silver.where(F.col("edb").isNotNull()).groupBy("edb", "subnetwork").agg(
        F.count("interruption_identifier").cast("long").alias("total_events"),
        F.count_if(F.col("is_unplanned")).cast("long").alias("unplanned_events"),
        r2(sum_or_zero("saidi_value")).alias("total_saidi"),
        r2(sum_or_zero("saifi_value")).alias("total_saifi"),
        _mean_duration_r2().alias("avg_duration_minutes"),
    )


def planned_unplanned_split(silver: DataFrame) -> DataFrame:
    """Per company: planned vs unplanned events and SAIDI, and the unplanned SAIDI share."""
    unpl = F.col("is_unplanned")
    per = silver.where(F.col("edb").isNotNull()).groupBy("edb").agg(
        F.count_if(~unpl).cast("long").alias("planned_events"),
        F.count_if(unpl).cast("long").alias("unplanned_events"),
        r2(sum_or_zero(F.when(~unpl, F.col("saidi_value")))).alias("planned_saidi"),
        r2(sum_or_zero(F.when(unpl, F.col("saidi_value")))).alias("unplanned_saidi"),
    )
    denominator = F.col("planned_saidi") + F.col("unplanned_saidi")
    return per.withColumn(
        "unplanned_saidi_share",
        r3(F.when(denominator != 0, ratio(F.col("unplanned_saidi"), denominator))),
    )


def cause_category_totals(silver: DataFrame) -> DataFrame:
    """Industry-wide unplanned events per cause category with share of events."""
    per = silver.where(F.col("is_unplanned")).groupBy("cause_normalised").agg(
        F.count("interruption_identifier").cast("long").alias("event_count"),
        r2(sum_or_zero("saidi_value")).alias("total_saidi"),
        _mean_duration_r2().alias("avg_duration_minutes"),
        F.count_distinct("edb").cast("long").alias("companies"),
    )
    # One row per category: the share window sees eight rows at most.
    total = F.sum("event_count").over(Window.partitionBy())
    return per.withColumn("event_share", r3(ratio(F.col("event_count"), total)))


def outlier_counts_by_company(silver: DataFrame, threshold: float = OUTLIER_MINUTES) -> DataFrame:
    """Per company: events, events over the threshold, their share and the longest duration."""
    per = silver.where(F.col("edb").isNotNull()).groupBy("edb").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count_if(F.col("duration_minutes") > F.lit(threshold)).cast("long").alias("outlier_events"),
        F.max("duration_minutes").alias("max_duration_minutes"),
    )
    return per.select(
        "edb", "events", "outlier_events",
        r3(ratio("outlier_events", "events")).alias("outlier_share"),
        "max_duration_minutes",
    )


def monthly_cause_trend(
    silver: DataFrame, first_month: str = gold.REPORT_FIRST_MONTH, last_month: str = gold.REPORT_LAST_MONTH
) -> DataFrame:
    """Unplanned events and SAIDI per UTC start month and cause category."""
    rows = gold.unplanned_in_months(silver, first_month, last_month)
    return rows.groupBy(month_bucket("start_datetime").alias("month"), "cause_normalised").agg(
        F.count("interruption_identifier").cast("long").alias("total_events"),
        r2(sum_or_zero("saidi_value")).alias("total_saidi"),
    )


def silver_cause_counts(silver: DataFrame) -> DataFrame:
    """Cleaned rows per cause category, most frequent first."""
    return silver.groupBy("cause_normalised").agg(F.count(F.lit(1)).cast("long").alias("count")).orderBy(
        F.col("count").desc(), F.col("cause_normalised")
    )


def silver_summary(silver: DataFrame) -> DataFrame:
    """One row: records, companies, first/last start date, mean duration, unplanned count and share."""
    return silver.agg(
        F.count(F.lit(1)).cast("long").alias("total_records"),
        F.count_distinct("edb").cast("long").alias("companies"),
        utc_date(F.min("start_datetime")).alias("first_start_date"),
        utc_date(F.max("start_datetime")).alias("last_start_date"),
        # Durations are whole hundredths of a minute: their sum is exact in any order.
        (F.sum(F.round(F.col("duration_minutes") * 100).cast("long")) / F.count("duration_minutes") / 100).alias("avg_duration_minutes"),
        F.count_if(F.col("is_unplanned")).cast("long").alias("unplanned_events"),
    ).withColumn("unplanned_share", ratio("unplanned_events", "total_records"))


def duration_describe(silver: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of cleaned durations, 2 places.

    Read from the histogram of distinct durations cut into 10-minute bins:
    quartiles from the bins that hold their positions, the std from per-bin
    moments (taken relative to the bin's lower edge, so they stay small)
    combined with the parallel-variance formula.
    """
    k = F.col("_k")
    hist = value_histogram(silver.select(minutes_to_hundredths("duration_minutes").alias("_k")), [], "_k")
    offset = (k - F.floor(k / F.lit(DEFAULT_BIN_WIDTH)) * F.lit(DEFAULT_BIN_WIDTH)) / F.lit(100.0)
    bins = binned_histogram(hist, [], "_k", "n", sums={
        "_kn": F.sum(k * F.col("n")),
        "_s1": F.sum(F.col("n") * offset),
        "_s2": F.sum(F.col("n") * offset * offset),
    })
    bin_mean = F.col("_bin") * F.lit(DEFAULT_BIN_WIDTH / 100.0) + F.col("_s1") / F.col("_bn")
    moments = bins.withColumns({
        "_mean_b": bin_mean,
        "_m2_b": F.col("_s2") - F.col("_s1") * F.col("_s1") / F.col("_bn"),
    }).withColumn(
        # One row per bin: the global mean is a window over the bins.
        "_mean", F.sum(F.col("_bn") * F.col("_mean_b")).over(Window.partitionBy()) / F.col("_total")
    )
    m2 = F.sum(F.col("_m2_b") + F.col("_bn") * F.pow(F.col("_mean_b") - F.col("_mean"), 2))
    std = F.sqrt(F.try_divide(m2, (F.sum("_bn") - 1).cast("double")))
    return moments.agg(
        F.coalesce(F.sum("_bn"), F.lit(0)).cast("long").alias("count"),
        mean_of_hundredths_r2(F.sum("_kn"), F.sum("_bn")).alias("mean"),
        r2(F.when(F.sum("_bn") > 1, std)).alias("std"),
        r2(F.min(F.col("_vals")[0]["v"]) / F.lit(100.0)).alias("min"),
        r2(quantile_of_bins(0.25, 100.0)).alias("p25"),
        r2(quantile_of_bins(0.5, 100.0)).alias("p50"),
        r2(quantile_of_bins(0.75, 100.0)).alias("p75"),
        r2(F.max(F.element_at(F.col("_vals"), -1)["v"]) / F.lit(100.0)).alias("max"),
    )


def identifier_reuse(silver: DataFrame) -> DataFrame:
    """Identifiers carried by two or more cleaned rows."""
    return (
        silver.where(F.col("interruption_identifier").isNotNull())
        .groupBy("interruption_identifier")
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.count_distinct("edb").cast("long").alias("companies"),
            F.min("start_datetime").alias("first_start"),
            F.max("start_datetime").alias("last_start"),
        )
        .where(F.col("rows") >= 2)
    )


def gold_validation(audit: DataFrame, performance: DataFrame, breakdown: DataFrame, trend: DataFrame,
                    first_month: str = gold.REPORT_FIRST_MONTH, last_month: str = gold.REPORT_LAST_MONTH) -> DataFrame:
    """One pass/fail row per consistency check across the audit and the gold tables."""
    checks = []
    checks.append(audit.select(
        F.lit("audit_balance").alias("check_name"),
        F.when(F.col("rows_read") == F.col("duplicates_removed") + F.col("invalid_duration_removed")
               + F.col("rows_kept"), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("failing_rows"),
    ))
    company = Window.partitionBy("edb")
    sums = breakdown.withColumn("_sum", F.sum("event_count").over(company))
    checks.append(sums.agg(
        F.lit("cause_counts_sum").alias("check_name"),
        F.count_if(F.col("_sum") != F.col("total_unplanned")).cast("long").alias("failing_rows"),
    ))
    checks.append(breakdown.agg(
        F.lit("cause_share_range").alias("check_name"),
        F.count_if(F.col("cause_share").isNotNull()
                   & ((F.col("cause_share") < 0) | (F.col("cause_share") > 1))).cast("long").alias("failing_rows"),
    ))
    everyone = Window.partitionBy()
    greater = F.count(F.lit(1)).over(everyone.orderBy(F.col("total_saidi").desc())
                                     .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    ties = F.count(F.lit(1)).over(Window.partitionBy("total_saidi"))
    ranked = performance.withColumn("_expected", greater - ties + 1)
    checks.append(ranked.agg(
        F.lit("rank_gaps").alias("check_name"),
        F.count_if(F.col("saidi_rank") != F.col("_expected")).cast("long").alias("failing_rows"),
    ))
    distinct_means = performance.agg(F.count_distinct("industry_avg_saidi").alias("_d"),
                                     F.count(F.lit(1)).alias("_n"))
    checks.append(distinct_means.select(
        F.lit("industry_mean_shared").alias("check_name"),
        F.when(F.col("_d") > 1, F.col("_n")).otherwise(F.lit(0)).cast("long").alias("failing_rows"),
    ))
    checks.append(trend.agg(
        F.lit("months_in_range").alias("check_name"),
        F.count_if((F.col("month") < F.lit(first_month)) | (F.col("month") > F.lit(last_month))
                   | F.col("month").isNull()).cast("long").alias("failing_rows"),
    ))
    cover = breakdown.select("edb", "total_unplanned").distinct().join(
        performance.select("edb", "unplanned_events"), "edb", "left")
    checks.append(cover.agg(
        F.lit("unplanned_cover").alias("check_name"),
        F.count_if(F.coalesce(F.col("total_unplanned") > F.col("unplanned_events"), F.lit(True)))
        .cast("long").alias("failing_rows"),
    ))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.withColumn("passed", F.col("failing_rows") == 0)


# --- the same reports stated in SQL (DuckDB), used to cross-check the plans -----------------

_PERFORMANCE_CTES = f"""
perf_base AS (
  SELECT edb,
    {r_sql("coalesce(sum(saidi_value), 0)", 2)} AS total_saidi,
    count(interruption_identifier) AS total_events,
    count_if(is_unplanned) AS unplanned_events
  FROM silver WHERE edb IS NOT NULL GROUP BY edb
),
perf AS (
  SELECT edb, total_saidi, unplanned_events,
    (round_even(avg(round_even(total_saidi * 100, 0)) OVER (), 0) / 100 + 0.0) AS industry_avg_saidi
  FROM perf_base
),
perf_gap AS (
  SELECT *, {r_sql("total_saidi - industry_avg_saidi", 2)} AS saidi_vs_avg,
    row_number() OVER (ORDER BY total_saidi DESC, edb ASC) AS pos,
    count(*) OVER () AS companies
  FROM perf
),
breakdown AS (
  SELECT edb, cause_normalised, event_count, total_saidi, cause_rank, total_unplanned,
    {r_sql("event_count / nullif(total_unplanned, 0)", 3)} AS cause_share
  FROM (
    SELECT edb, cause_normalised, count(interruption_identifier) AS event_count,
      {r_sql("coalesce(sum(saidi_value), 0)", 2)} AS total_saidi,
      rank() OVER (PARTITION BY edb ORDER BY count(interruption_identifier) DESC) AS cause_rank,
      sum(count(interruption_identifier)) OVER (PARTITION BY edb) AS total_unplanned
    FROM silver WHERE is_unplanned AND edb IS NOT NULL GROUP BY edb, cause_normalised
  )
),
worst_causes AS (
  SELECT b.* FROM breakdown b JOIN perf_gap p ON b.edb = p.edb AND p.pos = 1
)"""

INDUSTRY_KPIS_SQL = f"""
WITH {SILVER_CTES}, {_PERFORMANCE_CTES}
SELECT w.companies, w.industry_avg_saidi, w.edb AS worst_edb, w.total_saidi AS worst_saidi,
  w.saidi_vs_avg AS worst_gap, b.edb AS best_edb, b.total_saidi AS best_saidi,
  abs(b.saidi_vs_avg) AS best_gap_abs
FROM perf_gap w JOIN perf_gap b ON w.pos = 1 AND b.pos = b.companies
"""

PERFORMANCE_RANKING_SQL = f"""
WITH {SILVER_CTES}, {_PERFORMANCE_CTES}
SELECT edb, total_saidi, industry_avg_saidi, saidi_vs_avg,
  CASE WHEN saidi_vs_avg > 0 THEN 'Worse than average' ELSE 'Better than average' END AS performance
FROM perf_gap
"""

WORST_COMPANY_CAUSES_SQL = f"""
WITH {SILVER_CTES}, {_PERFORMANCE_CTES}
SELECT edb, cause_normalised, event_count, total_saidi, cause_share, cause_rank FROM worst_causes
"""

DOMINANT_CAUSE_SQL = f"""
WITH {SILVER_CTES}, {_PERFORMANCE_CTES}
SELECT edb, cause_normalised, cause_share, total_saidi FROM worst_causes
ORDER BY cause_share DESC NULLS LAST, cause_normalised ASC LIMIT 1
"""

UNKNOWN_CAUSE_ALERT_SQL = f"""
WITH {SILVER_CTES}, {_PERFORMANCE_CTES}
SELECT edb, cause_share FROM worst_causes WHERE cause_normalised = 'Unknown' AND cause_share > 0.10
"""

DASHBOARD_SUMMARY_SQL = f"""
WITH {SILVER_CTES}, {_PERFORMANCE_CTES},
dom AS (SELECT * FROM worst_causes ORDER BY cause_share DESC NULLS LAST, cause_normalised ASC LIMIT 1),
alert AS (SELECT count(*) > 0 AS unknown_alert FROM worst_causes
          WHERE cause_normalised = 'Unknown' AND cause_share > 0.10)
SELECT w.companies, w.industry_avg_saidi, w.edb AS worst_edb, w.total_saidi AS worst_saidi,
  w.saidi_vs_avg AS worst_gap, b.edb AS best_edb, b.total_saidi AS best_saidi,
  abs(b.saidi_vs_avg) AS best_gap_abs, dom.cause_normalised AS dominant_cause,
  dom.cause_share AS dominant_share, dom.total_saidi AS dominant_saidi, alert.unknown_alert
FROM perf_gap w JOIN perf_gap b ON w.pos = 1 AND b.pos = b.companies
LEFT JOIN dom ON true, alert
"""

UNKNOWN_SHARE_BY_COMPANY_SQL = f"""
WITH {SILVER_CTES}, {_PERFORMANCE_CTES},
per AS (
  SELECT edb, max(total_unplanned) AS total_unplanned,
    coalesce(max(CASE WHEN cause_normalised = 'Unknown' THEN event_count END), 0) AS unknown_events,
    max(CASE WHEN cause_normalised = 'Unknown' THEN cause_share END) AS u_share,
    bool_or(cause_normalised = 'Unknown') AS has_unknown
  FROM breakdown GROUP BY edb
)
SELECT edb, total_unplanned, unknown_events,
  CASE WHEN has_unknown THEN u_share WHEN total_unplanned > 0 THEN 0.0 END AS unknown_share,
  coalesce(CASE WHEN has_unknown THEN u_share WHEN total_unplanned > 0 THEN 0.0 END > 0.10, false) AS alert
FROM per
"""

COMPANY_CAUSE_PROFILE_SQL = f"""
WITH {SILVER_CTES}, {_PERFORMANCE_CTES}
SELECT cause_normalised, event_count, cause_share, total_saidi FROM breakdown WHERE edb = 'Harbourline Power'
"""

SAIDI_BY_COMPANY_SQL = f"""
WITH {SILVER_CTES}
SELECT edb, {r_sql("coalesce(sum(saidi_value), 0)", 2)} AS saidi_value
FROM silver WHERE edb IS NOT NULL GROUP BY edb
"""

TOP_UNPLANNED_CAUSES_SQL = f"""
WITH {SILVER_CTES}
SELECT edb, cause_normalised, count FROM (
  SELECT edb, cause_normalised, count(*) AS count,
    row_number() OVER (PARTITION BY edb ORDER BY count(*) DESC, cause_normalised ASC) AS rn
  FROM silver WHERE is_unplanned AND edb IS NOT NULL GROUP BY edb, cause_normalised
) WHERE rn <= 3
"""

MONTHLY_UNPLANNED_ALL_SQL = f"""
WITH {SILVER_CTES}
SELECT {MONTH_SQL} AS month, count(edb) AS events,
  {r_sql("coalesce(sum(saidi_value), 0)", 2)} AS total_saidi, {MEAN_DURATION_SQL} AS avg_duration
FROM silver WHERE is_unplanned GROUP BY 1
"""

DURATION_OUTLIERS_SQL = f"""
WITH {SILVER_CTES}
SELECT edb, start_datetime, end_datetime, duration_minutes, cause_normalised
FROM silver WHERE duration_minutes > 10000
"""

COMPANY_EVENTS_SQL = f"""
WITH {SILVER_CTES}
SELECT edb, interruption_identifier, start_datetime, end_datetime, duration_minutes, cause_normalised,
  is_unplanned, saidi_value, saifi_value
FROM silver
WHERE edb = 'Harbourline Power' AND {REPORT_MONTHS_SQL}
"""

COMPANY_MONTHLY_SAIDI_SQL = f"""
WITH {SILVER_CTES}
SELECT edb, {MONTH_SQL} AS month, count(interruption_identifier) AS total_events,
  {r_sql("coalesce(sum(saidi_value), 0)", 2)} AS total_saidi, {MEAN_DURATION_SQL} AS avg_duration_minutes
FROM silver WHERE is_unplanned AND edb IS NOT NULL AND {REPORT_MONTHS_SQL}
GROUP BY 1, 2
"""

SUBNETWORK_RELIABILITY_SQL = f"""
WITH {SILVER_CTES}
SELECT edb, subnetwork, count(interruption_identifier) AS total_events, count_if(is_unplanned) AS unplanned_events,
  {r_sql("coalesce(sum(saidi_value), 0)", 2)} AS total_saidi,
  {r_sql("coalesce(sum(saifi_value), 0)", 2)} AS total_saifi,
  {MEAN_DURATION_SQL} AS avg_duration_minutes
FROM silver WHERE edb IS NOT NULL GROUP BY edb, subnetwork
"""

PLANNED_UNPLANNED_SPLIT_SQL = f"""
WITH {SILVER_CTES},
per AS (
  SELECT edb, count_if(NOT is_unplanned) AS planned_events, count_if(is_unplanned) AS unplanned_events,
    {r_sql("coalesce(sum(saidi_value) FILTER (WHERE NOT is_unplanned), 0)", 2)} AS planned_saidi,
    {r_sql("coalesce(sum(saidi_value) FILTER (WHERE is_unplanned), 0)", 2)} AS unplanned_saidi
  FROM silver WHERE edb IS NOT NULL GROUP BY edb
)
SELECT *, {r_sql("unplanned_saidi / nullif(planned_saidi + unplanned_saidi, 0)", 3)} AS unplanned_saidi_share
FROM per
"""

CAUSE_CATEGORY_TOTALS_SQL = f"""
WITH {SILVER_CTES},
per AS (
  SELECT cause_normalised, count(interruption_identifier) AS event_count,
    {r_sql("coalesce(sum(saidi_value), 0)", 2)} AS total_saidi, {MEAN_DURATION_SQL} AS avg_duration_minutes,
    count(DISTINCT edb) AS companies
  FROM silver WHERE is_unplanned GROUP BY cause_normalised
)
SELECT *, {r_sql("event_count / nullif(sum(event_count) OVER (), 0)", 3)} AS event_share FROM per
"""

OUTLIER_COUNTS_BY_COMPANY_SQL = f"""
WITH {SILVER_CTES}
SELECT edb, count(*) AS events, count_if(duration_minutes > 10000) AS outlier_events,
  {r_sql("count_if(duration_minutes > 10000) / count(*)", 3)} AS outlier_share,
  max(duration_minutes) AS max_duration_minutes
FROM silver WHERE edb IS NOT NULL GROUP BY edb
"""

MONTHLY_CAUSE_TREND_SQL = f"""
WITH {SILVER_CTES}
SELECT {MONTH_SQL} AS month, cause_normalised, count(interruption_identifier) AS total_events,
  {r_sql("coalesce(sum(saidi_value), 0)", 2)} AS total_saidi
FROM silver WHERE is_unplanned AND {REPORT_MONTHS_SQL} GROUP BY 1, 2
"""

SILVER_CAUSE_COUNTS_SQL = f"""
WITH {SILVER_CTES}
SELECT cause_normalised, count(*) AS count FROM silver GROUP BY cause_normalised
"""

SILVER_SUMMARY_SQL = f"""
WITH {SILVER_CTES}
SELECT count(*) AS total_records, count(DISTINCT edb) AS companies,
  CAST(min(start_datetime) AT TIME ZONE 'UTC' AS DATE) AS first_start_date,
  CAST(max(start_datetime) AT TIME ZONE 'UTC' AS DATE) AS last_start_date,
  favg(duration_minutes) AS avg_duration_minutes,
  count_if(is_unplanned) AS unplanned_events,
  count_if(is_unplanned) / nullif(count(*), 0) AS unplanned_share
FROM silver
"""

DURATION_DESCRIBE_SQL = f"""
WITH {SILVER_CTES}
SELECT count(duration_minutes) AS count, {MEAN_DURATION_SQL} AS mean,
  {r_sql("stddev_samp(duration_minutes)", 2)} AS std,
  {r_sql("min(duration_minutes)", 2)} AS min,
  {r_sql("quantile_cont(duration_minutes, 0.25)", 2)} AS p25,
  {r_sql("quantile_cont(duration_minutes, 0.5)", 2)} AS p50,
  {r_sql("quantile_cont(duration_minutes, 0.75)", 2)} AS p75,
  {r_sql("max(duration_minutes)", 2)} AS max
FROM silver
"""

IDENTIFIER_REUSE_SQL = f"""
WITH {SILVER_CTES}
SELECT interruption_identifier, count(*) AS rows, count(DISTINCT edb) AS companies,
  min(start_datetime) AS first_start, max(start_datetime) AS last_start
FROM silver WHERE interruption_identifier IS NOT NULL
GROUP BY interruption_identifier HAVING count(*) >= 2
"""


# --- further reliability and data-quality reports ---------------------------------------

def late_filed_events(silver: DataFrame) -> DataFrame:
    """Per company: cleaned events filed under a disclosure year other than their own.

    An event belongs to the regulatory year (April to March, UTC) of its start.
    ``late_events`` were filed under a later disclosure year, ``early_events``
    under an earlier one; events without a disclosure year count in neither.
    """
    year = gold.regulatory_year("start_datetime")
    late = F.col("disc_yr") > year
    early = F.col("disc_yr") < year
    per = silver.where(F.col("edb").isNotNull()).groupBy("edb").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count_if(late).cast("long").alias("late_events"),
        F.count_if(early).cast("long").alias("early_events"),
        F.min(F.when(late, F.col("start_datetime"))).alias("first_late_start"),
    )
    return per.withColumn("late_share", r3(ratio("late_events", "events"))).select(
        "edb", "events", "late_events", "late_share", "early_events", "first_late_start"
    )


def disclosure_year_change(year_performance: DataFrame) -> DataFrame:
    """Per company and disclosure year: SAIDI and rank, and their change from the company's previous year.

    The previous year is the company's latest earlier disclosure year present;
    the first year of each company has null changes.
    """
    history = Window.partitionBy("edb").orderBy("disc_yr")
    return year_performance.select(
        "edb", "disc_yr", "total_saidi", "saidi_rank",
        F.lag("disc_yr").over(history).alias("previous_disc_yr"),
        F.lag("total_saidi").over(history).alias("previous_saidi"),
        F.lag("saidi_rank").over(history).alias("previous_rank"),
    ).withColumns({
        "saidi_change": r2(F.col("total_saidi") - F.col("previous_saidi")),
        "rank_change": (F.col("previous_rank") - F.col("saidi_rank")).cast("long"),
    }).select("edb", "disc_yr", "total_saidi", "saidi_rank", "previous_disc_yr", "previous_saidi",
              "saidi_change", "rank_change")


LATE_FILED_EVENTS_SQL = f"""
WITH {SILVER_CTES},
y AS (
  SELECT *, year(start_datetime AT TIME ZONE 'UTC')
    + CASE WHEN month(start_datetime AT TIME ZONE 'UTC') >= 4 THEN 1 ELSE 0 END AS reg_year
  FROM silver WHERE edb IS NOT NULL
)
SELECT edb, count(*) AS events, count_if(disc_yr > reg_year) AS late_events,
  {r_sql("count_if(disc_yr > reg_year) / count(*)", 3)} AS late_share,
  count_if(disc_yr < reg_year) AS early_events,
  min(start_datetime) FILTER (WHERE disc_yr > reg_year) AS first_late_start
FROM y GROUP BY edb
"""

DISCLOSURE_YEAR_CHANGE_SQL = f"""
SELECT edb, disc_yr, total_saidi, saidi_rank,
  lag(disc_yr) OVER w AS previous_disc_yr,
  lag(total_saidi) OVER w AS previous_saidi,
  {r_sql("total_saidi - lag(total_saidi) OVER w", 2)} AS saidi_change,
  lag(saidi_rank) OVER w - saidi_rank AS rank_change
FROM ({gold.DISCLOSURE_YEAR_PERFORMANCE_SQL})
WINDOW w AS (PARTITION BY edb ORDER BY disc_yr)
"""

GOLD_VALIDATION_SQL = f"""
WITH audit AS ({CLEANING_AUDIT_SQL}),
perf AS ({gold.COMPANY_PERFORMANCE_SQL}),
cb AS ({gold.CAUSE_BREAKDOWN_SQL}),
mt AS ({gold.MONTHLY_TREND_SQL}),
checks AS (
  SELECT 'audit_balance' AS check_name,
    count_if(rows_read <> duplicates_removed + invalid_duration_removed + rows_kept) AS failing_rows FROM audit
  UNION ALL
  SELECT 'cause_counts_sum', count_if(s <> total_unplanned)
  FROM (SELECT total_unplanned, sum(event_count) OVER (PARTITION BY edb) AS s FROM cb)
  UNION ALL
  SELECT 'cause_share_range', count_if(cause_share IS NOT NULL AND (cause_share < 0 OR cause_share > 1)) FROM cb
  UNION ALL
  SELECT 'rank_gaps', count_if(saidi_rank <> 1 + (SELECT count(*) FROM perf q WHERE q.total_saidi > p.total_saidi))
  FROM perf p
  UNION ALL
  SELECT 'industry_mean_shared', CASE WHEN count(DISTINCT industry_avg_saidi) > 1 THEN count(*) ELSE 0 END FROM perf
  UNION ALL
  SELECT 'months_in_range', count_if(month < '{gold.REPORT_FIRST_MONTH}' OR month > '{gold.REPORT_LAST_MONTH}'
    OR month IS NULL) FROM mt
  UNION ALL
  SELECT 'unplanned_cover', count_if(coalesce(c.total_unplanned > p.unplanned_events, true))
  FROM (SELECT DISTINCT edb, total_unplanned FROM cb) c LEFT JOIN perf p USING (edb)
)
SELECT check_name, failing_rows, failing_rows = 0 AS passed FROM checks
"""


def caidi_by_company(silver: DataFrame) -> DataFrame:
    """Per company: SAIDI, SAIFI and CAIDI, the mean restoration minutes per interruption.

    CAIDI = SAIDI / SAIFI over the unrounded sums, rounded to 2 places; null
    when SAIFI is 0. SAIDI and SAIFI are rounded as in company performance.
    """
    per = silver.where(F.col("edb").isNotNull()).groupBy("edb").agg(
        sum_or_zero("saidi_value").alias("_saidi"),
        sum_or_zero("saifi_value").alias("_saifi"),
    )
    return per.select(
        "edb",
        r2("_saidi").alias("total_saidi"),
        r2("_saifi").alias("total_saifi"),
        r2(F.when(F.col("_saifi") != 0, ratio("_saidi", "_saifi"))).alias("caidi"),
    )


CAIDI_BY_COMPANY_SQL = f"""
WITH {SILVER_CTES},
per AS (
  SELECT edb, coalesce(sum(saidi_value), 0) AS s, coalesce(sum(saifi_value), 0) AS f
  FROM silver WHERE edb IS NOT NULL GROUP BY edb
)
SELECT edb, {r_sql("s", 2)} AS total_saidi, {r_sql("f", 2)} AS total_saifi,
  {r_sql("s / nullif(f, 0)", 2)} AS caidi
FROM per
"""
