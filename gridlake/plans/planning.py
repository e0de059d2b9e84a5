"""Tables for planners and vocabulary maintainers: storm days, concurrent outages, unlisted causes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.causes import CAUSE_VOCABULARY, clean_cause_key, is_listed
from gridlake.functions.durations import month_after, month_bucket, month_start_instant, utc_date, utc_instant
from gridlake.functions.rounding import r2, sum_or_zero
from gridlake.operators.dedupe import dedupe_rows
from gridlake.operators.lineage import materialise
from gridlake.plans.sql_common import MONTH_SQL, SILVER_CTES, r_sql

# Disclosure categories of planned and unplanned interruptions.
CLASS_PLANNED, CLASS_UNPLANNED = "Class B", "Class C"


def storm_adjusted_performance(silver: DataFrame) -> DataFrame:
    """Unplanned SAIDI per company with and without its major event days, ranked without them.

    A day is a major event when its SAIDI exceeds ``exp(mean + 2.5 deviations)`` of the
    logarithms of the company's daily SAIDI (the 2.5 beta method). The windows see one row
    per company and day.
    """
    unplanned = silver.where(F.col("is_unplanned") & F.col("edb").isNotNull())
    daily = unplanned.groupBy("edb", utc_date("start_datetime").alias("day")).agg(
        sum_or_zero("saidi_value").alias("saidi"))
    company = Window.partitionBy("edb")
    positive = F.when(F.col("saidi") > 0, F.col("saidi"))
    # Unequal values also mean that there are at least two of them.
    varied = F.min(positive).over(company) < F.max(positive).over(company)
    limit = F.exp(F.avg(F.log(positive)).over(company) + 2.5 * F.stddev_samp(F.log(positive)).over(company))
    major = F.coalesce(F.col("saidi") > F.col("threshold"), F.lit(False))
    totals = daily.withColumn("threshold", F.when(varied, limit)).groupBy("edb").agg(
        r2(F.sum("saidi")).alias("unplanned_saidi"),
        F.max("threshold").alias("threshold"),
        F.sort_array(F.collect_list(F.when(major, F.col("day")))).alias("major_event_dates"),
        r2(sum_or_zero(F.when(~major, F.col("saidi")))).alias("adjusted_saidi"),
    )
    return totals.withColumn(
        "adjusted_rank", F.rank().over(Window.orderBy(F.col("adjusted_saidi").desc())).cast("long"))


def peak_concurrent_outages(silver: DataFrame, first_month: str = "2024-04", last_month: str = "2025-03") -> DataFrame:
    """Per company and month, the most interruptions open and customers without power at one moment.

    Each interruption adds to the counts when it starts and takes away when it ends. Changes
    are summed per instant, then added up within each company's day on top of the totals of
    earlier days, so that no task orders all changes of one company.
    """
    months, month = [], first_month
    while month <= last_month:
        months.append(utc_instant(month_start_instant(month)))
        month = month_after(month).strftime("%Y-%m")
    low, high = months[0], utc_instant(month_after(last_month))
    start, end = F.col("start_datetime"), F.col("end_datetime")
    customers = F.coalesce("customers_interrupted", F.lit(0)).cast("long")
    step = lambda at, opened, count: F.struct(
        at.alias("at"), F.lit(opened).cast("long").alias("opened"), count.cast("long").alias("customers"))
    # An interruption that is open when a month begins also marks that instant.
    marks = F.transform(F.filter(F.array(*months), lambda m: (m > start) & (m < end)), lambda m: step(m, 0, F.lit(0)))
    steps = F.concat(F.array(step(F.greatest(start, low), 1, customers), step(end, -1, -customers)), marks)
    changes = silver.where(F.col("edb").isNotNull() & (start < high) & (end > low)).select(
        "edb", F.explode(steps).alias("step")).select("edb", "step.*").where(F.col("at") < high)
    changes = materialise(changes.groupBy("edb", "at").agg(
        F.sum("opened").alias("opened"), F.sum("customers").alias("customers")).withColumn("day", utc_date("at")))
    earlier = Window.partitionBy("edb").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = changes.groupBy("edb", "day").agg(F.sum("opened").alias("o"), F.sum("customers").alias("c")).select(
        "edb", "day", F.coalesce(F.sum("o").over(earlier), F.lit(0)).alias("open_before"),
        F.coalesce(F.sum("c").over(earlier), F.lit(0)).alias("customers_before"))
    so_far = Window.partitionBy("edb", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = changes.select(
        "edb", "day", "at", F.sum("opened").over(so_far).alias("opened"), F.sum("customers").over(so_far).alias("customers"),
    ).join(carried, ["edb", "day"]).select(
        "edb", month_bucket("at").alias("month"), (F.col("opened") + F.col("open_before")).alias("open"),
        F.unix_micros("at").alias("micros"), (F.col("customers") + F.col("customers_before")).alias("customers"))
    # The largest count, and of equal ones the earliest.
    peak = F.max(F.struct("open", (-F.col("micros")).alias("before")))
    return levels.where("open > 0").groupBy("edb", "month").agg(
        peak.alias("peak"), F.max("customers").alias("peak_customers")).select(
        "edb", "month", F.col("peak.open").alias("peak_open"),
        F.timestamp_micros(-F.col("peak.before")).alias("peak_open_at"), "peak_customers")


def reported_count_reconciliation(silver: DataFrame, disclosures: DataFrame) -> DataFrame:
    """Interruptions per company, year and class against the yearly counts that companies filed.

    Both sides are counted first and then laid on top of each other, so only small tables meet.
    """
    none = F.lit(None).cast("double")
    events = silver.where(F.col("edb").isNotNull() & F.col("disc_yr").isNotNull()).groupBy(
        "edb", "disc_yr", F.when(F.col("is_unplanned"), CLASS_UNPLANNED).otherwise(CLASS_PLANNED).alias("class")).agg(
        F.count(F.lit(1)).alias("events"), F.max(none).alias("filed"))
    counts = disclosures.where(
        (F.col("schedule") == "SCH 10(i)") & (F.col("units") == "interruptions")
        & F.col("category").isin(CLASS_PLANNED, CLASS_UNPLANNED) & (F.col("obs_yr") == F.col("disc_yr"))
        & F.col("value").isNotNull() & ~F.isnan("value"))
    filed = dedupe_rows(counts).groupBy("edb", "disc_yr", F.col("category").alias("class")).agg(
        F.lit(0).cast("long").alias("events"), F.sum("value").alias("filed"))
    both = events.unionByName(filed).groupBy("edb", "disc_yr", "class").agg(
        F.sum("events").alias("events"), F.sum("filed").alias("filed_events"))
    # Years without any event are outside the interruption file.
    covered = both.withColumn("_in_year", F.sum("events").over(Window.partitionBy("disc_yr"))).where("_in_year > 0")
    status = F.when(F.col("filed_events").isNull(), "not_filed").when(
        F.abs(F.col("events") - F.col("filed_events")) < 0.5, "match").otherwise("differs")
    return covered.drop("_in_year").withColumn("status", status)


def cause_mapping_suggestions(raw: DataFrame, max_distance: int = 3) -> DataFrame:
    """Each cause spelling that the vocabulary lacks, with the closest listed one and its category.

    Spellings are compared by edit distance once each, after counting. Beyond
    ``max_distance`` nothing is suggested; of equally close keys the first by code point is.
    """
    unlisted = raw.where(F.col("cause").isNotNull()).groupBy(clean_cause_key("cause").alias("cleaned_key")).agg(
        F.count("*").alias("rows")).where(~is_listed("cleaned_key"))
    nearest = F.array_min(F.array(*[
        F.struct(F.levenshtein("cleaned_key", F.lit(key)).cast("long").alias("distance"),
                 F.lit(key).alias("key"), F.lit(category).alias("category"))
        for key, category in CAUSE_VOCABULARY.items()]))
    close = F.col("nearest.distance") <= max_distance
    return unlisted.withColumn("nearest", nearest).select(
        "cleaned_key", "rows", F.when(close, F.col("nearest.key")).alias("suggested_key"),
        F.when(close, F.col("nearest.category")).alias("suggested_category"), F.col("nearest.distance").alias("distance"))


STORM_ADJUSTED_PERFORMANCE_SQL = f"""
WITH {SILVER_CTES},
daily AS (
  SELECT edb, (start_datetime AT TIME ZONE 'UTC')::DATE AS day, coalesce(sum(saidi_value), 0) AS saidi
  FROM silver WHERE is_unplanned AND edb IS NOT NULL GROUP BY ALL
),
limits AS (
  SELECT edb, CASE WHEN count(DISTINCT saidi) > 1 THEN exp(avg(ln(saidi)) + 2.5 * stddev_samp(ln(saidi))) END AS threshold
  FROM daily WHERE saidi > 0 GROUP BY edb
),
totals AS (
  SELECT edb, {r_sql("sum(saidi)", 2)} AS unplanned_saidi, any_value(threshold) AS threshold,
    coalesce(list(day ORDER BY day) FILTER (saidi > threshold), []) AS major_event_dates,
    {r_sql("coalesce(sum(saidi) FILTER (threshold IS NULL OR saidi <= threshold), 0)", 2)} AS adjusted_saidi
  FROM daily LEFT JOIN limits USING (edb) GROUP BY edb
)
SELECT *, rank() OVER (ORDER BY adjusted_saidi DESC) AS adjusted_rank FROM totals
"""

# Counts what is open at every start and at every month's first instant.
PEAK_CONCURRENT_OUTAGES_SQL = f"""
WITH {SILVER_CTES},
instants AS (
  SELECT DISTINCT edb, start_datetime FROM silver WHERE edb IS NOT NULL
  UNION
  SELECT edb, m AT TIME ZONE 'UTC' FROM (SELECT DISTINCT edb FROM silver WHERE edb IS NOT NULL),
    range(TIMESTAMP '2024-04-01', TIMESTAMP '2025-04-01', INTERVAL 1 MONTH) AS months(m)
),
levels AS (
  SELECT i.edb, i.start_datetime, count(*) AS open, sum(coalesce(s.customers_interrupted, 0)) AS customers
  FROM instants i JOIN silver s
    ON s.edb = i.edb AND s.start_datetime <= i.start_datetime AND s.end_datetime > i.start_datetime
  WHERE i.start_datetime >= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND i.start_datetime < TIMESTAMPTZ '2025-04-01 00:00:00+00'
  GROUP BY ALL
)
SELECT edb, {MONTH_SQL} AS month, max(open) AS peak_open,
  arg_max(start_datetime, (open, -epoch_us(start_datetime))) AS peak_open_at, max(customers)::BIGINT AS peak_customers
FROM levels GROUP BY ALL
"""

REPORTED_COUNT_RECONCILIATION_SQL = f"""
WITH {SILVER_CTES},
events AS (
  SELECT edb, disc_yr, CASE WHEN is_unplanned THEN 'Class C' ELSE 'Class B' END AS class, count(*) AS events
  FROM silver WHERE edb IS NOT NULL AND disc_yr IS NOT NULL GROUP BY ALL
),
filed AS (
  SELECT edb, disc_yr, category AS class, sum(value) AS filed_events
  FROM (SELECT DISTINCT * FROM disclosures)
  WHERE schedule = 'SCH 10(i)' AND units = 'interruptions' AND category IN ('Class B', 'Class C') AND obs_yr = disc_yr
    AND value IS NOT NULL AND NOT isnan(value) AND disc_yr IN (SELECT disc_yr FROM events)
  GROUP BY ALL
)
SELECT edb, disc_yr, class, coalesce(events, 0) AS events, filed_events,
  CASE WHEN filed_events IS NULL THEN 'not_filed'
    WHEN abs(coalesce(events, 0) - filed_events) < 0.5 THEN 'match' ELSE 'differs' END AS status
FROM events FULL JOIN filed USING (edb, disc_yr, class)
"""
