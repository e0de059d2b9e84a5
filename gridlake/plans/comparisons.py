"""Fair comparisons between companies: incidents, recalculated SAIDI, slow restorations, rolling years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.durations import minutes_to_hundredths, month_bucket
from gridlake.functions.rounding import r2, r3, ratio, sum_or_zero
from gridlake.operators.lineage import materialise
from gridlake.operators.quantiles import binned_histogram, value_at
from gridlake.operators.running import running
from gridlake.plans.sql_common import SILVER_CTES, r_sql

MICROS_PER_MINUTE = 60_000_000
# Rows of one sub-network are put in order week by week.
STRETCH_MICROS = 7 * 24 * 60 * MICROS_PER_MINUTE


def outage_incidents(silver: DataFrame, max_gap_minutes: int = 60) -> DataFrame:
    """Unplanned interruptions of one sub-network that follow closely on each other, as one incident.

    A row starts a new incident when it starts more than ``max_gap_minutes`` after all earlier
    rows of its sub-network have ended. Rows without a sub-network are incidents of their own.
    """
    rows = silver.where(F.col("is_unplanned") & F.col("edb").isNotNull()).select(
        "edb", "subnetwork", "start_datetime", "end_datetime", "cause_normalised", "saidi_value", "saifi_value",
        F.unix_micros("start_datetime").alias("from"), F.unix_micros("end_datetime").alias("to"))
    rows = materialise(rows)
    keys, week = ["edb", "subnetwork"], F.expr(f"`from` div {STRETCH_MICROS}")
    placed = running(rows.where("subnetwork is not null"), keys, "from", week, {"ended": ("max", F.col("to"))}, with_row=False)
    is_first = F.coalesce(F.col("from") > F.col("ended") + max_gap_minutes * MICROS_PER_MINUTE, F.lit(True))
    placed = running(placed, keys, "from", week, {"incident": ("max", F.when(is_first, F.col("from")))}, with_row=True)
    joined = placed.groupBy(*keys, "incident").agg(
        F.min("start_datetime").alias("incident_start"), F.max("end_datetime").alias("incident_end"),
        F.count(F.lit(1)).alias("interruptions"), F.array_sort(F.collect_set("cause_normalised")).alias("causes"),
        r2(sum_or_zero("saidi_value")).alias("total_saidi"), r2(sum_or_zero("saifi_value")).alias("total_saifi")).drop("incident")
    single = rows.where("subnetwork is null").select(
        *keys, F.col("start_datetime").alias("incident_start"), F.col("end_datetime").alias("incident_end"),
        F.lit(1).cast("long").alias("interruptions"), F.array("cause_normalised").alias("causes"),
        r2(F.coalesce("saidi_value", F.lit(0.0))).alias("total_saidi"), r2(F.coalesce("saifi_value", F.lit(0.0))).alias("total_saifi"))
    return joined.unionByName(single)


def recalculated_saidi(silver: DataFrame) -> DataFrame:
    """Each company's yearly SAIDI from customers interrupted and durations, beside the filed one.

    The number of customers served is not filed; each event implies it as customers interrupted over
    SAIFI, and the median of these stands for the year. Its two middle values are found by running
    counts over the distinct values, so no task orders a whole company.
    """
    keys = ["edb", "disc_yr"]
    present = F.col("edb").isNotNull() & F.col("disc_yr").isNotNull() & F.col("customers_interrupted").isNotNull()
    rows = silver.where(present & F.col("saidi_value").isNotNull() & ~F.isnan("saidi_value"))
    served = F.when((F.col("customers_interrupted") > 0) & (F.col("saifi_value") > 0) & (F.col("saifi_value") < float("inf")),
                    F.col("customers_interrupted") / F.col("saifi_value"))
    values = rows.select(*keys, served.alias("served")).where("served is not null").groupBy(*keys, "served").agg(F.count(F.lit(1)).alias("n"))
    values = materialise(values)
    # Values within a tenth of a percent are put in order together.
    upto = running(values, keys, "served", F.floor(F.log("served") * 1000), {"upto": ("sum", F.col("n"))}, with_row=True)
    totals = values.groupBy(*keys).agg(F.sum("n").alias("total"))
    holds = lambda place: ((place > F.col("upto") - F.col("n")) & (place <= F.col("upto"))).cast("double")
    middle = (holds(F.expr("(total + 1) div 2")) + holds(F.expr("total div 2 + 1"))) / 2
    base = upto.join(totals, keys).groupBy(*keys).agg(F.sum(F.col("served") * middle).alias("customer_base"))
    sums = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("events"), F.sum("saidi_value").alias("filed_saidi"),
        F.sum(F.col("customers_interrupted") * F.col("duration_minutes")).alias("_customer_minutes"))
    again = F.col("_customer_minutes") / F.col("customer_base")
    return sums.join(base, keys, "left").select(
        *keys, "events", "customer_base", "filed_saidi", again.alias("recalculated_saidi"), ratio(again, "filed_saidi").alias("ratio"))


LEAST_COMPARABLE = 30
SLOW_SHARE = 0.9
CONDITIONS = ("cause_normalised", "hour", "customers")


def slow_restorations(silver: DataFrame) -> DataFrame:
    """Each unplanned interruption with the duration that nine in ten comparable others do not exceed.

    Comparable are those of the same cause, UTC start hour and number of customers (to a power of 2);
    conditions are left out from the last on until ``LEAST_COMPARABLE`` rows share them. A row's own duration
    takes no part: without it the limit is the next longer duration, or the same, which is read from two
    neighbouring places of its group. There are a few thousand groups at most, however many rows.
    """
    hour = F.floor(F.unix_micros("start_datetime") / (60 * MICROS_PER_MINUTE)) % 24
    customers = F.when(F.col("customers_interrupted") > 0, F.floor(F.log2("customers_interrupted"))).otherwise(-1)
    rows = materialise(silver.where("is_unplanned").select(
        "edb", "interruption_identifier", "start_datetime", "duration_minutes", "cause_normalised",
        hour.alias("hour"), F.coalesce(customers, F.lit(-1)).alias("customers"), minutes_to_hundredths("duration_minutes").alias("k")))
    # Each group by how many conditions it has, then their values; those left out are empty.
    group = lambda size: F.concat_ws("|", F.lit(size), *[F.col(c).cast("string") for c in CONDITIONS[:size]])
    counts = rows.groupBy(*CONDITIONS, "k").agg(F.count(F.lit(1)).alias("n")).select(
        F.explode(F.array(*[group(size) for size in range(len(CONDITIONS) + 1)])).alias("group"), "k", "n")
    bins = binned_histogram(counts.groupBy("group", "k").agg(F.sum("n").alias("n")), ["group"], "k")
    place = F.ceil(SLOW_SHARE * (F.col("_total") - 1))
    limits = bins.groupBy("group").agg(
        F.max("_total").alias("size"), F.max(value_at(place - 1)).alias("at"), F.max(value_at(place)).alias("after"))
    limits = materialise(limits.where((F.col("size") >= LEAST_COMPARABLE) | F.col("group").startswith("0")))
    # The most specific group that is large enough; every row finds the one of all rows.
    found = rows
    for size in range(len(CONDITIONS) + 1):
        side = F.broadcast(limits.select(F.col("group").alias(f"g{size}"), F.struct("at", "after").alias(f"limit{size}")))
        found = found.join(side, group(size) == F.col(f"g{size}"), "left")
    limit = F.coalesce(*[F.col(f"limit{size}") for size in reversed(range(len(CONDITIONS) + 1))])
    minutes = F.when(F.col("k") <= limit["at"], limit["after"]).otherwise(limit["at"]) / 100.0
    return found.select("edb", "interruption_identifier", "start_datetime", "duration_minutes", minutes.alias("limit_minutes"),
                        (F.col("duration_minutes") > minutes).alias("is_slow"))


def slow_share_by_company(flagged: DataFrame) -> DataFrame:
    """Per company: unplanned interruptions, those restored slowly, and their share."""
    return flagged.where("edb is not null").groupBy("edb").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("is_slow").alias("slow_events")).withColumn(
        "slow_share", r3(ratio("slow_events", "events")))


# Sizes of the sketches: median within 0.5 % in rank, distinct identifiers within about 2 %.
QUANTILE_K = 800
DISTINCT_LOG2 = 14
WINDOW_MONTHS = 12


def monthly_summaries(silver: DataFrame) -> DataFrame:
    """Per company and start month: events, exact SAIDI and mergeable sketches of durations and identifiers."""
    return silver.where("edb is not null").groupBy("edb", month_bucket("start_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("events"), F.sum(F.col("saidi_value").cast("decimal(38,18)")).alias("saidi"),
        F.kll_sketch_agg_double("duration_minutes", F.lit(QUANTILE_K)).alias("durations"),
        F.hll_sketch_agg("interruption_identifier", F.lit(DISTINCT_LOG2)).alias("identifiers"),
        F.count("interruption_identifier").alias("named"))


def rolling_years(summaries: DataFrame) -> DataFrame:
    """Each company's twelve months up to the end of every month, from stored monthly summaries alone."""
    month = F.to_date(F.concat("month", F.lit("-01")))
    last = summaries.agg(F.max(month).alias("last"))
    ends = F.explode(F.filter(F.transform(F.sequence(F.lit(0), F.lit(WINDOW_MONTHS - 1)), lambda i: F.add_months(month, i)),
                              lambda end: end <= F.col("last")))
    # The last month is one row.
    windows = summaries.join(F.broadcast(last), F.lit(True)).select("*", ends.alias("end"))
    return windows.groupBy("edb", F.date_format("end", "yyyy-MM").alias("month")).agg(
        F.sum("events").alias("events"), r2(F.coalesce(F.sum("saidi").cast("double"), F.lit(0.0))).alias("total_saidi"),
        F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("durations", F.lit(QUANTILE_K)), F.lit(0.5)).alias("approx_median_duration"),
        F.when(F.sum("named") == 0, 0).otherwise(F.hll_sketch_estimate(F.hll_union_agg("identifiers"))).cast("long").alias("approx_identifiers"))


OUTAGE_INCIDENTS_SQL = f"""
WITH {SILVER_CTES},
taken AS (SELECT *, row_number() OVER () AS id FROM silver WHERE is_unplanned AND edb IS NOT NULL),
placed AS (
  SELECT *, max(end_datetime) OVER (
    PARTITION BY edb, subnetwork ORDER BY start_datetime, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ended
  FROM taken
),
numbered AS (
  SELECT *, sum(CASE WHEN subnetwork IS NULL OR ended IS NULL OR start_datetime > ended + INTERVAL 60 MINUTE THEN 1 ELSE 0 END)
    OVER (PARTITION BY edb, subnetwork ORDER BY start_datetime, id ROWS UNBOUNDED PRECEDING) AS incident
  FROM placed
)
SELECT edb, subnetwork, min(start_datetime) AS incident_start, max(end_datetime) AS incident_end, count(*) AS interruptions,
  list_sort(list(DISTINCT cause_normalised)) AS causes, {r_sql("coalesce(sum(saidi_value), 0)", 2)} AS total_saidi,
  {r_sql("coalesce(sum(saifi_value), 0)", 2)} AS total_saifi
FROM numbered GROUP BY edb, subnetwork, incident
"""

RECALCULATED_SAIDI_SQL = f"""
WITH {SILVER_CTES},
taken AS (
  SELECT *, CASE WHEN customers_interrupted > 0 AND saifi_value > 0 AND NOT isinf(saifi_value)
    THEN customers_interrupted / saifi_value END AS served
  FROM silver WHERE edb IS NOT NULL AND disc_yr IS NOT NULL AND customers_interrupted IS NOT NULL AND saidi_value IS NOT NULL
),
per AS (
  SELECT edb, disc_yr, count(*) AS events, median(served) AS customer_base, sum(saidi_value) AS filed_saidi,
    sum(customers_interrupted * duration_minutes) AS customer_minutes
  FROM taken GROUP BY edb, disc_yr
)
SELECT edb, disc_yr, events, customer_base, filed_saidi, customer_minutes / customer_base AS recalculated_saidi,
  customer_minutes / customer_base / nullif(filed_saidi, 0) AS ratio
FROM per
"""
