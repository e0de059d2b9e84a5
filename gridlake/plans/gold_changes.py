"""Gold tables kept current from one landed day to the next by the rows that changed.

What the gold tables are computed from is stored as one small aggregate per landed day: silver
rows by company, month, cause, flag and duration. A row that came since the day before adds to
its group, one that went takes away from it, and a corrected one does both. Sums are kept as
decimals, so that adding and taking away leaves no trace however many days pass.

Which rows changed is found by fingerprints of their content: one aggregation over the two days
carries a few narrow columns per row, and unchanged rows cancel out there.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.durations import date_literal, in_month_range, minutes_to_hundredths, month_bucket
from gridlake.operators.dedupe import FINGERPRINT, nan_to_null, row_fingerprint
from gridlake.plans import gold, silver
from gridlake.plans.jobs import landed_days
from gridlake.sources.lake import SNAPSHOT_COLUMN, Lake, read_snapshot, write_snapshot

STAMPS = (SNAPSHOT_COLUMN, "ingested_at")
GROUPS = ("edb", "month", "cause_normalised", "is_unplanned", "in_report", "hundredths")
TOTALS = ("rows", "ids", "saidi", "saifi")
EXACT = "decimal(38,18)"
STATE = "gold_state"


def changed_rows(bronze: DataFrame, day: date, previous: date | None) -> DataFrame:
    """Valid rows that ``day`` has more or less often than ``previous``, cleaned, with the difference as ``change``.

    Rows are the same when all columns but the landing stamps are (NaN read as null). Within a
    day, exact repeats are one row; the same content landed at two times counts twice, as in silver.
    """
    days = bronze.where(F.col(SNAPSHOT_COLUMN).isin([d for d in (day, previous) if d]))
    rows = nan_to_null(days)
    rows = rows.withColumns(row_fingerprint(rows, [c for c in rows.columns if c not in STAMPS]))
    cleaned = silver.with_cause_and_flag(silver.with_duration(rows).where(silver.valid_duration()))
    content = cleaned.select(
        *FINGERPRINT, "edb", month_bucket("start_datetime").alias("month"), "cause_normalised", "is_unplanned",
        in_month_range("start_datetime", gold.REPORT_FIRST_MONTH, gold.REPORT_LAST_MONTH).alias("in_report"),
        minutes_to_hundredths("duration_minutes").alias("hundredths"), F.col("interruption_identifier").isNotNull().alias("has_id"),
        "saidi_value", "saifi_value", "ingested_at", (F.col(SNAPSHOT_COLUMN) == date_literal(day)).alias("is_new"))
    once = content.dropDuplicates([*FINGERPRINT, "ingested_at", "is_new"])
    others = [c for c in content.columns if c not in (*FINGERPRINT, "ingested_at", "is_new")]
    return once.groupBy(*FINGERPRINT).agg(
        F.sum(F.when(F.col("is_new"), 1).otherwise(-1)).alias("change"), *[F.first(c).alias(c) for c in others]
    ).where("change <> 0").drop(*FINGERPRINT)


def signed_totals(changes: DataFrame) -> DataFrame:
    """What the changed rows add to and take from each group."""
    change = F.col("change")
    exact = lambda c: F.coalesce(F.sum(change.cast("decimal(10,0)") * F.col(c).cast("decimal(27,18)")), F.lit(0)).cast(EXACT)
    return changes.groupBy(*GROUPS).agg(
        F.sum(change).alias("rows"), F.sum(F.when(F.col("has_id"), change).otherwise(0)).alias("ids"),
        exact("saidi_value").alias("saidi"), exact("saifi_value").alias("saifi"))


def next_state(state: DataFrame | None, changes: DataFrame) -> DataFrame:
    """The stored groups after the changes; groups without rows are gone."""
    both = signed_totals(changes) if state is None else state.unionByName(signed_totals(changes))
    return both.groupBy(*GROUPS).agg(*[F.sum(t).cast(EXACT if t.startswith("sai") else "long").alias(t) for t in TOTALS]).where(
        F.col("rows") > 0)


def gold_from_state(state: DataFrame, processed_at: datetime | str) -> dict[str, DataFrame]:
    """The three gold tables from the stored groups."""
    groups = state.withColumns({
        "saidi": F.col("saidi").cast("double"), "saifi": F.col("saifi").cast("double"), "ksum": F.col("hundredths") * F.col("rows")})
    named = groups.where(F.col("edb").isNotNull())
    histogram = named.groupBy("edb", F.col("hundredths").alias("_k")).agg(
        F.sum("rows").alias("n"), F.sum("ids").alias("ids"), F.sum(F.when(F.col("is_unplanned"), F.col("rows")).otherwise(0)).alias("unplanned"),
        F.sum("saidi").alias("saidi"), F.sum("saifi").alias("saifi"), F.sum("ksum").alias("ksum"))
    causes = named.where("is_unplanned").groupBy("edb", "cause_normalised").agg(
        F.sum("ids").alias("event_count"), F.sum("saidi").alias("_saidi"), F.sum("ksum").alias("_ksum"), F.sum("rows").alias("_n"))
    months = groups.where("is_unplanned and in_report").groupBy("month", "edb").agg(
        F.sum("ids").alias("ids"), F.sum("saidi").alias("saidi"), F.sum("ksum").alias("ksum"), F.sum("rows").alias("n"))
    return {
        "company_performance": gold.finish_company_performance(histogram, ("edb",), (), processed_at),
        "cause_breakdown": gold.finish_cause_breakdown(causes, processed_at),
        "monthly_trend": gold.finish_monthly_trend(months, processed_at),
    }


def bring_to_day(spark: SparkSession, bronze: DataFrame, lake: Lake, day: date, previous: date | None,
                 processed_at: datetime | str, keep_versions: int = 2) -> None:
    """Store the groups of ``day`` from those of ``previous`` (none: from all rows) and publish gold from them.

    Depends on the two days alone, so a day can be processed again at any time.
    """
    path = lake.audit(STATE)
    state = read_snapshot(spark, path, previous) if previous else None
    write_snapshot(next_state(state, changed_rows(bronze, day, previous)), path, day)
    lake.gold.publish(spark, gold_from_state(read_snapshot(spark, path, day), processed_at), f"{SNAPSHOT_COLUMN}={day}", keep_versions)


def gold_from_changes(spark: SparkSession, bronze: DataFrame, lake: Lake, processed_at: datetime | str) -> DataFrame:
    """Bring gold through all landed days, one version each; company performance as stored after every day."""
    days = landed_days(bronze)
    for previous, day in zip([None, *days], days):
        bring_to_day(spark, bronze, lake, day, previous, processed_at, keep_versions=len(days))
    stored = [lake.gold.read(spark, "company_performance", version).select(date_literal(day).alias(SNAPSHOT_COLUMN), "*")
              for day, version in zip(days, lake.gold.versions(spark)[-len(days):])]
    if not stored:
        none = gold_from_state(next_state(None, changed_rows(bronze, date(1970, 1, 1), None)), processed_at)["company_performance"]
        return none.select(F.lit(None).cast("date").alias(SNAPSHOT_COLUMN), "*")
    return reduce(DataFrame.unionByName, stored)
