"""Batch jobs that move data through the lake: land, clean, aggregate.

* ``ingest_bronze``: land each raw dataset as a dated bronze snapshot with
  landing time and source; a dataset that fails is reported and skipped.
* ``refresh_silver``: clean one bronze snapshot into the silver snapshot of
  the same day, store the rows it drops in a quarantine snapshot and the
  day's cleaning counts in an audit snapshot.
* ``validate_refresh``: consistency checks over the stored audit and gold
  tables of one run, reading only those small tables.
* ``refresh_gold``: rebuild the three gold tables from one silver snapshot.
* ``lake_refresh``: the three stages for one run date. Every stage
  overwrites exactly the folders it owns with output that depends only on
  the parameters, so rerunning after a stop at any point ends in the same
  stored tables as one uninterrupted run.
* ``backfill_silver``: clean every landed day on its own in one job and
  write one silver snapshot per day.

Writes go through Spark's commit protocol, so a lost executor only reruns
its tasks; the full-row de-duplication is paid once, in the silver step, and
gold reads the stored silver with only the columns it needs. The quarantine
write re-scans the day but shuffles only the dropped rows: the duration test
is pushed below its de-duplication.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from gridlake.functions.durations import date_literal, duration_minutes, ntz_literal
from gridlake.operators.dedupe import count_copies, nan_to_null
from gridlake.plans import gold, reports, silver
from gridlake.plans.sql_common import DURATION_SQL, MONTH_SQL, REPORT_MONTHS_SQL, silver_ctes
from gridlake.sources.lake import (
    SNAPSHOT_COLUMN,
    Lake,
    read_snapshot,
    read_snapshots,
    read_table,
    select_snapshot,
    snapshot_folder,
    write_snapshot,
    write_snapshots,
)
from gridlake.sources.tables import read_mixed_files

SOURCE_TAG = "COMCOM"
INTERRUPTIONS_DATASET = "interruptions_2025"
FULL_DATASET = "full_2026"
GOLD_TABLES = ("company_performance", "cause_breakdown", "monthly_trend")

INGEST_SCHEMA = StructType([
    StructField("dataset", StringType()),
    StructField("status", StringType()),
    StructField("row_count", LongType()),
    StructField("companies", LongType()),
    StructField("error", StringType()),
])


def run_together(actions: list[Callable[[], object]]) -> list[object]:
    """Run independent Spark actions as concurrent jobs; results in submission order.

    Each action is its own Spark job submitted from its own driver thread, so
    the scheduler overlaps their stages instead of leaving the cluster idle
    while one job's last tasks finish.
    """
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]


def stamp_lineage(df: DataFrame, ingested_at: datetime | str, source: str = SOURCE_TAG) -> DataFrame:
    """Add the landing time and publisher tag to every row."""
    return df.withColumns({"ingested_at": ntz_literal(ingested_at), "source": F.lit(source)})


@dataclass(frozen=True)
class IngestResult:
    dataset: str
    status: str
    row_count: int | None
    companies: int | None
    error: str | None


def land_dataset(
    spark: SparkSession, dataset: str, path: str, lake: Lake, run_date: date, ingested_at: datetime | str
) -> IngestResult:
    """Land one dataset as the ``run_date`` bronze snapshot; failures become a result, not an exception."""
    try:
        df = read_mixed_files(spark, path)
        if "edb" not in df.columns:
            raise ValueError(f"dataset {dataset!r} has no edb column")
        rows = write_snapshot(stamp_lineage(df, ingested_at), lake.bronze(dataset), run_date)
        # Count companies on the landed copy: only its edb column is read.
        landed = spark.read.parquet(snapshot_folder(lake.bronze(dataset), run_date))
        companies = landed.agg(F.count_distinct("edb")).first()[0]
        return IngestResult(dataset, "ok", rows, int(companies), None)
    except Exception as exc:  # a failing dataset must not stop the others
        return IngestResult(dataset, "failed", None, None, str(exc).strip() or type(exc).__name__)


def ingest_bronze(
    spark: SparkSession,
    datasets: Mapping[str, str],
    lake: Lake,
    run_date: date,
    ingested_at: datetime | str,
) -> DataFrame:
    """Land every named dataset; one status row per dataset."""
    results = run_together([
        (lambda n=name, p=path: land_dataset(spark, n, p, lake, run_date, ingested_at))
        for name, path in datasets.items()
    ])
    rows = [(r.dataset, r.status, r.row_count, r.companies, r.error) for r in results]
    return spark.createDataFrame(rows, INGEST_SCHEMA)


def refresh_silver(
    spark: SparkSession,
    bronze: DataFrame,
    lake: Lake,
    snapshot_date: date,
    processed_at: datetime | str,
    dataset: str = INTERRUPTIONS_DATASET,
) -> DataFrame:
    """Clean one bronze day (``bronze`` carries ``snapshot_date``) into that day's silver snapshot.

    Validity depends only on a row's own values, so Catalyst applies it
    before each full-row de-duplication: the silver and quarantine writes
    split the day's rows between them instead of both shuffling all of them.
    Returns the stored silver snapshot as read back.
    """
    day = select_snapshot(bronze, snapshot_date)
    cleaned = silver.clean_interruptions(day, processed_at)
    quarantined = silver.invalid_duration_rows(day)
    rows_read, rows_kept, invalid = run_together([
        lambda: day.count(),
        lambda: write_snapshot(cleaned, lake.silver(dataset), snapshot_date),
        lambda: write_snapshot(quarantined, lake.quarantine(dataset), snapshot_date),
    ])
    # The audit comes from the counts the writes observed: no extra pass over the rows.
    audit = spark.createDataFrame(
        [(rows_read, rows_read - invalid - rows_kept, invalid, rows_kept)],
        "rows_read bigint, duplicates_removed bigint, invalid_duration_removed bigint, rows_kept bigint",
    )
    write_snapshot(audit, lake.audit(dataset), snapshot_date)
    return read_snapshot(spark, lake.silver(dataset), snapshot_date)


def quarantine_invalid(
    spark: SparkSession,
    raw: DataFrame,
    lake: Lake,
    snapshot_date: date,
    dataset: str = INTERRUPTIONS_DATASET,
) -> DataFrame:
    """Write the distinct rows cleaning drops, with the reason, apart from silver; returns them as stored."""
    write_snapshot(silver.invalid_duration_rows(raw), lake.quarantine(dataset), snapshot_date)
    return read_snapshot(spark, lake.quarantine(dataset), snapshot_date)


def build_gold_tables(silver_df: DataFrame, processed_at: datetime | str) -> dict[str, DataFrame]:
    return {
        "company_performance": gold.company_performance(silver_df, processed_at),
        "cause_breakdown": gold.cause_breakdown(silver_df, processed_at),
        "monthly_trend": gold.monthly_trend(silver_df, processed_at),
    }


def refresh_gold(
    spark: SparkSession,
    lake: Lake,
    snapshot_date: date,
    processed_at: datetime | str,
    dataset: str = INTERRUPTIONS_DATASET,
    keep_versions: int = 1,
) -> DataFrame:
    """Replace the three gold tables, all at once, from one stored silver snapshot; rows written per table."""
    silver_df = read_snapshot(spark, lake.silver(dataset), snapshot_date)
    written = lake.gold.publish(spark, build_gold_tables(silver_df, processed_at),
                                f"{SNAPSHOT_COLUMN}={snapshot_date}", keep_versions)
    return spark.createDataFrame(list(written.items()), "table_name string, row_count bigint")


def publish_gold_versions(
    spark: SparkSession, bronze: DataFrame, lake: Lake, processed_at: datetime | str, keep_versions: int = 2,
) -> DataFrame:
    """Publish gold for every landed day in turn; one row per kept version and table, read back by version."""
    backfill_silver(spark, bronze, lake, processed_at)
    for day in landed_days(bronze):
        refresh_gold(spark, lake, day, processed_at, keep_versions=keep_versions)
    return gold_versions(spark, lake)


def gold_versions(spark: SparkSession, lake: Lake) -> DataFrame:
    """The stored gold versions: the day each was made from and the rows of its tables."""
    stored = lake.gold.versions(spark)
    counts = [
        lake.gold.read(spark, name, version).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(version).cast("long").alias("version"),
            date_literal(lake.gold.label(spark, version).partition("=")[2]).alias(SNAPSHOT_COLUMN),
            F.lit(name).alias("table_name"), "row_count", F.lit(version == stored[-1]).alias("is_current"))
        for version in stored for name in GOLD_TABLES]
    empty = spark.createDataFrame([], f"version long, {SNAPSHOT_COLUMN} date, table_name string, row_count long, is_current boolean")
    return reduce(DataFrame.unionByName, counts, empty)


def dashboard_from_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    """Everything the dashboard shows as one row, read from the stored gold tables alone."""
    newest = lake.gold.versions(spark)[-1]
    return reports.dashboard(
        lake.gold.read(spark, "company_performance", newest), lake.gold.read(spark, "cause_breakdown", newest))


def stored_row_counts(spark: SparkSession, lake: Lake, run_date: date) -> DataFrame:
    """Rows of each stored table of one run, counted from storage."""
    entries = [
        ("bronze", INTERRUPTIONS_DATASET, snapshot_folder(lake.bronze(INTERRUPTIONS_DATASET), run_date)),
        ("bronze", FULL_DATASET, snapshot_folder(lake.bronze(FULL_DATASET), run_date)),
        ("silver", INTERRUPTIONS_DATASET, snapshot_folder(lake.silver(INTERRUPTIONS_DATASET), run_date)),
        *[("gold", name, f"{lake.gold.folder(spark)}/{name}") for name in GOLD_TABLES],
    ]
    counts = [
        read_table(spark, path).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
        for layer, name, path in entries
    ]
    return reduce(DataFrame.unionByName, counts)


def lake_refresh(
    spark: SparkSession,
    datasets: Mapping[str, str],
    lake: Lake,
    run_date: date,
    processed_at: datetime | str,
) -> DataFrame:
    """Land, clean and aggregate one run date; returns the stored row count per table.

    When a dataset does not land, the run stops there with its error: silver and gold keep
    what an earlier run stored.
    """
    landed = ingest_bronze(spark, datasets, lake, run_date, processed_at).collect()
    if failed := [r for r in landed if r.status != "ok"]:
        raise RuntimeError("not landed: " + "; ".join(f"{r.dataset}: {r.error}" for r in failed))
    bronze = spark.read.option("basePath", lake.bronze(INTERRUPTIONS_DATASET)).parquet(
        lake.bronze(INTERRUPTIONS_DATASET)
    )
    refresh_silver(spark, bronze, lake, run_date, processed_at)
    refresh_gold(spark, lake, run_date, processed_at)
    return stored_row_counts(spark, lake, run_date)


def validate_refresh(
    spark: SparkSession, lake: Lake, run_date: date, dataset: str = INTERRUPTIONS_DATASET
) -> DataFrame:
    """Consistency checks over what a refresh stored: the day's audit and the three gold tables.

    Reads only the small stored tables; nothing is recomputed from the rows.
    """
    newest = lake.gold.versions(spark)[-1]
    return reports.gold_validation(
        read_snapshot(spark, lake.audit(dataset), run_date), *[lake.gold.read(spark, t, newest) for t in GOLD_TABLES])


def landed_days(bronze: DataFrame) -> list[date]:
    """The days of all landings in order, one small row each."""
    return sorted(r[0] for r in bronze.select(SNAPSHOT_COLUMN).distinct().collect() if r[0] is not None)


def clean_each_day(bronze: DataFrame, processed_at: datetime | str) -> DataFrame:
    """Silver rows for every landed day, each day de-duplicated on its own.

    ``snapshot_date`` is part of the full-row key, so days never mix: one
    shuffle cleans all days at once.
    """
    cleaned = silver.clean_interruptions(bronze, processed_at)
    others = [c for c in cleaned.columns if c != SNAPSHOT_COLUMN]
    return cleaned.select(*others, SNAPSHOT_COLUMN)


def backfill_silver(
    spark: SparkSession,
    bronze: DataFrame,
    lake: Lake,
    processed_at: datetime | str,
    dataset: str = INTERRUPTIONS_DATASET,
) -> DataFrame:
    """Rebuild the silver snapshot of every landed day, also of days without a valid row; returns those days."""
    days = landed_days(bronze)
    write_snapshots(clean_each_day(bronze, processed_at), lake.silver(dataset), days)
    stored = read_snapshots(spark, lake.silver(dataset))
    return stored.where(F.col(SNAPSHOT_COLUMN).isin(days))


def snapshot_inventory(bronze: DataFrame) -> DataFrame:
    """Per landed day: rows, distinct rows, companies, first and last landing time."""
    copies = count_copies(bronze, "_copies")
    return copies.groupBy(SNAPSHOT_COLUMN).agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.count_distinct("edb").cast("long").alias("companies"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


# --- what the jobs store, stated in SQL (DuckDB), used to cross-check them -------------------

_DAY_SQL = "DATE '2026-06-09'"
_BRONZE_DAY = f"(SELECT * EXCLUDE (snapshot_date) FROM bronze_interruptions WHERE snapshot_date = {_DAY_SQL})"

SNAPSHOT_INVENTORY_SQL = """
WITH nan_free AS (
  SELECT * REPLACE (
    CASE WHEN isnan(saidi_value) THEN NULL ELSE saidi_value END AS saidi_value,
    CASE WHEN isnan(saifi_value) THEN NULL ELSE saifi_value END AS saifi_value)
  FROM bronze_interruptions
),
d AS (SELECT snapshot_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM nan_free) GROUP BY 1)
SELECT b.snapshot_date, count(*) AS rows, any_value(d.distinct_rows) AS distinct_rows,
  count(DISTINCT edb) AS companies, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM bronze_interruptions b JOIN d ON b.snapshot_date = d.snapshot_date
GROUP BY b.snapshot_date
"""

REFRESH_SILVER_SQL = f"WITH {silver_ctes(_BRONZE_DAY)} SELECT * FROM silver"

BACKFILL_SILVER_SQL = (
    f"WITH {silver_ctes('bronze_interruptions')} SELECT * EXCLUDE (snapshot_date), snapshot_date FROM silver"
)

INGEST_BRONZE_SQL = """
SELECT 'interruptions_2025' AS dataset, 'ok' AS status, count(*) AS row_count,
  count(DISTINCT edb) AS companies, CAST(NULL AS VARCHAR) AS error FROM interruptions
UNION ALL
SELECT 'full_2026', 'ok', count(*), count(DISTINCT edb), CAST(NULL AS VARCHAR) FROM disclosures
"""


def _gold_counts_sql(source: str) -> str:
    return f"""
SELECT 'company_performance' AS table_name, count(DISTINCT edb) AS row_count FROM silver
UNION ALL
SELECT 'cause_breakdown', count(*) FROM (
  SELECT DISTINCT edb, cause_normalised FROM silver WHERE is_unplanned AND edb IS NOT NULL)
UNION ALL
SELECT 'monthly_trend', count(DISTINCT {MONTH_SQL}) FROM silver WHERE is_unplanned AND {REPORT_MONTHS_SQL}
"""


REFRESH_GOLD_SQL = f"WITH {silver_ctes(_BRONZE_DAY)} {_gold_counts_sql(_BRONZE_DAY)}"

_LANDED = (
    "(SELECT *, TIMESTAMP '2026-06-09 00:00:00' AS ingested_at, 'COMCOM' AS source FROM interruptions)"
)

LAKE_REFRESH_SQL = f"""
WITH {silver_ctes(_LANDED)},
gold AS ({_gold_counts_sql(_LANDED)})
SELECT 'bronze' AS layer, 'interruptions_2025' AS table_name, (SELECT count(*) FROM interruptions) AS row_count
UNION ALL SELECT 'bronze', 'full_2026', (SELECT count(*) FROM disclosures)
UNION ALL SELECT 'silver', 'interruptions_2025', (SELECT count(*) FROM silver)
UNION ALL SELECT 'gold', table_name, row_count FROM gold
"""


def landing_targets(bronze: DataFrame) -> DataFrame:
    """Where each landed day's rows are counted when days are compared.

    One row (``_day``, ``_target``, ``_previous``, ``_now``, ``_before``) says
    that rows landed on ``_day`` count as present now on ``_target`` (their own
    day, for every day after the first) or as present before on ``_target``
    (the next landed day); ``_previous`` is the landed day before ``_target``.
    The map has at most two rows per landed day, so its size is bounded by the
    number of landing days (one per calendar day, a few kilobytes per year of
    landings) however many rows each day holds, and it is safe to broadcast.
    """
    days = bronze.select(SNAPSHOT_COLUMN).distinct()
    in_order = Window.orderBy(SNAPSHOT_COLUMN)
    neighbours = days.select(
        F.col(SNAPSHOT_COLUMN).alias("_day"),
        F.lag(SNAPSHOT_COLUMN).over(in_order).alias("_prev"),
        F.lead(SNAPSHOT_COLUMN).over(in_order).alias("_next"),
    )
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    now = neighbours.where(F.col("_prev").isNotNull()).select(
        "_day", F.col("_day").alias("_target"), F.col("_prev").alias("_previous"),
        one.alias("_now"), zero.alias("_before"))
    before = neighbours.where(F.col("_next").isNotNull()).select(
        "_day", F.col("_next").alias("_target"), F.col("_day").alias("_previous"),
        zero.alias("_now"), one.alias("_before"))
    return now.unionByName(before)


def _counted_on_targets(rows: DataFrame, bronze: DataFrame) -> DataFrame:
    """``rows`` (carrying ``snapshot_date``) repeated for each day they are counted on."""
    targets = F.broadcast(landing_targets(bronze))
    return rows.join(targets, rows[SNAPSHOT_COLUMN] == targets["_day"]).drop(SNAPSHOT_COLUMN, "_day")


def snapshot_changes(bronze: DataFrame) -> DataFrame:
    """Per landed day after the first: rows added and removed since the previous landed day.

    Rows are compared in every column except the landing stamp and day
    (NaN read as null; repeats count as many times as they occur). Every row
    is counted under its own day and, as a "before" count, under the next
    landed day (see ``landing_targets``); one aggregation keyed by the row
    and that target day nets the two, with copies combined map-side. The
    whole table therefore crosses the network once, and no join on all
    columns is needed.
    """
    key_columns = [c for c in bronze.columns if c not in (SNAPSHOT_COLUMN, "ingested_at")]
    rows = nan_to_null(bronze.select(*key_columns, SNAPSHOT_COLUMN))
    netted = _counted_on_targets(rows, bronze).groupBy(*key_columns, "_target").agg(
        F.sum("_now").alias("_now"), F.sum("_before").alias("_before"))
    per_day = netted.groupBy("_target").agg(
        F.sum(F.greatest(F.col("_now") - F.col("_before"), F.lit(0))).cast("long").alias("rows_added"),
        F.sum(F.greatest(F.col("_before") - F.col("_now"), F.lit(0))).cast("long").alias("rows_removed"),
        F.sum("_now").cast("long").alias("rows"),
    )
    return per_day.select(F.col("_target").alias(SNAPSHOT_COLUMN), "rows", "rows_added", "rows_removed")


def landed_row_history(bronze: DataFrame) -> DataFrame:
    """Each landed row once per run of consecutive landed days that hold it equally often.

    Adds ``first_day``, ``last_day``, ``copies`` (per day) and ``is_current``. A day is rebuilt from
    the rows whose run covers it, each taken ``copies`` times. Rows are the same when every
    column but the landing stamp and day is; NaN is a value of its own here, so that nothing is lost.
    """
    content = [c for c in bronze.columns if c not in (SNAPSHOT_COLUMN, "ingested_at")]
    days = landed_days(bronze)
    landed = F.array(*[F.lit(d) for d in days]).cast("array<date>")
    per_day = bronze.groupBy(*content, SNAPSHOT_COLUMN).agg(F.count(F.lit(1)).alias("_copies")).where(
        F.col(SNAPSHOT_COLUMN).isNotNull())
    found = per_day.groupBy(*content).agg(F.sort_array(F.collect_list(F.struct(
        F.array_position(landed, F.col(SNAPSHOT_COLUMN)).alias("place"), F.col(SNAPSHOT_COLUMN).alias("day"),
        F.col("_copies").alias("copies")))).alias("_days"))
    goes_on = lambda a, b: F.coalesce((a["place"] + 1 == b["place"]) & (a["copies"] == b["copies"]), F.lit(False))
    firsts = F.filter("_days", lambda x, i: (i == 0) | ~goes_on(F.get("_days", i - 1), x))
    lasts = F.filter("_days", lambda x, i: ~goes_on(x, F.get("_days", i + 1)))
    runs = found.select(*content, F.explode(F.zip_with(firsts, lasts, lambda a, b: F.struct(
        a["day"].alias("first_day"), b["day"].alias("last_day"), a["copies"].alias("copies")))).alias("_run"))
    latest = F.lit(days[-1] if days else None).cast("date")
    return runs.select(*content, "_run.*", (F.col("_run.last_day") == latest).alias("is_current"))


def corrected_events(bronze: DataFrame) -> DataFrame:
    """Per landed day after the first: events whose end time changed since the previous landed day.

    An event is a distinct landed row without its end time, landing stamp
    and day (NaN read as null). It is reported on a day when at least one of
    its end times on the previous landed day is gone and at least one new end
    time has appeared: a correction, rather than a new or withdrawn event.
    ``previous_end_datetime`` and ``end_datetime`` are the earliest removed
    and earliest added end times (the only ones when the event has one end
    time per day, as usual); ``ends_removed`` and ``ends_added`` count them.
    Durations are elapsed minutes from the event's start, 2 places.

    Every step is an aggregation that combines map-side: (event, end time,
    day) presence, then one row per (event, day). No rows are paired, so an
    event repeated many times costs no more than one with a single row.
    """
    key_columns = [c for c in bronze.columns if c not in (SNAPSHOT_COLUMN, "ingested_at", "end_datetime")]
    rows = nan_to_null(bronze.select(*key_columns, "end_datetime", SNAPSHOT_COLUMN))
    present = _counted_on_targets(rows, bronze).groupBy(*key_columns, "end_datetime", "_target", "_previous").agg(
        F.max("_now").alias("_now"), F.max("_before").alias("_before"))
    removed = (F.col("_before") == 1) & (F.col("_now") == 0)
    added = (F.col("_now") == 1) & (F.col("_before") == 0)
    per_event = present.groupBy(*key_columns, "_target", "_previous").agg(
        F.count_if(removed).cast("long").alias("ends_removed"),
        F.count_if(added).cast("long").alias("ends_added"),
        F.min(F.when(removed, F.col("end_datetime"))).alias("_previous_end"),
        F.min(F.when(added, F.col("end_datetime"))).alias("_end"),
    ).where((F.col("ends_removed") > 0) & (F.col("ends_added") > 0))
    return per_event.select(
        F.col("_target").alias(SNAPSHOT_COLUMN),
        F.col("_previous").alias("previous_snapshot_date"),
        *key_columns,
        F.col("_previous_end").alias("previous_end_datetime"),
        F.col("_end").alias("end_datetime"),
        duration_minutes("start_datetime", "_previous_end").alias("previous_duration_minutes"),
        duration_minutes("start_datetime", "_end").alias("duration_minutes"),
        "ends_removed",
        "ends_added",
    )


SNAPSHOT_CHANGES_SQL = """
WITH nan_free AS (
  SELECT * EXCLUDE (ingested_at) REPLACE (
    CASE WHEN isnan(saidi_value) THEN NULL ELSE saidi_value END AS saidi_value,
    CASE WHEN isnan(saifi_value) THEN NULL ELSE saifi_value END AS saifi_value)
  FROM bronze_interruptions
),
days AS (SELECT snapshot_date AS d, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS nxt
         FROM (SELECT DISTINCT snapshot_date FROM bronze_interruptions)),
counted AS (SELECT *, count(*) AS c FROM nan_free GROUP BY ALL),
both_days AS (
  SELECT * EXCLUDE (snapshot_date, c), snapshot_date AS day, c AS now, 0 AS before FROM counted
  UNION ALL
  SELECT counted.* EXCLUDE (snapshot_date, c), days.nxt AS day, 0 AS now, c AS before
  FROM counted JOIN days ON counted.snapshot_date = days.d WHERE days.nxt IS NOT NULL
),
netted AS (SELECT * EXCLUDE (now, before), sum(now) AS now, sum(before) AS before FROM both_days GROUP BY ALL)
SELECT day AS snapshot_date, sum(now) AS rows, sum(greatest(now - before, 0)) AS rows_added,
  sum(greatest(before - now, 0)) AS rows_removed
FROM netted WHERE day > (SELECT min(snapshot_date) FROM bronze_interruptions) GROUP BY day
"""


CORRECTED_EVENTS_SQL = f"""
WITH nan_free AS (
  SELECT * EXCLUDE (ingested_at) REPLACE (
    CASE WHEN isnan(saidi_value) THEN NULL ELSE saidi_value END AS saidi_value,
    CASE WHEN isnan(saifi_value) THEN NULL ELSE saifi_value END AS saifi_value)
  FROM bronze_interruptions
),
days AS (SELECT d, lag(d) OVER (ORDER BY d) AS prev, lead(d) OVER (ORDER BY d) AS nxt
         FROM (SELECT DISTINCT snapshot_date AS d FROM bronze_interruptions)),
present AS (SELECT DISTINCT * FROM nan_free),
entries AS (
  SELECT p.* EXCLUDE (snapshot_date), days.d AS day, days.prev AS previous_day, 1 AS now, 0 AS before
  FROM present p JOIN days ON p.snapshot_date = days.d WHERE days.prev IS NOT NULL
  UNION ALL
  SELECT p.* EXCLUDE (snapshot_date), days.nxt, days.d, 0, 1
  FROM present p JOIN days ON p.snapshot_date = days.d WHERE days.nxt IS NOT NULL
),
flags AS (SELECT * EXCLUDE (now, before), max(now) AS now, max(before) AS before FROM entries GROUP BY ALL),
per_event AS (
  SELECT * EXCLUDE (end_datetime, now, before),
    count_if(before = 1 AND now = 0) AS ends_removed,
    count_if(now = 1 AND before = 0) AS ends_added,
    min(end_datetime) FILTER (WHERE before = 1 AND now = 0) AS previous_end_datetime,
    min(end_datetime) FILTER (WHERE now = 1 AND before = 0) AS end_datetime
  FROM flags GROUP BY ALL
)
SELECT day AS snapshot_date, previous_day AS previous_snapshot_date,
  * EXCLUDE (day, previous_day, ends_removed, ends_added, previous_end_datetime, end_datetime),
  previous_end_datetime, end_datetime,
  {DURATION_SQL.replace("end_datetime", "previous_end_datetime")} AS previous_duration_minutes,
  {DURATION_SQL} AS duration_minutes,
  ends_removed, ends_added
FROM per_event WHERE ends_removed > 0 AND ends_added > 0
"""

LANDED_ROW_HISTORY_SQL = """
WITH per_day AS (
  SELECT * EXCLUDE (ingested_at), count(*) AS copies FROM bronze_interruptions GROUP BY ALL
),
days AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS place
  FROM (SELECT DISTINCT snapshot_date FROM bronze_interruptions)
),
islands AS (
  SELECT *, place - row_number() OVER (
    PARTITION BY edb, disc_yr, interruption_identifier, start_datetime, end_datetime, planned_or_unplanned, cause,
      saidi_value, saifi_value, subnetwork, explanation, customers_interrupted, source, copies
    ORDER BY place) AS island
  FROM per_day JOIN days USING (snapshot_date)
)
SELECT * EXCLUDE (island) FROM (
  SELECT * EXCLUDE (snapshot_date, place, copies), min(snapshot_date) AS first_day, max(snapshot_date) AS last_day,
    copies, max(snapshot_date) = (SELECT max(snapshot_date) FROM days) AS is_current
  FROM islands GROUP BY ALL)
"""
