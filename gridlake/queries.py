"""Runnable queries over a folder of raw tables.

Each function takes a session and the folder holding ``interruptions``,
``disclosures`` and ``bronze_interruptions`` (one ``<name>.parquet`` each) and
returns a DataFrame. Parameters that stamp output (``processed_at``) default
to a fixed instant so reruns give identical tables; pass the real run time in
production. Jobs that write (landing, refreshes, streams) write under a fresh
folder inside ``spark.checkpoint.dir`` and return what they stored.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from gridlake.operators.lineage import materialise
from gridlake.plans import (
    approx,
    cause_inference,
    clustering,
    companies,
    comparisons,
    gold,
    gold_changes,
    jobs,
    planning,
    reports,
    silver,
)
from gridlake.session import new_run_folder, use_utc
from gridlake.sources.lake import Lake, write_parquet_overwrite
from gridlake.sources.tables import (
    BRONZE_INTERRUPTIONS,
    DISCLOSURES,
    INTERRUPTIONS,
    read_bronze_interruptions,
    read_disclosures,
    read_interruptions,
    table_path,
)

DEFAULT_PROCESSED_AT = datetime(2026, 6, 9, 0, 0, 0)
DEFAULT_SNAPSHOT_DATE = date(2026, 6, 9)
DEFAULT_COMPANY = "Harbourline Power"
DEFAULT_FROM = datetime(2024, 4, 1)
DEFAULT_TO = datetime(2025, 4, 1)

Stamp = datetime | str


def silver_frame(spark: SparkSession, folder: str, processed_at: Stamp = DEFAULT_PROCESSED_AT) -> DataFrame:
    """Silver rows of the folder's raw interruptions (built lazily, not stored)."""
    return silver.clean_interruptions(read_interruptions(spark, folder), processed_at)


def _cube(spark: SparkSession, folder: str) -> DataFrame:
    """The company x cause x flag x duration aggregate, stored once for multi-table reports."""
    return materialise(reports.reliability_cube(silver_frame(spark, folder)))


# --- cleaning ---------------------------------------------------------------------------

def silver_interruptions(spark: SparkSession, folder: str, processed_at: Stamp = DEFAULT_PROCESSED_AT) -> DataFrame:
    """Cleaned interruptions: distinct rows with a positive duration, categorised and flagged."""
    return silver_frame(spark, folder, processed_at)


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, repeats removed, invalid durations removed and rows kept."""
    return silver.cleaning_audit(read_interruptions(spark, folder))


def invalid_duration_rows(
    spark: SparkSession, folder: str, snapshot_date: date = DEFAULT_SNAPSHOT_DATE, lake: Lake | None = None,
) -> DataFrame:
    """Distinct raw rows cleaning drops for a missing or non-positive duration, with the reason.

    The rows are written to the quarantine layer, apart from silver, and returned as stored.
    """
    return jobs.quarantine_invalid(spark, read_interruptions(spark, folder),
                                   lake or _fresh_lake(spark, "quarantine"), snapshot_date)


def cause_mapping_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw cause spelling with its cleaned key, category and whether the vocabulary lists it."""
    return silver.cause_mapping_audit(read_interruptions(spark, folder))


# --- gold -------------------------------------------------------------------------------

def company_performance(spark: SparkSession, folder: str, processed_at: Stamp = DEFAULT_PROCESSED_AT) -> DataFrame:
    """Gold per-company reliability table, worst first."""
    return gold.company_performance(silver_frame(spark, folder, processed_at), processed_at)


def cause_breakdown(spark: SparkSession, folder: str, processed_at: Stamp = DEFAULT_PROCESSED_AT) -> DataFrame:
    """Gold unplanned cause breakdown per company."""
    return gold.cause_breakdown(silver_frame(spark, folder, processed_at), processed_at)


def monthly_trend(spark: SparkSession, folder: str, processed_at: Stamp = DEFAULT_PROCESSED_AT) -> DataFrame:
    """Gold unplanned monthly trend over the reporting year."""
    return gold.monthly_trend(silver_frame(spark, folder, processed_at), processed_at)


def disclosure_year_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Company performance per disclosure year, with that year's mean and rank."""
    silver_df = silver_frame(spark, folder).where("disc_yr IS NOT NULL")
    return gold.disclosure_year_performance(silver_df)


def regulatory_year_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Company performance per regulatory year (April-March) of each event's start."""
    return gold.regulatory_year_performance(silver_frame(spark, folder))


# --- planning and upkeep --------------------------------------------------------------------

def storm_adjusted_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Unplanned SAIDI per company with and without major event days, ranked without them."""
    return planning.storm_adjusted_performance(silver_frame(spark, folder))


def peak_concurrent_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Per company and month, the most interruptions open and customers without power at one moment."""
    return planning.peak_concurrent_outages(silver_frame(spark, folder))


def reported_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Interruptions per company, year and class against the yearly counts that companies filed."""
    return planning.reported_count_reconciliation(silver_frame(spark, folder), read_disclosures(spark, folder))


def landed_row_history(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Fold all landed days into a stored history that holds each unchanged row once."""
    path = (lake or _fresh_lake(spark, "history")).silver("landed_row_history")
    write_parquet_overwrite(jobs.landed_row_history(read_bronze_interruptions(spark, folder)), path)
    return spark.read.parquet(path)


def cause_mapping_suggestions(spark: SparkSession, folder: str, max_distance: int = 3) -> DataFrame:
    """Each cause spelling the vocabulary lacks, with the closest listed spelling and its category."""
    return planning.cause_mapping_suggestions(read_interruptions(spark, folder), max_distance)


# --- dashboard and reports on gold ----------------------------------------------------

def industry_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Company count, industry mean, worst company with gap, best company with absolute gap."""
    return reports.industry_kpis(company_performance(spark, folder))


def performance_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's SAIDI labelled better or worse than the industry mean."""
    return reports.performance_ranking(company_performance(spark, folder))


def worst_company_causes(spark: SparkSession, folder: str) -> DataFrame:
    """The worst company's unplanned causes by share of events."""
    cube = _cube(spark, folder)
    return reports.worst_company_causes(
        reports.performance_from_cube(cube, None), reports.breakdown_from_cube(cube, None)
    )


def dominant_cause(spark: SparkSession, folder: str) -> DataFrame:
    """The worst company's largest unplanned cause."""
    return reports.dominant_cause(worst_company_causes(spark, folder))


def unknown_cause_alert(spark: SparkSession, folder: str) -> DataFrame:
    """The worst company's Unknown-cause share when it exceeds ten percent."""
    return reports.unknown_cause_alert(worst_company_causes(spark, folder))


def dashboard_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every dashboard figure as one row."""
    cube = _cube(spark, folder)
    return reports.dashboard_summary(
        reports.performance_from_cube(cube, None), reports.breakdown_from_cube(cube, None)
    )


def unknown_share_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Per company, the Unknown share of unplanned events and the alert flag."""
    return reports.unknown_share_by_company(cause_breakdown(spark, folder))


def company_cause_profile(spark: SparkSession, folder: str, company: str = DEFAULT_COMPANY) -> DataFrame:
    """One company's unplanned cause profile."""
    return reports.company_cause_profile(cause_breakdown(spark, folder), company)


def gold_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Consistency checks across the cleaning audit and the three gold tables.

    The distinct raw rows, narrowed to the columns the gold tables read, are
    stored once; the audit, the trend and one aggregate for the other two
    tables each read that copy once. That aggregate is stored too, so the
    checks never go back to the rows.
    """
    distinct = materialise(silver.distinct_for_gold(read_interruptions(spark, folder)))
    kept = distinct.where(silver.valid_duration())
    cube = materialise(reports.reliability_cube(kept))
    return reports.gold_validation(
        silver.audit_from_copies(distinct, "_copies"),
        reports.performance_from_cube(cube, None),
        reports.breakdown_from_cube(cube, None),
        gold.monthly_trend(kept, None),
    )


# --- reports on silver ------------------------------------------------------------------

def saidi_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned SAIDI total per company, highest first."""
    return reports.saidi_by_company(silver_frame(spark, folder))


def top_unplanned_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's three most frequent unplanned cause categories, by rows."""
    return reports.top_unplanned_causes(silver_frame(spark, folder))


def monthly_unplanned_all(spark: SparkSession, folder: str) -> DataFrame:
    """Unplanned events, SAIDI and mean duration per UTC start month, all months."""
    return reports.monthly_unplanned_all(silver_frame(spark, folder))


def duration_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned events lasting more than 10,000 minutes, longest first."""
    return reports.duration_outliers(silver_frame(spark, folder))


def company_events(
    spark: SparkSession, folder: str, company: str = DEFAULT_COMPANY,
    from_ts: datetime | str = DEFAULT_FROM, to_ts: datetime | str = DEFAULT_TO,
) -> DataFrame:
    """One company's cleaned events starting in [from_ts, to_ts), UTC."""
    return reports.company_events(silver_frame(spark, folder), company, from_ts, to_ts)


def company_monthly_saidi(spark: SparkSession, folder: str) -> DataFrame:
    """Unplanned events, SAIDI and mean duration per company and month of the reporting year."""
    return reports.company_monthly_saidi(silver_frame(spark, folder))


def subnetwork_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """SAIDI, SAIFI, events and mean duration per company and sub-network."""
    return reports.subnetwork_reliability(silver_frame(spark, folder))


def planned_unplanned_split(spark: SparkSession, folder: str) -> DataFrame:
    """Per company, planned and unplanned events and SAIDI, with the unplanned SAIDI share."""
    return reports.planned_unplanned_split(silver_frame(spark, folder))


def cause_category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Industry-wide unplanned events per cause category, with companies and share of events."""
    return reports.cause_category_totals(silver_frame(spark, folder))


def outlier_counts_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Per company, events over 10,000 minutes, their share and the longest duration."""
    return reports.outlier_counts_by_company(silver_frame(spark, folder))


def monthly_cause_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Unplanned events and SAIDI per month of the reporting year and cause category."""
    return reports.monthly_cause_trend(silver_frame(spark, folder))


def silver_cause_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows per cause category, most frequent first."""
    return reports.silver_cause_counts(silver_frame(spark, folder))


def silver_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of the cleaned table."""
    return reports.silver_summary(silver_frame(spark, folder))


def duration_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of cleaned durations."""
    return reports.duration_describe(silver_frame(spark, folder))


def identifier_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers carried by two or more cleaned rows."""
    return reports.identifier_reuse(silver_frame(spark, folder))


def caidi_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Per company, SAIDI, SAIFI and CAIDI (mean restoration minutes per interruption)."""
    return reports.caidi_by_company(silver_frame(spark, folder))


def late_filed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per company, cleaned events filed under a disclosure year other than their regulatory year."""
    return reports.late_filed_events(silver_frame(spark, folder))


def disclosure_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per company and disclosure year, SAIDI and rank with their change from the previous year."""
    return reports.disclosure_year_change(disclosure_year_performance(spark, folder))


# --- raw profiling ----------------------------------------------------------------------


# --- approximate statistics -----------------------------------------------------------------

def approx_median_duration_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median cleaned duration per company (rank error within 1 %)."""
    return approx.approx_median_duration_by_company(silver_frame(spark, folder))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate industry-wide duration quantiles (rank error within 1 %)."""
    return approx.approx_duration_quantiles(silver_frame(spark, folder))


def approx_distinct_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct identifiers per company (within 5 %)."""
    return approx.approx_distinct_identifiers(read_interruptions(spark, folder))


# --- lake jobs --------------------------------------------------------------------------------

def raw_datasets(folder: str) -> dict[str, str]:
    """The two published datasets and where their raw files are."""
    return {
        jobs.INTERRUPTIONS_DATASET: table_path(folder, INTERRUPTIONS),
        jobs.FULL_DATASET: table_path(folder, DISCLOSURES),
    }


def _fresh_lake(spark: SparkSession, label: str) -> Lake:
    """A lake under a new folder of the shared checkpoint root, for one run."""
    return Lake(new_run_folder(spark, label))


def ingest_bronze(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_SNAPSHOT_DATE,
    ingested_at: Stamp = DEFAULT_PROCESSED_AT, lake: Lake | None = None,
) -> DataFrame:
    """Land both datasets as ``run_date`` bronze snapshots; one status row per dataset."""
    use_utc(spark)
    return jobs.ingest_bronze(spark, raw_datasets(folder), lake or _fresh_lake(spark, "ingest"), run_date,
                              ingested_at)


def refresh_silver(
    spark: SparkSession, folder: str, snapshot_date: date = DEFAULT_SNAPSHOT_DATE,
    processed_at: Stamp = DEFAULT_PROCESSED_AT, lake: Lake | None = None,
) -> DataFrame:
    """Clean the chosen landed day into its silver snapshot; returns the stored rows."""
    return jobs.refresh_silver(spark, read_bronze_interruptions(spark, folder),
                               lake or _fresh_lake(spark, "silver"), snapshot_date, processed_at)


def refresh_gold(
    spark: SparkSession, folder: str, snapshot_date: date = DEFAULT_SNAPSHOT_DATE,
    processed_at: Stamp = DEFAULT_PROCESSED_AT, lake: Lake | None = None,
) -> DataFrame:
    """Build silver for the chosen day, then overwrite the three gold tables; rows per table."""
    lake = lake or _fresh_lake(spark, "gold")
    jobs.refresh_silver(spark, read_bronze_interruptions(spark, folder), lake, snapshot_date, processed_at)
    return jobs.refresh_gold(spark, lake, snapshot_date, processed_at)


def silver_disclosures(
    spark: SparkSession, folder: str, processed_at: Stamp = DEFAULT_PROCESSED_AT, lake: Lake | None = None,
) -> DataFrame:
    """Clean the disclosure dataset, recover numbers filed as text and store the result as a silver table."""
    path = (lake or _fresh_lake(spark, "disclosures")).silver(DISCLOSURES)
    write_parquet_overwrite(silver.clean_disclosures(read_disclosures(spark, folder), processed_at), path)
    return spark.read.parquet(path)


def dashboard_from_gold(
    spark: SparkSession, folder: str, snapshot_date: date = DEFAULT_SNAPSHOT_DATE, lake: Lake | None = None,
) -> DataFrame:
    """Refresh gold for the chosen day, then serve the whole dashboard from the stored gold tables."""
    lake = lake or _fresh_lake(spark, "dashboard")
    refresh_gold(spark, folder, snapshot_date, lake=lake)
    return jobs.dashboard_from_gold(spark, lake)


def lake_refresh(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_SNAPSHOT_DATE,
    processed_at: Stamp = DEFAULT_PROCESSED_AT, lake: Lake | None = None,
) -> DataFrame:
    """Land, clean and aggregate one run date end to end; stored rows per table."""
    use_utc(spark)
    return jobs.lake_refresh(spark, raw_datasets(folder), lake or _fresh_lake(spark, "lake"), run_date,
                             processed_at)


def refresh_validation(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_SNAPSHOT_DATE,
    processed_at: Stamp = DEFAULT_PROCESSED_AT, lake: Lake | None = None,
) -> DataFrame:
    """Run the lake refresh for one date, then check the stored audit and gold tables."""
    use_utc(spark)
    lake = lake or _fresh_lake(spark, "validate")
    jobs.lake_refresh(spark, raw_datasets(folder), lake, run_date, processed_at).collect()
    return jobs.validate_refresh(spark, lake, run_date)


def backfill_silver(
    spark: SparkSession, folder: str, processed_at: Stamp = DEFAULT_PROCESSED_AT, lake: Lake | None = None,
) -> DataFrame:
    """Clean every landed day on its own and store one silver snapshot per day."""
    return jobs.backfill_silver(spark, read_bronze_interruptions(spark, folder),
                                lake or _fresh_lake(spark, "backfill"), processed_at)


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed day after the first, rows added and removed since the previous day."""
    return jobs.snapshot_changes(read_bronze_interruptions(spark, folder))


def corrected_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed day after the first, events whose end time changed since the previous landed day."""
    return jobs.corrected_events(read_bronze_interruptions(spark, folder))


def snapshot_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed day: rows, distinct rows, companies and landing time."""
    return jobs.snapshot_inventory(read_bronze_interruptions(spark, folder))


def publish_gold_versions(
    spark: SparkSession, folder: str, processed_at: Stamp = DEFAULT_PROCESSED_AT, keep_versions: int = 2,
    lake: Lake | None = None,
) -> DataFrame:
    """Publish the gold tables of every landed day together as one version each; rows per kept version and table."""
    return jobs.publish_gold_versions(spark, read_bronze_interruptions(spark, folder),
                                      lake or _fresh_lake(spark, "versions"), processed_at, keep_versions)


def gold_from_changes(
    spark: SparkSession, folder: str, processed_at: Stamp = DEFAULT_PROCESSED_AT, lake: Lake | None = None,
) -> DataFrame:
    """Bring gold from one landed day to the next by changed rows alone; company performance after each day."""
    return gold_changes.gold_from_changes(spark, read_bronze_interruptions(spark, folder),
                                          lake or _fresh_lake(spark, "changes"), processed_at)


# --- unknown causes ---------------------------------------------------------------------------

def infer_unknown_causes(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Propose causes for explained interruptions without one; the accuracy on held-out rows is stored beside them."""
    lake = lake or _fresh_lake(spark, "causes")
    cleaned = materialise(cause_inference.explained(silver_frame(spark, folder)).select(
        "edb", "interruption_identifier", "start_datetime", "explanation", "is_unplanned", "cause_normalised"))
    write_parquet_overwrite(cause_inference.cause_inference_accuracy(cleaned), lake.audit("cause_inference"))
    return cause_inference.infer_unknown_causes(cleaned)


def cause_inference_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How often causes learned from explanations are right on rows kept out of the learning."""
    return cause_inference.cause_inference_accuracy(silver_frame(spark, folder))


# --- comparisons between companies --------------------------------------------------------------

def outage_incidents(spark: SparkSession, folder: str, max_gap_minutes: int = 60) -> DataFrame:
    """Unplanned interruptions that follow closely on one sub-network, joined into incidents."""
    return comparisons.outage_incidents(silver_frame(spark, folder), max_gap_minutes)


def recalculated_saidi(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's yearly SAIDI recalculated from its events, beside the filed one."""
    return comparisons.recalculated_saidi(silver_frame(spark, folder))


def slow_restorations(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Unplanned interruptions against comparable ones; each company's share of slow ones is stored beside them."""
    lake = lake or _fresh_lake(spark, "restorations")
    flagged = materialise(comparisons.slow_restorations(silver_frame(spark, folder)))
    write_parquet_overwrite(comparisons.slow_share_by_company(flagged), lake.audit("slow_restorations"))
    return flagged


def slow_restorations_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's share of unplanned interruptions that lasted longer than nine in ten comparable ones."""
    return comparisons.slow_share_by_company(comparisons.slow_restorations(silver_frame(spark, folder)))


def rolling_year_reliability(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Store one summary per company and month, then answer every twelve-month window from these alone."""
    path = (lake or _fresh_lake(spark, "rolling")).silver("monthly_summaries")
    write_parquet_overwrite(comparisons.monthly_summaries(silver_frame(spark, folder)), path)
    return comparisons.rolling_years(spark.read.parquet(path))


def company_name_mapping(
    spark: SparkSession, folder: str, max_difference: int = 15, lake: Lake | None = None,
) -> DataFrame:
    """Store every spelling of a company's name in both datasets with the one that stands for the company."""
    path = (lake or _fresh_lake(spark, "names")).silver("company_names")
    mapping = companies.company_name_mapping(read_interruptions(spark, folder), read_disclosures(spark, folder), max_difference)
    write_parquet_overwrite(mapping, path)
    return spark.read.parquet(path)


# --- clustered silver -----------------------------------------------------------------------------

def _clustered(spark: SparkSession, folder: str, lake: Lake | None) -> tuple[DataFrame, DataFrame]:
    """Silver stored along the curve and the bounds of its files, which are stored as well."""
    lake = lake or _fresh_lake(spark, "clustered")
    path = lake.silver("clustered_interruptions")
    clustering.write_clustered(materialise(silver_frame(spark, folder)), path)
    stored = spark.read.parquet(path)
    write_parquet_overwrite(clustering.file_bounds(stored), lake.audit("clustered_interruptions"))
    return stored, spark.read.parquet(lake.audit("clustered_interruptions"))


def clustered_silver(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Store silver clustered by company and time; how many rows each lookup matches and has to read."""
    return clustering.lookup_costs(*_clustered(spark, folder, lake))


def clustered_company_events(
    spark: SparkSession, folder: str, company: str = DEFAULT_COMPANY, from_ts: Stamp = DEFAULT_FROM, to_ts: Stamp = DEFAULT_TO,
    lake: Lake | None = None,
) -> DataFrame:
    """One company's events in a time range, from the few files of clustered silver that may hold them."""
    _, bounds = _clustered(spark, folder, lake)
    return reports.company_events(clustering.read_company(spark, bounds, company, from_ts, to_ts), company, from_ts, to_ts)
