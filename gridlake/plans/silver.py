"""Cleaning raw interruption records into silver.

Order of steps: read NaN as null -> remove exact repeats -> compute the
duration -> drop rows whose rounded duration is not above zero -> map the
cause to a category -> flag unplanned events -> stamp the processing time.
Every input column passes through unchanged, including columns this module
does not know about.

The whole cleaning is one plan. Catalyst pushes filters that later stages put
on input columns (a company, a time range, the unplanned flag) below the
de-duplication and into the Parquet scan, and the duration filter runs before
the de-duplication shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.causes import (
    UNICODE_WHITESPACE,
    UNKNOWN,
    cause_category,
    clean_cause_key,
    is_listed,
    normalise_cause,
)
from gridlake.functions.durations import (
    duration_hundredths,
    elapsed_micros,
    hundredths_to_minutes,
    ntz_literal,
)
from gridlake.functions.flags import flag_unplanned
from gridlake.operators.dedupe import count_copies, dedupe_rows
from gridlake.plans.sql_common import CAUSE_CATEGORY_SQL, CLEANED_KEY_SQL, SILVER_CTES

SILVER_COLUMNS = ("duration_minutes", "cause_normalised", "is_unplanned", "silver_processed_at")


def with_duration(df: DataFrame, start: str = "start_datetime", end: str = "end_datetime") -> DataFrame:
    """Add ``duration_minutes``: elapsed minutes rounded to 2 places, half to even."""
    return df.withColumn("duration_minutes", hundredths_to_minutes(duration_hundredths(start, end)))


def valid_duration(col: str = "duration_minutes"):
    """Kept by cleaning: the rounded duration is above zero (null is not)."""
    return F.col(col) > 0


def with_cause_and_flag(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "cause_normalised": normalise_cause("cause"),
        "is_unplanned": flag_unplanned("planned_or_unplanned"),
    })


def clean_interruptions(raw: DataFrame, processed_at: datetime | str | Column) -> DataFrame:
    """Silver interruptions: one row per distinct raw row with a positive duration.

    ``processed_at`` is a fixed stamp, or a column such as a stream's batch time.
    """
    return clean_distinct(dedupe_rows(raw), processed_at)


def clean_distinct(distinct: DataFrame, processed_at: datetime | str | Column) -> DataFrame:
    """The cleaning steps after de-duplication: duration, validity, category, flag, stamp."""
    timed = with_duration(distinct).where(valid_duration())
    stamp = processed_at if isinstance(processed_at, Column) else ntz_literal(processed_at)
    return with_cause_and_flag(timed).withColumn("silver_processed_at", stamp)


# A whole number, plain or with a comma before every group of three digits, and an optional decimal part.
PLAIN_NUMBER = r"\A[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?\z"


def clean_disclosures(raw: DataFrame, processed_at: datetime | str) -> DataFrame:
    """Distinct disclosure rows with the number each one states, also when it was filed as text.

    ``value_kind`` tells where ``numeric_value`` comes from: ``number``, ``text_number``,
    or none for ``text`` and ``missing``.
    """
    text = F.btrim(F.col("text_value"), F.lit(UNICODE_WHITESPACE))
    stated = F.when(text.rlike(PLAIN_NUMBER), F.replace(text, F.lit(","), F.lit("")).try_cast("double"))
    kind = (
        F.when(F.col("value").isNotNull(), "number").when(stated.isNotNull(), "text_number")
        .when(F.col("text_value").isNotNull(), "text").otherwise("missing")
    )
    return dedupe_rows(raw).withColumns({
        "numeric_value": F.coalesce(F.col("value"), stated), "value_kind": kind,
        "silver_processed_at": ntz_literal(processed_at),
    })


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Rows read, repeats removed, invalid durations removed, rows kept (one row).

    One shuffle: distinct rows are counted with their copies, and the four
    figures come from a single aggregate over that result.
    """
    return audit_from_copies(with_duration(count_copies(raw, "_copies")), "_copies")


def audit_from_copies(distinct: DataFrame, copies: str) -> DataFrame:
    """The cleaning audit from distinct rows carrying their copy count and duration."""
    summary = distinct.agg(
        F.coalesce(F.sum(copies), F.lit(0)).cast("long").alias("rows_read"),
        F.count(F.lit(1)).cast("long").alias("_distinct"),
        F.count_if(~F.coalesce(valid_duration(), F.lit(False))).cast("long").alias("invalid_duration_removed"),
        F.count_if(valid_duration()).cast("long").alias("rows_kept"),
    )
    return summary.select(
        "rows_read",
        (F.col("rows_read") - F.col("_distinct")).alias("duplicates_removed"),
        "invalid_duration_removed",
        "rows_kept",
    )


GOLD_INPUT_COLUMNS = (
    "edb", "interruption_identifier", "start_datetime", "saidi_value", "saifi_value",
    "duration_minutes", "cause_normalised", "is_unplanned",
)


def distinct_for_gold(raw: DataFrame) -> DataFrame:
    """Each distinct raw row once, narrowed to what the gold tables read, with its copy count.

    Rows with invalid durations are kept (``duration_minutes`` tells them
    apart), so one result serves both the cleaning audit and the gold tables.
    """
    counted = with_cause_and_flag(with_duration(count_copies(raw, "_copies")))
    return counted.select(*GOLD_INPUT_COLUMNS, "_copies")


def invalid_duration_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows that cleaning drops, each with the reason.

    ``missing``: start or end is null; ``negative``: end before start;
    ``zero``: end equals start; ``rounds_to_zero``: end after start but the
    rounded duration is 0.00.
    """
    deduped = with_duration(dedupe_rows(raw)).where(~F.coalesce(valid_duration(), F.lit(False)))
    micros = elapsed_micros("start_datetime", "end_datetime")
    reason = (
        F.when(F.col("start_datetime").isNull() | F.col("end_datetime").isNull(), F.lit("missing"))
        .when(micros < 0, F.lit("negative"))
        .when(micros == 0, F.lit("zero"))
        .otherwise(F.lit("rounds_to_zero"))
    )
    return deduped.withColumn("reason", reason)


def cause_mapping_audit(raw: DataFrame) -> DataFrame:
    """Every distinct raw cause with its cleaned key, category, listing and row count."""
    per_cause = raw.groupBy("cause").agg(F.count(F.lit(1)).alias("rows"))
    key = clean_cause_key("cause")
    return per_cause.select(
        "cause",
        key.alias("cleaned_key"),
        F.coalesce(cause_category(key), F.lit(UNKNOWN)).alias("cause_normalised"),
        is_listed(key).alias("listed"),
        F.col("rows").cast("long").alias("rows"),
    )


# --- the same results stated in SQL (DuckDB), used to cross-check the plans ---------------

SILVER_INTERRUPTIONS_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver"

CLEANING_AUDIT_SQL = f"""
WITH {SILVER_CTES}
SELECT
  (SELECT count(*) FROM interruptions) AS rows_read,
  (SELECT count(*) FROM interruptions) - (SELECT count(*) FROM distinct_rows) AS duplicates_removed,
  (SELECT count(*) FROM timed WHERE duration_minutes IS NULL OR duration_minutes <= 0) AS invalid_duration_removed,
  (SELECT count(*) FROM silver) AS rows_kept
"""

INVALID_DURATION_ROWS_SQL = f"""
WITH {SILVER_CTES}
SELECT * EXCLUDE (us), CASE
    WHEN start_datetime IS NULL OR end_datetime IS NULL THEN 'missing'
    WHEN us < 0 THEN 'negative'
    WHEN us = 0 THEN 'zero'
    ELSE 'rounds_to_zero' END AS reason
FROM (SELECT *, epoch_us(end_datetime) - epoch_us(start_datetime) AS us FROM timed)
WHERE duration_minutes IS NULL OR duration_minutes <= 0
"""

CAUSE_MAPPING_AUDIT_SQL = f"""
SELECT cause, {CLEANED_KEY_SQL} AS cleaned_key,
  coalesce({CAUSE_CATEGORY_SQL}, 'Unknown') AS cause_normalised,
  coalesce(({CAUSE_CATEGORY_SQL}) IS NOT NULL, false) AS listed,
  count(*) AS rows
FROM interruptions GROUP BY cause
"""
