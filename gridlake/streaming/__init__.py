"""Streaming landing, cleaning and gold tables (Structured Streaming)."""

from gridlake.streaming.jobs import (
    stream_bronze_landing,
    stream_cause_breakdown,
    stream_cleaning_audit,
    stream_company_performance,
    stream_monthly_trend,
    stream_silver_interruptions,
)

__all__ = [
    "stream_bronze_landing",
    "stream_cause_breakdown",
    "stream_cleaning_audit",
    "stream_company_performance",
    "stream_monthly_trend",
    "stream_silver_interruptions",
]
