"""gridlake: electricity-outage reliability analytics on Spark.

Raw outage disclosures are landed as dated bronze snapshots, cleaned into
silver (exact de-duplication, durations, cause categories, unplanned flag)
and aggregated into gold reliability tables (SAIDI/SAIFI per company, cause
breakdown, monthly trend) with reports and data-quality checks on top.
"""

__version__ = "0.1.0"
