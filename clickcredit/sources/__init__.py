"""Readers for the input tables and the CSV report sink."""

from clickcredit.sources.tables import (
    Tables,
    load_tables,
    read_ad_feed,
    read_ad_feeds,
    read_lead_updates,
    read_leads,
    read_sessions,
    table_path,
)
from clickcredit.sources.csv_reports import read_report_csv, write_report_csv

__all__ = [
    "Tables",
    "load_tables",
    "read_ad_feed",
    "read_ad_feeds",
    "read_lead_updates",
    "read_leads",
    "read_sessions",
    "read_report_csv",
    "table_path",
    "write_report_csv",
]
