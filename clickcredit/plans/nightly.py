"""The nightly load of visits, leads and spend, and the report built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.plans import maintenance, reports
from clickcredit.schemas import AD_FEED, LEAD_UPDATES
from clickcredit.sources.tables import Tables
from clickcredit.streaming.store import StateStore

#: Tables that a refresh replaces together.
NIGHTLY_TABLES = (
    "visits", "visits_quarantine", "leads", "leads_quarantine", "changes_quarantine", "spend", "spend_quarantine", "unit_economics",
)


def refresh(store: StateStore, tables: Tables, changes: DataFrame) -> DataFrame:
    """Loads the raw tables, builds the unit economics on them, and switches to all of it at once.

    Every table is written to a new folder.  One commit record then names them
    all, so readers (see :func:`current`) go from one complete night to the
    next.  A run that stops earlier leaves the last night's tables in place, and
    the next run starts afresh.
    """
    last = store.last_commit()
    night, written = 0 if last is None else last[0] + 1, {}

    def stored(name: str, rows: DataFrame) -> DataFrame:
        written[name] = store.write(night, name, rows)
        return store.read(written[name], rows.schema)

    visits, rejected = maintenance.split_sessions(tables.sessions)
    stored("visits_quarantine", rejected)
    visits = stored("visits", visits)

    leads, rejected = maintenance.split_leads(tables.leads)
    stored("leads_quarantine", rejected)
    checked = changes.select(*LEAD_UPDATES.fieldNames(), maintenance.lead_problem().alias("reason"))
    stored("changes_quarantine", checked.where("reason IS NOT NULL"))
    leads = stored("leads", maintenance.merge_lead_changes(leads, checked.where("reason IS NULL").drop("reason")))

    spend, rejected = maintenance.split_ad_spend(tables.feeds())
    stored("spend_quarantine", rejected)
    spend = stored("spend", spend)

    feeds = {name: spend.where(F.col("feed") == name).select(*AD_FEED.fieldNames()) for name in tables.feeds()}
    report = stored("unit_economics", reports.unit_economics(reports.campaign_daily(visits, leads, feeds)))
    store.commit(night, written)
    return report


def current(spark: SparkSession, store: StateStore) -> dict[str, DataFrame]:
    """The tables of the last complete refresh by name; none before the first."""
    last = store.last_commit()
    return {} if last is None else {name: spark.read.parquet(last[1][name]) for name in NIGHTLY_TABLES}
