"""Keeping the campaign-day table current as new rows arrive in batches.

Rows arrive in time order: visits by ``loaded_at``, leads by ``updated_at``
and spend by ``campaign_date``.  The job cuts the input into consecutive
windows of ``batch_days`` days.  A window is finished once every table has
rows from its end on.  Windows that have finished since the last run are folded
into the attribution state (see :mod:`clickcredit.streaming.state`) as one batch,
so a long backlog rewrites the state once.  The rows
after them are added to the published table alone and read again by the next
run, so rows that still arrive in an open window are never missed.  After
every run the stored table equals the campaign-day report over all rows
received so far; a stop at any point followed by a restart resumes after the
last committed batch and ends with the same table.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.operators.clicks import paid_sessions
from clickcredit.operators.spend import daily_spend_by_feed
from clickcredit.plans import storage
from clickcredit.sources.tables import Tables, load_tables
from clickcredit.streaming.state import AttributionState
from clickcredit.streaming.store import StateStore
from clickcredit.schemas import CAMPAIGN_DAILY_COLUMNS

TABLE_NAME = "campaign_daily_incremental"


def _arrival_columns(t: Tables) -> list[tuple[DataFrame, str]]:
    return [(t.sessions, "loaded_at"), (t.leads, "updated_at"), (t.ya_ads, "campaign_date"), (t.vk_ads, "campaign_date")]


def _arrival_span(t: Tables) -> tuple[datetime, datetime] | None:
    """First arrival time over all inputs, and the time up to which all of
    them have arrived; None while a table has no rows."""
    spans = [df.agg(F.min(c), F.max(c)).first() for df, c in _arrival_columns(t)]
    if any(first is None for first, _ in spans):
        return None
    return min(first for first, _ in spans), min(last for _, last in spans)


def _between(df: DataFrame, col: str, lo: datetime | None, hi: datetime | None) -> DataFrame:
    """Rows arriving in [lo, hi).  Without ``hi`` these are all later rows, and
    those without an arrival time, which no finished window takes."""
    if hi is not None:
        return df.where((F.col(col) >= F.lit(lo)) & (F.col(col) < F.lit(hi)))
    return df if lo is None else df.where((F.col(col) >= F.lit(lo)) | F.col(col).isNull())


def _folded(state: AttributionState, batch: int, t: Tables, lo: datetime | None, hi: datetime | None) -> AttributionState:
    feeds = {name: _between(df, "campaign_date", lo, hi) for name, df in t.feeds().items()}
    return state.folded(
        batch,
        clicks=paid_sessions(_between(t.sessions, "loaded_at", lo, hi)),
        leads=_between(t.leads, "updated_at", lo, hi),
        spend_by_feed=daily_spend_by_feed(feeds),
    )


def run_incremental(
    spark: SparkSession,
    t: Tables,
    root: str,
    batch_days: int = 7,
    stop_after: int | None = None,
) -> DataFrame:
    """Folds newly arrived rows into the stored campaign-day table.

    ``stop_after`` ends the run after that many newly finished windows, as
    an interrupted run would; calling again resumes.  Returns the table over
    the rows taken so far.
    """
    store = StateStore(spark, f"{root}/state")
    # A batch has the number of its last window.
    window, state = AttributionState.last(store)
    span = _arrival_span(t)
    origin = datetime.fromisoformat(state.tables["origin"]) if state.tables else None
    if origin is None and span is not None:
        origin = datetime.combine(span[0].date(), datetime.min.time())
    bound = origin + timedelta(days=window * batch_days) if state.tables else None
    finished = 0 if span is None else (span[1] - origin) // timedelta(days=batch_days)
    until = finished if stop_after is None else min(finished, window + stop_after)
    if until > window:
        lo, bound = (origin + timedelta(days=n * batch_days) for n in (window, until))
        state = _folded(state, until - 1, t, lo, bound)
        store.commit(until - 1, {**state.tables, "origin": origin.isoformat()})
    if until < finished:
        return state.campaign_daily().select(*CAMPAIGN_DAILY_COLUMNS)
    # Without a commit, the next run takes the open window's rows again.
    current = _folded(state, max(window, until), t, bound, None).campaign_daily().select(*CAMPAIGN_DAILY_COLUMNS)
    return storage.save_table(spark, current, TABLE_NAME, f"{root}/published")


def campaign_daily_incremental(
    spark: SparkSession, tables_dir: str, output_base: str | None = None, batch_days: int = 7
) -> DataFrame:
    """Maintains the campaign-day table over the tables in ``tables_dir``,
    fed in arrival order, resuming any earlier interrupted run."""
    root = storage.job_root(spark, TABLE_NAME, output_base, tables_dir)
    return run_incremental(spark, load_tables(spark, tables_dir), root, batch_days)
