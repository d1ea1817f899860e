"""Incremental and streaming jobs fed in many batches, in arrival order and
out of it, with a stop and restart part way."""

import glob
import os
import tempfile
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from clickcredit import jobs
from clickcredit import operators as ops
from clickcredit.plans import reports
from clickcredit.sources.tables import load_tables, table_path
from clickcredit.streaming import incremental
from clickcredit.streaming import jobs as streaming
from clickcredit.streaming.state import AttributionState
from clickcredit.streaming.store import StateStore
from clickcredit.schemas import AD_FEED, LEAD_UPDATES, LEADS, SESSIONS
from compare import data_dir, norm_rows

ARRIVAL = {
    "sessions": ("loaded_at", SESSIONS),
    "leads": ("updated_at", LEADS),
    "ya_ads": ("campaign_date", AD_FEED),
    "vk_ads": ("campaign_date", AD_FEED),
}


def _split(spark, source_dir, dest_dir, parts_per_table=6, scramble=("lead_updates",)):
    """Copies each table as a folder of files, one per arrival window, written
    in arrival order (a file stream reads files in that order).  Tables named
    in ``scramble`` are cut by a hash instead, so their batches arrive out of
    time order."""
    batches = {}
    for name, (col, schema) in {**ARRIVAL, "lead_updates": ("updated_at", LEAD_UPDATES)}.items():
        df = spark.read.schema(schema).parquet(table_path(source_dir, name))
        if name in scramble:
            key = F.abs(F.hash(*schema.fieldNames())) % parts_per_table
        else:
            lo, hi = df.agg(F.min(col), F.max(col)).first()
            width = (hi - lo).total_seconds() / parts_per_table + 1
            key = F.floor((F.unix_timestamp(F.col(col).cast("timestamp")) - F.lit(lo.timestamp())) / width)
        tagged = df.withColumn("_part", F.coalesce(key, F.lit(0)).cast("int")).cache()
        batches[name] = [tagged.where(F.col("_part") == p).drop("_part") for p in range(parts_per_table)]
    return batches


def _write_parts(batches, dest_dir, upto):
    for name, parts in batches.items():
        for p in range(upto[0], upto[1]):
            parts[p].coalesce(1).write.mode("append").parquet(table_path(dest_dir, name))


@pytest.fixture(scope="module")
def source_dir():
    return os.path.join(data_dir(), "odd")


@pytest.fixture(scope="module")
def split_dir(spark, source_dir):
    dest = tempfile.mkdtemp(prefix="clickcredit-split-")
    _write_parts(_split(spark, source_dir, dest), dest, (0, 6))
    return dest


def _same(a, b):
    assert norm_rows(a.collect()) == norm_rows(b.collect())


@pytest.mark.parametrize(
    "stream_job, batch_job",
    [
        (streaming.streaming_visitor_attribution, jobs.attribute_visitors),
        (streaming.streaming_attributed_leads, jobs.attribute_leads),
        (streaming.streaming_unit_economics, jobs.unit_economics),
        (streaming.streaming_daily_spend, jobs.daily_spend),
        (streaming.streaming_session_dedup, jobs.session_dedup),
        (streaming.hourly_visits, None),
    ],
)
def test_stream_in_batches_equals_batch_job(spark, split_dir, source_dir, stream_job, batch_job):
    out = tempfile.mkdtemp(prefix="clickcredit-stream-")
    got = stream_job(spark, split_dir, output_base=out)
    if batch_job is None:
        sessions = spark.read.schema(SESSIONS).parquet(table_path(source_dir, "sessions"))
        want = (
            sessions.where(F.col("visit_date").isNotNull())
            .groupBy(F.date_trunc("hour", "visit_date").alias("hour_start"), "source")
            .agg(F.count(F.lit(1)).alias("visits"), F.countDistinct("visitor_id").alias("visitors"))
        )
    else:
        want = batch_job(spark, source_dir)
    _same(got, want)
    if stream_job in (streaming.streaming_visitor_attribution, streaming.streaming_attributed_leads, streaming.streaming_unit_economics):
        _same(spark.table(stream_job.__name__), want)


@pytest.mark.parametrize(
    "stream_job",
    [
        streaming.hourly_visits,
        streaming.streaming_session_dedup,
        streaming.streaming_daily_spend,
        streaming.streaming_leads_upsert,
        streaming.streaming_campaign_funnel,
        streaming.streaming_unit_economics,
        streaming.streaming_visitor_attribution,
    ],
)
def test_files_that_wait_together_are_one_batch(spark, split_dir, stream_job):
    out = tempfile.mkdtemp(prefix="clickcredit-stream-")
    in_many = stream_job(spark, split_dir, output_base=out)
    spark.conf.set(streaming.BATCH_SETTING, streaming.DEFAULT_BATCH)
    try:
        at_once = tempfile.mkdtemp(prefix="clickcredit-stream-")
        _same(stream_job(spark, split_dir, output_base=at_once), in_many)
    finally:
        spark.conf.set(streaming.BATCH_SETTING, "1")
    batches = [len(glob.glob(f"{root}/**/checkpoint/commits/[0-9]*", recursive=True)) for root in (out, at_once)]
    assert batches[0] >= 6 and batches[1] == 1


def test_leads_upsert_stream_is_order_independent(spark, split_dir, source_dir):
    out = tempfile.mkdtemp(prefix="clickcredit-stream-")
    got = streaming.streaming_leads_upsert(spark, split_dir, output_base=out)
    _same(got, jobs.leads_upsert(spark, source_dir, output_base=out))
    _same(spark.table("streaming_leads_upsert"), got)


def test_campaign_funnel_stream_sets_late_rows_aside(spark, split_dir, source_dir):
    out = tempfile.mkdtemp(prefix="clickcredit-stream-")
    got = streaming.streaming_campaign_funnel(spark, split_dir, output_base=out)
    t = load_tables(spark, source_dir)
    on_time = t.sessions.where(~streaming.late_condition())
    want = ops.campaign_funnel(ops.attribute_visitors(ops.paid_sessions(on_time), t.leads))
    _same(got, want)
    late = streaming.late_sessions(spark, split_dir, output_base=out)
    assert late.count() == t.sessions.where(streaming.late_condition()).count()


def test_stream_restart_after_stop(spark, source_dir):
    dest = tempfile.mkdtemp(prefix="clickcredit-split-")
    out = tempfile.mkdtemp(prefix="clickcredit-stream-")
    batches = _split(spark, source_dir, dest)
    _write_parts(batches, dest, (0, 3))
    streaming.streaming_unit_economics(spark, dest, output_base=out)
    _write_parts(batches, dest, (3, 6))
    got = streaming.streaming_unit_economics(spark, dest, output_base=out)
    _same(got, jobs.unit_economics(spark, source_dir))


def test_incremental_stop_and_resume(spark, source_dir):
    out = tempfile.mkdtemp(prefix="clickcredit-incremental-")
    t = load_tables(spark, source_dir)
    partial = incremental.run_incremental(spark, t, out, batch_days=7, stop_after=4)
    first = t.sessions.agg(F.min("loaded_at")).union(t.leads.agg(F.min("updated_at"))).union(t.ya_ads.union(t.vk_ads).agg(F.min("campaign_date")))
    end = first.agg(F.date_add(F.to_date(F.min("min(loaded_at)")), 28)).first()[0]
    seen = replace(
        t,
        sessions=t.sessions.where(F.col("loaded_at") < F.lit(end)),
        leads=t.leads.where(F.col("updated_at") < F.lit(end)),
        ya_ads=t.ya_ads.where(F.col("campaign_date") < F.lit(end)),
        vk_ads=t.vk_ads.where(F.col("campaign_date") < F.lit(end)),
    )
    _same(partial, reports.campaign_daily(seen.sessions, seen.leads, seen.feeds()))
    final = incremental.run_incremental(spark, t, out, batch_days=7)
    _same(final, jobs.campaign_daily(spark, source_dir))
    again = incremental.run_incremental(spark, t, out, batch_days=7)
    _same(again, final)


def test_a_backlog_of_windows_is_one_batch(spark, source_dir):
    out = tempfile.mkdtemp(prefix="clickcredit-incremental-")
    got = incremental.run_incremental(spark, load_tables(spark, source_dir), out, batch_days=7)
    _same(got, jobs.campaign_daily(spark, source_dir))
    assert len(StateStore(spark, f"{out}/state").committed("spend")) == 1


def test_a_batch_rewrites_only_the_buckets_of_its_own_rows(spark, source_dir, monkeypatch):
    root = tempfile.mkdtemp(prefix="clickcredit-buckets-")
    t = load_tables(spark, source_dir)
    clicks = ops.paid_sessions(t.sessions)
    store = StateStore(spark, root)
    _, state = AttributionState.last(store)
    state = state.folded(0, clicks=clicks, leads=t.leads)
    store.commit(0, state.tables)

    batch, state = AttributionState.last(store)
    visitor = clicks.where("visitor_id IS NOT NULL").limit(1).select("visitor_id")
    late = visitor.selectExpr("visitor_id", "TIMESTAMP_NTZ'2030-01-01' visit_date", "'vk' utm_source", "'cpc' utm_medium", "'late' utm_campaign")
    read = []
    read_buckets = StateStore.read_buckets
    monkeypatch.setattr(StateStore, "read_buckets", lambda self, files, schema, only=None: read.append(only) or read_buckets(self, files, schema, only))
    after = state.folded(batch, clicks=late)
    assert read and all(len(only) == 1 for only in read)
    for name in ("latest", "credited", "funnel"):
        before, now = state.tables[name], after.tables[name]
        assert len(before) > 1 and sum(before[b] != now[b] for b in before) == 1
    assert after.tables["leads"] == state.tables["leads"]
    _same(after.visitor_attribution(), ops.attribute_visitors(clicks.unionByName(late), t.leads))
    _same(after.campaign_funnel(), ops.campaign_funnel(ops.attribute_visitors(clicks.unionByName(late), t.leads)))


def _write_odd_rows(spark):
    """Tables in which rows come twice and visitors, times and tags are null (made up for the tests)."""
    dest = tempfile.mkdtemp(prefix="clickcredit-rows-")

    def day(d):
        return datetime(2023, 6, d, 9)

    visits = [
        ("a", day(1), "vk", day(1)),
        ("a", day(5), "yandex", day(5)),
        ("a", day(5), None, day(5)),
        ("a", day(2), "late", day(20)),
        ("b", day(2), "vk", day(2)),
        ("c", None, "vk", day(6)),
        ("d", day(3), None, day(3)),
        ("e", day(2), None, day(2)),
        ("f", day(2), "late", day(20)),
        (None, day(4), "vk", day(4)),
        (None, None, None, day(6)),
    ]
    sessions = [(v, at, "/", source, medium, "one", None, loaded) for v, at, source, loaded in visits for medium in ("cpc", "organic", None)]
    leads = [
        ("a", "1", day(4), 100, None, 142, day(4)),
        ("a", "2", day(6), None, None, 142, day(6)),
        ("b", "3", None, 5, None, 1, day(6)),
        ("b", "4", day(2), 7, None, 142, day(6)),
        ("d", "5", day(1), 9, None, 142, day(6)),
        ("e", "6", day(9), 3, None, 142, day(9)),
        (None, "7", day(9), 9, None, 142, day(9)),
    ]
    spend = [(1, day(d), "vk", "cpc", "one", None, cost) for d, cost in ((1, 10), (2, None), (5, 7))]
    for name, rows, schema in (("sessions", sessions, SESSIONS), ("leads", leads, LEADS), ("ya_ads", spend, AD_FEED), ("vk_ads", spend, AD_FEED)):
        for part in (rows[::2], rows[1::2] + rows):
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(table_path(dest, name))
    return dest


@pytest.fixture(scope="module")
def odd_rows_dir(spark):
    return _write_odd_rows(spark)


def test_lead_credit_of_repeated_and_null_rows(spark, odd_rows_dir):
    got = streaming.streaming_attributed_leads(spark, odd_rows_dir, output_base=tempfile.mkdtemp(prefix="clickcredit-stream-"))
    _same(got, jobs.attribute_leads(spark, odd_rows_dir))
    assert sorted((r.visitor_id, r.lead_id) for r in got.collect()) == [("a", "2"), ("b", "4"), ("e", "6")]


def test_lead_credit_takes_new_clicks_as_they_are(spark, odd_rows_dir, monkeypatch):
    plans, passes = [], []
    write_parts, touched = StateStore.write_parts, StateStore.touched

    def watched(self, batch, name, rows):
        if name in ("clicks", "leads"):
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return write_parts(self, batch, name, rows)

    monkeypatch.setattr(StateStore, "write_parts", watched)
    monkeypatch.setattr(StateStore, "touched", lambda self, *tables: passes.append(tables) or touched(self, *tables))
    streaming.streaming_attributed_leads(spark, odd_rows_dir, output_base=tempfile.mkdtemp(prefix="clickcredit-stream-"))
    assert plans and not any("Exchange" in plan for plan in plans)
    assert not passes


def test_unit_economics_of_repeated_and_null_rows(spark, odd_rows_dir):
    out = tempfile.mkdtemp(prefix="clickcredit-stream-")
    _same(streaming.streaming_unit_economics(spark, odd_rows_dir, output_base=out), jobs.unit_economics(spark, odd_rows_dir))
    stored = {os.path.basename(folder) for folder in glob.glob(f"{out}/**/state/state/*", recursive=True)}
    assert stored == {"leads", "credited", "funnel", "spend", "report"}, "the latest clicks are stored once, with their leads"


def test_late_rows_come_from_the_same_pass_as_the_funnel(spark, odd_rows_dir, monkeypatch):
    plans = []
    write = StateStore.write

    def watched(self, batch, name, rows):
        if name == "late":
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return write(self, batch, name, rows)

    monkeypatch.setattr(StateStore, "write", watched)
    out = tempfile.mkdtemp(prefix="clickcredit-stream-")
    got = streaming.streaming_campaign_funnel(spark, odd_rows_dir, output_base=out)
    t = load_tables(spark, odd_rows_dir)
    _same(got, ops.campaign_funnel(ops.attribute_visitors(ops.paid_sessions(t.sessions.where(~streaming.late_condition())), t.leads)))
    _same(streaming.late_sessions(spark, odd_rows_dir, output_base=out), t.sessions.where(streaming.late_condition()))
    assert plans and all("InMemoryTableScan" in plan for plan in plans)
