"""Attribution, reports and stored tables against the plain Python model."""

import os
import subprocess
import sys
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

import attribution_model as model
from clickcredit import jobs
from clickcredit import operators as ops
from clickcredit.operators import attribution
from clickcredit.operators.attribution import busiest_visitors
from clickcredit.sources.csv_reports import read_report_csv, write_report_csv
from clickcredit.schemas import LEAD_UPDATES, LEADS
from clickcredit.sources.tables import Tables, load_tables
from clickcredit.streaming import incremental
from clickcredit.streaming import jobs as streaming
from compare import assert_same_rows, data_dir, spark_rows


def rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request):
    return os.path.join(data_dir(), request.param)


def test_all_rules_and_the_campaign_report(spark, tables_dir):
    t = load_tables(spark, tables_dir)
    sessions, leads = rows(t.sessions), rows(t.leads)
    assert_same_rows(spark_rows(jobs.attribute_visitors(spark, tables_dir)), model.by_visitor(sessions, leads))
    assert_same_rows(spark_rows(jobs.first_paid_click_attribution(spark, tables_dir)), model.by_first_click(sessions, leads))
    by_lead = model.by_lead(sessions, leads)
    assert_same_rows(spark_rows(jobs.attribute_leads(spark, tables_dir)), by_lead)
    out = tempfile.mkdtemp(prefix="clickcredit-rules-")
    days = model.campaign_days(sessions, leads, [rows(f) for f in t.feeds().values()])
    assert_same_rows(spark_rows(jobs.campaign_daily(spark, tables_dir, out)), days)
    top = sorted(by_lead, key=lambda r: (r[7] is None, -(r[7] or 0), *model.nulls_last((*r[1:5], r[0]))))[:10]
    assert spark_rows(jobs.top_attributed_leads(spark, tables_dir, out)) == top
    files = [f for d, _, names in os.walk(os.path.join(out, "clickcredit", "top_attributed_leads")) for f in names if f.endswith(".csv")]
    assert len(files) == 1


def test_a_crawlers_clicks_are_spread(spark, monkeypatch):
    start = datetime(2024, 1, 1)
    clicks = [("bot", start + timedelta(seconds=k), "s", "cpc", f"c{k % 7}") for k in range(4000)] + [("a", start, "s", "cpc", None)]
    paid = spark.createDataFrame(clicks, "visitor_id string, visit_date timestamp_ntz, utm_source string, utm_medium string, utm_campaign string")
    leads = spark.createDataFrame(
        [("bot", "1", start + timedelta(seconds=2500), 5, None, 142), ("bot", "2", start + timedelta(seconds=9), 5, None, 142)],
        "visitor_id string, lead_id string, created_at timestamp_ntz, amount long, closing_reason string, status_id long",
    )
    assert busiest_visitors(paid) == ["bot"]
    for most in (0, 100):
        monkeypatch.setattr(attribution, "MAX_BROADCAST_VISITORS", most)
        got = ops.attribute_leads(paid, leads).collect()
        assert [(r.visitor_id, r.visit_date, r.lead_id) for r in got] == [("bot", start + timedelta(seconds=2500), "1")]


def test_rows_that_arrive_in_an_open_window_are_counted(spark):
    source = os.path.join(data_dir(), "sf0.001")
    t, out = load_tables(spark, source), tempfile.mkdtemp(prefix="clickcredit-open-")
    for until in ("2023-12-07", "2023-12-09", "2025-01-01"):
        bound = F.lit(until).cast("timestamp_ntz")
        part = Tables(
            t.sessions.where(F.col("loaded_at") < bound),
            t.leads.where(F.col("updated_at") < bound),
            *(f.where(F.col("campaign_date") < bound) for f in (t.ya_ads, t.vk_ads)),
        )
        got = incremental.run_incremental(spark, part, out)
        feeds = [rows(f) for f in part.feeds().values()]
        assert_same_rows(spark_rows(got), model.campaign_days(rows(part.sessions), rows(part.leads), feeds), until)


SPILLING = """
from datetime import datetime, timedelta
from pyspark.sql import SparkSession
from clickcredit.operators.sequences import sessionize
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").config(
    "spark.shuffle.spill.numElementsForceSpillThreshold", "200").getOrCreate()
start = datetime(2024, 1, 1)
visits = [(f"v{k % 3}", start + timedelta(minutes=45 * (k // 3)), f"s{j}", None, None) for k in range(600) for j in range(2)] * 3
df = spark.createDataFrame(visits, "visitor_id string, visit_date timestamp_ntz, source string, medium string, campaign string")
print("VISITS", {r.visits for r in sessionize(df.repartition(7)).collect()})
"""


def test_repeated_visits_count_when_sorts_spill():
    """In a process of its own, as the threshold holds for a whole Spark application."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    run = subprocess.run([sys.executable, "-c", SPILLING], cwd=root, capture_output=True, text=True, timeout=300)
    assert "VISITS {6}" in run.stdout, run.stderr[-2000:]


def test_csv_keeps_every_text(spark):
    texts = [" vk ", "", None, '""', 'a "b", c', "two\nlines\r\n", "\\", "\\\"", "é\t"]
    df = spark.createDataFrame([(i, t, datetime(2024, 1, 1, 0, 0, 0, 123000)) for i, t in enumerate(texts)], "i int, t string, at timestamp_ntz")
    path = os.path.join(tempfile.mkdtemp(prefix="clickcredit-csv-"), "report")
    write_report_csv(df, path)
    assert sorted(map(tuple, read_report_csv(spark, path, df.schema).collect())) == sorted(map(tuple, df.collect()))


def test_clock_hours_ignore_the_session_time_zone(spark):
    source, zone = os.path.join(data_dir(), "sf0.001"), spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = streaming.hourly_visits(spark, source, output_base=tempfile.mkdtemp(prefix="clickcredit-hours-")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    times = [r.visit_date for r in load_tables(spark, source).sessions.collect() if r.visit_date]
    assert {r.hour_start for r in got} == {x.replace(minute=0, second=0, microsecond=0) for x in times}
    assert sum(r.visits for r in got) == len(times)


def test_changes_of_an_earlier_feed_stay(spark):
    source = load_tables(spark, os.path.join(data_dir(), "sf0.001"))
    folder, out = tempfile.mkdtemp(prefix="clickcredit-feeds-"), tempfile.mkdtemp(prefix="clickcredit-upsert-")
    source.leads.write.parquet(os.path.join(folder, "leads.parquet"))
    schema = "lead_id string, updated_at timestamp_ntz, change string, visitor_id string, created_at timestamp_ntz, amount long, closing_reason string, status_id long"
    for k, name in enumerate(("first", "second")):
        change = [(name, datetime(2025, 1, 1 + k), "upsert", "v", datetime(2025, 1, 1), 7, None, 1)]
        spark.createDataFrame(change, schema).write.mode("overwrite").parquet(os.path.join(folder, "lead_updates.parquet"))
        got = {r.lead_id for r in jobs.leads_upsert(spark, folder, out).collect()}
    assert {"first", "second"} <= got


def test_new_leads_of_the_export_are_taken_and_deleted_ones_stay_away(spark):
    folder, out = tempfile.mkdtemp(prefix="clickcredit-export-"), tempfile.mkdtemp(prefix="clickcredit-new-")
    # Made-up leads: the second export gains "new" and still holds "gone", which a change has deleted.
    day = datetime(2025, 1, 1)
    exports = [[("v", i, day, 5, None, 1, day) for i in ids] for ids in (("kept", "gone"), ("kept", "gone", "new"))]
    changes = [("gone", day + timedelta(days=1), "delete", None, None, None, None, 1)], [("kept", day + timedelta(days=2), "upsert", None, None, 9, None, 1)]
    for leads, feed in zip(exports, changes):
        spark.createDataFrame(leads, LEADS).write.mode("overwrite").parquet(os.path.join(folder, "leads.parquet"))
        spark.createDataFrame(feed, LEAD_UPDATES).write.mode("overwrite").parquet(os.path.join(folder, "lead_updates.parquet"))
        current = {r.lead_id: r.amount for r in jobs.leads_upsert(spark, folder, out).collect()}
        history = sorted((r.lead_id, r.change, r.is_current) for r in jobs.lead_history(spark, folder, out).collect())
    assert current == {"kept": 9, "new": 5}
    assert history == [("gone", "delete", False), ("gone", "upsert", False), ("kept", "upsert", False), ("kept", "upsert", True), ("new", "upsert", True)]
