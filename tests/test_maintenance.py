"""Cleaning, lead merging, history, CSV export and the dashboard refresh."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from clickcredit import jobs
from clickcredit.plans import maintenance
from clickcredit.schemas import LEAD_UPDATES, LEADS
from clickcredit.sources.tables import read_lead_updates, read_leads, read_sessions
from clickcredit.plans import storage
from clickcredit.streaming.store import StateStore
from compare import data_dir, norm_rows


@pytest.fixture(scope="module")
def tables_dir():
    return os.path.join(data_dir(), "odd")


@pytest.fixture()
def out():
    return tempfile.mkdtemp(prefix="clickcredit-jobs-")


def test_ingest_sessions_accounts_for_every_row(spark, tables_dir, out):
    raw = read_sessions(spark, tables_dir)
    good, bad = maintenance.split_sessions(raw)
    undeduplicated = raw.where(maintenance.session_problem().isNull()).count()
    assert undeduplicated + bad.count() == raw.count()
    clean = jobs.ingest_sessions(spark, tables_dir, out)
    assert clean.count() == good.count() == good.distinct().count()
    assert spark.table("sessions_quarantine").where(~F.col("reason").isin("visitor_id", "visit_date")).count() == 0


def test_session_problem_rules(spark):
    # Made-up ids for the test.
    ok = "a" * 40
    rows = [(ok, 1), ("A" * 40, 1), (ok + "\n", 1), ("a" * 39, 1), (None, 1), (ok, None)]
    df = spark.createDataFrame(
        [(v, None if t is None else datetime(2024, 1, 1)) for v, t in rows],
        "visitor_id string, visit_date timestamp_ntz",
    )
    got = [r.p for r in df.select(maintenance.session_problem().alias("p")).collect()]
    assert got == [None, "visitor_id", "visitor_id", "visitor_id", "visitor_id", "visit_date"]


def test_ingest_leads_one_row_per_lead(spark, tables_dir, out):
    clean = jobs.ingest_leads(spark, tables_dir, out)
    assert clean.count() == clean.select("lead_id").distinct().count()
    assert clean.where(~F.col("lead_id").rlike("^[0-9]{9}$")).count() == 0


def test_ingest_ad_spend_splits_on_spend(spark, tables_dir, out):
    clean = jobs.ingest_ad_spend(spark, tables_dir, out)
    bad = spark.table("ad_spend_quarantine")
    total = spark.read.parquet(os.path.join(tables_dir, "ya_ads.parquet")).count() + spark.read.parquet(
        os.path.join(tables_dir, "vk_ads.parquet")
    ).count()
    assert clean.count() + bad.count() == total
    assert bad.where(F.col("daily_spent").isNotNull()).count() == 0


def test_merge_is_idempotent(spark, tables_dir):
    current = read_leads(spark, tables_dir).dropDuplicates(["lead_id"])
    changes = read_lead_updates(spark, tables_dir)
    once = maintenance.merge_lead_changes(current, changes).cache()
    twice = maintenance.merge_lead_changes(once, changes)
    assert norm_rows(once.collect()) == norm_rows(twice.collect())
    assert once.count() == once.select("lead_id").distinct().count()


def _lead(lead_id, updated, amount=None, reason=None, status=143):
    return ("v" * 40, lead_id, datetime(2024, 1, 1), amount, reason, status, datetime(2024, 1, updated))


def _change(lead_id, updated, change, amount=None, reason=None, status=143, new=False):
    return (
        lead_id,
        datetime(2024, 1, updated),
        change,
        "w" * 40 if new else None,
        datetime(2024, 1, 2) if new else None,
        amount,
        reason,
        status,
    )


def test_merge_rules(spark):
    # Made-up leads and changes for the test.
    leads = spark.createDataFrame(
        [_lead("000000001", 5, 10), _lead("000000002", 5, 20), _lead("000000003", 5, 30), _lead("000000004", 5, 40)],
        LEADS,
    )
    changes = spark.createDataFrame(
        [
            _change("000000001", 6, "upsert", None, "Успешно реализовано", 142),  # later: applies, null amount kept
            _change("000000002", 4, "upsert", 99, None, 142),  # older than the lead: ignored
            _change("000000003", 7, "upsert", 1, None, 142),
            _change("000000003", 7, "delete"),  # tie at the latest time: delete wins
            _change("000000004", 6, "upsert", 5, None, 150),
            _change("000000004", 6, "upsert", 6, None, 150),  # tie: greater amount wins
            _change("000000005", 3, "upsert", 7, None, 143, new=True),  # new lead
            _change("000000006", 3, "delete", new=True),  # delete of an unknown lead
        ],
        LEAD_UPDATES,
    )
    got = {r.lead_id: r for r in maintenance.merge_lead_changes(leads, changes).collect()}
    assert sorted(got) == ["000000001", "000000002", "000000004", "000000005"]
    assert got["000000001"].amount is None and got["000000001"].status_id == 142
    assert got["000000002"].amount == 20
    assert got["000000004"].amount == 6
    assert got["000000005"].visitor_id == "w" * 40 and got["000000005"].amount == 7


def test_lead_history_intervals(spark, tables_dir, out):
    history = jobs.lead_history(spark, tables_dir, out).cache()
    assert history.where(F.col("valid_to") < F.col("valid_from")).count() == 0
    current = history.where("is_current").groupBy("lead_id").count()
    assert current.where(F.col("count") > 1).count() == 0
    assert history.where(F.col("valid_to").isNull()).count() == history.select("lead_id").distinct().count()


def test_lead_history_keeps_changes_of_earlier_feeds(spark, tables_dir, out):
    folder = tempfile.mkdtemp(prefix="clickcredit-feeds-")
    changes = read_lead_updates(spark, tables_dir)
    middle = changes.agg(F.percentile_approx(F.col("updated_at").cast("string").cast("timestamp").cast("long"), 0.5)).first()[0]
    late = F.col("updated_at").cast("string").cast("timestamp").cast("long") > middle
    read_leads(spark, tables_dir).write.parquet(os.path.join(folder, "leads.parquet"))
    feed = os.path.join(folder, "lead_updates.parquet")
    want = jobs.lead_history(spark, tables_dir, out)
    for part in (changes.where(~late), changes.where(late), changes.where(late)):
        part.write.mode("overwrite").parquet(feed)
        got = jobs.lead_history(spark, folder, out)
    assert norm_rows(got.collect()) == norm_rows(want.collect())


def test_csv_round_trip(spark, tables_dir, out):
    back = jobs.csv_report_export(spark, tables_dir, out)
    want = jobs.top_attributed_leads(spark, tables_dir)
    assert back.schema == want.schema
    assert norm_rows(back.collect()) == norm_rows(want.collect())


def test_dashboard_refresh_rerun_replaces_tables(spark, tables_dir, out):
    first = {r.report: r.rows for r in jobs.dashboard_refresh(spark, tables_dir, out).collect()}
    second = {r.report: r.rows for r in jobs.dashboard_refresh(spark, tables_dir, out).collect()}
    assert first == second
    assert set(first) == {"weekly_funnel", "day_of_month_funnel", "unit_economics"}
    for name, rows in second.items():
        assert spark.table(name).count() == rows
    assert norm_rows(spark.table("weekly_funnel").collect()) == norm_rows(jobs.weekly_funnel(spark, tables_dir).collect())


def test_a_rerun_without_news_rewrites_no_bucket(spark, tables_dir):
    base = tempfile.mkdtemp(prefix="clickcredit-buckets-")
    for job, table in ((jobs.leads_upsert, "leads"), (jobs.lead_history, "history")):
        files = []
        for _ in range(2):
            job(spark, tables_dir, base)
            store = StateStore(spark, storage.job_root(spark, job.__name__, base, tables_dir))
            files.append(store.last_commit()[1][table])
        assert files[0] and files[0] == files[1]
