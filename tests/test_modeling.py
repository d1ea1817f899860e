"""Forecast, budget, automated-traffic flags and lead models against direct
computations, made-up patterns and held-out data."""

import os
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickcredit import jobs
from clickcredit.functions.predicates import PAID_MEDIA
from clickcredit.plans import modeling
from clickcredit.schemas import AD_FEED, LEAD_FORMS, SESSIONS
from clickcredit.sources.tables import load_tables
from compare import data_dir


@pytest.fixture(scope="module")
def tables(spark):
    return load_tables(spark, os.path.join(data_dir(), "odd"))


def test_spend_forecast_matches_least_squares(spark, tables):
    got = modeling.spend_forecast(tables.feeds(), horizon_days=3).collect()
    daily = defaultdict(lambda: defaultdict(int))
    for feed in tables.feeds().values():
        for r in feed.select(F.to_date("campaign_date").alias("d"), "utm_source", "utm_medium", "utm_campaign", "daily_spent").collect():
            if r.d is not None and r.daily_spent is not None:
                daily[(r.utm_source, r.utm_medium, r.utm_campaign)][r.d] += r.daily_spent
    checked = 0
    for r in got:
        series = daily[(r.utm_source, r.utm_medium, r.utm_campaign)]
        days = sorted(series)
        x = np.array([(d - datetime(1970, 1, 1).date()).days for d in days], dtype=float)
        y = np.array([series[d] for d in days], dtype=float)
        if len(days) >= 2 and np.ptp(x) > 0:
            slope, intercept = np.polyfit(x, y, 1)
            t = (r.forecast_date - datetime(1970, 1, 1).date()).days
            want = max(intercept + slope * t, 0.0)
        else:
            want = max(y.mean(), 0.0)
        assert r.forecast_spend == pytest.approx(want, rel=1e-6, abs=1e-6)
        assert r.forecast_date > days[-1]
        checked += 1
    assert checked == len(got) > 0


def test_ended_campaigns_get_no_forecast(spark):
    rows = [(datetime(2023, 1, d), "vk", "cpc", "old", 10) for d in (1, 2)] + [(datetime(2023, 6, d), "vk", "cpc", "new", 10) for d in (1, 2)]
    rows.append((datetime(2023, 5, 28), "vk", "cpc", "paused", 5))
    feed = spark.createDataFrame([dict(zip(("campaign_date", "utm_source", "utm_medium", "utm_campaign", "daily_spent"), r)) for r in rows], AD_FEED)
    got = modeling.spend_forecast({"ya_ads": feed, "vk_ads": feed.limit(0)}, horizon_days=2).collect()
    days = {datetime(2023, 6, 3).date(), datetime(2023, 6, 4).date()}
    assert {(r.utm_campaign, r.forecast_date) for r in got} == {(c, d) for c in ("new", "paused") for d in days}


def test_budget_is_all_spend_and_counts_revenue_once(spark):
    day, tags = datetime(2023, 6, 1).date(), "visit_date date, utm_source string, utm_medium string, utm_campaign string"
    funnel = spark.createDataFrame([(day, "vk", "cpc", "both", 300), (day, "vk", "cpc", "free", 50)], f"{tags}, revenue long")
    rows = [(day, "vk", "cpc", "both", 60), (day, "vk", "cpc", "both", 40), (day, "vk", None, "unseen", 25)]
    spend = spark.createDataFrame(rows, f"{tags}, total_cost long")
    got = {r.utm_campaign: r for r in modeling.budget_reallocation(funnel, spend).collect()}
    assert set(got) == {"both", "unseen"} and got["both"].revenue == 300 and got["both"].current_cost == 100
    assert got["both"].proposed_cost == pytest.approx(125) and got["unseen"].proposed_cost == 0


def test_lead_features_end_with_the_lead(spark, tables):
    visits = [r for r in tables.sessions.collect() if r.visitor_id is not None and r.visit_date is not None]
    by_visitor = defaultdict(list)
    for r in visits:
        by_visitor[r.visitor_id].append(r)
    created = {r.lead_id: r.created_at for r in tables.leads.dropDuplicates(["lead_id"]).collect()}
    got = modeling.lead_features(tables.sessions, tables.leads).collect()
    assert len(got) == len(created)
    for r in got:
        at = created[r.lead_id]
        own = [v for v in by_visitor.get(r.visitor_id, []) if at is not None and v.visit_date <= at]
        paid = [v for v in own if v.medium in PAID_MEDIA]
        assert (r.visits, r.paid_visits, r.sources) == (len(own), len(paid), len({v.source for v in own}))
        assert r.active_days == len({v.visit_date.date() for v in own})
        first = (at - min(v.visit_date for v in own)).total_seconds() / 86400 if own else -1
        assert r.days_since_first_visit == pytest.approx(first)
        last = max((v.visit_date for v in paid), default=None)
        names = {{None: "(none)", "": "(blank)"}.get(v.source, v.source) for v in paid if v.visit_date == last}
        assert r.channel in (names or {"none"})


def test_bot_flags_made_up_patterns(spark):
    # Made-up visitors: a crawler hitting the site in bursts and a person.
    start = datetime(2024, 1, 1)
    rows = []
    for i in range(200):
        t = start + timedelta(seconds=10 * (i // 4))
        rows.append(("b" * 40, t, "p", "vk", "cpc", "a", None, t))
    for i in range(5):
        t = start + timedelta(days=i, hours=3)
        rows.append(("h" * 40, t, "p", "google", "organic", None, None, t))
    flags = {r.visitor_id: r for r in modeling.bot_visitor_detection(spark.createDataFrame(rows, SESSIONS)).collect()}
    assert flags["b" * 40].is_bot and "same_second_burst" in flags["b" * 40].reasons
    assert flags["b" * 40].max_visits_per_second == 4
    assert not flags["h" * 40].is_bot and flags["h" * 40].reasons is None


def test_propensity_scores_every_open_lead(spark):
    tables_dir = os.path.join(data_dir(), "odd")
    scores = jobs.purchase_propensity(spark, tables_dir).cache()
    leads = spark.read.parquet(os.path.join(tables_dir, "leads.parquet")).dropDuplicates(["lead_id"])
    open_leads = leads.where(
        (F.col("status_id").isNull() | ~F.col("status_id").isin(142, 143))
        & ~F.coalesce(F.col("closing_reason") == "Успешно реализовано", F.lit(False))
    )
    assert scores.count() == open_leads.count()
    assert scores.where((F.col("purchase_probability") < 0) | (F.col("purchase_probability") > 1)).count() == 0


def test_models_beat_a_constant_on_held_out_leads(spark):
    tables_dir = os.path.join(data_dir(), "sf0.01")
    assert jobs.purchase_propensity(spark, tables_dir).first().model_auc > 0.6
    out = jobs.lead_amount_regression(spark, tables_dir).cache()
    row = out.first()
    assert out.where(F.col("predicted_amount") < 0).count() == 0
    assert row.model_mae < 0.9 * row.baseline_mae


def test_lead_forms_join_once(spark):
    features = spark.createDataFrame([("1",), ("2",), ("3",)], "lead_id string")
    forms = [("1", "webinar", " Python-Base ", 0, None), ("1", "webinar", " Python-Base ", 0, None), ("2", None, "", None, "full")]
    got = modeling.with_lead_forms(features, spark.createDataFrame(forms, LEAD_FORMS)).collect()
    assert sorted(tuple(r) for r in got) == [
        ("1", "webinar", "python-base", "none", 0.0, 1.0), ("2", "none", "none", "full", 0.0, 0.0), ("3", "none", "none", "none", 0.0, 0.0)
    ]


def test_visitors_without_leads_are_left_out_of_features(spark, monkeypatch):
    t, seen = load_tables(spark, os.path.join(data_dir(), "sf0.001")), []
    monkeypatch.setattr(modeling, "materialized", lambda df: seen.append(df) or df)
    modeling.lead_features(t.sessions, t.leads)
    assert seen and seen[0].select("visitor_id").join(t.leads, "visitor_id", "left_anti").isEmpty()
