"""Pipelines, conversion feeds, alerts, costs and curves against plain models."""

import os
import tempfile
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from fractions import Fraction
from statistics import median

import pytest

import attribution_model as model
from clickcredit import jobs
from clickcredit.plans import campaign_watch, lead_days
from clickcredit.schemas import AD_FEED, LEAD_UPDATES, LEADS, SESSIONS
from clickcredit.sources.tables import load_tables, read_lead_updates, table_path
from compare import assert_same_rows, data_dir, spark_rows

DAY = timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, request):
    folder = os.path.join(data_dir(), request.param)
    t = load_tables(spark, folder)
    sessions, leads, changes, *feeds = (
        [r.asDict() for r in df.collect()] for df in (t.sessions, t.leads, read_lead_updates(spark, folder), *t.feeds().values())
    )
    return folder, sessions, leads, changes, [r for feed in feeds for r in feed]


def won(lead):
    return lead["status_id"] == 142 or lead["closing_reason"] == "Успешно реализовано"


def versions(leads, changes):
    """The distinct versions of each lead in their order."""
    out = defaultdict(set)
    for r in [x | {"change": "upsert"} for x in leads] + changes:
        out[r["lead_id"]].add(tuple(r[c] for c in ("updated_at", "change", "status_id", "amount", "closing_reason")))
    order = lambda v: (v[0], v[1] == "delete", *((x is not None, x or type(x or 0)()) for x in v[2:4]), (v[4] is not None, v[4] or ""))
    return {lead: sorted(found, key=order) for lead, found in out.items()}


def at_end_of(day, found):
    last = [v for v in found if v[0].date() <= day][-1:]
    return dict(zip(("change", "status_id", "amount", "closing_reason"), last[0][1:])) if last and last[0][1] == "upsert" else None


def test_lead_pipeline_by_day(spark, tables):
    folder, _, leads, changes, _ = tables
    known = versions(leads, changes)
    days = [v[0].date() for found in known.values() for v in found]
    day, before, want = min(days), {}, []
    while day <= max(days):
        now = {lead: state for lead, found in known.items() if (state := at_end_of(day, found))}
        for status in {s["status_id"] for s in [*now.values(), *before.values()]}:
            here, there = ({k for k, s in x.items() if s["status_id"] == status} for x in (now, before))
            want.append((day, status, len(here), sum(now[k]["amount"] or 0 for k in here), len(here - there), len(there - here)))
        day, before = day + DAY, now
    got = jobs.lead_pipeline_by_day(spark, folder)
    assert got.columns == ["day", "status_id", "leads", "amount_total", "entered", "gone"]
    assert_same_rows(spark_rows(got), want)


def conversions(sessions, leads, changes):
    origin = {x["lead_id"]: (x["visitor_id"], x["created_at"]) for x in leads}
    for lead in {c["lead_id"] for c in changes} - set(origin):
        own = [c for c in changes if c["lead_id"] == lead]
        origin[lead] = tuple(min((c[k] for c in own if c[k] is not None), default=None) for k in ("visitor_id", "created_at"))
    clicks, out = model.grouped(s for s in sessions if s["medium"] in model.PAID and s["visit_date"]), []
    for lead, found in versions(leads, changes).items():
        visitor, created = origin[lead]
        earlier = [c for c in clicks.get(visitor, []) if visitor and created and c["visit_date"] <= created]
        before = None
        for day in sorted({v[0].date() for v in found}) if earlier else []:
            state = at_end_of(day, found)
            value = (state["amount"] or 0) if state and won(state) else None
            if value != before:
                click = model.latest(earlier)
                action = "add" if before is None else "withdraw" if value is None else "change"
                out.append((day, lead, action, value, visitor, click["visit_date"], *(click[t] for t in model.TAGS)))
            before = value
    return out


def test_conversion_upload_feed(spark, tables):
    folder, sessions, leads, changes, _ = tables
    out, want = tempfile.mkdtemp(prefix="clickcredit-feed-"), conversions(sessions, leads, changes)
    got = jobs.conversion_upload_feed(spark, folder, out)
    assert got.columns == ["day", "lead_id", "action", "value", "visitor_id", "click_at", "utm_source", "utm_medium", "utm_campaign"]
    assert want and "withdraw" in {r[2] for r in want}
    assert_same_rows(spark_rows(got), want)
    assert_same_rows(spark_rows(jobs.conversion_upload_feed(spark, folder, out)), want)
    assert_same_rows(spark_rows(spark.table("conversion_upload_feed")), want)


def test_what_changes_on_a_reported_day_is_reported_on_the_next(spark):
    folder, out = tempfile.mkdtemp(prefix="clickcredit-late-"), tempfile.mkdtemp(prefix="clickcredit-feed-")
    at = lambda day, hour=9: datetime(2024, 1, day, hour)
    spark.createDataFrame([("v", at(1), "/", "vk", "cpc", "c", None, at(1))], SESSIONS).write.parquet(table_path(folder, "sessions"))
    leads = [("v", "1", at(2), 10, None, 142, at(3)), ("v", "2", at(2), 20, None, 1, at(3))]
    spark.createDataFrame(leads, LEADS).write.parquet(table_path(folder, "leads"))
    for feed in ("ya_ads", "vk_ads"):
        spark.createDataFrame([], AD_FEED).write.parquet(table_path(folder, feed))
    feed = []
    for change, new in [
        (None, (date(2024, 1, 3), "1", "add", 10)),
        (("1", at(3, 12), "upsert", None, None, 15, None, 142), (date(2024, 1, 4), "1", "change", 15)),
        (("2", at(6), "upsert", None, None, None, None, 142), (date(2024, 1, 6), "2", "add", 0)),
        (("1", at(5), "delete", None, None, None, None, 0), (date(2024, 1, 7), "1", "withdraw", None)),
    ]:
        spark.createDataFrame([change] if change else [], LEAD_UPDATES).write.mode("append").parquet(table_path(folder, "lead_updates"))
        feed.append(new)
        for _ in range(2):
            got = jobs.conversion_upload_feed(spark, folder, out).collect()
            assert sorted(tuple(r)[:4] for r in got) == sorted(feed)


def test_a_robot_with_many_clicks_and_leads_does_not_multiply_them(spark):
    leads = spark.range(60_000).selectExpr("'robot' visitor_id", "string(id) lead_id", "cast(timestamp_seconds(10 * id + 5) AS timestamp_ntz) created_at")
    clicks = spark.range(60_000).selectExpr(
        "'robot' visitor_id", "cast(timestamp_seconds(10 * id) AS timestamp_ntz) visit_date", "'vk' utm_source", "'cpc' utm_medium", "string(id) utm_campaign"
    )
    changes = spark.createDataFrame([], LEAD_UPDATES)
    found = lead_days.lead_origins(leads, changes, clicks)
    assert found.where("lead_id = utm_campaign").count() == found.count() == 60_000


def test_visitor_acquisition_cost(spark, tables):
    folder, sessions, leads, _, spend = tables
    clicks = [dict(s) for s in {tuple(s.items()) for s in sessions if s["medium"] in model.PAID and s["visit_date"]}]
    place = lambda c: (c["visit_date"].date(), *(c[t] for t in model.TAGS))
    crowd, cost = Counter(map(place, clicks)), {}
    for r in spend:
        key = (r["campaign_date"].date(), r["utm_source"], r["utm_medium"], r["utm_campaign"])
        if None not in key and r["daily_spent"] is not None:
            cost[key] = cost.get(key, 0) + r["daily_spent"]
    leads, want = [dict(x) for x in {tuple(x.items()) for x in leads}], {}
    for visitor, own in model.grouped(clicks).items():
        first = min(c["visit_date"] for c in own)
        bought = [x for x in leads if visitor and x["visitor_id"] == visitor and x["created_at"] >= first and won(x)]
        shares = [Fraction(cost[place(c)], crowd[place(c)]) for c in own if place(c) in cost]
        want[visitor] = len(own), len(own) - len(shares), float(sum(shares)), len(bought), sum(x["amount"] or 0 for x in bought)
    got = {r.visitor_id: tuple(r)[1:] for r in jobs.visitor_acquisition_cost(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(got[v] == pytest.approx(want[v], rel=1e-9) for v in want)
    assert sum(r[2] for r in got.values()) == pytest.approx(sum(cost.get(k, 0) for k in crowd))


def test_campaign_alerts(spark, tables):
    folder, sessions, _, _, spend = tables
    values = {"clicks": defaultdict(Counter), "spend": defaultdict(Counter)}
    for s in {tuple(s.values()) for s in sessions if s["medium"] in model.PAID and s["visit_date"]}:
        values["clicks"][s[3:6]][s[1].date()] += 1
    for r in spend:
        values["spend"][r["utm_source"], r["utm_medium"], r["utm_campaign"]][r["campaign_date"].date()] += r["daily_spent"] or 0
    want = []
    for measure, campaigns in values.items():
        end = max(max(days) for days in campaigns.values())
        for tags, days in campaigns.items():
            first = min(days)
            course = [days[first + k * DAY] for k in range((end - first).days + 1)]
            for k in range(14, len(course)):
                usual = median(course[k - 14 : k])
                spread = max(1, median(abs(x - usual) for x in course[k - 14 : k]))
                if abs(course[k] - usual) > 3 * spread:
                    want.append((first + k * DAY, *tags, measure, course[k], float(usual), float(spread)))
    t = load_tables(spark, folder)
    assert want
    assert_same_rows(spark_rows(campaign_watch.campaign_alerts(t.sessions, t.feeds(), days=14, times=3)), want)
    assert jobs.campaign_alerts(spark, folder).columns == ["day", "utm_source", "utm_medium", "utm_campaign", "measure", "value", "usual", "spread"]


def test_time_to_lead_curve(spark, tables):
    folder, sessions, leads, *_ = tables
    end = max(s["visit_date"] for s in sessions if s["visit_date"])
    watched = defaultdict(list)
    for visitor, clicked, source, _, _, _, created, *_ in model.by_first_click(sessions, leads):
        if visitor is not None and clicked is not None:
            converts = created is not None and created <= end
            watched[source].append((((created if converts else end) - clicked) // DAY, converts))
    want = {}
    for source, visitors in watched.items():
        left = 1.0
        for day in sorted({d for d, converts in visitors if converts}):
            at_risk, converted = sum(d >= day for d, _ in visitors), sum(v == (day, True) for v in visitors)
            left *= 1 - converted / at_risk
            want[source, day] = at_risk, converted, 1 - left
    got = {(r.utm_source, r.day): tuple(r)[2:] for r in jobs.time_to_lead_curve(spark, folder).collect()}
    assert got.keys() == want.keys() and want
    assert all(got[k] == pytest.approx(want[k]) for k in want)
