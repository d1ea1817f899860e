"""The reports on hand-made rows that exercise every tie, null and quirk."""

from decimal import Decimal as D

import pytest

import fixtures as fx
from clickcredit import operators as ops
from clickcredit.plans import reports


@pytest.fixture(scope="module")
def tables(spark):
    return fx.sessions(spark), fx.leads(spark), fx.feeds(spark)


@pytest.fixture(scope="module")
def daily(tables):
    sessions, leads, feeds = tables
    return reports.campaign_daily(sessions, leads, feeds).cache()


def test_top_attributed_leads_order_and_credit(tables):
    sessions, leads, _ = tables
    rows = reports.top_attributed_leads(sessions, leads).collect()
    got = [(r.visitor_id, r.visit_date, r.utm_source, r.lead_id, r.amount) for r in rows]
    assert got == [
        ("v01", fx.ts("06-01", "10:00"), "yandex", "001", 1000),
        ("v04", fx.ts("06-01", "13:00"), "yandex", "003", 700),
        ("v03", fx.ts("06-01", "12:00"), "yandex", "002", 500),
        ("v05", fx.ts("06-04", "11:00"), "telegram", "004", 300),
        ("v08", fx.ts("06-02", "10:00"), "video", "008", 100),
        ("v06", fx.ts("06-04", "12:00"), "vk", "006", None),
    ]


def test_top_attributed_leads_limit(tables):
    sessions, leads, _ = tables
    assert reports.top_attributed_leads(sessions, leads, n=2).count() == 2


def test_visitor_attribution_null_group_and_null_time(tables):
    sessions, leads, _ = tables
    rows = {r.visitor_id: r for r in ops.attribute_visitors(ops.paid_sessions(sessions), leads).collect()}
    assert set(rows) == {"v01", "v02", "v03", "v04", "v05", "v06", "v07", "v08", "v10", None}
    assert rows[None].visit_date == fx.ts("06-05", "11:00") and rows[None].lead_id is None
    assert rows["v08"].visit_date is None and rows["v08"].lead_id is None
    assert rows["v04"].utm_medium == "cpm" and rows["v04"].lead_id is None
    assert rows["v05"].lead_id == "004"
    assert rows["v10"].utm_source == "vk"


UNIT_ECONOMICS = [
    # date, visitors, source, medium, campaign, cost, leads, purchases, revenue,
    # weeks, cpu, cpl, cppu, roi
    (fx.d("06-01"), 3, "yandex", "cpc", "a", 100, 2, 1, 1000, "22", D("33.33"), D("50.00"), D("100.00"), D("900.00")),
    (fx.d("06-04"), 1, "telegram", "cpp", "c", None, 1, 1, 300, "23", None, None, None, None),
    (fx.d("06-04"), 1, "vk", "cpm", "b", 0, 0, 0, 0, "23", D("0.00"), D("0.00"), D("0.00"), D("0.00")),
    (fx.d("06-05"), 0, "telegram", "tg", "e", None, 0, 0, 0, "23", D("0.00"), D("0.00"), D("0.00"), None),
    (fx.d("06-06"), 1, "vk", "cpc", "g", None, 0, 0, 0, "23", None, D("0.00"), D("0.00"), None),
    (fx.d("07-01"), 1, "yandex", "cpa", None, None, 0, 0, 0, "26", None, D("0.00"), D("0.00"), None),
    (None, 1, "video", "youtube", "f", None, 0, 0, 0, None, None, D("0.00"), D("0.00"), None),
    (fx.d("06-04"), 1, "vk", "social", "d", 20, 1, 1, None, "23", D("20.00"), D("20.00"), D("20.00"), None),
    (fx.d("06-04"), 1, "vk", "social", "d", 30, 1, 1, None, "23", D("30.00"), D("30.00"), D("30.00"), None),
]


def test_top_campaign_days(daily):
    got = [tuple(r) for r in reports.top_campaign_days(daily).collect()]
    assert got == [row[:9] for row in UNIT_ECONOMICS]


def test_unit_economics(daily):
    got = [
        tuple(r[:9]) + (r.weeks, r.cpu, r.cpl, r.cppu, r.roi)
        for r in reports.unit_economics(daily).collect()
    ]
    assert got == UNIT_ECONOMICS


def test_unit_economics_labels(daily):
    r = reports.unit_economics(daily).collect()[0]
    assert (r.years, r.months) == ("2023", "06")


def test_weekly_funnel(daily):
    got = [tuple(r) for r in reports.weekly_funnel(daily).collect()]
    assert got == [
        ("yandex", "22", 3, 2, 1, D("66.7"), D("50.0")),
        ("vk", "23", 4, 2, 2, D("50.0"), D("100.0")),
        ("telegram", "23", 1, 1, 1, D("100.0"), D("100.0")),
        ("yandex", "26", 1, 0, 0, D("0.0"), D("0.0")),
        ("video", None, 1, 0, 0, D("0.0"), D("0.0")),
    ]


def test_day_of_month_funnel(daily):
    got = [tuple(r) for r in reports.day_of_month_funnel(daily).collect()]
    assert got == [
        ("yandex", "01", 4, 2, 1, D("50.0"), D("50.0")),
        ("vk", "04", 3, 2, 2, D("66.7"), D("100.0")),
        ("telegram", "04", 1, 1, 1, D("100.0"), D("100.0")),
        ("telegram", "05", 0, 0, 0, D("0.0"), D("0.0")),
        ("vk", "06", 1, 0, 0, D("0.0"), D("0.0")),
        ("video", None, 1, 0, 0, D("0.0"), D("0.0")),
    ]


def test_spend_is_not_merged_across_feeds(spark):
    spend = ops.combined_spend(fx.feeds(spark))
    rows = spend.where("utm_campaign = 'd'").collect()
    assert sorted(r.total_cost for r in rows) == [20, 30]
    assert spend.count() == 6
