"""Campaign payback on a small hand-made funnel and spend."""

from datetime import date

from clickcredit.plans.reports import campaign_payback

FUNNEL = "visit_date date, utm_source string, utm_medium string, utm_campaign string, revenue long"
SPEND = "campaign_date date, utm_source string, utm_medium string, utm_campaign string, total_cost long"


def d(day):
    return date(2024, 1, day)


def test_payback_days(spark):
    # Made-up campaign days:
    # a: spend split over two feed rows on day 1, paid back on day 3;
    # b: revenue only, never spent on, so absent;
    # c: a refund, then spend that revenue never covers;
    # d: revenue before its first spend already covers it on that day;
    # rows with a null tag or date take no part.
    funnel = spark.createDataFrame(
        [
            (d(2), "a", "cpc", "x", 60),
            (d(3), "a", "cpc", "x", 100),
            (d(2), "b", "cpc", "x", 999),
            (d(4), "c", "cpc", "x", 3),
            (d(1), "d", "cpc", "x", 500),
            (d(1), None, "cpc", "x", 10_000),
            (None, "c", "cpc", "x", 10_000),
        ],
        FUNNEL,
    )
    spend = spark.createDataFrame(
        [
            (d(1), "a", "cpc", "x", 60),
            (d(1), "a", "cpc", "x", 40),
            (d(2), "a", "cpc", "x", 50),
            (d(1), "c", "cpc", "x", -5),
            (d(2), "c", "cpc", "x", 10),
            (d(2), "d", "cpc", "x", 100),
            (d(2), None, "cpc", "x", 7),
        ],
        SPEND,
    )
    got = {r.utm_source: tuple(r)[3:] for r in campaign_payback(funnel, spend).collect()}
    assert got == {
        "a": (d(1), 150, 160, d(3), 2),
        "c": (d(2), 5, 3, None, None),
        "d": (d(2), 100, 500, d(2), 0),
    }
