"""Small hand-made attribution tables with one row per edge case.

All rows are invented for the tests; dates are in 2023.
"""

from __future__ import annotations

from datetime import date, datetime

from clickcredit import schemas

SOLD_REASON = "Успешно реализовано"
SALE_TEXT = "Успешная продажа"


def ts(md: str | None, hm: str = "00:00") -> datetime | None:
    if md is None:
        return None
    month, day = (int(x) for x in md.split("-"))
    hour, minute = (int(x) for x in hm.split(":"))
    return datetime(2023, month, day, hour, minute)


def d(md: str | None) -> date | None:
    if md is None:
        return None
    month, day = (int(x) for x in md.split("-"))
    return date(2023, month, day)


# visitor_id, visit_date, source, medium, campaign
_SESSIONS = [
    ("v01", ts("06-01", "09:00"), "vk", "cpc", "a"),  # earlier paid click loses
    ("v01", ts("06-01", "10:00"), "yandex", "cpc", "a"),  # last paid click wins
    ("v01", ts("06-02", "10:00"), "search", "organic", None),  # unpaid, ignored
    ("v02", ts("06-01", "11:00"), "yandex", "cpc", "a"),  # no lead
    ("v03", ts("06-01", "12:00"), "yandex", "cpc", "a"),  # lead at the same instant
    ("v04", ts("06-01", "13:00"), "yandex", "cpc", "a"),  # wins lead attribution
    ("v04", ts("06-04", "10:00"), "vk", "cpm", "b"),  # wins visitor attribution
    ("v05", ts("06-04", "11:00"), "telegram", "cpp", "c"),  # two eligible leads
    ("v06", ts("06-04", "12:00"), "vk", "social", "d"),  # cost in both feeds
    ("v07", ts("07-01", "10:00"), "yandex", "cpa", None),  # null key
    ("v08", ts("06-02", "10:00"), "video", "youtube", "f"),
    ("v08", None, "video", "youtube", "f"),  # null time wins visitor attribution
    ("v09", ts("06-01", "10:00"), "yandex", "CPC", "a"),  # wrong case: unpaid
    ("v10", ts("06-06", "10:00"), "yandex", "cpc", "g"),  # loses the tie
    ("v10", ts("06-06", "10:00"), "vk", "cpc", "g"),  # wins the tie
    (None, ts("06-05", "10:00"), "telegram", "tg", "e"),
    (None, ts("06-05", "11:00"), "telegram", "tg", "e"),  # null visitors collapse
]

# visitor_id, lead_id, created_at, amount, closing_reason, status_id
_LEADS = [
    ("v01", "001", ts("06-03", "12:00"), 1000, SALE_TEXT, 142),
    ("v03", "002", ts("06-01", "12:00"), 500, None, 143),
    ("v04", "003", ts("06-02", "09:00"), 700, None, 142),
    ("v05", "004", ts("06-05", "09:00"), 300, SOLD_REASON, 143),
    ("v05", "005", ts("06-06", "09:00"), 900, None, 142),
    ("v06", "006", ts("06-05", "10:00"), None, None, 142),
    ("v07", "007", ts("06-30", "10:00"), 200, None, 142),
    ("v08", "008", ts("06-03", "10:00"), 100, None, 143),
]

# campaign_date, utm_source, utm_medium, utm_campaign, daily_spent
_YA = [
    (ts("06-01", "00:00"), "yandex", "cpc", "a", 60),
    (ts("06-01", "12:00"), "yandex", "cpc", "a", 40),
    (ts("06-04", "00:00"), "vk", "social", "d", 20),
    (ts("06-09", "00:00"), "yandex", "cpc", "a", 999),
    (ts("07-01", "00:00"), "yandex", "cpa", None, 70),
]
_VK = [
    (ts("06-04", "00:00"), "vk", "cpm", "b", 0),
    (ts("06-04", "00:00"), "vk", "social", "d", 30),
]


def sessions(spark):
    rows = [
        (v, t, f"https://school.example/{i}", s, m, c, None, t or ts("06-01"))
        for i, (v, t, s, m, c) in enumerate(_SESSIONS)
    ]
    return spark.createDataFrame(rows, schemas.SESSIONS)


def leads(spark):
    rows = [(v, i, c, a, r, st, c) for v, i, c, a, r, st in _LEADS]
    return spark.createDataFrame(rows, schemas.LEADS)


def feed(spark, name):
    src = _YA if name == "ya_ads" else _VK
    rows = [(k, t, s, m, c, None, x) for k, (t, s, m, c, x) in enumerate(src)]
    return spark.createDataFrame(rows, schemas.AD_FEED)


def feeds(spark):
    return {"ya_ads": feed(spark, "ya_ads"), "vk_ads": feed(spark, "vk_ads")}
