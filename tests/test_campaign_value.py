"""Paths, cohorts, restatements and intervals against plain models."""

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

import attribution_model as model
from clickcredit import jobs
from clickcredit.operators import sequences
from clickcredit.plans import touch_paths
from clickcredit.plans.restatement import campaign_day_restatement
from clickcredit.plans.value_intervals import campaign_value_intervals
from clickcredit.schemas import SESSIONS
from clickcredit.sources.tables import load_tables
from compare import assert_same_rows, data_dir, spark_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, request):
    folder = os.path.join(data_dir(), request.param)
    t = load_tables(spark, folder)
    sessions, leads, *feeds = ([r.asDict() for r in df.collect()] for df in (t.sessions, t.leads, *t.feeds().values()))
    return folder, sessions, leads, feeds


def won(lead):
    return lead["status_id"] == 142 or lead["closing_reason"] == "Успешно реализовано"


def test_touch_path_frequencies(spark, tables, monkeypatch):
    folder, sessions, leads, _ = tables
    monkeypatch.setattr(touch_paths, "mark_hot", lambda df, key: sequences.mark_hot(df, key, 20))
    clicks, made = defaultdict(set), defaultdict(list)
    for s in sessions:
        if s["medium"] in model.PAID and s["visitor_id"] is not None and s["visit_date"] is not None:
            clicks[s["visitor_id"]].add((s["visit_date"], s["source"] or ""))
    for lead in leads:
        made[lead["visitor_id"]].append(lead["created_at"])
    paths = defaultdict(list)
    for visitor, touched in clicks.items():
        touched = sorted(touched)
        lead = min((t for t in made[visitor] if t >= touched[0][0]), default=None)
        sources = [s for t, s in touched if lead is None or t <= lead]
        merged = tuple(s for i, s in enumerate(sources) if i == 0 or s != sources[i - 1])
        paths[merged].append((visitor, lead is not None))
    want = [
        (min(v for v, _ in found), step, source, len(found), sum(c for _, c in found))
        for path, found in paths.items()
        for step, source in enumerate(path, 1)
    ]
    got = jobs.touch_path_frequencies(spark, folder)
    assert got.columns == ["path_id", "step", "utm_source", "visitors", "conversions"]
    assert_same_rows(spark_rows(got), want)


def test_campaign_day_restatement(spark, tables):
    folder, sessions, *_ = tables
    visitors = model.grouped(s for s in sessions if s["medium"] in model.PAID and s["visitor_id"] is not None)

    def report(before=None):
        """The day and tags of each visitor, as the rows loaded before a midnight tell."""
        out = {}
        for visitor, clicks in visitors.items():
            clicks = [c for c in clicks if before is None or c["loaded_at"] < before]
            last = model.latest(clicks) if clicks else {"visit_date": None}
            if last["visit_date"] is not None:
                out[visitor] = (last["visit_date"].date(), *(last[t] for t in model.TAGS))
        return out

    first = set()
    for day in {s["visit_date"].date() for s in sessions if s["visit_date"]}:
        midnight = datetime.combine(day + timedelta(days=1), datetime.min.time())
        first |= {(v, place) for v, place in report(midnight).items() if place[0] == day}
    today = set(report().items())
    counts = [Counter(place for _, place in rows) for rows in (first, today, first - today, today - first)]
    want = [(*place, *(c[place] for c in counts)) for place in counts[0].keys() | counts[1].keys()]
    assert_same_rows(spark_rows(jobs.campaign_day_restatement(spark, folder)), want)


def test_late_rows_move_visitors_once(spark):
    def click(visitor, day, source, loaded):
        return (visitor, datetime(2024, 1, day, 12) if day else None, None, source, "cpc", None, None, datetime(2024, 1, loaded))

    rows = [click("a", 1, "x", 1), click("a", 1, "y", 1), click("b", 1, "x", 1), click("b", 3, "x", 4), click("c", 2, "x", 5)]
    rows += [click("d", 1, "x", 1), click("d", None, "x", 2), click("e", 1, "x", 2)] + [click("a", 1, "x", 1)]
    got = {tuple(map(str, r[:2])): tuple(r[4:]) for r in campaign_day_restatement(spark.createDataFrame(rows, SESSIONS)).collect()}
    assert got == {
        ("2024-01-01", "x"): (3, 2, 2, 1),
        ("2024-01-02", "x"): (0, 1, 0, 1),
        ("2024-01-03", "x"): (0, 1, 0, 1),
    }


def test_acquisition_cohort_value(spark, tables):
    folder, sessions, leads, feeds = tables
    cohorts, cost = defaultdict(list), defaultdict(list)
    for visitor, at, source, *_ in model.by_first_click(sessions, leads):
        if visitor is not None and at is not None:
            cohorts[at.date().replace(day=1), source].append((visitor, at))
    for ad in (ad for feed in feeds for ad in feed):
        cost[ad["campaign_date"].date().replace(day=1), ad["utm_source"]].append(ad["daily_spent"])
    buyers = model.grouped({lead["lead_id"]: lead for lead in leads if won(lead)}.values())
    want = []
    for (month, source), members in cohorts.items():
        sales = defaultdict(list, {0: []})
        for visitor, at in members:
            for lead in buyers.get(visitor, []):
                if lead["created_at"] >= at:
                    then = lead["created_at"]
                    sales[(then.year - month.year) * 12 + then.month - month.month].append(lead["amount"] or 0)
        known = [c for c in cost.get((month, source), []) if c is not None] if source is not None else []
        spent, to_date = sum(known) if known else None, 0
        for offset, amounts in sorted(sales.items()):
            to_date += sum(amounts)
            roi = None if spent is None else Decimal(0) if spent == 0 else Decimal(100 * (to_date - spent)) / Decimal(spent)
            roi = None if roi is None else roi.quantize(Decimal("0.01"), ROUND_HALF_UP)
            want.append((month, source, offset, len(members), len(amounts), sum(amounts), to_date, spent, roi))
    assert_same_rows(spark_rows(jobs.acquisition_cohort_value(spark, folder)), want)


def points(values, shares):
    """Exact points of the distribution of the mean of as many draws as there are values."""
    sums, count = {0: 1.0}, Counter(values)
    for _ in values:
        after = defaultdict(float)
        for total, chance in sums.items():
            for value, held in count.items():
                after[total + value] += chance * held / len(values)
        sums = after
    out = []
    for share in shares:
        below = 0.0
        for total in sorted(sums):
            below += sums[total]
            if below >= share - 1e-12:
                out.append(total / len(values))
                break
    return out


@pytest.mark.parametrize("part_values", [4096, 2])
def test_intervals_lie_within_exact_points(spark, part_values):
    groups = {"one": [700], "none": [0] * 9, "rare": [0] * 29 + [1000], "some": [0] * 12 + [100, 100, 250, 900], None: [5, 10, 20, 40, 0, 0]}
    rows = [(f"{g}{i}", g, "cpc", None, v or None, None, 142 if v else 1) for g, values in groups.items() for i, v in enumerate(values)]
    rows += [(None, "one", "cpc", None, 5, None, 142), ("lost", "lost", "cpc", None, 999, None, 143)]
    schema = "visitor_id string, utm_source string, utm_medium string, utm_campaign string, amount long, closing_reason string, status_id long"
    table = spark.createDataFrame(rows, schema)
    got = {r.utm_source: r for r in campaign_value_intervals(table, part_values=part_values).collect()}
    assert set(got) == {*groups, "lost"} and got["lost"].high == 0
    for name, values in groups.items():
        r, (low, below, above, high) = got[name], points(values, (0.01, 0.04, 0.96, 0.99))
        assert (r.visitors, r.revenue_per_visitor) == (len(values), sum(values) / len(values))
        assert low <= r.low <= below and above <= r.high <= high, name


def test_intervals_cover_every_campaign(spark, tables):
    folder, sessions, leads, _ = tables
    values = defaultdict(list)
    for r in model.by_visitor(sessions, leads):
        if r[0] is not None:
            sold = r[5] is not None and (r[8] == "Успешно реализовано" or r[9] == 142)
            values[r[2:5]].append(r[7] or 0 if sold else 0)
    got = {tuple(r[:3]): r for r in jobs.campaign_value_intervals(spark, folder).collect()}
    assert {k: (r.visitors, r.revenue_per_visitor) for k, r in got.items()} == {k: (len(v), sum(v) / len(v)) for k, v in values.items()}
    assert all(r.low == r.revenue_per_visitor == r.high for k, r in got.items() if len(set(values[k])) == 1)
