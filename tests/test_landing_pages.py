"""Landing page conversion against a plain model."""

import os
from collections import defaultdict

import pytest

from clickcredit import jobs
from clickcredit.plans import landing_pages
from clickcredit.sources.tables import load_tables, read_leads, read_sessions
from compare import data_dir


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_landing_page_conversion(spark, tables):
    folder = os.path.join(data_dir(), tables)
    visits = {tuple(r): r for r in read_sessions(spark, folder).collect()}.values()
    want, visitors, by_visitor = defaultdict(lambda: [0, 0, 0, 0, 0]), defaultdict(set), defaultdict(list)
    for v in visits:
        want[v.landing_page][0] += 1
        if v.visitor_id is not None:
            visitors[v.landing_page].add(v.visitor_id)
            if v.visit_date is not None:
                by_visitor[v.visitor_id].append(v)
    for page, ids in visitors.items():
        want[page][1] = len(ids)
    for lead in {r.lead_id: r for r in read_leads(spark, folder).collect()}.values():
        before = [v for v in by_visitor.get(lead.visitor_id, []) if v.visit_date <= lead.created_at]
        if before:
            last = max(v.visit_date for v in before)
            pages = [v.landing_page for v in before if v.visit_date == last]
            counts = want[min(pages, key=lambda p: (p is None, p or ""))]
            counts[2] += 1
            if lead.status_id == 142 or lead.closing_reason == "Успешно реализовано":
                counts[3] += 1
                counts[4] += lead.amount or 0
    got = jobs.landing_page_conversion(spark, folder)
    assert got.columns == ["landing_page", "visits", "visitors", "leads", "purchases", "revenue"]
    assert {r[0]: list(r)[1:] for r in got.collect()} == want


def test_visitors_without_leads_are_left_out(spark, monkeypatch):
    t, seen = load_tables(spark, os.path.join(data_dir(), "sf0.001")), []
    monkeypatch.setattr(landing_pages, "materialized", lambda df: seen.append(df) or df)
    landing_pages.landing_page_conversion(t.sessions, t.leads)
    assert seen and seen[0].select("visitor_id").join(t.leads, "visitor_id", "left_anti").isEmpty()
