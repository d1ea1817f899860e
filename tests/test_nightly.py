"""The nightly refresh: its report, and that a stopped run changes nothing."""

import os
import re
import tempfile
from dataclasses import replace

import pytest

import attribution_model as model
from clickcredit import jobs
from clickcredit.plans import maintenance, nightly
from clickcredit.sources.tables import load_tables, read_lead_updates
from clickcredit.streaming.store import StateStore
from compare import assert_same_rows, data_dir, spark_rows


def test_report_is_built_on_the_loaded_tables(spark):
    folder, out = os.path.join(data_dir(), "odd"), tempfile.mkdtemp(prefix="clickcredit-nightly-")
    t = load_tables(spark, folder)
    sessions = {tuple(r): r.asDict() for r in t.sessions.collect() if r.visit_date and re.fullmatch("[0-9a-f]{40}", r.visitor_id or "")}
    good = lambda df: df.where("lead_id RLIKE '^[0-9]{9}$' AND length(lead_id) = 9")
    leads = maintenance.merge_lead_changes(good(t.leads).dropDuplicates(["lead_id"]), good(read_lead_updates(spark, folder)))
    feeds = [[r.asDict() for r in f.collect() if r.daily_spent is not None] for f in t.feeds().values()]
    want = model.campaign_days(sessions.values(), [r.asDict() for r in leads.collect()], feeds)
    first = jobs.nightly_campaign_refresh(spark, folder, out)
    assert_same_rows([r[:9] for r in spark_rows(first)], want)
    assert_same_rows(spark_rows(jobs.nightly_campaign_refresh(spark, folder, out)), spark_rows(first))


def test_a_stopped_refresh_leaves_the_last_one_complete(spark, monkeypatch):
    folder, root = os.path.join(data_dir(), "sf0.001"), tempfile.mkdtemp(prefix="clickcredit-stopped-")
    tables, changes, store = load_tables(spark, folder), read_lead_updates(spark, folder), StateStore(spark, root)
    assert nightly.current(spark, store) == {}
    nightly.refresh(store, tables, changes)
    before = {name: df.count() for name, df in nightly.current(spark, store).items()}
    assert set(before) == set(nightly.NIGHTLY_TABLES) and before["visits_quarantine"] > 0

    fewer = replace(tables, sessions=tables.sessions.limit(0))
    write = StateStore.write
    for stop in ("visits", "leads", "unit_economics"):

        def failing(self, night, name, df, stop=stop):
            if name == stop:
                raise RuntimeError("stopped")
            return write(self, night, name, df)

        monkeypatch.setattr(StateStore, "write", failing)
        with pytest.raises(RuntimeError):
            nightly.refresh(store, fewer, changes)
        assert {name: df.count() for name, df in nightly.current(spark, store).items()} == before
    monkeypatch.setattr(StateStore, "write", write)
    nightly.refresh(store, tables, changes)
    assert {name: df.count() for name, df in nightly.current(spark, store).items()} == before
