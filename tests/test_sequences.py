"""Sliced per-visitor sequence operators against plain single-window answers,
including one very active visitor whose visits span many slices."""

import io
import os
import random
from collections import defaultdict
from contextlib import redirect_stdout
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickcredit import jobs
from clickcredit import operators as ops
from clickcredit.operators.sequences import mark_hot, running_count, running_sum, sessionize, with_previous
from clickcredit.operators import attribution
from clickcredit.plans import attribution_analysis as analysis
from clickcredit.plans import touch_paths
from clickcredit.plans.storage import materialized
from clickcredit.schemas import LEADS, SESSIONS
from compare import data_dir, norm_rows, plan_of


@pytest.fixture(scope="module")
def busy_visits(spark):
    """Made-up visits: one crawler with thousands of rows (many in the same
    second) and a few ordinary visitors."""
    rng = random.Random(7)
    start = datetime(2024, 1, 1)
    rows = []
    for i in range(3000):
        t = start + timedelta(seconds=rng.choice([0, 1, 2]) + 40 * (i // 3))
        rows.append(("c" * 40, t, "p", rng.choice(["yandex", "vk", None]), "cpc", rng.choice(["a", "b"]), None, t))
    for v in range(20):
        for k in range(rng.randint(1, 6)):
            t = start + timedelta(minutes=rng.randint(0, 600))
            rows.append((f"{v:040d}", t, "p", rng.choice(["google", "vk"]), rng.choice(["cpc", "organic"]), None, None, t))
    return spark.createDataFrame(rows, SESSIONS).cache()


def test_mark_hot_with_and_without_broadcast(busy_visits):
    def marks(df):
        return norm_rows(df.select("visitor_id", "visit_date", "_hot").collect())

    broadcast = mark_hot(busy_visits, "visitor_id", hot_rows=100)
    shuffled = mark_hot(busy_visits, "visitor_id", hot_rows=100, max_broadcast_keys=0)
    plan = io.StringIO()
    with redirect_stdout(plan):
        broadcast.explain()
    assert "BroadcastHashJoin" in plan.getvalue()
    assert marks(broadcast) == marks(shuffled)
    hot = {r.visitor_id for r in broadcast.where("_hot").select("visitor_id").distinct().collect()}
    assert hot == {"c" * 40}


def test_with_previous_matches_one_window(busy_visits):
    tags = ["source", "medium", "campaign"]
    got = with_previous(
        busy_visits, "visitor_id", "visit_date", tags, ["visit_date", "source"], slice_seconds=60, hot_rows=100
    )
    w = Window.partitionBy("visitor_id").orderBy("visit_date", *[F.col(c).asc_nulls_last() for c in tags])
    want = busy_visits.select(
        "*",
        F.lag("visit_date").over(w).alias("prev_visit_date"),
        F.lag("source").over(w).alias("prev_source"),
        (F.row_number().over(w) == 1).alias("is_first"),
    )
    cols = ["visitor_id", "visit_date", "source", "medium", "campaign", "prev_visit_date", "prev_source", "is_first"]
    # Rows equal in the order keys are interchangeable, so compare the
    # multiset of (row, predecessor time) and the per-visitor first rows.
    assert norm_rows(got.select(*cols[:5], "prev_visit_date", "is_first").collect()) == norm_rows(
        want.select(*cols[:5], "prev_visit_date", "is_first").collect()
    )


def test_running_count_matches_one_window(busy_visits):
    flagged = busy_visits.withColumn("f", F.second("visit_date") % 2 == 0)
    got = running_count(flagged, "visitor_id", "visit_date", ["source"], "f", slice_seconds=60, hot_rows=100)
    w = Window.partitionBy("visitor_id").orderBy("visit_date", F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    want = flagged.withColumn("run_f", F.sum(F.col("f").cast("long")).over(w))
    key = ["visitor_id", "visit_date", "source", "run_f"]
    assert norm_rows(got.select(*key).collect()) == norm_rows(want.select(*key).collect())


@pytest.mark.parametrize("reverse", [False, True])
def test_running_sum_matches_one_window(busy_visits, reverse):
    valued = busy_visits.withColumn("x", F.when(F.col("source").isNotNull(), F.second("visit_date") + 0.5))
    got = running_sum(
        valued, "visitor_id", "visit_date", ["source"], {"total": F.col("x")}, reverse, slice_seconds=60, hot_rows=100
    )
    if reverse:
        order = [F.col("visit_date").desc(), F.col("source").desc_nulls_first()]
    else:
        order = [F.col("visit_date").asc(), F.col("source").asc_nulls_last()]
    w = Window.partitionBy("visitor_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = valued.withColumn("total", F.sum(F.coalesce("x", F.lit(0.0))).over(w))
    # Rows tied on every order column may take their totals in either order;
    # the terms are not negative, so the largest total of a tie group is the
    # one at its last row in both runs.
    key = ["visitor_id", "visit_date", "source"]

    def last_of_ties(df):
        return df.groupBy(*key).agg(F.max("total").alias("total")).collect()

    assert norm_rows(last_of_ties(got)) == norm_rows(last_of_ties(want))


def _linear(before, at):
    return [1.0 for _ in before]


def _decay(before, at, half_life_days=0.05):
    return [2.0 ** (-(at - c[1]).total_seconds() / (half_life_days * 86400)) for c in before]


def _by_position(before, at):
    n = len(before)
    if n <= 2:
        return [1.0 / n] * n
    return [0.4] + [0.2 / (n - 2)] * (n - 2) + [0.4]


def _credit_by_hand(sessions, leads, weigh):
    clicks = {
        (r.visitor_id, r.visit_date, r.source, r.medium, r.campaign)
        for r in sessions
        if r.visitor_id is not None and r.visit_date is not None and r.medium == "cpc"
    }
    one_lead = {
        (r.visitor_id, r.lead_id, r.created_at, r.amount, r.status_id, r.closing_reason)
        for r in leads
        if r.visitor_id is not None and r.created_at is not None
    }
    got = defaultdict(lambda: [0.0, 0.0])
    for v, _, at, amount, status, _ in one_lead:
        before = sorted(
            (c for c in clicks if c[0] == v and c[1] <= at),
            key=lambda c: (c[1], *[(x is None, x or "") for x in c[2:]]),
        )
        if not before:
            continue
        weights = weigh(before, at)
        for c, w in zip(before, weights):
            share = w / sum(weights)
            cell = got[(c[1].date(), c[2], c[3], c[4])]
            cell[0] += share
            if status == 142 and amount is not None:
                cell[1] += amount * share
    return got


@pytest.mark.parametrize("model", ["linear", "decay", "position"])
def test_credit_spreading_with_a_busy_visitor(spark, busy_visits, model):
    start = datetime(2024, 1, 1)
    crawler, ordinary = "c" * 40, f"{3:040d}"
    # Made-up leads: repeated rows, a lead at the exact time of a click, one
    # before any click, one without a time and one far after all clicks.
    lead_rows = [
        (crawler, "1", start + timedelta(hours=2), 100, None, 142, None),
        (crawler, "1", start + timedelta(hours=2), 100, None, 142, None),
        (crawler, "2", start + timedelta(seconds=40 * 300), None, None, 142, None),
        (crawler, "3", start + timedelta(hours=5, seconds=7), 50, None, 7, None),
        (crawler, "4", start - timedelta(days=1), 10, None, 142, None),
        (crawler, "5", None, 10, None, 142, None),
        (crawler, "6", start + timedelta(days=3), 1000, None, 142, None),
        (ordinary, "7", start + timedelta(hours=11), 20, None, 142, None),
        (None, "8", start + timedelta(hours=1), 20, None, 142, None),
    ]
    leads = spark.createDataFrame(
        lead_rows,
        "visitor_id string, lead_id string, created_at timestamp_ntz, amount long, closing_reason string, "
        "status_id long, updated_at timestamp_ntz",
    )
    paid = ops.paid_sessions(busy_visits)
    slicing = {"slice_seconds": 3600, "hot_rows": 100}
    if model == "linear":
        result, weigh = analysis.linear_attribution(paid, leads, **slicing), _linear
    elif model == "decay":
        result, weigh = analysis.time_decay_attribution(paid, leads, 0.05, **slicing), _decay
    else:
        result, weigh = analysis.position_based_attribution(paid, leads, **slicing), _by_position
    got = {(r.visit_date, r.utm_source, r.utm_medium, r.utm_campaign): r for r in result.collect()}
    want = _credit_by_hand(busy_visits.collect(), leads.collect(), weigh)
    assert set(got) == set(want)
    for k, (lead_share, revenue) in want.items():
        assert got[k].credited_leads == pytest.approx(lead_share, rel=1e-9)
        assert got[k].credited_revenue == pytest.approx(revenue, rel=1e-9, abs=1e-9)
    # Leads 1, 2, 3 and 6 of the crawler and 7 of the ordinary visitor have
    # a paid click at or before them.
    assert sum(r.credited_leads for r in got.values()) == pytest.approx(5.0)


def test_position_credit_for_one_two_and_many_clicks(spark):
    t = datetime(2024, 3, 1, 12)
    # Made-up visits: visitor a has one click before its lead, b two (tied in
    # time, ordered by source), c four on different days.
    visits = [
        ("a" * 40, t, "p", "vk", "cpc", "x", None, t),
        ("b" * 40, t, "p", "yandex", "cpc", "x", None, t),
        ("b" * 40, t, "p", "vk", "cpc", "x", None, t),
    ] + [("c" * 40, t + timedelta(days=d), "p", "vk", "cpc", f"c{d}", None, t) for d in range(4)]
    leads = spark.createDataFrame(
        [(v * 40, v, t + timedelta(days=5), 100, None, 142, None) for v in "abc"],
        "visitor_id string, lead_id string, created_at timestamp_ntz, amount long, closing_reason string, "
        "status_id long, updated_at timestamp_ntz",
    )
    paid = ops.paid_sessions(spark.createDataFrame(visits, SESSIONS))
    got = {
        (r.utm_source, r.utm_campaign, r.visit_date.day): (round(r.credited_leads, 9), round(r.credited_revenue, 6))
        for r in analysis.position_based_attribution(paid, leads).collect()
    }
    assert got == {
        ("vk", "x", 1): (1.5, 150.0),
        ("yandex", "x", 1): (0.5, 50.0),
        ("vk", "c0", 1): (0.4, 40.0),
        ("vk", "c1", 2): (0.1, 10.0),
        ("vk", "c2", 3): (0.1, 10.0),
        ("vk", "c3", 4): (0.4, 40.0),
    }


def _sessions_by_hand(rows, gap=1800):
    by_visitor = defaultdict(list)
    for r in rows:
        if r.visitor_id is not None and r.visit_date is not None:
            by_visitor[r.visitor_id].append(r)
    out = []
    def key(r):
        return (r.visit_date, *[(x is None, x or "") for x in (r.source, r.medium, r.campaign)])

    for v, visits in by_visitor.items():
        visits.sort(key=key)
        current = [visits[0]]
        for r in visits[1:]:
            if (r.visit_date - current[-1].visit_date).total_seconds() > gap:
                out.append(current)
                current = [r]
            else:
                current.append(r)
        out.append(current)
    return [
        (s[0].visitor_id, s[0].visit_date, s[-1].visit_date, len(s), s[0].source, s[0].medium, s[0].campaign)
        for s in out
    ]


def test_sessionize_without_slicing(busy_visits):
    got = sessionize(busy_visits).collect()
    assert norm_rows(got) == norm_rows(_sessions_by_hand(busy_visits.collect()))


def test_sessionize_with_a_busy_visitor(busy_visits):
    got = sessionize(busy_visits, slice_seconds=60, hot_rows=100).collect()
    assert norm_rows(got) == norm_rows(_sessions_by_hand(busy_visits.collect()))


def test_recency_rank_with_small_slices(spark, busy_visits):
    paid = ops.paid_sessions(busy_visits)
    got = ops.recency_rank(paid, slice_seconds=1, hot_visitor_clicks=100)
    w = Window.partitionBy("visitor_id").orderBy(
        F.col("visit_date").desc_nulls_first(), *[F.col(c).asc_nulls_last() for c in ["utm_source", "utm_medium", "utm_campaign"]]
    )
    want = paid.withColumn("rn", F.row_number().over(w))
    assert norm_rows(got.collect()) == norm_rows(want.collect())


def _markov_by_hand(transitions):
    """Removal effects by a direct absorbing-chain computation in numpy."""
    counts = defaultdict(lambda: defaultdict(int))
    for src, dst, n in transitions:
        counts[src][dst] += n
    states = sorted(set(counts) | {d for m in counts.values() for d in m} - {"#conversion", "#null"})

    def p_conv(removed):
        idx = {s: i for i, s in enumerate(states)}
        a = np.eye(len(states))
        b = np.zeros(len(states))
        for src, outs in counts.items():
            if src == removed:
                continue
            tot = sum(outs.values())
            for dst, n in outs.items():
                if dst == removed or dst == "#null":
                    continue
                if dst == "#conversion":
                    b[idx[src]] += n / tot
                else:
                    a[idx[src], idx[dst]] -= n / tot
        return np.linalg.solve(a, b)[idx["#start"]]

    base = p_conv(None)
    return {s[2:]: 1 - p_conv(s) / base for s in states if s.startswith("s:")}


def test_markov_matches_direct_solution(spark):
    tables_dir = os.path.join(data_dir(), "odd")
    sessions = jobs.read_sessions(spark, tables_dir)
    leads = jobs.read_leads(spark, tables_dir)
    paid = ops.paid_sessions(sessions)
    transitions = [tuple(r) for r in analysis.path_transitions(paid, leads).collect()]
    want = _markov_by_hand(transitions)
    got = {r.utm_source: r for r in analysis.markov_attribution(paid, leads).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k].removal_effect == pytest.approx(v, rel=1e-9, abs=1e-12)
    assert sum(r.share for r in got.values()) == pytest.approx(1.0)
    converted = sum(n for _, dst, n in transitions if dst == "#conversion")
    assert sum(r.conversions_credited for r in got.values()) == pytest.approx(converted)


def test_path_transitions_merge_repeated_sources(spark):
    t = datetime(2024, 1, 1)
    rows = [
        ("v" * 40, t, "p", "vk", "cpc", "a", None, t),
        ("v" * 40, t + timedelta(hours=1), "p", "vk", "cpc", "b", None, t),
        ("v" * 40, t + timedelta(hours=2), "p", "yandex", "cpc", "a", None, t),
        ("w" * 40, t, "p", None, "cpc", "a", None, t),
    ]
    sessions = spark.createDataFrame(rows, SESSIONS)
    leads = spark.createDataFrame(
        [("v" * 40, "000000001", t + timedelta(hours=3), 5, None, 142, t)],
        "visitor_id string, lead_id string, created_at timestamp_ntz, amount long, closing_reason string, status_id long, updated_at timestamp_ntz",
    )
    got = {(r.src, r.dst): r.n for r in analysis.path_transitions(ops.paid_sessions(sessions), leads).collect()}
    assert got == {
        ("#start", "s:vk"): 1,
        ("s:vk", "s:yandex"): 1,
        ("s:yandex", "#conversion"): 1,
        ("#start", "s:"): 1,
        ("s:", "#null"): 1,
    }


def test_long_sliding_windows_do_not_multiply_visitors(spark):
    paid = spark.range(20_000).selectExpr("string(id) visitor_id", "TIMESTAMP_NTZ'2024-01-01 10:00:00' visit_date", "'vk' utm_source")
    windows = analysis.sliding_week_visitors(paid, days=10_000)
    assert windows.where("visitors = 20000 AND clicks = 20000").count() == windows.count() == 10_000


def test_sessions_deal_visits_out_once(busy_visits):
    plan = plan_of(sessionize(busy_visits, slice_seconds=60, hot_rows=100))
    assert plan.count("Exchange hashpartitioning") == 2  # the visits, then the sessions


def test_campaign_names_are_not_copied_to_pairs(busy_visits):
    plan = plan_of(analysis.campaign_pair_overlap(ops.paid_sessions(busy_visits)))
    pairs = [line for line in plan.splitlines() if "Generate explode(slice(" in line]
    assert pairs and not any("campaign" in line for line in pairs)


@pytest.mark.parametrize("pair", [ops.click_lead_pairs, ops.click_lead_left_join])
def test_a_crawlers_clicks_meet_its_leads_in_many_tasks(spark, busy_visits, monkeypatch, pair):
    monkeypatch.setattr(attribution, "MAX_BROADCAST_VISITORS", 0)
    made = datetime(2024, 1, 1, 3)
    leads = spark.createDataFrame([("c" * 40, str(n), made, n, None, 142, made) for n in range(2)], LEADS)
    paid = ops.paid_sessions(busy_visits)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        rows = pair(paid, leads).where(F.col("lead_id").isNotNull()).select("visit_date", F.spark_partition_id().alias("task")).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(rows) == 2 * paid.where((F.col("visitor_id") == "c" * 40) & (F.col("visit_date") <= F.lit(made))).count()
    assert len({r.task for r in rows}) > 1


def test_paths_deal_clicks_out_once(spark, busy_visits, monkeypatch):
    saved = []
    monkeypatch.setattr(touch_paths, "materialized", lambda df: saved.append(df) or materialized(df))
    steps = touch_paths.touch_steps(ops.paid_sessions(busy_visits), spark.createDataFrame([], LEADS))
    assert len(saved) == 1 and plan_of(steps).count("Exchange hashpartitioning") == 1
