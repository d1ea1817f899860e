"""Sketch-based jobs against exact answers, within their stated error."""

import itertools
import math
import os
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

import fixtures as fx
from clickcredit import jobs
from clickcredit import operators as ops
from clickcredit.functions.predicates import is_purchase
from clickcredit.plans import attribution_analysis as analysis
from compare import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request):
    return os.path.join(data_dir(), request.param)


def _groups(df, key, value):
    out = defaultdict(list)
    for r in df.select(key, value).collect():
        out[r[0]].append(r[1])
    return {k: sorted(v) for k, v in out.items()}


def _rank_ok(values, got, q):
    """``got`` is a value of the sorted ``values`` that occupies a position
    within 1% of the size from the exact rank ``ceil(q * n)``."""
    n = len(values)
    if got not in values:
        return False
    first = values.index(got) + 1
    last = first + values.count(got) - 1
    target = math.ceil(q * n - 1e-9)
    slack = 0.01 * n
    return first - slack <= target <= last + slack


def test_approx_conversion_lag(spark, tables_dir):
    lags = jobs.attribute_leads(spark, tables_dir).select(
        "utm_source",
        F.floor(
            (F.unix_micros(F.col("created_at").cast("timestamp")) - F.unix_micros(F.col("visit_date").cast("timestamp")))
            / 1_000_000
        ).alias("lag"),
    )
    exact = _groups(lags, "utm_source", "lag")
    rows = jobs.approx_conversion_lag(spark, tables_dir).collect()
    assert {r.utm_source for r in rows} == set(exact)
    for r in rows:
        values = exact[r.utm_source]
        assert r.leads == len(values)
        assert _rank_ok(values, r.p50_lag_seconds, 0.5)
        assert _rank_ok(values, r.p90_lag_seconds, 0.9)


def test_approx_amount_quantiles(spark, tables_dir):
    sales = jobs.attribute_leads(spark, tables_dir).where(is_purchase() & F.col("amount").isNotNull())
    exact = _groups(sales, "utm_source", "amount")
    rows = jobs.approx_amount_quantiles(spark, tables_dir).collect()
    assert {r.utm_source for r in rows} == set(exact)
    for r in rows:
        values = exact[r.utm_source]
        assert r.purchases == len(values)
        for q, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(values, got, q)


def test_approx_distinct_visitors(spark, tables_dir):
    paid = jobs.paid_sessions(spark, tables_dir).where(F.col("visitor_id").isNotNull())
    key = [F.to_date("visit_date").alias("visit_date"), "utm_source", "utm_medium", "utm_campaign"]
    exact = {
        tuple(r[:4]): (r.clicks, r.visitors)
        for r in paid.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("clicks"), F.countDistinct("visitor_id").alias("visitors"))
        .collect()
    }
    got = {tuple(r[:4]): (r.clicks, r.visitors) for r in jobs.approx_distinct_visitors(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    close = 0
    for k, (clicks, visitors) in exact.items():
        g_clicks, g_visitors = got[k]
        assert g_clicks == clicks
        err = abs(g_visitors - visitors) / visitors
        if visitors <= 100:
            assert g_visitors == visitors
        assert err <= 0.15
        close += err <= 0.05
    assert close >= 0.95 * len(exact)


def _brute_force_shapley(visitor_sets):
    """Shapley values by enumerating coalitions; value of a coalition is the
    number of converting visitors whose touched set lies within it."""
    players = sorted({s for sources, _ in visitor_sets for s in sources})
    n = len(players)

    def value(coalition):
        return sum(1 for sources, converted in visitor_sets if converted and sources <= coalition)

    out = {}
    for p in players:
        others = [x for x in players if x != p]
        total = 0.0
        for k in range(len(others) + 1):
            weight = math.factorial(k) * math.factorial(n - k - 1) / math.factorial(n)
            for combo in itertools.combinations(others, k):
                c = frozenset(combo)
                total += weight * (value(c | {p}) - value(c))
        out[p] = total
    return out


def test_shapley_matches_enumeration(spark):
    paid = ops.paid_sessions(fx.sessions(spark))
    leads = fx.leads(spark)
    touches = analysis.touches(paid, leads).collect()
    sets = defaultdict(lambda: [set(), False])
    for r in touches:
        sets[r.visitor_id][0].add(r.utm_source or "")
        sets[r.visitor_id][1] = r.converted
    want = _brute_force_shapley([(frozenset(s), c) for s, c in sets.values()])
    got = {r.utm_source: r.shapley_conversions for r in analysis.shapley_attribution(paid, leads).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k])


def test_exact_lag_percentiles(spark):
    rng = random.Random(3)
    start = datetime(2024, 1, 1)
    lags = [(s, rng.choice([0, 59, 3600, rng.randrange(900_000)])) for s in ("vk", "yandex", None) for _ in range(rng.randrange(1, 200))]
    rows = [(s, start, start + timedelta(seconds=n)) for s, n in [*lags, ("single", 7)]]
    leads = spark.createDataFrame(rows, "utm_source string, visit_date timestamp_ntz, created_at timestamp_ntz")
    got = {r.utm_source: tuple(r)[1:] for r in analysis.conversion_lag_by_source(leads).collect()}
    by_source = defaultdict(list)
    for s, n in [*lags, ("single", 7)]:
        by_source[s].append(n)
    for v in by_source.values():
        v.sort()
    # The smallest lag with at least a half (nine tenths) of the leads at or below it.
    want = {
        s: (len(v), v[-(-len(v) // 2) - 1], v[-(-9 * len(v) // 10) - 1], v[-1]) for s, v in by_source.items()
    }
    assert got == want


def test_pairs_of_a_visitor_with_many_campaigns(spark):
    campaigns = {"a" * 40: range(75), "b" * 40: range(70, 80), "c" * 40: [3]}
    rows = [(v, "vk", "cpc", str(c)) for v, held in campaigns.items() for c in [*held, *held]]
    paid = spark.createDataFrame(rows, "visitor_id string, utm_source string, utm_medium string, utm_campaign string")
    want = Counter(
        pair for held in campaigns.values() for pair in itertools.combinations(sorted(f"vk/cpc/{c}" for c in held), 2)
    )
    got = analysis.campaign_pair_overlap(paid).collect()
    assert {(r.campaign_a, r.campaign_b): r.shared_visitors for r in got} == want
    assert len(got) == len(want)
