"""Analyses built on the attribution results: conversion lags, amount
quantiles, the two rules compared, unattributed leads, multi-touch credit
(linear, time decay, position based, Markov and Shapley), campaign overlap
and cohort retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions.calendar import calendar_day, week_label, week_start, year_label
from clickcredit.functions.metrics import return_on_spend
from clickcredit.functions.ordering import epoch_micros
from clickcredit.functions.predicates import is_purchase
from clickcredit.operators.attribution import join_dealt
from clickcredit.schemas import CAMPAIGN_TAGS, CLICK_COLUMNS

# Rank error allowed to the approximate percentiles: 1/accuracy of the group.
APPROX_ACCURACY = 10_000

# Tasks, at most, that share the campaign pairs of one set of campaigns.
PAIR_PARTS = 32


def _lag_seconds(attributed: DataFrame) -> DataFrame:
    lag_us = epoch_micros(F.col("created_at")) - epoch_micros(F.col("visit_date"))
    return attributed.withColumn("_lag", F.floor(lag_us / 1_000_000).cast("long"))


def conversion_lag_by_source(attributed_leads: DataFrame) -> DataFrame:
    """Exact median and 90th-percentile click-to-lead lag per source: the
    smallest lag that at least that share of the source's leads don't exceed.

    Leads are counted per source and lag.  Totals per hour of lag say how many
    leads come before each hour, so ranks are found hour by hour and no task
    holds all lags of a source.
    """
    counts = _lag_seconds(attributed_leads).groupBy("utm_source", "_lag").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_hour", F.floor(F.col("_lag") / 3600))
    source = Window.partitionBy("_source")
    hours = counts.groupBy(F.col("utm_source").alias("_source"), F.col("_hour").alias("_h")).agg(F.sum("_n").alias("_in_hour"))
    hours = hours.select(
        "_source",
        "_h",
        (F.sum("_in_hour").over(source.orderBy("_h")) - F.col("_in_hour")).alias("_before"),
        F.sum("_in_hour").over(source).alias("_all"),
    )
    ranked = counts.join(hours, F.col("utm_source").eqNullSafe(F.col("_source")) & (F.col("_hour") == F.col("_h")))
    in_hour = Window.partitionBy("utm_source", "_hour").orderBy("_lag")
    ranked = ranked.withColumn("_rank", F.col("_before") + F.sum("_n").over(in_hour))

    def percentile(q: float) -> Column:
        return F.min(F.when(F.col("_rank") >= q * F.col("_all"), F.col("_lag")))

    return ranked.groupBy("utm_source").agg(
        F.sum("_n").alias("leads"),
        percentile(0.5).alias("p50_lag_seconds"),
        percentile(0.9).alias("p90_lag_seconds"),
        F.max("_lag").alias("max_lag_seconds"),
    )


def approx_conversion_lag(attributed_leads: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Lag percentiles per source from fixed-size quantile sketches."""
    lags = _lag_seconds(attributed_leads)
    q = F.percentile_approx("_lag", [0.5, 0.9], accuracy)
    return (
        lags.groupBy("utm_source")
        .agg(F.count(F.lit(1)).alias("leads"), q.alias("_q"))
        .select(
            "utm_source",
            "leads",
            F.col("_q")[0].cast("long").alias("p50_lag_seconds"),
            F.col("_q")[1].cast("long").alias("p90_lag_seconds"),
        )
    )


def approx_amount_quantiles(attributed_leads: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate quartiles of purchase amounts per source of the credited click."""
    sales = attributed_leads.where(is_purchase() & F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75], accuracy)
    return (
        sales.groupBy("utm_source")
        .agg(F.count(F.lit(1)).alias("purchases"), q.alias("_q"))
        .select(
            "utm_source",
            "purchases",
            F.col("_q")[0].cast("long").alias("q25"),
            F.col("_q")[1].cast("long").alias("q50"),
            F.col("_q")[2].cast("long").alias("q75"),
        )
    )


def approx_distinct_visitors(paid: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Clicks and estimated distinct visitors per campaign-day, over all clicks.

    Each group keeps an HLL sketch of ``2^lg_config_k`` registers (relative
    error about 0.8% at 14); small groups stay in the sketch's exact list
    mode.  Sketches merge map-side, so no (visitor, campaign-day) pair is
    shuffled.
    """
    return (
        paid.where(F.col("visitor_id").isNotNull())
        .groupBy(calendar_day("visit_date").alias("visit_date"), *CAMPAIGN_TAGS)
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            F.hll_sketch_estimate(F.hll_sketch_agg("visitor_id", lg_config_k)).alias("visitors"),
        )
    )


def cumulative_revenue_by_source(funnel: DataFrame) -> DataFrame:
    """Daily attributed revenue per source with its running total.

    The window runs over one row per day and source, a size fixed by the
    calendar, after the funnel has been reduced.
    """
    daily = (
        funnel.where(F.col("visit_date").isNotNull())
        .groupBy("visit_date", "utm_source")
        .agg(F.sum(F.coalesce(F.col("revenue"), F.lit(0))).alias("revenue"))
    )
    running = Window.partitionBy("utm_source").orderBy("visit_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("running_revenue", F.sum("revenue").over(running))


def week_over_week_visitors(funnel: DataFrame) -> DataFrame:
    """Attributed visitors per source and week with the change on the
    source's previous week."""
    weekly = (
        funnel.where(F.col("visit_date").isNotNull())
        .groupBy(
            year_label("visit_date").alias("years"),
            week_label("visit_date").alias("weeks"),
            week_start("visit_date").alias("week_start"),
            "utm_source",
        )
        .agg(F.sum("visitors_count").alias("visitors"))
    )
    prev = Window.partitionBy("utm_source").orderBy("week_start")
    return (
        weekly.withColumn("previous_visitors", F.lag("visitors").over(prev))
        .withColumn("change", F.col("visitors") - F.col("previous_visitors"))
        .select("years", "weeks", "week_start", "utm_source", "visitors", "previous_visitors", "change")
    )


def weekly_roi_rank(daily: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` campaigns by return on spend in each week (ties share a rank)."""
    weekly = (
        daily.where(F.col("visit_date").isNotNull())
        .groupBy(year_label("visit_date").alias("years"), week_label("visit_date").alias("weeks"), *CAMPAIGN_TAGS)
        .agg(F.sum("revenue").alias("revenue"), F.sum("total_cost").alias("total_cost"))
        .withColumn("roi", return_on_spend())
    )
    in_week = Window.partitionBy("years", "weeks").orderBy(F.col("roi").desc_nulls_last())
    return (
        weekly.withColumn("rank", F.rank().over(in_week))
        .where(F.col("rank") <= top)
        .select("years", "weeks", *CAMPAIGN_TAGS, "revenue", "total_cost", "roi", "rank")
    )


def lost_leads(attributed_leads: DataFrame, attributed_visitors: DataFrame) -> DataFrame:
    """Leads that lead attribution credits but visitor attribution loses."""
    v = attributed_visitors.select(
        F.col("visitor_id").alias("_v"),
        F.col("lead_id").alias("_visitor_lead"),
        F.col("visit_date").alias("visitor_click_at"),
    )
    joined = attributed_leads.join(v, attributed_leads["visitor_id"] == v["_v"], "left")
    lost = joined.where(F.col("_visitor_lead").isNull() | (F.col("_visitor_lead") != F.col("lead_id")))
    return lost.select(
        "visitor_id",
        "lead_id",
        "amount",
        is_purchase().alias("is_purchase"),
        F.col("visit_date").alias("lead_click_at"),
        "visitor_click_at",
    )


def attribution_rule_diff(attributed_leads: DataFrame, attributed_visitors: DataFrame) -> DataFrame:
    """Leads and revenue per campaign under the two rules side by side.

    Both sides are reduced to one row per tag triple before a full outer
    join with null-safe keys (null is a group value).
    """
    def per_campaign(df: DataFrame, prefix: str) -> DataFrame:
        return df.where(F.col("lead_id").isNotNull()).groupBy(*CAMPAIGN_TAGS).agg(
            F.count(F.lit(1)).alias(f"{prefix}_leads"),
            F.sum(F.when(is_purchase(), F.col("amount"))).alias(f"{prefix}_revenue"),
        )

    a = per_campaign(attributed_leads, "lead_rule")
    b = per_campaign(attributed_visitors, "visitor_rule").select(
        *[F.col(c).alias(f"_{c}") for c in CAMPAIGN_TAGS], "visitor_rule_leads", "visitor_rule_revenue"
    )
    cond = None
    for c in CAMPAIGN_TAGS:
        eq = a[c].eqNullSafe(b[f"_{c}"])
        cond = eq if cond is None else cond & eq
    joined = a.join(b, cond, "full")
    return joined.select(
        *[F.coalesce(F.col(c), F.col(f"_{c}")).alias(c) for c in CAMPAIGN_TAGS],
        F.coalesce("lead_rule_leads", F.lit(0)).alias("lead_rule_leads"),
        F.coalesce("lead_rule_revenue", F.lit(0)).alias("lead_rule_revenue"),
        F.coalesce("visitor_rule_leads", F.lit(0)).alias("visitor_rule_leads"),
        F.coalesce("visitor_rule_revenue", F.lit(0)).alias("visitor_rule_revenue"),
    )


def unattributed_leads(sessions: DataFrame, paid: DataFrame, leads: DataFrame) -> DataFrame:
    """Leads with no paid click of their visitor at or before them, with the
    reason.

    A lead has a paid click at or before it exactly when the visitor's
    earliest timed paid click is no later than the lead, so the visits are
    reduced to one row per visitor (combined map-side) instead of pairing
    clicks with leads.
    """
    visits = sessions.where(F.col("visitor_id").isNotNull()).groupBy("visitor_id").agg(F.count(F.lit(1)).alias("_visits"))
    clicks = paid.where(F.col("visitor_id").isNotNull()).groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("_paid"), F.min("visit_date").alias("_first_click")
    )
    per_visitor = visits.join(clicks, "visitor_id", "left")
    one_per_lead = leads.dropDuplicates(["lead_id"])
    joined = one_per_lead.join(
        per_visitor.withColumnRenamed("visitor_id", "_v"),
        one_per_lead["visitor_id"] == F.col("_v"),
        "left",
    )
    has_pair = F.col("_first_click").isNotNull() & (F.col("_first_click") <= F.col("created_at"))
    reason = (
        F.when(F.col("visitor_id").isNull(), "no_visitor")
        .when(F.col("_visits").isNull(), "no_visits")
        .when(F.col("_paid").isNull(), "no_paid_click")
        .otherwise("click_after_lead")
    )
    return joined.where(~F.coalesce(has_pair, F.lit(False))).select(
        "lead_id", "visitor_id", "created_at", reason.alias("reason")
    )


_LEAD_COLUMNS = ["visitor_id", "lead_id", "created_at", "amount", "status_id", "closing_reason"]


def _spread_credit(
    paid: DataFrame, leads: DataFrame, half_life_days: float | None, **slicing: int
) -> DataFrame:
    """Each lead and its revenue spread over the distinct paid clicks of its
    visitor at or before it, in proportion to a click weight ``w(c, l)``:
    1 without a half-life, else ``2 ** -((t_l - t_c) / half_life)``.

    Both weights factor as ``a(c) * b(l)``, so no click-lead pair is formed:
    with ``prior(l)``, the running total of ``a`` over the visitor's clicks
    up to the lead, a click's credit is ``a(c)`` times the reverse running
    total of ``value(l) / prior(l)`` over the leads at or after it (``b``
    cancels).  The
    visitor's events are one time-ordered sequence, clicks before leads at
    equal times, summed with the sliced :func:`running_sum`, so a crawler's
    events never meet in one task.  Decay weights are taken relative to the
    visitor's first click, which keeps ``a`` between 1 and ``2 ** (span /
    half_life)``; a visitor whose clicks span over about a thousand
    half-lives would overflow it.
    """
    from clickcredit.operators.sequences import DEFAULT_HOT_ROWS, mark_hot, running_sum
    from clickcredit.plans.storage import materialized

    clicks = paid.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull()).select(
        *CLICK_COLUMNS
    ).distinct()
    if half_life_days is None:
        weighted = clicks.withColumn("_a", F.lit(1.0))
    else:
        first = clicks.groupBy("visitor_id").agg(F.min("visit_date").alias("_first"))
        age = (epoch_micros(F.col("visit_date")) - epoch_micros(F.col("_first"))) / (half_life_days * 86_400e6)
        weighted = clicks.join(first, "visitor_id").withColumn("_a", F.pow(F.lit(2.0), age)).drop("_first")
    one_lead = leads.where(F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull()).select(
        *_LEAD_COLUMNS
    ).distinct()
    revenue = F.when(is_purchase() & F.col("amount").isNotNull(), F.col("amount").cast("double")).otherwise(
        F.lit(0.0)
    )
    click_events = weighted.select(
        "visitor_id", F.col("visit_date").alias("_t"), F.lit(0).alias("_kind"), "_a",
        F.lit(None).cast("double").alias("_rev"), *CAMPAIGN_TAGS, "visit_date",
    )
    lead_events = one_lead.select(
        "visitor_id", F.col("created_at").alias("_t"), F.lit(1).alias("_kind"), F.lit(0.0).alias("_a"),
        revenue.alias("_rev"),
    )
    # Each running total reads its input once per branch (the slice totals
    # and the rows), so both inputs are computed once.
    events = click_events.unionByName(lead_events, allowMissingColumns=True)
    events = materialized(mark_hot(events, "visitor_id", slicing.get("hot_rows", DEFAULT_HOT_ROWS)))
    prior = running_sum(events, "visitor_id", "_t", ["_kind"], {"_prior": F.col("_a")}, **slicing)
    prior = materialized(prior)
    credited = (F.col("_kind") == 1) & (F.col("_prior") > 0)
    after = running_sum(
        prior,
        "visitor_id",
        "_t",
        ["_kind"],
        {
            "_later_leads": F.when(credited, 1.0 / F.col("_prior")),
            "_later_revenue": F.when(credited, F.col("_rev") / F.col("_prior")),
        },
        reverse=True,
        **slicing,
    )
    return (
        after.where((F.col("_kind") == 0) & (F.col("_later_leads") > 0))
        .groupBy(calendar_day("visit_date").alias("visit_date"), *CAMPAIGN_TAGS)
        .agg(
            F.sum(F.col("_a") * F.col("_later_leads")).alias("credited_leads"),
            F.sum(F.col("_a") * F.col("_later_revenue")).alias("credited_revenue"),
        )
    )


def linear_attribution(paid: DataFrame, leads: DataFrame, **slicing: int) -> DataFrame:
    """Each lead and its revenue split equally over the distinct paid clicks
    that preceded it, summed per click date and tag triple.

    A click's share of a lead is one over the lead's click count, so a
    click's credit is a reverse running total of ``1 / n`` over the leads at
    or after it; see :func:`_spread_credit`.
    """
    return _spread_credit(paid, leads, None, **slicing)


# Half-life of a click's weight in time-decay credit, in days.
DECAY_HALF_LIFE_DAYS = 7.0


def time_decay_attribution(
    paid: DataFrame, leads: DataFrame, half_life_days: float = DECAY_HALF_LIFE_DAYS, **slicing: int
) -> DataFrame:
    """Each lead and its revenue spread over the distinct paid clicks of its
    visitor at or before it, with weights halving every ``half_life_days``
    of time between click and lead, summed per click date and tag triple.

    Clicks close to the lead get most of the credit while earlier clicks
    keep some; ``credited_leads`` sums to the number of leads with at least
    one such click.
    """
    return _spread_credit(paid, leads, half_life_days, **slicing)


# Position-based credit: the share of a lead for its first and for its last
# paid click; the rest is split over the clicks between.  A lead with two
# clicks splits the two shares' sum between them in the same proportion; a
# lead with one click gives it everything.
FIRST_CLICK_SHARE = 0.4
LAST_CLICK_SHARE = 0.4


def position_based_attribution(
    paid: DataFrame,
    leads: DataFrame,
    first_share: float = FIRST_CLICK_SHARE,
    last_share: float = LAST_CLICK_SHARE,
    **slicing: int,
) -> DataFrame:
    """Each lead and its revenue credited by position over the distinct paid
    clicks of its visitor at or before it, in (time, source, medium,
    campaign) order: ``first_share`` to the first, ``last_share`` to the
    last and the rest in equal parts to the clicks between, summed per click
    date and tag triple.

    No click-lead pair is formed.  A click's rank ``k`` and a lead's click
    count ``n`` come from one running count over the visitor's time-ordered
    events; the lead's first and last shares go to ranks 1 and ``n`` through
    a table keyed by (visitor, rank), and its middle shares ``m / (n - 2)``
    are a reverse running total over the leads at or after each click, with
    the lead's own last click taken back out in the same table.
    """
    from clickcredit.operators.sequences import DEFAULT_HOT_ROWS, mark_hot, running_sum
    from clickcredit.plans.storage import materialized

    middle = 1.0 - first_share - last_share
    both = first_share + last_share
    clicks = paid.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull()).select(
        *CLICK_COLUMNS
    ).distinct()
    one_lead = leads.where(F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull()).select(
        *_LEAD_COLUMNS
    ).distinct()
    revenue = F.when(is_purchase() & F.col("amount").isNotNull(), F.col("amount").cast("double")).otherwise(
        F.lit(0.0)
    )
    click_events = clicks.select(
        "visitor_id", F.col("visit_date").alias("_t"), F.lit(0).alias("_kind"), F.lit(1).cast("long").alias("_one"),
        F.lit(None).cast("double").alias("_rev"), *CAMPAIGN_TAGS, "visit_date",
    )
    lead_events = one_lead.select(
        "visitor_id", F.col("created_at").alias("_t"), F.lit(1).alias("_kind"), F.lit(0).cast("long").alias("_one"),
        revenue.alias("_rev"),
    )
    events = click_events.unionByName(lead_events, allowMissingColumns=True)
    events = materialized(mark_hot(events, "visitor_id", slicing.get("hot_rows", DEFAULT_HOT_ROWS)))
    order = ["_kind", *CAMPAIGN_TAGS]
    # At a click: its rank k among the visitor's clicks; at a lead: n.
    ranked = materialized(running_sum(events, "visitor_id", "_t", order, {"_pos": F.col("_one")}, **slicing))

    n = F.col("_pos")
    first_w = F.when(n == 1, F.lit(1.0)).when(n == 2, F.lit(first_share / both)).otherwise(F.lit(first_share))
    last_w = (
        F.when(n == 1, F.lit(0.0))
        .when(n == 2, F.lit(last_share / both))
        .otherwise(F.lit(last_share) - F.lit(middle) / (n - 2))
    )
    ends = (
        ranked.where((F.col("_kind") == 1) & (n >= 1))
        .select(
            "visitor_id",
            "_rev",
            F.explode(
                F.array(
                    F.struct(F.lit(1).cast("long").alias("_k"), first_w.alias("_w")),
                    F.struct(n.alias("_k"), last_w.alias("_w")),
                )
            ).alias("_end"),
        )
        .groupBy(F.col("visitor_id").alias("_v"), F.col("_end._k").alias("_k"))
        .agg(
            F.sum("_end._w").alias("_end_leads"),
            F.sum(F.col("_end._w") * F.col("_rev")).alias("_end_revenue"),
        )
    )
    in_middle = (F.col("_kind") == 1) & (n >= 3)
    after = running_sum(
        ranked,
        "visitor_id",
        "_t",
        order,
        {
            "_later": F.when((F.col("_kind") == 1) & (n >= 1), F.lit(1).cast("long")),
            "_mid_leads": F.when(in_middle, F.lit(middle) / (n - 2)),
            "_mid_revenue": F.when(in_middle, F.lit(middle) * F.col("_rev") / (n - 2)),
        },
        reverse=True,
        **slicing,
    )
    credited = after.where((F.col("_kind") == 0) & (F.col("_later") > 0))
    joined = credited.join(ends, (credited["visitor_id"] == ends["_v"]) & (credited["_pos"] == ends["_k"]), "left")
    past_first = F.col("_pos") >= 2
    lead_credit = F.coalesce(F.col("_end_leads"), F.lit(0.0)) + F.when(past_first, F.col("_mid_leads")).otherwise(0.0)
    revenue_credit = F.coalesce(F.col("_end_revenue"), F.lit(0.0)) + F.when(
        past_first, F.col("_mid_revenue")
    ).otherwise(0.0)
    return joined.groupBy(calendar_day("visit_date").alias("visit_date"), *CAMPAIGN_TAGS).agg(
        F.sum(lead_credit).alias("credited_leads"),
        F.sum(revenue_credit).alias("credited_revenue"),
    )


def campaign_pair_overlap(paid: DataFrame) -> DataFrame:
    """Shared distinct visitors for every pair of campaigns.

    Visitors are first reduced to their set of campaigns and then to the
    number of visitors per distinct set, so pairs are expanded once per
    distinct set rather than once per visitor.  A long set, such as a
    crawler's, goes to up to ``PAIR_PARTS`` tasks, each of which expands the
    pairs of some of its campaigns.  Names may be long, so pairs are counted
    by the names' 128-bit digests and get their names at the end.
    """
    from clickcredit.operators.sequences import MAX_BROADCAST_HOT_KEYS, broadcast_if_small

    label = F.concat_ws(
        "/",
        F.coalesce(F.col("utm_source"), F.lit("")),
        F.coalesce(F.col("utm_medium"), F.lit("")),
        F.coalesce(F.col("utm_campaign"), F.lit("")),
    )
    clicks = paid.where(F.col("visitor_id").isNotNull()).select("visitor_id", label.alias("campaign"))
    clicks = clicks.withColumn("_id", F.unhex(F.md5("campaign")))
    touched = clicks.select("visitor_id", "_id").distinct()
    sizes = touched.groupBy("_id").agg(F.count(F.lit(1)).alias("visitors"))
    names = clicks.select("_id", "campaign").distinct()
    campaigns = broadcast_if_small(names.join(sizes, "_id"), MAX_BROADCAST_HOT_KEYS)
    sets = touched.groupBy("visitor_id").agg(F.array_sort(F.collect_list("_id")).alias("_set"))
    patterns = sets.groupBy("_set").agg(F.count(F.lit(1)).alias("_visitors"))
    last = F.size("_set") - 1
    parts = F.explode(F.sequence(F.lit(0), F.least(last, F.lit(PAIR_PARTS)) - 1))
    dealt = patterns.where(last > 0).select("_visitors", "_set", parts.alias("_part")).repartition("_set", "_part")
    pairs = (
        dealt.select("_visitors", "_set", F.explode(F.sequence("_part", last, F.lit(PAIR_PARTS))).alias("_i"))
        .select(
            "_visitors",
            F.col("_set")[F.col("_i")].alias("_id"),
            F.explode(F.slice("_set", F.col("_i") + 2, F.size("_set"))).alias("_other"),
        )
        .groupBy("_id", "_other")
        .agg(F.sum("_visitors").alias("shared_visitors"))
    )
    named = F.struct("campaign", "visitors")
    one, other = campaigns.select("_id", named.alias("_one")), campaigns.select(F.col("_id").alias("_other"), named.alias("_two"))
    a, b = F.least("_one", "_two"), F.greatest("_one", "_two")
    return pairs.join(one, "_id").join(other, "_other").select(
        a["campaign"].alias("campaign_a"),
        b["campaign"].alias("campaign_b"),
        "shared_visitors",
        a["visitors"].alias("visitors_a"),
        b["visitors"].alias("visitors_b"),
    )


COHORT_ORIGIN = "2023-11-20"


def visitor_cohort_retention(sessions: DataFrame, paid: DataFrame, origin: str = COHORT_ORIGIN) -> DataFrame:
    """Weekly cohorts of first paid visit and the share active in later weeks.

    Weeks are seven-day blocks from the Monday ``origin``.  Visits are reduced
    to distinct (visitor, week) rows before the cohort join.
    """
    def week_no(c):
        return F.floor(F.datediff(F.to_date(c), F.lit(origin).cast("date")) / 7).cast("int")

    cohorts = (
        paid.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
        .groupBy("visitor_id")
        .agg(F.min("visit_date").alias("_first"))
        .select("visitor_id", week_no(F.col("_first")).alias("_cohort"))
    )
    active = (
        sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
        .select("visitor_id", week_no(F.col("visit_date")).alias("_week"))
        .distinct()
    )
    sizes = cohorts.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (
        active.join(cohorts, "visitor_id")
        .withColumn("week_offset", F.col("_week") - F.col("_cohort"))
        .where(F.col("week_offset") >= 0)
        .groupBy("_cohort", "week_offset")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return counts.join(sizes, "_cohort").select(
        F.date_add(F.lit(origin).cast("date"), F.col("_cohort") * 7).alias("cohort_start"),
        F.col("week_offset").cast("int").alias("week_offset"),
        "cohort_size",
        "active",
        (F.col("active") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def shapley_attribution(paid: DataFrame, leads: DataFrame) -> DataFrame:
    """Conversions credited to utm sources by Shapley values.

    A visitor's touched sources are their timed paid clicks up to their first
    lead at or after their first click (all clicks when they never convert);
    a null source is the empty name.  With the coalition value "conversions
    of visitors whose touched set lies within the coalition", the game is a
    sum of unanimity games, whose Shapley value gives every source of a
    converting set S the share 1/|S|.  That closed form needs only distinct
    (visitor, source) rows and per-visitor counts: no subset enumeration.
    A source was touched by the first lead exactly when its first click was,
    so clicks are reduced to that one before they meet the leads.
    """
    first_clicks = paid.groupBy("visitor_id", _source_name()).agg(F.min("visit_date").alias("visit_date"))
    per_visitor_source = touches(first_clicks, leads)
    set_size = Window.partitionBy("visitor_id")
    credited = per_visitor_source.withColumn("_k", F.count(F.lit(1)).over(set_size))
    return credited.groupBy(F.col("source").alias("utm_source")).agg(
        F.count(F.lit(1)).alias("visitors"),
        F.sum(F.when(F.col("converted"), 1.0 / F.col("_k")).otherwise(0.0)).alias("shapley_conversions"),
    ).withColumn(
        "share", F.col("shapley_conversions") / F.sum("shapley_conversions").over(Window.partitionBy())
    )


def _source_name() -> Column:
    return F.coalesce(F.col("utm_source"), F.lit("")).alias("source")


def touches(clicks: DataFrame, leads: DataFrame) -> DataFrame:
    """Timed clicks of known visitors up to the visitor's first lead at or
    after their first click, with whether the visitor ``converted``."""
    clicks = clicks.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
    first_click = clicks.groupBy("visitor_id").agg(F.min("visit_date").alias("_first_click"))
    lead_times = leads.where(F.col("visitor_id").isNotNull()).select(F.col("visitor_id").alias("_lead_visitor"), "created_at")
    later = (F.col("visitor_id") == F.col("_lead_visitor")) & (F.col("created_at") >= F.col("_first_click"))
    first_lead = first_click.join(lead_times, later).groupBy("_lead_visitor").agg(F.min("created_at").alias("_first_lead"))
    joined = join_dealt(clicks, first_lead, "left")
    return joined.where(F.col("_first_lead").isNull() | (F.col("visit_date") <= F.col("_first_lead"))).select(
        *clicks.columns, F.col("_first_lead").isNotNull().alias("converted")
    )


# --- first-order Markov chain over paid paths -----------------------------------

_START, _CONVERSION, _NULL = "#start", "#conversion", "#null"


def path_transitions(paid: DataFrame, leads: DataFrame, materialize: bool = True) -> DataFrame:
    """Counts of every observed step of the visitors' paid paths.

    A path is a visitor's touches (timed paid clicks up to the first lead),
    reduced to their sources with consecutive equal sources merged, preceded
    by a start state and followed by conversion or null.  Real sources are
    stored with an ``s:`` prefix so they never collide with the three special
    states.  Steps are counted with aggregates; the only per-visitor order
    work is the sliced predecessor lookup of :func:`with_previous`.
    ``materialize`` computes the touches once first, which runs a job.
    """
    from clickcredit.operators.sequences import with_previous
    from clickcredit.plans.storage import materialized

    steps = touches(paid.select(*CLICK_COLUMNS, _source_name()), leads).withColumn("state", F.concat(F.lit("s:"), F.col("source")))
    if materialize:
        # Several branches read the touches; computing them once keeps the
        # click-lead joins from running once per branch.
        steps = materialized(steps)
    tags = ["utm_source", "utm_medium", "utm_campaign"]
    seq = with_previous(steps, "visitor_id", "visit_date", tags, ["state"]).drop("_hot")
    inner = seq.where(~F.col("is_first") & (F.col("prev_state") != F.col("state"))).select(
        F.col("prev_state").alias("src"), F.col("state").alias("dst")
    )
    starts = seq.where(F.col("is_first")).select(F.lit(_START).alias("src"), F.col("state").alias("dst"))
    last = steps.groupBy("visitor_id").agg(
        F.max(
            F.struct(
                "visit_date",
                *[x for c in tags for x in (F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c))],
                "state",
                "converted",
            )
        ).alias("_last")
    )
    ends = last.select(
        F.col("_last.state").alias("src"),
        F.when(F.col("_last.converted"), F.lit(_CONVERSION)).otherwise(F.lit(_NULL)).alias("dst"),
    )
    return inner.unionByName(starts).unionByName(ends).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def _solve_removal_effects(pdf):
    """Removal effect of every source from the chain's aggregated step counts.

    With ``visits[i, j]`` the expected visits of state j from state i, a path
    reaches source s with probability ``visits[start, s] / visits[s, s]``, and
    then converts as any path from s does.  Removing s loses just these
    conversions, so one matrix inverse gives all effects.
    """
    import numpy as np
    import pandas as pd

    out_cols = ["utm_source", "removal_effect", "share", "conversions_credited"]
    if pdf.empty:
        return pd.DataFrame(columns=out_cols)
    states = sorted((set(pdf["src"]) | set(pdf["dst"])) - {_CONVERSION, _NULL}) + [_CONVERSION, _NULL]
    index = {state: i for i, state in enumerate(states)}
    steps = np.zeros((len(states), len(states)))
    steps[pdf["src"].map(index), pdf["dst"].map(index)] = pdf["n"]
    inner = len(states) - 2
    chances = steps[:inner] / steps[:inner].sum(axis=1, keepdims=True)
    visits = np.linalg.inv(np.eye(inner) - chances[:, :inner])
    converts = visits @ chances[:, index[_CONVERSION]]
    start = index[_START]
    lost = visits[start] / np.diag(visits) * converts
    sources = [i for i in range(inner) if i != start]
    effects = lost[sources] / converts[start] if converts[start] > 0 else np.zeros(len(sources))
    shares = effects / effects.sum() if effects.sum() > 0 else effects
    conversions = steps[:, index[_CONVERSION]].sum()
    return pd.DataFrame(
        {
            "utm_source": [states[i][2:] for i in sources],
            "removal_effect": effects,
            "share": shares,
            "conversions_credited": shares * conversions,
        }
    )


def markov_attribution(paid: DataFrame, leads: DataFrame) -> DataFrame:
    """Conversions credited to utm sources by their removal effect in a
    first-order Markov chain over the visitors' paid paths.

    The chain is built from step counts aggregated across the cluster; its
    size is the number of distinct sources squared, independent of traffic,
    and it is solved exactly in one grouped pandas task.
    """
    transitions = path_transitions(paid, leads)
    schema = "utm_source string, removal_effect double, share double, conversions_credited double"
    return transitions.groupBy(F.lit(1).alias("_chain")).applyInPandas(
        lambda key, pdf: _solve_removal_effects(pdf), schema
    )


def sliding_week_visitors(paid: DataFrame, days: int = 7) -> DataFrame:
    """Distinct paid visitors and clicks per source over ``days``-day windows
    starting at every midnight.

    A visitor counts in a window on its last day there, which the gap to the
    visitor's next day tells.  So days are first reduced to the number of
    visitors for each gap, and only these few rows are fanned out to the
    ``days`` windows that contain a day.
    """
    per_day = (
        paid.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
        .groupBy(calendar_day("visit_date").alias("_day"), "utm_source", "visitor_id")
        .agg(F.count(F.lit(1)).alias("_clicks"))
    )
    following = F.lead("_day").over(Window.partitionBy("visitor_id", "utm_source").orderBy("_day"))
    gap = F.least(F.coalesce(F.date_diff(following, "_day"), F.lit(days)), F.lit(days))
    gaps = per_day.withColumn("_gap", gap).groupBy("_day", "utm_source", "_gap").agg(
        F.count(F.lit(1)).alias("_visitors"), F.sum("_clicks").alias("_clicks")
    )
    spread = gaps.withColumn("_back", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    last_day = F.col("_gap") + F.col("_back") >= days
    windows = spread.groupBy(F.date_sub("_day", F.col("_back")).alias("_start"), "utm_source").agg(
        F.sum(F.when(last_day, F.col("_visitors")).otherwise(0)).alias("visitors"), F.sum("_clicks").alias("clicks")
    )
    start = F.col("_start").cast("timestamp_ntz")
    return windows.select(
        start.alias("window_start"),
        (start + F.expr(f"INTERVAL {days} DAYS")).alias("window_end"),
        "utm_source",
        "visitors",
        "clicks",
    )
