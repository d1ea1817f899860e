"""Campaigns by their daily course, and what it costs to win a visitor and how long that takes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions.ordering import epoch_micros
from clickcredit.functions.predicates import is_paid, is_purchase
from clickcredit.plans.storage import materialized
from clickcredit.schemas import CAMPAIGN_TAGS, SESSIONS

_DAY_MICROS = 86_400_000_000


def _timed_clicks(sessions: DataFrame) -> DataFrame:
    """Distinct paid visits with a time, by ``day`` and tags."""
    clicks = sessions.where(is_paid("medium") & F.col("visit_date").isNotNull()).select(*SESSIONS.fieldNames()).distinct()
    return clicks.select(
        "visitor_id",
        "visit_date",
        F.to_date("visit_date").alias("day"),
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
    )


def _spend(feeds: dict[str, DataFrame]) -> DataFrame:
    """Spend of both feeds together per ``day`` and tags; null if no row has an amount."""
    rows = None
    for feed in feeds.values():
        part = feed.select(F.to_date("campaign_date").alias("day"), *CAMPAIGN_TAGS, "daily_spent")
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy("day", *CAMPAIGN_TAGS).agg(F.sum("daily_spent").alias("spend"))


def visitor_acquisition_cost(sessions: DataFrame, leads: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """What each visitor's paid clicks cost, and what the visitor bought since the first of them.

    All clicks of a campaign-day share its spend equally.  Clicks are counted per
    visitor and campaign-day first, so that only these counts meet the prices.
    """
    key = ["day", *CAMPAIGN_TAGS]
    counts = _timed_clicks(sessions).groupBy("visitor_id", *key).agg(F.count("*").alias("clicks"), F.min("visit_date").alias("first_click"))
    counts = materialized(counts)
    prices = counts.groupBy(*key).agg(F.sum("clicks").alias("all_clicks")).join(_spend(feeds).where("spend IS NOT NULL"), key)
    priced = counts.join(prices, key, "left")
    visitors = priced.groupBy("visitor_id").agg(
        F.sum("clicks").alias("clicks"),
        F.sum(F.when(F.col("spend").isNull(), F.col("clicks")).otherwise(0)).alias("unpriced_clicks"),
        F.coalesce(F.sum(F.col("spend") * F.col("clicks") / F.col("all_clicks")), F.lit(0.0)).alias("cost"),
        F.min("first_click").alias("first_click"),
    )
    visitors = materialized(visitors)
    won = leads.distinct().where(is_purchase()).select(F.col("visitor_id").alias("_buyer"), "created_at", "amount")
    since = (F.col("visitor_id") == F.col("_buyer")) & (F.col("created_at") >= F.col("first_click"))
    bought = visitors.select("visitor_id", "first_click").join(won, since).groupBy("visitor_id").agg(
        F.count("*").alias("purchases"), F.sum("amount").alias("revenue")
    )
    zero = F.lit(0).cast("long")
    return visitors.join(bought, "visitor_id", "left").select(
        "visitor_id", "clicks", "unpriced_clicks", "cost", F.coalesce("purchases", zero).alias("purchases"), F.coalesce("revenue", zero).alias("revenue")
    )


def _median(values: Column, n: int) -> Column:
    """Median of a sorted array of ``n`` numbers."""
    return (F.get(values, F.lit((n - 1) // 2)) + F.get(values, F.lit(n // 2))) / 2.0


def campaign_alerts(sessions: DataFrame, feeds: dict[str, DataFrame], days: int = 28, times: float = 5) -> DataFrame:
    """Days on which a campaign's paid clicks or spend differ from the ``days`` before by over ``times`` their spread.

    What is usual is the median of the days before, and the spread the median
    distance from it, but at least 1.  Days without clicks or spend count as 0,
    up to the last day that any campaign has, so a campaign that falls silent
    is found too.  A campaign has one row a day, however many clicks it has.
    """
    clicks = _timed_clicks(sessions).groupBy("day", *CAMPAIGN_TAGS).agg(F.count("*").alias("value"))
    spend = _spend(feeds).select("day", *CAMPAIGN_TAGS, F.coalesce("spend", F.lit(0)).alias("value"))
    rows = materialized(clicks.withColumn("measure", F.lit("clicks")).unionByName(spend.withColumn("measure", F.lit("spend"))))
    rows = rows.where("day IS NOT NULL").join(F.broadcast(rows.groupBy("measure").agg(F.max("day").alias("last_day"))), "measure")

    campaign = Window.partitionBy("measure", *CAMPAIGN_TAGS).orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(campaign), 1), F.col("last_day"))
    dates = rows.withColumn("until", until).withColumn("at", F.explode(F.sequence("day", "until")))
    dates = dates.select("measure", *CAMPAIGN_TAGS, F.col("at").alias("day"), F.when(F.col("at") == F.col("day"), F.col("value")).otherwise(0).alias("value"))

    past = F.sort_array(F.collect_list("value").over(campaign.rowsBetween(-days, -1)))
    judged = dates.withColumn("past", past).where(F.size("past") == days).withColumn("usual", _median(F.col("past"), days))
    distances = F.sort_array(F.transform("past", lambda x: F.abs(x - F.col("usual"))))
    judged = judged.withColumn("spread", F.greatest(_median(distances, days), F.lit(1.0)))
    return judged.where(F.abs(F.col("value") - F.col("usual")) > times * F.col("spread")).select(
        "day", *CAMPAIGN_TAGS, "measure", "value", "usual", "spread"
    )


def time_to_lead_curve(first_clicks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Share of each source's visitors that have become leads by each day after their first paid click.

    ``first_clicks`` has each visitor's first click with its lead.  A visitor who
    hasn't become a lead by the latest visit counts as long as they could be
    watched (the product-limit estimate), so recent ones don't lower the share.
    """
    end = sessions.agg(F.max("visit_date")).scalar()
    visitors = first_clicks.where("visitor_id IS NOT NULL AND visit_date IS NOT NULL").withColumn("end", end)
    converts = F.coalesce(F.col("created_at") <= F.col("end"), F.lit(False))
    watched = epoch_micros(F.when(converts, F.col("created_at")).otherwise(F.col("end"))) - epoch_micros(F.col("visit_date"))
    days = visitors.groupBy("utm_source", F.floor(watched / _DAY_MICROS).alias("day")).agg(
        F.count("*").alias("visitors"), F.count_if(converts).alias("converted")
    )
    source = Window.partitionBy("utm_source")
    later = source.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumn("at_risk", F.sum("visitors").over(later)).where("converted > 0")
    so_far = source.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.product(1 - F.col("converted") / F.col("at_risk")).over(so_far)
    return days.select("utm_source", "day", "at_risk", "converted", (1 - left).alias("share_converted"))
