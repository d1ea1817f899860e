"""Spend that the campaign reports do not show: feed overlap, spend without
attributed visitors, and the daily gap between spend and reported cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.calendar import calendar_day
from clickcredit.operators.spend import SPEND_KEY, daily_spend
from clickcredit.schemas import CAMPAIGN_TAGS


def spend_feed_overlap(ya_ads: DataFrame, vk_ads: DataFrame) -> DataFrame:
    """Campaign-days that both feeds report, with each feed's total."""
    ya = daily_spend(ya_ads).withColumnRenamed("total_cost", "ya_cost")
    vk = daily_spend(vk_ads).withColumnRenamed("total_cost", "vk_cost")
    return ya.join(vk, SPEND_KEY, "inner").select(*SPEND_KEY, "ya_cost", "vk_cost")


def orphan_spend(spend_by_feed: DataFrame, funnel: DataFrame) -> DataFrame:
    """Feed spend rows whose campaign-day has no attributed visitor.

    An anti join with plain equality: rows with a null key never match and
    are therefore all orphans.
    """
    keys = funnel.select(
        F.col("visit_date").alias("_d"), *[F.col(c).alias(f"_{c}") for c in CAMPAIGN_TAGS]
    )
    cond = spend_by_feed["campaign_date"] == keys["_d"]
    for c in CAMPAIGN_TAGS:
        cond = cond & (spend_by_feed[c] == keys[f"_{c}"])
    return spend_by_feed.join(keys, cond, "left_anti")


def spend_reconciliation(feeds: dict[str, DataFrame], daily: DataFrame) -> DataFrame:
    """Per day: all spend of both feeds, the cost the reports attribute, and
    the gap between them."""
    spend = None
    for feed in feeds.values():
        part = feed.select(calendar_day("campaign_date").alias("day"), "daily_spent")
        spend = part if spend is None else spend.unionByName(part)
    total = spend.where(F.col("day").isNotNull()).groupBy("day").agg(F.sum("daily_spent").alias("_spend"))
    reported = (
        daily.where(F.col("visit_date").isNotNull())
        .groupBy(F.col("visit_date").alias("day"))
        .agg(F.sum("total_cost").alias("_reported"))
    )
    joined = total.join(reported, "day", "full")
    total_spend = F.coalesce(F.col("_spend"), F.lit(0)).cast("long")
    reported_cost = F.coalesce(F.col("_reported"), F.lit(0)).cast("long")
    return joined.select(
        "day",
        total_spend.alias("total_spend"),
        reported_cost.alias("reported_cost"),
        (total_spend - reported_cost).alias("gap"),
    )
