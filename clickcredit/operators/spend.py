"""Advertising spend per campaign-day and its join to the funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.calendar import calendar_day
from clickcredit.schemas import CAMPAIGN_DAILY_COLUMNS, CAMPAIGN_TAGS

SPEND_KEY = ["campaign_date", *CAMPAIGN_TAGS]


def daily_spend(feed: DataFrame) -> DataFrame:
    """Sum of ``daily_spent`` per calendar date and tags within one feed.

    Time of day is dropped, repeated export rows count each time, negative
    refunds are included and nulls are skipped (null if all are null).
    """
    return feed.groupBy(calendar_day("campaign_date").alias("campaign_date"), *CAMPAIGN_TAGS).agg(
        F.sum("daily_spent").alias("total_cost")
    )


def daily_spend_by_feed(feeds: dict[str, DataFrame]) -> DataFrame:
    """:func:`daily_spend` of every feed, tagged with the feed's name."""
    parts = [
        daily_spend(df).select(F.lit(name).alias("feed"), *SPEND_KEY, "total_cost")
        for name, df in feeds.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def combined_spend(feeds: dict[str, DataFrame]) -> DataFrame:
    """Stacks each feed's daily spend without re-summing shared keys.

    A campaign-day present in two feeds yields two rows, one per feed.
    Each feed is aggregated on its own before the union, so the union itself
    moves no data.
    """
    return daily_spend_by_feed(feeds).select(*SPEND_KEY, "total_cost")


def attach_spend(funnel: DataFrame, spend: DataFrame) -> DataFrame:
    """Left-joins campaign-day spend onto the funnel.

    Keys compare with plain equality, so a null key never matches.  A funnel
    row matching two spend rows appears twice; spend without a funnel row is
    dropped.  Both sides hold one row per campaign-day (per feed), a size
    fixed by calendar days times campaigns rather than by traffic, and the
    adaptive planner broadcasts the smaller side when its measured size is
    under the broadcast threshold and sort-merge joins otherwise.
    """
    s = spend.select(
        F.col("campaign_date").alias("_d"),
        *[F.col(c).alias(f"_{c}") for c in CAMPAIGN_TAGS],
        "total_cost",
    )
    cond = funnel["visit_date"] == s["_d"]
    for c in CAMPAIGN_TAGS:
        cond = cond & (funnel[c] == s[f"_{c}"])
    return funnel.join(s, cond, "left").select(*CAMPAIGN_DAILY_COLUMNS)
