"""Campaign-day funnel and its roll-ups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.calendar import calendar_day
from clickcredit.functions.metrics import lead_conversion, purchase_conversion
from clickcredit.functions.predicates import is_purchase
from clickcredit.schemas import CAMPAIGN_TAGS

FUNNEL_COLUMNS = [
    "visit_date",
    *CAMPAIGN_TAGS,
    "visitors_count",
    "leads_count",
    "purchases_count",
    "revenue",
]


def visitors_count() -> Column:
    """Rows with a visitor; the null visitor group adds 0."""
    return F.count("visitor_id").alias("visitors_count")


def leads_count() -> Column:
    """Rows carrying a lead."""
    return F.count("lead_id").alias("leads_count")


def purchases_count(won: Column | None = None) -> Column:
    """Rows carrying a lead that is a purchase."""
    won = is_purchase() if won is None else won
    return F.count(F.when(won, F.col("lead_id"))).alias("purchases_count")


def revenue(won: Column | None = None) -> Column:
    """Sum of purchase amounts, 0 for every other row.

    Null amounts are skipped, so the sum is 0 without purchases and null only
    when every row is a purchase without an amount.
    """
    won = is_purchase() if won is None else won
    return F.sum(F.when(won, F.col("amount")).otherwise(F.lit(0))).alias("revenue")


def campaign_funnel(attributed: DataFrame, *by: str) -> DataFrame:
    """Visitors, leads, purchases and revenue per campaign-day, and per the columns ``by`` if any.

    The day is the calendar date of the attributed click, not of the lead;
    null is a group value in every key.  The four counters are one hash
    aggregate with partial aggregation before the shuffle.
    """
    return (
        attributed.groupBy(*by, calendar_day("visit_date").alias("visit_date"), *CAMPAIGN_TAGS)
        .agg(visitors_count(), leads_count(), purchases_count(), revenue())
        .select(*FUNNEL_COLUMNS, *by)
    )


def period_funnel(daily: DataFrame, *period: Column | str) -> DataFrame:
    """Re-sums the funnel counts of campaign-day rows per period label(s) and
    source and adds both conversion rates, computed from the sums."""
    return (
        daily.groupBy(*period, "utm_source")
        .agg(
            F.sum("visitors_count").alias("visitors_count"),
            F.sum("leads_count").alias("leads_count"),
            F.sum("purchases_count").alias("purchases_count"),
        )
        .withColumn("convertion_to_lead", lead_conversion())
        .withColumn("convertion_to_purch", purchase_conversion())
    )
