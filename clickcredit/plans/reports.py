"""The attribution reports.

``campaign_daily`` is the shared base of the campaign-day reports: the funnel
of visitor attribution joined to the stacked spend of both feeds.  Reports
take it as an argument so that a caller producing several of them (see
``jobs.dashboard_refresh``) builds it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions.calendar import (
    day_label,
    month_label,
    week_label,
    year_label,
)
from clickcredit.functions.metrics import (
    cost_per_lead,
    cost_per_purchase,
    cost_per_visitor,
    lead_conversion,
    purchase_conversion,
    return_on_spend,
)
from clickcredit.operators.attribution import attribute_leads, attribute_visitors
from clickcredit.operators.clicks import paid_sessions
from clickcredit.operators.funnel import campaign_funnel, period_funnel
from clickcredit.operators.spend import attach_spend, combined_spend
from clickcredit.schemas import ATTRIBUTED_COLUMNS, CAMPAIGN_DAILY_COLUMNS, CAMPAIGN_TAGS


def lead_report_order() -> list:
    """Largest attributed leads first; ascending keys put nulls last."""
    return [
        F.col("amount").desc_nulls_last(),
        F.col("visit_date").asc_nulls_last(),
        F.col("utm_source").asc_nulls_last(),
        F.col("utm_medium").asc_nulls_last(),
        F.col("utm_campaign").asc_nulls_last(),
        F.col("visitor_id").asc_nulls_last(),
    ]


def campaign_report_order() -> list:
    """Campaign-days by revenue."""
    return [
        F.col("revenue").desc_nulls_last(),
        F.col("visit_date").asc_nulls_last(),
        F.col("visitors_count").desc_nulls_last(),
        F.col("utm_source").asc_nulls_last(),
        F.col("utm_medium").asc_nulls_last(),
        F.col("utm_campaign").asc_nulls_last(),
        F.col("total_cost").asc_nulls_last(),
    ]


FUNNEL_RATE_COLUMNS = [
    "visitors_count",
    "leads_count",
    "purchases_count",
    "convertion_to_lead",
    "convertion_to_purch",
]


def top_attributed_leads(sessions: DataFrame, leads: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest leads under lead attribution, purchased or not.

    Sort plus limit plans as a per-partition top-k and one small merge.
    """
    attributed = attribute_leads(paid_sessions(sessions), leads)
    return attributed.orderBy(*lead_report_order()).limit(n).select(*ATTRIBUTED_COLUMNS)


def campaign_daily(sessions: DataFrame, leads: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Every campaign-day's funnel, revenue and cost under visitor attribution.

    A campaign-day covered by two feeds appears twice, once per feed's cost;
    without spend it appears once with a null cost.
    """
    funnel = campaign_funnel(attribute_visitors(paid_sessions(sessions), leads))
    return attach_spend(funnel, combined_spend(feeds))


def top_campaign_days(daily: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` campaign-days with the most revenue."""
    return daily.orderBy(*campaign_report_order()).limit(n).select(*CAMPAIGN_DAILY_COLUMNS)


def weekly_funnel(daily: DataFrame) -> DataFrame:
    """Counts and conversion rates per week label and source.

    Week labels carry no year, so equal labels of different years merge.
    """
    out = period_funnel(daily, week_label("visit_date").alias("weeks"))
    return out.select("utm_source", "weeks", *FUNNEL_RATE_COLUMNS).orderBy(
        F.col("weeks").asc_nulls_last(),
        F.col("visitors_count").desc_nulls_last(),
        F.col("utm_source").asc_nulls_last(),
    )


def day_of_month_funnel(daily: DataFrame) -> DataFrame:
    """Counts and conversion rates per day-of-month label and source.

    Equal days of different months merge (1 December with 1 January).
    """
    out = period_funnel(daily, day_label("visit_date").alias("by_days"))
    return out.select("utm_source", "by_days", *FUNNEL_RATE_COLUMNS).orderBy(
        F.col("by_days").asc_nulls_last(),
        F.col("visitors_count").desc_nulls_last(),
        F.col("utm_source").asc_nulls_last(),
    )


def monthly_funnel(daily: DataFrame) -> DataFrame:
    """Counts and conversion rates per calendar month and source."""
    out = period_funnel(
        daily, year_label("visit_date").alias("years"), month_label("visit_date").alias("months")
    )
    return out.select("years", "months", "utm_source", *FUNNEL_RATE_COLUMNS).orderBy(
        F.col("years").asc_nulls_last(),
        F.col("months").asc_nulls_last(),
        F.col("visitors_count").desc_nulls_last(),
        F.col("utm_source").asc_nulls_last(),
    )


def unit_economics(daily: DataFrame, integer_division: bool = False) -> DataFrame:
    """Every campaign-day with calendar labels, unit costs and return on spend.

    ``integer_division`` truncates the three unit costs to whole numbers, as
    integer-typed spend columns would; return on spend always divides
    exactly.
    """
    out = daily.select(
        *CAMPAIGN_DAILY_COLUMNS,
        year_label("visit_date").alias("years"),
        month_label("visit_date").alias("months"),
        week_label("visit_date").alias("weeks"),
        cost_per_visitor(integer_division=integer_division).alias("cpu"),
        cost_per_lead(integer_division=integer_division).alias("cpl"),
        cost_per_purchase(integer_division=integer_division).alias("cppu"),
        return_on_spend().alias("roi"),
    )
    return out.orderBy(*campaign_report_order())


def conversion_rates(funnel: DataFrame) -> DataFrame:
    """Both conversion percentages of every campaign-day funnel row."""
    return funnel.select(
        "visit_date",
        *CAMPAIGN_TAGS,
        lead_conversion().alias("convertion_to_lead"),
        purchase_conversion().alias("convertion_to_purch"),
    )


def unit_costs(daily: DataFrame) -> DataFrame:
    """Cost per visitor, lead and purchase of every campaign-day row."""
    return daily.select(
        "visit_date",
        *CAMPAIGN_TAGS,
        "total_cost",
        cost_per_visitor().alias("cpu"),
        cost_per_lead().alias("cpl"),
        cost_per_purchase().alias("cppu"),
    )


def campaign_roi(daily: DataFrame) -> DataFrame:
    """Return on spend of every campaign-day row."""
    return daily.select(
        "visit_date", *CAMPAIGN_TAGS, "revenue", "total_cost", return_on_spend().alias("roi")
    )


def _summary(daily: DataFrame, keys: list[str]) -> DataFrame:
    sums = daily.groupBy(*keys).agg(
        F.sum("visitors_count").alias("visitors_count"),
        F.sum("leads_count").alias("leads_count"),
        F.sum("purchases_count").alias("purchases_count"),
        F.sum("revenue").alias("revenue"),
        F.sum("total_cost").alias("total_cost"),
    )
    return sums.select(
        *keys,
        "visitors_count",
        "leads_count",
        "purchases_count",
        "revenue",
        "total_cost",
        cost_per_visitor().alias("cpu"),
        cost_per_lead().alias("cpl"),
        cost_per_purchase().alias("cppu"),
        return_on_spend().alias("roi"),
    )


def source_summary(daily: DataFrame) -> DataFrame:
    """Whole-period funnel, revenue, cost and unit economics per source."""
    return _summary(daily, ["utm_source"])


def campaign_summary(daily: DataFrame) -> DataFrame:
    """Whole-period funnel, revenue, cost and unit economics per tag triple."""
    return _summary(daily, list(CAMPAIGN_TAGS))


def campaign_payback(funnel: DataFrame, spend: DataFrame) -> DataFrame:
    """Per campaign with spend: the first day with positive spend, total cost
    and attributed revenue, and the first day from then on when the
    campaign's revenue to date covers its cost to date (payback), with the
    days it took; both null if it never does.

    Spend of both feeds and funnel revenue are each reduced to one row per
    campaign-day and merged with a full outer join, so days with spend and no
    attributed visitor count too.  The running totals are windows over one
    campaign's days, a size fixed by the calendar.  Rows with a null tag or
    date take no part.
    """
    keys = ["day", *CAMPAIGN_TAGS]
    known = F.col("day").isNotNull() & F.col("utm_source").isNotNull() & F.col("utm_medium").isNotNull() & F.col(
        "utm_campaign"
    ).isNotNull()
    cost = (
        spend.withColumnRenamed("campaign_date", "day")
        .where(known)
        .groupBy(*keys)
        .agg(F.sum("total_cost").alias("cost"))
    )
    revenue = (
        funnel.withColumnRenamed("visit_date", "day")
        .where(known)
        .groupBy(*keys)
        .agg(F.sum("revenue").alias("revenue"))
    )
    daily = cost.join(revenue, keys, "full").select(
        *keys, F.coalesce("cost", F.lit(0)).alias("cost"), F.coalesce("revenue", F.lit(0)).alias("revenue")
    )
    to_date = Window.partitionBy(*CAMPAIGN_TAGS).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*CAMPAIGN_TAGS)
    running = daily.select(
        *keys,
        "cost",
        "revenue",
        F.sum("cost").over(to_date).alias("_cost_to_date"),
        F.sum("revenue").over(to_date).alias("_revenue_to_date"),
        F.min(F.when(F.col("cost") > 0, F.col("day"))).over(whole).alias("first_spend_date"),
    )
    paid_back = (
        (F.col("day") >= F.col("first_spend_date"))
        & (F.col("_cost_to_date") > 0)
        & (F.col("_revenue_to_date") >= F.col("_cost_to_date"))
    )
    out = (
        running.where(F.col("first_spend_date").isNotNull())
        .groupBy(*CAMPAIGN_TAGS)
        .agg(
            F.first("first_spend_date").alias("first_spend_date"),
            F.sum("cost").alias("total_cost"),
            F.sum("revenue").alias("total_revenue"),
            F.min(F.when(paid_back, F.col("day"))).alias("payback_date"),
        )
    )
    return out.withColumn("payback_days", F.datediff("payback_date", "first_spend_date")).select(
        *CAMPAIGN_TAGS, "first_spend_date", "total_cost", "total_revenue", "payback_date", "payback_days"
    )
