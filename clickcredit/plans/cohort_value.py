"""What the visitors won in a month have bought since, against what they cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions.metrics import return_on_spend
from clickcredit.functions.ordering import first_by_order
from clickcredit.functions.predicates import is_purchase
from clickcredit.operators.attribution import EARLIEST_ORDER
from clickcredit.schemas import CLICK_COLUMNS


def _month(column: str):
    return F.trunc(F.to_date(column), "month")


def acquisition_cohort_value(paid: DataFrame, leads: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Purchases and revenue of each cohort by months since its first click.

    A cohort is the visitors whose first paid click falls into one month and
    comes from one source.  There is a row for the month itself and for every
    later one with a purchase.  Cost is what both feeds spent on the source in
    the cohort's month; one without a source has none.
    """
    first = first_by_order(paid, "visitor_id", EARLIEST_ORDER, CLICK_COLUMNS)
    first = first.where("visitor_id IS NOT NULL AND visit_date IS NOT NULL").select(
        "visitor_id", "visit_date", _month("visit_date").alias("cohort_month"), "utm_source"
    )
    won = leads.distinct().where(is_purchase()).select(F.col("visitor_id").alias("_buyer"), "created_at", "amount")
    later = (F.col("visitor_id") == F.col("_buyer")) & (F.col("created_at") >= F.col("visit_date"))
    months = F.months_between(_month("created_at"), F.col("cohort_month")).cast("int")
    bought = first.join(won, later).groupBy("cohort_month", "utm_source", months.alias("month_offset")).agg(
        F.count("*").alias("purchases"), F.sum("amount").alias("revenue")
    )
    won_over = first.groupBy("cohort_month", "utm_source").agg(F.count("*").alias("visitors"))
    start = won_over.withColumn("month_offset", F.lit(0))

    cohort = Window.partitionBy("cohort_month", "utm_source")
    to_date = cohort.orderBy("month_offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = start.unionByName(bought, allowMissingColumns=True).groupBy("cohort_month", "utm_source", "month_offset").agg(
        F.max("visitors").alias("visitors"),
        F.coalesce(F.sum("purchases"), F.lit(0)).alias("purchases"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
    )
    rows = rows.withColumn("visitors", F.max("visitors").over(cohort)).withColumn("revenue_to_date", F.sum("revenue").over(to_date))

    spent = None
    for feed in feeds.values():
        part = feed.select(_month("campaign_date").alias("_month"), F.col("utm_source").alias("_source"), "daily_spent")
        spent = part if spent is None else spent.unionByName(part)
    cost = spent.groupBy("_month", "_source").agg(F.sum("daily_spent").alias("cost"))
    joined = rows.join(cost, (F.col("cohort_month") == F.col("_month")) & (F.col("utm_source") == F.col("_source")), "left")
    return joined.select(
        "cohort_month", "utm_source", "month_offset", "visitors", "purchases", "revenue", "revenue_to_date", "cost",
        return_on_spend("revenue_to_date", "cost").alias("roi"),
    )
