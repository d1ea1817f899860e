"""How later data changes what was first reported about a campaign's day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions.predicates import is_paid
from clickcredit.functions.ordering import first_by_order
from clickcredit.operators.clicks import RECENCY_ORDER
from clickcredit.schemas import CAMPAIGN_TAGS


def campaign_day_restatement(sessions: DataFrame) -> DataFrame:
    """Visitors of each campaign-day as first reported and as known today.

    A visitor belongs to the day and tags of their latest paid click.  The first
    report of a day knows the rows that had arrived by its end, today's all
    rows.  A visitor is in the first report of a day exactly if a click of that
    day had arrived and none of a later day, nor one without a time, had.  So a
    visitor needs one row for each day with clicks: the latest click of those in
    time, and when the day's first row arrived.  No visitor is repeated for
    every report.
    """
    clicks = sessions.where(is_paid("medium") & F.col("visitor_id").isNotNull()).select(
        "visitor_id",
        "visit_date",
        F.to_date("visit_date").alias("day"),
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
        F.to_date("loaded_at").alias("arrived"),
    )
    key, tags = ["visitor_id", "day"], ["visit_date", *CAMPAIGN_TAGS]
    latest = first_by_order(clicks, key, RECENCY_ORDER, tags).withColumn("report", F.lit("current"))
    in_time = first_by_order(clicks.where("arrived <= day"), key, RECENCY_ORDER, tags).withColumn("report", F.lit("first"))
    arrivals = clicks.groupBy(*key).agg(F.min("arrived").alias("arrived"))
    days = latest.unionByName(in_time).unionByName(arrivals, allowMissingColumns=True).groupBy(*key).agg(
        F.min("arrived").alias("arrived"),
        *(F.max(F.when(F.col("report") == report, F.struct(*CAMPAIGN_TAGS))).alias(report) for report in ("first", "current")),
    )
    # Later days tell whether the visitor had already moved on.
    later = Window.partitionBy("visitor_id").orderBy(F.col("day").desc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("*", F.min("arrived").over(later).alias("moved_on"), F.count("*").over(later).alias("later_days"))
    placed = days.where("day IS NOT NULL").select(
        "day",
        F.when(F.coalesce(F.col("moved_on") > F.col("day"), F.lit(True)), F.col("first")).alias("first"),
        F.when(F.col("later_days") == 0, F.col("current")).alias("current"),
    )
    # The two reports may show the visitor under different tags of the same day.
    same = F.coalesce(F.col("first").eqNullSafe(F.col("current")), F.lit(False))
    counted = placed.select(
        "day",
        F.explode(
            F.when(same, F.array(F.struct(F.col("first").alias("tags"), F.lit(True).alias("was"), F.lit(True).alias("is"))))
            .otherwise(
                F.array(
                    F.struct(F.col("first").alias("tags"), F.lit(True).alias("was"), F.lit(False).alias("is")),
                    F.struct(F.col("current").alias("tags"), F.lit(False).alias("was"), F.lit(True).alias("is")),
                )
            )
        ).alias("seen"),
    ).where("seen.tags IS NOT NULL")
    return counted.groupBy(F.col("day").alias("visit_date"), *(F.col(f"seen.tags.{tag}").alias(tag) for tag in CAMPAIGN_TAGS)).agg(
        F.count_if("seen.was").alias("first_visitors"),
        F.count_if("seen.is").alias("current_visitors"),
        F.count_if(F.col("seen.was") & ~F.col("seen.is")).alias("moved_out"),
        F.count_if(F.col("seen.is") & ~F.col("seen.was")).alias("added"),
    )
