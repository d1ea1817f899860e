"""Which landing pages win customers and which lose them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.predicates import is_purchase
from clickcredit.operators.attribution import visits_with_leads
from clickcredit.operators.sequences import mark_hot, running_sum
from clickcredit.plans.storage import materialized


def landing_page_conversion(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Visits, visitors, leads, purchases and revenue per landing page.

    Exact repeats of a visit count once.  A lead belongs to the page of its
    visitor's latest visit at or before it, paid or not; of pages opened at the
    same time, the smallest counts, null last.  Visits are numbered in time
    order and a lead gets the number of the last one before it, so that the
    join pairs each lead with one visit, however active the visitor is.
    Visitors without a lead take no part in this.
    """
    visits = sessions.distinct()
    known = sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
    known = visits_with_leads(known.select("visitor_id", "visit_date", "landing_page"), leads)
    page = F.min(F.struct(F.col("landing_page").isNull().alias("missing"), "landing_page"))["landing_page"]
    opened = known.groupBy("visitor_id", F.col("visit_date").alias("_t")).agg(page.alias("landing_page"))
    made = leads.dropDuplicates(["lead_id"]).where(F.col("visitor_id").isNotNull())
    made = made.select("visitor_id", F.col("created_at").alias("_t"), is_purchase().alias("_won"), "amount")
    events = opened.withColumn("_lead", F.lit(0)).unionByName(made.withColumn("_lead", F.lit(1)), allowMissingColumns=True)
    events = materialized(mark_hot(events, "visitor_id"))
    events = materialized(running_sum(events, "visitor_id", "_t", ["_lead"], {"_number": 1 - F.col("_lead")}))

    numbered = events.where("_lead = 0").select("visitor_id", "_number", "landing_page")
    credited = events.where("_lead = 1").drop("landing_page").join(numbered, ["visitor_id", "_number"])
    won = credited.groupBy(F.col("landing_page").alias("_page")).agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if("_won").alias("purchases"),
        F.sum(F.when(F.col("_won"), F.col("amount"))).alias("revenue"),
    )
    pages = visits.groupBy("landing_page").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("visitor_id").alias("visitors")
    )
    joined = pages.join(won, F.col("landing_page").eqNullSafe(F.col("_page")), "left")
    return joined.drop("_page").fillna(0, ["leads", "purchases", "revenue"])
