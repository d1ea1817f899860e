"""The two last-paid-click attribution rules.

*Visitor attribution* credits each paid visitor to their last paid click
overall and attaches the first lead made at or after it; a lead made before a
later click is lost.  *Lead attribution* credits each converting visitor to
the last paid click that still precedes one of their leads.

Both are computed by reducing before joining: the naive plan joins every
click with every later lead and ranks the pairs, which is quadratic for a busy
visitor.  Here each side is first reduced to one row per visitor with map-side
combined aggregates, so the joins stay linear in the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.ordering import Asc, Desc, first_by_order
from clickcredit.operators.clicks import LEAD_ORDER, RECENCY_ORDER, latest_paid_session
from clickcredit.plans.storage import materialized
from clickcredit.schemas import ATTRIBUTED_COLUMNS, CLICK_COLUMNS, LEAD_COLUMNS

EARLIEST_ORDER = (
    Asc("visit_date"),
    Asc("utm_source"),
    Asc("utm_medium"),
    Asc("utm_campaign"),
)

#: Visitors up to which a table with one row for each of them is broadcast (a few megabytes).
MAX_BROADCAST_VISITORS = 100_000
#: Parts over which the clicks of a very active visitor are dealt.
CLICK_PARTS = 32


def _lead_side(leads: DataFrame) -> DataFrame:
    return leads.where(F.col("visitor_id").isNotNull()).select(
        F.col("visitor_id").alias("_lead_visitor"), *LEAD_COLUMNS
    )


def attach_first_lead(clicks: DataFrame, leads: DataFrame, how: str = "left") -> DataFrame:
    """Joins each click (one per visitor) to its first lead at or after it.

    ``how="left"`` keeps clicks without an eligible lead with null lead
    columns; ``"inner"`` drops them.
    """
    lead_side = _lead_side(leads)
    cond = (clicks["visitor_id"] == lead_side["_lead_visitor"]) & (
        lead_side["created_at"] >= clicks["visit_date"]
    )
    matched = clicks.join(lead_side, cond, how).select(*CLICK_COLUMNS, *LEAD_COLUMNS)
    return first_by_order(matched, CLICK_COLUMNS, LEAD_ORDER, LEAD_COLUMNS).select(
        *ATTRIBUTED_COLUMNS
    )


def attribute_visitors(paid: DataFrame, leads: DataFrame) -> DataFrame:
    """Visitor attribution: the last paid click with one lead at or after it.

    One row per visitor, the null visitor group included as one row whose
    lead columns are null.
    """
    return attach_first_lead(latest_paid_session(paid), leads, "left")


def first_click_attribution(paid: DataFrame, leads: DataFrame) -> DataFrame:
    """As :func:`attribute_visitors`, crediting the visitor's first paid click.

    A null click time counts as the latest, so it is chosen only when all of
    the visitor's clicks lack a time.
    """
    first = first_by_order(paid, "visitor_id", EARLIEST_ORDER, CLICK_COLUMNS).select(*CLICK_COLUMNS)
    return attach_first_lead(first, leads, "left")


def busiest_visitors(clicks: DataFrame) -> list[str]:
    """Visitors that may own a thousandth of all clicks or more: at most 1,000, found by a sketch in one pass."""
    found = clicks.agg(F.expr("approx_top_k(visitor_id, 1000, 10000)").alias("top"), F.count("visitor_id").alias("clicks")).first()
    return [x["item"] for x in found.top if x["item"] is not None and x["count"] * 1000 >= found.clicks]


def join_dealt(clicks: DataFrame, per_visitor: DataFrame, how: str = "inner", also: Column | None = None) -> DataFrame:
    """Joins clicks with a table that has few rows for each ``_lead_visitor``, where the condition ``also`` holds.

    The table is computed and counted first, which runs a job.  A short one is
    broadcast, so the clicks stay where they are.  Otherwise both sides are
    shuffled, and the clicks of the busiest visitors are dealt over
    ``CLICK_PARTS`` parts, named by the new column ``_part``, so a crawler's
    clicks are joined by as many tasks.  All other visitors have one part.
    """
    per_visitor = materialized(per_visitor)
    same, part, parts = F.col("visitor_id") == F.col("_lead_visitor"), F.lit(0), F.array(F.lit(0))
    same = same if also is None else same & also
    if per_visitor.count() <= MAX_BROADCAST_VISITORS:
        return clicks.withColumn("_part", part).join(F.broadcast(per_visitor), same, how)
    busiest = busiest_visitors(clicks)
    if busiest:
        part = F.when(F.col("visitor_id").isin(busiest), F.pmod(F.xxhash64(*clicks.columns), F.lit(CLICK_PARTS)).cast("int")).otherwise(0)
        parts = F.when(F.col("_lead_visitor").isin(busiest), F.sequence(F.lit(0), F.lit(CLICK_PARTS - 1))).otherwise(parts)
    per_visitor = per_visitor.withColumn("_lead_part", F.explode(parts))
    return clicks.withColumn("_part", part).join(per_visitor, same & (F.col("_part") == F.col("_lead_part")), how)


def visits_with_leads(visits: DataFrame, leads: DataFrame) -> DataFrame:
    """The visits of those visitors that have a lead, computed once, which runs a job."""
    visitors = leads.where(F.col("visitor_id").isNotNull()).select(F.col("visitor_id").alias("_lead_visitor")).distinct()
    return materialized(join_dealt(visits, visitors, "left_semi").drop("_part"))


def attribute_leads(paid: DataFrame, leads: DataFrame) -> DataFrame:
    """Lead attribution: per converting visitor, the last paid click that has
    a lead at or after it, with that click's first lead.

    A click has a later lead exactly when it is no later than the visitor's
    latest lead, so the clicks are filtered against one ``max(created_at)``
    per visitor, reduced to the latest surviving click, and only then joined
    to the leads.  No look-back limit applies.  Where :func:`join_dealt` deals
    out a crawler's clicks, each part is reduced to one click before they meet.
    """
    lead_side = _lead_side(leads).where(F.col("created_at").isNotNull())
    last_lead = lead_side.groupBy("_lead_visitor").agg(F.max("created_at").alias("_last_lead_at"))
    eligible = paid.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
    eligible = join_dealt(eligible.select(*CLICK_COLUMNS), last_lead).where(F.col("visit_date") <= F.col("_last_lead_at"))
    per_part = first_by_order(eligible, ["visitor_id", "_part"], RECENCY_ORDER, CLICK_COLUMNS)
    winner = first_by_order(per_part, "visitor_id", RECENCY_ORDER, CLICK_COLUMNS).select(*CLICK_COLUMNS)
    return attach_first_lead(winner, leads, "inner")
