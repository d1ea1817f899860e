"""Paid clicks, their recency ranking and their pairing with leads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions.ordering import Asc, Desc, epoch_micros, first_by_order
from clickcredit.functions.predicates import PAID_MEDIA, is_paid
from clickcredit.schemas import CLICK_COLUMNS, LEAD_COLUMNS

# A visitor's clicks from the most recent: null time first (it counts as the
# latest), then the tags ascending with nulls last.
RECENCY_ORDER = (
    Desc("visit_date", nulls_first=True),
    Asc("utm_source"),
    Asc("utm_medium"),
    Asc("utm_campaign"),
)

# Among a click's eligible leads: the earliest, then the smallest id, amount,
# status and reason, nulls last.
LEAD_ORDER = (
    Asc("created_at"),
    Asc("lead_id"),
    Asc("amount"),
    Asc("status_id"),
    Asc("closing_reason"),
)


def paid_sessions(sessions: DataFrame, media=PAID_MEDIA) -> DataFrame:
    """Visits from paid media, tags renamed to their utm names.

    The medium test is an exact ``IN`` list, pushed into the Parquet scan;
    repeats are kept.
    """
    return sessions.where(is_paid("medium", media)).select(
        "visitor_id",
        "visit_date",
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
    )


def _recency_columns() -> list[Column]:
    return [
        F.col("visit_date").desc_nulls_first(),
        F.col("utm_source").asc_nulls_last(),
        F.col("utm_medium").asc_nulls_last(),
        F.col("utm_campaign").asc_nulls_last(),
    ]


# Visitors with more paid clicks than this are ranked in time slices.
HOT_VISITOR_CLICKS = 100_000


def recency_rank(
    paid: DataFrame, slice_seconds: int = 3600, hot_visitor_clicks: int = HOT_VISITOR_CLICKS
) -> DataFrame:
    """Numbers each visitor's paid clicks 1, 2, ... from the most recent.

    All null visitor ids form one group.  A plain ``row_number`` window puts
    a whole visitor in one task, and a crawler visitor (or the null id) can
    own a large share of all clicks.  Visitors with more than
    ``hot_visitor_clicks`` clicks are therefore ranked in time slices of
    ``slice_seconds`` (consistent with the order, the null time being its own
    first slice): windows run per (visitor, slice), and a slice's offset is
    the number of the visitor's clicks in earlier slices, from a table with
    one row per hot visitor-slice.  Other visitors rank in one window
    partition each, as usual.

    The hot visitors are found by :func:`mark_hot` (a per-visitor count,
    combined map-side, whose list is broadcast after a check of its length);
    the offsets table holds one row per hot visitor-slice and is broadcast
    after the same check.
    """
    from clickcredit.operators.sequences import MAX_BROADCAST_SLICE_ROWS, broadcast_if_small, mark_hot

    marked = mark_hot(paid, "visitor_id", hot_visitor_clicks)
    slice_micros = slice_seconds * 1_000_000
    sliced = marked.withColumn(
        "_slice",
        F.when(~F.col("_hot"), F.lit(0))
        .when(F.col("visit_date").isNull(), F.lit(None).cast("long"))
        .otherwise(-F.floor(epoch_micros(F.col("visit_date")) / slice_micros)),
    )
    earlier = Window.partitionBy("_v").orderBy(F.col("_s").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        sliced.where(F.col("_hot"))
        .groupBy(F.col("visitor_id").alias("_v"), F.col("_slice").alias("_s"))
        .agg(F.count(F.lit(1)).alias("_size"))
        .withColumn("_offset", F.sum("_size").over(earlier))
        .where(F.col("_offset").isNotNull())
        .drop("_size")
    )
    offsets = broadcast_if_small(offsets, MAX_BROADCAST_SLICE_ROWS)
    in_slice = Window.partitionBy("visitor_id", "_slice").orderBy(*_recency_columns())
    ranked = sliced.withColumn("_local", F.row_number().over(in_slice))
    shifted = ranked.join(
        offsets,
        ranked["visitor_id"].eqNullSafe(offsets["_v"]) & ranked["_slice"].eqNullSafe(offsets["_s"]),
        "left",
    )
    return shifted.select(
        *[ranked[c] for c in CLICK_COLUMNS],
        (F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0))).cast("int").alias("rn"),
    )


def latest_paid_session(paid: DataFrame) -> DataFrame:
    """Each visitor's most recent paid click (rank 1 of :func:`recency_rank`).

    Spark keeps each task's first row per visitor before the shuffle.
    """
    return first_by_order(paid, "visitor_id", RECENCY_ORDER, CLICK_COLUMNS).select(*CLICK_COLUMNS)


def _pairs(paid: DataFrame, leads: DataFrame, how: str) -> DataFrame:
    from clickcredit.operators.attribution import join_dealt

    lead_side = leads.select(F.col("visitor_id").alias("_lead_visitor"), *LEAD_COLUMNS)
    later = F.col("created_at") >= F.col("visit_date")
    return join_dealt(paid.select(*CLICK_COLUMNS), lead_side, how, later).select(*CLICK_COLUMNS, *LEAD_COLUMNS)


def click_lead_pairs(paid: DataFrame, leads: DataFrame) -> DataFrame:
    """Every paid click with every lead of its visitor created at or after it."""
    return _pairs(paid, leads, "inner")


def click_lead_left_join(paid: DataFrame, leads: DataFrame) -> DataFrame:
    """As :func:`click_lead_pairs`, keeping clicks without a lead once."""
    return _pairs(paid, leads, "left")
