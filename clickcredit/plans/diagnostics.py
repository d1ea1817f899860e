"""Data-quality views of the raw exports: repeats, lateness, tag spellings,
automated traffic and paid share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.calendar import calendar_day
from clickcredit.functions.ordering import epoch_micros
from clickcredit.functions.predicates import PAID_MEDIA, is_paid
from clickcredit.schemas import SESSIONS


def session_dedup(sessions: DataFrame) -> DataFrame:
    """Each distinct visit row once; nulls compare equal.

    A hash aggregate over all eight columns with map-side combining, so a
    row delivered many times is collapsed before the shuffle.
    """
    return sessions.select(*SESSIONS.fieldNames()).distinct()


def duplicate_sessions_report(sessions: DataFrame) -> DataFrame:
    """Per visit day: rows, distinct rows and exact repeats."""
    per_row = sessions.groupBy(*SESSIONS.fieldNames()).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy(calendar_day("visit_date").alias("day")).agg(
        F.sum("_n").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"),
    )


def heavy_hitter_visitors(sessions: DataFrame, n: int = 10, media=PAID_MEDIA) -> DataFrame:
    """The ``n`` visitors with the most visit rows, repeats included."""
    per_visitor = (
        sessions.where(F.col("visitor_id").isNotNull())
        .groupBy("visitor_id")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count(F.when(is_paid("medium", media), F.lit(1))).alias("paid_visits"),
            F.min("visit_date").alias("first_visit"),
            F.max("visit_date").alias("last_visit"),
        )
    )
    return per_visitor.orderBy(F.col("visits").desc(), F.col("visitor_id").asc()).limit(n)


def late_session_audit(sessions: DataFrame) -> DataFrame:
    """Per visit day: rows loaded more than a day late, rows loaded before the
    visit, and the largest delay in whole seconds."""
    delay_us = epoch_micros(F.col("loaded_at")) - epoch_micros(F.col("visit_date"))
    return (
        sessions.where(F.col("visit_date").isNotNull())
        .withColumn("_delay", delay_us)
        .groupBy(calendar_day("visit_date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_delay") > 86_400_000_000, F.lit(1))).alias("late_rows"),
            F.count(F.when(F.col("_delay") < 0, F.lit(1))).alias("early_rows"),
            F.floor(F.max("_delay") / 1_000_000).cast("long").alias("max_delay_seconds"),
        )
    )


def paid_share_by_day(sessions: DataFrame, media=PAID_MEDIA) -> DataFrame:
    """Share of visit rows from paid media per day."""
    return (
        sessions.where(F.col("visit_date").isNotNull())
        .groupBy(calendar_day("visit_date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count(F.when(is_paid("medium", media), F.lit(1))).alias("paid_visits"),
        )
        .withColumn("paid_share", F.col("paid_visits").cast("double") / F.col("visits"))
    )


def normalize_tag(c: Column) -> Column:
    """Tag spelling with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def tag_variants(sessions: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Tag spellings that differ only in case or surrounding white space.

    Values are first counted per exact spelling (one combined aggregate over
    all tables), so the per-normal-form step works on distinct spellings only.
    """
    kinds = [("source", "source", "utm_source"), ("medium", "medium", "utm_medium"), ("campaign", "campaign", "utm_campaign")]
    parts = []
    for kind, session_col, feed_col in kinds:
        parts.append(sessions.select(F.lit(kind).alias("kind"), F.col(session_col).alias("variant")))
        for feed in feeds.values():
            parts.append(feed.select(F.lit(kind).alias("kind"), F.col(feed_col).alias("variant")))
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    counted = (
        values.where(F.col("variant").isNotNull())
        .groupBy("kind", "variant")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normalized", normalize_tag(F.col("variant")))
    )
    spellings = counted.groupBy("kind", "normalized").agg(F.count(F.lit(1)).alias("_spellings"))
    return (
        counted.join(spellings.where(F.col("_spellings") >= 2), ["kind", "normalized"], "left_semi")
        .select("kind", "normalized", "variant", "rows")
    )
