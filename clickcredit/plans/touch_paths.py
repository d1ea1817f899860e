"""How often visitors took each path of paid sources to their first lead."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.operators.attribution import join_dealt
from clickcredit.operators.sequences import mark_hot, running_sum, sliced, with_previous
from clickcredit.plans.attribution_analysis import touches
from clickcredit.plans.storage import materialized


def touch_steps(paid: DataFrame, leads: DataFrame) -> DataFrame:
    """Each visitor's path, one row per ``step`` with its ``utm_source``.

    A path holds the sources of the visitor's timed clicks up to the first lead
    at or after the first click, by time, then by source.  Equal sources in a
    row are one step, and a null source is an empty text.
    """
    clicks = paid.select("visitor_id", "visit_date", F.coalesce("utm_source", F.lit("")).alias("utm_source"))
    clicks = mark_hot(clicks, "visitor_id").distinct()
    # With their slices, the clicks are dealt out once for both passes.
    clicks = sliced(materialized(touches(clicks, leads)), "visit_date")
    clicks = with_previous(clicks, "visitor_id", "visit_date", ["utm_source"], ["utm_source"])
    begins = F.col("is_first") | (F.col("utm_source") != F.col("prev_utm_source"))
    clicks = clicks.withColumn("_begins", begins)
    steps = running_sum(clicks, "visitor_id", "visit_date", ["utm_source"], {"step": F.col("_begins").cast("long")})
    return steps.where("_begins").select("visitor_id", "step", "utm_source", "converted")


def touch_path_frequencies(paid: DataFrame, leads: DataFrame) -> DataFrame:
    """Visitors and conversions of each distinct path, one row per path and step.

    Paths are compared by their length and two 64-bit fingerprints, each of
    which combines a hash of every step with its place.  They are built by a
    partial aggregate, so a path of any length never becomes one value, and a
    crawler's steps are never gathered.  ``path_id`` is the smallest visitor
    with the path.
    """
    steps = materialized(touch_steps(paid, leads))
    marks = [F.bit_xor(F.xxhash64(F.lit(seed), "step", "utm_source")).alias(f"_mark{seed}") for seed in (1, 2)]
    visitors = steps.groupBy("visitor_id").agg(F.count("*").alias("_length"), *marks, F.max("converted").alias("converted"))
    paths = visitors.groupBy("_length", "_mark1", "_mark2").agg(
        F.min("visitor_id").alias("_lead_visitor"),
        F.count("*").alias("visitors"),
        F.count_if("converted").alias("conversions"),
    )
    shown = join_dealt(steps.drop("converted"), paths)
    return shown.select(F.col("visitor_id").alias("path_id"), "step", "utm_source", "visitors", "conversions")
