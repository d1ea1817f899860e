"""Leads at the end of each day: the sales pipeline, and the sales reported to ad platforms."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions.predicates import is_purchase
from clickcredit.operators.clicks import recency_rank
from clickcredit.operators.sequences import running_sum
from clickcredit.plans import storage
from clickcredit.schemas import CAMPAIGN_TAGS
from clickcredit.streaming.store import StateStore

FEED_COLUMNS = ["day", "lead_id", "action", "value", "visitor_id", "click_at", *CAMPAIGN_TAGS]
FEED_SCHEMA = (
    "day date, lead_id string, action string, value long, visitor_id string, click_at timestamp_ntz, "
    + ", ".join(f"{tag} string" for tag in CAMPAIGN_TAGS)
)


def day_ends(history: DataFrame, after: date | None = None) -> DataFrame:
    """The version in which each lead ended each ``day`` on which it changed.

    ``history`` has every version with its validity.  With ``after``, all
    versions up to that day count as made on the next one.
    """

    def day(time: str) -> Column:
        made = F.to_date(time)
        return made if after is None else F.greatest(made, F.date_add(F.lit(after), 1))

    last = F.col("valid_to").isNull() | (day("valid_to") > day("valid_from"))
    return history.where(last).withColumn("day", day("valid_from"))


def lead_pipeline_by_day(history: DataFrame) -> DataFrame:
    """Leads in each status at the end of each day, their value, and how many came and went.

    A lead adds a few changes to the days on which it moves.  Running sums over
    the changes of each status, of which there are at most as many as days,
    give the days between.
    """
    ends = day_ends(history).select(
        "lead_id", "day", F.struct("status_id").alias("status"), (F.col("change") == "upsert").alias("stands"), F.coalesce("amount", F.lit(0)).alias("amount")
    )
    own = Window.partitionBy("lead_id").orderBy("day")
    place = F.when(F.col("stands"), F.col("status"))
    ends = ends.select("day", place.alias("now"), F.lag(place).over(own).alias("before"), "amount", F.lag("amount").over(own).alias("old_amount"))
    moved = ~F.col("now").eqNullSafe(F.col("before"))

    def change(status: str, amount: Column, entered: Column, gone: Column) -> Column:
        return F.struct(F.col(status).alias("status"), amount.alias("amount"), entered.cast("int").alias("entered"), gone.cast("int").alias("gone"))

    no = F.lit(False)
    changes = ends.select("day", F.explode(F.array(change("now", F.col("amount"), moved, no), change("before", -F.col("old_amount"), no, moved))).alias("c"))
    changes = changes.where("c.status IS NOT NULL").groupBy("day", F.col("c.status.status_id").alias("status_id")).agg(
        F.sum("c.entered").alias("entered"), F.sum("c.gone").alias("gone"), F.sum("c.amount").alias("amount")
    )
    status = Window.partitionBy("status_id").orderBy("day")
    to_date = status.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    standing = changes.select(
        "*",
        F.sum(F.col("entered") - F.col("gone")).over(to_date).alias("leads"),
        F.sum("amount").over(to_date).alias("amount_total"),
        F.date_sub(F.lead("day").over(status), 1).alias("until"),
    )
    last_day = history.agg(F.to_date(F.max("valid_from"))).scalar()
    until = F.when(F.col("leads") > 0, F.coalesce("until", last_day)).otherwise(F.col("day"))
    days = standing.withColumn("until", until).withColumn("at", F.explode(F.sequence("day", "until")))
    first = F.col("at") == F.col("day")
    return days.where("leads > 0 OR gone > 0").select(
        F.col("at").alias("day"),
        "status_id",
        "leads",
        "amount_total",
        F.when(first, F.col("entered")).otherwise(0).alias("entered"),
        F.when(first, F.col("gone")).otherwise(0).alias("gone"),
    )


def lead_origins(leads: DataFrame, changes: DataFrame, paid: DataFrame) -> DataFrame:
    """Each lead's visitor and the visitor's last paid click up to the lead; leads without one are left out.

    A lead that only the change feed knows has the smallest visitor and creation time of its changes.

    Clicks are numbered from the latest.  As many clicks as came after a lead
    precede its own in that order, so each lead meets one click, however many
    a visitor has of both.
    """
    known = leads.select("lead_id", "visitor_id", "created_at").dropDuplicates(["lead_id"])
    new = changes.join(known.select("lead_id"), "lead_id", "left_anti").groupBy("lead_id")
    known = known.unionByName(new.agg(F.min("visitor_id").alias("visitor_id"), F.min("created_at").alias("created_at")))
    known = known.where("visitor_id IS NOT NULL AND created_at IS NOT NULL")
    clicks = paid.where("visit_date IS NOT NULL").join(known.select("visitor_id").distinct(), "visitor_id", "left_semi")
    clicks = storage.materialized(clicks)
    events = known.select("visitor_id", "lead_id", F.col("created_at").alias("at"), F.lit(1).alias("is_lead")).unionByName(
        clicks.select("visitor_id", F.col("visit_date").alias("at"), F.lit(0).alias("is_lead")), allowMissingColumns=True
    )
    # In reverse order, a lead comes before the clicks of its own moment.
    after = running_sum(events, "visitor_id", "at", ["is_lead"], {"later": 1 - F.col("is_lead")}, reverse=True)
    own = after.where("is_lead = 1").select("visitor_id", "lead_id", (F.col("later") + 1).alias("rn"))
    ranked = recency_rank(clicks).withColumnRenamed("visit_date", "click_at")
    return own.join(ranked, ["visitor_id", "rn"]).select("lead_id", "visitor_id", "click_at", *CAMPAIGN_TAGS)


def report_conversions(store: StateStore, history: DataFrame, origins: DataFrame) -> DataFrame:
    """Adds the sales won, changed or lost since the last run to the stored feed, and returns all of it.

    A sale is reported on the day at whose end the lead stands as sold.  Later
    runs start from what was reported.  What has changed since about days
    already reported is stated on the next day, so no run repeats or rewrites a
    row.
    """
    last, spark = store.last_commit(), store.spark
    batch, through = (0, None) if last is None else (last[0] + 1, date.fromisoformat(last[1]["through"]))
    sold = (F.col("change") == "upsert") & is_purchase()
    value = F.when(sold, F.coalesce("amount", F.lit(0)))
    days = day_ends(history, through).select("lead_id", "day", value.alias("value"), F.lit(False).alias("reported"))
    if through is not None:
        told = spark.read.schema(FEED_SCHEMA).parquet(*store.committed("feed")).groupBy("lead_id")
        told = told.agg(F.max_by("value", "day").alias("value")).select("lead_id", F.lit(through).alias("day"), "value", F.lit(True).alias("reported"))
        days = days.unionByName(told)
    before = F.lag("value").over(Window.partitionBy("lead_id").orderBy("day"))
    news = days.withColumn("before", before).where(~F.col("reported") & ~F.col("value").eqNullSafe(F.col("before")))
    action = F.when(F.col("before").isNull(), "add").when(F.col("value").isNull(), "withdraw").otherwise("change")
    feed = news.withColumn("action", action).join(origins, "lead_id").select(*FEED_COLUMNS)
    latest = history.agg(F.max(F.to_date("valid_from"))).first()[0]
    if latest is not None:
        path = store.write(batch, "feed", feed.repartitionByRange("day").sortWithinPartitions("day", "lead_id"))
        # Only a day that brought news moves the feed on.
        newest = spark.read.schema(FEED_SCHEMA).parquet(path).agg(F.max("day")).first()[0]
        store.commit(batch, {"feed": path, "through": max(d for d in (latest, newest, through) if d).isoformat()})
    folders = store.committed("feed")
    if not folders:
        return spark.createDataFrame([], FEED_SCHEMA)
    storage.publish_view(spark, "conversion_upload_feed", store.root, folders, FEED_COLUMNS)
    return spark.read.schema(FEED_SCHEMA).parquet(*folders)
