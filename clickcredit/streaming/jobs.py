"""Structured Streaming jobs over the input tables read as file streams.

Every job reads its tables with ``readStream`` and keeps its output in tables
below the job's folder in the shared checkpoint location.  A micro-batch takes
all files that have arrived, up to a number of bytes, so the number of batches
follows the amount of data and not the number of files.  Two patterns are used:

* a native stateful operator for spend totals, which are few: the query
  checkpoint holds progress and state;
* ``foreachBatch`` folds into the versioned state of
  :mod:`clickcredit.streaming.store` where the state grows with traffic.  A
  batch rewrites only the buckets of its own visitors, leads or days.  A
  micro-batch replayed after a failure has a batch id already committed in the
  store and is skipped, so nothing is applied twice.

Each job runs until the inputs available at start are consumed
(``availableNow``) and returns its output table; run on a schedule, the same
checkpoint makes each run continue where the previous one stopped.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcredit.functions.calendar import calendar_day, clock_hour
from clickcredit.functions.predicates import PAID_MEDIA
from clickcredit.operators.attribution import attribute_leads
from clickcredit.plans import maintenance, storage
from clickcredit.plans.reports import unit_economics
from clickcredit.schemas import AD_FEED, AD_FEEDS, ATTRIBUTED_COLUMNS, ATTRIBUTED_REPORT, LEAD_UPDATES, LEADS, SESSIONS
from clickcredit.sources.tables import read_leads
from clickcredit.streaming.state import AttributionState
from clickcredit.streaming.store import StateStore

#: Session setting for the bytes of files that a micro-batch takes of each table, and its default.
BATCH_SETTING, DEFAULT_BATCH = "spark.clickcredit.stream.batchBytes", str(4 << 30)


def stream_path(tables_dir: str, name: str) -> str:
    """A glob naming table ``name``, so that the file stream source accepts
    it whether the table is a single Parquet file or a folder of files."""
    return posixpath.join(tables_dir.rstrip("/"), f"[{name[0]}]{name[1:]}.parquet")


def read_stream(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Table ``name`` as a stream of its files.  A file larger than a batch is a batch by itself."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", spark.conf.get(BATCH_SETTING, DEFAULT_BATCH))
        .parquet(stream_path(tables_dir, name))
    )


def _run(query_df: DataFrame, root: str, **sink) -> None:
    writer = query_df.writeStream.option("checkpointLocation", posixpath.join(root, "checkpoint")).trigger(
        availableNow=True
    )
    if "foreach_batch" in sink:
        writer = writer.foreachBatch(sink["foreach_batch"])
    else:
        writer = writer.format(sink["format"]).option("path", sink["path"])
    if "mode" in sink:
        writer = writer.outputMode(sink["mode"])
    writer.start().awaitTermination()


# --- event streams ------------------------------------------------------------------

_CLICK = T.StructType([f for f in SESSIONS.fields if f.name in ("visitor_id", "visit_date")] + [
    T.StructField("utm_source", T.StringType()),
    T.StructField("utm_medium", T.StringType()),
    T.StructField("utm_campaign", T.StringType()),
])


def _clicks_stream(spark, tables_dir, late_rule: bool = False) -> DataFrame:
    s = read_stream(spark, tables_dir, "sessions", SESSIONS)
    cols = [
        F.lit("click").alias("kind"),
        F.struct(
            "visitor_id",
            "visit_date",
            F.col("source").alias("utm_source"),
            F.col("medium").alias("utm_medium"),
            F.col("campaign").alias("utm_campaign"),
        ).alias("click"),
        F.col("medium").isin(list(PAID_MEDIA)).alias("paid"),
    ]
    if late_rule:
        cols.append(F.struct(*SESSIONS.fieldNames()).alias("session"))
    return s.select(*cols)


def _leads_stream(spark, tables_dir) -> DataFrame:
    return read_stream(spark, tables_dir, "leads", LEADS).select(
        F.lit("lead").alias("kind"), F.struct(*LEADS.fieldNames()).alias("lead")
    )


def _spend_stream(spark, tables_dir) -> DataFrame:
    parts = [
        read_stream(spark, tables_dir, feed, AD_FEED).select(
            F.lit("spend").alias("kind"), F.struct(F.lit(feed).alias("feed"), *AD_FEED.fieldNames()).alias("spend")
        )
        for feed in AD_FEEDS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _union(*streams: DataFrame) -> DataFrame:
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out


def _counted(batch: DataFrame) -> DataFrame:
    """The rows of a batch that a job needs, kept for several passes: of the visits, paid clicks and those set aside in ``session``."""
    needed = (F.col("kind") != "click") | F.col("paid")
    if "session" in batch.columns:
        needed |= F.col("session").isNotNull()
    return batch.where(needed).persist()


def _batch_parts(batch: DataFrame):
    cols = set(batch.columns)
    clicks = leads = spend = None
    if "click" in cols:
        clicks = batch.where((F.col("kind") == "click") & F.col("paid")).select("click.*")
    if "lead" in cols:
        leads = batch.where(F.col("kind") == "lead").select("lead.*")
    if "spend" in cols:
        raw = batch.where(F.col("kind") == "spend").select("spend.*")
        spend = raw.groupBy(
            "feed", calendar_day("campaign_date").alias("campaign_date"), "utm_source", "utm_medium", "utm_campaign"
        ).agg(F.sum("daily_spent").alias("total_cost"))
    return clicks, leads, spend


class _StateFolder:
    """``foreachBatch`` handler folding each micro-batch into the durable
    attribution state.  ``report`` derives a table of campaign-days from the
    state, which is stored with it."""

    def __init__(self, spark, root, table, report=None, prepare=None):
        self.spark = spark
        self.store = StateStore(spark, posixpath.join(root, "state"))
        self.table = table
        self.report = report
        self.prepare = prepare

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        next_batch, state = AttributionState.last(self.store)
        if batch_id < next_batch:
            return
        batch = _counted(batch)
        try:
            extra = self.prepare(batch, batch_id, self.store) if self.prepare else {}
            state = state.folded(batch_id, *_batch_parts(batch))
            if self.report:
                extra["report"] = self.store.write(batch_id, "report", self.report(state))
            self.store.commit(batch_id, {**state.tables, **extra})
        finally:
            batch.unpersist()

    def publish(self) -> None:
        """Shows the last committed result under the job's name."""
        _, state = AttributionState.last(self.store)
        if self.report and state.tables:
            storage.publish(self.spark, self.table, state.tables["report"])
        elif state.tables.get("credited"):
            storage.publish_view(self.spark, self.table, self.store.root, list(state.tables["credited"].values()), ATTRIBUTED_COLUMNS)

    def result(self) -> DataFrame:
        _, state = AttributionState.last(self.store)
        if not self.report:
            return state.visitor_attribution()
        return self.spark.read.parquet(state.tables["report"]) if state.tables else self.report(state)


def _attribution_job(spark, tables_dir, output_base, name, streams, report=None, prepare=None) -> DataFrame:
    root = storage.job_root(spark, name, output_base, tables_dir)
    folder = _StateFolder(spark, root, name, report, prepare)
    _run(_union(*streams), root, foreach_batch=folder)
    folder.publish()
    return folder.result()


def streaming_visitor_attribution(spark: SparkSession, tables_dir: str, output_base: str | None = None) -> DataFrame:
    """Each paid visitor's last paid click and its lead, maintained as visits
    and leads stream in; late clicks and leads are folded whenever they come."""
    return _attribution_job(
        spark,
        tables_dir,
        output_base,
        "streaming_visitor_attribution",
        [_clicks_stream(spark, tables_dir), _leads_stream(spark, tables_dir)],
    )


def streaming_unit_economics(spark: SparkSession, tables_dir: str, output_base: str | None = None) -> DataFrame:
    """The unit economics report restated as visits, leads and spend stream in."""
    return _attribution_job(
        spark,
        tables_dir,
        output_base,
        "streaming_unit_economics",
        [_clicks_stream(spark, tables_dir), _leads_stream(spark, tables_dir), _spend_stream(spark, tables_dir)],
        lambda state: unit_economics(state.campaign_daily()),
    )


def late_condition(row=None, grace_days: int = 2):
    """A visit is late without a time, or when it reached the warehouse after
    midnight ending the ``grace_days``-th day after its visit day (a visit on
    1 January with two days' grace is late if loaded after 4 January 00:00).
    ``row`` is a struct column of a visit, or None for top-level columns."""

    def col(name):
        return F.col(name) if row is None else row[name]

    deadline = F.date_add(F.to_date(col("visit_date")), grace_days + 1).cast("timestamp_ntz")
    return col("visit_date").isNull() | (col("loaded_at") > deadline)


def streaming_campaign_funnel(
    spark: SparkSession, tables_dir: str, output_base: str | None = None, grace_days: int = 2
) -> DataFrame:
    """Daily campaign funnel from streamed visits and leads; visits loaded
    after their day's grace period are set aside in the table ``late_sessions``
    and do not change the funnel."""

    def split_late(batch: DataFrame, batch_id: int, store: StateStore) -> dict[str, str]:
        return {"late": store.write(batch_id, "late", batch.where("session IS NOT NULL").select("session.*"))}

    clicks = _clicks_stream(spark, tables_dir, late_rule=True)
    late = late_condition(F.col("session"), grace_days)
    split = clicks.withColumns({"paid": F.col("paid") & ~late, "session": F.when(late, F.col("session"))})
    funnel = _attribution_job(
        spark,
        tables_dir,
        output_base,
        "streaming_campaign_funnel",
        [split, _leads_stream(spark, tables_dir)],
        AttributionState.campaign_funnel,
        prepare=split_late,
    )
    root = storage.job_root(spark, "streaming_campaign_funnel", output_base, tables_dir)
    storage.save_table(spark, late_sessions(spark, tables_dir, output_base), "late_sessions", posixpath.join(root, "late_sessions"))
    return funnel


def late_sessions(spark: SparkSession, tables_dir: str, output_base: str | None = None) -> DataFrame:
    """All visit rows the streaming funnel set aside as late."""
    root = storage.job_root(spark, "streaming_campaign_funnel", output_base, tables_dir)
    paths = StateStore(spark, posixpath.join(root, "state")).committed("late")
    if not paths:
        return spark.createDataFrame([], SESSIONS)
    return spark.read.schema(SESSIONS).parquet(*paths)


# --- lead attribution: append-only facts, recomputed for affected visitors ----------


class _LeadCreditFolder:
    """Keeps lead attribution current.

    The credited click of a visitor can be any of their timed paid clicks, so
    clicks and leads are kept as facts, to which each batch adds a folder.  Rows
    delivered twice stay, as they don't change who is credited.  The result lies
    in buckets by visitor.  A batch recomputes those of its own visitors, for
    which it reads their part of the facts.
    """

    def __init__(self, spark, root, table):
        self.spark = spark
        self.store = StateStore(spark, posixpath.join(root, "state"))
        self.table = table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store, last = self.store, self.store.last_commit()
        if last is not None and last[0] >= batch_id:
            return
        batch = _counted(batch)
        try:
            clicks, leads, _ = _batch_parts(batch)
            bucket = store.bucket("visitor_id")
            clicks = clicks.where("visitor_id IS NOT NULL AND visit_date IS NOT NULL").select("*", bucket)
            leads = leads.where("visitor_id IS NOT NULL").select("*", bucket)
            record = {"credited": last[1]["credited"] if last else {}}
            new = {name: store.write_parts(batch_id, name, rows) for name, rows in (("clicks", clicks), ("leads", leads))}
            touched = sorted(set().union(*map(store.written_buckets, new.values())))
            if touched:
                facts = {
                    name: store.read_parts(name, [*store.committed(name), new[name]], schema, touched)
                    for name, schema in (("clicks", _CLICK), ("leads", LEADS))
                }
                record |= new
                credited = attribute_leads(facts["clicks"], facts["leads"]).select(*ATTRIBUTED_COLUMNS, bucket)
                record["credited"] = store.write_buckets(batch_id, "credited", credited, record["credited"], touched)
            store.commit(batch_id, record)
        finally:
            batch.unpersist()

    def publish(self) -> DataFrame:
        """Shows the last committed result as a view, and returns it."""
        last = self.store.last_commit()
        files = last[1]["credited"] if last else {}
        if files:
            storage.publish_view(self.spark, self.table, self.store.root, list(files.values()), ATTRIBUTED_COLUMNS)
        return self.store.read_buckets(files, ATTRIBUTED_REPORT)


def streaming_attributed_leads(spark: SparkSession, tables_dir: str, output_base: str | None = None) -> DataFrame:
    """Lead attribution maintained as visits and leads stream in, with no
    lateness limit."""
    name = "streaming_attributed_leads"
    root = storage.job_root(spark, name, output_base, tables_dir)
    folder = _LeadCreditFolder(spark, root, name)
    _run(_union(_clicks_stream(spark, tables_dir), _leads_stream(spark, tables_dir)), root, foreach_batch=folder)
    return folder.publish()


_VISITOR_HOURS = T.StructType(
    [
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("visitor_id", T.StringType()),
        T.StructField("visits", T.LongType()),
    ]
)
_HOURS = T.StructType([*_VISITOR_HOURS.fields[:2], T.StructField("visits", T.LongType()), T.StructField("visitors", T.LongType())])


# --- native stateful operators ------------------------------------------------------


def streaming_daily_spend(spark: SparkSession, tables_dir: str, output_base: str | None = None) -> DataFrame:
    """Running spend per feed and campaign-day, as a streaming aggregation
    whose state and progress live in the query checkpoint; each micro-batch
    writes the complete totals as a new version of the output table."""
    name = "streaming_daily_spend"
    root = storage.job_root(spark, name, output_base, tables_dir)
    store = StateStore(spark, posixpath.join(root, "state"))
    rows = _spend_stream(spark, tables_dir).select("spend.*")
    totals = rows.groupBy(
        "feed", calendar_day("campaign_date").alias("campaign_date"), "utm_source", "utm_medium", "utm_campaign"
    ).agg(F.sum("daily_spent").alias("total_cost"))

    def write(batch: DataFrame, batch_id: int) -> None:
        last = store.last_commit()
        if last is not None and last[0] >= batch_id:
            return
        path = store.write(batch_id, "totals", batch)
        store.commit(batch_id, {"totals": path})
        storage.publish(spark, name, path)

    _run(totals, root, foreach_batch=write, mode="complete")
    last = store.last_commit()
    if last is None:
        return spark.createDataFrame([], "feed string, campaign_date date, utm_source string, utm_medium string, utm_campaign string, total_cost long")
    return spark.read.parquet(last[1]["totals"])


# --- visits ---------------------------------------------------------------------------


def streaming_session_dedup(spark: SparkSession, tables_dir: str, output_base: str | None = None) -> DataFrame:
    """Appends each distinct visit row once to a stored table; a repeat is
    dropped whenever it arrives.

    Equal rows were loaded at the same time, so a batch is compared with the
    stored rows of its own loading times alone.  With visits in order of
    arrival, these are few.
    """
    root = posixpath.join(storage.job_root(spark, "streaming_session_dedup", output_base, tables_dir), "rows")
    store = StateStore(spark, posixpath.join(root, "state"))
    columns = SESSIONS.fieldNames()

    def append_new(batch: DataFrame, batch_id: int) -> None:
        last = store.last_commit()
        if last is not None and last[0] >= batch_id:
            return
        new, stored = batch.distinct(), store.committed("visits")
        if stored:
            first, latest = batch.agg(F.min("loaded_at"), F.max("loaded_at")).first()
            same_time = F.col("loaded_at").between(F.lit(first), F.lit(latest)) | F.col("loaded_at").isNull()
            known = spark.read.schema(SESSIONS).parquet(*stored).where(same_time)
            marked = known.withColumn("_known", F.lit(True)).unionByName(batch.withColumn("_known", F.lit(False)))
            new = marked.groupBy(*columns).agg(F.max("_known").alias("_known")).where("NOT _known").select(*columns)
        store.commit(batch_id, {"visits": store.write(batch_id, "visits", new)})

    _run(read_stream(spark, tables_dir, "sessions", SESSIONS), root, foreach_batch=append_new)
    stored = store.committed("visits")
    return spark.read.schema(SESSIONS).parquet(*stored) if stored else spark.createDataFrame([], SESSIONS)


def hourly_visits(spark: SparkSession, tables_dir: str, output_base: str | None = None) -> DataFrame:
    """Visits and distinct visitors per clock hour and source, from the visit
    stream; late rows still count toward their hour.

    The state is one row per hour, source and visitor.  Each micro-batch adds
    its visits to it and counts its days' hours anew.  Both tables lie in
    buckets by day, so a batch rewrites the days of its own visits alone.
    """
    name = "hourly_visits"
    root = posixpath.join(storage.job_root(spark, name, output_base, tables_dir), "sums")
    store = StateStore(spark, posixpath.join(root, "state"))
    keys = ["hour_start", "source", "visitor_id"]
    visits = read_stream(spark, tables_dir, "sessions", SESSIONS).where(F.col("visit_date").isNotNull())
    visits = visits.select(clock_hour("visit_date").alias("hour_start"), "source", "visitor_id", F.lit(1).cast("long").alias("visits"))
    day = F.to_date("hour_start").cast("string").alias("_bucket")

    def fold_batch(batch: DataFrame, batch_id: int) -> None:
        last = store.last_commit()
        if last is not None and last[0] >= batch_id:
            return
        tables = last[1] if last else {"per_visitor": {}, "hours": {}}
        touched = store.touched(batch.select(day))
        old = store.read_buckets(tables["per_visitor"], _VISITOR_HOURS, touched)
        merged = old.unionByName(batch).groupBy(*keys).agg(F.sum("visits").alias("visits")).select("*", day)
        per_visitor = store.write_buckets(batch_id, "per_visitor", merged, tables["per_visitor"], touched)
        counted = store.read_buckets(per_visitor, _VISITOR_HOURS, touched).groupBy("hour_start", "source").agg(
            F.sum("visits").alias("visits"), F.count("visitor_id").alias("visitors")
        )
        hours = store.write_buckets(batch_id, "hours", counted.select("*", day), tables["hours"], touched)
        store.commit(batch_id, {"per_visitor": per_visitor, "hours": hours})

    _run(visits, root, foreach_batch=fold_batch)
    last = store.last_commit()
    return store.read_buckets(last[1]["hours"] if last else {}, _HOURS)


# --- lead changes ----------------------------------------------------------------


def streaming_leads_upsert(spark: SparkSession, tables_dir: str, output_base: str | None = None) -> DataFrame:
    """Applies the CRM change feed to the lead table as changes stream in.

    The stored table keeps, per lead, the winning change applied so far
    (deleted leads as tombstones), so a change arriving late is compared with
    what it would have competed against and arrival order does not matter.
    """
    name = "streaming_leads_upsert"
    root = storage.job_root(spark, name, output_base, tables_dir)
    store = StateStore(spark, posixpath.join(root, "state"))
    bucket = store.bucket("lead_id")

    def exported() -> DataFrame:
        return maintenance.lead_state(read_leads(spark, tables_dir).dropDuplicates(["lead_id"]))

    def fold_batch(batch: DataFrame, batch_id: int) -> None:
        last = store.last_commit()
        if last is not None and last[0] >= batch_id:
            return
        files = last[1]["leads"] if last else store.write_buckets(batch_id, "leads", exported().select("*", bucket), {}, [])
        batch = batch.select("*", bucket)
        touched = store.touched(batch)
        current = store.read_buckets(files, maintenance.LEAD_STATE, touched)
        merged = maintenance.fold_lead_changes(current, batch.drop("_bucket")).select("*", bucket)
        store.commit(batch_id, {"leads": store.write_buckets(batch_id, "leads", merged, files, touched)})

    _run(read_stream(spark, tables_dir, "lead_updates", LEAD_UPDATES), root, foreach_batch=fold_batch)
    last = store.last_commit()
    if last is None:
        return maintenance.live_leads(exported())
    storage.publish_view(spark, name, store.root, list(last[1]["leads"].values()), LEADS.fieldNames(), "NOT _deleted")
    return maintenance.live_leads(store.read_buckets(last[1]["leads"], maintenance.LEAD_STATE))
