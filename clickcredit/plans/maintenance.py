"""Loading, cleaning and maintaining the stored tables.

Pure ``DataFrame`` transformations come first; the job functions at the end
write their results with :mod:`clickcredit.plans.storage`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcredit.schemas import AD_FEED, LEAD_UPDATES, LEADS, SESSIONS

VISITOR_ID_PATTERN = "^[0-9a-f]{40}$"
LEAD_ID_PATTERN = "^[0-9]{9}$"


# --- validation ----------------------------------------------------------------


def session_problem() -> Column:
    """Why a visit row is unusable, or null when it is fine.

    The id must be exactly 40 lower-case hex characters; the length test
    also rejects a trailing line break, which a ``$`` anchor would accept.
    """
    vid = F.col("visitor_id")
    good_id = vid.isNotNull() & (F.length(vid) == 40) & vid.rlike(VISITOR_ID_PATTERN)
    return F.when(~good_id, F.lit("visitor_id")).when(F.col("visit_date").isNull(), F.lit("visit_date"))


def lead_problem() -> Column:
    """'lead_id' when the lead id is not exactly nine digits, else null."""
    lid = F.col("lead_id")
    good = lid.isNotNull() & (F.length(lid) == 9) & lid.rlike(LEAD_ID_PATTERN)
    return F.when(~good, F.lit("lead_id"))


def split_sessions(sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct good rows, bad rows with a ``reason``)."""
    checked = sessions.select(*SESSIONS.fieldNames(), session_problem().alias("reason"))
    good = checked.where(F.col("reason").isNull()).drop("reason").distinct()
    bad = checked.where(F.col("reason").isNotNull())
    return good, bad


def split_leads(leads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per good lead_id, malformed rows with a ``reason``)."""
    checked = leads.select(*LEADS.fieldNames(), lead_problem().alias("reason"))
    good = checked.where(F.col("reason").isNull()).drop("reason").dropDuplicates(["lead_id"])
    bad = checked.where(F.col("reason").isNotNull())
    return good, bad


def split_ad_spend(feeds: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """(rows with a spend value, rows without), both tagged by ``feed``.

    Repeats are kept: a repeated export line is spend the reports sum.
    """
    tagged = None
    for name, df in feeds.items():
        part = df.select(F.lit(name).alias("feed"), *AD_FEED.fieldNames())
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.where(F.col("daily_spent").isNotNull()), tagged.where(F.col("daily_spent").isNull())


# --- lead changes ----------------------------------------------------------------


def _change_order() -> list[Column]:
    """Latest change first; at equal times a delete, then the greatest status,
    amount and reason (nulls lowest)."""
    return [
        F.col("updated_at").desc_nulls_last(),
        (F.col("change") == "delete").desc_nulls_last(),
        F.col("status_id").desc_nulls_last(),
        F.col("amount").desc_nulls_last(),
        F.col("closing_reason").desc_nulls_last(),
    ]


def latest_change(changes: DataFrame) -> DataFrame:
    """The winning change of every lead.

    The window is per lead, and a lead changes only a handful of times, so
    no window partition grows with traffic.
    """
    w = Window.partitionBy("lead_id").orderBy(*_change_order())
    return changes.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def merge_lead_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Applies the change feed to a lead table with one row per lead_id.

    A lead's winning change applies when it is later than the stored
    ``updated_at`` or the lead is new; a delete removes the lead, an upsert
    replaces amount, reason, status and time (nulls included) and keeps
    visitor and creation time.  Applying the same changes again changes
    nothing, because an applied change is never later than the row it wrote.
    """
    win = latest_change(changes).select(
        F.col("lead_id").alias("_cid"),
        F.col("updated_at").alias("_c_updated_at"),
        F.col("change").alias("_change"),
        F.col("visitor_id").alias("_c_visitor_id"),
        F.col("created_at").alias("_c_created_at"),
        F.col("amount").alias("_c_amount"),
        F.col("closing_reason").alias("_c_closing_reason"),
        F.col("status_id").alias("_c_status_id"),
    )
    joined = current.join(win, current["lead_id"] == win["_cid"], "full")
    is_new = F.col("lead_id").isNull()
    applies = F.col("_cid").isNotNull() & (is_new | (F.col("_c_updated_at") > F.col("updated_at")))
    upsert = applies & (F.col("_change") == "upsert")
    survives = ~(applies & (F.col("_change") == "delete")) & ~(is_new & ~upsert)

    def pick(stored: str, changed: str) -> Column:
        return F.when(upsert, F.col(changed)).otherwise(F.col(stored))

    return joined.where(survives).select(
        F.when(is_new, F.col("_c_visitor_id")).otherwise(F.col("visitor_id")).alias("visitor_id"),
        F.coalesce(F.col("lead_id"), F.col("_cid")).alias("lead_id"),
        F.when(is_new, F.col("_c_created_at")).otherwise(F.col("created_at")).alias("created_at"),
        pick("amount", "_c_amount").alias("amount"),
        pick("closing_reason", "_c_closing_reason").alias("closing_reason"),
        pick("status_id", "_c_status_id").alias("status_id"),
        pick("updated_at", "_c_updated_at").alias("updated_at"),
    )


_VERSION = ["lead_id", "updated_at", "change", "amount", "closing_reason", "status_id"]


def lead_versions(leads: DataFrame) -> DataFrame:
    """The rows of a lead export as versions: upserts at their ``updated_at``."""
    return leads.distinct().withColumn("change", F.lit("upsert")).select(*_VERSION)


def stored_versions(history: DataFrame) -> DataFrame:
    """The versions that a stored :func:`lead_history` holds."""
    return history.withColumnRenamed("valid_from", "updated_at").select(*_VERSION)


def unknown_changes(changes: DataFrame, versions: DataFrame) -> DataFrame:
    """The changes that no known version states."""
    known = versions.select(F.struct(*_VERSION).alias("_known")).distinct()
    return changes.join(known, F.struct(*_VERSION).eqNullSafe(F.col("_known")), "left_anti")


def lead_history(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every lead with its validity interval.

    ``changes`` join the known ``versions``, and each closes the version
    before it.  Per lead, versions run in time order; at equal times the
    winning change comes last.
    """
    versions = versions.unionByName(changes.distinct().select(*_VERSION))
    order = [
        F.col("updated_at").asc_nulls_first(),
        (F.col("change") == "delete").asc_nulls_first(),
        F.col("status_id").asc_nulls_first(),
        F.col("amount").asc_nulls_first(),
        F.col("closing_reason").asc_nulls_first(),
    ]
    w = Window.partitionBy("lead_id").orderBy(*order)
    nxt = F.lead("updated_at").over(w)
    return versions.select(
        "lead_id",
        F.col("updated_at").alias("valid_from"),
        nxt.alias("valid_to"),
        "change",
        "amount",
        "closing_reason",
        "status_id",
        (F.lead(F.lit(1)).over(w).isNull() & (F.col("change") == "upsert")).alias("is_current"),
    )


def rows_written(spark: SparkSession, written: dict[str, DataFrame]) -> DataFrame:
    """One row per written table: its name and its row count, computed from
    the written files."""
    parts = [
        df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
        for name, df in written.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- lead changes applied in arrival order -----------------------------------------

LEAD_STATE = T.StructType(
    LEADS.fields
    + [
        T.StructField("_deleted", T.BooleanType()),
        T.StructField("_from_change", T.BooleanType()),
        T.StructField("_in_snapshot", T.BooleanType()),
    ]
)


def lead_state(leads: DataFrame) -> DataFrame:
    """Stored form of a lead snapshot (one row per lead_id) for
    :func:`fold_lead_changes`."""
    return leads.select(
        *LEADS.fieldNames(),
        F.lit(False).alias("_deleted"),
        F.lit(False).alias("_from_change"),
        F.lit(True).alias("_in_snapshot"),
    )


def _rank(deleted: Column, status: Column, amount: Column, reason: Column) -> Column:
    """Tie order of changes at equal times: a delete, then the greatest status,
    amount and reason, nulls lowest."""
    return F.struct(
        deleted,
        status.isNotNull(),
        F.coalesce(status, F.lit(0)),
        amount.isNotNull(),
        F.coalesce(amount, F.lit(0)),
        reason.isNotNull(),
        F.coalesce(reason, F.lit("")),
    )


def fold_lead_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Applies one batch of changes to the stored lead state.

    The state remembers, per lead, whether its values come from the snapshot
    or from a change, and keeps deleted leads as tombstones.  A change
    applies when it is later than the stored row, or when it ties in time
    with a stored change and wins the tie order; so folding batches in any
    arrival order ends in the state that :func:`merge_lead_changes` computes
    from the whole feed.
    """
    win = latest_change(changes).select(*[F.col(c).alias(f"_c_{c}") for c in LEAD_UPDATES.fieldNames()])
    joined = state.join(win, state["lead_id"] == win["_c_lead_id"], "full")
    missing = F.col("lead_id").isNull()
    c_delete = F.col("_c_change") == "delete"
    later = F.col("_c_updated_at") > F.col("updated_at")
    tie_win = (
        F.col("_from_change")
        & (F.col("_c_updated_at") == F.col("updated_at"))
        & (
            _rank(c_delete, F.col("_c_status_id"), F.col("_c_amount"), F.col("_c_closing_reason"))
            > _rank(F.col("_deleted"), F.col("status_id"), F.col("amount"), F.col("closing_reason"))
        )
    )
    applies = F.col("_c_lead_id").isNotNull() & (missing | later | F.coalesce(tie_win, F.lit(False)))
    keep_identity = F.coalesce(F.col("_in_snapshot"), F.lit(False))

    def pick(stored: str, changed: str) -> Column:
        return F.when(applies, F.col(changed)).otherwise(F.col(stored))

    def identity(stored: str, changed: str) -> Column:
        return F.when(applies & ~keep_identity, F.col(changed)).otherwise(F.col(stored))

    return joined.select(
        identity("visitor_id", "_c_visitor_id").alias("visitor_id"),
        F.coalesce(F.col("lead_id"), F.col("_c_lead_id")).alias("lead_id"),
        identity("created_at", "_c_created_at").alias("created_at"),
        pick("amount", "_c_amount").alias("amount"),
        pick("closing_reason", "_c_closing_reason").alias("closing_reason"),
        pick("status_id", "_c_status_id").alias("status_id"),
        pick("updated_at", "_c_updated_at").alias("updated_at"),
        F.when(applies, c_delete).otherwise(F.col("_deleted")).alias("_deleted"),
        (applies | F.coalesce(F.col("_from_change"), F.lit(False))).alias("_from_change"),
        keep_identity.alias("_in_snapshot"),
    )


def live_leads(state: DataFrame) -> DataFrame:
    """The lead table held by a lead state: every lead not deleted."""
    return state.where(~F.col("_deleted")).select(*LEADS.fieldNames())
