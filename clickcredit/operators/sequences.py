"""Per-visitor sequences without one task per visitor.

Sessionisation and path analysis look at each visit's predecessor in the
visitor's time order.  A plain window partitioned by visitor would put a
crawler that owns a large share of all visits into a single task.  Visitors
with more than ``hot_rows`` rows are therefore cut into time slices: windows
run per (visitor, slice), and the only cross-slice facts needed - the last
row of the previous slice and running counts - come from aggregates with one
row per hot visitor-slice.  Every other visitor stays one window partition.
The hot visitors are found with one per-visitor count (combined map-side);
their number is at most rows / ``hot_rows``, and their list is broadcast
after a check of its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions.ordering import epoch_micros

DEFAULT_SLICE_SECONDS = 3600
DEFAULT_HOT_ROWS = 100_000


# Row counts up to which a small side table is broadcast to every task (a
# few megabytes); a longer one is joined with a shuffle instead.
MAX_BROADCAST_HOT_KEYS = 100_000
MAX_BROADCAST_SLICE_ROWS = 200_000

# Parts over which a key's rows are dealt when the hot keys are too many to broadcast.
HOT_KEY_PARTS = 32


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` computed once and counted (a job), marked for broadcast when it
    holds at most ``max_rows`` rows; a join with it then moves none of the
    other side's rows.  Larger tables are left to a shuffle join."""
    from clickcredit.plans.storage import materialized

    df = materialized(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def mark_hot(
    df: DataFrame, key: str, hot_rows: int = DEFAULT_HOT_ROWS, max_broadcast_keys: int = MAX_BROADCAST_HOT_KEYS
) -> DataFrame:
    """Adds ``_hot``: whether the row's ``key`` (null included) has more than
    ``hot_rows`` rows.

    The per-key count is combined map-side.  The hot keys are computed once
    (a job) and counted; their list is broadcast when it holds at most
    ``max_broadcast_keys`` keys, so marking the rows moves none of them.  For
    a longer list, the rows of each key are dealt over ``HOT_KEY_PARTS`` parts
    before the shuffle.
    """
    from clickcredit.plans.storage import materialized

    if "_hot" in df.columns:
        return df
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    hot = materialized(counts.where(F.col("_n") > hot_rows).select(F.col(key).alias("_hot_key"), F.lit(True).alias("_hot")))
    same = F.col(key).eqNullSafe(F.col("_hot_key"))
    if hot.count() <= max_broadcast_keys:
        marked = df.join(F.broadcast(hot), same, "left")
    else:
        dealt = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(HOT_KEY_PARTS)))
        hot = hot.withColumn("_hot_part", F.explode(F.sequence(F.lit(0), F.lit(HOT_KEY_PARTS - 1))))
        marked = dealt.join(hot, same & (F.col("_part") == F.col("_hot_part")), "left")
    marked = marked.drop("_hot_key", "_part", "_hot_part")
    return marked.withColumn("_hot", F.coalesce(F.col("_hot"), F.lit(False)))


def sliced(df: DataFrame, ts: str, slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Adds the time slice of each row.  Rows that have ``_slice`` keep it, and with it their place in the cluster."""
    if "_slice" in df.columns:
        return df
    slice_no = F.floor(epoch_micros(F.col(ts)) / (slice_seconds * 1_000_000)).cast("long")
    return df.withColumn("_slice", F.when(F.col("_hot"), slice_no).otherwise(F.lit(0).cast("long")))


def _order(ts: str, tiebreak: list[str]) -> list[Column]:
    return [F.col(ts).asc()] + [F.col(c).asc_nulls_last() for c in tiebreak]


def _slice_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left-joins the per-slice table (one row per hot key-slice) onto the rows."""
    right = broadcast_if_small(right, MAX_BROADCAST_SLICE_ROWS)
    cond = left[key].eqNullSafe(right["_k"]) & (left["_slice"] == right["_s"])
    return left.join(right, cond, "left").drop("_k", "_s")


def with_previous(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: list[str],
    values: list[str],
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Adds ``prev_<v>`` for every column in ``values``: the value of the
    previous row of the same ``key`` in (``ts``, ``tiebreak``) order, null for
    the first row.  Adds ``is_first`` for the key's first row.  ``ts`` must be
    non-null; ``values`` should be determined by the order keys, as tied rows
    come in no particular order.
    """
    cut = sliced(mark_hot(df, key, hot_rows), ts, slice_seconds)
    # _hot depends on the key only; as a partition column it lets filters on
    # it move below the window.
    in_slice = Window.partitionBy(key, "_hot", "_slice").orderBy(*_order(ts, tiebreak))
    local = cut.withColumn("_pos", F.row_number().over(in_slice))
    for v in values:
        local = local.withColumn(f"prev_{v}", F.lag(v).over(in_slice))
    last = F.max(
        F.struct(
            F.col(ts).alias("_t"),
            *[x for c in tiebreak for x in (F.col(c).isNull().alias(f"_{c}_null"), F.col(c).alias(f"_{c}"))],
            *[F.col(v).alias(f"_v_{v}") for v in values],
        )
    )
    slices = cut.where(F.col("_hot")).groupBy(F.col(key).alias("_k"), F.col("_slice").alias("_s")).agg(last.alias("_last"))
    across = Window.partitionBy("_k").orderBy("_s")
    slices = slices.select(
        "_k",
        "_s",
        F.row_number().over(across).alias("_slice_no"),
        *[F.lag(F.col("_last")[f"_v_{v}"]).over(across).alias(f"_carry_{v}") for v in values],
    )
    joined = _slice_join(local, slices, key)
    carry = (F.col("_pos") == 1) & F.col("_hot")
    for v in values:
        joined = joined.withColumn(f"prev_{v}", F.when(carry, F.col(f"_carry_{v}")).otherwise(F.col(f"prev_{v}")))
    joined = joined.withColumn(
        "is_first", (F.col("_pos") == 1) & (~F.col("_hot") | (F.col("_slice_no") == 1))
    )
    added = [] if "_slice" in df.columns else ["_slice"]
    return joined.drop(*added, "_pos", "_slice_no", *[f"_carry_{v}" for v in values])


def running_sum(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: list[str],
    sums: dict[str, Column],
    reverse: bool = False,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Adds one column per entry of ``sums``: the running total of that
    numeric expression over the rows of the same ``key`` up to and including
    this one, in (``ts``, ``tiebreak``) order, or in the exact reverse of
    that order when ``reverse`` is set.  Null terms count as zero; rows tied
    on every order column get totals in no particular order among them.

    Each slice sums locally; a hot key's slice adds the totals of the key's
    earlier slices (later ones when ``reverse``), from the per-slice table.
    """
    cut = sliced(mark_hot(df, key, hot_rows), ts, slice_seconds)
    order = _order(ts, tiebreak)
    if reverse:
        order = [F.col(ts).desc()] + [F.col(c).desc_nulls_first() for c in tiebreak]
    in_slice = Window.partitionBy(key, "_hot", "_slice").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    terms = {name: F.coalesce(expr, F.lit(0)) for name, expr in sums.items()}
    local = cut.withColumns({f"_local_{name}": F.sum(t).over(in_slice) for name, t in terms.items()})
    per_slice = cut.where(F.col("_hot")).groupBy(F.col(key).alias("_k"), F.col("_slice").alias("_s")).agg(
        *[F.sum(t).alias(f"_n_{name}") for name, t in terms.items()]
    )
    slice_order = F.col("_s").desc() if reverse else F.col("_s").asc()
    earlier = Window.partitionBy("_k").orderBy(slice_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        "_k", "_s", *[F.sum(f"_n_{name}").over(earlier).alias(f"_offset_{name}") for name in terms]
    )
    joined = _slice_join(local, offsets, key)
    totals = {
        name: F.col(f"_local_{name}") + F.coalesce(F.col(f"_offset_{name}"), F.lit(0)) for name in terms
    }
    added = [] if "_slice" in df.columns else ["_slice"]
    return joined.withColumns(totals).drop(
        *added, *[f"_local_{name}" for name in terms], *[f"_offset_{name}" for name in terms]
    )


def running_count(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: list[str],
    flag: str,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Adds ``run_<flag>``: the number of rows with a true ``flag`` up to and
    including this one within ``key``, in (``ts``, ``tiebreak``) order."""
    return running_sum(
        df, key, ts, tiebreak, {f"run_{flag}": F.col(flag).cast("long")}, False, slice_seconds, hot_rows
    )


def sessionize(
    visits: DataFrame,
    gap_seconds: int = 1800,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Splits each visitor's visits into browsing sessions at gaps longer than
    ``gap_seconds``.

    One row per session: visitor_id, session_start, session_end, visits, and
    the source, medium and campaign of its first visit (ties at the first time
    go to the smallest tags, nulls last).  Repeated rows count as visits.
    """
    tags = ["source", "medium", "campaign"]
    timed = visits.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull()).select(
        "visitor_id", "visit_date", *tags
    )
    # Dealt out once: the count and all windows find a slice's visits together.
    timed = sliced(mark_hot(timed, "visitor_id", hot_rows), "visit_date", slice_seconds)
    place = ["visitor_id", "_hot", "_slice"]
    # Equal visits become one row with a count, as tied rows have no fixed order.
    timed = timed.repartition(*place).groupBy(*place, "visit_date", *tags).agg(F.count(F.lit(1)).alias("copies"))
    with_prev = with_previous(timed, "visitor_id", "visit_date", tags, ["visit_date"], slice_seconds, hot_rows)
    gap_us = epoch_micros(F.col("visit_date")) - epoch_micros(F.col("prev_visit_date"))
    flagged = with_prev.withColumn(
        "starts", F.col("prev_visit_date").isNull() | (gap_us > gap_seconds * 1_000_000)
    )
    numbered = running_count(flagged, "visitor_id", "visit_date", tags, "starts", slice_seconds, hot_rows)
    first = F.min(
        F.struct(
            F.col("visit_date").alias("t"),
            *[x for c in tags for x in (F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c))],
        )
    )
    return numbered.groupBy("visitor_id", "run_starts").agg(
        F.min("visit_date").alias("session_start"),
        F.max("visit_date").alias("session_end"),
        F.sum("copies").alias("visits"),
        first.alias("_first"),
    ).select(
        "visitor_id",
        "session_start",
        "session_end",
        "visits",
        *[F.col("_first")[c].alias(c) for c in tags],
    )
