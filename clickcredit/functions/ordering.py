"""Picking the first row of each group under an explicit total order.

``first_by_order`` is "number the rows of each group, keep number 1", written
so that Spark plans it as a window group limit: every map task first keeps
only its own best row per group, before the shuffle.  A key holding a large
share of all rows (a crawler visitor, the null visitor) therefore reaches the
reducer as one row per map task instead of as one enormous window partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Asc:
    """Ascending key; nulls last unless ``nulls_first``."""

    column: str
    nulls_first: bool = False


@dataclass(frozen=True)
class Desc:
    """Descending key on a numeric, date or timestamp column; nulls last
    unless ``nulls_first``."""

    column: str
    nulls_first: bool = False


def epoch_micros(c: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-free timestamp.

    Built from the calendar day and the wall-clock fields, so no session time
    zone (and no daylight-saving gap) takes part: the result is strictly
    increasing in the timestamp.
    """
    day = F.unix_date(F.to_date(c)).cast("long")
    clock = F.hour(c).cast("long") * 3600 + F.minute(c).cast("long") * 60
    seconds = (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")
    return day * 86_400_000_000 + clock * 1_000_000 + seconds


def sort_columns(keys) -> list[Column]:
    """Spark sort expressions for ``keys``."""
    out = []
    for key in keys:
        c = F.col(key.column)
        if isinstance(key, Desc):
            out.append(c.desc_nulls_first() if key.nulls_first else c.desc_nulls_last())
        else:
            out.append(c.asc_nulls_first() if key.nulls_first else c.asc_nulls_last())
    return out


def first_by_order(df: DataFrame, group_by, keys, payload) -> DataFrame:
    """One row per ``group_by`` value: the ``payload`` columns of its first
    row under ``keys``.

    Ties on every key are broken by the payload values themselves, so the
    result is deterministic; callers pass keys that make tied rows
    interchangeable.
    """
    group_by = [group_by] if isinstance(group_by, str) else list(group_by)
    payload = [c for c in payload if c not in group_by]
    tiebreak = [F.col(c).asc_nulls_last() for c in payload]
    w = Window.partitionBy(*group_by).orderBy(*sort_columns(keys), *tiebreak)
    ranked = df.select(*group_by, *payload).withColumn("_first", F.row_number().over(w))
    return ranked.where(F.col("_first") == 1).select(*group_by, *payload)
