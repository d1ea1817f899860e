"""Typed scans of the input tables.

Each table is one Parquet dataset ``<tables_dir>/<name>.parquet`` (a file or a
folder of part files).  Readers apply the declared schema instead of inferring
one, so a later column projection or filter is pushed into the Parquet scan
(``ReadSchema`` / ``PushedFilters`` in the plan) and an export with a drifting
physical type fails loudly instead of silently changing a join key's type.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return posixpath.join(tables_dir.rstrip("/"), f"{name}.parquet")


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site visits, one row per visit as the tracker delivered it."""
    return _read(spark, table_path(tables_dir, "sessions"), schemas.SESSIONS)


def read_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CRM export of sales leads in their current state."""
    return _read(spark, table_path(tables_dir, "leads"), schemas.LEADS)


def read_lead_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CRM change feed: one row per upsert or delete of a lead."""
    return _read(spark, table_path(tables_dir, "lead_updates"), schemas.LEAD_UPDATES)


def read_lead_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site forms that leads filled in: what they asked about, and its price."""
    return _read(spark, table_path(tables_dir, "lead_forms"), schemas.LEAD_FORMS)


def read_ad_feed(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """One advertising spend export (``ya_ads`` or ``vk_ads``)."""
    return _read(spark, table_path(tables_dir, feed), schemas.AD_FEED)


def read_ad_feeds(
    spark: SparkSession, tables_dir: str, feeds=schemas.AD_FEEDS
) -> DataFrame:
    """All spend exports stacked into one relation with a ``feed`` column.

    The feeds share one shape, so this is a plain ``UNION ALL``: no shuffle,
    one scan per feed, repeats kept.
    """
    parts = [
        read_ad_feed(spark, tables_dir, feed).select(
            F.lit(feed).alias("feed"), *schemas.AD_FEED.fieldNames()
        )
        for feed in feeds
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


@dataclass(frozen=True)
class Tables:
    """The input relations of one attribution run."""

    sessions: DataFrame
    leads: DataFrame
    ya_ads: DataFrame
    vk_ads: DataFrame

    def feeds(self) -> dict[str, DataFrame]:
        return {"ya_ads": self.ya_ads, "vk_ads": self.vk_ads}


def load_tables(spark: SparkSession, tables_dir: str) -> Tables:
    """Lazily binds the four attribution inputs found in ``tables_dir``."""
    return Tables(
        sessions=read_sessions(spark, tables_dir),
        leads=read_leads(spark, tables_dir),
        ya_ads=read_ad_feed(spark, tables_dir, "ya_ads"),
        vk_ads=read_ad_feed(spark, tables_dir, "vk_ads"),
    )
