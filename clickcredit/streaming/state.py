"""Folding batches of new rows into the attribution state.

The state of visitor attribution is

* ``credited`` - each visitor's most recent paid click so far with its first
  lead (one row per visitor, the null visitor group included);
* ``latest`` - the clicks alone, which are columns of ``credited``;
* ``leads``  - every distinct lead row received of a known visitor;
* ``funnel`` - the campaign-day funnel of each bucket's visitors;
* ``spend``  - spend summed per feed and campaign-day.

All but spend lie in buckets by visitor.  Each table is an associative summary:
the state after batches 1..n equals the state of their union, so the
campaign-day table derived from it always equals the batch computation over
everything received, whatever the batch sizes and however late a row arrives (a
late click may move its visitor to another campaign-day).  A batch reads and
rewrites only the buckets of its own visitors, and never the raw history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcredit.functions.ordering import first_by_order
from clickcredit.operators.attribution import attach_first_lead
from clickcredit.operators.clicks import RECENCY_ORDER
from clickcredit.operators.funnel import FUNNEL_COLUMNS, campaign_funnel
from clickcredit.operators.spend import SPEND_KEY, attach_spend
from clickcredit.schemas import ATTRIBUTED_COLUMNS, ATTRIBUTED_REPORT, CAMPAIGN_TAGS, CLICK_COLUMNS, LEADS
from clickcredit.streaming.store import Buckets, StateStore

_TAGS = [T.StructField(tag, T.StringType()) for tag in CAMPAIGN_TAGS]
LATEST_SCHEMA = T.StructType([T.StructField("visitor_id", T.StringType()), T.StructField("visit_date", T.TimestampNTZType()), *_TAGS])
FUNNEL_SCHEMA = T.StructType(
    [T.StructField("visit_date", T.DateType()), *_TAGS]
    + [T.StructField(c, T.LongType()) for c in FUNNEL_COLUMNS if c != "visit_date" and c not in CAMPAIGN_TAGS]
)
SPEND_SCHEMA = T.StructType(
    [T.StructField("feed", T.StringType()), T.StructField("campaign_date", T.DateType()), *_TAGS, T.StructField("total_cost", T.LongType())]
)
SCHEMAS = {"latest": LATEST_SCHEMA, "leads": LEADS, "credited": ATTRIBUTED_REPORT, "funnel": FUNNEL_SCHEMA}


def fold_latest(latest: DataFrame, clicks: DataFrame) -> DataFrame:
    """Most recent paid click per visitor over the old state and new clicks."""
    merged = latest.select(*CLICK_COLUMNS).unionByName(clicks.select(*CLICK_COLUMNS))
    return first_by_order(merged, "visitor_id", RECENCY_ORDER, CLICK_COLUMNS).select(*CLICK_COLUMNS)


def fold_leads(leads: DataFrame, new_leads: DataFrame) -> DataFrame:
    """Distinct lead rows received so far."""
    return leads.unionByName(new_leads.select(*LEADS.fieldNames())).distinct()


def fold_spend(spend: DataFrame, new_spend_by_feed: DataFrame) -> DataFrame:
    """Spend per feed and campaign-day: old totals plus the batch's totals.

    Sums skip nulls, so a total stays null only while every row seen for the
    key has a null spend, as in one sum over everything.
    """
    merged = spend.unionByName(new_spend_by_feed.select(*SPEND_SCHEMA.fieldNames()))
    return merged.groupBy("feed", *SPEND_KEY).agg(F.sum("total_cost").alias("total_cost"))


@dataclass(frozen=True)
class AttributionState:
    """The state tables that a commit record of ``store`` names."""

    store: StateStore
    tables: dict[str, str | Buckets]

    @staticmethod
    def last(store: StateStore) -> tuple[int, AttributionState]:
        """The next batch's id and the state of the last committed one; an empty state before the first."""
        last = store.last_commit()
        return (0, AttributionState(store, {})) if last is None else (last[0] + 1, AttributionState(store, last[1]))

    def _read(self, name: str, only: list[str] | None = None) -> DataFrame:
        return self.store.read_buckets(self.tables.get(name, {}), SCHEMAS[name], only)

    def folded(
        self, batch: int, clicks: DataFrame | None = None, leads: DataFrame | None = None, spend_by_feed: DataFrame | None = None
    ) -> AttributionState:
        """Writes the state after one more batch.  It holds once the caller commits its ``tables``."""
        store, tables = self.store, dict(self.tables)
        bucket = store.bucket("visitor_id")
        clicks = None if clicks is None else clicks.select("*", bucket)
        leads = None if leads is None else leads.where("visitor_id IS NOT NULL").select("*", bucket)
        touched = [] if clicks is None and leads is None else store.touched(clicks, leads)

        def replace(name: str, rows: DataFrame) -> DataFrame:
            tables[name] = store.write_buckets(batch, name, rows, self.tables.get(name, {}), touched)
            return store.read_buckets(tables[name], SCHEMAS[name], touched)

        if touched:
            latest, known = self._read("latest", touched), self._read("leads", touched)
            if clicks is not None:
                latest = fold_latest(latest, clicks)
            if leads is not None:
                known = replace("leads", fold_leads(known, leads).select("*", bucket))
            credited = replace("credited", attach_first_lead(latest, known, "left").select("*", bucket))
            tables["latest"] = tables["credited"]
            replace("funnel", campaign_funnel(credited.select("*", bucket), "_bucket"))
        if spend_by_feed is not None:
            tables["spend"] = store.write(batch, "spend", fold_spend(self._spend(), spend_by_feed))
        return AttributionState(store, tables)

    def _spend(self) -> DataFrame:
        path = self.tables.get("spend")
        return self.store.read(path, SPEND_SCHEMA) if path else self.store.spark.createDataFrame([], SPEND_SCHEMA)

    def visitor_attribution(self) -> DataFrame:
        """Visitor attribution over everything folded so far."""
        return self._read("credited").select(*ATTRIBUTED_COLUMNS)

    def campaign_funnel(self) -> DataFrame:
        """The funnel over everything folded so far, from the buckets' funnels."""
        counts = [c for c in FUNNEL_COLUMNS if c != "visit_date" and c not in CAMPAIGN_TAGS]
        sums = self._read("funnel").groupBy("visit_date", *CAMPAIGN_TAGS).agg(*(F.sum(c).alias(c) for c in counts))
        return sums.select(*FUNNEL_COLUMNS)

    def campaign_daily(self) -> DataFrame:
        """The campaign-day table over everything folded so far."""
        return attach_spend(self.campaign_funnel(), self._spend().select(*SPEND_KEY, "total_cost"))
