"""Revenue per visitor of each campaign, with how far chance alone may move it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.predicates import is_purchase
from clickcredit.schemas import CAMPAIGN_TAGS

#: Resampled groups behind each interval.
REPLICATES = 4000
#: Distinct values that one task resamples at once.
PART_VALUES = 4096

_KEYS = ", ".join(f"{tag} string" for tag in CAMPAIGN_TAGS)
_RESULT = f"{_KEYS}, visitors long, revenue_per_visitor double, low double, high double"


def campaign_value_intervals(attributed: DataFrame, replicates: int = REPLICATES, part_values: int = PART_VALUES) -> DataFrame:
    """Mean revenue of each campaign's visitors with its 95% bootstrap interval.

    ``attributed`` has one row per visitor.  A resampled group of n visitors is
    drawn from the counts of the distinct values, not visitor by visitor, so
    the work grows with the values, of which a price list has few.  Where they
    are many, they are split into parts: a first draw tells how many visitors
    of each replicate fall into each part, a second one which values they have.
    The random numbers depend on the campaign alone, so reruns agree.
    """
    value = F.when(is_purchase(), F.coalesce("amount", F.lit(0))).otherwise(0).cast("long")
    known = attributed.where(F.col("visitor_id").isNotNull())
    values = known.groupBy(*CAMPAIGN_TAGS, value.alias("value")).agg(F.count("*").alias("visitors"))
    sizes = values.groupBy(*CAMPAIGN_TAGS).agg(F.ceil(F.count("*") / part_values).alias("parts"))
    dealt = _join(values, sizes, CAMPAIGN_TAGS).withColumn("part", F.pmod(F.xxhash64("value"), F.col("parts")))
    keys = [*CAMPAIGN_TAGS, "parts", "part"]
    lists = dealt.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("value", "visitors"))).alias("values"))
    whole = lists.where("parts = 1").select(*CAMPAIGN_TAGS, "values").mapInPandas(_intervals(replicates), _RESULT)

    split = dealt.where("parts > 1").groupBy(*CAMPAIGN_TAGS, "part").agg(F.sum("visitors").alias("visitors"))
    drawn = split.groupBy(*CAMPAIGN_TAGS).applyInPandas(_shares(replicates), f"{_KEYS}, part long, draws array<long>")
    parts = _join(lists.where("parts > 1"), drawn, [*CAMPAIGN_TAGS, "part"]).select(*CAMPAIGN_TAGS, "part", "values", "draws")
    sums = parts.mapInPandas(_sums, f"{_KEYS}, visitors long, total long, sums array<long>")
    return whole.unionByName(sums.groupBy(*CAMPAIGN_TAGS).applyInPandas(_joined, _RESULT))


def _join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on keys in which nulls are equal."""
    right = right.withColumnsRenamed({key: f"_{key}" for key in keys})
    same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    return left.join(right, same).drop(*(f"_{key}" for key in keys))


def _random(*names) -> np.random.Generator:
    return np.random.default_rng(list(repr(tuple(None if pd.isna(n) else n for n in names)).encode()))


def _shares(replicates: int):
    """How many visitors of each replicate come from each part of a campaign's values."""

    def shares(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("part")
        total = parts["visitors"].sum()
        draws = _random(*key).multinomial(total, parts["visitors"] / total, size=replicates)
        parts["draws"] = list(draws.T)
        return parts[[*CAMPAIGN_TAGS, "part", "draws"]]

    return shares


def _resampled(random: np.random.Generator, values: list[dict], draws: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Visitors and revenue of counted values, and the revenue of as many visitors drawn from them as ``draws`` says."""
    amounts, visitors = (np.array([v[name] for v in values], dtype=np.int64) for name in ("value", "visitors"))
    shares = visitors / visitors.sum()
    sums = [random.multinomial(draws[at : at + 256], shares) @ amounts for at in range(0, len(draws), 256)]
    return int(visitors.sum()), int(visitors @ amounts), np.concatenate(sums)


def _interval(visitors: int, total: int, sums: np.ndarray) -> tuple[int, float, float, float]:
    sums = np.sort(sums)
    low, high = (sums[int(np.ceil(share * len(sums))) - 1] for share in (0.025, 0.975))
    return visitors, total / visitors, int(low) / visitors, int(high) / visitors


def _intervals(replicates: int):
    def intervals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for *tags, values in batch.itertuples(index=False):
                draws = np.full(replicates, sum(v["visitors"] for v in values))
                rows.append((*tags, *_interval(*_resampled(_random(*tags), values, draws))))
            yield pd.DataFrame(rows, columns=[*CAMPAIGN_TAGS, "visitors", "revenue_per_visitor", "low", "high"])

    return intervals


def _sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Revenue that each replicate draws from a part."""
    for batch in batches:
        for *tags, part, values, draws in batch.itertuples(index=False):
            row = (*tags, *_resampled(_random(*tags, int(part)), values, draws))
            yield pd.DataFrame([row], columns=[*CAMPAIGN_TAGS, "visitors", "total", "sums"])


def _joined(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
    """The interval of a campaign from the sums of its parts."""
    row = _interval(int(parts["visitors"].sum()), int(parts["total"].sum()), np.sum(parts["sums"].to_list(), axis=0))
    return pd.DataFrame([(*key, *row)], columns=[*CAMPAIGN_TAGS, "visitors", "revenue_per_visitor", "low", "high"])
