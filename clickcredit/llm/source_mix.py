"""Mixes sources to target weights by apportioning blocks of equal size.

The mix is as large as the corpus.  Each source's target is a number of blocks,
allotted like parliament seats by the highest quotients, and each shard of a
source gets a whole number of them in the same way.  Within its shard, a
document's place follows from a seed; the blocks taken are the first ones in
that order, after as many full passes over the shard as its quota holds.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.plans import storage

#: Words in a block.
BLOCK = 100
#: Words in a shard, about; its documents are put in order by one task.
SHARD = 2_000_000
#: A source counts at most so many times its own size.
MOST_REPEATS = 3


def targets(sizes: Sequence[int], weights: Sequence[float]) -> list[float]:
    """Shares of the total size by weight, each at most ``MOST_REPEATS`` times its source's size.

    What a source can't take is shared by weight among the others.
    """
    target, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] > MOST_REPEATS * sizes[i] * weight}
        for i in full or open_:
            target[i] = float(MOST_REPEATS * sizes[i]) if full else left * weights[i] / weight if weight else 0.0
        if not full:
            break
        left -= sum(target[i] for i in full)
        open_ -= full
    return target


def highest_quotients(votes: Sequence[float], seats: int) -> list[int]:
    """Sainte-Laguë apportionment: each seat goes to the largest votes / (2 * seats held + 1).

    Equal quotients go to the earlier entry.  Without votes nobody gets a seat.
    """
    total = sum(votes)
    if not total:
        return [0] * len(votes)
    # Nobody ends far below their share, so only the last few seats are dealt one by one.
    held = [max(0, int(seats * v / total) - 1) for v in votes]
    heap = [(-v / (2 * h + 1), i) for i, (v, h) in enumerate(zip(votes, held)) if v]
    heapq.heapify(heap)
    for _ in range(seats - sum(held)):
        i = heap[0][1]
        held[i] += 1
        heapq.heapreplace(heap, (-votes[i] / (2 * held[i] + 1), i))
    return held


def mix_sources(
    docs: DataFrame,
    size_column: str,
    weights: Sequence[float] = (1, 2, 3),
    id_column: str = "doc_id",
    source_column: str = "source",
    seed: int = 7,
) -> DataFrame:
    """Adds to each document how often the mix takes it.

    The sources, in code point order with null last, weigh ``weights`` in turn.
    New columns (they replace any of the same name): ``source_size`` and
    ``target`` (of its source) and ``copies`` (0 to 3).  ``size_column`` holds
    sizes from 0 on, null for 0.  The result depends on the rows and the seed
    alone; rows with equal id and source are taken equally often.
    """
    return with_copies(docs, shard_cuts(docs, size_column, weights, id_column, source_column, seed), id_column, source_column, seed)


def shard_cuts(
    docs: DataFrame,
    size_column: str,
    weights: Sequence[float] = (1, 2, 3),
    id_column: str = "doc_id",
    source_column: str = "source",
    seed: int = 7,
) -> DataFrame:
    """What the mix takes of each shard: full passes, and one more up to the document ``_last``.

    This table has one row for some ``SHARD`` words, so that texts needn't move
    to learn their part in the mix (see :func:`with_copies`).  The table of
    sources, one row each, is worked out on the driver.
    """
    spark, root = docs.sparkSession, storage.job_root(docs.sparkSession, "source-mix")
    size = F.coalesce(F.col(size_column), F.lit(0)).cast("long")
    sources = docs.groupBy(F.col(source_column).alias("source")).agg(F.sum(size).alias("size")).collect()
    sources.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r["size"] for r in sources]
    target = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))])
    blocks = highest_quotients(target, round(sum(sizes) / BLOCK))
    table = spark.createDataFrame(
        [(r.source, n, t, b, 1 + n // SHARD) for r, n, t, b in zip(sources, sizes, target, blocks)],
        "_source string, source_size long, target double, _blocks long, _shards long",
    )
    rows = docs.select(F.col(source_column).alias("_name"), _place(id_column, seed).alias("_place"), size.alias("_size"))
    rows = rows.join(F.broadcast(table), F.col("_name").eqNullSafe(F.col("_source"))).withColumn("_shard", _shard())

    shards = rows.groupBy("_source", "_shard", "_blocks", "source_size").agg(F.sum("_size").alias("_shard_size"))
    quotas = storage.cut_lineage(spark, _shard_quotas(shards), root)
    quotas = quotas.select(F.col("_source").alias("_s"), F.col("_shard").alias("_k"), "_shard_size", "_quota")
    within = Window.partitionBy("_source", "_shard").orderBy("_place", "_size")
    rows = rows.withColumn("_before", F.sum("_size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size"))
    rows = rows.join(quotas, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_shard") == F.col("_k")))
    words = F.least(F.col("_quota") * BLOCK, F.col("_shard_size") * MOST_REPEATS)
    passes = F.when(F.col("_shard_size") > 0, F.floor(words / F.col("_shard_size"))).otherwise(0)
    rest = words - passes * F.col("_shard_size")
    taken = 2 * F.col("_before") + F.col("_size") < 2 * rest
    cuts = rows.groupBy("_source", "_shard", "_shards", "source_size", "target").agg(
        F.max(passes).alias("_passes"), F.max(F.when(taken, F.col("_place"))).alias("_last")
    )
    return storage.cut_lineage(spark, cuts, root)


def with_copies(docs: DataFrame, cuts: DataFrame, id_column: str = "doc_id", source_column: str = "source", seed: int = 7) -> DataFrame:
    """Adds the columns of :func:`mix_sources` to the documents for which ``cuts`` was made with the same seed."""
    names = [c for c in docs.columns if c not in ("source_size", "target", "copies")]
    sources = cuts.select("_source", "_shards", "source_size", "target").distinct()
    rows = docs.select(*names).join(F.broadcast(sources), F.col(source_column).eqNullSafe(F.col("_source")))
    rows = rows.withColumn("_place", _place(id_column, seed)).withColumn("_shard", _shard())
    cuts = cuts.select(F.col("_source").alias("_s"), F.col("_shard").alias("_k"), "_passes", "_last")
    rows = rows.join(cuts, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_shard") == F.col("_k")))
    more = F.coalesce(F.col("_place") <= F.col("_last"), F.lit(False)).cast("int")
    return rows.select(*names, "source_size", "target", (F.col("_passes") + more).cast("int").alias("copies"))


def _place(id_column: str, seed: int) -> Column:
    """A document's place in the order of its shard."""
    return F.xxhash64(F.lit(seed), F.col(id_column))


def _shard() -> Column:
    return F.pmod(F.xxhash64("_place"), "_shards")


def _shard_quotas(shards: DataFrame) -> DataFrame:
    """Deals each source's blocks to its shards by the highest quotients."""
    share = F.when(F.col("source_size") > 0, F.col("_blocks") * F.col("_shard_size") / F.col("source_size")).otherwise(0)
    shards = shards.withColumn("_sure", F.greatest(F.lit(0), F.floor(share) - 1))
    # Shards are of nearly equal size, so none gets more than the next four seats.
    seats = shards.withColumn("_next", F.explode(F.sequence(F.lit(0), F.lit(3))))
    quotient = F.col("_shard_size") / (2 * (F.col("_sure") + F.col("_next")) + 1)
    seats = seats.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_source").orderBy(quotient.desc(), "_shard", "_next"))
    )
    sure = F.sum(F.when(F.col("_next") == 0, F.col("_sure"))).over(Window.partitionBy("_source"))
    won = (F.col("_rank") <= F.col("_blocks") - F.col("_all_sure")).cast("long")
    seats = seats.withColumn("_all_sure", sure)
    return seats.groupBy("_source", "_shard", "_shard_size").agg((F.max("_sure") + F.sum(won)).alias("_quota"))
