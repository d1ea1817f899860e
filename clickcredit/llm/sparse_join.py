"""Joins a long table of texts with a table that holds few of its keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits in the table that tells which keys may match; as 64-bit words it takes 4 MB at most.
SLOTS = 1 << 24


def join_few(rows: DataFrame, few: DataFrame, key: str, how: str) -> DataFrame:
    """``rows.join(few, key, how)`` for ``left`` or ``left_anti``, in which rows without a match stay where they are.

    A broadcast bit table of bounded size rules out most keys; only rows that
    it can't rule out are shuffled.  Both tables are read twice, so pass
    written ones.  Columns come in the order of ``rows``, then ``few``.
    """
    few = few.withColumn(key, F.col(key).cast(rows.schema[key].dataType))
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS))
    word, bit = F.shiftright(slot, 6), (slot % 64).cast("int")
    held = few.select(word.alias("_word"), bit.alias("_bit")).distinct()
    held = held.groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    marked = rows.join(F.broadcast(held), word == F.col("_word"), "left")
    maybe = F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    matched = marked.where(maybe).select(rows.columns).join(few, key, how)
    out = marked.where(~maybe).select(rows.columns)
    return out.unionByName(matched, allowMissingColumns=True)
