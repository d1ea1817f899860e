"""From raw documents to a training mix, in stages that each build on the last.

Every stage takes ``(spark, docs, sf_dir)`` and returns the documents that it
keeps, with the columns of ``documents``; the last one adds which copy of its
document a row is.  ``run`` applies them all, writing each stage's result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.decontamination import remove_leaks
from clickcredit.llm.jaccard_join import similar_documents
from clickcredit.llm.quality_rules import fit_profiles, with_statistics, with_verdict
from clickcredit.llm.secret_scan import redacted, scan_secrets
from clickcredit.llm.source_mix import shard_cuts, with_copies
from clickcredit.llm.sparse_join import join_few
from clickcredit.plans import storage
from clickcredit.sources.tables import table_path


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with another text, and ``n_chars`` to match."""
    out = docs.withColumn("text", text)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def _packed(docs: DataFrame, *columns: str) -> DataFrame:
    """The given columns, and all others in ``_row``, where nothing that a stage adds can clash with them."""
    return docs.select(*columns, F.struct(*(c for c in docs.columns if c not in columns)).alias("_row"))


def _unpacked(packed: DataFrame, columns: list[str], *more: Column) -> DataFrame:
    """The columns of the documents that were packed, and ``more``."""
    held = packed.schema["_row"].dataType.fieldNames()
    return packed.select(*(F.col("_row")[c].alias(c) if c in held else F.col(c) for c in columns), *more)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    root = storage.job_root(spark, "corpus-pipeline")
    statistics = with_statistics(_packed(docs, "text", "lang", "source"))
    profiles = fit_profiles(storage.cut_lineage(spark, statistics.drop("text", "_row"), root))
    return _unpacked(with_verdict(statistics, profiles).where("kept"), docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, the one with the smallest id.

    Rows that repeat an id are versions of one document, of which the longest
    stays.  Rows without an id are compared too: each distinct text is a
    document, which gives way to those with an id.
    """
    unnamed = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    named = docs.withColumn("_document", F.coalesce(F.col("doc_id").cast("long"), unnamed))
    groups = similar_documents(named, "_document").groupBy("_document", "component_id").agg(F.count("*").alias("rows"))
    groups = groups.where("_document <> component_id OR rows > 1")
    groups = storage.cut_lineage(spark, groups, storage.job_root(spark, "corpus-pipeline"))
    out = join_few(named, groups.select("_document"), "_document", "left_anti").select(docs.columns)
    repeated = groups.where("_document = component_id").select("_document")
    if repeated.isEmpty():
        return out
    versions = named.join(repeated, "_document", "left_semi").groupBy("_document")
    longest = versions.agg(F.max_by(F.struct(*docs.columns), F.struct(F.length("text"), "text")).alias("_row"))
    return out.unionByName(longest.select("_row.*"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts benchmark passages out, and drops documents that mostly consist of them."""
    cut = remove_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return _with_text(cut, F.col("text"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks secrets in the texts."""
    ledger = storage.new_version(storage.job_root(spark, "corpus-secrets"))
    found = scan_secrets(_packed(docs, "text"), ledger)
    return _with_text(_unpacked(found.withColumn("text", redacted(F.col("text"), F.col("findings"))), docs.columns), F.col("text"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each source's share: a row for every copy of a document that the mix holds, numbered by ``copy``.

    If the documents have a column of that name, theirs stays and the number is in ``copy_number``.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    root = storage.job_root(spark, "corpus-pipeline")
    sizes = storage.cut_lineage(spark, docs.select("doc_id", "source", words.alias("size")), root)
    taken = with_copies(_packed(docs, "doc_id", "source"), shard_cuts(sizes, "size")).where("copies > 0")
    number = "copy_number" if "copy" in docs.columns else "copy"
    taken = taken.withColumn("_number", F.explode(F.sequence(F.lit(1), "copies")))
    return _unpacked(taken, docs.columns, F.col("_number").alias(number))


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("secret scans", without_secrets),
    ("source mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = storage.cut_lineage(spark, stage(spark, docs, sf_dir), storage.job_root(spark, "corpus-pipeline"))
    return docs
