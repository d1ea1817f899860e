"""Jobs that apply each operation to its whole input table.

Every job takes ``(spark, tables_dir)``, reads ``<tables_dir>/<name>.parquet``
and returns one row per document or page with plain columns, in which texts
and spans appear as counts and digests.
"""

from __future__ import annotations

from datetime import datetime, timezone
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.llm.decontamination import find_leaks
from clickcredit.llm.embedding_duplicates import near_embeddings
from clickcredit.llm.heap_kmeans import cluster_vectors
from clickcredit.llm.html_layout import extract_text
from clickcredit.llm.jaccard_join import similar_documents
from clickcredit.llm.language_id import fit_languages, identify_language
from clickcredit.llm.lexical_search import index_texts, search_texts, stored_index
from clickcredit.llm.quality_rules import fit_profiles, with_statistics, with_verdict
from clickcredit.llm.secret_scan import scan_secrets
from clickcredit.llm.source_mix import mix_sources
from clickcredit.llm.toxicity import fit_toxicity, score_toxicity
from clickcredit.llm.url_reputation import Rule, judge_urls, poor_text, spam_address
from clickcredit.llm.warc_archive import read_archive, write_archive
from clickcredit.plans import storage
from clickcredit.sources.tables import table_path

#: Decisions on sites that stand above any host's reputation.
SITE_RULES = (
    Rule("block", "net/"),
    Rule("allow", "example.net/en/"),
    Rule("block", "example.com/de/"),
    Rule("allow", "org/fr/"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _fold(count: int) -> Column:
    """Fold of a document, from 0 on, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % count


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: how many of each kind, and where.

    Each run starts a ledger of its own, so the result covers every document.
    """
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    ledger = storage.new_version(storage.job_root(spark, "secret-findings"))
    found = scan_secrets(docs, ledger)

    def kind(name: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == name)).cast("long")

    def written(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    base = F.filter("findings", lambda f: f["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        *(kind(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("findings")).alias("spans"),
    )


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all pages as WARC records and reads the archive back."""
    folder = storage.new_version(storage.job_root(spark, "page-archive"))
    pages = _table(spark, tables_dir, "pages")
    write_archive(pages, folder, f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}")
    return read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document by its text, learned from two thirds of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _fold(3) == 1
    model = fit_languages(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of each page with its layout."""
    return extract_text(_table(spark, tables_dir, "pages").select("page_id", "html")).drop("html")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to take, by rules on sites and by how poor the pages of their hosts are.

    A page is poor by its visible text or by its host's name.  One without content is judged by the name alone.
    """
    pages = extract_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    poor = spam_address(F.col("url")) | F.when(F.col("html").isNotNull(), poor_text(F.col("text")))
    return judge_urls(pages, poor, SITE_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document by its text, learned from four fifths of the labels."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = _fold(5) == 0
    model = fit_toxicity(_table(spark, tables_dir, "labels").where(~held_out), texts=docs)
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the verdict."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "lang", "source", "text")
    statistics = storage.cut_lineage(spark, with_statistics(docs).drop("text"), storage.job_root(spark, "document-quality"))
    return with_verdict(statistics, fit_profiles(statistics)).drop("lang", "source")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, repeats counted."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = _table(spark, tables_dir, "documents").select("doc_id", "source", words.alias("size"))
    sizes = storage.cut_lineage(spark, sizes, storage.job_root(spark, "source-mix"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mix_sources(sizes, "size").select("doc_id", "size", "source_size", "target", taken)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near copies, named by its smallest id."""
    return similar_documents(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat benchmark passages, and of which items."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.expr("aggregate(leaks, 0L, (n, x) -> n + x.end - x.start)").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("leaks") > 0).alias("contaminated"),
    )


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen clusters of the embeddings with 64 finite components, in steps of 1/64, after three rounds."""
    embedding = F.col("embedding").cast("array<double>")
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = _table(spark, tables_dir, "embeddings").where((F.size(embedding) == 64) & finite)
    vectors = kept.select("vec_id", F.transform(embedding, lambda x: F.floor(64 * x)).alias("vector"))
    drawn = vectors.orderBy(F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256), "vector").limit(16)
    clustering = cluster_vectors(vectors, [r.vector for r in drawn.collect()], rounds=3)
    digests = [(c, sha256(",".join(map(str, center)).encode()).hexdigest()) for c, center in enumerate(clustering.centers)]
    totals = clustering.vectors.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    totals = totals.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0))))
    centers = spark.createDataFrame(digests, "cluster int, centroid_sha256 string").join(totals, "cluster")
    return clustering.vectors.join(F.broadcast(centers), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    index = index_texts(_table(spark, tables_dir, "documents"))
    index = stored_index(index, storage.job_root(spark, "benchmark-search"))
    return search_texts(index, _table(spark, tables_dir, "benchmark"), k=10)


def embedding_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many near copies each embedding has under its own label, and which one stands for them."""
    found = near_embeddings(_table(spark, tables_dir, "embeddings"), cosine=0.93)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
