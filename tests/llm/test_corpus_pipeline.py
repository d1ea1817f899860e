"""The pipeline over the smallest tables: every stage's decision holds in the result."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    raw = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    # Names that the stages use for columns of their own.
    clashing = ["m0", "profile", "n_words", "kept", "blob", "findings", "target", "size", "copies", "copy"]
    raw = docs = raw.withColumns({c: F.concat(F.lit(c), "doc_id") for c in clashing})
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).cache()
        counts.append(docs.count())
        expected = raw.columns + (["copy_number"] if name == "source mix" else [])
        assert docs.columns == expected, name
        assert all(r[c] == f"{c}{r.doc_id}" for r in docs.select("doc_id", *clashing).collect() for c in clashing), name
    assert counts[0] > counts[1] > counts[2] >= counts[3] == counts[4] > 0
    assert docs.where("text RLIKE 'AKIA[A-Z0-9]{16}|[0-9a-f]{24}'").isEmpty()
    assert docs.where(F.length("text") != F.col("n_chars")).isEmpty()


def test_one_row_of_each_document_is_left_among_near_copies(spark):
    text = lambda k: " ".join(f"w{k}x{i}" for i in range(40))
    rows = [(1, text(1)), (1, text(1)), (2, text(1)), (3, text(3)), (3, text(3) + " more"), (4, text(4))]
    rows += [(None, text(4)), (None, text(5)), (None, text(5)), (None, text(6))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(1, text(1)), (3, text(3) + " more"), (4, text(4)), (None, text(5)), (None, text(6))], key=str)


def test_empty_corpus(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
