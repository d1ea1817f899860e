"""Language identification by held-out accuracy and on odd rows."""

import os

from pyspark.sql import functions as F

from clickcredit.llm.language_id import fit_languages, identify_language


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    learned = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 1
    found = identify_language(docs.where(~learned), fit_languages(docs.where(learned)))
    row = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("rejected").cast("int"))).first()
    assert row[0] > 0.97 and row[1] < 0.05


def test_odd_rows(spark):
    rows = [("aa", "the cat and the dog"), ("bb", "zu der und die"), ("bb", None), (None, "zzz"), ("bb", "zu der und die")]
    model = fit_languages(spark.createDataFrame(rows, "lang string, text string"))
    texts = [(1, None), (2, ""), (3, "123 !"), (4, "THE CAT"), (5, "der"), (6, "The dog and the cat " * 5000), (7, "é")]
    docs = spark.createDataFrame([(i, t, 9.0) for i, t in texts], "doc_id int, text string, score double")
    got = {r.doc_id: r for r in identify_language(docs, model).collect()}
    assert [got[i].lang_pred for i in range(1, 7)] == ["und", "und", "und", "aa", "bb", "aa"]
    assert got[7].lang_pred in ("aa", "bb") and all(0 <= r.score <= 1 for r in got.values())
    assert got[1].score == 0 and got[1].rejected


def test_a_language_of_few_texts_in_many_copies_is_learned(spark):
    texts = spark.range(12).selectExpr("concat('l', id % 6) AS lang", "concat('text ', repeat(chr(97 + id), 5)) AS text")
    model = fit_languages(texts.crossJoin(spark.range(500)).select("lang", "text"), sample=1)
    assert set(model.languages) == {f"l{k}" for k in range(6)}


def test_no_labelled_rows(spark):
    none = spark.createDataFrame([], "lang string, text string")
    model = fit_languages(none)
    assert identify_language(none, model).count() == 0
    assert identify_language(spark.createDataFrame([("a b",)], "text string"), model).first().lang_pred == "und"
