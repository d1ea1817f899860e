"""The network by numeric gradients, and toxicity by held-out accuracy."""

import os

import numpy as np
from pyspark.sql import functions as F

from clickcredit.llm import gated_network as network
from clickcredit.llm.toxicity import fit_toxicity, score_toxicity


def test_gradients_match_differences():
    rng = np.random.default_rng(3)
    p = {k: v.astype(np.float64) + 0.1 for k, v in network.new_network(3, 4).items()}
    x, labels, weights = rng.normal(size=(6, 5, 3)), np.array([0, 1, 1, 0, 1.0]), rng.random(5)
    mask = (np.arange(6)[:, None] < [6, 3, 1, 5, 2]).astype(float)

    def loss(q):
        chance = 1 / (1 + np.exp(-network.values(q, x, mask)))
        return -(weights * np.log(np.where(labels == 1, chance, 1 - chance))).sum() / weights.sum()

    for name, grad in network.gradients(p, x, mask, labels, weights).items():
        for at in list(np.ndindex(p[name].shape))[::3]:
            up, down = p[name].copy(), p[name].copy()
            up[at] += 1e-5
            down[at] -= 1e-5
            assert abs((loss(p | {name: up}) - loss(p | {name: down})) / 2e-5 - grad[at]) < 1e-6, name


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(labels.where(~held), texts=docs)
    rows = score_toxicity(docs.join(labels, "doc_id").where(held), model).select("toxic", "toxicity").collect()
    toxic, clean = ([r.toxicity for r in rows if r.toxic == k] for k in (1, 0))
    auc = np.mean([np.mean([(a > b) + (a == b) / 2 for b in clean]) for a in toxic])
    caught, wrong = np.mean([x >= 0.5 for x in toxic]), np.mean([x >= 0.5 for x in clean])
    print(f"auc {auc:.4f}, toxic caught {caught:.3f}, clean flagged {wrong:.4f}")
    assert auc > 0.95 and caught > 0.9 and wrong < 0.03


def test_odd_texts(spark):
    rows = [(i, f"some plain words {i} here " * (1 + i % 3) + ("awful" if i % 2 else ""), i % 2) for i in range(60)]
    model = fit_toxicity(spark.createDataFrame([*rows, (99, None, 1), (98, "x", None)], "doc_id int, text string, toxic int"))
    texts = [None, "", "!?", "some plain words here awful", "plain words " * 20000, "é"]
    docs = spark.createDataFrame([(i, t, 3.0) for i, t in enumerate(texts)], "doc_id int, text string, toxicity double")
    got = [r.toxicity for r in score_toxicity(docs, model).orderBy("doc_id").collect()]
    assert got[0] == got[1] == got[2] == min(got) and got[3] > 0.5 > got[4] and all(0 <= x <= 1 for x in got)
    none = fit_toxicity(spark.createDataFrame([], "doc_id int, text string, toxic int"))
    assert {r.toxicity for r in score_toxicity(docs, none).collect()} != set() and score_toxicity(docs.limit(0), none).count() == 0


def test_labels_sorted_by_id(spark):
    rows = [(i, f"some plain words {i} here " + ("awful" if i >= 50 else ""), int(i >= 50)) for i in range(100)]
    model = fit_toxicity(spark.createDataFrame(rows, "doc_id int, text string, toxic int"))
    docs = spark.createDataFrame([(0, "plain words there"), (1, "such awful words")], "doc_id int, text string")
    clean, toxic = (r.toxicity for r in score_toxicity(docs, model).orderBy("doc_id").collect())
    assert clean < 0.5 < toxic
