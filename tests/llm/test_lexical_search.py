"""Ranked search against scoring every text for every query."""

import math
import random
import re
from pathlib import Path

import pyarrow.parquet as pq

from clickcredit.llm import lexical_search
from clickcredit.llm.lexical_search import index_texts, search_texts, stored_index

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, k):
    split = [(i, terms(t)) for i, t in docs]
    split = [(i, t) for i, t in split if t]
    count, length = len(split), sum(len(t) for _, t in split)
    out = {}
    for item in {i for i, _ in items}:
        wanted = {t for i, text in items if i == item for t in terms(text)}
        weight = {t: math.floor(1000 * math.log((2 * count + 2) / (2 * sum(t in d for _, d in split) + 1))) for t in wanted}
        scores = []
        for i, d in split:
            m = 10 + 90 * len(d) * count // length
            score = sum(w * (10**9 * d.count(t) // (1000 * d.count(t) + 8 * m)) for t, w in weight.items() if t in d)
            if score > 0:
                scores.append((-score, i))
        out |= {(item, r): (i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def found(spark, docs, items, k):
    index = index_texts(spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id bigint, text string, score string").repartition(3))
    rows = search_texts(index, spark.createDataFrame(items, "item_id int, text string"), k).collect()
    assert len({(r.item_id, r["rank"]) for r in rows}) == len(rows)
    return {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in rows}


def made_up(seed, size=400):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "naïve", "abcdefghijkl", "ABCDEFGHIJKLm"]
    common = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [(i, ", ".join(rng.choices(vocabulary, common, k=rng.choice([1, 3, 20, 80])))) for i in range(size)]
    docs += [(size + i, docs[i % 3][1]) for i in range(40)]
    items = [(i, " ".join(rng.choices(vocabulary, common, k=rng.choice([2, 9, 30])))) for i in range(12)]
    return docs, items


def test_search_matches_scoring_every_text(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_TEXTS", 50)
    for seed, k in ((1, 10), (2, 3), (3, 1000)):
        docs, items = made_up(seed)
        assert found(spark, docs, items, k) == expected(docs, items, k)


def test_queries_in_blocks_give_the_same_result(spark, monkeypatch):
    docs, items = made_up(4)
    monkeypatch.setattr(lexical_search, "QUERY_CHARS", 200)
    assert found(spark, docs, items, 10) == expected(docs, items, 10)


def test_odd_texts_and_queries(spark):
    docs = [(1, None), (2, ""), (3, "--- !"), (4, "Cat"), (5, "cat dog " * 50_000), (6, "cat"), (6, "cat")]
    items = [(1, "CAT"), (2, None), (3, "..."), (4, "bird"), (5, "dog"), (5, "cat"), (5, "cat"), (None, "dog")]
    assert found(spark, docs, items, 10) == expected(docs, [i for i in items if i[1]], 10)
    unnamed = found(spark, [(None, "cat"), (8, "cat"), (9, "dog dog")], [(1, "cat")], 10)
    assert [unnamed[1, r][0] for r in (1, 2)] == [8, None]


def test_a_task_holds_one_block_of_a_stored_index_at_a_time(spark, tmp_path):
    docs, items = made_up(5)
    texts = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3)
    index = stored_index(index_texts(texts).coalesce(1), str(tmp_path))
    files = [pq.ParquetFile(f).metadata for f in Path(tmp_path).rglob("*.parquet")]
    assert [(f.num_rows, f.num_row_groups) for f in files] == [(3, 3)]
    rows = search_texts(index, spark.createDataFrame(items, "item_id int, text string"), 10).collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in rows} == expected(docs, items, 10)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "cat")], 10) == {}
    assert found(spark, [(1, "cat")], [], 10) == {}
