"""The Jaccard join against a comparison of all pairs."""

import random
import re

import pytest

from clickcredit.llm import jaccard_join
from clickcredit.llm.jaccard_join import similar_documents


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def all_pairs(rows):
    """Component and set size by comparing every document with every other."""
    sets = {i: shingles(t) for i, t in rows}
    component = {i: i for i in sets}

    def top(i):
        while component[i] != i:
            i = component[i]
        return i

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[k + 1 :]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((top(i), top(j)))
                component[high] = low
    return {i: (len(sets[i]), top(i)) for i in ids}


def varied(seed, groups=12, copies=12, words=60):
    """Made-up documents: groups of near copies around the threshold, with a passage common to all."""
    rng = random.Random(seed)
    passage = [f"common{k}" for k in range(40)]
    rows, vocabulary = [], [f"w{k}" for k in range(3000)]
    for g in range(groups):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(5, words))] + (passage if g % 3 == 0 else [])
        for _ in range(rng.randint(1, copies)):
            text = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 25)):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            rows.append(" ".join(text[rng.randint(0, len(text) // 10) :]))
    return [(3 * i + 1, text) for i, text in enumerate(rows)]


def joined(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}


def test_near_copies_match_all_pairs(spark):
    rows = varied(1) + [(900, None), (901, ""), (902, " \t"), (903, "One two"), (904, "one  TWO"), (905, "two one")]
    assert joined(spark, rows) == all_pairs(rows)


@pytest.mark.parametrize("seed", [2, 3])
def test_regions_in_many_parts_match_all_pairs(spark, monkeypatch, seed):
    monkeypatch.setattr(jaccard_join, "REGION_DOCS", 3)
    monkeypatch.setattr(jaccard_join, "COMMON", 3)
    monkeypatch.setattr(jaccard_join, "SPLIT_LEVEL", 1)
    rows = varied(seed, groups=5, copies=30)
    assert joined(spark, rows) == all_pairs(rows)


def test_common_shingles_are_counted_over_all_documents(spark):
    for copies, common in ((jaccard_join.COMMON - 1, 0), (jaccard_join.COMMON, 1)):
        docs = spark.createDataFrame([(i, "one two three four five") for i in range(copies)], "doc_id long, text string")
        assert jaccard_join._common_shingles(docs, 2).sum() == common


def test_empty_table_and_odd_ids(spark):
    assert joined(spark, []) == {}
    text = "a b c d e f g"
    docs = spark.createDataFrame([(None, text, 1), (5, text, 2), (5, "x y", 3), (9, "X  y", 4)], "doc_id long, text string, component_id int")
    rows = {(r.doc_id, r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert rows == {(None, 3, None), (5, 3, 5), (5, 1, 5), (9, 1, 5)}
