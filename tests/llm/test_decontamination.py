"""Benchmark leaks against a search for every window in every text."""

import random
import re

from clickcredit.llm import decontamination
from clickcredit.llm.decontamination import find_leaks, remove_leaks


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def windows(item):
    found = words(item)
    size = min(10, len(found))
    return {tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if found else set()


def expected(text, items):
    found, hit, names = words(text), set(), set()
    for name, item in items:
        for w in windows(item):
            for i in range(len(found) - len(w) + 1):
                if tuple(found[i : i + len(w)]) == w:
                    hit |= set(range(i, i + len(w)))
                    names |= {str(name)} if name is not None else set()
    return len(found), hit, sorted(names)


def made_up(seed):
    rng = random.Random(seed)
    vocabulary = ["a", "B", "c", "é", "d4"]
    items = [(k, " ".join(rng.choices(vocabulary, k=rng.choice([0, 3, 7, 12, 25])))) for k in range(12)]
    items += [(3, items[2][1]), (None, "b b b b"), (50, None)]
    texts = [None, "", "...", "a-B,c"]
    for _ in range(60):
        text = rng.choices(vocabulary + ["z"], k=rng.randint(1, 40))
        if rng.random() < 0.7:
            text += words(rng.choice(items)[1])[rng.randint(0, 3) :] + rng.choices(vocabulary, k=4)
        texts.append(rng.choice([" ", ", "]).join(text))
    return items, list(enumerate(texts))


def check(spark, items, rows):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id int, text string, items string")
    bench = spark.createDataFrame(items, "item_id int, text string")
    got = {r.doc_id: r for r in find_leaks(docs, bench).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        n, hit, names = expected(text, items)
        spans = {w for r in got[i].leaks for w in range(r.start, r.end)}
        assert (got[i].n_words, spans, got[i]["items"]) == (n, hit, names), text


def test_leaks_match_a_plain_search(spark):
    for seed in range(3):
        check(spark, *made_up(seed))


def test_a_large_benchmark_is_matched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 20)
    check(spark, *made_up(7))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id int, text string")
    none = spark.createDataFrame([], "item_id int, text string")
    assert [tuple(r) for r in find_leaks(docs, none).collect()] == [(1, "a b c", 3, [], [])]
    assert find_leaks(docs.limit(0), none).count() == 0


def test_removed_passages_leave_the_rest(spark):
    item = "one two three four five six seven eight nine ten eleven"
    around = " ".join(f"w{k}" for k in range(30))
    split = item.replace("six", f"{item} six")
    rows = [(1, f"{around} {item.upper()}! End.", 7), (2, around, 7), (3, item, 7), (4, None, 7), (5, f"{around} {split} é", 7)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, leaks int")
    bench = spark.createDataFrame([(1, item)], "item_id int, text string")
    got = {r.doc_id: r.text for r in remove_leaks(docs, bench).collect()}
    assert got == {1: f"{around} ! End.", 2: around, 4: None, 5: f"{around}  é"}


def test_blocks_of_a_benchmark_remove_what_one_pass_does(spark, monkeypatch):
    items = [(k, " ".join(f"{c}{i}" for i in range(10))) for k, c in enumerate("abcdef")]
    rest = " ".join(f"w{i}" for i in range(14))
    # Pairs of leaks that only together cover most of a text, and leaks that appear when another is cut.
    rows = [(1, " ".join([rest, items[i][1], "x", items[j][1]])) for i in range(6) for j in range(i)]
    rows += [(2, f"{rest} {rest} {items[i][1].replace(' ', f' {items[j][1]} ', 1)} y") for i in range(6) for j in range(6) if i != j]
    rows += [(3, rest), (4, None), (5, f"{rest} {items[0][1]}, z")]
    docs = spark.createDataFrame(rows, "leaks int, text string")
    bench = spark.createDataFrame(items, "item_id int, text string")
    whole = sorted(map(tuple, remove_leaks(docs, bench).collect()), key=str)
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 10)
    assert sorted(map(tuple, remove_leaks(docs, bench).collect()), key=str) == whole
    assert {k for k, _ in whole} == {2, 3, 4, 5}
