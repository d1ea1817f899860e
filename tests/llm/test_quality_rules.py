"""Text statistics against plain counting, and outliers among made-up texts."""

import math
import random
import re

from clickcredit.llm.quality_rules import FEATURES, LIMIT, fit_profiles, with_statistics, with_verdict


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, copies = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            copies += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated)


def test_statistics_match_plain_counting(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t ", "a", "a b c d e\x0b\x0ca b c d e", "é🙂 #1 x <b>&|\n\n é🙂 #1 x <b>&|\n", "w " * 3000]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "$d ", "a b c d e f ", "\n"]) for _ in range(rng.randint(1, 60))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, n_words string")
    for r in with_statistics(docs).collect():
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == plain(r.text), r.text
        assert r.base_failed == (got[0] < 10 or 100 * got[4] > 20 * got[0])


def test_windows_whose_hashes_agree_in_part_are_no_repeats(spark):
    # The hashes of the windows that end in these two words agree in their last 40 bits.
    text = "a b c d n1959088 x a b c d n3071127 " + "one two three four five " * 2
    got = with_statistics(spark.createDataFrame([(text,)], "text string")).first()
    assert got.n_repeat_words == plain(text)[4] == 10


def test_outliers_are_rejected_and_usual_texts_kept(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 9)))
    rows = []
    for i in range(900):
        words = [word() for _ in range(rng.randint(12, 300))]
        junk = i % 9 == 0
        rows.append((i, " ".join(w + "$$$" if junk else w for w in words) + ".", rng.choice(["en", None]), f"s{i % 4}", junk))
    rows.append((900, None, "xx", None, True))
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string, kept boolean")
    statistics = with_statistics(docs.withColumnRenamed("kept", "junk")).cache()
    got = with_verdict(statistics, fit_profiles(statistics)).collect()
    assert len(got) == 901 and all(r.kept != r.junk for r in got)


def test_navigation_lists_are_rejected_and_clean_texts_kept(spark):
    # Made-up words: lists with a bar between links, which stand out only moderately, among sentences.
    rng = random.Random(8)
    words = lambda n: ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(n)]
    rows = [(" | ".join(words(rng.randint(16, 22))), f"s{i % 4}", True) for i in range(28)]
    rows += [(" ".join(words(rng.randint(12, 300))) + ".", f"s{i % 4}", False) for i in range(870)]
    statistics = with_statistics(spark.createDataFrame(rows, "text string, source string, listed boolean")).cache()
    got = with_verdict(statistics, fit_profiles(statistics, ["source"]), ["source"]).collect()
    assert len(got) == len(rows) and all(r.kept != r.listed for r in got)


def test_the_limit_rejects_one_usual_text_in_ten_thousand():
    # Chance of a larger value in a chi-square distribution with four degrees of freedom.
    assert len(FEATURES) == 4 and math.isclose(math.exp(-LIMIT / 2) * (1 + LIMIT / 2), 1e-4, rel_tol=1e-3)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id int, text string, lang string, source string")
    statistics = with_statistics(docs)
    assert with_verdict(statistics, fit_profiles(statistics)).count() == 0


def test_the_tightest_of_several_starts_wins(spark):
    # Three quarters of the vectors lie close together; a start among the others would settle on a wider part.
    rng = random.Random(3)
    near = [(False, *(rng.gauss(0, 0.01) for _ in FEATURES)) for _ in range(800)]
    far = [(False, *(rng.gauss(4, 3) for _ in FEATURES)) for _ in range(200)]
    columns = ", ".join(f"{f} double" for f in FEATURES)
    statistics = spark.createDataFrame(near + far, f"base_failed boolean, {columns}")
    profile = fit_profiles(statistics, []).first().profile
    assert all(abs(profile[f"m{i}"]) < 0.05 for i in range(len(FEATURES)))
    limits = list(FEATURES.values())
    assert all(limits[i] <= profile[f"l{i}{i}"] < 1.1 * limits[i] for i in range(len(FEATURES)))
