"""Quality rules for text: fixed limits, and outliers among texts of their kind.

Each text becomes a short vector of statistics.  For every language and source
the usual vectors are described by a minimum-covariance-determinant estimate:
the mean and covariance of the tightest three quarters.  Refitting to the
nearest texts tightens an estimate, but where it ends depends on where it
starts, so several starts are refitted and the one with the smallest
determinant is taken.  A text is rejected when its Mahalanobis
distance from that is far beyond what chance gives.  Everything is made of
built-in column functions and grouped sums.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.plans import storage

#: Words in a window that counts as repeated when the text holds it twice.
WINDOW = 5
#: Squared distance beyond which a text is rejected.  Chance alone takes one usual text in 10,000 that far:
#: the quantile of the chi-square distribution with a degree of freedom for each of the four statistics.
LIMIT = 23.513
#: Share of each group that its estimate rests on.
COVERED = 0.75
#: Brings the covariance of the nearest three quarters up to that of a whole normal sample in four dimensions.
CONSISTENCY = 1.49
#: Refits of each estimate.
REFITS = 3
#: Estimates start around these quantiles of each statistic.
STARTS = (0.25, 0.5, 0.75)
#: Texts that the estimate of all texts counts for in the estimate of a group.
PRIOR_TEXTS = 50

#: Statistics with the spread that is always granted, so that a group of equal texts rejects no slight difference.
FEATURES = {"f_symbols": 0.06, "f_length": 0.5, "f_other": 0.25, "f_lines": 0.12}
_DIMENSIONS = range(len(FEATURES))
_PAIRS = [(i, j) for i in _DIMENSIONS for j in range(i + 1)]

_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def with_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Adds counts over each whole text, the base verdict and the vector of statistics.

    Words are runs of anything but white space (space and the controls tab to
    carriage return).  ``word_chars``: characters in words; ``n_symbols``:
    characters of ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an
    earlier line; ``n_repeat_words``: words in five-word windows that the text
    holds twice or more; ``base_failed``: under 10 words, or over a fifth of
    them repeated.  A null text has no words.  Columns of these names are replaced.
    """
    names = [c for c in docs.columns if c not in {*_STATISTICS, *FEATURES}]
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = _let(words, lambda found: F.struct(
        F.size(found).cast("long").alias("n_words"),
        F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
        _repeated_words(found).alias("n_repeat_words"),
    ))
    of_lines = _let(lines, lambda found: F.struct(
        F.size(found).alias("_lines"), (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines")
    ))
    # Generated rows are computed once, whatever is later filtered or derived from them.
    out = docs.select(*names, F.inline(F.array(F.struct(
        counted.alias("_counted"),
        of_lines.alias("_of_lines"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"[\p{Ll}\s]+", "")).alias("_other"),
    ))))
    out = out.select(*names, "_counted.*", "_of_lines.*", "n_symbols", "_other")
    # A few usual words are added, as the shares of a short text scatter widely.
    usual = F.col("n_words") + 20
    return out.select(
        *names,
        *_STATISTICS[:-1],
        ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed"),
        (F.col("n_symbols") / usual).alias("f_symbols"),
        ((F.col("word_chars") + 20 * 5) / usual).alias("f_length"),
        ((F.col("_other") + 20 * 0.3) / usual).alias("f_other"),
        (F.col("n_dup_lines") / (F.col("_lines") + 5)).alias("f_lines"),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words in windows that occur twice or more."""
    last = F.size(words) - WINDOW
    places = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    windows = _let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.transform(places, lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(WINDOW)))),
    )
    none = F.lit(0).cast("long")
    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _covered(w)).otherwise(none))


def _covered(windows: Column) -> Column:
    # Each window's hash with its place, so that equal windows sort next to each other.
    keyed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("hash"), i.alias("place"))))

    def same(x: Column, y: Column) -> Column:
        return F.coalesce(x["hash"] == y["hash"], F.lit(False))

    repeated = _let(keyed, lambda k: F.filter(k, lambda x, i: same(x, F.get(k, i - 1)) | same(x, F.get(k, i + 1))))
    places = F.sort_array(F.transform(repeated, lambda x: x["place"].cast("long")))
    size = F.lit(WINDOW).cast("long")
    steps = _let(places, lambda p: F.transform(p, lambda x, i: F.least(size, F.coalesce(F.get(p, i + 1) - x, size))))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)


def fit_profiles(statistics: DataFrame, keys: Sequence[str] = ("lang", "source")) -> DataFrame:
    """Robust mean (``m*``) and Cholesky factor (``l*``) of the vectors of each group, in the column ``profile``.

    Groups are the distinct values of ``keys``, null included.  The estimate of
    a small group leans on that of all texts.  Texts that fail the base rules
    don't count.  ``statistics`` is read several times; pass a written table.
    """
    spark, root = statistics.sparkSession, storage.job_root(statistics.sparkSession, "quality-rules")
    rows = statistics.where("NOT base_failed").select(*keys, *FEATURES)
    whole = {f"m{i}": 0.0 for i in _DIMENSIONS}
    whole |= {f"l{i}{j}": 3 * list(FEATURES.values())[i] if i == j else 0.0 for i, j in _PAIRS}
    best = _tightest(spark, rows, [], whole, None, root).first()
    if best is not None:
        whole = best["profile"].asDict()
    groups = _tightest(spark, rows, keys, whole, whole, root)
    missing = statistics.select(*keys).distinct().join(groups.select(*(F.col(k).alias(f"_{k}") for k in keys)), _same(keys), "left_anti")
    groups = groups.unionByName(missing.withColumn("profile", F.struct(*(F.lit(v).alias(k) for k, v in whole.items()))))
    return storage.cut_lineage(spark, groups, root)


def _tightest(spark, rows: DataFrame, keys: Sequence[str], first: dict[str, float], prior: dict[str, float] | None, root: str) -> DataFrame:
    """Of the estimates that each group's starts lead to, the one with the smallest determinant.

    Starts have the covariance of ``first``.
    """
    quantiles = rows.groupBy(*keys).agg(*(F.percentile_approx(f, list(STARTS)).alias(f) for f in FEATURES)).where(F.col(next(iter(FEATURES))).isNotNull())
    spread = [F.lit(v).alias(k) for k, v in first.items() if k.startswith("l")]
    starts = [
        F.struct(F.lit(k).alias("start"), F.struct(*(F.get(f, F.lit(k)).alias(f"m{i}") for i, f in enumerate(FEATURES)), *spread).alias("profile"))
        for k in range(len(STARTS))
    ]
    found = storage.cut_lineage(spark, quantiles.select(*keys, F.inline(F.array(*starts))), root)
    for _ in range(REFITS):
        found = storage.cut_lineage(spark, _refitted(_with_profile(rows, found, keys), [*keys, "start"], prior), root)
    determinant = F.lit(1.0)
    for i in _DIMENSIONS:
        determinant = determinant * F.col(f"profile.l{i}{i}") ** 2
    best = found.groupBy(*keys).agg(F.min_by("profile", F.struct(determinant, "start")).alias("profile"))
    return best.where("profile IS NOT NULL")


def _same(keys: Sequence[str]) -> Column:
    match = F.lit(True)
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return match


def _with_profile(rows: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    groups = groups.withColumnsRenamed({k: f"_{k}" for k in keys})
    return rows.join(groups, _same(keys)).drop(*(f"_{k}" for k in keys))


def _distance() -> Column:
    """Squared Mahalanobis distance of a row's vector, by forward substitution."""
    solved: list[Column] = []
    for i, f in enumerate(FEATURES):
        rest = F.col(f) - F.col(f"profile.m{i}")
        for j in range(i):
            rest = rest - F.col(f"profile.l{i}{j}") * solved[j]
        solved.append(rest / F.col(f"profile.l{i}{i}"))
    return sum((x * x for x in solved[1:]), solved[0] * solved[0])


def _refitted(rows: DataFrame, keys: Sequence[str], prior: dict[str, float] | None) -> DataFrame:
    """One refit: mean and covariance of each group's nearest texts.

    Texts are counted and summed by steps of distance first, so a group of any
    size comes down to a few hundred rows before its nearest ones are chosen.
    """
    step = F.floor(16 * F.log2(_distance() + 1e-3)).alias("step")
    sums = [F.sum(f).alias(f"s{i}") for i, f in enumerate(FEATURES)]
    names = list(FEATURES)
    squares = [F.sum(F.col(names[i]) * F.col(names[j])).alias(f"q{i}{j}") for i, j in _PAIRS]
    steps = rows.groupBy(*keys, step).agg(F.count("*").alias("n"), *sums, *squares)
    within = Window.partitionBy(*keys)
    before = F.sum("n").over(within.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    near = steps.withColumns({"before": before, "all": F.sum("n").over(within)}).where(F.col("before") < COVERED * F.col("all"))
    totals = near.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in ["n", *(f"s{i}" for i in _DIMENSIONS), *(f"q{i}{j}" for i, j in _PAIRS)]))

    own = PRIOR_TEXTS if prior else 0
    weight = F.col("n") + own
    means = {f"m{i}": (F.col(f"s{i}") + (own * prior[f"m{i}"] if prior else 0)) / weight for i in _DIMENSIONS}
    out = totals.withColumns(means)
    floors = list(FEATURES.values())
    covariance = {}
    for i, j in _PAIRS:
        spread = F.col(f"q{i}{j}") - F.col("n") * (F.col(f"s{i}") / F.col("n")) * (F.col(f"s{j}") / F.col("n"))
        usual = own * sum(prior[f"l{i}{k}"] * prior[f"l{j}{k}"] for k in range(j + 1)) if prior else 0.0
        covariance[f"c{i}{j}"] = (CONSISTENCY * spread + usual) / weight + (floors[i] ** 2 if i == j else 0.0)
    out = out.withColumns(covariance)
    for i, j in _PAIRS:
        rest = F.col(f"c{i}{j}")
        for k in range(j):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        factor = F.sqrt(F.greatest(rest, F.lit(floors[i] ** 2 / 4))) if i == j else rest / F.col(f"l{j}{j}")
        out = out.withColumn(f"l{i}{j}", factor)
    return out.select(*keys, F.struct(*means, *(f"l{i}{j}" for i, j in _PAIRS)).alias("profile"))


def with_verdict(statistics: DataFrame, profiles: DataFrame, keys: Sequence[str] = ("lang", "source")) -> DataFrame:
    """Adds ``distance`` (squared) and ``kept``, and drops the vector.

    A text is kept if it passes the base rules and lies within ``LIMIT`` of its
    group's profile.
    """
    names = [c for c in statistics.columns if c not in FEATURES and c not in ("distance", "kept", "profile")]
    out = _with_profile(statistics.drop("profile"), profiles, keys).withColumn("_distance", _distance())
    kept = ~F.col("base_failed") & (F.col("_distance") <= LIMIT)
    return out.select(*names, F.col("_distance").alias("distance"), kept.alias("kept"))
