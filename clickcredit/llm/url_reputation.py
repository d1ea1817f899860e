"""Blocks URLs by rules and by the reputation of their hosts.

A host with few judged pages tells little, so its share of bad pages is shrunk
towards that of its registered domain, the domain's towards that of its
suffix, and the suffix's towards that of all pages.  Each step is a
beta-binomial posterior whose prior weight follows from how much the shares
really differ at that level.  A host is blocked when even the lower bound of
its posterior is above a limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.plans import storage

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Suffixes of two labels under which domains are registered; any other suffix is the last label.
PAIRED_SUFFIXES = ("ac.uk", "co.uk", "gov.uk", "org.uk", "co.jp", "com.au", "com.br", "com.cn", "co.in", "co.kr", "co.nz", "co.za")

#: Words in host names of sites for advertising, gambling, adult content and medicine fraud.
SPAM_WORDS = ("ads", "adult", "bet", "bets", "casino", "pills", "poker", "porn", "sex", "slots", "spam", "viagra", "xxx")


@dataclass(frozen=True)
class Rule:
    """Allows or blocks the pages of ``site``, which is a host (with all its subdomains) and the start of a path."""

    verdict: str
    site: str


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next slash, question mark or hash, in ASCII lower case; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``site`` and ``verdict``; null if none does.

    The rules are a short list kept by hand; they become one expression.
    """
    found = F.lit(None).cast("struct<site: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.site), r.site)):
        domain, slash, rest = rule.site.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule.site).alias("site"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _domain_and_suffix(host: Column) -> tuple[Column, Column]:
    name = F.regexp_replace(F.regexp_replace(host, r"^.*@", ""), r":\d*$", "")
    labels = F.split(name, r"\.")
    paired = F.substring_index(name, ".", -2).isin(*PAIRED_SUFFIXES)
    numeric = name.rlike(r"^[\d.]+$") | (F.size(labels) == 1)
    size = F.when(paired, 2).otherwise(1)
    suffix = F.when(numeric, name).when(size == 2, F.substring_index(name, ".", -2)).otherwise(F.substring_index(name, ".", -1))
    domain = F.when(numeric, name).when(size == 2, F.substring_index(name, ".", -3)).otherwise(F.substring_index(name, ".", -2))
    return domain, suffix


def host_reputation(outcomes: DataFrame, bound: float = 3.0) -> DataFrame:
    """Posterior share of bad pages for every host of ``outcomes``.

    ``outcomes`` has ``host`` and ``bad`` (boolean; null for a page that wasn't
    judged).  Returns ``host``, ``pages`` (judged), ``share`` (posterior mean)
    and ``least_share``, ``bound`` standard deviations below it.  A host without
    judged pages has its domain's share.  A null host is taken as empty.
    """
    spark, root = outcomes.sparkSession, storage.job_root(outcomes.sparkSession, "host-reputation")
    hosts = outcomes.groupBy(F.coalesce("host", F.lit("")).alias("host")).agg(
        F.count("bad").alias("pages"), F.count_if("bad").alias("bad")
    )
    domain, suffix = _domain_and_suffix(F.col("host"))
    hosts = storage.cut_lineage(spark, hosts.withColumns({"domain": domain, "suffix": suffix}), root)
    total = hosts.agg(F.sum("bad"), F.sum("pages")).first()
    above = (0.5 + (total[0] or 0)) / (1 + (total[1] or 0))
    level = hosts.groupBy("suffix").agg(F.sum("bad").alias("bad"), F.sum("pages").alias("pages"))
    level = _shrunk(level.withColumn("prior", F.lit(above)))
    suffixes = level.select("suffix", F.col("share").alias("prior"))
    level = hosts.groupBy("suffix", "domain").agg(F.sum("bad").alias("bad"), F.sum("pages").alias("pages"))
    domains = _shrunk(level.join(suffixes, "suffix")).select("domain", F.col("share").alias("prior"))
    found = _shrunk(hosts.join(domains, "domain"))
    a, b = F.col("strength") * F.col("prior") + F.col("bad"), F.col("strength") * (1 - F.col("prior")) + F.col("pages") - F.col("bad")
    spread = F.sqrt(a * b / ((a + b) * (a + b) * (a + b + 1)))
    return found.select("host", "pages", "share", F.greatest(F.lit(0.0), F.col("share") - bound * spread).alias("least_share"))


def _shrunk(level: DataFrame) -> DataFrame:
    """Adds ``share`` and the prior's ``strength`` to rows with ``bad``, ``pages`` and ``prior``.

    The strength is fitted by moments: the more the shares scatter beyond
    chance, the less a row is drawn to its prior.
    """
    level = storage.cut_lineage(level.sparkSession, level, storage.job_root(level.sparkSession, "host-reputation"))
    chance = F.col("prior") * (1 - F.col("prior"))
    beyond, possible = level.agg(
        F.sum(F.pow(F.col("bad") - F.col("pages") * F.col("prior"), 2) - F.col("pages") * chance),
        F.sum(F.col("pages").cast("double") * (F.col("pages") - 1) * chance),
    ).first()
    alike = min(0.99, max(0.01, beyond / possible)) if possible else 0.5
    strength = (1 - alike) / alike
    share = (F.lit(strength) * F.col("prior") + F.col("bad")) / (strength + F.col("pages"))
    return level.withColumns({"strength": F.lit(strength), "share": share})


def judge_urls(
    pages: DataFrame, bad: Column, rules: Sequence[Rule], url_column: str = "url", limit: float = 0.5
) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to each page.

    ``bad`` is an expression over ``pages`` that judges a page's content, null
    where it can't.  The longest fitting rule decides; without one, a page is
    blocked when the lower bound of its host's share of bad pages is above
    ``limit``.  A null URL, or one without ``://``, has an empty host and path.
    Columns of ``pages`` with the new names are replaced.
    """
    names = ("host", "path", "rule", "verdict")
    url = F.col(url_column)
    hosts = host_reputation(pages.select(host_of(url).alias("host"), bad.alias("bad")))
    hosts = hosts.select(F.col("host").alias("_host"), (F.col("least_share") > limit).alias("_blocked"))
    hosts = storage.cut_lineage(pages.sparkSession, hosts, storage.job_root(pages.sparkSession, "host-reputation"))
    parsed = pages.withColumns({"_h": F.coalesce(host_of(url), F.lit("")), "_p": F.coalesce(path_of(url), F.lit(""))})
    parsed = parsed.withColumn("_rule", rule_for(F.col("_h"), F.col("_p"), rules))
    out = parsed.join(hosts, F.col("_h") == F.col("_host"), "left")
    return out.select(
        *(c for c in pages.columns if c not in names),
        F.col("_h").alias("host"),
        F.col("_p").alias("path"),
        F.col("_rule.site").alias("rule"),
        F.coalesce("_rule.verdict", F.when(F.col("_blocked"), "block").otherwise("allow")).alias("verdict"),
    )


def poor_text(text: Column) -> Column:
    """Whether a page's visible text is mostly junk: hardly any words, capitals throughout, or a symbol for every other word.

    Null for a null text.
    """
    words = F.regexp_count(text, F.lit(r"\S+"))
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|]+"))
    capitals, small = F.regexp_count(text, F.lit(r"\p{Lu}+")), F.regexp_count(text, F.lit(r"\p{Ll}+"))
    return (words < 20) | (2 * symbols > words) | (capitals > 2 * small)


def spam_address(url: Column) -> Column:
    """Whether a word of the host's name is one of ``SPAM_WORDS``."""
    return F.arrays_overlap(F.split(F.coalesce(host_of(url), F.lit("")), "[^a-z0-9]"), F.array(*map(F.lit, SPAM_WORDS)))
