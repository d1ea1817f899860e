"""Finds secrets in versioned texts with a ledger of what was scanned before.

A text is known by the SHA-256 of its content.  The ledger says which contents
were scanned by which version of which rule and what was found, so a run scans
each new content once, however many paths and versions hold it, and after a
rule changes only that rule is run again.  Findings are then joined back to
every path.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.sparse_join import join_few
from clickcredit.plans import storage


@dataclass(frozen=True)
class SecretRule:
    """A pattern whose matches are secrets if group ``group`` has ``least`` characters.

    ``literal`` is a text that every match holds, which is quick to look for.
    A changed pattern needs a new ``version``.
    """

    kind: str
    pattern: str
    version: int = 1
    group: int = 0
    least: int = 0
    literal: str | None = None

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", literal="AKIA"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    # A key reaches to its end line, whatever headers it has; one that is cut off, to the first hyphen after its headers.
    SecretRule(
        "pem",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
        r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----|(?:\s*+(?:Proc-Type|DEK-Info):[^\r\n]*+)*+[^-]*)",
        version=2,
        literal="PRIVATE KEY-----",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}", literal="_"),
)

_FINDINGS = "array<struct<start: int, kind: string, end: int>>"
_LEDGER = f"blob string, rules array<string>, findings {_FINDINGS}"


def _found(text: Column, rule: SecretRule) -> Column:
    """Spans of a rule's matches, left to right, in characters.

    The text between matches and the matches themselves, in turn, give each
    match its place.
    """
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("before"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    none = F.lit(None).cast(_FINDINGS)

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["before"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        new = F.array(F.struct(start.alias("start"), F.lit(rule.kind).alias("kind"), end.alias("end")))
        counts = F.length(piece["value"]) >= max(1, rule.least)
        return F.struct(end.alias("at"), F.when(counts, F.concat(state["spans"], new)).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_FINDINGS).alias("spans"))
    spans = F.aggregate(pieces, start, add, lambda state: state["spans"])
    maybe = text.rlike(rule.pattern)
    if rule.literal:
        maybe = F.when(F.contains(text, F.lit(rule.literal)), maybe).otherwise(False)
    return F.coalesce(F.when(maybe, spans).otherwise(none), F.array().cast(_FINDINGS))


def scan_secrets(versions: DataFrame, ledger: str, rules: Sequence[SecretRule] = RULES, text_column: str = "text") -> DataFrame:
    """Adds ``blob`` (SHA-256 of the text) and ``findings`` to each row of ``versions``.

    ``ledger`` is a Parquet folder, made if missing, to which the run adds what
    it scanned.  Findings are structs of ``start``, ``kind`` and ``end`` in
    characters, the end exclusive, by start and then in the order of ``rules``.
    A null text counts as empty.  Input columns ``blob`` and ``findings`` are
    replaced.  A run that stops leaves the ledger as it was or complete; the
    next one scans what is missing.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], _LEDGER).write.mode("ignore").parquet(ledger)
    names = [c for c in versions.columns if c not in ("blob", "findings")]
    text = F.coalesce(F.col(text_column), F.lit(""))
    versions = versions.select(*names, F.sha2(text, 256).alias("blob"))
    wanted = F.array(*(F.lit(r.key) for r in rules))

    known = spark.read.schema(_LEDGER).parquet(ledger)
    done = known.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("done"))
    blobs = versions.groupBy("blob").agg(F.first(text).alias("text")).join(done, "blob", "left")
    open_rules = F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>")))
    blobs = blobs.withColumn("rules", open_rules).where(F.size("rules") > 0)
    found = F.concat(
        *(F.when(F.array_contains("rules", r.key), _found(F.col("text"), r)).otherwise(F.array().cast(_FINDINGS)) for r in rules)
    )
    blobs.select("blob", "rules", found.alias("findings")).write.mode("append").parquet(ledger)

    order = {r.kind: k for k, r in enumerate(rules)}
    place = F.element_at(F.create_map(*(F.lit(x) for kind, k in order.items() for x in (kind, k))), F.col("f.kind"))
    found = spark.read.schema(_LEDGER).parquet(ledger).where(F.size("findings") > 0)
    # Findings of replaced rule versions stay in the ledger but aren't reported.
    current = F.arrays_overlap("rules", wanted)
    rows = found.where(current).select("blob", "rules", F.explode("findings").alias("f"))
    keys = F.create_map(*(F.lit(x) for r in rules for x in (r.kind, r.key)))
    rows = rows.where(F.array_contains("rules", F.element_at(keys, F.col("f.kind"))))
    rows = rows.groupBy("blob").agg(F.sort_array(F.collect_set(F.struct("f.start", place.alias("place"), "f.kind", "f.end"))).alias("findings"))
    rows = rows.withColumn("findings", F.transform("findings", lambda f: F.struct(f["start"], f["kind"], f["end"])))
    rows = storage.cut_lineage(spark, rows, storage.job_root(spark, "secret-scan"))
    joined = join_few(versions, rows, "blob", "left")
    return joined.select(*names, "blob", F.coalesce("findings", F.array().cast(_FINDINGS)).alias("findings"))


def redacted(text: Column, findings: Column, mask: str = "[REDACTED]") -> Column:
    """``text`` with every finding replaced by ``mask``; overlapping findings share one."""

    def add(state: Column, f: Column) -> Column:
        before = F.substring(text, state["at"] + 1, f["start"] - state["at"])
        new = f["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], f["end"]).alias("at"),
            F.when(new, F.concat(state["out"], before, F.lit(mask))).otherwise(state["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    end = F.aggregate(findings, start, add, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(findings) > 0, end).otherwise(text)
