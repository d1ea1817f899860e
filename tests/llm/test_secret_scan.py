"""Secret spans against a plain search; the ledger by what a second run scans.

All credentials here are made up for the test.
"""

import os
import re

from pyspark.sql import functions as F

from clickcredit.llm.secret_scan import RULES, SecretRule, redacted, scan_secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
KEY = "AKIA" + "ABCDEFGH12345678"
TEXTS = [
    None,
    "",
    "no secrets: face, token = abc",
    f"é🙂 Token='abcdef' and {KEY}Z9 then {'0a' * 12}",
    "token=token: abcdefgh password = token=123456",
    "AKIAAKIAAKIASHORT AKIA" + "AKIA" * 5,
    "x" + "deadbeef" * 3 + "deadbee g" + "1" * 23,
    f'api_key: "{"f0" * 20}" APIKEY=={"A" * 7}',
    "secret:" + "é" * 8 + " SECRET : a-b_c.d",
    f"{'word ' * 30000}passwd=hunter22",
]


def plain(text):
    text, out = text or "", []
    for kind, k, found in (
        ("assign", 0, [m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 6]),
        ("access", 1, [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]),
        ("hex", 2, [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]),
    ):
        out += [(start, k, kind, end) for start, end in found]
    return [(start, kind, end) for start, _, kind, end in sorted(out)]


def test_spans_and_masks(spark, scratch_dir):
    ledger = os.path.join(scratch_dir, "secrets-a")
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS * 2)], "path int, text string, blob int").repartition(3)
    got = scan_secrets(docs, ledger).withColumn("masked", redacted(F.col("text"), F.col("findings"))).collect()
    assert len(got) == 2 * len(TEXTS)
    for r in got:
        want = plain(r.text)
        assert [tuple(f) for f in r.findings] == want
        clean, at = "", 0
        for start, _, end in want:
            clean += (r.text[at:start] + "[REDACTED]") if start >= at else ""
            at = max(at, end)
        assert r.masked == (clean + r.text[at:] if want else r.text)
    assert spark.read.parquet(ledger).count() == len(TEXTS) - 1


def test_private_keys_are_masked_with_their_headers(spark, scratch_dir):
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers, body = "\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n", "Zm9v+/YmFy\n" * 2000
    texts = [f"a {begin}{headers}{body}{end} b-c {begin}\n{body}{end} d", f"a {begin}{headers}{body}- b {begin}\n{body}{end} c"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "path int, text string")
    found = scan_secrets(docs, os.path.join(scratch_dir, "secrets-c"))
    got = {r.path: r.masked for r in found.select("path", redacted(F.col("text"), F.col("findings")).alias("masked")).collect()}
    assert got == {0: "a [REDACTED] b-c [REDACTED] d", 1: "a [REDACTED]- b [REDACTED] c"}


def test_only_new_texts_and_rules_are_scanned(spark, scratch_dir):
    ledger = os.path.join(scratch_dir, "secrets-b")
    schema = "path int, text string"
    scan_secrets(spark.createDataFrame([(1, "token=abcdef"), (2, "plain")], schema), ledger).count()
    more = spark.createDataFrame([(1, "token=abcdef"), (3, "token=abcdef"), (4, "token=123456")], schema)
    got = {r.path: [tuple(f) for f in r.findings] for r in scan_secrets(more, ledger).collect()}
    assert got == dict.fromkeys((1, 3, 4), [(0, "assign", 12)])
    assert spark.read.parquet(ledger).count() == 3
    rules = [*RULES[1:], SecretRule("assign", "to(ken)=1", version=2)]
    got = {r.path: [tuple(f) for f in r.findings] for r in scan_secrets(more, ledger, rules).collect()}
    assert got == {1: [], 3: [], 4: [(0, "assign", 7)]}
    added = spark.read.parquet(ledger).where("array_contains(rules, 'assign@2')")
    assert {tuple(r.rules) for r in added.collect()} == {("assign@2",)} and added.count() == 2
    assert scan_secrets(more.limit(0), ledger).count() == 0
