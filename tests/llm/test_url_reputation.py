"""URL parsing, rules and host reputations."""

from pyspark.sql import functions as F

from clickcredit.llm.url_reputation import Rule, host_reputation, judge_urls, poor_text, spam_address

RULES = [Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/")]


def test_parts_and_rules(spark):
    cases = {
        "https://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/fr": ("example.net", "/fr", "net/", "block"),
        "http://example.net?x": ("example.net", "", None, "allow"),
        "http://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
        "x://example.com/de/#://q": ("example.com", "/de/", "example.com/de/", "block"),
        "//example.net/a": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(k, url, "old") for k, url in enumerate(cases)]
    pages = spark.createDataFrame(rows, "page_id int, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, F.lit(None).cast("boolean"), RULES).collect()}
    assert got == dict(enumerate(cases.values()))
    assert judge_urls(pages.limit(0), F.lit(True), RULES).count() == 0


def test_few_pages_are_drawn_to_their_domain(spark):
    rows = [("spam.bad.org", True)] * 60 + [("more.bad.org", True)] * 40 + [("new.bad.org", None), ("once.good.org", True)]
    rows += [(f"h{k}.good.org", k % 20 == 0) for k in range(200)] + [("big.good.org", False)] * 90 + [(None, False)]
    got = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert got["spam.bad.org"].least_share > 0.5 > got["once.good.org"].least_share
    assert got["new.bad.org"].share > 0.6 and got["new.bad.org"].pages == 0
    assert got["big.good.org"].share < got["h1.good.org"].share < got["once.good.org"].share
    assert got[""].pages == 1


def test_pages_of_poor_hosts_are_blocked(spark):
    # Made-up pages: a host of junk with one decent page, a decent one with some junk, and an unknown one.
    good, junk = "some plain words in a sentence. " * 9, "$$$ WIN ### NOW " * 9
    rows = [("http://junk.site.org/", junk)] * 40 + [("http://junk.site.org/fine", good), ("http://junk.site.org/en/", junk)]
    rows += [(f"http://h{k % 9}.fair.org/", good if k % 7 else junk) for k in range(200)] + [("http://new.org", None)]
    pages = spark.createDataFrame(rows, "url string, text string")
    got = judge_urls(pages, poor_text(F.col("text")), [Rule("allow", "site.org/en/")]).collect()
    assert all((r.verdict == "block") == (r.host == "junk.site.org" and r.path != "/en/") for r in got) and len(got) == len(rows)


def test_poor_pages_by_text_and_address(spark):
    texts = {None: None, "": True, "few words": True, "plain words " * 15: False, "PLAIN WORDS " * 15: True, "a | | " * 15: True}
    got = spark.createDataFrame([(t,) for t in texts], "text string").select("text", poor_text(F.col("text")).alias("poor")).collect()
    assert {r.text: r.poor for r in got} == texts
    urls = {None: False, "": False, "http://m.best-casino.org/": True, "http://casinos.org/casino": False, "x://ADS.org": True}
    got = spark.createDataFrame([(u,) for u in urls], "url string").select("url", spam_address(F.col("url")).alias("spam")).collect()
    assert {r.url: r.spam for r in got} == urls
