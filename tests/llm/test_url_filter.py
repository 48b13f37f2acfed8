"""URL parts and rules on worked cases; character models against a plain-Python build."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sessionrec.llm.url_filter import CLASSES, character_models, grams, judge

CASES = {
    "http://a.com": ("a.com", "", None),
    "http://A.com/x?y#z": ("a.com", "/x", "com/"),
    "https://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/"),
    "https://b.example.com/en/1": ("b.example.com", "/en/1", "example.com/en/"),
    "https://badexample.com/en/1": ("badexample.com", "/en/1", "com/"),
    "https://b.example.com/EN/1": ("b.example.com", "/EN/1", "com/"),
    "x://q.net/fr/a://b.com/": ("q.net", "/fr/a://b.com/", "net/fr/"),
    "://net/es/": ("net", "/es/", "net/es/"),
    "no scheme": ("", "", None), "": ("", "", None), "http://?a": ("", "", None),
    "http://é.org\n/p\nq?r": ("é.org\n", "/p\nq", None),
}


def test_parts_and_rules(spark):
    rows = spark.createDataFrame([(u, u, 1) for u in CASES] + [(None, None, 1), ("http://a.com", "http://a.com", 2)],
                                 "page_id string, url string, host int")
    got = judge(rows).collect()
    assert len(got) == len(CASES) + 2
    for r in got:
        assert (r["host"], r["path"], r["rule"]) == CASES.get(r["page_id"], ("", "", None)), r
        assert r["verdict"] in ("allow", "block")
        if r["rule"]:
            assert (r["verdict"] == "allow") == (r["rule"] in ("com/", "www.example.com/en/"))


def test_pages_like_rejected_ones_are_blocked(spark):
    rows = [(f"https://s{i % 7}.com/shop/item-{i}",) for i in range(80)] + [(f"https://s{i % 7}.net/fr/casino-win-{i}",) for i in range(80)]
    new = ["https://q.org/shop/item-5", "https://q.org/fr/casino-win-9"]
    pages = spark.createDataFrame(rows + [(u,) for u in new], "url string").withColumn("page_id", F.col("url"))
    got = {r["page_id"]: r["verdict"] for r in judge(pages).collect()}
    assert [got[u] for u in new] == ["allow", "block"]


def test_models_match_a_plain_build(spark):
    urls = [("ab.a/-", True), ("ab.ba", True), ("b9x?", False), ("", False), ("aaaa", False)]
    rows = spark.createDataFrame(urls, "url string, accepted boolean").withColumn("grams", grams(F.col("url"), F.lit("")))
    model = character_models(rows).first()["model"]

    def classes(text):
        return [0, 0, 0] + [CLASSES.find("0" if c.isdigit() else c) + 1 or 31 for c in text]

    counts = {kind: Counter(tuple(c[i - n:i + 1]) for url, k in urls if k == kind for c in [classes(url)]
                            for i in range(3, len(c)) for n in range(4)) for kind in (True, False)}

    def p(kind, gram):
        if not gram:
            return 1 / 32
        after = [counts[kind][(*gram[:-1], c)] for c in range(32)]
        kinds = max(1, sum(n > 0 for n in after))
        return (after[gram[-1]] + kinds * p(kind, gram[1:])) / (sum(after) + kinds)

    for gram in [(0, 0, 0, 1), (1, 2, 29, 1), (1, 1, 1, 1), (5, 6, 7, 8), (2, 27, 24, 31)]:
        at = sum(c * 32 ** (3 - i) for i, c in enumerate(gram))
        assert model[at] == pytest.approx(math.log(p(True, gram)) - math.log(p(False, gram)))


def test_tables_without_examples_of_both_kinds(spark):
    assert judge(spark.createDataFrame([], "page_id int, url string")).count() == 0
    only = spark.createDataFrame([(1, "http://a.org/x"), (2, None)], "page_id int, url string")
    assert {r["verdict"] for r in judge(only).collect()} == {"allow"}
