"""Personal data spans against a plain-Python scan with the same patterns."""

import hashlib
import os
import re

from pyspark.sql import functions as F

from sessionrec.llm.personal_data import BASE, find_personal_data, personal_data_spans, redact, span_list

# Made-up personal data, valid and invalid.
TEXTS = [
    None, "", " ", "no data at all", "mail a.b+c@x-y.example.org. or @x.y, a@b, a@b.c_d@e.f.g",
    "a@b.com_x@y.z then q@w.e", "ip 10.0.0.1 1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.255 1.2.3 0.0.0.0",
    "card 4111 1111 1111 1111, 4111111111111112 4111-1111-1111-1111 0 1 2 378282246310005",
    "call +1 (415) 555-2671 or +12 or +1234567890123456 or +49 30 1234567. +", "é😀 +1 (415) 555-2671 😀 z@é.fr z@q.fr",
    "IBAN GB82 WEST 1234 5698 7654 32 and DE89370400440532013000 and DE89370400440532013001",
    "ssn 078-05-1120", "part 078-05-1120", "1 " * 3000, "a" * 30000, "9" * 20000, "+1" + "(" * 5000, "x@y.z " * 400,
    "1.1.1.1@b.c +1.1.1.1.1.1 4111111111111111@x.y",
]


def luhn(number: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(number)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def scan(text: str) -> list[tuple]:
    found = []

    def take(kind, pattern, valid):
        found.extend((m.start(), BASE.index(kind), f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if valid(m[0]))

    def only(m):
        return re.sub("[^0-9]", "", m)

    if "@" in text:
        take("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True)
    take("ip", r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split(".")))
    take("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(only(m)) <= 19 and luhn(only(m)))
    take("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(only(m)) <= 15)
    return [x[2] for x in sorted(found)]


def test_base_spans_match_a_plain_scan(spark):
    rows = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(TEXTS)], "doc_id int, text string, spans int, _words int")
    base = F.filter("spans", lambda s: s["kind"].isin(BASE))
    got = {r[0]: r[1] for r in find_personal_data(rows).select("doc_id", span_list(base)).collect()}
    assert got == {i: ",".join(scan(t or "")) for i, t in enumerate(TEXTS)}
    assert hashlib.sha256(got[0].encode()).hexdigest().startswith("e3b0c442")


def test_checks_and_context_decide_the_further_kinds(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id int, text string")
    found = {r["doc_id"]: [TEXTS[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"] if s["kind"] not in BASE]
             for r in find_personal_data(rows).collect()}
    assert {k: v for k, v in found.items() if v} == {
        10: ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"], 11: ["078-05-1120"]}


def test_redaction_replaces_spans_and_nothing_else(spark):
    rows = spark.createDataFrame([(0, "é a@b.cd, 1.2.3.4@x.yz end"), (1, "clean"), (2, None)], "doc_id int, text string")
    out = {r[0]: r[1] for r in find_personal_data(rows).select("doc_id", redact(F.col("text"), F.col("spans"))).collect()}
    assert out == {0: "é [EMAIL], [EMAIL] end", 1: "clean", 2: ""}


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_counts_add_up_on_the_test_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = personal_data_spans(spark, folder).collect()
    assert sum(r["n_card"] for r in rows) > 0
    for r in rows:
        kinds = [s.split(":")[0] for s in r["spans"].split(",") if s]
        assert [r[f"n_{k}"] for k in BASE] == [kinds.count(k) for k in BASE]
