"""Document counts against plain Python, and verdicts that do not depend on the order of rules."""

import random
import re
from collections import Counter

from sessionrec.llm import quality_rules
from sessionrec.llm.quality_rules import RULES, accepted, apply_rules, measure


def plain(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    inside = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def texts() -> list:
    draw = random.Random(3)
    made = [" ".join(draw.choice("a b c".split()) for _ in range(draw.randrange(60))) for _ in range(60)]
    made += ["\n".join(draw.choice(["x y", "é ü\t", "", " ", "#|<>", "one"]) for _ in range(draw.randrange(12))) for _ in range(60)]
    passage = " ".join(f"w{i}" for i in range(40))
    return [None, "", " \n\t ", "one", "a b c d e f g h", "a b c d e f g h " * 2, f"{passage} x {passage}", "\u00a0 \u2003 \x85 x",
            "w " * 20000, "z" * 50000, *made]


def test_counts_match_plain_python(spark):
    rows = [(i, t, "clash") for i, t in enumerate(texts())]
    got = {r["doc_id"]: tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
           for r in measure(spark.createDataFrame(rows, "doc_id int, text string, n_words string")).collect()}
    assert got == {i: plain(t or "") for i, t, _ in rows}


def test_order_of_rules_never_changes_the_verdict(spark, monkeypatch):
    good = [" ".join(f"word{i * j}" for j in range(30)) for i in range(1, 20)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts(), *good])], "doc_id int, text string")
    kept = []
    for order in (list(RULES), list(reversed(RULES))):
        monkeypatch.setattr(quality_rules, "order_rules", lambda *a, order=order: order)
        kept.append({r["doc_id"]: r["kept"] for r in apply_rules(docs).collect()})
    assert kept[0] == kept[1] and set(kept[0].values()) == {False, True}


def test_accepted_rows_are_those_that_the_rules_keep(spark):
    """Also with columns named like the counts, and repeated rows and ids."""
    good = [" ".join(f"word{i * j}" for j in range(30)) for i in range(1, 20)]
    rows = [(i % 150, t, "x", i) for i, t in enumerate([*texts(), *good, good[0]])]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_words string, facts int")
    want = [r for r, kept in zip(rows, [r["kept"] for r in apply_rules(docs.selectExpr("facts AS doc_id", "text")).orderBy("doc_id").collect()],
                                 strict=True) if kept]
    assert len(want) >= 20
    assert sorted((tuple(r) for r in accepted(docs).collect()), key=lambda r: r[3]) == want
    assert accepted(docs.limit(0)).count() == 0


def test_scripts_without_case_are_not_capitals(spark):
    """Invented sentences; a few Latin capitals among them change nothing."""
    sentences = ["ذهب الولد إلى المدرسة في الصباح الباكر ثم عاد", "הילד הלך לבית הספר בבוקר ואז חזר הביתה", "लड़का सुबह जल्दी स्कूल गया और फिर घर आया",
                 "소년은 아침 일찍 학교에 갔다가 저녁에 집으로 돌아왔다"]
    good = [" ".join(f"{word}{i}" for i in range(4) for word in s.split()) for s in sentences]
    capitals = " ".join(f"ÉCOLE{i} HOUSE{i}" for i in range(20))
    rows = list(enumerate([*good, *[f"{t} USB" for t in good], capitals, f"{capitals} {sentences[0]}", "12 34 " * 20]))
    kept = {r["doc_id"]: r["kept"] for r in apply_rules(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert kept == {i: i < 8 for i, _ in rows}


def test_every_rule_takes_part_and_empty_tables_work(spark):
    empty = spark.createDataFrame([], "doc_id int, text string")
    assert sorted(quality_rules.order_rules(empty, RULES)) == sorted(RULES)
    assert apply_rules(empty).count() == 0


def test_rules_that_need_dear_counts_come_last(spark):
    """All rules reject every text, so only the cost of finding their counts can order them."""
    passage = " ".join(f"w{i}" for i in range(1500))
    docs = spark.createDataFrame([(i, f"{passage} {i} {passage}") for i in range(200)], "doc_id int, text string")
    rules = {f"{cost}{i}": f"{count} > {i}" for i in range(4) for cost, count in (("dear", "n_repeat_words"), ("cheap", "length(text)"))}
    assert [name[:-1] for name in quality_rules.order_rules(docs, rules)] == ["cheap"] * 4 + ["dear"] * 4
