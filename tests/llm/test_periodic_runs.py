"""Periodic runs against a search of every period at every start."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sessionrec.llm.periodic_runs import collapse_runs, runs_of


def brute_force(words, repeats=4, least_words=6):
    n, spans = len(words), {}
    for period in range(1, n // repeats + 1):
        start = 0
        while start < n - period:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least_words, repeats * period):
                spans.setdefault((start, end + period), period)  # the least period comes first
            start = end + 1
    return sorted((s, e - s, p) for (s, e), p in spans.items())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=5), st.integers(1, 9)), max_size=8))
def test_runs_match_brute_force(parts):
    words = [w for passage, times in parts for w in passage * times]
    assert runs_of(np.array(words, np.int64)) == brute_force(words)


def test_other_thresholds_and_long_texts():
    draw = random.Random(1)
    for repeats, least in ((2, 2), (3, 9), (5, 5)):
        words = [w for _ in range(60) for w in [draw.randrange(4) for _ in range(draw.randrange(1, 7))] * draw.randrange(1, 8)]
        assert runs_of(np.array(words), repeats, least) == brute_force(words, repeats, least)
    assert runs_of(np.zeros(60_000, np.int64)) == [(0, 60_000, 1)]
    assert runs_of(np.arange(60_000) % 1000) == [(0, 60_000, 1000)]


def test_odd_documents(spark):
    draw = random.Random(2)
    texts = [None, "", " \n\t", "a", "A a A a A a A a", "b\xa0 " * 9 + "c", "x " * 5, "x " * 6, "to be or not " * 3000]
    texts += [" \n".join(draw.choice("abc") for _ in range(80)) for _ in range(40)]
    rows = [(i, t, "z") for i, t in enumerate(texts)] + [(None, "n " * 8, "z"), (3, "a", "z")]
    got = {(r["doc_id"], r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"], r["runs"], r["collapsed"])
           for r in collapse_runs(spark.createDataFrame(rows, "doc_id int, text string, length string")).collect()}
    want = set()
    for key, text, _ in rows:
        words = (text or "").encode().split()
        runs = brute_force(words)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        want.add((key, len(runs), *best, 1000 * best[1] // best[2] if runs else None, "".join(f"{s},{n},{p}\n" for s, n, p in runs),
                  b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()))
    assert got == want
    assert collapse_runs(spark.createDataFrame([], "doc_id int, text string")).count() == 0
