"""Importance resampling against a plain count of word runs with zlib."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from sessionrec.llm.resampling import resample, run_crcs

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def runs(text, longest=2):
    words = WORDS.findall(lower(text))
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def brute_force(docs, target, percent, least_words, buckets, seed):
    source, wanted = Counter(), Counter()
    for texts, into in (([t for _, t in docs], source), (target, wanted)):
        for text in texts:
            into.update(crc32(f.encode()) % buckets for f in runs(text)[1])
    all_source, all_wanted = sum(source.values()), sum(wanted.values())
    out = []
    for key, text in docs:
        words, features = runs(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (all_source + buckets) / ((source[b] + 1) * (all_wanted + buckets))))
                 for b in (crc32(f.encode()) % buckets for f in features)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        out.append([key, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), len(words)])
    able = sorted((r for r in out if r[4] >= least_words), key=lambda r: (-r[3], r[0] is not None, r[0]))
    rank = {id(r): n + 1 for n, r in enumerate(able[:percent * len(able) // 100])}
    return [(*r[:4], rank.get(id(r))) for r in out]


def test_crcs_of_runs_of_any_length():
    texts = ["Über-straße  x9", None, "", "a" * 40_000 + " b " + "c" * 1100, "one\x00two\x7fthree  FOUR"]
    counts, crcs, owner = run_crcs(texts, longest=3)
    assert list(counts) == [len(runs(t)[0]) for t in texts]
    for n, text in enumerate(texts):
        assert Counter(crcs[owner == n].tolist()) == Counter(crc32(f.encode()) for f in runs(text, 3)[1])


@pytest.mark.parametrize("percent", [25, 60])
def test_matches_brute_force(spark, percent):
    draw = np.random.default_rng(3)
    made = [" ".join(draw.choice(["the", "Fish", "é", "stone", "9", "x-y"], draw.integers(0, 60))) for _ in range(120)]
    rows = [(i, t) for i, t in enumerate([None, "", " .. ", "word " * 50_000, *made])] + [(None, made[5]), (7, made[7]), (7, made[7])]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, score string, buckets int")
    target = spark.createDataFrame([(made[0] + " fish stone",), (None,)], "text string")
    got = [tuple(r) for r in resample(docs, target, percent, 20, buckets=50).collect()]
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(got, key=key) == sorted(brute_force(rows, [made[0] + " fish stone", None], percent, 20, 50, 7), key=key)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id int, text string")
    assert resample(none, none).count() == 0
    one = spark.createDataFrame([(1, "a " * 30)], "doc_id int, text string")
    assert [tuple(r) for r in resample(one, none, percent=100).collect()] == brute_force([(1, "a " * 30)], [], 100, 20, 10_000, 7)
