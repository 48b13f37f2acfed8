"""Removal of repeated passages against a table of every passage's first place."""

import hashlib
import random

import numpy as np
import pytest

from sessionrec.llm.repeated_passages import anchors, boundaries, remove_repeated_passages, suffix_order


def brute_force(rows, length):
    """(id, bytes, removed, spans, hash of the rest) of each ``(id, text)``; equal rows are one document."""
    first, out = {}, {}
    for doc in sorted(set(rows), key=lambda r: (r[0] is not None, r)):
        text = doc[1]
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if first.setdefault(text[i:i + length], (doc, i)) != (doc, i):
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(text), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(text, gone) if not g)).hexdigest())
    return [(row[0], *out[row]) for row in rows]


def made_texts(draw, alphabet, count, length):
    """Random texts that share passages with each other."""
    pieces = ["".join(draw.choices(alphabet, k=draw.randrange(1, 4 * length))) for _ in range(12)]
    return ["".join(draw.choice(pieces) if draw.random() < 0.6 else "".join(draw.choices(alphabet, k=draw.randrange(2 * length)))
                    for _ in range(draw.randrange(7))) for _ in range(count)]


@pytest.mark.parametrize("length, common", [(100, 4096), (12, 3), (5, 4096)])
def test_matches_brute_force(spark, length, common):
    draw = random.Random(length)
    texts = [None, "", "short", "a" * 700, "ab" * 300, "é" * 150, "0123456789" * 40, *made_texts(draw, "abcdefgé \n", 60, length)]
    texts += [texts[20], texts[20], texts[25]]
    rows = [(n, t, "x", 3) for n, t in enumerate(texts)] + [(None, texts[30], "y", 4), (8, texts[8], "y", 4), (9, texts[9], "x", 3)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, slice string, place int").repartition(5)
    got = [(r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], r["digest"] or hashlib.sha256(r["kept"]).hexdigest())
           for r in remove_repeated_passages(docs, length, common).collect()]
    assert sorted(got, key=str) == sorted(brute_force([(key, (t or "").encode()) for key, t, _, _ in rows], length), key=str)


def test_other_texts_under_null_and_repeated_ids(spark):
    shared = "a passage that three texts hold, " * 4
    rows = [(None, "1 " + shared), (None, "2 " + shared), (5, "3 " + shared), (5, "four")]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 50).collect()
    assert len(got) == 4
    removed = sorted((r["n_removed"] for r in got if r["doc_id"] is None), key=int)
    assert removed[0] < removed[1] and removed[1] == len(shared) + 1
    assert sorted(r["n_removed"] for r in got if r["doc_id"] == 5) == [0, len(shared) + 1]


def test_boundaries_are_those_of_common_prefixes():
    draw = np.random.default_rng(4)
    for n, letters, length in ((40, 2, 3), (500, 2, 8), (3000, 4, 5), (800, 1, 20)):
        text = np.append(draw.integers(1, letters + 1, n), 0).astype(np.uint8)
        order, plain = suffix_order(text), text.tobytes() * 2
        heads = [plain[i:i + length] for i in order]
        assert [plain[i:i + n + 1] for i in order] == sorted(plain[i:i + n + 1] for i in range(n + 1))
        assert list(boundaries(text, order, length)) == [True, *(a != b for a, b in zip(heads, heads[1:]))]


def test_equal_passages_have_equal_anchors():
    text = ("x" * 130 + "the quick brown fox " * 20 + "0123456789abcdef" * 9).encode()
    key, start, size = anchors(text, 100)
    assert list(start) == [0, *np.cumsum(size)[:-1]] and size.sum() == len(text) - 99 and size.max() <= 64
    by_passage = {}
    for k, s, n in zip(key, start, size):
        for i in range(s, s + n):
            by_passage.setdefault(text[i:i + 100], set()).add(k)
    assert all(len(keys) == 1 for keys in by_passage.values())
    stretch = np.repeat(np.arange(len(start)), size)
    assert all(len({text[i:i + 100] for i in np.flatnonzero(stretch == s)}) == n for s, n in enumerate(size))


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
