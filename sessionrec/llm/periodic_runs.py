"""Stretches of text that repeat themselves at a fixed distance, and their removal.

A run is a stretch of words that repeats its first words at least four times and
that no neighbouring word continues.  Two suffixes of a text that agree on
exactly L words and follow different words are a maximal pair; at distance p
they span a maximal stretch of length L + p with period p.  So the runs are the
maximal pairs that are close enough together for their length, and the least
period of those that span the same words.

Pairs are found in the tree of LCP intervals, from the deepest interval upwards.
An interval keeps its suffixes in text order, which parts them into lists of
suffixes after the same word.  Where two intervals join, pairs lie only between
the end of one list and the start of the next: in a run, the first and the
second period have no suffix of the interval between them.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sessionrec.session import ship_package

REPEATS = 4
LEAST_WORDS = 6


def has_repeats(words: np.ndarray, size: int) -> bool:
    """Whether a passage of ``size`` words may occur twice; never false when one does."""
    mixed = words.astype(np.uint64) + np.uint64(1)
    passage = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for at in range(size):
        passage = (passage ^ mixed[at:at + len(passage)]) * np.uint64(0x9E3779B97F4A7C15)
        passage ^= passage >> np.uint64(32)
    passage.sort()
    return bool((passage[1:] == passage[:-1]).any())


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in sorted order, and how many words each shares with the one before it."""
    n = len(words)
    ranks = [np.append(np.unique(words, return_inverse=True)[1] + 1, 0).astype(np.int64)]  # of passages of 1, 2, 4, ... words
    while ranks[-1].max() < n:
        reach = 2 ** (len(ranks) - 1)
        after = np.zeros(n + 1, np.int64)
        after[:n + 1 - reach] = ranks[-1][reach:]
        ranks.append(np.append(np.unique(ranks[-1][:n] * (n + 1) + after[:n], return_inverse=True)[1] + 1, 0))
    order = np.argsort(ranks[-1][:n])
    shared, left, right = np.zeros(n, np.int64), order[:-1].copy(), order[1:].copy()
    for level in reversed(range(len(ranks))):
        step = (ranks[level][left] == ranks[level][right]) * 2 ** level
        shared[1:] += step
        left += step
        right += step
    return order, shared


def join_intervals(one: list[int], other: list[int], shared: int, before: list[int], found: dict[tuple[int, int], int],
                   repeats: int, least_words: int) -> list[int]:
    """Join two intervals that agree on ``shared`` words, noting the maximal pairs between them that make runs."""
    large, small = (one, other) if len(one) >= len(other) else (other, one)
    furthest = shared // (repeats - 1)
    for suffix in small:
        at = bisect_left(large, suffix)
        for first, second in ((large[at - 1] if at else None, suffix), (suffix, large[at] if at < len(large) else None)):
            if first is None or second is None or second - first > furthest or before[first] == before[second]:
                continue
            period, end = second - first, second + shared
            if end - first >= least_words:
                found[first, end] = min(period, found.get((first, end), period))
    for suffix in small:
        insort(large, suffix)
    return large


def runs_of(words: np.ndarray, repeats: int = REPEATS, least_words: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a sequence of word numbers, by start, then period."""
    least = max(least_words - least_words // repeats, repeats - 1)  # no run's periods share fewer words
    if len(words) < least_words or not has_repeats(words, least):
        return []
    order, shared = suffix_order(words)
    before = [-1, *words.tolist()]
    near = shared >= least
    member = np.flatnonzero(near | np.append(near[1:], False))
    found: dict[tuple[int, int], int] = {}
    open_intervals: list[tuple[int, list[int]]] = []  # each with the words that it shares with the one below it

    def close(depth: int) -> None:
        while len(open_intervals) > 1 and open_intervals[-1][0] >= depth:
            common, upper = open_intervals.pop()
            below, lower = open_intervals.pop()
            open_intervals.append((below, join_intervals(lower, upper, common, before, found, repeats, least_words)))

    for suffix, depth in zip(order[member].tolist(), shared[member].tolist(), strict=True):
        close(max(depth, least))
        if depth < least:
            open_intervals.clear()
        open_intervals.append((depth, [suffix]))
    close(least)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def without_repeats(n_words: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which words stay when every run is cut down to its first period."""
    change = np.zeros(n_words + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change[:-1]) == 0


def collapse_runs(docs: DataFrame, repeats: int = REPEATS, least_words: int = LEAST_WORDS) -> DataFrame:
    """Find the runs of every text in ``docs(doc_id, text)`` and cut each down to its first period.

    Words are runs of characters other than ASCII white space, numbered from 0.
    A run has at least ``repeats`` periods and ``least_words`` words.  Returns
    per row ``doc_id``, ``n_runs``, the ``start, length, period`` and
    ``exponent_milli`` (1000 * length / period) of the longest run (ties: the
    first, then the shorter period; null without runs), ``runs``, which has a
    line ``start,length,period`` for each, and ``collapsed``, the words that
    stay, joined by single spaces.  A null text counts as empty; other columns
    are not read and repeated rows stay.
    """
    ship_package(docs.sparkSession)
    columns = ["n_runs", "start", "length", "period", "exponent_milli"]
    schema = StructType([docs.schema["doc_id"], *[StructField(c, LongType()) for c in columns],
                         StructField("runs", StringType()), StructField("collapsed", StringType())])

    def one(text: str | None) -> tuple:
        words = (text or "").encode().split()
        number: dict[bytes, int] = {}
        runs = runs_of(np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words)), repeats, least_words)
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        if best is None:
            return 0, None, None, None, None, "", b" ".join(words).decode()
        kept = [words[i] for i in np.flatnonzero(without_repeats(len(words), runs))]
        return (len(runs), *best, 1000 * best[1] // best[2], "".join(f"{s},{n},{p}\n" for s, n, p in runs), b" ".join(kept).decode())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = zip(*(one(text.as_py()) for text in part.column(1)), strict=True)
                kinds = [pa.int64()] * len(columns) + [pa.string()] * 2
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, found, kinds)], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest run of every document, with hashes of all its runs and of what is left of its text."""
    return collapse_runs(docs).selectExpr(
        "doc_id", "n_runs", "start", "length", "period", "exponent_milli",
        "sha2(runs, 256) AS runs_sha256", "sha2(collapsed, 256) AS collapsed_sha256")
