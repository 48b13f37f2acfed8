"""Reports on the recommendation jobs, experiment datasets and backfilled dates."""

from __future__ import annotations

from collections import Counter

import pytest
from sessionrec.operators import logs as lg
from sessionrec.plans import logs, training
from sessionrec.sources.tables import read_published

QUICK = {"n_epochs": 1, "layers": [8], "n_sample": 32}


def dense(rows: list[tuple]) -> list[tuple]:
    """Rows (session, item, time) after removing rare items and short sessions one at a time."""
    while True:
        items, sessions = Counter(r[1] for r in rows), Counter(r[0] for r in rows)
        bad = next((r for r in rows if items[r[1]] < 4 or sessions[r[0]] < 4), None)
        if bad is None:
            return rows
        column = 1 if items[bad[1]] < 4 else 0
        rows = [r for r in rows if r[column] != bad[column]]


def sides(rows: list[tuple], holdout: float = 86_400) -> tuple[list[tuple], list[tuple]]:
    last = {}
    for session, _, time in rows:
        last[session] = max(time, last.get(session, time))
    limit = max(last.values(), default=0) - holdout
    train = [r for r in rows if last[r[0]] < limit]
    known = {r[1] for r in train}
    test = [r for r in rows if last[r[0]] >= limit and r[1] in known]
    length = Counter(r[0] for r in test)
    return train, [r for r in test if length[r[0]] >= 2]


@pytest.mark.parametrize("size", ["small_dir", "odd_dir"])
def test_experiment_datasets(spark, request, size, tmp_path):
    folder = request.getfixturevalue(size)
    rows, before = [], (None, None)
    for row in sorted(tuple(r) for r in logs.interactions(spark, folder).select("SessionId", "Time", "ItemId").collect()):
        if (row[0], row[2]) != before:
            rows.append((row[0], row[2], row[1]))
        before = (row[0], row[2])
    full, test = sides(dense(rows))
    train, valid = sides(full)
    want = {"train_full": full, "test": test, "train_tr": train, "train_valid": valid}
    got = logs.experiment_datasets(spark, folder, str(tmp_path))
    assert sorted(map(tuple, got.collect())) == sorted((name, *r) for name, side in want.items() for r in side)
    assert read_published(spark, f"{tmp_path}/test").count() == len(test)


def test_filters_repeat_until_nothing_drops(spark):
    # Item 9 has three rows; without them session 3 is short, and then item 8 is rare as well.
    rows = [(s, i) for s in (1, 2, 4, 5) for i in (1, 2, 3, 4)] + [(3, 9), (3, 8), (3, 1), (3, 2), (1, 9), (2, 9), (1, 8), (2, 8), (4, 8)]
    log = spark.createDataFrame(rows, "SessionId long, ItemId long")
    assert sorted(map(tuple, lg.dense_log(log).collect())) == sorted(r for r in rows if r[0] != 3 and r[1] < 8)
    assert lg.dense_log(log.where("SessionId = 3")).count() == 0


def test_backfill(spark, small_dir, tmp_path):
    with pytest.raises(ValueError, match="unknown parameter"):
        training.backfill_recommendations(spark, small_dir, out=str(tmp_path), params={"n_epoch": 1})
    both = training.backfill_recommendations(spark, small_dir, ["2025-06-30", "1999-12-31"], str(tmp_path), QUICK)
    first = sorted(map(tuple, both.collect()))
    assert {str(r[0]) for r in first} == {"2025-06-30"}  # nothing had been viewed by the earlier date
    training.backfill_recommendations(spark, small_dir, ["1999-12-31"], str(tmp_path), QUICK)
    kept = read_published(spark, f"{tmp_path}/2025-06-30/published")
    assert sorted(map(tuple, kept.collect())) == [r[1:] for r in first]
