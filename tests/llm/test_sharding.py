"""Sharding: a true permutation with an inverse, even shards, and places that do not depend on storage."""

import numpy as np
import pytest

from sessionrec.llm.sharding import permute, shard, write_shards


@pytest.mark.parametrize("size", [1, 2, 3, 5, 16, 17, 1000, 4097])
def test_permutation_and_inverse(size):
    numbers = np.arange(size)
    places = permute(numbers, size)
    assert sorted(places) == list(numbers)
    assert (permute(places, size, inverse=True) == numbers).all()
    assert size < 100 or (np.abs(places - numbers) > size / 20).mean() > 0.8


def test_even_gapless_and_reproducible(spark, tmp_path):
    rows = [(i if i % 9 else None, f"t{i % 50}") for i in range(503)] + [(7, "same")] * 200
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = shard(frame, ["doc_id", "text"], shards=40).collect()
    slots = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(got) == len(rows) and len(slots) == 40
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = shard(frame.repartition(5), ["doc_id", "text"], shards=40)
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(map(key, again.collect())) == sorted(map(key, got))
    write_shards(again, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(rows)
    assert shard(frame.limit(0), ["doc_id"]).count() == 0
