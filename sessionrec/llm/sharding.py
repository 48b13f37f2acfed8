"""Reproducible shuffling of a corpus into shards.

Rows are numbered in a fixed order of their content, and a keyed permutation
of the numbers decides the place of each row: a Feistel network over the next
even number of bits, walked along its cycle until the value falls in range.
Shard and slot follow from the permuted number by arithmetic, so the place of
any row can be computed, forwards and backwards, without looking at the others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrec.llm.tables import read
from sessionrec.operators.ids import dense_ids
from sessionrec.session import ship_package

SHARDS = 40
KEY = 20240601
ROUNDS = 6


def _mix(half: np.ndarray, key: int, step: int) -> np.ndarray:
    """Round function: a 64-bit avalanche of one half with the round's key."""
    with np.errstate(over="ignore"):
        x = half + np.uint64((key * 0x9E3779B97F4A7C15 + step * 0xD1B54A32D192ED03) % 2 ** 64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permute(numbers: np.ndarray, size: int, key: int = KEY, inverse: bool = False) -> np.ndarray:
    """A keyed permutation of 0 .. ``size`` - 1, or its inverse, applied to ``numbers``."""
    bits = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    width, mask = np.uint64(bits), np.uint64(2 ** bits - 1)
    out = np.asarray(numbers, dtype=np.uint64).copy()
    pending = np.arange(len(out))
    while len(pending):
        left, right = out[pending] >> width, out[pending] & mask
        for step in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
            if inverse:
                left, right = right ^ (_mix(left, key, step) & mask), left
            else:
                left, right = right, left ^ (_mix(right, key, step) & mask)
        out[pending] = (left << width) | right
        pending = pending[out[pending] >= size]
    return out.astype(np.int64)


def shard(df: DataFrame, order: list[str], shards: int = SHARDS, key: int = KEY) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row of ``df``.

    Shard sizes differ by one row at most, and slots run from 0 without gaps.
    The same rows, key and number of shards give the same places, however the
    rows are stored.  Rows that agree in all ``order`` columns (nulls count as
    equal) may trade places among themselves.
    """
    ship_package(df.sparkSession)
    # Equal rows are spread over tasks by where they were read.
    numbered = dense_ids(df.withColumn("_read", F.monotonically_increasing_id()),
                         [F.col(c) for c in [*order, "_read"]], "_number", start=0)
    size = df.count()

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), size, key))

    return (numbered.withColumn("_place", place("_number"))
            .withColumn("shard", (F.col("_place") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / shards).cast("long"))
            .drop("_place", "_number", "_read"))


def write_shards(df: DataFrame, path: str) -> None:
    """Write sharded rows in slot order, one folder per shard."""
    (df.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard, slot, size and checksum of every document; only these narrow rows are shuffled."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard(docs, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
