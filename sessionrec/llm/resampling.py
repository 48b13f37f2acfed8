"""Choosing documents that resemble a target corpus, by importance resampling over hashed word runs.

The features of a text are its runs of one or two words, counted in a fixed
number of buckets by their CRC-32.  A document's weight is the mean log ratio
of target to source frequency over its features, and documents are drawn
without replacement by adding seeded Gumbel noise to the weights.

Each text is scanned once.  The scan keeps the running CRC at the start and the
end of every word; the CRC of any run of words then follows from two of these
values, as the part before the run cancels out once it is moved past the run's
bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrec.llm.tables import read, store
from sessionrec.operators.ids import dense_ids
from sessionrec.session import ship_package

LONGEST_RUN = 2
BUCKETS = 10_000
LEAST_WORDS = 20
DRAWN = 25  # per cent
SEED = 7

#: Words are made of digits, letters and all non-ASCII characters; A-Z are lower-cased and the rest becomes spaces.
NORMALISED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
DIGIT = 32


def looked_up(table: np.ndarray, crc: np.ndarray, digit: np.ndarray | int) -> np.ndarray:
    return (table[digit, 0, crc & 255] ^ table[digit, 1, crc >> 8 & 255]
            ^ table[digit, 2, crc >> 16 & 255] ^ table[digit, 3, crc >> 24])


@lru_cache
def shift_table(level: int) -> np.ndarray:
    """``[d, byte, value]``: what each byte of a CRC becomes when d * 32**level zero bytes follow.

    Moving a CRC is linear over GF(2), so the bytes' results are added by XOR.
    """
    if level:
        bits = looked_up(shift_table(level - 1), looked_up(shift_table(level - 1), np.uint32(1) << np.arange(32, dtype=np.uint32), 1), DIGIT - 1)
    else:
        bits = np.array([crc32(b"\0", 1 << bit) ^ crc32(b"\0") for bit in range(32)], np.uint32)
    table = np.zeros((DIGIT, 4, 256), np.uint32)
    table[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    for value in range(256):
        for bit in range(8):
            if value >> bit & 1:
                table[1, :, value] ^= bits[bit::8]
    for digit in range(2, DIGIT):
        table[digit] = looked_up(table, table[digit - 1], 1)
    return table


def shifted(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Each CRC as it counts in a text that goes on for ``length`` bytes."""
    crc, level = looked_up(shift_table(0), crc, length % DIGIT), 1
    far = np.flatnonzero(length >= DIGIT)
    while len(far):
        length = length // DIGIT
        crc[far] = looked_up(shift_table(level), crc[far], length[far] % DIGIT)
        far, level = far[length[far] >= DIGIT], level + 1
    return crc


def run_crcs(texts: list[str | None], longest: int = LONGEST_RUN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, and the CRC-32 of every run of up to ``longest`` words with the number of its text."""
    before, after, sizes, counts = [], [], [], []
    for text in texts:
        words, crc = (text or "").encode().translate(NORMALISED).split(), 0
        for word in words:
            before.append(crc)
            crc = crc32(word, crc)
            after.append(crc)
            crc = crc32(b" ", crc)
        sizes.extend(map(len, words))
        counts.append(len(words))
    start, end = np.array(before, np.uint32), np.array(after, np.uint32)
    stop = np.cumsum(np.array(sizes, np.int64) + 1)  # where the space after each word ends
    of = np.repeat(np.arange(len(texts)), counts)
    crcs, owners = [], []
    for more in range(longest):
        first = np.flatnonzero(of[:len(of) - more] == of[more:])
        length = stop[first + more] - stop[first] + np.array(sizes, np.int64)[first]
        crcs.append(end[first + more] ^ shifted(start[first], length))
        owners.append(of[first])
    return np.array(counts, np.int64), np.concatenate(crcs), np.concatenate(owners)


def hashed_features(docs: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id, n_words`` and the bucket of every feature of ``docs(doc_id, text)``; a null text has none."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                words, crcs, owner = run_crcs(part.column(1).to_pylist(), longest)
                found = (crcs % np.uint32(buckets)).astype(np.int32)[np.argsort(owner, kind="stable")]
                ends = np.append(0, np.cumsum(np.bincount(owner, minlength=part.num_rows))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(words), pa.ListArray.from_arrays(pa.array(ends), pa.array(found))],
                    names=["doc_id", "n_words", "buckets"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_words long, buckets array<int>")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """Features in each bucket; only these ``buckets`` numbers reach the driver."""
    out = np.zeros(buckets)
    for row in features.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().toLocalIterator():
        out[row["bucket"]] = row["count"]
    return out


def weigh(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: the floored mean of the gains of a document's features, 0 without any."""
    id_type = features.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            ends = lists.offsets.to_numpy().astype(np.int64)
            total = np.append(0, np.cumsum(gains[lists.flatten().to_numpy()]))[ends - ends[0]]
            count = np.diff(ends)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(count), pa.array(np.diff(total) // np.maximum(count, 1))],
                names=["doc_id", "n_words", "n_features", "weight"])

    return features.mapInArrow(run, f"doc_id {id_type}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN, least_words: int = LEAST_WORDS,
             longest: int = LONGEST_RUN, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with enough words, those like ``target`` with a higher chance.

    Takes ``docs(doc_id, text)`` and ``target(text)``; other columns are not
    read.  Returns ``doc_id, n_features, weight, score, rank`` for every row.
    The rank runs from 1 by falling score, ties to the smaller id, and is null
    for documents that were not drawn.  Null and empty texts have no features
    and a weight of 0.  A null id draws its noise as an empty one and comes
    first in ties; repeated rows are drawn one by one.
    """
    features = store(hashed_features(docs, longest, buckets), "features")
    source = bucket_counts(features, buckets)
    wanted = bucket_counts(hashed_features(target.select(F.lit(0).alias("doc_id"), "text"), longest, buckets), buckets)
    gains = np.floor(1000 * np.log((wanted + 1) * (source.sum() + buckets) / ((source + 1) * (wanted.sum() + buckets)))).astype(np.int64)

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2 ** 32
    scored = weigh(features, gains).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    enough = F.col("n_words") >= least_words
    drawn = percent * features.where(enough).count() // 100
    ranked = dense_ids(scored.where(enough), [F.col("score").desc(), F.col("doc_id").asc()], "rank")
    return (ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .unionByName(scored.where(~enough).withColumn("rank", F.lit(None).cast("long")))
            .select("doc_id", "n_features", "weight", "score", "rank"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, score and rank of every document when a quarter is drawn to resemble the benchmark texts."""
    return resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
