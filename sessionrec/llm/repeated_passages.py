"""Removing passages that already occurred earlier in the corpus, byte for byte.

A byte goes if it lies in a passage of a fixed length that also starts at an
earlier place: in a document with a smaller id, or earlier in the same one.

Equal passages must meet in a task although no task can sort all suffixes.  The
least hash among the short grams of a passage is its anchor, and equal passages
have equal anchors; neighbouring passages mostly share one, so they travel as
one slice of text.  Only slices whose anchor occurs again are compared, and
equal slices are compared once.

A task sorts the suffixes of its slices into a Burrows-Wheeler transform.  From
the boundaries between suffixes with different first bytes it extends intervals
backwards, byte by byte and breadth first, which yields the boundaries between
suffixes that share 1, 2, 3, ... bytes.  It stops at the length of a passage:
suffixes that no boundary parts by then start with the same passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrec.llm.tables import read, store
from sessionrec.operators.ids import running_sum
from sessionrec.session import ship_package

PASSAGE_BYTES = 100
BLOCK_BYTES = 2 ** 19
#: Passages of an anchor with more slices are told apart one by one, as they could outgrow a task.
COMMON_SLICES = 4096
FACTOR = 0x9E3779B97F4A7C15
BREAK = b"\xff"  # no UTF-8 text holds it


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """FACTOR to the powers 0, 1, 2, ... and their inverses, modulo 2**64."""
    up, down = np.full(size, FACTOR, np.uint64), np.full(size, pow(FACTOR, -1, 2 ** 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``key, start, size``: each stretch of ``size`` passages that have the same anchor, with its hash."""
    n, window = len(text), 2 ** ((2 * length // 3).bit_length() - 1)
    gram = length - window + 1
    if n < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    up, down = powers(1 << max(16, n.bit_length()))
    total = np.append(np.uint64(0), np.cumsum((np.frombuffer(text, np.uint8) + np.uint64(1)) * down[:n]))
    hashes = (total[gram:] - total[:-gram]) * up[:n - gram + 1]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    least, reach = hashes, 1
    while reach < window:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    # A stretch ends where the anchor falls out of the passage, even if an equal gram follows.
    change = (least[1:] != least[:-1]) | (hashes[:len(least) - 1] == least[:-1])
    start = np.flatnonzero(np.append(True, change))
    return least[start], start, np.diff(np.append(start, len(least)))


def anchored(texts: DataFrame, length: int) -> DataFrame:
    """``doc_id, text_hash, anchors`` for ``texts(doc_id, text_hash, text)``."""
    anchor = pa.struct([("key", pa.int64()), ("start", pa.int32()), ("size", pa.int32())])
    id_type = texts.schema["doc_id"].dataType.simpleString()
    ship_package(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [anchors(text, length) for text in part.column(2).to_pylist()]
                key, start, size = (np.concatenate(x) if x else [] for x in zip(*found, strict=True))
                ends = np.append(0, np.cumsum([len(f[0]) for f in found])).astype(np.int32)
                rows = pa.StructArray.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(start, pa.int32()), pa.array(size, pa.int32())], fields=list(anchor))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.ListArray.from_arrays(pa.array(ends), rows)],
                                                 names=["doc_id", "text_hash", "anchors"])

    return texts.mapInArrow(run, f"doc_id {id_type}, text_hash long, anchors array<struct<key: long, start: int, size: int>>")


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Rotations of ``text`` in sorted order, by doubling the sorted prefix."""
    n, key, reach = len(text), text.astype(np.uint64), 1
    while reach < 8:
        key, reach = key << np.uint64(8 * reach) | np.roll(key, -reach), 2 * reach
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(n, np.uint64)
        rank[order] = np.append(0, np.cumsum(ordered[1:] != ordered[:-1]))
        if rank[order[-1]] == n - 1:
            return order
        key, reach = rank << np.uint64(32) | np.roll(rank, -reach), 2 * reach


def boundaries(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Where, in sorted order, a suffix shares fewer than ``length`` bytes with the one before it."""
    n = len(text)
    before = text[order - 1]  # the Burrows-Wheeler transform
    source = np.argsort(before, kind="stable")
    target = np.empty(n, np.int64)
    target[source] = np.arange(n)
    parted = np.ones(n + 1, bool)
    parted[1:n] = before[source[1:]] != before[source[:-1]]
    fresh = np.flatnonzero(parted)[1:-1]
    for _ in range(length - 1):
        if not len(fresh):
            break
        # The interval that ends at each fresh boundary, extended backwards by every byte that precedes it.
        known = np.flatnonzero(parted)
        size = fresh - known[np.searchsorted(known, fresh) - 1]
        inside = np.arange(size.sum()) + np.repeat(fresh - np.cumsum(size), size)
        extended = target[inside] + 1
        new = np.flatnonzero(~parted[extended])
        new = new[source[extended[new]] >= np.repeat(fresh, size)[new]]
        fresh = np.sort(extended[new])
        parted[fresh] = True
    return parted[:n]


def seen_earlier(slices: list[bytes], places: np.ndarray, length: int) -> list[np.ndarray]:
    """For each slice, the offsets of passages that some slice also has at an earlier place.

    ``places`` are the places of the slices' first bytes.
    """
    marked = [s + BREAK + bytes((i >> 14, i >> 7 & 127, i & 127)) for i, s in enumerate(slices)]
    text = np.frombuffer(b"".join(marked), np.uint8)
    order = suffix_order(text)
    sizes = np.array([len(s) for s in marked])
    starts = np.cumsum(sizes) - sizes
    offset = np.arange(len(text)) - np.repeat(starts, sizes)
    whole = offset <= np.repeat(sizes - len(BREAK) - 3 - length, sizes)
    place = np.where(whole, np.repeat(places, sizes) + offset, np.iinfo(np.int64).max)[order]
    first = np.flatnonzero(boundaries(text, order, length))
    least = np.repeat(np.minimum.reduceat(place, first), np.diff(np.append(first, len(text))))
    found = np.sort(order[least < place][whole[order[least < place]]])
    return np.split(offset[found], np.searchsorted(found, starts[1:]))


def first_slices(slices: DataFrame, length: int) -> DataFrame:
    """``place, earlier`` for ``slices(key, common, slice, place)``: which passages of each slice occur earlier."""
    blocks = max(1, -(-(slices.where("not common").agg(F.sum(F.length("slice"))).first()[0] or 0) // BLOCK_BYTES))

    def compare(block: pa.Table) -> pa.Table:
        place = block["place"].to_numpy()
        found = seen_earlier(block["slice"].to_pylist(), place, length)
        return pa.table({"place": place, "earlier": pa.array(found, pa.list_(pa.int32()))})

    compared = (slices.where("not common").select(F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block"), "slice", "place")
                .groupBy("block").applyInArrow(compare, "place long, earlier array<int>"))
    common = slices.where("common")
    passages = common.select("place", F.explode(F.sequence(F.lit(0), F.length("slice") - length)).alias("offset"), "slice")
    text = F.substring("slice", F.col("offset") + 1, F.lit(length))
    passages = passages.select("place", "offset", F.xxhash64(text).alias("hash1"), F.xxhash64(F.lit(1), text).alias("hash2"))
    least = passages.groupBy("hash1", "hash2").agg(F.min(F.col("place") + F.col("offset")).alias("least"))
    one_by_one = passages.join(least, ["hash1", "hash2"]).groupBy("place").agg(
        F.collect_list(F.when(F.col("least") < F.col("place") + F.col("offset"), F.col("offset"))).alias("earlier"))
    return compared.unionByName(one_by_one)


def cut_texts(texts: DataFrame, length: int) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for texts with ``parts(start, size, earlier)``; null: all of a part."""
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def cut(text: bytes, parts: list[dict]) -> tuple[int, int, int, bytes]:
        change = np.zeros(len(text) + 1, np.int64)
        for part in parts:
            starts = part["start"] + (np.arange(part["size"]) if part["earlier"] is None else np.array(part["earlier"], np.int64))
            change[starts] += 1
            change[starts + length] -= 1
        gone = np.cumsum(change[:-1]) > 0
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        return len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = zip(*map(cut, part.column(1).to_pylist(), part.column(2).to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *map(pa.array, found, [pa.int64()] * 3 + [pa.binary()])],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.select("doc_id", "text", "parts").mapInArrow(
        run, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeated_passages(docs: DataFrame, length: int = PASSAGE_BYTES, common_slices: int = COMMON_SLICES) -> DataFrame:
    """Remove every byte of ``docs(doc_id, text)`` that lies in a passage which also starts earlier.

    Passages are ``length`` bytes of UTF-8 within one document, and are judged
    on the texts as given.  Returns per row ``doc_id, n_bytes, n_removed,
    n_spans`` (maximal removed stretches), ``kept``, the bytes that stay, and
    ``digest``.  Where nothing was removed ``kept`` is null, and ``digest`` is
    the SHA-256 of the text; elsewhere ``digest`` is null.  A null text counts
    as empty.  Null ids come first; texts under one id are ordered by their
    hash, and rows that agree in id and text are one document, with one result.
    Other columns are not read.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"))
    rows = store(texts.select("doc_id", "text_hash", F.length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("digest")), "texts")

    # A document's place is the number of bytes before it.  Of equal texts, only the first can have anything new.
    long = rows.where(F.col("n_bytes") >= length).distinct()
    placed = running_sum(long, [F.col("doc_id"), F.col("text_hash")], "n_bytes", "end").withColumn("place", F.col("end") - F.col("n_bytes"))
    firsts = placed.groupBy("digest").agg(F.min("place").alias("place"))
    originals = store(placed.join(firsts, ["digest", "place"], "left_semi").select("doc_id", "text_hash", "place"), "originals")

    def of(side: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``other`` by document; its keys are dropped."""
        other = other.withColumnsRenamed({"doc_id": "of_id", "text_hash": "of_hash"})
        same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash"))
        return side.join(other, same, how).drop("of_id", "of_hash")

    new = store(of(anchored(texts, length), originals).select("place", "anchors"), "anchors")
    keys = new.select(F.explode("anchors.key").alias("key")).groupBy("key").count().where("count > 1")
    shared = store(keys.select("key", (F.col("count") > common_slices).alias("common")), "shared")
    parts = (new.select("place", F.inline("anchors")).join(shared, "key")
             .groupBy("place").agg(F.collect_set(F.struct("key", "common", "start", "size")).alias("parts")))
    parts = store(originals.join(parts, "place"), "parts")

    each = of(texts, parts).select("place", "text", F.explode("parts").alias("part")).select(
        "part.key", "part.common", (F.col("place") + F.col("part.start")).alias("place"),
        F.substring("text", F.col("part.start") + 1, F.col("part.size") + length - 1).alias("slice"))
    slices = store(each.groupBy("key", "common", "slice").agg(F.min("place").alias("place")), "slices")
    earlier = first_slices(slices, length).select(F.col("place").alias("at"), "earlier")

    # A slice that is not the first of its kind has nothing new.
    judged = (parts.select("place", F.inline("parts")).select("place", "start", "size").join(
        earlier, F.col("place") + F.col("start") == F.col("at"), "left")
        .where("earlier IS NULL OR size(earlier) > 0")
        .groupBy("place").agg(F.collect_list(F.struct("start", "size", "earlier")).alias("parts")))
    judged = store(originals.join(judged, "place", "left"), "judged")

    changed = cut_texts(of(texts, judged.where("parts IS NOT NULL")), length)
    copy = F.col("place").isNull() & (F.col("n_bytes") >= length)
    others = of(rows, judged.select("doc_id", "text_hash", "place", F.col("parts").isNotNull().alias("cut")), "left")
    return others.where("cut IS NOT TRUE").select(
        "doc_id", "n_bytes", F.when(copy, F.col("n_bytes")).otherwise(0).alias("n_removed"), copy.cast("long").alias("n_spans"),
        F.when(copy, F.lit(b"")).alias("kept"), F.when(~copy, F.col("digest")).alias("digest"),
    ).unionByName(changed, allowMissingColumns=True)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, with a hash of what stays."""
    return remove_repeated_passages(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans",
        F.coalesce("digest", F.sha2("kept", 256)).alias("kept_sha256"))
