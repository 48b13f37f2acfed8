"""Near-duplicate documents by MinHash with tensored bands, confirmed on whole shingle sets.

A band of eight minhashes is made of two halves of four.  Two collections of
sixteen halves each give 256 bands, yet only 128 minhashes are computed instead
of 2048.  Documents that share a band are candidates; their similarity is then
counted on the full sets of shingles.

A pair at the threshold of 0.8 shares no band with a probability of 4 in
10,000, and more similar pairs far less.  Groups of copies are joined without
listing their pairs.  Every document is first compared with those that share its
home, the smallest document that it shares a band with; copies mostly have one
home.  What can still link then lies in different groups of linked documents.
Such pairs are looked for by sketches, a byte of each minhash: a document meets
the others in 16 places at most, however many bands it shares, and goes on only
with those that may be similar enough.  All comparisons go in blocks of bounded
size.  A task compares whole shingle sets and returns only the links that hold
its groups together, never more than it has documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrec.llm.tables import components, read, smallest_members, store
from sessionrec.session import ship_package

SIMILARITY = 80  # per cent
HALVES = 16
HALF_HASHES = 4
REMEMBERED_WORDS = 1_000_000
BLOCK_SHINGLES = 2 ** 18
MARKS = 2 ** 26  # bits, so 8 MB in all
ROW_SHINGLES = 512  # what a document counts for in a block besides its shingles
SKETCH_SHINGLES = 64  # what a sketch counts for in a block
DEVIATIONS = 5  # a similar pair has fewer equal minhashes than expected by that many deviations once in a million times
SALTS = 16


class Shingler:
    """Shingle sets as sorted 64-bit hashes, and their minhashes.

    Words are runs without white space, with A-Z lower-cased.  A text of fewer
    words than a shingle has one shingle, the whole sequence; a text without
    words has none.
    """

    def __init__(self, width: int, seed: int = 7):
        self.width = width
        draw = np.random.default_rng(seed)
        self.factors = draw.integers(1, 2 ** 63, 2 * HALVES * HALF_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.words: dict[bytes, int] = {}

    def shingles(self, text: str | None) -> np.ndarray:
        words, known = (text or "").encode().lower().split(), self.words
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        hashes = np.fromiter((known.get(w) or known.setdefault(w, xxhash.xxh3_64_intdigest(w)) for w in words), np.uint64, len(words))
        size = min(self.width, len(words))
        if not size:
            return hashes
        out = np.full(len(words) - size + 1, size, dtype=np.uint64)
        for i in range(size):
            out = (out ^ hashes[i:len(words) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(32)
        return np.unique(out)

    def minhashes(self, shingles: np.ndarray) -> np.ndarray:
        least = np.full(len(self.factors), 2 ** 64 - 1, dtype=np.uint64)
        for at in range(0, len(shingles), 4096):
            least = np.minimum(least, (shingles[at:at + 4096, None] * self.factors).min(0))
        return least

    @staticmethod
    def halves(least: np.ndarray) -> np.ndarray:
        """The 32 half bands: a hash of four minhashes each, with the place in the upper five bits."""
        out = np.zeros(2 * HALVES, dtype=np.uint64)
        for part in least.reshape(-1, HALF_HASHES).T:
            out = (out ^ part) * np.uint64(0xD6E8FEB86659FD93)
            out ^= out >> np.uint64(32)
        return ((out >> np.uint64(5)) | (np.arange(2 * HALVES, dtype=np.uint64) << np.uint64(59))).view(np.int64)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, set_key, halves, sketch`` of each text; equal sets have equal keys."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for batch in batches:
            count, key, halves, sketch = [], [], [], []
            for text in batch.column(2):
                found = shingler.shingles(text.as_py())
                count.append(len(found))
                key.append(xxhash.xxh3_128_digest(found.tobytes()))
                least = shingler.minhashes(found)
                halves.append(shingler.halves(least) if len(found) else None)
                sketch.append(least.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(count, pa.int64()), pa.array(key, pa.binary()),
                 pa.array(halves, pa.list_(pa.int64())), pa.array(sketch, pa.binary())],
                names=["doc_id", "text_hash", "n_shingles", "set_key", "halves", "sketch"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        run, f"doc_id {id_type}, text_hash long, n_shingles long, set_key binary, halves array<long>, sketch binary")


def shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """``node, shingles`` for ``texts(node, text)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [shingler.shingles(text.as_py()).view(np.int64) for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["node", "shingles"])

    return texts.select("node", "text").mapInArrow(run, "node long, shingles array<long>")


def likely_among(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``text_hash`` may be in ``wanted``, and all that are.

    Keeps most other texts out of the shuffle that follows.  The hashes are
    marked in a bitmap that is broadcast; its size does not depend on the data.
    """
    mark = F.pmod("text_hash", F.lit(MARKS)) + 1
    marks = wanted.groupBy(F.bitmap_bucket_number(mark).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(mark)).alias("bits"))
    place = F.bitmap_bit_position(mark)
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.floor(byte / F.pow(F.lit(2), place % 8)) % 2
    return docs.join(F.broadcast(marks), F.bitmap_bucket_number(mark) == F.col("bucket")).where(bit == 1).drop("bucket", "bits")


def bands(nodes: DataFrame) -> DataFrame:
    """``band, node`` for each band that a document may share with another.

    A half that no other document has cannot be part of a shared band, so bands
    are only formed from shared halves.
    """
    halves = nodes.select("node", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    halves = store(halves.join(shared.select("half"), "half"), "halves")
    second = halves.where("half < 0").select("node", F.col("half").alias("half2"))  # the upper bit tells the collections apart
    return halves.where("half >= 0").join(second, "node").select(F.xxhash64("half", "half2").alias("band"), "node")


def homes(banded: DataFrame) -> DataFrame:
    """Groups ``(group, node, component)`` for ``banded(band, node)``: each document with the smallest that it shares a band with.

    Documents that share no band are left out; every other is a component of its own.
    """
    shared = banded.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    return banded.join(shared, "band").groupBy("node").agg(F.min("low").alias("group")).select(
        "group", "node", F.col("node").alias("component"))


def dealt(groups: DataFrame) -> DataFrame:
    """The rows of ``groups(group, node, component, size, ...)`` with a ``block`` for ``group`` and ``size``.

    A group is dealt into parts of bounded size, and each two parts are one
    task's block.  Groups of a single component are left out.
    """
    salt = F.pmod(F.xxhash64("node", F.lit(1)), F.lit(SALTS)).cast("int").alias("salt")  # spreads the rows of a large group
    sized = store(groups.select("*", salt), "groups")
    parts = sized.groupBy("group").agg(
        F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("parts"),
        F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    salted = parts.select("group", "parts", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    part = F.pmod(F.xxhash64("node"), "parts").cast("int")
    kept = [c for c in groups.columns if c not in ("group", "size")]
    return sized.join(salted, ["group", "salt"]).select(
        "group", *kept, part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")).select(
        F.xxhash64("group", F.least("part", "other"), F.greatest("part", "other")).alias("block"), *kept)


def may_link(sketches: np.ndarray, components: np.ndarray, place: int, least: float) -> np.ndarray:
    """Which documents of a block have one of another component with at least ``least`` equal minhashes.

    The block's documents have equal halves at ``place``.  Pairs that also have
    equal halves at an earlier place meet there.
    """
    halves = sketches.view(np.uint32)[:, :place]
    kinds, kind, count = np.unique(components, return_inverse=True, return_counts=True)
    out = np.zeros(len(sketches), bool)
    for at in np.flatnonzero(kind != count.argmax()):  # pairs within the largest component need no look
        other = np.flatnonzero((kind != kind[at]) & ~(halves == halves[at]).any(1))
        close = other[np.count_nonzero(sketches[other] == sketches[at], axis=1) >= least]
        out[close] = True
        out[at] |= len(close) > 0
    return out


def close_groups(placed: DataFrame, similarity: int) -> DataFrame:
    """Groups ``(group, node, component)`` in which all documents of ``placed(node, component, sketch)`` meet that may link two components."""
    share, hashes = similarity / 100, 2 * HALVES * HALF_HASHES
    least = hashes * share - DEVIATIONS * (hashes * share * (1 - share)) ** 0.5
    halves = placed.select("node", "component", F.explode(F.sequence(F.lit(0), F.lit(HALVES - 1))).alias("place"), "sketch")
    half = F.substring("sketch", F.col("place") * HALF_HASHES + 1, F.lit(HALF_HASHES))
    groups = halves.select(F.xxhash64("place", half).alias("group"), "node", "component", "place", F.lit(SKETCH_SHINGLES).alias("size"))

    def choose(block: pa.Table) -> pa.Table:
        sketches = np.frombuffer(b"".join(block["sketch"].to_pylist()), np.uint8).reshape(len(block), -1)
        return block.select(["block", "node", "component"]).filter(
            pa.array(may_link(sketches, block["component"].to_numpy(), block["place"][0].as_py(), least)))

    return (dealt(groups).join(placed.select("node", "sketch"), "node").groupBy("block")
            .applyInArrow(choose, "block long, node long, component long").withColumnRenamed("block", "group"))


def holding_links(components: np.ndarray, starts: np.ndarray, shingles: np.ndarray, similarity: int) -> list[tuple[int, int]]:
    """Links that join all components of a block with similar sets, fewer than components; set i begins at ``starts[i]``.

    A set is compared with all others at once.  As soon as the sets that were
    not yet compared are all joined, every pair of the others has been.
    """
    kinds, kind = np.unique(shingles, return_inverse=True)
    size = np.diff(np.append(starts, len(shingles)))
    joined, left = np.unique(components, return_inverse=True)[1], np.arange(len(components))
    links = []
    while len(left):
        count = np.bincount(joined[left])[joined[left]]
        if count[0] == len(left):
            break
        next_one = count.argmin()
        at, left = left[next_one], np.delete(left, next_one)
        held = np.zeros(len(kinds), np.uint8)
        held[kind[starts[at]:starts[at] + size[at]]] = 1
        common = np.add.reduceat(held[kind], starts, dtype=np.int64)
        found = np.flatnonzero((joined != joined[at]) & (100 * common >= similarity * (size + size[at] - common)))
        groups, first = np.unique(joined[found], return_index=True)
        links.extend((components[at], components[other]) for other in found[first])
        joined[np.isin(joined, groups)] = joined[at]
    return links


def linked(groups: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Links ``(a, b)`` between components that join all similar documents of each of the ``groups(group, node, component)``."""
    sized = groups.join(sets.select("node", (F.size("shingles") + ROW_SHINGLES).alias("size")), "node")

    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        lists = block["shingles"].combine_chunks()
        starts = lists.offsets.to_numpy()
        found = holding_links(block["component"].to_numpy(), starts[:-1] - starts[0], lists.flatten().to_numpy(), similarity)
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return dealt(sized).join(sets, "node").groupBy("block").applyInArrow(compare, "a long, b long")


def link_documents(docs: DataFrame, width: int = 5, similarity: int = SIMILARITY) -> DataFrame:
    """Group near-duplicates among ``docs(doc_id, text)``.

    Returns ``doc_id, text_hash, n_shingles, component, component_id`` per row;
    ``component_id`` is the smallest id reachable by links.  Null texts and
    texts without words have no shingles and link with nothing; a null id never
    names a group that has others.  Groups can share a ``component_id`` where
    ids are null or repeated; the number ``component`` is the group's own.
    Repeated rows stay, and other columns are not read.
    """
    sketched = store(sketches(docs, width).withColumn("row", F.monotonically_increasing_id()), "sketches")
    some = sketched.where("n_shingles > 0")
    # Documents with equal sets are one node, named by its first row.
    nodes = store(some.groupBy("set_key").agg(F.min("row").alias("node"), F.min("doc_id").alias("doc_id")), "nodes")
    heads = some.join(nodes.select("node"), F.col("row") == F.col("node"))
    at_home = store(homes(bands(heads.select("node", "halves"))), "homes")

    candidates = store(heads.join(at_home.select("node"), "node", "left_semi").select(
        "node", F.col("doc_id").alias("of"), F.col("text_hash").alias("hash"), "sketch"), "candidates")
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    texts = likely_among(hashed, candidates.select(F.col("hash").alias("text_hash"))).join(
        candidates.drop("sketch"), F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("hash")))
    sets = store(shingle_sets(texts, width).dropDuplicates(["node"]), "shingles")

    found = store(components(linked(at_home, sets, similarity)), "found")
    placed = store(candidates.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"), "sketch"), "placed")
    links = found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(
        linked(close_groups(placed, similarity), sets, similarity))
    found = nodes.select("node", "set_key").join(smallest_members(nodes.select("node", "doc_id"), links, "doc_id"), "node")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return sketched.join(found, "set_key", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component", "row").alias("component"), component.alias("component_id"))


def one_of_each(docs: DataFrame, width: int = 5, similarity: int = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the one with the smallest id stays.

    All columns stay.  Rows that repeat an id and its text count as copies.
    """
    linked = link_documents(docs, width, similarity)
    # Two different texts of a group can share the smallest id; one of them stays.
    kept = linked.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("component", "component_id").agg(
        F.min("text_hash").alias("kept_hash")).select(F.col("component_id").alias("kept_id"), "kept_hash")
    keyed = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64("text").alias("hash"))
    return (keyed.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("hash") == F.col("kept_hash")), "left_semi")
            .dropDuplicates(["doc_id", "hash"]).select("row.*"))


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, by pairs of words."""
    return link_documents(read(spark, folder, "documents"), width=2).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
