"""Packing of tokenised documents into fixed-length training sequences.

Documents are encoded and closed with an end id.  Only documents longer than a
sequence are cut; the pieces are then packed into as few sequences as possible:
best fit by decreasing length, improved by a local search that moves documents
between sequences that are not full, exchanges one for one and two for one,
always increasing the sum of squared fills, until sequences run empty.

Pieces are dealt at random to groups of bounded size that are packed
independently, so a group never costs more than one partly filled sequence and
no task grows with the corpus.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrec.llm.tables import read, store, tokenizer_file
from sessionrec.session import ship_package

SEQUENCE_TOKENS = 2048
END_ID = 0
GROUP_PIECES = 20_000

#: Split pattern of the byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Ids of strings that the vocabulary keeps whole.
SPECIAL_IDS = {"<|endoftext|>": 50256}


@lru_cache(maxsize=2)
def byte_encoding(ranks_file: str):
    """The byte-level encoding of a rank file, loaded once per worker."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_IDS)


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, of which only the first may be shorter."""
    first = length % capacity or min(length, capacity)
    starts = [0, *range(first, length, capacity)]
    return list(zip(starts, np.diff([*starts, length]).tolist(), strict=True))


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs(doc_id, text)`` into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``; ``ids`` holds unsigned 32-bit
    little-endian token ids.  A null or empty text is the end id alone.
    Other columns of ``docs`` are not read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(ranks_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows, piece, start, length, ids = [], [], [], [], []
                part = batch.slice(at, 500)
                for row, text in enumerate(part.column(1)):
                    tokens = np.array([*encoding.encode(text.as_py() or "", allowed_special="all"), end_id], dtype="<u4")
                    for n, (begin, size) in enumerate(cut(len(tokens), capacity)):
                        rows.append(row)
                        piece.append(n)
                        start.append(begin)
                        length.append(size)
                        ids.append(tokens[begin:begin + size].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each item when every item, longest first, goes to the fullest bin that holds it."""
    by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_bits, bins, bin_of = 0, 0, np.empty(len(lengths), dtype=np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fitting = open_bits >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            target = by_free[free].pop()
            if not by_free[free]:
                open_bits &= ~(1 << free)
        else:
            free, target, bins = capacity, bins, bins + 1
        bin_of[item] = target
        if free > size:
            by_free[free - size].append(target)
            open_bits |= 1 << (free - size)
    return bin_of


def offers(size: np.ndarray, own: np.ndarray) -> dict[int, tuple[int, ...]]:
    """One or two of the documents ``own`` for every total length that they can give; one where one suffices."""
    found: dict[int, tuple[int, ...]] = {}
    by_length: dict[int, list[int]] = {}
    for i in own.tolist():
        by_length.setdefault(int(size[i]), []).append(i)
    for length, same in by_length.items():
        found[length] = (same[0],)
    pairs = sorted(i for same in by_length.values() for i in same[:2])  # a third of equal length adds no total
    for k, i in enumerate(pairs):
        for j in pairs[k + 1:]:
            found.setdefault(int(size[i] + size[j]), (i, j))
    return found


def improve(lengths: np.ndarray, bin_of: np.ndarray, capacity: int) -> np.ndarray:
    """Empty bins by local search among the bins that are not full.

    The emptiest bin gives documents away: it moves one into another bin, or
    exchanges one or two of its documents for a shorter one.  Every step makes
    a fuller bin fuller, so the sum of squared fills rises and the search ends.
    Each donor is tried once.
    """
    bin_of = bin_of.copy()
    fill = np.bincount(bin_of, weights=lengths).astype(np.int64)
    items = np.flatnonzero(fill[bin_of] < capacity)
    size, home = lengths[items], bin_of[items]
    spare = capacity - fill
    for donor in np.argsort(fill, kind="stable"):
        if spare[donor] <= 0:
            continue  # filled by the donors before it
        if spare[spare < capacity].sum() - spare[donor] < fill[donor]:
            break  # the other bins cannot take what it holds
        while fill[donor] > 0:
            own = np.flatnonzero(home == donor)
            others = home != donor
            room = np.where(others, np.minimum(spare[home], capacity), 0)
            roomy = np.where((fill > 0) & (np.arange(len(fill)) != donor), spare, 0)
            most = roomy.max(initial=0)
            best = (0, None, None)
            for given, offer in offers(size, own).items():
                if min(given, most) <= best[0]:
                    continue
                if len(offer) == 1 and most >= given:
                    target = int(np.flatnonzero(roomy >= given)[np.argmin(roomy[roomy >= given])])
                    best = (given, offer, ("move", target))
                    continue
                gain = given - size
                gain = np.where((gain > 0) & (gain <= room) & (fill[home] + gain > fill[donor]), gain, 0)
                k = int(gain.argmax()) if len(gain) else 0
                if len(gain) and gain[k] > best[0]:
                    best = (int(gain[k]), offer, ("exchange", k))
            moved, offer, step = best
            if not moved:
                break
            target = step[1] if step[0] == "move" else int(home[step[1]])
            if step[0] == "exchange":
                home[step[1]] = donor
            home[list(offer)] = target
            fill[target] += moved
            fill[donor] -= moved
            spare[target] -= moved
            spare[donor] += moved
    bin_of[items] = home
    return bin_of


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which has a ``length`` from 1 to ``capacity``.

    Every row is placed exactly once, whatever its other columns hold; offsets
    in a sequence follow each other without gaps.  Sequence ids are unique but
    not consecutive.  ``pieces`` must be a stored table or otherwise give the
    same rows whenever it is read.
    """
    ship_package(pieces.sparkSession)
    keyed = store(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    open_rows = keyed.where(F.col("length") < capacity).select("_row", "length")
    groups = max(1, -(-open_rows.count() // group_pieces))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "_row"], ascending=[False, True], ignore_index=True)
        lengths = group["length"].to_numpy()
        group["bin"] = improve(lengths, best_fit(lengths, capacity), capacity)
        group = group.sort_values(["bin", "_row"], ignore_index=True)
        group["offset"] = group.groupby("bin")["length"].cumsum() - group["length"]
        group["sequence_id"] = group["_group"] * 2 ** 32 + group["bin"]
        return group[["_row", "sequence_id", "offset"]]

    placed = (open_rows.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
              .groupBy("_group").applyInPandas(place, "_row long, sequence_id long, offset long"))
    full = keyed.where(F.col("length") == capacity)
    return (keyed.where(F.col("length") < capacity).join(placed, "_row")
            .unionByName(full.withColumn("sequence_id", -F.col("_row") - 1).withColumn("offset", F.lit(0).cast("long")))
            .drop("_row"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = token_pieces(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
