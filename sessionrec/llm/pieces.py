"""Exact encoding and decoding with merge-type SentencePiece vocabularies.

Merging pairs step by step and searching with backtracking give the same
pieces.  An encoding is the one that merging makes exactly when every two
neighbouring pieces are what merging makes of their joined text.  So the
encoder takes the longest piece at each place (found by an Aho-Corasick
automaton), checks it against its left neighbour by merging the two again, and
goes back when no piece fits, marking places already known to fail.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrec.llm.tables import read, tokenizer_file
from sessionrec.session import ship_package

SPACE = "\u2581"
NORMAL, CONTROL, BYTE = 1, 3, 6
#: Encoded units a worker remembers; half as many again while the least used half is replaced.
REMEMBERED_UNITS = 1_000_000


class PieceCodec:
    """One vocabulary: ``encode(text)`` and ``decode(ids)`` agree with the sentencepiece library.

    Handles merge-type models with byte fallback, no text normalisation and a
    leading space mark; others are refused.
    """

    def __init__(self, model_file: str, remembered: int = REMEMBERED_UNITS):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        spec = model.normalizer_spec
        if (model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback or spec.precompiled_charsmap
                or spec.remove_extra_whitespaces or not spec.add_dummy_prefix):
            raise ValueError("only merge-type models with byte fallback and no normalisation are supported")
        self.remembered = remembered
        self.score = {p.piece: p.score for p in model.pieces if p.type == NORMAL}
        self.id = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        self.byte_id = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        self.byte_of = {i: b for b, i in self.byte_id.items()}
        self.surface = [p.piece.replace(SPACE, " ") if p.type == NORMAL else "" for p in model.pieces]
        self.unknown = model.trainer_spec.unk_id
        self.end_id = model.trainer_spec.eos_id
        self.fits: dict[tuple[str, str], bool] = {}
        self.units: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}
        self.unit = re.compile(self._unit_pattern())
        scores: dict[float, int] = {}
        for score in self.score.values():
            scores[score] = scores.get(score, 0) + 1
        # Pieces that share a score have no order of their own; units holding one are merged directly.
        tied = {p for p, score in self.score.items() if scores[score] > 1 and len(p) > 1}
        self.tied = re.compile("|".join(map(re.escape, sorted(tied, key=len))) or r"(?!)")
        self.trie = ahocorasick.Automaton()
        for piece in self.id:
            if piece not in tied and self.merge(piece) == [piece]:
                self.trie.add_word(piece, (len(piece) - 1, piece))
        self.trie.make_automaton()

    def _unit_pattern(self) -> str:
        """Cuts a text where no piece can reach across, so that units are encoded on their own.

        That is before a space mark, around characters that only stand alone,
        and after a word, if no piece joins a letter to what follows a word.
        """
        long = [p for p in self.id if len(p) > 1]
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in long):
            return r"(?s).+"
        alone = "".join(c for c in "\n0123456789" if not any(c in p for p in long))
        inner = "_"  # characters of the word class that pieces join to punctuation
        while found := {m[1] for p in long for m in re.finditer(rf"([^\W\d{inner}])(?:(?!{SPACE})[\W\d{inner}])", p)}:
            inner += "".join(sorted(found))
        free = rf"(?:(?![{SPACE}{alone}])[\W\d{inner}])"
        single = f"[{alone}]|" if alone else ""
        return rf"{SPACE}?[^\W\d{inner}]+|{single}{SPACE}*{free}*[^\W\d{inner}]+|{SPACE}*{free}+|{SPACE}+"

    def merge(self, text: str) -> list[str]:
        """Pieces of ``text`` by joining the neighbours of highest score, leftmost first, until none join."""
        part: list[str | None] = list(text)
        after, before = list(range(1, len(part) + 1)), list(range(-1, len(part) - 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(part):
                joined = part[left] + part[right]
                if joined in self.score:
                    heapq.heappush(queue, (-self.score[joined], left, right, joined))

        for i in range(len(part) - 1):
            offer(i, i + 1)
        while queue:
            _, left, right, joined = heapq.heappop(queue)
            if part[left] is None or part[right] is None or part[left] + part[right] != joined:
                continue
            part[left], part[right] = joined, None
            after[left] = after[right]
            if after[right] < len(part):
                before[after[right]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [p for p in part if p is not None]

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the joined text of two pieces gives the two pieces again."""
        pair = left, right
        known = self.fits.get(pair)
        if known is None:
            if len(self.fits) >= 2 * self.remembered:
                self.fits.clear()
            known = self.fits[pair] = left + right not in self.score and self.merge(left + right) == [left, right]
        return known

    def search(self, text: str) -> list[str]:
        """Pieces of ``text`` by longest matches and backtracking."""
        at: list[list[str]] = [[] for _ in text]
        for end, (back, piece) in self.trie.iter(text):
            at[end - back].append(piece)  # shorter pieces end earlier, so the longest comes last
        for i, found in enumerate(at):
            if not found:
                found.append(text[i])  # a character outside the vocabulary joins with nothing
        failed, place, length = 0, 0, len(text)
        pieces, tries = [""], [len(at[0])]
        fits = self.fits
        while place < length:
            found, k, last = at[place], tries[-1], pieces[-1]
            while k:
                k -= 1
                piece = found[k]
                end = place + len(piece)
                if failed and failed >> end & 1:
                    continue
                if not last or (fits.get((last, piece)) or self.compatible(last, piece)):
                    tries[-1] = k
                    pieces.append(piece)
                    place = end
                    if place < length:
                        tries.append(len(at[place]))
                    break
            else:
                failed |= 1 << place
                tries.pop()
                place -= len(pieces.pop())
        return pieces[1:]

    def unit_ids(self, unit: str) -> list[int]:
        pieces = self.merge(unit) if self.tied.search(unit) else self.search(unit)
        ids: list[int] = []
        for piece in pieces:
            known = self.id.get(piece)
            if known is None:
                ids.extend(self.byte_id[b] for b in piece.encode())
            else:
                ids.append(known)
        return ids

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text, without begin or end ids; none for an empty text."""
        ids: list[int] = []
        if not text:
            return ids
        units = self.units
        for unit in self.unit.findall(SPACE + text.replace(" ", SPACE)):
            known = units.get(unit)
            if known is None:
                known = self.older.get(unit) or tuple(self.unit_ids(unit))
                if len(units) >= self.remembered // 2:
                    self.older, self.units = units, {}
                    units = self.units
                if len(unit) <= 64:
                    units[unit] = known
            ids += known
        return ids

    def decode(self, ids: list[int]) -> str:
        """Text of token ids: control ids vanish, bytes join into characters, the leading space mark goes."""
        surface, byte_of = self.surface, self.byte_of
        if byte_of.keys().isdisjoint(ids):
            text = "".join([surface[i] for i in ids])
        else:
            out: list[str] = []
            held = bytearray()
            for i in ids:
                if i in byte_of:
                    held.append(byte_of[i])
                    continue
                if held:
                    out.append(held.decode("utf-8", "replace"))
                    held.clear()
                out.append(surface[i])
            text = "".join(out) + held.decode("utf-8", "replace")
        first = next((i for i in ids if surface[i] or i in byte_of), None)
        return text[1:] if first is not None and surface[first].startswith(" ") else text


@lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    """The codec of a model file, built once per worker."""
    return PieceCodec(model_file)


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode ``docs(doc_id, text)`` into ``doc_id, ids`` with the end id last.

    Whole texts are encoded; a null or empty text gives the end id alone.
    Repeated rows stay, and other columns of ``docs`` are not read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [[*pieces.encode(text.as_py() or ""), pieces.end_id] for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.list_(pa.int32()))],
                                                 names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, ids array<int>")


def decode(tokens: DataFrame, model_file: str) -> DataFrame:
    """Add ``text``, decoded from ``ids``, to ``tokens(doc_id, ids)``; null ids give a null text."""
    id_type = tokens.schema["doc_id"].dataType.simpleString()
    ship_package(tokens.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                column = part.column(1)
                texts = [None if ids.values is None else pieces.decode(ids.values.to_numpy(zero_copy_only=False).tolist())
                         for ids in column]
                yield pa.RecordBatch.from_arrays([part.column(0), column, pa.array(texts, pa.string())],
                                                 names=["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, f"doc_id {id_type}, ids array<int>, text string")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and checksums of every document's ids and of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    coded = decode(encode(read(spark, folder, "documents"), model), model)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
