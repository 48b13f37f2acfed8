"""Formatting of conversations as token sequences with a loss mask.

Each turn is assembled from segments that are encoded on their own and joined
by reserved ids that no text can produce::

    TURN role TEXT text END

The loss mask covers the text of assistant turns.  It is the running sum of
+1 where such a text begins and -1 where it ends.  Control strings inside a
text are broken by an escape character, so that rendered text stays free of
them; ``unescape`` restores the text exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrec.llm.packing import byte_encoding
from sessionrec.llm.tables import read, tokenizer_file
from sessionrec.session import ship_package

#: Reserved ids, above the 50,257 ids of the byte-level vocabulary, and how they are rendered.
TURN, TEXT, END = 50_257, 50_258, 50_259
RENDERED = {TURN: "<|turn|>", TEXT: "<|text|>", END: "<|end|>"}
#: Control strings of common chat templates: sequence marks, instruction marks, and any <|name|>.
CONTROL = re.compile(r"<(?=/?s>|\|[^|<>\s]*\|>|</?SYS>>)|\[(?=/?INST\])")
ESCAPE = "␛"


def escape(text: str) -> str:
    """``text`` without control strings: doubles escape characters and breaks each control string with one."""
    return CONTROL.sub(lambda m: m[0] + ESCAPE, text.replace(ESCAPE, ESCAPE * 2))


def unescape(text: str) -> str:
    """The inverse of ``escape``."""
    return re.sub(f"{ESCAPE}({ESCAPE}?)", r"\1", text)


def assemble(encoding, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids and loss mask of one turn."""
    role_ids = encoding.encode_ordinary(escape(role))
    text_ids = encoding.encode_ordinary(escape(text))
    ids = np.array([TURN, *role_ids, TEXT, *text_ids, END], dtype="<u4")
    change = np.zeros(len(ids) + 1, dtype=np.int8)
    if role == "assistant":
        change[len(role_ids) + 2] += 1
        change[len(ids) - 1] -= 1
    return ids, np.cumsum(change[:-1], dtype=np.int8)


def format_turns(turns: DataFrame, ranks_file: str) -> DataFrame:
    """Format ``turns(conv_id, turn, role, text)`` into ``conv_id, turn, ids, loss``.

    A conversation's sequence is its rows in order of ``turn``, then ``ids``;
    ``ids`` holds unsigned 32-bit little-endian token ids and ``loss`` one byte
    per token.  A long conversation stays in many rows.  Null roles and texts
    count as empty, repeated rows stay, and other columns are not read.
    """
    ship_package(turns.sparkSession)
    kinds = {f.name: f.dataType.simpleString() for f in turns.schema}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(ranks_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                made = [assemble(encoding, role.as_py() or "", text.as_py() or "")
                        for role, text in zip(part.column(2), part.column(3), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([ids.tobytes() for ids, _ in made], pa.binary()),
                     pa.array([loss.tobytes() for _, loss in made], pa.binary())],
                    names=["conv_id", "turn", "ids", "loss"])

    return turns.select("conv_id", "turn", "role", "text").mapInArrow(
        run, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, ids binary, loss binary")


class _Reader:
    """Reads a conversation back from its tokens, holding only running digests."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def take(self, encoding, ids: np.ndarray, loss: np.ndarray) -> None:
        starts = np.flatnonzero(ids == TURN)
        for begin, stop in zip(starts, [*starts[1:], len(ids)], strict=True):
            turn, mask = ids[begin:stop], loss[begin:stop].astype(bool)
            body = int(np.flatnonzero(turn == TEXT)[0])
            role, text = (encoding.decode(turn[a:b].tolist()) for a, b in ((1, body), (body + 1, len(turn) - 1)))
            self.all.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
            learnt = unescape(encoding.decode(turn[mask].tolist()))
            self.loss.update(learnt.encode())
            self.loss_chars += len(learnt)
            self.chars += len(role) + len(text) + sum(map(len, RENDERED.values()))
            self.turns += 1

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars)


def read_back(formatted: DataFrame, ranks_file: str) -> DataFrame:
    """Summaries of formatted conversations, read from their tokens and masks alone.

    One row per conversation: number of turns, digest of roles and texts,
    length and digest of the text under the mask, and rendered length.  Rows
    stream through in order, so memory does not grow with a conversation.
    """
    id_type = formatted.schema["conv_id"].dataType.simpleString()
    ship_package(formatted.sparkSession)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, reader, done, kind = byte_encoding(ranks_file), None, [], None

        def out() -> pa.RecordBatch:
            columns = list(zip(*done, strict=True))
            types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

        for batch in batches:
            kind = batch.schema.field(0).type
            for conv, ids, loss in zip(*(batch.column(i) for i in (0, 2, 3)), strict=True):
                conv = conv.as_py()
                if reader is None or reader.conv_id != conv:
                    if reader is not None:
                        done.append(reader.row())
                    reader = _Reader(conv)
                reader.take(encoding, np.frombuffer(ids.as_py(), "<u4"), np.frombuffer(loss.as_py(), np.int8))
            if len(done) >= 5000:
                yield out()
                done.clear()
        if reader is not None:
            done.append(reader.row())
            yield out()

    return (formatted.select("conv_id", "turn", "ids", "loss").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "ids")
            .mapInArrow(run, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, "
                             "loss_sha256 string, formatted_chars long"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and read it back."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return read_back(format_turns(turns, ranks), ranks)
