"""Packing: exact round trip of ids, gapless sequences, and a search that empties sequences."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from sessionrec.llm.packing import best_fit, cut, improve, pack, token_pieces

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", " ", "one two", "the same", "the same", "ab  \n\n c  d 12345 é😀 <|endoftext|>", "word " * 9000, "x" * 3000,
         *[f"document {i} " * (i * 7 % 400) for i in range(150)]]


def test_pieces_hold_the_tokenizer_ids_and_fill_sequences_without_gaps(spark):
    docs = spark.createDataFrame([(i, t, 5, 6) for i, t in enumerate(TEXTS)], "doc_id int, text string, length int, ids int")
    rows = pack(token_pieces(docs, os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))).collect()
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert np.concatenate([np.frombuffer(r["ids"], "<u4") for r in own]).tolist() == ids
        assert [(r["start"], r["length"]) for r in own] == cut(len(ids), 2048)
        assert all(r["length"] == 2048 for r in own[1:])
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == [0, *np.cumsum([p[1] for p in parts])[:-1]]
        assert sum(p[1] for p in parts) <= 2048
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // 2048) + 1


@pytest.mark.parametrize("low, high", [(1, 400), (300, 900), (600, 1400), (1100, 2000)])
def test_search_never_loses_and_empties_sequences(low, high):
    lengths = np.random.default_rng(1).integers(low, high, 3000)
    start = np.arange(3000) // (2048 // high)
    after = improve(lengths, start, 2048)
    fill = np.bincount(after, weights=lengths)
    assert fill.max() <= 2048 and fill.sum() == lengths.sum()
    assert (fill ** 2).sum() >= (np.bincount(start, weights=lengths) ** 2).sum()
    assert len(set(after)) < len(set(start)) or low > 1024
    assert len(set(improve(lengths, best_fit(lengths, 2048), 2048))) <= len(set(best_fit(lengths, 2048)))


def test_any_two_documents_can_be_exchanged():
    """Only the last two of the first sequence's fourteen documents, 4 and 3 long, can make way for one of 5."""
    lengths = np.array([10] * 12 + [4, 3] + [5, 193] * 100)
    after = improve(lengths, np.concatenate([np.zeros(14, int), np.arange(200) // 2 + 1]), 200)
    assert after[12] == after[13] != 0


def test_search_goes_on_after_a_sequence_is_full():
    lengths = np.random.default_rng(2).integers(1, 60, 3000)
    after = improve(lengths, np.arange(3000) // 34, 2048)
    assert len(set(after)) == -(-lengths.sum() // 2048)


def test_cut_and_empty_table(spark):
    assert cut(1, 4) == [(0, 1)] and cut(4, 4) == [(0, 4)] and cut(9, 4) == [(0, 1), (1, 4), (5, 4)] and cut(8, 4) == [(0, 4), (4, 4)]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack(token_pieces(empty, os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))).count() == 0
