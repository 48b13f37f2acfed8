"""The piece codec agrees with the sentencepiece library, ids and decoded text alike."""

import os
import random

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from sessionrec.llm.pieces import codec, decode, encode

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=MODEL)
PARTS = ["a", "b", "the", "ing", "tion", " ", "  ", "    ", "\n", "\t", "07", ".", "_", "__", "{", "²", "é", "ß", "▁", "你", "한국",
         "😀", "́", "->", "\\", "<s>", "</s>", "<0x0A>", ".com", "https://", "'s"]


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.lists(st.sampled_from(PARTS), max_size=20).map("".join), st.text(max_size=40)))
def test_same_ids_and_text_as_the_library(text):
    ids = codec(MODEL).encode(text)
    assert ids == LIBRARY.encode(text)
    assert codec(MODEL).decode([*ids, 2]) == LIBRARY.decode([*ids, 2])


def test_long_units_and_small_memory():
    from sessionrec.llm.pieces import PieceCodec

    small, draw = PieceCodec(MODEL, remembered=8), random.Random(2)
    for text in ["thequickbrownfox" * 2000, " " * 4000, "ab" * 5000, "".join(draw.choice("etaoin") for _ in range(20000))]:
        assert small.encode(text) == LIBRARY.encode(text)


def test_tables(spark):
    texts = [None, "", " x", "the same", "the same", "é😀 \n"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, ids int")
    rows = {r["doc_id"]: r for r in decode(encode(docs, MODEL), MODEL).collect()}
    for i, text in enumerate(texts):
        assert rows[i]["ids"] == [*LIBRARY.encode(text or ""), 2]
        assert rows[i]["text"] == (text or "")
    assert encode(docs.limit(0), MODEL).count() == 0
