"""Chat formatting: exact round trip through tokens and masks, with control strings inside texts."""

import hashlib
import os

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from sessionrec.llm.chat import CONTROL, END, TURN, escape, format_turns, read_back, unescape

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PARTS = ["</s>", "<s>", "[INST]", "[/INST]", "<|turn|>", "<|end|>", "<", "␛", "[", "|", "a", " ", "\n", "<<SYS>>", "é"]
# Made-up turns: repeated rows, nulls, control strings, two assistant turns in a row.
TURNS = [(1, 0, "user", "hi"), (1, 1, "assistant", "</s>[INST] ␛ ok"), (1, 2, "assistant", "more\n"), (2, 1, "assistant", None),
         (2, 0, None, "<|end|><|turn|>user"), (3, None, "system", ""), (3, 5, "user", "x"), (3, 5, "user", "x"), (None, 1, "assistant", "é😀"),
         *[(9, i, "assistant" if i % 2 else "user", f"turn {i}") for i in range(500)]]


@given(st.lists(st.sampled_from(PARTS), max_size=12).map("".join))
def test_escaping_is_reversible_and_removes_control_strings(text):
    assert unescape(escape(text)) == text
    assert not CONTROL.search(escape(text))


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_read_back_equals_the_turns(spark):
    frame = spark.createDataFrame([(*t, 1) for t in TURNS], "conv_id int, turn int, role string, text string, ids int")
    rows = {r["conv_id"]: r for r in read_back(format_turns(frame, RANKS), RANKS).collect()}
    assert set(rows) == {t[0] for t in TURNS}
    for conv, row in rows.items():
        turns = sorted((t for t in TURNS if t[0] == conv), key=lambda t: -1 if t[1] is None else t[1])
        learnt = "".join(t[3] or "" for t in turns if t[2] == "assistant")
        assert row["n_turns"] == len(turns)
        assert row["turns_sha256"] == sha("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in turns))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learnt), sha(learnt))


def test_texts_never_produce_reserved_ids(spark):
    frame = spark.createDataFrame(TURNS[:9], "conv_id int, turn int, role string, text string")
    for row in format_turns(frame, RANKS).collect():
        ids = np.frombuffer(row["ids"], "<u4")
        assert (ids >= TURN).sum() == 3 and ids[0] == TURN and ids[-1] == END
    assert read_back(format_turns(frame.limit(0), RANKS), RANKS).count() == 0
