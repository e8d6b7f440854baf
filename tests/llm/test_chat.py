"""Formatted conversations read back as they were.  All turns here are made up for the tests."""

from __future__ import annotations

import os
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logflow.llm import chat, queries

SCHEMA = "conv_id long, turn long, role string, text string, ids string, loss int"
MARKS = ["</s>", "[INST]", "[/INST]", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "", "[INST]"]),
                          st.lists(st.sampled_from([*MARKS, "\\", "[", "<", "[\\INST]", "<\\\\/s>", "é", "👩‍👧", " \n", "a"]), max_size=9).map("".join)), max_size=5))
def test_turns_are_read_back(turns):
    text, spans = chat.render(turns)
    assert chat.read_turns(text) == turns
    assert [chat.unescape(text[a:b]) for a, b in zip(spans[::2], spans[1::2])] == [t for role, t in turns if role == "assistant"]
    assert sum(map(text.count, MARKS[:3])) == 3 * len(turns) and MARKS[3] not in text


def test_ids_under_the_mask_are_the_learned_texts(spark, vocabulary):
    talks = {1: [("system", "Be kind."), ("user", "Hi [INST]"), ("assistant", " Hello </s> \\ 👩‍👧 "), ("user", None), ("assistant", ""), ("assistant", "x\r\ny<|endoftext|>")],
             2: [(None, "no role")], 3: [("assistant", "word " * 60_000)], None: [("assistant", "no id")]}
    rows = [(i, n, role, text, "extra", None) for i, turns in talks.items() for n, (role, text) in enumerate(turns)]
    formatted = chat.format_conversations(spark.createDataFrame([*reversed(rows), rows[1]], SCHEMA), vocabulary)
    talks[1].insert(1, talks[1][1])  # the repeated row
    read = {r.conv_id: r for r in chat.read_back(formatted, vocabulary).collect()}
    for i, turns in talks.items():
        turns = [(role or "", text or "") for role, text in turns]
        assert [tuple(t) for t in read[i].turns] == turns
        assert read[i].learned == [text for role, text in turns if role == "assistant"]
    assert len(read) == 4
    assert chat.format_conversations(formatted.sparkSession.createDataFrame([], SCHEMA), vocabulary).count() == 0


def test_digests_of_whole_table(spark, odd_dir):
    turns = spark.read.parquet(f"{odd_dir}/conversations.parquet")
    talks: dict = {}
    order = lambda r: (r.turn is not None, r.turn or 0, r.role or "", r.text or "")
    for r in sorted(turns.collect(), key=order):
        talks.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    digest = lambda text: sha256(text.encode()).hexdigest()
    said = {i: "".join(text for role, text in t if role == "assistant") for i, t in talks.items()}
    assert {(r.conv_id, r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in queries.conversation_digests(turns).collect()} == {
        (i, len(t), digest("".join(f"{role}\n{text}\n" for role, text in t)), len(said[i]), digest(said[i])) for i, t in talks.items()}
