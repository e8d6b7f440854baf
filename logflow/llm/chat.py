"""Conversations as token ids for training, with a mask over what the assistant says.

A conversation is rendered whole: each turn is ``[INST]role[/INST]text</s>``, where the three marks
are tokens of their own.  Texts and roles may hold the marks' strings; a backslash after
their first character keeps them apart, and one more is added where backslashes already
stand there, so every text can be read back.  The whole text is encoded once, with the
place of each token in it, and the tokens of a turn are found by binary search
in these places.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
#: Strings that the tokenizer reads as one token each: the marks, and the vocabulary's own.
CONTROLS = [OPEN, CLOSE, END, "<|endoftext|>"]
_PLAIN = re.compile("|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in CONTROLS))
_ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\(?=\\*{re.escape(c[1:])})" for c in CONTROLS))
_TURN = re.compile(rf"{re.escape(OPEN)}(.*?){re.escape(CLOSE)}(.*?){re.escape(END)}", re.DOTALL)
#: Characters that a task renders before it encodes them.
BATCH_CHARS = 1 << 18


def escape(text: str) -> str:
    """``text`` without control strings."""
    return _PLAIN.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0], text)


def render(turns: list[tuple[str, str]], learned: str = "assistant") -> tuple[str, list[int]]:
    """The conversation's text, and where each text to be learned starts and ends in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{OPEN}{escape(role)}{CLOSE}", escape(text)
        if role == learned:
            spans += [at + len(head), at + len(head) + len(body)]
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(text: str) -> list[tuple[str, str]]:
    """The roles and texts of a rendered conversation."""
    return [(unescape(role), unescape(body)) for role, body in _TURN.findall(text)]


def tokenizer(vocabulary: str) -> Tokenizer:
    """The tokenizer of a vocabulary in JSON, with the marks as ids beyond its own."""
    found = Tokenizer.from_str(vocabulary)
    found.add_special_tokens([AddedToken(mark, normalized=False) for mark in (OPEN, CLOSE, END)])
    return found


def token_spans(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """For character spans, in order, the tokens from the first that ends after a span's start to the
    last that starts before its end, as starts and ends; ``offsets`` has a row for each token."""
    starts, ends = spans[0::2], spans[1::2]
    first = np.searchsorted(offsets[:, 1], starts, "right")
    last = np.maximum(np.searchsorted(offsets[:, 0], ends, "left"), first)
    return np.stack([first, last], axis=1).ravel()


def format_conversations(turns: DataFrame, vocabulary_path: str, learned: str = "assistant") -> DataFrame:
    """One row for each conversation of ``turns(conv_id, turn, role, text)``.

    Turns follow each other by ``turn``, nulls first; equal ones by role and text, so
    repeated rows stay, side by side.  A null role or text counts as empty.  Rows without
    ``conv_id`` are one conversation.  An empty table gives an empty result.  A conversation
    is one text and has to fit into a task's memory.

    Returns ``conv_id, text``, the token ``ids``, and ``loss``: starts and ends of the runs of tokens
    that ``learned`` says, one for each of its turns, empty ones too.  ``vocabulary_path``
    is a file on the machine that starts the job; its contents go to the tasks.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = turns.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary, a few MB

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(vocabulary.value)

        def encoded(ids: list, texts: list[str], spans: list[list[int]]) -> pa.RecordBatch:
            tokens, loss = [], []
            for found, span in zip(encoder.encode_batch(texts, add_special_tokens=False), spans, strict=True):
                tokens.append(np.array(found.ids, dtype=np.int32))
                loss.append(token_spans(np.array(found.offsets, dtype=np.int64).reshape(-1, 2), np.array(span, dtype=np.int64)))
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array(tokens, pa.list_(pa.int32())),
                                               pa.array(loss, pa.list_(pa.int64()))], ["conv_id", "text", "ids", "loss"])

        ids, texts, spans, held = [], [], [], 0
        for batch in batches:
            for conv_id, rows in zip(batch.column("conv_id"), batch.column("turns"), strict=True):
                text, span = render([(r["role"], r["text"]) for r in rows.as_py()], learned)
                ids.append(conv_id.as_py())
                texts.append(text)
                spans.append(span)
                held += len(text)
                if held >= BATCH_CHARS:
                    yield encoded(ids, texts, spans)
                    ids, texts, spans, held = [], [], [], 0
        if ids:
            yield encoded(ids, texts, spans)

    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    return whole.mapInArrow(encode, "conv_id long, text string, ids array<int>, loss array<long>")


def read_back(formatted: DataFrame, vocabulary_path: str) -> DataFrame:
    """``conv_id, turns, learned``: roles and texts as they were, and what the ids under the mask say, run by run."""
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = formatted.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = tokenizer(vocabulary.value)
        for batch in batches:
            turns, learned = [], []
            for text, ids, loss in zip(batch.column("text"), batch.column("ids"), batch.column("loss"), strict=True):
                turns.append([{"role": role, "text": body} for role, body in read_turns(text.as_py())])
                ids, loss = ids.as_py(), loss.as_py()
                runs = [ids[a:b] for a, b in zip(loss[0::2], loss[1::2], strict=True)]
                learned.append([unescape(said) for said in decoder.decode_batch(runs, skip_special_tokens=False)])
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(turns, kind), pa.array(learned, pa.list_(pa.string())), batch.column("text")],
                                             ["conv_id", "turns", "learned", "text"])

    return formatted.select("conv_id", "text", "ids", "loss").mapInArrow(
        decode, "conv_id long, turns array<struct<role:string,text:string>>, learned array<string>, text string")
