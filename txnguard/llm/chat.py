"""Formatting conversations as training text with offset-aligned loss masks.

A conversation is rendered once, as

    <|im_start|>role<|im_sep|>text<|im_end|>

per turn, and encoded once with character offsets. The assistant texts' spans
are sorted, so a binary search finds the span, if any, that each token lies in.
The markers are added to the tokenizer as special tokens: no token can reach
from a marker into a text, and token and span borders agree.

Control strings inside texts (of this and of other common templates) get a
backslash behind their first character, and one more for each that is already
there, so that texts cannot forge turns and unescaping restores them exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.llm.arrays import text_slices
from txnguard.llm.tokens import vocabulary
from txnguard.session import ship_package

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
CONTROLS = (START, SEP, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_CONTROL = re.compile("|".join(rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in CONTROLS))
_ESCAPED = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROLS))
_TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(SEP)}(.*?){re.escape(END)}", re.DOTALL)

FORMATTED = "conv_id long, formatted string, input_ids array<int>, loss_mask array<boolean>"


def escape(text: str) -> str:
    return _CONTROL.sub(r"\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("", text)


def render(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation's text and the sorted character spans of its assistant texts."""
    parts, spans, at = [], [], 0
    for turn in turns:
        head, text = f"{START}{escape(turn['role'])}{SEP}", escape(turn["text"])
        if turn["role"] == "assistant":
            spans.append((at + len(head), at + len(head) + len(text)))
        parts.append(f"{head}{text}{END}")
        at += len(parts[-1])
    return "".join(parts), spans


def loss_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Whether each token (character start, end) lies in one of the sorted spans."""
    if not spans or not len(offsets):
        return np.zeros(len(offsets), bool)
    starts, ends = np.array(spans).T
    span = np.searchsorted(starts, offsets[:, 0], "right") - 1
    return (span >= 0) & (offsets[:, 0] < ends[span])


_LOADED: dict = {}


def chat_tokenizer(path: str):
    """The tokenizer at ``path`` with the template's markers as special tokens."""
    if path not in _LOADED:
        from tokenizers import AddedToken, Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.add_special_tokens([AddedToken(m, normalized=False) for m in (START, SEP, END)])
        _LOADED[path] = tokenizer
    return _LOADED[path]


def format_conversations(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """One row per conv_id: formatted text, token ids and loss mask.

    Turns are ordered by turn (null first), then role and text; null roles and
    texts count as empty, repeated turns are kept, and a null conv_id is a
    conversation of its own. No rows give no rows. A conversation is one value
    of the result, so it must fit into a row.
    """
    ship_package(conversations.sparkSession)
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")) \
        .agg(F.array_sort(F.collect_list(turn)).alias("turns")) \
        .select("conv_id", F.to_json("turns").alias("turns"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import json

        for batch in text_slices(batches, "turns", 1 << 20):
            rendered = [render(json.loads(t)) for t in batch.column("turns").to_pylist()]
            coded = chat_tokenizer(tokenizer).encode_batch([t for t, _ in rendered], add_special_tokens=False)
            masks = [loss_mask(np.array(e.offsets).reshape(-1, 2), spans) for e, (_, spans) in zip(coded, rendered)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array([t for t, _ in rendered]),
                 pa.array([e.ids for e in coded], pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))],
                ["conv_id", "formatted", "input_ids", "loss_mask"])

    return whole.mapInArrow(encode, FORMATTED)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def loss_text(ids: np.ndarray, mask: np.ndarray, tokenizer) -> str:
    """The unescaped text of the tokens under the mask, run by run."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.astype(np.int8), [0]))))
    runs = [ids[a:b].tolist() for a, b in zip(edges[::2], edges[1::2])]
    return "".join(map(unescape, tokenizer.decode_batch(runs, skip_special_tokens=False)))


def describe(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Read formatted conversations back: turn count and digests of the turns
    and of the text that training would learn from."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "formatted", 1 << 20):
            rows = []
            for conv_id, text, ids, mask in zip(*(batch.column(c) for c in batch.schema.names)):
                turns = read_turns(text.as_py())
                learned = loss_text(np.asarray(ids.values), np.asarray(mask.values), chat_tokenizer(tokenizer))
                rows.append({
                    "conv_id": conv_id.as_py(), "n_turns": len(turns),
                    "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                    "loss_chars": len(learned), "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(),
                    "formatted_chars": len(text.as_py()), "n_tokens": len(ids)})
            yield pa.RecordBatch.from_pylist(rows)

    return formatted.mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long, n_tokens long")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format all conversations and describe the output."""
    path = vocabulary("byte_bpe_50k.json")
    return describe(format_conversations(conversations, path), path)
