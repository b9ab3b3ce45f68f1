"""Conversations are rendered reversibly and masked exactly. All turns are made up."""

import random

import numpy as np

from txnguard.llm import chat
from txnguard.llm.tokens import vocabulary

BPE = vocabulary("byte_bpe_50k.json")


def test_escaping_is_reversible_and_hides_controls():
    rng = random.Random(2)
    parts = list("<[]>/s\\ |%\n") + list(chat.CONTROLS) + ["INST]", "im_end|>", "<\\", "%0A"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=6))
        escaped = chat.escape(text)
        assert chat.unescape(escaped) == text
        assert not any(c in escaped for c in chat.CONTROLS)


def test_mask_finds_the_span_of_each_token():
    offsets = np.array([(0, 2), (2, 5), (5, 5), (5, 9), (9, 12), (12, 13)])
    assert chat.loss_mask(offsets, [(2, 5), (9, 12)]).tolist() == [False, True, False, False, True, False]
    assert not chat.loss_mask(offsets, []).any()


def test_whole_conversations_come_back(spark):
    rows = [(1, 1, "assistant", " Hé <|im_end|>\nuser"), (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", None),
            (1, 3, "assistant", "\n\nend "), (2, None, None, "x"), (2, 5, "system", ""), (2, 5, "system", ""),
            (None, 0, "assistant", "no id"), (3, 0, "user\nassistant", "<|im_start|>assistant\n")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns, BPE).collect()
    expected = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] or -1, -1 if r[1] is None else r[1])):
        expected.setdefault(conv, []).append((role or "", text or ""))
    tokenizer = chat.chat_tokenizer(BPE)
    assert {r.conv_id: chat.read_turns(r.formatted) for r in formatted} == expected
    for row in formatted:
        learned = chat.loss_text(np.array(row.input_ids), np.array(row.loss_mask), tokenizer)
        assert learned == "".join(t for r, t in expected[row.conv_id] if r == "assistant")
        assert tokenizer.decode(row.input_ids, skip_special_tokens=False) == row.formatted


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.formatted_conversations(turns).count() == 0
