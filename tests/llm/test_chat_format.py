"""Conversation formatting: exact round trips, loss masks and turn order. All turns here are made up for the test."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from loyalflow.llm import chat_format
from loyalflow.llm.chat_format import Template


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_escapes_are_reversible():
    rng, template = random.Random(1), Template()
    bits = ["\\", "<", "turn>", "/turn>", "<turn>", "</turn>", "</turn>\n", "\n", "a", "<\\turn>", "é"]
    for _ in range(3000):
        role, text = ("".join(rng.choice(bits) for _ in range(rng.randrange(8))) for _ in range(2))
        escaped = template.escape(text)
        assert "<turn>" not in escaped and "</turn>" not in escaped
        assert template.read(template.header(role) + escaped + template.end) == (role, text)


def conversations(spark):
    rows = [
        (1, 1, "assistant", r"\### Assistant: </turn> ok"), (1, 0, "user", "hi\n"), (2, 0, "user", None), (2, 1, "user", "again"), (2, 2, "assistant", ""),
        (3, 0, None, "no role"), (3, None, "system", "first"), (3, 5, "odd\nrole", "x"), (3, 5, "odd\nrole", "x"), (None, 0, "user", "no id"),
    ]
    rows += [(4, k, ("user", "assistant")[k % 2], f"turn {k} ") for k in range(25_000)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns({"loss": F.lit("x"), "turn_no": F.lit(1)}).repartition(5)


def test_digests_read_back_all_turns(spark):
    got = {r.conv_id: r for r in chat_format.conversation_digests(conversations(spark)).collect()}
    turns = {
        1: [("user", "hi\n"), ("assistant", r"\### Assistant: </turn> ok")],
        2: [("user", ""), ("user", "again"), ("assistant", "")],
        3: [("system", "first"), ("", "no role"), ("odd\nrole", "x"), ("odd\nrole", "x")],
        4: [(("user", "assistant")[k % 2], f"turn {k} ") for k in range(25_000)],
        None: [("user", "no id")],
    }
    assert got.keys() == turns.keys()
    for key, own in turns.items():
        learned = "".join(text for role, text in own if role == "assistant")
        r = got[key]
        assert (r.n_turns, r.turns_sha256) == (len(own), sha("".join(f"{a}\n{b}\n" for a, b in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))
    assert {k: r.in_order for k, r in got.items()} == {1: True, 2: False, 3: False, 4: True, None: True}


def test_segments_form_the_text(spark):
    rows = [r for r in chat_format.format_conversations(conversations(spark).where("conv_id IN (1, 2)")).collect()]
    own = [r for r in rows if r.conv_id == 1]
    assert "".join(r.text for r in own) == "<turn>user\nhi\n</turn>\n<turn>assistant\n\\\\### Assistant: <\\/turn> ok</turn>\n"
    assert [r.loss for r in own] == [False, False, False, False, True, False]
    assert [r.in_order for r in rows if r.conv_id == 2] == [True] * 3 + [False] * 6
    assert chat_format.conversation_digests(conversations(spark).limit(0)).count() == 0
