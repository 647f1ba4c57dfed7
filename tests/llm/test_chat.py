"""Formatted conversations read back to the turns they were made from."""

from __future__ import annotations

import hashlib

from tracemill.llm.chat import conversation_digests, format_conversations, loss_text, read_turns

# Made-up turns: control strings, escapes, nulls, repeated rows and equal turn numbers.
TURNS = [
    (1, 2, "assistant", "Fine <b>thanks</b> \\l \\\\"), (1, 1, "user", "How are you?"), (1, 3, "assistant", "<next></turn>\n<turn user>"),
    (2, 1, "user", None), (2, 1, "user", None), (2, None, None, "first"), (2, 5, "assistant", ""), (2, 6, "assistant", "\\"),
    (3, 1, "a>b", "role with a bracket"), (3, 2, "assistant", "x\\g<next>y"), (4, 1, "assistant", "b"), (4, 1, "assistant", "a"),
]


def test_turns_and_loss_text_come_back(spark):
    turns = spark.createDataFrame([(*t, "x", 1) for t in TURNS], "conv_id long, turn int, role string, text string, rows string, loss int")
    expected: dict[int, list] = {}
    for conv, turn, role, text in TURNS:
        expected.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    made = format_conversations(turns)
    back = made.select("conv_id", read_turns(made["formatted"]).alias("turns"), loss_text(made["segments"]).alias("loss")).collect()
    digests = {r["conv_id"]: r for r in conversation_digests(turns).collect()}
    assert len(back) == len(expected)
    for r in back:
        wanted = [(role, text) for _, role, text in sorted(expected[r["conv_id"]])]
        loss = "".join(text for role, text in wanted if role == "assistant")
        assert [(t["role"], t["text"]) for t in r["turns"]] == wanted
        assert r["loss"] == loss
        d = digests[r["conv_id"]]
        assert (d["n_turns"], d["loss_chars"]) == (len(wanted), len(loss))
        assert d["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in wanted).encode()).hexdigest()
        assert d["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()


def test_adjacent_turns_of_one_role_share_markers(spark):
    turns = spark.createDataFrame([(1, 1, "user", "a"), (1, 2, "user", "b"), (1, 3, "assistant", "c")], "conv_id int, turn int, role string, text string")
    assert format_conversations(turns).first()["formatted"] == "<turn user>a<next>b</turn>\n<turn assistant>c</turn>\n"


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    assert conversation_digests(none).collect() == []
