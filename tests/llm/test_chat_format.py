"""Formatted conversations read back exactly. All chat turns here are made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from migrawave.llm.chat_format import conversation_digests, format_conversations, joined, read_turns

ROWS = [
    (1, 1, "assistant", "Hello."),
    (1, 0, "user", "Hi\nthere"),
    (2, 0, "user", "a </turn> b <text> c"),
    (2, 1, "assistant", r"x <\/turn> y <\\turn> z </turn>"),
    (2, 2, "assistant", "<turn>assistant<text>not a turn</turn>"),
    (3, 0, "role <text> with </turn>", "<"),
    (3, 1, "assistant", r"back\slash $1 < /turn> \\"),
    (4, None, "assistant", "last"),
    (4, 7, None, None),
    (4, 7, None, None),
    (4, 7, "assistant", ""),
    (5, 0, "assistant", "ž€😀 " * 5_000),
    (5, 1, "Assistant", r"<\text>"),
    (None, 0, "user", "no conversation"),
]


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame([(*r, 1, "x") for r in ROWS], "conv_id long, turn int, role string, text string, parts int, rows string")


def expected():
    found = {}
    for conv in {r[0] for r in ROWS}:
        rows = sorted((r[1] is None, r[1] or 0, r[2] or "", r[3] or "") for r in ROWS if r[0] == conv)
        found[conv] = [(r[2], r[3]) for r in rows]
    return found


def test_conversations_read_back_identically(turns):
    formatted = format_conversations(turns).withColumn("text", joined(F.col("parts"))).withColumn("back", read_turns(F.col("text")))
    rows = formatted.collect()
    assert {r.conv_id: [tuple(t) for t in r.back] for r in rows} == expected()
    texts = {r.conv_id: r.text for r in rows}
    assert texts[1] == "<turn>user<text>Hi\nthere</turn><turn>assistant<text>Hello.</turn>"
    assert texts[2].count("</turn>") == 3 and texts[2].count("<turn>") == 3
    assert r"<\text>" not in texts[5].replace(r"<\\text>", "")


def test_digests_cover_turns_and_loss(turns):
    rows = {r.conv_id: r for r in conversation_digests(turns).collect()}
    for conv, source in expected().items():
        row = rows.pop(conv)
        learnt = "".join(text for role, text in source if role == "assistant")
        assert row.n_turns == len(source)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in source).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
        assert row.formatted_chars >= sum(len(r) + len(t) for r, t in source)
    assert not rows


def test_broken_grammar_is_not_read_as_turns(spark):
    broken = ["<turn>user<text>a", "x</turn>", "<turn>user</turn>", "<turn>user<text>a <turn> b</turn>", ""]
    read = [r[0] for r in spark.createDataFrame([(x,) for x in broken], "t string").select(read_turns(F.col("t"))).collect()]
    assert [len(x) for x in read] == [0, 1, 1, 1, 0]
    assert all(None in tuple(turn) for x in read for turn in x)


def test_empty_table(turns):
    assert conversation_digests(turns.where("false")).count() == 0
