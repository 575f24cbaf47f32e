"""Texts with the middle last, against a plain version with Python's re."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from migrawave.llm.fill_in_middle import fill_in_middle, restored

TEXTS = [
    "one line",
    "a\nb\nc",
    "a\nb\nc\n",
    "\n\n\n",
    "",
    None,
    "has <S> inside\nand more",
    "back\\slash $1\n$2 \\1\n<P\n<M",
    "\r\n windows \r\nlines\u2028and\u0085others\n",
    "ž€😀\n" * 3,
    "x" * 200_000 + "\n" + "y" * 1_000,
    "line\n" * 50_000,
    "<\nS>\n",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, 1, "x") for i, text in enumerate(TEXTS * 8)] + [(None, "no\nid\n", 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n int, form string")


def plain_version(doc_id, text, seed, percent, suffix_first):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<P>|<S>|<M>", text) or h[2] % 100 >= percent:
        return len(units), "plain", None, text
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < suffix_first:
        return len(units), "spm", [prefix, middle, suffix], f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", [prefix, middle, suffix], f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("seed", "percent", "suffix_first"), [(7, 100, 50), (8, 40, 0)])
def test_equals_plain_version_and_restores(docs, seed, percent, suffix_first):
    made = fill_in_middle(docs, seed, percent, suffix_first)
    rows = made.withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(TEXTS) * 8 + 1
    for r in rows:
        text = "no\nid\n" if r.doc_id is None else TEXTS[r.doc_id % len(TEXTS)]
        assert (r.n, r.form, r.parts, r.output) == plain_version(r.doc_id, text, seed, percent, suffix_first)
        assert r.restored == (text or "")
    forms = {r.form for r in rows}
    assert forms == ({"plain", "psm", "spm"} if suffix_first else {"plain", "psm"})


def test_empty_table(docs):
    assert fill_in_middle(docs.where("false")).count() == 0
