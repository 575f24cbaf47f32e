"""Aligned tokens, against a plain version that encodes whole texts and compares all pairs."""

from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from migrawave.llm import token_alignment

TEXTS = [
    "The quick brown fox.\nJumps over  two   lazy dogs!",
    "The quick brown fox.\nJumps over  two   lazy dogs!",
    " leading, trailing \n \n ",
    "\t tabs\t and\r\n line ends;\r }\r\n\n\n  x",
    "specials <s> </s> <unk> <0x0A> <|endoftext|> it's we'll",
    "žluťoučký kůň 😀 日本語\u00a0non-breaking\u2003space\u0085next\x1c end",
    "a lower \u2581 block breaks the text",
    "",
    None,
    " ",
    "\n",
    "word",
    "x" * 3_000 + " ====================== " + "0123456789" * 20,
]


@pytest.fixture(scope="module")
def files():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes()


def all_texts():
    rng = random.Random(3)
    made = ["".join(rng.choices("ab e.\n\t\r 'é1\u00a0\x00", k=rng.randint(1, 60))) for _ in range(300)]
    return TEXTS + made


def plain_version(texts, files):
    """Per text: n_a, n_b, groups, overlaps, links, best, sum, groups as text."""
    aligner = token_alignment.Aligner(*files)
    encoder = Tokenizer.from_str(files[0])
    encoder.encode_special_tokens = True
    tokens, links, counts = [], [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = encoder.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = aligner.b.encode(text) if text else []
        spans = []
        for ids, sizes in ((a, aligner.a_bytes), (b, aligner.b_bytes)):
            at, side = 0, []
            for i in ids:
                side.append((at, at + len(sizes[i]), i))
                at += len(sizes[i])
            spans.append(side)
        if any(b"".join(sizes[i] for i in ids) != whole for ids, sizes in ((a, aligner.a_bytes), (b, aligner.b_bytes))):
            spans = [[], []]
        tokens.append(spans)
        links.append([(x[2], y[2]) for x in spans[0] for y in spans[1] if x[1] == y[1]])
        counts.update(links[-1])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for (a, b), linked in zip(tokens, links):
        cuts = sorted({x[1] for x in a} & {x[1] for x in b})
        groups = [
            "|".join(",".join(str(x[2]) for x in side if start < x[1] <= end) for side in (a, b)) for start, end in zip([0, *cuts], cuts)
        ]
        overlapping = sum(x[0] < y[1] and y[0] < x[1] for x in a for y in b)
        best = sum(counts[pair] == most[pair[1]] for pair in linked)
        yield len(a), len(b), len(groups), overlapping, len(linked), best, sum(counts[x] for x in linked), ";".join(groups)


def test_equals_plain_version(spark, files):
    texts = all_texts()
    docs = spark.createDataFrame([(i, x, 1) for i, x in enumerate(texts)], "doc_id long, text string, groups int").repartition(5)
    rows = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_tokens(docs, *files).collect()}
    for i, want in enumerate(plain_version(texts, files)):
        assert rows[i] == want, texts[i]
    assert rows[6] == rows[7] == rows[8] == (0, 0, 0, 0, 0, 0, 0, "")


def test_few_remembered_pieces_and_whole_texts_change_nothing(files, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(token_alignment, "CACHED_PIECES", 20)
    monkeypatch.setattr(token_alignment, "SLICE_BYTES", 50)
    texts = all_texts()
    batch = pa.record_batch({"id": list(range(len(texts))), "text": pa.array(texts, pa.string())})
    want = list(plain_version(texts, files))

    def aligned():
        token_alignment._aligner.cache_clear()
        linked = pa.Table.from_batches(token_alignment._count_links([batch], *files)).group_by(["a", "b"]).aggregate([("n", "sum")])
        counts = token_alignment.LinkCounts(*(linked.column(x).to_numpy() for x in ("a", "b", "n_sum")))
        token_alignment._aligner.cache_clear()
        found = pa.Table.from_batches(token_alignment._align([batch], *files, counts, 1)).to_pylist()
        return [tuple(x.values())[1:] for x in found]

    assert aligned() == want
    monkeypatch.setattr(token_alignment.Aligner, "cuts", property(lambda self: False, lambda self, value: None), raising=False)
    assert aligned() == want


def test_new_pieces_are_encoded_together_with_the_same_tokens(files, monkeypatch):
    rng = random.Random(5)
    made = ["".join(rng.choices("ab e.\n\t\r 'é1", k=rng.randint(1, 60))) for _ in range(500)]
    together, alone = (token_alignment.Aligner(*files) for _ in range(2))
    # Texts whose tokens don't give back their bytes are left out: their pieces are always encoded one by one.
    pieces = [x for x in dict.fromkeys(x for text in made for x in together.pieces(text)) if b"".join(together.b_bytes[i] for i in alone._encode([x])[1][0]) == x.encode()]
    encoded, encode = [], together._encode
    monkeypatch.setattr(together, "_encode", lambda texts: encoded.extend(texts) or encode(texts))
    together.learn(pieces)
    for piece in pieces:
        alone.learn([piece])
    assert len(encoded) < len(pieces) / 2
    assert [x.tolist() for x in together.sums[0]] == [x.tolist() for part in alone.sums for x in part]
    assert together.keys[0].tolist() == [x for part in alone.keys for x in part.tolist()]


def test_documents_encode_as_by_the_tokenizer_library(files, small_dir):
    import pyarrow.parquet as pq

    encoder, aligner = Tokenizer.from_str(files[0]), token_alignment.Aligner(*files)
    texts = [x for x in pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist() if x]
    for text in texts:
        ids = [i for piece in aligner.pieces(text) for i in aligner.a.encode_ordinary(piece)]
        assert ids == encoder.encode(" " + text, add_special_tokens=False).ids


def test_empty_table(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokens(docs, *files).count() == 0
