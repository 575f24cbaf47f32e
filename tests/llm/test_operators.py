"""Each operator on small rows built here, against a plain version, with odd rows: nulls, empty
texts, repeated rows and columns whose names clash. Texts, keys and passwords are made up for the test."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
import tracemalloc
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from migrawave.llm import importance, license_scan, mixing, nearest_vectors, ngram_join, order_minhash, packing, secrets, subword_lattice, token_prefixes
from migrawave.llm.tables import word_count
from migrawave.llm.words import hash_words, text_slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: near copies, exact copies, one long text, a null, an empty text."""
    rng = random.Random(1)
    names = ["".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(300)]
    first = rng.choices(names, k=120)
    texts = [" ".join(first)] * 3
    for i in range(12):
        changed = first.copy()
        for place in rng.sample(range(120), i // 2 + 1):
            changed[place] = "new" + str(i)
        texts.append(" ".join(changed))
    texts += [" ".join(rng.choices(names, k=rng.randint(1, 60))) for _ in range(40)]
    texts += [" ".join(rng.choices(names, k=5_000)), "", None, " \t\n", "One", "one", "two words", "Two  words"]
    return [(i, text, "en" if i % 3 else None, f"s{i % 4}" if i % 7 else None) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    clashing = ", size int, key string, block int, copies int, secrets string"
    return spark.createDataFrame([(*r, 1, "x", 2, 3, "y") for r in rows], "doc_id long, text string, lang string, source string" + clashing)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def groups_by_pairs(rows, k, threshold):
    sets, parent = {}, {}
    for i, text, *_ in rows:
        w = words(text)
        sets[i] = {tuple(w[j : j + k]) for j in range(max(1, len(w) - k + 1))} if w else set()
        parent[i] = i

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= threshold:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {(i, len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize("k,threshold", [(3, Fraction(9, 10)), (5, Fraction(8, 10))])
def test_ngram_groups_match_all_pairs(docs, rows, none, k, threshold):
    got = [tuple(r) for r in ngram_join.similar_groups(docs, k, threshold).collect()]
    assert len(got) == len(rows)
    assert set(got) == groups_by_pairs(rows, k, threshold)
    assert ngram_join.similar_groups(none, k, threshold).count() == 0


def test_ngram_groups_across_chunks(docs, rows, monkeypatch):
    monkeypatch.setattr(ngram_join, "CHUNK_TEXTS", 3)
    got = {tuple(r) for r in ngram_join.similar_groups(docs, 3, Fraction(8, 10)).collect()}
    assert got == groups_by_pairs(rows, 3, Fraction(8, 10))


def test_parities_never_differ_more_than_ngrams():
    draw = np.random.default_rng(3)
    sets = [np.unique(draw.integers(0, 400, n).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) for n in (1, 5, 40, 90, 300, 700)]
    differ = ngram_join.different_parities([ngram_join.parities(x) for x in sets], [ngram_join.parities(x) for x in sets[::-1]])
    exact = np.array([[len(np.setxor1d(x, y)) for y in sets[::-1]] for x in sets])
    assert (differ <= exact).all() and differ.max() > 30


def test_common_phrases_do_not_make_clusters(spark):
    # Made-up texts: 60 different ones that share a long phrase, and a near copy of the first.
    phrase = " ".join(f"common{i}" for i in range(30))
    texts = [f"{phrase} " + " ".join(f"own{n}x{i}" for i in range(40)) for n in range(60)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0] + " more"])), "id long, text string").coalesce(1)
    threshold = Fraction(8, 10)
    schema = "id long, n_shingles long, set_key long, parities binary, own array<long>, larger array<long>"
    sets = docs.mapInArrow(lambda x: ngram_join._sets(x, 5, threshold), schema).localCheckpoint()
    members = ngram_join.candidate_clusters(sets).join(sets.select("set_key", "id", "parities", F.col("n_shingles").alias("size")), "set_key")
    assert members.select("id").distinct().count() > 30
    near = ngram_join.near_clusters(members, threshold).join(sets, "set_key")
    assert sorted(r.id for r in near.collect()) == [0, 60]


def test_repeated_rows_stay_repeated(docs, rows):
    assert ngram_join.similar_groups(docs.unionAll(docs)).count() == 2 * len(rows)


def test_mix_meets_targets(docs, rows, none):
    mixed = mixing.mix(docs, mixing.cyclic_weights(docs, [3, 1, 2]), share=1.5, repeats=2)
    got = mixed.collect()
    assert sorted(r.doc_id for r in got) == [i for i, *_ in rows]
    assert all(r["size"] == len(words(r.text)) and r["copies"] in (0, 1, 2) for r in got)
    total = sum(r["size"] for r in got)
    targets = {r.source: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [r for r in got if r.source == source]
        assert own[0].source_size == sum(r["size"] for r in own) and target <= 2 * own[0].source_size + 1e-6
        assert abs(sum(r["size"] * r["copies"] for r in own) - target) <= max(r["size"] for r in got)
    again = {(r.doc_id, r["copies"]) for r in mixing.mix(docs.repartition(3), mixing.cyclic_weights(docs, [3, 1, 2])).collect()}
    assert again == {(r.doc_id, r["copies"]) for r in got}
    assert mixing.mix(none, mixing.cyclic_weights(none, [3, 1, 2])).count() == 0


def test_boundaries_have_least_padding():
    lengths, counts = np.array([1, 2, 5, 9, 10]), np.array([4, 1, 3, 2, 5])

    def padded(ends):
        return sum(n * min(e for e in ends if e >= length) for length, n in zip(lengths, counts))

    best = min(padded((int(a), int(b), 10)) for a in lengths for b in lengths)
    assert padded(packing.best_boundaries(lengths, counts, 3)) == best


def test_packed_batches_keep_the_budget(docs, rows, none):
    got = packing.pack(docs, word_count(F.col("text")), buckets=4, batch_tokens=200).collect()
    assert sorted(r.doc_id for r in got) == [i for i, *_ in rows]
    batches = {}
    for r in got:
        assert r.length <= r.padded_length
        batches.setdefault((r.padded_length, r.batch), []).append(r.slot)
    for (length, _), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and (len(slots) == 1 or len(slots) * length <= 200)
    assert packing.pack(none, word_count(F.col("text"))).count() == 0


def test_secrets_are_found_and_masked(spark):
    key, random_text = "AKIA" + "Q7" * 10, "q8Zt3LmX0vRb5NcY7wKd2HsJ"
    texts = [f"é password = 'hunter22' {key}", "a " + "0f" * 12 + " b", f"x {random_text} y", "token: abc secret=abcdef", "", None, "averyveryverylongwordindeed 12345678901234567890123"]
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, secrets string")
    found = secrets.find_secrets(df).withColumns({"spans": secrets.spans_text(F.col("secrets")), "masked": secrets.redact(F.col("text"), F.col("secrets"))})
    got = {r.doc_id: r for r in found.collect()}
    assert got[0].spans == "assign:2:22,access:24:48"
    assert got[1].spans == "hex:2:26" and got[1].masked == "a [SECRET] b"
    assert got[2].spans == "entropy:2:26" and got[2].masked == "x [SECRET] y"
    assert got[3].spans == "assign:11:24"
    assert [got[i].spans for i in (4, 5, 6)] == ["", "", ""] and got[5].masked is None


def plain_spans(text):
    """Spans of the known forms by Python's re."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(secrets.ASSIGNMENT, text, re.ASCII) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer(secrets.ACCESS_KEY, text)]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer(secrets.HEXADECIMAL, text)])


def test_known_forms_match_plain_patterns(spark, check_dir, monkeypatch):
    rng = random.Random(8)
    parts = ["token", "API_KEY", "password", " ", "  ", ":", "=", '"', "'", "abcdef12", "0123456789abcdef" * 2, "AKIA" + "Z9" * 9, "\n", "é", ",", "-", "x", "secret = "]
    made = ["".join(rng.choices(parts, k=rng.randint(1, 80))) for _ in range(400)]
    monkeypatch.setattr(secrets, "SCANNED", 7)
    monkeypatch.setattr(secrets, "MASKED", 11)
    short = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    cases = [secrets.find_secrets(short).withColumn("masked", secrets.redact(F.col("text"), F.col("secrets")))]
    monkeypatch.undo()
    cases.append(secrets.find_secrets(spark.read.parquet(f"{check_dir}/documents.parquet")).withColumn("masked", secrets.redact(F.col("text"), F.col("secrets"))))
    for case in cases:
        for r in case.select("text", "secrets", "masked").collect():
            assert [(s.start, s.kind, s.end) for s in r.secrets if s.kind < 3] == plain_spans(r.text)
            kept, at = [], 0
            for s in r.secrets:
                if s.start >= at:
                    kept += [r.text[at : s.start], "[SECRET]"]
                at = max(at, s.end)
            assert r.masked == "".join(kept) + r.text[at:]


def test_letters_and_runs_do_not_excuse_secrets(spark):
    letters, key = "qZtLmXvRbNcYwKdHsJfGpTeU", "q8Zt3LmX0vRb5NcY7wKd2HsJ"
    texts = [letters, f"{key}AAAAAA{key}", f"{key}------", "-" * 5_000, "-" * 1_500 + key, "Donaudampfschifffahrtsgesellschaft some-joined-words-and/paths/of-words", "123e4567-e89b-12d3-a456-426614174000"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.spans for r in secrets.find_secrets(df).select("doc_id", secrets.spans_text(F.col("secrets")).alias("spans")).collect()}
    assert [got[i] for i in range(7)] == ["entropy:0:24", "entropy:0:54", "entropy:0:30", "", "entropy:0:1524", "", ""]


def test_secrets_are_masked_beyond_their_known_part(spark):
    run = "0f3a9c5be7d1" * 2
    texts = [f"a {run}9b8c7d6e-1a2b3c4d-5e6f7a8b b", f"a xY9{run}Qz7 b", f"a password={run} b", f"a build-{'0f' * 12} b"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = secrets.find_secrets(df).select("doc_id", "text", secrets.redact(F.col("text"), F.col("secrets")).alias("masked"), secrets.spans_text(F.col("secrets")).alias("spans"))
    got = {r.doc_id: r for r in found.collect()}
    assert [got[i].masked for i in range(4)] == ["a [SECRET] b"] * 3 + ["a build-[SECRET] b"]
    assert got[0].spans == "hex:2:34,entropy:2:52" and got[1].spans == "entropy:2:32,hex:4:29"


def test_window_entropy_matches_counting(spark):
    texts = ["abcabcabcabcabcabcabcabc", "aaaaaaaaaaaaaaaaaaaaaaaaaaaa", "q8Zt3LmX0vRb5NcY7wKd2HsJ"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", secrets.window_entropy(F.col("t"))).collect()
    for text, bits in got:
        windows = [text[i : i + 20] for i in range(len(text) - 19)]
        assert bits == pytest.approx(max(-sum(w.count(c) / 20 * math.log2(w.count(c) / 20) for c in set(w)) for w in windows))


def test_resampling_prefers_the_target(spark, docs, rows):
    rng = random.Random(2)
    good, junk = [f"g{i}" for i in range(50)], [f"j{i}" for i in range(50)]
    data = [(i, " ".join(rng.choices(good if i % 4 else junk, k=40))) for i in range(400)]
    df = spark.createDataFrame([*data, (400, None), (401, "")], "doc_id long, text string")
    chosen = importance.resample(df, df.where("doc_id % 4 > 0 and doc_id % 3 = 0"), share=0.75).collect()
    held_out = [r for r in chosen if r.doc_id < 400 and r.doc_id % 3]
    assert np.mean([r.selected == (r.doc_id % 4 > 0) for r in held_out]) > 0.97
    assert importance.resample(docs, docs.where("false"), share=1.0).where("selected").count() == len(rows)


def test_log_weights_match_plain_counts(spark):
    texts = {1: "a b c", 2: "a b b", 3: "d e", 4: None, 5: "", 6: "c a b d"}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    grams = {i: [*words(t), *zip(words(t), words(t)[1:])] for i, t in texts.items()}
    target, raw = ([g for i in ids for g in grams[i]] for ids in ((1, 2), texts))
    ratio = lambda g: math.log((target.count(g) + 1) / (len(target) + importance.BUCKETS)) - math.log((raw.count(g) + 1) / (len(raw) + importance.BUCKETS))
    for r in importance.log_weights(df, df.where("doc_id < 3")).collect():
        own = grams[r.id]
        assert r.log_weight == pytest.approx(sum(map(ratio, own)) / max(len(own), 1) * importance.COMMON_LENGTH)


def test_draws_follow_the_weights_and_the_seed(spark):
    """Of two equal groups, the one with e times the weight is drawn more often; the noise decides within each."""
    weights = spark.range(4_000).select("id", (F.col("id") % 2).cast("double").alias("log_weight"))
    first, second = ({r.id for r in importance.draw(weights, 0.1, seed).where("selected").collect()} for seed in (0, 1))
    assert len(first & second) < len(first) / 3
    assert all(abs(len(x) - 400) <= 4 and 2 < sum(i % 2 for i in x) / sum(i % 2 == 0 for i in x) < 3.6 for x in (first, second))


def test_selection_follows_the_documents_not_the_share_of_labels(spark):
    rng = random.Random(6)
    good, junk = [f"g{i}" for i in range(50)], [f"j{i}" for i in range(50)]
    for every, labelled in ((10, "doc_id % 10 = 0 or doc_id % 10 = 1"), (2, "doc_id % 2 = 1 or doc_id % 20 = 0")):
        df = spark.createDataFrame([(i, " ".join(rng.choices(good if i % every else junk, k=40))) for i in range(600)], "doc_id long, text string")
        labels = df.where(labelled).select("doc_id", (F.col("doc_id") % every > 0).cast("int").alias("quality"))
        chosen = importance.select_quality(df, labels).collect()
        assert len(chosen) == 600 and np.mean([r.selected == (r.doc_id % every > 0) for r in chosen]) > 0.97
    assert all(r.selected for r in importance.select_quality(df, labels.where("false")).collect())


def test_license_notices_are_aligned(spark, none):
    texts = ["é Released under the MIT License. Released under the MIT License.", "licensed under the old GNU General Public License, version 3.", None, "", "under the sea"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    got = license_scan.find_licenses(df, coverage=0.72).collect()
    assert [texts[0][r.start : r.end] for r in got if r.doc_id == 0 and r.license == "MIT notice"] == ["Released under the MIT License."] * 2
    assert [(r.license, round(r.coverage, 2)) for r in got if r.doc_id == 1] == [("GPL-3.0 notice", 0.75)]
    assert {r.doc_id for r in got} == {0, 1} and license_scan.find_licenses(none).count() == 0


def test_short_notices_and_whole_license_texts_are_found(spark):
    rng = random.Random(4)
    filler = lambda n: " ".join("".join(rng.choices("abcdefg", k=5)) for _ in range(n))
    whole = license_scan.license_texts()
    texts = [f"{filler(i % 9)} All rights reserved. {filler(i % 7)}" for i in range(60)] + [f"{filler(9)}\n{text}\n{filler(9)}" for text in whole.values()]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = license_scan.find_licenses(df).collect()
    assert [texts[r.doc_id][r.start : r.end] for r in got if r.doc_id < 60] == ["All rights reserved."] * 60
    found = {(r.doc_id, r.license): (r.coverage, texts[r.doc_id][r.start : r.end]) for r in got}
    assert len(whole) >= 6 and all(found[60 + i, name] == (1.0, text.strip()) for i, (name, text) in enumerate(whole.items()))


def test_commented_licenses_are_found_quickly():
    whole = license_scan.license_texts()
    templates = license_scan.Templates(license_scan.NOTICES | whole)
    for name, text in whole.items():
        for mark in ("# ", " * ", "// ", "added words "):
            changed = "".join(mark + line + "\n" for line in text.strip().split("\n"))
            started = time.perf_counter()
            found = {x[1]: x for x in templates.scan(hash_words(pa.array(["", "before it " + changed + " behind"])), 0.8)}
            assert time.perf_counter() - started < 5
            n = len(changed.split())
            _, _, share, first, last = found[name]
            assert share > 0.95 and first <= 30 and last >= n - 30


def test_alignment_finds_the_longest_common_sequence():
    rng = np.random.default_rng(9)
    for _ in range(60):
        template, words = rng.integers(1, 6, rng.integers(3, 20)).astype(np.uint64), rng.integers(1, 6, rng.integers(1, 25)).astype(np.uint64)
        table = np.zeros((len(template) + 1, len(words) + 1), int)
        for i, a in enumerate(template):
            for j, b in enumerate(words):
                table[i + 1, j + 1] = table[i, j] + 1 if a == b else max(table[i, j + 1], table[i + 1, j])
        length, first, last = license_scan.align(template, words, -len(template), len(words))
        assert length == table[-1, -1]
        assert length == 0 or 0 <= first <= last < len(words) and last - first + 1 >= length


def test_fingerprints_follow_edits_and_order(spark, rows):
    text = rows[0][1]
    half = " ".join(text.split()[60:] + text.split()[:60])
    df = spark.createDataFrame([(text, text, text[:-30] + "x" * 30, half, None, "")], "a string, b string, c string, d string, e string, f string")
    marks = order_minhash.add_fingerprints(df, {f"m{c}": c for c in "abcdef"}).first()
    near = [order_minhash.likeness(marks.ma, marks[f"m{c}"]) for c in "bcde"]
    assert near[0] == 1 and 0.6 < near[1] < 1 and near[2] < near[1] and near[3] == 0 and marks.me == marks.mf


def test_prefix_counts_match_the_library(docs, rows):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        content = f.read()
    library = Tokenizer.from_str(content)
    count = lambda text: len(library.encode(text, add_special_tokens=False))
    got = token_prefixes.token_prefixes(docs, content).withColumns({"n": token_prefixes.n_tokens(), "cut": token_prefixes.chars_within(20)}).collect()
    for (_, text, *_), r in zip(sorted(rows), sorted(got)):
        text = text or ""
        assert r.n == count(text) and r.n_bytes == len(text.encode())
        assert count(text[: r.cut]) <= 20
        assert [count(text[:end]) for end in r.prefix_chars[:30]] == r.prefix_tokens[:30]
    special = "a<|endoftext|>b <|endoftext|>\n c"
    assert [token_prefixes.PieceCounter(content).count_prefix(special, n) for n in range(len(special))] == [count(special[:n]) for n in range(len(special))]


def test_nearest_vectors_match_brute_force(spark):
    x = np.random.default_rng(3).standard_normal((900, 24)).astype(np.float32)
    x[100:140] = x[7]
    data = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [1.0, None] * 12), (904, [1.0])]
    df = spark.createDataFrame(data, "vec_id long, embedding array<float>")
    got = nearest_vectors.nearest(df, df.where("vec_id % 20 = 0"), k=10).collect()
    found, exact = {(r.query_id, r.vec_id) for r in got}, set()
    for q in range(0, 900, 20):
        scores = x.astype(float) @ x[q].astype(float)
        exact |= {(q, int(i)) for i in sorted((i for i in range(900) if i != q), key=lambda i: (-round(scores[i], 9), i))[:10]}
    assert len(found) == len(got) == len(exact) and len(found & exact) >= 0.9 * len(exact)
    assert all(r.score == pytest.approx(float(x[r.query_id].astype(float) @ x[r.vec_id].astype(float))) for r in got)
    assert nearest_vectors.nearest(df.where("false"), df.where("false")).count() == 0


def test_nearest_vectors_are_found_among_hundreds_of_lists(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "LISTS_PER_ROOT", 6)
    monkeypatch.setattr(nearest_vectors, "LEAST_ROWS", 3)
    monkeypatch.setattr(nearest_vectors, "PART_ROWS", 400)
    monkeypatch.setattr(nearest_vectors, "PAIRS", 100)
    x = np.random.default_rng(5).standard_normal((3_000, 24))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest_vectors.nearest(df, df.where("vec_id % 50 = 0"), k=10).collect()}
    scores = x[::50] @ x.T
    scores[np.arange(60), np.arange(0, 3_000, 50)] = -np.inf
    exact = {(q * 50, int(i)) for q, row in enumerate(scores) for i in np.argsort(-row)[:10]}
    assert len(found & exact) >= 0.9 * len(exact)


def test_clustered_vectors_need_few_lists():
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((60, 24))
    x = centres[rng.integers(0, 60, 6_000)] + 0.2 * rng.standard_normal((6_000, 24))
    own = nearest_vectors.nearest_centres(x, centres)
    apart = ((x - centres[own]) ** 2).sum(axis=1)
    lists = nearest_vectors.Lists(centres, np.zeros(60, np.int32), *([f(apart[own == i]) for i in range(60)] for f in (len, np.mean, np.var)))
    lists = nearest_vectors.Lists(centres, lists.groups, *map(np.array, (lists.sizes, lists.spread, lists.spread_variance)))
    scores = ((x[:50, None] - x[None]) ** 2).sum(axis=2)
    for i, (first, then) in enumerate(lists.to_probe(x[:50], 1)):
        assert own[i] in first and len(first) + len(then) <= 6
        assert own[np.argsort(scores[i])[1]] in [*first, *then]


def test_lattice_sums_all_segmentations():
    pieces, scores = ["▁", "a", "b", "ab", "▁a"], np.log([0.2, 0.2, 0.1, 0.2, 0.2, 0.1 / 256])
    got, counts = subword_lattice.Lattice(pieces, scores).sums(["ab", "", "é"], np.ones(3))
    byte = 0.1 / 256
    start, a, b = 0.2 + byte**3, 0.2 + byte, 0.1 + byte
    assert np.exp(got) == pytest.approx([start * (a * b + 0.2) + 0.2 * b, start, start * byte**2])
    assert counts[3] == pytest.approx(start * 0.2 / np.exp(got[0]))


def test_a_spanning_edge_adds_to_the_lattice():
    pieces, scores = ["▁", "a", "b"], np.log([0.3, 0.3, 0.3, 0.1 / 256])
    plain, spanned = (subword_lattice.Lattice(pieces, scores).sums(["ab", "b"], whole=x)[0] for x in (None, np.log([0.25, 0.5])))
    assert np.exp(spanned) == pytest.approx(np.exp(plain) + [0.25, 0.5])


def test_long_words_are_summed_in_sections(monkeypatch):
    lattice = subword_lattice.Lattice(["▁", "a", "b", "ab", "ba", "aba"], np.log([0.2, 0.2, 0.2, 0.2, 0.1, 0.09, 0.01 / 256]))
    words_ = ["ab" * 300, "a" * 41, "", "bbé"]
    scores, counts = lattice.sums(words_, np.ones(4))
    monkeypatch.setattr(subword_lattice, "SECTION_EDGES", 50)
    again, recounted = lattice.sums(words_, np.ones(4))
    assert again == pytest.approx(scores) and recounted == pytest.approx(counts)
    start = time.time()
    lattice.sums(["ab" * 25_000], np.ones(1))
    assert time.time() - start < 10


def test_text_scores_prefer_likely_texts(spark):
    """Made-up sentences: held-out texts score higher in the order of the training texts' words, and new words by their parts."""
    training = [(i, "the reading of the following letters", "en") for i in range(10, 40)]
    held_out = [(1, "the letters", "en"), (2, "the followings", "en"), (3, "the xqzjvkwpyx", "en")]
    rows = spark.createDataFrame(training + held_out, "doc_id long, text string, lang string")
    pieces = subword_lattice.vocabulary_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    score = {r.doc_id: r.score for r in subword_lattice.score_texts(rows, F.col("doc_id") < 10, pieces).collect()}
    assert score[1] > score[2] > score[3]
    # One end and six words a text, "the" twice; of all 210 tokens no word occurs once, so new ones have a share of 1 / 210.
    assert score[1] == pytest.approx(math.log10(2 / 7) + 2 * math.log10(1 / 7) + 3 * math.log10(1 - 1 / 210), abs=0.01)


def test_text_scores_match_plain_counts(docs, rows, none):
    pieces = subword_lattice.vocabulary_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = {r.doc_id: r for r in subword_lattice.score_texts(docs, F.col("doc_id") % 5 == 2, pieces).collect()}
    tokens = {i: [*words(t), 0] for i, t, *_ in rows}
    counts = {}
    for i, own in tokens.items():
        for w in own if i % 5 != 2 else []:
            counts[w] = counts.get(w, 0) + 1
    n, v = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(w in counts for w in own), n)
        assert got[i].base_score == pytest.approx(sum(math.log10((counts.get(w, 0) + 1) / (n + v + 1)) for w in own))
        assert got[i].score < 0
    assert subword_lattice.score_texts(none, F.lit(False), pieces).count() == 0


def test_hashing_words_needs_little_memory_for_large_batches():
    batch = pa.RecordBatch.from_arrays([pa.array(["some words of a text " * 100] * 4_000)], ["text"])
    tracemalloc.start()
    n_words = sum(len(hash_words(part.column("text")).hashes) for part in text_slices(batch, "text"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_words == 2_000_000
    assert peak < 64 << 20
