"""Targets of a source mixture, against a plain version that shares out words in rounds."""

from __future__ import annotations

from fractions import Fraction

import pytest

from migrawave.llm.mixing import cyclic_weights, mix


def plain_targets(sizes, weights, share, repeats):
    """Share words by weight; a source that would exceed its limit gets the limit, and the rest is shared anew."""
    left, targets = Fraction(share) * sum(sizes.values()), {}
    while len(targets) < len(sizes):
        free = [s for s in sizes if s not in targets]
        total = sum(weights[s] for s in free)
        over = [s for s in free if left * weights[s] / total > repeats * sizes[s]]
        for s in over or free:
            targets[s] = Fraction(repeats * sizes[s]) if over else left * weights[s] / total
        if over:
            left = Fraction(share) * sum(sizes.values()) - sum(targets.values())
    return targets


@pytest.mark.parametrize("weights", [[3, 1, 2], [1, 1, 1]])
def test_targets_follow_weights_and_limits(spark, weights):
    counts = {"a": 40, "b": 900, "c": 30, "d": 500, None: 700}
    rows = [(i, " ".join(["w"] * (3 + i % 5)), source) for source, n in counts.items() for i in range(n)]
    docs = spark.createDataFrame([(i, text, source) for i, (_, text, source) in enumerate(rows)], "doc_id long, text string, source string")
    sizes = {source: sum(len(t.split()) for _, t, s in rows if s == source) for source in counts}
    want = plain_targets(sizes, {s: weights[i % 3] for i, s in enumerate(counts)}, 1.5, 2)
    taken = dict.fromkeys(counts, 0)
    for r in mix(docs, cyclic_weights(docs, weights), share=1.5, repeats=2).collect():
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(float(want[r.source]))
        assert 0 <= r.copies <= 2
        taken[r.source] += r.size * r.copies
    assert all(abs(taken[s] - float(want[s])) <= 14 for s in counts)
