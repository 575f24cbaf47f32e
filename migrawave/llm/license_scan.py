"""Find licence notices in texts, also changed ones, and say which part of a template they match.

Templates and texts are compared in two steps. Winnowing selects fingerprints, the least hash in each
window of word n-grams, so that every shared passage of some length shares one; an inverted
index of the templates' fingerprints turns them into candidate places. Candidates whose offsets lie
close together form a chain, and a banded alignment around each chain finds the longest common sequence of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migrawave.llm.words import Words, hash_shingles, hash_words, text_slices

NOTICES = {
    "All rights reserved": "All rights reserved.",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "BSD clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0 notice": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0 header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "MIT notice": "Released under the MIT License.",
    "MIT grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "MPL-2.0 header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
"""Wording of common licence notices by name; openings find texts that are cut after them."""

GRAM = 3
"""Words in an n-gram."""
WINDOW = 2
"""N-grams in a window; a shared passage of GRAM + WINDOW - 1 words is sure to be found.

N-grams of shorter templates are always selected, as a window may skip the only one."""
BAND = 4
"""Words that a notice may gain or lose against its template, up to any place, and still align."""


def license_texts() -> dict[str, str]:
    """Whole licence texts by name."""
    folder = files("migrawave.llm") / "license_texts"
    return {f"{x.name.removesuffix('.txt')} text": x.read_text(encoding="utf-8") for x in sorted(folder.iterdir(), key=lambda x: x.name)}


def winnow(words: Words, always: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Selected fingerprints of every text, and all n-grams in `always`: hash, text and place in the text."""
    grams, first = hash_shingles(words, GRAM)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    chosen = np.zeros(len(grams), bool)
    if len(grams):
        chosen[first[:-1][np.diff(first) > 0]] |= np.diff(first)[np.diff(first) > 0] < WINDOW
    least = np.arange(max(len(grams) - WINDOW + 1, 0))
    for step in range(1, WINDOW):
        other = np.arange(step, step + len(least))
        least = np.where(grams[other] <= grams[least], other, least)
    inside = text[: len(least)] == text[WINDOW - 1 :][: len(least)]
    chosen[least[inside]] = True
    chosen |= np.isin(grams, always)
    place = np.flatnonzero(chosen)
    return grams[place], text[place], place - first[:-1][text[place]]


def align(template: np.ndarray, words: np.ndarray, first: int, last: int) -> tuple[int, int, int]:
    """Longest common sequence of a template and the words that begin `first` to `last` words into a text, with its first and last place.

    Template word i may only meet words first + i - BAND to last + i + BAND. The cell value holds the length
    above, and below it the start, late starts first.
    """
    width, shift = last - first + 2 * BAND + 1, first - BAND
    size = len(template) + width - 1
    low, high = max(shift, 0), min(shift + size, len(words))
    padded, real = np.zeros(size, np.uint64), np.zeros(size, bool)
    padded[low - shift : high - shift] = words[low:high]
    real[low - shift : high - shift] = True
    best, ended = np.zeros(width + 1, np.int64), np.zeros(width + 1, np.int64)
    one = np.int64(1) << 32
    for i, word in enumerate(template):
        place = np.arange(i, i + width)
        equal = real[place] & (padded[place] == word)
        start = np.where(best[:-1] == 0, place + 1, 0)
        matched = np.where(equal, best[:-1] + one + start, 0)
        above = np.append(best[1:], 0)[:width]
        row = np.maximum(matched >> 32 << 32, above >> 32 << 32)
        value = np.where((matched >> 32) >= (above >> 32), matched, above)
        ends = np.where((matched >> 32) > (above >> 32), place, np.append(ended[1:], 0)[:width])
        ends = np.where(((matched >> 32) == (above >> 32)) & (matched > 0), place, ends)
        carried = np.maximum.accumulate(row)
        source = np.maximum.accumulate(np.where(row == carried, np.arange(width), 0))
        best[:width], ended[:width] = value[source], ends[source]
    top = int(np.argmax(best[:width] >> 32))
    return int(best[top] >> 32), int(best[top] & 0xFFFFFFFF) - 1 + shift, int(ended[top]) + shift


class Templates:
    """Templates with an inverted index of their fingerprints."""

    def __init__(self, texts: dict[str, str]) -> None:
        self.names = list(texts)
        words = hash_words(pa.array(list(texts.values()), pa.string()))
        self.words = [words.hashes[a:b] for a, b in zip(words.first, words.first[1:])]
        # All n-grams of a template are indexed, as a text may be cut anywhere.
        grams, first = hash_shingles(words, GRAM)
        order = np.argsort(grams, kind="stable")
        self.grams = grams[order]
        self.template = np.repeat(np.arange(len(texts)), np.diff(first))[order]
        self.place = order - first[self.template]
        self.short = self.grams[np.diff(words.first)[self.template] < GRAM + WINDOW - 1]

    def chains(self, words: Words) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Common n-grams of each text and template whose offsets lie close together: text, template, places and offsets.

        Words added or left out shift the offset little by little, so a changed licence stays one chain, while a second copy
        gives another. Chains with the most n-grams come first.
        """
        grams, text, place = winnow(words, self.short)
        low, high = np.searchsorted(self.grams, grams), np.searchsorted(self.grams, grams, "right")
        n = high - low
        entry = np.arange(n.sum()) + np.repeat(low - (np.cumsum(n) - n), n)
        text, place, template = np.repeat(text, n), np.repeat(place, n), self.template[entry]
        offset = place - self.place[entry]
        order = np.lexsort((offset, template, text))
        text, place, template, offset = (x[order] for x in (text, place, template, offset))
        sizes = np.array([len(x) for x in self.words])
        reach = np.maximum(np.minimum(sizes // 4, BAND), sizes // 100)[template]
        apart = (np.diff(text) != 0) | (np.diff(template) != 0) | (np.diff(offset) > reach[1:])
        parts = np.split(np.arange(len(order)), np.flatnonzero(apart) + 1) if len(order) else []
        for chain in sorted(parts, key=len, reverse=True):
            yield int(text[chain[0]]), int(template[chain[0]]), place[chain], offset[chain]

    def scan(self, words: Words, coverage: float) -> Iterator[tuple[int, str, float, int, int]]:
        """Matches as text, template name, matched share of the template, first and last word."""
        found: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for t, number, place, offset in self.chains(words):
            own, template = words.hashes[words.first[t] : words.first[t + 1]], self.words[number]
            matches = found.setdefault((t, number), [])
            while True:
                new = np.ones(len(place), bool)
                for start, end in matches:
                    new &= (place < start) | (place > end)
                place, offset = place[new], offset[new]
                if not len(place):
                    break
                first, last = int(offset.min()), int(offset.max())
                near = own[max(first - BAND, 0) : last + len(template) + BAND]
                # No more words can be in order than occur at all.
                if len(near) < coverage * len(template) or np.isin(template, near).sum() < coverage * len(template):
                    break
                length, start, end = align(template, own, first, last)
                if length < coverage * len(template):
                    break
                matches.append((start, end))
                yield t, self.names[number], length / len(template), start, end


def _scan(batches: Iterator[pa.RecordBatch], texts: dict[str, str], coverage: float) -> Iterator[pa.RecordBatch]:
    templates = Templates(texts)
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = hash_words(part.column("text"))
            found = list(templates.scan(words, coverage))
            row = pa.array([x[0] for x in found], pa.int64())
            begin = np.concatenate([[0], np.cumsum(pa.compute.binary_length(part.column("text")).fill_null(0).to_numpy(zero_copy_only=False))])
            chars = lambda t, byte: len(words.data[begin[t] : byte].tobytes().decode())
            starts = [chars(t, words.start[words.first[t] + a]) for t, _, _, a, _ in found]
            ends = [chars(t, words.end[words.first[t] + b]) for t, _, _, _, b in found]
            columns = [part.column("id").take(row), pa.array([x[1] for x in found], pa.string()), pa.array([x[2] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], ["id", "license", "coverage", "start", "end"])


def find_licenses(
    docs: DataFrame, templates: dict[str, str] | None = None, coverage: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """List the licence notices and licence texts in each text, by default those of NOTICES and license_texts().

    Returns one row per notice: the id column, license (the template's name), coverage (share
    of the template's words found in order, at least `coverage`), start and end (in code
    points, end exclusive). A text may hold several notices, and a notice may match several
    templates, such as a licence text and its opening. Null and empty texts have none; repeated
    rows give repeated notices. Templates have GRAM words or more.
    """
    templates = NOTICES | license_texts() if templates is None else templates
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, license string, coverage double, start long, end long"
    return rows.mapInArrow(lambda x: _scan(x, templates, coverage), schema).withColumnRenamed("id", id_col)
