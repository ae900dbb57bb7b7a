"""Licence scan with a generalised suffix automaton.

The automaton holds every run of words that occurs in any licence template.
Streaming a document's words through it gives, at each word, the longest run
ending there that some template contains (the matching statistics). Long runs
are chained into spans that cover a template; short fixed phrases are read off
the same automaton.

Words are runs of letters, digits and non-ASCII characters, with A-Z
lower-cased. Null and empty texts have no words and no licence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopstar.llm import words as w
from shopstar.llm.batches import map_texts

#: Phrases that name a licence wherever they stand, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Public licence notices, by label.
TEMPLATES = [
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so"""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer"""),
    ("apache", """you may not use this file except in compliance with the License. You may obtain a copy of the License
        at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing"""),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation"""),
    ("lgpl", """This library is free software; you can redistribute it and/or modify it under the terms of the GNU
        Lesser General Public License as published by the Free Software Foundation"""),
    ("mpl", """This Source Code Form is subject to the terms of the Mozilla Public License"""),
    ("unlicense", """This is free and unencumbered software released into the public domain"""),
    ("cc0", """To the extent possible under law, the author has waived all copyright and related or neighboring
        rights to this work"""),
    ("cc-by-nc", "licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("all-rights-reserved", "All rights reserved"),
]

RESULT = (
    "n_words long, phrases array<struct<start:int,end:int,label:string>>, "
    "spans array<struct<start:int,end:int,label:string,cover:double>>"
)


class LicenseAutomaton:
    """Suffix automaton over the words of all templates and phrases."""

    #: A run counts for a template from this many words on (or the whole
    #: template); runs of one chain are at most ``MAX_GAP`` words apart; a chain
    #: is reported when it covers ``MIN_COVER`` of its template.
    MIN_RUN, MAX_GAP, MIN_COVER = 4, 8, 0.6

    def __init__(self, templates: list[tuple[str, str]], phrases: dict[str, str]):
        texts = [text for _, text in templates] + list(phrases)
        words = w.split_words(pa.array(texts, pa.large_string()), w.ALPHANUMERIC)
        self.known, ids = np.unique(words.hash, return_inverse=True)
        self.labels = [label for label, _ in templates]
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: dict[int, set] = defaultdict(set)
        self.phrases: dict[int, list[tuple[int, str]]] = defaultdict(list)
        self.lines, self.sizes, pairs, closing = [], [], set(), []
        for k in range(len(texts)):
            line = ids[words.first[k] : words.first[k + 1]].tolist()
            self.lines.append(line)
            self.sizes.append(len(line))
            pairs.update(zip(line, line[1:]))
            last = 0
            for at, word in enumerate(line):
                last = self._extend(last, word)
                if k < len(templates):
                    ends[last].add((k, at + 1))
            if k >= len(templates):
                closing.append((line, phrases[texts[k]]))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            ends[self.link[state]] |= ends[state]
        self.ends = {state: sorted(places) for state, places in ends.items() if state > 0}
        for line, label in closing:
            state = 0
            for word in line:
                state = self.next[state][word]
            self.phrases[state].append((len(line), label))
        self.least = min([self.MIN_RUN, *self.sizes[: len(templates)]])
        self.pairs = np.array(sorted(a * len(self.known) + b for a, b in pairs))

    def _extend(self, last: int, word: int) -> int:
        """Append a word after state ``last``; returns the state of the whole prefix."""
        if (old := self.next[last].get(word)) is not None:
            return old if self.length[old] == self.length[last] + 1 else self._split(last, word, old)
        state = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            old = self.next[last][word]
            self.link[state] = old if self.length[old] == self.length[last] + 1 else self._split(last, word, old)
        return state

    def _add(self, length: int, edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, last: int, word: int, old: int) -> int:
        """Give the shorter runs of state ``old`` a state of their own."""
        copy = self._add(self.length[last] + 1, dict(self.next[old]), self.link[old])
        self.link[old] = copy
        while last >= 0 and self.next[last].get(word) == old:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def runs(self, words: w.Words) -> Iterator[tuple[int, list[int]]]:
        """Stretches of the texts in which every pair of neighbours occurs in a
        template, as first word and word numbers. Elsewhere no run of two words
        matches, so the automaton need not be run there."""
        if len(words.hash) < 2:
            return
        at = np.minimum(np.searchsorted(self.known, words.hash), len(self.known) - 1)
        ids = np.where(self.known[at] == words.hash, at, -1)
        pair = np.where((ids[:-1] >= 0) & (ids[1:] >= 0), ids[:-1] * len(self.known) + ids[1:], -1)
        good = np.isin(pair, self.pairs)
        border = words.first[(words.first > 0) & (words.first < len(ids))]
        good[border - 1] = False
        change = np.flatnonzero(np.diff(np.concatenate(([False], good, [False])).astype(np.int8)))
        for a, b in zip(change[::2].tolist(), change[1::2].tolist()):
            yield a, ids[a : b + 1].tolist()

    def statistics(self, line: list[int]) -> Iterator[tuple[int, int]]:
        """State and length of the longest template run that ends at each word."""
        state = length = 0
        for word in line:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length

    def scan(self, first: int, line: list[int]) -> tuple[list, list]:
        """Phrases, and runs as (template, place in it, start, length). A run goes as
        far as text and template agree, whatever other templates hold."""
        phrases, runs = [], []
        for at, (state, length) in enumerate(self.statistics(line), 1):
            following = line[at : at + 1]
            seen = set()
            while state > 0:
                for template, end in self.ends.get(state, ()) if length >= self.least else ():
                    if (template, end) not in seen and length >= min(self.MIN_RUN, self.sizes[template]):
                        seen.add((template, end))
                        if not following or self.lines[template][end : end + 1] != following:
                            runs.append((template, end - length, first + at - length, length))
                for size, label in self.phrases.get(state, ()):
                    if size <= length:
                        phrases.append((first + at - size, first + at, label))
                state = self.link[state]  # the next shorter runs that end here
                length = self.length[state]
        return phrases, runs

    def chains(self, runs: list[tuple[int, int, int, int]]) -> list[tuple[int, int, str, float]]:
        """Join runs that follow each other both in the text and in a template,
        and keep chains that cover enough of it. Where two chains overlap, the
        one covering more words stays."""
        begun: list[list[int]] = []
        open_: dict[int, list[list[int]]] = defaultdict(list)
        for template, place, start, length in sorted(runs, key=lambda r: (r[2], -r[3], r[0], r[1])):
            near = open_[template] = [c for c in open_[template] if start - c[3] <= self.MAX_GAP]
            for chain in reversed(near):
                if place >= chain[1] and start >= chain[3]:
                    chain[1], chain[3], chain[4] = place + length, start + length, chain[4] + length
                    break
            else:
                near.append([template, place + length, start, start + length, length])
                begun.append(near[-1])
        full = [c for c in begun if c[4] >= self.MIN_COVER * self.sizes[c[0]]]
        kept: list[list[int]] = []
        for c in sorted(full, key=lambda c: (-c[4], c[2], c[0])):
            if all(c[3] <= k[2] or c[2] >= k[3] for k in kept):
                kept.append(c)
        return sorted((c[2], c[3], self.labels[c[0]], min(1.0, c[4] / self.sizes[c[0]])) for c in kept)


def _scan(texts: pa.Array, automaton: LicenseAutomaton) -> tuple:
    words = w.split_words(texts, w.ALPHANUMERIC)
    phrases: list[list] = [[] for _ in range(len(texts))]
    runs: list[list] = [[] for _ in range(len(texts))]
    for first, line in automaton.runs(words):
        k = int(np.searchsorted(words.first, first, "right")) - 1
        found, matched = automaton.scan(first - int(words.first[k]), line)
        phrases[k] += found
        runs[k] += matched
    named = lambda rows, *names: [dict(zip(names, r)) for r in sorted(rows)]
    return (
        np.diff(words.first),
        [named(p, "start", "end", "label") for p in phrases],
        [named(automaton.chains(r) if r else [], "start", "end", "label", "cover") for r in runs],
    )


def scan_licenses(
    docs: DataFrame, templates: list[tuple[str, str]] | None = None, phrases: dict[str, str] | None = None,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """For every document its number of words, the licence phrases in it and
    the spans that cover a licence template, both by word position (end
    exclusive). ``cover`` is the share of the template's words found."""
    automaton = LicenseAutomaton(TEMPLATES if templates is None else templates, PHRASES if phrases is None else phrases)
    return map_texts(docs, lambda texts: _scan(texts, automaton), RESULT, id_column, text_column)
