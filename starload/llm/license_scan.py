"""Licence scan with a generalised suffix automaton.

The automaton holds every run of words of the licence passages. Streaming a text through
it gives matching statistics: at each word, the longest run ending there that some passage
holds. Maximal runs of at least ``MIN_RUN`` words are chained, in order, along the passage
that they come from; a passage that is covered well enough labels the document. Only
stretches whose ``MIN_RUN``-word windows occur in a passage are streamed, as no other
stretch can hold such a run.

A null or empty text has no words, no labels and score 0. Repeated rows are scanned alike,
each by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starload.llm.license_texts import LICENSES, PHRASES
from starload.llm.words import TERM, read_words, run_hashes, slices

MIN_RUN = 4
MAX_GAP = 8  # words between chained runs
MIN_COVERED = 0.7  # share of a passage

SCHEMA = (
    "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    "base_labels string, labels string, score double, spans string"
)


class SuffixAutomaton:
    """All runs of several token sequences. ``ends[s]`` lists, for state ``s``, each place
    (sequence, position after the last token) where its runs end."""

    def __init__(self, sequences: list[list[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[set[tuple[int, int]]] = [set()]
        for k, sequence in enumerate(sequences):
            last = 0
            for i, token in enumerate(sequence):
                last = self._extend(last, token, ends)
                ends[last].add((k, i + 1))
        for s in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            ends[self.link[s]] |= ends[s]
        self.ends = [sorted(x) for x in ends]

    def _state(self, length: int, ends: list, moves: dict[int, int], link: int) -> int:
        self.next.append(dict(moves))
        self.length.append(length)
        self.link.append(link)
        ends.append(set())
        return len(self.next) - 1

    def _split(self, p: int, q: int, token: int, ends: list) -> int:
        clone = self._state(self.length[p] + 1, ends, self.next[q], self.link[q])
        self.link[q] = clone
        while p >= 0 and self.next[p].get(token) == q:
            self.next[p][token] = clone
            p = self.link[p]
        return clone

    def _extend(self, p: int, token: int, ends: list) -> int:
        q = self.next[p].get(token)
        if q is not None:  # the run is there already, from an earlier sequence
            return q if self.length[q] == self.length[p] + 1 else self._split(p, q, token, ends)
        new = self._state(self.length[p] + 1, ends, {}, 0)
        while p >= 0 and token not in self.next[p]:
            self.next[p][token] = new
            p = self.link[p]
        if p >= 0:
            q = self.next[p][token]
            self.link[new] = q if self.length[q] == self.length[p] + 1 else self._split(p, q, token, ends)
        return new

    def statistics(self, tokens: list[int]) -> Iterator[tuple[int, int]]:
        """State and length of the longest run that ends at each token."""
        state = size = 0
        for token in tokens:
            while state and token not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if token in self.next[state]:
                state, size = self.next[state][token], size + 1
            yield state, size


class Scanner:
    """The licence passages, hashed and indexed once per Python worker."""

    def __init__(self) -> None:
        passages = [(label, text) for label, texts in LICENSES.items() for text in texts]
        self.labels = [label for label, _ in passages]
        self.tokens = [self._hashes(text) for _, text in passages]
        self.automaton = SuffixAutomaton([x.tolist() for x in self.tokens])
        self.grams = np.unique(np.concatenate([run_hashes(x, MIN_RUN) for x in self.tokens]))
        self.phrases = [(self._hashes(text), label) for text, label in PHRASES.items()]

    @staticmethod
    def _hashes(text: str) -> np.ndarray:
        return read_words(pa.array([text]), TERM, lower=True).hashes()

    def covered(self, runs: list[tuple[int, int, int]]) -> dict[int, tuple[float, int, int]]:
        """Per passage, the best chain of runs (text end, state, length): share covered and word range."""
        best: dict[int, tuple[float, int, int]] = {}
        chain: dict[int, tuple[int, int, int, int]] = {}  # words, text start, text end, passage end
        for end, state, size in runs:
            for k, at in self.automaton.ends[state]:
                words, start, text_end, reached = chain.get(k, (0, 0, -MAX_GAP - 1, 0))
                fresh = min(size, at - reached, end - text_end)
                if reached and (fresh <= 0 or end - size - text_end > MAX_GAP or at - size - reached > MAX_GAP):
                    if size < words and fresh > 0 and end - size - text_end <= MAX_GAP:
                        continue  # a run from elsewhere in the passage does not end a longer chain
                    words, start, fresh = 0, end - size, size
                elif not reached:
                    start, fresh = end - size, size
                chain[k] = words + fresh, start, end, at
                share = min((words + fresh) / len(self.tokens[k]), 1.0)
                before = best.get(k, (0.0, 0, 0))
                if (share, start - end) > (before[0], before[1] - before[2]):  # of equal shares the closer text
                    best[k] = share, start, end
        return best

    def closest(self, found: dict[int, tuple[float, int, int]]) -> set[tuple[int, int, str]]:
        """Word range and label of the passages covered well enough. Where licences share
        most of a notice, only the one that has more of its words stays."""
        well = [(round(share * len(self.tokens[k])), share, a, b, self.labels[k])
                for k, (share, a, b) in found.items() if share >= MIN_COVERED]
        kept: list[tuple[int, int, str]] = []
        for _, _, a, b, label in sorted(well, key=lambda x: (-x[0], -x[1])):
            if all(label == other or 2 * (min(b, d) - max(a, c)) <= b - a for c, d, other in kept):
                kept.append((a, b, label))
        return set(kept)


_scanner: list[Scanner] = []


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not _scanner:
        _scanner.append(Scanner())
    scanner = _scanner[0]
    for rows in slices(batches):
        words = read_words(rows.column("text"), TERM, lower=True)
        hashes, text, n = words.hashes(), words.text_of(), rows.num_rows
        count = np.zeros(n, np.int64)
        first, last = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
        base: list[set[str]] = [set() for _ in range(n)]
        for phrase, label in scanner.phrases:
            hit = np.flatnonzero(hashes == phrase[0])
            for j, word in enumerate(phrase[1:], 1):
                hit = hit[hit + j < len(hashes)]
                hit = hit[(hashes[hit + j] == word) & (text[hit + j] == text[hit])]
            np.add.at(count, text[hit], 1)
            place = hit - words.first[text[hit]]
            np.minimum.at(first, text[hit], place)
            np.maximum.at(last, text[hit], place)
            for d in np.unique(text[hit]).tolist():
                base[d].add(label)
        labels, score, spans = [set(x) for x in base], np.zeros(n), [""] * n
        for d, runs in _long_runs(scanner, words, hashes).items():
            found = scanner.covered(runs)
            score[d] = max(share for share, _, _ in found.values())
            well = scanner.closest(found)
            labels[d] |= {label for _, _, label in well}
            spans[d] = ",".join(f"{label}:{a}:{b}" for a, b, label in sorted(well))
        none = last < 0
        yield pa.RecordBatch.from_arrays([
            rows.column("doc_id").cast(pa.int64()),
            pa.array(np.diff(words.first)),
            pa.array(count),
            pa.array(first, mask=none),
            pa.array(last, mask=none),
            pa.array([",".join(sorted(x)) for x in base], pa.string()),
            pa.array([",".join(sorted(x)) for x in labels], pa.string()),
            pa.array(np.where(none, score, 1.0)),
            pa.array(spans, pa.string()),
        ], ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"])


def _long_runs(scanner: Scanner, words, hashes: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
    """Per text, its maximal runs of at least ``MIN_RUN`` words: end word, state, length."""
    at, grams = words.windows(hashes, MIN_RUN)
    near = np.minimum(np.searchsorted(scanner.grams, grams), len(scanner.grams) - 1)
    at = at[scanner.grams[near] == grams]
    runs: dict[int, list[tuple[int, int, int]]] = {}
    if not len(at):
        return runs
    text = words.text_of()
    cuts = np.flatnonzero((np.diff(at) > 1) | (np.diff(text[at]) > 0)) + 1
    for part in np.split(at, cuts):
        a, b, d = int(part[0]), int(part[-1]) + MIN_RUN, int(text[part[0]])
        found, before = runs.setdefault(d, []), (0, 0)
        for i, (state, size) in enumerate([*scanner.automaton.statistics(hashes[a:b].tolist()), (0, 0)]):
            if before[1] >= MIN_RUN and size <= before[1]:
                found.append((a + i - int(words.first[d]), *before))
            before = state, size
    return runs


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per document: licence phrases with their places, labels, and the best coverage of a
    licence passage (1 where a phrase names a licence); spans are label:start:end in words."""
    return docs.select("doc_id", "text").mapInArrow(_scan, SCHEMA)
