"""Words of Arrow text columns as NumPy arrays, hashed without Python strings.

Operators that compare words or runs of words across documents read them through
``read_words``: it works on the UTF-8 bytes of a whole slice of rows at once, so the
cost per word is a few vector operations. ``slices`` cuts incoming batches so that the
working arrays stay small however long the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BYTE = np.arange(256)
# Everything but ASCII white space
VISIBLE = ~((_BYTE == 0x20) | ((_BYTE >= 0x09) & (_BYTE <= 0x0D)))
# Digits, lower-case ASCII letters and every byte of a non-ASCII character
TERM = ((_BYTE >= 0x30) & (_BYTE <= 0x39)) | ((_BYTE >= 0x61) & (_BYTE <= 0x7A)) | (_BYTE >= 0x80)
_LOWER = np.where((_BYTE >= 0x41) & (_BYTE <= 0x5A), _BYTE + 32, _BYTE).astype(np.uint8)

# Hashes are sums of random byte values times powers of an odd base, modulo 2**64.
# The values are fixed by the seed: every executor must hash alike.
_VALUE = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1

_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept for slices of the usual size."""
    kept = _powers.get(base)
    if kept is not None and len(kept) >= n:
        return kept[:n]
    factors = np.full(max(n, SLICE_BYTES * 2 if n <= SLICE_BYTES * 2 else n), base, np.uint64)
    factors[0] = 1
    made = np.multiply.accumulate(factors)
    if n <= SLICE_BYTES * 2:
        _powers[base] = made
    return made[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads every input bit over all output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of several texts. ``first[d]:first[d + 1]`` are those of text ``d``."""

    data: np.ndarray  # UTF-8 bytes of all texts
    first: np.ndarray
    start: np.ndarray  # byte range of each word
    end: np.ndarray
    sums: np.ndarray

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """One 64-bit hash per word, or per its first ``prefix`` bytes."""
        end = self.end if prefix is None else np.minimum(self.end, self.start + prefix)
        return mixed((self.sums[end] - self.sums[self.start]) * _power(_INVERSE, len(self.sums))[self.start])

    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, hashes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every run of ``k`` words that lies within one text."""
        text = self.text_of()
        n = len(hashes) - k + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(text[:n] == text[k - 1 :])
        return at, run_hashes(hashes, k)[at]


def run_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of ``hashes[i:i + k]`` for every i, joined by doubling."""
    size, run, factor = 1, hashes, _STEP
    for bit in bin(k)[3:]:
        run = run[: len(run) - size] * np.uint64(factor) + run[size:]
        size, factor = 2 * size, factor * factor & _MASK
        if bit == "1":
            run = run[:-1] * np.uint64(_STEP) + hashes[size:]
            size, factor = size + 1, factor * _STEP & _MASK
    return mixed(run)


def read_words(texts: pa.Array, inside: np.ndarray = VISIBLE, lower: bool = False) -> Words:
    """The words of each text: its longest runs of bytes for which ``inside`` holds.
    ``lower`` folds A-Z first. A null text has no words."""
    with np.errstate(over="ignore"):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if at[-1] > at[0] else np.zeros(0, np.uint8)
        at = at - at[0]
        if lower:
            data = _LOWER[data]
        word = inside[data]
        edge = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
        begins, ends = word.copy(), word.copy()
        begins[1:] &= ~word[:-1]
        ends[:-1] &= ~word[1:]
        begins[edge] = word[edge]
        ends[edge - 1] = word[edge - 1]
        start = np.flatnonzero(begins)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUE[data] * _power(_BASE, len(data)) if len(data) else [], out=sums[1:])
        return Words(data, np.searchsorted(start, at), start, np.flatnonzero(ends) + 1, sums)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows in order, cut so that the texts of a slice hold about ``size`` bytes.
    A longer text gets a slice of its own."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(lengths)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
