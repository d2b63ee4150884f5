"""Token ids of texts under a byte-level BPE tokenizer file, as little-endian integers.

The file's vocabulary is applied by tiktoken, which gives the same ids as the tokenizers
library in a fraction of the time. Words repeat, and a space before a visible character
always starts a new token, so ids are kept per word.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken

# How this kind of tokenizer splits a text before merging bytes
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_WORDS = 300_000
KEPT_CHARS = 4_000_000  # of the kept words together, about 50 MB with their ids
_OPEN_SPACE = re.compile(r" (?!\S)")


def _byte_of_char() -> dict[str, int]:
    """The file writes printable Latin-1 bytes as themselves and the others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        byte = _byte_of_char()
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.bpe = tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.starts_word = np.zeros(self.bpe.n_vocab, bool)
        self.starts_word[[i for token, i in ranks.items() if token[:1] == b" "]] = True
        self.kept: dict[str, bytes] = {}
        self.kept_chars = 0

    def plain(self, text: str) -> bytes:
        return np.array(self.bpe.encode(text, allowed_special="all"), "<u4").tobytes()

    def _split(self, texts: list[str | None]) -> list[list[str] | None]:
        """Each text's words, all but the first of them kept with their ids; None for a text
        with a space that no visible character follows."""
        if len(self.kept) > KEPT_WORDS or self.kept_chars > KEPT_CHARS:
            self.kept.clear()
            self.kept_chars = 0
        split = [None if not t or _OPEN_SPACE.search(t) else t.split(" ") for t in texts]
        new = {w for words in split if words for w in words[1:] if w not in self.kept}
        if new:
            order = list(new)
            ids = np.array(self.bpe.encode(" " + " ".join(order), allowed_special="all"), "<u4")
            cuts = [*(np.flatnonzero(self.starts_word[ids]) * 4).tolist(), len(ids) * 4]
            data = ids.tobytes()
            self.kept_chars += sum(map(len, order))
            self.kept.update(zip(order, (data[a:b] for a, b in zip(cuts, cuts[1:])), strict=True))
        return split

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, four bytes each; none for null."""
        get = self.kept.__getitem__
        return [
            self.plain(text or "") if words is None else self.plain(words[0]) + b"".join(map(get, words[1:]))
            for text, words in zip(texts, self._split(texts))
        ]

    def pieces(self, texts: list[str], cut: re.Pattern) -> list[tuple[list[int], list[int]]]:
        """Characters and tokens of each text's words, a word's leading space included.
        ``cut`` splits texts with other spaces at the same places."""
        out = []
        for text, words in zip(texts, self._split(texts)):
            if words is None:
                parts = cut.split(text)
                out.append(([len(p) for p in parts], [len(self.plain(p)) // 4 for p in parts]))
            else:
                kept = [len(self.kept[w]) // 4 for w in words[1:]]
                out.append(([len(words[0]), *(len(w) + 1 for w in words[1:])], [len(self.plain(words[0])) // 4, *kept]))
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker and file."""
    return Encoder(path)
