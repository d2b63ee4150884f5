"""Token counts that follow edits without reading whole texts again.

A document's text is cut where a token must start: before a space that a visible character
follows. The pieces are the leaves of a segment tree; each node has the characters and the
tokens below it. An edit finds its pieces by character offset, encodes only those and a piece
on either side, and updates the sums on the way to the root. What it leaves is cut into
pieces again, so later edits at the same place stay as small.

A null text counts as empty, with no tokens. A document without edits keeps its counts.
Offsets refer to the text that earlier edits left and are clipped to it. Repeated rows are
edited each by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starload.llm.token_ids import Encoder, encoder
from starload.llm.words import slices

_CUT = re.compile(r"(?= \S)")
MOST_PIECES = 1024

SCHEMA = (
    "doc_id bigint, n_edits bigint, n_tokens bigint, n_tokens_after bigint, n_chars_after bigint, "
    "n_chars_encoded bigint"
)


Piece = tuple[str, int]  # text and tokens


class TokenTree:
    """A text's pieces, with their characters and tokens summed in a segment tree.

    A leaf starts as one piece of the original text. Once edited it has a list of its own, of
    no piece or several; when one grows past ``MOST_PIECES``, the tree is built anew.
    """

    def __init__(self, text: str, chars: list[int], tokens: list[int]) -> None:
        self.text, self.starts = text, [0, *accumulate(chars)]
        self.edited: dict[int, list[Piece]] = {}
        self.leaves = 1 << max(1, len(chars) - 1).bit_length()
        level = np.zeros((2, self.leaves), np.int64)
        level[:, : len(chars)] = chars, tokens
        levels = [level]
        while levels[-1].shape[1] > 1:
            levels.append(levels[-1].reshape(2, -1, 2).sum(2))
        # node 1 is the root, node i has the children 2i and 2i + 1
        self.chars, self.tokens = np.concatenate([np.zeros((2, 1), np.int64), *levels[::-1]], 1).tolist()

    def pieces(self, leaf: int) -> list[Piece]:
        if leaf in self.edited:
            return self.edited[leaf]
        if leaf + 1 >= len(self.starts):
            return []
        return [(self.text[self.starts[leaf] : self.starts[leaf + 1]], self.tokens[leaf + self.leaves])]

    def find(self, offset: int) -> tuple[int, int, int]:
        """Leaf, place in it, and start of the piece that holds a character; the last piece for
        an offset at the end. There has to be a piece."""
        node, start = 1, 0
        offset = min(offset, self.chars[1] - 1)
        while node < self.leaves:
            node *= 2
            if offset - start >= self.chars[node]:
                start += self.chars[node]
                node += 1
        for k, (text, _) in enumerate(self.pieces(node - self.leaves)):
            if offset < start + len(text):
                return node - self.leaves, k, start
            start += len(text)
        raise IndexError(offset)

    def put(self, leaf: int, pieces: list[Piece]) -> None:
        self.edited[leaf] = pieces
        node = leaf + self.leaves
        chars, tokens = sum(len(t) for t, _ in pieces) - self.chars[node], sum(n for _, n in pieces) - self.tokens[node]
        while node and (chars or tokens):
            self.chars[node] += chars
            self.tokens[node] += tokens
            node >>= 1

    def rebuilt(self) -> TokenTree:
        pieces = [p for leaf in range(self.leaves) for p in self.pieces(leaf) if p[0]]
        return TokenTree("".join(t for t, _ in pieces), [len(t) for t, _ in pieces], [n for _, n in pieces])


def edit(tree: TokenTree, start: int, length: int, new: str, bpe: Encoder) -> tuple[TokenTree, int]:
    """Replaces ``length`` characters at ``start``; returns the tree and the characters encoded."""
    size = tree.chars[1]
    start = min(max(start, 0), size)
    end = min(start + max(length, 0), size)
    first = k = begin = last = j = reach = 0
    old = ""
    if size:
        # one piece of context: the cut before a piece depends on its first two characters
        first, k, begin = tree.find(max(tree.find(start)[2] - 1, 0))
        last, j, at = tree.find(end)
        reach = at + len(tree.pieces(last)[j][0])
        if reach < size:
            last, j, at = tree.find(reach)
            reach = at + len(tree.pieces(last)[j][0])
        concerned = [p for leaf in range(first, last + 1) for p in tree.pieces(leaf)]
        old = "".join(t for t, _ in concerned[k : len(concerned) - len(tree.pieces(last)) + j + 1])
    region = old[: start - begin] + new + old[end - begin :]
    pieces = [(t, len(bpe.plain(t)) // 4) for t in _CUT.split(region) if t]
    before, after = tree.pieces(first)[:k], tree.pieces(last)[j + 1 :]
    for leaf in range(first + 1, last + 1):
        tree.put(leaf, after if leaf == last else [])
    tree.put(first, before + pieces + (after if first == last else []))
    return tree.rebuilt() if len(tree.pieces(first)) > MOST_PIECES else tree, len(region)


def count_edited(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token counts of each document before and after its ``edits``, an array of
    (start, length, text) in characters that are applied in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokenizer)
        for rows in slices(batches):
            texts = [t or "" for t in rows.column("text").to_pylist()]
            out = []
            for doc_id, text, edits, (chars, tokens) in zip(
                rows.column("doc_id").to_pylist(), texts, rows.column("edits").to_pylist(), bpe.pieces(texts, _CUT)
            ):
                tree, encoded = TokenTree(text, chars, tokens), 0
                before = tree.tokens[1]
                edits = [e for e in edits or [] if e]
                for e in edits:
                    tree, n = edit(tree, e["start"] or 0, e["length"] or 0, e["text"] or "", bpe)
                    encoded += n
                out.append((doc_id, len(edits), before, tree.tokens[1], tree.chars[1], encoded))
            names = ["doc_id", "n_edits", "n_tokens", "n_tokens_after", "n_chars_after", "n_chars_encoded"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names)

    return docs.select("doc_id", "text", "edits").mapInArrow(run, SCHEMA)
