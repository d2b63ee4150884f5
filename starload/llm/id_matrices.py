"""Packed token-id matrices for training, by best-fit decreasing.

Each task reads its documents in blocks of bounded size. Overlong documents are cut into
whole rows and a rest; the pieces of a block are placed from the longest to the shortest,
each in the row that it fills best. A segment tree over free room finds that row. Every id
lies in exactly one place, so the documents can be put together again.

A matrix row holds ``length`` ids; unused places hold 0 and form a last segment without a
document. ``cu_seqlens`` are the cumulative segment lengths over the matrix read row by
row, and ``resets`` the places where position ids start again from 0. A null or empty text
is its end token alone; repeated rows are packed each by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starload.llm.token_ids import encoder
from starload.llm.words import slices

LENGTH = 2048
END = 1
MATRIX_ROWS = 256
BLOCK_TOKENS = 4_000_000

FIELDS = [
    ("matrix_id", pa.int64()), ("n_rows", pa.int32()), ("ids", pa.binary()), ("cu_seqlens", pa.list_(pa.int32())),
    ("resets", pa.list_(pa.int32())), ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int64())),
]
SCHEMA = (
    "matrix_id bigint, n_rows int, ids binary, cu_seqlens array<int>, resets array<int>, "
    "doc_ids array<bigint>, doc_starts array<bigint>"
)


class RoomTree:
    """Rows by free room. Each node counts the rows below it; leaves are rooms 0 .. length."""

    def __init__(self, length: int) -> None:
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """The row with the least room of at least ``size``, and its room."""
        node = self.leaves + size
        while not self.count[node]:
            while node & 1:  # a right child: nothing further right below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        room = node - self.leaves
        self._change(room, -1)
        return self.rows[room].pop(), room


def place(sizes: list[int], length: int) -> list[list[int]]:
    """Rows of piece numbers, no row longer than ``length``."""
    rows: list[list[int]] = []
    tree = RoomTree(length)
    for piece in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = tree.take(sizes[piece])
        row, room = found if found else (len(rows), length)
        if not found:
            rows.append([])
        rows[row].append(piece)
        if room > sizes[piece]:
            tree.put(room - sizes[piece], row)
    return rows


def _matrices(pieces: list[tuple[int | None, int, bytes]], length: int, number: int) -> Iterator[pa.RecordBatch]:
    rows = place([len(ids) // 4 for _, _, ids in pieces], length)
    for at in range(0, len(rows), MATRIX_ROWS):
        part = rows[at : at + MATRIX_ROWS]
        data, sizes, doc_ids, starts = [], [], [], []
        for row in part:
            free = length
            for doc_id, start, ids in (pieces[i] for i in row):
                data.append(ids)
                sizes.append(len(ids) // 4)
                doc_ids.append(doc_id)
                starts.append(start)
                free -= len(ids) // 4
            if free:
                data.append(bytes(4 * free))
                sizes.append(free)
                doc_ids.append(None)
                starts.append(None)
        ends = np.cumsum([0, *sizes]).tolist()
        made = [number, len(part), b"".join(data), ends, ends[:-1], doc_ids, starts]
        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, (_, t) in zip(made, FIELDS)], [n for n, _ in FIELDS])
        number += 1


def id_matrices(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Matrices of up to ``MATRIX_ROWS`` rows of ``length`` ids, four bytes each, little-endian,
    with their segments. ``doc_starts`` is a segment's first id within its document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, pieces = TaskContext.get().partitionId() << 32, 0, []
        for rows in slices(batches):
            texts = encoder(tokenizer).encode(rows.column("text").to_pylist())
            for doc_id, ids in zip(rows.column("doc_id").to_pylist(), texts):
                ids += END.to_bytes(4, "little")
                pieces += [(doc_id, i // 4, ids[i : i + 4 * length]) for i in range(0, len(ids), 4 * length)]
                held += len(ids) // 4
            if held >= BLOCK_TOKENS:
                for made in _matrices(pieces, length, number):
                    yield made
                    number += 1
                held, pieces = 0, []
        yield from _matrices(pieces, length, number)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
