"""Bounded-space online packing of token ids into sequences of fixed length.

Each partition keeps a fixed number of open windows. A piece goes to the window that it
fills best; when it fits nowhere and no more windows may be opened, the fullest is closed.
Windows still open at the end of a partition are packed again, a group of partitions at a
time, so that only a few sequences stay short.

Texts longer than a window are cut. A window that is closed with room for a useful piece
gets the head of the piece that did not fit. A null or empty text is one piece that holds
the end token alone. Repeated rows are packed each by itself; a document's pieces carry
its doc_id, null included.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.token_ids import encoder
from starload.llm.words import slices
from starload.session import new_work_dir

LENGTH = 2048
OPEN_WINDOWS = 32
# Shorter pieces are not cut off to fill a window
LEAST_PIECE = 16
END = (1).to_bytes(4, "little")
# Partitions whose open windows one task packs again; it holds OPEN_WINDOWS * MERGED windows
MERGED = 64
ROWS = 2000

FIELDS = [
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
    ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
]
SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, sequence_id bigint, offset bigint"


@dataclass
class Window:
    used: int = 0
    pieces: list[tuple] = field(default_factory=list)

    def add(self, doc_id: int | None, start: int, total: int, ids: bytes) -> None:
        self.pieces.append((doc_id, start, len(ids) // 4, total, ids, self.used))
        self.used += len(ids) // 4


class Packer:
    """Open windows of one task. ``add`` returns the windows that it closes."""

    def __init__(self, length: int = LENGTH, windows: int = OPEN_WINDOWS) -> None:
        self.length, self.windows = length, windows
        self.open: list[Window] = []

    def add(self, doc_id: int | None, start: int, total: int, ids: bytes) -> list[Window]:
        closed = []
        while ids:
            size = len(ids) // 4
            if size >= self.length:
                window, cut = Window(), self.length
            else:
                fits = [w for w in self.open if w.used + size <= self.length]
                if fits:
                    window, cut = max(fits, key=lambda w: w.used), size
                elif len(self.open) < self.windows:
                    window, cut = Window(), size
                    self.open.append(window)
                else:
                    window = max(self.open, key=lambda w: w.used)
                    cut = self.length - window.used
                    if cut < LEAST_PIECE:
                        self.open.remove(window)
                        closed.append(window)
                        continue
            window.add(doc_id, start, total, ids[: 4 * cut])
            start, ids = start + cut, ids[4 * cut :]
            if window.used == self.length:
                closed.append(window)
                self.open = [w for w in self.open if w is not window]
        return closed


def _rows(windows: Iterator[tuple[int, Window]]) -> Iterator[pa.RecordBatch]:
    """Pieces of numbered windows, some rows at a time."""
    rows: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, (_, t) in zip(zip(*rows), FIELDS)], [n for n, _ in FIELDS])

    for number, window in windows:
        rows += [(d, start, size, total, ids, number, at) for d, start, size, total, ids, at in window.pieces]
        if len(rows) >= ROWS:
            yield batch()
            rows = []
    if rows:
        yield batch()


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, windows: int = OPEN_WINDOWS) -> DataFrame:
    """One row per piece: its document, place there, ids (four bytes each), sequence and offset.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can read. The
    packed pieces are written once under the shared checkpoint folder.
    """
    spark = docs.sparkSession

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, part = Packer(length, windows), TaskContext.get().partitionId()

        def closed() -> Iterator[tuple[int, Window]]:
            number = part << 32
            for rows in slices(batches):
                texts = encoder(tokenizer).encode(rows.column("text").to_pylist())
                for doc_id, ids in zip(rows.column("doc_id").to_pylist(), texts):
                    for window in packer.add(doc_id, 0, len(ids) // 4 + 1, ids + END):
                        yield number, window
                        number += 1
            # open windows get negative numbers until they are packed again
            yield from ((-(part * windows + i) - 1, w) for i, w in enumerate(packer.open))

        yield from _rows(closed())

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, part = Packer(length, windows), TaskContext.get().partitionId()

        def closed() -> Iterator[tuple[int, Window]]:
            number = (1 << 62) + (part << 32)
            rows = [r for b in batches for r in zip(*(b.column(n).to_pylist() for n in ("doc_id", "start", "doc_tokens", "ids")))]
            rows.sort(key=lambda r: (-len(r[3]), r[0] is None, r[0], r[1]))
            for row in rows:
                for window in packer.add(*row):
                    yield number, window
                    number += 1
            # what is left is laid end to end
            last = Window()
            for doc_id, start, _, total, ids, _ in (p for w in packer.open for p in w.pieces):
                while ids:
                    cut = min(len(ids) // 4, length - last.used)
                    last.add(doc_id, start, total, ids[: 4 * cut])
                    start, ids = start + cut, ids[4 * cut :]
                    if last.used == length:
                        yield number, last
                        number, last = number + 1, Window()
            if last.used:
                yield number, last

        yield from _rows(closed())

    path = new_work_dir(spark, "packed")
    docs.select("doc_id", "text").mapInArrow(first, SCHEMA).write.parquet(path)
    pieces = spark.read.schema(SCHEMA).parquet(path)
    left = pieces.where("sequence_id < 0")
    group = F.floor((-F.col("sequence_id") - 1) / (windows * MERGED))
    groups = -(-(-(left.agg(F.min("sequence_id")).first()[0] or 0)) // (windows * MERGED))
    merged = left.repartition(max(1, groups), group).mapInArrow(again, SCHEMA)
    return pieces.where("sequence_id >= 0").unionByName(merged)


def packed_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``pack`` with a checksum in place of the ids."""
    return pack(docs, tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
