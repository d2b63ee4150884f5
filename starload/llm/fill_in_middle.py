"""Fill-in-the-middle training texts, built on seekable compressed frames.

A text is stored as independent zstandard frames with the number of code points up to the
end of each. To move its middle to the end, only the frames in which a cut falls are
decompressed; all others go into the output as they are. The output is again a list of
frames, read one after another, so a very long text is never rebuilt in one piece.

Two hashes of the doc_id choose the cuts and two more the form, so every run, retry and
partitioning gives the same texts. A null text is an empty one. Empty texts, and texts that
already hold one of the marks, stay as they are (form ``plain``). A null doc_id is hashed as
the word ``null``. Repeated rows give repeated, equal rows; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from starload.llm.words import slices

FRAME = 1 << 16  # code points in a frame
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARK = re.compile("(<[PSM]>)")
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

SCHEMA = ("doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, "
          "frames array<binary>, ends array<bigint>")


class Frames:
    """A text in independently compressed frames. ``ends`` counts the code points up to the
    end of each frame."""

    def __init__(self, frames: list[bytes], ends: list[int]) -> None:
        self.frames, self.ends = frames, ends
        self._opened = (-1, "")

    @classmethod
    def of(cls, parts: Iterable[str]) -> Frames:
        pack = zstandard.ZstdCompressor().compress
        parts = list(parts)
        return cls([pack(p.encode()) for p in parts], list(accumulate(map(len, parts))))

    def open(self, k: int) -> str:
        if self._opened[0] != k:
            self._opened = (k, unpacked(self.frames[k]))
        return self._opened[1]

    def between(self, start: int, end: int) -> Iterator[tuple[str | bytes, int]]:
        """Code points ``start`` to ``end`` in order, with the length of each part: frames
        that lie inside as they are stored, text where a cut falls into a frame."""
        k = bisect_right(self.ends, start)
        while start < end:
            first = self.ends[k - 1] if k else 0
            stop = min(end, self.ends[k])
            whole = start == first and stop == self.ends[k]
            yield self.frames[k] if whole else self.open(k)[start - first : stop - first], stop - start
            start, k = stop, k + 1


def unpacked(frame: bytes) -> str:
    return zstandard.ZstdDecompressor().decompress(frame).decode()


def framed(text: str, size: int = FRAME) -> Frames:
    return Frames.of(text[i : i + size] for i in range(0, len(text), size))


def joined(parts: Iterable[tuple[str | bytes, int]]) -> Frames:
    """The parts one after another. Neighbouring pieces of text share a frame, so a mark
    never lies across two."""
    pack = zstandard.ZstdCompressor().compress
    frames: list[bytes] = []
    sizes: list[int] = []
    loose: list[str] = []

    def close() -> None:
        if text := "".join(loose):
            frames.append(pack(text.encode()))
            sizes.append(len(text))
        loose.clear()

    for part, size in parts:
        if isinstance(part, str):
            loose.append(part)
        else:
            close()
            frames.append(part)
            sizes.append(size)
    close()
    return Frames(frames, list(accumulate(sizes)))


def draws(doc_id: int | None, seed: str) -> list[int]:
    """Four 32-bit numbers that depend on the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{'null' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def rearranged(text: str, numbers: list[int], frame: int = FRAME,
               ) -> tuple[str, int | None, int | None, Frames]:
    """Form, lengths of prefix and middle, and the output's frames."""
    n, store = len(text), framed(text, frame)
    if not text or MARK.search(text) or numbers[2] % 100 >= 100 - PLAIN_PERCENT:
        return "plain", None, None, store
    a, b = sorted(x % (n + 1) for x in numbers[:2])
    prefix = [(PREFIX, 3), *store.between(0, a)]
    middle = [(MIDDLE, 3), *store.between(a, b)]
    suffix = [(SUFFIX, 3), *store.between(b, n)]
    if numbers[3] % 100 < SUFFIX_FIRST_PERCENT:
        return "spm", a, b - a, joined(suffix + prefix + middle)
    return "psm", a, b - a, joined(prefix + suffix + middle)


def restored(form: str, frames: list[bytes]) -> Iterator[str]:
    """The original text, a part at a time, from an output and its form alone."""
    if form == "plain":
        yield from map(unpacked, frames)
        return
    # where each section's parts lie: frame number, and character range if it has a mark too
    sections: dict[str, list[tuple[int, int, int]]] = {PREFIX: [], MIDDLE: [], SUFFIX: []}
    current = ""
    for k, frame in enumerate(frames):
        at = 0
        for piece in MARK.split(unpacked(frame)):
            if piece in sections:
                current = piece
            elif piece:
                sections[current].append((k, at, at + len(piece)))
            at += len(piece)
    last, text = -1, ""
    for mark in (PREFIX, MIDDLE, SUFFIX):
        for k, start, end in sections[mark]:
            if k != last:
                last, text = k, unpacked(frames[k])
            yield text[start:end]


def fill_in_middle(docs: DataFrame, seed: str = "1", frame: int = FRAME) -> DataFrame:
    """Per document: its length in code points, the form, the lengths of prefix and middle
    (null if plain), and the output text as frames with cumulative lengths. Other columns
    of ``docs`` play no part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            ids = rows.column("doc_id").to_pylist()
            texts = [t or "" for t in rows.column("text").to_pylist()]
            out = [rearranged(t, draws(i, seed), frame) for i, t in zip(ids, texts)]
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array(map(len, texts), pa.int64()),
                pa.array([o[0] for o in out], pa.string()), pa.array([o[1] for o in out], pa.int64()),
                pa.array([o[2] for o in out], pa.int64()), pa.array([o[3].frames for o in out], pa.list_(pa.binary())),
                pa.array([o[3].ends for o in out], pa.list_(pa.int64())),
            ], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "frames", "ends"])

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def _digest(parts: Iterable[str]) -> str:
    sha = hashlib.sha256()
    for part in parts:
        sha.update(part.encode())
    return sha.hexdigest()


def digests(outputs: DataFrame) -> DataFrame:
    """``fill_in_middle``'s rows with checksums in place of the frames: of the output, and of
    the text rebuilt from it."""
    kept = ["doc_id", "n", "form", "prefix_chars", "middle_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            forms, frames = rows.column("form").to_pylist(), rows.column("frames").to_pylist()
            yield pa.RecordBatch.from_arrays([
                *(rows.column(c) for c in kept), pa.array([_digest(map(unpacked, f)) for f in frames], pa.string()),
                pa.array([_digest(restored(*o)) for o in zip(forms, frames)], pa.string()),
            ], [*kept, "output_sha256", "restored_sha256"])

    return outputs.select(*kept, "frames").mapInArrow(
        run, SCHEMA.split(", frames")[0] + ", output_sha256 string, restored_sha256 string")
