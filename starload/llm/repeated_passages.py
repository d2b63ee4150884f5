"""Removes passages that documents repeat word for word, with fixed-block anchors.

The index holds the non-overlapping blocks of ``BLOCK`` words of every document. A passage
of ``WINDOW`` words contains a whole block wherever it starts, so probing the index with
every rolling window of ``BLOCK`` words finds each repeated passage in each place where it
stands. Hits are extended to all windows around them; equal windows meet, and all but the
first, by doc_id and place, are removed. Overlapping windows make up maximal repeats.

The index is a Bloom filter that goes to every task. Its size follows the amount of text, up
to ``MOST_BITS``. It has no false negatives: beyond that size more windows are compared, at
worst each of them once, and the result stays the same.

A passage that very many documents hold is settled where it is read: of its places within a
slice of rows only the first is compared with the rest of the corpus.

A null or empty text has no words. Places are ordered by doc_id (null first), then start,
then a hash of the text; so rows that share a doc_id but not a text are documents of their
own, and rows that are equal in both keep and lose the same words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.words import mixed, read_words, slices

WINDOW = 20
PARTS = 64
LEAST_BITS, MOST_BITS = 1 << 23, 1 << 31  # 1 MB to 256 MB
BITS_PER_BLOCK = 12
BYTES_PER_WORD = 6  # of average text, with the space; shorter words fill the index more
PROBES = 4
TEXT_BITS = 31  # of a text's hash
HELD = 1 << 18  # block hashes that a task gathers before it sends them on


def part_bits(text_bytes: int, block: int) -> int:
    """Bits in each part of the index for a corpus of so many bytes, a power of two."""
    wanted = BITS_PER_BLOCK * text_bytes // (BYTES_PER_WORD * block)
    return 1 << (min(max(wanted, LEAST_BITS), MOST_BITS) // PARTS - 1).bit_length()


def _places(hashes: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Bits that stand for each hash within its part."""
    at, step = hashes & np.uint64(bits - 1), mixed(hashes) | np.uint64(1)
    for k in range(PROBES):
        yield (at + np.uint64(k) * step & np.uint64(bits - 1)).astype(np.int64)


def _part(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - PARTS.bit_length() + 1)).astype(np.int64)


def _blocks(block: int):
    """Hashes of the blocks of all documents, by part of the index."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def sent() -> Iterator[pa.RecordBatch]:
            hashes = np.sort(np.concatenate(held)) if held else np.zeros(0, np.uint64)
            cuts = np.searchsorted(_part(hashes), np.arange(PARTS + 1))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(PARTS, dtype=np.int32)),
                pa.array([hashes[a:b].tobytes() for a, b in zip(cuts, cuts[1:])])], ["part", "hashes"])
            held.clear()

        for rows in slices(batches):
            words = read_words(rows.column("text"))
            at, grams = words.windows(words.hashes(), block)
            held.append(grams[(at - words.first[words.text_of()[at]]) % block == 0])
            if sum(map(len, held)) >= HELD:
                yield from sent()
        yield from sent()

    return run


def _index_part(bits: int):
    """Filters of the blocks that occur, and of those that occur more than once."""

    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits, bool), np.zeros(bits, bool)
        for batch in batches:
            for data in batch.column("hashes"):
                hashes, count = np.unique(np.frombuffer(data.as_buffer(), np.uint64), return_counts=True)
                seen = np.logical_and.reduce([once[p] for p in _places(hashes, bits)])
                for p in _places(hashes, bits):
                    once[p] = True
                for p in _places(hashes[seen | (count > 1)], bits):
                    twice[p] = True
        yield pa.RecordBatch.from_arrays([
            pa.array([key[0].as_py()], pa.int32()), pa.array([np.packbits(once).tobytes()]),
            pa.array([np.packbits(twice).tobytes()])], ["part", "once", "twice"])

    return run


def _held(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the filter may hold."""
    left, size = np.arange(len(hashes)), len(bits) * 8 // PARTS
    for k in range(PROBES):
        some = hashes[left]
        at = some & np.uint64(size - 1)
        place = (at + np.uint64(k) * (mixed(some) | np.uint64(1)) & np.uint64(size - 1)).astype(np.int64)
        place += _part(some) * size
        left = left[(bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1]
    out = np.zeros(len(hashes), bool)
    out[left] = True
    return out


def _after_others(grams: np.ndarray, ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which windows have an equal one at an earlier place among those given."""
    order = np.lexsort((places, ids, grams))
    grams, ids, places = grams[order], ids[order], places[order]
    new = np.ones(len(grams), bool)
    new[1:] = grams[1:] != grams[:-1]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    out = np.zeros(len(grams), bool)
    out[order] = (ids != ids[first]) | (places != places[first])
    return out


def _repeated_windows(index, block: int, window: int):
    """Windows around the places where a block of some other place is found. Those that the
    same slice of rows has at an earlier place carry no hash: they need no comparison."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = (np.frombuffer(x, np.uint8) for x in index.value)
        for rows in slices(batches):
            words = read_words(rows.column("text"))
            hashes, text = words.hashes(), words.text_of()
            at, grams = words.windows(hashes, block)
            own = (at - words.first[text[at]]) % block == 0  # a block finds itself
            hit = np.zeros(len(hashes) + 1, np.int64)
            hit[at[np.where(own, _held(twice, grams), _held(once, grams))] + 1] = 1
            hits = np.cumsum(hit)
            at, grams = words.windows(hashes, window)
            near = hits[at + window - block + 1] > hits[at]
            at, grams = at[near], grams[near]
            own = rows.column("own").to_numpy()[text[at]]
            places = ((at - words.first[text[at]]) << TEXT_BITS) | own
            ids = rows.column("doc_id").cast(pa.int64()).take(pa.array(text[at]))
            later = _after_others(grams, ids.fill_null(np.iinfo(np.int64).min).to_numpy(), places)
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams.view(np.int64), mask=later), ids, pa.array(places)], ["gram", "doc_id", "place"])

    return run


def _without(window: int):
    """The words of each text that no removed window covers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            total, removed, texts = [], [], []
            for text, starts in zip(rows.column("text").to_pylist(), rows.column("starts")):
                words = (text or "").encode().split()  # splits at ASCII white space
                total.append(len(words))
                if starts.is_valid:
                    change = np.zeros(len(words) + window + 1, np.int64)
                    at = starts.values.to_numpy()
                    np.add.at(change, at, 1)
                    np.add.at(change, at + window, -1)
                    words = [w for w, n in zip(words, np.cumsum(change).tolist()) if not n]
                removed.append(total[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id").cast(pa.int64()), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return run


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: its words, how many were removed, and the text that is left, its words
    joined by single spaces."""
    spark, block = docs.sparkSession, window // 2
    texts = docs.select("doc_id", "text", F.xxhash64("text").bitwiseAND((1 << TEXT_BITS) - 1).alias("own"))
    size = part_bits(docs.agg(F.coalesce(F.sum(F.octet_length("text").cast("long")), F.lit(0))).first()[0], block)
    parts = texts.select("text").mapInArrow(_blocks(block), "part int, hashes binary").groupBy("part").applyInArrow(
        _index_part(size), "part int, once binary, twice binary").collect()
    parts.sort(key=lambda r: r["part"])
    index = spark.sparkContext.broadcast(tuple(b"".join(bytes(r[k]) for r in parts) for k in ("once", "twice")))
    windows = texts.mapInArrow(_repeated_windows(index, block, window), "gram bigint, doc_id bigint, place bigint")
    # settled windows are spread over all tasks
    same = Window.partitionBy(F.coalesce("gram", F.xxhash64("doc_id", "place"))).orderBy("doc_id", "place")
    later = windows.withColumn("rank", F.rank().over(same)).where("rank > 1 or gram is null").groupBy(
        F.col("doc_id").alias("later_id"), F.col("place").bitwiseAND((1 << TEXT_BITS) - 1).alias("later_own")).agg(
        F.collect_set(F.shiftright("place", TEXT_BITS).cast("int")).alias("starts"))
    return texts.join(
        later, F.col("doc_id").eqNullSafe(F.col("later_id")) & (F.col("own") == F.col("later_own")), "left"
    ).select("doc_id", "text", "starts").mapInArrow(
        _without(window), "doc_id bigint, n_words bigint, n_removed bigint, text string")
