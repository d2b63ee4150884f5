"""Hard negatives for training embeddings: rows of another label that score close to a positive.

Vectors are read as whole numbers and all scores are exact inner products. A block of
anchors goes to every task; each task multiplies it with one tile of candidates after the
other (``strassen``) and keeps the best per anchor in heaps, which merge across tiles and
tasks. A first pass finds the positives, a second one the negatives in each positive's
window of scores. The block's size is fixed by ``BLOCK_VALUES``; more anchors take more
blocks, and every row is compared with every anchor.

Rows without an id or a label, without a vector, or with a component that is null or not
finite take no part, nor do rows whose vector is so long that a score might not fit 64 bits.
A shorter vector counts as filled up with zeros. Rows that repeat an id are candidates of
their own, but never of an anchor with that id; of repeated anchors, one is taken. An empty
table, or one without anchors, gives no rows. Equal scores are ordered by id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.strassen import product
from starload.session import new_work_dir

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
WINDOW_PERCENT = (30, 90)
# Components of the anchors that a task holds at once, 32 MB
BLOCK_VALUES = 1 << 22
TILE = 1024  # anchors and candidates per product
TASK_ROWS = 1 << 20  # candidates that one task goes through

LOWEST = np.iinfo(np.int64).min
HEAP = "anchor_id bigint, place int, score bigint, id bigint"


def whole_vectors(lists: pa.Array, scale: int = SCALE) -> tuple[np.ndarray, np.ndarray]:
    """floor(scale * component) as int64, one row per vector, and which rows take part."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out = np.zeros((len(sizes), max(sizes, default=0)))
    with np.errstate(over="ignore", invalid="ignore"):
        out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.floor(values * scale)
        fits = lists.is_valid().to_numpy(zero_copy_only=False) & ((out * out).sum(1) < 2.0**62)
    return np.where(fits[:, None], out, 0).astype(np.int64), fits


class Heaps:
    """The best ``size`` (score, id) of each of ``n`` rows: higher scores, then smaller ids."""

    def __init__(self, n: int, size: int) -> None:
        self.scores, self.ids = np.full((n, size), LOWEST), np.zeros((n, size), np.int64)

    def push(self, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        n, size = self.scores.shape
        row, column = np.nonzero(allowed & (scores >= self.scores[:, -1:]))
        if not len(row):
            return
        rows = np.concatenate([np.repeat(np.arange(n), size), row])
        scores = np.concatenate([self.scores.ravel(), scores[row, column]])
        ids = np.concatenate([self.ids.ravel(), ids[column]])
        order = np.lexsort((ids, ~scores, rows))
        best = order[np.searchsorted(rows[order], np.arange(n))[:, None] + np.arange(size)]
        self.scores, self.ids = scores[best], ids[best]

    def rows(self, anchors: np.ndarray, place: int) -> pa.RecordBatch:
        at, rank = np.nonzero(self.scores > LOWEST)
        return pa.RecordBatch.from_arrays([
            pa.array(anchors[at]), pa.array(np.full(len(at), place, np.int32)), pa.array(self.scores[at, rank]),
            pa.array(self.ids[at, rank])], ["anchor_id", "place", "score", "id"])


def _tiles(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of the rows that take part, ``TILE`` at a time."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= TILE:
            yield from _cut(held, scale)
            held, n = [], 0
    if n:
        yield from _cut(held, scale)


def _cut(batches: list[pa.RecordBatch], scale: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    rows = pa.Table.from_batches(batches).combine_chunks()
    for at in range(0, rows.num_rows, TILE):
        part = rows.slice(at, TILE)
        vectors, fits = whole_vectors(part["embedding"].combine_chunks(), scale)
        yield part["vec_id"].to_numpy()[fits], part["label"].to_numpy()[fits], vectors[fits]


Block = tuple[np.ndarray, np.ndarray, np.ndarray]  # ids, labels and vectors of anchors


def _positives(block: Callable[[], list[Block]], scale: int, size: int):
    """Each anchor's best rows of its own label among a task's candidates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = block()
        heaps = [Heaps(len(anchors), size) for anchors, _, _ in tiles]
        for ids, labels, vectors in _tiles(batches, scale):
            for heap, (anchors, own, matrix) in zip(heaps, tiles):
                heap.push(product(matrix, vectors.T), ids, (own[:, None] == labels) & (anchors[:, None] != ids))
        for heap, (anchors, _, _) in zip(heaps, tiles):
            yield heap.rows(anchors, 0)

    return run


def _negatives(block: Callable[[], list[Block]], bounds: Callable[[], list[np.ndarray]], scale: int, size: int):
    """Best rows of other labels in the window of scores of each anchor's positives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = list(zip(block(), bounds()))
        heaps = [[Heaps(len(low), size) for low in windows[0].T] for _, windows in tiles]
        for ids, labels, vectors in _tiles(batches, scale):
            for places, ((_, own, matrix), (lows, highs)) in zip(heaps, tiles):
                scores = product(matrix, vectors.T)
                other = own[:, None] != labels
                for heap, low, high in zip(places, lows.T, highs.T):
                    heap.push(scores, ids, other & (scores >= low[:, None]) & (scores <= high[:, None]))
        for places, ((anchors, _, _), _) in zip(heaps, tiles):
            for place, heap in enumerate(places):
                yield heap.rows(anchors, place)

    return run


def _best(heaps: DataFrame, size: int) -> DataFrame:
    """The heaps of all tasks merged, with the rank of each row."""
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def score_window(scores: np.ndarray, percent: tuple[int, int]) -> np.ndarray:
    """Smallest and largest whole score from ``percent[0]`` to ``percent[1]`` percent of each
    score, without passing 64 bits; empty where the score is missing."""
    whole, rest = np.divmod(scores, 100)
    low, high = (p * whole for p in percent)
    low, high = low - (-percent[0] * rest) // 100, high + percent[1] * rest // 100
    missing = scores == LOWEST
    return np.stack([np.where(missing, 1, low), np.where(missing, 0, high)])


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   percent: tuple[int, int] = WINDOW_PERCENT, scale: int = SCALE) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the best
    ``negatives`` rows of other labels that score from ``percent[0]`` to ``percent[1]``
    percent of the positive: anchor_id, positive_id, rank, negative_id and both scores.

    ``vectors`` has vec_id, label and embedding; other columns play no part.
    """
    spark = vectors.sparkSession
    path = new_work_dir(spark, "hard-negatives")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").where(
        "vec_id is not null and label is not null and embedding is not null")
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select(
        "vec_id", "row.label", "row.embedding")
    n, width = anchors.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    blocks = max(1, -(-n * max(width, 1) // BLOCK_VALUES))
    tasks = max(spark.sparkContext.defaultParallelism, -(-rows.count() // TASK_ROWS))
    candidates = rows.coalesce(tasks)
    for k in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == k).toArrow()
        tiles = [t for t in _tiles(iter(block.to_batches()), scale) if len(t[0])]
        shared = spark.sparkContext.broadcast(tiles)
        found = candidates.mapInArrow(_positives(lambda b=shared: b.value, scale, positives), HEAP)
        _best(found, positives).write.parquet(f"{path}/positives/block={k}")
        best = spark.read.parquet(f"{path}/positives/block={k}").toArrow()
        bounds = spark.sparkContext.broadcast([
            score_window(s, percent) for s in _by_anchor(best, [t[0] for t in tiles], positives)])
        found = candidates.mapInArrow(
            _negatives(lambda b=shared: b.value, lambda b=bounds: b.value, scale, negatives), HEAP)
        _best(found, negatives).write.parquet(f"{path}/negatives/block={k}")
        shared.destroy()
        bounds.destroy()
    own = spark.read.parquet(f"{path}/positives").select(
        "anchor_id", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score"))
    return spark.read.parquet(f"{path}/negatives").join(own, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def _by_anchor(best: pa.Table, tiles: list[np.ndarray], size: int) -> list[np.ndarray]:
    """Scores of each anchor's positives by rank, for the anchors of each tile."""
    anchors, ranks, scores = (best[c].to_numpy() for c in ("anchor_id", "rank", "score"))
    out = []
    for ids in tiles:
        order = np.argsort(ids)
        here = np.isin(anchors, ids)
        table = np.full((len(ids), size), LOWEST)
        table[order[np.searchsorted(ids[order], anchors[here])], ranks[here] - 1] = scores[here]
        out.append(table)
    return out
