"""Near-duplicate documents: a Jaccard join on word shingles with adaptive prefixes.

Two documents link when their sets of shingles have a Jaccard similarity of at least
``PERCENT``. Documents with equal sets form a class and take part once. Every set is put
in one global order, rare shingles first, by counts over the whole corpus. Documents that
link must share at least L shingles among their first n - o + L, where n is the size of
the set and o the smallest overlap that a link needs. A larger L leaves fewer candidates
to check, at the price of a longer prefix: each document takes the L whose estimated cost
is least, and a pair uses the smaller one. Pairs that pass
are checked on their whole sets, so no link is lost and none is wrong.

A null text, or one without words, has an empty set and links with nothing. Fewer words
than a shingle has are one shingle. Rows that share a doc_id are one document if their
texts are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.columns import row_key
from starload.llm.components import smallest_reachable
from starload.llm.words import Words, mixed, read_words, run_hashes, slices
from starload.operators.joins import maybe_broadcast
from starload.session import new_work_dir

SHINGLE = 5
PERCENT = 80
# Numbers of shared prefix shingles that a document may ask for
LEVELS = (1, 2, 4, 8)
# Price of a chance candidate per prefix shingle, against reading one entry of the index
CHANCE = 10
# Shingles are counted in this many buckets. The array has a fixed size and goes to every
# task; with more buckets, rarer shingles can be told from unique ones.
BUCKETS = 1 << 20
PARTS = 64

_SHIFT = np.uint64(64 - BUCKETS.bit_length() + 1)


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, ordered by text, and the text of each."""
    hashes, text = words.hashes(), words.text_of()
    at, grams = words.windows(hashes, width)
    short = np.flatnonzero((np.diff(words.first) > 0) & (np.diff(words.first) < width))
    whole = [run_hashes(hashes[words.first[d] : words.first[d + 1]], int(words.first[d + 1] - words.first[d]))[0] for d in short]
    owner = np.concatenate([text[at], short])
    grams = np.concatenate([grams, np.array(whole, np.uint64)])
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], owner[new]


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _sums(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    cut = np.searchsorted(owner, np.arange(n + 1))
    return total[cut[1:]] - total[cut[:-1]]


def fingerprints(grams: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of each text's set."""
    return mixed(_sums(mixed(grams), owner, n)), mixed(_sums(mixed(grams ^ np.uint64(0x5851F42D4C957F2D)), owner, n))


def _describe(width: int):
    """Per document its set's size and hashes; per task, at its end, counts by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int32)
        names = ["doc_id", "n", "node", "proof", "part", "counts"]
        for rows in slices(batches):
            grams, owner = shingle_sets(read_words(rows.column("text"), lower=True), width)
            counts += np.bincount((grams >> _SHIFT).astype(np.int64), minlength=BUCKETS).astype(np.int32)
            k = rows.num_rows
            node, proof = fingerprints(grams, owner, k)
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id").cast(pa.int64()), pa.array(np.bincount(owner, minlength=k).astype(np.int64)),
                _signed(node), _signed(proof), pa.nulls(k, pa.int32()), pa.nulls(k, pa.binary())], names)
        none = pa.nulls(PARTS, pa.int64())
        yield pa.RecordBatch.from_arrays([
            none, none, none, none, pa.array(np.arange(PARTS, dtype=np.int32)),
            pa.array([x.tobytes() for x in np.split(counts, PARTS)])], names)

    return run


def _add(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    total = np.zeros(BUCKETS // PARTS, np.int64)
    for x in rows.column("counts"):
        total += np.frombuffer(x.as_buffer(), np.int32)
    return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "counts": pa.array([total.tobytes()])})


def prefix_lengths(cost: np.ndarray, size: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Length of each text's prefix and the number of shared shingles that it asks for.

    ``cost`` estimates, per shingle in global order, how many other texts hold it: entries
    that a longer prefix reads. Texts that are not alike may still share a shingle by
    chance, and few of them share several; that part of the price falls with the level.
    """
    total = np.concatenate([[0.0], np.cumsum(cost)])
    overlap = -(-percent * size // 100)
    best, level = np.full(len(size), np.inf), np.ones(len(size), np.int64)
    for k in LEVELS:
        length = np.minimum(size - overlap + k, size)
        price = total[first + length] - total[first] + CHANCE * length / k**2
        price[k > np.maximum(overlap, 1)] = np.inf
        level[price < best] = k
        best = np.minimum(best, price)
    return np.minimum(size - overlap + level, size), level


def _prefixes(counts, width: int, percent: int):
    """The prefix of each distinct set: shingle, node, and packed size, place and level."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = np.frombuffer(counts.value, np.int64)
        usual = often.mean() + 3 * np.sqrt(often.mean())
        for rows in slices(batches):
            grams, owner = shingle_sets(read_words(rows.column("text"), lower=True), width)
            node, _ = fingerprints(grams, owner, rows.num_rows)
            once = np.zeros(rows.num_rows, bool)
            once[np.unique(node, return_index=True)[1]] = True
            grams, owner = grams[once[owner]], owner[once[owner]]
            held = often[(grams >> _SHIFT).astype(np.int64)]
            rank = np.where(held > usual, held, 0)  # unusual counts last; the hash orders the rest
            order = np.lexsort((grams, rank, owner))
            grams, rank = grams[order], rank[order]
            cut = np.searchsorted(owner, np.arange(rows.num_rows + 1))
            size = np.diff(cut)
            length, level = prefix_lengths(rank.astype(float), size, cut[:-1], percent)
            place = np.arange(len(grams)) - cut[owner]
            keep = place < length[owner]
            text = owner[keep]
            packed = (size[text] << 34) | (place[keep] << 4) | level[text]
            yield pa.RecordBatch.from_arrays(
                [_signed(grams[keep]), _signed(node[text]), pa.array(packed)], ["gram", "node", "packed"])

    return run


def _whole_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            grams, owner = shingle_sets(read_words(rows.column("text"), lower=True), width)
            cut = np.searchsorted(owner, np.arange(rows.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()), pa.ListArray.from_arrays(pa.array(cut), _signed(grams))],
                ["id", "grams"])

    return run


def _shared(prefixes: DataFrame, classes: DataFrame) -> DataFrame:
    """The prefix shingles that several sets hold: gram, id, size, place and level."""
    posts = prefixes.repartition("gram").dropDuplicates(["gram", "node"])
    common = posts.groupBy("gram").count().where("count > 1").select("gram")
    return posts.join(common, "gram").join(classes.select("node", "id"), "node").select(
        "gram", "id", F.shiftright("packed", 34).alias("size"),
        F.shiftright("packed", 4).bitwiseAND((1 << 30) - 1).alias("place"),
        F.col("packed").bitwiseAND(15).alias("level"))


def _alike(a: str, b: str, percent: int) -> Column:
    """Whether sets of these sizes can link at all."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _centres(posts: DataFrame, percent: int) -> DataFrame:
    """One pair per document: itself and the likeliest centre of its group.

    The centre of a shingle is the document that has it earliest, as that one has the
    fewest rare shingles of its own. A document takes the centre that it meets most often,
    if they share a good part of the prefix.
    """
    centre = posts.groupBy("gram").agg(F.min(F.struct("place", "id", "size")).alias("centre"))
    met = posts.join(centre, "gram").where(
        (F.col("id") != F.col("centre.id")) & _alike("size", "centre.size", percent))
    often = met.groupBy("id", "size", F.col("centre.id").alias("b")).count().where(
        F.col("count") * 400 >= F.col("size") * (100 - percent))
    return often.groupBy(F.col("id").alias("a")).agg(
        F.max(F.struct("count", "b"))["b"].alias("b"))


def _candidates(posts: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs from different components that share as many prefix shingles as they must."""
    posts = posts.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    between = posts.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low < high").select("gram")
    posts = posts.join(between, "gram")
    a, b = (posts.select("gram", *(F.col(c).alias(f"{c}_{s}") for c in posts.columns if c != "gram")) for s in "ab")
    level = F.least("level_a", "level_b")
    # of the first L shared shingles none can stand later than this in a pair that links
    overlap = F.ceil((F.col("size_a") + F.col("size_b")) * percent / (100 + percent) - 1e-9)
    pairs = a.join(b, "gram").where(
        (F.col("id_a") < F.col("id_b")) & (F.col("component_a") != F.col("component_b"))
        & _alike("size_a", "size_b", percent)
        & (F.col("place_a") < F.col("size_a") - overlap + level)
        & (F.col("place_b") < F.col("size_b") - overlap + level))
    return pairs.groupBy(F.col("id_a").alias("a"), F.col("id_b").alias("b")).agg(
        F.count(F.lit(1)).alias("shared"), F.first(level).alias("level")).where("shared >= level").select("a", "b")


def _links(texts: DataFrame, pairs: DataFrame, width: int, percent: int, path: str) -> DataFrame:
    """The pairs whose whole sets are similar enough, kept under ``path``."""
    spark = texts.sparkSession
    pairs.write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    concerned = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = texts.join(maybe_broadcast(concerned), "doc_id", "left_semi").mapInArrow(
        _whole_sets(width), "id bigint, grams array<bigint>")
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("grams").alias("of_a")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("grams").alias("of_b")), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    both.select("a", "b", shared.alias("shared"), (F.size("of_a") + F.size("of_b")).alias("sizes")).where(
        F.col("shared") * 100 >= (F.col("sizes") - F.col("shared")) * percent
    ).select("a", "b").write.parquet(f"{path}/links")
    return spark.read.parquet(f"{path}/links")


def near_duplicates(docs: DataFrame, width: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Per document: the size of its set and its component, named by the smallest doc_id.

    Documents are first linked to the centre of their group. Only pairs from different
    components are left to find then, so a large group is never expanded into its pairs.
    """
    spark = docs.sparkSession
    base = new_work_dir(spark, "near-duplicates")
    texts = docs.select("doc_id", "text")
    texts.mapInArrow(
        _describe(width), "doc_id bigint, n bigint, node bigint, proof bigint, part int, counts binary",
    ).write.parquet(f"{base}/sets")
    told = spark.read.parquet(f"{base}/sets")
    parts = told.where("part is not null").groupBy("part").applyInArrow(_add, "part int, counts binary").collect()
    counts = spark.sparkContext.broadcast(b"".join(bytes(r["counts"]) for r in sorted(parts, key=lambda r: r["part"])))

    members = told.where("part is null").select("doc_id", "n", "node", "proof")
    classes = members.where("n > 0").groupBy("node", "proof").agg(F.min("doc_id").alias("id"))
    prefixes = texts.mapInArrow(_prefixes(counts, width, percent), "gram bigint, node bigint, packed bigint")
    _shared(prefixes, classes).write.parquet(f"{base}/shared")
    posts = spark.read.parquet(f"{base}/shared")

    links = _links(texts, _centres(posts, percent), width, percent, f"{base}/centres")
    rest = _candidates(posts, smallest_reachable(links), percent)
    links = links.union(_links(texts, rest, width, percent, f"{base}/rest"))
    return (
        members.join(classes, ["node", "proof"], "left").join(smallest_reachable(links), "id", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "id", "doc_id").alias("component_id"))
    )


def one_of_each(docs: DataFrame, width: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One document of each component, the one with the smallest doc_id; columns stay.

    Rows are told apart by doc_id and text together. Of rows equal in both, one stays, and
    a document without an id is kept only if its whole component has none. Texts without
    words link with nothing and stay.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        # every row has an id of its own, which is shorter than a key and sorts well
        spare = near_duplicates(docs, width, percent).where("component_id <> doc_id").select("doc_id").distinct()
        return docs.join(spare, "doc_id", "left_anti").select(*docs.columns)
    key = row_key(docs)
    told = near_duplicates(docs.select(key.alias("doc_id"), "text"), width, percent).select(
        F.col("doc_id").alias("key"), "component_id")
    ids = docs.select(key.alias("key"), F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", key.alias("key")).alias("id"))
    rows = told.groupBy("key").agg(F.first("component_id").alias("component_id")).join(
        ids.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.first("id").alias("id")), "key")
    best = rows.groupBy("component_id").agg(F.min(F.struct("id", "n")).alias("best")).select(
        F.col("best.id.key").alias("key"), F.col("best.n").alias("n"))
    path = new_work_dir(docs.sparkSession, "kept-documents")
    best.write.parquet(path)
    best = docs.sparkSession.read.parquet(path)

    def those(kept: DataFrame) -> DataFrame:
        return docs.join(kept.select("key").alias("kept"), key == F.col("kept.key"), "left_semi")

    return those(best.where("n = 1")).unionByName(those(best.where("n > 1")).dropDuplicates(["doc_id", "text"]))
