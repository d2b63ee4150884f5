"""Benchmark passages in training documents, found through a positional inverted index.

Benchmark items are cut into windows of ``WIDTH`` words; a shorter item is one window. A
count of the corpus ranks each window's terms, and only the rarest ones' posting lists are
read: most words of a document never leave the scan. A posting holds the document, the
position and the terms around it, so the lists of the window's other terms are intersected
at their offsets right there, without a second shuffle. The result has exact phrases, and
proximity matches: places where most terms of a window stand close together.

A null or empty text has no words and no matches, and so has an empty benchmark. Rows that
share a doc_id are one document: its matches are those of all of them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.columns import let, row_key
from starload.operators.joins import maybe_broadcast
from starload.session import new_work_dir

WIDTH = 10
# Words that a proximity match may have between, before or after the terms
SLACK = 3
NEAR_SHARE = 0.8

# What stands between terms: ASCII characters but letters and digits
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _terms(text: Column) -> Column:
    """Terms as written; index keys are folded with ``lower``, phrases only from A-Z."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN), "")


def _folded(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def benchmark_windows(benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """Each distinct window once: its text, its terms and the items that hold it."""
    items = benchmark.select("item_id", _terms(_folded(F.col("text"))).alias("terms")).where(F.size("terms") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("terms") - (width - 1), F.lit(1)))
    return (
        items.select("item_id", "terms", F.explode(starts).alias("start"))
        .select("item_id", F.slice("terms", F.col("start"), width).alias("terms"))
        .groupBy(F.array_join("terms", " ").alias("phrase"))
        .agg(F.first("terms").alias("terms"), F.collect_set(F.col("item_id").cast("string")).alias("items"))
    )


def rarest_terms(docs: DataFrame, windows: DataFrame, near: bool = True) -> DataFrame:
    """``windows`` with the terms to look them up by, one row per term and offset.

    An exact match holds every term, so the one that the corpus holds least often finds it.
    A proximity match may lack some terms: one more than that are looked up, at each of
    their offsets. Terms that the corpus lacks count among them and need no look-up.
    """
    vocabulary = windows.select(F.explode("terms").alias("term")).select(F.lower("term").alias("term")).distinct()
    words = docs.select(F.explode(_terms(F.col("text"))).alias("word")).select(F.lower("word").alias("term"))
    counts = words.join(maybe_broadcast(vocabulary), "term").groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    placed = windows.select("phrase", F.posexplode("terms").alias("offset", "word")).select(
        "phrase", "offset", F.lower("word").alias("term"))
    ranked = (
        placed.join(counts, "term", "left").groupBy("phrase", "term")
        .agg(F.coalesce(F.max("n"), F.lit(0)).alias("n"), F.sort_array(F.collect_list("offset")).alias("offsets"))
        .groupBy("phrase").agg(F.sort_array(F.collect_list(F.struct("n", "offsets", "term"))).alias("ranked"))
    )
    missing = F.size("ranked") - F.ceil(NEAR_SHARE * F.size("ranked")).cast("int") if near else F.lit(0)
    chosen = ranked.select(
        "phrase", F.transform("ranked", lambda r: r["term"]).alias("keys"),
        F.explode(F.slice("ranked", 1, missing + 1)).alias("rare")).where("rare.n > 0")
    offsets = F.col("rare.offsets") if near else F.slice("rare.offsets", 1, 1)
    return windows.join(chosen, "phrase").select(
        "phrase", "terms", "items", "keys", "rare.term", F.explode(offsets).alias("offset"))


def postings(docs: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """The index entries of the given terms: document, position, and the words up to
    ``reach`` places before and after; ``at`` is the term's place among those."""
    words = docs.select("doc_id", _terms(F.col("text")).alias("words"))
    entries = words.select("doc_id", "words", F.posexplode("words").alias("position", "word")).withColumn(
        "term", F.lower("word"))
    begin = F.greatest(F.col("position") - reach, F.lit(0))
    return entries.join(maybe_broadcast(terms), "term").select(
        "doc_id", "term", "position", (F.col("position") - begin).alias("at"),
        F.slice("words", begin + 1, F.col("position") - begin + reach + 1).alias("around"))


def matches(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH, near: bool = True) -> DataFrame:
    """Exact and, with ``near``, proximity matches: doc_id, start, length, items, exact."""
    spark = docs.sparkSession
    path = new_work_dir(spark, "benchmark-windows")
    rarest_terms(docs, benchmark_windows(benchmark, width), near).write.parquet(path)
    windows = spark.read.parquet(path)
    index = postings(docs, windows.select("term").distinct(), width - 1 + SLACK)
    if near:
        index = index.withColumn("lowered", F.split(F.lower(F.array_join("around", " ")), " "))
    size, first = F.size("terms"), F.col("at") - F.col("offset")
    there = F.when(first >= 0, F.slice("around", F.greatest(first, F.lit(0)) + 1, size))
    exact = F.coalesce(_folded(F.array_join(there, " ")) == F.col("phrase"), F.lit(False))
    found = index.join(maybe_broadcast(windows), "term")
    if near:
        nearby = F.slice("lowered", F.greatest(first - SLACK, F.lit(0)) + 1, size + 2 * SLACK)
        found = found.where(F.size(F.array_intersect(nearby, F.col("keys"))) >= NEAR_SHARE * F.size("keys"))
    else:
        found = found.where(exact)
    found = found.select("doc_id", (F.col("position") - F.col("offset")).alias("start"), size.alias("length"),
                         "items", exact.alias("exact"))
    return found.distinct() if near else found  # several terms may find one place


def _covered(spans: Column) -> Column:
    """Words in the union of (start, length) spans."""
    return F.aggregate(
        F.sort_array(spans), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: let(s["start"] + s["length"], lambda end: F.struct(
            (a["n"] + F.greatest(end - F.greatest(s["start"], a["end"]), F.lit(0))).alias("n"),
            F.greatest(end, a["end"]).alias("end"))),
        lambda a: a["n"])


def leak_report(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and the items concerned."""
    exact = F.col("exact")
    hits = matches(docs, benchmark, width).groupBy(F.col("doc_id").alias("hit_id")).agg(
        F.collect_set(F.when(exact, F.struct("start", "length"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(exact, F.col("items")))))).alias("items"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("near_items"),
    ).select("hit_id", _covered(F.col("spans")).alias("n_hit"), "items", F.size("near_items").alias("n_near_items"))
    words = docs.select("doc_id", F.size(_terms(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return words.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        (n_hit > 0).alias("contaminated"),
        F.coalesce("n_near_items", F.lit(0)).cast("long").alias("n_near_items"),
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """The documents that hold no window of the benchmark; columns stay. Each row is judged by
    its own text, whether or not it has a doc_id of its own."""
    key = row_key(docs)
    leaks = matches(docs.select(key.alias("doc_id"), "text"), benchmark, width, near=False).select("doc_id").distinct()
    return docs.join(leaks.alias("leak"), key == F.col("leak.doc_id"), "left_anti")
