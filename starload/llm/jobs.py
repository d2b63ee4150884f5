"""Corpus jobs of ``(spark, tables_dir)`` over a folder of document tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import (
    benchmark_leaks as leaks,
    edited_counts,
    fill_in_middle,
    hard_negatives,
    id_matrices as matrices,
    license_scan,
    line_quality as lines,
    near_duplicates as duplicates,
    online_packing,
    personal_data,
    repeated_passages as passages,
    secret_scan,
    toxic_spans,
)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-first quality counts and verdict of every document."""
    return lines.line_quality_report(documents(spark, tables_dir))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document. A fifth of the documents, by a checksum of their
    id, is held out: their labels are never read."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out).select("doc_id", "toxic")
    model = toxic_spans.fit(docs, labels)
    return toxic_spans.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "toxic_words", "spans")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences: one row per piece."""
    return online_packing.packed_pieces(documents(spark, tables_dir), tokenizer())


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases, labels and coverage of every document."""
    return license_scan.scan_licenses(documents(spark, tables_dir))


def id_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens as packed id matrices."""
    return matrices.id_matrices(documents(spark, tables_dir), tokenizer())


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    report = leaks.leak_report(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return report.select("doc_id", "n_words", "n_hit", "n_items",
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "n_near_items")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.secret_report(documents(spark, tables_dir)).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document, by shingles of four words and a
    similarity of 85 percent."""
    return duplicates.near_duplicates(documents(spark, tables_dir), width=4, percent=85)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier place holds."""
    return passages.without_repeats(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def edited_token_counts(docs: DataFrame) -> DataFrame:
    """Token counts of documents before and after their ``edits``."""
    return edited_counts.count_edited(docs, tokenizer())


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth vector."""
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def personal_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document; the tagger learns from the spans found by pattern."""
    docs = documents(spark, tables_dir)
    found = personal_data.find_personal_data(docs, personal_data.fit(docs))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, personal_data.KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def infilled_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, as checksums."""
    return fill_in_middle.digests(fill_in_middle.fill_in_middle(documents(spark, tables_dir)))
