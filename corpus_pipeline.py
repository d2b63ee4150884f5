"""From raw documents to packed training sequences.

``run(spark, tables_dir)`` applies ``STAGES`` in order to the documents table. Each stage is a
function of (spark, docs, tables_dir) whose result is written as Parquet and read again as the
next one's documents. All but the last keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import benchmark_leaks, line_quality, near_duplicates, online_packing, secret_scan
from starload.llm.jobs import documents, tokenizer
from starload.session import new_work_dir


def _recounted(docs: DataFrame) -> DataFrame:
    """``n_chars`` of the texts as they are now."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def clean_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts failing lines and drops documents that are too short, repetitive or mostly cut."""
    return _recounted(line_quality.clean_documents(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return benchmark_leaks.without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces secrets by a mark; no document goes."""
    return _recounted(secret_scan.masked(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the remaining texts as token ids."""
    return online_packing.pack(docs, tokenizer())


STAGES = [
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``tables_dir``; each stage's result stays
    under the shared checkpoint folder, so a failed run can be looked into."""
    base = new_work_dir(spark, "corpus")
    docs = documents(spark, tables_dir)
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{base}/{k}")
        docs = spark.read.parquet(f"{base}/{k}")
    return docs
