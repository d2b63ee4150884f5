"""Connected components of a link table, without bringing links to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.session import new_work_dir


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id reachable from it.

    Each round gives an id the smallest label among its neighbours, then the label of that
    label, so long chains shorten quickly. Rounds are written to the shared checkpoint
    folder: a lost executor costs no earlier round.
    """
    spark = links.sparkSession
    base = new_work_dir(spark, "components")
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    both.write.parquet(f"{base}/links")
    both = spark.read.parquet(f"{base}/links")
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    step = 0
    while True:
        labels.write.parquet(f"{base}/{step}")
        labels = spark.read.parquet(f"{base}/{step}")
        near = both.join(labels, F.col("b") == F.col("id")).groupBy(F.col("a").alias("id")).agg(
            F.min("component").alias("near"))
        lower = labels.join(near, "id").select("id", F.least("component", "near").alias("component"), (F.col("near") < F.col("component")).alias("moved"))
        if step and lower.where("moved").isEmpty():
            return labels
        jump = labels.select(F.col("id").alias("component"), F.col("component").alias("next"))
        labels = lower.join(jump, "component", "left").select("id", F.least("component", "next").alias("component"))
        step += 1
