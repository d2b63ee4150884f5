"""Merges dimension members that are spellings of one code, such as 'adyen' and 'ADYEN'.

Codes are one when they are equal without outer spaces and in capitals. The merge is a batch
of its own: it holds the dimensions with one member per code, the facts with the keys of the
members kept, and the record of every member before it. All of that becomes visible with one
commit. From then on loads look codes up by spelling, and never give out a replaced key.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.model import CODE_DIMENSIONS, FACTS
from starload.operators.dimensions import existing_members
from starload.operators.joins import maybe_broadcast
from starload.plans.warehouse import TABLES, Warehouse

TABLE = "merged_codes"
MEMBER = ["dimension", "key"]


def spelling(code: Column) -> Column:
    """What the variants of a code have in common; only a-z are read as capitals."""
    return F.translate(F.btrim(code, F.lit(" ")), string.ascii_lowercase, string.ascii_uppercase)


def _known_codes(wh: Warehouse) -> DataFrame:
    codes = [(d.member, c, k) for d in CODE_DIMENSIONS for k, c in enumerate(d.reserved, 1)]
    known = wh.spark.createDataFrame(codes, "dimension string, known_code string, known_key long")
    return F.broadcast(known.withColumn("spelling", spelling(F.col("known_code"))))


def one_per_spelling(wh: Warehouse, candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Candidate members with one code per spelling, without those that a member spells."""
    held = existing.where(F.col("code").isNotNull()).select("dimension", spelling(F.col("code")).alias("spelling"))
    codes = candidates.where(F.col("code").isNotNull()).groupBy(
        "dimension", spelling(F.col("code")).alias("spelling")).agg(F.min("code").alias("code"))
    codes = codes.join(held, ["dimension", "spelling"], "left_anti").join(
        _known_codes(wh), ["dimension", "spelling"], "left")
    return candidates.where(F.col("code").isNull()).unionByName(codes.select(
        "dimension", F.coalesce("known_code", "code").alias("code"), F.lit(None).cast("date").alias("fecha")))


def replaced_keys(wh: Warehouse) -> DataFrame:
    """(dimension, key, kept_key) of the members that merges have removed."""
    return wh.read(TABLE).where(F.col("key") != F.col("kept_key")).select(*MEMBER, "kept_key")


def _fact_rows(wh: Warehouse) -> DataFrame:
    """Fact rows per dimension and key. Each fact is read once and counted per combination of
    its keys, of which there are few."""
    out = None
    for fact in FACTS:
        counts = wh.read(fact.table).groupBy(*fact.code_keys).agg(F.count(F.lit(1)).alias("n"))
        part = counts.select("n", F.inline(F.array(*[
            F.struct(F.lit(d.member).alias("dimension"), F.col(c).alias("key")) for c, d in fact.code_keys.items()])))
        out = part if out is None else out.unionByName(part)
    return out.groupBy(*MEMBER).agg(F.sum("n").alias("fact_rows"))


def members_to_merge(wh: Warehouse) -> DataFrame:
    """Every member with the code and key that it is to have, and its fact rows."""
    members = existing_members({d.member: wh.read(d.table) for d in CODE_DIMENSIONS}).where(F.col("code").isNotNull())
    members = members.drop("fecha").withColumn("spelling", spelling(F.col("code"))).join(
        _known_codes(wh), ["dimension", "spelling"], "left")
    variants = Window.partitionBy("dimension", "spelling")
    members = members.withColumn("kept_code", F.coalesce("known_code", F.min("code").over(variants)))
    own_key = F.min(F.when(F.col("code") == F.col("kept_code"), F.col("key"))).over(variants)
    return members.withColumn("kept_key", F.coalesce(own_key, F.col("known_key"))).join(
        _fact_rows(wh), MEMBER, "left").select(
        *MEMBER, "code", "kept_code", "kept_key", F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"))


def _with_kept_keys(rows: DataFrame, keys: dict[str, str], replaced: DataFrame) -> DataFrame:
    """Fact rows with replaced keys exchanged; the mapping is as small as the dimensions."""
    for c, dimension in keys.items():
        kept = replaced.where(F.col("dimension") == dimension).select(F.col("key").alias("_key"), "kept_key")
        rows = rows.join(maybe_broadcast(kept), F.col(c) == F.col("_key"), "left").withColumn(
            c, F.coalesce("kept_key", c)).drop("_key", "kept_key")
    return rows


def merge_variants(wh: Warehouse) -> DataFrame:
    """Merge the variants among all members: dimension, code, kept_code and fact_rows of each
    member as it was before. With nothing to merge a warehouse merged before is not touched."""
    from starload.plans.star import _commit

    batch_id, attempt = (wh.last_batch() or 0) + 1, wh.new_attempt()
    wh.write(TABLE, members_to_merge(wh), batch_id, attempt)
    report = wh.stored(TABLE).where((F.col("batch_id") == batch_id) & (F.col("attempt") == attempt))
    result = report.select("dimension", "code", "kept_code", "fact_rows")
    replaced = report.where(F.col("key") != F.col("kept_key"))
    if replaced.isEmpty() and not wh.read(TABLE).isEmpty():
        return result

    reset, audit = ["payments_cube"], []  # the cube is made anew, under the codes kept
    for dim in CODE_DIMENSIONS:
        own = report.where(F.col("dimension") == dim.member)
        kept = own.select(F.col("kept_key").alias(dim.key), F.col("kept_code").alias(dim.value)).distinct()
        wh.write(dim.table, kept, batch_id, attempt)
        reset.append(dim.table)
        audit.append({"kind": "table", "name": dim.table, "row_count": kept.count() - own.count()})
    for fact in FACTS:
        dimensions = {c: d.member for c, d in fact.code_keys.items()}
        if replaced.where(F.col("dimension").isin(*dimensions.values())).isEmpty():
            continue
        rows = _with_kept_keys(wh.read(fact.table).select(*TABLES[fact.table].fieldNames()), dimensions, replaced)
        wh.write(fact.table, rows, batch_id, attempt)
        reset.append(fact.table)
    wh.reset(reset, batch_id, attempt)
    files = wh.spark.createDataFrame([], "kind string, feed string, name string")
    _commit(wh, batch_id, attempt, audit, files)
    return result
