"""Surrogate keys: dense, repeatable numbering at scale and new dimension members.

``dense_keys`` numbers rows base+1 .. base+n in the order of the given columns
without a single-partition window. Rows are range-partitioned on the order
columns (plus a tie-breaker that only separates identical rows, so a group of
copies never lands in one task), sorted within each partition and given a local
index; the partition sizes, one row per partition, turn into offsets. The
partitioned, indexed rows are written once to the shared checkpoint folder so
sizes and indexes come from the same materialisation. Keys depend only on row content, never on the input
partitioning; identical rows are interchangeable.

Where the order starts with an integer that can be read by itself, ranges of it are counted
first: their offsets are then known beforehand, and the rows are numbered as they are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions import literal_key

_HASHES = ("_dk_h1", "_dk_h2")
_TIE = "_dk_tie"
_PART = "_dk_part"
_LOCAL = "_dk_local"
_OFFSET = "_dk_offset"


def _content_hashes(cols: Sequence[str]) -> dict[str, Column]:
    # Spark's hashes skip nulls: the flags tell (5, null) from (null, 5)
    content = ", ".join([*(f"`{c}`" for c in cols), *(f"isnull(`{c}`)" for c in cols)])
    return dict(zip(_HASHES, (F.expr(f"xxhash64({content})"), F.expr(f"hash({content})"))))


def _in_key_order(df: DataFrame, cols: list[str], n: int, by_value: bool, all_kept: bool = True) -> DataFrame:
    """The rows in ``n`` ranges of the order in which ``dense_keys`` numbers them, each sorted."""
    hashes = {} if by_value else _content_hashes(cols)
    by = cols if by_value else cols[:1]
    order = [*by, *hashes, _TIE]
    rows = df.withColumn(_TIE, F.monotonically_increasing_id())
    if n == 1:
        return rows.withColumns(hashes).repartition(1).sortWithinPartitions(*order)
    if all_kept:
        # all columns move anyway: the hashes are worked out again rather than moved with them
        rows = rows.repartitionByRange(n, *by, *hashes.values(), _TIE).withColumns(hashes)
    else:
        rows = rows.withColumns(hashes).repartitionByRange(n, *order)
    return rows.sortWithinPartitions(*order)


# Ranges of equal width that are counted per partition, to put partitions of similar size together
CELLS = 8


def _counted_ranges(ids: DataFrame, c: str, n: int) -> tuple[Column, list[int]] | None:
    """``n`` ranges of the integer column ``c``, in order and with similar numbers of rows: the range
    that a row is in, and the number of rows before each. None when a few values, or values far
    apart from the others, hold so many rows that one range would have twice its share."""
    cells = CELLS * n
    low, high = ids.agg(F.percentile_approx(c, [0.001, 0.999])).first()[0] or (0, 0)
    # values beyond the two ends fall into cells of their own, the first also taking nulls
    cell = F.expr(f"coalesce(width_bucket(`{c}`, {float(low)}D, {float(high)}D, {cells}), 0)")
    counts = dict(ids.groupBy(cell).count().collect())
    total = sum(counts.values())
    range_of, sizes, seen = [], [0] * n, 0
    for i in range(cells + 2):
        range_of.append(min(seen * n // max(total, 1), n - 1))
        sizes[range_of[-1]] += counts.get(i, 0)
        seen += counts.get(i, 0)
    if max(sizes) * n > 2 * total:
        return None
    before = [sum(sizes[:i]) for i in range(n)]
    return F.element_at(F.expr(f"array({', '.join(map(str, range_of))})"), (cell + 1).cast("int")), before


def dense_keys(
    df: DataFrame,
    order_cols: Sequence[str],
    key_col: str,
    base: int = 0,
    partitions: int | None = None,
    by_value: bool = False,
    scratch: str | None = None,
    keep: Sequence[str] | None = None,
    ids: DataFrame | None = None,
) -> DataFrame:
    """``df`` with ``key_col`` numbering its rows densely from ``base + 1``.

    Rows are numbered in order of the first order column, then of two content
    hashes of all order columns, so equal rows are adjacent and the order is a
    function of content alone; a tie-breaker only separates identical rows. With
    ``by_value`` they are numbered in order of all the columns' values instead.
    ``scratch`` names the new folder for the indexed rows, which the result reads: a
    caller that names it may remove it once the result is written. With one partition there is
    no such folder, and all rows are sorted in one task. ``keep`` names the columns
    that the result needs besides the key, all by default: no others are moved or written.

    ``ids`` holds the first order column, an integer, of the same rows and nothing else. With
    it rows need not be sampled nor kept in ``scratch``, unless a few values hold most of them.
    """
    from starload.session import STORED, new_work_dir

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if n == 1:
        # rows of the only partition have the ids 0, 1, 2, ...: nothing to add up or to keep
        rows = _in_key_order(df, list(order_cols), n, by_value, keep is None)
        return rows.withColumn("_dk_id", F.monotonically_increasing_id()).select(
            *(df.columns if keep is None else keep), (F.lit(base) + F.col("_dk_id") + F.lit(1)).alias(key_col))
    pid = F.spark_partition_id().cast("long")
    ranges = None if ids is None or by_value else _counted_ranges(ids.toDF(order_cols[0]), order_cols[0], n)
    if ranges is not None:
        in_range, before = ranges
        rows = df.repartitionById(n, in_range)
        rows = rows.withColumns(_content_hashes(order_cols)).sortWithinPartitions(order_cols[0], *_HASHES)
        offset = F.expr(f"array({', '.join(f'{base + b}L' for b in before)})")[F.spark_partition_id()]
        index = F.monotonically_increasing_id() - F.shiftleft(pid, 33)
        return rows.select(*(df.columns if keep is None else keep), (offset + index + 1).alias(key_col))
    local = _in_key_order(df, list(order_cols), n, by_value, keep is None).withColumn(_PART, pid).withColumn(
        _LOCAL, F.monotonically_increasing_id() - F.shiftleft(pid, 33)
    ).select(*(df.columns if keep is None else keep), _PART, _LOCAL)
    # one materialisation: sizes and local indexes come from the same rows
    path = scratch or new_work_dir(spark, "dense-keys")
    local.write.options(**STORED).parquet(path)
    local = spark.read.parquet(path)
    sizes = local.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        _PART,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFFSET),
    )
    # one row per partition of a fixed partition count: a bounded broadcast
    return (
        local.join(F.broadcast(offsets), _PART)
        .withColumn(key_col, F.lit(base) + F.col(_OFFSET) + F.col(_LOCAL) + F.lit(1))
        .drop(_PART, _LOCAL, _OFFSET)
    )


def max_key(df: DataFrame, key: str) -> int:
    """The largest key of a table, 0 when it is empty."""
    v = df.agg(F.max(key)).first()[0]
    return int(v) if v is not None else 0


def new_member_keys(
    candidates: DataFrame,
    existing: DataFrame,
    value: str,
    key: str,
    reserved: Sequence[str] = (),
) -> DataFrame:
    """(value, key) of candidate values that no existing member holds.

    A new known code takes its reserved key (its position in ``reserved``) unless
    an existing member already holds that key; every other new value is numbered
    in sort order above both the existing keys and the reserved range. Existing
    keys never change.
    """
    spark = candidates.sparkSession
    new = (
        candidates.select(value)
        .where(F.col(value).isNotNull())
        .distinct()
        .join(existing.select(value).where(F.col(value).isNotNull()), value, "left_anti")
    )
    base = max(max_key(existing, key), len(reserved))
    if reserved:
        codes = spark.createDataFrame(
            [(c, i) for i, c in enumerate(reserved, start=1)], f"{value} string, _rk long"
        )
        free = codes.join(
            existing.select(F.col(key).alias("_rk")).where(F.col("_rk").isNotNull()),
            "_rk",
            "left_anti",
        )
        new = new.join(F.broadcast(free), value, "left")
        known = new.where(F.col("_rk").isNotNull()).select(value, F.col("_rk").alias(key))
        others = new.where(F.col("_rk").isNull()).select(value)
    else:
        known = None
        others = new
    numbered = dense_keys(others, [value], key, base=base).select(value, key)
    out = numbered if known is None else known.unionByName(numbered)
    return out


# New members up to this number are ranked in one task per dimension; more are numbered like facts
FEW_MEMBERS = 100_000


def member_keys(candidates: DataFrame, existing: DataFrame,
                reserved: dict[str, tuple[str, ...]],
                scratch: str | None = None) -> DataFrame:
    """One key for every member of several dimensions, existing or new.

    ``candidates`` is (dimension, code, fecha); ``existing`` is (dimension, key, code,
    fecha). Returns (dimension, key, code, fecha, is_new) with one row per value: an existing
    value keeps its key, the smallest where it has several. Of the new ones, known
    codes take their reserved key when no existing member holds it, the rest are
    numbered per dimension in value order above the existing keys and the reserved
    range. Both inputs are read more than once. ``scratch`` is passed to ``dense_keys``.
    """
    value = ["dimension", "code", "fecha"]
    result = ["dimension", "key", "code", "fecha", "is_new"]
    floor, known = F.lit(0), F.lit(None).cast("long")
    for d, codes in reserved.items():
        if codes:
            own = F.col("dimension") == d
            floor, known = F.when(own, len(codes)).otherwise(floor), F.when(own, literal_key("code", codes)).otherwise(known)

    # one row per dimension: the highest key, and the reserved keys that are held already
    held = existing.withColumn("_floor", floor).groupBy("dimension").agg(
        F.expr("max(key) AS _high"), F.expr("collect_set(CASE WHEN key <= _floor THEN key END) AS _taken"))
    found = existing.selectExpr(*value, "key", "false AS is_new").union(
        candidates.selectExpr(*value, "CAST(NULL AS BIGINT)", "true"))
    members = found.groupBy(*value).agg(F.expr("min(key) AS key"), F.expr("min(is_new) AS is_new")).join(
        F.broadcast(held), "dimension", "left").withColumns({"_floor": floor, "_known": known}).selectExpr(
        *value, "is_new", "greatest(coalesce(_high, 0), _floor) AS _base",
        "CASE WHEN is_new AND NOT coalesce(array_contains(_taken, _known), false) THEN _known ELSE key END AS key")
    unnumbered = "(is_new AND key IS NULL)"

    if candidates.limit(FEW_MEMBERS + 1).count() <= FEW_MEMBERS:
        rank = f"row_number() OVER (PARTITION BY dimension, {unnumbered} ORDER BY code, fecha)"
        return members.withColumn("key", F.expr(f"CASE WHEN {unnumbered} THEN _base + {rank} ELSE key END")).select(*result)

    # one order over all dimensions; within each, ranks count from its first member
    ranked = dense_keys(members.where(unnumbered).drop("key"), value, "_n", by_value=True, scratch=scratch)
    firsts = ranked.groupBy("dimension").agg(F.min("_n").alias("_first"))
    numbered = ranked.join(F.broadcast(firsts), "dimension").withColumn("key", F.expr("_base + _n - _first + 1"))
    return members.where(f"NOT {unnumbered}").select(*result).unionByName(numbered.select(*result))


def assign_member_keys(candidates: DataFrame, existing: DataFrame,
                       reserved: dict[str, tuple[str, ...]],
                       scratch: str | None = None) -> DataFrame:
    """(dimension, key, code, fecha) of the new members only, as ``member_keys`` numbers them."""
    members = member_keys(candidates.checkpoint(eager=True), existing, reserved, scratch)
    return members.where("is_new").drop("is_new")
