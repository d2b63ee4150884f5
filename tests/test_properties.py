"""Properties that hold whatever the data: keys, parsing and approximations."""

import csv
import io

from pyspark.sql import functions as F

from starload import jobs
from starload.model import PAYMENTS
from starload.operators.keys import dense_keys
from starload.session import new_work_dir
from starload.sources.feeds import read_feeds


def test_dense_keys_do_not_depend_on_partitioning(spark, small):
    p, _ = read_feeds(spark, small)
    order = ["payment_id", "currency_code", "gateway_code", "payment_method", "payment_date",
             "token_customer", "is_credit", "is_debit", "amount", "file_name", "arrived_at"]
    a = dense_keys(p.repartition(3), order, "k", base=10, partitions=4)
    b = dense_keys(p.repartition(11), order, "k", base=10, partitions=7)
    ka = {tuple(r[c] for c in order): r.k for r in a.collect()}
    kb = {tuple(r[c] for c in order): r.k for r in b.collect()}
    n = p.count()
    assert sorted(r.k for r in a.collect()) == list(range(11, 11 + n))
    # identical rows are interchangeable; every other row keeps its key
    assert ka == kb


def test_dense_keys_split_a_group_of_copies(spark):
    # one value repeated many times, as a hot key would be
    df = spark.range(5000).select(F.lit("same").alias("v"))
    keyed = dense_keys(df, ["v"], "k", partitions=8)
    assert sorted(r.k for r in keyed.collect()) == list(range(1, 5001))


def _brute_force_fields(line: str) -> list[str]:
    text = line[:-1] if line.endswith("\r") else line
    return next(csv.reader(io.StringIO(text), delimiter=";", quotechar='"'))


def test_dense_fact_keys_are_dense_per_batch_order(spark, small):
    keyed = jobs.dense_fact_keys(spark, small)
    rows = keyed.collect()
    keys = sorted(r.payment_key for r in rows)
    assert keys == list(range(1, len(rows) + 1))
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r.batch_id, []).append(r.payment_key)
    prev = 0
    for b in sorted(by_batch):
        assert min(by_batch[b]) == prev + 1
        prev = max(by_batch[b])


def test_resent_files_compare_whole_bags(spark, small):
    out = jobs.resent_file_report(spark, small).collect()
    assert all(r.arrivals > 1 for r in out)


def test_dense_keys_write_only_the_columns_kept(spark):
    scratch = new_work_dir(spark, "kept-columns")
    df = spark.range(50).select("id", F.repeat(F.lit("wide"), 20).alias("text"))
    keyed = dense_keys(df, ["id", "text"], "k", scratch=scratch, keep=["id"])
    assert keyed.columns == ["id", "k"]
    assert [tuple(r) for r in keyed.orderBy("k").collect()] == [(i, i + 1) for i in range(50)]
    written = spark.read.parquet(scratch).columns
    assert "text" not in written and "_dk_h1" not in written


def test_numbering_moves_rows_without_their_hashes(spark):
    from starload.operators.keys import _in_key_order

    plan = _in_key_order(spark.range(9), ["id"], 2, False)._jdf.queryExecution().optimizedPlan().toString()
    assert "AS _dk_h1" in plan and "AS _dk_h1" not in plan[plan.index("RepartitionByExpression"):]


def test_counted_ranges_give_the_same_keys_without_a_copy(spark):
    few_ids = F.when(F.col("id") % 5 > 0, F.lit(7)).otherwise(F.col("id"))
    for a, copied in ((F.when(F.col("id") % 97 > 0, F.col("id") * 3 % 1000 - 50), False), (few_ids, True)):
        df = spark.range(5000).select(a.alias("a"), (F.col("id") % 11).cast("string").alias("b")).checkpoint()
        scratch = new_work_dir(spark, "counted")
        one, four = ([tuple(r) for r in dense_keys(df, ["a", "b"], "k", base=3, partitions=n, scratch=scratch,
                                                   ids=df.select("a")).orderBy("k").collect()] for n in (1, 4))
        assert one == four and [r[2] for r in four] == list(range(4, 5004))
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(scratch)
        assert path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path) == copied


def test_every_rule_holds_for_every_day(spark):
    from starload.operators.quality import VIOLATIONS, flag

    days = [20210228, 20210229, 20200229, 20210431, 20210430, 20211231, 20211301, 20210001, 20210100, 20210132,
            2021010, 210101010, -20210101, 0, None]
    df = spark.createDataFrame([(d, "Y", "Y") for d in days], "payment_date long, is_credit string, is_debit string")
    df = df.withColumns({c: F.lit(None).cast(t) for c, t in PAYMENTS.columns if c not in df.columns})
    wrong = {r.payment_date for r in flag(df, PAYMENTS).collect() if r[VIOLATIONS]}
    assert wrong == set(days) - {20210228, 20200229, 20210430, 20211231, None}
