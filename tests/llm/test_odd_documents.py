"""Documents that share an id, have none, or come with odd columns; and empty tables."""

import pytest
from pyspark.sql import functions as F

from starload.llm import benchmark_leaks, near_duplicates, repeated_passages, secret_scan, toxic_spans

PASSAGE = " ".join(f"passage{i}" for i in range(25))
OTHER = " ".join(f"other{i}" for i in range(30))
SCHEMA = "doc_id long, text string, hit_id string, key int, kept int"


@pytest.fixture(scope="module")
def rows(spark):
    texts = [
        (1, f"a {PASSAGE}"), (1, f"b c d {PASSAGE} e"), (1, f"a {PASSAGE}"), (None, OTHER), (None, f"{OTHER} more"),
        (None, OTHER), (2, f"new {PASSAGE}"), (3, None), (None, None), (4, ""), (5, f"{OTHER} end"), (6, "free of leaks")]
    return spark.createDataFrame([(*r, "x", 1, 1) for r in texts], SCHEMA).repartition(4)


def plain_repeats(texts):
    """Words that stay, for (id, text) pairs without equal ones, in order of id and start."""
    places = {}
    for d, (i, text) in enumerate(texts):
        words = (text or "").split()
        for s in range(len(words) - 19):
            places.setdefault(tuple(words[s : s + 20]), []).append((i is not None, i or 0, s, d))
    gone = {(d, j) for found in places.values() for *_, s, d in sorted(found)[1:] for j in range(s, s + 20)}
    return [[w for j, w in enumerate((t or "").split()) if (d, j) not in gone] for d, (_, t) in enumerate(texts)]


def test_repeated_passages_tell_rows_with_one_id_apart(rows):
    got = {(r.doc_id, r.text) for r in repeated_passages.without_repeats(rows).collect()}
    texts = sorted({(r.doc_id, r.text) for r in rows.collect()}, key=str)
    want = plain_repeats(texts)
    # (None, OTHER) and its longer version start alike at the same place: a hash orders them
    assert {(i, t) for i, t in got if i is not None} == {(i, " ".join(w)) for (i, _), w in zip(texts, want) if i is not None}
    assert sorted(len(t.split()) for i, t in got if i is None) in ([0, 0, 31], [0, 1, 30])
    assert repeated_passages.without_repeats(rows).count() == rows.count()


def test_hot_passages_are_removed_across_slices(spark):
    texts = [(i, f"start{i} {PASSAGE} end{i}") for i in range(400)]
    got = {r.doc_id: r.text for r in repeated_passages.without_repeats(
        spark.createDataFrame(texts, "doc_id long, text string").repartition(9)).collect()}
    assert got == {i: " ".join(w) for (i, _), w in zip(texts, plain_repeats(texts))}


def test_index_grows_with_the_text():
    sizes = [repeated_passages.part_bits(n, 10) * repeated_passages.PARTS for n in (0, 10**9, 5 * 10**9, 10**15)]
    assert sizes[0] == repeated_passages.LEAST_BITS and sizes[3] == repeated_passages.MOST_BITS
    for n, bits in zip((10**9, 5 * 10**9), sizes[1:]):
        held = 1 - 2.718281828 ** (-repeated_passages.PROBES * (n / 60) / bits)
        assert held**repeated_passages.PROBES < 0.05


def test_one_document_of_each_group_stays(rows):
    kept = near_duplicates.one_of_each(rows)
    assert kept.columns == rows.columns
    assert sorted((r.doc_id or 0, (r.text or "")[:5]) for r in kept.collect()) == [
        (0, ""), (1, "a pas"), (3, ""), (4, ""), (5, "other"), (6, "free ")]


def test_rows_without_an_id_are_judged_by_themselves(spark, rows):
    items = spark.createDataFrame([(1, OTHER + " more")], "item_id long, text string")
    clean = benchmark_leaks.without_leaks(rows, items)
    assert clean.columns == rows.columns
    assert sorted(r.doc_id or 0 for r in clean.collect()) == [0, 1, 1, 1, 2, 3, 4, 6]


def test_nothing_is_toxic_without_labels(rows, spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scores = toxic_spans.score(rows, toxic_spans.fit(rows, labels)).collect()
    assert len(scores) == rows.count() and max(r.score for r in scores) < 0.01 and not any(r.spans for r in scores)


def test_empty_tables(spark, rows):
    none = rows.limit(0)
    items = spark.createDataFrame([(1, OTHER)], "item_id long, text string")
    for df in (repeated_passages.without_repeats(none), near_duplicates.near_duplicates(none), near_duplicates.one_of_each(none),
               benchmark_leaks.without_leaks(none, items), benchmark_leaks.leak_report(none, items)):
        assert df.count() == 0
    assert benchmark_leaks.without_leaks(rows, items.where(F.lit(False))).count() == rows.count()


def test_masking_leaves_numbers_and_checksums(spark):
    # credentials made up for the test
    texts = {
        "order 1234567890123456 is late": "order 1234567890123456 is late",
        f"fixed in {'0a1b2c3d' * 5}": f"fixed in {'0a1b2c3d' * 5}",
        "key ae93e105146691ae697923a2, token=abcdefgh12345678": f"key {secret_scan.MASK}, {secret_scan.MASK}",
    }
    docs = spark.createDataFrame([(None, t, "x") for t in texts], "doc_id long, text string, spans string")
    got = secret_scan.masked(docs)
    assert got.columns == docs.columns and {r.text for r in got.collect()} == set(texts.values())
