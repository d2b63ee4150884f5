"""Hard negatives, personal data and fill-in-the-middle against plain versions."""

import hashlib
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload.llm import char_tagger, fill_in_middle, hard_negatives, jobs, personal_data
from starload.llm.strassen import product


# -- hard negatives -------------------------------------------------------------


@pytest.mark.parametrize("shape", [(1, 1, 1), (5, 3, 4), (40, 70, 33), (130, 64, 257), (0, 4, 3), (3, 0, 2)])
@pytest.mark.parametrize("largest", [3, 2**40])
def test_products_are_exact(shape, largest):
    rng = np.random.default_rng(1)
    m, k, n = shape
    a, b = rng.integers(-largest, largest, (m, k)), rng.integers(-9, 9, (k, n))
    assert (product(a, b, leaf=4) == a @ b).all()


def test_products_fill_up_the_shorter_side():
    assert product(np.ones((2, 3), np.int64), np.ones((5, 2), np.int64)).tolist() == [[3, 3], [3, 3]]


def plain_negatives(rows, is_anchor):
    rows = [(i, y, [math.floor(256 * x) for x in v]) for i, y, v in rows
            if i is not None and y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, y, v in (r for r in rows if is_anchor(r[0])):
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, z) for j, z, w in rows if j != i)
        for p, j, _ in [s for s in scored if s[2] == y][:5]:
            near = [(s, k) for s, k, z in scored if z != y and 30 * -p <= 100 * -s <= 90 * -p][:10]
            out += [(i, j, rank, k, -p, -s) for rank, (s, k) in enumerate(near, 1)]
    return sorted(out)


def vector_rows():
    """Vectors of ten values, so that many scores are equal, and rows that take no part."""
    rng = np.random.default_rng(3)
    rows = [(i, int(i % 3), [float(x) for x in rng.choice([0, 0.25, 0.5, -0.25], 6)]) for i in range(300)]
    rows[7] = (7, 1, None)
    rows[8] = (8, None, [1.0] * 6)
    rows[9] = (9, 0, [math.nan] + [1.0] * 5)
    rows[11] = (11, 2, [math.inf] + [1.0] * 5)
    rows[12] = (12, 0, [None] + [1.0] * 5)
    rows[13] = (13, 1, [1.0, 0.5])
    rows[14] = (14, 2, [])
    return [*rows, (None, 1, [1.0] * 6)]


VECTORS = "vec_id long, label int, embedding array<float>"


@pytest.mark.parametrize("block", [hard_negatives.BLOCK_VALUES, 12])
def test_hard_negatives(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", block)
    rows = vector_rows()
    df = spark.createDataFrame(rows, VECTORS).withColumn("rank", F.lit("taken")).repartition(7)
    got = hard_negatives.hard_negatives(df, F.col("vec_id") % 50 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = plain_negatives(rows, lambda i: i % 50 == 0)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 100


def test_hard_negatives_of_odd_tables(spark):
    is_anchor = F.col("vec_id") == 1
    none = spark.createDataFrame([], VECTORS)
    assert hard_negatives.hard_negatives(none, is_anchor).count() == 0
    # the anchor and its only positive twice; a vector too long for any score; no anchor
    rows = [(1, 0, [1.0]), (1, 0, [1.0]), (2, 0, [1.0]), (2, 0, [1.0]), (3, 1, [0.5]), (4, 1, [3e38])]
    df = spark.createDataFrame(rows, VECTORS)
    assert sorted(map(tuple, hard_negatives.hard_negatives(df, is_anchor).collect())) == [(1, 2, 1, 3, 65536, 32768)] * 2
    assert hard_negatives.hard_negatives(df, F.col("vec_id") == 9).count() == 0


# -- personal data ----------------------------------------------------------------

# numbers and addresses made up for the test; 4539578763621486 has a right check digit
SPAN_TEXTS = [
    None, "", "no data here", "é mail a.b+c@x-1.example.org, then b@c and c@d.e@f.g", "ip 10.0.0.255 not 10.0.0.256 1.2.3.4.5",
    "card 4539 5787-6362 1486 or 4539578763621487 or 4539578763621486 12", "call +1 (414) 555-1791 or +49 30 1234567.",
    "+1 2 x +123456789012345678 +1 414 555 1791)", "a" * 5000 + "@" + "b." * 3000, "0" * 6000 + ".1.1.1", "1 " * 4000,
]


def plain_spans(text):
    """Each pattern searched as it is written, then checked."""
    def digits(x):
        return re.sub(r"\D", "", x)

    def luhn(x):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(x))) % 10 == 0

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 14 <= len(digits(x)) <= 19 and luhn(digits(x))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 10 <= len(digits(x)) <= 15),
    }
    found = [(m.start(), k, m.end()) for k, (p, ok) in enumerate(patterns.values()) for m in re.finditer(p, text or "") if ok(m[0])]
    return [(list(patterns)[k], a, b) for a, k, b in sorted(found)]


def test_patterns():
    for text in SPAN_TEXTS:
        assert personal_data.base_spans(text or "") == plain_spans(text), (text or "")[:40]
    assert len(personal_data.base_spans(SPAN_TEXTS[6])) == 2


def test_tagger_gradient():
    """Each weight's gradient equals the change of the likelihood, summed over all taggings."""
    rng = np.random.default_rng(0)
    model = char_tagger.Tagger(*(rng.normal(0, 0.3, w.shape) for w in char_tagger.weights_of(char_tagger.Tagger.new(3, rng))))
    codes, tags = rng.integers(1, 128, (2, 5)).astype(np.uint8), rng.integers(0, 3, (2, 5))

    def loss():
        scores = char_tagger._scores(model, char_tagger._states(model, codes)[3]).astype(float)
        total = 0
        for b, own in enumerate(tags):
            def weight(y):
                return np.exp(sum(scores[t, b, k] for t, k in enumerate(y)) + sum(model.moves[i, j] for i, j in zip(y, y[1:])))
            total += np.log(sum(weight(y) for y in np.ndindex(*[3] * 5)) / weight(own))
        return total / 2

    for w, g in zip(char_tagger.weights_of(model), char_tagger.weights_of(char_tagger.gradient(model, codes, tags))):
        for at in np.argsort(-np.abs(g), axis=None)[:3]:
            at = np.unravel_index(at, w.shape)
            old = w[at]
            w[at] = old + 0.01
            high = loss()
            w[at] = old - 0.01
            low = loss()
            w[at] = old
            assert abs(g[at] - (high - low) / 0.02) < 1e-3


@pytest.fixture(scope="module")
def letters(spark):
    """Letters with made-up phone numbers and addresses between words."""
    rng = np.random.default_rng(5)
    rows = []
    for k in range(500):
        words = ["".join(rng.choice(list("aeinrst"), 5)) for _ in range(60)]
        a, b, c = (int(x) for x in rng.integers(100, 999, 3))
        words[10] = f"+1 ({a}) {b}-{c}0"
        words[40] = f"{words[0]}.{a}@mail{b % 9}.example.com"
        words[50] = f"{a}{b}{c}"  # a plain number
        rows.append((k, " ".join(words)))
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_tagger_finds_numbers_without_country_code(letters):
    model = personal_data.fit(letters.where("doc_id < 400"))
    held_out = letters.where("doc_id >= 400").withColumn("text", F.replace("text", F.lit("+1 "), F.lit("")))
    rows = personal_data.find_personal_data(held_out.withColumn("base", F.lit(0)), model).join(held_out, "doc_id").collect()
    want = [[(m.start(), m.end()) for m in re.finditer(r"\(\d+\) \d+-\d+", r.text)] for r in rows]
    got = [[(s.start, s.end) for s in r.spans if s not in r.base] for r in rows]
    assert len(rows) == 100 and sum(w == g for w, g in zip(want, got)) >= 90
    assert all(s in r.spans for r in rows for s in r.base) and all(len(r.base) == 1 for r in rows)


def test_personal_data_of_odd_texts(spark):
    texts = spark.createDataFrame([(k or None, t) for k, t in enumerate(SPAN_TEXTS)], "doc_id long, text string")
    model = personal_data.fit(texts.limit(0))
    got = {r.doc_id or 0: r for r in personal_data.find_personal_data(texts.union(texts.limit(1)), model).collect()}
    assert [[tuple(s) for s in got[k].spans] for k in range(len(SPAN_TEXTS))] == [plain_spans(t) for t in SPAN_TEXTS]
    assert personal_data.find_personal_data(texts.limit(0), model).count() == 0


def test_counts_of_personal_data(spark, small):
    texts = {r.doc_id: r.text for r in jobs.documents(spark, small).collect()}
    for r in jobs.personal_spans(spark, small).collect():
        spans = plain_spans(texts.pop(r.doc_id))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [[s[0] for s in spans].count(k) for k in personal_data.KINDS]
        listed = [":".join(map(str, s)) for s in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(","))
    assert not texts


def test_windows_agree_on_long_spans():
    text = "x" * 90 + " 10.11.12.13 " + "y" * 50
    pieces = [(2.0, ("ip", 91, 96)), (5.0, ("ip", 91, 102)), (1.0, ("phone", 94, 102))]
    assert personal_data.reconciled(text, pieces, []) == [("ip", 91, 102)]
    assert personal_data.reconciled(text, pieces, [("ip", 91, 102)]) == [("ip", 91, 102)]


# -- fill in the middle -------------------------------------------------------------


def plain_infill(doc_id, text):
    text = text or ""
    h = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(h[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame", [3, fill_in_middle.FRAME])
def test_fill_in_middle(spark, frame):
    texts = [None, "", "a", "é<P", "P>S<S", "has <M> in it", "😀 wörld " * 40, "long text " * 20000 if frame > 3 else "<" * 50]
    rows = [(k, texts[k % len(texts)]) for k in range(160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("form", F.lit(1))
    outputs = fill_in_middle.fill_in_middle(docs, frame=frame)
    forms = set()
    for r in outputs.collect():
        text = rows[r.doc_id][1]
        form, a, b, out = plain_infill(*rows[r.doc_id])
        parts = [fill_in_middle.unpacked(bytes(f)) for f in r.frames]
        assert (r.form, r.prefix_chars, r.middle_chars, "".join(parts)) == (form, a, b, out)
        assert r.n == len(text or "") and r.ends == np.cumsum([len(p) for p in parts]).astype(int).tolist()
        forms.add(form)
    assert forms == {"plain", "psm", "spm"}
    for r in fill_in_middle.digests(outputs).collect():
        text, out = rows[r.doc_id][1] or "", plain_infill(*rows[r.doc_id])[3]
        assert r.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert r.output_sha256 == hashlib.sha256(out.encode()).hexdigest()


def test_fill_in_middle_without_ids_or_rows(spark):
    docs = spark.createDataFrame([(None, "some text"), (None, "some text")], "doc_id long, text string")
    first, second = fill_in_middle.fill_in_middle(docs).collect()
    assert first == second and first.doc_id is None
    assert fill_in_middle.digests(fill_in_middle.fill_in_middle(docs.limit(0))).count() == 0
