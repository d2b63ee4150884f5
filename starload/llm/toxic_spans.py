"""Toxic spans by a linear-chain conditional random field.

A document's words are one chain of labels, 0 (harmless) or 1 (toxic). Features of a word
are the word and its first 4, 5 and 6 bytes, so inflected forms share evidence.
``fit`` learns from labelled documents: words that mark toxic documents label the tokens,
and the field is fitted to them by gradient steps on the exact likelihood. ``score`` runs
forward-backward over whole texts; marginals give each document a score and the offsets
of its toxic spans.

A null or empty text has no tokens and gets the score of a text without toxic words.
Repeated rows are scored alike, each by itself. Without a document that is labelled toxic
nothing is known to be toxic, and every score is next to 0. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.words import TERM, Words, read_words, slices

# Labelled documents read for training, at most, per label. They are picked by a hash of
# their id and read whole; the driver holds them. Longer texts are not used for training.
TRAINING_DOCUMENTS = 1500
TRAINING_BYTES = 1 << 16
BUCKETS = 1 << 18
PREFIXES = (None, 4, 5, 6)
STEPS = 25

SCHEMA = "doc_id bigint, score double, toxic_words bigint, spans string"


@dataclass
class Model:
    weights: np.ndarray  # of label 1 against label 0, by feature bucket
    bias: float
    transitions: np.ndarray  # 2 x 2 potentials, logarithms
    calibration: tuple[float, float]


def features(words: Words) -> np.ndarray:
    """Bucket of each feature (row) of each word (column)."""
    return np.stack([
        (words.hashes(prefix) >> np.uint64(46)).astype(np.int32) + k * BUCKETS for k, prefix in enumerate(PREFIXES)
    ])


def _messages(odds: np.ndarray, move: np.ndarray, reset: np.ndarray) -> np.ndarray:
    """Normalised forward messages for label 1, emission included, over chains laid end to end.

    ``odds`` are emission potentials of label 1, ``reset`` marks the first word of a chain.
    Blocks of words run side by side: first each block's 2 x 2 product, then the message
    that enters each block, then the messages inside. The result is exact.
    """
    n = len(odds)
    length = max(1, int(np.sqrt(n)))
    blocks = -(-n // length)
    e = np.ones(blocks * length)
    e[:n] = odds
    r = np.zeros(blocks * length, bool)
    r[:n] = reset
    e, r = e.reshape(blocks, length).T.copy(), r.reshape(blocks, length).T.copy()
    (m00, m01), (m10, m11) = move

    def step(a0, a1, j):
        b0, b1 = a0 * m00 + a1 * m10, a0 * m01 + a1 * m11
        if r[j].any():
            both = a0 + a1
            b0, b1 = np.where(r[j], both, b0), np.where(r[j], both, b1)
        return b0, b1 * e[j]

    one, zero = np.ones(blocks), np.zeros(blocks)
    top, low = (one, zero), (zero, one)
    for j in range(length):
        top, low = step(*top, j), step(*low, j)
        size = top[0] + top[1] + low[0] + low[1]
        top, low = (top[0] / size, top[1] / size), (low[0] / size, low[1] / size)
    enter, a0, a1 = np.empty((2, blocks)), 0.5, 0.5
    for k, (t0, t1, l0, l1) in enumerate(zip(*(x.tolist() for x in (*top, *low)))):
        enter[:, k] = a0, a1
        a0, a1 = a0 * t0 + a1 * l0, a0 * t1 + a1 * l1
        a0, a1 = a0 / (a0 + a1), a1 / (a0 + a1)
    out, (a0, a1) = np.empty((length, blocks)), enter
    for j in range(length):
        a0, a1 = step(a0, a1, j)
        size = a0 + a1
        a0, a1 = a0 / size, a1 / size
        out[j] = a1
    return out.T.reshape(-1)[:n]


def marginals(scores: np.ndarray, transitions: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(label 1) of each word, and the expected 2 x 2 counts of neighbouring labels."""
    n = len(scores)
    if not n:
        return np.zeros(0), np.zeros((2, 2))
    odds, move = np.exp(np.clip(scores, -30, 30)), np.exp(transitions)
    begin, end = np.zeros(n, bool), np.zeros(n, bool)
    chains = np.diff(first) > 0
    begin[first[:-1][chains]] = True
    end[first[1:][chains] - 1] = True
    ahead = _messages(odds, move, begin)
    back = _messages(odds[::-1], move.T, end[::-1])[::-1]
    back1 = back / odds  # the emission of a word counts once
    p = ahead * back1 / (ahead * back1 + (1 - ahead) * (1 - back))
    inner = np.flatnonzero(~begin)
    a, b = ahead[inner - 1], back[inner]
    joint = np.stack([(1 - a) * move[0, 0] * (1 - b), (1 - a) * move[0, 1] * b,
                      a * move[1, 0] * (1 - b), a * move[1, 1] * b])
    return p, (joint / joint.sum(0)).sum(1).reshape(2, 2)


@dataclass
class Tokens:
    """What training needs of the words of several texts."""

    found: np.ndarray  # features
    own: np.ndarray  # word hashes
    first: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None]) -> Tokens:
        """Reads the texts a slice at a time: working arrays are far larger than the features."""
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        found, own, sizes = [np.zeros((len(PREFIXES), 0), np.int32)], [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for rows in slices(iter([batch])):
            words = read_words(rows.column("text"), TERM, lower=True)
            found.append(features(words))
            own.append(words.hashes())
            sizes.append(np.diff(words.first))
        return cls(np.concatenate(found, 1), np.concatenate(own), np.cumsum(np.concatenate(sizes)))


def token_labels(tokens: Tokens, toxic: np.ndarray) -> np.ndarray:
    """Labels of the words of labelled documents.

    A feature marks toxicity if nearly all documents that hold it are toxic, more of them
    than chance explains, and several different words follow it there; copied passages fail
    that last test. A word is toxic if it stands in a toxic document and has such a feature.
    """
    found = tokens.found
    if not toxic.any() or toxic.all():
        return np.zeros(len(tokens.own), bool)
    text = np.repeat(np.arange(len(toxic)), np.diff(tokens.first))
    after = np.append(tokens.own[1:], np.uint64(0))
    bad = toxic[text]
    size = BUCKETS * len(PREFIXES)
    marks = np.zeros(size, bool)
    # so many documents, drawn at random, are all toxic for less than one feature in a million
    least = np.log(1e6) / np.log(len(toxic) / toxic.sum())
    for row in found:
        pairs = np.unique(row.astype(np.int64) * len(toxic) + text)
        bucket, doc = pairs // len(toxic), pairs % len(toxic)
        in_bad = np.bincount(bucket[toxic[doc]], minlength=size)
        in_good = np.bincount(bucket[~toxic[doc]], minlength=size)
        places = np.unique(np.stack([row[bad].astype(np.uint64), after[bad]]), axis=1)[0].astype(np.int64)
        varied = np.bincount(places, minlength=size)
        marks |= (in_bad >= max(3, least)) & (in_bad >= 20 * in_good) & (varied >= np.maximum(3, 0.5 * in_bad))
    return bad & marks[found].any(0)


def fit_rows(texts: list[str | None], labels: list[int]) -> Model:
    """The model for labelled texts."""
    words, toxic = Tokens.of(texts), np.array(labels, int) == 1
    if not toxic.any():
        return Model(np.zeros(BUCKETS * len(PREFIXES), np.float32), -30.0, np.zeros((2, 2)), (-30.0, 0.0))
    found = words.found
    y = token_labels(words, toxic).astype(float)
    size, n = BUCKETS * len(PREFIXES), max(1, len(y))
    begin = np.zeros(len(y), bool)
    begin[words.first[:-1][np.diff(words.first) > 0]] = True
    inner = np.flatnonzero(~begin)
    seen = np.bincount((2 * y[inner - 1] + y[inner]).astype(int), minlength=4).reshape(2, 2)
    # rare labels weigh as much in a step as frequent ones through Adam's scaling
    theta = np.zeros(size + 5)
    theta[size] = np.log((y.sum() + 1) / (n + 1))
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        moves = theta[size + 1 :].reshape(2, 2)
        p, pairs = marginals(theta[:size][found].sum(0) + theta[size], moves, words.first)
        error = y - p
        grad = np.concatenate([
            sum(np.bincount(row, weights=error, minlength=size) for row in found) if n else np.zeros(size),
            [error.sum()], (seen - pairs).ravel(),
        ]) - 0.01 * theta
        m, v = 0.8 * m + 0.2 * grad, 0.95 * v + 0.05 * grad * grad
        theta += 0.3 * (m / (1 - 0.8**step)) / (np.sqrt(v / (1 - 0.95**step)) + 1e-3)
    model = Model(theta[:size].astype(np.float32), float(theta[size]), theta[size + 1 :].reshape(2, 2), (0.0, 0.0))
    p = marginals(word_scores(model, found), model.transitions, words.first)[0]
    model.calibration = calibrate(evidence(p, words), toxic)
    return model


def word_scores(model: Model, found: np.ndarray) -> np.ndarray:
    return model.weights[found].sum(0, dtype=float) + model.bias


def evidence(p: np.ndarray, words: Words | Tokens) -> np.ndarray:
    """Expected number of toxic words per text, among words that are more likely toxic than not."""
    sums = np.concatenate([[0.0], np.cumsum(np.where(p >= 0.5, p, 0))])
    return np.log1p(sums[words.first[1:]] - sums[words.first[:-1]])


def calibrate(x: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve, with a small penalty, by Newton's method."""
    a = np.zeros(2)
    design = np.stack([np.ones_like(x), x], 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-design @ a))
        grad = design.T @ (toxic - p) - 0.1 * a
        a = a + np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), grad)
    return float(a[0]), float(a[1])


def fit(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> Model:
    """Fits the field to documents of ``labels`` (doc_id, toxic), at most ``limit`` of each
    label, picked by a hash of their id before any text is read."""
    rows = labels.where(F.col("toxic").isNotNull()).select("doc_id", (F.col("toxic") == 1).cast("int").alias("toxic"))
    some = [rows.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit) for y in (0, 1)]
    picked = F.broadcast(some[0].union(some[1]))  # at most 2 * limit ids
    short = F.coalesce(F.octet_length("text"), F.lit(0)) <= TRAINING_BYTES
    read = docs.select("doc_id", "text").where(short).join(picked, "doc_id").collect()
    read.sort(key=lambda r: (r["toxic"], r["doc_id"], r["text"] or ""))
    return fit_rows([r["text"] for r in read], [r["toxic"] for r in read])


def _spans(words: Words, texts: pa.Array, hit: np.ndarray) -> list[str]:
    """Toxic words of each text, neighbours joined, as start:end in characters."""
    out = [""] * (len(words.first) - 1)
    if not hit.any():
        return out
    chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    text = words.text_of()
    at = np.flatnonzero(hit)
    new = np.concatenate([[True], (np.diff(at) > 1) | (np.diff(text[at]) > 0)])
    begins, ends = at[new], at[np.append(np.flatnonzero(new)[1:] - 1, len(at) - 1)]
    sizes = np.array([len(t.encode()) if t else 0 for t in texts.to_pylist()])
    origin = chars[np.concatenate([[0], np.cumsum(sizes)])]
    for b, e in zip(begins.tolist(), ends.tolist()):
        d = text[b]
        out[d] += ("," if out[d] else "") + f"{chars[words.start[b]] - origin[d]}:{chars[words.end[e]] - origin[d]}"
    return out


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Per document: score from 0 to 1, number of toxic words and their spans."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for rows in slices(batches):
            words = read_words(rows.column("text"), TERM, lower=True)
            p, _ = marginals(word_scores(model, features(words)), model.transitions, words.first)
            sums = np.concatenate([[0], np.cumsum(p >= 0.5)])
            a, b = model.calibration
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id").cast(pa.int64()),
                pa.array(1 / (1 + np.exp(-(a + b * evidence(p, words))))),
                pa.array(sums[words.first[1:]] - sums[words.first[:-1]]),
                pa.array(_spans(words, rows.column("text"), p >= 0.5), pa.string()),
            ], ["doc_id", "score", "toxic_words", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
