"""Personal data in texts: fixed patterns, and a character tagger that learns from them.

``base_spans`` finds email addresses, IP addresses, card and phone numbers by pattern. A
bidirectional LSTM with CRF transitions (``char_tagger``) is trained on labelled spans and
adds what the patterns miss, such as phone numbers without their country code. It reads a
text in overlapping windows. What the windows report is reconciled over the whole text:
pieces of one kind that meet become one span, and of two kinds the surer one wins.

A span of any of these kinds holds a digit or an ``@``. Windows with neither cannot hold
one, so the tagger passes over them; every other window of every text is read.

A null text is an empty one and has no spans. Repeated rows are scanned each by itself, a
null doc_id stays null, and an empty table gives no rows. Without any labelled span the
tagger adds nothing.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from string import digits as DIGITS

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm import char_tagger
from starload.llm.char_tagger import Tagger, char_codes
from starload.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
WINDOW = 96
STRIDE = 48
TRAINING_WINDOWS = 3000  # labelled windows that the tagger learns from, at most
AT_ONCE = 512  # windows that are read side by side

Span = tuple[str, int, int]  # kind, start, end

# A run of characters is taken whole before the rest is tried: nothing is read twice
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINT = re.compile("[0-9@]")
_NO_DIGIT = re.compile("[^0-9]")


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return _NO_DIGIT.sub("", text)


def _is_ip(text: str) -> bool:
    parts = (part.lstrip("0") for part in text.split("."))
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _is_card(text: str) -> bool:
    return 14 <= len(_digits(text)) <= 19 and passes_luhn(_digits(text))


def _is_phone(text: str) -> bool:
    return 10 <= len(_digits(text)) <= 15


def base_spans(text: str) -> list[Span]:
    """Spans that match a pattern, by start and then kind."""
    found: list[Span] = []
    if not _HINT.search(text):
        return found
    if "@" in text:
        found += [("email", m.start(), m.end()) for m in _EMAIL.finditer(text) if m[1]]
    found += [("ip", m.start(), m.end()) for m in _IP.finditer(text) if m[1] and _is_ip(m[0])]
    found += [("card", m.start(), m.end()) for m in _CARD.finditer(text) if len(m[0]) >= 14 and _is_card(m[0])]
    if "+" in text:
        found += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if _is_phone(m[0])]
    return in_order(found)


def in_order(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


# -- the tagger ---------------------------------------------------------------


def window_starts(codes: np.ndarray) -> np.ndarray:
    """Starts of the windows that hold a digit or an ``@``."""
    hints = np.concatenate([[0], np.cumsum((codes == ord("0")) | (codes == ord("@")))])
    starts = np.arange(0, max(len(codes) - WINDOW + STRIDE, 1), STRIDE)
    return starts[hints[np.minimum(starts + WINDOW, len(codes))] > hints[starts]]


def _cut(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The windows at ``starts``, filled up with zeros past the end."""
    padded = np.concatenate([values, np.zeros(WINDOW, values.dtype)])
    return padded[starts[:, None] + np.arange(WINDOW)]


def labelled_windows(text: str, spans: list[Span]) -> tuple[np.ndarray, np.ndarray]:
    """Character codes and tags of a text's windows, given its labelled spans."""
    codes = char_codes(text)
    tags = np.zeros(len(codes), np.uint8)
    for kind, start, end in spans:
        tags[start:end] = KINDS.index(kind) + 1
    starts = window_starts(codes)
    return _cut(codes, starts), _cut(tags, starts)


def without_country_code(text: str, spans: list[Span]) -> tuple[str, list[Span]]:
    """The text with its phone numbers written as within their country, and all spans moved
    along: a second way of writing them for the tagger to learn."""
    out, moved, at, shift = [], [], 0, 0
    for kind, start, end in spans:
        code = re.match(r"\+[0-9]{1,3}[ .-]+", text[start:end]) if kind == "phone" and start >= at else None
        if code:
            out.append(text[at:start])
            at = start + code.end()
            moved.append((kind, start - shift, end - shift - code.end()))
            shift += code.end()
        else:
            moved.append((kind, start - shift, end - shift))
    return "".join([*out, text[at:]]), moved


def fit(docs: DataFrame, spans_of: Callable[[str], list[Span]] = base_spans, limit: int = TRAINING_WINDOWS) -> Tagger:
    """A tagger trained on the labelled spans that ``spans_of`` gives for each text. It learns
    from ``limit`` windows at most, picked by a hash of their content."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            codes, tags = [np.zeros((0, WINDOW), np.uint8)], [np.zeros((0, WINDOW), np.uint8)]
            for text in rows.column("text").to_pylist():
                if text and _HINT.search(text):
                    spans = spans_of(text)
                    versions = [(text, spans), without_country_code(text, spans)]
                    for version in versions if versions[1] != versions[0] else versions[:1]:
                        c, t = labelled_windows(*version)
                        codes.append(c)
                        tags.append(t)
            yield pa.RecordBatch.from_arrays([
                pa.array([w.tobytes() for w in np.concatenate(x)], pa.binary()) for x in (codes, tags)], ["codes", "tags"])

    windows = docs.select("text").mapInArrow(run, "codes binary, tags binary")
    some = windows.orderBy(F.xxhash64("codes"), "codes", "tags").limit(limit).toArrow()
    codes, tags = (np.frombuffer(b"".join(some[c].to_pylist()), np.uint8).reshape(-1, WINDOW) for c in ("codes", "tags"))
    return char_tagger.fit(codes, tags, len(KINDS) + 1)


def tagged_pieces(model: Tagger, codes: np.ndarray, starts: np.ndarray) -> list[tuple[float, Span]]:
    """Runs of one tag in each window, with the sum of their scores."""
    out = []
    for k in range(0, len(starts), AT_ONCE):
        some = starts[k : k + AT_ONCE]
        tags, scores = char_tagger.decode(model, _cut(codes, some))
        edge = np.ones((len(some), WINDOW + 1), bool)
        edge[:, 1:-1] = tags[:, 1:] != tags[:, :-1]
        total = np.concatenate([np.zeros((len(some), 1)), np.cumsum(scores, 1)], 1)
        row, at = np.nonzero(edge)
        for r, a, s, b in zip(row, at, row[1:], at[1:]):
            if r == s and tags[r, a]:
                out.append((float(total[r, b] - total[r, a]), (KINDS[tags[r, a] - 1], int(some[r] + a), int(some[r] + b))))
    return out


def plausible(kind: str, text: str) -> bool:
    """Whether a tagged piece of text can be what its tag says."""
    digits = _digits(text)
    if kind == "email":
        return bool(re.fullmatch(r"[^\s@]+\s?@\s?[^\s@]+\.[^\s@]+", text))
    if kind == "ip":
        return text.count(".") == 3 and _digits(text.replace(".", "")) == text.replace(".", "") and all(
            text.split(".")) and _is_ip(text)
    if kind == "card":
        return len(text) <= 2 * len(digits) and _is_card(text)
    return bool(re.fullmatch(r"[0-9 ()./-]+", text)) and text.strip("0123456789") != "" and _is_phone(text)


def reconciled(text: str, pieces: list[tuple[float, Span]], base: list[Span]) -> list[Span]:
    """One set of spans without overlaps for the whole text, from what its windows report.
    Spans found by pattern come first; a piece that touches one adds nothing."""
    merged: list[tuple[float, Span]] = []
    for kind in KINDS:
        end = -1
        for score, (_, a, b) in sorted((p for p in pieces if p[1][0] == kind), key=lambda p: p[1][1:]):
            if a <= end:
                best, (_, first, _) = merged.pop()
                score, a, b = max(best, score), first, max(end, b)
            merged.append((score, (kind, a, b)))
            end = b
    taken = [(a, b) for _, a, b in base]
    added = []
    for _, (kind, a, b) in sorted(merged, key=lambda p: (-p[0], p[1][1:])):
        inner = text[a:b]
        a, b = a + len(inner) - len(inner.lstrip(" .,;:-")), b - len(inner) + len(inner.rstrip(" .,;:-"))
        while a > 0 and text[a - 1] in DIGITS:  # a number counts as a whole
            a -= 1
        while b < len(text) and text[b] in DIGITS:
            b += 1
        if a < b and all(b <= x or y <= a for x, y in taken) and plausible(kind, text[a:b]):
            taken.append((a, b))
            added.append((kind, a, b))
    return in_order([*base, *added])


def find_personal_data(docs: DataFrame, model: Tagger) -> DataFrame:
    """Per document: ``base``, the spans found by pattern, and ``spans``, those and the
    tagger's. Offsets count code points; the end is exclusive."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    struct = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def records(spans: list[Span]) -> list[dict]:
        return [dict(zip(("kind", "start", "end"), s)) for s in spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for rows in slices(batches):
            base, spans = [], []
            for text in rows.column("text").to_pylist():
                found = base_spans(text or "")
                base.append(records(found))
                if text and _HINT.search(text):
                    codes = char_codes(text)
                    found = reconciled(text, tagged_pieces(model, codes, window_starts(codes)), found)
                spans.append(records(found))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()), pa.array(base, pa.list_(struct)), pa.array(spans, pa.list_(struct))],
                ["doc_id", "base", "spans"])

    spans = "array<struct<kind:string,start:bigint,end:bigint>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id bigint, base {spans}, spans {spans}")
