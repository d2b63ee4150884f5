"""Trigrams that a text must hold for a regular expression to match it."""

from __future__ import annotations

from itertools import product
from re import _constants as op
from re import _parser

# More strings than this, or wider character classes, end a literal run
MOST_STRINGS = 16

# A clause lists alternatives; one of them must have all its trigrams in the text
Clause = frozenset[frozenset[str]]


def _joined(a: set[str], b: set[str]) -> set[str] | None:
    return {x + y for x, y in product(a, b)} if len(a) * len(b) <= MOST_STRINGS else None


def _strings(items) -> set[str] | None:
    """All strings that a part of a pattern matches, or None if they are too many."""
    out = {""}
    for kind, value in items:
        if kind is op.LITERAL:
            part = {chr(value).lower()}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            part = {chr(v).lower() for _, v in value}
        elif kind is op.SUBPATTERN:
            part = _strings(value[3])
        elif kind is op.BRANCH:
            branches = [_strings(b) for b in value[1]]
            part = None if None in branches else set().union(*branches)
        elif kind is op.MAX_REPEAT and value[1] == 1:
            part = _strings(value[2])
            part = part and part | ({""} if value[0] == 0 else set())
        else:
            part = None
        out = part and _joined(out, part)
        if not out:
            return None
    return out


def trigram_query(pattern: str) -> list[Clause]:
    """Clauses that all hold for each lower-cased text with a match; empty if the pattern
    has no mandatory trigram."""
    clauses: list[Clause] = []

    def close(run: set[str]) -> None:
        if min(map(len, run)) >= 3:
            clauses.append(frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run))

    run = {""}
    for item in _parser.parse(pattern):
        part = _strings([item])
        longer = part and _joined(run, part)
        if longer:
            run = longer
        else:
            close(run)
            run = part or {""}
    close(run)
    return clauses
