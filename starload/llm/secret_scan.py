"""Secrets in documents, found through a trigram inverted index.

Each rule's regular expression gives a Boolean query over trigrams. The index holds, for
each trigram that some rule asks for, the documents that have it; intersecting posting
lists leaves the candidates, and only those are searched with the expression itself. Rules
without a mandatory trigram search every text.

A null text counts as empty and has no secrets. Rows that share a doc_id share candidates
but are searched each by itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.columns import let
from starload.llm.trigram_queries import trigram_query
from starload.operators.joins import maybe_broadcast
from starload.session import new_work_dir


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


# Spans that start at one place are listed in this order
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)
BASE = ("assign", "access", "hex")
MASK = "[secret]"
CHECKSUM_LENGTHS = (40, 64)  # hexadecimal digits of SHA-1 and SHA-256; keys often have 32

SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, doc_id) for each of the trigrams that a lower-cased text holds."""
    held = let(F.lower("text"), lambda text: F.array_compact(
        F.array(*(F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in trigrams))))
    return docs.select("doc_id", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document, the kinds of the indexed rules that may match it."""
    rows = [
        (rule.kind, c, a, trigram, len(alternative), len(clauses))
        for rule in rules for clauses in [trigram_query(rule.pattern)]
        for c, clause in enumerate(clauses) for a, alternative in enumerate(sorted(clause, key=sorted))
        for trigram in sorted(alternative)
    ]
    queries = docs.sparkSession.createDataFrame(
        rows, "kind string, clause int, alternative int, trigram string, trigrams int, clauses int")
    return (
        postings(docs, sorted({r[3] for r in rows})).distinct()
        .join(F.broadcast(queries), "trigram")  # one row per trigram of the rules
        .groupBy("doc_id", "kind", "clause", "alternative", "trigrams", "clauses").count()
        .where("count = trigrams")
        .groupBy("doc_id", "kind", "clauses").agg(F.count_distinct("clause").alias("met"))
        .where("met = clauses")
        .groupBy(F.col("doc_id").alias("found_id")).agg(F.collect_set("kind").alias("kinds"))
    )


def _rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Leftmost matches that do not overlap, in characters from 0."""
    every = [F.regexp_extract_all(text, F.lit(p), F.lit(g)) for p, g in (
        # \G goes on where the last match ended, so the text is read once
        (rf"\G((?s:.*?))(?:{rule.pattern})", 1), (rule.pattern, 0), (rule.pattern, rule.group))]
    found = F.aggregate(
        F.arrays_zip(*(x.alias(n) for x, n in zip(every, ("gap", "all", "value")))),
        F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")),
        lambda a, m: let(a["at"] + F.length(m["gap"]), lambda start: let(start + F.length(m["all"]), lambda end: F.struct(
            end.alias("at"),
            F.when(F.length(m["value"]) >= rule.least, F.array_append(a["spans"], F.struct(
                start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))))
            .otherwise(a["spans"]).alias("spans")))),
        lambda a: a["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(SPANS))


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Each row of ``docs`` as ``row``, with its secrets as ``spans`` in order of their start."""
    spark = docs.sparkSession
    path = new_work_dir(spark, "secret-candidates")
    candidates(docs, rules).write.parquet(path)
    found = maybe_broadcast(spark.read.parquet(path))
    text = F.coalesce(F.col("row.text"), F.lit(""))
    none = F.array().cast(SPANS)
    spans = [
        F.when(F.array_contains("kinds", rule.kind), _rule_spans(text, rule, k)).otherwise(none)
        if trigram_query(rule.pattern) else _rule_spans(text, rule, k)
        for k, rule in enumerate(rules)
    ]
    return docs.select(F.struct("*").alias("row")).join(
        found, F.col("row.doc_id").eqNullSafe(F.col("found_id")), "left",
    ).select("row", F.sort_array(F.flatten(F.array(*spans))).alias("spans"))


def written(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the basic kinds, and the spans of those and of all kinds."""
    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return secret_spans(docs).select(
        F.col("row.doc_id").alias("doc_id"),
        *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE),
        written(of(*BASE)).alias("base_spans"), written(F.col("spans")).alias("spans"))


def worth_masking(kind: Column, value: Column) -> Column:
    """All secrets but hexadecimal strings that are more likely plain numbers, words, or the
    checksums by which commits and files are named."""
    named = F.length(value).isin(*CHECKSUM_LENGTHS)
    return (kind != "hex") | (value.rlike("[0-9]") & value.rlike("[a-f]") & ~named)


def masked(docs: DataFrame) -> DataFrame:
    """The documents with each secret that is ``worth_masking`` replaced by ``MASK`` in
    ``text``; other columns stay."""
    text = F.col("row.text")
    spans = F.filter("spans", lambda s: worth_masking(s["kind"], F.substring(text, s["start"] + 1, s["end"] - s["start"])))
    cut = F.aggregate(
        spans, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda a, s: F.struct(
            F.when(s["start"] >= a["at"],
                   F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit(MASK)))
            .otherwise(a["out"]).alias("out"),
            F.greatest(a["at"], s["end"]).alias("at")),
        lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))
    return secret_spans(docs).select(*(
        (F.when(F.size("spans") > 0, cut).otherwise(text) if c == "text" else F.col("row")[c]).alias(c)
        for c in docs.columns))
