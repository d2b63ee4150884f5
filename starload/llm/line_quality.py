"""Line-first cleaning of documents.

Each line is judged by itself. A line goes when its words end in runs of marks (punctuation
rule), when it is a row of menu entries (navigation rule), or when it is a stock phrase of
web pages (boilerplate rule). A document is then rejected when it has too few words, repeats itself, or lost
too much of its text. Everything is a column expression: no shuffle and no Python.

A null or empty text has no words and is rejected. Repeated rows are judged alike, each
by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.columns import BLANK, int_range, let, with_value, word_list

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_LOST = 0.5

SYMBOLS = r"[#*$%&|<>]"
# Words that end in a run of symbols or of exclamation and question marks ("now!!", "the%%%").
# Code and Markdown hold such marks too, but between words or around them.
MARKED_WORD = r"[\p{L}\p{N}.,](?:[#*$%&]{3,}|[!?]{2,})(?=[\x20\x09-\x0D]|$)"
SEPARATOR = r"[|»›•·](?=[\x20\x09-\x0D]|$)"
# What web pages say about themselves, in a line of this many words at most
NOTICE = (
    r"(?i)\b(all rights reserved|(uses?|using|accept|enable|allow) (all )?cookies|enable javascript"
    r"|javascript is (disabled|required)|(sign up for|subscribe to) (our|the) newsletter|lorem ipsum)\b"
)
NOTICE_WORDS = 20
# A line that is nothing but labels of links
LINK_LABELS = (
    r"(?i)^[^\p{L}]*+(?:(?:terms (?:of|and) (?:use|service|conditions)|privacy policy|cookie (?:policy|settings)"
    r"|click here|read more|skip to (?:main )?content|back to top|share (?:this|on) (?:page|facebook|twitter)"
    r"|home|about(?: us)?|contact(?: us)?|log ?in|sign (?:in|up)|menu|search)(?!\p{L})[^\p{L}]*+)++$"
)

REPORT = (
    "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,n_lines:bigint,n_lines_removed:bigint,lost:double,"
    "clean_text:string,base_failed:boolean,kept:boolean>"
)


def bad_line(line: Column) -> Column:
    """Whether a line breaks one of the three line rules.

    Punctuation: two or more words, and a quarter of all, end in runs of marks. Navigation:
    a row of short entries between separators, unless it is a table row or an assignment.
    Boilerplate: a short notice of a web page, or link labels and nothing else. Headings,
    code, and sentences that use such marks or mention such phrases are no match.
    """
    spaces = F.regexp_count(line, F.lit(BLANK)) + 1
    marked, separators = F.regexp_count(line, F.lit(MARKED_WORD)), F.regexp_count(line, F.lit(SEPARATOR))
    return (
        ((marked >= 2) & (marked * 4 >= spaces))
        | ((separators >= 2) & (separators * 4 >= spaces) & ~line.startswith("|") & ~line.contains("="))
        | ((spaces <= NOTICE_WORDS) & line.rlike(NOTICE))
        | line.rlike(LINK_LABELS)
    )


def repeated_words(words: Column, width: int = 5) -> Column:
    """How many words lie in a window of ``width`` words that the text holds at least
    twice, the first occurrence included."""
    starts = int_range(F.lit(1), F.size(words) - (width - 1))
    grams = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, width)))

    def covered(grams: Column) -> Column:
        pairs = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

        def again(pairs: Column) -> Column:
            def same(p: Column, k: Column) -> Column:
                return p["g"].eqNullSafe(F.get(pairs, k)["g"])

            twice = F.filter(
                F.transform(pairs, lambda p, k: F.when(same(p, k + 1) | same(p, k - 1), p["i"])),
                lambda i: i.isNotNull(),
            )
            # each start adds the words that the one before it has not covered yet
            return F.aggregate(
                F.sort_array(twice),
                F.struct(F.lit(0).alias("n"), F.lit(-width).alias("at")),
                lambda a, i: F.struct((a["n"] + F.least(F.lit(width), i - a["at"])).alias("n"), i.alias("at")),
                lambda a: a["n"],
            )

        # most texts repeat nothing, which a set of the hashes shows cheaply
        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(let(pairs, again))

    return let(grams, covered)


def line_quality(text: Column, min_words: int = MIN_WORDS, max_repeated_percent: int = MAX_REPEATED_PERCENT,
                 max_lost: float = MAX_LOST) -> Column:
    """Counts, cleaned text and verdict of a text, as one struct (``REPORT``).

    ``lost`` is the share of the text's characters in removed lines. ``base_failed``
    holds for fewer than ``min_words`` words or more than ``max_repeated_percent`` of
    them in repeated windows of five words; ``kept`` needs that not to hold and ``lost``
    to be at most ``max_lost``.
    """
    whole = F.coalesce(text, F.lit(""))

    def counted(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n"),
            F.length(F.array_join(words, "")).alias("chars"),
            repeated_words(words).alias("repeated"),
        )

    def judged(lines: Column) -> Column:
        filled = F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        clean = F.filter(lines, lambda line: ~bad_line(line))
        return let(filled, lambda filled: let(clean, lambda clean: F.struct(
            F.size(lines).alias("n"),
            (F.size(filled) - F.size(F.array_distinct(filled))).alias("dup"),
            (F.size(lines) - F.size(clean)).alias("removed"),
            F.array_join(clean, "\n").alias("text"),
        )))

    def report(w: Column, s: Column) -> Column:
        lost = 1 - F.length(s["text"]) / F.greatest(F.length(whole), F.lit(1))
        failed = (w["n"] < min_words) | (w["repeated"] * 100 > w["n"] * max_repeated_percent)
        return F.struct(
            w["n"], w["chars"], F.length(whole) - F.length(F.regexp_replace(whole, SYMBOLS, "")),
            s["dup"], w["repeated"], s["n"], s["removed"], lost, s["text"],
            failed, ~failed & (lost <= max_lost),
        ).cast(REPORT)

    return let(let(word_list(text), counted),
               lambda w: let(let(F.split(whole, "\n"), judged), lambda s: report(w, s)))


def clean_documents(docs: DataFrame, text: str = "text", **limits: float) -> DataFrame:
    """The documents that pass, with failing lines cut from ``text``; other columns stay."""
    judged = with_value(docs.select(F.struct("*").alias("row")), "quality", line_quality(F.col("row")[text], **limits))
    return judged.where("quality.kept").select(
        *(F.col("quality.clean_text").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns)
    )


def line_quality_report(docs: DataFrame) -> DataFrame:
    """Per document: word and line counts, rule results and the verdict."""
    judged = docs.select("doc_id", line_quality(F.col("text")).alias("quality"))
    return judged.select(
        "doc_id", *(f"quality.{c}" for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
            "n_lines", "n_lines_removed", "lost",
        ))
    )
