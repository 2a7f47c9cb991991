"""Quality rules for documents, run as a short-circuit cascade.

A document is rejected by the first rule that applies to it, so the order
of the rules decides how much work the corpus costs, never the outcome.
``order_rules`` times each rule and counts its rejections on a small sample
and puts the rules with the most rejections per second first; ``verdict``
turns the ordered rules into one conditional expression, which Spark
evaluates only as far as needed for each row.

Odd input: a null text has no words and counts as empty, so it fails the
rule on length; repeated rows get equal verdicts; an empty table gives an
empty result.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.columns import bind, count_of, split_words

#: Characters of markup, tables and code that prose seldom has.
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    """``rejects`` maps the text column to a condition that is true for bad text."""
    name: str
    rejects: Callable[[Column], Column]


def repeated_words(words: Column, window: int = 3) -> Column:
    """Words that stand in a window of ``window`` words found twice or more.

    Windows are sorted with their places, so equal ones are neighbours; the
    places of repeated windows are then merged into covered stretches.  The
    work grows as n log n with the length of a text.
    """
    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
        return F.aggregate(places, start, lambda seen, at: F.struct(
            (seen["n"] + at + window - F.greatest(seen["end"], at)).cast("long").alias("n"),
            (at + window).alias("end")))["n"]

    def repeated(ordered: Column) -> Column:
        equal = lambda x, k: F.coalesce(x["text"] == F.get(ordered, k)["text"], F.lit(False))
        both = F.filter(ordered, lambda x, k: equal(x, k - 1) | equal(x, k + 1))
        return covered(F.sort_array(F.transform(both, lambda x: x["at"])))

    def count(w: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(w) - window)
        windows = F.transform(places, lambda i: F.struct(
            F.concat_ws(" ", *[F.get(w, i + k) for k in range(window)]).alias("text"),
            i.alias("at")))
        return F.when(F.size(w) <= window, F.lit(0).cast("long")).otherwise(
            bind(F.sort_array(windows), repeated))

    return bind(words, count)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"),
                     lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    return bind(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def measures(text: Column) -> list[Column]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of ``text``."""
    text = F.coalesce(text, F.lit(""))
    words = bind(split_words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words")))
    return [words.alias("_words"), count_of(text, SYMBOLS).alias("n_symbols"),
            repeated_lines(text).alias("n_dup_lines")]


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and text of each document with the measures of its text."""
    return (docs.select(F.col(id_col), F.col(text_col), *measures(F.col(text_col)))
            .select(id_col, text_col, "_words.n_words", "_words.word_chars", "n_symbols",
                    "n_dup_lines", "_words.n_repeat_words"))


def too_short(n_words: Column) -> Column:
    return n_words < MIN_WORDS


def too_repetitive(n_words: Column, n_repeat_words: Column) -> Column:
    return 100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words


BASE_RULES = (
    Rule("few_words", lambda text: too_short(F.size(split_words(text)))),
    Rule("repeated_windows", lambda text: bind(
        split_words(text), lambda w: too_repetitive(F.size(w), repeated_words(w)))),
)

#: Rules on form, none on vocabulary or language: prose of any kind passes.
FORM_RULES = (
    Rule("symbols", lambda text: 10 * count_of(text, SYMBOLS) > F.size(split_words(text))),
    Rule("shouting", lambda text: 5 * count_of(text, "!") > F.size(split_words(text))),
    Rule("stuttering", lambda text: text.rlike(r"(?:^|\s)(\S+)(?:\s+\1){7}(?:\s|$)")),
    Rule("repeated_lines", lambda text: 2 * repeated_lines(text) > F.size(F.split(text, "\n"))),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule], text_col: str = "text",
                sample_rows: int = 1000) -> list[Rule]:
    """``rules`` by rejections per second on ``sample_rows`` documents, most first.

    The sample only sets the order; every document still meets every rule
    until one rejects it.
    """
    # Fetched first: a limit inside a plan would gather this many rows from every partition.
    rows = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")).limit(sample_rows).collect()
    sample = docs.sparkSession.createDataFrame(rows, "text string").persist()
    sample.count()

    def rate(rule: Rule) -> float:
        rejected = sample.agg(F.count_if(rule.rejects(F.col("text"))))
        rejected.first()  # the first run compiles the expression
        began = time.perf_counter()
        n = rejected.first()[0]
        return (n + 1) / (time.perf_counter() - began)

    rated = sorted(((rate(rule), rule) for rule in rules), key=lambda x: -x[0])
    sample.unpersist()
    return [rule for _, rule in rated]


def rejected_by(text: Column, rules: Sequence[Rule]) -> Column:
    """Name of the first of ``rules`` that rejects ``text``, else null."""
    text, found = F.coalesce(text, F.lit("")), F
    for rule in rules:
        found = found.when(rule.rejects(text), F.lit(rule.name))
    return F.lit(None).cast("string") if found is F else found


def keep_good(docs: DataFrame, text_col: str = "text",
              rules: Sequence[Rule] = BASE_RULES + FORM_RULES) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that no rule rejects."""
    ordered = order_rules(docs, rules, text_col)
    return docs.where(rejected_by(F.col(text_col), ordered).isNull())


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          rules: Sequence[Rule] = FORM_RULES) -> DataFrame:
    """Every document's measures, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under 50 words or with over half their words
    in repeated three-word windows; the rest pass through the cascade of
    ``rules`` and are ``kept`` if none rejects them.
    """
    ordered = order_rules(docs, rules, text_col)
    failed = too_short(F.col("n_words")) | too_repetitive(F.col("n_words"), F.col("n_repeat_words"))
    return (measure(docs, id_col, text_col).withColumn("base_failed", failed)
            .withColumn("kept", F.when(F.col("base_failed"), False)
                        .otherwise(rejected_by(F.col(text_col), ordered).isNull()))
            .drop(text_col))
