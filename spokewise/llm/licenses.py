"""Licence notices in documents, by a positional index of their rare words.

The notices to look for are short word sequences.  Their words are rated by
inverse document frequency over the whole corpus; the rarest words of a
notice, with their places in it, form its postings.  In a document, each
hit of a notice's rarest word proposes the place where the notice would
start; the other rare words must stand at the same relative positions, and
then the notice's key phrase is compared word by word.  All of it happens
within a row, so documents are never shuffled, however often a word occurs.

Odd input: a null text counts as empty and has no words; overlapping places
count each; an empty corpus gives all words equal weight.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.columns import ascii_lower, bind, split_words

#: What stands between words: ASCII other than digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """``words`` as they stand in a notice; ``key``, a part of them, is mandatory."""
    label: str
    words: str
    key: str

    @property
    def key_start(self) -> int:
        words, key = self.words.split(), self.key.split()
        return next(i for i in range(len(words)) if words[i:i + len(key)] == key)


def phrase(label: str, words: str) -> Notice:
    """A notice that counts only as a whole."""
    return Notice(label, words, words)


BASE_PHRASES = (
    phrase("mit", "under the mit license"),
    phrase("apache-2", "apache license version 2"),
    phrase("cc-by-nc", "cc by nc"),
)

#: Wording of common licences and of the notices that name them.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy",
           "granted free of charge to any person"),
    Notice("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("gpl-3", "licensed under the gnu general public license version 3",
           "gnu general public license version 3"),
    Notice("gpl-2", "licensed under the gnu general public license version 2",
           "gnu general public license version 2"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification",
           "source and binary forms"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
)


def document_words(text: Column) -> Column:
    return split_words(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS)


def word_rarity(docs: DataFrame, vocabulary: Sequence[str], text_col: str = "text") -> dict[str, float]:
    """Inverse document frequency over all of ``docs`` of each vocabulary word.

    The result has a row per vocabulary word at most, whatever the corpus.
    """
    known = F.array(*[F.lit(w) for w in vocabulary])
    found = docs.select(F.array_intersect(known, document_words(F.col(text_col))).alias("words"))
    counts = {r["word"]: r["n"] for r in found.select(F.explode("words").alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = max([1, *counts.values()])
    return {w: math.log((total + 1) / (counts.get(w, 0) + 1)) for w in vocabulary}


def postings(notice: Notice, rarity: dict[str, float], n: int = 3) -> list[tuple[str, int]]:
    """The ``n`` rarest (word, place) pairs of the key phrase, rarest first."""
    key = notice.key.split()
    places = sorted(range(len(key)), key=lambda i: (-rarity[key[i]], i))[:n]
    return [(key[i], notice.key_start + i) for i in places]


def _starts(words: Column, marks: Column, notice: Notice, rarity: dict[str, float]) -> Column:
    """Places in ``words`` at which ``notice`` starts; its key phrase is there in full."""
    (rarest, at), *others = postings(notice, rarity)
    key, first = notice.key.split(), notice.key_start
    # A text may begin within a notice, but not within its key phrase.
    inside = lambda m: (m["word"] == rarest) & (m["at"] >= at - first)
    proposed = F.transform(F.filter(marks, inside), lambda m: m["at"] - at)

    def fits(start: Column) -> Column:
        near = F.lit(True)
        for word, place in others:
            near = near & F.coalesce(F.get(words, start + place) == word, F.lit(False))
        return F.when(near, F.slice(words, start + first + 1, len(key)) == F.array(*map(F.lit, key))
                      ).otherwise(False)

    return F.filter(proposed, fits)


def _agreement(words: Column, notice: Notice, starts: Column) -> Column:
    """Largest share of the notice's words found in place at one of ``starts``."""
    parts = notice.words.split()
    share = lambda start: sum((F.when(F.get(words, start + i) == w, 1.0).otherwise(0.0)
                               for i, w in enumerate(parts)), F.lit(0.0)) / len(parts)
    return F.coalesce(F.array_max(F.transform(starts, share)), F.lit(0.0))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
         base: Sequence[Notice] = BASE_PHRASES, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """One row per document with the licences that its text names or quotes.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number, smallest
    and largest start of the ``base`` phrases; ``base_labels`` and, with those
    of the ``notices``, ``labels``: sorted and comma-joined; ``score``: the best
    share of a found notice's words that stand in place (1 for a base phrase).
    """
    rarity = word_rarity(docs, sorted({w for n in (*base, *notices) for w in n.key.split()}), text_col)
    rarest = sorted({postings(n, rarity)[0][0] for n in (*base, *notices)})

    def found(words: Column) -> Column:
        marks = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                         lambda m: m["word"].isin(rarest))

        def search(marks: Column) -> Column:
            def rated(n: Notice) -> Column:
                return bind(_starts(words, marks, n, rarity), lambda s: F.struct(
                    label(n, s).alias("label"), _agreement(words, n, s).alias("score")))

            starts = [_starts(words, marks, n, rarity) for n in base]
            label = lambda n, s: F.when(F.size(s) > 0, F.array(F.lit(n.label))).otherwise(
                F.array().cast("array<string>"))
            own = [rated(n) for n in notices]
            return F.struct(F.flatten(F.array(*starts)).alias("starts"),
                            F.flatten(F.array(*[label(n, s) for n, s in zip(base, starts)])).alias("base"),
                            F.array(*own).alias("own"))

        none = F.lit(None)
        return F.struct(F.size(words).cast("long").alias("n_words"), bind(marks, lambda m: F.when(
            F.size(m) > 0, search(m)).otherwise(none)).alias("hit"))

    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    nothing = F.array().cast("array<string>")
    base_labels = F.coalesce(F.col("f.hit.base"), nothing)
    own_labels = F.coalesce(F.flatten(F.col("f.hit.own.label")), nothing)
    return (docs.select(F.col(id_col), bind(document_words(F.col(text_col)), found).alias("f"))
            .select(id_col, "f.n_words",
                    F.greatest(F.size(F.coalesce(F.col("f.hit.starts"), F.array().cast("array<int>"))),
                               F.lit(0)).cast("long").alias("n_base"),
                    F.array_min("f.hit.starts").cast("long").alias("first_word"),
                    F.array_max("f.hit.starts").cast("long").alias("last_word"),
                    joined(base_labels).alias("base_labels"),
                    joined(F.concat(base_labels, own_labels)).alias("labels"),
                    F.when(F.size(base_labels) > 0, 1.0).otherwise(
                        F.coalesce(F.array_max("f.hit.own.score"), F.lit(0.0))).alias("score")))
