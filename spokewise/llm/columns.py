"""Column helpers shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    Passing it as a lambda variable keeps the optimizer from pasting its
    expression into every place (and every inner lambda) that reads it.
    """
    return F.transform(F.array(value), use)[0]


def split_words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """The words of ``text`` between runs of ``separators``; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def count_of(text: Column, characters: str) -> Column:
    """How often any of ``characters`` stands in ``text``."""
    rest = (F.replace(text, F.lit(characters), F.lit("")) if len(characters) == 1
            else F.translate(text, characters, ""))
    return (F.length(text) - F.length(rest)).cast("long")
