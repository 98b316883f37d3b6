"""Column expressions for whole texts, evaluated inside Spark without Python."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once for the row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The runs of characters that aren't white space."""
    return F.array_remove(F.split(text, f"[{WHITE}]+"), "")


def count_characters(text: Column, characters: str) -> Column:
    """How many characters of `text` belong to a regular expression's character class."""
    return F.length(text) - F.length(F.regexp_replace(text, f"[{characters}]+", ""))
