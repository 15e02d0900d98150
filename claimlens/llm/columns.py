"""Column expressions that several text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words.
SPACE = r"[\x20\x09-\x0D]"
#: A word is a run of characters other than space and the control characters 0x09 to 0x0D.
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text as an array; NULL has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def word_characters(text: Column) -> Column:
    """How many characters of a text are in words."""
    return F.length(text) - F.regexp_count(text, F.lit(SPACE))


def unused_name(frame: DataFrame, name: str) -> str:
    """The name, with underscores added while the DataFrame has such a column."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def using(value: Column, build: Callable[[Column], Column]) -> Column:
    """build(value) with value computed once per row, however often build refers to it."""
    return F.transform(F.array(value), build)[0]
