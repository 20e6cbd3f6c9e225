"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than the space and the ASCII controls tab to return.
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it.

    Catalyst copies an expression to every place that names it; inside a lambda that would
    repeat it for each array element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of a text in order; null text has none."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def count_words(text: Column) -> Column:
    """Number of words as BIGINT, 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def range_index(value: Column, firsts: list[int]) -> Column:
    """Which range holds ``value``, given each range's first value in ascending order.

    This is a binary search; smaller values belong to range 0.
    """
    jumps = F.array(*(F.lit(1 << k) for k in reversed(range(len(firsts).bit_length()))))
    bounds = F.lit(firsts)
    return F.aggregate(
        jumps, F.lit(0), lambda at, jump: F.when(F.get(bounds, at + jump) <= value, at + jump).otherwise(at)
    )
