"""Small helpers for array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space that separates words: space and the ASCII controls from tab to carriage return.
WORD = "[^ \\t-\\r]+"


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), then)[0]


def words_of(text: Column) -> Column:
    """Words of a text between ASCII white space."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


#: Longest array that ``running`` copies for each of its elements.
STRETCH = 256


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it, such as running totals; time grows in proportion to the array.

    Long arrays are cut into stretches, which then take up the result of those before them.
    """

    def scan(part: Column) -> Column:
        add = lambda out, x: F.concat(out, F.array(F.coalesce(combine(F.get(out, F.size(out) - 1), x), x)))
        return F.aggregate(part, F.slice(part, F.lit(1), F.lit(0)), add)

    def in_stretches(v: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(v), F.lit(STRETCH))
        later = lambda parts, ends: F.transform(parts, lambda p, i: F.when(i == 0, p).otherwise(F.transform(p, lambda x: combine(F.get(ends, i - 1), x))))
        parts = F.transform(starts, lambda i: scan(F.slice(v, i, F.lit(STRETCH))))
        return let(parts, lambda p: let(scan(F.transform(p, lambda x: F.element_at(x, -1))), lambda ends: F.flatten(later(p, ends))))

    return let(values, lambda v: F.when(F.size(v) <= STRETCH, scan(v)).otherwise(in_stretches(v)))


def totals(sizes: Column) -> Column:
    """Running totals of an array of numbers."""
    return running(sizes, lambda a, b: a + b)
