"""Column expression helpers for per-document processing with Spark's built-in array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    lit,
    log2,
    replace,
    sequence,
    size,
    split,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a loop in ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Using a single-character delimiter avoids the regex engine."""
    for whitespace_char in "\t\n\v\f\r":
        text = replace(text, lit(whitespace_char), lit(" "))
    return array_remove(split(text, " "), "")


def split_lines(text: Column) -> Column:
    """Split text into lines, dropping blank ones."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))


def total(numbers: Column) -> Column:
    """Return the sum of an array as a long."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(n log n). Appending to an array would be O(n^2)."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    def scan(array_col: Column) -> Column:
        exponents = sequence(lit(0), log2(size(array_col) + 1).cast("int"))
        return aggregate(exponents, array_col, scan_step)

    return let(values, scan)
