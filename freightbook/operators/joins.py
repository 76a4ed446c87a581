"""Joins to a lookup with one row per key, written so that Spark can split skewed keys.

Adaptive query execution splits a skewed key only if both sides of the join come directly from a
shuffle. A side that was just grouped by the join key does not, so a plain join sends all rows of the
skewed key to one task. A null-safe join derives its own join keys, which adds a cheap shuffle to the
grouped side. It also lets a null key match like any other value, as it does in a ``groupBy``.

No join hints are used, so Spark broadcasts a side only after checking its size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from freightbook.functions.sql import aliased_exprs


def left_join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the non-key columns of ``lookup`` to each row; they are null for unmatched keys."""
    return _join(df, lookup, keys, "left")


def flag_matching_keys(df: DataFrame, keys: DataFrame, flag_column: str) -> DataFrame:
    """Add a boolean column for whether a row's key is in ``keys``, which must be distinct."""
    flagged = left_join_lookup(
        df, keys.selectExpr("*", f"true AS {flag_column}"), keys.columns
    )
    return flagged.withColumn(flag_column, expr(f"{flag_column} IS NOT NULL"))


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all of its columns."""
    return _join(df, keys, keys.columns, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``, the complement of ``semi_join``."""
    return _join(df, keys, keys.columns, "left_anti")


def prefilter_history(
    history: DataFrame, current_run: DataFrame, **key_exprs: str
) -> DataFrame:
    """Filter ``history`` to the rows that the current run can match.

    ``key_exprs`` maps a history column to an expression over the run. An outer join shuffles the
    entire history, however few files the run has. With this prefilter, the keys of a small run are
    broadcast and the history is only scanned.
    """
    return semi_join(history, current_run.select(*aliased_exprs(**key_exprs)))


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), expr(join_condition), how
    ).drop(*key_aliases.values())
