"""Helpers for building SQL expressions."""

from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_exprs(**expressions: str) -> list[Column]:
    """Return one column per expression, aliased to its keyword, for ``select`` and ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def text_literal(value: str) -> str:
    """Escape and quote a Python string as a SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def sql_string_list(values: Iterable[str]) -> str:
    """Return comma-separated SQL string literals, for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(text_literal, values))


def timestamp_literal(timestamp: datetime) -> str:
    """Return a UTC ``TIMESTAMP_NTZ`` literal in whole seconds. Naive values are treated as UTC."""
    utc_timestamp = timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp
    return f"TIMESTAMP_NTZ '{utc_timestamp:%Y-%m-%d %H:%M:%S}'"


def first_matching_label(*, otherwise: str | None = None, **conditions: str) -> str:
    """Build a ``CASE`` that returns the name of the first true condition, else ``otherwise``."""
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in conditions.items()
    )
    fallback = "NULL" if otherwise is None else text_literal(otherwise)
    return f"CASE {branches} ELSE {fallback} END"
