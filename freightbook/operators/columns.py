"""Helpers for adding and reshaping columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame


def with_columns_evaluated_once(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns so that each is evaluated exactly once per row.

    The optimizer inlines a projected expression into every filter and lambda that uses it, which
    would reparse a file for each of its records. A generator acts as a barrier to that inlining.
    """
    struct_fields = ", ".join(
        f"'{name}', {expression}" for name, expression in expressions.items()
    )
    return rows.selectExpr("*", f"inline(array(named_struct({struct_fields})))")


def map_columns_to_array(
    build_expr: Callable[[str], str], columns: Sequence[str]
) -> str:
    """Return an array expression that applies ``build_expr`` to several columns of the same type.

    Repeating a long expression per column makes Spark generate a method too large for the JVM to
    compile. A single lambda over all the columns runs about three times as fast.
    """
    return f"transform(array({', '.join(columns)}), value -> {build_expr('value')})"


def transform_columns(
    rows: DataFrame, build_expr: Callable[[str], str], columns: Sequence[str]
) -> DataFrame:
    """Replace each of ``columns`` with the result of applying ``build_expr`` to it."""
    replacements = {
        name: f"get(_results, {index}) AS {name}" for index, name in enumerate(columns)
    }
    with_results = rows.selectExpr(
        "*", f"{map_columns_to_array(build_expr, columns)} AS _results"
    )
    return with_results.selectExpr(
        *(replacements.get(name, name) for name in rows.columns)
    )


def cells(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into rows of ``keys``, ``column_name`` and ``value``."""
    return rows.unpivot(list(keys), list(columns), "column_name", "value")
