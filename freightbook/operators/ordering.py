"""Globally ordered window operations that avoid a single-partition sort.

Rows are range-partitioned by the sort keys. A row's global position is its index within its partition
plus the row count of all earlier partitions. A hot client can span partitions, which avoids skew.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from freightbook.functions.sql import aliased_exprs
from freightbook.sources.scratch import materialize

BLOCK_ROWS = 1024


def with_row_number(
    df: DataFrame, order: Sequence[str], name: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers starting at ``first``. ``order`` must have no ties."""
    # The low 33 bits of a monotonically increasing ID are the row's index within its partition.
    row_index_expr = "monotonically_increasing_id() & (shiftleft(1L, 33) - 1)"
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = sorted_df.select(
        "*", *aliased_exprs(_range="spark_partition_id()", _place=row_index_expr)
    )
    materialized_df = materialize(indexed_df, "numbered")
    row_number_expr = f"{first}L + {_range_offset_expr(materialized_df, '1')} + _place"
    return materialized_df.select(
        *df.columns, *aliased_exprs(**{name: row_number_expr})
    )


def with_running_count(
    df: DataFrame, order: Sequence[str], counted: str, name: str
) -> DataFrame:
    """Add a running count of rows matching the predicate ``counted``, including the current row."""
    return with_running_total(df, order, f"if({counted}, 1, 0)", name)


def with_running_total(
    df: DataFrame, order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add a running sum of the integer expression ``value``, including the current row."""
    partitioned_df = df.repartitionByRange(*order).select(
        "*", *aliased_exprs(_range="spark_partition_id()")
    )
    materialized_df = materialize(partitioned_df, "ranges")
    partition_sum_expr = (
        f"sum({value}) OVER (PARTITION BY _range ORDER BY {', '.join(order)})"
    )
    total_expr = f"{_range_offset_expr(materialized_df, value)} + {partition_sum_expr}"
    return materialized_df.select(*df.columns, *aliased_exprs(**{name: total_expr}))


def with_preceding_values(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    value: str,
    length: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``history``: an array of ``value`` from up to ``length`` preceding rows in the same group.

    The window is partitioned into blocks of ``block_rows`` rows rather than whole groups. The trailing
    rows of each block are replicated into the next, so every row has its full lookback window.
    """
    block_size = max(block_rows, length)
    block_id_expr = f"_position DIV {block_size}"
    target_blocks_expr = (
        f"explode(sequence({block_id_expr}, (_position + {length}) DIV {block_size}))"
    )
    history_expr = f"""collect_list({value}) OVER (
        PARTITION BY _block, {group} ORDER BY _position
        ROWS BETWEEN {length} PRECEDING AND 1 PRECEDING)"""
    return (
        with_row_number(df, [group, *order], "_position", first=0)
        .select("*", *aliased_exprs(_block=target_blocks_expr))
        .select("*", *aliased_exprs(history=history_expr))
        .filter(f"_block = {block_id_expr}")
        .drop("_position", "_block")
    )


def _range_offset_expr(partitioned_df: DataFrame, value: str) -> str:
    """Build SQL for the sum of ``value`` before each ``_range``. Collects one total per shuffle partition."""
    totals = dict(
        partitioned_df.groupBy("_range")
        .agg(*aliased_exprs(size=f"sum({value})"))
        .collect()
    )
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    return f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
