"""Compaction of the small files that repeated loads leave in a table."""

from math import ceil

from freightbook.operators.partitioning import range_partition
from freightbook.sources.file_list import publish_file_list
from freightbook.sources.table import Table

TARGET_FILE_BYTES = 128 << 20
# Each file is sorted by one task, where a value takes about 16 bytes regardless of its compressed size.
MOST_VALUES_PER_FILE = 64 << 20


def compact(
    table: Table, cluster_by: str, target_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Rewrite files smaller than a quarter of the target size, and return the number replaced.

    Each rewrite is an atomic commit, so readers see every row exactly once even if the job fails.
    Rows are clustered by ``cluster_by``, so a later repair of one batch touches few files. At most
    one small file remains afterwards, so compacting again rewrites nothing. The new file list is
    published for external readers. Replaced files are then cleaned up as far as
    ``Table.free_space`` allows; ``Table.leftovers`` lists the rest.

    If rows compress so well that a file of the target size would exceed ``MOST_VALUES_PER_FILE``,
    they are split across more files, each at least a third of the target size.
    """
    num_replaced = 0
    # Small files are mostly overhead, so the compacted output may need another pass.
    while len(small_files := _find_small_files(table, target_bytes // 4)) > 1:
        df = table.read_files(small_files)
        n_rows = df.count()
        num_files = _target_file_count(
            sum(small_files.values()), n_rows * len(df.columns), target_bytes
        )
        # Salt the key so that a batch larger than one file can span multiple partitions.
        salted_df = df.selectExpr(
            "*", "xxhash64(_metadata.file_name, _metadata.row_index) AS _salt"
        )
        partitioned_df = range_partition(
            salted_df, n_rows, num_files, cluster_by, "_salt"
        )
        table.replace_files(
            small_files, partitioned_df.sortWithinPartitions(cluster_by)
        )
        num_replaced += len(small_files)
    publish_file_list(table)
    table.free_space()
    return num_replaced


def _target_file_count(stored_bytes: int, num_values: int, target_bytes: int) -> int:
    min_files_for_sort = min(
        ceil(num_values / MOST_VALUES_PER_FILE), 3 * stored_bytes // target_bytes
    )
    return max(ceil(stored_bytes / target_bytes), min_files_for_sort)


def _find_small_files(table: Table, limit: int) -> dict[str, int]:
    return {path: size for path, size in table.file_sizes().items() if size < limit}
