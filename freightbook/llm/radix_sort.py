"""Depth-limited suffix array construction using most-significant-digit (MSD) radix sort."""

import numpy as np

from freightbook.llm.arrays import rows_of, run_offsets


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8 bytes at each position as a big-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def group_suffixes_by_prefix(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group suffixes that share their first ``depth`` bytes, with groups sorted in byte order.

    Returns indices into ``starts`` and the group offsets. Each pass sorts every group by its next
    digit, which is as many bytes as fit in a 64-bit key alongside the group id. Singleton groups
    are dropped after each pass, and bytes beyond ``depth`` are never compared.
    """
    digits = sliding_uint64(data)
    indices = np.arange(len(starts))
    group_ids = np.zeros(len(starts), np.uint64)
    sorted_bytes = 0
    while sorted_bytes < depth and len(indices):
        width = min((63 - int(group_ids[-1]).bit_length()) // 8, depth - sorted_bytes)
        keys = (
            group_ids << 8 * width
            | digits[starts[indices] + sorted_bytes] >> 64 - 8 * width
        )
        order = np.argsort(keys, kind="stable")
        group_sizes = np.diff(run_offsets(keys[order]))
        indices = indices[order[np.repeat(group_sizes > 1, group_sizes)]]
        group_ids = rows_of(group_sizes[group_sizes > 1]).astype(np.uint64)
        sorted_bytes += width
    return indices, run_offsets(group_ids)
