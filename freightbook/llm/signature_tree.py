"""A signature tree for similarity self-joins over a bounded number of token sets.

Each leaf is one set's bitmap, with a dedicated bit for each token that occurs in two or more sets.
An internal node stores the OR of its children's bitmaps and their size range. The number of bits
two nodes share is an upper bound on the overlap of any two sets below them, and is exact at leaves.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from freightbook.llm.arrays import rows_of

FANOUT = 4
# Maximum number of bitmap words and node pairs compared in one traversal step.
_WORD_BATCH_SIZE = 1 << 20
_PAIR_BATCH_SIZE = 1 << 13


class _Level(NamedTuple):
    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "_Level":
        child_starts = np.arange(0, len(self.smallest), FANOUT)
        return _Level(
            np.bitwise_or.reduceat(self.bitmaps, child_starts),
            np.minimum.reduceat(self.smallest, child_starts),
            np.maximum.reduceat(self.largest, child_starts),
        )


class SignatureTree:
    """A tree over the sets ``tokens[offsets[i]:offsets[i + 1]]``, with leaves sorted by set size.

    Tokens known to be unique to one set may be omitted, as long as ``sizes`` includes them.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, sizes: np.ndarray):
        self._sets = np.argsort(sizes, kind="stable")
        _, codes, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        is_shared = counts > 1
        shared_mask = is_shared[codes]
        bit_indices = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
        leaf_indices = np.argsort(self._sets)[rows_of(np.diff(offsets))[shared_mask]]
        width = int(is_shared.sum()) // 64 + 1
        bitmaps = np.zeros(len(sizes) * width, np.uint64)
        np.add.at(
            bitmaps,
            leaf_indices * width + bit_indices // 64,
            1 << (bit_indices % 64).astype(np.uint64),
        )

        self._levels = [
            _Level(bitmaps.reshape(-1, width), sizes[self._sets], sizes[self._sets])
        ]
        while len(self._levels[-1].smallest) > 1:
            self._levels.append(self._levels[-1].parents())
        self._step = max(1, min(_PAIR_BATCH_SIZE, _WORD_BATCH_SIZE // width))

    def similar(
        self, threshold: Fraction, component_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (left set, right set, overlap) that meet the Jaccard threshold.

        Sets in the same component are not compared. The caller may merge components between
        batches by updating ``component_ids`` in place.
        """
        root = np.zeros(1, np.int64)
        stack = [(len(self._levels) - 1, root, root)]
        while stack:
            height, left, right = stack.pop()
            left, right = self._of_several_classes(height, left, right, component_ids)
            left, right, overlap = self._within_reach(height, left, right, threshold)
            if not len(left):
                continue
            if height == 0:
                yield self._sets[left], self._sets[right], overlap
                continue
            left, right = self._children(height, left, right)
            for start in range(0, len(left), self._step):
                batch = slice(start, start + self._step)
                stack.append((height - 1, left[batch], right[batch]))

    def connect(self, threshold: Fraction, component_ids: np.ndarray) -> np.ndarray:
        """Merge components that contain similar sets, labelling each result with its smallest id.

        A group of near-duplicates merges into one component in roughly one comparison per member.
        """
        unique_ids, root = np.unique(component_ids, return_inverse=True)
        for left, right, _ in self.similar(threshold, root):
            while (unmerged := root[left] != root[right]).any():
                left, right = left[unmerged], right[unmerged]
                parent = np.arange(len(unique_ids))
                edge_roots = root[left], root[right]
                np.minimum.at(parent, np.maximum(*edge_roots), np.minimum(*edge_roots))
                while not np.array_equal(grandparent := parent[parent], parent):
                    parent = grandparent
                root[:] = parent[root]
        return unique_ids[root]

    def _of_several_classes(
        self,
        height: int,
        left: np.ndarray,
        right: np.ndarray,
        component_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        leaf_components = component_ids[self._sets]
        leaf_starts = np.arange(0, len(component_ids), FANOUT**height)
        min_id = np.minimum.reduceat(leaf_components, leaf_starts)
        max_id = np.maximum.reduceat(leaf_components, leaf_starts)
        crosses_components = (min_id[left] != max_id[right]) | (
            max_id[left] != min_id[right]
        )
        return left[crosses_components], right[crosses_components]

    def _within_reach(
        self, height: int, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bitmaps, min_size, max_size = self._levels[height]
        shared_bits = np.bitwise_count(bitmaps[left] & bitmaps[right]).sum(
            axis=1, dtype=np.int64
        )
        overlap = np.minimum(shared_bits, np.minimum(max_size[left], max_size[right]))
        union = (
            np.maximum(min_size[left], overlap)
            + np.maximum(min_size[right], overlap)
            - overlap
        )
        meets_threshold = overlap * threshold.denominator >= union * threshold.numerator
        return left[meets_threshold], right[meets_threshold], overlap[meets_threshold]

    def _children(
        self, height: int, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        left_offsets, right_offsets = np.divmod(np.arange(FANOUT**2), FANOUT)
        left = (FANOUT * left[:, None] + left_offsets).ravel()
        right = (FANOUT * right[:, None] + right_offsets).ravel()
        is_valid = (left <= right) & (right < len(self._levels[height - 1].smallest))
        return left[is_valid], right[is_valid]
