"""A word-level Aho-Corasick automaton, stored in flat arrays shared by an executor's workers.

States are numbered breadth-first, and within a level by parent and word. Their incoming edges then
form one sorted array, so binary search replaces per-state transition tables. This takes 13 bytes
per state, or about 20 per byte of text when the patterns are the text's 10-word windows.
"""

from dataclasses import dataclass, fields
from functools import cache
from uuid import uuid4

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from freightbook.llm.arrays import positions_within_rows, rows_of, run_offsets
from freightbook.sources.folders import open_location
from freightbook.sources.scratch import get_application_folder

ROOT = 0
# Text is split into lanes of this many words, which advance together in vectorized steps.
LANE_WORDS = 64

_UNKNOWN = -1
_NO_EDGE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Automaton:
    """Matches word patterns, each tagged with an integer *owner* id. Words are 64-bit hashes.

    Attributes:
        vocabulary: The sorted distinct words of the patterns. A word's id is its index here.
        edges: The incoming edge of state s at index s - 1, packed as ``parent << 32 | word_id``.
        failures: Each state's failure link, i.e. the state of its longest proper suffix.
        matched: For each state, the length of the longest pattern that ends there.
        owned: One entry per pattern, packed as ``final_state << 32 | owner`` and sorted.
    """

    vocabulary: np.ndarray
    edges: np.ndarray
    failures: np.ndarray
    matched: np.ndarray
    owned: np.ndarray

    @classmethod
    def of(
        cls,
        words: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        owners: np.ndarray,
    ) -> "Automaton":
        """Build the automaton for the patterns ``words[start:start + length]``, level by level."""
        vocabulary, word_ids = np.unique(words, return_inverse=True)
        max_states = int(lengths.sum()) + 1
        max_length = int(lengths.max(initial=0))
        edges = np.empty(max_states, np.int64)
        failures = np.zeros(max_states, np.int32)
        matched = np.zeros(max_states, np.min_scalar_type(max_length))
        states, n_states = np.full(len(starts), ROOT), 1
        for depth in range(max_length):
            is_active = lengths > depth
            keys = states[is_active] << 32 | word_ids[starts[is_active] + depth]
            keys, key_indices = np.unique(keys, return_inverse=True)
            states[is_active] = n_states + key_indices
            level = slice(n_states, n_states + len(keys))
            if depth:
                edges[n_states - 1] = _NO_EDGE
                partial_automaton = cls(
                    vocabulary, edges[:n_states], failures, matched, keys[:0]
                )
                failures[level] = partial_automaton._step(
                    failures[keys >> 32], keys & 0xFFFFFFFF
                )
            edges[level.start - 1 : level.stop - 1] = keys
            matched[level] = matched[failures[level]]
            matched[states[lengths == depth + 1]] = depth + 1
            n_states = level.stop
        edges[n_states - 1] = _NO_EDGE
        state_owners = np.sort(states << 32 | owners)
        state_arrays = (array[:n_states] for array in (edges, failures, matched))
        return cls(
            vocabulary, *state_arrays, state_owners[run_offsets(state_owners)[:-1]]
        )

    def scan(
        self, words: np.ndarray, n_words: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Return the state after each word of the texts, for patterns up to ``max_length`` words.

        A state depends on at most that many words, so each lane overlaps the previous by that much.
        """
        if not len(words) or not len(self.vocabulary):
            return np.full(len(words), ROOT)
        word_ids = np.searchsorted(self.vocabulary, words).clip(
            max=len(self.vocabulary) - 1
        )
        positions = np.arange(len(words)) + rows_of(n_words)
        stream = np.full(
            max_length + (positions[-1] // LANE_WORDS + 1) * LANE_WORDS, _UNKNOWN
        )
        stream[max_length + positions] = np.where(
            self.vocabulary[word_ids] == words, word_ids, _UNKNOWN
        )
        lanes = sliding_window_view(stream, max_length + LANE_WORDS)[::LANE_WORDS]
        states_by_step = [np.full(len(lanes), ROOT)]
        for column in lanes.T:
            states_by_step.append(self._step(states_by_step[-1], column))
        return np.column_stack(states_by_step[-LANE_WORDS:]).ravel()[positions]

    def owners_at(self, states: np.ndarray) -> np.ndarray:
        """Return the sorted distinct owners of all patterns that end in any of the states."""
        suffix_states = [states]
        while len(states := states[self.matched[states] > 0]):
            suffix_states.append(states := self.failures[states])
        end_states = np.unique(np.concatenate(suffix_states)).astype(np.int64)
        starts, stops = np.searchsorted(
            self.owned, [end_states << 32, end_states + 1 << 32]
        )
        counts = stops - starts
        return np.unique(
            self.owned[np.repeat(starts, counts) + positions_within_rows(counts)]
            & 0xFFFFFFFF
        )

    def arrays(self) -> list[np.ndarray]:
        return [getattr(self, field.name) for field in fields(self)]

    def _step(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Advance each lane by one word, following failure links until a state has an edge for it."""
        next_states = np.full(len(states), ROOT)
        active_lanes = np.flatnonzero(word_ids != _UNKNOWN)
        states = states[active_lanes]
        while len(active_lanes):
            keys = states.astype(np.int64) << 32 | word_ids[active_lanes]
            edge_indices = np.searchsorted(self.edges, keys)
            has_edge = self.edges[edge_indices] == keys
            next_states[active_lanes[has_edge]] = edge_indices[has_edge] + 1
            needs_fallback = ~has_edge & (states != ROOT)
            active_lanes = active_lanes[needs_fallback]
            states = self.failures[states[needs_fallback]]
        return next_states


@dataclass(frozen=True)
class SharedArrays:
    """Arrays stored in a file that each executor fetches once and its workers memory-map.

    Unlike a broadcast variable, this uses no heap, and the OS keeps only the pages in use resident.
    """

    name: str
    layout: tuple[tuple[str, int, int], ...]

    @classmethod
    def of(cls, spark: SparkSession, arrays: list[np.ndarray]) -> "SharedArrays":
        folder = get_application_folder(spark)
        name = f"arrays-{uuid4().hex}.bin"
        layout = []
        file_system, root = open_location(folder)
        with file_system.open_output_stream(f"{root}/{name}", compression=None) as sink:
            for array in arrays:
                layout.append((array.dtype.str, len(array), sink.tell()))
                sink.write(array)
                sink.write(bytes(8 - array.nbytes % 8))
        spark.sparkContext.addFile(f"{folder}/{name}")
        return cls(name, tuple(layout))

    def open(self) -> list[np.ndarray]:
        """Return read-only views of the arrays. Call this from within a task."""
        return [
            np.frombuffer(_memory_map_file(self.name), *array_spec)
            for array_spec in self.layout
        ]


@cache
def _memory_map_file(name: str) -> np.memmap:
    return np.memmap(SparkFiles.get(name), mode="r")
