"""Exact substring deduplication across documents, using a depth-limited suffix array.

Suffixes are radix-sorted on their first ``window`` bytes only, so the groups that remain tied are
exactly the duplicate windows. Three techniques distribute the sort across a cluster:

* Windows are bucketed by their *anchor* (minimizer): the minimum hash of their half-length
  substrings. Adjacent windows usually share an anchor and are shuffled as one *segment*.
* Anchors are counted first. A window whose anchor occurs only once is unique and is skipped.
* To avoid skew, the windows of a hot anchor are bucketed individually, by a hash of all their bytes.

Hashes are used only for partitioning. Window equality is checked on the actual bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from freightbook.llm.arrays import (
    lengths_to_offsets,
    pack,
    positions_within_rows,
    rows_of,
    run_offsets,
    splitmix64,
    unpack,
)
from freightbook.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    build_message_headers,
    assign_buckets,
    lookup_corpus_counts,
)
from freightbook.llm.radix_sort import sliding_uint64, group_suffixes_by_prefix
from freightbook.llm.runtime import checkpoint_to_storage

WINDOW_BYTES = 50
HOT_ANCHOR_THRESHOLD = 50_000

# A segment's repeat mask has one bit per window.
_WINDOWS_PER_SEGMENT = 32
_ALL_REPEATED_MASK = np.uint32(2**_WINDOWS_PER_SEGMENT - 1)
# These limits bound the size of the working arrays regardless of document length.
_POSITION_BATCH_SIZE = 1 << 15
_SEGMENTS_PER_SLAB = 1 << 18
_MAX_DOC_ID = np.iinfo(np.int64).max
_REQUEST_SCHEMA = (
    "block long, bucket long, slab long, owners binary, windows binary, segments binary, "
    "onward binary"
)
_SENDER_SORT_KEYS = [("block", "ascending"), ("slab", "ascending")]
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs under a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` in UTF-8 bytes (end exclusive),
    and the ``kept`` bytes, which are binary because a span may split a character. Substrings are
    matched against the original input and never cross documents. Null, empty or short texts lose
    no bytes. Rows with the same id are not deduplicated against each other, and null ids sort last.
    ``hot_anchor`` and ``block_bytes`` affect only how the work is partitioned.
    Empty input returns no rows, and other columns are ignored regardless of their names.
    """
    if window < 2:
        raise ValueError("A window has at least two bytes.")
    blocks = Blocks.of(docs, block_bytes)
    deduplicator = _WindowDeduplicator(
        window, hot_anchor, buckets=blocks.count, regions=blocks.regions
    )
    counts = checkpoint_to_storage(
        blocks.count_keys(deduplicator.anchors), "anchor-counts"
    )
    requests = blocks.with_answers(counts, deduplicator.ask, _REQUEST_SCHEMA)
    response_schema = "block long, bucket long, slab long, answers binary"
    repeat_masks = blocks.answer(requests, deduplicator, response_schema)
    responses = repeat_masks.unionByName(counts, allowMissingColumns=True)
    return blocks.per_document(responses, deduplicator.cut, _RESULT_SCHEMA)


class _WindowRuns(NamedTuple):
    """Runs of consecutive windows, with the start position, window count and key of each run."""

    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray


class _DistinctSegments:
    """Deduplicated segments, each owned by the smallest ``doc_id`` that contains it."""

    def __init__(self, segments: pa.BinaryArray, doc_ids: np.ndarray):
        encoded = segments.dictionary_encode()
        self.segments = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.owners = np.full(len(self.segments), _MAX_DOC_ID)
        np.minimum.at(self.owners, self.codes, doc_ids)
        self._is_copy = doc_ids > self.owners[self.codes]

    def unfold(self, repeat_masks: np.ndarray) -> np.ndarray:
        """Expand the repeat masks of the distinct segments to all input segments."""
        return np.where(self._is_copy, _ALL_REPEATED_MASK, repeat_masks[self.codes])


@dataclass(frozen=True)
class _WindowDeduplicator:
    """Executor-side steps, run on a block's documents or on a relay's or bucket's segments."""

    window: int
    hot_anchor: int
    buckets: int
    regions: int

    def anchors(self, docs: pa.Table) -> np.ndarray:
        return self._anchor_runs(*unpack(docs["text"])).keys

    def ask(self, docs: pa.Table, counts: pa.Table) -> pa.Table:
        """Build the requests that route each distinct candidate segment to its bucket."""
        return pa.concat_tables(
            self._messages(
                docs["block"][0], slab, distinct, *np.divmod(buckets, self.regions)
            )
            for slab, (_, distinct, buckets) in enumerate(self._slabs(docs, counts))
        )

    def merge(self, messages: pa.Table) -> pa.Table:
        """Deduplicate a relay's segments and forward them to their buckets."""
        distinct, _, buckets = self._relayed(messages.sort_by(_SENDER_SORT_KEYS))
        return self._messages(
            messages["relay"][0], 0, distinct, buckets, np.zeros_like(buckets)
        )

    def judge(self, messages: pa.Table) -> pa.Table:
        """Sort a bucket's suffixes and flag the windows that also occur in an earlier document."""
        distinct, message_offsets = self._received(messages)
        data, offsets = unpack(distinct.segments)
        window_counts = np.diff(offsets) - (self.window - 1)
        segment_idx = rows_of(window_counts)
        window_idx = positions_within_rows(window_counts)
        tied, group_offsets = group_suffixes_by_prefix(
            data, offsets[segment_idx] + window_idx, self.window
        )
        owners = distinct.owners[segment_idx[tied]]
        duplicates = tied[
            owners
            > np.repeat(
                np.minimum.reduceat(owners, group_offsets[:-1]), np.diff(group_offsets)
            )
        ]

        repeat_masks = np.zeros(len(window_counts), np.uint32)
        np.add.at(
            repeat_masks,
            segment_idx[duplicates],
            (1 << window_idx[duplicates]).astype(np.uint32),
        )
        return _build_responses(
            messages, distinct.unfold(repeat_masks), message_offsets
        )

    def hand_back(self, messages: pa.Table, responses: pa.Table) -> pa.Table:
        """Route the buckets' repeat masks back through a relay to the requesting blocks."""
        messages = messages.sort_by(_SENDER_SORT_KEYS)
        distinct, message_offsets, buckets = self._relayed(messages)
        return _build_responses(
            messages,
            distinct.unfold(_lookup_repeat_masks(responses, buckets)),
            message_offsets,
        )

    def cut(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        """Remove the windows flagged in the repeat masks from the block's texts."""
        data, offsets = unpack(docs["text"])
        is_repeated = np.zeros(len(data), bool)
        counts = responses.filter(pc.field("slab").is_null())
        for slab, (segments, distinct, buckets) in enumerate(self._slabs(docs, counts)):
            repeat_masks = _lookup_repeat_masks(
                responses.filter(pc.field("slab") == slab), buckets // self.regions
            )
            repeat_masks = distinct.unfold(repeat_masks) & (1 << segments.windows) - 1
            for window_idx in range(_WINDOWS_PER_SEGMENT):
                is_repeated[
                    segments.starts[repeat_masks >> window_idx & 1 == 1] + window_idx
                ] = True
        spans, kept_bytes = _remove_repeated_windows(
            data, offsets, is_repeated, self.window
        )
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": spans,
                "kept": kept_bytes,
            }
        )

    def _messages(
        self,
        sender: pa.Scalar,
        slab: int,
        distinct: _DistinctSegments,
        destinations: np.ndarray,
        local_buckets: np.ndarray,
    ) -> pa.Table:
        """Build one message per destination. ``local_buckets`` index the buckets within a relay."""
        order = np.argsort(destinations, kind="stable")
        headers, offsets = build_message_headers(sender, destinations[order])
        data, byte_offsets = unpack(distinct.segments.take(order))
        window_counts = np.diff(byte_offsets) - (self.window - 1)
        payload = {
            "slab": np.full(len(offsets) - 1, slab),
            "owners": pack(distinct.owners[order], offsets),
            "windows": pack(window_counts.astype(np.uint8), offsets),
            "segments": pack(data, byte_offsets[offsets]),
            "onward": pack(
                local_buckets[order].astype(np.min_scalar_type(self.regions)), offsets
            ),
        }
        return pa.table(headers | payload)

    def _received(self, messages: pa.Table) -> tuple[_DistinctSegments, np.ndarray]:
        """Decode messages into their distinct segments and per-message segment offsets."""
        doc_ids, message_offsets = unpack(messages["owners"], np.int64)
        lengths = unpack(messages["windows"])[0].astype(np.int64) + (self.window - 1)
        segments = pack(unpack(messages["segments"])[0], lengths_to_offsets(lengths))
        return _DistinctSegments(segments, doc_ids), message_offsets

    def _relayed(
        self, messages: pa.Table
    ) -> tuple[_DistinctSegments, np.ndarray, np.ndarray]:
        """Decode a relay's messages like ``_received``, adding each distinct segment's bucket."""
        distinct, message_offsets = self._received(messages)
        local_buckets = np.empty(len(distinct.owners), np.int64)
        local_buckets[distinct.codes] = unpack(
            messages["onward"], np.min_scalar_type(self.regions)
        )[0]
        return (
            distinct,
            message_offsets,
            messages["bucket"][0].as_py() * self.regions + local_buckets,
        )

    def _anchor_runs(self, data: np.ndarray, offsets: np.ndarray) -> _WindowRuns:
        """Group a block's windows into runs that share an anchor and a document."""
        anchor_bytes = self.window // 2
        n_candidates = self.window - anchor_bytes + 1
        start_limits = np.maximum(offsets[:-1], offsets[1:] - self.window + 1)
        is_window_start = _spans_to_mask(offsets[:-1], start_limits, len(data))
        digits = sliding_uint64(np.concatenate([data, np.zeros(self.window, np.uint8)]))
        parts = []
        for batch_start in range(0, len(data) + 1, _POSITION_BATCH_SIZE):
            batch_mask = is_window_start[
                batch_start : batch_start + _POSITION_BATCH_SIZE
            ]
            batch_digits = digits[
                batch_start : batch_start + len(batch_mask) + self.window
            ].astype(np.uint64)
            n_hashes = len(batch_mask) + n_candidates - 1
            hashes = _hash_strings(
                lambda offset: batch_digits[offset : offset + n_hashes], anchor_bytes
            )
            anchors = _sliding_minimum(hashes | 1, n_candidates) * batch_mask
            run_bounds = run_offsets(anchors)
            is_valid_run = batch_mask[run_bounds[:-1]]
            starts = run_bounds[:-1][is_valid_run]
            parts.append(
                (
                    batch_start + starts,
                    np.diff(run_bounds)[is_valid_run],
                    splitmix64(anchors[starts]),
                )
            )
        return _WindowRuns(*map(np.concatenate, zip(*parts)))

    def _slabs(
        self, docs: pa.Table, counts: pa.Table
    ) -> Iterator[tuple[_WindowRuns, _DistinctSegments, np.ndarray]]:
        """Yield the segments of non-unique anchors and their buckets in bounded batches (slabs)."""
        data, offsets = unpack(docs["text"])
        doc_ids = docs["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
        runs = self._anchor_runs(data, offsets)
        anchor_counts = lookup_corpus_counts(runs.keys, counts)
        stride = np.where(anchor_counts > self.hot_anchor, 1, _WINDOWS_PER_SEGMENT)
        segment_offsets = lengths_to_offsets(
            -(-runs.windows // stride) * (anchor_counts > 1)
        )

        max_length = self.window + _WINDOWS_PER_SEGMENT - 1
        substrings = sliding_window_view(
            np.concatenate([data, np.zeros(max_length, np.uint8)]), max_length
        )
        digits = sliding_uint64(data)
        for slab_start in range(0, segment_offsets[-1] + 1, _SEGMENTS_PER_SLAB):
            segment_idx = np.arange(
                slab_start, min(slab_start + _SEGMENTS_PER_SLAB, segment_offsets[-1])
            )
            run_idx = np.searchsorted(segment_offsets, segment_idx, "right") - 1
            offset_in_run = (segment_idx - segment_offsets[run_idx]) * stride[run_idx]
            starts = runs.starts[run_idx] + offset_in_run
            window_counts = np.minimum(
                stride[run_idx], runs.windows[run_idx] - offset_in_run
            )
            keys, hot_idx = runs.keys[run_idx], np.flatnonzero(stride[run_idx] == 1)
            keys[hot_idx] = splitmix64(
                _hash_strings(
                    lambda offset: digits[starts[hot_idx] + offset], self.window
                )
            )

            lengths = window_counts + self.window - 1
            segment_bytes = substrings[starts][np.arange(max_length) < lengths[:, None]]
            segment_doc_ids = doc_ids[np.searchsorted(offsets, starts, "right") - 1]
            distinct = _DistinctSegments(
                pack(segment_bytes, lengths_to_offsets(lengths)), segment_doc_ids
            )
            buckets = np.empty(len(distinct.owners), np.int64)
            buckets[distinct.codes] = assign_buckets(keys, self.buckets)
            yield _WindowRuns(starts, window_counts, keys), distinct, buckets


def _build_responses(
    messages: pa.Table, repeat_masks: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    packed_masks = pack(repeat_masks, offsets)
    return messages.select(["block", "bucket", "slab"]).append_column(
        "answers", packed_masks
    )


def _lookup_repeat_masks(responses: pa.Table, destinations: np.ndarray) -> np.ndarray:
    """Return each segment's repeat mask, given the destination its request was sent to."""
    received, _ = unpack(responses["answers"], np.uint32)
    repeat_masks = np.empty_like(received)
    repeat_masks[np.argsort(destinations, kind="stable")] = received
    return repeat_masks


def _hash_strings(get_digits, length: int) -> np.ndarray:
    """Hash equal-length strings. ``get_digits(n)`` returns eight bytes of each from offset n."""
    hashes = np.uint64(0)
    for offset in range(0, length, 8):
        digits = get_digits(offset) >> 8 * max(0, offset + 8 - length)
        hashes = (hashes + digits) * np.uint64(0x9E3779B97F4A7C15)
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by the spans, which must be sorted and disjoint."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def _remove_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, is_repeated: np.ndarray, window: int
) -> tuple[pa.ListArray, pa.BinaryArray]:
    """Return each document's merged spans of repeated windows, and its remaining bytes."""
    edges = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
    starts = edges[::2]
    ends = edges[1::2] + window - 1
    doc_idx = np.searchsorted(offsets, starts, "right") - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    doc_idx = doc_idx[is_boundary[:-1]]

    span_offsets = np.searchsorted(doc_idx, np.arange(len(offsets)))
    bounds = [starts - offsets[doc_idx], ends - offsets[doc_idx]]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    kept_offsets = offsets - lengths_to_offsets(ends - starts)[span_offsets]
    kept_bytes = pack(data[~_spans_to_mask(starts, ends, len(data))], kept_offsets)
    return pa.ListArray.from_arrays(span_offsets, spans), kept_bytes
