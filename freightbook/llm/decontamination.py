"""Benchmark decontamination: find test questions and answers in a corpus using Aho-Corasick.

Documents and benchmark items are both normalised to words, with A-Z lowercased. A single automaton
holds every word window (n-gram) of every item, regardless of benchmark size. It is built once on
the driver and shared as described in ``automaton``. Each document is scanned once, without a
shuffle, and its matches are mapped back to offsets in the original text.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode
from pyspark.sql.pandas.types import from_arrow_type

from freightbook.llm.arrays import (
    lengths_to_offsets,
    pack,
    positions_within_rows,
    unpack,
)
from freightbook.llm.automaton import Automaton, SharedArrays
from freightbook.llm.corpus import text_or_empty
from freightbook.llm.runtime import make_arrow_udf
from freightbook.llm.words import hash_words

WINDOW_WORDS = 10

# Word characters are ASCII letters, ASCII digits and all non-ASCII characters.
_WORD_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_SPAN_TYPE = pa.struct(
    dict.fromkeys(("start", "end", "first_word", "n_words"), pa.int64())
)
_CONTAMINATION_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` for each document.

    Each of a benchmark item's ``fields``, such as its question and answer, is split into sliding
    windows of ``window`` words, or a single window if it is shorter. ``n_hit`` counts the document
    words covered by a matching window, and ``item_ids`` lists the matched items, sorted as strings.
    A span is a run of matched words, with ``start`` and ``end`` in code points of the original text.

    Null texts, texts without words and an empty benchmark produce no matches. An item with a null
    id still matches but is not listed, and duplicate items are listed once. Rows are processed
    independently, so each input row yields one output row, including duplicates, and an empty input
    yields an empty result. Other columns are ignored.
    """
    contamination = _contamination_column(benchmark, fields, window)
    return docs.select("doc_id", contamination.alias("finding")).select(
        "doc_id", "finding.*"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Return the documents with no ``find_contamination`` matches, keeping all columns."""
    return docs.where(_contamination_column(benchmark, fields, window)["n_hit"] == 0)


def _contamination_column(
    benchmark: DataFrame, fields: Sequence[str], window: int
) -> Column:
    spark = benchmark.sparkSession
    shared_arrays = SharedArrays.of(
        spark, _build_benchmark_automaton(benchmark, fields, window)
    )

    def scan_texts(texts: pa.Array) -> pa.Array:
        *automaton_arrays, id_bytes, id_offsets = shared_arrays.open()
        return _scan_batch(
            texts, Automaton(*automaton_arrays), pack(id_bytes, id_offsets), window
        )

    return make_arrow_udf(
        spark, scan_texts, from_arrow_type(_CONTAMINATION_TYPE).simpleString()
    )(text_or_empty())


def _build_benchmark_automaton(
    benchmark: DataFrame, fields: Sequence[str], window: int
) -> list[np.ndarray]:
    """Return the automaton's arrays and the sorted item ids. An out-of-range item index means a null id."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        word_hashes, n_words = _tokenize_and_hash(texts)
        return pack(word_hashes, lengths_to_offsets(n_words))

    texts = explode(array(*(col(field).cast("string") for field in fields)))
    items = (
        benchmark.select(
            col("item_id").cast("string").alias("item_id"), texts.alias("text")
        )
        .where("text != ''")
        .distinct()
        .select(
            "item_id",
            make_arrow_udf(benchmark.sparkSession, hash_texts, "binary")("text"),
        )
        .toArrow()
    )
    item_ids = pc.unique(items["item_id"]).drop_null().sort()
    item_indices = (
        pc.index_in(items["item_id"], item_ids).fill_null(len(item_ids)).to_numpy()
    )
    word_hashes, offsets = unpack(items[1], np.uint64)
    n_words = np.diff(offsets)
    n_windows = np.maximum(n_words - window + 1, n_words > 0)
    window_starts = np.repeat(offsets[:-1], n_windows) + positions_within_rows(
        n_windows
    )
    window_lengths = np.repeat(
        np.minimum(n_words, window).astype(np.min_scalar_type(window)), n_windows
    )
    automaton = Automaton.of(
        word_hashes, window_starts, window_lengths, np.repeat(item_indices, n_windows)
    )
    return [*automaton.arrays(), *unpack(item_ids)]


def _scan_batch(
    texts: pa.Array, automaton: Automaton, item_ids: pa.Array, window: int
) -> pa.Array:
    (data, byte_offsets), (word_hashes, n_words) = unpack(texts), _tokenize_and_hash(
        texts
    )
    states = automaton.scan(word_hashes, n_words, window)
    word_offsets = lengths_to_offsets(n_words)
    match_lengths = automaton.matched[states]
    results = [(count, 0, [], []) for count in n_words.tolist()]
    for row in np.unique(
        np.searchsorted(word_offsets, np.flatnonzero(match_lengths), "right") - 1
    ):
        row_slice = slice(word_offsets[row], word_offsets[row + 1])
        item_indices = automaton.owners_at(
            states[row_slice][match_lengths[row_slice] > 0]
        )
        spans = _find_matched_spans(
            data[byte_offsets[row] : byte_offsets[row + 1]], match_lengths[row_slice]
        )
        matched_ids = item_ids.take(
            item_indices[item_indices < len(item_ids)]
        ).to_pylist()
        results[row] = (
            n_words[row],
            sum(span[3] for span in spans),
            matched_ids,
            spans,
        )
    return pa.array(results, _CONTAMINATION_TYPE)


def _find_matched_spans(text: np.ndarray, match_lengths: np.ndarray) -> list[tuple]:
    """Return the spans of matched words in a UTF-8 text, given the match length ending at each word."""
    end_idx = np.flatnonzero(match_lengths) + 1
    start_counts = np.bincount(
        end_idx - match_lengths[end_idx - 1], minlength=len(match_lengths) + 1
    )
    start_idx, end_idx = _find_true_runs(
        np.cumsum(start_counts - np.bincount(end_idx, minlength=len(start_counts))) > 0
    )
    word_starts, word_ends = _find_true_runs(_normalize_bytes(text) != ord(" "))
    char_offsets = np.flatnonzero(text & 0xC0 != 0x80)
    char_starts, char_ends = np.searchsorted(
        char_offsets, [word_starts[start_idx], word_ends[end_idx - 1]]
    )
    return list(zip(char_starts, char_ends, start_idx, end_idx - start_idx))


def _tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = unpack(texts)
    return hash_words(pack(_normalize_bytes(data), offsets).view(pa.string()))


def _normalize_bytes(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(_WORD_NORMALIZATION_TABLE), np.uint8)


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end indices of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
