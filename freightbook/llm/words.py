"""Compute 64-bit hashes of the words and word n-grams (shingles) in a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from freightbook.llm.arrays import (
    to_bytes_list,
    lengths_to_offsets,
    positions_within_rows,
    rows_of,
    splitmix64,
)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return ordered word hashes and per-text counts."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, to_bytes_list(encoded.dictionary)), np.uint64
    )
    is_word = pc.binary_length(words).to_numpy() > 0
    text_idx = pc.list_parent_indices(word_lists).to_numpy()[is_word]
    return hashes[encoded.indices.to_numpy()[is_word]], np.bincount(
        text_idx, minlength=len(texts)
    )


def hash_shingles(
    word_hashes: np.ndarray, n_words: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes and per-text counts. A non-empty text below the size is one shingle."""
    # Zero-pad after each text so that its shingles cannot extend into the next one.
    padding = shingle_size - 1
    padded = np.zeros(len(word_hashes) + padding * (len(n_words) + 1), np.uint64)
    padded[np.arange(len(word_hashes)) + padding * rows_of(n_words)] = word_hashes
    hashes = np.zeros(len(padded) - padding, np.uint64)
    for offset in range(shingle_size):
        hashes = splitmix64(hashes + padded[offset : offset + len(hashes)])
    counts = np.maximum(n_words - padding, n_words > 0)
    return (
        hashes[
            np.repeat(lengths_to_offsets(n_words + padding)[:-1], counts)
            + positions_within_rows(counts)
        ],
        counts,
    )
