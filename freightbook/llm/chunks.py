"""Batch tokenization that encodes each distinct chunk of text only once.

A chunk is roughly one word. Texts are split only at boundaries shared by any pre-tokenizer that
separates letters, punctuation and whitespace: before a word's leading space, between a letter and
a punctuation mark, and at the start of a line that follows a sentence. Splitting and dictionary
encoding are vectorised, and only uncached chunks are passed to the tokenizer.
"""

import re
from abc import ABC, abstractmethod
from array import array
from collections.abc import Callable
from functools import cached_property
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from freightbook.llm.arrays import to_bytes_list, pack, unpack

_MAX_CACHED_CHUNK_LENGTH = 32

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
# Lookup table: whether a pair of UTF-8 bytes ends with a Latin letter.
_ENDS_LETTER = np.zeros((256, 256), bool)
_ENDS_LETTER[:, list(ascii_letters.encode())] = True
_ENDS_LETTER[
    0xC3, [letter.encode()[1] for letter in _LATIN_LETTERS if letter >= "À"]
] = True
# Punctuation, excluding the apostrophe and the characters used in special tokens.
_IS_PUNCTUATION = np.isin(
    np.arange(256), [ord(char) for char in punctuation if char not in "'<>[]|_"]
)
# All bytes except those that can start UTF-8 whitespace and the "<" that starts special tokens.
_BEGINS_WORD = ~np.isin(
    np.arange(256), [*range(0x21), ord("<"), 0xC2, 0xE1, 0xE2, 0xE3]
)
_PROBE_TEXT = "It's  said, e.g. by 12 of them... and\n  déjà vu.\n\n Next,one (x) y  "


class ChunkEncoder(ABC):
    """Broadcastable wrapper around a tokenizer file. Lookup tables are built lazily on first use."""

    # Maximum number of short chunks cached per Python worker, at about 150 bytes each.
    remembered_chunks = 600_000

    def __init__(self, tokenizer_path: str):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._remembered: dict[bytes, bytes] = {}
        tokenizer = self._load()
        self.vocabulary_size = max(tokenizer.get_vocab().values()) + 1
        if not _supports_chunking(tokenizer):
            raise ValueError(
                f"{tokenizer_path} forms tokens across words or punctuation."
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, offsets = unpack(texts)
        boundaries = _find_chunk_boundaries(data, offsets)
        chunks = pack(data, boundaries).dictionary_encode()
        ids_by_chunk = pa.array(
            self._look_up(to_bytes_list(chunks.dictionary)), pa.large_binary()
        )
        ids, id_offsets = unpack(ids_by_chunk.take(chunks.indices), np.int32)
        return ids, id_offsets[np.searchsorted(boundaries, offsets)]

    @abstractmethod
    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Return the token ids of each chunk, packed as 32-bit integers."""

    def _look_up(self, chunks: list[bytes]) -> list[bytes]:
        results = list(map(self._remembered.get, chunks))
        cache_misses = [i for i, ids in enumerate(results) if ids is None]
        encoded = self._encode_chunks(
            [chunks[i].decode(errors="replace") for i in cache_misses]
        )
        has_capacity = (
            len(self._remembered) + len(cache_misses) <= self.remembered_chunks
        )
        for i, ids in zip(cache_misses, encoded):
            results[i] = ids
            if has_capacity and len(chunks[i]) <= _MAX_CACHED_CHUNK_LENGTH:
                self._remembered[chunks[i]] = ids
        return results

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._load()

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class LibraryEncoder(ChunkEncoder):
    """Encoder backed by the ``tokenizers`` library. Does not add special tokens.

    A special token that appears in a text is encoded as its id, unless ``specials_as_text`` is set.
    """

    def __init__(self, tokenizer_path: str, specials_as_text: bool = False):
        super().__init__(tokenizer_path)
        self._specials_as_text = specials_as_text

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        tokenizer, (translation_table, is_plain_word) = (
            self._tokenizer,
            self._plain_words,
        )
        tokenizer.encode_special_tokens = self._specials_as_text
        tokenize = tokenizer.model.tokenize
        encoded = (
            (
                [token.id for token in tokenize(chunk.translate(translation_table))]
                if is_plain_word(chunk)
                else tokenizer.encode(chunk, add_special_tokens=False).ids
            )
            for chunk in chunks
        )
        return [array("i", ids).tobytes() for ids in encoded]

    @cached_property
    def _plain_words(self) -> tuple[dict[int, str], Callable[[str], object]]:
        """Fast path for Latin-letter words: a translation table and a predicate for eligible words.

        Normalisation and pre-tokenization dominate the library's run time. For these words both
        operate per character, so the result is precomputed once for each letter.
        """
        tokenizer = self._tokenizer

        def pre_tokenize(text: str) -> list[str]:
            text = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return [
                piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
            ]

        translation_table = {
            ord(char): "".join(pre_tokenize(char)) for char in f" {_LATIN_LETTERS}"
        }
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        supports_fast_path = not any(
            token.strip().isalpha() for token in added_tokens
        ) and all(
            pre_tokenize(word) == [word.translate(translation_table)]
            for word in (_LATIN_LETTERS, f" {_LATIN_LETTERS[::-1]}")
        )
        return (
            translation_table,
            re.compile(
                f" ?[{_LATIN_LETTERS}]+" if supports_fast_path else "(?!)"
            ).fullmatch,
        )


def _find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    space_idx = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[space_idx] = _BEGINS_WORD[data[space_idx + 1]]
    punct_idx = 2 + np.flatnonzero(_IS_PUNCTUATION[data[2:]])
    is_boundary[punct_idx] = _ENDS_LETTER[data[punct_idx - 2], data[punct_idx - 1]]
    newline_idx = 1 + np.flatnonzero(data[1:-1] == ord("\n"))
    is_boundary[newline_idx + 1] |= (data[newline_idx - 1] == ord(".")) & _BEGINS_WORD[
        data[newline_idx + 1]
    ]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _supports_chunking(tokenizer: Tokenizer) -> bool:
    """Check that chunked and whole-text encoding agree on a text with every kind of boundary."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    text = _PROBE_TEXT + "a".join(punctuation) + "  ".join(added_tokens)
    data, offsets = unpack(pa.array([text]))
    chunks = (
        pack(data, _find_chunk_boundaries(data, offsets)).cast(pa.string()).to_pylist()
    )
    chunked_encoding = tokenizer.encode(
        chunks, is_pretokenized=True, add_special_tokens=False
    )
    return chunked_encoding.ids == tokenizer.encode(text, add_special_tokens=False).ids
