"""Byte-level BPE encoding and decoding of documents, matching the ``tokenizers`` library.

Each task splits its texts into words and encodes the distinct new ones using a trie, so shared
prefixes are encoded only once. No shuffle is required.
"""

import json
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from freightbook.llm.arrays import to_bytes_list, lengths_to_offsets, pack, unpack
from freightbook.llm.bpe_trie import MergeTable, build_trie
from freightbook.llm.chunks import ChunkEncoder
from freightbook.llm.corpus import text_or_empty
from freightbook.llm.runtime import make_arrow_udf

# The word-splitting pattern of the byte-level pre-tokenizer.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Latin, Cyrillic and common punctuation are stable across Unicode versions. Elsewhere versions
# differ on what counts as a letter, so pre-tokenization falls back to the library.
_VERSION_DEPENDENT = regex.compile(r"[^\x00-\u036f\u0400-\u052f\u2000-\u205f]")

# Vocabulary files map these bytes to themselves, and the rest to code points in order from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = dict(
    enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)), start=0x100)
)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of the full text; null or empty text has no ids.

    No special tokens are added, but any that appear literally in the text are encoded as their ids.
    Rows are encoded independently, so duplicate rows and null ``doc_id`` values are preserved.
    Empty input gives empty output, and other columns are ignored regardless of name.
    """
    spark = docs.sparkSession
    codec = spark.sparkContext.broadcast(TrieCodec(tokenizer_path))

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = codec.value.encode(texts)
        return pa.ListArray.from_arrays(offsets, ids)

    ids = make_arrow_udf(spark, encode, "array<int>")(text_or_empty())
    return docs.select("doc_id", ids.alias("ids"))


def decode_documents(encoded_docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into the ``text`` column, including special tokens.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    spark = encoded_docs.sparkSession
    id_to_bytes = spark.sparkContext.broadcast(TrieCodec(tokenizer_path).spellings())

    def decode(ids: pa.Array) -> pa.Array:
        return _decode_ids(ids, id_to_bytes.value)

    return encoded_docs.withColumn(
        "text", make_arrow_udf(spark, decode, "string")("ids")
    )


class TrieCodec(ChunkEncoder):
    """A codec for a byte-level BPE tokenizer file. Other tokenizer types raise ``ValueError``."""

    # Limit the chunk cache, since the merge tables already use much of the worker's memory.
    remembered_chunks = 170_000

    def __init__(self, tokenizer_path: str):
        super().__init__(tokenizer_path)
        definition = json.loads(self._definition)
        if not _is_plain_byte_level(definition):
            raise ValueError(
                f"{tokenizer_path} is not a plain byte-level BPE tokenizer."
            )
        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        added_token_patterns = sorted(
            map(regex.escape, self._added), key=len, reverse=True
        )
        self._around_added = regex.compile(
            f"({'|'.join(added_token_patterns) or '(?!)'})"
        )

    def spellings(self) -> pa.Array:
        """Return the bytes of each token id, followed by an empty entry for unknown ids."""
        id_to_bytes = [b""] * (self.vocabulary_size + 1)
        for token, token_id in json.loads(self._definition)["model"]["vocab"].items():
            id_to_bytes[token_id] = _token_to_bytes(token)
        for token, token_id in self._added.items():
            id_to_bytes[token_id] = token.encode()
        return pa.array(id_to_bytes, pa.large_binary())

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        merges, packed_ids = self._model
        word_to_ids = {
            token.encode(): _pack_token_id(token_id)
            for token, token_id in self._added.items()
        }
        words_by_chunk = list(map(self._words, chunks))
        trie = build_trie(
            word
            for word in chain.from_iterable(words_by_chunk)
            if word not in word_to_ids
        )
        for branch, tokens in zip(trie, merges.encode(trie)):
            word_to_ids[branch.word] = b"".join([packed_ids[token] for token in tokens])
        return [
            b"".join([word_to_ids[word] for word in chunk_words])
            for chunk_words in words_by_chunk
        ]

    def _words(self, chunk: str) -> list[bytes]:
        if chunk.isascii() and chunk.removeprefix(" ").isalpha():
            return [chunk.encode()]
        words = []
        for segment in self._around_added.split(chunk) if "<" in chunk else [chunk]:
            if segment in self._added:
                words.append(segment.encode())
            elif _VERSION_DEPENDENT.search(segment):
                pretokenized = self._tokenizer.pre_tokenizer.pre_tokenize_str(segment)
                words += [_token_to_bytes(word) for word, _ in pretokenized]
            else:
                words += map(str.encode, _PRETOKENIZE_PATTERN.findall(segment))
        return words

    @cached_property
    def _model(self) -> tuple[MergeTable, list[bytes]]:
        model = json.loads(self._definition)["model"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = MergeTable(
            [(_token_to_bytes(left), _token_to_bytes(right)) for left, right in pairs]
        )
        token_to_id = {
            _token_to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
        }
        return merges, [_pack_token_id(token_to_id[token]) for token in merges.tokens]


def _is_plain_byte_level(definition: dict) -> bool:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            token["content"].startswith("<")
            and not any(map(token.get, ("single_word", "lstrip", "rstrip")))
            for token in definition["added_tokens"]
        )
    )


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _pack_token_id(token_id: int) -> bytes:
    return np.int32(token_id).tobytes()


def _decode_ids(ids: pa.ListArray, id_to_bytes: pa.Array) -> pa.Array:
    unknown_id = len(id_to_bytes) - 1
    flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
    data, offsets = unpack(
        id_to_bytes.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
    )
    row_offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
    texts = to_bytes_list(pack(data, offsets[row_offsets]))
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())
