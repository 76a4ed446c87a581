import random
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from freightbook.llm.bpe import TrieCodec, decode_documents, encode_documents
from freightbook.llm.bpe_trie import MergeTable, build_trie
from freightbook.llm.chunks import LibraryEncoder
from freightbook.llm.corpus import BYTE_BPE, WORD_BPE, resolve_tokenizer_path
from freightbook.llm.queries import bpe_round_trip
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    read_rows,
    with_edge_case_rows,
    write_corpus,
)
from tests.support import to_sorted_tuples


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE))


def reference_bpe_merge(word, merges):
    tokens = [bytes([byte]) for byte in word]
    while applicable_merges := [pair for pair in merges if pair in pairwise(tokens)]:
        i = list(pairwise(tokens)).index(applicable_merges[0])
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


def test_trie_stores_shared_prefix_once():
    trie = build_trie([b"then", b"to", b"the", b"there", b"then", b"a"])
    assert [word[prefix_len:] for prefix_len, word in trie] == [
        b"a",
        b"the",
        b"n",
        b"re",
        b"o",
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.integers())
def test_trie_encoding_matches_pairwise_merging(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    for _ in range(14):
        left, right = rng.choices(tokens, [1 / len(token) for token in tokens], k=2)
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    table = MergeTable(merges)
    trie = build_trie(bytes(rng.choices(b"ab", k=rng.randrange(14))) for _ in range(30))
    for branch, ranks in zip(trie, table.encode(trie), strict=True):
        assert [table.tokens[rank] for rank in ranks] == reference_bpe_merge(
            branch.word, merges
        )


@pytest.mark.parametrize(
    ("kind", "name"),
    [(TrieCodec, BYTE_BPE), (LibraryEncoder, BYTE_BPE), (LibraryEncoder, WORD_BPE)],
)
def test_chunked_encoders_match_library_on_adversarial_texts(kind, name):
    rng = random.Random(5)
    fragments = [
        *"  \n\t.,!='sA1é\u3000",
        *"".join(filter(None, EDGE_CASE_TEXTS)),
        "<|endoftext|>",
        "'ll",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    code_points = [*range(0x3100), *rng.sample(range(0xE000, 0x32000), 3000)]
    texts += [f"a{chr(cp)}b {chr(cp)}'s 1{chr(cp)}  {chr(cp)}." for cp in code_points]
    ids, offsets = kind(resolve_tokenizer_path(name)).encode(pa.array(texts))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    for text, actual in zip(texts, np.split(ids, offsets[1:-1]), strict=True):
        assert (
            actual.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        ), ascii(text)


def test_encoded_documents_match_library_and_round_trip(spark, library, small_corpus):
    texts = [text for (text,) in read_rows(small_corpus, "documents", "text")]
    rows = with_edge_case_rows([*texts, "ab" * 100_000, " " * 5000, "\n".join(texts)])
    path = resolve_tokenizer_path(BYTE_BPE)
    actual = to_sorted_tuples(
        decode_documents(encode_documents(documents(spark, rows), path), path)
    )
    assert actual == sort_rows(
        (doc_id, library.encode(text or "").ids, text or "") for doc_id, text in rows
    )


def test_decoding_arbitrary_ids_matches_library(spark, library):
    rng = random.Random(6)
    token_ids = [*range(100, 260), 50256, 50257, 70000, 8582, 47249]
    sequences = [rng.choices(token_ids, k=rng.randrange(9)) for _ in range(300)]
    rows = [*enumerate(sequences), (300, None), (301, [None, 64, -1])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    actual = to_sorted_tuples(
        decode_documents(encoded_df, resolve_tokenizer_path(BYTE_BPE)), "doc_id", "text"
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert actual == list(enumerate([*expected, "", "a"]))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TrieCodec(resolve_tokenizer_path(WORD_BPE))


def test_empty_input(spark):
    assert (
        encode_documents(
            documents(spark, []), resolve_tokenizer_path(BYTE_BPE)
        ).collect()
        == []
    )


def test_round_trip_query_digests_match_library(spark, tmp_path, library):
    def compute_digests(text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        joined_ids = ",".join(map(str, ids))
        decoded = library.decode(ids, skip_special_tokens=False)
        return len(ids), *(
            sha256(value.encode()).hexdigest() for value in (joined_ids, decoded)
        )

    rows = with_edge_case_rows(["Plain words.", "a<|endoftext|>b"])
    actual = to_sorted_tuples(bpe_round_trip(spark, write_corpus(tmp_path, rows)))
    assert actual == sort_rows(
        (doc_id, *compute_digests(text)) for doc_id, text in rows
    )
