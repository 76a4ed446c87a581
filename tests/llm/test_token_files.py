import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from freightbook.llm.corpus import WORD_BPE, resolve_tokenizer_path
from freightbook.llm.elias_fano import EliasFano
from freightbook.llm.queries import token_shard_round_trip
from freightbook.llm.token_counts import count_document_tokens, summarize_files
from freightbook.llm.token_shards import (
    TokenShard,
    read_token_shards,
    write_token_shards,
)
from freightbook.session import settings as session_settings
from tests.llm.support import (
    documents,
    sort_rows,
    random_prose,
    with_edge_case_rows,
    write_corpus,
)
from tests.support import to_sorted_tuples


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_BPE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(14)
    texts = [random_prose(rng, rng.randrange(100)) for _ in range(90)] + [
        "#! #é",
        random_prose(rng, 30_000),
    ]
    rows = [*with_edge_case_rows(texts), (-(2**63), "first"), (2**63 - 1, "last")]
    rng.shuffle(rows)
    return rows


def reference_token_layout(rows, encode, end_id):
    doc_ids, sequences = zip(
        *sort_rows((doc_id, [*encode(text), end_id]) for doc_id, text in rows)
    )
    return list(zip(doc_ids, accumulate(map(len, sequences), initial=0), sequences))


@settings(deadline=None, database=None)
@given(st.integers(), st.integers(0, 900), st.integers(0, 64))
def test_elias_fano_select_decodes_any_slice(seed, count, bits):
    rng = random.Random(seed)
    values = sorted(rng.getrandbits(bits) for _ in range(count))
    encoded = EliasFano.from_bytes(EliasFano.of(np.array(values, np.uint64)).to_bytes())
    start, stop = sorted(rng.choices(range(count + 1), k=2))
    assert encoded.select(0, count).tolist() == values
    assert encoded.select(start, stop).tolist() == values[start:stop]


def test_elias_fano_size_is_near_optimal():
    boundaries = np.cumsum(np.random.default_rng(1).integers(1, 2000, 50_000))
    bits_per_value = 8 * len(EliasFano.of(boundaries).to_bytes()) / len(boundaries)
    assert bits_per_value < np.log2(1000) + 2.2
    with pytest.raises(ValueError, match="ascend"):
        EliasFano.of([2, 1])


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_shards_round_trip_in_doc_id_order(spark, tmp_path, rows, encode, end_id):
    output_dir = str(tmp_path)
    tokenizer_path = resolve_tokenizer_path(WORD_BPE)
    (tmp_path / "000000-0000-left-by-a-lost-task.tokens").write_bytes(b"half")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        write_token_shards(
            documents(spark, rows),
            output_dir,
            tokenizer_path,
            end_id,
            shard_tokens=2000,
        )
    assert len(list(tmp_path.glob("*.tokens"))) > 4
    assert to_sorted_tuples(
        read_token_shards(spark, output_dir)
    ) == reference_token_layout(rows, encode, end_id)
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, rows), output_dir, tokenizer_path, end_id)


def test_duplicate_rows_are_distributed_across_tasks(spark, tmp_path, encode):
    rows = [(5, "the same row")] * 900 + [(1, "before"), (9, "after")]
    docs = documents(spark, rows).repartition(6)
    output_dir = str(tmp_path)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_shards(docs, output_dir, resolve_tokenizer_path(WORD_BPE), 2)
    assert max(
        to_sorted_tuples(spark.read.parquet(f"{output_dir}/manifest"), "n_docs")
    ) < (len(rows) / 2,)
    assert to_sorted_tuples(
        read_token_shards(spark, output_dir)
    ) == reference_token_layout(rows, encode, 2)


def test_shard_supports_random_access_without_spark(spark, tmp_path, encode):
    docs = documents(spark, [(3, "third text"), (1, None), (2, "Second.")])
    write_token_shards(docs, str(tmp_path), resolve_tokenizer_path(WORD_BPE), 2)
    (content,) = (path.read_bytes() for path in tmp_path.glob("*.tokens"))
    shard = TokenShard(pa.BufferReader(content))
    assert (len(shard), shard[1].tolist()) == (3, [*encode("Second."), 2])
    with pytest.raises(ValueError, match="whole"):
        TokenShard(pa.BufferReader(content[:-1]))


def test_round_trip_reports_checksums(spark, tmp_path, rows, encode):
    assert to_sorted_tuples(
        token_shard_round_trip(spark, write_corpus(tmp_path, rows))
    ) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in reference_token_layout(rows, encode, 2)
    ]


def test_empty_corpus_produces_empty_dataset(spark, tmp_path):
    assert token_shard_round_trip(spark, write_corpus(tmp_path, [])).collect() == []


def reference_sequence_counts(name, ids, end_id):
    start, doc_index = 0, 0
    for i, token in enumerate(ids):
        if token == end_id:
            yield name, doc_index, start, i - start, True
            start, doc_index = i + 1, doc_index + 1
    if start < len(ids):
        yield name, doc_index, start, len(ids) - start, False


@pytest.mark.parametrize(("id_bytes", "block_tokens"), [(2, 1), (4, 7), (2, 1 << 20)])
def test_separator_scan_handles_documents_spanning_blocks(
    spark, tmp_path, id_bytes, block_tokens
):
    files = {
        "mixed.bin": random.Random(15).choices(
            [0x0101, 0x0100, 0x0001], [1, 4, 4], k=400
        ),
        "one long 100%.bin": [5] * 300 + [0x0101],
        "cut-off.bin": [0x0101, 0x0101, 7, 0x0101, *[9] * 20],
        "no-end.bin": [3],
        "empty.bin": [],
    }
    for name, ids in files.items():
        np.array(ids, f"<u{id_bytes}").tofile(tmp_path / name)
    (tmp_path / "notes.txt").write_text("not tokens")
    counts_df = count_document_tokens(
        spark, str(tmp_path), 0x0101, id_bytes, block_tokens=block_tokens
    )
    expected = [
        row
        for name, ids in files.items()
        for row in reference_sequence_counts(name, ids, 0x0101)
    ]
    assert to_sorted_tuples(counts_df) == sorted(expected)
    assert to_sorted_tuples(summarize_files(counts_df))[0] == (
        "cut-off.bin",
        4,
        21,
        2,
        20,
        False,
    )


def test_separator_scan_handles_empty_directory_and_rejects_truncated_id(
    spark, tmp_path
):
    assert count_document_tokens(spark, str(tmp_path), 0).collect() == []
    (tmp_path / "broken.bin").write_bytes(b"\1\0\2")
    with pytest.raises(PythonException, match="middle of an id"):
        count_document_tokens(spark, str(tmp_path), 0)


def test_separator_scan_distinguishes_same_filename_across_subdirectories(
    spark, tmp_path
):
    root = tmp_path / "tokens [v2]"
    files = {
        "a.bin": [1, 0],
        "lang=de/a.bin": [1, 1, 0],
        "web/2024/a.bin": [0, 1, 1, 1],
    }
    for name, ids in (files | {"web/_unfinished.bin": [1]}).items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        np.array(ids, "<u2").tofile(root / name)
    expected = [
        row
        for name, ids in files.items()
        for row in reference_sequence_counts(name, ids, 0)
    ]
    assert to_sorted_tuples(count_document_tokens(spark, str(root), 0)) == sorted(
        expected
    )
