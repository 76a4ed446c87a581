import random

import numpy as np
import pyarrow as pa
import pytest

from freightbook.llm import blocks
from freightbook.llm.blocks import Blocks, lookup_corpus_counts
from freightbook.llm.jaccard_join import JoinSettings, find_near_duplicate_groups
from tests.llm.support import documents, random_prose, with_edge_case_rows
from tests.llm.test_jaccard_join import reference_clusters
from tests.llm.test_suffix_dedup import assert_matches_reference
from tests.support import to_sorted_tuples

BLOCK_BYTES = 4000


@pytest.fixture
def rows(monkeypatch):
    """Skewed rows: a third duplicate one document, and another third a text with a null id."""
    monkeypatch.setattr(blocks, "COPIES_AT_ONCE", 7)
    rng = random.Random(21)
    texts = [random_prose(rng, 40) for _ in range(90)]
    return (
        with_edge_case_rows(texts) + [(500, texts[4])] * 105 + [(None, texts[5])] * 106
    )


def test_duplicate_rows_do_not_skew_blocks(spark, rows):
    blocked_df = Blocks.of(documents(spark, rows), BLOCK_BYTES).rows
    assert max(to_sorted_tuples(blocked_df.groupBy("block").count(), "count")) < (20,)


def test_duplicate_texts_with_distinct_ids_are_partitioned_without_collapsing(spark):
    duplicates_df = documents(
        spark, enumerate([random_prose(random.Random(22), 40)] * 300)
    )
    blocked_df = Blocks.of(duplicates_df, BLOCK_BYTES).rows
    assert blocked_df.columns == ["doc_id", "text", "block"]
    assert max(to_sorted_tuples(blocked_df.groupBy("block").count(), "count")) < (40,)


def test_passage_dedup_applies_to_every_collapsed_row(spark, rows):
    assert_matches_reference(spark, rows, block_bytes=BLOCK_BYTES)


def test_every_collapsed_row_is_assigned_its_group(spark, rows):
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), JoinSettings(block_bytes=BLOCK_BYTES)
    )
    assert to_sorted_tuples(groups_df) == reference_clusters(rows)


@pytest.fixture
def in_regions(monkeypatch):
    """Rows that share boilerplate and partial passages, with three blocks per region."""
    monkeypatch.setattr(blocks, "BLOCKS_PER_REGION", 3)
    rng = random.Random(23)
    boilerplate = random_prose(rng, 20)
    passages = [random_prose(rng, 80) for _ in range(6)]
    return with_edge_case_rows(
        f"{boilerplate} {rng.choice(passages)[rng.randrange(150) :]} {random_prose(rng, 10 * (i % 3))}"
        for i in range(90)
    )


def test_counts_hot_and_rare_keys_across_regions(spark, in_regions):
    def extract_keys(docs):
        lengths = [len(text) for text in docs["text"].to_pylist()]
        return np.array([*lengths, *[10**6] * len(lengths)], np.uint64) * np.uint64(
            0x9E3779B97F4A7C15
        )

    def attach_counts(docs, key_counts):
        keys = extract_keys(docs)
        return pa.table(
            {
                "key": keys.view(np.int64),
                "n": lookup_corpus_counts(keys, key_counts).tolist(),
            }
        )

    doc_blocks = Blocks.of(documents(spark, in_regions), BLOCK_BYTES)
    actual = to_sorted_tuples(
        doc_blocks.with_answers(
            doc_blocks.count_keys(extract_keys), attach_counts, "key long, n long"
        )
    )
    keys = [key for key, _ in actual]
    assert doc_blocks.regions > 3
    assert len(keys) == 2 * len(in_regions)
    assert actual == [(key, keys.count(key)) for key in keys]


@pytest.mark.parametrize("hot_anchor", [30, 50_000])
def test_finds_all_duplicate_passages_across_regions(spark, in_regions, hot_anchor):
    assert_matches_reference(
        spark, in_regions, hot_anchor=hot_anchor, block_bytes=BLOCK_BYTES
    )


def test_finds_all_near_duplicates_across_regions(spark, in_regions):
    docs_df = documents(spark, in_regions)
    groups_df = find_near_duplicate_groups(
        docs_df, JoinSettings(block_bytes=BLOCK_BYTES)
    )
    assert to_sorted_tuples(groups_df) == reference_clusters(in_regions)
