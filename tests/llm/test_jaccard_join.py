import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freightbook.llm.arrays import lengths_to_offsets
from freightbook.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from freightbook.llm.signature_tree import SignatureTree
from tests.llm.support import documents, sort_rows, random_words, with_edge_case_rows
from tests.support import to_sorted_tuples

SMALL_TILE_SETTINGS = JoinSettings(tile_sets=6, block_bytes=8000)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def reference_similar_pairs(rows):
    sets = [(doc_id, shingles(text)) for doc_id, text in rows if doc_id is not None]
    return {
        (min(a, b), max(a, b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(sets, 2)
        if a != b and set_a and 4 * len(set_a & set_b) >= 3 * len(set_a | set_b)
    }


def reference_clusters(rows):
    roots = {doc_id: doc_id for doc_id, _ in rows}
    for a, b, _ in reference_similar_pairs(rows):
        low, high = sorted((roots[a], roots[b]))
        roots = {
            doc_id: low if root == high else root for doc_id, root in roots.items()
        }
    return sort_rows(
        (doc_id, len(shingles(text)), roots[doc_id]) for doc_id, text in rows
    )


def build_signature_tree(sets):
    sizes = np.array([len(token_set) for token_set in sets])
    tokens = np.array([token for token_set in sets for token in token_set], np.uint64)
    return SignatureTree(tokens, lengths_to_offsets(sizes), sizes)


@pytest.fixture(scope="module")
def rows():
    """Near-duplicates around the threshold, a transitive chain, exact copies and boilerplate."""
    rng = random.Random(3)
    boilerplate = random_words(rng, 30)
    chain_words = random_words(rng, 300)
    texts = []
    for num_copies in (70, 9, 2, 2):
        original = random_words(rng, 90)
        for _ in range(num_copies):
            words = list(original)
            for i in rng.sample(range(85), rng.randrange(5)):
                words[i : i + 1] = rng.choice([[], ["new"], [words[i].upper()]])
            texts.append(" ".join(words))
    texts += [" ".join(chain_words[i : i + 80]) for i in range(0, 200, 9)]
    texts += [
        " ".join(boilerplate + random_words(rng, num_words))
        for num_words in range(1, 40, 2)
    ]
    texts += [texts[0]] * 40 + [
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        "",
        "",
    ]
    rng.shuffle(texts)
    return with_edge_case_rows(texts)


@settings(deadline=None, database=None)
@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=40),
    st.fractions(Fraction(1, 10), 1, max_denominator=20),
)
def test_tree_finds_each_similar_pair_once(sets, threshold):
    batches = build_signature_tree(sets).similar(threshold, np.arange(len(sets)))
    actual = [
        (min(a, b), max(a, b), overlap)
        for batch in batches
        for a, b, overlap in zip(*batch)
    ]
    assert sorted(actual) == [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def test_tree_connects_near_duplicates_without_comparing_all_pairs(monkeypatch):
    tree = build_signature_tree([{*range(50), 1000 + i} for i in range(3000)])
    comparison_counts = []
    original_method = tree._within_reach
    monkeypatch.setattr(
        tree,
        "_within_reach",
        lambda *args: comparison_counts.append(len(args[1])) or original_method(*args),
    )
    assert set(tree.connect(Fraction(3, 4), np.arange(7, 3007))) == {7}
    assert sum(comparison_counts) < 3000 * 2999 / 2 / 10


@pytest.mark.parametrize(
    "how", [JoinSettings(), SMALL_TILE_SETTINGS], ids=["whole", "tiled"]
)
def test_groups_match_brute_force(spark, rows, how):
    assert to_sorted_tuples(
        find_near_duplicate_groups(documents(spark, rows), how)
    ) == reference_clusters(rows)


def test_templated_pages_match_brute_force(spark):
    rng = random.Random(5)
    paragraphs = [" ".join(random_words(rng, rng.randint(20, 40))) for _ in range(12)]
    rows = list(enumerate(" ".join(rng.sample(paragraphs, 5)) for _ in range(400)))
    expected = reference_clusters(rows)
    assert 100 < len({root for *_, root in expected}) < 350
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), JoinSettings(tile_sets=24)
    )
    assert to_sorted_tuples(groups_df) == expected


def test_similar_pairs_and_exact_duplicates_cover_all_edges(spark, rows):
    edges_df, duplicates_df = find_similar_pairs(
        documents(spark, rows), SMALL_TILE_SETTINGS
    )
    expected = reference_similar_pairs(rows)
    representatives = {
        b: a for a, b, similarity in sorted(expected, reverse=True) if similarity == 1
    }
    assert dict(to_sorted_tuples(duplicates_df)) == representatives
    assert to_sorted_tuples(edges_df) == sorted(
        edge for edge in expected if representatives.keys().isdisjoint(edge[:2])
    )


def test_threshold_is_inclusive_and_smallest_id_is_kept(spark):
    rows = [
        (9, "a b c d e f g"),
        (4, "a b c d e f g h"),
        (7, "p q r s t u"),
        (8, "p q r s t u v"),
        (None, "a b c d e f g"),
        (1, None),
        (2, None),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_sorted_tuples(deduped_df) == [
        row for row in to_sorted_tuples(docs_df) if row[0] != 9
    ]


def test_keeps_one_row_per_id_and_text(spark):
    expected = [
        (1, "a b c d e f", {"from": "crawl"}),
        (1, "another text under the same id", None),
        (3, None, None),
        (4, "alone", None),
        (None, "without an id", None),
    ]
    duplicates = [(1, "a b c d e f", {"from": "mirror"}), (2, "A b c d e f", None)]
    rows = duplicates * 2 + expected + [row for row in expected if row[0] != 4] * 50
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, row map<string, string>"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sort_rows(map(tuple, deduped_df.collect())) == expected


def test_very_long_texts(spark):
    words = random_words(random.Random(4), 200_000)
    word_lists = [words, words[45_000:], words[:140_000]]
    docs_df = documents(spark, enumerate(map(" ".join, word_lists)))
    assert to_sorted_tuples(find_near_duplicate_groups(docs_df), "component_id") == [
        (0,),
        (0,),
        (2,),
    ]


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
