import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freightbook.llm.radix_sort import group_suffixes_by_prefix
from freightbook.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.support import documents, sort_rows, random_prose, with_edge_case_rows
from tests.support import to_sorted_tuples


def reference_suffix_dedup(rows, window):
    ranked = [
        (np.inf if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    earliest_rank = {}
    for rank, _, data in sorted(ranked, key=lambda row: row[0]):
        for i in range(len(data) - window + 1):
            earliest_rank.setdefault(data[i : i + window], rank)
    for rank, doc_id, data in ranked:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if earliest_rank[data[i : i + window]] < rank:
                duplicate_mask[i : i + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, removed in zip(data, duplicate_mask) if not removed
        )


def assert_matches_reference(spark, rows, window=50, **options):
    actual = to_sorted_tuples(
        remove_duplicate_substrings(documents(spark, rows), window, **options)
    )
    assert actual == sort_rows(reference_suffix_dedup(rows, window))


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 255]), max_size=200), st.integers(1, 20))
def test_radix_sort_groups_exactly_the_duplicate_windows(values, depth):
    data = bytes(values * 2)
    starts = np.arange(max(0, 2 * len(values) - depth + 1))
    positions = defaultdict(list)
    for i in starts:
        positions[data[i : i + depth]].append(i)
    grouped_starts, offsets = group_suffixes_by_prefix(
        np.frombuffer(data, np.uint8), starts, depth
    )
    groups = [
        list(grouped_starts[start:stop]) for start, stop in zip(offsets, offsets[1:])
    ]
    assert groups == [group for _, group in sorted(positions.items()) if len(group) > 1]


def test_removal_requires_fifty_byte_match_in_earlier_document(spark):
    passage = "".join(map(chr, range(65, 115)))
    rows = [
        (1, f"{passage}|{passage}"),
        (2, f"({passage[:49]})"),
        (3, f"<{passage}>"),
        (4, passage[:25]),
        (5, passage[25:]),
        (6, passage * 2),
    ]
    actual = to_sorted_tuples(
        remove_duplicate_substrings(documents(spark, rows)),
        "doc_id",
        "spans",
        "length(kept)",
    )
    assert actual == [
        (1, [], 101),
        (2, [], 51),
        (3, [(1, 51)], 2),
        (4, [], 25),
        (5, [], 25),
        (6, [(0, 100)], 0),
    ]


@pytest.mark.parametrize("hot_anchor", [3, 50_000])
def test_matches_reference_for_shared_passages_duplicates_and_edge_cases(
    spark, hot_anchor
):
    rng = random.Random(1)
    passages = [random_prose(rng, 60, "aéiø漢bdg") for _ in range(4)]
    texts = [
        random_prose(rng, 20)
        + rng.choice(passages)[rng.randrange(80) :]
        + random_prose(rng, 10)
        for _ in range(40)
    ]
    rows = with_edge_case_rows(
        texts + [texts[7]] * 20 + ["ab" * 200, "ba" * 90, "\0" * 70, "\0" * 50]
    )
    rows += [(5, passages[0]), (2**63 - 2, texts[3]), (-(2**63), texts[9])]
    rng.shuffle(rows)
    assert_matches_reference(spark, rows, hot_anchor=hot_anchor, block_bytes=4000)


@pytest.mark.parametrize("window", [2, 13])
def test_matches_reference_for_custom_window_sizes_on_two_letter_alphabet(
    spark, window
):
    rng = random.Random(window)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(90))))
        for doc_id in range(60)
    ]
    assert_matches_reference(spark, rows, window, hot_anchor=20)


def test_matches_reference_for_very_long_texts_with_hot_windows(spark):
    text = random_prose(random.Random(2), 30_000)
    rows = [
        (1, text + "z" * 300_000),
        (2, text[:70_000] + "!" + text[70_000:] + "z" * 280_000),
    ]
    assert_matches_reference(spark, rows, hot_anchor=4)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0
