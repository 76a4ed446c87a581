import random
from collections import Counter, defaultdict
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa

from freightbook.llm.prefix_buckets import bucket_members
from tests.support import to_sorted_tuples


def get_buckets_per_set(spark, sets, tile_sets):
    """Return the buckets assigned to each set at a similarity threshold of 0.75."""
    doc_freq = Counter(token for tokens in sets for token in tokens)
    sorted_sets = [
        sorted(tokens, key=lambda token: (doc_freq[token], token)) for tokens in sets
    ]
    columns = {
        "doc_id": range(len(sets)),
        "n_shingles": [len(tokens) for tokens in sets],
        "shared": [np.array(tokens, np.uint64).tobytes() for tokens in sorted_sets],
        "prefix": [
            tokens[: len(tokens) - ceil(0.75 * len(tokens)) + 1]
            for tokens in sorted_sets
        ],
    }
    members_df = bucket_members(
        spark.createDataFrame(pa.table(columns)), tile_sets, 1 << 19
    )
    buckets = defaultdict(set)
    for doc_id, bucket in to_sorted_tuples(members_df, "doc_id", "bucket"):
        buckets[doc_id].add(bucket)
    return buckets


def test_splits_oversized_buckets_without_separating_similar_pairs(spark):
    rng = random.Random(6)
    templates = [range(20 * n, 20 * n + rng.randint(4, 12)) for n in range(24)]
    pages = (
        sorted(set().union(*rng.sample(templates, rng.randint(3, 6))))
        for _ in range(1800)
    )
    sets = [{token for token in page if rng.random() < 0.98} for page in pages]
    similar_pairs = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if 7 * len(set_a & set_b) >= 3 * (len(set_a) + len(set_b))
    ]
    buckets = get_buckets_per_set(spark, sets, tile_sets=60)
    assert len(similar_pairs) > 300
    assert all(buckets[a] & buckets[b] for a, b in similar_pairs)

    bucket_sizes = Counter(
        bucket for doc_buckets in buckets.values() for bucket in doc_buckets
    )
    min_doc_freq = min(Counter(token for tokens in sets for token in tokens).values())
    assert max(bucket_sizes.values()) < min_doc_freq


def test_large_set_is_not_replicated_for_each_small_subset(spark):
    subsets = [set(range(10 * n, 10 * n + 10)) for n in range(400)]
    buckets = get_buckets_per_set(spark, [*subsets, set(range(4000))], tile_sets=2048)
    assert len(buckets[400]) == 1
