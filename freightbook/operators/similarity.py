"""Set similarity self-join: find all pairs of sets whose Jaccard similarity meets a threshold.

To avoid a cross join, identical sets are deduplicated and candidates are found by prefix filtering.
With items ordered rarest first, two similar sets must share an item in both prefixes (Xiao, Wang, Lin
and Yu, "Efficient similarity joins for near duplicate detection", 2008). An item that occurs in a third
of all sets sorts last, so it generates no candidates. The filter has no false negatives.

Candidates are scored from bottom-k MinHash signatures: the smallest hashes of all of a set's items.
The cost per pair is therefore independent of set size. Scores are exact for sets that fit in their
signatures. With signatures disabled, all scores are exact and a pair's cost scales with its smaller set.
"""

from fractions import Fraction
from math import sqrt

from pyspark.sql import DataFrame

from freightbook.functions.sql import aliased_exprs
from freightbook.operators.columns import with_columns_evaluated_once
from freightbook.operators.joins import left_join_lookup, semi_join
from freightbook.operators.partitioning import repartition_without_coalescing
from freightbook.sources.scratch import materialize

SIGNATURE_SIZE = 1000
# How far an estimate may fall below the threshold. At SIGNATURE_SIZE, the standard error is at most 0.016.
ESTIMATE_MARGIN = 0.05

# Items of similar frequency are hashed into this many ordered buckets (steps).
_STEPS_PER_FREQUENCY = 1024
# A join key with more rows than this is salted into tiles to spread it across tasks.
_TILE_ROWS = 256


def find_similar_sets(
    members_df: DataFrame,
    threshold: Fraction,
    signature_size: int | None = SIGNATURE_SIZE,
) -> DataFrame:
    """Return pairs ``set_a`` < ``set_b`` and their ``similarity``, given rows of ``set_id`` and ``item``.

    ``item`` is a fingerprint, and duplicate rows are allowed. Results are exact if ``signature_size`` is None.
    """
    distinct_df = materialize(
        members_df.select("set_id", "item").distinct(), "set-members"
    )
    shared_df, sets_df = _find_shared_items(distinct_df)
    canonical_df = sets_df.filter("set_id = original").select("set_id", "size")
    items_df = materialize(shared_df.join(canonical_df, "set_id"), "shared-items")
    candidates_df = materialize(
        _generate_candidate_pairs(items_df, threshold), "candidate-pairs"
    )
    meets_threshold = (
        f"overlap * {threshold.denominator} >= compared * {threshold.numerator}"
    )
    if signature_size is None:
        similar_df = _compare_items(candidates_df, items_df).filter(meets_threshold)
    else:
        min_estimate = float(threshold) - ESTIMATE_MARGIN * sqrt(
            SIGNATURE_SIZE / signature_size
        )
        is_exact = f"greatest(size_a, size_b) < {signature_size}"
        meets_threshold = (
            f"if({is_exact}, {meets_threshold}, overlap >= compared * {min_estimate}D)"
        )
        similar_df = _compare_signatures(
            candidates_df, distinct_df, signature_size
        ).filter(meets_threshold)
    similar_df = materialize(
        similar_df.selectExpr("a", "b", "overlap / compared AS similarity"), "pairs"
    )
    identical_df = sets_df.filter("set_id = original AND copies > 1").selectExpr(
        "set_id", "set_id", "1D"
    )
    return _expand_duplicate_sets(similar_df.union(identical_df), sets_df)


def _find_shared_items(members_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the memberships of items found in multiple sets, and each set's size and duplicate group."""
    frequencies_df = (
        members_df.groupBy("item")
        .agg(*aliased_exprs(holders="count(*)"))
        .filter("holders > 1")
    )
    shared_df = left_join_lookup(members_df, frequencies_df, ["item"]).filter(
        "holders IS NOT NULL"
    )

    dedup_keys = ["size", "high", "low"]
    sets_df = members_df.groupBy("set_id").agg(
        *aliased_exprs(
            size="count(*)", high="bit_xor(item.high)", low="bit_xor(item.low)"
        )
    )
    groups_df = sets_df.groupBy(*dedup_keys).agg(
        *aliased_exprs(original="min(set_id)", copies="count(*)")
    )
    return shared_df, materialize(
        left_join_lookup(sets_df, groups_df, dedup_keys).drop("high", "low"), "sets"
    )


def _generate_candidate_pairs(items_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs that could meet the threshold, using prefix and positional filtering.

    ``remaining`` counts a set's items at or after an item's ``step``. At a pair's first common item,
    the smaller of the two counts is an upper bound on the overlap. The count is summed over a bounded
    number of steps, so a very large set is never sorted in a single task.
    """
    step_expr = f"int(log2(holders)) * {_STEPS_PER_FREQUENCY} + pmod(item.low, {_STEPS_PER_FREQUENCY})"
    bucketed_df = items_df.select("*", *aliased_exprs(step=step_expr))
    remaining_expr = "sum(items) OVER (PARTITION BY set_id ORDER BY step DESC)"
    numerator = threshold.numerator
    denominator = threshold.denominator
    prefix_steps_df = (
        bucketed_df.groupBy("set_id", "size", "step")
        .agg(*aliased_exprs(items="count(*)"))
        .select("*", *aliased_exprs(remaining=remaining_expr))
        .filter(f"remaining * {denominator} >= size * {numerator}")
        .select("set_id", "step", "remaining")
    )
    prefix_df = left_join_lookup(
        bucketed_df, prefix_steps_df, ["set_id", "step"]
    ).filter("remaining IS NOT NULL")

    def can_meet_threshold(max_overlap: str, combined_size: str) -> str:
        return f"{max_overlap} * {numerator + denominator} >= ({combined_size}) * {numerator}"

    smaller_df = prefix_df.filter(
        can_meet_threshold("remaining", "2 * size")
    ).selectExpr(
        "item",
        "set_id AS a",
        "size AS size_a",
        "remaining AS left_a",
        _explode_tiles("holders"),
    )
    larger_df = prefix_df.selectExpr(
        "item",
        "set_id AS b",
        "size AS size_b",
        "remaining AS left_b",
        _assign_tile("holders"),
    )
    return (
        repartition_without_coalescing(smaller_df, "item", "tile")
        .join(
            repartition_without_coalescing(larger_df, "item", "tile"), ["item", "tile"]
        )
        .filter("size_a < size_b OR (size_a = size_b AND a < b)")
        .filter(can_meet_threshold("least(left_a, left_b)", "size_a + size_b"))
        .select("a", "b", "size_a", "size_b")
        .distinct()
    )


def _compare_items(candidates_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Add each pair's exact union size (``compared``) and intersection size (``overlap``)."""
    items_a_df, items_b_df = (
        items_df.selectExpr(f"set_id AS {side}", "item") for side in "ab"
    )
    return (
        semi_join(
            repartition_without_coalescing(candidates_df, "a", "b").join(
                items_a_df, "a"
            ),
            items_b_df,
        )
        .groupBy(*candidates_df.columns)
        .agg(*aliased_exprs(overlap="count(*)", compared="size_a + size_b - count(*)"))
    )


def _compare_signatures(
    candidates_df: DataFrame, members_df: DataFrame, signature_size: int
) -> DataFrame:
    """Add the union size (``compared``) and intersection size (``overlap``) of each pair's signatures.

    Only hashes within both signatures' ``reach`` count: the cutoff up to which a signature is complete.
    """
    candidate_ids_df = candidates_df.selectExpr(
        "explode(array(a, b)) AS set_id"
    ).distinct()
    cutoff_expr = f"if(count(*) < {signature_size}, {2**63 - 1}L, max(item.high))"
    signatures_df = (
        semi_join(members_df, candidate_ids_df)
        .select(
            "*",
            *aliased_exprs(
                place="row_number() OVER (PARTITION BY set_id ORDER BY item.high)"
            ),
        )
        .filter(f"place <= {signature_size}")
        .groupBy("set_id")
        .agg(*aliased_exprs(hashes="collect_list(item.high)", reach=cutoff_expr))
    )
    signatures_df = materialize(signatures_df, "signatures")
    pairs_df = repartition_without_coalescing(candidates_df, "a", "b")
    for side in "ab":
        pairs_df = left_join_lookup(
            pairs_df, signatures_df.toDF(side, f"of_{side}", f"reach_{side}"), [side]
        )
    hash_count_expr = (
        "size(filter(concat(of_a, of_b), hash -> hash <= least(reach_a, reach_b)))"
    )
    counts_df = with_columns_evaluated_once(
        pairs_df, overlap="size(array_intersect(of_a, of_b))", both=hash_count_expr
    )
    return counts_df.select(
        *candidates_df.columns, "overlap", *aliased_exprs(compared="`both` - overlap")
    )


def _expand_duplicate_sets(pairs_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    """Expand each pair of canonical sets into all pairs of their duplicates."""
    duplicates_a_df = sets_df.selectExpr("original AS a", "set_id AS copy_a")
    tiles_b_df = sets_df.filter("set_id = original").selectExpr(
        "original AS b", _explode_tiles("copies")
    )
    duplicates_b_df = sets_df.selectExpr(
        "original AS b", "set_id AS copy_b", _assign_tile("copies")
    )
    return (
        repartition_without_coalescing(pairs_df.join(tiles_b_df, "b"), "a", "b", "tile")
        .join(duplicates_a_df, "a")
        .join(duplicates_b_df, ["b", "tile"])
        .filter("a != b OR copy_a < copy_b")
        .selectExpr(
            "least(copy_a, copy_b) AS set_a",
            "greatest(copy_a, copy_b) AS set_b",
            "similarity",
        )
    )


def _assign_tile(row_count_col: str) -> str:
    return f"pmod(xxhash64(set_id), {row_count_col} DIV {_TILE_ROWS} + 1) AS tile"


def _explode_tiles(row_count_col: str) -> str:
    return f"explode(sequence(0L, {row_count_col} DIV {_TILE_ROWS})) AS tile"
