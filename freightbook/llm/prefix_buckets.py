"""Prefix-filter bucketing that loses no similar pair and keeps buckets small even for templated pages.

If all sets sort their shingles in the same order, the first shingle that two similar sets share is
in both prefixes. Each prefix shingle therefore maps to a bucket, and a set is assigned to the
buckets of its prefix.

A document that is all boilerplate also has boilerplate in its prefix, and such buckets grow with the
corpus. They are split by reapplying the prefix filter, which is more selective within a bucket:

- Shingles that are frequent among the bucket's members move to the end of the order.
- A pair only needs to be compared in the bucket of its first shared shingle. A member can therefore
  skip the shingles before the first one that maps to this bucket, shortening its prefix by as many.

A bucket's cost is the sets shuffled plus the pairs compared. Buckets are merged or split only when
that lowers the cost. Neither operation can lose a pair, regardless of shingle order.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from freightbook.functions.sql import aliased_exprs
from freightbook.llm.arrays import (
    lengths_to_offsets,
    pack,
    positions_within_rows,
    rows_of,
    unpack,
)
from freightbook.llm.runtime import checkpoint_to_storage
from freightbook.operators.joins import left_join_lookup, semi_join, anti_join
from freightbook.operators.partitioning import repartition_without_coalescing
from freightbook.sources.scratch import materialize_with_metrics

# A bucket of at most this many tiles is not worth splitting.
_MAX_TILES_PER_BUCKET = 3
# A sub-bucket above this fraction of its parent's load holds near-duplicates and is not split again.
_MAX_SHRINK_RATIO = 0.75
# A shingle is common in a bucket if at least one in this many members contains it.
_COMMON_SHINGLE_DIVISOR = 8
# Joining this many sets takes about as long as setting up the tree for them.
_SETS_PER_PACK = 64

_REORDERED_SCHEMA = (
    "parent long, doc_id long, load decimal(18, 9), shared binary, prefix array<long>"
)


def bucket_members(
    sets: DataFrame, sets_per_tile: int, shingles_per_tile: int
) -> DataFrame:
    """Assign sets to buckets, returning ``bucket``, ``doc_id`` and ``load`` (fraction of a tile filled).

    Each set has a ``doc_id``, ``n_shingles``, its ``shared`` shingles packed in ascending frequency
    order, and the first few of them as its ``prefix``. Sets with no possible match are omitted.
    """
    load_expr = f"greatest(n_shingles / {shingles_per_tile}, 1 / {sets_per_tile})"
    # Use decimals so that loads sum to the same number of tiles when a task is retried.
    load_expr = f"CAST({load_expr} AS decimal(18, 9)) AS load"
    sets = sets.selectExpr("0L AS parent", "doc_id", load_expr, "shared", "prefix")
    members, finished_levels = _assign_prefix_buckets(sets), []
    oversized = _find_oversized_buckets(_totals(members))
    while not oversized.isEmpty():
        sets = _reorder_bucket_sets(sets, members.join(oversized, "bucket"))
        child_members = _assign_prefix_buckets(sets)
        to_split = _select_buckets_to_split(oversized, _totals(child_members))
        finished_levels.append(
            anti_join(members, to_split.selectExpr("parent AS bucket"))
        )
        members = semi_join(child_members, to_split.select("parent"))
        splittable = (
            _totals(child_members)
            .join(to_split, "parent")
            .filter(f"total <= {_MAX_SHRINK_RATIO} * whole")
        )
        oversized = _find_oversized_buckets(splittable)
    levels = (
        level.select("bucket", "doc_id", "load")
        for level in (*finished_levels, members)
    )
    return _coalesce_small_buckets(
        reduce(DataFrame.union, levels), min(_SETS_PER_PACK / sets_per_tile, 1 / 4)
    )


def _assign_prefix_buckets(sets: DataFrame) -> DataFrame:
    """Bucket the sets within each ``parent``, recording how many shingles each member ``skipped``.

    A shingle's bucket is keyed by the smallest ``doc_id`` with that shingle in its prefix, so
    co-occurring shingles map to the same bucket.
    """
    postings = sets.selectExpr(
        "parent", "doc_id", "load", "posexplode(prefix) AS (skipped, key)"
    )
    shingle_buckets = postings.groupBy("parent", "key").agg(
        *aliased_exprs(bucket="min(doc_id)", holders="count(*)")
    )
    assigned = left_join_lookup(
        postings,
        shingle_buckets.filter("holders > 1").drop("holders"),
        ["parent", "key"],
    )
    members = checkpoint_to_storage(
        _deduplicate_members(assigned.filter("bucket IS NOT NULL")), "hubs"
    )
    merged = left_join_lookup(
        members, _find_merge_targets(members), ["parent", "bucket"]
    )
    bucket_expr = "xxhash64(parent, coalesce(target, bucket)) AS bucket"
    merged = merged.selectExpr("parent", bucket_expr, "doc_id", "load", "skipped")
    return checkpoint_to_storage(_deduplicate_members(merged), "bucket-members")


def _find_merge_targets(members: DataFrame) -> DataFrame:
    """Return the ``target`` of each bucket to merge: the smallest bucket id of any of its members.

    Merging is not transitive, because chains of loosely related documents would otherwise collapse
    into one bucket. Buckets with the same target are merged only if that does not raise the cost.
    """
    min_buckets = members.groupBy("parent", "doc_id").agg(
        *aliased_exprs(home="min(bucket)")
    )
    by_bucket = left_join_lookup(members, min_buckets, ["parent", "doc_id"]).groupBy(
        "parent", "bucket"
    )
    candidates = by_bucket.agg(
        *aliased_exprs(target="min(home)", total="double(sum(load))")
    )
    candidates = checkpoint_to_storage(candidates, "moves")
    target_keys = ["parent", "target"]
    reassigned = left_join_lookup(members, candidates, ["parent", "bucket"]).select(
        *target_keys, "doc_id", "load"
    )
    merged_loads = (
        reassigned.distinct()
        .groupBy(*target_keys)
        .agg(*aliased_exprs(whole="double(sum(load))"))
    )
    unmerged_costs = candidates.groupBy(*target_keys).agg(
        *aliased_exprs(cost=f"sum({_estimate_join_cost('total')})")
    )
    accepted = (
        merged_loads.join(unmerged_costs, target_keys)
        .filter(f"{_estimate_join_cost('whole')} <= cost")
        .select(*target_keys)
    )
    # Unmerged buckets keep their ids, so rehash the target id to avoid colliding with them.
    output_exprs = "parent", "bucket", "xxhash64(target) AS target"
    return checkpoint_to_storage(
        semi_join(candidates, accepted).selectExpr(*output_exprs), "merges"
    )


def _coalesce_small_buckets(members: DataFrame, target_load: float) -> DataFrame:
    """Coalesce small buckets by hash into buckets of about ``target_load``."""
    totals = members.groupBy("bucket").agg(*aliased_exprs(total="sum(load)"))
    small_buckets, metrics = materialize_with_metrics(
        totals.filter(f"total < {target_load}"), "small", total="sum(total)"
    )
    num_buckets = int(float(metrics["total"] or 0) / target_load) + 1
    bucket_expr = f"if(total IS NULL, bucket, pmod(bucket, {num_buckets})) AS bucket"
    coalesced = left_join_lookup(members, small_buckets, ["bucket"]).selectExpr(
        bucket_expr, "doc_id", "load"
    )
    return checkpoint_to_storage(coalesced.distinct(), "packed-members")


def _deduplicate_members(members: DataFrame) -> DataFrame:
    by_member = members.groupBy("parent", "bucket", "doc_id")
    return by_member.agg(*aliased_exprs(load="max(load)", skipped="min(skipped)"))


def _totals(members: DataFrame) -> DataFrame:
    return members.groupBy("parent", "bucket").agg(
        *aliased_exprs(total="double(sum(load))")
    )


def _find_oversized_buckets(totals: DataFrame) -> DataFrame:
    return checkpoint_to_storage(
        totals.filter(f"total > {_MAX_TILES_PER_BUCKET}").select("bucket", "total"),
        "crowded",
    )


def _estimate_join_cost(tiles_col: str) -> str:
    return f"{tiles_col} * (1 + {tiles_col})"


def _select_buckets_to_split(
    oversized: DataFrame, child_totals: DataFrame
) -> DataFrame:
    """Return the buckets that cost less when split, as ``parent`` with its total load in ``whole``."""
    split_costs = child_totals.groupBy("parent").agg(
        *aliased_exprs(cost=f"sum({_estimate_join_cost('total')})")
    )
    with_costs = left_join_lookup(
        oversized.selectExpr("bucket AS parent", "total AS whole"),
        split_costs,
        ["parent"],
    )
    return checkpoint_to_storage(
        with_costs.filter(f"coalesce(cost, 0) < {_estimate_join_cost('whole')}"),
        "splits",
    )


def _reorder_bucket_sets(sets: DataFrame, members: DataFrame) -> DataFrame:
    """Drop each member's skipped shingles and reorder the rest for its bucket, the new ``parent``.

    Sets are assigned to tiles by hash, so the first tile is a representative sample for finding the
    bucket's common shingles.
    """
    suffixes = (
        members.drop("load")
        .join(sets, ["parent", "doc_id"])
        .filter("size(prefix) > skipped")
    )
    suffixes = suffixes.selectExpr(
        "bucket AS parent",
        "doc_id",
        "load",
        "substring(shared, 8 * skipped + 1) AS shared",
        "size(prefix) - skipped AS prefix_size",
        "ceil(total) AS tiles",
        "pmod(xxhash64(bucket, doc_id), ceil(total)) AS tile",
    )
    first_tiles = suffixes.filter("tile = 0").groupBy("parent")
    rankings = first_tiles.applyInArrow(
        _rank_common_shingles, "parent long, tiles long, common binary"
    )
    rankings = checkpoint_to_storage(rankings, "common-shingles").selectExpr(
        "parent", "explode(sequence(0L, tiles - 1)) AS tile", "common"
    )
    sets_by_tile, rankings_by_tile = (
        repartition_without_coalescing(df, "parent", "tile").groupBy("parent", "tile")
        for df in (suffixes, rankings)
    )
    return checkpoint_to_storage(
        sets_by_tile.cogroup(rankings_by_tile).applyInArrow(
            _reorder_tile, _REORDERED_SCHEMA
        ),
        "reordered",
    )


def _rank_common_shingles(tile: pa.Table) -> pa.Table:
    """Return one row with the tile's common shingles in ascending document frequency order."""
    shingles, doc_counts = np.unique(
        unpack(tile["shared"], np.uint64)[0], return_counts=True
    )
    is_common = doc_counts * _COMMON_SHINGLE_DIVISOR >= len(tile)
    common = shingles[is_common][np.argsort(doc_counts[is_common], kind="stable")]
    packed = pack(common, np.array([0, len(common)]))
    return tile.select(["parent", "tiles"]).slice(0, 1).append_column("common", packed)


def _reorder_tile(tile: pa.Table, ranking: pa.Table) -> pa.Table:
    """Move each set's common shingles to the end in ``ranking`` order and recompute its prefix."""
    shingles, offsets = unpack(tile["shared"], np.uint64)
    common = pa.array(unpack(ranking["common"], np.uint64)[0])
    ranks = pc.index_in(pa.array(shingles), common).fill_null(-1).to_numpy()
    sizes = np.diff(offsets)
    prefix_sizes = tile["prefix_size"].to_numpy()
    shingles = shingles[np.lexsort((ranks, rows_of(sizes)))]
    prefixes = shingles[
        positions_within_rows(sizes) < np.repeat(prefix_sizes, sizes)
    ].view(np.int64)
    return (
        tile.select(["parent", "doc_id", "load"])
        .append_column("shared", pack(shingles, offsets))
        .append_column(
            "prefix",
            pa.ListArray.from_arrays(lengths_to_offsets(prefix_sizes), prefixes),
        )
    )
