"""Merkle trees stored as a table of nodes, each labelled with the interval of leaf ranks it covers.

Leaves are ranked from 0 across the forest, and each tree covers ``[tree_first, tree_end)``. Nodes
have no pointers: a node is an ancestor of a leaf if and only if its ``[first, end)`` contains the
leaf's rank, and a node's siblings cover the rest of its parent's interval.

Levels are processed in groups called *bands*. A *bucket* is the range of ranks under one top-level
node of a band. It contains a bounded number of the band's nodes, so large trees do not cause skew.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr

from freightbook.functions.sql import aliased_exprs
from freightbook.operators.columns import with_columns_evaluated_once
from freightbook.sources.filesystem import literal_path

_CHILD_TYPE = "struct<first: bigint, end: bigint, digest: string>"
_NODE_SCHEMA = (
    "tree_first bigint, tree_end bigint, bucket bigint, level int, first bigint, end bigint, "
    f"digest string, children array<{_CHILD_TYPE}>"
)
_EMPTY_PROOF = "CAST(array() AS array<struct<before: string, after: string>>)"
_DIGEST_COLUMNS = ("tree_first", "tree_end", "first", "end", "digest")
_IS_ROOT = "first = tree_first AND end = tree_end"


@dataclass(frozen=True)
class MerkleForest:
    """Internal nodes of Merkle trees with up to ``most_leaves`` leaves each, stored in ``folder``.

    Each level is split into groups of ``fan_out`` consecutive nodes (the last may be smaller), and
    each group gets a parent, until one node remains. A parent's digest is the SHA-256 of its
    children's digests, concatenated as lower-case hex.
    """

    spark: SparkSession
    folder: str
    fan_out: int
    band_levels: int
    most_leaves: int

    def grow(self, leaves: DataFrame) -> DataFrame:
        """Build and write the internal nodes, and return the root of each tree.

        ``leaves`` must be materialized, with ``tree_first``, ``tree_end``, ``rank`` and ``digest``.
        The result has each tree's bounds and root ``digest``. A single leaf is its own root.
        """
        frontier = leaves.select(
            "*", *aliased_exprs(first="rank", end="rank + 1")
        ).select(*_DIGEST_COLUMNS)
        roots = frontier.filter(_IS_ROOT)
        for band in range(self._bands):
            self._nodes_above(frontier.filter(f"NOT ({_IS_ROOT})"), band).write.parquet(
                self._at(band)
            )
            nodes = self.nodes(band)
            roots = roots.union(nodes.filter(_IS_ROOT).select(*_DIGEST_COLUMNS))
            frontier = nodes.filter(f"level = {(band + 1) * self.band_levels}").select(
                *_DIGEST_COLUMNS
            )
        return roots.drop("first", "end")

    def nodes(self, band: int) -> DataFrame:
        """Read one band's nodes, with the interval and digest of each node and its children."""
        return self.spark.read.schema(_NODE_SCHEMA).parquet(
            literal_path(self._at(band))
        )

    def with_proofs(
        self, leaves: DataFrame, root_proofs: DataFrame | None = None, band: int = 0
    ) -> DataFrame:
        """Add a Merkle ``proof`` to materialized leaves identified by ``tree_first`` and ``rank``.

        A proof has one step per level, bottom-up: the sibling digests ``before`` and ``after`` the
        leaf's ancestor. ``root_proofs`` maps each ``tree_first`` to the ``proof`` that continues
        above that tree's root; any extra columns are copied to the tree's leaves. All leaves in a
        bucket share their ancestors in higher bands, so those are looked up once per bucket.
        """
        if band == self._bands:
            if root_proofs is None:
                return leaves.select("*", *aliased_exprs(proof=_EMPTY_PROOF))
            return leaves.join(root_proofs, "tree_first")
        bucketed = leaves.select(
            "*", *aliased_exprs(own_bucket=self._bucket("rank", band))
        )
        ancestors = self.nodes(band).select(
            "bucket", "level", "first", "end", "children"
        )
        is_ancestor = expr("bucket = own_bucket AND first <= rank AND rank < end")
        step = """struct(level,
            array_join(filter(children, child -> child.end <= rank).digest, '') AS before,
            array_join(filter(children, child -> child.first > rank).digest, '') AS after)"""
        sorted_steps = (
            f"sort_array(collect_list({step}) FILTER (WHERE level IS NOT NULL))"
        )
        band_proofs = (
            bucketed.join(ancestors, is_ancestor, "left")
            .groupBy(*bucketed.columns)
            .agg(
                *aliased_exprs(
                    steps=f"transform({sorted_steps}, step -> struct(step.before, step.after))"
                )
            )
        )
        buckets = bucketed.selectExpr("tree_first", "own_bucket AS rank").distinct()
        upper_proofs = self.with_proofs(buckets, root_proofs, band + 1).drop(
            "tree_first"
        )
        return (
            band_proofs.join(
                upper_proofs.withColumnRenamed("rank", "own_bucket"), "own_bucket"
            )
            .withColumn("proof", concat("steps", "proof"))
            .drop("own_bucket", "steps")
        )

    def _nodes_above(self, child_nodes: DataFrame, band: int) -> DataFrame:
        """Build all levels of a band from the level below it, using a single shuffle."""
        buckets = child_nodes.groupBy(
            "tree_first", "tree_end", *aliased_exprs(bucket=self._bucket("first", band))
        ).agg(
            *aliased_exprs(
                tier_0="sort_array(collect_list(struct(first, end, digest)))"
            )
        )
        level_exprs = []
        for height in range(1, self.band_levels + 1):
            level = band * self.band_levels + height
            child_col = f"tier_{height - 1}"
            parent_col = f"tier_{height}"
            starts = f"sequence(1, size({child_col}), {self.fan_out})"
            groups = (
                f"transform({starts}, at -> slice({child_col}, at, {self.fan_out}))"
            )
            parent = f"""struct({level} AS level, run[0].first AS first,
                element_at(run, -1).end AS end, sha2(array_join(run.digest, ''), 256) AS digest,
                transform(run, node -> struct(node.first, node.end, node.digest)) AS children)"""
            buckets = with_columns_evaluated_once(
                buckets, **{parent_col: f"transform({groups}, run -> {parent})"}
            )
            has_level = f"tree_end - tree_first > {self.fan_out ** (level - 1)}"
            level_exprs.append(f"if({has_level}, {parent_col}, array())")
        nodes = f"inline(concat({', '.join(level_exprs)}))"
        return buckets.selectExpr("tree_first", "tree_end", "bucket", nodes)

    def _bucket(self, rank_col: str, band: int) -> str:
        """Return a SQL expression for the first rank of the band's bucket containing a rank."""
        span = min(self.fan_out ** ((band + 1) * self.band_levels), self.most_leaves)
        return f"{rank_col} - ({rank_col} - tree_first) % {span}L"

    @property
    def _bands(self) -> int:
        n_bands = 0
        while self.fan_out ** (n_bands * self.band_levels) < self.most_leaves:
            n_bands += 1
        return n_bands

    def _at(self, band: int) -> str:
        return f"{self.folder}/band={band}"
