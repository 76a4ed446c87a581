"""Merkle manifest of a corpus: one root digest against which any document can be verified alone.

Each source has a tree over its documents, and a top tree over their subroots gives the root. See
``interval_forest`` for how nodes are labelled and proofs are built. Text is hashed before any
shuffle, so only IDs and digests are shuffled. A manifest folder has this layout::

    leaves/         doc_id, source, leaf and rank of every row
    sources/        each source's rank interval and subroot
    source_nodes/   internal nodes of the per-source trees
    top_nodes/      internal nodes of the top tree
    manifest.json   root digest and tree parameters; written last as the commit marker
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
)

from freightbook.functions.sql import aliased_exprs
from freightbook.llm.interval_forest import MerkleForest
from freightbook.llm.runtime import checkpoint_to_storage
from freightbook.operators.joins import (
    left_join_lookup,
    flag_matching_keys,
    semi_join,
    anti_join,
)
from freightbook.operators.ordering import with_row_number
from freightbook.sources.filesystem import Folder, literal_path

HASHED_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 3
BAND_LEVELS = 4

_HEADER_FILE = "manifest.json"


@dataclass(frozen=True)
class ManifestHeader:
    """Contents of ``manifest.json``. ``root`` is null for an empty corpus."""

    columns: Sequence[str]
    fan_out: int
    band_levels: int
    sources: int
    largest_source: int
    root: str | None = None


class Manifest:
    """Reader for a manifest written to ``folder`` by ``write_manifest``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.header = ManifestHeader(
            **json.loads(Folder(spark, folder).read(_HEADER_FILE))
        )

    def leaves(self) -> DataFrame:
        """Return each row's ``doc_id``, ``source``, ``leaf``, ``rank`` and tree bounds."""
        return _read_table(self.spark, self.folder, "leaves")

    def sources(self) -> DataFrame:
        """Return each ``source`` with its ``subroot``, ``rank`` and tree bounds."""
        return _read_table(self.spark, self.folder, "sources")

    def proofs(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Return Merkle proofs for the given IDs, or for all rows by default.

        The result has ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof``.
        """
        leaves = self.leaves().select("doc_id", "leaf", "tree_first", "rank")
        if doc_ids is not None:
            leaves = checkpoint_to_storage(
                semi_join(leaves, doc_ids.select("doc_id")), "leaves-to-prove"
            )
        return self._with_proofs(leaves)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify a copy of the corpus; return all ``proofs`` plus ``folded_root`` and ``verified``.

        For each leaf, the row in ``docs`` with the same ``doc_id`` is hashed and combined with the
        leaf's proof. It is verified if the recomputed root, ``folded_root``, equals the manifest's.
        If no row matches, ``folded_root`` is null. If several match, an unchanged row is preferred,
        then the one with the smallest digest. ID matching is null-safe.
        """
        actual_digests = checkpoint_to_storage(
            self._digests(docs).distinct(), "digests-found"
        )
        fallback_digests = actual_digests.groupBy("doc_id").agg(
            *aliased_exprs(other="min(leaf)")
        )
        matched = left_join_lookup(
            flag_matching_keys(self.leaves(), actual_digests, "intact"),
            fallback_digests,
            ["doc_id"],
        )
        leaves_to_verify = matched.select(
            "doc_id",
            "leaf",
            "tree_first",
            "rank",
            *aliased_exprs(claimed="if(intact, leaf, other)"),
        )
        proofs = self._with_proofs(
            checkpoint_to_storage(leaves_to_verify, "claimed-leaves")
        )
        return (
            proofs.withColumn(
                "folded_root", compute_root_from_proof(col("claimed"), col("proof"))
            )
            .withColumn("verified", expr("folded_root <=> root"))
            .drop("claimed")
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``leaf`` of added or modified rows, which the manifest lacks."""
        return anti_join(self._digests(docs), self.leaves().select("leaf").distinct())

    def _digests(self, docs: DataFrame) -> DataFrame:
        leaf = leaf_digest(self.header.columns).alias("leaf")
        return docs.select(*aliased_exprs(doc_id="bigint(doc_id)"), leaf)

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        source_forest, top_tree = _open_forests(self.spark, self.folder, self.header)
        subroots = self.sources().select(
            "subroot",
            "rank",
            *aliased_exprs(source_first="tree_first", tree_first="0L"),
        )
        subroot_proofs = top_tree.with_proofs(subroots).selectExpr(
            "source_first AS tree_first", "subroot", "proof"
        )
        root = lit(self.header.root).cast("string").alias("root")
        passthrough_columns = leaves.drop("tree_first", "rank").columns
        return source_forest.with_proofs(leaves, subroot_proofs).select(
            *passthrough_columns, "subroot", root, "proof"
        )


def write_manifest(
    docs: DataFrame,
    folder: str,
    columns: Sequence[str] = HASHED_COLUMNS,
    fan_out: int = FAN_OUT,
    band_levels: int = BAND_LEVELS,
) -> Manifest:
    """Write a manifest of ``docs``, which must have ``doc_id`` and ``source``, to a new folder.

    Every row becomes a leaf, including duplicates. Leaves within a source are sorted by ID (nulls
    first), then by digest. Sources are sorted by their UTF-8 bytes; null is a separate source and
    sorts first. Only ``columns`` are hashed, in full; others are ignored. Empty input produces a
    manifest with no leaves. ``band_levels`` affects how the work is partitioned, never the digests.
    """
    if fan_out < 2 or band_levels < 1:
        raise ValueError(
            "A tree needs a fan-out of 2 or more, and bands of 1 level or more."
        )
    spark = docs.sparkSession
    keys = aliased_exprs(doc_id="bigint(doc_id)", source="string(source)")
    # A unique tiebreaker lets range partitioning split any number of identical rows.
    tiebreaker = monotonically_increasing_id().alias("tie")
    hashed = checkpoint_to_storage(
        docs.select(*keys, leaf_digest(columns).alias("leaf"), tiebreaker), "digests"
    )
    ranked = with_row_number(
        hashed, ["source", "doc_id", "leaf", "tie"], "rank", first=0
    ).drop("tie")
    trees = ranked.groupBy("source").agg(
        *aliased_exprs(tree_first="min(rank)", tree_end="max(rank) + 1")
    )
    trees = with_row_number(trees, ["tree_first"], "rank", first=0)
    source_stats = trees.selectExpr(
        "count(*)", "coalesce(max(tree_end - tree_first), 0)"
    ).first()
    header = ManifestHeader(columns, fan_out, band_levels, *source_stats)
    source_forest, top_tree = _open_forests(spark, folder, header)

    left_join_lookup(ranked, trees.drop("rank"), ["source"]).write.parquet(
        f"{folder}/leaves"
    )
    subroots = source_forest.grow(
        _read_table(spark, folder, "leaves").withColumnRenamed("leaf", "digest")
    )
    subroots = subroots.selectExpr("tree_first", "digest AS subroot")
    trees.join(subroots, "tree_first").write.parquet(f"{folder}/sources")
    top_leaf_columns = aliased_exprs(
        tree_first="0L", tree_end=f"{header.sources}L", digest="subroot"
    )
    root_row = top_tree.grow(
        _read_table(spark, folder, "sources").select("rank", *top_leaf_columns)
    ).first()
    header = replace(header, root=root_row.digest if root_row else None)
    Folder(spark, folder).create(_HEADER_FILE, json.dumps(asdict(header)))
    return Manifest(spark, folder)


def leaf_digest(columns: Sequence[str] = HASHED_COLUMNS) -> Column:
    """Return a row's SHA-256, encoding values as ``<UTF-8 byte length>:<text>``, nulls as ``-``."""
    values = (col(name).cast("string") for name in columns)
    length_prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in values
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root digest from a leaf digest and its Merkle proof."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["before"], acc, step["after"]), 256),
    )


def _open_forests(
    spark: SparkSession, folder: str, header: ManifestHeader
) -> tuple[MerkleForest, MerkleForest]:
    tree_params = header.fan_out, header.band_levels
    return (
        MerkleForest(
            spark, f"{folder}/source_nodes", *tree_params, header.largest_source
        ),
        MerkleForest(spark, f"{folder}/top_nodes", *tree_params, header.sources),
    )


def _read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{folder}/{name}"))
