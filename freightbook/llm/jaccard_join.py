"""Exact Jaccard similarity self-join on documents' word shingles, using signature trees.

A single tree over the whole corpus would prune nothing, because its upper bitmaps would be all
ones. The corpus is therefore bucketed so that every similar pair shares a bucket, and each bucket
gets its own tree:

1. Count shingles across the corpus. Similar sets share at least one of their rarest shingles, their
   *prefix* (Bayardo, Ma and Srikant, 2007). A set whose prefix shingles occur nowhere else is
   pruned here, and boilerplate is too frequent to enter prefixes. Identical sets are deduplicated.
2. Map each prefix shingle to a bucket and assign each set to the buckets of its prefix. Shingles
   that co-occur map to the same bucket, so most sets land in only one. A bucket skewed by
   boilerplate is split by its members' other shingles (see ``prefix_buckets``).
3. Split buckets still too large for one task into *tiles*. A task processes a *cell*, or tile pair.

Shingles are compared by 64-bit hash. Buckets, candidate lists and texts are never truncated.
"""

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, min_by, struct, to_json
from xxhash import xxh3_128_digest

from freightbook.functions.sql import aliased_exprs
from freightbook.llm.arrays import lengths_to_offsets, run_offsets, unpack
from freightbook.llm.blocks import BLOCK_BYTES, Blocks, lookup_corpus_counts
from freightbook.llm.corpus import quoted_columns
from freightbook.llm.id_lists import with_membership_flag
from freightbook.llm.prefix_buckets import bucket_members
from freightbook.llm.runtime import checkpoint_to_storage
from freightbook.llm.signature_tree import SignatureTree
from freightbook.llm.words import hash_shingles, hash_words
from freightbook.operators.components import connected_components, build_edges_by_key
from freightbook.operators.joins import left_join_lookup, semi_join
from freightbook.operators.partitioning import repartition_without_coalescing

_SHINGLE_SET_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, shared binary, prefix array<long>"
)
_CELL_KEYS = ("bucket", "first_tile", "second_tile")


@dataclass(frozen=True)
class JoinSettings:
    """Similarity settings. The last three fields affect only partitioning, not the results."""

    threshold: Fraction = Fraction(3, 4)
    shingle_words: int = 5
    tile_sets: int = 2048
    tile_shingles: int = 1 << 19
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if not isinstance(self.threshold, Fraction) or not 0 < self.threshold <= 1:
            raise ValueError("The threshold is a Fraction above 0 and up to 1.")


def find_near_duplicate_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ID in the component.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is
    treated as a single shingle, and a text with no words matches nothing. Rows with the same ID
    count as one group member, connected through any of their texts. A null ID gets a null group.
    Empty input returns no rows, and other columns are ignored regardless of their names.
    """
    join = _Join.of(docs, settings)
    labels = join.components()
    return left_join_lookup(
        join.documents.select("doc_id", "n_shingles"), labels, ["doc_id"]
    ).selectExpr("doc_id", "n_shingles", "coalesce(root, doc_id) AS component_id")


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each group, plus those with a null ID.

    Rows with the same ID and text are deduplicated, keeping the first when ordered by the other
    columns as JSON. Different texts with the same ID are kept or dropped together. Filtering out
    the near-duplicate IDs does not shuffle the text, no matter how many there are.
    """
    join = _Join.of(docs, settings)
    flagged, is_duplicate = with_membership_flag(
        docs, join.components().filter("root != doc_id")
    )
    representatives = flagged.filter(~is_duplicate).select(*quoted_columns(docs))
    return _deduplicate_by_id_and_text(representatives, join.repeated_ids())


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the documents with duplicate sets.

    Pairs have ``doc_id`` < ``other_id`` and a ``similarity``, with each set represented by its
    smallest ID. Duplicates map ``doc_id`` to that ``representative``. Unlike groups, the number of
    pairs can grow quadratically.
    """
    join = _Join.of(docs, settings)
    return join.links(), join.copies().toDF("doc_id", "representative")


@dataclass(frozen=True)
class _Join:
    """Join state: all ``documents``, the distinct candidate ``sets``, and bucket ``members``."""

    settings: JoinSettings
    documents: DataFrame
    sets: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, settings: JoinSettings) -> "_Join":
        blocks = Blocks.of(docs, settings.block_bytes)
        counts = blocks.count_keys(
            lambda block: np.concatenate(_build_shingle_sets(block, settings))
        )
        documents = blocks.per_document(
            counts,
            lambda block, corpus_counts: _summarize_shingle_sets(
                block, corpus_counts, settings
            ),
            _SHINGLE_SET_SCHEMA,
        )
        documents = checkpoint_to_storage(documents, "shingle-sets")
        first_aggs = {
            name: f"first({name})" for name in ("n_shingles", "shared", "prefix")
        }
        sets = documents.filter("shared IS NOT NULL").groupBy("digest")
        sets = checkpoint_to_storage(
            sets.agg(*aliased_exprs(doc_id="min(doc_id)", **first_aggs)),
            "distinct-sets",
        )
        members = bucket_members(sets, settings.tile_sets, settings.tile_shingles)
        return cls(settings, documents, sets, members)

    def copies(self) -> DataFrame:
        doc_digests = self.documents.filter("digest IS NOT NULL").selectExpr(
            "doc_id AS node", "digest"
        )
        return build_edges_by_key(doc_digests, ["digest"]).distinct()

    def repeated_ids(self) -> DataFrame:
        id_counts = self.documents.groupBy("doc_id").agg(
            *aliased_exprs(n_rows="count(*)")
        )
        return checkpoint_to_storage(id_counts.filter("n_rows > 1"), "repeated-ids")

    def links(self) -> DataFrame:
        threshold = self.settings.threshold
        members = self.members.selectExpr("*", "doc_id AS root", "true AS is_stray")
        schema = "doc_id long, other_id long, similarity double"
        pairs = self._by_cell(_pair_minority_tiles(members)).applyInArrow(
            lambda cell: _find_cell_pairs(cell, threshold), schema
        )
        return pairs.filter("doc_id != other_id").distinct()

    def components(self) -> DataFrame:
        """Return ``doc_id`` and its component's ``root`` for each document that has a match.

        Adjacent tiles are first joined in a ring, which connects a large group of near-duplicates
        in linear time. Only members outside their bucket's largest component then need to be
        compared against every tile.
        """
        tile_counts = self.members.groupBy("bucket").agg(
            *aliased_exprs(tiles="bigint(ceil(sum(load)))")
        )
        tile_counts = checkpoint_to_storage(tile_counts, "bucket-loads")
        local_labels = self._connect(
            _pair_adjacent_tiles(
                left_join_lookup(self.members, tile_counts, ["bucket"])
            )
        )
        large_buckets = tile_counts.filter("tiles > 3").select("bucket")
        if not large_buckets.isEmpty():
            members = _flag_minority_members(
                semi_join(self.members, large_buckets), _resolve_roots(local_labels)
            )
            local_labels = local_labels.union(
                self._connect(_pair_minority_tiles(members))
            )
        duplicate_labels = self.copies().selectExpr(
            "explode(array(a, b)) AS doc_id", "b AS root"
        )
        return _resolve_roots(
            local_labels.union(
                checkpoint_to_storage(duplicate_labels.distinct(), "copies")
            )
        )

    def _connect(self, cells: DataFrame) -> DataFrame:
        threshold = self.settings.threshold
        local_labels = self._by_cell(cells).applyInArrow(
            lambda cell: _merge_cell_components(cell, threshold),
            "doc_id long, root long",
        )
        return checkpoint_to_storage(local_labels.distinct(), "claims")

    def _by_cell(self, cells: DataFrame):
        sets = self.sets.select("doc_id", "n_shingles", "shared")
        cell_sets = cells.select(*_CELL_KEYS, "tile", "doc_id", "root").join(
            sets, "doc_id"
        )
        return repartition_without_coalescing(cell_sets, *_CELL_KEYS).groupBy(
            *_CELL_KEYS
        )


def _deduplicate_by_id_and_text(docs: DataFrame, repeated_ids: DataFrame) -> DataFrame:
    """Keep one row per ID and text. Only repeated IDs are shuffled, after map-side aggregation."""
    if repeated_ids.isEmpty():
        return docs
    flagged, is_repeated = with_membership_flag(docs, repeated_ids)
    sort_key = to_json(struct(*quoted_columns(docs.drop("text"))))
    first_row = min_by(struct(*quoted_columns(docs)), sort_key).alias("row")
    deduplicated = flagged.filter(is_repeated).groupBy("doc_id", "text").agg(first_row)
    return (
        flagged.filter(~is_repeated)
        .select(*quoted_columns(docs))
        .union(deduplicated.select("row.*"))
    )


def _pair_adjacent_tiles(members: DataFrame) -> DataFrame:
    """Pair each tile with its two ring neighbours. This covers all pairs for up to three tiles."""
    tiled = members.selectExpr(
        "*", "doc_id AS root", "pmod(xxhash64(doc_id), tiles) AS tile"
    )
    return _cells(
        tiled, "array_distinct(array(pmod(tile - 1, tiles), pmod(tile + 1, tiles)))"
    )


def _flag_minority_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each member's ``root``, and set ``is_stray`` outside the bucket's largest component."""
    members = left_join_lookup(members, labels, ["doc_id"]).withColumn(
        "root", coalesce("root", "doc_id")
    )
    sizes = members.groupBy("bucket", "root").agg(*aliased_exprs(size="count(*)"))
    largest_components = sizes.groupBy("bucket").agg(
        *aliased_exprs(core="max(struct(size, root)).root")
    )
    flagged = left_join_lookup(members, largest_components, ["bucket"]).withColumn(
        "is_stray", expr("root != core")
    )
    return checkpoint_to_storage(flagged, "strays")


def _pair_minority_tiles(members: DataFrame) -> DataFrame:
    """Pair each minority tile with every tile in its bucket. Minority tiles are numbered first."""
    tile_counts = members.groupBy("bucket").agg(
        *aliased_exprs(
            stray_tiles="bigint(ceil(sum(if(is_stray, load, 0))))",
            core_tiles="bigint(ceil(sum(if(is_stray, 0, load))))",
        )
    )
    tile_expr = """if(is_stray, pmod(xxhash64(doc_id), stray_tiles),
        stray_tiles + pmod(xxhash64(doc_id), core_tiles)) AS tile"""
    tiled = (
        left_join_lookup(members, tile_counts, ["bucket"])
        .filter("stray_tiles > 0")
        .selectExpr("*", tile_expr)
    )
    return _cells(tiled, "sequence(0, stray_tiles + if(is_stray, core_tiles, 0) - 1)")


def _cells(tiled: DataFrame, partner_tiles_expr: str) -> DataFrame:
    return tiled.selectExpr("*", f"explode({partner_tiles_expr}) AS partner").select(
        "*",
        *aliased_exprs(
            first_tile="least(tile, partner)", second_tile="greatest(tile, partner)"
        ),
    )


def _resolve_roots(local_labels: DataFrame) -> DataFrame:
    """Merge the possibly conflicting per-cell labels into one ``root`` per ``doc_id``."""
    labels = local_labels.groupBy("doc_id").agg(*aliased_exprs(root="min(root)"))
    root_edges = build_edges_by_key(
        local_labels.selectExpr("root AS node", "doc_id"), ["doc_id"]
    )
    root_edges = checkpoint_to_storage(root_edges.distinct(), "bridges")
    if not root_edges.isEmpty():
        components = connected_components(root_edges)
        min_roots = components.groupBy("component").agg(
            *aliased_exprs(smallest="min(node)")
        )
        root_mapping = left_join_lookup(
            components, min_roots, ["component"]
        ).selectExpr("node AS root", "smallest")
        labels = left_join_lookup(labels, root_mapping, ["root"]).selectExpr(
            "doc_id", "coalesce(smallest, root) AS root"
        )
    return checkpoint_to_storage(labels, "groups")


def _build_shingle_sets(docs: pa.Table, settings: JoinSettings) -> list[np.ndarray]:
    """Return each document's distinct shingle hashes in sorted order."""
    words, n_words = hash_words(docs["text"].combine_chunks())
    shingles, counts = hash_shingles(words, n_words, settings.shingle_words)
    sorted_per_doc = map(np.sort, np.split(shingles, lengths_to_offsets(counts)[1:-1]))
    return [hashes[run_offsets(hashes)[:-1]] for hashes in sorted_per_doc]


def _summarize_shingle_sets(
    docs: pa.Table, corpus_counts: pa.Table, settings: JoinSettings
) -> pa.Table:
    """Return every set's size, a digest for each candidate set, and shingles once per digest."""
    sets = _build_shingle_sets(docs, settings)
    sizes = np.array([len(shingles) for shingles in sets])
    counts_per_set = np.split(
        lookup_corpus_counts(np.concatenate(sets), corpus_counts),
        lengths_to_offsets(sizes)[1:-1],
    )
    digests, shared, prefixes = ([None] * len(sets) for _ in range(3))
    seen_digests = set()
    for row, (doc_id, shingles, counts) in enumerate(
        zip(docs["doc_id"].to_pylist(), sets, counts_per_set)
    ):
        is_shared = counts > 1
        overlap_slack = np.count_nonzero(is_shared) - ceil(
            settings.threshold * len(shingles)
        )
        if doc_id is None or not len(shingles) or overlap_slack < 0:
            continue
        digests[row] = xxh3_128_digest(shingles)
        if digests[row] not in seen_digests:
            seen_digests.add(digests[row])
            rarest_first = shingles[is_shared][
                np.argsort(counts[is_shared], kind="stable")
            ]
            shared[row] = rarest_first.tobytes()
            prefixes[row] = rarest_first[: overlap_slack + 1].view(np.int64)
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "shared": pa.array(shared, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
        }
    )


def _build_signature_tree(cell: pa.Table) -> SignatureTree:
    return SignatureTree(
        *unpack(cell["shared"], np.uint64), cell["n_shingles"].to_numpy()
    )


def _merge_cell_components(cell: pa.Table, threshold: Fraction) -> pa.Table:
    """Map the old roots of components merged in this cell to the smallest root among them."""
    old_roots = cell["root"].to_numpy()
    new_roots = _build_signature_tree(cell).connect(threshold, old_roots)
    is_merged = np.isin(new_roots, new_roots[new_roots != old_roots])
    return pa.table({"doc_id": old_roots[is_merged], "root": new_roots[is_merged]})


def _find_cell_pairs(cell: pa.Table, threshold: Fraction) -> pa.Table:
    ids = cell["doc_id"].to_numpy()
    sizes = cell["n_shingles"].to_numpy()
    is_single_tile = cell["first_tile"][0] == cell["second_tile"][0]
    classes = ids if is_single_tile else cell["tile"].to_numpy()
    pair_batches = [
        np.empty((3, 0), np.int64),
        *_build_signature_tree(cell).similar(threshold, classes),
    ]
    left, right, overlap = np.concatenate(pair_batches, axis=1)
    return pa.table(
        {
            "doc_id": np.minimum(ids[left], ids[right]),
            "other_id": np.maximum(ids[left], ids[right]),
            "similarity": overlap / (sizes[left] + sizes[right] - overlap),
        }
    )
