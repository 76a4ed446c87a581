"""Read files of any size for audits and repairs: as headers, per-file metrics, records or bytes.

A small file is a single *split*. A large file has many splits, distributed across tasks, each made
of the header and one chunk of records (see ``csv_ranges``). The same expressions therefore handle
both, and only a few metrics per split are shuffled to aggregate a large file. Packed files without
chunks are read directly from their scan, with no separate listing job.
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from freightbook.config import DEFAULT_FEED, FeedConfig
from freightbook.functions.names import file_hash
from freightbook.functions.sql import aliased_exprs
from freightbook.operators.csv_files import HAS_VALID_STRUCTURE
from freightbook.operators.csv_ranges import read_chunks_as_csv, get_header_chunks
from freightbook.operators.partitioning import repartition_if_few_splits
from freightbook.schemas import FileKind
from freightbook.sources.chunks import read_utf8_ranges, digests, with_extent_content
from freightbook.sources.contents import ORIGIN, FileSource, select_files
from freightbook.sources.folders import ADDRESS_COLUMN
from freightbook.sources.scratch import materialize

# Takes rows with a ``content`` column and adds at least the columns that ``parse_files`` adds.
Parser = Callable[[DataFrame], DataFrame]

# True if any split of a large file is malformed or missing.
IS_CORRUPT = "bool_or(malformed OR is_gone)"
_STRUCTURE_AGGREGATES = {
    "recordcount": "sum(recordcount)",
    "repeats_name": "bool_or(repeats_name)",
    "malformed": IS_CORRUPT,
}


def first_record_aggregate(column: str) -> str:
    """Return SQL that takes ``column`` from a file's first split with records, else its header."""
    return f"min_by({column}, (recordcount = 0, chunk_no))"


def with_record_offsets(chunks: DataFrame, parse: Parser) -> DataFrame:
    """Add each chunk's record offset in its file (``earlier``) and the file's validity (``clear``).

    A file is invalid if any chunk is malformed or missing, or if its header has duplicate names.
    """
    chunk_stats = parse(read_chunks_as_csv(chunks, "name")).selectExpr(
        "name",
        "chunk_no",
        "recordcount",
        f"content IS NOT NULL AND {HAS_VALID_STRUCTURE} AS clear",
    )
    window_exprs = aliased_exprs(
        earlier="sum(recordcount) OVER (PARTITION BY name ORDER BY chunk_no) - recordcount",
        clear="bool_and(clear) OVER (PARTITION BY name)",
    )
    return chunks.join(
        chunk_stats.select("name", "chunk_no", *window_exprs), ["name", "chunk_no"]
    )


class ChunkedFileReader:
    """Reads all ``files`` of one kind, or only those whose key appears in ``wanted``.

    Results have the columns of ``wanted`` if given, otherwise the metadata columns of ``files``.
    ``stored_chunks`` holds the chunks of a packed zone.
    """

    def __init__(
        self,
        files: DataFrame,
        kind: FileKind,
        feed: FeedConfig = DEFAULT_FEED,
        stored_chunks: DataFrame | None = None,
        wanted: DataFrame | None = None,
    ):
        source = FileSource(files, kind, feed, stored_chunks)
        self._source = source
        self._key = kind.name
        self._chunk_bytes = feed.chunk_bytes
        self._columns = (
            files.drop("content", ADDRESS_COLUMN) if wanted is None else wanted
        ).columns
        if wanted is not None:
            self._choice = source.named_by(wanted)
        elif source.may_hold_large:
            self._choice = select_files(
                source.listing.select(*self._columns, ORIGIN), "true", "listed"
            )
        else:
            self._choice = None
        self._cells = files if self._choice is None else source.cells(self._choice)
        self._has_large = self._choice is not None and self._choice.large > 0

    def headers(self) -> DataFrame:
        """Return one row per file, with a ``content`` that includes at least the header."""
        small_df = self._cells.select(*self._columns, "content")
        if not self._has_large:
            return small_df
        if self._source.is_real:
            header_chunks = get_header_chunks(self._source.extents(self._choice))
        else:
            header_chunks = self._chunks.filter("chunk_no = 0").select("name", "extent")
        large_df = with_extent_content(self._with_columns(header_chunks))
        return small_df.unionByName(large_df.withColumnRenamed("name", self._key))

    def per_file(
        self, parse: Parser, hashed: bool = False, **aggregates: str
    ) -> DataFrame:
        """Return each file's ``recordcount``, ``repeats_name``, ``malformed`` and ``size_bytes``.

        ``hashed`` adds ``filehash``. ``aggregates`` maps additional columns produced by ``parse``
        to the SQL aggregates that combine their values across a large file's splits.
        """
        aggregates = _STRUCTURE_AGGREGATES | aggregates
        content_exprs = {"size_bytes": "bigint(length(content))"}
        if hashed:
            content_exprs["filehash"] = file_hash()
        small_df = parse(self._shared_cells).select(
            *self._columns, *aggregates, *aliased_exprs(**content_exprs)
        )
        if not self._has_large:
            return small_df
        splits = read_chunks_as_csv(
            self._chunks.selectExpr("*", "extent.size_bytes AS own_bytes"), "name"
        )
        file_stats = (
            parse(splits).selectExpr("*", "content IS NULL AS is_gone").groupBy("name")
        )
        file_stats = file_stats.agg(
            *aliased_exprs(**aggregates, stored_bytes="sum(own_bytes)")
        )
        if hashed:
            file_stats = file_stats.join(
                digests(self._chunks).select("name", "filehash"), "name"
            )
        large_df = self._choice.rows.join(
            file_stats.withColumnRenamed("name", self._key), self._key
        )
        large_df = large_df.selectExpr(
            "*", f"coalesce({ORIGIN}.size_bytes, stored_bytes) AS size_bytes"
        )
        return small_df.union(large_df.select(small_df.columns))

    def parsed(self, parse: Parser) -> DataFrame:
        """Return one row per split with ``lines``, ``names`` and ``with_record_offsets`` columns.

        ``is_unread`` is true if the split is a placeholder for a chunk that is too large to read.
        """
        columns = [*self._columns, "lines", "names"]
        small_df = parse(self._shared_cells).select(
            *columns,
            *aliased_exprs(earlier="0L", clear=HAS_VALID_STRUCTURE, is_unread="false"),
        )
        if not self._has_large:
            return small_df
        chunks_with_offsets = materialize(
            self._with_columns(with_record_offsets(self._chunks, parse)), "chunks"
        )
        large_df = parse(read_chunks_as_csv(chunks_with_offsets, self._key))
        return small_df.union(
            large_df.selectExpr(*columns, "earlier", "clear", "unread IS NOT NULL")
        )

    def byte_totals(
        self, add_metrics: Callable[[DataFrame], DataFrame], **aggregates: str
    ) -> DataFrame:
        """Return each file's key and byte-level metrics, whether or not the file is CSV.

        ``add_metrics`` receives byte ranges of ``content`` aligned to UTF-8 character boundaries,
        with ``is_first`` set on each file's first range. ``aggregates`` maps each metric column to
        the SQL aggregate that combines it across a file's ranges.
        """
        small_df = add_metrics(self._cells.selectExpr("*", "true AS is_first")).select(
            self._key, *aggregates
        )
        if not self._has_large:
            return small_df
        if self._source.is_real:
            byte_ranges = read_utf8_ranges(
                self._source.extents(self._choice), self._chunk_bytes
            )
        else:
            byte_ranges = with_extent_content(self._chunks).selectExpr(
                "*", "chunk_no = 0 AS is_first"
            )
        return small_df.union(
            add_metrics(byte_ranges).groupBy("name").agg(*aliased_exprs(**aggregates))
        )

    @cached_property
    def _chunks(self) -> DataFrame:
        return self._source.chunks(self._choice)

    @property
    def _shared_cells(self) -> DataFrame:
        return (
            repartition_if_few_splits(self._cells)
            if self._choice is None
            else self._cells
        )

    def _with_columns(self, chunks: DataFrame) -> DataFrame:
        files = self._choice.rows.select(self._columns).withColumnRenamed(
            self._key, "name"
        )
        return chunks.join(files, "name")
