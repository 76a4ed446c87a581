"""Read the content of only the files that a job has selected.

Files are either physical files or packed as rows in Parquet data files. In both cases a job starts
from a metadata-only *listing*. For packed files, the name column and each row's source path form an
index from names to data files, so content is read only from data files that hold a selected file.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct

from freightbook.config import DEFAULT_FEED, FeedConfig
from freightbook.functions.names import file_hash
from freightbook.functions.sql import aliased_exprs, sql_string_list
from freightbook.operators.csv_ranges import (
    read_chunks_as_csv,
    aggregate_chunk_results,
    split_into_chunks,
)
from freightbook.operators.joins import flag_matching_keys, semi_join
from freightbook.operators.partitioning import repartition_if_few_splits
from freightbook.schemas import STAGED_COPY, FileKind
from freightbook.sources.chunks import digests
from freightbook.sources.folders import ADDRESS_COLUMN, download
from freightbook.sources.scratch import materialize, materialize_with_metrics

# Selected rows hold only a few names and numbers, so this many take tens of megabytes.
MOST_FILES_TO_BROADCAST = 200_000
# The listing column that holds a file's storage location and its ``is_large`` flag.
ORIGIN = "origin"

_IS_LARGE = f"{ORIGIN}.is_large"


@dataclass(frozen=True)
class Choice:
    """The ``rows`` selected from a materialized listing, with metrics observed during the write.

    Attributes:
        listed: All rows of the listing.
        small: Number of selected files that fit in a cell; ``large`` counts the rest.
        data_files: The Parquet files that hold the small files. Spark has already listed these.
        measures: The observed metrics, including any additional aggregates requested.
    """

    listed: DataFrame
    rows: DataFrame
    small: int
    large: int
    data_files: Sequence[str]
    measures: dict

    def __bool__(self) -> bool:
        return bool(self.small or self.large)

    def select(self, *columns: str) -> "Choice":
        """Return the same selection, projected to ``columns`` and the origin column."""
        return replace(self, rows=self.rows.select(*columns, ORIGIN))


def select_files(
    listing: DataFrame, condition: str, label: str, **metric_exprs: str
) -> Choice:
    """Materialize a listing with an ``origin`` column and select rows matching ``condition``."""
    is_small = f"({condition}) AND NOT {_IS_LARGE}"
    materialized, metrics = materialize_with_metrics(
        listing,
        label,
        small=f"count_if({is_small})",
        large=f"count_if(({condition}) AND {_IS_LARGE})",
        data_files=f"collect_set(if({is_small}, {ORIGIN}.place.data_file, NULL))",
        **metric_exprs,
    )
    file_stats = metrics["small"], metrics["large"], metrics["data_files"]
    return Choice(materialized, materialized.filter(condition), *file_stats, metrics)


class FileSource:
    """Provide a ``listing`` of files of one ``kind`` and read selections of them, at any size.

    A file is large if it is a physical file that exceeds the feed's ``largest_cell_bytes``, or if
    it appears in the ``stored_chunks`` of a packed zone.
    """

    def __init__(
        self,
        files: DataFrame,
        kind: FileKind,
        feed: FeedConfig = DEFAULT_FEED,
        stored_chunks: DataFrame | None = None,
    ):
        self.key = kind.name
        self.is_real = ADDRESS_COLUMN in files.columns
        self.may_hold_large = self.is_real or stored_chunks is not None
        self._files = files
        self._chunk_bytes = feed.chunk_bytes
        self._stored_chunks = stored_chunks

        listing = files.select(
            *files.drop("content").columns, self._place().alias("place")
        )
        size_bytes = f"{ADDRESS_COLUMN}.size_bytes" if self.is_real else "bigint(NULL)"
        if self.is_real and (kind == STAGED_COPY or feed.has_single_byte_separators):
            is_large = f"{size_bytes} > {feed.largest_cell_bytes}"
        elif self.is_real or stored_chunks is None:
            is_large = "false"
        else:
            chunked_files = stored_chunks.filter("chunk_no = 0").select(
                "name", "stored_at"
            )
            is_large = "is_chunked"
            listing = flag_matching_keys(
                listing, chunked_files.toDF(kind.name, kind.time), is_large
            )
        origin_fields = aliased_exprs(
            modified_at=kind.time, size_bytes=size_bytes, is_large=is_large
        )
        self.listing = listing.withColumn(ORIGIN, struct("place", *origin_fields))

    def everything(self) -> Choice:
        """Select all files, keeping the key and origin columns."""
        return select_files(
            self.listing.select(self.key, ORIGIN), "true", "listed-files"
        )

    def named_by(self, wanted: DataFrame) -> Choice:
        """Select the rows of ``wanted`` whose key matches a listed file."""
        origins = self.listing.select(self.key, ORIGIN)
        return select_files(wanted.join(origins, self.key), "true", "wanted-files")

    def hashes(self) -> DataFrame:
        """Return every file's key, ``filehash`` and ``size_bytes``, reading its full content."""
        digest_columns = aliased_exprs(
            filehash=file_hash(), size_bytes="bigint(length(content))"
        )
        if not self.may_hold_large:
            return self._files.select(self.key, *digest_columns)
        all_files = self.everything()
        small_hashes = self.cells(all_files).select(self.key, *digest_columns)
        chunks = self.chunks(all_files)
        return small_hashes if chunks is None else small_hashes.union(digests(chunks))

    def cells(self, selection: Choice) -> DataFrame:
        """Return the selected small files with their ``content``."""
        rows = selection.rows.filter(f"NOT {_IS_LARGE}")
        if not selection.small:
            return rows.limit(0).select("*", *aliased_exprs(content="binary(NULL)"))
        if self.is_real:
            return download(
                rows.selectExpr("*", f"{ORIGIN}.place.{ADDRESS_COLUMN}")
            ).drop(ADDRESS_COLUMN)
        return self._unpack(rows, selection)

    def chunks(self, selection: Choice) -> DataFrame | None:
        """Return materialized chunk rows for the selected large files, or None if none exist."""
        if not selection.large:
            return None
        if self.is_real:
            return split_into_chunks(self.extents(selection), self._chunk_bytes)
        large_file_keys = self._large(selection).selectExpr(
            "name", "modified_at AS stored_at"
        )
        return materialize(
            semi_join(self._stored_chunks, large_file_keys).drop("stored_at"), "chunks"
        )

    def extents(self, selection: Choice) -> DataFrame:
        """Return the ``name`` and a whole-file ``extent`` for each selected large physical file."""
        address = f"place.{ADDRESS_COLUMN}"
        full_extent = f"struct({address}.location, {address}.path, 0L AS start, size_bytes, modified_at)"
        return self._large(selection).select("name", *aliased_exprs(extent=full_extent))

    def examine(
        self,
        selection: Choice,
        chunks: DataFrame | None,
        inspect_fn: Callable[[DataFrame], DataFrame],
        status: str,
    ) -> DataFrame:
        """Apply ``inspect_fn`` to each selected file, reading large files from ``chunks``.

        ``inspect_fn`` must add ``recordcount`` and the column named by ``status``, and may add
        ``filehash``. If it keeps ``content``, that column is null for large files.
        """
        small_results = inspect_fn(self.cells(selection))
        if chunks is None:
            return small_results
        chunk_results = inspect_fn(read_chunks_as_csv(chunks, self.key)).drop(
            "filehash"
        )
        large_results = selection.rows.join(
            aggregate_chunk_results(chunk_results, self.key, status), self.key
        )
        if "filehash" in small_results.columns:
            hashes = digests(chunks).selectExpr(f"name AS {self.key}", "filehash")
            large_results = large_results.join(hashes, self.key)
        return small_results.unionByName(large_results, allowMissingColumns=True)

    def _large(self, selection: Choice) -> DataFrame:
        large_files = selection.rows.filter(_IS_LARGE)
        return large_files.selectExpr(f"{self.key} AS name", f"{ORIGIN}.*").distinct()

    def _place(self) -> Column:
        if self.is_real:
            return struct(*aliased_exprs(data_file="string(NULL)"), ADDRESS_COLUMN)
        return struct(_data_file_column(self._files))

    def _unpack(self, rows: DataFrame, selection: Choice) -> DataFrame:
        return join_content(
            rows,
            selection.small,
            _prune_to_data_files(self._files, selection.data_files),
            self.key,
        )


def with_content(selected: DataFrame, files: DataFrame, key: str) -> DataFrame:
    """Add each selected file's ``content`` as a single cell, joining on ``key``.

    For jobs that have file names rather than a listing. Physical files are fetched after the join.
    """
    if ADDRESS_COLUMN in files.columns:
        return download(files.select(key, ADDRESS_COLUMN).join(selected, key)).drop(
            ADDRESS_COLUMN
        )
    row_count = selected.count()
    if row_count and len(files.inputFiles()) > 1:
        matched = semi_join(
            files.select(key, _data_file_column(files)), selected.select(key)
        )
        data_files = [
            row.data_file for row in matched.select("data_file").distinct().collect()
        ]
        files = (
            _prune_to_data_files(files, list(filter(None, data_files)))
            if data_files
            else files.limit(0)
        )
    return join_content(selected, row_count, files, key)


def join_content(
    selected: DataFrame, row_count: int, files: DataFrame, key: str
) -> DataFrame:
    """Join the selected rows to packed files. ``row_count`` is an upper bound on their number.

    The join needs a hint because Spark estimates files by their compressed size and might broadcast
    their content. A small selection is broadcast, so the join does not shuffle the content. A large
    one uses a shuffle hash join, which shuffles the content once but never sorts it.
    """
    scan = files.select(key, "content")
    if not row_count:
        return scan.limit(0).join(selected, key)
    if row_count > MOST_FILES_TO_BROADCAST:
        return scan.join(selected.hint("shuffle_hash"), key)
    return repartition_if_few_splits(scan.join(selected.hint("broadcast"), key), scan)


def _data_file_column(files: DataFrame) -> Column:
    """Return each row's source path as ``data_file``; null unless ``files`` is a direct scan."""
    try:
        return files.metadataColumn("_metadata")["file_path"].alias("data_file")
    except AnalysisException:
        return lit(None).cast("string").alias("data_file")


def _prune_to_data_files(files: DataFrame, data_files: Sequence[str]) -> DataFrame:
    """Prune the scan to ``data_files``, or return it unchanged if the list is empty."""
    return (
        files.filter(f"_metadata.file_path IN ({sql_string_list(data_files)})")
        if data_files
        else files
    )
