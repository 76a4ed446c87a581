"""The staged and archive zones: write-once objects of any size, safe under concurrent writers.

A folder zone stores a large object as a single file. A packed zone stores it as a row with null
``content`` plus chunk files, which are registered in the feed's ``chunks`` table. The chunks are
registered before the row is written, so readers never see an incomplete object.
"""

from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from freightbook.config import DEFAULT_FEED, FeedConfig
from freightbook.functions.sql import aliased_exprs, text_literal
from freightbook.operators.joins import semi_join, anti_join
from freightbook.schemas import FileKind
from freightbook.sources.chunks import assemble_files, with_extent_content, write_chunks
from freightbook.sources.conflicts import retry_on_conflict
from freightbook.sources.contents import ORIGIN, FileSource
from freightbook.sources.folders import FolderZone
from freightbook.sources.pieces import ChunkedFileReader
from freightbook.sources.scratch import materialize, new_scratch_path
from freightbook.sources.stores import Store, Stores
from freightbook.sources.table import Table

_CHUNK_FILES_DIR = "files"
_CONTENT_OR_ERROR_SQL = (
    "coalesce(content, binary(raise_error(concat('A chunk has gone: ', name))))"
)


def open_zone(
    stores: Stores, kind: FileKind, feed: FeedConfig = DEFAULT_FEED
) -> FileSource:
    """Return a source over the objects currently in the zone for ``kind``."""
    objects = getattr(stores, kind.store).read()
    return FileSource(objects, kind, feed, read_stored_chunks(stores.chunks, kind))


def get_zone_splits(
    stores: Stores,
    kind: FileKind,
    feed: FeedConfig = DEFAULT_FEED,
    selection: DataFrame | None = None,
) -> ChunkedFileReader:
    """Return a chunked reader over a zone, or just ``selection``, for jobs that read without loading."""
    objects = getattr(stores, kind.store).read()
    return ChunkedFileReader(
        objects, kind, feed, read_stored_chunks(stores.chunks, kind), selection
    )


def read_stored_chunks(chunks_table: Table, kind: FileKind) -> DataFrame | None:
    """Read the chunk metadata of a packed zone's large objects, including ``stored_at``.

    Returns None if the feed has no chunks. Chunk file paths are resolved relative to the table, so
    a feed can be moved.
    """
    chunk_metadata = chunks_table.read()
    if not chunk_metadata.inputFiles():
        return None
    chunk_dir_expr = (
        f"regexp_replace(_metadata.file_path, '(/[^/]+){{3}}$', '/{_CHUNK_FILES_DIR}')"
    )
    extent_expr = f"""struct({chunk_dir_expr} AS location, path, 0L AS start, size_bytes,
        CAST(NULL AS timestamp_ntz) AS modified_at)"""
    return chunk_metadata.filter(f"zone = {text_literal(kind.store)}").select(
        "name",
        "stored_at",
        "chunk_no",
        *aliased_exprs(extent=extent_expr, unread="string(NULL)"),
    )


def write_objects(
    stores: Stores,
    kind: FileKind,
    names: DataFrame,
    objects: DataFrame,
    chunks: DataFrame | None,
    now: str,
    absent_at_version: int | None = None,
) -> None:
    """Write the objects whose names are not yet in the zone, with ``now`` as their timestamp.

    ``objects`` contains the ``names`` and their ``content``. Large objects have null content and
    are supplied in ``chunks`` as ``name``, ``chunk_no`` and ``content``. If the zone is still at
    ``absent_at_version``, it is known to contain none of the names.
    """
    zone = getattr(stores, kind.store)
    if chunks is not None:
        chunks = chunks.select(
            "name", "chunk_no", *aliased_exprs(content=_CONTENT_OR_ERROR_SQL)
        )
    if isinstance(zone, FolderZone):
        if chunks is not None:
            temp_chunks = write_chunks(
                chunks, new_scratch_path(zone.spark, "chunk-files")
            )
            assemble_files(materialize(temp_chunks, "chunks"), zone)
            objects = objects.filter("content IS NOT NULL")
        return zone.append(objects)
    if chunks is not None:
        metadata_cols = aliased_exprs(zone=text_literal(kind.store), stored_at=now)
        written_chunks = write_chunks(chunks, _chunk_dir_uri(stores.chunks))
        chunk_metadata = written_chunks.select(
            "name", "chunk_no", "extent.path", "extent.size_bytes", *metadata_cols
        )
        insert_if_absent(
            stores.chunks,
            chunk_metadata,
            names.select(col(kind.name).alias("name"), *metadata_cols),
        )
    insert_if_absent(
        zone,
        objects.select("*", *aliased_exprs(**{kind.time: now})),
        names,
        absent_at_version,
    )


def pack_zone(
    zone: FolderZone,
    kind: FileKind,
    objects_table: Table,
    chunks_table: Table,
    feed: FeedConfig = DEFAULT_FEED,
) -> None:
    """Copy a folder zone's objects and their timestamps into the two tables of a packed zone.

    A chunk that is too large to read is written as an unclosed quote, so its file stays malformed.
    """
    source = FileSource(zone.read(), kind, feed)
    listing = source.everything()
    timestamp_expr = f"{ORIGIN}.modified_at AS {kind.time}"
    rows = source.cells(listing).selectExpr(kind.name, timestamp_expr, "content")
    if (extents := source.chunks(listing)) is not None:
        large_objects = listing.rows.filter(f"{ORIGIN}.is_large").selectExpr(
            kind.name, timestamp_expr
        )
        chunks = with_extent_content(
            extents.join(large_objects.toDF("name", "stored_at"), "name")
        )
        chunks = chunks.withColumn(
            "content", expr(f"if(unread IS NULL, {_CONTENT_OR_ERROR_SQL}, X'22')")
        )
        written_chunks = write_chunks(chunks, _chunk_dir_uri(chunks_table)).withColumn(
            "zone", lit(kind.store)
        )
        chunks_table.append(
            written_chunks.select("*", "extent.path", "extent.size_bytes")
        )
        rows = rows.unionByName(large_objects, allowMissingColumns=True)
    objects_table.append(rows)


def _chunk_dir_uri(chunks_table: Table) -> str:
    return quote(f"{chunks_table.uri}/{_CHUNK_FILES_DIR}", safe=":/@")


def insert_if_absent(
    table: Store, rows: DataFrame, keys: DataFrame, absent_at_version: int | None = None
) -> None:
    """Append rows whose ``keys`` are not in the table. Safe against concurrent inserts of the same keys."""

    def try_insert() -> None:
        version, new_rows = table.version(), rows
        if version != absent_at_version:
            existing_keys = semi_join(table.read().select(keys.columns), keys)
            if not existing_keys.isEmpty():
                if anti_join(keys, existing_keys).isEmpty():
                    return
                new_rows = anti_join(rows, existing_keys)
        table.append(new_rows, on_version=version)

    retry_on_conflict(try_insert)
