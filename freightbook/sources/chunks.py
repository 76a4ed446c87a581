"""Represent files too large for a single cell as rows that each reference one *chunk* of bytes.

A chunk row has the file's ``name``, a zero-based ``chunk_no`` and an ``extent``: a byte range of a
physical file. Concatenating the chunks in order gives the file. Only these metadata rows are
shuffled. Tasks read and write one chunk at a time, so memory use does not depend on file size.
"""

import hashlib
import sys
from collections.abc import Iterable, Iterator
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_type

from freightbook.functions.sql import aliased_exprs
from freightbook.operators.partitioning import repartition_without_coalescing
from freightbook.sources.folders import (
    BYTES_PER_TASK,
    FolderZone,
    absolute_location,
    open_location,
    store_object,
)
from freightbook.sources.scratch import materialize, new_scratch_path

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# If ``modified_at`` is set, the extent is readable only while the file's mtime still matches it.
EXTENT_ARROW_TYPE = pa.struct(
    {
        "location": pa.string(),
        "path": pa.string(),
        "start": pa.int64(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
)
EXTENT_SQL_TYPE = from_arrow_type(
    EXTENT_ARROW_TYPE, prefer_timestamp_ntz=True
).simpleString()


def read_extent(extent: dict | None) -> bytes | None:
    """Read an extent's bytes. Return None if it is None, or its file is missing or modified."""
    if extent is None:
        return None
    file_system, root = open_location(extent["location"])
    path = f"{root}/{extent['path']}"
    try:
        with file_system.open_input_file(path) as source:
            if source.size() < extent["start"] + extent["size_bytes"]:
                return None
            content = source.read_at(extent["size_bytes"], extent["start"])
    except FileNotFoundError:
        return None
    if extent["modified_at"] is None:
        return content
    modified_at = pa.scalar(
        file_system.get_file_info(path).mtime, pa.timestamp("us")
    ).as_py()
    return content if modified_at == extent["modified_at"] else None


def repartition_by_extent_size(df: DataFrame) -> DataFrame:
    """Repartition materialized rows to about ``BYTES_PER_TASK`` of extent data per task."""
    total_bytes = df.selectExpr("coalesce(sum(extent.size_bytes), 0)").first()[0]
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, total_bytes // BYTES_PER_TASK
    )
    return df.repartition(num_partitions, "extent")


def with_extent_content(
    df: DataFrame, extents_expr: str = "array(extent)"
) -> DataFrame:
    """Replace ``extent`` with ``content``: the extents' bytes, or null if any is unreadable."""
    passthrough = df.drop("extent")
    read_requests = repartition_by_extent_size(df).select(
        *passthrough.columns, *aliased_exprs(extents=extents_expr)
    )
    return read_requests.mapInArrow(
        _read_chunks, f"{passthrough.schema.toDDL()}, content binary"
    )


def read_utf8_ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    """Read single-``extent`` files as byte ranges with ``name``, ``is_first`` and ``content``.

    Each split point is moved past up to three UTF-8 continuation bytes, so a file is valid UTF-8
    if and only if all of its ranges are.
    """

    def count_continuation_bytes(offset: int) -> str:
        next_bytes_hex = f"hex(substr(content, {offset + 1}, 3))"
        return f"length(regexp_extract({next_bytes_hex}, '^(?:[89AB].)*', 0)) div 2"

    start_offsets = f"explode(sequence(0L, extent.size_bytes - 1, {range_bytes}))"
    range_extent = f"""struct(extent.location, extent.path, start,
        least(extent.size_bytes - start, {range_bytes + 3}) AS size_bytes, extent.modified_at)"""
    ranges = files.select("name", "extent", *aliased_exprs(start=start_offsets))
    raw_ranges = with_extent_content(
        ranges.select("name", *aliased_exprs(is_first="start = 0", extent=range_extent))
    )
    skip_bytes = f"if(is_first, 0, {count_continuation_bytes(0)})"
    aligned_content = f"substr(content, {skip_bytes} + 1, {range_bytes} + {count_continuation_bytes(range_bytes)} - {skip_bytes})"
    return raw_ranges.select(
        "name", "is_first", *aliased_exprs(content=aligned_content)
    )


def write_chunks(df: DataFrame, location: str) -> DataFrame:
    """Write each ``content`` to a new file under ``location`` and replace it with an ``extent``.

    The files are referenced only by the returned rows, so orphans from task retries are harmless.
    """
    passthrough = df.drop("content")
    write_partition = partial(_write_chunks, location=absolute_location(location))
    return df.mapInArrow(
        write_partition, f"{passthrough.schema.toDDL()}, extent {EXTENT_SQL_TYPE}"
    )


def copy_chunks_to_scratch(chunks: DataFrame) -> DataFrame:
    """Copy chunks to scratch storage, where they will not be overwritten."""
    scratch_dir = new_scratch_path(chunks.sparkSession, "chunk-files")
    return materialize(write_chunks(with_extent_content(chunks), scratch_dir), "chunks")


def digests(chunks: DataFrame) -> DataFrame:
    """Return each file's ``name``, ``filehash`` and ``size_bytes``, computed from the bytes read.

    The hash and size are null if a chunk is missing or modified. SHA-256 cannot be parallelized,
    so a single task streams all chunks of a file.
    """
    schema = "name string, filehash string, size_bytes bigint"
    return group_by_file(chunks).applyInArrow(_compute_file_digest, schema)


def assemble_files(chunks: DataFrame, zone: FolderZone) -> None:
    """Stream each file's chunks into one physical file in ``zone``, skipping existing names."""
    location = absolute_location(zone.location)

    def write_file(of_file: pa.Table) -> pa.Table:
        store_object(
            *open_location(location),
            of_file["name"][0].as_py(),
            _iter_chunk_bytes(of_file),
        )
        return of_file.select(["name"]).slice(0, 1)

    group_by_file(chunks).applyInArrow(write_file, "name string").write.format(
        "noop"
    ).mode("append").save()


def group_by_file(df: DataFrame) -> GroupedData:
    """Group rows by ``name`` without letting AQE coalesce the small partitions."""
    return repartition_without_coalescing(df, "name").groupBy("name")


def _iter_chunk_bytes(of_file: pa.Table) -> Iterator[bytes]:
    for extent in of_file.sort_by("chunk_no")["extent"]:
        if (content := read_extent(extent.as_py())) is None:
            raise FileNotFoundError(
                f"A chunk of {of_file['name'][0]} has gone or changed."
            )
        yield content


def _compute_file_digest(of_file: pa.Table) -> pa.Table:
    digest, size_bytes = hashlib.sha256(), 0
    try:
        for content in _iter_chunk_bytes(of_file):
            digest.update(content)
            size_bytes += len(content)
        digest_fields = {"filehash": digest.hexdigest(), "size_bytes": size_bytes}
    except FileNotFoundError:
        digest_fields = {}
    schema = pa.schema(
        {"name": pa.string(), "filehash": pa.string(), "size_bytes": pa.int64()}
    )
    return pa.Table.from_pylist(
        [{"name": of_file["name"][0].as_py()} | digest_fields], schema
    )


def _read_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passthrough = batch.drop_columns("extents")
        for row_index, extents in enumerate(batch["extents"]):
            parts = list(map(read_extent, extents.as_py()))
            content = pa.array(
                [None if None in parts else b"".join(parts)], pa.binary()
            )
            yield passthrough.take([row_index]).append_column("content", content)


def _write_chunks(
    batches: Iterable[pa.RecordBatch], location: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = open_location(location)

    def write_chunk(content: pa.BinaryScalar) -> dict | None:
        if not content.is_valid:
            return None
        name = uuid4().hex
        file_system.create_dir(f"{root}/{name[:2]}")
        with file_system.open_output_stream(
            f"{root}/{name[:2]}/{name}", compression=None
        ) as sink:
            size = sink.write(content.as_buffer())
        return {
            "location": location,
            "path": f"{name[:2]}/{name}",
            "start": 0,
            "size_bytes": size,
        }

    for batch in batches:
        extents = pa.array(list(map(write_chunk, batch["content"])), EXTENT_ARROW_TYPE)
        yield batch.drop_columns("content").append_column("extent", extents)
