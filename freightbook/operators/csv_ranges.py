"""Splitting a large CSV file across tasks, with support for line breaks in quoted fields.

A line break ends a record only outside quotes, and a task that starts mid-file does not know the
parser state. Each byte range is therefore scanned from all three possible start states, yielding an
end state and a first record boundary for each. A prefix scan over these results, a few numbers per
range, resolves the actual states and splits the file into chunks.

Chunk 0 is the header, and every other chunk holds complete records. With the header prepended, a
chunk is a small standalone CSV file that the whole-file expressions can parse.
"""

import re
import sys
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from freightbook.functions.sql import aliased_exprs
from freightbook.sources.chunks import (
    EXTENT_ARROW_TYPE,
    EXTENT_SQL_TYPE,
    group_by_file,
    repartition_by_extent_size,
    read_extent,
    with_extent_content,
)
from freightbook.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A record must fit in a single column value. Files with a longer record are rejected.
LONGEST_RECORD_BYTES = 64 << 20

# Parser states. In QUOTE_OPENS, a quote either opens a field or completes an escaped quote ("").
QUOTE_OPENS, IN_TEXT, IN_QUOTES = STATES = range(3)
# Prefixes that put the parser in each state.
_LEAD_INS = (b",", b",x", b',"')
_BEFORE_HEADER = re.compile(rb"(?:\xef\xbb\xbf)?[\r\n]*")
_TO_RECORD_END = re.compile(rb'(?:[^"\r\n]++|(?<=,)"(?:[^"]++|"")*+"?|")*+[\r\n]')
_REPORTS = pa.list_(pa.struct({"state": pa.int32(), "cut": pa.int64()}))
_CHUNKS = pa.schema(
    {
        "name": pa.string(),
        "chunk_no": pa.int64(),
        "extent": EXTENT_ARROW_TYPE,
        "unread": pa.string(),
    }
)


def split_into_chunks(files: DataFrame, range_bytes: int) -> DataFrame:
    """Split files, each with a ``name`` and a whole-file ``extent``, into materialized chunk rows.

    A chunk that is too large to read is left empty, and ``unread`` holds the file's rejection
    reason: ``malformed_csv`` if a quote is never closed, otherwise ``oversized_record``.
    """
    max_chunk_bytes = LONGEST_RECORD_BYTES + range_bytes

    def split_file(ranges: pa.Table) -> pa.Table:
        return _compute_chunk_boundaries(ranges, max_chunk_bytes)

    start_offsets = (
        f"explode(sequence(body, greatest(body, extent.size_bytes - 1), {range_bytes}))"
    )
    range_extent = f"""struct(extent.location, extent.path, start,
        least(extent.size_bytes - start, {range_bytes}) AS size_bytes, extent.modified_at)"""
    ranges = (
        _with_body_offset(files, max_chunk_bytes)
        .select("name", "extent", *aliased_exprs(start=start_offsets))
        .select("name", "start", *aliased_exprs(extent=range_extent))
    )
    scan_results = arrow_udf(_scan_ranges, "array<struct<state: int, cut: bigint>>")(
        "extent"
    )
    scanned = repartition_by_extent_size(ranges).withColumn("reports", scan_results)
    schema = f"name string, chunk_no bigint, extent {EXTENT_SQL_TYPE}, unread string"
    return materialize(
        group_by_file(scanned).applyInArrow(split_file, schema), "chunks"
    )


def get_header_chunks(files: DataFrame) -> DataFrame:
    """Return each file's ``name`` and the ``extent`` of its header, without reading its records."""
    header_extent = f"""struct(extent.location, extent.path, extent.start,
        least(body, {LONGEST_RECORD_BYTES}) AS size_bytes, extent.modified_at)"""
    return _with_body_offset(files, LONGEST_RECORD_BYTES).select(
        "name", *aliased_exprs(extent=header_extent)
    )


def read_chunks_as_csv(chunks: DataFrame, key: str) -> DataFrame:
    """Read each materialized chunk into ``content`` as a CSV file, renaming ``name`` to ``key``.

    ``content`` is null if the file was deleted or modified. An unread chunk becomes a single record
    with an unclosed quote.
    """
    headers = (
        chunks.filter("chunk_no = 0").selectExpr("name", "extent AS header").distinct()
    )
    extents = "if(chunk_no = 0, array(extent), array(header, extent))"
    content = "if(unread IS NULL, content, concat(content, X'22'))"
    return (
        with_extent_content(chunks.join(headers, "name"), extents)
        .withColumn("content", expr(content))
        .withColumnRenamed("name", key)
        .drop("header")
    )


def aggregate_chunk_results(
    chunk_results: DataFrame, key: str, status: str
) -> DataFrame:
    """Aggregate per-chunk validation results into one row per file, summing ``recordcount``.

    The other columns come from a chunk whose ``status`` is ``vanished``, ``malformed_csv`` or
    ``oversized_record``, or else from the chunk with the first record, since a later record can
    cause only those statuses.
    """
    resolved_status = (
        f"if({status} = 'malformed_csv', coalesce(unread, {status}), {status})"
    )
    priority = (
        f"decode({status}, 'vanished', 0, 'malformed_csv', 1, 'oversized_record', 2, 3)"
    )
    result_cols = chunk_results.drop(
        key, "chunk_no", "unread", "content", "recordcount"
    ).columns
    file_result = f"min_by(struct({', '.join(result_cols)}), ({priority}, recordcount = 0, chunk_no))"
    return (
        chunk_results.withColumn(status, expr(resolved_status))
        .groupBy(key)
        .agg(*aliased_exprs(recordcount="sum(recordcount)", deciding=file_result))
        .select(key, "recordcount", "deciding.*")
    )


def scan_range(content: bytes, state: int) -> tuple[int, int | None]:
    """Scan from ``state`` and return the end state and the first record's end offset, if any."""
    text = _LEAD_INS[state] + content
    record_match = _TO_RECORD_END.match(text)
    boundary = record_match.end() - len(_LEAD_INS[state]) if record_match else None
    if _ends_in_quotes(text):
        return IN_QUOTES, boundary
    return QUOTE_OPENS if _ends_in_quotes(text + b'"') else IN_TEXT, boundary


def _ends_in_quotes(text: bytes) -> bool:
    """Return whether ``text`` ends inside a quoted field.

    Only odd-length runs of quotes matter. A run after a separator opens or closes a field. Any
    other run closes the field or is literal text, so it always leaves the parser outside quotes.
    """
    byte_values = np.frombuffer(text, np.uint8)
    run_bounds = np.flatnonzero(
        np.diff(byte_values == ord('"'), prepend=False, append=False)
    )
    odd_run_starts = run_bounds[::2][(run_bounds[1::2] - run_bounds[::2]) % 2 == 1]
    is_toggle = np.isin(byte_values[odd_run_starts - 1], list(b",\r\n"))
    toggles_since_reset = (
        len(odd_run_starts) - 1 - np.flatnonzero(~is_toggle).max(initial=-1)
    )
    return toggles_since_reset % 2 == 1


def _with_body_offset(files: DataFrame, longest: int) -> DataFrame:
    """Add ``body``, the byte offset where each file's records begin, and materialize the result."""

    def find_body_offsets(extents: pa.Array) -> pa.Array:
        return pa.array(
            [_find_header_end(extent, longest) for extent in extents.to_pylist()],
            pa.int64(),
        )

    with_offsets = repartition_by_extent_size(files).withColumn(
        "body", arrow_udf(find_body_offsets, "bigint")("extent")
    )
    return materialize(with_offsets, "file-bodies")


def _find_header_end(whole: dict, longest: int) -> int:
    """Return the header's end offset, or the file size if not found within ``longest`` bytes."""
    size_bytes = whole["size_bytes"]
    read_size = 1 << 12
    while (
        prefix := read_extent(whole | {"size_bytes": min(read_size, size_bytes)})
    ) is not None:
        header_start = _BEFORE_HEADER.match(prefix).end()
        if (boundary := scan_range(prefix[header_start:], QUOTE_OPENS)[1]) is not None:
            return header_start + boundary
        if read_size >= min(size_bytes, longest):
            break
        read_size = min(4 * read_size, longest)
    return size_bytes


def _scan_ranges(extents: pa.Array) -> pa.Array:
    contents = (read_extent(extent.as_py()) or b"" for extent in extents)
    return pa.array(
        [[scan_range(content, state) for state in STATES] for content in contents],
        _REPORTS,
    )


def _compute_chunk_boundaries(ranges: pa.Table, longest: int) -> pa.Table:
    """Run the prefix scan over one file's ranges. The first range starts at a record boundary."""
    rows = ranges.sort_by("start").to_pylist()
    states = [
        *accumulate(
            rows, lambda state, row: row["reports"][state]["state"], initial=QUOTE_OPENS
        )
    ]
    boundaries = (
        (row["start"], row["reports"][state]["cut"])
        for row, state in zip(rows[1:], states[1:])
    )
    last_extent = rows[-1]["extent"]
    file_end = last_extent["start"] + last_extent["size_bytes"]
    chunk_ends = {
        rows[0]["start"],
        *(start + offset for start, offset in boundaries if offset is not None),
        file_end,
    }
    chunks = []
    for chunk_no, (chunk_start, chunk_end) in enumerate(
        pairwise([0, *sorted(chunk_ends)])
    ):
        skip_reason = None
        if chunk_end - chunk_start > longest:
            has_unclosed_quote = chunk_end == file_end and states[-1] == IN_QUOTES
            skip_reason = "malformed_csv" if has_unclosed_quote else "oversized_record"
        extent = last_extent | {
            "start": chunk_start,
            "size_bytes": 0 if skip_reason else chunk_end - chunk_start,
        }
        chunks.append(
            dict(zip(_CHUNKS.names, (rows[0]["name"], chunk_no, extent, skip_reason)))
        )
    return pa.Table.from_pylist(chunks, _CHUNKS)
