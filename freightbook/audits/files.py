"""Content audits of uploads and archived originals: records, encoding, defects and changes.

Files may be of any size: large files are split across tasks.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from freightbook.config import DEFAULT_FEED, FeedConfig
from freightbook.functions import csv_text
from freightbook.functions.names import raw_name
from freightbook.functions.sql import first_matching_label, aliased_exprs
from freightbook.functions.text import fingerprint
from freightbook.operators.columns import with_columns_evaluated_once
from freightbook.operators.csv_files import (
    HAS_VALID_STRUCTURE,
    parse_files,
    read_records,
    explode_record_lines,
)
from freightbook.operators.ledger import ledger_entries
from freightbook.operators.originals import (
    describe_originals,
    original_parser,
    records_of_chunks,
)
from freightbook.operators.partitioning import repartition_if_few_splits
from freightbook.schemas import INVOICE_COLUMNS, ORIGINAL, UPLOAD
from freightbook.sources.contents import FileSource
from freightbook.sources.folders import ADDRESS_COLUMN
from freightbook.sources.pieces import ChunkedFileReader
from freightbook.sources.scratch import materialize
from freightbook.sources.snapshot import Snapshot
from freightbook.sources.zones import read_stored_chunks


def read_invoice_records(
    uploads: DataFrame, feed: FeedConfig = DEFAULT_FEED
) -> DataFrame:
    """Read uploads of any layout into one DataFrame of strings, with file path and record number.

    Files that are malformed or have duplicate header names produce no rows. Large files on the
    filesystem are read in parallel by byte range.
    """

    def parse_inline_files(files: DataFrame) -> DataFrame:
        parsed = parse_files(files, feed.upload_encoding)
        return read_records(
            parsed, ["file_path"], INVOICE_COLUMNS, only_if=HAS_VALID_STRUCTURE
        )

    if ADDRESS_COLUMN not in uploads.columns:
        return parse_inline_files(repartition_if_few_splits(uploads))
    source = FileSource(uploads, UPLOAD, feed)
    all_files = source.everything()
    records = parse_inline_files(source.cells(all_files))
    chunks = source.chunks(all_files)
    if chunks is None:
        return records
    return records.unionByName(records_of_chunks(chunks, "file_path", feed))


def detect_encodings(uploads: DataFrame, feed: FeedConfig = DEFAULT_FEED) -> DataFrame:
    """Detect each upload's encoding and count the characters that Latin-1 decoding would corrupt.

    The results are null for a file that was deleted or modified on the filesystem after listing.
    """
    count_columns = "size_bytes", "high_bytes", "characters"
    sum_exprs = {
        name: f"if(count({name}) = count(*), sum({name}), NULL)"
        for name in count_columns
    }
    encoding_stats = ChunkedFileReader(uploads, UPLOAD, feed).byte_totals(
        _compute_encoding_stats, has_mark="bool_or(has_mark)", **sum_exprs
    )
    encoding = first_matching_label(
        empty="size_bytes = 0",
        ascii="high_bytes = 0",
        latin1="characters IS NULL",
        utf8_bom="has_mark",
        otherwise="utf8",
    )
    non_ascii_count = (
        "coalesce(characters - (size_bytes - high_bytes) - int(has_mark), 0)"
    )
    return encoding_stats.selectExpr(
        "file_path",
        "size_bytes",
        "high_bytes",
        f"nvl2(size_bytes, {encoding}, NULL) AS encoding",
        f"nvl2(size_bytes, {non_ascii_count}, NULL) AS garbled_chars",
    )


def _compute_encoding_stats(stretches: DataFrame) -> DataFrame:
    """Add encoding statistics per byte range. ``characters`` is null for invalid UTF-8."""
    # When decoded as Latin-1, each byte >= 128 becomes two bytes of UTF-8.
    return stretches.select(
        "*",
        *aliased_exprs(
            size_bytes="bigint(length(content))",
            high_bytes="bigint(octet_length(decode(content, 'ISO-8859-1')) - length(content))",
            has_mark=f"is_first AND startswith(content, {csv_text.BYTE_ORDER_MARK})",
            characters="bigint(length(try_validate_utf8(CAST(content AS STRING))))",
        ),
    )


def find_ragged_records(
    uploads: DataFrame, feed: FeedConfig = DEFAULT_FEED
) -> DataFrame:
    """Find records with an unterminated quote or a field count that differs from the header's.

    A chunk containing a record that is too long to read is reported as one ``unreadable`` record.
    """
    parsed = ChunkedFileReader(uploads, UPLOAD, feed).parsed(original_parser(feed))
    with_header_count = parsed.selectExpr("*", "size(names) AS header_fields")
    records = with_columns_evaluated_once(
        explode_record_lines(
            with_header_count, ["file_path", "header_fields", "earlier", "is_unread"]
        ),
        record_fields=f"if(is_unread, NULL, {csv_text.field_count('line')})",
        is_open=csv_text.has_open_quote("line"),
    )
    problem = first_matching_label(
        unreadable="is_unread",
        open_quote="is_open",
        too_long="record_fields > header_fields",
        too_short="record_fields < header_fields",
    )
    return records.selectExpr(
        "file_path",
        "earlier + record_no AS record_no",
        "header_fields",
        "record_fields",
        f"{problem} AS problem",
    ).filter("problem IS NOT NULL")


def verify_archive(
    archive: DataFrame,
    ledger: DataFrame,
    registry: DataFrame,
    feed: FeedConfig = DEFAULT_FEED,
    chunks: DataFrame | None = None,
) -> DataFrame:
    """Verify each archived object's hash and record count against its ledger entry.

    Large objects are verified in bounded memory. ``chunks`` holds a packed archive's stored chunks.
    """
    entries = (
        ledger_entries(ledger)
        .join(registry, "client_id")
        .select("*", *aliased_exprs(raw_name=raw_name()))
    )
    source = FileSource(archive, ORIGINAL, feed, chunks)
    describe = partial(describe_originals, feed=feed)
    if source.may_hold_large:
        all_files = source.everything()
        file_summaries = source.examine(
            all_files, source.chunks(all_files), describe, "defect"
        )
    else:
        file_summaries = describe(repartition_if_few_splits(archive))
    archive_stats = file_summaries.select(
        "raw_name",
        *aliased_exprs(
            actual_hash="filehash",
            actual_records="if(defect IS NULL, recordcount, NULL)",
        ),
    )
    status = first_matching_label(
        no_entry="entry_controlno IS NULL",
        hash_mismatch="entry_hash != coalesce(actual_hash, '')",
        malformed_csv="actual_records IS NULL",
        count_mismatch="entry_recordcount != actual_records",
        unverified="entry_hash IS NULL OR entry_recordcount IS NULL",
        otherwise="intact",
    )
    return archive_stats.join(entries, "raw_name", "left").selectExpr(
        "raw_name",
        "entry_controlno AS controlno",
        "actual_hash",
        "actual_records",
        f"{status} AS status",
    )


def diff_against_archive(
    uploads: DataFrame,
    archive: DataFrame,
    feed: FeedConfig = DEFAULT_FEED,
    chunks: DataFrame | None = None,
) -> DataFrame:
    """Count records kept, added and removed in each upload that differs from its archived version.

    Only invoice columns are compared, and duplicates are counted individually. Changed files are
    detected by hash, so only they are parsed. ``chunks`` holds a packed archive's stored chunks.
    """
    archived_hashes = FileSource(archive, ORIGINAL, feed, chunks).hashes()
    changed_files = (
        uploads.select("file_path", *aliased_exprs(raw_name=raw_name()))
        .join(FileSource(uploads, UPLOAD, feed).hashes(), "file_path")
        .join(
            archived_hashes.selectExpr("raw_name", "filehash AS archived_hash"),
            "raw_name",
        )
        .filter("filehash != archived_hash")
        .select("file_path", "raw_name")
    )
    changed_files = materialize(changed_files, "overwritten")
    parse = original_parser(feed)
    new = ChunkedFileReader(uploads, UPLOAD, feed, wanted=changed_files).parsed(parse)
    old = ChunkedFileReader(
        archive, ORIGINAL, feed, chunks, wanted=changed_files
    ).parsed(parse)
    versions = new.selectExpr("*", "true AS is_new").union(
        old.selectExpr("*", "false AS is_new")
    )
    versions = materialize(versions, "versions")

    count_exprs = {
        "records_kept": "sum(least(before, after))",
        "records_added": "sum(greatest(after - before, 0))",
        "records_removed": "sum(greatest(before - after, 0))",
    }
    diff_counts = (
        read_records(
            versions, ["file_path", "is_new"], INVOICE_COLUMNS, only_if="clear"
        )
        .groupBy("file_path", *aliased_exprs(record=fingerprint(INVOICE_COLUMNS)))
        .agg(*aliased_exprs(before="count_if(NOT is_new)", after="count_if(is_new)"))
        .groupBy("file_path")
        .agg(*aliased_exprs(**count_exprs))
    )
    return (
        versions.groupBy("file_path")
        .agg(*aliased_exprs(comparable="bool_and(clear)"))
        .join(diff_counts, "file_path", "left")
        .selectExpr(
            "file_path",
            "comparable",
            *(
                f"if(comparable, coalesce({name}, 0), NULL) AS {name}"
                for name in count_exprs
            ),
        )
    )


def read_landing_records(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read all uploads into one DataFrame of records, regardless of column order or header case."""
    return read_invoice_records(Snapshot(spark, snapshot_dir).uploads)


def encoding_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report which uploads are actually UTF-8 and would be corrupted by Latin-1 decoding."""
    return detect_encodings(Snapshot(spark, snapshot_dir).uploads)


def ragged_records(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """List the ragged or malformed records that a client needs to fix."""
    return find_ragged_records(Snapshot(spark, snapshot_dir).uploads)


def archive_integrity_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Check that the archived originals still match their ledger entries."""
    snapshot = Snapshot(spark, snapshot_dir)
    chunks = read_stored_chunks(snapshot.chunks, ORIGINAL)
    return verify_archive(
        snapshot.archive, snapshot.ledger, snapshot.registry, chunks=chunks
    )


def corrected_file_diff(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Summarize the changes in uploads that a client overwrote after they were archived."""
    snapshot = Snapshot(spark, snapshot_dir)
    chunks = read_stored_chunks(snapshot.chunks, ORIGINAL)
    return diff_against_archive(snapshot.uploads, snapshot.archive, chunks=chunks)
