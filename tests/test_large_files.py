"""Tests that reading files in byte ranges and chunks matches reading them whole."""

import hashlib
import tracemalloc
from dataclasses import replace
from itertools import pairwise

import pyarrow as pa
import pytest

from freightbook import schemas
from freightbook.audits.files import archive_integrity_audit, read_invoice_records
from freightbook.audits.loaded_values import compare_with_originals
from freightbook.config import DEFAULT_FEED
from freightbook.operators import csv_ranges
from freightbook.operators.csv_ranges import IN_QUOTES, QUOTE_OPENS, scan_range
from freightbook.plans.ingest import carry_out, ingest, plan_ingest
from freightbook.plans.repairs import reload_corrections, replay_from_archive
from freightbook.sources import chunks
from freightbook.sources.folders import read_upload_folders
from freightbook.sources.zones import open_zone, read_stored_chunks
from tests.support import FIXED_NOW, charges_csv, invoice_csv, put, to_sorted_tuples
from tests.test_csv_files import random_texts, read_with_python

CHUNKED_FEED = replace(DEFAULT_FEED, largest_cell_bytes=600, chunk_bytes=50)
# The quoted field is longer than a chunk and contains lines that look like CSV records.
MULTILINE_RECORD = {
    "chargedescription": 'é,"a"\r\n' + '1,"2",3\n' * 20,
    "trackingnumber": "T",
}
EXPORT_CSV = b"\xef\xbb\xbf\n" + invoice_csv(
    *(MULTILINE_RECORD | {"chargeamount": n} for n in range(9)), {}
)
UPLOADS = {
    "export.csv": EXPORT_CSV,
    "small.csv": charges_csv("1"),
    "late amount.csv": invoice_csv(
        MULTILINE_RECORD, MULTILINE_RECORD, {"freightamt": "1-"}
    ),
    "late long record.csv": EXPORT_CSV + b"," * 40,
    "cut off.csv": EXPORT_CSV + b'a,"b\n' + b"c\n" * 99,
    "repeated name.csv": b"a,A\n" + b"1,2,3\n" * 200,
    "blank.csv": b"a,b" + b"\r\n" * 400,
    "late first record.csv": invoice_csv() + b"\n" * 400 + b"T2",
}


def make_folder_uploads(spark, folder, files: dict[str, bytes]):
    put(folder / "Zeta/uploads", files)
    return read_upload_folders(spark, str(folder))


@pytest.mark.parametrize("size", [1, 2, 3, 5])
def test_prefix_scan_splits_only_at_record_boundaries(size):
    for text in random_texts(1500):
        content, state, boundaries = text.encode("latin-1"), QUOTE_OPENS, [0]
        for start in range(0, len(content), size):
            state, offset = scan_range(content[start : start + size], state)
            boundaries += [] if offset is None else [start + offset]
        splits = [
            read_with_python(text[a:b]) for a, b in pairwise([*boundaries, len(text)])
        ]
        assert [record for split in splits for record in split] == read_with_python(
            text
        )
        assert size > 1 or max(map(len, splits)) <= 1
        assert (state == IN_QUOTES) == (read_with_python(text + "\nend")[-1] != ["end"])


def test_small_byte_ranges_yield_same_records_as_whole_files(spark, tmp_path):
    header = 'zone,"pieces",x,y,z,currency\r'
    files = {
        str(n): (header + text).encode("latin-1")
        for n, text in enumerate(random_texts(150))
    }
    uploads_df = make_folder_uploads(
        spark, tmp_path, files | {"empty": b"", "export": EXPORT_CSV}
    )
    chunked_df = read_invoice_records(
        uploads_df, replace(DEFAULT_FEED, largest_cell_bytes=0, chunk_bytes=3)
    )
    expected = to_sorted_tuples(read_invoice_records(uploads_df.drop("address")))
    assert len(expected) > 100 and to_sorted_tuples(chunked_df) == expected


def test_rejects_unreadable_large_files(spark, tmp_path, registry, stores, monkeypatch):
    monkeypatch.setattr(csv_ranges, "LONGEST_RECORD_BYTES", 500)
    files = {
        "endless": b'a\n1\n"' + b"x\n" * 999,
        "huge": b"a\n1\n" + b"x" * 999 + b"\n2\n",
        "overwritten": EXPORT_CSV,
        "reserved": b'clientid\n"' + b"x\n" * 999,
    }
    uploads_df = make_folder_uploads(spark, tmp_path / "sftp", files)
    put(
        tmp_path / "sftp/Zeta/uploads",
        {"overwritten": EXPORT_CSV.replace(b"T,", b"U,")},
    )

    statuses = [
        row[1]
        for row in to_sorted_tuples(
            ingest(uploads_df, registry, stores, FIXED_NOW, CHUNKED_FEED)
        )
    ]
    assert statuses == [
        "malformed_csv",
        "oversized_record",
        "vanished",
        "reserved_column",
    ]


def test_hashed_content_is_archived_and_usable_for_repairs(
    spark, tmp_path, registry, stores
):
    uploads_df = make_folder_uploads(spark, tmp_path / "sftp", {"a.csv": EXPORT_CSV})
    plan = plan_ingest(uploads_df, registry, stores, CHUNKED_FEED)
    put(tmp_path / "sftp/Zeta/uploads", {"a.csv": b"overwritten"})
    carry_out(plan, stores, FIXED_NOW)
    archive_hashes = to_sorted_tuples(open_zone(stores, schemas.ORIGINAL).hashes())
    assert archive_hashes == [
        ("zeta_a.csv", hashlib.sha256(EXPORT_CSV).hexdigest(), len(EXPORT_CSV))
    ]

    assert to_sorted_tuples(replay_from_archive(registry, stores)) == [
        (1000, "replayed")
    ]
    audit_inputs = (
        stores.ledger.read(),
        registry,
        stores.archive.read(),
        stores.facts.read(),
    )
    comparison_df = compare_with_originals(
        *audit_inputs, chunks=read_stored_chunks(stores.chunks, schemas.ORIGINAL)
    )
    assert to_sorted_tuples(comparison_df, "status", "rows_matched") == [
        ("verified", 10)
    ]

    for amount, status, total in ((b"1-", "rejected", 36), (b"104", "replaced", 136)):
        corrected_files = {"a.csv": EXPORT_CSV.replace(b'",4,', b'",%b,' % amount)}
        uploads_df = make_folder_uploads(spark, tmp_path / "sftp", corrected_files)
        outcomes_df = reload_corrections(
            uploads_df, registry, stores.ledger, stores.facts, CHUNKED_FEED
        )
        assert to_sorted_tuples(outcomes_df, "status") == [(status,)]
        assert to_sorted_tuples(
            stores.facts.read(), "count(*)", "sum(chargeamount)"
        ) == [(10, total)]


def test_file_digest_streams_chunks_in_bounded_memory(tmp_path):
    block, num_chunks = bytes(range(256)) * 4096, 64
    put(tmp_path, {"block": block})
    extent = {
        "location": str(tmp_path),
        "path": "block",
        "start": 0,
        "size_bytes": len(block),
    }
    extents = pa.array([extent] * num_chunks, chunks.EXTENT_ARROW_TYPE)
    file_chunks = pa.table(
        {"name": ["a"] * num_chunks, "chunk_no": range(num_chunks), "extent": extents}
    )

    tracemalloc.start()
    (result,) = chunks._compute_file_digest(file_chunks).to_pylist()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert result["filehash"] == hashlib.sha256(block * num_chunks).hexdigest()
    assert peak_bytes < 4 * len(block)
