"""Tests that audits and repairs give the same results for chunked and whole-file reads."""

import hashlib
import random
from dataclasses import replace

import pytest

from freightbook import schemas
from freightbook.audits.diagnosis import upload_findings
from freightbook.audits.files import detect_encodings, find_ragged_records
from freightbook.audits.headers import find_layout_changes, suggest_header_names
from freightbook.config import DEFAULT_FEED
from freightbook.operators import csv_ranges
from freightbook.plans.load import load
from freightbook.sources.snapshot import Snapshot
from freightbook.sources.stores import open_stores, register_store_location
from freightbook.sources.zones import open_zone
from tests.support import (
    FIXED_NOW,
    make_df,
    invoice_csv,
    put,
    staged_file,
    to_sorted_tuples,
)
from tests.test_large_files import (
    EXPORT_CSV,
    CHUNKED_FEED,
    MULTILINE_RECORD,
    UPLOADS,
    make_folder_uploads,
)

MISSPELT_HEADER_CSV = invoice_csv(
    *[{"zone": "1"}] * 200, columns=["zone", "chargeamont"]
)


@pytest.fixture(scope="module")
def uploads(spark, tmp_path_factory):
    return make_folder_uploads(
        spark,
        tmp_path_factory.mktemp("sftp"),
        UPLOADS | {"typo.csv": MISSPELT_HEADER_CSV},
    )


@pytest.mark.parametrize(
    "audit", [find_ragged_records, find_layout_changes, suggest_header_names]
)
def test_upload_audits_are_independent_of_chunking(uploads, audit):
    expected = to_sorted_tuples(audit(uploads.drop("address")))
    assert expected and to_sorted_tuples(audit(uploads, CHUNKED_FEED)) == expected


def test_upload_findings_are_independent_of_chunking(uploads, registry, stores):
    common_args = registry, stores.archive.read(), stores.ledger.read(), FIXED_NOW
    expected = to_sorted_tuples(upload_findings(uploads.drop("address"), *common_args))
    assert (
        len(expected) == 9
        and to_sorted_tuples(upload_findings(uploads, *common_args, CHUNKED_FEED))
        == expected
    )


@pytest.mark.parametrize("size", [1, 5])
def test_byte_ranges_do_not_split_multibyte_characters(spark, tmp_path, size):
    rng = random.Random(size)
    byte_sequences = [
        *(char.encode() for char in 'a"é€𝄞\ufeff' * 5),
        b"\x80",
        b"\xe2\x82",
    ]
    files = {str(n): b"".join(rng.choices(byte_sequences, k=n % 9)) for n in range(120)}
    uploads_df = make_folder_uploads(spark, tmp_path, files)
    chunked_feed = replace(DEFAULT_FEED, largest_cell_bytes=0, chunk_bytes=size)
    expected = to_sorted_tuples(detect_encodings(uploads_df.drop("address")))
    assert {row[3] for row in expected} == {
        "empty",
        "ascii",
        "latin1",
        "utf8",
        "utf8_bom",
    }
    assert to_sorted_tuples(detect_encodings(uploads_df, chunked_feed)) == expected


def test_audits_report_unreadable_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_ranges, "LONGEST_RECORD_BYTES", 500)
    files = {"huge": b"a\n" + b"x" * 999 + b"\n", "overwritten": EXPORT_CSV}
    uploads_df = make_folder_uploads(spark, tmp_path, files)
    put(tmp_path / "Zeta/uploads", {"overwritten": b"a"})

    ragged_df = find_ragged_records(uploads_df, CHUNKED_FEED)
    assert to_sorted_tuples(ragged_df, "record_no", "record_fields", "problem") == [
        (1, None, "unreadable")
    ]
    encodings_df = detect_encodings(uploads_df, CHUNKED_FEED)
    assert to_sorted_tuples(encodings_df, "size_bytes", "encoding") == [
        (1002, "ascii"),
        (None, None),
    ]


def test_dry_run_copies_folder_zones_in_chunks(spark, tmp_path, registry, monkeypatch):
    monkeypatch.setattr(csv_ranges, "LONGEST_RECORD_BYTES", 900)
    root = str(tmp_path / "feed")
    for store_name in ("staged", "archive"):
        register_store_location(
            spark, root, store_name, {"folder": str(tmp_path / store_name)}
        )
    live_stores = open_stores(spark, root)
    staged_files = [
        staged_file("sound.csv", 1, MULTILINE_RECORD, MULTILINE_RECORD),
        staged_file(
            "huge.csv", 2, MULTILINE_RECORD, {"zone": "x" * 2000}, MULTILINE_RECORD
        ),
        staged_file("small.csv", 3, {}, columns=["zone"]),
    ]
    live_stores.staged.append(make_df(spark, schemas.STAGED_SCHEMA, staged_files))
    live_stores.archive.append(
        make_df(
            spark, schemas.ARCHIVE_SCHEMA, [{"raw_name": "a", "content": EXPORT_CSV}]
        )
    )

    dry_run_stores = Snapshot(spark, root, CHUNKED_FEED).stores("staged", "archive")

    assert to_sorted_tuples(dry_run_stores.staged.read().dropna(), "staged_name") == [
        ("small.csv",)
    ]
    columns = "staged_name", "staged_at"
    assert to_sorted_tuples(dry_run_stores.staged.read(), *columns) == to_sorted_tuples(
        live_stores.staged.read(), *columns
    )
    archive_hashes = to_sorted_tuples(
        open_zone(dry_run_stores, schemas.ORIGINAL).hashes()
    )
    assert archive_hashes == [
        ("a", hashlib.sha256(EXPORT_CSV).hexdigest(), len(EXPORT_CSV))
    ]
    assert dict(
        to_sorted_tuples(load(registry, dry_run_stores), "staged_name", "status")
    ) == {
        "sound.csv": "loaded",
        "huge.csv": "malformed_csv",
        "small.csv": "missing_columns",
    }
    assert (
        dry_run_stores.facts.read().count() == 2 and live_stores.facts.read().isEmpty()
    )
