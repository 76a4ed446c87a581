from dataclasses import replace
from datetime import datetime
from hashlib import sha256

import pytest

from freightbook import schemas
from freightbook.config import FeedConfig
from freightbook.plans.ingest import ingest
from tests.support import (
    FIXED_NOW,
    entry,
    make_df,
    to_sorted_tuples,
    upload,
)

VALID_CSV = b"a,b\n1,2\n"


def test_assigns_first_matching_status_to_each_upload(spark, registry, stores):
    cases = [
        ("zeta", "transformed.csv", VALID_CSV, "unknown_client", None),
        ("Zeta", "transformed.csv", b"", "skipped_prefix", None),
        ("Zeta", "old.csv", b"", "already_archived", None),
        ("Zeta", "header.csv", b"controlno,a,a\n\n", "empty_file", None),
        ("Zeta", "reserved.csv", b" ChildID,a,a\n1\n", "reserved_column", None),
        ("Zeta", "twice.csv", b"a,A \n1,2,3\n", "duplicate_columns", None),
        ("Zeta", "long.csv", b"a\n1,2\n", "malformed_csv", None),
        ("Zeta", "cut.csv", b'a\n"1\n', "malformed_csv", None),
        ("Zeta", "changed.csv", VALID_CSV, "hash_mismatch", None),
        ("Zeta", "resumed.csv", VALID_CSV, "ingested", 7),
        ("Zeta", "Transformed.csv", VALID_CSV, "ingested", 2042),
        ("Zeta", "old.CSV", VALID_CSV, "ingested", 2043),
        ("Acme", "old.csv", VALID_CSV, "ingested", 2044),
    ]
    ledger_entries = [
        entry(2041, "changed.csv", filehash="other"),
        entry(7, "resumed.csv"),
        entry(8, "resumed.csv", filehash="other"),
    ]
    stores.ledger.append(make_df(spark, schemas.LEDGER_SCHEMA, ledger_entries))
    stores.archive.append(
        make_df(spark, schemas.ARCHIVE_SCHEMA, [{"raw_name": "zeta_old.csv"}])
    )

    uploads_df = make_df(
        spark, schemas.UPLOADS_SCHEMA, [upload(*case[:3]) for case in cases]
    )
    outcomes_df = ingest(uploads_df, registry, stores, FIXED_NOW)

    expected = [
        (f"{client}/uploads/{name}", *result) for client, name, _, *result in cases
    ]
    assert to_sorted_tuples(outcomes_df, "file_path", "status", "controlno") == sorted(
        expected
    )
    assert to_sorted_tuples(stores.ledger.written_since(1), "controlno") == [
        (2042,),
        (2043,),
        (2044,),
    ]


def test_writes_ledger_staged_and_archive_using_feed_config(spark, registry, stores):
    content = (
        '\N{BYTE ORDER MARK}Réf, Carrier ,x\r\n"a\nb",UPS,007\r\n\r\nNA\r\n'.encode()
    )
    feed = FeedConfig("DHL", "upload", "UTF-8", "Europe/Paris", first_control_number=1)
    uploads_df = make_df(
        spark, schemas.UPLOADS_SCHEMA, [upload("Acme", "a b.csv", content)]
    )
    ingest(uploads_df, registry, stores, FIXED_NOW, feed)

    digest = sha256(content).hexdigest()
    staged_content = 'controlno,clientid,Réf, Carrier ,x\n1,12,"a\nb",DHL,007\n1,12,NA,DHL,\n'.encode()
    assert to_sorted_tuples(stores.ledger.read()) == [
        (1, 12, "a b.csv", 2, datetime(2025, 6, 1, 14), "upload", digest, "DHL")
    ]
    assert to_sorted_tuples(stores.staged.read()) == [
        ("acme_transformed_20250601_120000_a b.csv", FIXED_NOW, staged_content)
    ]
    assert to_sorted_tuples(stores.archive.read()) == [
        ("acme_a b.csv", FIXED_NOW, content)
    ]


def test_rejects_duplicate_content_when_configured(spark, registry, stores):
    known_content = b"a\nknown\n"
    ledger_entries = [
        entry(n, f"{n}.csv", filehash=sha256(known_content).hexdigest())
        for n in (10, 9)
    ]
    stores.ledger.append(make_df(spark, schemas.LEDGER_SCHEMA, ledger_entries))
    files = [
        upload("Acme", "b.csv", known_content),
        upload("Zeta", "10.csv", known_content),
        upload("Zeta", "a.csv", known_content),
        upload("Zeta", "b.csv", VALID_CSV),
        upload("Zeta", "c.csv", VALID_CSV),
    ]
    feed = FeedConfig(refuse_duplicate_content=True)
    outcomes_df = ingest(
        make_df(spark, schemas.UPLOADS_SCHEMA, files), registry, stores, FIXED_NOW, feed
    )

    assert [
        row[1:]
        for row in to_sorted_tuples(
            outcomes_df, "file_path", "duplicate_of", "controlno"
        )
    ] == [
        (None, 12),
        (None, 10),
        ("9.csv", None),
        (None, 11),
        ("b.csv", None),
    ]
    assert stores.staged.read().count() == stores.archive.read().count() == 3
