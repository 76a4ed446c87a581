"""Test streaming jobs with late data, duplicates, failures and restarts between micro-batches."""

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from freightbook import schemas
from freightbook.session import settings
from freightbook.streaming import aggregate, progress
from freightbook.streaming.monitors import (
    BatchProgress,
    ContentHashRegistry,
    ArchiveSlaMonitor,
    UploadSessions,
)
from freightbook.streaming.progress import STATE_ON_DISK, MicroBatchJournal
from freightbook.streaming.totals import RunningInvoiceTotals
from tests.support import (
    FIXED_NOW,
    SimulatedCrash,
    arrow_table,
    entry,
    make_df,
    interrupt,
    to_sorted_tuples,
    upload,
)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "stream")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to a per-schema source directory and reads it as a stream."""

    def write_to_source(schema, *rows):
        source_dir = tmp_path / f"inbox-{schema.split()[0]}"
        source_dir.mkdir(exist_ok=True)
        pq.write_table(
            arrow_table(schema, list(rows)), source_dir / f"{uuid4()}.parquet"
        )
        return spark.readStream.schema(schema).parquet(str(source_dir))

    return write_to_source


def at(minutes: float):
    return FIXED_NOW + timedelta(minutes=minutes)


def test_failed_micro_batch_is_replayed_unchanged(spark, root, deliver):
    with pytest.raises(SimulatedCrash):
        MicroBatchJournal(spark, root).process(deliver("n int", {"n": 1}), interrupt)

    batches = []
    for rows in ([{"n": 2}], []):
        stream = deliver("n int", *rows)
        MicroBatchJournal(spark, root).process(
            stream,
            lambda df, batch_id: batches.append((batch_id, to_sorted_tuples(df))),
        )
    assert batches == [(1, [(1,)]), (2, [(2,)])]


def test_journal_recovers_from_crash_before_stream_starts(
    spark, root, deliver, monkeypatch
):
    stream = deliver("n int", {"n": 1})
    processed_rows = []
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(progress, "catch_up", interrupt)
        MicroBatchJournal(spark, root).process(stream, interrupt)
    MicroBatchJournal(spark, root).process(
        stream, lambda df, _: processed_rows.extend(to_sorted_tuples(df))
    )
    assert processed_rows == [(1,)]


def test_long_running_query_reads_only_new_files_per_micro_batch(spark, root, deliver):
    journal = MicroBatchJournal(spark, f"{root} %20")
    batches = []
    run_ids = set()

    def record_batch(df, batch_id):
        batches.append((batch_id, to_sorted_tuples(df), len(df.inputFiles())))
        run_ids.update(query.runId for query in spark.streams.active)

    with journal.following(deliver("n int", {"n": 1}), seconds=0.02):
        journal.process(deliver("n int"), record_batch)
        for n in range(2, 13):
            journal.process(deliver("n int", {"n": n}), record_batch)
    assert len(run_ids) == 1 and not spark.streams.active
    MicroBatchJournal(spark, f"{root} %20").process(
        deliver("n int", {"n": 13}), record_batch
    )
    assert batches[0][:2] == (1, [(1,)]) and batches[1:] == [
        (n, [(n,)], 1) for n in range(2, 14)
    ]


def test_late_duplicate_with_earlier_timestamp_becomes_first_file(spark, root, deliver):
    assert ContentHashRegistry(spark, root).read().isEmpty()
    late_uploads = [upload("Zeta", name, b"abc", at(-(10**6))) for name in ("d", "c")]
    with settings(spark, STATE_ON_DISK):
        for files in (
            [upload("Zeta", "a", b"abc"), upload("zeta", "a", b"")],
            late_uploads,
        ):
            ContentHashRegistry(spark, root).advance(
                deliver(schemas.UPLOADS_SCHEMA, *files)
            )
        registry_rows = to_sorted_tuples(
            ContentHashRegistry(spark, root).read().drop("filehash")
        )
    assert registry_rows == [
        ("Zeta", 3, "c", at(-(10**6)), FIXED_NOW, 6),
        ("zeta", 1, "a", FIXED_NOW, FIXED_NOW, 0),
    ]


def test_content_hash_registry_appends_updates_and_compacts_periodically(
    spark, root, deliver, monkeypatch
):
    def advance_and_count_written_rows(*contents):
        files_before = set(Path(root).glob("totals/**/*.parquet"))
        uploads = [upload("Zeta", "a", b"%d" % content) for content in contents]
        ContentHashRegistry(spark, root).advance(
            deliver(schemas.UPLOADS_SCHEMA, *uploads)
        )
        new_files = set(Path(root).glob("totals/**/*.parquet")) - files_before
        return sum(pq.read_metadata(path).num_rows for path in new_files)

    monkeypatch.setattr(aggregate, "DELIVERIES_BETWEEN_FOLDS", 3)
    monkeypatch.setattr(aggregate, "SMALL_FILE_BYTES", 10_000)
    batches = [range(1000), range(10), [0], [0], [0], [0]]
    assert [advance_and_count_written_rows(*contents) for contents in batches] == [
        1000,
        10,
        1001,
        1,
        1,
        2,
    ]
    copies_histogram = dict(
        ContentHashRegistry(spark, root).read().groupBy("copies").count().collect()
    )
    assert copies_histogram == {1: 990, 2: 9, 6: 1}


def test_late_upload_merges_two_sessions(spark, root, deliver):
    def advance_and_get_sessions(*minutes):
        files = [upload("Zeta", f"{minute}", b"ab", at(minute)) for minute in minutes]
        UploadSessions(spark, root).advance(deliver(schemas.UPLOADS_SCHEMA, *files))
        return to_sorted_tuples(UploadSessions(spark, root).read().drop("client_name"))

    assert len(advance_and_get_sessions(1, 61, 91.001)) == 3
    assert advance_and_get_sessions(31) == [
        (at(1), at(61), 3, 6),
        (at(91.001), at(91.001), 1, 2),
    ]


def test_batch_progress_uses_first_record_regardless_of_arrival_order(
    spark, root, deliver
):
    ledger_df = make_df(spark, schemas.LEDGER_SCHEMA, [entry(1, "a", recordcount=3)])

    def advance_and_get_progress(record_no, controlno):
        line = {"staged_name": "a", "record_no": record_no, "controlno": controlno}
        BatchProgress(spark, root).advance(deliver(schemas.PARSED_LINES_SCHEMA, line))
        return to_sorted_tuples(
            BatchProgress(spark, root).against(ledger_df), "received", "status"
        )

    assert advance_and_get_progress(2, None) == [(1, "unknown")]
    assert advance_and_get_progress(1, 1) == [(2, "short")]
    assert advance_and_get_progress(3, 9) == [(3, "complete")]


def test_sla_monitor_joins_upload_and_archive_events_in_either_order(
    spark, root, deliver, registry
):
    def advance(upload_names, archive_minutes):
        archive_rows = [
            {"raw_name": f"zeta_{n}", "archived_at": at(m)}
            for n, m in archive_minutes.items()
        ]
        upload_stream = deliver(
            schemas.UPLOADS_SCHEMA,
            *(upload("Zeta", name, b"") for name in upload_names),
        )
        ArchiveSlaMonitor(spark, root, registry).advance(
            upload_stream, deliver(schemas.ARCHIVE_SCHEMA, *archive_rows)
        )

    advance(["a", "c", "transformed"], {"b": 48 * 60, "d": -1})
    advance(["b", "d", "e"], {"a": 0.03, "c": 48 * 60 + 0.01})

    sla_df = ArchiveSlaMonitor(spark, root, registry).read()
    delays = to_sorted_tuples(sla_df, "right(file_path, 1)", "delay_seconds")
    assert delays == [("a", 1), ("b", 48 * 3600), ("c", None), ("d", None), ("e", None)]


def test_running_totals_deduplicate_restaged_records(spark, root, deliver):
    def make_lines(staged_name, *amounts):
        return [
            {"staged_name": staged_name, "record_no": record_no, "chargeamount": amount}
            for record_no, amount in enumerate(amounts)
        ]

    for rows in (
        make_lines("a", "0.1", "0.1"),
        make_lines("b", "0.1", "0.1", "-", "$2"),
    ):
        RunningInvoiceTotals(spark, root).advance(
            deliver(schemas.PARSED_LINES_SCHEMA, *rows)
        )
    totals_df = RunningInvoiceTotals(spark, root).read()
    assert to_sorted_tuples(totals_df) == [(None, None, None, 4, 1, Decimal("2.2"))]
