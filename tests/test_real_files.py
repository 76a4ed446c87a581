"""Integration tests for upload folders, folder zones and the CLI on the local filesystem."""

import os
from datetime import datetime
from types import SimpleNamespace

import pytest

from freightbook import cli, schemas
from freightbook.catalog import named_queries
from freightbook.cli import main
from freightbook.plans.ingest import ingest, ingest_locations
from freightbook.sources.database import create_embedded_database
from freightbook.sources.folders import FolderZone, read_upload_folders
from freightbook.sources.monthly import MonthlyFacts
from freightbook.sources.stores import read_registry
from tests.support import (
    FIXED_NOW,
    SimulatedCrash,
    charges_csv,
    entry,
    list_files,
    make_df,
    interrupt,
    put,
    to_sorted_tuples,
)

REGISTRY_CSV = b"client_id,client_name,client_order\n11,Zeta,0\n"


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Return a helper that runs a CLI command on a single-client feed and returns its stdout lines."""
    put(tmp_path, {"feed/client_registry.csv": REGISTRY_CSV})

    def run_command(name, *args):
        main([name, str(tmp_path / "feed"), *map(str, args)], spark)
        return capsys.readouterr().out.splitlines()

    return run_command


def test_reads_all_uploads_regardless_of_name_or_size(spark, tmp_path):
    names = ["_a.csv", ".b", "c [1]+%20é.csv", "d.gz", "e:f*"]
    files = {f"Zeta/uploads/{name}": name.encode() for name in names} | {
        "x y/uploads/empty": b""
    }
    put(
        tmp_path,
        files | {"stray": b"", "Zeta/uploads/old/a.csv": b"", "Acme/other/a.csv": b""},
    )
    os.utime(tmp_path / "x y/uploads/empty", (0, 86_400))

    uploads_df = read_upload_folders(spark, str(tmp_path))

    assert dict(to_sorted_tuples(uploads_df, "file_path", "content")) == files
    assert to_sorted_tuples(
        uploads_df.filter("client_name = 'x y'"), "file_name", "modified_at"
    ) == [("empty", datetime(1970, 1, 2))]
    with pytest.raises(FileNotFoundError):
        read_upload_folders(spark, str(tmp_path / "mistyped"))


def test_ingests_uploads_from_multiple_roots(spark, tmp_path, registry, stores):
    put(
        tmp_path,
        {
            "east/Zeta/uploads/a": charges_csv("1"),
            "west/Acme/uploads/a": charges_csv("2"),
        },
    )
    east_df, west_df = (
        read_upload_folders(spark, str(tmp_path / root)) for root in ("east", "west")
    )
    ingest(east_df.unionByName(west_df), registry, stores, FIXED_NOW)
    assert to_sorted_tuples(stores.archive.read(), "content") == [
        (charges_csv("1"),),
        (charges_csv("2"),),
    ]


@pytest.mark.parametrize("second_client", [b"12,ZETA,1", b"11,Acme,1", b"12,Ac_me,1"])
def test_rejects_ambiguous_registry(spark, tmp_path, second_client):
    put(tmp_path, {"client_registry.csv": REGISTRY_CSV + second_client})
    with pytest.raises(ValueError):
        read_registry(spark, str(tmp_path))


def test_folder_zone_does_not_overwrite_existing_files(spark, tmp_path):
    put(tmp_path, {"a": b"old"})
    archive_rows = [
        {"raw_name": name, "content": b"\xff\x00new"} for name in ("a", "b.gz")
    ]
    FolderZone.archive(spark, str(tmp_path)).append(
        make_df(spark, schemas.ARCHIVE_SCHEMA, archive_rows)
    )
    assert {path.name: path.read_bytes() for path in list_files(tmp_path)} == {
        "a": b"old",
        "b.gz": b"\xff\x00new",
    }


def test_ingest_does_not_read_already_archived_uploads(
    spark, tmp_path, registry, stores
):
    upload_dir = tmp_path / "sftp/Zeta/uploads"
    put(
        upload_dir,
        {
            "old.csv": charges_csv("1"),
            "new.csv": charges_csv("2"),
            "gone.csv": charges_csv("3"),
        },
    )
    stores.archive.append(
        make_df(spark, schemas.ARCHIVE_SCHEMA, [{"raw_name": "zeta_old.csv"}])
    )
    uploads_df = read_upload_folders(spark, str(tmp_path / "sftp"))
    # Replace the archived file with a directory so that any attempt to read it fails.
    (upload_dir / "old.csv").unlink()
    (upload_dir / "old.csv").mkdir()
    (upload_dir / "gone.csv").unlink()

    statuses = to_sorted_tuples(
        ingest(uploads_df, registry, stores, FIXED_NOW), "status"
    )
    assert statuses == [("already_archived",), ("ingested",), ("vanished",)]


def test_run_loads_client_locations_into_queryable_sql_warehouse(
    spark, tmp_path, command
):
    locations_csv = f"client_name,location\nZeta,{tmp_path}/x/in\nAcme,{tmp_path}/y\n"
    put(
        tmp_path,
        {
            "feed/client_locations.csv": locations_csv.encode(),
            "x/in/a.csv": charges_csv("4"),
        },
    )
    assert command("run", "--jdbc-url", create_embedded_database(spark)) == [
        f"Acme: no folder at {tmp_path}/y",
        "ingest: ingested 1",
        "load: loaded 1",
    ]
    batches_df = named_queries()["batch_reconciliation"](spark, str(tmp_path / "feed"))
    assert to_sorted_tuples(batches_df) == [(1000, 11, "a.csv", 1, 1, 4, "matched")]


def test_watch_discovers_new_clients_and_loads_sql_warehouse(
    spark, tmp_path, command, monkeypatch
):
    put(tmp_path / "feed", {"landing_files/Zeta/uploads/transformed": b""})
    new_client_files = {
        "client_registry.csv": REGISTRY_CSV + b"12,Acme,1\n",
        "landing_files/Acme/uploads/a.csv": charges_csv("4"),
    }
    sleep_side_effects = iter(
        [lambda: put(tmp_path / "feed", new_client_files), interrupt]
    )
    monkeypatch.setattr(
        cli, "time", SimpleNamespace(sleep=lambda _: next(sleep_side_effects)())
    )
    with pytest.raises(SimulatedCrash):
        command(
            "watch",
            "--every",
            1,
            "--jdbc-url",
            create_embedded_database(spark),
            "--database-numbers",
        )

    assert not spark.streams.active
    batches_df = named_queries()["batch_reconciliation"](spark, str(tmp_path / "feed"))
    assert to_sorted_tuples(batches_df) == [(1000, 12, "a.csv", 1, 1, 4, "matched")]


def test_ingest_locations_returns_summary_per_client(spark, tmp_path, stores):
    names = ["a.csv", "_b", ".c", "entered", "transformed"]
    put(tmp_path / "x/in", dict.fromkeys(names, charges_csv("1", "2")) | {"empty": b""})
    put(tmp_path / "y", {"a.csv": charges_csv("1")})
    rows = [(11, "Zeta", 0, "x/in"), (13, "Gone", 1, "z"), (12, "Acme", 2, "y")]
    clients_df = spark.createDataFrame(
        [(*client, str(tmp_path / folder)) for *client, folder in rows],
        f"{schemas.REGISTRY_SCHEMA}, location string",
    )
    stores.ledger.append(make_df(spark, schemas.LEDGER_SCHEMA, [entry(5, "entered")]))

    assert to_sorted_tuples(ingest_locations(clients_df, stores, FIXED_NOW)[1]) == [
        (11, True, 6, 1, 4, 1, 8, 6, 8),
        (12, True, 1, 0, 1, 0, 1, 9, 9),
        (13, False, 0, 0, 0, 0, 0, None, None),
    ]
    files_before_rerun = list_files(tmp_path)
    ingest_locations(clients_df, stores, FIXED_NOW)
    assert list_files(tmp_path) == files_before_rerun


def test_cli_streams_repairs_queries_and_publishes_feed(spark, tmp_path, command):
    upload_dir = tmp_path / "feed/landing_files/Zeta/uploads"
    put(
        upload_dir,
        {
            ".a %.csv": charges_csv("1"),
            "_b.csv": charges_csv("1"),
            "c.csv": charges_csv("2"),
        },
    )
    put(upload_dir, {"empty.csv": b""})
    assert command("watch") == ["ingest: empty_file 1, ingested 3"]

    files_before = list_files(tmp_path / "feed")
    command("query", "purge_duplicate_batches", "--output", tmp_path / "preview")
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "preview")), "filename"
    ) == [("_b.csv",)]
    assert list_files(tmp_path / "feed") == files_before

    put(upload_dir, {"c.csv": charges_csv("5")})
    assert command("prune") == ["prune: removed 3"]
    assert {"/staged_files/" in path for path in command("leftovers")} == {True}
    assert command("reload") == ["reload: replaced 1"]
    assert command("purge") == ["purge: removed 1"]
    assert command("replay") + command("restore") == [
        "replay: no files",
        "restore: no files",
    ]
    command("compact")
    command("publish", tmp_path / "monthly")
    published_df = MonthlyFacts(spark, str(tmp_path / "monthly")).read()
    assert to_sorted_tuples(published_df, "controlno", "chargeamount") == [
        (1000, 1.0),
        (1002, 5.0),
    ]
