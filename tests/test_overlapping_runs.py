"""Tests for concurrent runs on one feed. Each run opens its own stores, as separate processes would."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from freightbook import schemas
from freightbook.plans import load as loading
from freightbook.plans.ingest import carry_out, write_ledger_entries, plan_ingest
from freightbook.sources.conflicts import WriteConflict
from freightbook.sources.database import create_embedded_database
from freightbook.sources.filesystem import Folder
from freightbook.sources.stores import open_stores, with_warehouse
from freightbook.sources.table import Table
from tests.support import (
    FIXED_NOW,
    charges_csv,
    make_df,
    staged_file,
    to_sorted_tuples,
    upload,
)

LATER = FIXED_NOW + timedelta(minutes=5)


@pytest.fixture(params=["parquet", "sql"])
def runs(request, spark, tmp_path):
    stores_per_run = [open_stores(spark, str(tmp_path)) for _ in range(2)]
    if request.param == "parquet":
        return stores_per_run
    url = create_embedded_database(spark)
    return [with_warehouse(stores, url) for stores in stores_per_run]


def uploads(spark, **amounts: str):
    files = [
        upload("Zeta", f"{name}.csv", charges_csv(amount))
        for name, amount in amounts.items()
    ]
    return make_df(spark, schemas.UPLOADS_SCHEMA, files)


def test_interleaved_ingests_assign_unique_control_numbers_without_data_loss(
    spark, registry, runs
):
    stores_a, stores_b = runs
    plan_a = plan_ingest(
        uploads(spark, a="1", both="2", changed="3"), registry, stores_a
    )
    plan_b = plan_ingest(
        uploads(spark, b="4", both="2", changed="9"), registry, stores_b
    )
    assert to_sorted_tuples(plan_a.accepted, "controlno") == to_sorted_tuples(
        plan_b.accepted, "controlno"
    )

    def append_after_concurrent_write(
        *args, original_append=stores_b.ledger.append, **kwargs
    ):
        stores_b.ledger.append = original_append
        write_ledger_entries(plan_a, stores_a, FIXED_NOW)
        original_append(*args, **kwargs)

    stores_b.ledger.append = append_after_concurrent_write
    outcomes_df = carry_out(plan_b, stores_b, LATER).outcomes
    carry_out(plan_a, stores_a, FIXED_NOW)
    loading.load(registry, stores_a)

    assert to_sorted_tuples(outcomes_df, "controlno", "status", "reused") == [
        (1001, "ingested", True),
        (1003, "ingested", False),
        (None, "hash_mismatch", False),
    ]
    loaded_rows = to_sorted_tuples(stores_a.facts.read(), "controlno", "chargeamount")
    assert loaded_rows == [(1000, 1), (1001, 2), (1002, 3), (1003, 4)]
    assert stores_a.ledger.read().count() == stores_a.archive.read().count() == 4


def test_file_ingested_by_both_runs_is_archived_and_loaded_once(
    spark, tmp_path, registry
):
    stores_a, stores_b = (open_stores(spark, str(tmp_path)) for _ in range(2))
    write_ledger_entries(
        plan_ingest(uploads(spark, a="1", b="2"), registry, stores_a),
        stores_a,
        FIXED_NOW,
    )
    plan_a = plan_ingest(uploads(spark, a="1"), registry, stores_a)
    plan_b = plan_ingest(uploads(spark, a="1", b="2"), registry, stores_b)

    carry_out(plan_a, stores_a, FIXED_NOW)
    carry_out(plan_b, stores_b, LATER)

    assert to_sorted_tuples(stores_a.archive.read(), "raw_name") == [
        ("zeta_a.csv",),
        ("zeta_b.csv",),
    ]
    statuses = to_sorted_tuples(loading.load(registry, stores_a), "status")
    assert statuses == [("duplicate_in_run",), ("loaded",), ("loaded",)]


def test_load_retries_after_concurrent_load_commits(spark, registry, runs, monkeypatch):
    stores_a, stores_b = runs
    stores_a.staged.append(
        make_df(spark, schemas.STAGED_SCHEMA, [staged_file("1.csv", 1, {})])
    )
    concurrent_plans = [loading.plan_load(registry, stores_a)]
    stores_a.staged.append(
        make_df(spark, schemas.STAGED_SCHEMA, [staged_file("2.csv", 2, {})])
    )

    def execute_after_concurrent_load(*args, execute_plan=loading.carry_out):
        if concurrent_plans:
            execute_plan(concurrent_plans.pop(), stores_a)
        return execute_plan(*args)

    monkeypatch.setattr(loading, "carry_out", execute_after_concurrent_load)
    assert to_sorted_tuples(loading.load(registry, stores_b), "status") == [
        ("already_loaded",),
        ("loaded",),
    ]
    assert to_sorted_tuples(stores_a.facts.read(), "controlno") == [(1,), (2,)]


def test_only_unconditional_writes_succeed_after_commit_conflict(spark, tmp_path):
    class ContendedTable(Table):
        def _record(self, version, commit):
            if concurrent_writes:
                Table(spark, str(tmp_path), "id bigint").append(concurrent_writes.pop())
            super()._record(version, commit)

    table = ContendedTable(spark, str(tmp_path), "id bigint")
    concurrent_writes = [spark.range(1)]
    table.append(spark.range(1, 2))
    for conditional_write in (lambda df: table.append(df, on_version=2), table.replace):
        concurrent_writes.append(spark.range(2, 3))
        with pytest.raises(WriteConflict):
            conditional_write(spark.range(9))
    assert to_sorted_tuples(table.read()) == [(0,), (1,), (2,), (2,)]
    assert len(table.leftovers()) == 2


def test_concurrent_file_creation_succeeds_for_exactly_one_thread(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with ThreadPoolExecutor(8) as executor:
        for name in map(str, range(15)):
            futures = [
                executor.submit(folder.create, name, str(writer_id))
                for writer_id in range(8)
            ]
            successful_writers = [
                str(n) for n, future in enumerate(futures) if not future.exception()
            ]
            assert successful_writers == [folder.read(name)]
    assert len(folder.names()) == 15
