"""Check that maintenance jobs write the expected data to the stores and are idempotent."""

from decimal import Decimal
from hashlib import sha256

import pytest

from freightbook import schemas
from freightbook.plans import totals as totals_module
from freightbook.plans.load import load
from freightbook.plans.parsed import QUARANTINE_SCHEMA, route_lines
from freightbook.plans.repairs import (
    prune_loaded,
    purge_copies,
    reload_corrections,
    replay_from_archive,
)
from freightbook.plans.totals import InvoiceTotals
from freightbook.session import settings
from freightbook.sources.snapshot import Snapshot
from freightbook.sources.table import Table
from tests.support import (
    SimulatedCrash,
    charges_csv,
    entry,
    fact_row,
    list_files,
    make_df,
    interrupt,
    staged_file,
    to_sorted_tuples,
    upload,
)


@pytest.fixture
def fill(spark, stores):
    def seed_stores(ledger_rows, control_numbers):
        stores.ledger.append(make_df(spark, schemas.LEDGER_SCHEMA, ledger_rows))
        stores.facts.append(
            make_df(
                spark,
                schemas.FACTS_SCHEMA,
                [fact_row(controlno=n) for n in control_numbers],
            )
        )

    return seed_stores


@pytest.fixture
def twice(tmp_path):
    def run_and_assert_idempotent(job, *args):
        first_result = job(*args)
        files_before_rerun = list_files(tmp_path)
        job(*args)
        assert list_files(tmp_path) == files_before_rerun
        return first_result

    return run_and_assert_idempotent


def test_reload_applies_only_valid_corrections(spark, registry, stores, fill, twice):
    fill(
        [entry(n, f"{n}.csv", filehash="old", recordcount=9) for n in (1, 2, 3)],
        [1, 1, 2, None],
    )
    contents = {
        1: charges_csv("5"),
        2: charges_csv("5", "1.2.3"),
        3: charges_csv("6", "6"),
    }
    files = [
        upload("Zeta", f"{controlno}.csv", content)
        for controlno, content in contents.items()
    ]
    uploads_df = make_df(spark, schemas.UPLOADS_SCHEMA, files)

    twice(reload_corrections, uploads_df, registry, stores.ledger, stores.facts)

    assert to_sorted_tuples(stores.facts.read(), "controlno", "chargeamount") == [
        (1, 5.0),
        (2, 0.0),
        (3, 6.0),
        (3, 6.0),
        (None, 0.0),
    ]
    assert to_sorted_tuples(
        stores.ledger.read(), "controlno", "filename", "recordcount", "filehash"
    ) == [
        (1, "1.csv", 1, sha256(contents[1]).hexdigest()),
        (2, "2.csv", 9, "old"),
        (3, "3.csv", 2, sha256(contents[3]).hexdigest()),
    ]


def test_replay_loads_verified_files_with_original_control_numbers(
    spark, registry, stores, fill, twice
):
    fill(
        [entry(1, "a"), entry(2, "a"), entry(3, "b", filehash="other"), entry(4, "c")],
        [4],
    )
    archive_rows = [
        {"raw_name": f"zeta_{name}", "content": charges_csv("7")} for name in "abc"
    ]
    stores.archive.append(make_df(spark, schemas.ARCHIVE_SCHEMA, archive_rows))

    outcomes_df = twice(replay_from_archive, registry, stores)

    assert to_sorted_tuples(outcomes_df) == [
        (1, "replayed"),
        (2, "repeated_entry"),
        (3, "hash_mismatch"),
    ]
    assert to_sorted_tuples(stores.facts.read(), "controlno", "childid") == [
        (1, 11),
        (4, None),
    ]


def test_purge_keeps_first_loaded_duplicate_and_unrelated_rows(stores, fill, twice):
    duplicate_entries = [
        entry(controlno, f"{controlno}.csv", filehash="same") for controlno in (1, 2, 3)
    ]
    other_entries = [
        entry(4, "d", filehash="same", clientid=12),
        entry(5, "e"),
        entry(6, "f"),
    ]
    fill(duplicate_entries + other_entries, [2, 3, 3, 4, 5, 6, 7, None])

    removed_df = twice(purge_copies, stores.ledger.read(), stores.facts, stores.purged)

    assert to_sorted_tuples(
        removed_df, "controlno", "kept_controlno", "rows_removed"
    ) == [(3, 2, 2)]
    assert to_sorted_tuples(stores.facts.read(), "controlno") == [
        (2,),
        (4,),
        (5,),
        (6,),
        (7,),
        (None,),
    ]


def test_prune_removes_only_fully_loaded_staged_files(spark, stores, fill, twice):
    fill([entry(1, "a.csv"), entry(2, "b.csv")], [1, 2])
    retained_files = [
        staged_file("x_b.csv", 2, {}, {}),
        staged_file("x_other.csv", 1, {}),
    ]
    loaded_files = [staged_file("x_a.csv", 1, {}), staged_file("y_a.csv", "1.0", {})]
    stores.staged.append(
        make_df(spark, schemas.STAGED_SCHEMA, retained_files + loaded_files).coalesce(1)
    )

    twice(prune_loaded, stores.staged, stores.ledger.read(), stores.facts.read())

    assert to_sorted_tuples(stores.staged.read()) == [
        tuple(file.values()) for file in retained_files
    ]


def test_totals_count_each_batch_once_after_failed_or_repeated_merges(
    spark, tmp_path, monkeypatch
):
    def make_facts_df(*lines):
        rows = [
            fact_row(controlno=n, invoicenumber=invoice, chargeamount=0.1)
            for n, invoice in lines
        ]
        return make_df(spark, schemas.FACTS_SCHEMA, rows).selectExpr(
            "*", "controlno AS batch"
        )

    totals = InvoiceTotals(spark, str(tmp_path))
    totals.start_from(make_facts_df((1, "A"), (1, None)))
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(totals_module, "upsert", interrupt)
        totals.merge(make_facts_df((2, None), (2, "B")))
    for _ in range(2):
        totals.merge(make_facts_df((2, None), (2, "B"), (3, "B")))

    assert to_sorted_tuples(
        totals.read(), "invoicenumber", "lines", "charge_total", "last_controlno"
    ) == [
        ("A", 1, Decimal("0.1"), 1),
        ("B", 2, Decimal("0.2"), 3),
        (None, 2, Decimal("0.2"), 2),
    ]


def test_each_line_is_accepted_or_quarantined_unchanged(
    spark, tmp_path, stores, awkward_feed
):
    snapshot = Snapshot(spark, awkward_feed)
    quarantine = Table(spark, str(tmp_path / "quarantine"), QUARANTINE_SCHEMA)
    route_lines(snapshot.parsed_lines, snapshot.registry, stores.facts, quarantine)

    quarantined_df = quarantine.read().drop("failures")
    accepted_df = stores.facts.read()
    assert quarantined_df.exceptAll(snapshot.parsed_lines).isEmpty()
    assert (
        0
        < accepted_df.count()
        == snapshot.parsed_lines.count() - quarantined_df.count()
    )
    assert (
        accepted_df.dropna(subset=list(schemas.AMOUNT_COLUMNS)).count()
        == accepted_df.count()
    )


def test_single_client_merge_rewrites_few_totals_files(spark, tmp_path):
    facts_df = spark.range(4000).selectExpr(
        "id % 40 AS childid",
        "string(id) AS invoicenumber",
        "'USD' AS currency",
        "1D AS chargeamount",
        "1L AS controlno",
    )
    totals = InvoiceTotals(spark, str(tmp_path))
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        totals.start_from(facts_df)
    files_before = set(totals.read().inputFiles())

    totals.merge(facts_df.filter("childid = 7").selectExpr("*", "2L AS batch"))

    assert len(files_before) == 20
    assert 1 <= len(files_before - set(totals.read().inputFiles())) <= 2
    assert to_sorted_tuples(totals.read().groupBy("lines").count()) == [
        (1, 3900),
        (2, 100),
    ]
