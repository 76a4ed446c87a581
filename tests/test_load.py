from collections import Counter
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError

from freightbook import schemas
from freightbook.functions.amounts import clean_amount
from freightbook.operators import facts, partitioning
from freightbook.plans.load import (
    load,
    plan_load_from_source,
    plan_load,
    split_into_commits,
)
from freightbook.schemas import INVOICE_COLUMNS
from freightbook.session import settings
from freightbook.sources import jdbc
from freightbook.sources.contents import FileSource
from freightbook.sources.database import create_embedded_database
from freightbook.sources.folders import FolderZone
from freightbook.sources.jdbc import JdbcTable
from freightbook.sources.table import Table
from tests.support import (
    SimulatedCrash,
    FailingStore,
    entry,
    fact_row,
    make_df,
    staged_file,
    to_sorted_tuples,
)


def test_assigns_first_matching_status_to_each_staged_file(spark, registry, stores):
    def make_raw_file(name, content):
        return {"staged_name": name, "content": content}

    bad_amount_record = {"freightamt": "12.50-"}
    cases = [
        (staged_file("clientA.CSV", 1, {}), "not_csv"),
        (staged_file("ClientBilling.csv", 1, {}), "denied_name"),
        (staged_file("entered.csv", 1, {}), "in_ledger"),
        (make_raw_file("both_ids.csv", b'clientid,ChildID\n"'), "duplicate_columns"),
        (make_raw_file("long.csv", b"a\n1,2"), "malformed_csv"),
        (make_raw_file("nothing.csv", b""), "missing_required"),
        (staged_file("header.csv", 1), "empty_file"),
        (staged_file("key.csv", "abc", {"carrier": "UPS"}), "bad_key"),
        (
            staged_file("carrier.csv", 5, {"carrier": None}, {}),
            "wrong_carrier_or_client",
        ),
        (staged_file("client.csv", 5, {"clientid": 99}), "wrong_carrier_or_client"),
        (staged_file("done.csv", "5.0", bad_amount_record), "already_loaded"),
        (
            staged_file("narrow.csv", 1, bad_amount_record, columns=["freightamt"]),
            "missing_columns",
        ),
        (staged_file("1 unreadable.csv", 1, {}, bad_amount_record), "bad_amount"),
        (staged_file("2 first.csv", 1, {"carrier": "\tfdx"}, {}), "loaded"),
        (staged_file("3 second.csv", 1, {}), "duplicate_in_run"),
    ]
    stores.staged.append(
        make_df(spark, schemas.STAGED_SCHEMA, [file for file, _ in cases])
    )
    stores.ledger.append(
        make_df(spark, schemas.LEDGER_SCHEMA, [entry(1, "entered.csv")])
    )
    stores.facts.append(
        make_df(spark, schemas.FACTS_SCHEMA, [fact_row(controlno=5), fact_row()])
    )

    outcomes_df = load(registry, stores)

    expected = sorted((file["staged_name"], status) for file, status in cases)
    assert to_sorted_tuples(outcomes_df, "staged_name", "status") == expected
    assert to_sorted_tuples(stores.facts.written_since(1), "controlno") == [(1,), (1,)]


def test_ignores_column_layout_and_preserves_per_record_keys(spark, registry, stores):
    record = {
        "accountnumber": "007",
        "recipientcountry": "NA",
        "chargeamount": "$1,234.50",
    }
    mismatched_record = record | {"controlno": "9.9", "clientid": "x", "carrier": "UPS"}
    reordered_columns = [
        "Extra",
        *(f" {name.upper()}" for name in reversed(INVOICE_COLUMNS)),
    ]
    files = [
        staged_file("a.csv", 1, record),
        staged_file("b.csv", 2, record, mismatched_record, columns=reordered_columns),
    ]
    stores.staged.append(make_df(spark, schemas.STAGED_SCHEMA, files))

    load(registry, stores)

    loaded_df = stores.facts.read()
    assert to_sorted_tuples(loaded_df, "controlno", "childid") == [
        (1, 11),
        (2, 11),
        (9, None),
    ]
    distinct_df = loaded_df.drop("controlno", "childid").distinct()
    assert to_sorted_tuples(distinct_df, *record) == [("007", "NA", 1234.5)]


def test_large_file_is_validated_and_cleaned_in_parallel(
    spark, registry, stores, monkeypatch
):
    monkeypatch.setattr(partitioning, "LARGE_FILE_RECORDS", 100)
    record_counts = {1: 100, 2: 101}
    files = [
        staged_file(
            f"{controlno}.csv", controlno, *({"chargeamount": n} for n in range(count))
        )
        for controlno, count in record_counts.items()
    ]
    stores.staged.append(make_df(spark, schemas.STAGED_SCHEMA, files))

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        cleaned_df = plan_load(registry, stores).rows
        load(registry, stores)

    loaded_df = stores.facts.read()
    expected = [
        (controlno, n)
        for controlno, count in record_counts.items()
        for n in range(count)
    ]
    assert to_sorted_tuples(loaded_df, "controlno", "chargeamount") == expected
    data_file_counts = Counter(
        n
        for n, _ in set(
            to_sorted_tuples(cleaned_df, "controlno", "_metadata.file_name")
        )
    )
    assert data_file_counts == {1: 1, 2: 8}


@pytest.mark.parametrize("finished_commits", [1, 2])
def test_resumed_load_matches_uninterrupted_load(
    spark, registry, stores, finished_commits
):
    files = [
        staged_file(f"{controlno}.csv", controlno, {}, {}) for controlno in range(2, 7)
    ]
    files.append(staged_file("1 holds a record of 6.csv", 1, {}, {"controlno": 6}))
    stores.staged.append(make_df(spark, schemas.STAGED_SCHEMA, files))

    failing_stores = replace(stores, facts=FailingStore(stores.facts, finished_commits))
    with pytest.raises(SimulatedCrash):
        load(registry, failing_stores, commits=3)
    assert stores.facts.read().count() == 4 * finished_commits
    load(registry, stores)

    row_counts = dict(stores.facts.read().groupBy("controlno").count().collect())
    assert row_counts == {1: 1, 2: 2, 3: 2, 4: 2, 5: 2, 6: 3}


def test_retried_task_does_not_insert_duplicates(spark):
    class DuplicateWriteTable(JdbcTable):
        repeated = False

        def _write(self, df, table):
            super()._write(df, table)
            if not self.repeated and not df.isEmpty():
                self.repeated = True
                super()._write(df.limit(1), table)

    table = DuplicateWriteTable(
        spark, create_embedded_database(spark), "numbers", "controlno bigint"
    )
    table.append(
        make_df(
            spark, "controlno bigint", [{"controlno": n} for n in (1, 1, 2**40, None)]
        )
    )
    assert table.repeated
    assert to_sorted_tuples(table.read()) == [(1,), (1,), (2**40,), (None,)]
    assert to_sorted_tuples(table.distinct("controlno")) == [(1,), (2**40,), (None,)]


def test_amounts_are_not_cleaned_for_skipped_files(
    spark, registry, stores, monkeypatch
):
    def raise_on_sentinel(amount_expr):
        return clean_amount(
            f"if({amount_expr} = 'trip', raise_error('cleaned in vain'), {amount_expr})"
        )

    monkeypatch.setattr(facts, "clean_amount", raise_on_sentinel)
    sentinel = {"chargeamount": "trip"}
    files = [
        staged_file("entered.csv", 1, sentinel),
        staged_file("done.csv", 2, sentinel, sentinel),
    ]
    stores.staged.append(
        make_df(spark, schemas.STAGED_SCHEMA, [*files, staged_file("new.csv", 3, {})])
    )
    stores.ledger.append(
        make_df(spark, schemas.LEDGER_SCHEMA, [entry(1, "entered.csv")])
    )
    stores.facts.append(make_df(spark, schemas.FACTS_SCHEMA, [fact_row(controlno=2)]))
    statuses = to_sorted_tuples(load(registry, stores), "status")
    assert statuses == [("already_loaded",), ("in_ledger",), ("loaded",)]

    stores.staged.append(
        make_df(spark, schemas.STAGED_SCHEMA, [staged_file("newer.csv", 4, sentinel)])
    )
    with pytest.raises(Exception, match="cleaned in vain"):
        load(registry, stores)


def test_rejects_files_modified_or_deleted_during_load(
    spark, tmp_path, registry, stores
):
    for controlno, name in enumerate(["changes.csv", "stays.csv", "vanishes.csv"]):
        (tmp_path / name).write_bytes(staged_file(name, controlno, {}, {})["content"])
    staged_df = FolderZone.staged(spark, str(tmp_path)).read()
    new_content = staged_file("", 99, {"carrier": "UPS"}, {})["content"]
    pre_fetch_hooks = [
        (tmp_path / "vanishes.csv").unlink,
        lambda: (tmp_path / "changes.csv").write_bytes(new_content),
    ]

    class MutatingFileSource(FileSource):
        def cells(self, selection):
            pre_fetch_hooks.pop(0)()
            return super().cells(selection)

    plan = plan_load_from_source(
        MutatingFileSource(staged_df, schemas.STAGED_COPY), registry, stores
    )
    assert dict(to_sorted_tuples(plan.refused, "staged_name", "refusal")) == {
        "changes.csv": "changed_meanwhile",
        "vanishes.csv": "vanished",
    }
    assert to_sorted_tuples(plan.rows, "controlno") == [(1,), (1,)]


def test_run_without_new_files_fetches_only_once(spark, registry, stores):
    staged_df = make_df(spark, schemas.STAGED_SCHEMA, [staged_file("done.csv", 2, {})])
    fetch_calls = []
    stores.facts.append(make_df(spark, schemas.FACTS_SCHEMA, [fact_row(controlno=2)]))

    class SpyFileSource(FileSource):
        def cells(self, selection):
            fetch_calls.append(selection)
            return super().cells(selection)

    plan = plan_load_from_source(
        SpyFileSource(staged_df, schemas.STAGED_COPY), registry, stores
    )
    assert (len(fetch_calls), to_sorted_tuples(plan.refused)) == (
        1,
        [("done.csv", "already_loaded", True)],
    )
    assert to_sorted_tuples(plan.rows_of(plan.accepted)) == []


def test_defers_only_files_referencing_another_accepted_control_number(
    spark, registry, stores
):
    second_record_keys = {1: 4, 2: "2.0", 3: 77, 4: "x"}
    files = [
        staged_file(f"{n}.csv", n, {}, {"controlno": m})
        for n, m in second_record_keys.items()
    ]
    stores.staged.append(make_df(spark, schemas.STAGED_SCHEMA, files))
    commit_groups = split_into_commits(plan_load(registry, stores), commits=2)
    assert [to_sorted_tuples(group, "controlno") for group in commit_groups] == [
        [(2,), (3,)],
        [(1,), (4,)],
    ]


def test_database_contains_exactly_the_committed_files(spark, registry, stores):
    table = JdbcTable(
        spark, create_embedded_database(spark), "facts", schemas.FACTS_SCHEMA
    )
    table.create()
    table.execute("ALTER TABLE facts ADD CHECK (chargeamount < 9)")
    files = [staged_file(f"{n}.csv", n, {}, {"chargeamount": n}) for n in (1, 9, 2)]
    stores.staged.append(make_df(spark, schemas.STAGED_SCHEMA, files))
    load(registry, replace(stores, facts=table))
    assert to_sorted_tuples(table.read(), "controlno") == [(1,), (1,), (2,), (2,)]
    assert table.read().rdd.getNumPartitions() > 1

    table.execute("ALTER TABLE facts DROP COLUMN pieces")
    with pytest.raises(Py4JJavaError, match="PIECES"):
        load(registry, replace(stores, facts=table))
