import shutil
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import udf

from freightbook import schemas
from freightbook.plans import compaction
from freightbook.plans.compaction import compact
from freightbook.sources.file_list import publish_file_list
from freightbook.sources.filesystem import Folder
from freightbook.sources.monthly import MonthlyFacts
from freightbook.sources.scratch import CHECKPOINT_DIR_KEY, materialize, scratch_scope
from freightbook.sources.table import Table
from tests.support import (
    SimulatedCrash,
    fact_row,
    list_files,
    make_df,
    interrupt,
    to_sorted_tuples,
)

SCHEMA = "batch bigint, note string"


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(
        spark, SCHEMA, [{"batch": b, "note": n} for b, n in pairs]
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA)


def test_new_table_is_empty_and_append_matches_columns_by_name(table, rows):
    initial_df = table.read()
    table.append(
        rows((1, "a")).selectExpr("note", "'dropped' AS extra", "int(batch) AS batch")
    )
    assert to_sorted_tuples(initial_df) == []
    assert to_sorted_tuples(table.read()) == [(1, "a")]
    assert table.read().dtypes == initial_df.dtypes


def test_uncommitted_writes_are_not_visible(spark, tmp_path, table, rows):
    with pytest.raises(SparkRuntimeException):
        table.append(
            rows((1, "a")).selectExpr("batch", "string(raise_error('lost')) AS note")
        )
    rows((2, "written, not recorded")).write.parquet(
        str(tmp_path / "table/commit-00000007/rows")
    )
    table.append(rows((3, "c")), progress={"source": 4})

    reopened_table = Table(spark, str(tmp_path / "table"), SCHEMA)
    assert to_sorted_tuples(reopened_table.read()) == [(3, "c")]
    assert (reopened_table.progress("source"), reopened_table.progress("other")) == (
        4,
        0,
    )


def test_replace_rewrites_only_files_with_matching_keys(table, rows):
    table.append(rows((1, "a"), (2, "b"), (None, "c")).coalesce(1))
    table.append(rows((3, "d")))
    table.replace(
        rows((1, ""), (9, "")).select("batch"), rows((1, "new"), (9, "inserted"))
    )

    assert to_sorted_tuples(table.written_since(2)) == [
        (1, "new"),
        (2, "b"),
        (9, "inserted"),
        (None, "c"),
    ]
    assert to_sorted_tuples(table.read(), "note") == [
        ("b",),
        ("c",),
        ("d",),
        ("inserted",),
        ("new",),
    ]


def test_leftovers_lists_replaced_and_uncommitted_files(tmp_path, table, rows):
    table.append(rows((1, "a"), (2, "b")).coalesce(1))
    replaced_files = table.read().inputFiles()
    table.replace(rows((1, "")).select("batch"))
    uncommitted_uri = (tmp_path / "table/commit-00000003/rows").as_uri()
    rows((3, "c")).write.parquet(uncommitted_uri)
    assert table.leftovers() == sorted([*replaced_files, uncommitted_uri])


def test_branch_writes_do_not_modify_source_table(tmp_path, table, rows):
    table.append(rows((1, "a"), (2, "b"), (3, "c")))
    table.replace(rows((1, "")).select("batch"))
    branch = table.branch(str(tmp_path / "branch"))
    branch.replace(rows((2, "")).select("batch"))
    assert to_sorted_tuples(branch.read()) == [(3, "c")]
    assert to_sorted_tuples(table.read()) == [(2, "b"), (3, "c")]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    def input_files_exist(df):
        return all(Path(urlparse(uri).path).exists() for uri in df.inputFiles())

    unscoped_df = materialize(spark.range(3), "outside")
    with scratch_scope(spark):
        scoped_df = materialize(unscoped_df, "inside")
        assert input_files_exist(scoped_df)
    assert input_files_exist(unscoped_df) and not input_files_exist(scoped_df)


def test_publish_month_overwrites_only_that_partition(spark, tmp_path):
    def make_facts_df(controlno, *dates):
        return make_df(
            spark,
            schemas.FACTS_SCHEMA,
            [fact_row(controlno=controlno, invoicedate=d) for d in dates],
        )

    def read_published():
        assert to_sorted_tuples(spark.read.parquet(str(tmp_path))) == to_sorted_tuples(
            dataset.read()
        )
        return to_sorted_tuples(dataset.read(), "month(invoice_month)", "controlno")

    dataset = MonthlyFacts(spark, str(tmp_path))
    dataset.publish(make_facts_df(1, "2024-01-31", "02/01/2024", "20240229", "soon"))
    january_files = sorted(tmp_path.glob("invoice_month=2024-01-01/**/*"))

    dataset.publish(make_facts_df(2, "2024-01-15", "2024-02-15"), date(2024, 2, 20))
    assert read_published() == [(1, 1), (2, 2), (None, 1)]
    assert sorted(tmp_path.glob("invoice_month=2024-01-01/**/*")) == january_files
    assert spark.read.parquet(str(tmp_path / "invoice_month=2024-02-01")).count() == 1

    dataset.publish(make_facts_df(3, "2024-03-01"), date(2024, 1, 1))
    assert read_published() == [(2, 2), (None, 1)]
    dataset.publish(make_facts_df(4, "2024-03-01"))
    assert read_published() == [(3, 4)]


@pytest.mark.parametrize("renames_done", [0, 2, 3])
def test_interrupted_publish_is_atomic_after_recovery(
    spark, tmp_path, monkeypatch, renames_done
):
    def make_facts_df(controlno, *months):
        records = [
            fact_row(controlno=controlno, invoicedate=f"20240{month}01")
            for month in months
        ]
        return make_df(spark, schemas.FACTS_SCHEMA, records)

    dataset = MonthlyFacts(spark, str(tmp_path))
    allowed_renames = iter([Folder.rename] * renames_done)
    dataset.publish(make_facts_df(1, 1, 2))
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(
            Folder, "rename", lambda *args: next(allowed_renames, interrupt)(*args)
        )
        dataset.publish(make_facts_df(2, 1, 2))
    dataset.publish(make_facts_df(3, 3), date(2024, 3, 1))
    expected_controlno = 2 if renames_done else 1
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path)), "controlno") == [
        (expected_controlno,)
    ] * 2 + [(3,)]


def test_publish_rejects_unmanaged_directory(spark, tmp_path):
    (tmp_path / "invoice_month=2024-01-01").mkdir()
    with pytest.raises(FileExistsError):
        MonthlyFacts(spark, str(tmp_path)).publish(
            make_df(spark, schemas.FACTS_SCHEMA, [])
        )


def test_read_scans_only_active_files_after_table_is_moved(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "a [1] %/table"), SCHEMA)
    table.append(rows((2, "stays")).coalesce(1))
    for note in "abc":
        table.replace(rows((1, "")).select("batch"), rows((1, note)).coalesce(1))
    (tmp_path / "a [1] %").rename(tmp_path / "moved")
    current_df = Table(spark, str(tmp_path / "moved/table"), SCHEMA).read()
    assert to_sorted_tuples(current_df) == [(1, "c"), (2, "stays")]
    assert {path.split("/")[-3][-1] for path in current_df.inputFiles()} >= {"1", "4"}
    assert "commit-00000002" not in str(current_df.inputFiles())


def test_compaction_preserves_rows_across_crash_and_retry(
    tmp_path, table, rows, monkeypatch
):
    for batch in (1, None, 3):
        table.append(rows((batch, "a"), (batch, "a")))
    rows_before = to_sorted_tuples(table.read())
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(Folder, "create", interrupt)
        compact(table, "batch")
    assert to_sorted_tuples(table.read()) == rows_before

    assert compact(table, "batch") >= 3
    (data_file,) = tmp_path.rglob("*.parquet")
    assert (
        to_sorted_tuples(table.spark.read.parquet(str(data_file)))
        == to_sorted_tuples(table.read())
        == rows_before
    )
    assert (compact(table, "batch"), table.leftovers()) == (0, [])
    table.append(rows((4, "later")))
    assert table.read().count() == len(rows_before) + 1


def test_compaction_limits_rows_sorted_per_task(spark, table, monkeypatch):
    for offset in range(8):
        ids_df = spark.range(offset, 40_000, 8, numPartitions=1)
        table.append(
            ids_df.selectExpr("id DIV 100 AS batch", "md5(string(id)) AS note")
        )
    rows_before = to_sorted_tuples(table.read())
    target_bytes = sum(table.file_sizes().values())
    monkeypatch.setattr(compaction, "MOST_VALUES_PER_FILE", 40_000)

    assert compact(table, "batch", target_bytes) == 8

    keys_per_file = [
        [row.batch for row in table.read_files([f]).collect()]
        for f in table.data_files()
    ]
    first, second = sorted(keys_per_file)
    assert max(len(first), len(second)) < 25_000 and first + second == sorted(
        first + second
    )
    assert (
        to_sorted_tuples(table.read()) == rows_before
        and compact(table, "batch", target_bytes) == 0
    )


def test_compaction_avoids_small_files_when_value_limit_is_exceeded(
    spark, table, monkeypatch
):
    ids_df = spark.range(40_000, numPartitions=8)
    table.append(ids_df.selectExpr("id DIV 100 AS batch", "md5(string(id)) AS note"))
    target_bytes = sum(table.file_sizes().values())
    monkeypatch.setattr(compaction, "MOST_VALUES_PER_FILE", 1)
    compact(table, "batch", target_bytes)
    assert sum(size < target_bytes // 4 for size in table.file_sizes().values()) <= 1
    assert table.read().count() == 40_000


def test_compaction_reads_non_key_columns_once(spark, table, monkeypatch):
    ids_df = spark.range(8_000, numPartitions=16)
    table.append(
        ids_df.selectExpr("nullif(id % 50, 0) AS batch", "md5(string(id)) AS note")
    )
    rows_before = to_sorted_tuples(table.read())
    target_bytes = sum(table.file_sizes().values()) // 3 + 1
    read_count = spark.sparkContext.accumulator(0)
    original_read_files = table.read_files

    @udf("string")
    def count_reads(note):
        read_count.add(1)
        return note

    with monkeypatch.context() as patched:
        patched.setattr(
            table,
            "read_files",
            lambda paths: original_read_files(paths).withColumn(
                "note", count_reads("note")
            ),
        )
        assert compact(table, "batch", target_bytes) == 16

    assert read_count.value == 8_000
    assert (
        len(table.data_files()) == 3 and to_sorted_tuples(table.read()) == rows_before
    )


def test_compaction_does_not_delete_files_from_previous_runs(
    spark, tmp_path, table, rows
):
    for batch in (1, 2):
        table.append(rows((batch, "a")).coalesce(1))
    previous_run_dir = shutil.copytree(tmp_path / "table", tmp_path / "earlier")
    existing_table = Table(spark, str(previous_run_dir), SCHEMA)
    files_before = list_files(previous_run_dir)
    assert compact(existing_table, "batch") == len(existing_table.leftovers()) == 2
    assert set(files_before) < set(list_files(previous_run_dir))


def test_external_reader_sees_each_row_once_via_manifest(
    spark, tmp_path, table, rows, monkeypatch
):
    def read_with_duckdb():
        manifests_sql = (
            f"read_json('{previous_run_dir}/_current/*.json', filename = true)"
        )
        [(files,)] = duckdb.sql(
            f"SELECT arg_max(files, filename) FROM {manifests_sql}"
        ).fetchall()
        return duckdb.sql(f"FROM read_parquet({files}) ORDER BY batch").fetchall()

    for batch in (1, 2):
        table.append(rows((batch, "a")).coalesce(1))
    previous_run_dir = shutil.copytree(tmp_path / "table", tmp_path / "earlier")
    existing_table = Table(spark, str(previous_run_dir), SCHEMA)
    publish_file_list(existing_table)
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(Folder, "create", interrupt)
        compact(existing_table, "batch")
    assert read_with_duckdb() == [(1, "a"), (2, "a")]

    compact(existing_table, "batch")
    assert duckdb.sql(
        f"SELECT count(*) FROM '{previous_run_dir}/**/*.parquet'"
    ).fetchall() == [(4,)]
    for replaced_uri in existing_table.leftovers():
        Path(urlparse(replaced_uri).path).unlink()
    assert read_with_duckdb() == [(1, "a"), (2, "a")]


def test_reads_legacy_commits_without_data_folder_field(spark, tmp_path, table, rows):
    rows((1, "old")).write.parquet(str(tmp_path / "table/commit-00000003/rows"))
    (tmp_path / "table/commit-00000003/commit.json").write_text(
        '{"keeps": null, "progress": {}}'
    )
    table.append(rows((2, "new")), on_version=3)
    assert to_sorted_tuples(Table(spark, str(tmp_path / "table"), SCHEMA).read()) == [
        (1, "old"),
        (2, "new"),
    ]
