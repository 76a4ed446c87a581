"""Test that a load reads only new data. Data it must skip is corrupted, so reading it fails."""

import os
import random
from dataclasses import replace
from datetime import timedelta

import pytest
from py4j.protocol import Py4JJavaError

from freightbook import schemas
from freightbook.plans import inspections
from freightbook.plans.load import load
from freightbook.sources import probes
from freightbook.sources.contents import with_content
from freightbook.sources.folders import FolderZone
from freightbook.sources.stores import open_stores
from tests.support import (
    FIXED_NOW,
    fact_row,
    list_files,
    make_df,
    put,
    corrupt_column,
    staged_file,
    to_sorted_tuples,
)


def get_file_outcomes(registry, stores) -> dict:
    rows = to_sorted_tuples(
        load(registry, stores), "staged_name", "status", "content_read"
    )
    return {
        name.removesuffix(".csv"): (status, was_read) for name, status, was_read in rows
    }


def test_only_new_and_overwritten_files_are_read(spark, tmp_path, registry):
    def reopen_stores():
        return open_stores(spark, str(tmp_path / "a [1] %20"))

    staged_zone = reopen_stores().staged
    files = [
        staged_file("a.csv", 1, {}),
        staged_file("copy.csv", 1, {}),
        staged_file("amount.csv", 2, {}, {"freightamt": "1-"}),
        staged_file("key.csv", "x", {}),
        staged_file("other.txt", 3, {}),
    ]
    staged_zone.append(make_df(spark, schemas.STAGED_SCHEMA, files))
    assert get_file_outcomes(registry, reopen_stores()) == {
        "a": ("loaded", True),
        "copy": ("duplicate_in_run", True),
        "amount": ("bad_amount", True),
        "key": ("bad_key", True),
        "other.txt": ("not_csv", False),
    }

    corrected_file = staged_file("key.csv", 4, {}) | {
        "staged_at": FIXED_NOW + timedelta(microseconds=1)
    }
    new_files_df = make_df(
        spark, schemas.STAGED_SCHEMA, [corrected_file, staged_file("new.csv", 2, {})]
    )
    staged_zone.replace(new_files_df.select("staged_name"))
    corrupt_column(staged_zone.data_files(), "content")
    staged_zone.append(new_files_df)
    assert get_file_outcomes(registry, reopen_stores()) == {
        "a": ("already_loaded", False),
        "copy": ("already_loaded", False),
        "amount": ("bad_amount", False),
        "key": ("loaded", True),
        "new": ("loaded", True),
        "other.txt": ("not_csv", False),
    }

    corrupt_column(staged_zone.data_files(), "content")
    files_before = list_files(tmp_path)
    assert get_file_outcomes(registry, reopen_stores())["amount"] == (
        "already_loaded",
        False,
    )
    assert list_files(tmp_path) == files_before


def test_cached_files_are_revalidated_and_stale_entries_are_refreshed(
    tmp_path, registry, stores
):
    def stage_files(**control_numbers):
        for name, number in control_numbers.items():
            put(
                tmp_path / "zone",
                {f"{name}.csv": staged_file(name, number, {})["content"]},
            )
            os.utime(tmp_path / "zone" / f"{name}.csv", (0, 1))

    stores = replace(
        stores, staged=FolderZone.staged(stores.facts.spark, str(tmp_path / "zone"))
    )
    stage_files(same=1, longer=2, disguised=3)
    unregistered_outcomes = get_file_outcomes(
        registry.filter("client_id != 11"), stores
    )
    assert set(unregistered_outcomes.values()) == {("wrong_carrier_or_client", True)}

    stage_files(longer=22, disguised=4)
    assert get_file_outcomes(registry, stores) == {
        "same": ("loaded", True),
        "longer": ("loaded", True),
        "disguised": ("changed_meanwhile", True),
    }
    assert get_file_outcomes(registry, stores)["disguised"] == ("loaded", True)
    assert to_sorted_tuples(stores.facts.read(), "controlno") == [(1,), (4,), (22,)]


def test_compaction_drops_inspections_only_for_deleted_files(
    spark, registry, stores, monkeypatch
):
    def make_staged_df(*names):
        return make_df(
            spark,
            schemas.STAGED_SCHEMA,
            [staged_file(f"{n}.csv", "x", {}) for n in names],
        )

    monkeypatch.setattr(inspections, "WRITES_BETWEEN_FOLDS", 2)
    stores.staged.append(make_staged_df("stays", "goes"))
    load(registry, stores)
    stores.staged.replace(
        make_staged_df("goes").select("staged_name"), make_staged_df("comes")
    )
    load(registry, stores)
    assert to_sorted_tuples(stores.inspections.read(), "staged_name") == [
        ("comes.csv",),
        ("stays.csv",),
    ]


def test_fetch_reads_only_data_files_containing_requested_objects(spark, tmp_path):
    def make_archive_df(*names):
        return make_df(
            spark,
            schemas.ARCHIVE_SCHEMA,
            [{"raw_name": n, "content": b"x" * 99} for n in names],
        )

    archive = open_stores(spark, str(tmp_path / "it's [1] %20")).archive
    archive.append(make_archive_df("a", "b", "c"))
    corrupt_column(archive.data_files(), "content")
    archive.append(make_archive_df("d", "e"))

    def fetch(*names):
        return to_sorted_tuples(
            with_content(
                make_archive_df(*names).select("raw_name"), archive.read(), "raw_name"
            )
        )

    assert fetch("d", "absent") == [("d", b"x" * 99)]
    assert fetch("absent") == []
    with pytest.raises(Py4JJavaError):
        fetch("a")


def test_small_load_prunes_fact_files_by_control_number(spark, registry, stores):
    def make_facts_df(*control_numbers):
        return make_df(
            spark,
            schemas.FACTS_SCHEMA,
            [fact_row(controlno=n) for n in control_numbers],
        ).coalesce(1)

    for start in (100, 200, 400):
        stores.facts.append(make_facts_df(start, start + 50))
    corrupt_column(stores.facts.data_files(), "controlno")
    stores.facts.append(make_facts_df(500, 500, 7, None))
    files = [staged_file(f"{number}.csv", number, {}) for number in (7, 300)]
    stores.staged.append(make_df(spark, schemas.STAGED_SCHEMA, files))

    assert get_file_outcomes(registry, stores) == {
        "7": ("already_loaded", True),
        "300": ("loaded", True),
    }


def test_ranges_cover_all_control_numbers_and_exclude_widest_gaps(spark, monkeypatch):
    def compute_ranges(control_numbers, max_ranges):
        df = make_df(
            spark,
            "controlno bigint",
            [{"controlno": number} for number in control_numbers],
        )
        return probes.compute_covering_ranges(df, max_ranges)

    assert compute_ranges([None], 3) == []
    bounds = [-(2**63), 2**63 - 1]
    assert compute_ranges([*bounds, 1, 2, 3, 9, 90], 4) == [
        (bounds[0],) * 2,
        (1, 9),
        (90, 90),
        (bounds[1],) * 2,
    ]
    monkeypatch.setattr(probes, "MOST_CELLS", 100)
    sparse_numbers = [*random.Random(1).sample(range(10**6), 500), 2**40]
    ranges = compute_ranges(sparse_numbers, 8)
    assert len(ranges) <= 8 and ranges[-1] == (2**40, 2**40)
    assert all(
        any(low <= number <= high for low, high in ranges) for number in sparse_numbers
    )
