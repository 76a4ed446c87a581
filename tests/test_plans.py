"""Tests for physical plan properties that query results on small tables cannot verify."""

import re

import pytest

from freightbook import schemas
from freightbook.audits.reconciliation import batch_reconciliation, file_lineage
from freightbook.operators.staged import facts_of_staged, inspect_staged
from freightbook.operators.uploads import validate_upload_names
from freightbook.reports.billing import duplicate_billing
from freightbook.reports.spend import monthly_spend_rollup, top_lanes
from freightbook.session import settings
from freightbook.sources import contents
from freightbook.sources.snapshot import Snapshot
from tests.support import make_df, upload

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def plan(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_feed, plan):
    assert "content" not in plan(file_lineage(spark, sample_feed))
    reconciliation_plan = plan(batch_reconciliation(spark, sample_feed))
    assert (
        "ReadSchema: struct<controlno:bigint,chargeamount:double>"
        in reconciliation_plan
    )
    assert "EqualTo(chargecategory,FREIGHT)" in plan(
        duplicate_billing(spark, sample_feed)
    )


def test_top_lanes_applies_window_group_limit_before_shuffle(spark, sample_feed, plan):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan(top_lanes(spark, sample_feed), "simple")
    )


def test_rollup_shuffles_shipments_once_for_all_levels(spark, sample_feed, plan):
    physical_plan = plan(monthly_spend_rollup(spark, sample_feed), "simple")
    assert not re.search("Expand .*trackingnumber", physical_plan)
    (pre_shuffle_operator,) = re.findall(
        r"Exchange .*trackingnumber.*\n(.*)", physical_plan
    )
    assert "partial_" in pre_shuffle_operator


def test_small_run_filters_history_with_broadcast_semi_joins(spark, sample_feed, plan):
    snapshot = Snapshot(spark, sample_feed)
    uploads_df = make_df(spark, schemas.UPLOADS_SCHEMA, [upload("Zeta", "a.csv", b"")])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        validated_df = validate_upload_names(
            uploads_df, snapshot.registry, snapshot.archive, snapshot.ledger
        )
        physical_plan = plan(validated_df, "simple")
    semi_join_scan_pattern = (
        r"BroadcastHashJoin .*LeftSemi.*\n(?:.*- Filter .*\n)?.*FileScan parquet"
    )
    assert len(re.findall(semi_join_scan_pattern, physical_plan)) == 2


@pytest.mark.parametrize("step", [inspect_staged, facts_of_staged])
def test_files_are_parsed_once_in_jvm_without_shuffle(spark, sample_feed, plan, step):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        df = step(Snapshot(spark, sample_feed).staged).filter("controlno > 0")
        physical_plan = plan(df)
        generated_code = plan(df, "codegen")
    assert not re.search("Exchange|Python|Arrow", physical_plan)
    assert physical_plan.count("EFBBBF") == 1
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < HUGE_METHOD_LIMIT
    )


@pytest.mark.parametrize(
    ("most", "join"), [(10**6, "BroadcastHashJoin"), (1, "ShuffledHashJoin")]
)
def test_file_content_is_never_broadcast_or_sorted(
    spark, sample_feed, plan, monkeypatch, most, join
):
    monkeypatch.setattr(contents, "MOST_FILES_TO_BROADCAST", most)
    uploads_df = Snapshot(spark, sample_feed).uploads
    joined_df = contents.with_content(
        uploads_df.select("file_path"), uploads_df, "file_path"
    )
    assert re.search(rf"{join} .* BuildRight", plan(joined_df, "simple"))
    assert joined_df.count() == uploads_df.count()
