"""Reconciliation audits across the uploads, archive, staged zone, ledger and fact table.

The fact table is always aggregated to batch level before it is joined to another store.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from freightbook.config import DEFAULT_FEED, FeedConfig
from freightbook.functions.amounts import exact_sum, coalesce_total
from freightbook.functions.names import parse_raw_name, parse_staged_name
from freightbook.functions.sql import first_matching_label, aliased_exprs
from freightbook.operators.facts import compute_batch_totals
from freightbook.operators.joins import left_join_lookup, flag_matching_keys
from freightbook.operators.ledger import (
    get_client_ids,
    get_client_prefixes,
    ledger_entries,
)
from freightbook.operators.ordering import with_running_count
from freightbook.operators.staged import stamped_numbers
from freightbook.schemas import STAGED_COPY
from freightbook.sources.pieces import ChunkedFileReader
from freightbook.sources.scratch import materialize
from freightbook.sources.snapshot import Snapshot
from freightbook.sources.zones import read_stored_chunks


def reconcile_batches(ledger: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare ledger record counts with fact row counts for each control number in either table."""
    status = first_matching_label(
        no_entry="clientid IS NULL",
        no_count="recordcount IS NULL",
        matched="fact_rows = recordcount",
        not_loaded="fact_rows = 0",
        short="fact_rows < recordcount",
        otherwise="over",
    )
    return (
        ledger.join(compute_batch_totals(facts), "controlno", "full")
        .select(
            "controlno",
            "clientid",
            "filename",
            "recordcount",
            *aliased_exprs(
                fact_rows="coalesce(fact_rows, 0)",
                charge_total=coalesce_total("charge_total"),
            ),
        )
        .select("*", *aliased_exprs(status=status))
    )


def trace_files(
    registry: DataFrame,
    uploads: DataFrame,
    archive: DataFrame,
    staged: DataFrame,
    ledger: DataFrame,
    facts: DataFrame,
) -> DataFrame:
    """Return one row per registered client's file found in any store, with its state in each.

    Each store contributes one row per object; the rows are unioned and aggregated in one groupBy.
    """
    prefixes = get_client_prefixes(registry)
    entries = (
        ledger.selectExpr("controlno", "clientid AS client_id", "filename AS file_name")
        .join(registry, "client_id", "left_semi")
        .join(compute_batch_totals(facts).drop("charge_total"), "controlno", "left")
    )
    files_by_store = {
        "landing": uploads.join(registry, "client_name"),
        "archive": archive.select(*aliased_exprs(**parse_raw_name())).join(
            prefixes, "client_prefix"
        ),
        "staged": staged.select(*aliased_exprs(**parse_staged_name())).join(
            prefixes, "client_prefix"
        ),
    }
    store_listings = [
        files.selectExpr("client_id", "file_name", f"'{store}' AS store")
        for store, files in files_by_store.items()
    ]
    return (
        reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True),
            store_listings,
            entries,
        )
        .groupBy("client_id", "file_name")
        .agg(
            *aliased_exprs(
                in_landing="bool_or(store <=> 'landing')",
                in_archive="bool_or(store <=> 'archive')",
                staged_copies="count_if(store = 'staged')",
                ledger_entries="count(controlno)",
                controlno="min(controlno)",
                fact_rows="coalesce(sum(fact_rows), 0)",
            )
        )
    )


def find_number_gaps(ledger: DataFrame, facts: DataFrame) -> DataFrame:
    """Find gaps in the ledger's control numbers and count the orphan fact rows in each gap.

    Missing numbers are never enumerated. Gap *n* lies between the ledger's *n*-th number and the
    next, so a running count of ledger entries assigns each number to the gaps it bounds or lies in.
    """
    control_numbers = ledger.selectExpr("controlno", "true AS entered").join(
        compute_batch_totals(facts)
        .select("controlno", "fact_rows")
        .filter("controlno IS NOT NULL"),
        "controlno",
        "full",
    )
    ranked = with_running_count(
        control_numbers, ["controlno"], counted="entered", name="entries_so_far"
    )
    gap_ids = (
        "if(entered, array(entries_so_far - 1, entries_so_far), array(entries_so_far))"
    )
    return (
        ranked.select("*", *aliased_exprs(gap=f"explode({gap_ids})"))
        .groupBy("gap")
        .agg(
            *aliased_exprs(
                borders="count(entered)",
                below="min(controlno)",
                above="max(controlno)",
                orphan_batches="count_if(entered IS NULL)",
                orphan_rows="sum(if(entered, 0, fact_rows))",
            )
        )
        .filter("borders = 2 AND try_add(below, 1) < above")
        .selectExpr(
            "below + 1 AS gap_start",
            "above - 1 AS gap_end",
            "try_subtract(above - 1, below) AS missing_numbers",
            "orphan_batches",
            "orphan_rows",
        )
    )


def check_stamped_numbers(
    staged: DataFrame,
    ledger: DataFrame,
    registry: DataFrame,
    feed: FeedConfig = DEFAULT_FEED,
    chunks: DataFrame | None = None,
) -> DataFrame:
    """Compare the control number stamped in each staged file with that file's ledger entry."""
    reader = ChunkedFileReader(staged, STAGED_COPY, feed, chunks)
    stamped = stamped_numbers(reader).filter("controlno IS NOT NULL")
    stamped = materialize(stamped.select("staged_name", "controlno"), "stamped-numbers")
    control_number_usage = (
        stamped.groupBy("controlno")
        .agg(*aliased_exprs(files_with_number="count(*)"))
        .join(
            ledger.selectExpr("controlno", "filename AS owner_filename"),
            "controlno",
            "left",
        )
    )
    files = stamped.select("*", *aliased_exprs(**parse_staged_name())).join(
        get_client_prefixes(registry), "client_prefix", "left"
    )
    files = left_join_lookup(files, ledger_entries(ledger), ["client_id", "file_name"])
    status = first_matching_label(
        agrees="controlno = entry_controlno",
        unknown_number="owner_filename IS NULL",
        no_entry="entry_controlno IS NULL",
        otherwise="conflict",
    )
    return left_join_lookup(files, control_number_usage, ["controlno"]).selectExpr(
        "staged_name",
        "controlno AS stamped_controlno",
        "entry_controlno",
        "owner_filename",
        "files_with_number",
        f"{status} AS status",
    )


def find_client_id_mismatches(
    facts: DataFrame, ledger: DataFrame, registry: DataFrame
) -> DataFrame:
    """Summarize fact rows whose client id differs from the ledger's, per batch and client id."""
    client_totals = facts.groupBy("controlno", "childid").agg(
        *aliased_exprs(foreign_rows="count(*)", charge_total=exact_sum("chargeamount"))
    )
    client_totals = materialize(client_totals, "client-shares")
    batches = (
        client_totals.groupBy("controlno")
        .agg(*aliased_exprs(batch_rows="sum(foreign_rows)"))
        .join(
            ledger.selectExpr("controlno", "clientid AS ledger_clientid"), "controlno"
        )
    )
    mismatches = left_join_lookup(client_totals, batches, ["controlno"]).filter(
        "ledger_clientid IS NOT NULL AND childid IS DISTINCT FROM ledger_clientid"
    )
    return flag_matching_keys(
        mismatches, get_client_ids(registry, "childid"), "is_registered"
    ).select(
        "controlno",
        "childid",
        "ledger_clientid",
        "is_registered",
        "foreign_rows",
        "batch_rows",
        "charge_total",
    )


def batch_reconciliation(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Detect missing, partial, duplicate and unrecorded loads from each batch's row count."""
    snapshot = Snapshot(spark, snapshot_dir)
    return reconcile_batches(snapshot.ledger, snapshot.facts)


def file_lineage(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Trace each client file through the pipeline, from the upload folder to the fact table."""
    snapshot = Snapshot(spark, snapshot_dir)
    return trace_files(
        snapshot.registry,
        snapshot.uploads,
        snapshot.archive,
        snapshot.staged,
        snapshot.ledger,
        snapshot.facts,
    )


def control_number_gaps(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report control numbers missing from the ledger and any fact rows loaded under them."""
    snapshot = Snapshot(spark, snapshot_dir)
    return find_number_gaps(snapshot.ledger, snapshot.facts)


def control_number_conflicts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Flag staged files with a conflicting or unknown control number before the load drops one."""
    snapshot = Snapshot(spark, snapshot_dir)
    chunks = read_stored_chunks(snapshot.chunks, STAGED_COPY)
    return check_stamped_numbers(
        snapshot.staged, snapshot.ledger, snapshot.registry, chunks=chunks
    )


def foreign_rows_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report fact rows with another client's id, which first-record validation does not catch."""
    snapshot = Snapshot(spark, snapshot_dir)
    return find_client_id_mismatches(snapshot.facts, snapshot.ledger, snapshot.registry)
