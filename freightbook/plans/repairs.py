"""Repair and maintenance jobs for the stores: reload, replay, purge and prune.

Each job materializes its plan first, updates a table in a single commit, and is idempotent.
Only the data files that contain an affected batch are rewritten.
"""

from pyspark.sql import DataFrame, SparkSession

from freightbook.config import DEFAULT_FEED, FeedConfig
from freightbook.functions.names import raw_name
from freightbook.functions.sql import first_matching_label, aliased_exprs
from freightbook.operators.checked_originals import CheckedOriginals
from freightbook.operators.facts import compute_batch_totals, with_batch_totals
from freightbook.operators.joins import left_join_lookup, semi_join
from freightbook.operators.ledger import ledger_entries
from freightbook.operators.staged import stamped_numbers
from freightbook.schemas import ORIGINAL, STAGED_COPY, UPLOAD
from freightbook.sources.contents import FileSource
from freightbook.sources.pieces import ChunkedFileReader
from freightbook.sources.scratch import materialize
from freightbook.sources.snapshot import Snapshot
from freightbook.sources.stores import Stores, get_loaded_control_numbers
from freightbook.sources.table import Table
from freightbook.sources.zones import open_zone, read_stored_chunks


def reload_corrections(
    uploads: DataFrame,
    registry: DataFrame,
    ledger: Table,
    facts: Table,
    feed: FeedConfig = DEFAULT_FEED,
) -> DataFrame:
    """Replace the batch of each upload whose content hash no longer matches its ledger entry.

    Ingest skips these files because their names are already in the ledger. The status is
    ``replaced`` for a valid file and ``rejected`` otherwise. The ledger hash is updated last, so
    the next run redoes an interrupted reload. Returns ``file_path``, ``controlno`` and ``status``.
    """
    source = FileSource(uploads, UPLOAD, feed)
    changed = (
        uploads.select("file_path", "client_name", "file_name")
        .join(source.hashes(), "file_path")
        .join(registry, "client_name")
        .join(ledger_entries(ledger.read()), ["client_id", "file_name"])
        .filter("entry_hash != filehash")
        .selectExpr("file_path", "client_id", "entry_controlno AS controlno")
    )
    validated = CheckedOriginals.of(changed, source, feed)

    valid_files = validated.files.filter("sound")
    if not valid_files.isEmpty():
        control_numbers = valid_files.select("controlno")
        file_metadata = valid_files.select("controlno", "recordcount", "filehash")
        updated_entries = (
            ledger.read()
            .drop("recordcount", "filehash")
            .join(file_metadata, "controlno")
        )
        facts.replace(control_numbers, validated.facts(valid_files))
        ledger.replace(control_numbers, updated_entries)
    return validated.files.selectExpr(
        "file_path", "controlno", "if(sound, 'replaced', 'rejected') AS status"
    )


def replay_from_archive(
    registry: DataFrame, stores: Stores, feed: FeedConfig = DEFAULT_FEED
) -> DataFrame:
    """Load the archived originals of ledger entries that are missing from the fact table.

    Returns ``controlno`` and ``status`` for each such entry that belongs to a registered client.
    """
    facts_version = stores.facts.version()
    ledger = stores.ledger.read()
    unloaded = (
        ledger.selectExpr("controlno", "clientid AS client_id", "filename AS file_name")
        .join(registry, "client_id")
        .join(get_loaded_control_numbers(stores), "controlno", "left_anti")
    )
    unloaded = left_join_lookup(
        unloaded, ledger_entries(ledger), ["client_id", "file_name"]
    ).select(
        "controlno",
        "client_id",
        "entry_hash",
        *aliased_exprs(raw_name=raw_name(), repeated="controlno != entry_controlno"),
    )
    unloaded = materialize(unloaded, "unloaded")

    archive = open_zone(stores, ORIGINAL, feed)
    originals = CheckedOriginals.of(unloaded.filter("NOT repeated"), archive, feed)
    status = first_matching_label(
        hash_mismatch="entry_hash != filehash",
        rejected="NOT sound",
        otherwise="replayed",
    )
    validated = originals.files.select("*", *aliased_exprs(status=status))

    replayed = validated.filter("status = 'replayed'")
    if not replayed.isEmpty():
        stores.facts.append(originals.facts(replayed), on_version=facts_version)
    return unloaded.join(
        validated.select("controlno", "status"), "controlno", "left"
    ).selectExpr(
        "controlno",
        "coalesce(status, if(repeated, 'repeated_entry', 'not_archived')) AS status",
    )


def purge_copies(ledger: DataFrame, facts: Table, purged: Table) -> DataFrame:
    """Deduplicate loaded batches by client and file hash, keeping the lowest control number.

    Duplicates are recorded in ``purged`` first, so a later load or replay cannot restore them.
    Returns each removed batch with its totals, and the kept batch's control number and row count.
    """
    keys = ["clientid", "filehash"]
    loaded = ledger.filter("filehash IS NOT NULL").join(
        compute_batch_totals(facts.read()), "controlno"
    )
    loaded = materialize(loaded, "loaded-batches")
    originals = (
        loaded.groupBy(*keys)
        .agg(
            *aliased_exprs(
                batches="count(*)",
                kept_controlno="min(controlno)",
                kept_rows="min_by(fact_rows, controlno)",
            )
        )
        .filter("batches > 1")
    )
    duplicates = left_join_lookup(loaded, originals, keys).filter(
        "controlno != kept_controlno"
    )
    duplicates = materialize(duplicates, "purged-batches")
    if not duplicates.isEmpty():
        purged.append(duplicates)
        facts.replace(duplicates.select("controlno"))
    return duplicates.selectExpr(
        "controlno",
        "clientid",
        "filename",
        "kept_controlno",
        "fact_rows AS rows_removed",
        "charge_total AS charge_removed",
        "kept_rows",
    )


def prune_loaded(
    staged: Table, ledger: DataFrame, facts: DataFrame, chunks: DataFrame | None = None
) -> DataFrame:
    """Delete staged files that are verified as fully loaded under their own control number.

    Returns ``staged_name``, ``controlno``, ``removed`` and ``size_bytes`` for every staged file.
    ``chunks`` holds the stored chunks of the zone's large files.
    """
    loaded = ledger.join(compute_batch_totals(facts), "controlno").select(
        "controlno", "filename", "fact_rows"
    )
    is_fully_loaded = (
        "endswith(staged_name, concat('_', filename)) AND fact_rows = recordcount"
    )
    staged_files = stamped_numbers(
        ChunkedFileReader(staged.read(), STAGED_COPY, stored_chunks=chunks)
    )
    prune_plan = left_join_lookup(staged_files, loaded, ["controlno"]).selectExpr(
        "staged_name",
        "controlno",
        f"coalesce({is_fully_loaded}, false) AS removed",
        "size_bytes",
    )
    prune_plan = materialize(prune_plan, "prune-verdicts")
    files_to_remove = prune_plan.filter("removed").select("staged_name")
    if not files_to_remove.isEmpty():
        staged.replace(files_to_remove)
    return prune_plan


def reload_corrected_files(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Reload corrected uploads and return each batch's totals before and after the reload."""
    snapshot = Snapshot(spark, snapshot_dir)
    stores = snapshot.stores("ledger", "facts")
    files = reload_corrections(
        snapshot.uploads, snapshot.registry, stores.ledger, stores.facts
    )
    control_numbers = files.select("controlno")
    before = semi_join(snapshot.facts, control_numbers)
    after = semi_join(stores.facts.read(), control_numbers)
    files = with_batch_totals(files, before, "rows_before", "charge_before")
    files = with_batch_totals(files, after, "rows_after", "charge_after")
    return files.join(stores.ledger.read(), "controlno").select(
        "file_path",
        "controlno",
        "status",
        "rows_before",
        "rows_after",
        "charge_before",
        "charge_after",
        "filehash",
    )


def replay_unloaded_batches(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Recover unloaded batches from the archive and return the totals appended for each."""
    snapshot = Snapshot(spark, snapshot_dir)
    stores = snapshot.stores("ledger", "archive", "facts")
    entries = replay_from_archive(snapshot.registry, stores)
    return with_batch_totals(entries, stores.facts.written_since(0), rows="rows_loaded")


def purge_duplicate_batches(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Roll back duplicate batches that a client resent under a different file name."""
    snapshot = Snapshot(spark, snapshot_dir)
    stores = snapshot.stores("facts")
    return purge_copies(snapshot.ledger, stores.facts, stores.purged)


def prune_staged_zone(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Delete fully loaded files from the staged zone so that later loads stop reading them."""
    snapshot = Snapshot(spark, snapshot_dir)
    chunks = read_stored_chunks(snapshot.chunks, STAGED_COPY)
    return prune_loaded(
        snapshot.stores("staged").staged, snapshot.ledger, snapshot.facts, chunks
    )
