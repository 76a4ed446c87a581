"""Ingest new uploads: assign control numbers, append ledger entries, then stage and archive files.

A run first builds a complete plan, then writes the ledger, the staged zone and the archive, in that
order. The archive acts as the completion marker, so a run interrupted at any point is completed by
the next one, which finds the ledger entry and reuses its control number.

Concurrent runs use optimistic concurrency control: the ledger append succeeds only if no other run
has written to it since planning. On conflict the plan is rebuilt from metadata, without rereading
any file.
"""

from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from freightbook.config import DEFAULT_FEED, FeedConfig
from freightbook.functions.names import staged_name
from freightbook.functions.sql import timestamp_literal, aliased_exprs
from freightbook.operators.csv_files import parse_files, stamp_files
from freightbook.operators.csv_ranges import read_chunks_as_csv
from freightbook.operators.ledger import ledger_entries
from freightbook.operators.uploads import (
    assign_control_numbers,
    find_duplicate_uploads,
    inspect_uploads,
    validate_uploads,
    build_ledger_entries,
    validate_upload_names,
)
from freightbook.schemas import ORIGINAL, STAGED_COPY, UPLOAD
from freightbook.sources.chunks import copy_chunks_to_scratch, with_extent_content
from freightbook.sources.conflicts import retry_on_conflict
from freightbook.sources.contents import ORIGIN, FileSource, select_files, join_content
from freightbook.sources.folders import check_locations, read_client_locations
from freightbook.sources.jdbc import JdbcTable
from freightbook.sources.probes import lookup_ledger_entries, highest_number
from freightbook.sources.scratch import materialize, materialize_with_metrics
from freightbook.sources.stores import Store, Stores
from freightbook.sources.table import empty_table
from freightbook.sources.zones import write_objects

OUTCOME_SCHEMA = (
    "file_path string, status string, controlno bigint, recordcount bigint, reused boolean, "
    "filehash string, duplicate_of string"
)

_NAME_COLUMNS = ("file_path", "client_name", "file_name")
_COUNT_METRICS = {
    "valid": "count_if(status = 'ingested')",
    "unentered": "count_if(status = 'ingested' AND entry_controlno IS NULL)",
}


@dataclass(frozen=True)
class UploadSnapshot:
    """Pending uploads, read once per run and materialized in scratch storage.

    Preserves the exact bytes that were hashed, even if a client overwrites its file during the run.

    Attributes:
        files: File names and inspection results, plus ``content`` for valid files stored inline.
        chunks: Chunk rows for large files, or None if there are no large files.
    """

    files: DataFrame
    chunks: DataFrame | None
    registry: DataFrame
    feed: FeedConfig


@dataclass(frozen=True)
class IngestPlan:
    """The planned writes for a run, materialized so later store changes do not affect them.

    Attributes:
        versions: The ``ledger`` and ``archive`` versions the plan is based on.
        passed_over: Uploads skipped because of their ``name_status``.
        judged: The remaining uploads, with their validation ``status``.
        copies: Uploads rejected as duplicates.
        accepted: The names, control number, record count and hash of each file to ingest.
        originals: ``file_path``, ``raw_name`` and ``content`` of the accepted files.
        n_accepted: Number of accepted files.
        n_new: Number of accepted files with no ledger entry yet.
    """

    intake: UploadSnapshot
    versions: dict[str, int]
    passed_over: DataFrame
    judged: DataFrame
    copies: DataFrame
    accepted: DataFrame
    originals: DataFrame
    n_accepted: int
    n_new: int

    @property
    def outcomes(self) -> DataFrame:
        """One row per upload, with the columns of ``OUTCOME_SCHEMA``."""
        inspected = (
            self.judged.join(self.copies, "file_path", "left")
            .join(
                self.accepted.select("file_path", "controlno", "reused"),
                "file_path",
                "left",
            )
            .selectExpr(
                "file_path",
                "if(duplicate_of IS NULL, status, 'duplicate_content') AS status",
                "controlno",
                "if(controlno IS NULL, NULL, recordcount) AS recordcount",
                "coalesce(reused, false) AS reused",
                "filehash",
                "duplicate_of",
            )
        )
        skipped = self.passed_over.select(
            "file_path", *aliased_exprs(status="name_status", reused="false")
        )
        return inspected.unionByName(skipped, allowMissingColumns=True)


def ingest(
    uploads: DataFrame,
    registry: DataFrame,
    stores: Stores,
    run_time: datetime,
    feed: FeedConfig = DEFAULT_FEED,
) -> DataFrame:
    """Ingest every new upload once and return the outcome of each upload.

    ``uploads`` comes from a table or from ``read_upload_folders``; files on disk can be any size.
    An invalid file is reported without consuming a control number or blocking other files. A run
    with no new uploads writes nothing.
    """
    return carry_out(
        plan_ingest(uploads, registry, stores, feed), stores, run_time
    ).outcomes


def ingest_locations(
    clients: DataFrame,
    stores: Stores,
    run_time: datetime,
    feed: FeedConfig = DEFAULT_FEED,
) -> tuple[DataFrame, DataFrame]:
    """Ingest from each registered client's upload ``location`` in a single run.

    Returns the per-file outcomes and a per-client report: whether the folder was found, file counts
    by outcome, and the first and last newly assigned control numbers.
    """
    uploads = read_client_locations(clients)
    outcomes = ingest(uploads, clients.drop("location"), stores, run_time, feed)
    is_skipped = "status IN ('skipped_prefix', 'already_archived')"
    new_controlno = "if(reused, NULL, controlno)"
    files = outcomes.selectExpr(
        "*", "substring_index(file_path, '/', 1) AS client_name"
    )
    report = (
        materialize(check_locations(clients), "client-locations")
        .join(files, "client_name", "left")
        .groupBy("client_id", "location_found")
        .agg(
            *aliased_exprs(
                files_found="count(status)",
                files_skipped=f"count_if({is_skipped})",
                files_ingested="count_if(status = 'ingested')",
                files_rejected=f"count_if(status != 'ingested' AND NOT {is_skipped})",
                records="coalesce(sum(recordcount), 0)",
                first_controlno=f"min({new_controlno})",
                last_controlno=f"max({new_controlno})",
            )
        )
    )
    return outcomes, report


def plan_ingest(
    uploads: DataFrame,
    registry: DataFrame,
    stores: Stores,
    feed: FeedConfig = DEFAULT_FEED,
) -> IngestPlan:
    """Plan the ingest without writing to any store. Only pending files are hashed and parsed."""
    return plan_ingest_from_source(
        FileSource(uploads, UPLOAD, feed), registry, stores, feed
    )


def plan_ingest_from_source(
    source: FileSource,
    registry: DataFrame,
    stores: Stores,
    feed: FeedConfig = DEFAULT_FEED,
) -> IngestPlan:
    """Plan the ingest for any file source, such as a streaming micro-batch."""
    versions = _get_store_versions(stores)
    name_checked = _validate_names(
        source.listing.select(*_NAME_COLUMNS, ORIGIN), registry, stores, feed
    )
    pending = select_files(name_checked, "name_status IS NULL", "screened-uploads")
    if (chunks := source.chunks(pending)) is not None:
        chunks = copy_chunks_to_scratch(chunks)
    inspect = partial(inspect_uploads, feed=feed)
    inspected = source.examine(pending, chunks, inspect, "content_status")
    content_if_valid = "if(content_status IS NULL, content, NULL) AS content"
    validated = validate_uploads(inspected).selectExpr(
        f"* EXCEPT (content, {ORIGIN})", content_if_valid
    )
    validated, counts = materialize_with_metrics(
        validated, "judged-uploads", **_COUNT_METRICS
    )
    snapshot = UploadSnapshot(validated, chunks, registry, feed)
    return _finalize_plan(
        snapshot,
        versions,
        _get_skipped_files(pending.listed),
        validated,
        counts,
        stores.ledger,
    )


def replan_ingest(plan: IngestPlan, stores: Stores) -> IngestPlan:
    """Rebuild the plan from the same upload snapshot against the current state of the stores."""
    snapshot = plan.intake
    versions = _get_store_versions(stores)
    inspected = plan.judged.select(
        *_NAME_COLUMNS, "recordcount", "filehash", "content_status"
    )
    name_checked = materialize(
        _validate_names(inspected, snapshot.registry, stores, snapshot.feed), "screened"
    )
    validated = validate_uploads(name_checked.filter("name_status IS NULL"))
    validated, counts = materialize_with_metrics(
        validated, "judged-uploads", **_COUNT_METRICS
    )
    skipped = plan.passed_over.union(_get_skipped_files(name_checked))
    return _finalize_plan(snapshot, versions, skipped, validated, counts, stores.ledger)


def carry_out(plan: IngestPlan, stores: Stores, run_time: datetime) -> IngestPlan:
    """Execute the plan's three writes in restart-safe order and return the executed plan."""
    plan = write_ledger_entries(plan, stores, run_time)
    write_staged_copies(plan, stores, run_time)
    archive_originals(plan, stores, run_time)
    return plan


def write_ledger_entries(
    plan: IngestPlan, stores: Stores, run_time: datetime
) -> IngestPlan:
    """Append a ledger entry for each accepted file that has none and return the updated plan.

    Control numbers may change if a concurrent run committed first or the ledger generates them.
    """

    def try_append() -> IngestPlan:
        is_current = stores.ledger.version() == plan.versions["ledger"]
        return _append_to_ledger(
            plan if is_current else replan_ingest(plan, stores), stores.ledger, run_time
        )

    return retry_on_conflict(try_append) if plan.n_accepted else plan


def write_staged_copies(plan: IngestPlan, stores: Stores, run_time: datetime) -> None:
    """Stage each accepted file as UTF-8 CSV with control columns, unless its staged name exists."""
    if not plan.n_accepted:
        return
    now = timestamp_literal(run_time)
    feed = plan.intake.feed
    files_to_stage = plan.accepted.select(
        "file_path",
        "controlno",
        "client_id",
        *aliased_exprs(staged_name=staged_name(now)),
    )

    def add_control_columns(files: DataFrame, with_header: str = "true") -> DataFrame:
        parsed = parse_files(files, feed.upload_encoding)
        copies = stamp_files(parsed, feed.carrier, with_header)
        return copies.drop("content").withColumnRenamed("stamped", "content")

    copies = add_control_columns(
        join_content(files_to_stage, plan.n_accepted, plan.intake.files, "file_path")
    )
    if (chunks := _get_file_chunks(files_to_stage, plan)) is not None:
        chunks = add_control_columns(
            read_chunks_as_csv(chunks, "file_path"), with_header="chunk_no = 0"
        )
        chunks = chunks.withColumnRenamed("staged_name", "name")
    names = files_to_stage.select("staged_name")
    write_objects(
        stores, STAGED_COPY, names, copies.select("staged_name", "content"), chunks, now
    )


def archive_originals(plan: IngestPlan, stores: Stores, run_time: datetime) -> None:
    """Archive each accepted file's raw bytes, unless another run has done so since planning."""
    if not plan.n_accepted:
        return
    if (
        chunks := _get_file_chunks(plan.accepted.select("file_path", "raw_name"), plan)
    ) is not None:
        chunks = with_extent_content(
            chunks.selectExpr("raw_name AS name", "chunk_no", "extent")
        )
    names = plan.accepted.select("raw_name")
    objects = plan.originals.drop("file_path")
    now = timestamp_literal(run_time)
    archive_version = plan.versions["archive"]
    write_objects(stores, ORIGINAL, names, objects, chunks, now, archive_version)


def _get_store_versions(stores: Stores) -> dict[str, int]:
    """Return the store versions. Call before reading, so intervening writes count as conflicts."""
    return {"ledger": stores.ledger.version(), "archive": stores.archive.version()}


def _validate_names(
    listing: DataFrame, registry: DataFrame, stores: Stores, feed: FeedConfig
) -> DataFrame:
    if isinstance(stores.ledger, JdbcTable):
        entries = stores.ledger.rows_with(listing.selectExpr("file_name AS filename"))
    else:
        entries = stores.ledger.read()
    return validate_upload_names(
        listing, registry, stores.archive.read(), entries, feed
    )


def _get_skipped_files(name_checked: DataFrame) -> DataFrame:
    return name_checked.filter("name_status IS NOT NULL").select(
        "file_path", "name_status"
    )


def _finalize_plan(
    snapshot: UploadSnapshot,
    versions: dict[str, int],
    skipped: DataFrame,
    validated: DataFrame,
    counts: dict[str, int],
    ledger: Store,
) -> IngestPlan:
    """Deduplicate valid files by content if the feed enables it, then assign control numbers."""
    feed = snapshot.feed
    valid = validated.filter("status = 'ingested'")
    duplicates = empty_table(
        valid.sparkSession, "file_path string, duplicate_of string"
    )
    n_duplicates = 0
    if feed.refuse_duplicate_content:
        existing_entries = lookup_ledger_entries(ledger, valid.select("filehash"))
        duplicates, metrics = materialize_with_metrics(
            find_duplicate_uploads(valid, existing_entries), "copies", files="count(*)"
        )
        n_duplicates = metrics["files"]
    deduplicated = valid.join(duplicates, "file_path", "left_anti")
    n_accepted = counts["valid"] - n_duplicates
    n_new = counts["unentered"] - n_duplicates

    next_controlno = None
    if n_new and not _generates_control_numbers(ledger):
        max_controlno = highest_number(ledger)
        next_controlno = (
            feed.first_control_number if max_controlno is None else max_controlno + 1
        )
    accepted = assign_control_numbers(deduplicated.drop("content"), next_controlno)
    if "content" not in deduplicated.columns:
        deduplicated = join_content(
            deduplicated, n_accepted, snapshot.files, "file_path"
        )
    originals = deduplicated.select("file_path", "raw_name", "content")
    return IngestPlan(
        snapshot,
        versions,
        skipped,
        validated,
        duplicates,
        accepted,
        originals,
        n_accepted,
        n_new,
    )


def _append_to_ledger(
    plan: IngestPlan, ledger: Store, run_time: datetime
) -> IngestPlan:
    if not plan.n_new:
        return plan
    entries = build_ledger_entries(
        plan.accepted, timestamp_literal(run_time), plan.intake.feed
    )
    if not _generates_control_numbers(ledger):
        ledger.append(entries, on_version=plan.versions["ledger"])
        return plan
    ledger.append(entries.drop("controlno"), on_version=plan.versions["ledger"])
    stored_entries = lookup_ledger_entries(
        ledger, plan.accepted.selectExpr("file_name AS filename")
    )
    join_keys = ["client_id", "file_name"]
    control_numbers = ledger_entries(stored_entries).selectExpr(
        *join_keys, "entry_controlno AS controlno"
    )
    numbered = plan.accepted.drop("controlno").join(control_numbers, join_keys)
    return replace(plan, accepted=materialize(numbered, "numbered"))


def _generates_control_numbers(ledger: Store) -> bool:
    return isinstance(ledger, JdbcTable) and ledger.generates_numbers()


def _get_file_chunks(files: DataFrame, plan: IngestPlan) -> DataFrame | None:
    """Join the given accepted files to their chunk rows, or return None if none are large."""
    if plan.intake.chunks is None:
        return None
    chunks = plan.intake.chunks.join(
        files.withColumnRenamed("file_path", "name"), "name"
    )
    chunks, metrics = materialize_with_metrics(chunks, "chunks", rows="count(*)")
    return chunks if metrics["rows"] else None
