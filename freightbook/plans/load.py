"""Load each valid staged file into the fact table, atomically and once per control number.

Validation runs from cheapest to most expensive. File names are checked first, and files inspected
by an earlier run use the cached result, so a run reads only new files. The header and first record
give the control number, which identifies files that are already loaded. Only the remaining files
have their records parsed and their amounts cleaned. Those rows are materialized, validated and
appended, so the fact table receives exactly the rows that were validated.
"""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from freightbook.config import DEFAULT_FEED, FeedConfig
from freightbook.functions.amounts import ZERO_MONEY
from freightbook.functions.sql import first_matching_label, aliased_exprs
from freightbook.operators.csv_ranges import read_chunks_as_csv
from freightbook.operators.joins import (
    left_join_lookup,
    flag_matching_keys,
    semi_join,
    anti_join,
)
from freightbook.operators.ordering import with_row_number
from freightbook.operators.partitioning import process_by_file_size
from freightbook.operators.staged import (
    candidate_rows,
    facts_of_staged,
    deduplicate_by_control_number,
    inspect_staged,
    validate_staged_records,
    validate_staged_files,
    validate_staged_names,
)
from freightbook.plans.inspections import recall, save_inspections
from freightbook.schemas import FACTS_SCHEMA, INSPECTIONS_SCHEMA, STAGED_COPY
from freightbook.sources.conflicts import retry_on_conflict
from freightbook.sources.contents import ORIGIN, Choice, FileSource, select_files
from freightbook.sources.jdbc import REJECTIONS_SCHEMA, MicroBatch, JdbcTable
from freightbook.sources.probes import (
    lookup_ledger_entries,
    lookup_loaded_control_numbers,
)
from freightbook.sources.scratch import materialize, materialize_with_metrics
from freightbook.sources.stores import Stores
from freightbook.sources.table import Table, empty_table
from freightbook.sources.zones import open_zone


@dataclass(frozen=True)
class LoadPlan:
    """The files and rows a load may append, materialized so fact table writes do not change them.

    Attributes:
        refused: ``staged_name``, ``refusal`` and ``content_read`` of files that failed validation.
        acceptable: The valid files, with ``controlno``, ``recordcount`` and ``charge_total``.
        rows: Fact rows for at least the valid files, each with its file's ``staged_name``.
        has_work: Whether any file passed validation.
        facts_version: The fact table version the plan was built against.
    """

    refused: DataFrame
    acceptable: DataFrame
    rows: DataFrame
    has_work: bool
    facts_version: int

    @property
    def accepted(self) -> DataFrame:
        """The first valid file for each control number."""
        return deduplicate_by_control_number(self.acceptable)

    def rows_of(self, files: DataFrame) -> DataFrame:
        """Return the fact rows for a subset of the valid files."""
        return semi_join(self.rows, files.select("staged_name"))


def load(
    registry: DataFrame,
    stores: Stores,
    feed: FeedConfig = DEFAULT_FEED,
    commits: int = 1,
) -> DataFrame:
    """Load the staged zone and return the outcome for each staged file.

    Each outcome has ``status``, ``controlno``, ``rows_loaded``, ``charge_total``, ``content_read``
    (whether this run read the file) and ``error`` (set if the database rejected it). A rejected
    file does not block others, and a run with no new files reads no file and writes nothing.

    A long Parquet load can be split into several ``commits``; a database load is always split.
    Completed commits survive a restart. The load retries if another run modifies the fact table.
    """
    return retry_on_conflict(
        lambda: carry_out(plan_load(registry, stores, feed), stores, commits)
    )


def plan_load(
    registry: DataFrame, stores: Stores, feed: FeedConfig = DEFAULT_FEED
) -> LoadPlan:
    """Build a load plan for the whole staged zone. Only the inspections store is modified."""
    zone = open_zone(stores, STAGED_COPY, feed)
    return plan_load_from_source(zone, registry, stores, feed, stores.inspections)


def plan_load_from_source(
    source: FileSource,
    registry: DataFrame,
    stores: Stores,
    feed: FeedConfig = DEFAULT_FEED,
    inspections: Table | None = None,
) -> LoadPlan:
    """Build a load plan for the staged files in ``source``.

    When planning a whole zone, pass ``inspections`` to reuse and update the cached results.
    """
    spark = registry.sparkSession
    facts_version = stores.facts.version()
    listing = source.listing.select("staged_name", ORIGIN)
    ledger_matches = lookup_ledger_entries(
        stores.ledger, listing.selectExpr("staged_name AS filename")
    )
    name_checked = validate_staged_names(
        listing, ledger_matches.select("filename").distinct(), feed
    )
    cached = (
        empty_table(spark, INSPECTIONS_SCHEMA)
        if inspections is None
        else inspections.read()
    )
    uninspected = select_files(
        recall(name_checked, cached, feed), "refusal IS NULL AND NOT remembered", "zone"
    )

    inspected = _filter_accepted(uninspected.listed).filter("remembered")
    if uninspected:
        new_files = uninspected.select("staged_name", "version", "remembered")
        inspect = partial(inspect_staged, feed=feed)
        new_inspections = source.examine(
            new_files, source.chunks(new_files), inspect, "routing_status"
        )
        inspected = inspected.unionByName(
            materialize(new_inspections, "inspected-files")
        )
    loaded_numbers = lookup_loaded_control_numbers(
        stores, inspected.filter("routing_status IS NULL").select("controlno")
    )
    max_records_expr = "max(if(refusal IS NULL, recordcount, 0))"
    header_checked = validate_staged_files(inspected, registry, loaded_numbers)
    candidates = select_files(
        header_checked, "refusal IS NULL", "judged-files", most_records=max_records_expr
    )
    validated, rows, counts = _validate_records(source, candidates)

    record_rejects = validated.filter(
        "refusal IS NOT NULL" if counts["refused"] else "false"
    )
    if inspections is not None and (uninspected or counts["refused"]):
        save_inspections(inspections, inspected, record_rejects)
    stages = (
        (uninspected.listed, "false"),
        (candidates.listed, "NOT remembered"),
        (record_rejects, "true"),
    )
    name_rejects, header_rejects, record_rejects = (
        files.select(
            "staged_name", "refusal", *aliased_exprs(content_read=was_read)
        ).dropna()
        for files, was_read in stages
    )
    rejected = name_rejects.union(header_rejects).union(record_rejects)
    return LoadPlan(
        rejected, _filter_accepted(validated), rows, counts["passed"] > 0, facts_version
    )


def carry_out(plan: LoadPlan, stores: Stores, commits: int = 1) -> DataFrame:
    """Append a plan's files and return the outcomes. Raise ``WriteConflict`` if it is stale."""
    if isinstance(stores.facts, JdbcTable):
        return _build_outcomes(plan, commit_to_database(plan, stores.facts))
    for version, files in enumerate(
        split_into_commits(plan, commits), plan.facts_version
    ):
        stores.facts.append(plan.rows_of(files), on_version=version)
    return _build_outcomes(plan, empty_table(plan.rows.sparkSession, REJECTIONS_SCHEMA))


def split_into_commits(plan: LoadPlan, commits: int) -> list[DataFrame]:
    """Split the accepted files into at most ``commits`` non-empty groups.

    Deferred files (``waits``) all go into the last group, so restarting after any group gives the
    same result as an uninterrupted run.
    """
    if not plan.has_work:
        return []
    if commits <= 1:
        return [plan.accepted]
    ordered_files = _with_commit_order(plan, plan.accepted)
    commit_no_expr = (
        f"if(waits, {commits - 1}, file_no * {commits} DIV {ordered_files.count()})"
    )
    grouped = ordered_files.select("*", *aliased_exprs(commit_no=commit_no_expr))
    commit_numbers = sorted(
        row.commit_no for row in grouped.select("commit_no").distinct().collect()
    )
    return [grouped.filter(f"commit_no = {commit_no}") for commit_no in commit_numbers]


def commit_to_database(
    plan: LoadPlan, facts: JdbcTable, micro_batch: MicroBatch | None = None
) -> DataFrame:
    """Commit the plan's files to the database and return the rejections.

    If the database rejects a file, the next file with the same control number is tried.
    """
    errors = empty_table(facts.spark, REJECTIONS_SCHEMA)
    pending = plan.acceptable
    version = plan.facts_version
    while not pending.isEmpty():
        attempted = _with_commit_order(plan, deduplicate_by_control_number(pending))
        rejected, version = facts.append_files(
            attempted, plan.rows, version, micro_batch
        )
        if rejected.isEmpty():
            break
        errors = materialize(errors.union(rejected), "database-refusals")
        retry_numbers = semi_join(attempted, rejected.select("staged_name")).select(
            "controlno"
        )
        pending = anti_join(
            semi_join(pending, retry_numbers), rejected.select("staged_name")
        )
        pending = materialize(pending, "untried-files")
    return errors


def _validate_records(
    source: FileSource, candidates: Choice
) -> tuple[DataFrame, DataFrame, dict]:
    """Return the files with their record-level ``refusal``, their fact rows, and the ``passed`` and
    ``refused`` counts. Nothing is materialized if there are no candidate files.
    """
    files = candidates.rows.drop("refusal")
    if not candidates:
        rows = empty_table(files.sparkSession, f"staged_name string, {FACTS_SCHEMA}")
        return (
            validate_staged_records(files.limit(0), rows),
            rows,
            {"passed": 0, "refused": 0},
        )

    def build_candidate_rows(file_subset: DataFrame, repartition: bool) -> DataFrame:
        return candidate_rows(
            source.cells(replace(candidates, rows=file_subset)), repartition
        )

    rows = process_by_file_size(
        files, build_candidate_rows, candidates.measures["most_records"]
    )
    if (chunks := source.chunks(candidates)) is not None:
        rows = rows.unionByName(
            facts_of_staged(read_chunks_as_csv(chunks, "staged_name"))
        )
    rows = materialize(rows, "candidate-rows")
    metrics = {"passed": "count_if(refusal IS NULL)", "refused": "count(refusal)"}
    validated, counts = materialize_with_metrics(
        validate_staged_records(files, rows), "checked-files", **metrics
    )
    return validated, rows, counts


def _with_commit_order(plan: LoadPlan, files: DataFrame) -> DataFrame:
    """Add a zero-based ``file_no`` and a ``waits`` flag for files that must be committed last.

    A file is deferred if one of its records has the control number of another file in ``files``.
    Committing it first would make that other file appear already loaded.
    """
    owners = files.selectExpr("controlno", "staged_name AS owner")
    control_numbers = plan.rows.select("staged_name", "controlno").distinct()
    deferred = left_join_lookup(control_numbers, owners, ["controlno"]).filter(
        "owner != staged_name"
    )
    flagged = flag_matching_keys(
        files, deferred.select("staged_name").distinct(), "waits"
    )
    return with_row_number(flagged, ["waits", "controlno"], "file_no", first=0)


def _build_outcomes(plan: LoadPlan, errors: DataFrame) -> DataFrame:
    candidates = left_join_lookup(plan.acceptable, errors, ["staged_name"])
    loaded = deduplicate_by_control_number(candidates.filter("error IS NULL")).select(
        "staged_name"
    )
    status = first_matching_label(
        loaded="loaded",
        refused_by_database="error IS NOT NULL",
        otherwise="duplicate_in_run",
    )
    passed = flag_matching_keys(candidates, loaded, "loaded").select(
        "staged_name",
        *aliased_exprs(
            status=status,
            controlno="if(loaded OR error IS NOT NULL, controlno, NULL)",
            rows_loaded="if(loaded, recordcount, 0)",
            charge_total=f"if(loaded, charge_total, {ZERO_MONEY})",
            content_read="true",
        ),
        "error",
    )
    failed = plan.refused.select(
        "staged_name",
        "content_read",
        *aliased_exprs(status="refusal", rows_loaded="0L", charge_total=ZERO_MONEY),
    )
    return passed.unionByName(failed, allowMissingColumns=True)


def _filter_accepted(files: DataFrame) -> DataFrame:
    return files.filter("refusal IS NULL").drop("refusal")
