"""Retrieve the raw records and archived source files for disputed shipments."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from freightbook.config import DEFAULT_FEED, FeedConfig
from freightbook.functions.names import raw_name
from freightbook.functions.sql import first_matching_label, aliased_exprs
from freightbook.operators.csv_files import parse_files, read_records
from freightbook.operators.joins import left_join_lookup, semi_join
from freightbook.operators.originals import describe_originals, records_of_chunks
from freightbook.reports.billing import find_discount_mismatches
from freightbook.schemas import INVOICE_COLUMNS, ORIGINAL
from freightbook.sources.chunks import assemble_files
from freightbook.sources.contents import ORIGIN
from freightbook.sources.folders import FolderZone
from freightbook.sources.probes import lookup_ledger_entries
from freightbook.sources.scratch import materialize, new_scratch_path
from freightbook.sources.snapshot import Snapshot
from freightbook.sources.stores import Stores
from freightbook.sources.zones import open_zone

_REQUEST_KEYS = ("controlno", "trackingnumber")


def fetch_evidence(
    requests: DataFrame,
    registry: DataFrame,
    stores: Stores,
    location: str,
    feed: FeedConfig = DEFAULT_FEED,
) -> DataFrame:
    """Answer each distinct ``controlno`` and ``trackingnumber`` from the batch's archived original.

    A request is ``found`` if that original has the ledger's hash and holds the shipment. It then
    gets one row per record of the shipment, uncleaned, and the original is copied to ``location``,
    once and unchanged. Any other request gets one row, whose ``status`` is the first that applies:
    ``no_entry``, ``not_archived``, ``hash_mismatch``, ``rejected`` (the columns cannot be told
    apart), ``not_found``. Only the wanted originals are fetched, and no store changes.
    """
    requests = materialize(
        requests.select(*_REQUEST_KEYS).dropna().distinct(), "requests"
    )
    entries = (
        lookup_ledger_entries(stores.ledger, requests.select("controlno"))
        .selectExpr(
            "controlno", "clientid AS client_id", "filename AS file_name", "filehash"
        )
        .join(registry, "client_id", "left")
        .select(
            "controlno",
            *aliased_exprs(entry_hash="filehash", raw_name=raw_name(), entered="true"),
        )
    )
    entries = materialize(entries, "disputed-entries")

    archive = open_zone(stores, ORIGINAL, feed)
    requested_files = archive.named_by(entries.select("raw_name").distinct())
    chunks = archive.chunks(requested_files)
    originals = archive.examine(
        requested_files, chunks, partial(describe_originals, feed=feed), "defect"
    )
    originals = materialize(
        originals.filter("filehash IS NOT NULL"), "fetched-originals"
    )

    failure_reason = first_matching_label(
        no_entry="entered IS NULL",
        not_archived="filehash IS NULL",
        hash_mismatch="entry_hash != filehash",
        rejected="defect IS NOT NULL OR repeats_name",
    )
    batches = entries.join(originals.drop("content"), "raw_name", "left")
    validated = left_join_lookup(requests, batches, ["controlno"]).select(
        "*", *aliased_exprs(obstacle=failure_reason)
    )
    records = semi_join(
        _read_archived_records(originals, chunks, feed),
        requests.select("trackingnumber"),
    )
    records = materialize(
        records.withColumnRenamed("raw_name", "searched"), "disputed-records"
    )
    evidence = (
        validated.select(
            "*", *aliased_exprs(searched="if(obstacle IS NULL, raw_name, NULL)")
        )
        .join(records, ["searched", "trackingnumber"], "left")
        .select(
            *_REQUEST_KEYS,
            *aliased_exprs(
                status="coalesce(obstacle, if(record_no IS NULL, 'not_found', 'found'))",
                raw_name="if(filehash IS NULL, NULL, raw_name)",
                actual_hash="filehash",
            ),
            *records.drop("searched", "trackingnumber").columns,
        )
    )
    evidence = materialize(evidence, "evidence")

    matched_files = evidence.filter("status = 'found'").select("raw_name").distinct()
    output_zone = FolderZone.archive(requests.sparkSession, location)
    output_zone.append(
        semi_join(originals.filter(f"NOT {ORIGIN}.is_large"), matched_files)
    )
    if chunks is not None:
        assemble_files(semi_join(chunks, matched_files.toDF("name")), output_zone)
    return evidence


def _read_archived_records(
    originals: DataFrame, chunks: DataFrame | None, feed: FeedConfig
) -> DataFrame:
    parsed = parse_files(originals.select("raw_name", "content"), feed.upload_encoding)
    records = read_records(parsed, ["raw_name"], INVOICE_COLUMNS)
    if chunks is None:
        return records
    return records.unionByName(records_of_chunks(chunks, "raw_name", feed))


def fetch_dispute_evidence(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the client's raw records for every shipment with a discount mismatch."""
    snapshot = Snapshot(spark, snapshot_dir)
    stores = snapshot.stores("ledger", "archive")
    location = new_scratch_path(spark, "evidence")
    return fetch_evidence(
        find_discount_mismatches(snapshot.facts), snapshot.registry, stores, location
    )
