"""Value-level reconciliation of loaded batches against the clients' original files."""

from pyspark.sql import DataFrame, SparkSession

from freightbook.config import DEFAULT_FEED, FeedConfig
from freightbook.functions.amounts import sum_totals, exact_sum
from freightbook.functions.names import raw_name
from freightbook.functions.sql import first_matching_label, aliased_exprs
from freightbook.functions.text import fingerprint
from freightbook.operators.checked_originals import CheckedOriginals
from freightbook.operators.joins import semi_join
from freightbook.schemas import AMOUNT_COLUMNS, ORIGINAL, TEXT_COLUMNS
from freightbook.sources.contents import FileSource
from freightbook.sources.scratch import materialize
from freightbook.sources.snapshot import Snapshot
from freightbook.sources.zones import read_stored_chunks

_COMPARISON_EXPRS = (
    "childid",
    *TEXT_COLUMNS,
    *(f"rint({name} * 1E4D) + 0D" for name in AMOUNT_COLUMNS),
)
_COMPARISON_METRICS = {
    "rows_matched": "sum(least(sent, stored))",
    "rows_missing": "sum(greatest(sent - stored, 0))",
    "rows_extra": "sum(greatest(stored - sent, 0))",
    "charge_gap": sum_totals("gap"),
}


def compare_with_originals(
    ledger: DataFrame,
    registry: DataFrame,
    archive: DataFrame,
    facts: DataFrame,
    feed: FeedConfig = DEFAULT_FEED,
    chunks: DataFrame | None = None,
) -> DataFrame:
    """Compare each loaded ledger entry's fact rows with the records of its archived original.

    Duplicates are counted individually, and row order is ignored. Metrics are null unless the
    original exists, matches the entry's hash and passes validation. Rows are matched on 16-byte
    fingerprints, which also distribute a very large batch across all tasks. ``chunks`` holds a
    packed archive's stored chunks.
    """
    entries = (
        semi_join(ledger, facts.select("controlno").distinct())
        .selectExpr(
            "controlno", "clientid AS client_id", "filename AS file_name", "filehash"
        )
        .join(registry, "client_id", "left")
        .select(
            "controlno",
            "client_id",
            *aliased_exprs(entry_hash="filehash", raw_name=raw_name()),
        )
    )
    entries = materialize(entries, "loaded-entries")
    checked_originals = CheckedOriginals.of(
        entries, FileSource(archive, ORIGINAL, feed, chunks), feed
    )
    skip_reason = first_matching_label(
        hash_mismatch="entry_hash != filehash", rejected="NOT sound"
    )
    originals = checked_originals.files.select(
        "*", *aliased_exprs(obstacle=skip_reason)
    )

    valid_originals = originals.filter("obstacle IS NULL")
    source_rows = _fingerprint_rows(checked_originals.facts(valid_originals), sign=-1)
    loaded_rows = semi_join(
        _fingerprint_rows(facts, sign=1), valid_originals.select("controlno")
    )
    charge_diff = exact_sum("sign * chargeamount")
    metrics = (
        source_rows.union(loaded_rows)
        .groupBy("controlno", "row_values")
        .agg(
            *aliased_exprs(
                sent="count_if(sign < 0)", stored="count_if(sign > 0)", gap=charge_diff
            )
        )
        .groupBy("controlno")
        .agg(*aliased_exprs(**_COMPARISON_METRICS))
    )
    comparison_status = first_matching_label(
        not_archived="rows_matched IS NULL",
        differs="rows_missing + rows_extra > 0",
        otherwise="verified",
    )
    return (
        entries.join(originals.select("controlno", "obstacle"), "controlno", "left")
        .join(metrics, "controlno", "left")
        .selectExpr(
            "controlno",
            f"coalesce(obstacle, {comparison_status}) AS status",
            *_COMPARISON_METRICS,
        )
    )


def _fingerprint_rows(df: DataFrame, sign: int) -> DataFrame:
    return df.select(
        "controlno",
        "chargeamount",
        *aliased_exprs(row_values=fingerprint(_COMPARISON_EXPRS), sign=str(sign)),
    )


def verify_loaded_values(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Detect changed, missing and extra rows in loaded batches that count and hash checks miss."""
    snapshot = Snapshot(spark, snapshot_dir)
    tables = snapshot.ledger, snapshot.registry, snapshot.archive, snapshot.facts
    return compare_with_originals(
        *tables, chunks=read_stored_chunks(snapshot.chunks, ORIGINAL)
    )
