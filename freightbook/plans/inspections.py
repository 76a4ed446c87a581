"""Cache of staged file inspections, so that a load reads only new and changed files.

An inspection stores facts derived from a file's content, never a load decision: every run queries
the ledger, the registry and the fact table again. An entry is valid for one *version* of the file,
derived from listing metadata: its modification time and, for a file on disk, its size. Losing the
cache table affects only performance.
"""

from contextlib import suppress

from pyspark.sql import DataFrame

from freightbook.config import FeedConfig
from freightbook.functions.sql import aliased_exprs, text_literal
from freightbook.operators.joins import left_join_lookup
from freightbook.sources.conflicts import WriteConflict
from freightbook.sources.contents import ORIGIN
from freightbook.sources.table import Table

FINDINGS = (
    "controlno",
    "childid",
    "recordcount",
    "checksum",
    "routing_status",
    "lacks_column",
    "has_bad_amount",
)
# Compaction interval, in writes. Compaction drops stale rows and rows for deleted files.
WRITES_BETWEEN_FOLDS = 24


def recall(listing: DataFrame, inspections: DataFrame, feed: FeedConfig) -> DataFrame:
    """Add each file's ``version``, a cache-hit flag (``remembered``) and any cached ``FINDINGS``.

    Inspection results depend on the feed's carrier, so it is part of the version. A file with no
    modification time has a null version and is always a cache miss.
    """
    modified_at = f"string({ORIGIN}.modified_at)"
    size = f"coalesce(string({ORIGIN}.size_bytes), '-')"
    version = f"concat({modified_at}, ' ', {size}, ' ', {text_literal(feed.carrier)})"
    latest = inspections.groupBy("staged_name").agg(
        *aliased_exprs(
            known=f"max_by(struct(version, {', '.join(FINDINGS)}), write_no)"
        )
    )
    return left_join_lookup(
        listing.select("*", *aliased_exprs(version=version)), latest, ["staged_name"]
    ).selectExpr(
        *listing.columns,
        "version",
        "coalesce(known.version = version, false) AS remembered",
        *(f"known.{name}" for name in FINDINGS),
    )


def save_inspections(
    inspections: Table, inspected: DataFrame, refused: DataFrame
) -> None:
    """Cache a run's inspection results. ``inspected`` must cover the whole staged zone.

    ``refused`` holds the ``refusal`` reason for files whose records were validated. Unparseable
    amounts are flagged. Entries for files deleted or modified during the run are invalidated.
    """
    is_stale = "refusal <=> 'changed_meanwhile' OR routing_status <=> 'vanished'"
    write_no = inspections.version() + 1
    files = left_join_lookup(
        inspected, refused.select("staged_name", "refusal"), ["staged_name"]
    ).selectExpr(
        "* EXCEPT (version, has_bad_amount)",
        f"if({is_stale}, NULL, version) AS version",
        "has_bad_amount OR refusal <=> 'bad_amount' AS has_bad_amount",
        f"{write_no}L AS write_no",
    )
    if write_no % WRITES_BETWEEN_FOLDS:
        inspections.append(files.filter("NOT remembered OR refusal IS NOT NULL"))
    else:
        with suppress(WriteConflict):
            inspections.replace_files(inspections.data_files(), files)
