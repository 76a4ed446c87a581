"""Lookups against the control ledger and the client registry."""

from pyspark.sql import DataFrame

from freightbook.config import DEFAULT_FEED, FeedConfig
from freightbook.functions.sql import aliased_exprs


def ledger_entries(ledger: DataFrame) -> DataFrame:
    """Deduplicate the ledger by ``client_id`` and ``file_name``, keeping the lowest control number."""
    return (
        ledger.withColumnsRenamed({"clientid": "client_id", "filename": "file_name"})
        .groupBy("client_id", "file_name")
        .agg(
            *aliased_exprs(
                entry_controlno="min(controlno)",
                entry_hash="min_by(filehash, controlno)",
                entry_recordcount="min_by(recordcount, controlno)",
            )
        )
    )


def get_next_control_number(
    ledger: DataFrame, feed: FeedConfig = DEFAULT_FEED
) -> DataFrame:
    """Return a single row with the next ``controlno`` after the ledger's highest."""
    next_controlno = f"coalesce(max(controlno) + 1, {feed.first_control_number}L)"
    return ledger.agg(*aliased_exprs(controlno=next_controlno))


def get_client_prefixes(registry: DataFrame) -> DataFrame:
    """Return each ``client_id`` with the ``client_prefix`` used in its object names."""
    return registry.selectExpr("client_id", "lower(client_name) AS client_prefix")


def get_client_ids(registry: DataFrame, alias: str) -> DataFrame:
    """Return the registered client ids, aliased to match another table's column name."""
    return registry.selectExpr(f"client_id AS {alias}")
