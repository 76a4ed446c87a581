"""An invoice totals table that is maintained incrementally by upserting new batches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from freightbook.functions.amounts import sum_totals, exact_sum
from freightbook.functions.sql import first_matching_label, aliased_exprs
from freightbook.operators.joins import anti_join
from freightbook.plans.parsed import select_loadable_batches, conform_batches
from freightbook.sources.scratch import new_scratch_path
from freightbook.sources.snapshot import Snapshot
from freightbook.sources.table import Table

INVOICE_KEY = ("childid", "invoicenumber", "currency")

_FIGURES = (
    "childid bigint, invoicenumber string, currency string, lines bigint, "
    "charge_total decimal(38, 4), last_controlno bigint"
)
_OF_FACT_ROWS = {
    "lines": "count(*)",
    "charge_total": exact_sum("chargeamount"),
    "last_controlno": "max(controlno)",
}
_OF_TOTALS = {
    "lines": "sum(lines)",
    "charge_total": sum_totals("charge_total"),
    "last_controlno": "max(last_controlno)",
    "first_merge": "min(first_merge)",
    "last_merge": "max(last_merge)",
}
_PROGRESS = "shares"


def upsert(
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    agg_exprs: Mapping[str, str],
    progress: dict[str, int],
) -> None:
    """Upsert ``changes`` into the table by key, combining non-key columns with ``agg_exprs``."""

    def merge_changes(existing: DataFrame) -> DataFrame:
        return cluster_by_keys(
            existing.unionByName(changes)
            .groupBy(*keys)
            .agg(*aliased_exprs(**agg_exprs)),
            keys,
        )

    table.rewrite(changes.select(*keys).distinct(), merge_changes, progress)


def cluster_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort by ``keys`` so that a client's batch touches few data files."""
    return rows.repartitionByRange(*keys).sortWithinPartitions(*keys)


class InvoiceTotals:
    """Line count, charges and latest batch per client, invoice and currency, stored under ``root``.

    A merge first records each new batch's partial aggregates, then upserts those not yet applied
    to the totals. Each batch is counted exactly once, even if a merge is repeated or interrupted.
    ``first_merge`` and ``last_merge`` identify the merges that inserted and last updated a row;
    0 is the initial load.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._shares = Table(spark, f"{root}/shares", f"batch bigint, {_FIGURES}")
        self._totals = Table(
            spark, f"{root}/totals", f"{_FIGURES}, first_merge int, last_merge int"
        )

    def read(self) -> DataFrame:
        return self._totals.read()

    def start_from(self, facts: DataFrame) -> None:
        """Initialize the totals from the fact table. Do nothing if they are already initialized."""
        if self._totals.version() == 0:
            totals = facts.groupBy(*INVOICE_KEY).agg(*aliased_exprs(**_OF_FACT_ROWS))
            totals = cluster_by_keys(totals, INVOICE_KEY)
            self._totals.append(
                totals.selectExpr("*", "0 AS first_merge", "0 AS last_merge")
            )

    def merge(self, rows: DataFrame) -> None:
        """Merge fact rows that have a ``batch`` column, skipping batches already merged."""
        batch_totals = rows.groupBy("batch", *INVOICE_KEY).agg(
            *aliased_exprs(**_OF_FACT_ROWS)
        )
        self._shares.append(anti_join(batch_totals, self._shares.distinct("batch")))

        merge_no = self._shares.version()
        pending = self._shares.written_since(self._totals.progress(_PROGRESS))
        if not pending.isEmpty():
            changes = pending.selectExpr(
                "* EXCEPT (batch)",
                f"{merge_no} AS first_merge",
                f"{merge_no} AS last_merge",
            )
            upsert(
                self._totals, changes, INVOICE_KEY, _OF_TOTALS, {_PROGRESS: merge_no}
            )


def upsert_invoice_totals(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build totals from the fact table, upsert the accepted parsed files, and return the result."""
    snapshot = Snapshot(spark, snapshot_dir)
    totals = InvoiceTotals(spark, new_scratch_path(spark, "invoice-totals"))
    totals.start_from(snapshot.facts)
    loaded_numbers = snapshot.facts.select("controlno").distinct()
    batches = select_loadable_batches(
        snapshot.parsed_lines, snapshot.registry, loaded_numbers
    )
    totals.merge(conform_batches(snapshot.parsed_lines, batches))
    action = first_matching_label(
        unchanged="last_merge = 0", updated="first_merge = 0", otherwise="inserted"
    )
    return totals.read().selectExpr(
        "* EXCEPT (first_merge, last_merge)", f"{action} AS action"
    )
