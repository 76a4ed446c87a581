"""Running invoice totals over a stream of parsed records."""

from pyspark.sql import DataFrame, SparkSession

from freightbook.functions.amounts import sum_totals, clean_amount, exact_sum
from freightbook.functions.sql import aliased_exprs
from freightbook.functions.text import fingerprint
from freightbook.schemas import INVOICE_COLUMNS
from freightbook.streaming.aggregate import Measure, RunningAggregate

# Deduplication key: records that differ only in staged file name and time are duplicates.
RECORD_KEY_COLUMNS = ("record_no", "controlno", "clientid", *INVOICE_COLUMNS, "carrier")

_KEY_SCHEMA = "clientid bigint, invoicenumber string, currency string"
_MEASURES = {
    "lines": Measure("bigint", "count(*)", "sum(lines)"),
    "unreadable_lines": Measure(
        "bigint", "count_if(charge IS NULL)", "sum(unreadable_lines)"
    ),
    "charge_total": Measure(
        "decimal(38, 4)", exact_sum("charge"), sum_totals("charge_total")
    ),
}


class RunningInvoiceTotals:
    """A persisted table of invoice totals, deduplicated so a batch staged twice counts once.

    The streaming state holds one 16-byte fingerprint per record, so it is partitioned evenly
    regardless of invoice size. New records are aggregated and merged into the table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._totals = RunningAggregate(spark, root, _KEY_SCHEMA, _MEASURES)

    def advance(self, lines_df: DataFrame) -> None:
        records_df = lines_df.select(
            "clientid",
            "invoicenumber",
            "currency",
            *aliased_exprs(
                record=fingerprint(RECORD_KEY_COLUMNS),
                charge=clean_amount("chargeamount"),
            ),
        )
        self._totals.update(records_df.dropDuplicates(["record"]).drop("record"))

    def read(self) -> DataFrame:
        """Return total lines, unreadable lines and charges per client, invoice and currency."""
        return self._totals.read()
