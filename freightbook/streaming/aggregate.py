"""A streaming ``groupBy`` aggregation whose result is persisted to a table."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from freightbook.functions.sql import aliased_exprs
from freightbook.sources.scratch import materialize_with_metrics
from freightbook.sources.table import Table
from freightbook.streaming.progress import MicroBatchJournal

DELIVERIES_BETWEEN_FOLDS = 16
SMALL_FILE_BYTES = 1 << 20

_FOLDED_ROWS = "folded-rows"


class Measure(NamedTuple):
    """A column's type, its aggregate over input rows, and the aggregate that merges partial results."""

    type: str
    of_rows: str
    of_results: str


class RunningAggregate:
    """An incremental aggregate under ``root`` with one row per key; ``keys`` is a DDL schema.

    Each micro-batch is aggregated to one row per key and appended exactly once, even if it is
    replayed, so it never writes more rows than it receives. Reads merge these partial aggregates.
    They are compacted whenever their row count has doubled, at a constant amortized cost per row.
    """

    def __init__(
        self, spark: SparkSession, root: str, keys: str, measures: Mapping[str, Measure]
    ):
        self._keys = StructType.fromDDL(keys).names
        self._measures = measures
        self._journal = MicroBatchJournal(spark, f"{root}/journal")
        measure_fields = (
            f"{name} {measure.type}" for name, measure in measures.items()
        )
        self._totals = Table(
            spark, f"{root}/totals", ", ".join([keys, *measure_fields])
        )

    def update(self, stream: DataFrame) -> None:
        """Aggregate new rows from a stream, which should contain only the required columns."""
        self._journal.process(stream, self._merge)

    def read(self) -> DataFrame:
        """Return the aggregate as of the last completed update."""
        return self._combined(self._totals.read())

    def _merge(self, rows: DataFrame, batch_id: int) -> None:
        if self._totals.progress(self._journal.name) < batch_id:
            agg_exprs = {
                name: measure.of_rows for name, measure in self._measures.items()
            }
            partial_aggregates = rows.groupBy(*self._keys).agg(
                *aliased_exprs(**agg_exprs)
            )
            self._totals.append(partial_aggregates, {self._journal.name: batch_id})
        if batch_id % DELIVERIES_BETWEEN_FOLDS == 0:
            self._fold()

    def _fold(self) -> None:
        """Compact all files if the row count has doubled; otherwise only small ones, to keep them few."""
        totals = self._totals
        sizes = self._totals.file_sizes()
        if totals.read_files(sizes).count() >= 2 * totals.progress(_FOLDED_ROWS):
            rows, metrics = materialize_with_metrics(
                self._combined(totals.read_files(sizes)), "totals", n="count(*)"
            )
            totals.replace_files(sizes, rows, {_FOLDED_ROWS: metrics["n"]})
        elif (
            len(
                small_files := [
                    path for path in sizes if sizes[path] < SMALL_FILE_BYTES
                ]
            )
            > 1
        ):
            totals.replace_files(
                small_files, self._combined(totals.read_files(small_files))
            )

    def _combined(self, partial_aggregates: DataFrame) -> DataFrame:
        merge_exprs = {
            name: measure.of_results for name, measure in self._measures.items()
        }
        return partial_aggregates.groupBy(*self._keys).agg(
            *aliased_exprs(**merge_exprs)
        )
