"""Fact rows partitioned by invoice month, so each month can be read or replaced independently::

    invoice_month=2025-05-01/part-*.parquet
    _editions/2/previous/invoice_month=2025-05-01/part-*.parquet

Any reader of partitioned Parquet sees each row once. A new version is written to a hidden directory
and then swapped in with two renames per month. Replaced partitions are retained as that version's
history, so nothing is deleted. An interrupted swap is completed by the next publish.
"""

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from freightbook import schemas
from freightbook.functions.dates import invoice_month, is_in_month
from freightbook.functions.sql import aliased_exprs
from freightbook.sources.filesystem import Folder
from freightbook.sources.table import empty_table

_SCHEMA = f"{schemas.FACTS_SCHEMA}, invoice_month date"
_VERSIONS_DIR = "_editions"
_MONTH_PARTITION_PREFIX = "invoice_month="
# Spark's partition directory for rows with a null month.
_NULL_PARTITION = f"{_MONTH_PARTITION_PREFIX}__HIVE_DEFAULT_PARTITION__"


class MonthlyFacts:
    """The dataset under ``path``. Rows without a parseable invoice date go to the null partition.

    Parseable dates span 1,100 years, which bounds the partition lists held on the driver.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def publish(self, facts: DataFrame, month: date | None = None) -> None:
        """Overwrite one ``month`` partition from ``facts``, or all partitions if none is given."""
        latest_version = max(map(int, self._folder.names(_VERSIONS_DIR)), default=0)
        if not latest_version and self._folder.names():
            raise FileExistsError(
                f"{self._folder.path} holds something other than this dataset."
            )
        self._swap_in(f"{_VERSIONS_DIR}/{latest_version}")

        rows = facts.select(
            *schemas.FACT_COLUMNS, *aliased_exprs(invoice_month=invoice_month())
        )
        partitions_to_replace = self._month_folders()
        if month is not None:
            rows = rows.filter(is_in_month("invoicedate", month))
            partitions_to_replace = [
                name
                for name in partitions_to_replace
                if name.endswith(f"={month:%Y-%m}-01")
            ]
        version_dir = f"{_VERSIONS_DIR}/{latest_version + 1}"
        # Rebalance so that a small month is written as one file and a large one splits into tasks.
        writer = rows.hint("rebalance", "invoice_month").write.partitionBy(
            "invoice_month"
        )
        writer.parquet(f"{self._folder.path}/{version_dir}/incoming")
        self._folder.create(
            f"{version_dir}/outgoing.json", json.dumps(partitions_to_replace)
        )
        self._swap_in(version_dir)

    def read(self) -> DataFrame:
        """Return the fact columns and ``invoice_month``. Filters on the month prune partitions."""
        if not self._month_folders():
            return empty_table(self.spark, _SCHEMA)
        return self.spark.read.schema(_SCHEMA).parquet(self._folder.path)

    def months(self) -> list[date]:
        """Return the first day of each published month, in ascending order."""
        partitions = (name for name in self._month_folders() if name != _NULL_PARTITION)
        return [
            date.fromisoformat(name.removeprefix(_MONTH_PARTITION_PREFIX))
            for name in partitions
        ]

    def _swap_in(self, version_dir: str) -> None:
        """Apply any pending partition renames for a fully written version."""
        folder = self._folder
        if folder.exists(f"{version_dir}/outgoing.json"):
            for name in json.loads(folder.read(f"{version_dir}/outgoing.json")):
                if not folder.exists(f"{version_dir}/previous/{name}"):
                    folder.rename(name, f"{version_dir}/previous/{name}")
                if folder.exists(f"{version_dir}/incoming/{name}"):
                    folder.rename(f"{version_dir}/incoming/{name}", name)
            for name in self._month_folders(f"{version_dir}/incoming"):
                folder.rename(f"{version_dir}/incoming/{name}", name)
            folder.rename(
                f"{version_dir}/outgoing.json", f"{version_dir}/replaced.json"
            )

    def _month_folders(self, subfolder: str = ".") -> list[str]:
        return [
            name
            for name in self._folder.names(subfolder)
            if name.startswith(_MONTH_PARTITION_PREFIX)
        ]
