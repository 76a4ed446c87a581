"""JDBC storage for the ledger or the fact table.

Tasks write only to staging tables, and the database copies those rows to the target table in
transactions. Lookups work the same way: a run's keys are staged and joined in the database, using
its indexes, so results scale with the size of the run rather than the table's history. Each target
table has two metadata tables::

    <name>_state      the table version and the streams' bookmarks
    <name>_receipts   the files that streams have loaded into the table

Both are updated in the same transaction that inserts the rows.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from itertools import batched, pairwise
from typing import NamedTuple
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from freightbook.functions.sql import aliased_exprs, text_literal
from freightbook.operators.joins import semi_join
from freightbook.operators.ordering import with_running_total
from freightbook.sources.conflicts import WriteConflict
from freightbook.sources.database import Database, Transaction
from freightbook.sources.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)
from freightbook.sources.table import Table, empty_table

MAX_WRITE_ATTEMPTS = 3
JDBC_BATCH_SIZE = 10_000
ROWS_PER_TRANSACTION = 100_000
REJECTIONS_SCHEMA = "staged_name string, error string"
# Lookup key columns. They are indexed, and string keys have a bounded length.
KEY_COLUMNS = ("controlno", "filename", "filehash", "journal")
MAX_KEY_LENGTH = 1024

_ERRORS_SCHEMA = "file_no bigint, error string"
# Some databases limit decimal precision to 31 digits.
_RECEIPTS_SCHEMA = (
    "controlno bigint, staged_name string, recordcount bigint, charge_total decimal(31, 4), "
    "journal string, delivery int"
)
_VERSION = "version"


class MicroBatch(NamedTuple):
    """Identifies a micro-batch by its stream's ``journal`` name and its batch ``number``."""

    journal: str
    number: int


class JdbcTable:
    """A SQL table with a ``controlno`` column, read and written over parallel connections.

    ``options`` are Spark JDBC options, such as ``user`` and ``password``. A table that does not
    exist reads as empty and is created by the first append.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        schema: str,
        options: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.name = name
        self.options = dict(options or {})
        self.connections = connections
        self._database = Database(spark, url, self.options)
        self._state = f"{name}_state"
        self._empty = empty_table(spark, schema)
        self._types = dict(self._empty.dtypes)

    def read(self) -> DataFrame:
        """Return all rows as of the time the DataFrame is evaluated.

        Each connection reads one range of control numbers, so it can use the index. Partition
        boundaries are quantiles because the numbers have gaps.
        """
        probabilities = [i / self.connections for i in range(1, self.connections)]
        quantiles = self.distinct("controlno").approxQuantile(
            "controlno", probabilities, 0.01
        )
        bounds = sorted(
            {int(quantile) for quantile in quantiles if abs(quantile) < 2**63}
        )
        predicates = [
            f"controlno >= {low} AND controlno < {high}"
            for low, high in pairwise(bounds)
        ]
        if bounds:
            predicates += [
                f"controlno < {bounds[0]}",
                f"controlno >= {bounds[-1]}",
                "controlno IS NULL",
            ]
        return self._select(self.name, list(self._types), predicates or None)

    def distinct(self, column: str) -> DataFrame:
        """Return a column's distinct values. For ``controlno``, this is pushed to the database.

        Strings are deduplicated in Spark because a database may ignore case or trailing spaces.
        """
        if column != "controlno":
            return self.read().select(column).distinct()
        return self._select(f"(SELECT DISTINCT controlno FROM {self.name}) t", [column])

    def rows_with(self, keys: DataFrame) -> DataFrame:
        """Return the distinct rows that exactly match a value in the single-column ``keys``.

        The join runs in the database, which may ignore case or trailing spaces, so Spark filters
        the result again.
        """
        (column,) = keys.columns
        if not self._exists():
            return self._empty
        join_condition = (
            f"{self._comparable(self.name, column)} = k.{self._database.quoted(column)}"
        )
        query_template = (
            f"SELECT t.*, k.reader FROM {{}} k JOIN {self.name} t ON {join_condition}"
        )
        return semi_join(
            self._ask(query_template, keys, list(self._types)), keys
        ).distinct()

    def numbers_among(self, control_numbers: DataFrame) -> DataFrame:
        """Return the distinct ``control_numbers`` that exist in the table.

        Uses ``EXISTS`` so that the database stops at the first matching row.
        """
        if not self._exists():
            return self._empty.select("controlno")
        exists_clause = (
            f"EXISTS (SELECT 1 FROM {self.name} t WHERE t.controlno = k.controlno)"
        )
        return self._ask(
            f"SELECT k.* FROM {{}} k WHERE {exists_clause}",
            control_numbers,
            ["controlno"],
        )

    def highest_number(self) -> int | None:
        """Return the maximum ``controlno``, or None if there is none."""
        return (
            self._number(f"SELECT MAX(controlno) FROM {self.name}")
            if self._exists()
            else None
        )

    def generates_numbers(self) -> bool:
        """Return whether ``controlno`` is an identity column generated by the database."""
        return (
            self._exists()
            and self._database.traits(self.name, "controlno").is_generated
        )

    def version(self) -> int:
        """Return the number of insert transactions that this library has committed."""
        return self.progress(_VERSION)

    def progress(self, name: str) -> int:
        """Return the position stored for the named bookmark, or 0 if there is none."""
        has_state_table = self._database.has_table(self._state)
        return (self._number(self._bookmark(name)) if has_state_table else None) or 0

    def receipts(self, journal: str) -> DataFrame:
        """Return one row per file that a stream committed, with its ``delivery`` (batch) number."""
        return (
            self._receipts()
            .read()
            .filter(f"journal = {text_literal(journal)}")
            .drop("journal")
        )

    def create(self, generate_from: int | None = None) -> None:
        """Create the table and its indexes if it does not exist. Call before any concurrent runs.

        With ``generate_from``, ``controlno`` is an identity column that starts at that value and is
        generated for rows inserted without one.
        """
        if not self._exists():
            template_df = (
                self._empty if generate_from is None else self._empty.drop("controlno")
            )
            self._make(self.name, template_df, MAX_KEY_LENGTH)
            if generate_from is not None:
                identity = (
                    f"GENERATED BY DEFAULT AS IDENTITY (START WITH {generate_from})"
                )
                self.execute(
                    f"ALTER TABLE {self.name} ADD COLUMN controlno BIGINT {identity}"
                )
            for column in self._types.keys() & KEY_COLUMNS:
                self._index(self.name, column)
        if not self._database.has_table(self._state):
            columns = "bookmark VARCHAR(100) NOT NULL PRIMARY KEY, reached NUMERIC(19) NOT NULL"
            self.execute(f"CREATE TABLE {self._state} ({columns})")

    def execute(self, statement: str) -> None:
        """Execute one statement in its own transaction."""
        with self._database.transaction() as transaction:
            transaction.update(statement)

    def append(
        self,
        rows: DataFrame,
        progress: dict[str, int] | None = None,
        on_version: int | None = None,
    ) -> None:
        """Insert rows exactly once, in one transaction. They may omit a generated ``controlno``."""
        template_df = (
            self._empty
            if "controlno" in rows.columns
            else self._empty.drop("controlno")
        )
        rows, metrics = materialize_with_metrics(
            rows.to(template_df.schema), "rows-to-insert", rows="count(*)"
        )
        self.create()
        with self._work_table(rows, metrics["rows"]) as staging_table:
            self._commit(
                [self._insert_from(staging_table, rows.columns)], progress, on_version
            )

    def append_files(
        self,
        files: DataFrame,
        rows: DataFrame,
        on_version: int,
        micro_batch: MicroBatch | None = None,
    ) -> tuple[DataFrame, int]:
        """Insert each file's rows atomically and return the rejected files and the new version.

        ``files`` has ``staged_name``, ``recordcount`` and a consecutive ``file_no``. Files are
        committed in that order, about ``ROWS_PER_TRANSACTION`` rows at a time. A rejected
        transaction is bisected to isolate the bad files, so they do not block the others. Rejected
        files are returned with ``REJECTIONS_SCHEMA``.

        With a ``micro_batch``, a receipt is written for each file. If no file is rejected, the last
        file's transaction also marks the micro-batch as complete.
        """
        n_files, n_rows = files.selectExpr(
            "count(*)", "coalesce(sum(recordcount), 0)"
        ).first()
        groups = (
            with_running_total(files, ["file_no"], "recordcount", "rows_so_far")
            .groupBy(
                *aliased_exprs(group_no=f"(rows_so_far - 1) DIV {ROWS_PER_TRANSACTION}")
            )
            .agg(*aliased_exprs(low="min(file_no)", high="max(file_no)"))
            .orderBy("group_no")
        )
        loads = [
            (
                self,
                rows.join(files.select("staged_name", "file_no"), "staged_name"),
                n_rows,
            )
        ]
        if micro_batch:
            receipts = files.selectExpr(
                "* EXCEPT (charge_total)",
                "try_cast(charge_total AS decimal(31, 4)) AS charge_total",
                f"{text_literal(micro_batch.journal)} AS journal",
                f"{micro_batch.number} AS delivery",
            )
            loads.append((self._receipts(), receipts, n_files))
        version, progress = on_version, dict([micro_batch] if micro_batch else [])

        def commit_range(
            inserts: list[str], low: int, high: int
        ) -> Iterator[tuple[int, str]]:
            nonlocal version
            statements = [
                f"{insert} WHERE file_no BETWEEN {low} AND {high}" for insert in inserts
            ]
            try:
                self._commit(
                    statements, progress if high == n_files - 1 else None, version
                )
                version += 1
            except Py4JJavaError as exc:
                if not self._database.objects_to_rows(exc):
                    raise
                if low == high:
                    progress.clear()
                    yield low, exc.java_exception.getMessage()
                else:
                    yield from commit_range(inserts, low, (low + high) // 2)
                    yield from commit_range(inserts, (low + high) // 2 + 1, high)

        error_table = Table(
            self.spark, new_scratch_path(self.spark, "errors"), _ERRORS_SCHEMA
        )
        with ExitStack() as stack:
            inserts = [
                stack.enter_context(table._by_file(*load_args))
                for table, *load_args in loads
            ]
            errors = (
                error
                for group in groups.toLocalIterator()
                for error in commit_range(inserts, group.low, group.high)
            )
            for error_batch in batched(errors, JDBC_BATCH_SIZE):
                error_table.append(
                    self.spark.createDataFrame(list(error_batch), error_table.schema)
                )
        return (
            error_table.read().join(files, "file_no").select("staged_name", "error"),
            version,
        )

    def _commit(
        self,
        inserts: Sequence[str],
        progress: dict[str, int] | None,
        on_version: int | None,
    ) -> None:
        """Run the inserts and update the bookmarks in one transaction.

        The version is incremented first. That locks its row, so concurrent writers wait and then
        see the new version.
        """
        with self._database.transaction() as transaction:
            self._set_bookmark(transaction, _VERSION, "reached + 1", 1)
            if on_version not in (
                None,
                transaction.number(self._bookmark(_VERSION)) - 1,
            ):
                raise WriteConflict(
                    f"{self.name} is no longer at version {on_version}."
                )
            for insert in inserts:
                transaction.update(insert)
            for name, position in (progress or {}).items():
                self._set_bookmark(transaction, name, str(position), position)

    def _set_bookmark(
        self, transaction: Transaction, name: str, value_expr: str, initial_value: int
    ) -> None:
        update_sql = f"UPDATE {self._state} SET reached = {value_expr} WHERE bookmark = {_sql_string_literal(name)}"
        if transaction.update(update_sql):
            return
        try:
            transaction.update(
                f"INSERT INTO {self._state} VALUES ({_sql_string_literal(name)}, {initial_value})"
            )
        except Py4JJavaError as exc:
            if self._database.objects_to_rows(exc):
                raise WriteConflict(f"Another run wrote to {self.name} first.") from exc
            raise

    def _bookmark(self, name: str) -> str:
        return f"SELECT reached FROM {self._state} WHERE bookmark = {_sql_string_literal(name)}"

    def _receipts(self) -> "JdbcTable":
        name = f"{self.name}_receipts"
        return JdbcTable(
            self.spark, self.url, name, _RECEIPTS_SCHEMA, self.options, self.connections
        )

    def _ask(
        self, query_template: str, keys: DataFrame, columns: list[str]
    ) -> DataFrame:
        """Run and materialize a query in which ``{}`` is a staging table of the distinct keys."""
        (key,) = keys.columns
        hashed_keys = (
            keys.dropna()
            .distinct()
            .select(key, *aliased_exprs(reader=f"hash({key}) & 2147483647"))
        )
        hashed_keys, metrics = materialize_with_metrics(
            hashed_keys, "keys", keys="count(*)", longest=f"max(octet_length({key}))"
        )
        if not metrics["keys"]:
            return self._empty.select(columns)
        stride = (
            2**31 // min(self.connections, 1 + metrics["keys"] // JDBC_BATCH_SIZE) + 1
        )
        predicates = [
            f"reader BETWEEN {low} AND {low + stride - 1}"
            for low in range(0, 2**31, stride)
        ]
        with self._work_table(
            hashed_keys, metrics["keys"], max(metrics["longest"], 1)
        ) as staging_table:
            result_df = self._select(
                f"({query_template.format(staging_table)}) answer", columns, predicates
            )
            return materialize(result_df, "database-answer")

    @contextmanager
    def _by_file(self, rows: DataFrame, expected_count: int) -> Iterator[str]:
        """Stage the rows and yield an INSERT statement that can be filtered on ``file_no``."""
        self.create()
        with self._work_table(
            rows.select(*self._types, "file_no"), expected_count
        ) as staging_table:
            self._index(staging_table, "file_no")
            yield self._insert_from(staging_table, list(self._types))

    @contextmanager
    def _work_table(
        self, rows: DataFrame, expected_count: int, max_key_length: int | None = None
    ) -> Iterator[str]:
        """Yield a new staging table that holds each row exactly once, and drop it on exit.

        Spark commits each task's rows separately, so a task retried after executor loss inserts
        duplicates. If the row count does not match, the write is retried with a new table.
        """
        for _ in range(MAX_WRITE_ATTEMPTS):
            staging_table = f"{self.name}_{uuid4().hex[:12]}"
            self._make(staging_table, rows, max_key_length)
            try:
                self._write(rows, staging_table)
                if (
                    self._number(f"SELECT COUNT(*) FROM {staging_table}")
                    == expected_count
                ):
                    yield staging_table
                    return
            finally:
                self.execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"Tasks kept repeating their rows; {self.name} is unchanged."
        )

    def _insert_from(self, staging_table: str, columns: list[str]) -> str:
        column_list = ", ".join(map(self._database.quoted, columns))
        select_list = ", ".join(
            self._comparable(staging_table, column) for column in columns
        )
        return f"INSERT INTO {self.name} ({column_list}) SELECT {select_list} FROM {staging_table} t"

    def _comparable(self, table: str, column: str) -> str:
        """Return the SQL for a column of the table aliased ``t``, casting CLOB keys to VARCHAR."""
        column_ref = f"t.{self._database.quoted(column)}"
        if column in KEY_COLUMNS and self._database.traits(table, column).is_long_text:
            return f"CAST({column_ref} AS VARCHAR({MAX_KEY_LENGTH}))"
        return column_ref

    def _make(
        self, table: str, template_df: DataFrame, max_key_length: int | None
    ) -> None:
        string_keys = [
            name
            for name, dtype in template_df.dtypes
            if name in KEY_COLUMNS and dtype == "string"
        ]
        column_types = ", ".join(
            f"{self._database.folded(key)} VARCHAR({max_key_length})"
            for key in string_keys
        )
        options = (
            {"createTableColumnTypes": column_types}
            if string_keys and max_key_length
            else {}
        )
        self._save(template_df.limit(0), table, options)

    def _write(self, rows: DataFrame, table: str) -> None:
        options = {"batchsize": JDBC_BATCH_SIZE, "numPartitions": self.connections}
        self._save(rows, table, options)

    def _save(self, rows: DataFrame, table: str, options: dict) -> None:
        """Append rows with column names in the database's native case, since Spark quotes them."""
        writer = rows.toDF(*map(self._database.folded, rows.columns)).write.format(
            "jdbc"
        )
        writer.options(**options | self.options).save(
            mode="append", url=self.url, dbtable=table
        )

    def _select(
        self, source: str, columns: list[str], predicates: list[str] | None = None
    ) -> DataFrame:
        if not self._exists():
            return self._empty.select(columns)
        options = {"fetchsize": str(JDBC_BATCH_SIZE), "preferTimestampNTZ": "true"}
        rows = self.spark.read.jdbc(
            self.url, source, predicates=predicates, properties=options | self.options
        )
        return rows.selectExpr(
            *(f"CAST({c} AS {self._types[c]}) AS {c}" for c in columns)
        )

    def _index(self, table: str, column: str) -> None:
        quoted_column = self._database.quoted(column)
        self.execute(f"CREATE INDEX ix_{uuid4().hex[:12]} ON {table} ({quoted_column})")

    def _number(self, query: str) -> int | None:
        with self._database.transaction() as transaction:
            return transaction.number(query)

    def _exists(self) -> bool:
        return self._database.has_table(self.name)


def _sql_string_literal(value: str) -> str:
    """Quote a string as a standard SQL literal, whose escaping differs from Spark SQL's."""
    return "'" + value.replace("'", "''") + "'"
