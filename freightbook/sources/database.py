"""Run SQL statements directly in a database over JDBC. No bulk data passes through this module."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property
from typing import NamedTuple
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from freightbook.sources.scratch import is_local, new_scratch_path

# SQLSTATE classes for errors caused by the rows themselves: invalid values, or a constraint,
# trigger or check option violation.
_REJECTION_SQLSTATE_CLASSES = ("22", "23", "27", "44", "45", "P0")
# The java.sql.Types codes for CLOB and NCLOB.
_LONG_TEXT_TYPES = (2005, 2011)
# Read by Derby at startup: disable the log file in the working directory and skip disk syncs.
_SCRATCH_DERBY_PROPERTIES = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.system.durability": "test",
}


class Transaction:
    """Execute statements within a single transaction."""

    def __init__(self, connection: JavaObject):
        self._statement = connection.createStatement()

    def update(self, statement: str) -> int:
        """Execute a statement and return the number of affected rows."""
        return self._statement.executeLargeUpdate(statement)

    def number(self, query: str) -> int | None:
        """Return the first column of the first row as an int, or None if it is null or absent."""
        result_set = self._statement.executeQuery(query)
        value = result_set.getObject(1) if result_set.next() else None
        result_set.close()
        return None if value is None else int(value)


class ColumnMetadata(NamedTuple):
    """Whether a column is auto-generated, and whether it is a non-comparable CLOB or NCLOB."""

    is_generated: bool
    is_long_text: bool


class Database:
    """A database accessed through a JDBC URL. The driver JAR must be on the classpath."""

    def __init__(self, spark: SparkSession, url: str, options: Mapping[str, str]):
        self.spark = spark
        self._url = url
        self._options = options

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's statements atomically, or roll them back if it raises."""
        with self._connection() as connection:
            yield Transaction(connection)
            connection.commit()

    def has_table(self, name: str) -> bool:
        *qualifiers, table = map(self.folded, name.split("."))
        catalog, schema = [None, None, *qualifiers][-2:]
        with self._connection() as connection:
            schema = schema or connection.getSchema()
            return (
                connection.getMetaData().getTables(catalog, schema, table, None).next()
            )

    def traits(self, table: str, column: str) -> ColumnMetadata:
        with self._connection() as connection:
            schema_query = f"SELECT {self.quoted(column)} FROM {table} WHERE 1 = 0"
            metadata = (
                connection.createStatement().executeQuery(schema_query).getMetaData()
            )
            is_long_text = metadata.getColumnType(1) in _LONG_TEXT_TYPES
            return ColumnMetadata(metadata.isAutoIncrement(1), is_long_text)

    def objects_to_rows(self, error: Py4JJavaError) -> bool:
        """Return whether the database rejected the rows themselves, so others may still load."""
        cause = error.java_exception
        gateway = self.spark.sparkContext._gateway
        is_sql_exception = is_instance_of(gateway, cause, "java.sql.SQLException")
        return is_sql_exception and (cause.getSQLState() or "").startswith(
            _REJECTION_SQLSTATE_CLASSES
        )

    def folded(self, identifier: str) -> str:
        """Convert an identifier to the case the database uses for unquoted identifiers."""
        return self._dialect.fold(identifier)

    def quoted(self, identifier: str) -> str:
        return f"{self._dialect.quote}{self.folded(identifier)}{self._dialect.quote}"

    @cached_property
    def _dialect(self) -> "_Dialect":
        with self._connection() as connection:
            metadata = connection.getMetaData()
            fold_case = str
            if metadata.storesUpperCaseIdentifiers():
                fold_case = str.upper
            elif metadata.storesLowerCaseIdentifiers():
                fold_case = str.lower
            return _Dialect(fold_case, metadata.getIdentifierQuoteString().strip())

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        """Open a connection that rolls back any uncommitted work on exit."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._options.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()


class _Dialect(NamedTuple):
    """A database's case folding and quoting rules for identifiers."""

    fold: Callable[[str], str]
    quote: str


def create_embedded_database(spark: SparkSession) -> str:
    """Create a scratch Derby database embedded in the driver JVM and return its JDBC URL.

    Local mode only: it opens no port, so executors in other processes cannot connect to it.
    """
    scratch_uri = urlparse(new_scratch_path(spark, "warehouse"), scheme="file")
    if not is_local(spark) or scratch_uri.scheme != "file":
        raise ValueError(
            "An embedded database needs local mode and disk; pass a JDBC address."
        )
    url = f"jdbc:derby:{scratch_uri.path}"
    java = spark._jvm.java
    unset_keys = [
        key
        for key in _SCRATCH_DERBY_PROPERTIES
        if java.lang.System.getProperty(key) is None
    ]
    try:
        for key in unset_keys:
            java.lang.System.setProperty(key, _SCRATCH_DERBY_PROPERTIES[key])
        java.sql.DriverManager.getConnection(f"{url};create=true").close()
    finally:
        for key in unset_keys:
            java.lang.System.clearProperty(key)
    return url
