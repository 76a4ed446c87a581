"""Helpers for building small test inputs and comparing queries with their SQL. All data is synthetic."""

import csv
import io
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from freightbook import schemas
from freightbook.schemas import AMOUNT_COLUMNS, INVOICE_COLUMNS

FIXED_NOW = datetime(2025, 6, 1, 12)
CLIENTS = [
    {"client_id": 11, "client_name": "Zeta", "client_order": 0},
    {"client_id": 12, "client_name": "Acme", "client_order": 1},
]
TABLE_SCHEMAS = {
    "client_registry": schemas.REGISTRY_SCHEMA,
    "landing_files": schemas.UPLOADS_SCHEMA,
    "raw_archive": schemas.ARCHIVE_SCHEMA,
    "staged_files": schemas.STAGED_SCHEMA,
    "parsed_lines": schemas.PARSED_LINES_SCHEMA,
    "control_ledger": schemas.LEDGER_SCHEMA,
    "invoice_facts": schemas.FACTS_SCHEMA,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from the rows. Columns missing from a row are null."""
    columns = (column.split() for column in schema.split(","))
    return pa.Table.from_pylist(
        rows, pa.schema((n, _ARROW_TYPES[dtype]) for n, dtype in columns)
    )


def make_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def to_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, with nulls last."""
    selected_df = rows.selectExpr(*columns) if columns else rows
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def csv_bytes(rows: list[list], encoding: str = "latin-1", **dialect) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue().encode(encoding, errors="replace")


def invoice_csv(
    *records: dict, columns=INVOICE_COLUMNS, encoding: str = "latin-1"
) -> bytes:
    """Build a CSV file with the given header. Columns missing from a record are left empty."""
    lines = [
        [record.get(name.strip().lower()) for name in columns] for record in records
    ]
    return csv_bytes([list(columns), *lines], encoding)


def charges_csv(*amounts: str) -> bytes:
    return invoice_csv(*({"chargeamount": amount} for amount in amounts))


def upload(
    client: str, name: str, content: bytes, modified_at: datetime = FIXED_NOW
) -> dict:
    return {
        "file_path": f"{client}/uploads/{name}",
        "client_name": client,
        "file_name": name,
        "modified_at": modified_at,
        "content": content,
    }


def staged_file(
    name: str, control_number, *records: dict, columns=INVOICE_COLUMNS
) -> dict:
    """Build a staged file for client 11. Records may override the metadata columns."""
    metadata = {"controlno": control_number, "clientid": 11, "carrier": "FDX"}
    content = invoice_csv(
        *(metadata | record for record in records),
        columns=["controlno", "clientid", *columns, "carrier"],
        encoding="utf-8",
    )
    return {"staged_name": name, "staged_at": FIXED_NOW, "content": content}


def parsed_file(name: str, control_number: int | None, *records: dict) -> list[dict]:
    """Build the parsed lines of a file for client 11. Records may override the metadata columns."""
    metadata = {
        "staged_name": name,
        "controlno": control_number,
        "clientid": 11,
        "carrier": "FDX",
    }
    return [
        metadata | {"record_no": i} | record
        for i, record in enumerate(records, start=1)
    ]


def entry(control_number: int, name: str, **overrides) -> dict:
    return {
        "controlno": control_number,
        "clientid": 11,
        "filename": name,
        "loadtimestamp": FIXED_NOW,
    } | overrides


def fact_row(**overrides) -> dict:
    return dict.fromkeys(AMOUNT_COLUMNS, 0.0) | overrides


def put(root: Path, files: dict[str, bytes]) -> None:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)


def list_files(folder: Path) -> list[Path]:
    return sorted(path for path in folder.rglob("*") if path.is_file())


def corrupt_column(data_files: list[str], column: str) -> None:
    """Zero out one column's pages in Parquet files. Footers and other columns stay readable."""
    for path in (Path(uri.removeprefix("file://")) for uri in data_files):
        content = bytearray(path.read_bytes())
        footer = pq.read_metadata(path)
        for row_group in map(footer.row_group, range(footer.num_row_groups)):
            column_chunk = row_group.column(footer.schema.names.index(column))
            start = column_chunk.dictionary_page_offset or column_chunk.data_page_offset
            size = column_chunk.total_compressed_size
            content[start : start + size] = bytes(size)
        path.write_bytes(content)
        path.with_name(f".{path.name}.crc").unlink(missing_ok=True)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def interrupt(*_arguments, **_options):
    raise SimulatedCrash


class FailingStore:
    """A store wrapper that allows reads but fails every append after the first ``max_appends``."""

    def __init__(self, store, max_appends: int = 0):
        self.read = store.read
        self.distinct = store.distinct
        self.version = store.version
        self._appends = iter([store.append] * max_appends)

    def append(self, rows: DataFrame, **conditions) -> None:
        next(self._appends, interrupt)(rows, **conditions)


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(folder) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the DataFrame and the SQL result have the same schema and multiset of rows."""
    actual = result_df.toArrow()
    expected = run_sql(sql, folder)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows, expected_rows = (
        Counter(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])
