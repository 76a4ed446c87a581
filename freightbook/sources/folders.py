"""File system I/O for client upload folders and for zones that store one object per file.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, and its sinks cannot
control output file names. Tasks therefore list, read and write these files through Arrow's file
systems. A location is a path mounted on all executors, or a URI such as ``s3://`` or ``abfs://``.
"""

import os
import sys
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from freightbook.functions.sql import aliased_exprs, text_literal
from freightbook.sources.scratch import materialize

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UPLOAD_FOLDER = "uploads"
BYTES_PER_TASK = 64 << 20
# Struct column that holds a file's location, relative path and size.
ADDRESS_COLUMN = "address"
ZONE_SHARDS = 256

_TEMP_DIR = "_unfinished"
# Listing input: a ``folder`` relative to a ``location``, and a ``label`` copied to each entry.
_FOLDER_COLUMNS = ("label", "location", "folder")
_LISTING_SCHEMA = (
    "label string, location string, folder string, name string, is_file boolean, "
    "modified_at timestamp_ntz, size_bytes bigint"
)
_ADDRESS_EXPR = (
    f"struct(location, concat(folder, name) AS path, size_bytes) AS {ADDRESS_COLUMN}"
)


def list_upload_folders(spark: SparkSession, location: str) -> DataFrame:
    """List every ``<client_name>/uploads/<file_name>`` under ``location``, with mtime and size.

    Clients are distributed across tasks. Upload folders are not listed recursively.
    """
    uploads = _list_uploads(_list_client_folders(spark, location))
    return uploads.selectExpr(
        f"* EXCEPT ({ADDRESS_COLUMN})", f"{ADDRESS_COLUMN}.size_bytes"
    )


def read_upload_folders(spark: SparkSession, location: str) -> DataFrame:
    """Read the current uploads. A file is fetched only if a query needs its ``content``.

    ``content`` is null if the file was deleted after it was listed.
    """
    if not _is_folder(location):
        raise FileNotFoundError(location)
    return download(
        materialize(_list_uploads(_list_client_folders(spark, location)), "listing")
    )


def read_client_locations(clients: DataFrame) -> DataFrame:
    """Read uploads from per-client folders, given rows of ``client_name`` and ``location``.

    A location is an absolute path or a URI. A missing location yields no uploads and does not block
    other clients; use ``check_locations`` to find missing ones.
    """
    folders = clients.selectExpr("client_name AS label", "location", "'' AS folder")
    return download(materialize(_list_uploads(folders), "listing"))


def check_locations(clients: DataFrame) -> DataFrame:
    """Add ``location_found``: whether each client's ``location`` is an existing folder."""
    return clients.withColumn(
        "location_found", arrow_udf(_are_folders, "boolean")("location")
    )


class FolderZone:
    """A staged zone or archive that stores each object as a file for other systems to consume.

    Objects are written to ``object_path(name)``, sharded across 256 subfolders that tasks list in
    parallel. Files that another system writes directly to the root folder also belong to the zone.
    A Parquet ``Table`` packs many objects into one file and scales better to millions of objects.
    """

    def __init__(
        self, spark: SparkSession, location: str, name_column: str, time_column: str
    ):
        self.spark = spark
        self.location = location
        self._name = name_column
        self._time = time_column

    @classmethod
    def staged(cls, spark: SparkSession, location: str) -> "FolderZone":
        return cls(spark, location, "staged_name", "staged_at")

    @classmethod
    def archive(cls, spark: SparkSession, location: str) -> "FolderZone":
        return cls(spark, location, "raw_name", "archived_at")

    def read(self) -> DataFrame:
        """Read the current objects. An object is fetched only if a query needs its ``content``."""
        folders = self.spark.range(-1, ZONE_SHARDS).select(
            *aliased_exprs(
                label="''",
                location=text_literal(absolute_location(self.location)),
                folder="if(id < 0, '', format_string('%02x/', id))",
            )
        )
        columns = f"name AS {self._name}", f"modified_at AS {self._time}", _ADDRESS_EXPR
        listing = _list(folders).filter("is_file").selectExpr(*columns)
        return download(materialize(listing.dropDuplicates([self._name]), "listing"))

    def distinct(self, column: str) -> DataFrame:
        return self.read().select(column).distinct()

    def version(self) -> int:
        """Always return 0: names are checked at write time, so a plan cannot become stale."""
        return 0

    def append(self, rows: DataFrame, *, on_version: int | None = None) -> None:
        """Atomically write each row's ``content`` under its name, skipping names that exist.

        This is idempotent: a task retried after executor loss writes only the remaining objects.
        """
        write_objects = partial(
            _store_objects, location=absolute_location(self.location)
        )
        object_counts = rows.select(self._name, "content").mapInArrow(
            write_objects, "objects bigint"
        )
        object_counts.write.format("noop").mode("append").save()


def object_path(name: str) -> str:
    """Return an object's path in a zone, sharded by the low byte of its name's CRC-32 in hex."""
    return f"{zlib.crc32(name.encode()) % ZONE_SHARDS:02x}/{name}"


def store_object(
    file_system: fs.FileSystem, root: str, name: str, parts: Iterable[bytes]
) -> None:
    """Atomically write ``parts`` as one object in the zone at ``root``, unless it exists."""
    if "/" in name:
        raise ValueError(f"An object name may not hold a slash: {name!r}")
    target_path = f"{root}/{object_path(name)}"
    if any(
        info.is_file
        for info in file_system.get_file_info([target_path, f"{root}/{name}"])
    ):
        return
    temp_path = f"{root}/{_TEMP_DIR}/{uuid4().hex}"
    for path in (temp_path, target_path):
        file_system.create_dir(path.rpartition("/")[0])
    with file_system.open_output_stream(temp_path, compression=None) as sink:
        for part in parts:
            sink.write(part)
    file_system.move(temp_path, target_path)


def download(files: DataFrame) -> DataFrame:
    """Add the ``content`` at each row's address, in partitions of about ``BYTES_PER_TASK``."""
    total_bytes = files.selectExpr(
        f"coalesce(sum({ADDRESS_COLUMN}.size_bytes), 0)"
    ).first()[0]
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        total_bytes // BYTES_PER_TASK,
    )
    return files.repartition(num_partitions, ADDRESS_COLUMN).withColumn(
        "content", fetch_content_column()
    )


def fetch_content_column() -> Column:
    """Return a column of each file's bytes, null if the file was deleted after it was listed."""
    return arrow_udf(_fetch_objects, "binary")(
        f"{ADDRESS_COLUMN}.location", f"{ADDRESS_COLUMN}.path"
    )


def absolute_location(location: str) -> str:
    """Return a URI unchanged or make a path absolute, so every task resolves it the same way."""
    return location if ":/" in location else os.path.abspath(location)


def open_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to its Arrow file system and the path within it."""
    return fs.FileSystem.from_uri(absolute_location(location))


def _list_client_folders(spark: SparkSession, location: str) -> DataFrame:
    root = spark.range(1, numPartitions=1).select(
        *aliased_exprs(
            label="''", location=text_literal(absolute_location(location)), folder="''"
        )
    )
    upload_folder_expr = f"concat(name, '/{UPLOAD_FOLDER}/') AS folder"
    return (
        _list(root)
        .filter("NOT is_file")
        .selectExpr("name AS label", "location", upload_folder_expr)
    )


def _list_uploads(folders: DataFrame) -> DataFrame:
    entries = _list(
        folders.repartition(folders.sparkSession.sparkContext.defaultParallelism)
    )
    return entries.filter("is_file").selectExpr(
        f"concat(label, '/{UPLOAD_FOLDER}/', name) AS file_path",
        "label AS client_name",
        "name AS file_name",
        "modified_at",
        _ADDRESS_EXPR,
    )


def _list(folders: DataFrame) -> DataFrame:
    return folders.select(*_FOLDER_COLUMNS).mapInArrow(_list_folders, _LISTING_SCHEMA)


def _list_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for folder in (folder for batch in batches for folder in batch.to_pylist()):
        file_system, root = open_location(folder["location"])
        selector = fs.FileSelector(f"{root}/{folder['folder']}", allow_not_found=True)
        entries = file_system.get_file_info(selector)
        yield pa.record_batch(
            {column: pa.repeat(value, len(entries)) for column, value in folder.items()}
            | {
                "name": pa.array([entry.base_name for entry in entries], pa.string()),
                "is_file": pa.array([entry.is_file for entry in entries], pa.bool_()),
                "modified_at": pa.array(
                    [entry.mtime for entry in entries], pa.timestamp("us")
                ),
                "size_bytes": pa.array([entry.size for entry in entries], pa.int64()),
            }
        )


def _is_folder(location: str) -> bool:
    file_system, root = open_location(location)
    return file_system.get_file_info(root).type == fs.FileType.Directory


def _are_folders(locations: pa.Array) -> pa.Array:
    return pa.array(map(_is_folder, locations.to_pylist()), pa.bool_())


def _fetch_objects(locations: pa.Array, paths: pa.Array) -> pa.Array:
    resolved_locations = {
        location: open_location(location) for location in locations.unique().to_pylist()
    }

    def fetch(location: str, path: str) -> bytes | None:
        file_system, root = resolved_locations[location]
        try:
            with file_system.open_input_file(f"{root}/{path}") as source:
                return source.read()
        except FileNotFoundError:
            return None

    return pa.array(map(fetch, locations.to_pylist(), paths.to_pylist()), pa.binary())


def _store_objects(
    batches: Iterable[pa.RecordBatch], location: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = open_location(location)
    for batch in batches:
        for name, content in zip(batch[0].to_pylist(), batch[1]):
            store_object(file_system, root, name, [content.as_buffer()])
        yield pa.record_batch({"objects": [batch.num_rows]})
