"""Publish manifests that list a table's current data files for external readers.

The table directory also contains superseded files and incomplete writes, so scanning all of it
returns duplicate rows. Reading only the files in the highest-numbered manifest avoids that::

    _current/00000042.json     {"files": ["/feed/invoice_facts/commit-00000041/...", ...]}

Manifests are written atomically and are immutable. If a job fails before publishing, the latest
manifest still describes a valid snapshot of the table.
"""

import json
from contextlib import suppress

from pyspark.sql import SparkSession

from freightbook.sources.filesystem import Folder
from freightbook.sources.table import Table

_FILE_LIST_DIR = "_current"


def publish_file_list(table: Table) -> None:
    """Write a manifest of the table's current data files, unless this version already has one."""
    folder = Folder(table.spark, table.uri)
    manifest_path = f"{_FILE_LIST_DIR}/{table.version():08d}.json"
    if not folder.exists(manifest_path):
        files = sorted(path.removeprefix("file://") for path in table.data_files())
        with suppress(FileExistsError):
            folder.create(manifest_path, json.dumps({"files": files}, indent=1))


def read_published_files(spark: SparkSession, table_path: str) -> list[str]:
    """Return the files in the latest manifest as an external reader would, or [] without one."""
    folder = Folder(spark, table_path)
    manifests = [
        name for name in folder.names(_FILE_LIST_DIR) if name.endswith(".json")
    ]
    return (
        json.loads(folder.read(f"{_FILE_LIST_DIR}/{manifests[-1]}"))["files"]
        if manifests
        else []
    )
