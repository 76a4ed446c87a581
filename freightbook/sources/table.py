"""A Parquet table with atomic writes.

A plain append can fail with only some of its files written, and the partially loaded batch would
then be skipped permanently as already loaded. Each write therefore goes to its own folder and
becomes visible only once a small, numbered commit file references it::

    commit-00000001/rows-<id>/part-*.parquet
    commit-00000001/commit.json

Only one writer can create the commit file for the next version, so concurrent writers are safe. A
commit that replaces files lists the earlier files it retains, and reads replay the commit log only
back to the latest such commit. Writes never overwrite or delete files, so a DataFrame from ``read``
is a consistent snapshot, even while the same job writes to the table.
"""

import json
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from freightbook.operators.joins import semi_join, anti_join
from freightbook.sources.conflicts import WriteConflict, retry_on_conflict
from freightbook.sources.filesystem import Folder, literal_path
from freightbook.sources.scratch import remove_if_created_by_run, write_new_parquet

_COMMIT_PREFIX = "commit-"


@dataclass(frozen=True)
class _Commit:
    """Commit metadata: the data folder (``rows``), retained files (``keeps``) and ``progress``.

    ``keeps`` is None if all earlier data files are retained. Its paths are relative to the table's
    parent folder where possible, so that a feed can be moved.
    """

    rows: str
    keeps: list[str] | None = None
    progress: dict[str, int] = field(default_factory=dict)


class Table:
    """A table stored under ``path``, layered on an optional read-only Parquet ``base``.

    A table that does not exist yet reads as empty. A write may include ``progress`` offsets, such
    as ``{"uploads": 7}``. They are committed with the rows, so a restarted job can resume from them.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, base: str | None = None
    ):
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, path)
        self.uri = self._folder.uri()
        self._parent = self.uri.rpartition("/")[0] + "/"
        self._base = [base] if base else []
        self._known_commits: dict[int, _Commit] = {}

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.read_files(self._sources())

    def read_files(self, paths: Collection[str]) -> DataFrame:
        """Read the given data files or folders."""
        if not paths:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(literal_path, paths))

    def branch(self, path: str) -> "Table":
        """Return a shallow clone under ``path`` that starts from the current rows without a copy."""
        branch = Table(self.spark, path, self.schema)
        branch._base = self._sources()
        return branch

    def written_since(self, version: int) -> DataFrame:
        """Return the rows written after ``version``, without scanning older commits."""
        newer_commits = (
            commit
            for commit_version, commit in self._commits().items()
            if commit_version > version
        )
        return self.read_files([self._path(commit.rows) for commit in newer_commits])

    def distinct(self, column: str) -> DataFrame:
        """Return the distinct values of a column."""
        return self.read().select(column).distinct()

    def version(self) -> int:
        """Return the latest commit version, or 0 if there are no commits."""
        return max(self._commits(), default=0)

    def progress(self, name: str) -> int:
        """Return the highest progress offset committed under ``name``, or 0 if there is none."""
        return max(
            (commit.progress.get(name, 0) for commit in self._commits().values()),
            default=0,
        )

    def data_files(self) -> list[str]:
        """Return the paths of the current data files."""
        return _input_file_paths(self.read())

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each current data file."""
        files = self.data_files()
        if not files:
            return {}
        listing = self.spark.read.format("binaryFile").load(
            list(map(literal_path, files))
        )
        sizes = dict(
            listing.selectExpr("substring_index(path, '/', -1)", "length").collect()
        )
        return {path: sizes[_file_name(path)] for path in files}

    def append(
        self,
        rows: DataFrame,
        progress: dict[str, int] | None = None,
        on_version: int | None = None,
    ) -> None:
        """Append rows, matching columns by name. ``on_version``, if set, must be the latest version."""
        self._commit(rows, on_version, progress=progress or {})

    def replace(self, keys: DataFrame, rows: DataFrame | None = None) -> None:
        """Atomically delete every row that matches ``keys`` and insert ``rows``."""

        def delete_and_insert(existing_rows: DataFrame) -> DataFrame:
            retained_rows = anti_join(existing_rows, keys)
            return (
                retained_rows
                if rows is None
                else retained_rows.unionByName(rows.select(existing_rows.columns))
            )

        self.rewrite(keys, delete_and_insert)

    def rewrite(
        self,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        progress: dict[str, int] | None = None,
    ) -> None:
        """Rewrite the data files that contain any of the keys, applying ``transform`` to their rows.

        Other files are scanned for their key columns only and left unchanged. The driver collects
        at most one name per data file, which Spark has already listed to plan the scan.
        """
        current_rows, affected_files = self.read(), []
        if files := _input_file_paths(current_rows):
            keys_with_file = current_rows.selectExpr(
                *keys.columns, "_metadata.file_name AS data_file"
            )
            matched_files = (
                semi_join(keys_with_file, keys).select("data_file").distinct().collect()
            )
            matched_names = {unquote(name) for (name,) in matched_files}
            affected_files = [
                path for path in files if _file_name(path) in matched_names
            ]
        self.replace_files(
            affected_files, transform(self.read_files(affected_files)), progress
        )

    def replace_files(
        self,
        paths: Collection[str],
        rows: DataFrame,
        progress: dict[str, int] | None = None,
    ) -> None:
        """Atomically replace the given current data files with ``rows``."""
        version = self.version()
        current_files = set(self.data_files())
        if not current_files.issuperset(paths):
            raise WriteConflict(
                f"Another run has replaced some of these files of {self.uri}."
            )
        retained_files = [
            path.removeprefix(self._parent)
            for path in sorted(current_files.difference(paths))
        ]
        self._commit(rows, version, keeps=retained_files, progress=progress or {})

    def leftovers(self) -> list[str]:
        """List replaced data files and uncommitted writes, which the table's owner may delete."""
        committed_dirs = {commit.rows for commit in self._commits().values()}
        entries = (
            f"{commit_dir}/{name}"
            for commit_dir in self._listed()
            for name in self._folder.names(commit_dir)
        )
        uncommitted_dirs = [
            self._path(name)
            for name in entries
            if "/rows" in name and name not in committed_dirs
        ]
        return sorted(
            {*_input_file_paths(self.written_since(0)), *uncommitted_dirs}
            - set(self.data_files())
        )

    def free_space(self) -> None:
        """Delete the unreferenced files written by this run. Earlier reads may then fail."""
        remove_if_created_by_run(self.spark, self.leftovers())

    def _commit(self, rows: DataFrame, on_version: int | None, **metadata) -> None:
        next_version = self._next_number(on_version)
        commit = _Commit(
            f"{_COMMIT_PREFIX}{next_version:08d}/rows-{uuid4().hex}", **metadata
        )
        write_new_parquet(
            rows.to(StructType.fromDDL(self.schema)), self._path(commit.rows)
        )
        retry_on_conflict(lambda: self._record(self._next_number(on_version), commit))

    def _next_number(self, on_version: int | None) -> int:
        if on_version not in (None, version := self.version()):
            raise WriteConflict(f"{self.uri} is no longer at version {on_version}.")
        return version + 1

    def _record(self, version: int, commit: _Commit) -> None:
        try:
            self._folder.create(
                _commit_metadata_path(version), json.dumps(asdict(commit))
            )
        except FileExistsError as error:
            raise WriteConflict(
                f"Another run made version {version} of {self.uri}."
            ) from error

    def _sources(self) -> list[str]:
        data_dirs = []
        for _, commit in sorted(self._commits().items(), reverse=True):
            data_dirs.append(self._path(commit.rows))
            if commit.keeps is not None:
                return [
                    p if "://" in p else self._parent + p for p in commit.keeps
                ] + data_dirs
        return self._base + data_dirs

    def _listed(self) -> list[str]:
        return [
            name for name in self._folder.names() if name.startswith(_COMMIT_PREFIX)
        ]

    def _commits(self) -> dict[int, _Commit]:
        """Refresh and return the cached commits, keyed by version.

        The folder is listed only while the cache is empty. Later versions are contiguous, so they
        can be looked up directly.
        """
        if not self._known_commits:
            for name in self._listed():
                self._learn(int(name.removeprefix(_COMMIT_PREFIX)))
        while self._known_commits and self._learn(max(self._known_commits) + 1):
            pass
        return self._known_commits

    def _learn(self, version: int) -> bool:
        if commit_exists := self._folder.exists(
            metadata_path := _commit_metadata_path(version)
        ):
            metadata = {"rows": f"{_COMMIT_PREFIX}{version:08d}/rows"} | json.loads(
                self._folder.read(metadata_path)
            )
            self._known_commits[version] = _Commit(**metadata)
        return commit_exists

    def _path(self, name: str) -> str:
        return f"{self.uri}/{name}"


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame in a form that lets the optimizer eliminate joins against it."""
    return (
        spark.range(1)
        .selectExpr(f"inline(array(CAST(NULL AS STRUCT<{schema}>)))")
        .limit(0)
    )


def _input_file_paths(rows: DataFrame) -> list[str]:
    return [unquote(uri) for uri in rows.inputFiles()]


def _file_name(path: str) -> str:
    return path.rpartition("/")[2]


def _commit_data_path(version: int) -> str:
    return f"{_COMMIT_PREFIX}{version:08d}/rows"


def _commit_metadata_path(version: int) -> str:
    return f"{_COMMIT_PREFIX}{version:08d}/commit.json"
