"""Streaming monitors for duplicate uploads, upload sessions, file completeness and the archive SLA."""

from pyspark.sql import DataFrame, SparkSession

from freightbook.config import DEFAULT_FEED, FeedConfig
from freightbook.functions.dates import seconds_between
from freightbook.functions.names import file_hash, has_skipped_prefix, raw_name
from freightbook.functions.sql import first_matching_label, aliased_exprs
from freightbook.sources.filesystem import Folder
from freightbook.sources.table import empty_table
from freightbook.streaming.aggregate import Measure, RunningAggregate
from freightbook.streaming.progress import catch_up

SESSION_GAP_MINUTES = 30
ARCHIVE_SLA_HOURS = 48


class ContentHashRegistry:
    """Tracks the distinct file contents uploaded by each client. Stores hashes, never the content."""

    def __init__(self, spark: SparkSession, root: str):
        measures = {
            "copies": Measure("bigint", "count(*)", "sum(copies)"),
            "earliest": Measure(
                "struct<modified_at: timestamp_ntz, file_name: string>",
                "min(struct(modified_at, file_name))",
                "min(earliest)",
            ),
            "last_seen": Measure("timestamp_ntz", "max(modified_at)", "max(last_seen)"),
            "size_bytes": Measure("int", "max(size_bytes)", "max(size_bytes)"),
        }
        keys = "client_name string, filehash string"
        self._contents = RunningAggregate(spark, root, keys, measures)

    def advance(self, uploads: DataFrame) -> None:
        derived_cols = aliased_exprs(filehash=file_hash(), size_bytes="length(content)")
        self._contents.update(
            uploads.select("client_name", "file_name", "modified_at", *derived_cols)
        )

    def read(self) -> DataFrame:
        """Return the copy count, first and last seen times, and wasted bytes per client and hash."""
        return self._contents.read().selectExpr(
            "client_name",
            "filehash",
            "copies",
            "earliest.file_name AS first_file",
            "earliest.modified_at AS first_seen",
            "last_seen",
            "size_bytes * (copies - 1) AS wasted_bytes",
        )


class UploadSessions:
    """Sessionizes each client's uploads, allowing at most 30 minutes between consecutive uploads.

    The stream aggregates uploads per client and 30-minute slot, since uploads in the same slot
    always share a session. Slots are merged into sessions at read time, so a late file can still
    bridge two sessions, and the number of slots bounds a task's input even for the busiest client.
    """

    def __init__(self, spark: SparkSession, root: str):
        measures = {
            "first_upload": Measure(
                "timestamp_ntz", "min(modified_at)", "min(first_upload)"
            ),
            "last_upload": Measure(
                "timestamp_ntz", "max(modified_at)", "max(last_upload)"
            ),
            "files": Measure("bigint", "count(*)", "sum(files)"),
            "total_bytes": Measure("bigint", "sum(size_bytes)", "sum(total_bytes)"),
        }
        self._slots = RunningAggregate(
            spark, root, "client_name string, slot bigint", measures
        )

    def advance(self, uploads: DataFrame) -> None:
        seconds = seconds_between("TIMESTAMP_NTZ '0001-01-01 00:00:00'", "modified_at")
        slot = f"{seconds} DIV {SESSION_GAP_MINUTES * 60}"
        derived_cols = aliased_exprs(slot=slot, size_bytes="length(content)")
        self._slots.update(uploads.select("client_name", "modified_at", *derived_cols))

    def read(self) -> DataFrame:
        """Return one row per session, including each client's open session."""
        client_window = "OVER (PARTITION BY client_name ORDER BY slot)"
        session_expiry = (
            f"lag(last_upload) {client_window} + INTERVAL {SESSION_GAP_MINUTES} MINUTES"
        )
        return (
            self._slots.read()
            .select(
                "*", *aliased_exprs(starts_session=f"first_upload > {session_expiry}")
            )
            .select(
                "*", *aliased_exprs(session=f"count_if(starts_session) {client_window}")
            )
            .groupBy("client_name", "session")
            .agg(
                *aliased_exprs(
                    first_upload="min(first_upload)",
                    last_upload="max(last_upload)",
                    files="sum(files)",
                    total_bytes="sum(total_bytes)",
                )
            )
            .drop("session")
        )


class BatchProgress:
    """Counts the records received for each staged file, regardless of arrival order."""

    def __init__(self, spark: SparkSession, root: str):
        measures = {
            "records": Measure("bigint", "count(*)", "sum(records)"),
            "first_record_no": Measure(
                "bigint", "min(record_no)", "min(first_record_no)"
            ),
            "last_record_no": Measure(
                "bigint", "max(record_no)", "max(last_record_no)"
            ),
        }
        keys = "staged_name string, controlno bigint"
        self._shares = RunningAggregate(spark, root, keys, measures)

    def advance(self, lines: DataFrame) -> None:
        self._shares.update(lines.select("staged_name", "controlno", "record_no"))

    def against(self, ledger: DataFrame) -> DataFrame:
        """Reconcile each file's record count with the ledger, using its first record's control number."""
        status = first_matching_label(
            unknown="recordcount IS NULL",
            complete="received = recordcount",
            short="received < recordcount",
            otherwise="over",
        )
        return (
            self._shares.read()
            .groupBy("staged_name")
            .agg(
                *aliased_exprs(
                    controlno="min_by(controlno, first_record_no)",
                    received="sum(records)",
                    last_record_no="max(last_record_no)",
                )
            )
            .join(ledger, "controlno", "left")
            .select(
                "staged_name",
                "controlno",
                "received",
                "last_record_no",
                *aliased_exprs(expected="recordcount", status=status),
            )
        )


class ArchiveSlaMonitor:
    """Tracks whether each upload was archived within the 48-hour SLA.

    A stream-stream outer join would emit an unmatched upload only after a watermark had ruled out a
    match. Instead, each upload is logged on arrival, and again if it joins to its archive object.
    """

    _EVENTS = "file_path string, modified_at timestamp_ntz, archived_at timestamp_ntz"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        registry: DataFrame,
        feed: FeedConfig = DEFAULT_FEED,
    ):
        self.spark = spark
        self._folder = Folder(spark, root)
        self._registry = registry
        self._feed = feed

    def advance(self, uploads: DataFrame, archive: DataFrame) -> None:
        """Process new rows from both streams. Either side of a match may arrive first."""
        eligible_uploads = (
            uploads.filter(f"NOT {has_skipped_prefix(self._feed)}")
            .join(self._registry, "client_name")
            .select("file_path", "modified_at", *aliased_exprs(raw_name=raw_name()))
        )
        archived_on_time = eligible_uploads.join(
            archive.select("raw_name", "archived_at"), "raw_name"
        ).filter(
            f"archived_at BETWEEN modified_at AND modified_at + INTERVAL {ARCHIVE_SLA_HOURS} HOURS"
        )
        events = archived_on_time.unionByName(
            eligible_uploads, allowMissingColumns=True
        ).drop("raw_name")
        root = self._folder.path
        catch_up(events, f"{root}/checkpoint", format="parquet", path=f"{root}/events")

    def read(self) -> DataFrame:
        """Return one row per upload, with its archive time and delay if it met the SLA."""
        events = empty_table(self.spark, self._EVENTS)
        if self._folder.exists("events"):
            events = self.spark.read.schema(self._EVENTS).parquet(
                f"{self._folder.path}/events"
            )
        return events.groupBy("file_path", "modified_at").agg(
            *aliased_exprs(
                on_time="count(archived_at) > 0",
                archived_at="min(archived_at)",
                delay_seconds=seconds_between("modified_at", "min(archived_at)"),
            )
        )
