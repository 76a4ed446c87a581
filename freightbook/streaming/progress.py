"""Run streaming queries and pass their output to a batch function exactly once."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from freightbook.session import settings, get_unset_defaults
from freightbook.sources.filesystem import Folder, literal_path
from freightbook.sources.scratch import is_local, scratch_scope
from freightbook.sources.table import Table

# These streams never evict state, so on a cluster keep it on disk rather than on the heap.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# The file sink's metadata log lists each batch's files. Every tenth log file is a compaction
# that also includes all earlier entries.
_SINK_LISTS = "rows/_spark_metadata"
_CUMULATIVE = ".compact"


def catch_up(stream: DataFrame, checkpoint: str, **sink: str) -> None:
    """Resume a stream from its checkpoint, process all available data, and stop.

    ``sink`` holds arguments of ``DataStreamWriter.start``, such as ``format`` and ``path``.
    """
    with _managed_query(stream, {"availableNow": True}, checkpoint, **sink) as query:
        query.awaitTermination()


@contextmanager
def _managed_query(
    stream: DataFrame, trigger: dict, checkpoint: str, **sink: str
) -> Iterator[StreamingQuery]:
    with settings(stream.sparkSession, _state_store_defaults(stream.sparkSession)):
        query = stream.writeStream.trigger(**trigger).start(
            checkpointLocation=checkpoint, **sink
        )
    try:
        yield query
    finally:
        query.stop()


def _state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for the state store provider or partition count.

    Neither can be changed once the checkpoint has been created.
    """
    if is_local(spark):
        num_cores = str(spark.sparkContext.defaultParallelism)
        return get_unset_defaults(spark, {"spark.sql.shuffle.partitions": num_cores})
    return get_unset_defaults(spark, STATE_ON_DISK)


class MicroBatchJournal:
    """Passes a stream's output to a batch function, one numbered batch at a time.

    Spark's file sink writes each output row exactly once. A journal batch (recorded under
    ``deliveries/``) consists of the files the sink has committed since the previous one, and only
    those are read. An interrupted batch is replayed with the same ID and rows before the next one
    starts. This matches the guarantee of ``foreachBatch`` without the listening port that it
    opens in Python.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self._sink = dict(
            checkpoint=f"{root}/checkpoint", format="parquet", path=f"{root}/rows"
        )
        self._query: StreamingQuery | None = None
        self._handled = max(map(int, self._folder.names("handled")), default=0)

    def process(
        self, stream: DataFrame, batch_fn: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``batch_fn(batch_df, batch_id)`` on the stream's new rows, if there are any."""
        self._hand_over(stream.schema, batch_fn)
        if self._query is None:
            catch_up(stream, **self._sink)
        else:
            self._query.processAllAvailable()
        self._close_delivery(self._finished_by_sink)
        self._hand_over(stream.schema, batch_fn)

    def process_table(
        self, table: Table, batch_fn: Callable[[DataFrame, int], None]
    ) -> None:
        """Process a table incrementally, without running a streaming query.

        The first batch is a full snapshot; later batches hold the rows of subsequent writes.
        """

        def list_new_files(last_batch: dict) -> tuple[int, list[str]]:
            version = table.version()
            df = (
                table.read()
                if last_batch["batch"] < 0
                else table.written_since(last_batch["batch"])
            )
            return version, df.inputFiles()

        self._hand_over(table.schema, batch_fn)
        self._close_delivery(list_new_files)
        self._hand_over(table.schema, batch_fn)

    @contextmanager
    def following(self, stream: DataFrame, seconds: float) -> Iterator[None]:
        """Keep one query running within the context, so ``process`` does not start its own.

        ``seconds`` is the query's trigger interval.
        """
        trigger = {"processingTime": f"{round(1000 * seconds)} milliseconds"}
        try:
            with _managed_query(stream, trigger, **self._sink) as self._query:
                yield
        finally:
            self._query = None

    @cached_property
    def name(self) -> str:
        """The unique name under which a table tracks the batches applied from this journal.

        A recreated journal restarts its batch IDs at 1, so it gets a new name, even in the same
        folder.
        """
        if not self._folder.exists("name"):
            self._folder.create("name", f"journal-{uuid4().hex}")
        return self._folder.read("name")

    def handled(self) -> int:
        """Return the ID of the last fully processed batch."""
        while self._folder.exists(f"handled/{self._handled + 1}"):
            self._handled += 1
        return self._handled

    def _close_delivery(
        self, list_new_files: Callable[[dict], tuple[int, list[str]]]
    ) -> None:
        """Persist the immutable file list of the next batch, if there are new files."""
        last_batch = self._delivery(self.handled())
        end_offset, files = list_new_files(last_batch)
        if files:
            record = dict(
                batch=end_offset,
                files_so_far=last_batch["files_so_far"] + len(files),
                files=files,
            )
            self._folder.create(f"deliveries/{self.handled() + 1}", json.dumps(record))

    def _finished_by_sink(self, last_batch: dict) -> tuple[int, list[str]]:
        log_names = (
            name for name in self._folder.names(_SINK_LISTS) if name[0].isdigit()
        )
        logs_by_id = {int(name.removesuffix(_CUMULATIVE)): name for name in log_names}
        files = []
        latest_id = max(logs_by_id, default=-1)
        for name in (
            logs_by_id[log_id] for log_id in range(latest_id, last_batch["batch"], -1)
        ):
            entries = self._folder.read(f"{_SINK_LISTS}/{name}").splitlines()[1:]
            files[:0] = (json.loads(entry)["path"] for entry in entries)
            if name.endswith(_CUMULATIVE):
                return latest_id, files[last_batch["files_so_far"] :]
        return latest_id, files

    def _hand_over(
        self, schema: StructType | str, batch_fn: Callable[[DataFrame, int], None]
    ):
        """Process the pending batch (recorded but not yet processed), if there is one."""
        batch_id = self.handled() + 1
        if not self._folder.exists(f"deliveries/{batch_id}"):
            return
        files = (
            literal_path(unquote(uri)) for uri in self._delivery(batch_id)["files"]
        )
        batch_df = self.spark.read.schema(schema).parquet(*files)
        if not batch_df.isEmpty():
            with scratch_scope(self.spark):
                batch_fn(batch_df, batch_id)
        self._folder.create(f"handled/{batch_id}")

    def _delivery(self, number: int) -> dict:
        if not number:
            return {"batch": -1, "files_so_far": 0}
        return json.loads(self._folder.read(f"deliveries/{number}"))
