"""Store a tokenized corpus as binary shards that give a trainer random access to documents.

Shard layout, in order and little-endian:

1. the concatenated token ids of its documents, as 16-bit integers if they fit, otherwise 32-bit;
2. the document offsets into that array, Elias-Fano encoded (about 12 bits each instead of 64);
3. each ``doc_id`` minus the first, encoded the same way; documents with a null id come last;
4. a fixed-size footer (``_FOOTER``).

The Parquet table ``manifest`` lists the shards in order and is written last. Each task attempt
writes to unique file names, so orphaned files from a lost executor are never read.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import count
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, spark_partition_id, xxhash64

from freightbook.llm.arrays import lengths_to_offsets, pack
from freightbook.llm.chunks import LibraryEncoder
from freightbook.llm.corpus import select_id_and_text
from freightbook.llm.elias_fano import EliasFano
from freightbook.llm.runtime import checkpoint_to_storage, prepare_session
from freightbook.operators.ordering import with_running_total
from freightbook.operators.partitioning import repartition_without_coalescing
from freightbook.sources.filesystem import Folder
from freightbook.sources.folders import absolute_location, open_location

SHARD_TOKENS = 1 << 26
SHARD_DOCUMENTS = 1 << 18
MANIFEST = "manifest"

_MAGIC = b"EFTOKEN1"
# Byte sizes of the token, offset and doc_id sections; first doc_id; bytes per token; magic number.
_FOOTER = struct.Struct("<QIIqB8s")
_TOKENS_PER_READ = 1 << 20

# (doc_ids, concatenated token ids, token count per document)
_EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eod_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each text in full, append ``eod_id``, and write shards sorted by ``doc_id``.

    A null or empty text produces only the end-of-document id. Rows with the same id are all
    written, ordered by text hash, and null ids sort last. A shard is closed after the batch that
    reaches ``shard_tokens``. Raises ``FileExistsError`` if the folder already contains a dataset.
    Empty input reads back as no rows, and other columns are ignored regardless of their names.
    """
    spark, folder = docs.sparkSession, absolute_location(folder)
    if Folder(spark, folder).exists(MANIFEST):
        raise FileExistsError(f"{folder}/{MANIFEST}")
    prepare_session(spark)
    encoder = LibraryEncoder(tokenizer_path)
    token_dtype = np.dtype(
        "<u2" if max(encoder.vocabulary_size - 1, eod_id) < 2**16 else "<u4"
    )
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def encode(batch: pa.RecordBatch) -> _EncodedBatch:
        token_ids, offsets = broadcast_encoder.value.encode(batch["text"])
        terminated_ids = np.insert(token_ids.astype(token_dtype), offsets[1:], eod_id)
        return batch["doc_id"], terminated_ids, np.diff(offsets) + 1

    sort_keys = [asc_nulls_last("doc_id"), "tie_break"]
    texts = select_id_and_text(docs).withColumn("tie_break", xxhash64("text"))
    # The order of identical rows does not matter, so split them by input partition to avoid skew.
    shards = (
        texts.withColumn("origin", spark_partition_id())
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            lambda batches: _write_shards(map(encode, batches), folder, shard_tokens),
            "task long, part long, file string, n_docs long, n_tokens long",
        )
    )
    shard_offsets = with_running_total(
        checkpoint_to_storage(shards, "shards"), ["task", "part"], "n_tokens", "end"
    )
    manifest = shard_offsets.selectExpr(
        "file", "end - n_tokens AS start", "n_tokens", "n_docs"
    )
    manifest.write.parquet(f"{folder}/{MANIFEST}")


def read_token_shards(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, token ``ids`` and ``start`` (its corpus-wide token offset).

    ``ids`` is an array or, if ``packed``, the bytes of little-endian unsigned 32-bit integers.
    """
    prepare_session(spark)
    folder = absolute_location(folder)
    manifest = spark.read.schema("file string, start long").parquet(
        f"{folder}/{MANIFEST}"
    )
    return repartition_without_coalescing(manifest, "file").mapInArrow(
        lambda batches: _read_shards(batches, folder, packed),
        f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}",
    )


class TokenShard:
    """Random-access reader for one shard. Only its two small indexes are held in memory."""

    def __init__(self, source: pa.NativeFile):
        footer = source.read_at(_FOOTER.size, max(0, source.size() - _FOOTER.size))
        if len(footer) < _FOOTER.size or not footer.endswith(_MAGIC):
            raise ValueError("This is not a whole token shard.")
        token_bytes, boundary_bytes, doc_id_bytes, self._first_id, itemsize, _ = (
            _FOOTER.unpack(footer)
        )
        indexes = source.read_at(boundary_bytes + doc_id_bytes, token_bytes)
        self._boundaries = EliasFano.from_bytes(indexes[:boundary_bytes])
        self._doc_ids = EliasFano.from_bytes(indexes[boundary_bytes:])
        self._id_type = np.dtype(f"<u{itemsize}")
        self._source = source

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def __getitem__(self, place: int) -> np.ndarray:
        """Return the token ids of the document at index ``place``, with one select and one read."""
        return self.read(place, place + 1)[0]

    def offsets(self, start: int, stop: int) -> np.ndarray:
        """Return the token offsets of documents ``[start, stop)``, plus the end of the last one."""
        return self._boundaries.select(start, stop + 1).astype(np.int64)

    def read(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and ``offsets`` of documents ``[start, stop)``."""
        offsets = self.offsets(start, stop)
        itemsize = self._id_type.itemsize
        content = self._source.read_at(
            itemsize * (offsets[-1] - offsets[0]), itemsize * offsets[0]
        )
        return np.frombuffer(content, self._id_type), offsets

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the ``doc_id`` values of documents ``[start, stop)``."""
        n_non_null = self._doc_ids.count
        relative_ids = self._doc_ids.select(
            min(start, n_non_null), min(stop, n_non_null)
        ).view(np.int64)
        null_ids = pa.nulls(stop - start - len(relative_ids), pa.int64())
        return pa.concat_arrays([pa.array(relative_ids + self._first_id), null_ids])


def _write_shards(
    encoded_batches: Iterator[_EncodedBatch], folder: str, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    file_system, root = open_location(folder)
    file_system.create_dir(root)
    partition_id = TaskContext.get().partitionId()
    for part in count():
        if (first_batch := next(encoded_batches, None)) is None:
            return
        file_name = f"{partition_id:06d}-{part:04d}-{uuid4().hex}.tokens"
        with file_system.open_output_stream(
            f"{root}/{file_name}", compression=None
        ) as sink:
            stats = _write_shard(sink, first_batch, encoded_batches, shard_tokens)
        yield pa.RecordBatch.from_pylist(
            [{"task": partition_id, "part": part, "file": file_name} | stats]
        )


def _write_shard(
    sink: pa.NativeFile,
    batch: _EncodedBatch | None,
    remaining_batches: Iterator[_EncodedBatch],
    shard_tokens: int,
) -> dict[str, int]:
    doc_ids, lengths, n_tokens = [], [], 0
    while batch:
        batch_doc_ids, token_ids, batch_lengths = batch
        sink.write(token_ids)
        doc_ids += batch_doc_ids.drop_null().to_pylist()
        lengths += batch_lengths.tolist()
        n_tokens += len(token_ids)
        is_full = n_tokens >= shard_tokens or len(lengths) >= SHARD_DOCUMENTS
        batch = None if is_full else next(remaining_batches, None)

    first_doc_id = doc_ids[0] if doc_ids else 0
    boundary_index = EliasFano.of(lengths_to_offsets(lengths)).to_bytes()
    doc_id_index = EliasFano.of(
        (np.array(doc_ids, np.int64) - first_doc_id).view(np.uint64)
    ).to_bytes()
    section_sizes = (
        n_tokens * token_ids.itemsize,
        len(boundary_index),
        len(doc_id_index),
    )
    sink.write(
        boundary_index
        + doc_id_index
        + _FOOTER.pack(*section_sizes, first_doc_id, token_ids.itemsize, _MAGIC)
    )
    return {"n_docs": len(lengths), "n_tokens": n_tokens}


def _read_shards(
    batches: Iterable[pa.RecordBatch], folder: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    file_system, root = open_location(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with file_system.open_input_file(f"{root}/{entry['file']}") as source:
            shard = TokenShard(source)
            doc_offsets, start = shard.offsets(0, len(shard))[:-1], 0
            while start < len(shard):
                stop = int(
                    np.searchsorted(doc_offsets, doc_offsets[start] + _TOKENS_PER_READ)
                )
                token_ids, offsets = shard.read(start, stop)
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids(start, stop),
                        "start": entry["start"] + offsets[:-1],
                        "ids": _build_ids_column(
                            token_ids, offsets - offsets[0], packed
                        ),
                    }
                )
                start = stop


def _build_ids_column(
    token_ids: np.ndarray, offsets: np.ndarray, packed: bool
) -> pa.Array:
    if packed:
        return pack(token_ids.astype("<u4"), offsets)
    return pa.ListArray.from_arrays(offsets, token_ids.astype(np.int32))
