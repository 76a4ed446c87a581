"""Count the tokens per document in flat, unindexed token files.

Each file contains only little-endian token ids, with an end-of-document (EOD) id after each
document. Files are split into blocks, and tasks scan each block for the EOD id in one vectorised
comparison. A prefix scan over one summary row per block then finds the start of any document that
crosses a block boundary. A file, or even one document, can therefore far exceed a task's memory.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from freightbook.functions.sql import aliased_exprs
from freightbook.llm.runtime import checkpoint_to_storage, prepare_session
from freightbook.operators.partitioning import repartition_without_coalescing
from freightbook.sources.filesystem import Folder, literal_path
from freightbook.sources.folders import absolute_location, open_location

BLOCK_TOKENS = 1 << 22


def count_document_tokens(
    spark: SparkSession,
    folder: str,
    eod_id: int,
    id_bytes: int = 2,
    file_pattern: str = "*.bin",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return each document's ``file``, index (``place``), ``start`` offset and ``n_tokens``.

    The EOD id is not counted, so two consecutive EOD ids delimit an empty document. Tokens after a
    file's last EOD id form a document with ``terminated`` false. An empty file has no documents,
    and a file truncated mid-token fails the job. ``folder`` is searched recursively, and ``file``
    is relative to it. Names starting with ``_`` or ``.`` are skipped as incomplete writes.
    """
    prepare_session(spark)
    folder, token_dtype = absolute_location(folder), np.dtype(f"<u{id_bytes}")
    reader = spark.read.format("binaryFile")
    files = reader.load(
        literal_path(folder), pathGlobFilter=file_pattern, recursiveFileLookup=True
    )
    depth = sum(map(bool, Folder(spark, folder).uri().split("/")))
    blocks = files.filter("length > 0").select(
        *aliased_exprs(
            file=f"regexp_replace(path, '^(?:[^/]+/+){{{depth}}}', '')",
            file_tokens=f"length DIV {id_bytes}",
            block_start=f"explode(sequence(0L, (length - 1) DIV {id_bytes}, {block_tokens}L))",
        )
    )
    document_ends = repartition_without_coalescing(
        blocks, "file", "block_start"
    ).mapInArrow(
        lambda batches: _find_document_ends(
            batches, folder, eod_id, token_dtype, block_tokens
        ),
        "file string, file_tokens long, block_start long, n_ends long, last_end long, "
        "ends array<long>",
    )
    return _merge_block_boundaries(
        checkpoint_to_storage(document_ends, "document-ends")
    )


def summarize_files(token_counts: DataFrame) -> DataFrame:
    """Aggregate document and token counts per file, with length statistics for sequence packing."""
    return token_counts.groupBy("file").agg(
        *aliased_exprs(
            n_docs="count(*)",
            n_tokens="sum(n_tokens)",
            n_empty="count_if(n_tokens = 0)",
            longest="max(n_tokens)",
            terminated="bool_and(terminated)",
        )
    )


def _merge_block_boundaries(blocks: DataFrame) -> DataFrame:
    preceding_window = """OVER (PARTITION BY file ORDER BY block_start
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    block_offsets = blocks.select(
        "file",
        "block_start",
        *aliased_exprs(
            docs_before=f"coalesce(sum(n_ends) {preceding_window}, 0)",
            end_before=f"coalesce(max(last_end) {preceding_window}, -1)",
        ),
    )
    documents_expr = """inline(transform(ends, (stop, at) -> struct(
        docs_before + at AS place, coalesce(get(ends, at - 1), end_before) + 1 AS start, stop)))"""
    return (
        blocks.join(block_offsets, ["file", "block_start"])
        .selectExpr("file", "file_tokens", f"{documents_expr} AS (place, start, stop)")
        .selectExpr(
            "file",
            "place",
            "start",
            "stop - start AS n_tokens",
            "stop < file_tokens AS terminated",
        )
    )


def _find_document_ends(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    eod_id: int,
    token_dtype: np.dtype,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each block in which a document ends, with the token offsets of the ends in the file."""
    file_system, root = open_location(folder)
    for block in (block for batch in batches for block in batch.to_pylist()):
        block_start = block["block_start"]
        with file_system.open_input_file(f"{root}/{block['file']}") as source:
            content = source.read_at(
                block_tokens * token_dtype.itemsize, block_start * token_dtype.itemsize
            )
        if len(content) % token_dtype.itemsize:
            raise ValueError(f"{block['file']} stops in the middle of an id.")
        token_ids = np.frombuffer(content, token_dtype)
        ends = block_start + np.flatnonzero(token_ids == eod_id)
        if (
            block_start + len(token_ids) == block["file_tokens"]
            and token_ids[-1] != eod_id
        ):
            ends = np.append(ends, block["file_tokens"])
        if len(ends):
            end_columns = {"n_ends": len(ends), "last_end": ends[-1], "ends": ends}
            yield pa.RecordBatch.from_pylist([block | end_columns])
