"""Load-equivalent validation of client files of any size, for jobs that bypass the staged zone."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from freightbook.config import FeedConfig
from freightbook.functions.names import file_hash
from freightbook.functions.sql import first_matching_label, aliased_exprs
from freightbook.operators.csv_files import parse_files, read_records
from freightbook.operators.csv_ranges import read_chunks_as_csv
from freightbook.operators.facts import (
    validate_originals,
    conform_to_fact_schema,
    extract_facts_from_originals,
)
from freightbook.schemas import INVOICE_COLUMNS
from freightbook.sources.chunks import copy_chunks_to_scratch
from freightbook.sources.contents import ORIGIN, FileSource
from freightbook.sources.scratch import materialize

_KEYS = ("controlno", "client_id")


@dataclass(frozen=True)
class CheckedOriginals:
    """Materialized ``files`` with their ``filehash``, ``recordcount`` and validity (``sound``)."""

    files: DataFrame
    chunks: DataFrame | None
    key: str
    feed: FeedConfig

    @classmethod
    def of(
        cls, requested: DataFrame, source: FileSource, feed: FeedConfig
    ) -> "CheckedOriginals":
        """Read and validate the files, if any, for rows with a ``controlno`` and ``client_id``."""
        selection = source.named_by(requested)
        chunks = source.chunks(selection)
        if chunks is not None and source.is_real:
            chunks = copy_chunks_to_scratch(chunks)

        def validate(files: DataFrame) -> DataFrame:
            error_reason = first_matching_label(
                vanished="content IS NULL",
                malformed_csv="recordcount > 0 AND NOT sound",
            )
            return validate_originals(files, feed).select(
                "*", *aliased_exprs(filehash=file_hash(), flaw=error_reason)
            )

        validated = source.examine(selection, chunks, validate, "flaw")
        return cls(
            materialize(validated, "checked-originals"), chunks, source.key, feed
        )

    def facts(self, files: DataFrame) -> DataFrame:
        """Extract fact rows from a subset of the valid files, using the exact bytes validated."""
        small_file_facts = extract_facts_from_originals(
            files.filter(f"NOT {ORIGIN}.is_large"), self.feed
        )
        if self.chunks is None:
            return small_file_facts
        chunks = self.chunks.join(
            files.selectExpr(f"{self.key} AS name", *_KEYS), "name"
        )
        csv_chunks = read_chunks_as_csv(materialize(chunks, "chunks"), self.key)
        parsed = parse_files(csv_chunks, self.feed.upload_encoding)
        return small_file_facts.unionByName(
            conform_to_fact_schema(read_records(parsed, _KEYS, INVOICE_COLUMNS), *_KEYS)
        )
