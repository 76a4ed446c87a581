"""Configuration for a carrier's invoice feed."""

from dataclasses import dataclass


@dataclass(frozen=True)
class FeedConfig:
    """Feed-specific settings.

    Attributes:
        carrier: Carrier code stamped on every staged record and validated by the load.
        source_system: Source system recorded in the ledger entries that ingest writes.
        upload_encoding: Charset of the clients' files, as accepted by Spark's ``decode``.
        ledger_time_zone: Time zone of the ledger's local timestamps.
        first_control_number: Control number assigned to the first file in an empty ledger.
        skipped_prefix: Uploads with this name prefix are skipped; they are exports, not invoices.
        staged_suffix: Only staged files with this name suffix are loaded.
        denied_name_tokens: Denylist of name substrings that mark other feeds' staged files.
        refuse_duplicate_content: Whether ingest rejects a renamed duplicate of a client's file.
        largest_cell_bytes: Physical files up to this size are read whole by a single task.
        chunk_bytes: Approximate chunk size for splitting larger files across tasks.
    """

    carrier: str = "FDX"
    source_system: str = "pipeline transfer"
    upload_encoding: str = "ISO-8859-1"
    ledger_time_zone: str = "America/New_York"
    first_control_number: int = 1000
    skipped_prefix: str = "transformed"
    staged_suffix: str = ".csv"
    denied_name_tokens: tuple[str, ...] = ("clienta", "clientb", "clientc")
    refuse_duplicate_content: bool = False
    largest_cell_bytes: int = 16 << 20
    chunk_bytes: int = 2 << 20

    @property
    def has_single_byte_separators(self) -> bool:
        """Whether record boundaries can be found in the raw bytes, making uploads splittable."""
        return not self.upload_encoding.upper().startswith(("UTF-16", "UTF-32"))


DEFAULT_FEED = FeedConfig()
STAGED_ENCODING = "UTF-8"
