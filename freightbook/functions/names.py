"""SQL expressions for each store's file naming convention and for content hashes."""

from freightbook.config import FeedConfig
from freightbook.functions.sql import text_literal

# Client names contain no underscores, so the first one ends an object name's client prefix.
_RAW_NAME_PATTERN = r"(?s)\A([^_]+)_(.*)\z"
_STAGED_NAME_PATTERN = r"(?s)\A([^_]+)_transformed_[0-9]{8}_[0-9]{6}_(.*)\z"


def file_hash(content: str = "content") -> str:
    """Compute the lowercase hex SHA-256 of a file's raw bytes."""
    return f"sha2({content}, 256)"


def raw_name(client_name: str = "client_name", file_name: str = "file_name") -> str:
    """Build the object name under which an upload is archived."""
    return f"concat(lower({client_name}), '_', {file_name})"


def staged_name(run_timestamp: str) -> str:
    """Build the object name under which a run at ``run_timestamp`` stages an upload.

    The timestamp is formatted by casting it to a string, because ``date_format`` would shift a
    time that falls in a daylight-saving gap of the session time zone.
    """
    formatted_timestamp = f"translate(CAST({run_timestamp} AS STRING), ' -:', '_')"
    return f"concat(lower(client_name), '_transformed_', {formatted_timestamp}, '_', file_name)"


def parse_raw_name(name: str = "raw_name") -> dict[str, str]:
    """Extract ``client_prefix`` and ``file_name`` from an archived name; empty if no match."""
    return _parts(name, _RAW_NAME_PATTERN)


def parse_staged_name(name: str = "staged_name") -> dict[str, str]:
    """Extract ``client_prefix`` and ``file_name`` from a staged name; empty if no match."""
    return _parts(name, _STAGED_NAME_PATTERN)


def _parts(name: str, pattern: str) -> dict[str, str]:
    return {
        "client_prefix": f"regexp_extract({name}, r'{pattern}', 1)",
        "file_name": f"regexp_extract({name}, r'{pattern}', 2)",
    }


def has_skipped_prefix(feed: FeedConfig) -> str:
    """Check whether ``file_name`` starts with the prefix that ingestion skips."""
    return f"startswith(file_name, {text_literal(feed.skipped_prefix)})"


def has_staged_suffix(feed: FeedConfig) -> str:
    """Check whether ``staged_name`` has the file extension that the load requires."""
    return f"endswith(staged_name, {text_literal(feed.staged_suffix)})"


def has_denied_token(feed: FeedConfig) -> str:
    """Check whether ``staged_name`` contains a token marking another feed's file, ignoring case."""
    conditions = [
        f"contains(lower(staged_name), {text_literal(token.lower())})"
        for token in feed.denied_name_tokens
    ]
    return f"({' OR '.join(conditions) or 'false'})"
