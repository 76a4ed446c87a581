"""SQL expressions for dates and timestamps, all independent of the session time zone."""

from calendar import monthrange
from datetime import date

from freightbook.functions.sql import sql_string_list, text_literal
from freightbook.functions.text import matches_pattern

_YEAR = "(?:19|2[0-9])[0-9]{2}"
_TWO_DIGITS = "[0-9]{2}"
_ISO_DATE = f"{_YEAR}-{_TWO_DIGITS}-{_TWO_DIGITS}"
_US_DATE = f"{_TWO_DIGITS}/{_TWO_DIGITS}/{_YEAR}"
_COMPACT_DATE = f"{_YEAR}{_TWO_DIGITS}{_TWO_DIGITS}"
_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def readable_date(text: str) -> str:
    """Parse a yyyy-MM-dd, MM/dd/yyyy or yyyyMMdd date in years 1900 to 2999; null if invalid."""

    def to_iso_format(year_pos: int, month_pos: int, day_pos: int) -> str:
        parts = f"substr({text}, {year_pos}, 4), substr({text}, {month_pos}, 2), substr({text}, {day_pos}, 2)"
        return f"concat_ws('-', {parts})"

    return f"""try_cast(CASE
        WHEN {matches_pattern(text, _ISO_DATE)} THEN {text}
        WHEN {matches_pattern(text, _US_DATE)} THEN {to_iso_format(year_pos=7, month_pos=1, day_pos=4)}
        WHEN {matches_pattern(text, _COMPACT_DATE)} THEN {to_iso_format(year_pos=1, month_pos=5, day_pos=7)}
    END AS DATE)"""


def invoice_month(text: str = "invoicedate") -> str:
    """Parse a date string and truncate it to the first day of its month."""
    return f"trunc({readable_date(text)}, 'MONTH')"


def is_in_month(text: str, month: date) -> str:
    """Check whether a string is a valid date in the given month.

    Uses an IN list of the month's days in all three formats, so that Parquet predicate pushdown
    can skip row groups.
    """
    days = [
        month.replace(day=day + 1)
        for day in range(monthrange(month.year, month.month)[1])
    ]
    date_strings = [
        day.strftime(fmt) for fmt in ("%Y-%m-%d", "%m/%d/%Y", "%Y%m%d") for day in days
    ]
    return f"({text} IN ({sql_string_list(date_strings)}) AND {readable_date(text)} IS NOT NULL)"


def readable_timestamp(text: str) -> str:
    """Parse yyyy-MM-dd HH:mm:ss, separated by a space or T, as TIMESTAMP_NTZ; null if invalid."""
    is_valid_format = matches_pattern(text, f"{_ISO_DATE}[ T]{_TIME}")
    return f"if({is_valid_format}, try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def utc_to_local(utc_time: str, zone: str) -> str:
    """Convert a UTC timestamp to local time in the given time zone."""
    return f"convert_timezone('UTC', {text_literal(zone)}, {utc_time})"


def local_to_utc(local_time: str, zone: str) -> str:
    """Convert a local timestamp to UTC, using the pre-transition offset in a DST gap or overlap."""
    return f"convert_timezone({text_literal(zone)}, 'UTC', {local_time})"


def seconds_between(start: str, end: str) -> str:
    """Compute the difference between two wall-clock timestamps, rounded down to whole seconds."""
    return f"CAST(floor(CAST({end} - {start} AS DECIMAL(20, 6))) AS BIGINT)"
