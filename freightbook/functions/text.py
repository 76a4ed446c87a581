"""SQL expressions for normalizing and parsing codes, missing values and integers in strings."""

from collections.abc import Iterable

from freightbook.functions.sql import sql_string_list

# Placeholders that spreadsheets and exporters write for missing values.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Every character with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
EXPONENT_PATTERN = r"[eE][+-]?[0-9]++"


def matches_pattern(text: str, pattern: str) -> str:
    """Check whether the entire string matches the regular expression."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing whitespace; plain ``trim`` would leave tabs."""
    return f"btrim({text}, '{WHITE_SPACE}')"


def normalize_column_name(text: str) -> str:
    """Trim and lowercase a header name for comparison."""
    return f"lower({trim_whitespace(text)})"


def normalized_code(text: str) -> str:
    """Trim and uppercase a carrier, country or state code for comparison."""
    return f"upper({trim_whitespace(text)})"


def is_missing_token(text: str) -> str:
    """Check whether the string exactly matches a missing-value token; null for null input."""
    return f"({text} IN ({sql_string_list(MISSING_TOKENS)}))"


def is_missing(text: str) -> str:
    """Check whether the string is null or a missing-value token."""
    return f"coalesce({is_missing_token(text)}, true)"


def nullify_missing_token(text: str) -> str:
    """Replace a missing-value token with null, leaving other strings unchanged."""
    return f"if({is_missing_token(text)}, NULL, {text})"


def readable_key(text: str) -> str:
    """Parse a control number or client id as a bigint, truncating any fraction; null if invalid.

    Spreadsheets turn 1042 into 1042.0, which a plain cast rejects.
    """
    trimmed = trim_whitespace(text)
    is_fraction_only = matches_pattern(trimmed, r"[+-]?\.[0-9]+")
    integer_part = f"try_cast(substring_index({trimmed}, '.', 1) AS BIGINT)"
    has_integer_part = matches_pattern(trimmed, r"[+-]?[0-9]++(?:\.[0-9]*)?")
    return f"CASE WHEN {has_integer_part} THEN {integer_part} WHEN {is_fraction_only} THEN 0L END"


def readable_count(text: str) -> str:
    """Parse a piece count as an int. ``2.0`` is valid, while ``1.5`` yields null."""
    trimmed = trim_whitespace(text)
    is_integer = matches_pattern(trimmed, r"[+-]?[0-9]++(?:\.0+)?")
    return (
        f"if({is_integer}, try_cast(substring_index({trimmed}, '.', 1) AS INT), NULL)"
    )


def fingerprint(columns: Iterable[str]) -> str:
    """Compute a 128-bit hash of the columns, used in place of a wide row in shuffles and state.

    Spark's hash skips nulls, so each column's null flag is hashed along with its value.
    """
    hash_inputs = ", ".join(f"{column}, {column} IS NULL" for column in columns)
    return f"named_struct('high', xxhash64(1, {hash_inputs}), 'low', xxhash64(2, {hash_inputs}))"
