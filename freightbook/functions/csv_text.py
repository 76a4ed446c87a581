"""SQL expressions that parse the feed's CSV dialect from a whole file stored in one column value.

Spark's CSV source applies one header to all files in a read and cannot report which file was
malformed. Here each file has its own header and is validated as a whole, in one JVM-only scan.

Commas separate fields; LF, CRLF or CR ends a line, and empty lines are skipped. A field that
starts with a quote runs to its closing quote; any other quote is a literal. The patterns repeat
possessively, so matching takes linear time and constant stack depth regardless of field length.
"""

from freightbook.functions.sql import text_literal

BYTE_ORDER_MARK = "X'EFBBBF'"

_QUOTED_TEXT = r'(?:[^"]+|"")*+'
_QUOTED_START = rf'(?<![^,\r\n])"{_QUOTED_TEXT}"?'
# Matches consecutive quoted fields in a single loop rather than one at a time.
_QUOTED_NEIGHBOURS = r'(?<![^,\r\n])"[^"]*(?:",?"[^"]*)*+"?'
_LINE = rf'(?:[^"\r\n]+|{_QUOTED_NEIGHBOURS}|")++'
_FIELD = rf'(?>(?:"{_QUOTED_TEXT}"?)?[^,]*)'
_CLOSED_FIELD = rf'(?>(?:"{_QUOTED_TEXT}"|(?!"))[^,]*)'
# Matches the value of a field whose only quotes are the enclosing pair.
_ENCLOSED = r'(?<=")(?>[^"]*)(?="(?![^,]))'
# Within a quoted field, matches up to an escaped quote, or else the closing quote and what follows.
_QUOTED_RUN = r'(?s)(?:\A"|\G)([^"]*+)(?:"(")|"?(.*))'


def decode_content(content: str, encoding: str) -> str:
    """Decode a file's bytes to a string, stripping any UTF-8 byte-order mark."""
    body = (
        f"if(startswith({content}, {BYTE_ORDER_MARK}), substr({content}, 4), {content})"
    )
    if encoding.upper() == "UTF-8":
        # ``decode`` would fail on invalid bytes. After a cast, the patterns read them as U+FFFD.
        return f"CAST({body} AS STRING)"
    return f"decode({body}, {text_literal(encoding)})"


def lines(text: str) -> str:
    """Split a file's text into an array of raw CSV lines, including the header."""
    return f"regexp_extract_all({text}, r'{_LINE}', 0)"


def extract_header_line(text: str) -> str:
    """Extract a file's raw header line; null if it has none."""
    return f"nullif(regexp_extract({text}, r'{_LINE}', 0), '')"


def has_open_quote(line: str) -> str:
    """Check whether a line has an unclosed quoted field, possible only on a file's last line."""
    closed_line_pattern = rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"
    return f"({_has_quote(line)} AND NOT {line} RLIKE r'{closed_line_pattern}')"


def field_count(line: str) -> str:
    """Count the fields in a line without splitting it."""
    delimiter_count = (
        f"""octet_length(regexp_replace({line}, r'{_QUOTED_START}|[^,]+', ''))"""
    )
    return f"(if({_has_quote(line)}, {delimiter_count}, {_count_commas(line)}) + 1)"


def exceeds_field_count(line: str, max_fields: str) -> str:
    """Check whether a line exceeds ``max_fields``. A comma count short-circuits most lines."""
    return f"({_count_commas(line)} >= {max_fields} AND {field_count(line)} > {max_fields})"


def split_raw_fields(line: str) -> str:
    """Split a line into fields, preserving their quotes."""
    return f"regexp_extract_all(concat(',', {line}), r',({_FIELD})', 1)"


def parse_fields(line: str) -> str:
    """Parse a line into unquoted values. Most lines have no quotes and need only a plain split.

    For the rest, the regex that extracts a field also strips its enclosing quotes. Only fields
    with an embedded, unclosed or early closing quote are extracted raw and unquoted separately.
    """
    field_pattern = f',"?({_ENCLOSED}|(?<=,){_FIELD})"?'
    fields = f"regexp_extract_all(concat(',', {line}), r'{field_pattern}', 1)"
    unescaped = f"regexp_replace(field, r'{_QUOTED_RUN}', '$1$2$3')"
    value = f"""if(startswith(field, '"'), {unescaped}, field)"""
    unquoted = f"transform({fields}, field -> {value})"
    return f"if({_has_quote(line)}, {unquoted}, split({line}, ','))"


def csv_field_literal(value: str) -> str:
    """Escape a Python string as a single CSV field and return it as a SQL string literal."""
    if any(character in value for character in ',"\r\n'):
        value = '"' + value.replace('"', '""') + '"'
    return text_literal(value)


def _count_commas(line: str) -> str:
    return f"octet_length({line}) - octet_length(replace({line}, ','))"


def _has_quote(line: str) -> str:
    return f"""contains({line}, '"')"""
