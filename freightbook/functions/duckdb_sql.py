"""Reference implementation of the feed's scalar rules and CSV dialect in DuckDB SQL.

Each package has a module of this name, with one statement per query that SQL can express. The
tests compare Spark job output against them. No job runs them or shares any logic with them.
"""

from collections.abc import Iterable

from freightbook.functions.text import MISSING_TOKENS
from freightbook.schemas import AMOUNT_COLUMNS, INVOICE_COLUMNS

_SPACE = r"[\t-\r\x{85}\p{Z}]"
_FIELD = r'(?:"(?:[^"]|"")*"?)?[^,\r\n]*'
DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)"
EXPONENT_PATTERN = r"[eE][+-]?\d+"


def listed(values: Iterable[str]) -> str:
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render the template once per column, replacing each ``@`` with the column name."""
    return separator.join(template.replace("@", column) for column in columns)


def trim(text: str) -> str:
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def is_missing_token(text: str) -> str:
    return f"list_contains({listed(MISSING_TOKENS)}, {text})"


def amount(text: str) -> str:
    digits = f"regexp_replace({text}, '[^0-9.-]', '', 'g')"
    number = f"""CASE WHEN {text} IS NULL OR {is_missing_token(text)} OR {digits} = '' THEN 0
        WHEN regexp_full_match({text}, '{DECIMAL_PATTERN}{EXPONENT_PATTERN}') THEN try_cast({text} AS DOUBLE)
        WHEN regexp_full_match({digits}, '{DECIMAL_PATTERN}') THEN try_cast({digits} AS DOUBLE) END"""
    return f"list_filter([round_even({number} * 10000, 0) / 10000 + 0], lambda x: isfinite(x))[1]"


def key(text: str) -> str:
    integer_part = rf"regexp_replace({trim(text)}, '^([+-]?)(\d*).*', '\10\2')"
    return f"if(regexp_full_match({trim(text)}, '{DECIMAL_PATTERN}'), try_cast({integer_part} AS BIGINT), NULL)"


def day(text: str) -> str:
    branches = " ".join(
        f"WHEN strftime(try_strptime({text}, '{date_format}'), '{date_format}') = {text} "
        f"THEN try_strptime({text}, '{date_format}')"
        for date_format in ("%Y-%m-%d", "%m/%d/%Y", "%Y%m%d")
    )
    return f"list_filter([CASE {branches} END::DATE], lambda d: year(d) BETWEEN 1900 AND 2999)[1]"


def month(text: str) -> str:
    return f"date_trunc('month', {day(text)})::DATE"


def to_money(number: str) -> str:
    return f"({number})::VARCHAR::DECIMAL(38, 4)"


def total(number: str, where: str = "true") -> str:
    return (
        f"coalesce(sum({to_money(number)}) FILTER (WHERE {where}), 0)::DECIMAL(38, 4)"
    )


def join_sorted_distinct(names: str) -> str:
    return f"coalesce(array_to_string(list_sort(list_distinct({names})), '|'), '')"


def without(names: str, excluded: str) -> str:
    return f"list_filter({names}, lambda n: NOT list_contains({excluded}, n))"


def parse_csv_files(table: str, utf8: bool = False) -> str:
    """Build a subquery that adds each file's ``header``, ``names``, ``records`` and error flags.

    In UTF-8 (staged) files, the ``clientid`` column is read as ``childid``.
    """
    hex_content = "regexp_replace(hex(content), '^EFBBBF', '')"
    latin1_chars = f"list_transform(regexp_extract_all({hex_content}, '..'), lambda b: chr(('0x' || b)::INT))"
    text = (
        f"decode(unhex({hex_content}))"
        if utf8
        else f"coalesce(array_to_string({latin1_chars}, ''), '')"
    )
    column_name = f"lower({trim('n')})"
    if utf8:
        column_name = f"if({column_name} = 'clientid', 'childid', {column_name})"
    return rf"""(
        WITH split AS (
            SELECT *, list_transform(
                list_filter(
                    regexp_extract_all({text}, '{_FIELD}(?:,{_FIELD})*'), lambda l: l <> ''),
                lambda l: regexp_extract_all(',' || l, ',({_FIELD})', 1)) AS written
            FROM {table}),
        unquoted AS (
            SELECT *, list_transform(written, lambda l: list_transform(l, lambda f: if(f LIKE '"%',
                replace(regexp_replace(f, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'), f))) AS lines
            FROM split),
        headed AS (
            SELECT *, coalesce(lines[1], []) AS header, lines[2:] AS records,
                list_transform(coalesce(lines[1], []), lambda n: {column_name}) AS names
            FROM unquoted)
        SELECT * EXCLUDE (written, lines), len(records) AS record_count,
            len(list_distinct(names)) < len(names) AS repeats_name,
            coalesce(regexp_full_match(written[-1][-1], '"(?:[^"]|"")*'), false) AS ends_in_quotes,
            ends_in_quotes
                OR len(list_filter(records, lambda r: len(r) > len(header))) > 0 AS malformed
        FROM headed)"""


def get_field(record: str, column: str) -> str:
    return f"nullif({record}[list_position(names, '{column}')], '')"


def explode_csv_records(
    files: str, passthrough_columns: str, columns: Iterable[str] = INVOICE_COLUMNS
) -> str:
    """Build a subquery that explodes the output of ``parse_csv_files`` to one row per record.

    Each row has ``passthrough_columns``, ``record_no`` and the requested ``columns``.
    """
    return f"""(
        SELECT {passthrough_columns}, record_no, {render_per_column(get_field("record", "@") + ' AS "@"', columns)}
        FROM (
            SELECT {passthrough_columns}, names, unnest(records) AS record,
                generate_subscripts(records, 1) AS record_no
            FROM {files}))"""


def find_files_with_invalid_amounts(files: str, name_column: str) -> str:
    """Build a subquery selecting ``name_column`` of ``parse_csv_files`` rows with invalid amounts."""
    return f"(SELECT {name_column} FROM {explode_csv_records(files, name_column, AMOUNT_COLUMNS)} WHERE {HAS_INVALID_AMOUNT})"


HAS_INVALID_AMOUNT = (
    "(" + render_per_column(f"{amount('@')} IS NULL", AMOUNT_COLUMNS, " OR ") + ")"
)
CLEANED_COLUMNS = ", ".join(
    f"{amount(name)} AS {name}" if name in AMOUNT_COLUMNS else f'"{name}"'
    for name in INVOICE_COLUMNS
)
HAS_INVOICE_COLUMNS = f"list_has_all(names, {listed(INVOICE_COLUMNS)})"
RAW_NAME = "lower(client_name) || '_' || file_name"
LEDGER_ENTRIES = """(
    SELECT clientid AS client_id, filename AS file_name, controlno AS entry_controlno,
        filehash AS entry_hash, recordcount AS entry_count, loadtimestamp AS entry_time
    FROM control_ledger
    QUALIFY controlno = min(controlno) OVER (PARTITION BY clientid, filename))"""
