"""Parsing and stamping of CSV files held as DataFrame rows, with their bytes in ``content``.

Each file is parsed statelessly in the task that scans it, so these steps also work on streams.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from freightbook.functions import csv_text
from freightbook.functions.sql import aliased_exprs, sql_string_list, text_literal
from freightbook.functions.text import normalize_column_name
from freightbook.operators.columns import with_columns_evaluated_once

# The raw record lines of a parsed file, without the header.
RECORDS = "slice(lines, 2, size(lines))"
# Whether each field of a parsed file maps to exactly one header name.
HAS_VALID_STRUCTURE = "NOT (repeats_name OR malformed)"


def parse_files(
    files: DataFrame, encoding: str, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Split each file into header and records.

    Adds the following columns. Spark computes the last three only if they are used:

    * ``lines``: the raw header and record lines;
    * ``names``: the normalized header names, with ``renames`` applied;
    * ``recordcount``: the number of records;
    * ``repeats_name``: whether ``names`` contains duplicates;
    * ``malformed``: whether a quote is unclosed or a record has more fields than the header.
    """
    with_lines = with_columns_evaluated_once(
        files, lines=csv_text.lines(csv_text.decode_content("content", encoding))
    )
    has_unclosed_quote = csv_text.has_open_quote(
        "coalesce(try_element_at(lines, -1), '')"
    )
    has_extra_fields = (
        f"exists(lines, line -> {csv_text.exceeds_field_count('line', 'size(names)')})"
    )
    return with_columns_evaluated_once(
        with_lines, names=parse_header_names("get(lines, 0)", renames)
    ).select(
        "*",
        *aliased_exprs(
            recordcount="greatest(size(lines) - 1L, 0L)",
            repeats_name="size(array_distinct(names)) < size(names)",
            malformed=f"{has_unclosed_quote} OR {has_extra_fields}",
        ),
    )


def parse_headers(
    files: DataFrame, encoding: str, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Add ``names`` as ``parse_files`` does, without parsing the records."""
    header = csv_text.extract_header_line(csv_text.decode_content("content", encoding))
    return with_columns_evaluated_once(
        with_columns_evaluated_once(files, header=header),
        names=parse_header_names("header", renames),
    )


def parse_header_names(line: str, renames: Mapping[str, str] | None = None) -> str:
    """Return an expression for a header line's normalized names, empty if the line is null."""
    names = f"transform({csv_text.parse_fields(line)}, name -> {normalize_column_name('name')})"
    for old_name, new_name in (renames or {}).items():
        renamed = f"if(name = {text_literal(old_name)}, {text_literal(new_name)}, name)"
        names = f"transform({names}, name -> {renamed})"
    return f"coalesce({names}, array())"


def absent_names(required_columns: Sequence[str]) -> str:
    """Return an expression for the required columns that are missing from a parsed file."""
    return f"array_except(array({sql_string_list(required_columns)}), names)"


def positions(columns: Sequence[str]) -> str:
    """Return an expression for each column's zero-based index in a parsed file, -1 if missing."""
    return f"transform(array({sql_string_list(columns)}), name -> int(array_position(names, name)) - 1)"


def first_record_value(column: str) -> str:
    """Return an expression for the value of ``column`` in a parsed file's first record."""
    position = f"int(array_position(names, {text_literal(column)})) - 1"
    return f"get({csv_text.parse_fields('get(lines, 1)')}, {position})"


def with_fields(line: str, expression: str) -> str:
    """Bind the line's parsed ``fields`` in ``expression``, so that the line is split only once."""
    return f"transform(array({csv_text.parse_fields(line)}), fields -> {expression})[0]"


def explode_record_lines(
    parsed: DataFrame, keep: Sequence[str], only_if: str = "true"
) -> DataFrame:
    """Explode files matching ``only_if`` into rows of ``keep``, ``record_no`` and ``line``."""
    exploded = parsed.selectExpr(
        *keep, f"posexplode(if({only_if}, {RECORDS}, NULL)) AS (at, line)"
    )
    return exploded.selectExpr(*keep, "at + 1L AS record_no", "line")


def read_records(
    parsed: DataFrame,
    keep: Sequence[str],
    columns: Sequence[str],
    only_if: str = "true",
    deal_out: bool = False,
) -> DataFrame:
    """Return one row per record: ``keep``, ``record_no`` and ``columns``, resolved by file header.

    A value is null if it is empty, the record is too short or the column is missing. With
    ``deal_out``, lines are rebalanced before parsing, so that one file is spread over many tasks.
    """
    with_positions = parsed.select("*", *aliased_exprs(positions=positions(columns)))
    lines = explode_record_lines(with_positions, [*keep, "positions"], only_if)
    if deal_out:
        lines = lines.hint("rebalance", "record_no")
    ordered_values = with_fields(
        "line", "transform(positions, at -> nullif(get(fields, at), ''))"
    )
    projections = [
        f"get(ordered, {index}) AS {name}" for index, name in enumerate(columns)
    ]
    return lines.select("*", *aliased_exprs(ordered=ordered_values)).selectExpr(
        *keep, "record_no", *projections
    )


def stamp_files(
    parsed: DataFrame, carrier: str, with_header: str = "true"
) -> DataFrame:
    """Add ``stamped``: the file as UTF-8 CSV with its ``controlno``, ``client_id`` and carrier.

    The two ids are prepended to every record. The carrier is appended, or overwrites the file's
    carrier column if it has one. All other fields are preserved verbatim. The header is omitted
    where the condition ``with_header`` is false.
    """
    carrier_literal = csv_text.csv_field_literal(carrier)
    padded = f"concat(line, repeat(',', size(names) - {csv_text.field_count('line')}))"
    replace_carrier = f"(field, at) -> if(at = carrier_at, {carrier_literal}, field)"
    overwritten = f"array_join(transform({csv_text.split_raw_fields(padded)}, {replace_carrier}), ',')"
    with_carrier = (
        f"if(carrier_at < 0, concat({padded}, ',', {carrier_literal}), {overwritten})"
    )
    records = rf"array_join(transform({RECORDS}, line -> concat(keys, {with_carrier}, '\n')), '')"
    header = r"concat('controlno,clientid,', lines[0], if(carrier_at < 0, ',carrier', ''), '\n')"
    prepared = with_columns_evaluated_once(
        parsed,
        keys="concat(string(controlno), ',', string(client_id), ',')",
        carrier_at="array_position(names, 'carrier') - 1",
    )
    stamped = f"CAST(concat(if({with_header}, {header}, ''), {records}) AS BINARY)"
    return prepared.select("*", *aliased_exprs(stamped=stamped))
