"""Test the CSV expressions against Python's csv module, using random strings of special characters."""

import csv
import io
import random

from freightbook.functions import csv_text
from freightbook.operators.csv_files import parse_files, read_records, stamp_files
from tests.support import make_df, to_sorted_tuples


def random_texts(count: int) -> list[str]:
    rng = random.Random(7)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r",
        "\r\n",
        "a",
        "é",
        " ",
        "\x85",
        "carrier",
    ]
    return sorted(
        {"".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(count)}
    )


def read_with_python(text: str) -> list[list[str]]:
    return [line for line in csv.reader(io.StringIO(text, newline="")) if line]


def is_malformed(text: str) -> bool:
    lines = read_with_python(text)
    has_unclosed_quote = read_with_python(text + "\nend")[-1] != ["end"]
    return has_unclosed_quote or any(len(line) > len(lines[0]) for line in lines)


def make_files_df(spark, texts):
    rows = [{"original": text, "content": text.encode("latin-1")} for text in texts]
    return make_df(spark, "original string, content binary", rows)


def test_parsing_matches_python_csv_reader(spark):
    parsed_df = parse_files(
        make_files_df(spark, random_texts(5000)), "ISO-8859-1"
    ).selectExpr(
        "original",
        f"transform(lines, line -> {csv_text.parse_fields('line')})",
        f"transform(lines, line -> {csv_text.field_count('line')})",
        "malformed",
    )
    for text, lines, counts, malformed in parsed_df.collect():
        expected = read_with_python(text)
        assert (lines, counts, malformed) == (
            expected,
            [*map(len, expected)],
            is_malformed(text),
        )


def values_of(spark, *lines):
    df = make_df(spark, "line string", [{"line": line} for line in lines])
    return [
        values for (values,) in df.selectExpr(csv_text.parse_fields("line")).collect()
    ]


def test_per_field_unquoting_applies_only_to_fields_with_embedded_quotes(
    spark, monkeypatch
):
    # This pattern blanks every field it is applied to, which shows where per-field unquoting runs.
    monkeypatch.setattr(csv_text, "_QUOTED_RUN", "(?s)()()().+")
    assert values_of(spark, '"a",b,"c,d","e\nf","g""h"') == [
        ["a", "b", "c,d", "e\nf", ""]
    ]


def test_parses_null_empty_and_irregularly_quoted_lines(spark):
    expected = {
        None: None,
        "": [""],
        '"': [""],
        '"",,""': ["", "", ""],
        '",",","': [",", ","],
        '"""","a"",""b"': ['"', 'a","b'],
        '"a"b,c"d", "e"': ["ab", 'c"d"', ' "e"'],
        '"a","b,c': ["a", "b,c"],
    }
    assert values_of(spark, *expected) == list(expected.values())


def test_stamped_file_round_trips_with_metadata_columns(spark):
    texts = [
        text
        for text in random_texts(5000)
        if text.strip("\r\n") and not is_malformed(text)
    ]
    files_df = make_files_df(spark, texts).selectExpr(
        "*", "1000 AS controlno", "11 AS client_id"
    )
    stamped_df = stamp_files(parse_files(files_df, "ISO-8859-1"), 'F,"X')
    for text, stamped_content in stamped_df.select("original", "stamped").collect():
        header, *records = read_with_python(text)
        names = [name.strip() for name in header]
        if "carrier" not in names:
            header, names = [*header, "carrier"], [*names, "carrier"]
        expected = [["controlno", "clientid", *header]]
        for record in records:
            padded = record + [""] * (len(header) - len(record))
            padded[names.index("carrier")] = 'F,"X'
            expected.append(["1000", "11", *padded])
        assert read_with_python(stamped_content.decode()) == expected


def test_large_fields_and_files_are_not_truncated(spark):
    long_value = 'say ""hi"",\n' * 100_000
    text = f'a,b\n"{long_value}",1\n' + "x,2\n" * 200_000
    records_df = read_records(
        parse_files(make_files_df(spark, [text]), "ISO-8859-1"), [], ["a", "b"]
    )
    assert to_sorted_tuples(
        records_df, "max(record_no)", "max(length(a))", "sum(int(b))"
    ) == [(200_001, 1_000_000, 400_001)]


def test_strips_bom_and_replaces_invalid_utf8(spark):
    files_df = make_df(
        spark, "content binary", [{"content": b'\xef\xbb\xbf"A",b\n\xc3\xa9,\xc3'}]
    )
    records_df = read_records(parse_files(files_df, "UTF-8"), [], ["b", "a", "absent"])
    assert to_sorted_tuples(records_df) == [(1, "\N{REPLACEMENT CHARACTER}", "é", None)]
