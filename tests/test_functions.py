import random
import re
from datetime import date, datetime, timedelta, timezone

import pytest

from freightbook.functions.amounts import MONEY_TYPE, clean_amount, exact_sum, to_money
from freightbook.functions.dates import readable_date, readable_timestamp, utc_to_local
from freightbook.functions.names import staged_name
from freightbook.functions.sql import timestamp_literal, text_literal
from freightbook.functions.text import (
    fingerprint,
    normalized_code,
    readable_count,
    readable_key,
)
from tests.support import make_df

AMOUNT_CASES = {
    None: 0.0,
    "N/A": 0.0,
    "1.#IND": 0.0,
    "free": 0.0,
    "$1,234.50": 1234.5,
    "-3.25": -3.25,
    "15%": 15.0,
    ".5": 0.5,
    "7.": 7.0,
    "(12.50)": 12.5,
    "1.234,56": 1.2346,
    "Rs. 100": 0.1,
    "0.00015": 0.0001,
    "0.00025": 0.0002,
    "1.00005": 1.0001,
    "-0.00001": 0.0,
    "1E3": 1000.0,
    "-2.5e-3": -0.0025,
    "1E3\n": 13.0,
    "12d": 12.0,
    "Infinity": 0.0,
    "12.50-": None,
    "1.2.3": None,
    "-": None,
    "1E305": None,
}
KEY_CASES = {
    None: None,
    "1042": 1042,
    "\xa01042.9\t": 1042,
    "+007.": 7,
    "-.5": 0,
    "9223372036854775807.5": 2**63 - 1,
    "9223372036854775808": None,
    "1e3": None,
    ".": None,
}
COUNT_CASES = {
    " 3": 3,
    "2.00": 2,
    "-4": -4,
    "2.": None,
    "1.5": None,
    "2147483648": None,
}
DATE_CASES = {
    "2024-02-29": date(2024, 2, 29),
    "02/29/2024": date(2024, 2, 29),
    "29991231": date(2999, 12, 31),
    "1900-02-29": None,
    "1899-12-31": None,
    "2024-2-9": None,
    "2024-02-09\n": None,
}
TIMESTAMP_CASES = {
    "2024-10-06 02:15:00": datetime(2024, 10, 6, 2, 15),
    "2024-03-10T23:59:59": datetime(2024, 3, 10, 23, 59, 59),
    "2024-03-10 24:00:00": None,
    "2024-02-30 10:00:00": None,
}
CODE_CASES = {"\t fdx\xa0": "FDX", "f dx": "F DX", None: None}


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (clean_amount, AMOUNT_CASES),
        (readable_key, KEY_CASES),
        (readable_count, COUNT_CASES),
        (readable_date, DATE_CASES),
        (readable_timestamp, TIMESTAMP_CASES),
        (normalized_code, CODE_CASES),
    ],
)
def test_rule_parses_text(spark, rule, expected):
    df = make_df(spark, "text string", [{"text": text} for text in expected])
    actual = dict(df.selectExpr("text", rule("text")).collect())
    assert {text: repr(actual[text]) for text in actual} == {
        t: repr(expected[t]) for t in expected
    }


def reference_parse_amount(text: str) -> float | None:
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)[eE][+-]?\d+", text):
        text = (
            "".join(character for character in text if character in "0123456789.-")
            or "0"
        )
    try:
        return round(float(text) * 10000) / 10000.0
    except (ValueError, OverflowError):
        return None


def test_clean_amount_matches_reference_on_random_input_and_rounding_ties(spark):
    rng = random.Random(5)
    texts = {
        "".join(rng.choices("01259..-+eE, $d", k=rng.randrange(9))) for _ in range(9999)
    }
    texts |= {f"{rng.uniform(-999, 999):.4f}5" for _ in range(9999)}
    df = make_df(spark, "text string", [{"text": text} for text in texts])
    actual = dict(df.selectExpr("text", clean_amount("text")).collect())
    assert actual == {text: reference_parse_amount(text) for text in texts}


def test_to_money_matches_try_cast(spark):
    rng = random.Random(5)
    values = [
        None,
        -0.0,
        0.00005,
        1.00005,
        999_999_999.9999,
        -999_999_999.99996,
        1e9,
        1e33,
        1e40,
    ]
    values += [float("inf"), float("nan")]
    values += [round(rng.uniform(-1, 1) * 10 ** (n % 14), n % 9) for n in range(20_000)]
    df = make_df(spark, "x double", [{"x": value} for value in values])
    assert df.selectExpr(to_money("x")).dtypes[0][1] == "decimal(38,4)"
    assert (
        df.filter(f"NOT ({to_money('x')} <=> try_cast(x AS {MONEY_TYPE}))").collect()
        == []
    )


def test_exact_sum_preserves_precision_and_returns_null_on_overflow(spark):
    amounts_df = make_df(
        spark, "x double", [{"x": x} for x in (1e11, 0.0001, -1e11, 0.1, 0.2, 1e40)]
    )
    sum_exprs = [
        exact_sum("x", condition) for condition in ("x < 1e20", "x > 1e50", None)
    ]
    assert list(map(str, amounts_df.selectExpr(*sum_exprs).first())) == [
        "0.3001",
        "0.0000",
        "None",
    ]


def test_fingerprint_distinguishes_null_positions_and_field_boundaries(spark):
    pairs = [("a", None), (None, "a"), ("a", ""), ("ab", "c"), ("a", "bc")]
    df = make_df(spark, "x string, y string", [{"x": x, "y": y} for x, y in pairs * 2])
    assert df.selectExpr(fingerprint(["x", "y"])).distinct().count() == len(pairs)


def test_text_literal_escapes_quotes_and_backslashes(spark):
    text = "it's \\n, not \n"
    assert spark.sql(f"SELECT {text_literal(text)}").first()[0] == text


def test_run_timestamp_ignores_session_time_zone(spark):
    # 02:15 on this date falls in a DST gap in the session time zone.
    run_ts = timestamp_literal(
        datetime(2024, 10, 6, 4, 15, 0, 999, timezone(timedelta(hours=2)))
    )
    names_df = spark.sql("SELECT 'Zeta' AS client_name, 'Inv.csv' AS file_name")
    name, local_time = names_df.selectExpr(
        staged_name(run_ts), utc_to_local(run_ts, "America/New_York")
    ).first()
    assert name == "zeta_transformed_20241006_021500_Inv.csv"
    assert local_time == datetime(2024, 10, 5, 22, 15)
