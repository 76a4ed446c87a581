"""SQL expressions for parsing free-text amounts and summing them exactly."""

from freightbook.functions.text import DECIMAL_PATTERN, EXPONENT_PATTERN, is_missing

MONEY_TYPE = "DECIMAL(38, 4)"
ZERO_MONEY = f"CAST(0 AS {MONEY_TYPE})"

# Characters kept when parsing an amount; all others are stripped as formatting.
AMOUNT_CHARACTERS = "0-9.-"


def parse_amount(text: str) -> str:
    """Parse a string such as ``$1,234.50`` or ``12 lbs`` to an unrounded double; null if invalid.

    Missing values and strings with only formatting characters become 0. An exponent is kept only
    if the whole string is in scientific notation. Accounting and locale formats are not
    recognized: ``(12.50)`` loses its sign and ``1.234,56`` is parsed incorrectly.
    """
    cleanup_pattern = (
        rf"\A({DECIMAL_PATTERN}{EXPONENT_PATTERN})\z|[^{AMOUNT_CHARACTERS}]+"
    )
    return f"""CASE
        WHEN {is_missing(text)} THEN 0D
        WHEN NOT {text} RLIKE '[^{AMOUNT_CHARACTERS}]' THEN try_cast({text} AS DOUBLE)
        WHEN NOT {text} RLIKE '[{AMOUNT_CHARACTERS}]' THEN 0D
        ELSE try_cast(regexp_replace({text}, r'{cleanup_pattern}', '$1') AS DOUBLE)
    END"""


def round_amount(number: str) -> str:
    """Round a double to four decimal places, half to even on the scaled binary value.

    ``round`` and ``bround`` work on decimal digits and differ on ties. Adding zero normalizes -0
    to 0. Modulo infinity preserves finite values and turns the others into NaN, and then into
    null, without evaluating ``number`` a second time.
    """
    return f"nanvl((rint({number} * 10000D) / 10000D + 0D) % double('Infinity'), NULL)"


def clean_amount(text: str) -> str:
    """Parse and round an amount for the fact table; null if it cannot be parsed."""
    return round_amount(parse_amount(text))


def to_money(number: str) -> str:
    """Cast a double to a decimal with scale 4; null if it exceeds 34 integer digits.

    Spark's cast round-trips through a string. As a fast path, an amount below 1e9 that is already
    rounded to four places is converted from an integer count of ten-thousandths, which gives the
    same decimal.
    """
    unscaled_value = f"rint({number} * 10000D)"
    use_fast_path = f"abs({number}) < 1E9D AND {unscaled_value} / 10000D = {number}"
    scaled = f"CAST(CAST(bigint({unscaled_value}) AS DECIMAL(13, 0)) * 0.0001BD AS {MONEY_TYPE})"
    return f"if({use_fast_path}, {scaled}, try_cast({number} AS {MONEY_TYPE}))"


def exact_sum(number: str, where: str | None = None) -> str:
    """Sum doubles as decimals, so that the result does not depend on row order.

    The aggregate is 0 for empty input and null on overflow, so that a single extreme amount
    neither fails the job nor is silently dropped.
    """
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    max_abs = f"max(abs({number})){filter_clause}"
    total = f"try_sum({to_money(number)}){filter_clause}"
    return f"CASE WHEN {max_abs} IS NULL THEN {ZERO_MONEY} WHEN {max_abs} < 1E34D THEN {total} END"


def sum_totals(total: str) -> str:
    """Sum ``exact_sum`` subtotals; null if the result or any subtotal overflowed."""
    return f"if(count({total}) = count(*), try_sum({total}), NULL)"


def coalesce_total(total: str) -> str:
    """Default a null total to 0, for rows left unmatched by an outer join."""
    return f"coalesce({total}, {ZERO_MONEY})"
